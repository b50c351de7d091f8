"""Formulary analytics: plan restrictions on drugs, their history and their consistency with quotes."""
