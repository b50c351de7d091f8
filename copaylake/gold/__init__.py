"""Gold tables: price, savings, prior authorization and generic-switch KPIs."""
