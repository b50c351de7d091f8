"""Operational reporting on requests, prior authorisation cases and the audit trail."""
