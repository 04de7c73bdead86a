"""Validation, sessionization and attribution of order and navigation events posted to an endpoint."""
