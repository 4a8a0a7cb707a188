"""Data quality checks and reconciliations."""
