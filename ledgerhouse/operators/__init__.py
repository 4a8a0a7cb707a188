"""Generic DataFrame transformations with no banking-specific logic."""
