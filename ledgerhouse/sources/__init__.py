"""Reading, ingesting, registering and storing tables."""
