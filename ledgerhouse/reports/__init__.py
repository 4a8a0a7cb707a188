"""Reports on accounts, customers and transactions."""
