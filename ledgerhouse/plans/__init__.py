"""The warehouse's batch loads: staging, history tables, monthly tables, the mart, and their entry points."""
