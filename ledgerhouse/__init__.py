"""History tables, monthly marts and data quality checks for a retail bank's feeds, built on Apache Spark."""

__version__ = "0.1.0"
