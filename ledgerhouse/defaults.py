"""Default reporting period for the built-in jobs."""

from datetime import date

YEAR = 2024
YEAR_END = date(YEAR, 12, 31)
LAST_MONTH = date(YEAR, 12, 1)
