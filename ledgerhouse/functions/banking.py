"""Banking codes and the predicates and aggregates built on them. All comparisons are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

# Codes used in the feeds: reported transaction types, account flags and holding types.
DEBIT = "Debit"
CREDIT = "Credit"
YES = "Y"
NO = "N"
SINGLE = "Single"
JOINT = "Joint"
CORPORATE = "Corporate"

FLOW_COLUMNS = (
    "debit_trans_count",
    "debit_amount",
    "credit_trans_count",
    "credit_amount",
)


def is_debit_or_credit() -> Column:
    """Check whether a transaction is a debit or credit, the types reported in the marts."""
    return col("tran_type").isin(DEBIT, CREDIT)


def is_active() -> Column:
    """Check whether an account is flagged active."""
    return col("is_actv") == YES


def is_active_retail() -> Column:
    """Check whether an account is flagged both active and retail."""
    return is_active() & (col("retail_acct") == YES)


def is_finite(column: str) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.abs(column) < float("inf")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), col(column))


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def when_tran_type(tran_type: str, value: Column) -> Column:
    """Return `value` for transactions of type `tran_type`, otherwise null."""
    return when(col("tran_type") == tran_type, value)


def flow_aggregates(amount: Column) -> list[Column]:
    """Build the `FLOW_COLUMNS` aggregates: the count of transaction IDs and the sum of `amount` for each type."""
    return [
        count(when_tran_type(DEBIT, col("tran_id"))).alias("debit_trans_count"),
        sum_or_zero(when_tran_type(DEBIT, amount)).alias("debit_amount"),
        count(when_tran_type(CREDIT, col("tran_id"))).alias("credit_trans_count"),
        sum_or_zero(when_tran_type(CREDIT, amount)).alias("credit_amount"),
    ]


def sums(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(column).alias(column) for column in columns]
