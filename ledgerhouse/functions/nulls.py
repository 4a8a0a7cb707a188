"""Null checks over one or more columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, col, explode, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def drop_row_if_null(value: Column) -> Column:
    """Return `value` through a generator that drops rows where it is null.

    Predicate pushdown would inline every expression that `value` depends on into a filter. For a long
    chain of conversions, that costs several times as much as evaluating it once.
    """
    return explode(array_except(array(value), array(lit(None))))
