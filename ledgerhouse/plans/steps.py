"""User-defined hooks that run before and after a history table load."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from ledgerhouse.plans.history_table import HistoryTable

# A hook receives the table and the business date. For a rebuild, the business date is the run date.
LoadHook = Callable[[HistoryTable, date], None]


def sql_step(statement: str) -> LoadHook:
    """Create a hook that runs a SQL statement, which may use the parameters :table_name and :business_date."""

    def run_statement(table: HistoryTable, business_date: date) -> None:
        parameters = {"table_name": table.history.name, "business_date": business_date}
        table.warehouse.spark.sql(statement, parameters).write.format("noop").mode(
            "append"
        ).save()

    return run_statement
