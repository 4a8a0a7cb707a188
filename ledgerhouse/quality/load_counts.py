"""Row count reconciliation for rebuilds: history and bronze counts must match for every feed and date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, lit

from ledgerhouse.functions.banking import sums
from ledgerhouse.operators.scd2 import is_open
from ledgerhouse.plans.bronze import get_bronze_table_name
from ledgerhouse.plans.history_table import HistoryTable
from ledgerhouse.plans.warehouse import AUDITS, Warehouse
from ledgerhouse.sources.feeds import BRONZE_FEEDS, Feed
from ledgerhouse.sources.table import StoredTable

_COUNT_COLUMNS = ("bronze_rows", "history_rows", "open_rows")
_SIDES = ("bronze", "history")


@dataclass(frozen=True)
class LoadCounts:
    """Pre- and post-load hooks that store row counts under `run_no`, overwriting any earlier attempt."""

    run_no: int

    def before_load(self, table: HistoryTable, business_date: date) -> None:
        """Record the row counts of the registered bronze table."""
        bronze_df = table.warehouse.spark.table(
            get_bronze_table_name(table.warehouse, table.history.feed)
        )
        self._store(table, "bronze", bronze_df, bronze_rows=count("*"))

    def after_load(self, table: HistoryTable, business_date: date) -> None:
        """Record the total and open version counts of the history table."""
        self._store(
            table,
            "history",
            table.read(),
            history_rows=count("*"),
            open_rows=count_if(is_open()),
        )

    def _store(
        self, table: HistoryTable, side: str, df: DataFrame, **count_exprs: Column
    ) -> None:
        feed = table.history.feed
        aggs = [
            count_exprs.get(name, lit(0).cast("bigint")).alias(name)
            for name in _COUNT_COLUMNS
        ]
        metadata_columns = {"run_no": lit(self.run_no), "feed": lit(feed.name)}
        counts_df = df.groupBy("record_date").agg(*aggs).withColumns(metadata_columns)
        _get_counts_table(table.warehouse, feed, side).replace([self.run_no], counts_df)


def read_load_counts(warehouse: Warehouse) -> DataFrame:
    """Return the counts recorded by `LoadCounts`, per run, feed and record_date."""
    tables = [
        _get_counts_table(warehouse, feed, side)
        for feed in BRONZE_FEEDS
        for side in _SIDES
    ]
    counts_df = reduce(
        DataFrame.unionByName, [table.read() for table in tables if table.exists()]
    )
    return counts_df.groupBy("run_no", "feed", "record_date").agg(
        *sums(*_COUNT_COLUMNS)
    )


def _get_counts_table(warehouse: Warehouse, feed: Feed, side: str) -> StoredTable:
    """Return a per-feed counts table, since feeds load in parallel and a table supports only one writer."""
    return warehouse.table(AUDITS, f"{feed.name}_{side}_counts", "run_no")
