"""Maintain an SCD Type 2 history table from a stream of snapshot rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators.snapshots import SnapshotCalendar
from ledgerhouse.plans.history_table import (
    DIM_CUSTOMERS,
    HistoryDefinition,
    HistoryTable,
)
from ledgerhouse.plans.warehouse import SILVER, Warehouse
from ledgerhouse.streaming.batches import MicroBatch
from ledgerhouse.streaming.jobs import StreamJob


class SnapshotHistory(StreamJob):
    """Applies each snapshot only after a later date arrives, so a partial snapshot never causes false deletes.

    Incoming rows are staged by date, which also persists the deferred snapshot for a later run. Late-arriving
    rows for an already applied date roll the history back to that date and replay it from there.
    """

    def __init__(
        self, warehouse: Warehouse, definition: HistoryDefinition, rows: DataFrame
    ):
        self.history = definition
        self.snapshots = warehouse.table(
            SILVER, f"{definition.name}_snapshots", "record_date"
        )
        history_table = HistoryTable(warehouse, definition)
        history_table.create_if_missing()
        valid_df = rows.filter(all_not_null(*definition.spec.keys, "record_date"))
        super().__init__(
            warehouse, SILVER, definition.name, valid_df, history_table.table
        )

    def apply(self, batch: MicroBatch) -> None:
        batch.append_once(self.snapshots, batch.rows)
        history_table = HistoryTable(self.warehouse, self.history)
        complete_dates = [
            date.fromisoformat(day) for day in self.snapshots.partitions()[:-1]
        ]
        unchanged_dates = set(history_table.calendar().dates) - set(
            SnapshotCalendar.of(batch.rows).dates
        )
        replay_start = next(
            (day for day in complete_dates if day not in unchanged_dates), None
        )
        if replay_start is not None:
            replay_dates = tuple(day for day in complete_dates if day >= replay_start)
            history_table.replay_from(
                self.snapshots.read(replay_dates), SnapshotCalendar(replay_dates)
            )


def stream_dim_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream customer snapshots into an SCD Type 2 dimension, deferring the latest snapshot."""
    warehouse = warehouse or Warehouse.scratch(spark)
    definition = DIM_CUSTOMERS.comparing_values()
    history_df = SnapshotHistory(
        warehouse, definition, definition.feed.stream(spark, data_dir)
    ).catch_up()
    return history_df.select(
        "cust_id", *definition.spec.tracked, "valid_from", "valid_to", "delete_flag"
    )
