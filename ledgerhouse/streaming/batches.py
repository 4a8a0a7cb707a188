"""Exactly-once micro-batch processing.

On restart, Spark replays the interrupted micro-batch. To make writes idempotent, each table commits
the batch ID atomically with that batch's rows, and batches that were already committed are skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.operators.merge import IncrementalAggregateTable
from ledgerhouse.sources.table import StoredTable


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch DataFrame and its batch ID."""

    rows: DataFrame
    number: int

    @property
    def progress(self) -> dict[str, int]:
        """The progress metadata to commit with this batch's changes."""
        return {"batch": self.number}

    def is_new_to(self, table: StoredTable | IncrementalAggregateTable) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        return last_batch(table) < self.number

    def append_once(self, table: StoredTable, df: DataFrame) -> None:
        """Append `df` to the table unless this batch has already been committed to it."""
        if self.is_new_to(table):
            table.append(df, self.progress)

    def add_once(self, table: IncrementalAggregateTable, df: DataFrame) -> None:
        """Merge `df` into the aggregate table unless this batch has already been committed to it."""
        if self.is_new_to(table):
            table.add(df, self.progress)


def last_batch(table: StoredTable | IncrementalAggregateTable) -> int:
    """Return the ID of the last batch committed to the table, or -1 if there is none."""
    return table.progress().get("batch", -1)


def start_micro_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `handler` for each micro-batch and checkpoints to `checkpoint_path`.

    By default, it processes all available data and stops. With a trigger `interval` such as "5 minutes", it keeps running.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: handler(MicroBatch(batch_df, batch_id))
    ).start()
