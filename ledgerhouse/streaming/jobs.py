"""Base class for streaming jobs.

Feeds can arrive arbitrarily late, so no watermark could safely evict entries from a state store. Jobs keep
their state in the target table instead, and the data written per micro-batch scales with the batch size.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerhouse.operators.merge import IncrementalAggregateTable
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.sources.table import StoredTable
from ledgerhouse.streaming.batches import MicroBatch, start_micro_batches


class StreamJob(ABC):
    """A streaming job that updates a target table and publishes it in its layer's schema.

    The checkpoint is stored in the warehouse, so a job restarted on the same warehouse resumes where it left off.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        stream_df: DataFrame,
        table: StoredTable | IncrementalAggregateTable,
    ):
        self.warehouse = warehouse
        self.layer = layer
        self.name = name
        self.stream = stream_df
        self.table = table
        self.bookmark = warehouse.folder("bookmarks", name)

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Apply a micro-batch to the target tables. Must be idempotent, as a restart may replay the batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query. It stops after the backlog unless a trigger `interval` such as "5 minutes" is given."""
        self.table.publish(self.warehouse.schema_of(self.layer), self.name)
        return start_micro_batches(self.stream, self.bookmark, self.apply, interval)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the target table's rows."""
        with self.warehouse.run():
            self.start().awaitTermination()
        return self.table.read()
