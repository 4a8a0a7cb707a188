"""Warehouse storage layout and catalog naming."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import SparkSession

from ledgerhouse.session import new_scratch_path
from ledgerhouse.sources.catalog import create_schema, resolve_schema_name
from ledgerhouse.sources.files import Location
from ledgerhouse.sources.landing import LandingZone
from ledgerhouse.sources.table import StoredTable

BRONZE, SILVER, GOLD, VIEWS = LAYERS = ("bronze", "silver", "gold", "views")

# Directories alongside the layers for data quality results, reports and trained models.
AUDITS = "audits"
REPORTS = "reports"
MODELS = "models"


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables in four layers: raw feeds, history tables, monthly tables and views.

    Each layer is published to its schema in `layer_schemas`, falling back to `schema` and then the session's
    default schema. Names may be qualified as `catalog.schema`. Missing schemas are created.
    """

    spark: SparkSession
    root: str
    schema: str | None = None
    layer_schemas: Mapping[str, str] = field(default_factory=dict)
    _tables: dict[tuple, StoredTable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _running: Event = field(
        default_factory=Event, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with its own schema in the cluster's shared directory."""
        root = new_scratch_path(spark)
        return cls(spark, root, root.rsplit("/", 1)[1])

    def folder(self, layer: str, name: str) -> str:
        """Return the storage path of a table or job."""
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table(
        self, layer: str, name: str, partition_by: str | None = None
    ) -> StoredTable:
        """Return a handle to the table `name`, which may not exist yet."""
        return self._table_at(self.folder(layer, name), partition_by)

    def stored_tables(self) -> list[StoredTable]:
        """List all existing tables in the layers, audits and reports, excluding the landing zone."""
        candidates = [
            (table_id, self.table(*table_id)) for table_id in self._table_places()
        ]
        return [
            self.table(*table_id, table.stored_partition_column())
            for table_id, table in candidates
            if table.exists()
        ]

    @contextmanager
    def run(self) -> Iterator[None]:
        """Group loads into a run. On success, delete files that were both written and superseded during it.

        Files from earlier runs may still have readers, so they are only listed by `retired_folders`.
        A nested run is part of the outer run.
        """
        if self._running.is_set():
            yield
            return
        for table in list(self._tables.values()):
            table.begin_run()
        self._running.set()
        try:
            yield
        finally:
            self._running.clear()
        for table in list(self._tables.values()):
            table.drop_superseded()

    def landing_zone(self) -> LandingZone:
        """Return the landing zone for rows ingested from JSON files."""
        return LandingZone(self.spark, self.folder(BRONZE, "landed"), self._table_at)

    def schema_of(self, layer: str) -> str:
        """Return the layer's schema name, creating the schema if needed."""
        name = resolve_schema_name(
            self.spark, self.layer_schemas.get(layer, self.schema)
        )
        create_schema(self.spark, name, self.folder("schemas", name))
        return name

    def retired_folders(self) -> list[str]:
        """List all directories superseded by later writes or orphaned by interrupted writes."""
        table_folders = [
            folder
            for table_id in self._table_places()
            for folder in self.table(*table_id).retired_folders()
        ]
        return self.landing_zone().retired_folders() + table_folders

    def _table_at(self, path: str, partition_by: str | None = None) -> StoredTable:
        """Return a cached table handle, so that one instance tracks all of a run's writes to the table."""
        if (path, partition_by) not in self._tables:
            self._tables[path, partition_by] = StoredTable(
                self.spark, path, partition_by
            )
        return self._tables[path, partition_by]

    def _table_places(self) -> list[tuple[str, str]]:
        layers = (BRONZE, SILVER, GOLD, AUDITS, REPORTS)
        return [
            (layer, name)
            for layer in layers
            for name in Location(self.spark, self.folder(layer, "")).children()
        ]
