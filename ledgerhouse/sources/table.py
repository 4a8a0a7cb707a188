"""Versioned Parquet tables with atomic commits.

Spark overwrites Parquet by deleting the existing files first, so a job that reads and rewrites a table can lose data.
Instead, each write goes to a new directory and is committed only when a small version manifest references it:

    <path>/write_id=<random>/<partition>=<value>/part-....parquet
    <path>/_versions/7.json
    <path>/_views/....json                  definitions of the table's published views

Concurrent writers are not supported. Data written by earlier runs is never deleted.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerhouse.functions.quoting import (
    format_column_list,
    quoted_name,
    quote_string_literal,
)
from ledgerhouse.session import create_literal_df
from ledgerhouse.sources.catalog import resolve_schema_name, table_name
from ledgerhouse.sources.files import Location

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The default view query, which exposes the table unchanged.
SELECT_ALL_QUERY = "SELECT * FROM {rows}"

Progress = Mapping[str, Any] | None

_WRITE_ID = "write_id"

# IDs and row hashes are numeric and hex strings, which Snappy barely compresses but Zstandard halves in size.
_CODEC = "zstd"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


class _View(NamedTuple):
    schema: str
    name: str
    query: str


class StoredTable:
    """A versioned Parquet table, optionally partitioned by one column of dates, numbers or path-safe strings.

    Each commit can include `progress` metadata, such as the last micro-batch applied. It is committed
    atomically with the data, so a restarted job knows exactly what it has already processed.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self._location = Location(spark, path)
        self.path = str(self._location)
        self._last_seen = _Version()
        self._own_writes: set[str] = set()
        self._shown: dict[_View, int] = {}

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._current().number > 0

    def schema(self) -> StructType:
        """Return the table's current schema."""
        return StructType.fromJson(self._existing().schema)

    def stored_partition_column(self) -> str | None:
        """Infer the partition column from the current directories, for callers without the table definition."""
        return next(
            (
                folder.split("/")[1].split("=")[0]
                for folder in self._current().folders
                if "/" in folder
            ),
            None,
        )

    def partitions(self) -> list[str]:
        """Return the values of non-empty partitions as strings, or the write IDs if the table is unpartitioned."""
        return sorted(set(map(_parse_partition_value, self._current().folders)))

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata committed so far."""
        return self._current().progress

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits do not affect the result."""
        version = self._existing()
        schema = StructType.fromJson(version.schema)
        folders = (
            version.folders
            if partitions is None
            else _get_partition_folders(version, partitions)
        )
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(_with_write_id(schema)).option(
            "basePath", self.path
        )
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return df.selectExpr(*map(quoted_name, schema.names))

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._save(_Version(1, schema.toNullable().jsonValue()))

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        """Append `df`, creating the table if it does not exist."""
        self.replace((), df, progress)

    def overwrite(self, df: DataFrame, progress: Progress = None) -> None:
        """Create the table, or overwrite its data, schema and progress metadata."""
        self._write(df, self._current().number + 1, [], dict(progress or {}))

    def replace(
        self, partitions: Iterable[object], df: DataFrame, progress: Progress = None
    ) -> None:
        """Atomically remove the given partitions and append `df`, whose rows may belong to any partition."""
        version = self._current()
        if version.number:
            df = _conform_to_schema(df, StructType.fromJson(version.schema))
        retained_folders = sorted(
            set(version.folders) - set(_get_partition_folders(version, partitions))
        )
        self._write(
            df,
            version.number + 1,
            retained_folders,
            {**version.progress, **(progress or {})},
        )

    def compact(self, partitions: Iterable[object] | None = None) -> None:
        """Compact small files in the given partitions (all by default), typically after many small appends."""
        target_partitions = (
            self.partitions() if partitions is None else list(partitions)
        )
        self.replace(
            target_partitions,
            self.read(target_partitions).hint(
                "rebalance", *filter(None, [self.partition_by])
            ),
        )

    def publish(
        self, schema: str | None, name: str, query: str = SELECT_ALL_QUERY
    ) -> str:
        """Publish the table as the view `schema.name`, refreshed on every commit, and return its qualified name.

        The view runs `query` over an external table covering all writes, so readers switch versions
        atomically and partition pruning still applies.
        """
        view = _View(resolve_schema_name(self.spark, schema), name, query)
        if self._shown.get(view) != self._existing().number or not self._is_in_catalog(
            view
        ):
            if view not in self._views():
                (self._location / "_views").create_file(
                    f"{uuid.uuid4().hex}.json", json.dumps(view)
                )
            self._show(view)
        return table_name(self.spark, schema, name)

    def retired_folders(self) -> list[str]:
        """Return the directories the table no longer references, for a retention job to delete between loads."""
        return [f"{self.path}/{folder}" for folder in self._retired()]

    def begin_run(self) -> None:
        """Reset write tracking so that only subsequent writes through this instance belong to the current run."""
        self._own_writes.clear()

    def drop_superseded(self) -> None:
        """Delete directories that were both written and superseded during the current run."""
        if len(self._own_writes) < 2:
            return
        for folder in self._retired():
            if folder.split("/")[0] in self._own_writes:
                (self._location / folder).delete()

    def _retired(self) -> list[str]:
        active_folders = set(self._current().folders)
        active_write_folders = {folder.split("/")[0] for folder in active_folders}
        unreferenced_folders = set(self._location.children()) - active_write_folders
        for write_folder in active_write_folders - active_folders:
            unreferenced_folders |= (
                set(self._partition_folders(write_folder)) - active_folders
            )
        return [
            folder
            for folder in sorted(unreferenced_folders)
            if folder.startswith(f"{_WRITE_ID}=")
        ]

    def _views(self) -> list[_View]:
        folder = self._location / "_views"
        return [
            _View(*json.loads((folder / name).read_text()))
            for name in folder.children()
        ]

    def _is_in_catalog(self, view: _View) -> bool:
        return self.spark.catalog.tableExists(
            table_name(self.spark, view.schema, view.name)
        )

    def _show(self, view: _View) -> None:
        """Point the view at the current version. Each combination of path and schema gets its own external table."""
        version, (schema_name, view_name, query) = self._last_seen, view
        schema = StructType.fromJson(version.schema)
        layout_hash = zlib.crc32(f"{self.path} {schema.simpleString()}".encode())
        external_table = table_name(
            self.spark, schema_name, f"{view_name}_files_{layout_hash:08x}"
        )
        partition_columns = format_column_list(
            column for column in (_WRITE_ID, self.partition_by) if column
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({_with_write_id(schema).toDDL()}) USING parquet"
            f" PARTITIONED BY ({partition_columns}) LOCATION {quote_string_literal(self.path)}"
        )
        partition_specs = list(map(_build_partition_spec, version.folders))
        if partition_specs:
            partition_clauses = " ".join(
                f"PARTITION ({', '.join(spec)})" for spec in partition_specs
            )
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_clauses}"
            )
        condition = (
            " OR ".join(map(" AND ".join, partition_specs)).replace(
                f"= '{NULL_PARTITION}'", "IS NULL"
            )
            or "false"
        )
        query = query.replace(
            "{rows}",
            f"(SELECT {format_column_list(schema.names)} FROM {external_table} WHERE {condition})",
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {table_name(self.spark, schema_name, view_name)} AS {query}"
        )
        self._shown[view] = version.number

    def _write(
        self,
        df: DataFrame,
        version_number: int,
        retained_folders: list[str],
        progress: dict[str, Any],
    ) -> None:
        with self._location.new_folder(f"{_WRITE_ID}=") as write_folder:
            df.write.parquet(
                f"{self.path}/{write_folder}",
                partitionBy=self.partition_by,
                compression=_CODEC,
            )
        new_folders = (
            self._partition_folders(write_folder)
            if self.partition_by
            else [write_folder]
        )
        self._own_writes.add(write_folder)
        self._save(
            _Version(
                version_number,
                df.schema.toNullable().jsonValue(),
                retained_folders + new_folders,
                progress,
            )
        )
        for view in filter(self._is_in_catalog, self._views()):
            self._show(view)

    def _partition_folders(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in (self._location / write_folder).children()
        ]

    def _save(self, version: _Version) -> None:
        (self._location / "_versions").create_file(
            f"{version.number}.json", json.dumps(asdict(version))
        )
        self._last_seen = version

    def _current(self) -> _Version:
        # Version numbers are contiguous, so an exponential search finds the latest without listing the directory.
        version_number, step = self._last_seen.number, 1
        while step:
            if (self._location / f"_versions/{version_number + step}.json").is_file():
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number > self._last_seen.number:
            self._last_seen = _Version(
                **json.loads(
                    (self._location / f"_versions/{version_number}.json").read_text()
                )
            )
        return self._last_seen

    def _existing(self) -> _Version:
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"no table at {self.path}")
        return version


def _parse_partition_value(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


def _build_partition_spec(folder: str) -> list[str]:
    return [
        f"{quoted_name(key)} = {quote_string_literal(value)}"
        for key, value in (part.split("=") for part in folder.split("/"))
    ]


def _get_partition_folders(
    version: _Version, partitions: Iterable[object]
) -> list[str]:
    partition_values = {
        NULL_PARTITION if value is None else str(value) for value in partitions
    }
    return [
        folder
        for folder in version.folders
        if _parse_partition_value(folder) in partition_values
    ]


def _with_write_id(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_WRITE_ID, StringType())])


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match `schema`, rejecting name or type mismatches that would corrupt the table."""
    expected_types = {column.name: column.dataType.simpleString() for column in schema}
    if dict(df.dtypes) != expected_types:
        raise ValueError(
            f"the table has columns {expected_types}, the new rows have {dict(df.dtypes)}"
        )
    return df.selectExpr(*map(quoted_name, expected_types))
