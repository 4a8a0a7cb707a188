"""Key-based merges into stored tables. Write volume scales with the size of the change, not of the table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerhouse.functions.quoting import format_column_list, quoted_name
from ledgerhouse.operators.skew import broadcast_if_small, null_safe_join
from ledgerhouse.session import cached
from ledgerhouse.sources.table import SELECT_ALL_QUERY, Progress, StoredTable

LAYER = "layer"
RECENT = "recent"

# Recent rows are compacted into older ones once they exceed this fraction of the older row count.
MAX_RECENT_FRACTION = 1 / 8


def delete_insert(
    table: StoredTable,
    df: DataFrame,
    keys: Sequence[str],
    partitions: Iterable[object],
    progress: Progress = None,
) -> None:
    """Delete the rows in `partitions` whose full key matches a row in `df`, then insert `df`.

    Unlike an overwrite, this retains existing keys that are absent from `df`. Keys containing a null never match,
    so those rows accumulate with every reload.
    """
    affected = set(map(str, partitions)) & set(table.partitions())
    if not affected:
        table.append(df, progress)
        return
    with cached(df):
        retained = table.read(affected).join(
            df, [table.partition_by, *keys], "left_anti"
        )
        table.replace(affected, retained.unionByName(df), progress)


def append_new_rows(
    table: StoredTable, df: DataFrame, progress: Progress = None
) -> None:
    """Append the distinct rows that are not already in the table, using null-safe equality."""
    df = df.distinct()
    if not table.partitions():
        table.append(df, progress)
        return
    with cached(df):
        existing = table.read(get_affected_partitions(table, df))
        table.append(null_safe_join(df, existing, df.columns, "left_anti"), progress)


def get_affected_partitions(table: StoredTable, df: DataFrame) -> list[object]:
    """Return the partitions that the rows of `df` belong to. Without a partition column, all may be affected."""
    if table.partition_by is None:
        return [] if df.isEmpty() else table.partitions()
    return [value for (value,) in df.select(table.partition_by).distinct().collect()]


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A table with one row per key: the `greatest` values and the `summed` measures of all rows ever added.

    New rows are written to a new `LAYER` partition without reading existing ones, and layers are merged on read for
    changed keys only. Layers of similar size are compacted, so both the layer count and the number of times a row
    is rewritten are logarithmic. Null is an ordinary key value.
    """

    stored: StoredTable
    keys: Sequence[str]
    greatest: Sequence[str] = ()
    summed: Sequence[str] = ()

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        columns = [schema[name] for name in (*self.keys, *self.greatest, *self.summed)]
        self.stored.create_if_missing(StructType(columns).add(LAYER, "integer"))

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata saved by previous writes."""
        return self.stored.progress()

    def add(self, df: DataFrame, progress: Progress = None) -> None:
        """Merge `df` into the aggregates in one atomic commit."""
        self.create_if_missing(df.schema)
        with cached(self._folded(df)) as increment:
            layer_sizes, size = (
                list(self.progress().get("layer_rows", [])),
                increment.count(),
            )
            num_layers = len(layer_sizes)
            while layer_sizes and size >= MAX_RECENT_FRACTION * layer_sizes[-1]:
                size += layer_sizes.pop()
            to_compact = range(len(layer_sizes), num_layers)
            layer = (
                self._folded(self.stored.read(to_compact).drop(LAYER).union(increment))
                if to_compact
                else increment
            )
            new_progress = {**(progress or {}), "layer_rows": [*layer_sizes, size]}
            # Sorted files let filters on the first key column, such as a month, skip most of a layer.
            layer = layer.withColumn(LAYER, lit(len(layer_sizes))).sortWithinPartitions(
                LAYER, self.keys[0]
            )
            self.stored.replace(to_compact, layer, new_progress)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self.stored.read()
        if len(self.stored.partitions()) < 2:
            return df.drop(LAYER)
        return df.sparkSession.sql(self._resolved(), rows=df)

    def publish(self, schema: str | None, name: str) -> str:
        """Register a catalog view of the current row for each key, and return its qualified name."""
        return self.stored.publish(schema, name, self._resolved())

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(self._fold("{rows}"), rows=df)

    # The aggregation and merge-on-read logic is written in SQL because the catalog stores it as a view.
    def _fold(self, source: str) -> str:
        keys = format_column_list(self.keys)
        schema = self.stored.schema()
        aggregates = (
            [f"max(struct({format_column_list(self.greatest)})) AS _greatest"]
            if self.greatest
            else []
        )
        sum_types = {
            quoted_name(name): schema[name].dataType.simpleString()
            for name in self.summed
        }
        aggregates += [
            f"CAST(sum({name}) AS {data_type}) AS {name}"
            for name, data_type in sum_types.items()
        ]
        columns = [keys, *(["_greatest.*"] if self.greatest else []), *sum_types]
        return f"SELECT {', '.join(columns)} FROM (SELECT {keys}, {', '.join(aggregates)} FROM {source} GROUP BY {keys})"

    def _resolved(self) -> str:
        changed_keys = f"(SELECT DISTINCT {format_column_list(self.keys)} FROM {{rows}} WHERE {LAYER} > 0) AS recent"
        join_clause = f"{changed_keys} ON {_build_join_condition(self.keys)}"
        unchanged_query = f"SELECT * EXCEPT ({LAYER}) FROM {{rows}} AS stored LEFT ANTI JOIN {join_clause}"
        return f"{unchanged_query} UNION ALL {self._fold(f'{{rows}} AS stored LEFT SEMI JOIN {join_clause}')}"


def upsert_by_key(
    table: StoredTable,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    progress: Progress = None,
) -> None:
    """Replace the existing rows of the changed keys with `combine(existing, changes)`.

    Intended for keys with multiple rows. The result is appended as a new `recent-<number>` partition. Superseded rows
    stay in place and are filtered out by `read_current_rows`. All other partition names must sort before the new one.
    """
    partition_name = f"{RECENT}-{len(get_recent_partitions(table)) + 1:06d}"
    changed_keys = broadcast_if_small(changes.select(*keys).distinct())
    existing = read_current_rows(table, keys).join(
        changed_keys, list(keys), "left_semi"
    )
    table.append(
        combine(existing, changes)
        .withColumn(table.partition_by, lit(partition_name))
        .to(table.schema()),
        progress,
    )


def get_recent_partitions(table: StoredTable) -> list[str]:
    """Return the partitions added by `upsert_by_key`."""
    return [name for name in table.partitions() if name.startswith(RECENT)]


def read_current_rows(
    table: StoredTable, keys: Sequence[str], partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read the rows not superseded by `upsert_by_key` from `partitions` (default: all) plus the recent partitions."""
    recent_partitions = get_recent_partitions(table)
    df = table.read(None if partitions is None else [*partitions, *recent_partitions])
    return (
        table.spark.sql(build_current_rows_query(table, keys), rows=df)
        if recent_partitions
        else df
    )


def build_current_rows_query(table: StoredTable, keys: Sequence[str]) -> str:
    """Build the SQL query for `read_current_rows`, which can be published as a view."""
    partition_col = quoted_name(table.partition_by)
    latest = f"SELECT {format_column_list(keys)}, max({partition_col}) AS latest FROM {{rows}} WHERE {partition_col} > '{RECENT}'"
    is_superseded = f"{_build_join_condition(keys)} AND stored.{partition_col} < latest"
    return f"{SELECT_ALL_QUERY} AS stored LEFT ANTI JOIN ({latest} GROUP BY ALL) AS recent ON {is_superseded}"


def _build_join_condition(keys: Sequence[str]) -> str:
    return " AND ".join(
        f"stored.{key} <=> recent.{key}" for key in map(quoted_name, keys)
    )
