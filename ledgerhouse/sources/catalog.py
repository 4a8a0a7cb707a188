"""Catalog naming helpers and external table registration for files managed outside the library."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from ledgerhouse.functions.quoting import quoted_name, quote_string_literal
from ledgerhouse.session import new_scratch_path
from ledgerhouse.sources.feeds import BRONZE_FEEDS, MESSAGES, Sources
from ledgerhouse.sources.files import Location


@dataclass(frozen=True)
class ExternalSource:
    """An external table definition. A source without a location is for documentation only."""

    name: str
    schema: StructType
    location: str | None = None
    file_format: str = "parquet"


def resolve_schema_name(spark: SparkSession, schema: str | None) -> str:
    """Return the trimmed `schema` or `catalog.schema` name, defaulting to the session's current schema."""
    return (schema or "").strip() or spark.catalog.currentDatabase()


def table_name(spark: SparkSession, schema: str | None, table: str) -> str:
    """Return the qualified table name, quoted for use in SQL."""
    return f"{_quoted_schema(spark, schema)}.{quoted_name(table)}"


def _quoted_schema(spark: SparkSession, schema: str | None) -> str:
    return ".".join(map(quoted_name, resolve_schema_name(spark, schema).split(".")))


def create_schema(
    spark: SparkSession, schema: str | None, location: str | None = None
) -> None:
    """Create the schema if it does not exist."""
    quoted_schema = _quoted_schema(spark, schema)
    if not spark.catalog.databaseExists(quoted_schema):
        location_clause = (
            f"LOCATION {quote_string_literal(str(Location(spark, location)))}"
            if location
            else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted_schema} {location_clause}")


def register_external(
    spark: SparkSession,
    sources: Iterable[ExternalSource],
    schema: str | None = None,
    only: str | None = None,
) -> dict[str, str]:
    """Drop and recreate an external table for each source with a location, or just the source named by `only`.

    Recreating syncs the catalog with the source definition without modifying the data files.
    Returns a mapping of source name to qualified table name.
    """
    selected_sources = [source for source in sources if only in (None, source.name)]
    if only is not None and not selected_sources:
        raise ValueError(f"no source is called {only!r}")
    create_schema(spark, schema)
    return {
        source.name: _register_table(spark, source, schema)
        for source in selected_sources
        if source.location
    }


def unregister(spark: SparkSession, qualified_name: str) -> None:
    """Drop a view or external table if it exists, leaving the data files in place."""
    if spark.catalog.tableExists(qualified_name):
        object_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
            spark.catalog.getTable(qualified_name).tableType
        )
        if object_type is None:
            raise ValueError(
                f"{qualified_name} is not an external table; dropping it could delete data"
            )
        spark.sql(f"DROP {object_type} {qualified_name}")


def _register_table(
    spark: SparkSession, source: ExternalSource, schema: str | None
) -> str:
    qualified_name = table_name(spark, schema, source.name)
    unregister(spark, qualified_name)
    # Qualify the path, since the catalog resolves relative paths against the schema's location.
    spark.catalog.createTable(
        qualified_name,
        str(Location(spark, source.location)),
        source.file_format,
        source.schema,
    )
    return qualified_name


def get_bronze_sources(sources: Sources) -> list[ExternalSource]:
    """Return definitions for the four bronze feeds, plus a documentation-only one for the JSON messages."""
    feed_sources = [
        ExternalSource(feed.name, feed.schema, feed.location(sources))
        for feed in BRONZE_FEEDS
    ]
    return [*feed_sources, ExternalSource(MESSAGES.name, MESSAGES.schema)]


def describe_columns(df: DataFrame, table_label: str) -> DataFrame:
    """Return one row per column with its position, data type, total row count and non-null count."""
    column_stats = [
        struct(
            lit(table_label).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count(field.name).alias("non_null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def register_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the bronze tables in a scratch schema, re-register them, and return their column statistics."""
    scratch_path = new_scratch_path(spark)
    schema = scratch_path.rsplit("/", 1)[1]
    create_schema(spark, schema, scratch_path)
    register_external(spark, get_bronze_sources(data_dir), schema)
    tables = register_external(spark, get_bronze_sources(data_dir), schema)
    return reduce(
        DataFrame.union,
        [describe_columns(spark.table(name), feed) for feed, name in tables.items()],
    )
