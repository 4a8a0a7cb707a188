"""The bronze layer: one table per feed, combining its Parquet source files with the rows landed from JSON."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from ledgerhouse.functions.dates import truncate_to_month
from ledgerhouse.functions.quoting import format_column_list
from ledgerhouse.plans.warehouse import BRONZE, Warehouse
from ledgerhouse.session import run_in_parallel
from ledgerhouse.sizing import bounded_tasks
from ledgerhouse.sources.catalog import (
    get_bronze_sources,
    register_external,
    table_name,
    unregister,
)
from ledgerhouse.sources.feeds import BRONZE_FEEDS, Feed, Sources
from ledgerhouse.sources.table import StoredTable


def land_json(
    warehouse: Warehouse, lines_df: DataFrame, reset_bookmark: bool = False
) -> DataFrame:
    """Ingest new files from the `lines_df` stream, publish the landed rows, and return the counts per feed."""
    landing_zone = warehouse.landing_zone()
    counts_df = landing_zone.land(lines_df, reset_bookmark)
    landing_zone.current().publish(warehouse.schema_of(BRONZE))
    return counts_df


def copy_deliveries(warehouse: Warehouse, sources: Sources) -> None:
    """Copy the Parquet source files into the warehouse. From then on, bronze reads this managed copy instead.

    Source files are never modified, so rows can only be erased from a copy.
    """

    def copy_feed(feed: Feed) -> None:
        df = feed.read(warehouse.spark, sources).withColumn(
            "record_month", truncate_to_month("record_date")
        )
        _get_managed_copy(warehouse, feed).overwrite(df)

    with bounded_tasks(warehouse.spark):
        run_in_parallel(warehouse.spark, copy_feed, BRONZE_FEEDS)


def register_bronze(
    warehouse: Warehouse, sources: Sources, feed_name: str | None = None
) -> dict[str, str]:
    """Drop and recreate the bronze table for every feed, or only for `feed_name`. Return the table names by feed.

    Each is a view that unions `<feed>_delivered`, an external table over the source files, with `<feed>_landed`.
    Rows that land later are visible without registering again.
    """
    spark = warehouse.spark
    schema = warehouse.schema_of(BRONZE)
    landed = warehouse.landing_zone().current()
    external_sources = {
        source.name: replace(source, name=f"{source.name}_delivered")
        for source in get_bronze_sources(sources)
    }
    if feed_name not in (None, *external_sources):
        raise ValueError(f"no source is called {feed_name!r}")

    def register_feed(feed: Feed) -> str:
        if (managed_copy := _get_managed_copy(warehouse, feed)).exists():
            source_table = managed_copy.publish(schema, f"{feed.name}_copied")
        else:
            [source_table] = register_external(
                spark, [external_sources[feed.name]], schema
            ).values()
        landed_table = table_name(spark, schema, f"{feed.name}_landed")
        if landed is None:
            spark.sql(
                f"CREATE OR REPLACE VIEW {landed_table} AS SELECT * FROM {source_table} WHERE false"
            )
        else:
            landed.tables[feed].publish(schema, f"{feed.name}_landed")
        name = get_bronze_table_name(warehouse, feed)
        columns = format_column_list(feed.columns)
        unregister(spark, name)
        spark.sql(
            f"CREATE VIEW {name} AS SELECT {columns} FROM {source_table} UNION ALL SELECT {columns} FROM {landed_table}"
        )
        return name

    feeds = [feed for feed in BRONZE_FEEDS if feed_name in (None, feed.name)]
    return {
        feed.name: name
        for feed, name in zip(feeds, run_in_parallel(spark, register_feed, feeds))
    }


def get_bronze_table_name(warehouse: Warehouse, feed: Feed) -> str:
    """Return the qualified name that `register_bronze` uses for the feed."""
    return table_name(warehouse.spark, warehouse.schema_of(BRONZE), feed.name)


def read_bronze(warehouse: Warehouse, feed: Feed, sources: Sources) -> DataFrame:
    """Read the feed's bronze data, including duplicates. The table does not need to be registered."""
    source_dfs = (
        []
        if _get_managed_copy(warehouse, feed).exists()
        else [feed.read(warehouse.spark, sources)]
    )
    return reduce(
        DataFrame.unionByName, source_dfs + read_managed_bronze(warehouse, feed)
    )


def read_managed_bronze(warehouse: Warehouse, feed: Feed) -> list[DataFrame]:
    """Read the feed's bronze data stored in the warehouse: the managed copy and the landed rows, if they exist."""
    landed = warehouse.landing_zone().current()
    tables = [
        _get_managed_copy(warehouse, feed),
        *([landed.tables[feed]] if landed else []),
    ]
    return [table.read().select(*feed.columns) for table in tables if table.exists()]


def _get_managed_copy(warehouse: Warehouse, feed: Feed) -> StoredTable:
    return warehouse.table(BRONZE, feed.name, "record_month")
