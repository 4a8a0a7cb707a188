"""Exactly-once ingestion of JSON files into typed bronze Parquet tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from ledgerhouse.functions.casts import try_date, try_double
from ledgerhouse.functions.json_fields import scalar_text, with_json_fields
from ledgerhouse.operators.skew import broadcast_if_small
from ledgerhouse.session import cached, run_in_parallel
from ledgerhouse.sources.feeds import BRONZE_FEEDS, STREAM_OPTIONS, Feed
from ledgerhouse.sources.files import Location
from ledgerhouse.sources.table import StoredTable
from ledgerhouse.streaming.batches import MicroBatch, last_batch, start_micro_batches

_LINEAGE_COLUMNS = ("file_name", "line_no", "feed", "batch_no")
_LINEAGE_SCHEMA = "file_name string, line_no bigint, feed string, batch_no bigint"
_CAUGHT_UP_MARKER = "_caught_up"


def stream_json_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of all files under `<input_dir>/<feed>/` or `<input_dir>/feed=<feed>/`.

    Lines are read as text so that malformed records can be quarantined unchanged.
    """
    # The file URI is URL-encoded, but "+" is literal and must not be decoded as a space.
    file_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    path = regexp_replace(file_uri, "^[^/]*(//[^/]*)?", "")
    file_name = substr(
        path, lit(len(Location(spark, input_dir).absolute_path().rstrip("/")) + 2)
    )
    lines_df = spark.readStream.options(
        recursiveFileLookup="true", **STREAM_OPTIONS
    ).text(input_dir)
    return lines_df.select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        regexp_extract(file_name, "^(?:feed=)?([^/]*)/", 1).alias("feed"),
        col("value").alias("json_payload"),
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a per-file `line_no` to lines still in read order, even when a file is split across tasks.

    Each task counts the lines in its own file split, so only those counts are shuffled.
    """
    split_keys = ["file_name", "split_start"]
    indexed_df = lines_df.withColumn("_serial", monotonically_increasing_id())
    splits_df = indexed_df.groupBy(*split_keys).agg(
        count("*").alias("_lines"), F.max("_serial").alias("_last_serial")
    )
    last_line = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = broadcast_if_small(
        splits_df.select(*split_keys, (last_line - col("_last_serial")).alias("_shift"))
    )
    line_no = (col("_serial") + col("_shift")).alias("line_no")
    return indexed_df.join(offsets_df, split_keys).select(
        "file_name", line_no, "feed", "json_payload"
    )


def extract_typed_value(field: StructField) -> Column:
    """Extract `field` from the parsed `fields` column, casting dates and doubles to their declared type."""
    text = scalar_text(col("fields")[field.name])
    if isinstance(field.dataType, DateType):
        return try_date(text)
    return try_double(text) if isinstance(field.dataType, DoubleType) else text


class LandedFeeds:
    """A directory containing one table per feed, a quarantine table and the ingestion checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_factory: Callable[[str], StoredTable],
    ):
        self.spark = spark
        self.bookmark = f"{folder}/bookmark"
        self.tables = {
            feed: table_factory(f"{folder}/{feed.name}") for feed in BRONZE_FEEDS
        }
        self.set_aside = table_factory(f"{folder}/set_aside")

    def rows(self) -> DataFrame:
        """Union all feed tables by column name, filling missing columns with nulls."""
        feed_dfs = [table.read().drop("batch_no") for table in self.tables.values()]
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            feed_dfs,
        )
        return union_df.select(
            *dict.fromkeys(
                ["file_name", "line_no", "feed", "record_date", *union_df.columns]
            )
        )

    def publish(self, schema: str | None) -> None:
        """Publish each feed table to the catalog as `<feed>_landed`."""
        run_in_parallel(
            self.spark,
            lambda feed: self.tables[feed].publish(schema, f"{feed.name}_landed"),
            BRONZE_FEEDS,
        )

    def land(self, lines_df: DataFrame) -> DataFrame:
        """Ingest the files in the `lines_df` stream that are not yet recorded in the checkpoint.

        Lines that are not JSON objects or belong to an unknown feed are quarantined unchanged.
        Returns per-feed counts: `lines_read` and `rows_written` for this run, and the cumulative `rows_total`.
        """
        lineage_schema = StructType.fromDDL(_LINEAGE_SCHEMA)
        for feed, table in self.tables.items():
            table.create_if_missing(StructType([*lineage_schema, *feed.schema]))
        self.set_aside.create_if_missing(
            lineage_schema.add("reason", "string").add("json_payload", "string")
        )
        previous_batch_id = min(map(last_batch, self.tables.values()))
        start_micro_batches(
            lines_df, self.bookmark, self._land_batch
        ).awaitTermination()
        return self._report(previous_batch_id)

    def _land_batch(self, batch: MicroBatch) -> None:
        lines_df = (
            batch.rows
            if "line_no" in batch.rows.columns
            else with_line_numbers(batch.rows)
        )
        is_known_feed = (
            col("feed").isin([feed.name for feed in BRONZE_FEEDS]).eqNullSafe(True)
        )
        reason = when(~is_known_feed, "unknown_feed").when(
            col("fields").isNull(), "not_a_json_object"
        )
        is_rejected = col("reason").isNotNull()
        parsed_df = (
            with_json_fields(lines_df)
            .withColumns(
                {"batch_no": lit(batch.number).cast("bigint"), "reason": reason}
            )
            .withColumn("json_payload", when(is_rejected, col("json_payload")))
        )

        def write_feed(feed: Feed) -> None:
            feed_df = parsed_df.filter(~is_rejected & (col("feed") == feed.name))
            typed_columns = [
                extract_typed_value(field).alias(field.name) for field in feed.schema
            ]
            batch.append_once(
                self.tables[feed], feed_df.select(*_LINEAGE_COLUMNS, *typed_columns)
            )

        with cached(parsed_df):
            # This first write materializes the cache, so the parallel writes do not each re-parse the batch.
            batch.append_once(
                self.set_aside,
                parsed_df.filter(is_rejected).select(
                    *_LINEAGE_COLUMNS, "reason", "json_payload"
                ),
            )
            run_in_parallel(self.spark, write_feed, BRONZE_FEEDS)

    def _report(self, previous_batch_id: int) -> DataFrame:
        table_dfs = [
            table.read().select(
                "feed", "batch_no", lit(table is not self.set_aside).alias("landed")
            )
            for table in (self.set_aside, *self.tables.values())
        ]
        lines_df = reduce(DataFrame.union, table_dfs)
        is_current_run = col("batch_no") > previous_batch_id
        return lines_df.groupBy("feed").agg(
            count_if(is_current_run).alias("lines_read"),
            count_if(is_current_run & col("landed")).alias("rows_written"),
            count_if("landed").alias("rows_total"),
        )


class LandingZone:
    """Numbered generations of `LandedFeeds`. A checkpoint reset starts a new generation without deleting data.

    Readers switch to a generation only once it has caught up, so an interrupted reset never exposes partial data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_factory: Callable[[str], StoredTable] | None = None,
    ):
        self.spark = spark
        self._location = Location(spark, folder)
        self._table_at = table_factory or partial(StoredTable, spark)

    def current(self) -> LandedFeeds | None:
        """Return the latest generation that has caught up, or None if no run has completed."""
        ready_generations = list(filter(_has_caught_up, self._generations()))
        return (
            LandedFeeds(self.spark, str(ready_generations[-1]), self._table_at)
            if ready_generations
            else None
        )

    def land(self, lines_df: DataFrame, reset_bookmark: bool = False) -> DataFrame:
        """Ingest new files from `lines_df`, or all files after a reset, and return per-feed counts.

        `lines_df` must come from `stream_json_files` or stream a table of lines that has a `line_no` column.
        """
        generations = self._generations()
        if reset_bookmark or not generations:
            latest_number = (
                int(str(generations[-1]).rsplit("-", 1)[1]) if generations else 0
            )
            generations.append(self._location / f"generation-{latest_number + 1:06d}")
        counts_df = LandedFeeds(self.spark, str(generations[-1]), self._table_at).land(
            lines_df
        )
        if not _has_caught_up(generations[-1]):
            generations[-1].create_file(_CAUGHT_UP_MARKER, "")
        return counts_df

    def retired_folders(self) -> list[str]:
        """Return the paths of generations older than the current one."""
        generations = self._generations()
        current_index = max(
            (
                i
                for i, generation in enumerate(generations)
                if _has_caught_up(generation)
            ),
            default=0,
        )
        return [str(generation) for generation in generations[:current_index]]

    def _generations(self) -> list[Location]:
        return [
            self._location / name
            for name in self._location.children()
            if name.startswith("generation-")
        ]


def _has_caught_up(generation: Location) -> bool:
    return (generation / _CAUGHT_UP_MARKER).is_file()
