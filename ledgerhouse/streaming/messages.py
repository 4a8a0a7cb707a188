"""Streaming jobs for JSON transaction messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from ledgerhouse.functions.banking import sum_or_zero
from ledgerhouse.functions.dates import truncate_to_month
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators.merge import (
    LAYER,
    IncrementalAggregateTable,
    append_new_rows,
)
from ledgerhouse.operators.skew import broadcast_if_small, lookup_join
from ledgerhouse.plans.staging import (
    STAGED_COLUMNS,
    is_non_empty,
    landing_day,
    parse_for_merging,
    parse_messages,
)
from ledgerhouse.plans.warehouse import GOLD, SILVER, Warehouse
from ledgerhouse.session import cached
from ledgerhouse.sources.feeds import MESSAGES, TRANSACTIONS
from ledgerhouse.streaming.batches import MicroBatch
from ledgerhouse.streaming.jobs import StreamJob

DAYS_UNTIL_LATE = 7
CONFIRMATION_DAYS = 3


class MessageDeduplicator(StreamJob):
    """Deduplicates messages into a staging table, regardless of how late a duplicate arrives.

    Duplicates share a posting date, so the lookup only scans that month's partition.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw_df: DataFrame,
        name: str = "stg_transactions_distinct",
    ):
        parsed_df = parse_for_merging(raw_df).withColumn(
            "posted_month", truncate_to_month("transaction_date")
        )
        super().__init__(
            warehouse,
            SILVER,
            name,
            parsed_df,
            warehouse.table(SILVER, name, "posted_month"),
        )
        self.set_aside = warehouse.table(SILVER, f"{name}_set_aside")
        self.table.create_if_missing(
            parsed_df.select(*STAGED_COLUMNS, "posted_month").schema
        )

    def apply(self, batch: MicroBatch) -> None:
        with cached(batch.rows) as parsed_df:
            batch.append_once(
                self.set_aside,
                parsed_df.filter(~is_non_empty("transaction_id")).select(
                    *MESSAGES.columns
                ),
            )
            if batch.is_new_to(self.table):
                staged_df = parsed_df.filter(is_non_empty("transaction_id")).select(
                    *STAGED_COLUMNS, "posted_month"
                )
                append_new_rows(self.table, staged_df, batch.progress)


def is_late() -> Column:
    """Return whether a message landed after the cutoff for its posting date. Depends only on the row's own values."""
    return datediff(landing_day(), "transaction_date") > DAYS_UNTIL_LATE


def daily_totals(messages_df: DataFrame) -> DataFrame:
    """Compute counts and exact sums of parsed messages per posting date and type, split into on-time and late."""
    measures = []
    for prefix, condition in (("on_time", ~is_late()), ("late", is_late())):
        measures.append(count_if(condition).alias(f"{prefix}_count"))
        measures.append(
            sum_or_zero(when(condition, col("amount"))).alias(f"{prefix}_amount")
        )
    return messages_df.groupBy("transaction_date", "transaction_type").agg(*measures)


class DailyTotals(StreamJob):
    """Incrementally maintains the `daily_totals` aggregates and writes late messages to a separate table."""

    def __init__(
        self, warehouse: Warehouse, raw_df: DataFrame, name: str = "daily_totals"
    ):
        parsed_df = parse_messages(raw_df).select(*MESSAGES.columns, *STAGED_COLUMNS)
        totals_df = daily_totals(parsed_df)
        table = IncrementalAggregateTable(
            warehouse.table(GOLD, name, LAYER),
            totals_df.columns[:2],
            summed=totals_df.columns[2:],
        )
        table.create_if_missing(totals_df.schema)
        super().__init__(warehouse, GOLD, name, parsed_df, table)
        self.late = warehouse.table(SILVER, "late_messages")

    def apply(self, batch: MicroBatch) -> None:
        with cached(
            batch.rows.withColumn("json_payload", when(is_late(), col("json_payload")))
        ) as parsed_df:
            batch.append_once(self.late, parsed_df.filter(is_late()))
            batch.add_once(
                self.table,
                daily_totals(parsed_df.filter(col("transaction_date").isNotNull())),
            )


class FeedMatcher(StreamJob):
    """Tracks, for each message, how many typed deliveries of its transaction arrived within three days of it.

    Either side can arrive first, with unbounded delay, so the IDs and dates of both are stored, partitioned by week.
    Each micro-batch recomputes matches only for its own IDs, reading only the weeks around its dates.
    Confirmation counts never decrease, so the maximum is the current count.
    """

    _SCHEMA = "file_name string, line_no bigint, transaction_id string, confirmations bigint, confirmed_on date"

    def __init__(
        self,
        warehouse: Warehouse,
        raw_df: DataFrame,
        deliveries_df: DataFrame,
        name: str = "feed_matches",
    ):
        messages_df = parse_messages(raw_df).filter(is_non_empty("transaction_id"))
        messages_df = messages_df.select(
            "file_name", "line_no", "transaction_id", landing_day().alias("day")
        )
        valid_deliveries_df = deliveries_df.filter(
            all_not_null("tran_id", "record_date")
        )
        valid_deliveries_df = valid_deliveries_df.select(
            col("tran_id").alias("transaction_id"), col("record_date").alias("day")
        )
        combined_df = messages_df.withColumn("is_message", lit(True)).unionByName(
            valid_deliveries_df.withColumn("is_message", lit(False)),
            allowMissingColumns=True,
        )
        schema = StructType.fromDDL(self._SCHEMA)
        table = IncrementalAggregateTable(
            warehouse.table(SILVER, name, LAYER),
            schema.names[:2],
            greatest=schema.names[2:],
        )
        table.create_if_missing(schema)
        super().__init__(warehouse, SILVER, name, combined_df, table)
        self.seen = warehouse.table(SILVER, f"{name}_seen", "week")

    def apply(self, batch: MicroBatch) -> None:
        if not batch.is_new_to(self.table):
            return
        with cached(batch.rows) as batch_df:
            batch.append_once(
                self.seen,
                batch_df.withColumn("week", _week_number(0)).hint("rebalance", "week"),
            )
            # Double the window: a delivery matches messages up to three days away, and their other deliveries
            # can be up to three days beyond that.
            candidate_weeks = explode(
                array(
                    *[
                        _week_number(2 * CONFIRMATION_DAYS * direction)
                        for direction in (-1, 0, 1)
                    ]
                )
            )
            weeks = [
                week
                for (week,) in batch_df.select(candidate_weeks).distinct().collect()
            ]
            ids_df = broadcast_if_small(
                batch_df.select("transaction_id").distinct(), batch_df.count()
            )
            with cached(
                self.seen.read(weeks).join(ids_df, "transaction_id", "left_semi")
            ) as candidates_df:
                messages_df = candidates_df.filter("is_message").withColumn(
                    "landed_month", truncate_to_month("day")
                )
                self.table.add(
                    with_confirmations(
                        messages_df, candidates_df.filter("NOT is_message")
                    ),
                    batch.progress,
                )


def _week_number(offset_days: int) -> Column:
    """Return the number of whole weeks from the Unix epoch to `day` plus `offset_days`."""
    return floor((unix_date("day") + offset_days) / 7).cast("int")


def with_confirmations(messages_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Add `confirmations` and `confirmed_on` to the messages. Both inputs need `transaction_id` and `day` columns.

    Deliveries are pre-aggregated to one row per ID and candidate `landed_month`, holding at most 37 daily
    counts. Each message therefore joins at most one row, so duplicate IDs on either side cause no fan-out.
    """
    daily_df = (
        deliveries_df.groupBy("transaction_id", "day")
        .count()
        .withColumn("landed_month", _explode_candidate_months())
    )
    join_keys = ["transaction_id", "landed_month"]
    monthly_df = daily_df.groupBy(*join_keys).agg(
        collect_list(struct("day", "count")).alias("delivered")
    )
    counts_in_window = F.filter(
        "delivered",
        lambda entry: F.abs(datediff(entry["day"], "day")) <= CONFIRMATION_DAYS,
    )
    total = aggregate(
        "near.count", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    joined_df = lookup_join(messages_df, monthly_df, join_keys).withColumn(
        "near", counts_in_window
    )
    return joined_df.select(
        *messages_df.columns,
        zeroifnull(total).alias("confirmations"),
        array_min("near.day").alias("confirmed_on"),
    )


def _explode_candidate_months() -> Column:
    boundary_months = [
        truncate_to_month(date_add("day", offset))
        for offset in (-CONFIRMATION_DAYS, CONFIRMATION_DAYS)
    ]
    return explode(array_distinct(array(*boundary_months)))


def stream_stg_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream messages into a staging table, dropping duplicates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = MessageDeduplicator(warehouse, MESSAGES.stream(spark, data_dir))
    return job.catch_up().select(*STAGED_COLUMNS)


def stream_daily_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream messages into totals per posting date, writing late messages to a separate table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return DailyTotals(warehouse, MESSAGES.stream(spark, data_dir)).catch_up()


def stream_feed_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the message stream with the typed feed and return each message's confirmations."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = FeedMatcher(
        warehouse,
        MESSAGES.stream(spark, data_dir),
        TRANSACTIONS.stream(spark, data_dir),
    )
    return job.catch_up()
