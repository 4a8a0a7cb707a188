"""The four monthly tables: month-end master data snapshots and transaction totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgerhouse.defaults import LAST_MONTH, YEAR, YEAR_END
from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    ONE_DAY,
    in_dates,
    between_dates,
    date_lit,
    month_end,
    truncate_to_month,
    month_start,
    month_starts_in_year,
)
from ledgerhouse.operators import scd2
from ledgerhouse.operators.merge import delete_insert
from ledgerhouse.operators.snapshots import SnapshotCalendar
from ledgerhouse.plans.history_table import (
    BRIDGE_CUST_ACCT,
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    FACT_TRANSACTIONS,
    HistoryDefinition,
)
from ledgerhouse.plans.warehouse import GOLD, Warehouse
from ledgerhouse.session import utc_now
from ledgerhouse.sources.feeds import LINKS, TRANSACTIONS
from ledgerhouse.sources.table import StoredTable


@dataclass(frozen=True)
class MonthlyTable:
    """A table of month-end snapshots derived from a history table."""

    name: str
    history: HistoryDefinition
    keys: tuple[str, ...]

    def from_history(
        self, df: DataFrame, business_dates: Sequence[date], corrected: bool = False
    ) -> DataFrame:
        """Compute the month-end snapshots for `business_dates` in a single pass over the history.

        By default, versions that end on the last day of the month or were later deleted are excluded.
        Set `corrected` to include them.
        """
        snapshots_df = scd2.as_of_month_ends(
            df, business_dates, inclusive_end=corrected, include_deleted=corrected
        )
        return snapshots_df.select(
            MONTH_PARTITION_COLUMN, *self.history.spec.source_columns
        ).drop("record_date")

    def from_feed(
        self, spark: SparkSession, data_dir: str, business_dates: Sequence[date]
    ) -> DataFrame:
        """Compute the month-end snapshots from an initial load of the feed, without storing the history.

        Rows dated after the first day of the following month are skipped, as they cannot affect the month-end state.
        """
        within_cutoff = col("record_date") <= date_lit(
            month_end(max(business_dates)) + ONE_DAY
        )
        source_df = self.history.feed.read(spark, data_dir).filter(within_cutoff)
        return self.from_history(
            scd2.initial_load(source_df, self.history.spec, utc_now()), business_dates
        )

    def table(self, warehouse: Warehouse) -> StoredTable:
        """Return the stored table, partitioned by month."""
        return warehouse.table(GOLD, self.name, MONTH_PARTITION_COLUMN)

    def load(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        business_dates: Sequence[date],
        run_time: datetime | None = None,
    ) -> None:
        """Add `last_updated_at` to `df` and upsert it by month and key, leaving other rows unchanged."""
        updates_df = df.withColumn("last_updated_at", lit(run_time or utc_now()))
        loaded_dates = sorted(
            {
                day.isoformat()
                for day in (*self.loaded_months(warehouse), *business_dates)
            }
        )
        delete_insert(
            self.table(warehouse),
            updates_df,
            self.keys,
            business_dates,
            {"months": loaded_dates},
        )

    def loaded_months(self, warehouse: Warehouse) -> list[date]:
        """Return the business dates loaded so far, including those that produced no rows."""
        table = self.table(warehouse)
        return sorted(
            map(
                date.fromisoformat,
                {*table.partitions(), *table.progress().get("months", [])},
            )
        )

    def publish(self, warehouse: Warehouse) -> str:
        """Register the table in the catalog and return its qualified name. Later loads appear automatically."""
        return self.table(warehouse).publish(warehouse.schema_of(GOLD), self.name)


class MonthlyTotals(MonthlyTable):
    """The monthly table of transaction counts and sums."""

    def from_history(
        self, df: DataFrame, business_dates: Sequence[date], corrected: bool = False
    ) -> DataFrame:
        """Aggregate transactions for the months starting on `business_dates`. Mid-month dates produce no rows.

        By default, every non-deleted version is counted, so corrected transactions are double-counted.
        Set `corrected` to count only open versions.
        """
        version_filter = scd2.is_open() if corrected else col("delete_flag") == 0
        return aggregate_transactions(
            filter_by_posting_month(df.filter(version_filter), business_dates)
        )

    def from_feed(
        self, spark: SparkSession, data_dir: str, business_dates: Sequence[date]
    ) -> DataFrame:
        """Aggregate the feed directly, since an initial load keeps every source row and marks none as deleted."""
        return aggregate_transactions(
            filter_by_posting_month(
                self.history.feed.read(spark, data_dir), business_dates
            )
        )


MONTHLY_CUSTOMERS = MonthlyTable("monthly_customers", DIM_CUSTOMERS, ("cust_id",))
MONTHLY_ACCOUNTS = MonthlyTable("monthly_accounts", DIM_ACCOUNTS, ("acct_id",))
MONTHLY_LINKS = MonthlyTable(
    "monthly_cust_acct", BRIDGE_CUST_ACCT, ("cust_id", "acct_id")
)
MONTHLY_TRANSACTIONS = MonthlyTotals(
    "monthly_transactions", FACT_TRANSACTIONS, ("acct_id", "tran_type")
)

MONTHLY_MASTERS = (MONTHLY_CUSTOMERS, MONTHLY_ACCOUNTS, MONTHLY_LINKS)
MONTHLY_TABLES = (*MONTHLY_MASTERS, MONTHLY_TRANSACTIONS)

# (month, snapshot date) for three link loads: November, a preliminary December load, and a December reload.
LINK_LOADS = (
    (date(YEAR, 11, 1), date(YEAR, 11, 29)),
    (LAST_MONTH, date(YEAR, 12, 13)),
    (LAST_MONTH, YEAR_END),
)


def filter_by_posting_month(
    transactions_df: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Keep transactions posted in the months starting on `months`. The date range filter enables data skipping."""
    in_range_df = transactions_df.filter(
        between_dates("tran_date", min(months), month_end(max(months)))
    )
    return in_range_df.withColumn(
        MONTH_PARTITION_COLUMN, truncate_to_month("tran_date")
    ).filter(in_dates(MONTH_PARTITION_COLUMN, months))


def aggregate_transactions(df: DataFrame) -> DataFrame:
    """Count transaction IDs and sum amounts by posting month, account and transaction type."""
    return df.groupBy(
        truncate_to_month("tran_date").alias(MONTH_PARTITION_COLUMN),
        "acct_id",
        "tran_type",
    ).agg(
        count("tran_id").alias("total_trans_count"),
        F.sum("amount").alias("total_amount"),
    )


def monthly_customers(
    spark: SparkSession, data_dir: str, business_date: date = LAST_MONTH
) -> DataFrame:
    """Load one month-end snapshot of customers."""
    return _load_month(spark, data_dir, MONTHLY_CUSTOMERS, business_date)


def monthly_accounts(
    spark: SparkSession, data_dir: str, business_date: date = LAST_MONTH
) -> DataFrame:
    """Load one month-end snapshot of accounts."""
    return _load_month(spark, data_dir, MONTHLY_ACCOUNTS, business_date)


def monthly_cust_acct(
    spark: SparkSession, data_dir: str, business_date: date = LAST_MONTH
) -> DataFrame:
    """Load one month-end snapshot of customer-account links."""
    return _load_month(spark, data_dir, MONTHLY_LINKS, business_date)


def monthly_transactions(
    spark: SparkSession, data_dir: str, business_date: date = LAST_MONTH
) -> DataFrame:
    """Load one month's transaction count and total per account and type."""
    return _load_month(spark, data_dir, MONTHLY_TRANSACTIONS, business_date)


def monthly_accounts_backfill(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Backfill a year of account snapshots in a single write, from a replayed history that tracks deletes."""
    warehouse = Warehouse.scratch(spark)
    months = month_starts_in_year(year)
    df = DIM_ACCOUNTS.feed.read(spark, data_dir)
    df = df.filter(
        col("acct_id").isNotNull()
        & (col("record_date") <= date_lit(month_end(months[-1])))
    )
    versions_df = scd2.replay(df, DIM_ACCOUNTS.spec, SnapshotCalendar.of(df), utc_now())
    MONTHLY_ACCOUNTS.load(
        warehouse, MONTHLY_ACCOUNTS.from_history(versions_df, months), months
    )
    return _read_monthly_table(warehouse, MONTHLY_ACCOUNTS)


def monthly_transactions_restatement(
    spark: SparkSession, data_dir: str, month: date = date(YEAR, 11, 1)
) -> DataFrame:
    """Load two months from on-time transactions, then restate the second to include late-arriving ones.

    `load_no` identifies which of the three loads wrote each row in the result.
    """
    warehouse = Warehouse.scratch(spark)
    transactions_df = TRANSACTIONS.read(spark, data_dir)
    on_time_df = transactions_df.filter(
        col("record_date") <= date_lit(month_end(month))
    )
    loads = [
        (month_start(month, -1), on_time_df),
        (month, on_time_df),
        (month, transactions_df),
    ]
    for load_no, (load_month, source_df) in enumerate(loads, start=1):
        totals_df = aggregate_transactions(
            filter_by_posting_month(source_df, [load_month])
        )
        MONTHLY_TRANSACTIONS.load(
            warehouse, totals_df.withColumn("load_no", lit(load_no)), [load_month]
        )
    return _read_monthly_table(warehouse, MONTHLY_TRANSACTIONS)


def monthly_cust_acct_restatement(
    spark: SparkSession, data_dir: str, loads: Sequence[tuple[date, date]] = LINK_LOADS
) -> DataFrame:
    """Load monthly links from individual snapshots. Existing links missing from a month's reload are retained."""
    warehouse = Warehouse.scratch(spark)
    links_df = LINKS.read(spark, data_dir)
    for load_no, (month, snapshot_date) in enumerate(loads, start=1):
        keys_df = (
            links_df.filter(col("record_date") == date_lit(snapshot_date))
            .select(*LINKS.key)
            .distinct()
        )
        df = keys_df.select(
            date_lit(month).alias(MONTH_PARTITION_COLUMN),
            *LINKS.key,
            lit(load_no).alias("load_no"),
        )
        MONTHLY_LINKS.load(warehouse, df, [month])
    return _read_monthly_table(warehouse, MONTHLY_LINKS)


def _load_month(
    spark: SparkSession, data_dir: str, monthly: MonthlyTable, business_date: date
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    monthly.load(
        warehouse, monthly.from_feed(spark, data_dir, [business_date]), [business_date]
    )
    return _read_monthly_table(warehouse, monthly)


def _read_monthly_table(warehouse: Warehouse, monthly: MonthlyTable) -> DataFrame:
    return monthly.table(warehouse).read().drop("last_updated_at")
