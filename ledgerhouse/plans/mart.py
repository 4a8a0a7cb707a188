"""The customer mart: active retail accounts, debits and credits per customer and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerhouse.defaults import YEAR
from ledgerhouse.functions.banking import (
    finite_or_null,
    flow_aggregates,
    is_finite,
    sums,
)
from ledgerhouse.functions.dates import (
    MONTH_PARTITION_COLUMN,
    in_year,
    month_starts_in_year,
)
from ledgerhouse.operators.skew import skew_join
from ledgerhouse.operators.snapshots import get_month_end_snapshots
from ledgerhouse.plans.monthly import (
    MONTHLY_TABLES,
    MonthlyTable,
    aggregate_transactions,
)
from ledgerhouse.plans.transactions import read_debits_and_credits
from ledgerhouse.plans.warehouse import GOLD, VIEWS, Warehouse
from ledgerhouse.session import checkpoint, run_in_parallel
from ledgerhouse.sources.catalog import table_name
from ledgerhouse.sources.feeds import LINKS, MASTER_FEEDS

MART = "cust_agg_transactions"

_MART_COLUMNS = """
    snp_dt_mth_prtn COMMENT 'First day of the month',
    cust_id COMMENT 'The customer',
    cust_name COMMENT 'Name at the month end',
    cust_no COMMENT 'Customer number at the month end',
    total_active_accounts COMMENT 'Active retail accounts held at the month end',
    debit_trans_count COMMENT 'Debits posted to those accounts in the month',
    debit_amount COMMENT 'Sum of those debits; a joint account counts in full for each holder',
    credit_trans_count COMMENT 'Credits posted to those accounts in the month',
    credit_amount COMMENT 'Sum of those credits; a joint account counts in full for each holder'
"""

# The mart is written in SQL because the catalog stores it as a view.
#
# Totals are pre-aggregated per account before joining to links, then per customer before joining to
# customers. Adding a hash to the link join key forces a separate shuffle, which lets adaptive query
# execution split skewed accounts with many holders (see `skew_join`). Two bytes of hash are enough
# and keep the shuffle small. The month is selected from the innermost table because that is the only
# way a filter on it gets pushed down to all four tables.
_MART_QUERY = """
WITH flows AS (
    SELECT snp_dt_mth_prtn, acct_id,
           sum(total_trans_count) FILTER (WHERE tran_type = 'Debit') AS debits,
           sum(total_amount) FILTER (WHERE tran_type = 'Debit') AS debited,
           sum(total_trans_count) FILTER (WHERE tran_type = 'Credit') AS credits,
           sum(total_amount) FILTER (WHERE tran_type = 'Credit') AS credited
    FROM {monthly_transactions}
    WHERE tran_type IN ('Debit', 'Credit')
    GROUP BY snp_dt_mth_prtn, acct_id
), reported AS (
    SELECT snp_dt_mth_prtn, acct_id, xxhash64(acct_id) & 65535 AS acct_hash, debits, debited, credits, credited
    FROM {monthly_accounts} LEFT JOIN flows USING (snp_dt_mth_prtn, acct_id)
    WHERE is_actv = 'Y' AND retail_acct = 'Y'
), links AS (
    SELECT snp_dt_mth_prtn, acct_id, xxhash64(acct_id) & 65535 AS acct_hash, cust_id FROM {monthly_cust_acct}
), holdings AS (
    SELECT snp_dt_mth_prtn, cust_id, count(DISTINCT acct_id) AS accounts,
           sum(debits) AS debits, sum(debited) AS debited, sum(credits) AS credits, sum(credited) AS credited
    FROM reported JOIN links USING (acct_hash, acct_id, snp_dt_mth_prtn)
    GROUP BY snp_dt_mth_prtn, cust_id
)
SELECT snp_dt_mth_prtn, cust_id, cust_name, cust_no,
       max(accounts) AS total_active_accounts,
       coalesce(sum(debits), 0) AS debit_trans_count,
       coalesce(sum(debited), 0) AS debit_amount,
       coalesce(sum(credits), 0) AS credit_trans_count,
       coalesce(sum(credited), 0) AS credit_amount
FROM holdings JOIN {monthly_customers} USING (snp_dt_mth_prtn, cust_id)
GROUP BY snp_dt_mth_prtn, cust_id, cust_name, cust_no
"""


def build_customer_mart(
    customers: DataFrame, accounts: DataFrame, links: DataFrame, totals: DataFrame
) -> DataFrame:
    """Build the customer mart from the four monthly tables.

    Customers without an active retail account are excluded. Joint accounts are counted in full for
    each holder.
    """
    tables = {
        monthly.name: df
        for monthly, df in zip(MONTHLY_TABLES, (customers, accounts, links, totals))
    }
    return customers.sparkSession.sql(_MART_QUERY, **tables)


def publish_mart(warehouse: Warehouse) -> str:
    """Create the mart as a view over the published monthly tables, and return its qualified name.

    Months loaded later appear in the view automatically.
    """
    spark = warehouse.spark
    gold_schema = warehouse.schema_of(GOLD)
    table_names = {
        monthly.name: table_name(spark, gold_schema, monthly.name)
        for monthly in MONTHLY_TABLES
    }
    view = table_name(spark, warehouse.schema_of(VIEWS), MART)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} ({_MART_COLUMNS}) AS {_MART_QUERY.format(**table_names)}"
    )
    return view


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the mart for all loaded months, first registering the view in the catalog if it is missing."""
    for monthly in MONTHLY_TABLES:
        monthly.publish(warehouse)
    view = table_name(warehouse.spark, warehouse.schema_of(VIEWS), MART)
    return warehouse.spark.table(
        view if warehouse.spark.catalog.tableExists(view) else publish_mart(warehouse)
    )


def count_mart_source_rows(warehouse: Warehouse) -> int:
    """Count the rows in the stored monthly tables, which a full read of the mart has to shuffle."""
    tables = [monthly.table(warehouse) for monthly in MONTHLY_TABLES]
    return sum(
        run_in_parallel(
            warehouse.spark,
            lambda table: table.read().count() if table.exists() else 0,
            tables,
        )
    )


def compute_monthly_tables(
    spark: SparkSession, data_dir: str, year: int, tables: Sequence[MonthlyTable]
) -> list[DataFrame]:
    """Compute one year of each monthly table directly from the feeds, without storing the results."""
    return run_in_parallel(
        spark,
        lambda monthly: monthly.from_feed(spark, data_dir, month_starts_in_year(year)),
        tables,
    )


def get_mart_for_year(
    spark: SparkSession, data_dir: str, year: int, warehouse: Warehouse | None
) -> DataFrame:
    """Read one year of the mart, or compute it from the feeds in a single query if no warehouse is given."""
    if warehouse:
        return read_mart(warehouse).filter(in_year(MONTH_PARTITION_COLUMN, year))
    return build_customer_mart(
        *compute_monthly_tables(spark, data_dir, year, MONTHLY_TABLES)
    )


def cust_agg_transactions(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Load a year into the four monthly tables and read the mart through its published view."""
    warehouse = Warehouse.scratch(spark)
    months = month_starts_in_year(year)

    def load_and_publish(monthly: MonthlyTable) -> None:
        monthly.load(warehouse, monthly.from_feed(spark, data_dir, months), months)
        monthly.publish(warehouse)

    run_in_parallel(spark, load_and_publish, MONTHLY_TABLES)
    return spark.table(publish_mart(warehouse))


def cust_agg_corrected(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Build the mart without the known inaccuracies of the monthly tables.

    Each month uses the master snapshots effective on its last day, so no key is dropped at the month-end
    boundary or retained after deletion. Each transaction counts once, and only finite amounts are summed.
    """
    master_dfs = run_in_parallel(
        spark,
        lambda feed: get_month_end_snapshots(
            feed.read(spark, data_dir), feed.key, month_starts_in_year(year)
        ),
        MASTER_FEEDS,
    )
    transactions_df = read_debits_and_credits(spark, data_dir, year).withColumn(
        "amount", finite_or_null("amount")
    )
    return build_customer_mart(*master_dfs, aggregate_transactions(transactions_df))


def allocate_to_holders(flows_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Split each account's monthly debit_amount and credit_amount equally among that month's holders.

    Accounts with no holder are assigned to a null cust_id, so customer totals always reconcile to the bank total.
    """
    join_keys = [MONTH_PARTITION_COLUMN, "acct_id"]
    amount_columns = ("debit_amount", "credit_amount")
    holder_counts_df = links_df.groupBy(*join_keys).agg(count("*").alias("holders"))
    flows_df = checkpoint(
        flows_df.select(*join_keys, *amount_columns).join(
            holder_counts_df, join_keys, "left"
        )
    )
    allocated_df = skew_join(links_df, flows_df, join_keys).select(
        MONTH_PARTITION_COLUMN,
        "cust_id",
        *[(col(name) / col("holders")).alias(name) for name in amount_columns],
    )
    orphan_df = flows_df.filter(col("holders").isNull()).select(
        MONTH_PARTITION_COLUMN, lit(None), *amount_columns
    )
    return (
        allocated_df.union(orphan_df)
        .groupBy(MONTH_PARTITION_COLUMN, "cust_id")
        .agg(*sums(*amount_columns))
    )


def cust_agg_joint_split(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return debits and credits per customer and month, splitting joint accounts equally among their holders."""
    transactions_df = read_debits_and_credits(spark, data_dir, year).filter(
        is_finite("amount")
    )
    flows_df = transactions_df.groupBy(MONTH_PARTITION_COLUMN, "acct_id").agg(
        *flow_aggregates(col("amount"))
    )
    return allocate_to_holders(
        flows_df,
        get_month_end_snapshots(
            LINKS.read(spark, data_dir), LINKS.key, month_starts_in_year(year)
        ),
    )
