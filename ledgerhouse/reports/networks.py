"""Graph reports on customers connected by shared accounts or identifiers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from ledgerhouse.defaults import YEAR_END
from ledgerhouse.functions.banking import CORPORATE
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators.dedupe import get_latest_rows
from ledgerhouse.operators.graph import (
    find_connected_components,
    find_nearest_sources,
    with_component,
)
from ledgerhouse.operators.skew import skew_join
from ledgerhouse.operators.snapshots import get_snapshot
from ledgerhouse.session import checkpoint
from ledgerhouse.sources.feeds import ACCOUNTS, CUSTOMERS, LINKS


def find_households(links: DataFrame) -> DataFrame:
    """Group customers into households: connected components over shared accounts. `links` must be deduplicated."""
    # An account belongs to exactly one household, so count it once, under the holder with the lowest cust_id.
    first_holders = links.groupBy("acct_id").agg(F.min("cust_id").alias("cust_id"))
    account_assignments = first_holders.unionByName(
        links.select("cust_id"), allowMissingColumns=True
    )
    account_counts = account_assignments.groupBy("cust_id").agg(
        count("acct_id").alias("accounts")
    )
    members = checkpoint(
        with_component(
            account_counts,
            find_connected_components(_links_to_memberships(links)),
            "cust_id",
            "household_id",
        )
    )
    household_sizes = members.groupBy("household_id").agg(
        count("*").alias("household_customers"),
        F.sum("accounts").alias("household_accounts"),
    )
    return skew_join(members, household_sizes, ["household_id"]).select(
        "cust_id", *household_sizes.columns
    )


def find_identity_groups(customers: DataFrame) -> DataFrame:
    """Group customer IDs that share a customer number, or a name and join date, directly or transitively.

    `customers` must have one row per ID. Name matching is case-insensitive and ignores extra spaces.
    """
    normalized_name = trim(regexp_replace(lower("cust_name"), " +", " "))
    number_key = when(col("cust_no") != "", concat(lit("number "), "cust_no"))
    name_key = when(
        normalized_name != "",
        concat(
            lit("joined "),
            col("cust_join_date").cast("string"),
            lit(" "),
            normalized_name,
        ),
    )
    identifiers = customers.select(
        "cust_id", explode(array(number_key, name_key))
    ).toDF("member", "group")
    components = find_connected_components(identifiers.filter(all_not_null("group")))
    non_root_counts = components.groupBy(col("component").alias("group_id")).count()
    members = with_component(
        customers.select("cust_id"), components, "cust_id", "group_id"
    )
    group_size = coalesce("count", lit(0)) + 1
    return skew_join(members, non_root_counts, ["group_id"], "left").select(
        "cust_id", "group_id", group_size.alias("group_size")
    )


def customer_households(
    spark: SparkSession, data_dir: str, day: date = YEAR_END
) -> DataFrame:
    """Return the households formed by joint accounts as of `day`."""
    return find_households(_read_links_snapshot(spark, data_dir, day))


def corporate_link_distance(
    spark: SparkSession, data_dir: str, day: date = YEAR_END
) -> DataFrame:
    """Return the number of shared-account hops from each customer to the nearest corporate account holder."""
    links = _read_links_snapshot(spark, data_dir, day)
    corporate_accounts = get_snapshot(
        ACCOUNTS.read(spark, data_dir), ACCOUNTS.key, day
    ).filter(col("holding_type") == CORPORATE)
    corporate_holders = _links_to_memberships(
        skew_join(links, corporate_accounts, ["acct_id"], "left_semi")
    )
    distances = find_nearest_sources(
        _links_to_memberships(links), corporate_holders
    ).select(
        col("member").alias("cust_id"), "hops", col("source").alias("nearest_holder")
    )
    return links.select("cust_id").distinct().join(distances, "cust_id", "left")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that refer to the same person (entity resolution), using each ID's latest record."""
    dated_customers = CUSTOMERS.read(spark, data_dir).filter(
        all_not_null("record_date")
    )
    return find_identity_groups(
        checkpoint(get_latest_rows(dated_customers, CUSTOMERS.key))
    )


def _read_links_snapshot(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    return checkpoint(
        get_snapshot(LINKS.read(spark, data_dir), LINKS.key, day).select(*LINKS.key)
    )


def _links_to_memberships(links: DataFrame) -> DataFrame:
    return links.select(col("cust_id").alias("member"), col("acct_id").alias("group"))
