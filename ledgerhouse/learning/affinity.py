"""Association rules between the sub-products that customers hold."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, collect_set, explode, sort_array

from ledgerhouse.defaults import YEAR_END
from ledgerhouse.functions.banking import is_active
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.operators.skew import skew_join
from ledgerhouse.operators.snapshots import get_snapshot
from ledgerhouse.session import checkpoint
from ledgerhouse.sources.feeds import ACCOUNTS, LINKS

MIN_BASKETS = 2
MIN_SUPPORT = Fraction(5, 1000)
MIN_CONFIDENCE = 0.2


def mine_association_rules(holdings: DataFrame) -> DataFrame:
    """Mine association rules (antecedent itemset -> consequent item) from (`owner`, `item`) rows.

    Infrequent items cannot appear in a rule, so they are pruned before baskets are built. This bounds basket size
    by the number of frequent items, however many rows an owner has. FP-growth then finds itemsets of any size.
    """
    holdings = checkpoint(holdings.select("owner", "item").distinct())
    num_owners = max(holdings.select("owner").distinct().count(), MIN_BASKETS)
    min_count = max(MIN_BASKETS, math.ceil(MIN_SUPPORT * num_owners))
    frequent_items = holdings.groupBy("item").count().filter(col("count") >= min_count)
    baskets = (
        skew_join(holdings, frequent_items, ["item"])
        .groupBy("owner")
        .agg(collect_set("item").alias("items"))
    )

    # FP-growth converts minSupport to a count by rounding up; subtract 0.5 to guard against floating-point error.
    mined_itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / num_owners).fit(baskets).freqItemsets
    )
    itemsets = checkpoint(
        mined_itemsets.filter(col("freq") >= min_count).select(
            sort_array("items").alias("items"), "freq"
        )
    )
    rules = itemsets.withColumn("consequent", explode("items")).select(
        array_remove("items", col("consequent")).alias("antecedent"),
        "consequent",
        col("freq").alias("support_count"),
    )
    confidence = col("support_count") / col("antecedent_count")
    lift = confidence / (col("consequent_count") / num_owners)
    return (
        rules.join(itemsets.toDF("antecedent", "antecedent_count"), "antecedent")
        .join(frequent_items.toDF("consequent", "consequent_count"), "consequent")
        .filter(confidence >= MIN_CONFIDENCE)
        .select(*rules.columns, confidence.alias("confidence"), lift.alias("lift"))
    )


def product_affinity_rules(
    spark: SparkSession, data_dir: str, day: date = YEAR_END
) -> DataFrame:
    """Mine cross-selling rules from the sub-products of customers' active accounts on `day`."""
    accounts = get_snapshot(ACCOUNTS.read(spark, data_dir), ACCOUNTS.key, day).filter(
        is_active() & all_not_null("sub_product")
    )
    holdings = skew_join(
        get_snapshot(LINKS.read(spark, data_dir), LINKS.key, day),
        accounts.drop("record_date"),
        ["acct_id"],
    )
    return mine_association_rules(
        holdings.select(col("cust_id").alias("owner"), col("sub_product").alias("item"))
    )
