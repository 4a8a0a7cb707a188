"""Scalability tests that inspect Spark's executed physical plans."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rand, spark_partition_id

from ledgerhouse import session
from ledgerhouse.functions.dates import MONTH_PARTITION_COLUMN
from ledgerhouse.operators import periods, scd2, skew
from ledgerhouse.operators.dedupe import get_latest_rows
from ledgerhouse.operators.ranking import top_n_per_group
from ledgerhouse.operators.scd2 import HistorySpec
from ledgerhouse.operators.snapshots import SnapshotCalendar, get_calendar_and_hot_keys
from ledgerhouse.plans.history_table import DIM_ACCOUNTS
from ledgerhouse.plans.mart import cust_agg_transactions, build_customer_mart
from ledgerhouse.plans.monthly import MONTHLY_ACCOUNTS, MONTHLY_TRANSACTIONS
from ledgerhouse.plans.staging import get_rejected_messages
from ledgerhouse.reports.accounts import account_month_movements
from ledgerhouse.reports.transactions import audit_sample, transactions_point_in_time
from ledgerhouse.session import checkpoint, utc_now
from ledgerhouse.sources.feeds import ACCOUNTS, MESSAGES

DAY = date(2024, 12, 31)
ROWS = 120_000


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0, and half of those are exact duplicates."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS k",
        "if(id % 6 = 0, 0, id) AS v",
        "date_add(DATE '2024-01-01', if(id % 6 = 0, 0, int(id % 7))) AS record_date",
    )


def get_final_plan(rows):
    executed_plan = rows._jdf.queryExecution().executedPlan()
    executed_plan.execute().count()
    return executed_plan.toString().split("== Initial Plan ==")[0]


def shuffles(rows):
    return len(
        re.findall(r"\bExchange (hash|range|Single|RoundRobin)", get_final_plan(rows))
    )


def get_max_partition_rows(rows):
    return (
        checkpoint(rows)
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_every_history_load_shuffles_once(spark, small_dir):
    accounts_df = ACCOUNTS.read(spark, small_dir)
    spec = DIM_ACCOUNTS.spec
    now = utc_now()
    history_df = checkpoint(scd2.initial_load(accounts_df, spec, now).repartition(3))
    loads = [
        scd2.initial_load(accounts_df, spec, now),
        scd2.apply_snapshot(
            history_df, accounts_df.filter(col("record_date") == DAY), spec, DAY, now
        ),
        scd2.replay(accounts_df, spec, SnapshotCalendar.of(accounts_df), now),
        scd2.apply_changes(history_df, accounts_df, spec, now),
        scd2.collapse(history_df, spec, now),
    ]
    assert list(map(shuffles, loads)) == [1] * len(loads)


def test_history_loads_distribute_hot_key_across_partitions(skewed):
    spec, now = HistorySpec("k", ["v"]), utc_now()
    history_df = scd2.initial_load(skewed, spec, now)
    assert get_max_partition_rows(history_df) < ROWS / 10
    assert (
        get_max_partition_rows(
            scd2.apply_snapshot(history_df.limit(0), skewed, spec, DAY, now)
        )
        < ROWS / 10
    )


def test_salting_distributes_duplicates_independently_of_row_order(skewed):
    def salt_in_random_order(seed):
        single_partition_df = checkpoint(
            skewed.filter("k = 0").coalesce(1).sortWithinPartitions(rand(seed))
        )
        return skew.with_salt(single_partition_df, ["k"], "salt")

    assert salt_in_random_order(1).exceptAll(salt_in_random_order(2)).isEmpty()
    assert (
        salt_in_random_order(1)
        .filter("v = 0")
        .groupBy("salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < ROWS / 50
    )


def test_get_latest_rows_preaggregates_only_hot_keys(skewed):
    assert "partial_max" in get_final_plan(get_latest_rows(skewed, ["k"]))
    assert "partial_max" not in get_final_plan(
        get_latest_rows(skewed.filter("k > 0"), ["k"])
    )


def test_lookup_join_does_not_shuffle_hot_key_into_one_partition(skewed, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": False})
    totals_df = skewed.filter("k % 2 = 0").groupBy("k").count()
    joined_df = skew.lookup_join(skewed, totals_df, ["k"])
    assert get_max_partition_rows(joined_df) < ROWS / 10
    assert (
        joined_df.count() == ROWS
        and joined_df.exceptAll(skewed.join(totals_df, "k", "left")).isEmpty()
    )


def test_skew_join_to_aggregate_splits_skewed_partition(skewed):
    df = skewed.selectExpr("k", "md5(string(monotonically_increasing_id()))")
    totals_df = skewed.groupBy("k").count()
    assert "skew=true" not in get_final_plan(df.join(totals_df, "k"))
    assert "skew=true" in get_final_plan(skew.skew_join(df, totals_df, ["k"]))


def test_mart_uses_skew_join_for_account_with_many_holders(spark):
    ids_df = spark.range(ROWS, numPartitions=16).withColumn(
        MONTH_PARTITION_COLUMN, lit(DAY)
    )
    mart_df = build_customer_mart(
        ids_df.selectExpr(
            MONTH_PARTITION_COLUMN,
            "md5(string(id)) AS cust_id",
            "'' AS cust_name",
            "'' AS cust_no",
        ),
        ids_df.selectExpr(
            MONTH_PARTITION_COLUMN,
            "id AS acct_id",
            "'Y' AS is_actv",
            "'Y' AS retail_acct",
        ),
        ids_df.selectExpr(
            MONTH_PARTITION_COLUMN,
            "md5(string(id)) AS cust_id",
            "if(id % 3 = 0, 0, id) AS acct_id",
        ),
        ids_df.selectExpr(
            MONTH_PARTITION_COLUMN,
            "id AS acct_id",
            "'Debit' AS tran_type",
            "1 AS total_trans_count",
            "1D AS total_amount",
        ),
    )
    assert "skew=true" in get_final_plan(mart_df)


def test_monthly_transactions_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = get_final_plan(
        MONTHLY_TRANSACTIONS.from_feed(spark, small_dir, [date(2024, 12, 1)])
    )
    assert (
        "GreaterThanOrEqual(tran_date,2024-12-01), LessThanOrEqual(tran_date,2024-12-31)"
        in plan
    )
    assert "record_date" not in plan


def test_monthly_accounts_pushes_down_snapshot_date_filter(spark, small_dir):
    plan = get_final_plan(
        MONTHLY_ACCOUNTS.from_feed(spark, small_dir, [date(2024, 2, 1)])
    )
    assert "LessThanOrEqual(record_date,2024-03-01)" in plan


def test_combined_calendar_and_hot_key_scan_matches_separate_scans(skewed):
    assert get_calendar_and_hot_keys(skewed, ["k"]) == (
        SnapshotCalendar.of(skewed),
        skew.HotKeys.of(skewed, ["k"]),
    )
    assert len(skew.HotKeys.of(skewed, ["k"]).hashes) == 1


def test_account_movements_reads_only_effective_snapshots(spark, small_dir):
    assert "In(record_date, [2024-01-26,2024-02-23," in get_final_plan(
        account_month_movements(spark, small_dir)
    )


def test_mart_month_filter_prunes_to_one_partition_per_table(spark, small_dir):
    plan = get_final_plan(
        cust_agg_transactions(spark, small_dir).filter(
            col(MONTH_PARTITION_COLUMN) == date(2024, 6, 1)
        )
    )
    assert re.findall(r"InMemoryFileIndex\((\d+) paths", plan) == ["1"] * 4


def test_json_is_parsed_once_without_python_udfs(spark, small_dir):
    plan = get_final_plan(get_rejected_messages(MESSAGES.read(spark, small_dir)))
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_point_in_time_is_a_plain_equi_join(spark, small_dir):
    plan = get_final_plan(transactions_point_in_time(spark, small_dir))
    joins = re.findall(r"SortMergeJoin.*|NestedLoop|Cartesian", plan)
    assert len(joins) == 1 and joins[0].endswith("LeftOuter")


def test_point_in_time_join_does_not_fan_out_on_outlier_dates(spark, monkeypatch):
    regular_df = spark.range(1, 500).selectExpr(
        "id AS k", "DATE '2024-01-01' AS record_date"
    )
    outliers_df = spark.range(3000).selectExpr(
        "0", "if(id = 0, DATE '9999-12-31', DATE '2020-01-01' + int(id))"
    )
    events_df = spark.range(1000).selectExpr(
        "id % 500 AS k", "if(id < 500, DATE '2024-06-01', DATE '9999-12-31') AS day"
    )
    lookup_dfs = []
    monkeypatch.setattr(
        periods,
        "lookup_join",
        lambda *args: lookup_dfs.append(args[1]) or skew.lookup_join(*args),
    )
    joined_df = periods.point_in_time_join(
        events_df, regular_df.union(outliers_df), ["k"], "day", ["valid_from"]
    )
    counts = dict(joined_df.groupBy("valid_from").count().collect())
    assert counts == {date(2024, 1, 1): 998, date(2024, 6, 1): 1, date.max: 1}
    assert lookup_dfs[0].count() == 1000 and "Generate" not in get_final_plan(joined_df)


def test_top_n_per_group_supports_large_n(skewed):
    top_df = top_n_per_group(skewed.filter("k > 0"), ["record_date"], [desc("v")], 2000)
    ranked_df = skewed.filter("k > 0").selectExpr(
        "*", "rank() OVER (PARTITION BY record_date ORDER BY v DESC) AS place"
    )
    assert (
        top_df.count() == 7 * 2000
        and top_df.exceptAll(ranked_df.filter("place <= 2000")).isEmpty()
    )


def test_audit_sample_limits_each_stratum_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit.*50, Partial", get_final_plan(audit_sample(spark, small_dir))
    )


def test_broadcast_if_small_respects_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    small_plan, large_plan = (
        get_final_plan(
            spark.range(99).join(skew.broadcast_if_small(spark.range(n)), "id")
        )
        for n in (10, 11)
    )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(spark)
