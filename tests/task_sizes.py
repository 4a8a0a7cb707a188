"""Helpers for parallelism tests: a small bank dataset that exceeds one task's row limit, and stage task counts."""

import uuid
from collections.abc import Callable
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerhouse.sizing import TASK_ROWS_SETTING
from ledgerhouse.sources.feeds import ACCOUNTS, CUSTOMERS, LINKS, TRANSACTIONS
from tests.odd_feeds import write_feeds

BANK_MONTH = date(2024, 12, 1)

# Session settings for a single shuffle partition and a limit of 100 rows per task.
LOW_PARALLELISM_SETTINGS = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.leafNodeDefaultParallelism": 1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    TASK_ROWS_SETTING: 100,
}


def write_small_bank_feeds(base_dir: Path) -> str:
    """Write synthetic feeds of 1,200 rows each: 400 single-account customers on three snapshot dates."""
    key_dates = [
        (str(i), BANK_MONTH.replace(day=day)) for day in (6, 13, 20) for i in range(400)
    ]
    feeds = {
        CUSTOMERS: [(key, key, f"name {key}", day, None) for key, day in key_dates],
        ACCOUNTS: [
            (key, day, None, key, "Savings", None, "Y", "Y", "Single")
            for key, day in key_dates
        ],
        LINKS: [(day, key, key) for key, day in key_dates],
        TRANSACTIONS: [
            (day, f"{key} {day}", key, "Debit", 1.0, day) for key, day in key_dates
        ],
    }
    return write_feeds(base_dir, feeds)


def max_stage_task_count(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the maximum task count across its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )
