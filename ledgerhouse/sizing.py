"""Task sizing that keeps sorts, joins and aggregations in memory as tables grow.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. Narrow,
repetitive rows expand tenfold or more in memory, so with the defaults every sort of a large table spills to disk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Target rows per task. Sorting this many feed rows takes about 250 MB of memory.
TASK_ROWS_SETTING = "spark.ledgerhouse.taskRows"
TASK_ROWS = 500_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_LOCK = Lock()
# Maps each session to its active scope count and the settings it had before the first scope was entered.
_ACTIVE_SCOPES: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}


@contextmanager
def bounded_tasks(spark: SparkSession, shuffled_rows: int = 0) -> Iterator[None]:
    """Temporarily configure small tasks and enough shuffle partitions for `shuffled_rows` rows.

    Byte sizes explicitly set on the session are preserved. Scopes may be nested or concurrent: the highest
    partition count applies until the last scope exits, when the original settings are restored.
    """
    required_partitions = math.ceil(
        shuffled_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    with _LOCK:
        scope_count, original_settings = _ACTIVE_SCOPES.get(spark) or (
            0,
            {
                key: spark.conf.get(key, None)
                for key in (_SHUFFLE_PARTITIONS_SETTING, *_TASK_SIZE_SETTINGS)
            },
        )
        for key, size in _TASK_SIZE_SETTINGS.items():
            spark.conf.set(key, original_settings[key] or size)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            max(required_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))),
        )
        _ACTIVE_SCOPES[spark] = scope_count + 1, original_settings
    try:
        yield
    finally:
        _exit_scope(spark)


def _exit_scope(spark: SparkSession) -> None:
    with _LOCK:
        scope_count, original_settings = _ACTIVE_SCOPES.pop(spark)
        if scope_count > 1:
            _ACTIVE_SCOPES[spark] = scope_count - 1, original_settings
            return
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
