"""Session setup, shared scratch storage and helpers for running Spark jobs."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime, timezone
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhouse.sources.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 5

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 2**20

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MATERIALIZED_PATHS: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_INTERMEDIATE_PATHS: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "on_the_way"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("ledgerhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/ledgerhouse_{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written_out(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, truncating lineage like `checkpoint` but with accurate size statistics.

    Iterative self-joins need this: a checkpoint keeps the estimated size, which each iteration would raise to a
    higher power until computing the estimate stalls query planning.
    """
    path = new_scratch_path(rows.sparkSession)
    _INTERMEDIATE_PATHS.get([]).append((rows.sparkSession, path))
    rows.write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def replace_materialized(earlier: DataFrame, replacement: DataFrame) -> DataFrame:
    """Delete the files backing `earlier` and return `replacement`. Both must be results of `written_out`."""
    Location(earlier.sparkSession, _MATERIALIZED_PATHS.pop(earlier)).delete()
    return replacement


def materialize_with_cleanup(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` with `written_out`, and delete its intermediate tables even on failure."""
    intermediate_paths, context = [], copy_context()
    context.run(_INTERMEDIATE_PATHS.set, intermediate_paths)
    try:
        return written_out(context.run(job))
    finally:
        for spark, path in intermediate_paths:
            Location(spark, path).delete()


def is_small_single_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file too small to have one row group per core."""
    source = Location(spark, path)
    return (
        source.is_file()
        and source.size() < ROW_GROUP_BYTES * spark.sparkContext.defaultParallelism
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently. If any job fails, raise after all have finished."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameter rows as a local relation, so the optimizer knows its exact size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def utc_now() -> datetime:
    """Return the current UTC time, used as the load timestamp on written rows."""
    return datetime.now(timezone.utc)
