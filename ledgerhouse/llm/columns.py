"""Arrow UDF wrappers and column helpers for document DataFrames."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from ledgerhouse.llm.words import CHUNK_BYTES, iter_chunks
from ledgerhouse.session import new_scratch_path
from ledgerhouse.sources.files import Location

ColumnFunction = Callable[[Column | str], Column]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Configure the session to run this package's Python code on its executors.

    Spark's default Arrow batch of 10,000 documents is buffered several times off-heap. Unless the session already
    sets a byte limit, batches are therefore capped to fit the chunk size that the operators use.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES * 7 // 8)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = Location(spark, new_scratch_path(spark))
    zip_name = f"ledgerhouse_{uuid.uuid4().hex}.zip"
    scratch_dir.create_file(zip_name, zip_buffer.getvalue())
    sc.addPyFile(str(scratch_dir / zip_name))
    _CONTEXTS_WITH_PACKAGE.add(sc)


def make_batch_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> ColumnFunction:
    """Wrap `batch_fn`, which returns one value per input text or list, as an Arrow UDF.

    Each call to `batch_fn` receives at most `chunk_size` bytes or list items, or a single row that exceeds the limit.
    """
    prepare_session(spark)

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(chunk) for chunk in iter_chunks(values, chunk_size)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of `struct` as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as text, with nulls as empty strings. Invalid UTF-8, which Spark allows, becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, used in place of the full text in shuffles."""
    return unhex(substring(sha2(text, 256), 1, 32))
