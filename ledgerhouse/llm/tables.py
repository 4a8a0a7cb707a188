"""Readers for the corpus tables, each stored as a Parquet file or directory at `<data_dir>/<name>.parquet`.

documents     doc_id, text, lang, and any other columns
labels        doc_id, toxic (0 or 1)
benchmark     item_id, text
embeddings    vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from ledgerhouse.session import is_small_single_file


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows and columns of a corpus table."""
    return spark.read.parquet(_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    Processing costs far more than reading, so a single small file is repartitioned across all cores.
    """
    docs = read_table(spark, data_dir, "documents")
    if is_small_single_file(spark, _path(data_dir, "documents")):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% of ids held out from all training to measure accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
