"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, PII redaction and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All stages except the
last preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerhouse.llm import bpe
from ledgerhouse.llm.decontamination import drop_contaminated
from ledgerhouse.llm.jobs import round_trip_digests
from ledgerhouse.llm.language_id import filter_known_languages, train_language_filters
from ledgerhouse.llm.near_duplicates import drop_near_duplicates
from ledgerhouse.llm.personal_data import redact_personal_data
from ledgerhouse.llm.tables import read_documents, read_table
from ledgerhouse.session import (
    build_session,
    replace_materialized,
    materialize_with_cleanup,
)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the `lang` labels and drop texts that are null, have no letters or match no language.

    Filtering uses only the text, so a document with a null `lang` can pass. Duplicates are kept or dropped together.
    """
    return filter_known_languages(docs, train_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) in each group of exact and near duplicates.

    Identical rows count as duplicates, as do all null and blank texts.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. No rows are dropped; null text stays null."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count, and digests of the IDs and decoded text. Null text has no tokens."""
    return bpe.round_trip(docs).select("doc_id", *round_trip_digests(), "token_ids")


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory.

    Each output is deleted once the next is complete, so at most two copies of the corpus are stored there.
    """
    docs = source = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        docs = result if docs is source else replace_materialized(docs, result)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
