"""Predefined jobs that each apply one operator to a full table from `tables` and return row-level results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from ledgerhouse.llm import bpe
from ledgerhouse.llm.columns import digest, text_or_empty
from ledgerhouse.llm.decontamination import find_leaks
from ledgerhouse.llm.language_id import identify_languages, train_language_filters
from ledgerhouse.llm.near_duplicates import assign_similarity_classes
from ledgerhouse.llm.neighbours import build_index, search_index
from ledgerhouse.llm.personal_data import PII_KINDS, find_personal_data
from ledgerhouse.llm.sharding import assign_shards
from ledgerhouse.llm.tables import is_held_out, read_documents, read_table
from ledgerhouse.llm.token_counts import count_tokens
from ledgerhouse.llm.token_files import Encoder, read_token_files, write_token_files
from ledgerhouse.llm.tokenizer_files import BYTE_LEVEL_TOKENIZER, WORD_LEVEL_TOKENIZER
from ledgerhouse.llm.toxicity import score_toxicity, train_toxicity_model
from ledgerhouse.session import new_scratch_path, written_out


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign documents in shuffled order to shards of nearly equal byte size, keeping identical texts together.

    A document's `size` is its UTF-8 byte length plus a separator; null text counts as empty. `law` names the balancing
    metric. `grown_shard` is null because adding a shard would move every shard boundary.
    """
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        digest(text_or_empty()).alias("text_key"),
    )
    sharded = assign_shards(
        written_out(doc_stats), num_shards, "size", ["text_key"], ["doc_id"]
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def seekable_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    eos_token_id: int = 1,
) -> DataFrame:
    """Write the documents as token files, by default to a new scratch directory, then read back and summarise them."""
    output_dir = output_dir or new_scratch_path(spark)
    encoder = Encoder.from_file(WORD_LEVEL_TOKENIZER, by_word=True)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, eos_token_id
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language filters on the documents that are not `held_out`, and predict every document's language."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out().alias("held_out")
    )
    filters = train_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 1024,
    tokenizer: str = BYTE_LEVEL_TOKENIZER,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of `max_tokens`."""
    return count_tokens(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on 5-word shingles."""
    return assign_similarity_classes(read_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_LEVEL_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and return digests of both results for comparison with other tokenizers."""
    return bpe.round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id", *round_trip_digests()
    )


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 hashes of the comma-separated `token_ids` and `decoded` text."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as `spans`, a comma-separated list of `kind:start:end` entries.

    The per-kind counts and `base_sha256` cover unobfuscated identifiers; `n_disguised` counts the obfuscated ones.
    """

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("plain", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs_with_pii = find_personal_data(read_documents(spark, data_dir))
    return docs_with_pii.withColumn(
        "plain", F.filter("pii_spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
        (size("pii_spans") - size("plain")).cast("bigint").alias("n_disguised"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels that are not `held_out`, and score every document.

    `toxic_sentences` lists the flagged sentences as comma-separated `start:end` spans.
    """
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    sentence_spans = transform(
        "toxic_sentences", lambda sentence: concat_ws(":", sentence.start, sentence.end)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("toxic_sentences"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, and closest benchmark item with its word edit distance."""
    docs_with_leaks = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    closest_match = get("leaks", 0)
    return docs_with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        closest_match.item_id.alias("item_id"),
        closest_match.distance.alias("distance"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Index all embeddings, and find the `k` nearest neighbours of each one whose id is divisible by `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % query_every == 0), k
    )
