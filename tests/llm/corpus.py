"""Synthetic texts and DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.session import create_literal_df

LONG_TEXT = " ".join(f"word{i % 5000} and more." for i in range(30_000))
LONG_WORD = "ab" * 20_000

# Null and blank texts, duplicate rows, a duplicate ID, null IDs, and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "the same row comes twice in this table"),
    (4, "the same row comes twice in this table"),
    (5, "one id with a first text"),
    (5, "and the very same id with another"),
    (None, "a text that has no id at all"),
    (None, None),
    (6, "12345 !!! 678"),
    (7, "Grüße 日本語 🙂 é x <|endoftext|> it's\x00 done  "),
    (-8, LONG_TEXT),
    (9, LONG_WORD),
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "shard slot start position size Score lang_pred n_tokens token_ids decoded pii_spans toxic toxic_sentences leaks "
    "class_id n_links row_key set_key node band count lot item_id _fields _weight _place _part _local _base _origin "
    "_language _row_key _leaks _text_key _more_leaks with.dot"
).split()

_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85   　",
    *"aZé日🙂Σİ1٣.,!'|<>≠́࢏",
    *["the", " of", "'s", "'ll", "'T", "  ", "<|endoftext|>", "<|startoftext|>"],
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join) | st.text(),
    max_size=6,
)
property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns in `extra_ddl`, coalesced to two partitions."""
    return create_literal_df(
        spark, list(rows), f"doc_id bigint, text string{extra_ddl}"
    ).coalesce(2)


def make_edge_case_documents(
    spark: SparkSession, extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create documents from `EDGE_CASE_ROWS` and `extra_rows`, with a partly null `lang` and `CONFLICTING_COLUMNS`."""
    rows = [
        (*row, "en" if row[0] else None, *["mine"] * len(CONFLICTING_COLUMNS))
        for row in [*EDGE_CASE_ROWS, *extra_rows]
    ]
    return make_documents(
        spark,
        rows,
        ", lang string" + "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS),
    )


def collect_added_columns(
    result_df: DataFrame, *added_columns: str
) -> dict[str | None, tuple]:
    """Assert that the `make_edge_case_documents` data is preserved and return the added values, keyed by text."""
    passthrough_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in added_columns
    ]
    assert sorted(result_df.columns) == sorted(
        ["doc_id", "text", "lang", *passthrough_columns, *added_columns]
    )
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) >= Counter(EDGE_CASE_ROWS)
    assert {row[name] for row in rows for name in passthrough_columns} == {"mine"}
    return {row.text: tuple(row[name] for name in added_columns) for row in rows}


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate `num_words` random words of 2 to 7 characters from `alphabet`."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def strings(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(list(texts), pa.string())
