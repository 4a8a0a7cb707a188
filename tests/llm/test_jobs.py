"""Tests for the built-in jobs on the sample corpus, checked against reference implementations or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerhouse.llm import jobs
from ledgerhouse.llm.tokenizer_files import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    read_definition,
)
from tests.llm.test_near_duplicates import classes_by_brute_force
from tests.llm.test_neighbours import nearest_by_brute_force
from tests.llm.test_personal_data import plain_spans_by_definition


@pytest.fixture(scope="module")
def corpus_dir(tables) -> str:
    return str(tables / "sf0.01")


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return column(corpus_dir, "documents", "text")


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


def reference_token_ids(tokenizer: str, texts: dict[int, str]) -> dict[int, list[int]]:
    encodings = Tokenizer.from_str(read_definition(tokenizer)).encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_shard_sizes_are_balanced(spark, corpus_dir, texts):
    actual = sorted(jobs.balanced_shards(spark, corpus_dir).collect())
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in actual] == expected
    shard_sizes = np.bincount(
        [row.shard for row in actual], [row.size for row in actual]
    )
    assert (
        len(shard_sizes) == 16
        and shard_sizes.max() < 1.1 * shard_sizes.mean()
        and shard_sizes.min() > 0.8 * shard_sizes.mean()
    )
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )


def test_token_files_match_reference_token_ids(spark, corpus_dir, texts):
    expected, offset = [], 0
    for doc_id, ids in reference_token_ids(WORD_LEVEL_TOKENIZER, texts).items():
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
    assert sorted(jobs.seekable_token_files(spark, corpus_dir).collect()) == expected


def test_token_counts_and_round_trips_match_reference(spark, corpus_dir, texts):
    expected = reference_token_ids(BYTE_LEVEL_TOKENIZER, texts).items()
    counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in expected
    ]
    assert sorted(jobs.document_token_counts(spark, corpus_dir).collect()) == counts
    digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in expected
    ]
    assert sorted(jobs.bpe_round_trip(spark, corpus_dir).collect()) == digests


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    languages = column(corpus_dir, "documents", "lang")
    held_out = [
        row
        for row in jobs.document_languages(spark, corpus_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in languages if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.97


def test_toxicity_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = column(corpus_dir, "labels", "toxic")
    held_out = [
        row for row in jobs.toxicity_scores(spark, corpus_dir).collect() if row.held_out
    ]
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in held_out
                if row.doc_id in labels
            ]
        )
        >= 0.93
    )


def test_near_duplicates_match_brute_force(spark, corpus_dir, texts):
    actual = Counter(
        map(tuple, jobs.near_duplicate_classes(spark, corpus_dir).collect())
    )
    assert actual == classes_by_brute_force(list(texts.items()))


def test_pii_spans_match_reference(spark, corpus_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in plain_spans_by_definition(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, ["email", "ip", "card", "phone"]),
                sha256(serialized_spans),
            )
        )
    actual = sorted(jobs.personal_data_spans(spark, corpus_dir).collect())
    assert [row[:6] for row in actual] == expected
    for row in actual:
        text = texts[row.doc_id]
        spans = {
            (pii_type, int(start), int(end))
            for pii_type, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        }
        obfuscated_spans = spans ^ set(plain_spans_by_definition(text))
        assert obfuscated_spans <= spans and len(obfuscated_spans) == row.n_disguised
        assert all(
            plain_spans_by_definition(text[start:end]) == [(pii_type, 0, end - start)]
            for pii_type, start, end in obfuscated_spans
        )


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, corpus_dir, texts
):
    def normalize_text(text: str) -> str:
        return " ".join(
            "".join(char if char.isalnum() else " " for char in text.casefold()).split()
        )

    items = list(map(normalize_text, column(corpus_dir, "benchmark", "text").values()))
    expected = {
        doc_id: any(map(normalize_text(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in jobs.benchmark_leaks(spark, corpus_dir).collect()
    } == expected


def test_nearest_neighbours_match_brute_force(spark, corpus_dir):
    vectors = np.array([*column(corpus_dir, "embeddings", "embedding").values()])
    expected = nearest_by_brute_force(vectors, range(0, len(vectors), 50))
    ranked_rows = sorted(jobs.nearest_neighbours(spark, corpus_dir).collect())
    actual = {(row.query_id, row.vec_id): row.score for row in ranked_rows}
    assert list(actual) == list(expected) and actual == pytest.approx(
        expected, abs=1e-12
    )
