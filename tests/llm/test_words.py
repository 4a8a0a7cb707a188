"""Tests for splitting texts into pieces and caching per-piece results."""

import numpy as np
from hypothesis import given

from ledgerhouse.llm import words
from ledgerhouse.llm.words import (
    RaggedArray,
    TextPieces,
    iter_chunks,
    compute_with_cache,
)
from tests.llm.corpus import edge_case_texts, strings, property_test_settings


@property_test_settings
@given(edge_case_texts)
def test_pieces_concatenate_to_original_text(texts):
    pieces = TextPieces.of(strings(["sliced off", *texts, None])[1:])
    distinct = pieces.distinct.to_pylist()
    assert [
        "".join(distinct[code] for code in pieces.codes[row])
        for row in range(len(texts) + 1)
    ] == [*texts, ""]


def test_chunks_respect_size_limit_unless_single_text_exceeds_it():
    chunks = iter_chunks(strings(["aaa", "bb", None, "c" * 20, "d", "e"]), 5)
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["aaa", "bb", None],
        ["c" * 20],
        ["d", "e"],
    ]


def test_cache_reuses_recent_pieces_and_evicts_old_ones(monkeypatch):
    monkeypatch.setattr(words, "CACHE_BYTES", 2_000)
    cache_misses = []

    def to_code_points(pieces):
        cache_misses.extend(pieces)
        return RaggedArray.of([list(map(ord, piece)) for piece in pieces], np.int32)

    for text in [f"often rare{i}" for i in [*range(200), 0]]:
        pieces = TextPieces.of(strings([text]))
        assert (
            "".join(
                map(chr, pieces.joined(compute_with_cache(pieces, to_code_points))[0])
            )
            == text
        )
    assert (cache_misses.count("often"), cache_misses.count(" rare0")) == (1, 2)
