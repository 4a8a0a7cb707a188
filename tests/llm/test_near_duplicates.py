"""Tests for the similarity join, validated against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerhouse.llm import minhash
from ledgerhouse.llm.buckets import Buckets
from ledgerhouse.llm.minhash import (
    JaccardSimilarity,
    intersection_sizes,
    jaccard_to_centre,
)
from ledgerhouse.llm.near_duplicates import (
    drop_near_duplicates,
    assign_similarity_classes,
)
from ledgerhouse.llm.words import to_byte_arrays
from ledgerhouse.operators import skew
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_words,
    strings,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").casefold()) or [(text or "").strip()]
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def classes_by_brute_force(rows: list[tuple]) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    adjacency = [
        {i for i, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    expected = Counter()
    for (doc_id, _), members in zip(rows, adjacency):
        n_links = len(members) - 1
        while (
            reachable := set().union(*(adjacency[member] for member in members))
        ) != members:
            members = reachable
        class_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        expected[doc_id, class_id, n_links, len(members)] += 1
    return expected


def make_similar_texts() -> list[tuple]:
    rng = random.Random(1)
    texts = []
    for n_variants in (2, 3, 5, 60):
        original = random_words(rng, 120)
        for _ in range(n_variants):
            edits = dict(
                zip(rng.sample(range(120), rng.randint(0, 3)), random_words(rng, 3))
            )
            texts.append(
                [edits.get(position, word) for position, word in enumerate(original)]
            )
    window_source = random_words(rng, 300)
    boilerplate = random_words(rng, 60)
    base_words = random_words(rng, 104)
    texts += [window_source[start : start + 100] for start in range(0, 64, 8)]
    texts += [boilerplate + random_words(rng, 20) for _ in range(30)]
    texts += [
        base_words,
        base_words[:84],
        base_words[21:],
        [f"{word.upper()}!" for word in base_words],
    ]
    texts += [["too", "short"], ["Too,", "short."], ["too"], ["?!"], ["?!"], ["🙂"]]
    rng.shuffle(texts)
    return [(100 + i, " ".join(words)) for i, words in enumerate(texts)] + [
        (99, LONG_TEXT + " the end")
    ]


@pytest.fixture
def tiled_rows(monkeypatch) -> list[int]:
    """Record the tiled row count of each join while its intermediate tables still exist."""
    counts, original_tiles = [], Buckets.tiles

    def tiles_spy(buckets, circles):
        tiles_df = original_tiles(buckets, circles)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(Buckets, "tiles", tiles_spy)
    return counts


def test_links_and_classes_match_brute_force_with_tiled_buckets(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    classes_df = assign_similarity_classes(
        make_edge_case_documents(spark, make_similar_texts()), block_nodes=12
    )
    assert Counter(map(tuple, classes_df.collect())) == classes_by_brute_force(
        EDGE_CASE_ROWS + make_similar_texts()
    )


def test_deduplication_keeps_one_row_per_class(spark):
    docs_df = make_edge_case_documents(
        spark, [(99, LONG_TEXT + " the end"), (10, "A text that has NO id at all")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -8,
        1,
        4,
        5,
        5,
        6,
        7,
        9,
        10,
    ]


def test_deduplication_matches_brute_force_when_clustering_resolves_most_links(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, make_similar_texts()), block_nodes=6
    )
    expected_ids = {
        class_id for _, class_id, _, _ in classes_by_brute_force(make_similar_texts())
    }
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        expected_ids
    )


def test_counts_large_near_duplicate_group_without_pairwise_comparison(
    spark, tiled_rows
):
    template = " ".join(random_words(random.Random(2), 100))
    docs_df = make_documents(
        spark, [(doc_id, f"{template} copy{doc_id // 2}") for doc_id in range(4000)]
    )
    counts_df = (
        assign_similarity_classes(docs_df, block_nodes=100)
        .groupBy("class_id", "n_links", "class_size")
        .count()
    )
    assert list(map(tuple, counts_df.collect())) == [(0, 3999, 4000, 4000)]
    assert tiled_rows == [0]


def test_counts_variants_of_missing_original_without_pairwise_comparison(
    spark, tiled_rows
):
    original = random_words(random.Random(3), 130)
    edit_positions = [4 + i % 120 for i in range(2000)]
    texts = [
        " ".join([*original[:pos], f"edit{i}", *original[pos + 1 :]])
        for i, pos in enumerate(edit_positions)
    ]
    left = shingles(texts[0])
    right = shingles(texts[60])
    assert 0.8 < len(left & right) / len(left | right) < 0.9
    classes_df = assign_similarity_classes(
        make_documents(spark, enumerate(texts)), block_nodes=100
    )
    assert list(
        map(tuple, classes_df.groupBy("class_id", "n_links").count().collect())
    ) == [(0, 1999, 2000)]
    assert tiled_rows == [0]


def test_jaccard_to_centre_is_exact_and_handles_empty_centre():
    sets = [np.array(elements, np.uint64) for elements in ([1, 2, 2**63], [2], [7, 8])]
    assert jaccard_to_centre(sets[0], sets).tolist() == [1, 1 / 3, 0]
    assert jaccard_to_centre(sets[0][:0], sets).tolist() == [0, 0, 0]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_pairs_are_pruned_exactly_when_posterior_is_below_tolerance():
    similarity = JaccardSimilarity(tolerance=1e-3)
    grid = (np.arange(100_000) + 0.5) / 100_000

    def posterior(n_matches: int, n_compared: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for band in (0, 3, 31):
        min_matches, n_compared = similarity.least_matches[band], 5 * (band + 1)
        assert (
            posterior(min_matches - 1, n_compared)
            < 1e-3
            <= posterior(min_matches, n_compared)
        )
    assert (
        JaccardSimilarity().miss_probability(0.8) < 1e-5
        and JaccardSimilarity().miss_probability(0.5) > 0.99
    )


@pytest.mark.parametrize(("kept_words", "survivors"), [(84, {300}), (44, {0})])
def test_pruning_keeps_threshold_pairs_once_and_drops_dissimilar_pairs(
    kept_words, survivors
):
    originals = [random_words(random.Random(seed), 104) for seed in range(300)]
    texts = [
        " ".join(words[:length]) for words in originals for length in (104, kept_words)
    ]
    signatures = (
        to_byte_arrays(JaccardSimilarity().sketch(strings(texts)).field("signature"))
        .values.view("<u2")
        .reshape(600, -1)
        .T
    )
    assert (signatures[:, ::2] == signatures[:, 1::2]).mean() == pytest.approx(
        (kept_words - 4) / 100, abs=0.01
    )
    left = np.repeat(np.arange(0, 600, 2), 32)
    bands = np.tile(np.arange(32), 300)
    candidates, _ = JaccardSimilarity().prune(signatures, left, left + 1, bands)
    assert {len(candidates), len(set(candidates))} == survivors


def test_intersection_sizes_are_exact_across_bitset_batches(monkeypatch):
    monkeypatch.setattr(minhash, "_BITSET_WORDS_PER_STEP", 16)
    sets = [
        np.unique(np.random.default_rng(seed).integers(0, 900, 400))
        for seed in range(8)
    ]
    left, right = np.triu_indices(8, 1)
    expected = [len(np.intersect1d(sets[i], sets[j])) for i, j in zip(left, right)]
    assert intersection_sizes(sets, left, right).tolist() == expected
