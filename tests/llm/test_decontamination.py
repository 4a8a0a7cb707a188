"""Tests for benchmark matching, using dynamic-programming edit distance as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerhouse.llm.decontamination import (
    INDEX_BYTES,
    EditDistanceThreshold,
    BenchmarkIndex,
    find_best_substring_match,
    drop_contaminated,
    find_leaks,
)
from ledgerhouse.session import create_literal_df
from tests.llm.corpus import (
    LONG_TEXT,
    collect_added_columns,
    make_documents,
    make_edge_case_documents,
    random_words,
    strings,
    property_test_settings,
)

ITEM_SCHEMA = "item_id bigint, text string"
small_vocab_words = st.sampled_from(["a", "b", "c"])


def reference_best_match(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = column[-1], 0
    for end, text_symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != text_symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@property_test_settings
@given(
    st.lists(small_vocab_words, min_size=1, max_size=90),
    st.lists(small_vocab_words, max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_substring_match(pattern, text) == reference_best_match(
        pattern, text
    )


@pytest.mark.parametrize(
    "budget",
    [EditDistanceThreshold(), EditDistanceThreshold(0.4, 2), EditDistanceThreshold(0)],
)
def test_index_finds_all_matches_within_edit_distance_threshold(budget):
    rng = random.Random(3)
    items = [rng.choices("abc", k=rng.randint(1, 25)) for _ in range(30)] + [
        rng.choices("abc", k=80)
    ]
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(40)] + [
        items[-1][9:],
        items[-1][:-9],
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": strings(map(" ".join, items))}),
        budget,
    )
    for text, leaks in zip(
        texts, index.search(strings(map(" ".join, texts))).to_pylist()
    ):
        matches = {
            item_id: reference_best_match(item, text)
            for item_id, item in enumerate(items)
        }
        max_distances = budget.of(np.array(list(map(len, items))))
        expected = {
            item_id: match
            for item_id, match in matches.items()
            if match[0] <= max_distances[item_id]
        }
        assert {
            leak["item_id"]: (leak["distance"], leak["end_word"]) for leak in leaks
        } == expected


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 150])
def test_handles_edge_case_rows_and_items_in_single_or_multiple_passes(
    spark, index_bytes
):
    words = random_words(random.Random(1), 20)
    other_words = random_words(random.Random(2), 20)
    question = " ".join(words)
    items = [
        (1, question),
        (1, question),
        (None, " ".join(other_words)),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "天地玄黄宇宙洪荒日月"),
    ]
    expected_leaks = {
        f"{LONG_TEXT} {question}": [(0, 1, 90_020)],
        "Q: " + "!! \n".join(words).upper(): [(0, 1, 21)],
        " ".join(
            ["new", *words[1:5], "added", *words[5:11], *words[13:], *other_words]
        ): [(0, None, 39), (4, 1, 19)],
        "曰天地玄黄宇宙大荒日月也": [(1, 5, 11)],
    }
    near_misses = [" ".join(words[:15]), " ".join(reversed(words))]
    docs_df = make_edge_case_documents(
        spark, enumerate([*expected_leaks, *near_misses], 20)
    )
    benchmark_df = create_literal_df(spark, items, ITEM_SCHEMA)
    actual = collect_added_columns(
        find_leaks(docs_df, benchmark_df, index_bytes=index_bytes), "leaks"
    )
    assert {text: leaks for text, (leaks,) in actual.items() if leaks} == expected_leaks
    assert set(collect_added_columns(drop_contaminated(docs_df, benchmark_df))) == set(
        actual
    ) - set(expected_leaks)


def test_empty_inputs_produce_no_leaks(spark):
    empty_benchmark_df = create_literal_df(spark, [], ITEM_SCHEMA)
    single_item_df = create_literal_df(spark, [(1, "some text")], ITEM_SCHEMA)
    assert find_leaks(
        make_documents(spark, [(1, "some text")]), empty_benchmark_df
    ).collect() == [(1, "some text", [])]
    assert find_leaks(make_documents(spark, []), single_item_df).collect() == []
