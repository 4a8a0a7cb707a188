"""Tests for BPE encoding, decoding and token counting, using the `tokenizers` library as the reference."""

import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerhouse.llm import bpe
from ledgerhouse.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from ledgerhouse.llm.tokenizer_files import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    read_definition,
)
from tests.llm.corpus import (
    collect_added_columns,
    edge_case_texts,
    make_documents,
    make_edge_case_documents,
    strings,
    property_test_settings,
)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_definition(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@property_test_settings
@given(edge_case_texts)
def test_ids_and_counts_match_reference_and_text_round_trips(
    definition, library, texts
):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    model = bpe.load_model(definition)
    ids = model.encode(strings(texts)).to_arrow()
    assert ids.to_pylist() == expected
    assert model.decode(ids).to_pylist() == texts
    counts = (
        TokenCounter(definition, whole_tokens(definition))
        .count(strings(texts))
        .field("n_tokens")
    )
    assert counts.to_pylist() == list(map(len, expected))


@property_test_settings
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12),
        max_size=4,
    )
)
def test_decoding_arbitrary_ids_matches_reference(definition, library, id_lists):
    decoded = bpe.load_model(definition).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_decode_skips_null_and_negative_ids(definition):
    assert bpe.load_model(definition).decode(
        pa.array([None, [64, None, -5, 65], []])
    ).to_pylist() == ["", "ab", ""]


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_one_token(definition):
    spec = json.loads(definition)
    byte_vocab = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    spec["model"]["vocab"] = byte_vocab | {"bc": 256, "ab": 257, "abc": 258}
    spec["model"]["merges"], spec["added_tokens"] = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
    ], []
    small_definition = json.dumps(spec)
    assert {b"ab", b"bc", b"abc"} & whole_tokens(small_definition) == {b"ab", b"bc"}
    counts = (
        TokenCounter(small_definition, whole_tokens(small_definition))
        .count(strings(["abc", "ab"]))
        .field("n_tokens")
    )
    assert (
        counts.to_pylist()
        == [
            len(Tokenizer.from_str(small_definition).encode(text))
            for text in ["abc", "ab"]
        ]
        == [2, 1]
    )


def test_counter_skips_merging_for_known_whole_tokens(definition, monkeypatch):
    counter = TokenCounter(definition, whole_tokens(definition))
    merge_calls = []
    monkeypatch.setattr(
        bpe.BytePairModel,
        "merge",
        lambda _, pre_token: merge_calls.append(pre_token) or [0, 0],
    )
    assert counter([" the", " xqzzy", "."]).values.tolist() == [1, 2, 1]
    assert merge_calls == [b" xqzzy"]


@pytest.mark.parametrize(
    "round_trip", [bpe.round_trip, lambda docs_df: bpe.decode(bpe.encode(docs_df))]
)
def test_encodes_decodes_and_counts_edge_case_rows(spark, library, round_trip):
    result_df = count_tokens(round_trip(make_edge_case_documents(spark)))
    for text, actual in collect_added_columns(
        result_df, "token_ids", "decoded", "n_tokens"
    ).items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert actual == (ids, text or "", len(ids))


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(bpe.decode(bpe.encode(make_documents(spark, [])))).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents(spark, []), WORD_LEVEL_TOKENIZER)


def test_replaces_invalid_utf8_bytes(spark):
    # The text deliberately contains 0xFF, which is invalid in UTF-8.
    malformed_df = spark.range(1).selectExpr(
        "string(unhex(concat('6', id + 1, 'FF62'))) AS text"
    )
    assert bpe.round_trip(malformed_df).select("decoded").collect() == [("a\ufffdb",)]
