"""Tests for language identification, using synthetic languages built from overlapping slices of the alphabet."""

import random

import numpy as np
import pytest

from ledgerhouse.llm.language_id import (
    LanguageBloomFilters,
    identify_languages,
    filter_known_languages,
    hash_letter_ngrams,
    train_language_filters,
)
from tests.llm.corpus import (
    LONG_TEXT,
    collect_added_columns,
    make_documents,
    make_edge_case_documents,
    random_words,
    strings,
)

ALPHABETS = {
    f"l{i}": "abcdefghijklmnopqrstuvwxyzäöüßéè"[2 * i : 2 * i + 7] for i in range(10)
}


def generate_text(language: str, num_words: int, seed: int) -> str:
    return " ".join(random_words(random.Random(seed), num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def filters(spark) -> LanguageBloomFilters:
    rows = [
        (seed, generate_text(language, 100, seed), language)
        for language in ALPHABETS
        for seed in range(20)
    ]
    noisy_rows = [
        (50, generate_text("l0", 30, 50), "l9"),
        (51, generate_text("l0", 30, 51), None),
        (52, "1 2", "digits"),
    ]
    return train_language_filters(
        make_documents(spark, rows + noisy_rows, ", lang string")
    )


def test_predicts_language_of_unseen_texts(filters):
    languages = [language for language in ALPHABETS for _ in range(20)]
    texts = [
        generate_text(language, 12, 1000 + i).upper()
        for i, language in enumerate(languages)
    ]
    predictions = filters.predict(strings(texts))
    assert predictions.field("lang_pred").to_pylist() == languages
    assert min(predictions.field("score").to_pylist()) > 0.8


def test_foreign_quotation_does_not_contaminate_language_filter(filters):
    assert filters.languages[0] == "l9" and set(filters.languages) == set(ALPHABETS)
    masks = filters.masks(
        hash_letter_ngrams(strings(generate_text("l0", 300, 7).split())).values
    )
    assert (masks[0] & 1).mean() < 0.15


def test_hashes_correspond_to_ngrams_of_padded_words():
    words = [" a ", " ab ", " abc ", " bcabc "]
    ngrams = [
        word[start : start + n]
        for word in words
        for start in range(len(word))
        for n in (2, 3, 4)
        if start + n <= len(word)
    ]
    hashes = hash_letter_ngrams(strings(["a,Ab", "", "1abc", "bcabc!"])).values.tolist()
    assert len(hashes) == len(ngrams) and len(set(zip(ngrams, hashes))) == len(
        set(ngrams)
    ) == len(set(hashes))


def test_false_positives_from_saturated_filter_do_not_change_prediction(filters):
    table = filters.table.copy()
    table[0] |= np.random.default_rng(0).random(table.shape[1]) < 0.9
    saturated_filters = LanguageBloomFilters.of(filters.languages, table)
    mixed_text = f"{generate_text('l0', 400, 1)} {' '.join(random_words(random.Random(2), 400, 'αβγδεζηθ'))}"
    [prediction] = saturated_filters.predict(strings([mixed_text])).to_pylist()
    assert (
        prediction["lang_pred"] == "l0"
        and prediction["score"] < saturated_filters.false_positive_rates[0]
    )


def test_unmatched_text_defaults_to_most_common_language_and_is_filtered_out(
    spark, filters
):
    assert filters.predict(strings(["日本語"])).to_pylist() == [
        {"lang_pred": "l9", "score": 0.0}
    ]
    docs_df = make_documents(
        spark,
        enumerate(
            [
                generate_text("l3", 5, 0),
                "日本語",
                "123",
                None,
                f"{generate_text('l1', 9, 0)} 日本語",
            ]
        ),
    )
    assert sorted(
        row.doc_id for row in filter_known_languages(docs_df, filters).collect()
    ) == [0, 4]


def test_trains_and_predicts_on_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    predictions = collect_added_columns(
        identify_languages(docs_df, train_language_filters(docs_df)),
        "lang_pred",
        "score",
    )
    assert {
        text for text, prediction in predictions.items() if prediction == ("und", 0)
    } == {None, "", " \n\t ", "12345 !!! 678"}
    assert (
        predictions[LONG_TEXT] == predictions["one id with a first text"] == ("en", 1.0)
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_df = make_documents(spark, [], ", lang string")
    empty_filters = train_language_filters(empty_df)
    assert identify_languages(empty_df, empty_filters).collect() == []
    assert empty_filters.predict(strings(["some text"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]
    assert filter_known_languages(
        make_documents(spark, [(1, "a"), (2, "1")]), empty_filters
    ).collect() == [(1, "a")]
