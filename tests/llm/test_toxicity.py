"""Tests for the toxicity model, using random text with synthetic insults."""

import math
import random

import pytest

from ledgerhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from ledgerhouse.session import create_literal_df
from tests.llm.corpus import (
    LONG_TEXT,
    collect_added_columns,
    make_documents,
    make_edge_case_documents,
    random_words,
    strings,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(seed: int, endings: str = "aeiou") -> tuple[str, str | None]:
    """Return a text and its toxic sentence, or None if it is clean. Every fourth seed yields a toxic text."""
    rng = random.Random(seed)
    sentences = [
        " ".join(random_words(rng, 6, "abcdé")) + rng.choice(".!?")
        for _ in range(rng.randint(1, 12))
    ]
    if seed % 4:
        return " ".join(sentences), None
    toxic_index = rng.randrange(len(sentences))
    sentences[toxic_index] = (
        f"{rng.choice(['Zorgl', 'krunx', 'VLOPP'])}{rng.choice(endings)}, {sentences[toxic_index]}"
    )
    return "\n".join(sentences), sentences[toxic_index]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    examples = [example(seed) for seed in range(800)]
    docs_df = make_documents(
        spark, [(seed, text) for seed, (text, _) in enumerate(examples)]
    )
    labels_df = create_literal_df(
        spark,
        [(seed, int(bool(insult))) for seed, (_, insult) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    return train_toxicity_model(
        docs_df, labels_df, documents_per_label=300, max_occurrences=9_000
    )


def test_model_trained_on_document_labels_locates_toxic_sentences_with_unseen_word_forms(
    model,
):
    examples = [example(seed, endings="xyz") for seed in range(1000, 1200)]
    predictions = model.judge(strings(text for text, _ in examples), 0.5).to_pylist()
    n_correct = 0
    for (text, insult), prediction in zip(examples, predictions):
        flagged = [
            text[sentence["start"] : sentence["end"]]
            for sentence in prediction["toxic_sentences"]
        ]
        n_correct += (prediction["score"] >= 0.5, flagged) == (
            (True, [insult]) if insult else (False, [])
        )
    assert n_correct >= 196


def test_detects_insult_at_end_of_long_text_without_length_bias(model):
    clean, toxic = (
        model.judge(strings([LONG_TEXT, f"{LONG_TEXT} Zorgla!"]), 0.5)
        .field("score")
        .to_pylist()
    )
    assert clean < 0.1 and toxic > 0.9


def test_sentence_scores_combine_by_noisy_or():
    def sigmoid(logit: float) -> float:
        return 1 / (1 + math.exp(-logit))

    fixed_model = ToxicityModel({"zorg*": 2.0, "ugh": 1.0}, bias=-2.5, leak=0.1)
    [prediction] = fixed_model.judge(
        strings(["Fine. Ugh, zorgs!  Fine\nugh 3.5 ugh"]), 0.5
    ).to_pylist()
    assert prediction["score"] == pytest.approx(
        1 - 0.9 * (1 - sigmoid(0.5)) * (1 - sigmoid(-0.5))
    )
    assert prediction["toxic_sentences"] == [
        {"start": 6, "end": 17, "score": pytest.approx(sigmoid(0.5))}
    ]


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark):
    docs_df = make_edge_case_documents(spark)
    labels = [
        (4, 1),
        (4, 0),
        (5, 1),
        (1, 0),
        (2, 1),
        (-8, 0),
        (None, 1),
        (6, None),
        (7, 3),
    ]
    trained_model = train_toxicity_model(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA)
    )
    actual = collect_added_columns(
        score_toxicity(docs_df, trained_model), "score", "toxic_sentences"
    )
    assert actual[None] == actual[""] == (pytest.approx(trained_model.leak), [])
    assert all(0 <= score <= 1 for score, _ in actual.values())


def test_empty_training_set_yields_low_scores(spark):
    trained_model = train_toxicity_model(
        make_documents(spark, []), create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(make_documents(spark, []), trained_model).collect() == []
    assert (
        trained_model.judge(strings(["Zorgla!"]), 0.5).field("score")[0].as_py() < 0.1
    )
