"""Toxicity scoring with multiple-instance learning: train on document labels, score individual sentences.

A sentence is toxic with probability p = sigmoid(bias + sum of its term weights), where the terms are its words and
their stems. Sentence probabilities are combined with a leaky noisy-OR: P = 1 - (1 - leak) * product(1 - p). The leak
is the probability that a document is toxic for a reason no term captures. Maximising the likelihood of the document
labels attributes them to the sentences that best explain them, so the same model also identifies toxic sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    flatten,
    greatest,
    lit,
    log,
    size,
    xxhash64,
)

from ledgerhouse.llm.columns import (
    make_batch_udf,
    prepare_session,
    text_or_empty,
    with_struct_fields,
)
from ledgerhouse.llm.sentences import Sentences, extract_terms
from ledgerhouse.llm.words import (
    CHUNK_BYTES,
    RaggedArray,
    TextPieces,
    iter_chunks,
    lengths_to_offsets,
)
from ledgerhouse.session import cached, written_out

_SENTENCE_FIELDS = ["start", "end", "score"]
_PREDICTION_SCHEMA = (
    "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
)
_CHUNK_BYTES = CHUNK_BYTES // 2


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, bias and leak of a noisy-OR model. A sentence with no vocabulary terms scores 0."""

    weights: dict[str, float]
    bias: float
    leak: float

    def judge(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        """Return each text's `score` and its `toxic_sentences`, those scoring at least `min_score`."""
        sentences = Sentences.of(texts)
        terms = sentences.known_terms(pa.array(list(self.weights), pa.string()))
        logits = (
            self.bias
            + RaggedArray(
                np.array([*self.weights.values()])[terms.values], terms.offsets
            ).sums()
        )
        hazards = np.where(terms.lengths > 0, _softplus(logits), 0)
        scores = -np.expm1(
            np.log1p(-self.leak) - RaggedArray(hazards, sentences.per_text).sums()
        )

        toxic_idx = np.flatnonzero(-np.expm1(-hazards) >= min_score)
        spans = pa.StructArray.from_arrays(
            [*sentences.spans(toxic_idx), -np.expm1(-hazards[toxic_idx])],
            _SENTENCE_FIELDS,
        )
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(toxic_idx, sentences.per_text).astype(np.int32), spans
        )
        return pa.StructArray.from_arrays(
            [scores, spans_per_text], ["score", "toxic_sentences"]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 20_000,
    max_occurrences: int = 4_000_000,
    max_terms: int = 2_000,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Train on the full `text` of the `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Samples at most `documents_per_label` documents per label and reweights them to the original class distribution.
    Spark counts the sample's terms, selects the `max_terms` most associated with toxic documents, and encodes each
    text as its occurrences of those terms. The weights are fitted with an L1 `penalty` on whole documents totalling
    at most `max_occurrences` term occurrences.

    Null ids and labels are ignored, duplicates count once, and an id with conflicting labels is toxic. Without
    examples of both labels, the model has no terms and gives every text the same score.
    """
    prepare_session(docs.sparkSession)
    labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("lot", xxhash64("doc_id"))
    )
    label_counts = _count_by_label(labels)
    label_samples = [
        labels.filter(col("toxic") == label).orderBy("lot").limit(documents_per_label)
        for label in (0, 1)
    ]
    sample = written_out(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(reduce(DataFrame.union, label_samples)), "doc_id")
        .groupBy("text", "toxic")
        .agg(F.min("lot").alias("lot"))
    )
    vocabulary = _select_toxic_terms(sample, max_terms)
    bag_udf = make_batch_udf(
        docs.sparkSession,
        partial(_build_sentence_bags, vocabulary),
        "array<array<int>>",
        _CHUNK_BYTES,
    )
    with cached(sample.select("lot", "toxic", bag_udf("text").alias("bag"))) as bags:
        sizes = (
            bags.select("lot", (size(flatten("bag")) + 1).alias("size"))
            .toArrow()
            .sort_by("lot")
        )
        over_limit = sizes["lot"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_occurrences
        ]
        examples = (
            (bags.filter(col("lot") < int(over_limit[0])) if len(over_limit) else bags)
            .toArrow()
            .sort_by("lot")
        )

    toxic = examples["toxic"].to_numpy()
    sample_weights = (label_counts / max(1, label_counts.sum()) * len(toxic))[
        toxic
    ] / np.bincount(toxic, minlength=2)[toxic]
    weights, bias, leak = fit_noisy_or(
        examples["bag"].combine_chunks(),
        toxic,
        sample_weights,
        len(vocabulary),
        penalty,
    )
    nonzero_weights = {
        term: float(weight)
        for term, weight in zip(vocabulary.to_pylist(), weights)
        if weight
    }
    return ToxicityModel(nonzero_weights, bias, leak)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `toxic_sentences`.

    `toxic_sentences` lists the sentences with a toxicity probability of at least `min_score`, each with `start` and
    exclusive `end` offsets in code points and its own `score`. Only the text is used. Null and empty texts get the
    model's leak and no sentences. All rows are kept, including duplicates, and existing output columns are replaced.
    """
    score_udf = make_batch_udf(
        docs.sparkSession,
        partial(model.judge, min_score=min_score),
        _PREDICTION_SCHEMA,
        _CHUNK_BYTES,
    )
    return with_struct_fields(docs, score_udf(text_or_empty(text_col)))


def fit_noisy_or(
    bags: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_terms: int,
    penalty: float,
    steps: int = 400,
) -> tuple[np.ndarray, float, float]:
    """Fit the term weights, bias and leak to the `labels` of `bags`, which list each sentence's term ids.

    Minimises the weighted negative log-likelihood with Adam. Weights are non-negative, so no term can offset another.
    """
    sentences = RaggedArray.from_arrow(bags.flatten())
    bag_ids = np.repeat(np.arange(len(bags)), pc.list_value_length(bags).to_numpy())
    sentence_ids = np.repeat(np.arange(len(sentences)), sentences.lengths)
    # Parameter layout: term weights, then the bias and leak logits, both weakly regularised towards their initial values.
    initial = np.concatenate([np.zeros(num_terms), [-6.0, -3.0]])
    params = initial.copy()
    momentum = np.zeros(num_terms + 2)
    variance = np.zeros(num_terms + 2)
    for step in range(1, steps + 1):
        logits = params[-2] + np.bincount(
            sentence_ids, params[sentences.values], len(sentences)
        )
        hazards = _softplus(params[-1]) + np.bincount(
            bag_ids, _softplus(logits), len(bags)
        )
        hazard_grad = sample_weights * np.where(
            labels, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        logit_grad = hazard_grad[bag_ids] * _sigmoid(logits)
        weight_grad = (
            np.bincount(sentences.values, logit_grad[sentence_ids], num_terms) + penalty
        )
        bias_leak_grad = [
            logit_grad.sum(),
            hazard_grad.sum() * _sigmoid(params[-1]),
        ] + 0.1 * (params - initial)[-2:]
        gradient = np.concatenate([weight_grad, bias_leak_grad])

        momentum += 0.1 * (gradient - momentum)
        variance += 0.05 * (gradient**2 - variance)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.95**step)) + 1e-8)
        )
        params -= 0.3 * (1 - step / steps) * direction
        params[:num_terms] = np.maximum(params[:num_terms], 0)
    return params[:num_terms], float(params[-2]), float(_sigmoid(params[-1]))


def _softplus(logits: np.ndarray) -> np.ndarray:
    """Convert logits to hazards, -log(1 - p), which are additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _count_by_label(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(*[count_if(col("toxic") == label) for label in (0, 1)]).first()
    )


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> pa.StringArray:
    """Select the top terms by log-likelihood ratio among those overrepresented in toxic documents."""
    n_clean, n_toxic = (lit(float(count)) for count in _count_by_label(sample))
    clean, toxic = col("clean"), col("toxic")
    log_likelihood_ratio = (
        _entropy(n_clean, n_toxic)
        - _entropy(clean, toxic)
        - _entropy(n_clean - clean, n_toxic - toxic)
    )
    ranked_terms = (
        sample.select("text", "toxic")
        .mapInArrow(_count_terms, "term string, clean bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((toxic > 1) & (toxic * n_clean > clean * n_toxic))
        .orderBy(desc(log_likelihood_ratio), "term")
    )
    return pa.array([row.term for row in ranked_terms.take(max_terms)], pa.string())


def _entropy(clean: Column, toxic: Column) -> Column:
    """Return the entropy of the label distribution multiplied by the total count."""

    def x_log_x(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    return x_log_x(clean + toxic) - x_log_x(clean) - x_log_x(toxic)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's clean and toxic document frequencies per chunk."""
    for batch in batches:
        for label in (0, 1):
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["toxic"], label)), _CHUNK_BYTES
            ):
                pieces = TextPieces.of(texts)
                terms, ids_per_piece = extract_terms(pieces.distinct)
                ids_per_text = pieces.joined(ids_per_piece)
                counts = np.zeros(len(terms), np.int64)
                for text_idx in range(len(ids_per_text)):
                    # NumPy increments a repeated index only once, so a term counts once per document.
                    counts[ids_per_text[text_idx]] += 1
                yield pa.record_batch(
                    {
                        "term": terms,
                        "clean": counts * (1 - label),
                        "toxic": counts * label,
                    }
                )


def _build_sentence_bags(vocabulary: pa.StringArray, texts: pa.Array) -> pa.ListArray:
    """Encode each text as one list of term ids per sentence, skipping sentences with no vocabulary terms."""
    sentences = Sentences.of(texts)
    terms = sentences.known_terms(vocabulary)
    non_empty = np.flatnonzero(terms.lengths)
    ids_per_sentence = RaggedArray(
        terms.values, lengths_to_offsets(terms.lengths[non_empty])
    ).to_arrow()
    return pa.ListArray.from_arrays(
        np.searchsorted(non_empty, sentences.per_text).astype(np.int32),
        ids_per_sentence,
    )
