"""Language identification with one Bloom filter of character n-grams per language.

The filters are stored bit-sliced: row i of the table holds bit i of every language's filter. ANDing the few rows
that an n-gram hashes to gives a bitmask of all languages that contain it. Hits are counted per language over the
whole text and corrected for the filter's false positive rate. The language with the highest hit rate is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledgerhouse.llm.columns import (
    ColumnFunction,
    make_batch_udf,
    prepare_session,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from ledgerhouse.llm.words import (
    CHUNK_BYTES,
    HASH_BASE,
    RaggedArray,
    TextPieces,
    to_byte_arrays,
    characters_matching,
    iter_chunks,
    lengths_to_offsets,
    mix_hashes,
)
from ledgerhouse.session import cached, create_literal_df

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
MAX_LANGUAGES = 512

# Each probe takes its row index from a different 20 bits of the n-gram's hash.
_ROW_BITS = 20
_NUM_HASH_PROBES = 3
_BYTES_PER_STEP = 2**16
_FULL_WEIGHT_BYTES = 2**12


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters. `table[byte, row]` packs the bits of eight `languages`, listed most common first."""

    languages: tuple[str, ...]
    table: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: tuple[str, ...], table: np.ndarray) -> LanguageBloomFilters:
        """Create the filters from a bit table, estimating each false positive rate from the filter's fill ratio."""
        fill_ratios = [
            _extract_language_bits(table, lang_idx).mean()
            for lang_idx in range(len(languages))
        ]
        return cls(languages, table, np.array(fill_ratios) ** _NUM_HASH_PROBES)

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the languages whose filters contain it."""
        rows = (
            (hashes.view(np.int64) >> (probe * _ROW_BITS)) & (2**_ROW_BITS - 1)
            for probe in range(_NUM_HASH_PROBES)
        )
        return np.bitwise_and.reduce([self.table.take(row, axis=1) for row in rows])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred` and `score` for each text."""
        pieces = TextPieces.of(texts)
        chunk_counts = [np.empty((len(self.languages) + 1, 0), np.int64)]
        chunk_counts += map(
            self._popcounts, iter_chunks(pieces.distinct, _BYTES_PER_STEP)
        )
        ngram_counts, *hits = map(pieces.summed, np.concatenate(chunk_counts, axis=1))
        best_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            fp_rates = self.false_positive_rates[:, None]
            hit_rates = (
                (np.array(hits) / np.maximum(ngram_counts, 1) - fp_rates)
                / (1 - fp_rates)
            ).clip(0, 1)
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            best_idx[has_letter], scores[has_letter] = (
                hit_rates.argmax(axis=0)[has_letter],
                hit_rates.max(axis=0)[has_letter],
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def _popcounts(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's n-gram count, followed by its hit count in each language's filter."""
        ngrams = hash_letter_ngrams(pieces)
        masks = self.masks(ngrams.values)
        hits = [
            RaggedArray(_extract_language_bits(masks, lang_idx), ngrams.offsets).sums()
            for lang_idx in range(len(self.languages))
        ]
        return np.array([ngrams.lengths, *hits])


def train_language_filters(
    docs: DataFrame,
    documents_per_language: int = 10_000,
    min_frequency: float = 1e-5,
    min_share: float = 0.1,
) -> LanguageBloomFilters:
    """Train the filters on `text` and `lang`. Rows with a null in either column, or the label `und`, are ignored.

    Each language is trained on a hash-based sample of about `documents_per_language` whole texts. The sample is
    deduplicated, and a text's weight is capped at that of a 4 kB text, so that no single text dominates.
    A filter holds the n-grams with a relative frequency of at least `min_frequency` in its language, so at most
    1 / `min_frequency` of them. An n-gram is excluded if it is less than `min_share` times as frequent as in another
    language, which removes foreign quotations and boilerplate. Without valid rows, the result has no languages.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    labelled_df = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    labelled_df = labelled_df.filter(col("lang") != UNDETERMINED)
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    sample_rates = [
        (lang, idx, documents_per_language / count)
        for idx, (lang, count) in enumerate(lang_counts)
    ]
    sample_df = (
        labelled_df.join(
            broadcast(
                create_literal_df(
                    spark, sample_rates, "lang string, language int, rate double"
                )
            ),
            "lang",
        )
        .filter(pmod(xxhash64("text"), lit(2**52)) < col("rate") * 2**52)
        .select("language", "text")
        .distinct()
    )
    partial_counts_df = sample_df.mapInArrow(
        _count_ngrams, "language int, ngram bigint, count double"
    )
    with cached(
        partial_counts_df.groupBy("language", "ngram").agg(
            F.sum("count").alias("count")
        )
    ) as counts_df:
        totals = sorted(counts_df.groupBy("language").sum("count").collect())
        slots = [
            (lang_idx, slot, total) for slot, (lang_idx, total) in enumerate(totals)
        ]
        ngrams_df = (
            counts_df.join(
                broadcast(
                    create_literal_df(
                        spark, slots, "language int, slot int, total double"
                    )
                ),
                "language",
            )
            .withColumn("frequency", col("count") / col("total"))
            .filter(col("frequency") >= min_frequency)
            .withColumn("highest", F.max("frequency").over(Window.partitionBy("ngram")))
            .filter(col("frequency") >= min_share * col("highest"))
        )
        table = _build_bit_table(ngrams_df, len(totals))
    return LanguageBloomFilters.of(
        tuple(lang_counts[lang_idx].lang for lang_idx, _ in totals), table
    )


def identify_languages(
    docs: DataFrame, filters: LanguageBloomFilters, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the estimated fraction (0 to 1) of all the text's n-grams found in that language.

    Only the text column is used. Texts that are null or have no letters get `und` and 0, as do all texts if `filters`
    has no languages. Ties are broken by most training rows, then by language name. All rows are preserved, including
    duplicates, and existing `lang_pred` and `score` columns are overwritten.
    """
    return with_struct_fields(
        docs, _make_prediction_udf(docs, filters)(text_or_empty(text))
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageBloomFilters, min_score: float = 0.15
) -> DataFrame:
    """Drop documents that have no letters or score below `min_score` for every trained language.

    If `filters` has no languages, every document with letters is kept. Columns are unchanged.
    """
    if not filters.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "_language")
    is_known = (col(pred_col)["lang_pred"] != UNDETERMINED) & (
        col(pred_col)["score"] >= min_score
    )
    return (
        docs.withColumn(pred_col, _make_prediction_udf(docs, filters)(text_or_empty()))
        .filter(is_known)
        .drop(pred_col)
    )


def hash_letter_ngrams(pieces: pa.Array) -> RaggedArray:
    """Hash each piece's n-grams. Words are lower-cased runs of letters, padded with one space on each side."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(pieces), " ", "")
    text = to_byte_arrays(padded).values.tobytes().decode() + " " * max(NGRAM_SIZES)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_letter = characters_matching(r"[\p{L}\p{M}]")[code_points]
    code_points = np.where(is_letter, code_points, ord(" ")).astype(np.uint64)

    num_chars = len(code_points) - max(NGRAM_SIZES)
    hashes = np.empty((num_chars, len(NGRAM_SIZES)), np.uint64)
    is_valid = np.empty((num_chars, len(NGRAM_SIZES)), bool)
    rolling_hash = code_points[:num_chars]
    in_one_word = is_letter[:num_chars] | is_letter[1 : num_chars + 1]
    for size in range(2, max(NGRAM_SIZES) + 1):
        last_char_slice = slice(size - 1, num_chars + size - 1)
        rolling_hash = rolling_hash * HASH_BASE + code_points[last_char_slice]
        if size in NGRAM_SIZES:
            hashes[:, NGRAM_SIZES.index(size)], is_valid[:, NGRAM_SIZES.index(size)] = (
                rolling_hash,
                in_one_word,
            )
        in_one_word = in_one_word & is_letter[last_char_slice]
    valid_idx = np.flatnonzero(is_valid)
    piece_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy()) * len(
        NGRAM_SIZES
    )
    return RaggedArray(
        mix_hashes(hashes.ravel()[valid_idx]), np.searchsorted(valid_idx, piece_offsets)
    )


def _make_prediction_udf(
    docs: DataFrame, filters: LanguageBloomFilters
) -> ColumnFunction:
    chunk_bytes = CHUNK_BYTES // max(1, len(filters.table))
    return make_batch_udf(
        docs.sparkSession,
        filters.predict,
        "lang_pred string, score double",
        chunk_bytes,
    )


def _extract_language_bits(masks: np.ndarray, lang_idx: int) -> np.ndarray:
    return (masks[lang_idx // 8] >> (lang_idx % 8)) & 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang_idx in batch["language"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["language"], lang_idx)),
                CHUNK_BYTES // 4,
            ):
                pieces = TextPieces.of(texts)
                ngrams = hash_letter_ngrams(pieces.distinct)
                encoded = pa.array(ngrams.values.view(np.int64)).dictionary_encode()
                text_weights = _FULL_WEIGHT_BYTES / np.maximum(
                    pc.binary_length(texts).to_numpy(), _FULL_WEIGHT_BYTES
                )
                piece_weights = np.bincount(
                    pieces.codes.values, np.repeat(text_weights, pieces.codes.lengths)
                )
                counts = np.bincount(
                    encoded.indices.to_numpy(), np.repeat(piece_weights, ngrams.lengths)
                ).astype(float)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(lang_idx, len(counts)),
                        "ngram": encoded.dictionary,
                        "count": counts,
                    }
                )


def _build_bit_table(ngrams_df: DataFrame, num_languages: int) -> np.ndarray:
    """Insert each `ngram` into the filter at index `slot`. Collects at most one row per table cell to the driver."""
    rows = [
        shiftright("ngram", probe * _ROW_BITS).bitwiseAND(2**_ROW_BITS - 1)
        for probe in range(_NUM_HASH_PROBES)
    ]
    cells = (
        ngrams_df.select("slot", explode(array(*rows)).alias("row"))
        .groupBy(expr(f"int(shiftleft(slot div 8, {_ROW_BITS}) + row)").alias("cell"))
        .agg(expr("smallint(bit_or(shiftleft(1, slot % 8)))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(((num_languages + 7) // 8, 2**_ROW_BITS), np.uint8)
    table.ravel()[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table
