"""Detect benchmark contamination in a corpus, allowing for word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, every match contains at least one
unchanged segment. Segments are located with rolling hashes, and edit distance is computed only for the windows around
those hits, using the bit-parallel algorithm of Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching
Based on Dynamic Programming" (1999). No match within the threshold is missed, and the corpus is not shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    octet_length,
    sort_array,
    struct,
)

from ledgerhouse.llm.columns import (
    make_batch_udf,
    digest,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from ledgerhouse.llm.running_totals import with_running_total
from ledgerhouse.llm.words import (
    HASH_BASE,
    RaggedArray,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    chunk_slices,
    hash_words,
)
from ledgerhouse.operators.skew import broadcast_if_small
from ledgerhouse.session import written_out

INDEX_BYTES = 16 * 2**20

_HITS_PER_STEP = 2**19


@dataclass(frozen=True)
class EditDistanceThreshold:
    """The maximum word-level edit distance for an item: `rate` times its word count, rounded down.

    At least `min_intact` words must remain unchanged, so an item of that length or less requires an exact match.
    """

    rate: float = 0.2
    min_intact: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.rate < 1 or self.min_intact < 1:
            raise ValueError(
                "rate must be at least 0 and below 1, and min_intact positive"
            )

    def of(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits for items with the given word counts."""
        return np.minimum(
            (word_counts * self.rate + 1e-9).astype(np.int64),
            np.maximum(0, word_counts - self.min_intact),
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: EditDistanceThreshold = EditDistanceThreshold(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) found anywhere in each document's `text`.

    Each match has the minimum edit `distance` in words, the integer `item_id`, and `end_word`, the exclusive word
    offset where the first match at that distance ends. Matches are sorted by these fields. Case, punctuation, spacing
    and Unicode form are ignored. Each task holds about `index_bytes` of benchmark text; every additional shard of that
    size requires another pass over the corpus.

    Texts and items that are null or have no words match nothing. Duplicate items are reported once, and a null
    `item_id` is reported as null. All rows are kept, including duplicates, and an existing `leaks` column is replaced.
    """
    leaks_col = unique_column_name(docs, "_leaks")
    docs_with_leaks = _with_leaks(docs, benchmark, threshold, index_bytes, leaks_col)
    return with_struct_fields(
        docs_with_leaks, struct(col(leaks_col).alias("leaks"))
    ).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: EditDistanceThreshold = EditDistanceThreshold(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, leaving the columns unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        _with_leaks(docs, benchmark, threshold, index_bytes, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: EditDistanceThreshold,
    index_bytes: int,
    leaks_col: str,
) -> DataFrame:
    """Add `leaks_col`. The first shard is searched inline; matches from the others are materialised and joined back."""

    def search_shard(items: DataFrame) -> Column:
        index = BenchmarkIndex(items.select("item_id", "text").toArrow(), threshold)
        return_type = "array<struct<distance: int, item_id: bigint, end_word: bigint>>"
        return make_batch_udf(docs.sparkSession, index.search, return_type)(
            text_or_empty()
        )

    first_shard, *other_shards = _shard_benchmark(benchmark, index_bytes)
    docs_with_leaks = docs.withColumn(leaks_col, search_shard(first_shard))
    if other_shards:
        join_key = unique_column_name(docs_with_leaks, "_text_key")
        extra_col = unique_column_name(docs_with_leaks, "_more_leaks")
        shard_matches = (
            docs.select(
                digest(text_or_empty()).alias(join_key), explode(search_shard(items))
            )
            for items in other_shards
        )
        matches = reduce(DataFrame.union, map(written_out, shard_matches)).toDF(
            join_key, extra_col
        )
        matches = broadcast_if_small(
            matches.groupBy(join_key).agg(collect_set(extra_col).alias(extra_col)),
            matches.count(),
        )
        joined = docs_with_leaks.join(
            matches, digest(text_or_empty()) == col(join_key), "left"
        )
        docs_with_leaks = joined.withColumn(
            leaks_col, coalesce(concat(leaks_col, extra_col), leaks_col)
        ).drop(join_key, extra_col)
    return docs_with_leaks.withColumn(leaks_col, sort_array(array_distinct(leaks_col)))


def _shard_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards of at most `index_bytes` plus the size of one item."""
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    items = items.withColumn("size", octet_length("text") + 8)
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= index_bytes:
        return [items]
    items = with_running_total(items, ["item_id"], "size", "place")
    return [
        items.filter(f"place.start div {index_bytes} = {shard_id}")
        for shard_id in range(math.ceil(total_bytes / index_bytes))
    ]


class BenchmarkIndex:
    """A search index holding the word hashes and segment hashes of a set of benchmark items."""

    def __init__(self, items: pa.Table, threshold: EditDistanceThreshold):
        self._ids = items["item_id"].to_pylist()
        word_lists = [
            hash_words(texts).to_arrow()
            for texts in iter_chunks(items["text"].combine_chunks())
        ]
        self._words = RaggedArray.from_arrow(
            pa.concat_arrays([pa.array([], pa.list_(pa.uint64())), *word_lists])
        )
        self._budgets = threshold.of(self._words.lengths)

        segment_counts = np.where(self._words.lengths > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        word_counts = self._words.lengths[item_idx]
        starts = segment_idx * word_counts // segment_counts[item_idx]
        lengths = (segment_idx + 1) * word_counts // segment_counts[item_idx] - starts
        self._part_lengths = set(lengths.tolist())
        hashes = np.zeros(len(item_idx), np.uint64)
        for size, ngram_hashes in _rolling_hashes(
            self._words.values, self._part_lengths
        ):
            hashes[lengths == size] = ngram_hashes[
                (self._words.offsets[item_idx] + starts)[lengths == size]
            ]
        order = np.argsort(hashes)
        self._part_hashes = hashes[order]
        self._part_items = item_idx[order]
        self._part_starts = starts[order]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches for each text."""
        words = hash_words(texts)
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, end in self._stretches(words):
            pattern = self._words[item_idx].tolist()
            window = words.values[start:end].tolist()
            # Prune by lower bound: each word of the item that is missing from the window costs one edit.
            if (
                sum(map(set(window).__contains__, pattern))
                < len(pattern) - self._budgets[item_idx]
            ):
                continue
            distance, match_end = find_best_substring_match(pattern, window)
            if distance <= self._budgets[item_idx]:
                candidate = distance, start + match_end - int(words.offsets[text_idx])
                best_matches[text_idx][item_idx] = min(
                    candidate, best_matches[text_idx].get(item_idx, candidate)
                )
        leaks = [
            [
                (distance, self._ids[item_idx], end)
                for item_idx, (distance, end) in matches.items()
            ]
            for matches in best_matches
        ]
        leak_type = pa.struct(
            {"distance": pa.int32(), "item_id": pa.int64(), "end_word": pa.int64()}
        )
        return pa.array(leaks, pa.list_(leak_type))

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """Return the sorted positions of segment hits, each with its first matching segment index and match count."""
        # A lookup table of hash prefixes filters out most positions before the binary search.
        shift = np.uint64(64 - min(26, len(self._part_hashes).bit_length() + 7))
        prefix_filter = np.zeros(2 ** (64 - int(shift)), bool)
        prefix_filter[self._part_hashes >> shift] = True
        hit_batches = [np.empty((3, 0), np.int64)]
        for _, ngram_hashes in _rolling_hashes(words, self._part_lengths):
            positions = np.flatnonzero(
                prefix_filter[(ngram_hashes >> shift).view(np.int64)]
            )
            first, end = (
                np.searchsorted(self._part_hashes, ngram_hashes[positions], side)
                for side in ("left", "right")
            )
            hit_batches.append(
                np.array([positions, first, end - first])[:, end > first]
            )
        hits = np.concatenate(hit_batches, axis=1)
        return hits[:, np.argsort(hits[0])]

    def _stretches(self, words: RaggedArray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start, end) for each candidate window, merging overlapping windows."""
        positions, first_segments, counts = self._hits(words.values)
        lengths = self._words.lengths
        for batch in chunk_slices(lengths_to_offsets(counts), _HITS_PER_STEP):
            position = np.repeat(positions[batch], counts[batch])
            segment_idx = concat_ranges(first_segments[batch], counts[batch])
            text_idx = words.owners(position)
            item_idx = self._part_items[segment_idx]
            aligned_start = position - self._part_starts[segment_idx]
            start = np.maximum(
                aligned_start - self._budgets[item_idx], words.offsets[text_idx]
            )
            end = np.minimum(
                aligned_start + lengths[item_idx] + self._budgets[item_idx],
                words.offsets[text_idx + 1],
            )
            text_idx, item_idx, start, end = np.array([text_idx, item_idx, start, end])[
                :, np.lexsort([aligned_start, item_idx, text_idx])
            ]
            is_boundary = (
                (text_idx[1:] != text_idx[:-1])
                | (item_idx[1:] != item_idx[:-1])
                | (start[1:] > end[:-1])
            )
            is_first = np.concatenate([[True], is_boundary])
            is_last = np.concatenate([is_boundary, [True]])
            yield from zip(
                text_idx[is_first].tolist(),
                item_idx[is_first].tolist(),
                start[is_first].tolist(),
                end[is_last].tolist(),
            )


def find_best_substring_match(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the first such substring's end.

    Each column of the distance matrix is encoded as two bit vectors, marking the rows with vertical deltas +1 and -1.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | (full_mask & ~(diagonal_zero | vertical_pos))
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        if distance < best_match[0]:
            best_match = distance, end
        vertical_pos = full_mask & (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        )
        vertical_neg = full_mask & (horizontal_pos << 1) & diagonal_zero
    return best_match


def _rolling_hashes(
    words: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of `lengths` with the rolling hashes of all word n-grams of that length."""
    ngram_hashes = words
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * HASH_BASE + words[length:]
