"""Word shingling, MinHash signatures, and Bayesian early pruning of candidate pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerhouse.llm.words import (
    HASH_BASE,
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
    chunk_slices,
    hash_words,
)

_SHINGLES_PER_STEP = 2**16
_BITSET_WORDS_PER_STEP = 2**18


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard index of their shingle sets is at least `threshold`.

    A shingle is `shingle_words` consecutive words, and a shorter text is a single shingle. Words are runs of letters
    and digits, ignoring case and Unicode normal form. A text without words matches only identical text, ignoring
    leading and trailing whitespace. Shingles are compared by 64-bit hashes.

    A candidate pair matches on all `band_rows` MinHash values in at least one of the `bands`. It is pruned once its
    probability of reaching the threshold falls below `tolerance`. `miss_probability` bounds the false negative rate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.tolerance < 1:
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be positive")

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative match count that a pair needs after each band to remain a candidate.

        With a uniform prior, m matches among n values give the posterior Beta(m + 1, n - m + 1). Its mass above the
        threshold t is the probability of at most m successes in n + 1 trials with success probability t.
        """
        min_matches = []
        for num_compared in range(
            self.band_rows, self.bands * self.band_rows + 1, self.band_rows
        ):
            posteriors = accumulate(_binomial_pmf(num_compared + 1, self.threshold))
            min_matches.append(
                min(
                    num_compared,
                    sum(posterior < self.tolerance for posterior in posteriors),
                )
            )
        return min_matches

    def miss_probability(self, jaccard: float) -> float:
        """Return an upper bound on the probability that a pair with this similarity shares no band or is pruned."""
        match_pmf, prune_prob = np.ones(1), 0.0
        for min_matches in self.least_matches:
            match_pmf = np.convolve(match_pmf, _binomial_pmf(self.band_rows, jaccard))
            prune_prob += match_pmf[:min_matches].sum()
            match_pmf[:min_matches] = 0
        return min(1.0, prune_prob + (1 - jaccard**self.band_rows) ** self.bands)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = hash_words(texts)
        pad_lengths = np.maximum(0, self.shingle_words - words.lengths)
        pad_values = np.zeros(len(texts), np.uint64)
        for row in np.flatnonzero(words.lengths == 0):
            pad_values[row] = xxh3_64_intdigest(
                (texts[row].as_py() or "").strip().encode()
            )
        padded = np.insert(
            words.values,
            np.repeat(words.offsets[1:], pad_lengths),
            np.repeat(pad_values, pad_lengths),
        )
        rolling_hash = padded
        for shift in range(1, self.shingle_words):
            rolling_hash = rolling_hash[:-1] * HASH_BASE + padded[shift:]
        counts = words.lengths + pad_lengths - self.shingle_words + 1
        shingles = mix_hashes(
            rolling_hash[
                concat_ranges(
                    lengths_to_offsets(words.lengths + pad_lengths)[:-1], counts
                )
            ]
        )
        return [
            _sorted_unique(hashes)
            for hashes in np.split(shingles, lengths_to_offsets(counts)[1:-1])
        ]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the fingerprint (`set_key`), `size` and MinHash `signature` of each text's shingle set."""
        sets = self.shingle_sets(texts)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        num_hashes = self.bands * self.band_rows
        multipliers = mix_hashes(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        # Keep 16 bits of each MinHash value. Collisions are rare and only add candidates.
        signatures = np.empty((num_hashes, len(sets)), "<u2")
        for chunk in chunk_slices(offsets, _SHINGLES_PER_STEP):
            shingles, starts = (
                np.concatenate(sets[chunk]).astype(np.uint32),
                offsets[chunk] - offsets[chunk.start],
            )
            for minhashes, multiplier in zip(signatures, multipliers):
                minhashes[chunk] = np.minimum.reduceat(shingles * multiplier, starts)
        packed = RaggedArray(
            signatures.T.ravel().view(np.uint8),
            np.arange(len(sets) + 1) * 2 * num_hashes,
        )
        keys = pa.array([xxh3_128_digest(shingles) for shingles in sets], pa.binary())
        columns = [keys, np.diff(offsets), to_binary_array(packed)]
        return pa.StructArray.from_arrays(columns, ["set_key", "size", "signature"])

    def prune(
        self,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        source_band: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare pairs of `signatures` columns band by band, and return the pairs that remain candidates.

        A pair is generated for every band that its sets share. To deduplicate, it is kept only for the first one.
        """
        matches = np.zeros(len(left), np.int16)
        for band, min_matches in enumerate(self.least_matches):
            if not len(left):
                break
            band_matches = np.zeros(len(left), np.int16)
            for minhashes in signatures[
                band * self.band_rows : (band + 1) * self.band_rows
            ]:
                band_matches += minhashes.take(left) == minhashes.take(right)
            matches += band_matches
            is_canonical = np.where(
                band_matches == self.band_rows, source_band <= band, source_band != band
            )
            keep_idx = np.flatnonzero(is_canonical & (matches >= min_matches))
            left = left[keep_idx]
            right = right[keep_idx]
            matches = matches[keep_idx]
            source_band = source_band[keep_idx]
        return left, right


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact intersection size, using bitsets of the elements that occur in multiple sets."""
    set_idx = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_idx = set_idx[is_shared[codes]]
    bit_idx = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    sizes = np.zeros(len(left), np.int64)
    num_bits = int(is_shared.sum())
    num_words = max(1, min((num_bits + 63) // 64, _BITSET_WORDS_PER_STEP // len(sets)))
    pairs_per_step = _BITSET_WORDS_PER_STEP // num_words
    for start_bit in range(0, num_bits, 64 * num_words):
        in_chunk = (bit_idx >= start_bit) & (bit_idx < start_bit + 64 * num_words)
        bits = np.zeros((len(sets), 64 * num_words), bool)
        bits[set_idx[in_chunk], bit_idx[in_chunk] - start_bit] = True
        bitsets = np.packbits(bits, axis=1).view(np.uint64)
        for start in range(0, len(left), pairs_per_step):
            pairs = slice(start, start + pairs_per_step)
            sizes[pairs] += np.bitwise_count(
                bitsets[left[pairs]] & bitsets[right[pairs]]
            ).sum(axis=1, dtype=np.int64)
    return sizes


def jaccard_to_centre(centre: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Compute the exact Jaccard index between `centre` and each of `sets`, which must all be non-empty."""
    sizes = np.array([len(elements) for elements in sets])
    in_centre = pc.is_in(pa.array(np.concatenate(sets)), pa.array(centre)).to_numpy(
        zero_copy_only=False
    )
    overlap = RaggedArray(in_centre, lengths_to_offsets(sizes)).sums()
    return overlap / (sizes + len(centre) - overlap)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def _binomial_pmf(n: int, p: float) -> list[float]:
    """Return the probabilities of 0 to `n` successes in `n` trials with success probability `p`."""
    return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
