"""Word-level processing of Arrow text batches, computed once per distinct word.

Most operators here spend their time on values that depend on a single word: its token ids, its hash or its model
weight. A batch is therefore split into *pieces*, each a word with its leading whitespace or a run of punctuation.
Only the distinct pieces are processed, and the results are mapped back to the texts by array lookups.
"""

from __future__ import annotations

import string
import sys
import unicodedata
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 5 * 2**20
CACHE_BYTES = 32 * 2**20

# An odd 64-bit constant (the golden ratio) for combining hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Scripts that are written without spaces; each of their characters counts as a word.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_WORD = regex.compile(rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED}]]+|[{_UNSPACED}]")

_OTHER, _SPACE, _ALPHANUMERIC, _PUNCTUATION = range(4)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with total length at most `limit`. A longer segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric lists stored in one flat array. List `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[Sequence], dtype: type) -> RaggedArray:
        """Build from Python lists."""
        offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
        return cls(np.fromiter(chain.from_iterable(lists), dtype, offsets[-1]), offsets)

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array without copying the values."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at `indices`."""
        return RaggedArray.from_arrow(self.to_arrow().take(indices))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in `values` to the index of the list that contains it."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        dtype = np.float64 if self.values.dtype.kind == "f" else np.int64
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums


def to_byte_arrays(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each UTF-8 string or binary value, treating nulls as empty."""
    if len(texts) == 0:
        return RaggedArray.of([], np.uint8)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def to_binary_array(content: RaggedArray) -> pa.BinaryArray:
    """Convert byte arrays to an Arrow binary array. The inverse of `to_byte_arrays`."""
    buffers = [
        None,
        pa.array(content.offsets, pa.int32()).buffers()[1],
        pa.py_buffer(content.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(content), buffers)


def iter_chunks(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of texts or lists with at most `limit` bytes or items. An oversized row gets its own chunk."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    for row_slice in chunk_slices(
        lengths_to_offsets(lengths.fill_null(0).to_numpy()), limit
    ):
        yield values[row_slice]
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain every page it allocated.
        pa.default_memory_pool().release_unused()


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, much faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=None)
def characters_matching(character_class: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, for a regex character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


@dataclass(frozen=True)
class TextPieces:
    """Texts split losslessly into dictionary-encoded pieces. Null and empty texts have no pieces."""

    distinct: pa.StringArray
    codes: RaggedArray

    @classmethod
    def of(
        cls, texts: pa.Array, punctuation: Iterable[str] = string.punctuation
    ) -> TextPieces:
        """Split before whitespace runs that start with an ASCII character, and between ASCII words and `punctuation`."""
        content = to_byte_arrays(texts)
        class_table = np.full(256, _OTHER, np.uint8)
        class_table[list(string.whitespace.encode())] = _SPACE
        class_table[list((string.ascii_letters + string.digits).encode())] = (
            _ALPHANUMERIC
        )
        class_table[list(map(ord, punctuation))] = _PUNCTUATION
        byte_classes = np.frombuffer(
            content.values.tobytes().translate(class_table.tobytes()), np.uint8
        )

        is_boundary = np.ones(len(byte_classes) + 1, bool)
        before = byte_classes[:-1]
        after = byte_classes[1:]
        is_boundary[1:-1] = ((after == _SPACE) & (before != _SPACE)) | (
            (after == _PUNCTUATION) & (before == _ALPHANUMERIC)
        )
        after_multibyte = np.flatnonzero(is_boundary[2:] & (content.values[1:] >= 0x80))
        is_boundary[
            after_multibyte[np.isin(content.values[after_multibyte], _WIDE_SPACE_BYTES)]
            + 2
        ] = False
        is_boundary[content.offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        encoded = (
            to_binary_array(RaggedArray(content.values, boundaries))
            .view(pa.string())
            .dictionary_encode()
        )
        return cls(
            encoded.dictionary,
            RaggedArray(
                encoded.indices.to_numpy(), np.searchsorted(boundaries, content.offsets)
            ),
        )

    def joined(self, per_piece: RaggedArray) -> RaggedArray:
        """Concatenate the per-piece lists for each text."""
        gathered = per_piece.take(self.codes.values)
        return RaggedArray(gathered.values, gathered.offsets[self.codes.offsets])

    def summed(self, per_piece: np.ndarray) -> np.ndarray:
        """Sum the per-piece values for each text."""
        return RaggedArray(per_piece[self.codes.values], self.codes.offsets).sums()


class _PieceCache:
    """LRU cache of per-piece results. Entries from earlier batches are evicted to fit `CACHE_BYTES`."""

    _PIECES_PER_CALL = 20_000

    def __init__(self) -> None:
        self._known: pa.RecordBatch | None = None

    def results(
        self, pieces: pa.StringArray, compute: Callable[[list[str]], RaggedArray]
    ) -> RaggedArray:
        cache = self._known
        if cache is None:
            cache = pa.record_batch(
                {"piece": pieces[:0], "result": compute([]).to_arrow()}
            )
        piece_idx = (
            pc.index_in(cache["piece"], value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(piece_idx >= 0)
        result_idx = np.full(len(pieces), -1)
        result_idx[piece_idx[hits]] = np.arange(len(hits))
        misses = pieces.filter(result_idx < 0)
        result_idx[result_idx < 0] = np.arange(len(hits), len(pieces))

        parts = [cache["result"].take(hits)]
        for start in range(0, len(misses), self._PIECES_PER_CALL):
            parts.append(
                compute(
                    to_strings(misses.slice(start, self._PIECES_PER_CALL))
                ).to_arrow()
            )
        current = pa.record_batch(
            {"piece": pieces, "result": pa.concat_arrays(parts).take(result_idx)}
        )

        older = cache.filter(piece_idx < 0)
        free_bytes = max(0, CACHE_BYTES - current.nbytes)
        self._known = pa.concat_batches(
            [
                current,
                older.slice(
                    0, len(older) * free_bytes // max(older.nbytes, free_bytes, 1)
                ),
            ]
        )
        return RaggedArray.from_arrow(current["result"])


@lru_cache(maxsize=1)
def _get_piece_cache(purpose: Hashable) -> _PieceCache:
    return _PieceCache()


def compute_with_cache(
    pieces: TextPieces, compute: Callable[[list[str]], RaggedArray]
) -> RaggedArray:
    """Apply `compute` to the distinct pieces, reusing results cached in this worker process.

    A worker caches results for one function at a time, so its memory use does not grow with the number of operators.
    """
    return _get_piece_cache(compute).results(pieces.distinct, compute)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return 64-bit hashes of each text's words (runs of letters and digits), NFKC-normalised and case-folded."""
    pieces = TextPieces.of(texts)
    return pieces.joined(compute_with_cache(pieces, _hash_piece_words))


def _hash_piece_words(pieces: list[str]) -> RaggedArray:
    word_lists = [
        _WORD.findall(unicodedata.normalize("NFKC", piece).casefold())
        for piece in pieces
    ]
    offsets = lengths_to_offsets(
        np.fromiter(map(len, word_lists), np.int64, len(word_lists))
    )
    words = map(str.encode, chain.from_iterable(word_lists))
    return RaggedArray(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, offsets[-1]), offsets
    )
