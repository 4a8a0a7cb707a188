"""Byte-level byte pair encoding and decoding, with the same results as the `tokenizers` library.

Symbols form a doubly linked list, and a priority queue holds the possible merges by rank. A merge makes its
neighbours' entries stale; they stay in the queue and are skipped when they come up. A word of n bytes thus takes
O(n log n), however long it is. No rows are shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from ledgerhouse.llm.columns import make_batch_udf, text_or_empty, with_struct_fields
from ledgerhouse.llm.tokenizer_files import (
    BYTE_LEVEL_TOKENIZER,
    read_definition,
    get_safe_split_punctuation,
)
from ledgerhouse.llm.words import (
    RaggedArray,
    TextPieces,
    to_binary_array,
    iter_chunks,
    lengths_to_offsets,
    compute_with_cache,
)

# Byte-level vocabularies write these bytes as the Latin-1 character of the same number, and all others as the
# characters from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_NO_SYMBOL = -1
_IDS_PER_CHUNK = 2**20


def encode(
    docs: DataFrame, tokenizer: str = BYTE_LEVEL_TOKENIZER, text: str = "text"
) -> DataFrame:
    """Add `token_ids`: the whole text's ids, with nothing added, cut off or padded.

    A special string inside a text becomes its special id. Null and empty texts give no ids. Every row is kept,
    repeated ones too, and an existing column `token_ids` is replaced.
    """
    compute = partial(_encode_batch, load_validated_definition(tokenizer))
    encoded = make_batch_udf(
        docs.sparkSession, compute, "struct<token_ids: array<int>>"
    )
    return with_struct_fields(docs, encoded(text_or_empty(text)))


def decode(
    rows: DataFrame, tokenizer: str = BYTE_LEVEL_TOKENIZER, ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded`: the vocabulary strings of the ids, special ones included, joined together.

    Null and unknown ids are skipped, a null list gives the empty text, and bytes that are not UTF-8 become U+FFFD.
    Every row is kept, and an existing column `decoded` is replaced.
    """
    compute = partial(_decode_batch, load_validated_definition(tokenizer))
    decoded = make_batch_udf(
        rows.sparkSession, compute, "struct<decoded: string>", _IDS_PER_CHUNK
    )
    return with_struct_fields(rows, decoded(ids))


def round_trip(
    docs: DataFrame, tokenizer: str = BYTE_LEVEL_TOKENIZER, text: str = "text"
) -> DataFrame:
    """The same as `decode` after `encode`, but with one Python worker per task instead of two."""
    compute = partial(_round_trip_batch, load_validated_definition(tokenizer))
    both = make_batch_udf(
        docs.sparkSession, compute, "struct<token_ids: array<int>, decoded: string>"
    )
    return with_struct_fields(docs, both(text_or_empty(text)))


class BytePairModel:
    """The vocabulary and merges of a byte-level tokenizer."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _validate_byte_level_bpe(spec)
        vocabulary = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._byte_ids = [
            vocabulary[symbol]
            for symbol in sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get)
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocabulary[left + right] for left, right in merges]

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self.punctuation = get_safe_split_punctuation(self._special_ids)

        strings = {
            number: bytes(map(_SYMBOL_TO_BYTE.get, token))
            for token, number in vocabulary.items()
        }
        strings |= {
            number: content.encode() for content, number in self._special_ids.items()
        }
        # One more, empty string stands for every unknown id.
        self.strings = RaggedArray.of(
            [strings.get(number, b"") for number in range(max(strings) + 2)], np.uint8
        )

    def pre_tokens(self, piece: str) -> Iterator[bytes | int]:
        """The stretches within which symbols may merge, and the id of each special string between them."""
        if piece.removeprefix(" ").isalpha() and not self._special.search(piece):
            yield piece.encode()
            return
        for index, part in enumerate(self._special.split(piece)):
            if index % 2:
                yield self._special_ids[part]
            else:
                yield from (
                    part[start:end].encode()
                    for _, (start, end) in self._splitter.pre_tokenize_str(part)
                )

    def merge(self, pre_token: bytes) -> list[int]:
        """Apply merges, lowest rank first and leftmost among equals, until none is left."""
        rank_of = self._ranks.get
        # The closing symbol is the neighbour of both ends, as index -1 and as the last index.
        symbols = [*map(self._byte_ids.__getitem__, pre_token), _NO_SYMBOL]
        before = list(range(-1, len(pre_token)))
        after = list(range(1, len(symbols) + 1))
        ranks = map(rank_of, zip(symbols, symbols[1:]))
        queue = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            right = after[left]
            if rank_of((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = self._merged_ids[rank]
            symbols[right] = _NO_SYMBOL
            previous, following = before[left], after[right]
            after[left], before[following] = following, left
            if (rank := rank_of((symbols[previous], merged))) is not None:
                heappush(queue, (rank, previous))
            if (rank := rank_of((merged, symbols[following]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text."""
        pieces = TextPieces.of(texts, self.punctuation)
        return pieces.joined(compute_with_cache(pieces, self._encode_pieces))

    def decode(self, ids: pa.Array) -> pa.StringArray:
        """The text of each list of ids."""
        unknown = len(self.strings) - 1
        numbers = ids.flatten().fill_null(-1).to_numpy()
        strings = self.strings.take(
            np.where((numbers >= 0) & (numbers < unknown), numbers, unknown)
        )
        firsts = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = to_binary_array(RaggedArray(strings.values, strings.offsets[firsts]))
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )

    def _encode_pieces(self, pieces: list[str]) -> RaggedArray:
        ids, offsets = [], [0]
        for piece in pieces:
            for pre_token in self.pre_tokens(piece):
                ids += (
                    self.merge(pre_token)
                    if isinstance(pre_token, bytes)
                    else [pre_token]
                )
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, np.int32), np.array(offsets))


@lru_cache(maxsize=2)
def load_model(definition: str) -> BytePairModel:
    """The model of this tokenizer file, parsed once per process."""
    return BytePairModel(definition)


def load_validated_definition(tokenizer: str) -> str:
    """Read a tokenizer file, and fail before any job starts if it is not of the supported kind."""
    definition = read_definition(tokenizer)
    load_model(definition)
    return definition


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    extras = [
        spec["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if model.get("type") != "BPE" or splitter.get("type") != "ByteLevel" or any(extras):
        raise ValueError(
            "only byte-level BPE without normaliser, prefix space, affixes or dropout is supported"
        )


def _encode_batch(definition: str, texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        [load_model(definition).encode(texts).to_arrow()], ["token_ids"]
    )


def _decode_batch(definition: str, ids: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([load_model(definition).decode(ids)], ["decoded"])


def _round_trip_batch(definition: str, texts: pa.Array) -> pa.Array:
    model = load_model(definition)
    ids = model.encode(texts).to_arrow()
    decoded = pa.concat_arrays(
        [model.decode(chunk) for chunk in iter_chunks(ids, _IDS_PER_CHUNK)]
    )
    return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])
