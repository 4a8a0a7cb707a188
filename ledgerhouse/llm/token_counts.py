"""Exact token counting that skips BPE merges when the result is already known.

A vocabulary string does not always encode to a single token: lower-rank merges may split it differently. Each
vocabulary string is therefore encoded once, before any job starts. Pre-tokens verified to be a single token are
counted with a set lookup, and only the rest are merged. No token ids are stored and no rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerhouse.llm.bpe import load_validated_definition, load_model
from ledgerhouse.llm.columns import make_batch_udf, text_or_empty, with_struct_fields
from ledgerhouse.llm.tokenizer_files import BYTE_LEVEL_TOKENIZER
from ledgerhouse.llm.words import RaggedArray, TextPieces, compute_with_cache


def count_tokens(
    docs: DataFrame, tokenizer: str = BYTE_LEVEL_TOKENIZER, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full, untruncated text under a byte-level tokenizer.

    A special token in the text counts as one token; none are added. Null and empty texts count as 0. All rows are
    preserved, including duplicates, and an existing `n_tokens` column is overwritten.
    """
    definition = load_validated_definition(tokenizer)
    counter = TokenCounter(definition, whole_tokens(definition))
    count_udf = make_batch_udf(
        docs.sparkSession, counter.count, "struct<n_tokens: bigint>"
    )
    return with_struct_fields(docs, count_udf(text_or_empty(text_col)))


@lru_cache(maxsize=2)
def whole_tokens(definition: str) -> frozenset[bytes]:
    """Return the vocabulary strings that encode to exactly one token."""
    model = load_model(definition)
    strings = (
        model.strings[token_id].tobytes() for token_id in range(len(model.strings))
    )
    return frozenset(string for string in strings if len(model.merge(string)) == 1)


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a tokenizer's JSON definition and its precomputed `whole_tokens`."""

    definition: str
    whole: frozenset[bytes]

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_tokens` for each text."""
        pieces = TextPieces.of(texts, load_model(self.definition).punctuation)
        return pa.StructArray.from_arrays(
            [pieces.summed(compute_with_cache(pieces, self).values)], ["n_tokens"]
        )

    def __call__(self, pieces: list[str]) -> RaggedArray:
        model = load_model(self.definition)

        def get_token_count(pre_token: bytes | int) -> int:
            return (
                1
                if pre_token in self.whole or isinstance(pre_token, int)
                else len(model.merge(pre_token))
            )

        counts = [
            sum(map(get_token_count, model.pre_tokens(piece))) for piece in pieces
        ]
        return RaggedArray(np.array(counts, np.int32), np.arange(len(pieces) + 1))
