"""Sentence segmentation and term extraction (words and stems) for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhouse.llm.words import (
    RaggedArray,
    TextPieces,
    to_byte_arrays,
    characters_matching,
    lengths_to_offsets,
)

STEM_LENGTHS = (4, 5, 6, 7)


def extract_terms(pieces: pa.StringArray) -> tuple[pa.StringArray, RaggedArray]:
    """Return the distinct terms, and each piece's terms as indices into that array.

    A term is a lowercase word, or a word prefix followed by `*`. These stems let a model generalize across
    inflected forms of a word.
    """
    lowercased = pc.utf8_lower(pieces)
    code_points = np.frombuffer(
        to_byte_arrays(lowercased).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    piece_offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
    cleaned = np.where(
        characters_matching(r"[\p{L}\p{M}\p{N}]")[code_points],
        code_points,
        np.uint32(ord(" ")),
    )
    lines = (
        np.insert(cleaned, piece_offsets[1:], ord("\n")).tobytes().decode("utf-32-le")
    )
    words_per_piece = pc.ascii_split_whitespace(
        pc.split_pattern(pa.array([lines]), "\n").flatten()[:-1]
    )
    words = words_per_piece.flatten()
    word_piece_ids = words_per_piece.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()

    terms = [words.filter(lengths > 0)]
    term_piece_ids = [word_piece_ids[lengths > 0]]
    for length in STEM_LENGTHS:
        terms.append(
            pc.utf8_replace_slice(words.filter(lengths >= length), length, 2**31, "*")
        )
        term_piece_ids.append(word_piece_ids[lengths >= length])
    encoded = pa.concat_arrays(terms).dictionary_encode()
    term_piece_ids = np.concatenate(term_piece_ids)
    term_ids = encoded.indices.to_numpy()[np.argsort(term_piece_ids, kind="stable")]
    return encoded.dictionary, RaggedArray(
        term_ids, lengths_to_offsets(np.bincount(term_piece_ids, minlength=len(pieces)))
    )


@dataclass(frozen=True)
class Sentences:
    """Sentence boundaries: sentence `i` starts at piece `offsets[i]`, and text `j` at sentence `per_text[j]`."""

    pieces: TextPieces
    offsets: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts into sentences at line breaks and at whitespace following `.`, `!` or `?`."""
        pieces = TextPieces.of(texts)
        codes = pieces.codes.values

        def matches(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(pieces.distinct, pattern).to_numpy(
                zero_copy_only=False
            )[codes]

        is_boundary = np.append(matches(r"^\s*\n"), True)
        is_boundary[1:-1] |= matches(r"""[.!?]["')\]]*$""")[:-1] & matches(r"^\s")[1:]
        is_boundary[pieces.codes.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return cls(pieces, offsets, np.searchsorted(offsets, pieces.codes.offsets))

    def known_terms(self, vocabulary: pa.StringArray) -> RaggedArray:
        """Return each sentence's in-vocabulary term occurrences as indices into `vocabulary`."""
        terms, piece_terms = extract_terms(self.pieces.distinct)
        vocab_ids = (
            pc.index_in(terms, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()[piece_terms.values]
        )
        in_vocab = RaggedArray(
            vocab_ids[vocab_ids >= 0],
            lengths_to_offsets(RaggedArray(vocab_ids >= 0, piece_terms.offsets).sums()),
        )
        occurrences = in_vocab.take(self.pieces.codes.values)
        return RaggedArray(occurrences.values, occurrences.offsets[self.offsets])

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given sentence's start and end code point offsets in its text, excluding leading whitespace."""
        distinct = self.pieces.distinct
        codes = self.pieces.codes
        starts = lengths_to_offsets(pc.utf8_length(distinct).to_numpy()[codes.values])
        first = self.offsets[sentence_ids]
        end = self.offsets[sentence_ids + 1]
        trimmed_lengths = pc.utf8_length(
            pc.utf8_ltrim_whitespace(distinct.take(codes.values[first]))
        ).to_numpy()
        text_start = starts[codes.offsets[codes.owners(first)]]
        return (starts[first + 1] - trimmed_lengths - text_start).astype(np.int32), (
            starts[end] - text_start
        ).astype(np.int32)
