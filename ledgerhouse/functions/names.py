"""Normalization and blocking keys for fuzzy matching of personal names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

# Latin letters with a stroke, which Unicode does not decompose, and their ASCII replacements.
_STROKED, _UNSTROKED = "đłø", "dlo"

_LATIN_LETTERS = filter(str.islower, map(chr, range(0xC0, 0x250)))
_ACCENTED = "".join(
    letter for letter in _LATIN_LETTERS if not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def tokenize_name(name: Column) -> Column:
    """Split a name into lowercase tokens, in order, without accents or punctuation. Null yields an empty array."""
    unaccented = translate(lower(name), _ACCENTED + _STROKED, _UNACCENTED + _UNSTROKED)
    normalized = regexp_replace(
        coalesce(unaccented, lit("")), r"[\p{InCombiningDiacriticalMarks}'’]", ""
    )
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def symmetric_delete_keys(text: Column) -> Column:
    """Hash `text` and each of its single-character deletions. An empty string yields an empty array.

    Two strings share a key if they differ by one substitution, deletion, insertion or adjacent transposition.
    """
    positions = sequence(lit(1), length(text) + 1)
    keys = transform(
        positions, lambda position: xxhash64(overlay(text, lit(""), position, 1))
    )
    return when(text != "", keys).otherwise(array())
