"""Pairwise comparison features and synthetic training pairs for customer matching.

`person` is a struct of name tokens (`words`), join date (`joined`) and customer `number`; unknown fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    date_add,
    get,
    inline,
    lead,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerhouse.learning.features import assemble_features

# Each record is paired with an unrelated record from a hash bucket of about this size.
_NEGATIVE_SAMPLING_GROUP_SIZE = 64

# Shorter customer numbers are too often one edit apart by chance.
_LONG_NUMBER_LENGTH = 8


def with_comparison_features(pairs: DataFrame) -> DataFrame:
    """Add a `features` vector to record pairs with `person`, `other` and `joint_account` columns."""
    words = col("person.words")
    other_words = col("other.words")
    edit_distances = concat(
        _min_edit_distances(words, other_words), _min_edit_distances(other_words, words)
    )
    both_have_names = (size(words) > 0) & (size(other_words) > 0)
    same_date, same_number = (
        col(f"person.{field}") == col(f"other.{field}")
        for field in ("joined", "number")
    )
    similar_name = array_max("_slips") <= 1
    number = col("person.number")
    features = [
        similar_name,
        array_max("_slips") == 0,
        array_min("_slips") <= 1,
        _capped_edit_distance(get(words, 0), get(other_words, 0)) <= 1,
        _is_abbreviation(words, other_words) | _is_abbreviation(other_words, words),
        ~both_have_names,
        same_date,
        ~same_date,
        same_number,
        similar_name
        & (length(number) >= _LONG_NUMBER_LENGTH)
        & (_capped_edit_distance(number, col("other.number")) == 1),
        col("joint_account"),
    ]
    return assemble_features(pairs.withColumn("_slips", edit_distances), features).drop(
        "_slips"
    )


def generate_training_pairs(profiles: DataFrame, sample_size: int) -> DataFrame:
    """Generate one synthetic pair per variant for each of `sample_size` profiles, with `label` 1 for a match.

    Real duplicates are unlabelled and would contaminate any negative examples sampled from real pairs. Instead,
    positives add data entry errors to a real record, and hard negatives mix in fields from an unrelated record.
    """
    person_hash = xxhash64("person")
    bucket_window = Window.partitionBy(
        pmod(person_hash, lit(sample_size // _NEGATIVE_SAMPLING_GROUP_SIZE + 1))
    ).orderBy(person_hash)
    paired_df = profiles.select(
        "person", lead("person").over(bucket_window).alias("stranger")
    )

    words = col("person.words")
    join_date = col("person.joined")
    number = col("person.number")
    given_name = F.slice(words, 1, 1)
    surname = F.slice(words, 2, size(words))
    other_words = coalesce(
        "stranger.words", transform(words, lambda word: F.hex(xxhash64(word)))
    )
    other_given_name = F.slice(other_words, 1, 1)
    other_surname = F.slice(other_words, 2, size(other_words))
    other_date = date_add(join_date, 1)
    other_number = F.hex(xxhash64(number))
    mistyped_number = when(
        length(number) >= _LONG_NUMBER_LENGTH, concat(number, lit("0"))
    )
    empty_name = F.slice(words, 1, 0)
    null_date = lit(None).cast("date")
    initial = array(substring(get(words, 0), 1, 1))
    # Each variant holds the other record's name, join date and customer number, a joint account flag and the label.
    variants = [
        (words, join_date, number, False, True),
        (words, join_date, other_number, False, True),
        (
            concat(_inject_typos(given_name), surname),
            join_date,
            other_number,
            False,
            True,
        ),
        (
            concat(given_name, _inject_typos(surname)),
            join_date,
            other_number,
            False,
            True,
        ),
        (
            concat(surname, _inject_typos(given_name)),
            join_date,
            other_number,
            False,
            True,
        ),
        (_inject_typos(words), join_date, other_number, False, True),
        (
            concat(given_name, _inject_typos(surname)),
            other_date,
            mistyped_number,
            False,
            True,
        ),
        (concat(initial, surname), join_date, other_number, False, True),
        (concat(_inject_typos(given_name), surname), other_date, number, False, True),
        (concat(surname, given_name), null_date, other_number, True, True),
        (
            concat(given_name, _inject_typos(surname)),
            null_date,
            other_number,
            True,
            True,
        ),
        (concat(given_name, other_surname), join_date, number, False, True),
        (empty_name, join_date, number, False, True),
        (words, other_date, other_number, False, False),
        (words, other_date, other_number, True, False),
        (words, null_date, other_number, False, False),
        (concat(other_given_name, surname), join_date, other_number, True, False),
        (concat(given_name, other_surname), join_date, other_number, False, False),
        (concat(given_name, other_surname), other_date, number, False, False),
        (concat(other_given_name, surname), null_date, number, False, False),
        (other_words, join_date, other_number, True, False),
        (empty_name, join_date, other_number, True, False),
        (empty_name, null_date, number, False, False),
    ]
    pairs = [
        struct(
            struct(
                name.alias("words"), joined_on.alias("joined"), cust_no.alias("number")
            ).alias("other"),
            lit(joint_account).alias("joint_account"),
            lit(float(is_match)).alias("label"),
        )
        for name, joined_on, cust_no, joint_account, is_match in variants
    ]
    return paired_df.select("person", inline(array(*pairs))).filter(
        "other.number IS NOT NULL"
    )


def _inject_typos(words: Column) -> Column:
    """Replace one character in each word, at a position determined by the word's hash."""
    return transform(
        words,
        lambda word: overlay(word, lit("?"), pmod(F.hash(word), length(word)) + 1),
    )


def _capped_edit_distance(left: Column, right: Column) -> Column:
    """Return 0 for equal strings, 1 for a single substitution, deletion, insertion or transposition, otherwise 2."""
    distance = levenshtein(left, right, 2)
    is_transposition = (distance == 2) & (
        sort_array(split(left, "")) == sort_array(split(right, ""))
    )
    return (
        when(left == right, 0)
        .when((distance == 1) | is_transposition, 1)
        .when(left != right, 2)
    )


def _min_edit_distances(words: Column, other_words: Column) -> Column:
    return transform(
        words,
        lambda word: array_min(
            transform(other_words, lambda other: _capped_edit_distance(word, other))
        ),
    )


def _is_abbreviation(words: Column, other_words: Column) -> Column:
    return words == concat(
        array(substring(get(other_words, 0), 1, 1)),
        F.slice(other_words, 2, size(other_words)),
    )
