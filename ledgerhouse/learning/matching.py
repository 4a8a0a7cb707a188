"""Customer entity resolution: link ids that belong to the same person and select a master record.

Identical records are deduplicated into one *profile*. Blocking groups profiles that agree on two independent
attributes, and each pair in a block is scored by a logistic regression trained on synthetic pairs from `lookalikes`.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_repeat,
    ceil,
    col,
    concat,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    left,
    lit,
    nullif,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from ledgerhouse.functions.dates import date_lit
from ledgerhouse.functions.names import tokenize_name, symmetric_delete_keys
from ledgerhouse.functions.nulls import all_of, all_not_null
from ledgerhouse.learning.features import positive_class_probability
from ledgerhouse.learning.lookalikes import (
    with_comparison_features,
    generate_training_pairs,
)
from ledgerhouse.learning.store import ModelStore
from ledgerhouse.operators.dedupe import get_max_rows
from ledgerhouse.operators.graph import find_components_from_edges, with_component
from ledgerhouse.operators.skew import skew_join
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import checkpoint, create_literal_df
from ledgerhouse.sizing import bounded_tasks
from ledgerhouse.sources.feeds import BRANCH_CUSTOMERS, CUSTOMERS, LINKS

# Sentinel value that the feed uses for an unknown join date.
UNKNOWN_DATE = date(1900, 1, 1)

MATCH_THRESHOLD = 0.5
TRAINING_SAMPLE_SIZE = 1_000
PROFILES_PER_SLICE = 256

# Estimated number of blocks per record for a name of typical length. Used only for task sizing.
_BLOCKS_PER_RECORD = 150

_NAME_PREFIX_LENGTH = 5
_NAME_WORDS_FIELD = "person.words"
_JOIN_DATE_FIELD = "person.joined"
_NUMBER_FIELD = "person.number"


def build_customer_aliases(customers: DataFrame) -> DataFrame:
    """Return each id's distinct records with their latest record_date, a normalised `person` and a `profile` hash.

    Records with fewer than two of name, join date and customer number are too sparse to deduplicate across ids.
    """
    grouped = customers.filter(all_not_null("cust_id")).groupBy(
        "cust_id", "cust_no", "cust_name", "cust_join_date"
    )
    person = struct(
        tokenize_name(col("cust_name")).alias("words"),
        nullif("cust_join_date", date_lit(UNKNOWN_DATE)).alias("joined"),
        nullif(trim("cust_no"), lit("")).alias("number"),
    )
    aliases = grouped.agg(F.max("record_date").alias("record_date")).withColumn(
        "person", person
    )
    sparse_record_id = when(_completeness_score() < 2, col("cust_id")).alias("owner")
    return aliases.withColumn(
        "profile", xxhash64(to_json(struct("person", sparse_record_id)))
    )


def train_matcher(
    profiles: DataFrame, sample_size: int = TRAINING_SAMPLE_SIZE
) -> LogisticRegressionModel | None:
    """Train on synthetic pairs from up to `sample_size` complete profiles. Return None if no profile is complete."""
    sample_df = (
        profiles.filter((_completeness_score() == 3) & (size(_NAME_WORDS_FIELD) > 1))
        .orderBy("profile")
        .limit(sample_size)
    )
    train_df = (
        with_comparison_features(generate_training_pairs(sample_df, sample_size))
        .groupBy("features", "label")
        .count()
    )
    train_df = checkpoint(train_df.coalesce(1))
    return (
        None
        if train_df.isEmpty()
        else LogisticRegression(regParam=1e-4, tol=1e-4, weightCol="count").fit(
            train_df
        )
    )


def generate_candidate_pairs(
    profiles: DataFrame, account_holders: DataFrame
) -> DataFrame:
    """Return all (`profile`, `other_profile`) pairs that agree on two independent attributes.

    The blocking rules are: join date, customer number or account plus a fuzzy name match (allowing reordered words,
    an initial or one typo per name part); number plus join date; and number within one edit plus a name token.
    Former names are included. `joint_account` is true if the pair was blocked on a shared account.
    """
    words = col(_NAME_WORDS_FIELD)
    abbreviation_key = xxhash64(
        substring(get(words, 0), 1, 1), F.slice(words, 2, size(words))
    )
    typo_keys = concat(
        flatten(transform(words, _single_typo_keys)), _first_last_typo_keys(words)
    )
    name_keys = array_append(typo_keys, when(size(words) > 1, abbreviation_key))
    attribute_blocks = _explode_blocking_keys(
        profiles.withColumn("names", name_keys),
        _blocks("date, name", "names", _JOIN_DATE_FIELD),
        _blocks("number, name", "names", _NUMBER_FIELD),
        flatten(
            transform(
                symmetric_delete_keys(col(_NUMBER_FIELD)),
                lambda number: _blocks("number, word", words, number),
            )
        ),
        array(_blocking_key("number, date", _NUMBER_FIELD, _JOIN_DATE_FIELD)),
    )
    account_blocks = _explode_blocking_keys(
        account_holders, _blocks("account, name", name_keys, "acct_id")
    )
    blocks_df = attribute_blocks.withColumn("joint_account", lit(False)).union(
        account_blocks.select("*", lit(True))
    )
    pairs = generate_block_pairs(blocks_df)
    return pairs.groupBy("profile", "other_profile").agg(
        F.max("joint_account").alias("joint_account")
    )


def generate_block_pairs(
    blocks_df: DataFrame, slice_size: int = PROFILES_PER_SLICE
) -> DataFrame:
    """Self-join each `block` to get all pairs where `profile` < `other_profile`, with no cap on block size.

    To handle skew, blocks are split into slices and each slice pair gets its own join key, spreading work over tasks.
    Most blocks are singletons. One shuffle drops those and all duplicate rows before the checkpoint.
    """
    members = blocks_df.repartition("block").distinct()
    shared_blocks = members.withColumn(
        "count", count("*").over(Window.partitionBy("block"))
    ).filter("count > 1")
    num_slices = ceil(col("count") / slice_size)
    slice_id = pmod("profile", num_slices).alias("own")
    other_slice_id = explode(sequence(lit(0), num_slices - 1)).alias("met")
    left_df = checkpoint(shared_blocks).select(
        *blocks_df.columns, slice_id, other_slice_id
    )
    right_df = left_df.selectExpr(
        "block", "met AS own", "own AS met", "profile AS other_profile"
    )
    return (
        left_df.join(right_df, ["block", "own", "met"])
        .filter("profile < other_profile")
        .drop("own", "met")
    )


def select_master_records(latest_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each id to its cluster's master record: the most complete one, with ties broken by latest record_date."""
    members = with_component(
        latest_df,
        find_components_from_edges(matches.select("cust_id", "other_id")),
        "cust_id",
        "group",
    )
    record = struct(
        _completeness_score().alias("fullness"),
        "record_date",
        "cust_id",
        "cust_no",
        "cust_name",
        "cust_join_date",
    )
    masters = members.groupBy("group").agg(
        F.max(record).alias("master"), count("*").alias("group_size")
    )
    matched_ids = matches.select(
        explode(array("cust_id", "other_id")).alias("cust_id"), "score"
    )
    best_scores = matched_ids.groupBy("cust_id").agg(
        F.round(F.max("score"), 4).alias("match_score")
    )
    return (
        skew_join(members, masters, ["group"])
        .join(best_scores, "cust_id", "left")
        .select(
            "cust_id",
            *[
                col(f"master.cust_{field}").alias(f"master_{field}")
                for field in ("id", "no", "name", "join_date")
            ],
            "group_size",
            "match_score",
        )
    )


def match_customers(
    customers: DataFrame,
    links: DataFrame,
    store: ModelStore,
    version: int | None = None,
) -> DataFrame:
    """Link ids predicted to belong to the same person and select their master record.

    A new model version is trained and saved unless an existing `version` is given.
    match_score is the probability of an id's best match, or null for an unmatched id.
    """
    aliases = checkpoint(build_customer_aliases(customers))
    profiles = checkpoint(
        aliases.groupBy("profile").agg(
            *[F.min(name).alias(name) for name in ("cust_id", "person")]
        )
    )
    if version is None:
        store.save(model := train_matcher(profiles))
    else:
        model = store.load(LogisticRegressionModel, version)
    matches = create_literal_df(
        customers.sparkSession, [], "cust_id string, other_id string, score double"
    )
    if model is not None:
        with bounded_tasks(
            customers.sparkSession, aliases.count() * _BLOCKS_PER_RECORD
        ):
            matches = checkpoint(_score_pairs(aliases, profiles, links, model)).filter(
                col("score") > MATCH_THRESHOLD
            )
    return select_master_records(
        checkpoint(get_max_rows(aliases, ["cust_id"], ["record_date"])), matches
    )


def customer_fuzzy_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resolve every customer id to its master record."""
    store = ModelStore.of(warehouse or Warehouse.scratch(spark), "customer_match")
    return match_customers(
        CUSTOMERS.read(spark, data_dir), LINKS.read(spark, data_dir), store
    )


def branch_customer_match(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match each id entered at a branch to an existing customer, if there is one.

    person_id is shared by all ids of one person; known_cust_id is the smallest of those ids in the customer feed.
    """
    customers = CUSTOMERS.read(spark, data_dir)
    branch_customers = BRANCH_CUSTOMERS.read(spark, data_dir)
    store = ModelStore.of(warehouse or Warehouse.scratch(spark), "customer_match")
    resolved_df = match_customers(
        customers.union(branch_customers), LINKS.read(spark, data_dir), store
    )
    resolved_df = checkpoint(
        resolved_df.select(
            "cust_id", col("master_id").alias("person_id"), "match_score"
        )
    )
    feed_df, branch_df = (
        resolved_df.join(df.select("cust_id").distinct(), "cust_id")
        for df in (customers, branch_customers)
    )
    known_ids = feed_df.groupBy("person_id").agg(
        F.min("cust_id").alias("known_cust_id")
    )
    matched_df = skew_join(branch_df, known_ids, ["person_id"], "left")
    return matched_df.select("cust_id", "person_id", "known_cust_id", "match_score")


def _score_pairs(
    aliases: DataFrame,
    profiles: DataFrame,
    links: DataFrame,
    model: LogisticRegressionModel,
) -> DataFrame:
    pairs = generate_candidate_pairs(
        profiles, skew_join(_get_joint_account_links(links), aliases, ["cust_id"])
    )
    other_profiles = profiles.toDF("other_profile", "other_id", "other")
    pairs = skew_join(
        skew_join(pairs, profiles, ["profile"]), other_profiles, ["other_profile"]
    )
    # Each profile is represented by its smallest id; score its remaining ids against that one.
    same_profile_pairs = skew_join(
        aliases.withColumnRenamed("profile", "other_profile"),
        other_profiles,
        ["other_profile"],
    )
    columns = ["cust_id", "other_id", "person", "other", "joint_account"]
    pairs = pairs.select(columns).union(
        same_profile_pairs.withColumn("joint_account", lit(False)).select(columns)
    )
    scored_df = model.transform(
        with_comparison_features(pairs.filter("cust_id != other_id"))
    )
    return scored_df.select(
        "cust_id", "other_id", positive_class_probability().alias("score")
    )


def _completeness_score() -> Column:
    return sum(
        is_present.cast("int")
        for is_present in (
            size(_NAME_WORDS_FIELD) > 0,
            all_not_null(_JOIN_DATE_FIELD),
            all_not_null(_NUMBER_FIELD),
        )
    )


def _get_joint_account_links(links: DataFrame) -> DataFrame:
    pairs = links.select(*LINKS.key).dropna().distinct()
    return skew_join(
        pairs,
        pairs.groupBy("acct_id").count().filter("count > 1"),
        ["acct_id"],
        "left_semi",
    )


def _single_typo_keys(word: Column, position: Column) -> Column:
    """Return keys shared by names that differ only in word order and by one typo in `word`."""
    other_words_hash = xxhash64(
        sort_array(
            F.filter(
                _NAME_WORDS_FIELD, lambda _, other_position: other_position != position
            )
        )
    )
    keys = symmetric_delete_keys(word)
    return zip_with(
        keys,
        array_repeat(other_words_hash, size(keys)),
        lambda key, rest: xxhash64(key, rest),
    )


def _first_last_typo_keys(words: Column) -> Column:
    """Return keys shared by names whose first and last word prefixes match within one typo each, in either order."""
    first_keys, last_keys = (
        symmetric_delete_keys(
            left(try_element_at(words, lit(index)), lit(_NAME_PREFIX_LENGTH))
        )
        for index in (1, -1)
    )
    pairs = transform(
        first_keys,
        lambda first: transform(last_keys, lambda last: sort_array(array(first, last))),
    )
    return transform(flatten(pairs), lambda pair: xxhash64(pair))


def _blocking_key(kind: str, *cols: Column | str) -> Column:
    """Hash `kind` and `cols` into a blocking key, or return null if any of `cols` is null."""
    return when(all_of(map(isnotnull, cols)), xxhash64(lit(kind), *cols))


def _blocks(kind: str, values: Column | str, *cols: Column | str) -> Column:
    return transform(values, lambda value: _blocking_key(kind, value, *cols))


def _explode_blocking_keys(df: DataFrame, *key_arrays: Column) -> DataFrame:
    return df.select(
        "profile", explode(array_compact(concat(*key_arrays))).alias("block")
    )
