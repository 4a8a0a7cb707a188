"""Tests that evaluate models on held-out outcomes and check for data leakage past the cut-off date."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from ledgerhouse.cli import main
from ledgerhouse.expected_sql import expand_subqueries
from ledgerhouse.learning import matching, segments
from ledgerhouse.learning.lapse import (
    account_lapse_risk,
    account_lapse_scoring_run,
    predict_lapse_risk,
    get_lapse_scores_table,
    get_lapse_model_store,
)
from ledgerhouse.learning.matching import (
    branch_customer_match,
    customer_fuzzy_match,
    match_customers,
    generate_block_pairs,
)
from ledgerhouse.learning.spending import account_debit_forecast
from ledgerhouse.learning.store import ModelStore
from ledgerhouse.session import checkpoint, create_literal_df
from ledgerhouse.sources.feeds import ACCOUNTS, CUSTOMERS, LINKS, TRANSACTIONS
from tests.comparison import assert_same_rows, run_sql
from tests.odd_feeds import generate_edge_case_feeds, write_feeds
from tests.test_plans import shuffles

CUT_OFF = date(2024, 10, 4)


def squared_distances(points, labels):
    """Return the squared distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(segments.NUM_SEGMENTS)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize("rare_kinds", [[1.0, 1.1, 50.0, 1e9], [7.0], []])
def test_up_to_five_distinct_profiles_get_separate_segments_despite_imbalance(
    spark, rare_kinds
):
    schema = ", ".join(f"{feature} double" for feature in segments.FEATURE_COLUMNS)
    features_df = create_literal_df(
        spark, [(1.0, 1.0, value, 0.0) for value in [0.0] * 3000 + rare_kinds], schema
    )
    assignments_df = segments.assign_segments(
        segments.train_segmentation_model(features_df), features_df
    ).distinct()
    assert sorted(row.segment for row in assignments_df.collect()) == list(
        range(len(rare_kinds) + 1)
    )


def compute_auc(scores_df):
    """Compute ROC AUC as the fraction of (lapsed, retained) account pairs ranked correctly, counting ties as half."""
    rows = scores_df.collect()
    lapsed_scores, retained_scores = (
        np.array([row.risk for row in rows if row.lapsed is label])
        for label in (True, False)
    )
    return (np.sign(lapsed_scores[:, None] - retained_scores).mean() + 1) / 2


@pytest.mark.parametrize(("size", "least_share"), [("sf0.01", 0.60), ("sf0.1", 0.67)])
def test_lapse_risk_meets_auc_threshold(spark, tables, size, least_share):
    assert compute_auc(account_lapse_risk(spark, str(tables / size))) >= least_share


def test_lapse_risk_identifies_accounts_with_declining_activity(spark, tmp_path):
    rng = random.Random(1)
    snapshot_dates = [CUT_OFF - timedelta(weeks=2 * offset) for offset in range(12)] + [
        date(2024, 12, 31)
    ]
    week_starts = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(52)]
    accounts = []
    transactions = [(None, None, None, "Debit", math.nan, None)]
    for acct_id in [*map(str, range(150)), None]:
        lapse_date = CUT_OFF + timedelta(days=rng.randrange(-120, 500))
        accounts += [
            (acct_id, day, *[None] * 4, "Y" if day < lapse_date else "N", None, None)
            for day in snapshot_dates
        ]
        transaction_dates = [
            day
            for day in week_starts
            if day < lapse_date - timedelta(days=110) and rng.random() < 0.8
        ]
        transactions += [
            (day, f"{acct_id} {day}", acct_id, "Debit", 1.0, day)
            for day in transaction_dates
        ]
    data_dir = write_feeds(
        tmp_path, {ACCOUNTS: accounts * 2, TRANSACTIONS: transactions}
    )
    assert compute_auc(account_lapse_risk(spark, data_dir)) >= 0.9


def test_lapse_risk_ignores_future_rows_and_saved_model_reproduces_scores(
    spark, odd_dir, warehouse, tmp_path
):
    feeds = generate_edge_case_feeds()
    result_df = account_lapse_risk(spark, odd_dir, warehouse=warehouse)
    labels_sql = """WITH active AS (FROM ${daily_accounts} WHERE is_actv = 'Y')
        SELECT acct_id, acct_id NOT IN (SELECT acct_id FROM active WHERE record_date = DATE '2024-12-31')
        FROM active WHERE record_date = DATE '2024-10-04'"""
    expected = run_sql(expand_subqueries(labels_sql), odd_dir).fetchall()
    assert_same_rows(result_df.filter("risk BETWEEN 0 AND 1").drop("risk"), expected)

    def filter_to_cut_off(feed):
        return [
            row
            for row in feeds[feed]
            if (row[feed.columns.index("record_date")] or date.max) <= CUT_OFF
        ]

    cut_off_dir = write_feeds(
        tmp_path / "known",
        {feed: filter_to_cut_off(feed) for feed in (ACCOUNTS, TRANSACTIONS)},
    )
    assert_same_rows(
        account_lapse_risk(spark, cut_off_dir).drop("lapsed"), result_df.drop("lapsed")
    )
    accounts_df = ACCOUNTS.read(spark, cut_off_dir)
    transactions_df = TRANSACTIONS.read(spark, cut_off_dir)
    rescored_df = predict_lapse_risk(
        get_lapse_model_store(warehouse).load(LogisticRegressionModel),
        accounts_df,
        transactions_df,
        CUT_OFF,
    )
    assert_same_rows(rescored_df.drop("day"), result_df.drop("lapsed"))


def test_both_lapse_model_versions_meet_auc_thresholds(spark, tables):
    scores_df = account_lapse_scoring_run(spark, str(tables / "sf0.1"))
    for version, min_auc in ((1, 0.60), (2, 0.67)):
        assert compute_auc(scores_df.filter(f"model_version = {version}")) >= min_auc
    summary_df = scores_df.selectExpr(
        "model_version", "month(scored_on)", "isnull(lapsed)", "risk BETWEEN 0 AND 1"
    ).distinct()
    assert_same_rows(
        summary_df,
        [
            (version, month, month == 12, True)
            for version in (1, 2)
            for month in (10, 12)
        ],
    )


def test_retraining_keeps_earlier_versions_and_scoring_overwrites_only_its_own_scores(
    warehouse, odd_dir, caplog
):
    location_args = [
        "--data",
        odd_dir,
        "--warehouse",
        warehouse.root,
        "--schema",
        warehouse.schema,
    ]

    def run_scoring(version: int):
        main(
            [
                "score-lapse",
                *location_args,
                "--version",
                str(version),
                "--dates",
                "2024-12-31",
            ]
        )
        return get_lapse_scores_table(warehouse).read()

    main(["train-lapse", *location_args, "--cut-off", "2024-10-04"])
    v1_scores = run_scoring(1).collect()
    main(["train-lapse", *location_args, "--cut-off", "1999-01-01"])
    assert_same_rows(
        run_scoring(2).filter("model_version = 2").select("risk").distinct(), [(0.5,)]
    )
    assert "could not be trained" in caplog.text
    assert_same_rows(run_scoring(1).filter("model_version = 1"), v1_scores)
    with pytest.raises(FileNotFoundError, match="no version 3"):
        run_scoring(3)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_month_baseline(spark, tables, size):
    rows = account_debit_forecast(spark, str(tables / size)).collect()
    baseline, forecast, actual = np.log1p([row[1:] for row in rows]).T
    assert np.linalg.norm(forecast - actual) <= 0.95 * np.linalg.norm(baseline - actual)


def test_forecast_is_finite_and_has_no_target_month_leakage(spark, tmp_path):
    rng = random.Random(1)
    days = [date(2024, rng.randint(1, 11), 5) for _ in range(300)]
    amounts = [1e308, 5.0, 20.0, -1.0]
    history_rows = [
        (day, f"T{n}", f"A{n % 40}", "Debit", rng.choice(amounts), day)
        for n, day in enumerate(days)
    ]
    december_rows = [
        (None, f"D{n}", f"A{n}", "Debit", 7.0, date(2024, 12, 9)) for n in range(50)
    ]
    without_december_df, with_december_df = (
        account_debit_forecast(
            spark, write_feeds(tmp_path / str(len(rows)), {TRANSACTIONS: rows})
        )
        for rows in (history_rows, history_rows + december_rows)
    )
    assert_same_rows(
        with_december_df.drop("actual_debit"), without_december_df.drop("actual_debit")
    )
    assert all(
        row.actual_debit == 7 and 0 <= row.forecast_debit < math.inf
        for row in with_december_df.collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        segments.customer_segments,
        account_lapse_risk,
        account_debit_forecast,
        customer_fuzzy_match,
    ],
)
def test_models_return_no_rows_for_empty_feeds(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def generate_synthetic_bank(rng):
    """Generate synthetic customer and account link feeds, plus the ground-truth pairs of duplicate customer IDs."""

    def generate_name():
        return "".join(
            rng.choice("bdklmnprstv") + rng.choice("aeiou") for _ in range(3)
        ).title()

    customers, links, duplicate_pairs = [], [], set()
    early_date = date(2024, 1, 5)
    late_date = date(2024, 12, 31)
    first_names = [generate_name() for _ in range(60)]
    for n in range(900):
        first = rng.choice(first_names)
        last = generate_name()
        join_date = date.fromordinal(736000 + rng.randrange(200))
        name_variants = [
            f"{first} {generate_name()}",
            f"{first} {last[:-1]}",
            f"{last}, {first}",
        ]
        previous_name = rng.choice([f"{first} {last}"] * 12 + name_variants)
        customers.append(
            (
                f"C{n}",
                f"N{n}",
                previous_name,
                early_date,
                rng.choice([join_date] * 30 + [None]),
            )
        )
        customers.append((f"C{n}", f"N{n}", f"{first} {last}", late_date, join_date))
        links.append((late_date, f"A{n}", f"C{n}"))
        other_join_date = date.fromordinal(join_date.toordinal() + 900)
        # Each case is (name, join date, same customer number, same account, same person).
        cases = [
            (f"{first} {last[:2]}x{last[3:]}", join_date, False, False, True),
            (f"{last.upper()},  {first}", join_date, False, False, True),
            (
                f"{first} {last}".replace("a", "á").replace("o", "ö"),
                join_date,
                False,
                False,
                True,
            ),
            (f"{first} {generate_name()}", join_date, True, False, True),
            (f"{first} {last}", date(1900, 1, 1), False, True, True),
            (f"{generate_name()} {last}", other_join_date, False, True, False),
            (f"{generate_name()} {last}", join_date, False, True, False),
            (f"{first} {last}", other_join_date, False, False, False),
            (f"{first} {generate_name()}", other_join_date, True, False, False),
            (None, join_date, False, False, False),
        ]
        if n < 200:
            name, day, same_number, same_account, same_person = cases[n % len(cases)]
            customers.append(
                (f"D{n}", f"N{n}" if same_number else f"M{n}", name, early_date, day)
            )
            links.append((late_date, f"A{n}" if same_account else f"B{n}", f"D{n}"))
            duplicate_pairs |= {(f"C{n}", f"D{n}")} if same_person else set()
    long_name = "x" * 1990
    customers += [
        ("L1", None, f"{long_name} ab", late_date, early_date),
        ("L2", "", f"{long_name} ac", None, early_date),
    ]
    customers.append((None,) * 5)
    return {CUSTOMERS: customers, LINKS: links}, duplicate_pairs | {("L1", "L2")}


def test_matching_finds_injected_duplicates_and_excludes_relatives_and_namesakes(
    spark, tmp_path
):
    feeds, duplicate_pairs = generate_synthetic_bank(random.Random(1))
    rows = (
        customer_fuzzy_match(spark, write_feeds(tmp_path, feeds))
        .orderBy("cust_id")
        .collect()
    )
    assert [row.cust_id for row in rows] == sorted(
        {row[0] for row in feeds[CUSTOMERS]} - {None}
    )
    matched_rows = [row for row in rows if row.group_size > 1]
    predicted_pairs = {
        (a.cust_id, b.cust_id)
        for a, b in combinations(matched_rows, 2)
        if a.master_id == b.master_id
    }
    assert len(predicted_pairs & duplicate_pairs) >= 0.95 * len(duplicate_pairs)
    assert len(predicted_pairs & duplicate_pairs) >= 0.98 * len(predicted_pairs)
    assert not any(row.master_id.startswith("D") for row in matched_rows)


def test_sliced_block_generates_each_pair_once(spark):
    blocked_df = spark.range(-20, 21).selectExpr("id AS profile", "id = 20 AS block")
    pairs_df = generate_block_pairs(blocked_df.union(blocked_df), slice_size=7)
    assert_same_rows(
        pairs_df.select("profile", "other_profile"), combinations(range(-20, 20), 2)
    )


def test_singleton_blocks_are_shuffled_once_and_not_checkpointed(spark, monkeypatch):
    blocked_df = spark.range(1000).selectExpr(
        "id AS profile", "greatest(id, 2) AS block"
    )
    checkpointed = []
    monkeypatch.setattr(
        matching, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    pairs_df = generate_block_pairs(blocked_df.union(blocked_df))
    assert_same_rows(
        pairs_df.select("profile", "other_profile"), combinations(range(3), 2)
    )
    assert [(shuffles(df), df.count()) for df in checkpointed] == [(1, 3)]


def test_matching_handles_each_error_type_injected_into_sample_customers(
    spark, tables, tmp_path
):
    data_dir = str(tables / "sf0.1")
    rng = random.Random(2)
    clean_customers_sql = """SELECT cust_id, cust_no, cust_name, cust_join_date FROM ${daily_customers}
        WHERE record_date = DATE '2024-12-31' AND cust_name SIMILAR TO '[A-Za-z]{4,} [A-Za-z]{4,}'
        AND cust_no <> '' AND year(cust_join_date) > 1900 ORDER BY md5(cust_id) LIMIT 500"""
    clean_customers = run_sql(
        expand_subqueries(clean_customers_sql), data_dir
    ).fetchall()

    def add_typo(word: str) -> str:
        position = rng.randrange(len(word) - 1)
        typos = [
            "j" + word[position + 1],
            word[position + 1],
            "j" + word[position : position + 2],
            word[position : position + 2][::-1],
        ]
        return word[:position] + rng.choice(typos) + word[position + 2 :]

    injected_rows, cases = [], []
    for index, (cust_id, cust_no, name, join_date) in enumerate(clean_customers):
        (first, last), unrelated_name = name.split(), "".join(rng.choices("cjx", k=9))
        # Each scenario is (name, customer number, join date, same person).
        scenarios = {
            "typo in the first name": (
                f"{add_typo(first)} {last}",
                None,
                join_date,
                True,
            ),
            "typo in the surname": (
                f"{first} {add_typo(last)}",
                f"P{index}",
                join_date,
                True,
            ),
            "swapped": (f"{last.upper()}, {first}", f"P{index}", join_date, True),
            "nameless with the number": (None, cust_no, join_date, True),
            "beside a stranger": (f"{add_typo(first)} {last}", cust_no, None, True),
            "nameless": ("", f"P{index}", join_date, False),
            "relative": (f"{unrelated_name} {last}", f"P{index}", join_date, False),
            "namesake": (name, f"P{index}", date(1950, 1, 1), False),
        }
        scenario = list(scenarios)[index % len(scenarios)]
        new_name, new_cust_no, new_join_date, same_person = scenarios[scenario]
        injected_rows.append(
            (f"P{index}", new_cust_no, new_name, CUT_OFF, new_join_date)
        )
        cases.append((scenario, same_person, cust_id, f"P{index}"))
        if scenario == "beside a stranger":
            injected_rows.append(
                (
                    f"S{index}",
                    cust_no,
                    f"{unrelated_name} {last}",
                    CUT_OFF,
                    date(1950, 1, 1),
                )
            )
            cases.append(("the stranger", False, cust_id, f"S{index}"))

    customers_df = CUSTOMERS.read(spark, data_dir).union(
        create_literal_df(spark, injected_rows, CUSTOMERS.schema)
    )
    matches_df = match_customers(
        customers_df, LINKS.read(spark, data_dir), ModelStore(spark, str(tmp_path))
    )
    master_ids = dict(matches_df.select("cust_id", "master_id").collect())
    for scenario in {scenario for scenario, same_person, *_ in cases if same_person}:
        assert (
            np.mean(
                [
                    master_ids[id_a] == master_ids[id_b]
                    for case_scenario, _, id_a, id_b in cases
                    if case_scenario == scenario
                ]
            )
            >= 0.95
        ), scenario
    assert (
        np.mean(
            [
                same_person
                for _, same_person, id_a, id_b in cases
                if master_ids[id_a] == master_ids[id_b]
            ]
        )
        >= 0.98
    )


def test_branch_matching_meets_precision_and_recall_thresholds_on_reviewed_pairs(
    spark, tables
):
    data_dir = str(tables / "sf0.01")
    matches = {
        row.cust_id: row for row in branch_customer_match(spark, data_dir).collect()
    }
    reviews_sql = "SELECT cust_id_a, cust_id_b, same_person FROM customer_pair_reviews WHERE same_person IS NOT NULL"

    def resolve_person_id(cust_id: str) -> str:
        return (
            matches[cust_id].known_cust_id or matches[cust_id].person_id
            if cust_id in matches
            else cust_id
        )

    reviewed_pairs = [
        review
        for review in run_sql(reviews_sql, data_dir).fetchall()
        if matches.keys() & set(review[:2])
    ]
    predictions, labels = np.array(
        [
            (resolve_person_id(id_a) == resolve_person_id(id_b), label)
            for id_a, id_b, label in reviewed_pairs
        ]
    ).T
    assert labels[predictions].mean() >= 0.95 and predictions[labels].mean() >= 0.75
