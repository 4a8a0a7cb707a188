"""Predict the risk that an active account becomes inactive or churns within about a quarter.

Most accounts lapse after months of declining activity, so the model is a logistic regression on
features that compare an account's recent activity with its earlier activity.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
)

from ledgerhouse.defaults import YEAR, YEAR_END
from ledgerhouse.functions.banking import is_active, is_debit_or_credit
from ledgerhouse.functions.dates import in_dates, between_dates, date_array, date_lit
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.learning.features import positive_class_probability, assemble_features
from ledgerhouse.learning.store import ModelStore
from ledgerhouse.operators.dedupe import get_max_rows
from ledgerhouse.operators.snapshots import SnapshotCalendar, get_labelled_snapshots
from ledgerhouse.plans.warehouse import GOLD, Warehouse
from ledgerhouse.session import checkpoint
from ledgerhouse.sources.feeds import ACCOUNTS, TRANSACTIONS
from ledgerhouse.sources.table import StoredTable

# Default number of activity lookback windows before the prediction date, and the length of each in days.
NUM_WINDOWS = 6
WINDOW_DAYS = 30

# By default, the training periods end this many days before the cut-off.
TRAINING_END_OFFSETS = (0, 14, 28)

DEFAULT_RISK = 0.5

# Number of features in addition to the per-window transaction counts.
_NUM_NON_WINDOW_FEATURES = 8


def get_active_accounts(
    accounts: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the deduplicated active accounts for each of `snapshot_dates`."""
    snapshots = accounts.filter(
        in_dates("record_date", snapshot_dates) & all_not_null("acct_id")
    )
    return get_max_rows(snapshots, ["acct_id", "record_date"]).filter(is_active())


def build_lapse_features(
    accounts: DataFrame, transactions: DataFrame, dates: Sequence[date], windows: int
) -> DataFrame:
    """Build point-in-time `features` per active account and `day`, using only data delivered by that day."""
    start_date = min(dates) - timedelta(days=windows * WINDOW_DAYS)
    recent_transactions = transactions.filter(
        is_debit_or_credit() & between_dates("tran_date", start_date, max(dates))
    )
    window_index = floor(datediff("day", "tran_date") / WINDOW_DAYS)
    activity = (
        recent_transactions.withColumn("day", explode(date_array(dates)))
        .filter(col("record_date") <= col("day"))
        .groupBy("acct_id", "day")
        .agg(
            *[count_if(window_index == i).alias(f"window_{i}") for i in range(windows)]
        )
    )
    counts = [coalesce(f"window_{i}", lit(0)) for i in range(windows)]
    total = sum(counts)
    # Shortfall of the latest n windows against a uniform rate, in standard deviations of a Poisson count.
    shortfalls = [
        (total * n / windows - sum(counts[:n])) / sqrt(total + 1) for n in (1, 2, 3)
    ]
    features = [
        *map(log1p, counts),
        *shortfalls,
        *[greatest(shortfall, lit(0.0)) for shortfall in shortfalls],
        total == 0,
        datediff("day", "acct_open_date") < windows * WINDOW_DAYS,
    ]
    active_accounts = get_active_accounts(accounts, dates).withColumnRenamed(
        "record_date", "day"
    )
    features_df = assemble_features(
        active_accounts.join(activity, ["acct_id", "day"], "left"), features
    )
    return features_df.select("acct_id", "day", "features")


def with_lapse_label(
    df: DataFrame, accounts: DataFrame, periods: dict[date, date]
) -> DataFrame:
    """Add the `lapsed` label: true if the account is not active at the end of the period starting on `day`."""
    retained_df = get_labelled_snapshots(
        get_active_accounts(accounts, list(periods.values())), "day", periods
    )
    labels_df = retained_df.select("acct_id", "day", lit(False).alias("lapsed"))
    return df.join(labels_df, ["acct_id", "day"], "left").fillna({"lapsed": True})


def train_lapse_model(
    accounts: DataFrame,
    transactions: DataFrame,
    cut_off: date,
    horizon: timedelta,
    windows: int = NUM_WINDOWS,
    training_end_offsets: Sequence[int] = TRAINING_END_OFFSETS,
) -> LogisticRegressionModel | None:
    """Train on periods of about `horizon` that end `training_end_offsets` days before `cut_off`.

    Features cover `windows` 30-day lookback windows before each period. Return None if there is no training data.
    """
    calendar = SnapshotCalendar.of(
        accounts.filter(col("record_date") <= date_lit(cut_off))
    )
    periods = {}
    for offset_days in training_end_offsets:
        end = calendar.in_force_on(cut_off - timedelta(days=offset_days))
        candidate_starts = [day for day in calendar.dates if end and day < end]
        if candidate_starts:
            periods.setdefault(
                min(candidate_starts, key=lambda start: abs(end - start - horizon)), end
            )
    if not periods:
        return None
    features_df = build_lapse_features(accounts, transactions, list(periods), windows)
    train_df = checkpoint(with_lapse_label(features_df, accounts, periods))
    if train_df.isEmpty():
        return None
    return LogisticRegression(regParam=0.01, tol=1e-4).fit(
        train_df.withColumn("label", col("lapsed").cast("double"))
    )


def predict_lapse_risk(
    model: LogisticRegressionModel | None,
    accounts: DataFrame,
    transactions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Predict `risk` for each active account in the `as_of` snapshot, using `DEFAULT_RISK` if there is no model."""
    features_df = build_lapse_features(
        accounts,
        transactions,
        [as_of],
        model.numFeatures - _NUM_NON_WINDOW_FEATURES if model else NUM_WINDOWS,
    )
    if model is None:
        return features_df.select("acct_id", "day", lit(DEFAULT_RISK).alias("risk"))
    return model.transform(features_df).select(
        "acct_id", "day", F.round(positive_class_probability(), 6).alias("risk")
    )


def run_lapse_scoring(
    store: ModelStore,
    version: int,
    as_of: date,
    accounts: DataFrame,
    transactions: DataFrame,
    scores: StoredTable,
) -> None:
    """Score the `as_of` snapshot with a saved model, overwriting the partition for that version and date.

    No training is done. A missing version raises an error; an untrained one logs a warning and uses `DEFAULT_RISK`.
    """
    risks = predict_lapse_risk(
        store.load(LogisticRegressionModel, version), accounts, transactions, as_of
    )
    partition = f"v{version}-{as_of}"
    metadata = lit(version).alias("model_version"), col("day").alias("scored_on")
    scores.replace(
        [partition],
        risks.select(
            *metadata, "acct_id", "risk", lit(partition).alias(scores.partition_by)
        ),
    )


def get_lapse_model_store(warehouse: Warehouse) -> ModelStore:
    """Return the warehouse's versioned store for the lapse model."""
    return ModelStore.of(warehouse, "account_lapse")


def get_lapse_scores_table(warehouse: Warehouse) -> StoredTable:
    """Return the warehouse's lapse scores table, partitioned by model version and scoring date."""
    return warehouse.table(GOLD, "account_lapse_scores", "scoring")


def account_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(YEAR, 10, 4),
    outcome_date: date = YEAR_END,
    warehouse: Warehouse | None = None,
    windows: int = NUM_WINDOWS,
) -> DataFrame:
    """Train and save a model on data available at `cut_off`, and return predicted risks with actual outcomes."""
    accounts = ACCOUNTS.read(spark, data_dir)
    transactions = TRANSACTIONS.read(spark, data_dir)
    model = train_lapse_model(
        accounts, transactions, cut_off, outcome_date - cut_off, windows
    )
    get_lapse_model_store(warehouse or Warehouse.scratch(spark)).save(model)
    scored_df = predict_lapse_risk(model, accounts, transactions, cut_off)
    return with_lapse_label(scored_df, accounts, {cut_off: outcome_date}).drop("day")


def account_lapse_scoring_run(
    spark: SparkSession,
    data_dir: str,
    first_cut_off: date = date(YEAR, 7, 12),
    cut_off: date = date(YEAR, 10, 4),
    outcome_date: date = YEAR_END,
) -> DataFrame:
    """Train a model version at each of two cut-offs, then score the `cut_off` and `outcome_date` snapshots with both.

    `lapsed` is populated only for the `cut_off` snapshot.
    """
    warehouse = Warehouse.scratch(spark)
    store = get_lapse_model_store(warehouse)
    scores = get_lapse_scores_table(warehouse)
    accounts = ACCOUNTS.read(spark, data_dir)
    transactions = TRANSACTIONS.read(spark, data_dir)
    horizon = outcome_date - cut_off
    versions = [
        store.save(train_lapse_model(accounts, transactions, as_of, horizon))
        for as_of in (first_cut_off, cut_off)
    ]
    for version, as_of in product(versions, (cut_off, outcome_date)):
        run_lapse_scoring(store, version, as_of, accounts, transactions, scores)
    labelled_df = with_lapse_label(
        scores.read().withColumn("day", col("scored_on")),
        accounts,
        {cut_off: outcome_date},
    )
    lapsed = when(col("day") == date_lit(cut_off), col("lapsed")).alias("lapsed")
    return labelled_df.select("model_version", "scored_on", "acct_id", "risk", lapsed)
