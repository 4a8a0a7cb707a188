"""Account spending models: next-month debit forecasting and anomaly detection for unusually large transactions."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    element_at,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    ln,
    log1p,
    stddev_samp,
    transform,
    try_divide,
    when,
)

from ledgerhouse.defaults import LAST_MONTH
from ledgerhouse.functions.banking import DEBIT, is_finite, sum_or_zero
from ledgerhouse.functions.dates import MONTH_PARTITION_COLUMN, date_lit
from ledgerhouse.functions.nulls import all_not_null
from ledgerhouse.learning.features import assemble_features
from ledgerhouse.operators.skew import skew_join
from ledgerhouse.plans.transactions import read_debits_and_credits
from ledgerhouse.session import checkpoint

# Default number of months before the forecast month to use as training targets.
TRAINING_MONTHS = 4

# Minimum transaction count and standard deviation for a profile to be used in anomaly detection.
MIN_HISTORY = 10
MIN_SPREAD = 0.01
ANOMALY_THRESHOLD = 3

# Below the logarithm of the largest double, so that no forecast overflows.
_MAX_LOG = 700.0


def forecast_debits(
    debits: DataFrame, month: date, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Forecast each account's total `debits` for `month` from the earlier months of that year.

    A single ridge regression is fitted on ln(1 + total) across all accounts. It weights an account's recent months
    against its long-run mean, smoothing out noise that a naive last-month forecast would carry forward.
    The training targets are the `training_months` months before `month`.
    """
    totals = [
        sum_or_zero(when(F.month("tran_date") == n, col("amount")))
        for n in range(1, month.month + 1)
    ]
    first_month = F.min(F.month("tran_date"))
    accounts = debits.groupBy("acct_id").agg(
        array(*totals).alias("totals"), first_month.alias("first")
    )
    log_totals = transform("totals", lambda total: least(log1p(total), lit(_MAX_LOG)))
    accounts = checkpoint(
        accounts.filter(col("first") < month.month).withColumn("logs", log_totals)
    )

    history_df = accounts.withColumn(
        "target", explode(lit(list(range(month.month - training_months, month.month))))
    )
    train_df = _with_forecast_features(history_df.filter("first < target")).withColumn(
        "label", element_at("logs", col("target"))
    )
    inference_df = _with_forecast_features(
        accounts.withColumn("target", lit(month.month))
    )
    if train_df.isEmpty():
        predictions = inference_df.withColumn("prediction", _trailing_mean(lit(1)))
    else:
        predictions = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(train_df)
            .transform(inference_df)
        )
    return predictions.select(
        "acct_id",
        element_at("totals", -2).alias("previous_debit"),
        expm1(greatest(least("prediction", lit(_MAX_LOG)), lit(0.0))).alias(
            "forecast_debit"
        ),
        element_at("totals", -1).alias("actual_debit"),
    )


def _with_forecast_features(accounts: DataFrame) -> DataFrame:
    age = col("target") - col("first")
    long_run_mean = _trailing_mean(age)
    return assemble_features(
        accounts,
        [
            _trailing_mean(lit(1)),
            _trailing_mean(lit(3)),
            long_run_mean,
            1 / age,
            long_run_mean / age,
        ],
    )


def _trailing_mean(months: Column) -> Column:
    """Average `logs` over the `months` months before `target`, excluding any before the account's `first` month."""
    months = least(months, col("target") - col("first"))
    return (
        aggregate(
            F.slice("logs", col("target") - months, months),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        / months
    )


def build_amount_profiles(transactions: DataFrame) -> DataFrame:
    """Compute the mean (`centre`) and stddev (`spread`) of ln(amount) per account and type with enough history."""
    profiles = transactions.groupBy("acct_id", "tran_type").agg(
        count("*").alias("history_count"),
        avg(ln("amount")).alias("centre"),
        stddev_samp(ln("amount")).alias("spread"),
    )
    return profiles.filter(
        (col("history_count") >= MIN_HISTORY) & (col("spread") >= MIN_SPREAD)
    )


def detect_amount_anomalies(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return transactions whose ln(amount) z-score against their profile exceeds `ANOMALY_THRESHOLD`."""
    z_score = try_divide(ln("amount") - col("centre"), col("spread"))
    anomalies = skew_join(transactions, profiles, ["acct_id", "tran_type"]).filter(
        z_score > ANOMALY_THRESHOLD
    )
    typical_amount = exp("centre").alias("typical_amount")
    return anomalies.select(
        "tran_id",
        "acct_id",
        "tran_type",
        "amount",
        "history_count",
        typical_amount,
        z_score.alias("score"),
    )


def account_debit_forecast(
    spark: SparkSession,
    data_dir: str,
    month: date = LAST_MONTH,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Return each account's forecast and actual debit totals for `month`, along with the previous month's total."""
    debits = _read_valid_payments(spark, data_dir, month.year).filter(
        col("tran_type") == DEBIT
    )
    return forecast_debits(debits, month, training_months)


def unusual_transactions(
    spark: SparkSession, data_dir: str, month: date = LAST_MONTH
) -> DataFrame:
    """Return debits and credits in `month` that are unusually large given the account's history earlier that year."""
    payments = _read_valid_payments(spark, data_dir, month.year)
    profiles = build_amount_profiles(
        payments.filter(col(MONTH_PARTITION_COLUMN) < date_lit(month))
    )
    return detect_amount_anomalies(
        payments.filter(col(MONTH_PARTITION_COLUMN) == date_lit(month)), profiles
    )


def _read_valid_payments(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    is_valid = all_not_null("acct_id") & is_finite("amount") & (col("amount") > 0)
    return read_debits_and_credits(spark, data_dir, year).filter(is_valid)
