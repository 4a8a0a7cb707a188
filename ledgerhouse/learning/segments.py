"""Behavioural customer segmentation using k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, log1p, when

from ledgerhouse.defaults import YEAR
from ledgerhouse.functions.banking import is_finite
from ledgerhouse.learning.features import assemble_features
from ledgerhouse.learning.store import ModelStore
from ledgerhouse.plans.mart import get_mart_for_year
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import checkpoint

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("mean_accounts", "mean_trans_count", "mean_debit", "mean_credit")


def aggregate_customer_behaviour(mart: DataFrame) -> DataFrame:
    """Compute `FEATURE_COLUMNS` as monthly averages per customer. Negative or non-finite amounts count as 0."""

    def clean_amount(col_name: str) -> Column:
        return when(is_finite(col_name) & (col(col_name) > 0), col(col_name)).otherwise(
            0.0
        )

    trans_count = col("debit_trans_count") + col("credit_trans_count")
    metrics = (
        col("total_active_accounts"),
        trans_count,
        clean_amount("debit_amount"),
        clean_amount("credit_amount"),
    )
    return mart.groupBy("cust_id").agg(
        *[avg(metric).alias(name) for metric, name in zip(metrics, FEATURE_COLUMNS)]
    )


def train_segmentation_model(
    behaviour_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> PipelineModel:
    """Fit k-means on log-transformed, standardised features so that a few very large customers do not dominate."""
    scaler = StandardScaler(inputCol="features", outputCol="point", withMean=True)
    # One initialisation step per segment finds enough distinct centroids even if most customers are similar.
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    k_means = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=num_segments,
        initSteps=num_segments,
        solver="row",
        maxIter=100,
        tol=0.01,
        seed=1,
    )
    return Pipeline(stages=[scaler, k_means]).fit(_with_log_features(behaviour_df))


def assign_segments(model: PipelineModel, behaviour_df: DataFrame) -> DataFrame:
    """Add each customer's nearest `segment`, including for customers not seen during training."""
    return model.transform(_with_log_features(behaviour_df)).select(
        *behaviour_df.columns, "segment"
    )


def _with_log_features(behaviour_df: DataFrame) -> DataFrame:
    return assemble_features(behaviour_df, [log1p(name) for name in FEATURE_COLUMNS])


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    warehouse: Warehouse | None = None,
    version: int = 0,
) -> DataFrame:
    """Assign a segment to every customer in the mart for `year`, using the warehouse's mart and model store.

    Use the saved model `version`, or if it is 0, train on these customers and save a new version.
    """
    store = ModelStore.of(warehouse or Warehouse.scratch(spark), "customer_segments")
    behaviour_df = checkpoint(
        aggregate_customer_behaviour(
            get_mart_for_year(spark, data_dir, year, warehouse)
        )
    )
    if behaviour_df.isEmpty():
        return behaviour_df.withColumn("segment", lit(0))
    if version:
        return assign_segments(store.load(PipelineModel, version), behaviour_df)
    store.save(model := train_segmentation_model(behaviour_df))
    return assign_segments(model, behaviour_df)
