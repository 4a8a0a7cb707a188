"""Shared model helpers for assembling feature vectors and extracting predicted probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit


def assemble_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add a `features` vector column built from numeric or boolean expressions, filling nulls with 0."""
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    return df.withColumn("features", array_to_vector(array(*values)))


def positive_class_probability() -> Column:
    """Return the probability of the positive class (label 1) from a classifier's predictions."""
    return vector_to_array(col("probability"))[1]
