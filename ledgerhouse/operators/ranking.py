"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from ledgerhouse.operators.skew import with_salt


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return each group's first `n` rows by `order_by`, numbered from 1 in `rank_no`.

    A large group is never shuffled whole to one task. For `n` up to `windowGroupLimitThreshold`, Spark applies the
    limit in every task before the shuffle. Above it, groups are salted and each salt bucket is first limited to `n`.
    """

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            with_salt(df, group_cols, "_slice"), *group_cols, "_slice"
        ).drop("_slice", "rank_no")
    return take_top_n(df, *group_cols)
