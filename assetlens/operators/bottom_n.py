"""Rows holding the n lowest distinct values of a column, ties kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bottom_n_distinct(df: DataFrame, value_col: str, n: int, rank_col: str = "value_rank") -> DataFrame:
    """Every row whose ``value_col`` is among its ``n`` lowest distinct values (NULL lowest).

    The distinct values are found with a partial aggregate and a top-k, so only ``n``
    values ever meet in one task; they are broadcast (at most ``n`` rows) and joined back
    null-safely, which keeps every tied row without gathering ties in one partition.
    """
    lowest = (
        df.groupBy(value_col)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.col(value_col).asc_nulls_first())
        .limit(n)
    )
    ranked = lowest.select(
        F.col(value_col).alias("_bn_value"),
        F.dense_rank().over(Window.orderBy(F.col(value_col).asc_nulls_first())).cast("int").alias(rank_col),
    )
    joined = df.join(F.broadcast(ranked), on=df[value_col].eqNullSafe(F.col("_bn_value")), how="inner")
    return joined.drop("_bn_value")
