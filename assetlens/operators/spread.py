"""Spread a small input over the cluster's cores before CPU-heavy per-row work.

Parsing model replies or HTML pages costs far more CPU per byte than scanning, but a
table stored as one small file is read as one partition, so all of that work would land
in one task. ``spread`` round-robins such an input over ``defaultParallelism`` partitions.
A large table already has at least that many partitions and is returned unchanged, so
at cluster scale this adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
