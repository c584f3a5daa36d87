"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.session import cut_lineage


def smallest_reachable(links: DataFrame, one: str, other: str) -> DataFrame:
    """(node, root) for each linked node that isn't itself the smallest of its component.

    ``links`` holds pairs of longs in any order and number. Large-star and small-star steps
    take turns: each hangs a node's neighbours on the smallest node next to it, until every
    component is a star around its smallest node. The number of links never grows. Rows are
    stored between steps, so both sides of each join are plain shuffles that Spark can split
    where many links meet in one node.
    """
    low, high = F.least(one, other).alias("root"), F.greatest(one, other).alias("node")
    stars = cut_lineage(links.select(high, low).where("node > root").distinct())
    mark = signature(stars)
    while mark[0]:
        both = stars.union(stars.select("root", "node"))
        stars = hang_on_smallest(both, stars, larger_only=True)
        stars = hang_on_smallest(stars, stars, larger_only=False)
        now = signature(stars)
        if now == mark:
            break
        mark = now
    return stars


def hang_on_smallest(around: DataFrame, stars: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: ``around`` has the neighbours (root) that each node may hang on."""
    smallest = cut_lineage(around.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low")))
    if larger_only:
        # Each node's larger neighbours go to the smallest neighbour of the node, or to itself.
        links = stars.select(F.col("root").alias("centre"), F.col("node").alias("leaf"))
    else:
        links = stars.select(F.col("node").alias("centre"), F.col("root").alias("leaf"))
    moved = links.join(smallest.withColumnRenamed("node", "centre"), "centre").select(F.col("leaf").alias("node"), F.col("low").alias("root"))
    if not larger_only:
        moved = moved.union(smallest.select("node", F.col("low").alias("root")))
    return cut_lineage(moved.where("node > root").distinct())


def signature(stars: DataFrame) -> tuple[int, int]:
    """Number of links and a sum over their hashes: equal if a step changed nothing."""
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)
