"""Following chains of links from node to node, all nodes at once.

Each node holds a pointer to where it has got to. A round replaces every pointer by the one of the
node it points to, so the distance covered doubles, and a chain of a thousand links takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.operators.joins import bounded_broadcast
from assetlens.session import cut_lineage

FOUND, ENDED, CYCLE = "FOUND", "ENDED", "CYCLE"


def follow_chains(nodes: DataFrame) -> DataFrame:
    """For each node the first goal after it: node, outcome, goal and hops.

    ``nodes`` has one row (node, successor, is_goal) for each node. The outcome is FOUND, ENDED if the
    chain stops before a goal (no successor, or an unknown one), or CYCLE if it comes back to itself.
    """
    ahead = nodes.select(F.col("node").alias("successor"), F.coalesce("is_goal", F.lit(False)).alias("at_goal"))
    joined = nodes.select("node", "successor").join(bounded_broadcast(ahead), "successor", "left")
    outcome = F.when(F.col("at_goal").isNull(), ENDED).when(F.col("at_goal"), FOUND)
    pointers = cut_lineage(joined.select("node", F.col("successor").alias("at"), F.lit(1).alias("hops"), outcome.alias("outcome")))
    unresolved, before = pointers.where("outcome IS NULL").count(), None
    # A round that resolves no node has left only cycles: a longer chain would hold nodes at every shorter distance.
    while unresolved and unresolved != before:
        next_ = pointers.select(F.col("node").alias("at"), F.col("at").alias("next_at"), F.col("hops").alias("next_hops"), F.col("outcome").alias("next_outcome"))
        moved = pointers.where("outcome IS NULL").join(bounded_broadcast(next_), "at")
        moved = moved.select("node", F.col("next_at").alias("at"), (F.col("hops") + F.col("next_hops")).alias("hops"), F.col("next_outcome").alias("outcome"))
        pointers = cut_lineage(pointers.where("outcome IS NOT NULL").unionByName(moved))
        before, unresolved = unresolved, pointers.where("outcome IS NULL").count()
    found = F.col("outcome") == FOUND
    return pointers.select(
        "node", F.coalesce("outcome", F.lit(CYCLE)).alias("outcome"), F.when(found, F.col("at")).alias("goal"), F.when(found, F.col("hops")).alias("hops")
    )
