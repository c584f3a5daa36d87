"""Mixing sources to target weights: how many words of each document go into a training mix.

A source's documents stand in the order of hash-random keys. Whole passes over the source come
first; what is left of its budget ends inside one document, which a distributed prefix sum over the
ordered sizes finds. Only keys and sizes are sorted, in ranges that split a large source, and the
documents learn their share from one row for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.llm.frames import free_name
from assetlens.operators.joins import bounded_broadcast
from assetlens.operators.positions import with_positions
from assetlens.session import cut_lineage
from assetlens.sources.tables import read_table

#: Words of the mix for each word of the corpus.
MIX_SHARE = 1.5
#: Passes over one source at most; what it can't give falls to the others.
MOST_EPOCHS = 2
#: Weights that the registered mix gives to the sources in their order, again and again.
REPEATING_WEIGHTS = (3, 1, 2)
WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null. Holds no list of words, so long texts are fine."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), WHITE_SPACE, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, total: float, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, weight): shares of ``total`` by weight.

    A target stops at ``most_epochs`` times the source's size. The excess is shared out again by
    weight among the others until none is above. A source with no positive weight gets 0.
    """
    limit, weight = F.col("source_size") * most_epochs, F.greatest(F.col("weight"), F.lit(0)).cast("double")
    level, last = 0.0, None
    while level != last:
        stopped = weight * level > limit
        sums = sources.agg(F.sum(F.when(stopped, limit)).alias("given"), F.sum(F.when(~stopped, weight)).alias("weights")).first()
        last, level = level, (total - (sums.given or 0)) / sums.weights if sums.weights else level
    wanted = weight * level
    # With all sources stopped, the level is the last one that stopped any of them.
    return sources.withColumn("target", F.when(wanted > limit, limit).otherwise(wanted).cast("double"))


def cut_points(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's budget ends: source, cut (a key), cut_size and cut_part (words taken there).

    ``sizes`` has one row (source, place, size) for each document, ``budgets`` a source's words to
    take (rest), fewer than it holds. Rows with one key in one source count as one.
    """
    # Stored once: the ranges come from a sample, and every reading must see the same ones.
    ranged = cut_lineage(sizes.repartitionByRange("source", "place").withColumn("range", F.spark_partition_id()))
    held = ranged.groupBy("source", "range").agg(F.sum("size").alias("held"))
    past = F.sum("held").over(Window.partitionBy("source").orderBy("range"))
    left = F.col("rest") - F.col("past") + F.col("held")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    ends = held.withColumn("past", past)
    ends = ends.join(bounded_broadcast(budgets), same(ends, budgets)).where((left >= 0) & (F.col("rest") < F.col("past")))
    ends = ends.select(held["source"].alias("in_source"), F.col("range").alias("in_range"), left.alias("left"))
    inside = ranged.join(bounded_broadcast(ends), F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range")))
    places = inside.groupBy("source", "place", "left").agg(F.sum("size").alias("cut_size"))
    part = F.col("left") - F.sum("cut_size").over(Window.partitionBy("source").orderBy("place")) + F.col("cut_size")
    found = places.withColumn("cut_part", part).where((F.col("cut_part") >= 0) & (F.col("cut_part") < F.col("cut_size")))
    return found.select("source", F.col("place").alias("cut"), "cut_size", "cut_part")


def with_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    into: str = "mix",
    mix_share: float = MIX_SHARE,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with a struct column ``into``: size, source_size, target and taken, all in words.

    ``weights`` has one row (source, weight) for each source; a source without one gets nothing.
    The mix holds ``mix_share`` times the words of ``docs``. A document is taken whole once for each
    full pass over its source, and once more if it comes before the source's cut; the document at the
    cut gives its first words only. The order depends on ``seed``, key and text alone, so a rerun
    takes the same words.

    Null is a source like any other. A null or empty text has size 0. Rows that repeat both key and
    text share what falls to them at a cut. Any column called ``into`` before is replaced.
    """
    place, size = F.xxhash64(F.lit(seed), F.col(key), F.col(text)), word_count(F.col(text))
    sizes = cut_lineage(docs.select(F.col(source).alias("source"), place.alias("place"), size.alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.toDF("weighted", "weight")
    sources = cut_lineage(sources.join(given, F.col("source").eqNullSafe(F.col("weighted")), "left").drop("weighted"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    budgets = with_targets(sources, mix_share * total, most_epochs).withColumn("epochs", epochs)
    budgets = budgets.withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size"))
    budgets = cut_lineage(budgets.drop("weight"))
    cuts = cut_points(sizes.where("size > 0"), budgets.select("source", "rest")).withColumnRenamed("source", "cut_source")
    plan = cut_lineage(budgets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"))

    own = free_name(docs, "mix_plan")
    plan = plan.select(F.struct(*plan.columns).alias(own))
    field = lambda name: F.col(own)[name]
    measured = free_name(docs, "mix_size")
    joined = docs.withColumn(measured, size).join(bounded_broadcast(plan), F.col(source).eqNullSafe(field("source")), "left")
    size = F.col(measured)
    at_cut = F.round(size * (field("cut_part") / field("cut_size"))).cast("long")
    last = F.when(place < field("cut"), size).when(place == field("cut"), at_cut).otherwise(0)
    mixed = F.struct(
        size.alias("size"),
        field("source_size").alias("source_size"),
        field("target").alias("target"),
        (field("epochs") * size + last).alias("taken"),
    )
    return joined.withColumn(into, mixed).drop(own, measured)


def repeating_weights(docs: DataFrame, source: str = "source", weights: tuple[int, ...] = REPEATING_WEIGHTS) -> DataFrame:
    """A weight for each source: ``weights`` in turn over the sources in code point order, null last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    order = [F.col("source").isNull(), F.coalesce("source", F.lit(""))]
    placed = with_positions(sources, order, "place")
    return placed.select("source", F.get(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights)).alias("weight"))


def query_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "source", "text"])
    return with_mix(docs, repeating_weights(docs)).select("doc_id", "source", "mix.*")
