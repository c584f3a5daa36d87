"""Comparing each row with those before it, without putting a large key into one task.

``lag`` or a running sum over a window sends all rows of a key to one task. Here the rows are dealt out by ranges of
(key, order), so a key with very many rows spreads over several ranges. Inside a range a window
looks at the rows before; what earlier ranges hold of the same key is carried over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.session import cut_lineage


def _ranged(rows: DataFrame, by: Sequence[str], order: str, num_ranges: int | None) -> tuple[DataFrame, DataFrame]:
    """``rows`` dealt out by ranges (column _range), and the keys that lie in more than one range."""
    dealt = rows.repartitionByRange(*([num_ranges] if num_ranges else []), *by, order)
    # Stored once: another reading would sample other boundaries.
    ranged = cut_lineage(dealt.withColumn("_range", F.spark_partition_id()))
    # Only the first and the last key of a range can reach into another one.
    key = F.struct(*by)
    edges = ranged.groupBy("_range").agg(F.array(F.min(key), F.max(key)).alias("_keys")).select("_range", F.explode("_keys").alias("_key"))
    reaching = edges.groupBy("_key").agg(F.count_distinct("_range").alias("_n")).where("_n > 1").select("_key.*")
    return ranged, reaching


def with_previous(rows: DataFrame, by: Sequence[str], order: str, values: Sequence[str], num_ranges: int | None = None) -> DataFrame:
    """Add ``previous_<v>`` for each of ``values``: its last non-null value in the rows before, by ``order`` within ``by``.

    Key columns hold no nulls, and (``by``, ``order``) is unique.
    """
    ranged, reaching = _ranged(rows, by, order, num_ranges)
    before = Window.partitionBy("_range", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    found = ranged.withColumns({f"previous_{v}": F.last(v, ignorenulls=True).over(before) for v in values})
    last = ranged.join(F.broadcast(reaching), list(by), "left_semi").groupBy("_range", *by)
    last = last.agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("_range", *by, *[F.last(v, ignorenulls=True).over(earlier).alias(f"_carried_{v}") for v in values])
    joined = found.join(F.broadcast(carried), ["_range", *by], "left")
    whole = {f"previous_{v}": F.coalesce(f"previous_{v}", f"_carried_{v}") for v in values}
    return joined.withColumns(whole).drop("_range", *[f"_carried_{v}" for v in values])


def with_running_sums(rows: DataFrame, by: Sequence[str], order: str, values: Sequence[str], num_ranges: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows up to this one, by ``order`` within ``by``.

    Key columns hold no nulls. Rows that are equal in ``order`` share one sum.
    """
    ranged, reaching = _ranged(rows, by, order, num_ranges)
    up_to = Window.partitionBy("_range", *by).orderBy(order)
    found = ranged.withColumns({v: F.sum(v).over(up_to) for v in values})
    held = ranged.join(F.broadcast(reaching), list(by), "left_semi").groupBy("_range", *by).agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = held.select("_range", *by, *[F.sum(v).over(earlier).alias(f"_carried_{v}") for v in values])
    joined = found.join(F.broadcast(carried), ["_range", *by], "left")
    return joined.withColumns({v: F.col(v) + F.coalesce(f"_carried_{v}", F.lit(0)) for v in values}).drop("_range", *[f"_carried_{v}" for v in values])
