"""1-based positions in a global order without funnelling rows through one task.

A window with no partition key (``row_number().over(Window.orderBy(...))``) moves every
row to a single task. For an order whose sort key is unique, a row's position is one plus
the number of rows sorting before it, which the range-partitioned counting of
``value_percent_ranks`` gives with bounded tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetlens.operators.ranks import value_percent_ranks


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    out_col: str = "rank_pos",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``out_col`` = 1 + rows before this one within ``by``, ordered by ``order``.

    ``order`` holds plain column expressions; wrap a column in ``descending`` to reverse
    it. Rows with equal order keys share a position, so give a unique order when a strict
    numbering is needed. NULLs sort first.
    """
    keyed = df.withColumn("_order_key", F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)]))
    ranks = value_percent_ranks(keyed, "_order_key", list(by))
    ranks = ranks.select(*[F.col(k).alias(f"_pk_{k}") for k in by], F.col("_order_key").alias("_pk_v"), "_below")
    cond = [keyed[k].eqNullSafe(ranks[f"_pk_{k}"]) for k in by] + [keyed["_order_key"] == ranks["_pk_v"]]
    joined = keyed.join(ranks, on=cond, how="inner")
    return joined.withColumn(out_col, (F.col("_below") + 1).cast("int")).drop(
        "_order_key", "_pk_v", "_below", *[f"_pk_{k}" for k in by]
    )


def descending(c: Column | str) -> Column:
    """Order key that sorts ``c`` from high to low (NULL last) inside ``with_positions``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.struct(F.when(col.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("n"), (-col).alias("v"))
