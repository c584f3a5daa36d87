"""Exact percent rank without a single-task window.

``percent_rank().over(Window.partitionBy(key).orderBy(v))`` sends a whole partition key to
one task, and without a key the whole table goes to one task. Asset feeds have a company
holding a large share of all rows, so both forms stall at scale. The operator below gives
the same numbers with bounded tasks:

1. count rows per (key, value) with a partial aggregate, so repeated values collapse;
2. range-partition those distinct pairs by (key, value): a large key spreads over many
   ranges, while every distinct pair sits in exactly one range;
3. inside each range, a running sum gives the rows below each value in that range;
4. a small per-(key, range) total table, prefix-summed over ranges, adds the rows that
   sit in earlier ranges of the same key;
5. the per-value ranks are joined back to the rows on (key, value), null-safely.

Rank = rows with a strictly smaller value / (n - 1), 0 when the key has one row; NULL sorts
below every number, as in Spark's ascending order.

``with_percent_ranks`` uses this counting for fleet-wide ranks and for keys holding more
than ``HOT_KEY_ROWS`` rows; ordinary keys are ranked with a plain window, which is exact
and cheaper when a key fits comfortably in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assetlens.session import cut_lineage, stored_rows


def value_percent_ranks(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """One row per distinct (by..., value_col) with ``_below`` rows and ``_n`` rows of its key."""
    keys = list(by)
    spark = df.sparkSession
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k) for k in keys] + [F.col(value_col).asc_nulls_first()]
    counts = df.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    # The range of a value is the task it lands in after range partitioning; both branches
    # below must see the same assignment, so it is checkpointed once (a recomputation
    # would resample the boundaries and could place a value in another range).
    ranged = cut_lineage(counts.repartitionByRange(num_ranges, *order).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy(*keys, "_range").orderBy(F.col(value_col).asc_nulls_first())
    local = ranged.select(
        *keys,
        value_col,
        "_range",
        "_cnt",
        (F.sum("_cnt").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cnt")).alias(
            "_below_local"
        ),
    )
    totals = local.groupBy(*keys, "_range").agg(F.sum("_cnt").alias("_range_rows"))
    per_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    totals = totals.select(
        *keys,
        "_range",
        F.coalesce(
            F.sum("_range_rows").over(per_key.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_range_rows").over(per_key).alias("_n"),
    )
    return local.join(totals, on=[*keys, "_range"], how="inner").select(
        *keys, value_col, (F.col("_below_local") + F.col("_offset")).alias("_below"), "_n"
    )


def percent_rank_expr(below: str = "_below", n: str = "_n"):
    """Spark's percent_rank formula from rows-below and group size."""
    return F.when(F.col(n) <= 1, F.lit(0.0)).otherwise(
        F.col(below).cast("double") / (F.col(n) - F.lit(1)).cast("double")
    )


class RankSpec:
    """One rank to add: ``out_col`` = percent rank of ``value_col`` within ``by``."""

    def __init__(self, value_col: str, out_col: str, by: Sequence[str] = (), scale: float | None = None,
                 digits: int | None = None):
        self.value_col, self.out_col, self.by = value_col, out_col, list(by)
        self.scale, self.digits = scale, digits


# Rows of one partition key above which its ranks are computed by range-partitioned
# counting instead of a window. A window puts the whole key in one task, which holds it several
# times over: to sort it for each rank and to number its rows.
HOT_KEY_ROWS = 250_000
# Rows of ordinary keys that one task ranks, so that its memory doesn't grow with the table.
WINDOW_TASK_ROWS = 250_000


def _scaled(rank, spec: RankSpec):
    if spec.scale is not None:
        rank = rank * F.lit(float(spec.scale))
    if spec.digits is not None:
        rank = F.round(rank, spec.digits)
    return rank


# Rows without a value all have the rank of null. They are joined with it in so many parts.
NULL_PARTS = 64


def _range_ranks(out: DataFrame, base: DataFrame, specs: Sequence[RankSpec], num_ranges: int | None) -> DataFrame:
    """Join each spec's exact ranks, computed from ``base`` by range-partitioned counting, onto ``out``."""
    for i, spec in enumerate(specs):
        keys = spec.by
        ranks = value_percent_ranks(base.select(*keys, spec.value_col), spec.value_col, keys, num_ranges)
        tag = f"_r{i}_"
        parts = F.when(F.col(spec.value_col).isNull(), F.sequence(F.lit(0), F.lit(NULL_PARTS - 1))).otherwise(F.array(F.lit(0)))
        ranks = ranks.select(
            *[F.col(k).alias(f"{tag}{k}") for k in keys],
            F.explode(parts).alias(f"{tag}part"),
            F.col(spec.value_col).alias(f"{tag}v"),
            _scaled(percent_rank_expr(), spec).alias(spec.out_col),
        )
        # Both sides are bound by alias: they derive from the same rows, and bare column
        # references across such a self-join can resolve to the wrong side.
        left, right = out.alias("_lhs"), ranks.alias("_rhs")
        cond = [F.col(f"_lhs.{k}") == F.col(f"_rhs.{tag}{k}") for k in keys]
        value = F.col(f"_lhs.{spec.value_col}")
        part = F.when(value.isNull(), F.pmod(F.xxhash64(*[F.col(f"_lhs.`{c}`") for c in out.columns]), F.lit(NULL_PARTS))).otherwise(0)
        cond += [value.eqNullSafe(F.col(f"_rhs.{tag}v")), part == F.col(f"_rhs.{tag}part")]
        out = left.join(right, on=cond, how="inner").select("_lhs.*", F.col(f"_rhs.{spec.out_col}"))
    return out


def _dealt(df: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """``df`` dealt out by ``keys`` to so many tasks that a window has about ``WINDOW_TASK_ROWS`` rows at most in each."""
    if total <= WINDOW_TASK_ROWS:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-total // WINDOW_TASK_ROWS)), *keys)


def _keyed_ranks(
    df: DataFrame, specs: Sequence[RankSpec], keys: list[str], num_ranges: int | None, hot_rows: int
) -> DataFrame:
    """Ranks within ``keys``: a window for ordinary keys, range counting for very large ones.

    The large keys come from a per-key count (at most all rows / ``hot_rows`` of them, so
    the list is broadcast); every other key is ranked with ``percent_rank`` over a window,
    one shuffle for all specs.
    """
    def windowed(rows: DataFrame) -> DataFrame:
        for spec in specs:
            window = Window.partitionBy(*keys).orderBy(F.col(spec.value_col).asc_nulls_first())
            rows = rows.withColumn(spec.out_col, _scaled(F.percent_rank().over(window), spec))
        return rows

    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))

    total, largest = counts(df).agg(F.coalesce(F.sum("_key_rows"), F.lit(0)), F.coalesce(F.max("_key_rows"), F.lit(0))).first()
    if largest <= hot_rows:
        return windowed(_dealt(df, keys, total))
    # The rows are read for each part and each rank below.
    df = stored_rows(df)
    hot = F.broadcast(cut_lineage(counts(df).where(F.col("_key_rows") > hot_rows).select(*keys)))
    normal = windowed(_dealt(df.join(hot, on=keys, how="left_anti"), keys, total))
    big = df.join(hot, on=keys, how="left_semi")
    return normal.unionByName(_range_ranks(big, big, specs, num_ranges))


def with_percent_ranks(
    df: DataFrame,
    specs: Sequence[RankSpec],
    num_ranges: int | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add several exact percent ranks to ``df``.

    Ranks within a key (all keyed specs sharing one key) use a window per key, except for
    keys holding more than ``hot_rows`` rows, which use range-partitioned counting like
    fleet-wide ranks do. Every fleet-wide rank table is computed from ``df`` itself (a
    projection to the value column), never from the output of an earlier rank join.
    """
    keyed = [s for s in specs if s.by]
    if keyed and all(s.by == keyed[0].by for s in keyed):
        out = _keyed_ranks(df, keyed, list(keyed[0].by), num_ranges, hot_rows)
        rest = [s for s in specs if not s.by]
    else:
        out, rest = df, list(specs)
    return _range_ranks(out, df, rest, num_ranges)


def rank_cutoff(df: DataFrame, value_col: str, rank: float) -> float | None:
    """The smallest value whose percent rank in the whole table is at least ``rank``.

    Comparing values with it selects the same rows as ranking them all; None if no row gets there.
    """
    ranks = value_percent_ranks(df.select(value_col), value_col)
    return ranks.where(percent_rank_expr() >= F.lit(rank)).agg(F.min(value_col)).first()[0]
