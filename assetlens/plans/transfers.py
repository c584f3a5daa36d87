"""License transfers: move surplus licenses to accounts that are short, within a family.

Flow of a run: validate the inventory (rows with NULL quantities or a repeated
(account, license) key are quarantined), take family and tier from the tier config,
compute each row's balance, allocate greedily per family, then write the new
transfer and substitution quantities back (changed rows only) and append every move to
the transfer log under one batch id. A batch id already in the log is not run again.

Only the allocation itself runs Python (one family per task, see
``assetlens.operators.allocation``); validation, balances, write-back deltas, unmet
deficits and move numbering are DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.functions.licenses import available_qty, deficit_qty, surplus_qty
from assetlens.operators.allocation import greedy_allocation
from assetlens.operators.positions import with_positions
from assetlens.plans.classification import (
    DEFAULT_RUN_TS,
    INVENTORY_COLUMNS,
    enrich_inventory_tiers,
    normalized_config,
)
from assetlens.session import cut_lineage, run_store, table_path
from assetlens.sources.tables import append_table, overwrite_table, read_stored, read_table

QUANTITY_COLUMNS = ("purchased_qty", "used_qty", "transfer_qty", "substituted_qty")
KEY = ("account_id", "license_name")
DEFAULT_BATCH_ID = "transfer-2026-06-30"

MOVE_COLUMNS = (
    "move_seq", "from_account_id", "to_account_id", "source_license_name",
    "satisfies_license_name", "quantity", "is_cross_tier",
)


def _with_key_counts(inventory: DataFrame) -> DataFrame:
    return inventory.withColumn("rows_with_key", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))


def inventory_validate(inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with a reason each).

    A row is bad if any quantity is NULL (NULL_QUANTITY) or its exact (account, license)
    key occurs more than once (DUPLICATE_KEY, every row of that key). A row with both
    faults is quarantined twice, once per reason.
    """
    counted = _with_key_counts(inventory)
    null_qty = F.greatest(*[F.col(c).isNull() for c in QUANTITY_COLUMNS])
    dup = F.col("rows_with_key") > 1
    good = counted.where(~null_qty & ~dup).drop("rows_with_key")
    reasons = F.array_compact(
        F.array(
            F.when(null_qty, F.lit("NULL_QUANTITY")),
            F.when(dup, F.lit("DUPLICATE_KEY")),
        )
    )
    bad = counted.where(null_qty | dup).select(
        *counted.columns, F.explode(reasons).alias("reason")
    )
    return good, bad


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    return quarantined.select("account_id", "license_name", "reason", F.col("rows_with_key").cast("long"))


def license_tier_catalog(inventory: DataFrame) -> DataFrame:
    """Per exact name the family and tier of its row with the smallest account, and its place in the family.

    ``family_pos`` counts a family's names from 1 by tier, then name. Names without a family form one too.
    """
    first = F.min_by(F.struct("license_family", "tier_level"), F.struct("account_id", "license_family", "tier_level"))
    per_name = inventory.groupBy("license_name").agg(first.alias("_first")).select("license_name", "_first.*")
    # A key for families that is never null.
    keyed = per_name.withColumn("_family", F.concat(F.col("license_family").isNull().cast("string"), F.coalesce("license_family", F.lit(""))))
    placed = with_positions(keyed, [F.col("tier_level"), F.col("license_name")], "family_pos", by=["_family"])
    return placed.select("license_name", "license_family", "tier_level", "family_pos")


def license_balance(inventory: DataFrame) -> DataFrame:
    """available, surplus and deficit of every inventory row."""
    available = available_qty()
    return inventory.select(
        "account_id",
        "license_name",
        available.alias("available"),
        surplus_qty(available).alias("surplus"),
        deficit_qty(available).alias("deficit"),
    )


def _balances(prepared: DataFrame, pool_cols: tuple[str, ...] = ()) -> DataFrame:
    available = available_qty()
    return prepared.select(
        "account_id", "license_name", "license_family", "tier_level",
        surplus_qty(available).alias("surplus"), deficit_qty(available).alias("deficit"),
        *pool_cols,
    )


def license_transfers(prepared: DataFrame, pool_cols: tuple[str, ...] = ()) -> DataFrame:
    """All moves for validated, tier-enriched inventory, numbered from 1 (families by name).

    Each license family is one allocation pool. ``pool_cols`` (for example a tenant or
    region column) splits families further into pools that never trade with each other,
    which also lets one large family run as several tasks. The per-pool move counts form a
    table of one row per pool; numbering the pools there and adding each pool's offset
    keeps the moves themselves distributed.
    """
    balances = _balances(prepared, tuple(pool_cols))
    if pool_cols:
        balances = balances.withColumn("_pool", F.to_json(F.struct("license_family", *pool_cols)))
    else:
        balances = balances.withColumn("_pool", F.col("license_family"))
    moves = greedy_allocation(balances, "_pool")
    moves = cut_lineage(moves)
    counts = moves.groupBy("pool").agg(F.count(F.lit(1)).alias("_moves"))
    offsets = counts.select(
        "pool",
        F.coalesce(
            F.sum("_moves").over(Window.orderBy("pool").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = moves.join(F.broadcast(offsets), on="pool", how="inner")
    return numbered.select(
        (F.col("_offset") + F.col("pool_seq")).cast("int").alias("move_seq"),
        "from_account_id", "to_account_id", "source_license_name", "satisfies_license_name",
        F.col("quantity").cast("int"), "is_cross_tier",
    )


def transfer_allocation_by_pool(prepared: DataFrame, accounts: DataFrame, pool_col: str = "tenant_id") -> DataFrame:
    """Moves among the accounts of one tenant or region only, numbered from 1 in each family and pool.

    ``accounts`` gives the tenant and region of each account_id. An account without one neither gives nor
    receives. Each pool is a task of its own, and no pool's moves depend on another's.
    """
    pools = accounts.where(F.col(pool_col).isNotNull()).select("account_id", F.col(pool_col).cast("string").alias("pool"))
    balances = _balances(prepared.join(pools, "account_id"), ("pool",))
    moves = greedy_allocation(balances.withColumn("_pool", F.to_json(F.struct("license_family", "pool"))), "_pool")
    return moves.withColumn("_key", F.from_json("pool", "license_family string, pool string")).select(
        "_key.license_family", "_key.pool", F.col("pool_seq").alias("move_seq"), "from_account_id", "to_account_id",
        "source_license_name", "satisfies_license_name", "quantity", "is_cross_tier",
    )


def unmet_deficits(prepared: DataFrame, moves: DataFrame) -> DataFrame:
    """Deficit rows still short after allocation: opening deficit minus what they received."""
    received = moves.groupBy(
        F.col("to_account_id").alias("account_id"), F.col("satisfies_license_name").alias("license_name")
    ).agg(F.sum("quantity").cast("long").alias("received"))
    deficits = _balances(prepared).where("deficit > 0").select(
        "account_id", "license_name", F.col("deficit").alias("opening_deficit")
    )
    joined = deficits.join(received, on=list(KEY), how="left")
    out = joined.select(
        "account_id", "license_name", "opening_deficit",
        F.coalesce("received", F.lit(0)).cast("long").alias("received"),
    ).withColumn("still_needed", (F.col("opening_deficit") - F.col("received")).cast("long"))
    return out.where("still_needed > 0")


def quantity_deltas(moves: DataFrame) -> DataFrame:
    """Signed change of transfer_qty and substituted_qty per (account, license) from the moves."""
    out_of = moves.select(
        F.col("from_account_id").alias("account_id"), F.col("source_license_name").alias("license_name"),
        (-F.col("quantity")).alias("d_transfer"), F.lit(0).alias("d_substituted"),
    )
    into = moves.select(
        F.col("to_account_id").alias("account_id"), F.col("satisfies_license_name").alias("license_name"),
        F.col("quantity").alias("d_transfer"),
        F.when(F.col("is_cross_tier"), F.col("quantity")).otherwise(F.lit(0)).alias("d_substituted"),
    )
    return out_of.unionByName(into).groupBy(*KEY).agg(
        F.sum("d_transfer").alias("d_transfer"), F.sum("d_substituted").alias("d_substituted")
    )


def inventory_writeback(prepared: DataFrame, moves: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Every allocated row with its quantities after all moves; updated_at moves only where one changed."""
    joined = prepared.join(quantity_deltas(moves), on=list(KEY), how="left")
    d_transfer = F.coalesce("d_transfer", F.lit(0))
    d_substituted = F.coalesce("d_substituted", F.lit(0))
    changed = (d_transfer != 0) | (d_substituted != 0)
    return joined.select(
        "account_id",
        "license_name",
        (F.col("transfer_qty") + d_transfer).cast("int").alias("transfer_qty"),
        (F.col("substituted_qty") + d_substituted).cast("int").alias("substituted_qty"),
        F.when(changed, F.lit(run_ts).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def transfer_audit_log(moves: DataFrame, batch_id: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Log rows of one run: every move with the run's batch id and one timestamp."""
    return moves.select(
        F.lit(batch_id).alias("batch_id"),
        "from_account_id", "to_account_id", "source_license_name", "satisfies_license_name",
        F.col("quantity").cast("int"), "is_cross_tier",
        F.lit(run_ts).cast("timestamp").alias("transferred_at"),
    )


def prepare_inventory(inventory: DataFrame, config: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> tuple[DataFrame, DataFrame]:
    """(validated rows with family and tier from the config, quarantined rows).

    The original ``updated_at`` of each row is kept, so write-back can leave unchanged
    rows as they were.
    """
    good, bad = inventory_validate(inventory)
    enriched = enrich_inventory_tiers(good, config, run_ts).drop("updated_at")
    stamped = enriched.join(good.select(*KEY, "updated_at"), on=list(KEY), how="inner")
    return stamped, bad


def run_license_transfer(
    spark: SparkSession,
    inventory: DataFrame,
    config: DataFrame,
    store: str,
    batch_id: str = DEFAULT_BATCH_ID,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Validate, allocate, write back and log one transfer batch; returns its moves.

    Tables under ``store``: ``inventory_quarantine``, ``license_inventory`` (the inventory
    after write-back; seeded from ``inventory`` on the first run) and ``transfer_log``.
    A ``batch_id`` already in the log returns no rows and writes nothing.
    """
    log_path = table_path(spark, "transfer_log", store)
    log = read_stored(spark, log_path)
    if log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
        return spark.createDataFrame([], "batch_id string, " + ", ".join(
            f"{c} {t}" for c, t in (
                ("from_account_id", "string"), ("to_account_id", "string"), ("source_license_name", "string"),
                ("satisfies_license_name", "string"), ("quantity", "int"), ("is_cross_tier", "boolean"),
                ("move_seq", "int"),
            )
        ))
    inventory_path = table_path(spark, "license_inventory", store)
    current = read_stored(spark, inventory_path)
    if current is None:
        current = inventory.select(*INVENTORY_COLUMNS)
    current = cut_lineage(current)
    prepared, bad = prepare_inventory(current, config, run_ts)
    overwrite_table(quarantine_report(bad), table_path(spark, "inventory_quarantine", store))
    prepared = cut_lineage(prepared)
    moves = cut_lineage(license_transfers(prepared))

    written = inventory_writeback(prepared, moves, run_ts)
    updated = current.alias("c").join(written.alias("w"), on=list(KEY), how="left").select(
        "account_id", "license_name", "c.license_family", "c.tier_level", "c.purchased_qty", "c.used_qty",
        F.coalesce("w.transfer_qty", "c.transfer_qty").alias("transfer_qty"),
        F.coalesce("w.substituted_qty", "c.substituted_qty").alias("substituted_qty"),
        F.coalesce("w.updated_at", "c.updated_at").alias("updated_at"),
    )
    overwrite_table(updated, inventory_path)
    append_table(transfer_audit_log(moves, batch_id, run_ts), log_path)
    return moves.select(F.lit(batch_id).alias("batch_id"), *[c for c in MOVE_COLUMNS if c != "move_seq"], "move_seq")


# ----------------------------------------------------------------------------------------
# Jobs over the raw tables.


def _inventory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "license_inventory", INVENTORY_COLUMNS)


def _config(spark: SparkSession, root: str) -> DataFrame:
    return normalized_config(read_table(spark, root, "tier_config"))


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return prepare_inventory(_inventory(spark, root), _config(spark, root))[0]


def query_inventory_validate(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_report(inventory_validate(_inventory(spark, root))[1])


def query_license_tier_catalog(spark: SparkSession, root: str) -> DataFrame:
    return license_tier_catalog(_inventory(spark, root))


def query_license_balance(spark: SparkSession, root: str) -> DataFrame:
    return license_balance(_inventory(spark, root))


def query_license_transfers(spark: SparkSession, root: str) -> DataFrame:
    return license_transfers(_prepared(spark, root))


def query_transfer_allocation_by_pool(spark: SparkSession, root: str) -> DataFrame:
    return transfer_allocation_by_pool(_prepared(spark, root), read_table(spark, root, "license_accounts"))


def query_unmet_deficits(spark: SparkSession, root: str) -> DataFrame:
    prepared = cut_lineage(_prepared(spark, root))
    return unmet_deficits(prepared, license_transfers(prepared))


def query_inventory_writeback(spark: SparkSession, root: str) -> DataFrame:
    prepared = cut_lineage(_prepared(spark, root))
    return inventory_writeback(prepared, license_transfers(prepared))


def query_transfer_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return transfer_audit_log(license_transfers(_prepared(spark, root)), DEFAULT_BATCH_ID)


def query_license_transfer_run(spark: SparkSession, root: str) -> DataFrame:
    return run_license_transfer(
        spark, _inventory(spark, root), _config(spark, root), run_store(spark, "license-transfer")
    )


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, views named after the input tables) for the jobs above.

_KEYED_SQL = """keyed AS (
  SELECT *, count(*) OVER (PARTITION BY account_id, license_name) AS rows_with_key FROM license_inventory
)"""

INVENTORY_VALIDATE_SQL = f"""WITH {_KEYED_SQL}
SELECT account_id, license_name, 'NULL_QUANTITY' AS reason, rows_with_key FROM keyed
WHERE purchased_qty IS NULL OR used_qty IS NULL OR transfer_qty IS NULL OR substituted_qty IS NULL
UNION ALL
SELECT account_id, license_name, 'DUPLICATE_KEY' AS reason, rows_with_key FROM keyed WHERE rows_with_key > 1"""

LICENSE_TIER_CATALOG_SQL = """WITH per_name AS (
  SELECT license_name, license_family, tier_level
  FROM (SELECT license_name, license_family, tier_level,
               row_number() OVER (PARTITION BY license_name
                                  ORDER BY account_id, license_family NULLS FIRST, tier_level NULLS FIRST) AS rn
        FROM license_inventory)
  WHERE rn = 1
)
SELECT license_name, license_family, tier_level,
  row_number() OVER (PARTITION BY license_family ORDER BY tier_level NULLS FIRST, license_name) AS family_pos
FROM per_name"""

LICENSE_BALANCE_SQL = """SELECT account_id, license_name, available,
  CASE WHEN available IS NULL THEN NULL ELSE greatest(available, 0) END::INTEGER AS surplus,
  CASE WHEN available IS NULL THEN NULL ELSE greatest(-available, 0) END::INTEGER AS deficit
FROM (SELECT account_id, license_name,
             (purchased_qty + transfer_qty - used_qty - substituted_qty)::INTEGER AS available
      FROM license_inventory)"""
