"""Fleet dashboard analyses over a fleet register and a hardware model master.

Every analysis is one scan of the fleet, at most one join to the model master (a
dimension table, broadcast after a row-count check) and one partial-then-final
aggregation, so the work grows linearly with the fleet and no shuffle carries raw rows
except where a per-key distinct count needs them. Each takes an explicit ``as_of`` date
where time matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.operators.chains import CYCLE, FOUND, follow_chains
from assetlens.operators.joins import bounded_broadcast
from assetlens.sources.tables import read_table

DEFAULT_AS_OF = "2026-07-01"
DEFAULT_COUNTRY = "US"
DEFAULT_HORIZON_DAYS = 90

FLEET_COLUMNS = (
    "record_seq", "serial_number", "model_id", "install_date", "region", "country", "site",
    "assigned_user", "life_score",
)
MASTER_COLUMNS = (
    "model_id", "vendor", "model_name", "eos_date", "eol_date", "sw_support_end_date",
    "co2_kg_per_year", "successor_model_id",
)


def _d(value) -> F.Column:
    return F.lit(str(value)).cast("date")


def load_fleet(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fleet", FLEET_COLUMNS)


def load_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_master", MASTER_COLUMNS)


def fleet_model_join(fleet: DataFrame, models: DataFrame) -> DataFrame:
    """Every fleet row with its model's vendor, lifecycle dates and CO2; known_model flags a match."""
    dim = models.select(
        "model_id", "vendor", "eos_date", "eol_date", "sw_support_end_date", "co2_kg_per_year",
        "successor_model_id", F.lit(True).alias("known_model"),
    )
    joined = fleet.join(bounded_broadcast(dim), on="model_id", how="left")
    return joined.withColumn("known_model", F.coalesce(F.col("known_model"), F.lit(False)))


def fleet_model_rows(fleet: DataFrame, models: DataFrame) -> DataFrame:
    return fleet_model_join(fleet, models).select(
        "record_seq", "serial_number", "model_id", "vendor", "eos_date", "eol_date",
        "sw_support_end_date", "co2_kg_per_year", "known_model",
    )


def _within(col: str, as_of, days: int) -> F.Column:
    return F.col(col).between(_d(as_of), F.date_add(_d(as_of), days))


def expiring_soon(joined: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    cond = F.col("known_model") & (_within("eos_date", as_of, days) | _within("eol_date", as_of, days))
    return joined.agg(F.count_if(cond).alias("expiring_count"))


def obsolescence_rate(joined: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return joined.agg(
        F.count_if(F.col("eol_date") < _d(as_of)).alias("obsolete_count"),
        F.count(F.lit(1)).alias("total_assets"),
    ).withColumn("obsolete_pct", F.col("obsolete_count") / F.col("total_assets") * F.lit(100.0))


def life_score_by_region(fleet: DataFrame) -> DataFrame:
    return fleet.groupBy("region").agg(
        F.count(F.lit(1)).alias("asset_count"), F.avg("life_score").alias("avg_life_score")
    )


def whole_years(start: F.Column, end: F.Column) -> F.Column:
    """Completed years from ``start`` to ``end``: a year completes on the same month and day."""
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def fleet_age_profile(fleet: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    aged = fleet.select(whole_years(F.col("install_date"), _d(as_of)).alias("age_years"))
    counts = aged.groupBy("age_years").agg(F.count(F.lit(1)).alias("asset_count"))
    # The group table is tiny (one row per age), so its total is a window over few rows.
    total = F.sum("asset_count").over(Window.partitionBy(F.lit(1)))
    return counts.select("age_years", "asset_count", (F.col("asset_count") / total * F.lit(100.0)).alias("share_pct"))


def software_risk(joined: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    cond = (F.col("eol_date") >= _d(as_of)) & (F.col("sw_support_end_date") < _d(as_of))
    return joined.agg(F.count_if(cond).alias("at_risk_count"))


def total_carbon(joined: DataFrame) -> DataFrame:
    return joined.agg(
        F.sum("co2_kg_per_year").alias("total_co2_kg"),
        F.count("co2_kg_per_year").alias("assets_counted"),
    )


def emission_hotspots(joined: DataFrame, top: int = 5) -> DataFrame:
    per_country = (
        joined.where(F.col("country").isNotNull() & F.col("co2_kg_per_year").isNotNull())
        .groupBy("country")
        .agg(F.avg("co2_kg_per_year").alias("co2_per_asset"), F.count(F.lit(1)).alias("asset_count"))
    )
    best = per_country.orderBy(F.desc("co2_per_asset"), "country").limit(top)
    pos = F.row_number().over(Window.orderBy(F.desc("co2_per_asset"), "country")).cast("int")
    return best.select(pos.alias("rank_pos"), "country", "co2_per_asset", "asset_count")


def top_polluting_model(fleet: DataFrame, models: DataFrame) -> DataFrame:
    per_model = fleet.groupBy("model_id").agg(F.count(F.lit(1)).alias("asset_count"))
    priced = per_model.join(
        models.where(F.col("co2_kg_per_year").isNotNull()).select("model_id", "vendor", "co2_kg_per_year"),
        on="model_id",
        how="inner",
    ).withColumn("total_co2_kg", F.col("asset_count") * F.col("co2_kg_per_year"))
    # One row per hardware model: the fleet-wide total is a window over that small table.
    fleet_total = F.sum("total_co2_kg").over(Window.partitionBy(F.lit(1)))
    shared = priced.select("*", (F.col("total_co2_kg") / fleet_total * F.lit(100.0)).alias("share_pct"))
    top = shared.orderBy(F.desc("total_co2_kg"), "model_id").limit(1)
    return top.select("model_id", "vendor", "asset_count", "total_co2_kg", "share_pct")


def refresh_savings(joined: DataFrame, models: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    successors = models.where(F.col("co2_kg_per_year").isNotNull()).select(
        F.col("model_id").alias("successor_model_id"), F.col("co2_kg_per_year").alias("successor_co2")
    )
    candidates = joined.where(
        (F.col("eol_date") < _d(as_of)) & F.col("co2_kg_per_year").isNotNull()
    ).join(bounded_broadcast(successors), on="successor_model_id", how="inner")
    saving = F.col("co2_kg_per_year") - F.col("successor_co2")
    return candidates.where(saving > 0).agg(
        F.count(F.lit(1)).alias("units"), F.sum(saving).alias("total_saving_kg")
    )


def fleet_refresh_plan(fleet: DataFrame, models: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per site and model past its end of life: the units, the model that replaces them, and the change in yearly CO2.

    The replacement is the first later model in the chain of successors that is still in life on ``as_of``.
    Models without an end-of-life date are passed through. Without a replacement the outcome says why:
    NO_SUCCESSOR or CYCLE.
    """
    current = F.coalesce(F.col("eol_date") >= _d(as_of), F.lit(False))
    chains = follow_chains(models.select(F.col("model_id").alias("node"), F.col("successor_model_id").alias("successor"), current.alias("is_goal")))
    old = models.where(F.col("eol_date") < _d(as_of)).select("model_id", F.col("co2_kg_per_year").alias("old_co2"))
    new = models.select(F.col("model_id").alias("goal"), F.col("co2_kg_per_year").alias("new_co2"))
    plan = old.join(chains, old["model_id"] == chains["node"]).join(new, "goal", "left")
    units = fleet.groupBy("site", "model_id").agg(F.count("*").alias("units"))
    return units.join(bounded_broadcast(plan), "model_id").select(
        "site",
        "model_id",
        "units",
        F.when(F.col("outcome").isin(FOUND, CYCLE), F.col("outcome")).otherwise("NO_SUCCESSOR").alias("outcome"),
        F.col("goal").alias("target_model_id"),
        "hops",
        (F.col("units") * (F.col("new_co2") - F.col("old_co2"))).alias("co2_change_kg"),
    )


def ghost_assets(joined: DataFrame) -> DataFrame:
    ghosts = joined.where(~F.col("known_model"))
    return ghosts.agg(F.count(F.lit(1)).alias("ghost_rows"), F.count_distinct("model_id").alias("ghost_models"))


def duplicate_serials(fleet: DataFrame) -> DataFrame:
    per_serial = fleet.groupBy("serial_number").agg(F.count(F.lit(1)).alias("n"))
    return per_serial.agg(
        F.count_if(F.col("n") > 1).alias("repeated_serials"),
        (F.sum("n") - F.count(F.lit(1))).alias("surplus_rows"),
        F.sum("n").alias("_rows"),
    ).select(
        "repeated_serials", "surplus_rows",
        (F.col("surplus_rows") / F.col("_rows") * F.lit(100.0)).alias("duplicate_rate_pct"),
    )


def geographic_density(fleet: DataFrame) -> DataFrame:
    # Distinct users per country: de-duplicate (country, user) first so the distinct count
    # shuffles pairs, not raw rows, and a large country spreads over many tasks.
    rows = fleet.groupBy("country").agg(F.count(F.lit(1)).alias("asset_count"))
    users = (
        fleet.where(F.col("assigned_user").isNotNull())
        .select("country", "assigned_user")
        .distinct()
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )
    out = rows.join(users, on=rows["country"].eqNullSafe(users["country"]), how="left").select(
        rows["country"], "asset_count", F.coalesce(F.col("user_count"), F.lit(0)).alias("user_count")
    )
    return out.withColumn(
        "assets_per_user",
        F.when(F.col("user_count") > 0, F.col("asset_count") / F.col("user_count")),
    )


def replacement_forecast(joined: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return (
        joined.where(F.col("eol_date") >= _d(as_of))
        .groupBy(F.year("eol_date").alias("eol_year"), F.quarter("eol_date").alias("eol_quarter"))
        .agg(F.count(F.lit(1)).alias("units"))
    )


def vendor_concentration(joined: DataFrame) -> DataFrame:
    counts = joined.groupBy("vendor").agg(F.count(F.lit(1)).alias("asset_count"))
    total = F.sum("asset_count").over(Window.partitionBy(F.lit(1)))
    return counts.select("vendor", "asset_count", (F.col("asset_count") / total * F.lit(100.0)).alias("share_pct"))


def fleet_kpis(joined: DataFrame) -> DataFrame:
    return joined.agg(
        F.count(F.lit(1)).alias("total_assets"),
        F.avg("life_score").alias("avg_life_score"),
        F.sum("co2_kg_per_year").alias("total_co2_kg"),
    )


def eol_by_year(joined: DataFrame) -> DataFrame:
    return (
        joined.where(F.col("eol_date").isNotNull())
        .groupBy(F.year("eol_date").alias("eol_year"))
        .agg(F.count(F.lit(1)).alias("asset_count"))
    )


def expiring_serials(
    joined: DataFrame, country: str = DEFAULT_COUNTRY, days: int = DEFAULT_HORIZON_DAYS, as_of=DEFAULT_AS_OF
) -> DataFrame:
    return (
        joined.where((F.col("country") == F.lit(country)) & _within("eol_date", as_of, days))
        .groupBy("serial_number")
        .agg(F.min("eol_date").alias("eol_date"))
    )


def fleet_insights_report(joined: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Dashboard headline in one row, from one pass over the joined fleet plus serial counts."""
    expiring = F.col("known_model") & (_within("eos_date", as_of, days) | _within("eol_date", as_of, days))
    per_serial = joined.groupBy("serial_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("life_score").alias("life_sum"),
        F.count("life_score").alias("life_n"),
        F.sum("co2_kg_per_year").alias("co2"),
        F.count_if(expiring).alias("expiring"),
        F.count_if(F.col("eol_date") < _d(as_of)).alias("obsolete"),
        F.count_if(~F.col("known_model")).alias("ghosts"),
    )
    return per_serial.agg(
        F.sum("n").alias("total_assets"),
        (F.sum("life_sum") / F.sum("life_n")).alias("avg_life_score"),
        F.sum("co2").alias("total_co2_kg"),
        F.sum("expiring").alias("expiring_soon_count"),
        (F.sum("obsolete") / F.sum("n") * F.lit(100.0)).alias("obsolete_pct"),
        F.sum("ghosts").alias("ghost_asset_count"),
        (F.sum("n") - F.count(F.lit(1))).alias("duplicate_serial_rows"),
    )


# ----------------------------------------------------------------------------------------
# Jobs over the raw tables.


def _joined(spark: SparkSession, root: str) -> DataFrame:
    return fleet_model_join(load_fleet(spark, root), load_models(spark, root))


def query_fleet_model_join(spark: SparkSession, root: str) -> DataFrame:
    return fleet_model_rows(load_fleet(spark, root), load_models(spark, root))


def query_expiring_soon(spark: SparkSession, root: str) -> DataFrame:
    return expiring_soon(_joined(spark, root))


def query_obsolescence_rate(spark: SparkSession, root: str) -> DataFrame:
    return obsolescence_rate(_joined(spark, root))


def query_life_score_by_region(spark: SparkSession, root: str) -> DataFrame:
    return life_score_by_region(load_fleet(spark, root))


def query_fleet_age_profile(spark: SparkSession, root: str) -> DataFrame:
    return fleet_age_profile(load_fleet(spark, root))


def query_software_risk(spark: SparkSession, root: str) -> DataFrame:
    return software_risk(_joined(spark, root))


def query_total_carbon(spark: SparkSession, root: str) -> DataFrame:
    return total_carbon(_joined(spark, root))


def query_emission_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return emission_hotspots(_joined(spark, root))


def query_top_polluting_model(spark: SparkSession, root: str) -> DataFrame:
    return top_polluting_model(load_fleet(spark, root), load_models(spark, root))


def query_refresh_savings(spark: SparkSession, root: str) -> DataFrame:
    return refresh_savings(_joined(spark, root), load_models(spark, root))


def query_fleet_refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    fleet = read_table(spark, root, "fleet", ["site", "model_id"])
    models = read_table(spark, root, "model_master", ["model_id", "eol_date", "co2_kg_per_year", "successor_model_id"])
    return fleet_refresh_plan(fleet, models)


def query_ghost_assets(spark: SparkSession, root: str) -> DataFrame:
    return ghost_assets(_joined(spark, root))


def query_duplicate_serials(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_serials(load_fleet(spark, root))


def query_geographic_density(spark: SparkSession, root: str) -> DataFrame:
    return geographic_density(load_fleet(spark, root))


def query_replacement_forecast(spark: SparkSession, root: str) -> DataFrame:
    return replacement_forecast(_joined(spark, root))


def query_vendor_concentration(spark: SparkSession, root: str) -> DataFrame:
    return vendor_concentration(_joined(spark, root))


def query_fleet_kpis(spark: SparkSession, root: str) -> DataFrame:
    return fleet_kpis(_joined(spark, root))


def query_eol_by_year(spark: SparkSession, root: str) -> DataFrame:
    return eol_by_year(_joined(spark, root))


def query_expiring_serials(spark: SparkSession, root: str) -> DataFrame:
    return expiring_serials(_joined(spark, root))


def query_fleet_insights_report(spark: SparkSession, root: str) -> DataFrame:
    return fleet_insights_report(_joined(spark, root))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, views named after the input tables) for the jobs above.

_AS_OF = f"DATE '{DEFAULT_AS_OF}'"
_J = "fleet f LEFT JOIN model_master m ON f.model_id = m.model_id"

FLEET_MODEL_JOIN_SQL = f"""SELECT f.record_seq, f.serial_number, f.model_id, m.vendor, m.eos_date, m.eol_date,
  m.sw_support_end_date, m.co2_kg_per_year, m.model_id IS NOT NULL AS known_model FROM {_J}"""

EXPIRING_SOON_SQL = f"""SELECT count(*) AS expiring_count FROM fleet f JOIN model_master m ON f.model_id = m.model_id
WHERE m.eos_date BETWEEN {_AS_OF} AND {_AS_OF} + INTERVAL 90 DAY OR m.eol_date BETWEEN {_AS_OF} AND {_AS_OF} + INTERVAL 90 DAY"""

OBSOLESCENCE_RATE_SQL = f"""SELECT count_if(m.eol_date < {_AS_OF}) AS obsolete_count, count(*) AS total_assets,
  count_if(m.eol_date < {_AS_OF}) / count(*) * 100.0 AS obsolete_pct FROM {_J}"""

LIFE_SCORE_BY_REGION_SQL = """SELECT region, count(*) AS asset_count, avg(life_score) AS avg_life_score
FROM fleet GROUP BY region"""

FLEET_AGE_PROFILE_SQL = f"""WITH a AS (SELECT CAST(date_part('year', {_AS_OF}) - date_part('year', install_date)
  - CASE WHEN date_part('month', {_AS_OF}) * 100 + date_part('day', {_AS_OF})
           < date_part('month', install_date) * 100 + date_part('day', install_date) THEN 1 ELSE 0 END AS INTEGER) AS age_years
  FROM fleet)
SELECT age_years, count(*) AS asset_count, count(*) / (SELECT count(*) FROM fleet) * 100.0 AS share_pct
FROM a GROUP BY age_years"""

SOFTWARE_RISK_SQL = f"""SELECT count(*) AS at_risk_count FROM fleet f JOIN model_master m ON f.model_id = m.model_id
WHERE m.eol_date >= {_AS_OF} AND m.sw_support_end_date < {_AS_OF}"""

TOTAL_CARBON_SQL = f"""SELECT sum(m.co2_kg_per_year) AS total_co2_kg, count(m.co2_kg_per_year) AS assets_counted FROM {_J}"""

EMISSION_HOTSPOTS_SQL = """WITH c AS (SELECT f.country, avg(m.co2_kg_per_year) AS co2_per_asset, count(*) AS asset_count
  FROM fleet f JOIN model_master m ON f.model_id = m.model_id
  WHERE f.country IS NOT NULL AND m.co2_kg_per_year IS NOT NULL GROUP BY f.country)
SELECT CAST(row_number() OVER (ORDER BY co2_per_asset DESC, country) AS INTEGER) AS rank_pos, country, co2_per_asset, asset_count
FROM c ORDER BY co2_per_asset DESC, country LIMIT 5"""

TOP_POLLUTING_MODEL_SQL = """WITH p AS (SELECT m.model_id, m.vendor, count(*) AS asset_count, count(*) * m.co2_kg_per_year AS total_co2_kg
  FROM fleet f JOIN model_master m ON f.model_id = m.model_id WHERE m.co2_kg_per_year IS NOT NULL
  GROUP BY m.model_id, m.vendor, m.co2_kg_per_year)
SELECT model_id, vendor, asset_count, total_co2_kg, total_co2_kg / (SELECT sum(total_co2_kg) FROM p) * 100.0 AS share_pct
FROM p ORDER BY total_co2_kg DESC, model_id LIMIT 1"""

REFRESH_SAVINGS_SQL = f"""SELECT count(*) AS units, sum(m.co2_kg_per_year - s.co2_kg_per_year) AS total_saving_kg
FROM fleet f JOIN model_master m ON f.model_id = m.model_id JOIN model_master s ON m.successor_model_id = s.model_id
WHERE m.eol_date < {_AS_OF} AND m.co2_kg_per_year IS NOT NULL AND s.co2_kg_per_year IS NOT NULL
  AND m.co2_kg_per_year - s.co2_kg_per_year > 0"""

# Each model's chain is walked link by link, up to the first model seen twice.
FLEET_REFRESH_PLAN_SQL = f"""WITH RECURSIVE walk AS (
  SELECT model_id, model_id AS at, successor_model_id AS ahead, 0 AS hops, [model_id] AS seen, false AS done, '' AS outcome
  FROM model_master WHERE eol_date < {_AS_OF}
  UNION ALL
  SELECT w.model_id, coalesce(m.model_id, w.at), m.successor_model_id, w.hops + 1, list_append(w.seen, m.model_id),
    m.model_id IS NULL OR coalesce(m.eol_date >= {_AS_OF}, false) OR list_contains(w.seen, m.model_id),
    CASE WHEN m.model_id IS NULL THEN 'NO_SUCCESSOR' WHEN m.eol_date >= {_AS_OF} THEN 'FOUND'
      WHEN list_contains(w.seen, m.model_id) THEN 'CYCLE' ELSE '' END
  FROM walk w LEFT JOIN model_master m ON m.model_id = w.ahead WHERE NOT w.done),
units AS (SELECT site, model_id, count(*) AS units FROM fleet GROUP BY ALL)
SELECT u.site, u.model_id, u.units, w.outcome, CASE WHEN w.outcome = 'FOUND' THEN w.at END AS target_model_id,
  CASE WHEN w.outcome = 'FOUND' THEN w.hops END AS hops,
  CASE WHEN w.outcome = 'FOUND' THEN u.units * (n.co2_kg_per_year - o.co2_kg_per_year) END AS co2_change_kg
FROM units u JOIN walk w ON w.model_id = u.model_id AND w.done
JOIN model_master o ON o.model_id = u.model_id JOIN model_master n ON n.model_id = w.at"""

GHOST_ASSETS_SQL = """SELECT count(*) AS ghost_rows, count(DISTINCT model_id) AS ghost_models FROM fleet
WHERE model_id NOT IN (SELECT model_id FROM model_master)"""

DUPLICATE_SERIALS_SQL = """WITH s AS (SELECT serial_number, count(*) AS n FROM fleet GROUP BY serial_number)
SELECT count_if(n > 1) AS repeated_serials, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows,
  (sum(n) - count(*)) / sum(n) * 100.0 AS duplicate_rate_pct FROM s"""

GEOGRAPHIC_DENSITY_SQL = """SELECT country, count(*) AS asset_count, count(DISTINCT assigned_user) AS user_count,
  CASE WHEN count(DISTINCT assigned_user) > 0 THEN count(*) / count(DISTINCT assigned_user) END AS assets_per_user
FROM fleet GROUP BY country"""

REPLACEMENT_FORECAST_SQL = f"""SELECT CAST(year(m.eol_date) AS INTEGER) AS eol_year, CAST(quarter(m.eol_date) AS INTEGER) AS eol_quarter,
  count(*) AS units FROM fleet f JOIN model_master m ON f.model_id = m.model_id WHERE m.eol_date >= {_AS_OF}
GROUP BY 1, 2"""

VENDOR_CONCENTRATION_SQL = f"""SELECT m.vendor, count(*) AS asset_count, count(*) / (SELECT count(*) FROM fleet) * 100.0 AS share_pct
FROM {_J} GROUP BY m.vendor"""

FLEET_KPIS_SQL = f"""SELECT count(*) AS total_assets, avg(f.life_score) AS avg_life_score, sum(m.co2_kg_per_year) AS total_co2_kg
FROM {_J}"""

EOL_BY_YEAR_SQL = """SELECT CAST(year(m.eol_date) AS INTEGER) AS eol_year, count(*) AS asset_count
FROM fleet f JOIN model_master m ON f.model_id = m.model_id WHERE m.eol_date IS NOT NULL GROUP BY 1"""

EXPIRING_SERIALS_SQL = f"""SELECT f.serial_number, min(m.eol_date) AS eol_date
FROM fleet f JOIN model_master m ON f.model_id = m.model_id
WHERE f.country = '{DEFAULT_COUNTRY}' AND m.eol_date BETWEEN {_AS_OF} AND {_AS_OF} + INTERVAL 90 DAY
GROUP BY f.serial_number"""

FLEET_INSIGHTS_REPORT_SQL = f"""SELECT count(*) AS total_assets, avg(f.life_score) AS avg_life_score,
  sum(m.co2_kg_per_year) AS total_co2_kg,
  count_if(m.model_id IS NOT NULL AND (m.eos_date BETWEEN {_AS_OF} AND {_AS_OF} + INTERVAL 90 DAY
           OR m.eol_date BETWEEN {_AS_OF} AND {_AS_OF} + INTERVAL 90 DAY)) AS expiring_soon_count,
  count_if(m.eol_date < {_AS_OF}) / count(*) * 100.0 AS obsolete_pct,
  count_if(m.model_id IS NULL) AS ghost_asset_count,
  CAST(count(*) - count(DISTINCT f.serial_number) AS BIGINT) AS duplicate_serial_rows
FROM {_J}"""
