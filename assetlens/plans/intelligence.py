"""Daily asset-risk intelligence: per-asset risk features, company metrics and prompts.

Flow: valid asset rows -> risk bands and within-company energy/CO2 ranks -> dated feature
snapshot -> one metrics row per company -> one model prompt per company and persona.
Everything is expressed as DataFrame transformations, so a run is a handful of scans,
one aggregation shuffle on company_id and the rank shuffles of the percent-rank operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.functions.lifecycle import risk_band
from assetlens.operators.positions import descending, with_positions
from assetlens.operators.ranks import RankSpec, with_percent_ranks
from assetlens.plans.assets import SCORE_COLUMNS, load_assets

DEFAULT_RUN_DATE = "2026-06-30"
DEFAULT_RUN_ID = "daily-2026-06-30"

# Day-count column and the prefix its band and metric columns use.
DIMENSIONS = (
    ("eol_days_remaining", "eol"),
    ("eos_days_remaining", "eos"),
    ("eos_support_days_remaining", "eos_support"),
    ("contract_days_remaining", "contract"),
)

# Bands counted per dimension in the company metrics.
METRIC_BANDS = {
    "eol": ("EXPIRED", "CRITICAL", "HIGH", "MEDIUM", "LOW", "NA"),
    "eos": ("EXPIRED", "CRITICAL", "HIGH", "MEDIUM"),
    "eos_support": ("EXPIRED", "CRITICAL", "HIGH"),
    "contract": ("EXPIRED", "CRITICAL", "HIGH", "MEDIUM"),
}

# Shares reported per company: (dimension, band).
PERCENTAGE_BANDS = (
    ("eol", "expired"),
    ("eol", "critical"),
    ("eol", "high"),
    ("eos", "expired"),
    ("eos", "critical"),
    ("eos", "high"),
    ("eos_support", "expired"),
    ("eos_support", "critical"),
    ("contract", "expired"),
    ("contract", "critical"),
)

HIGH_RISK_PERCENTILE = 75.0

# Persona codes, titles and the score column each one reads.
PERSONAS = (
    ("CEO", "Chief Executive Officer", "ceo_score"),
    ("CFO", "Chief Financial Officer", "cfo_score"),
    ("CIO", "Chief Information Officer", "cio_score"),
    ("SECURITY", "Security Officer", "security_score"),
    ("SUSTAINABILITY", "Sustainability Officer", "sustainability_score"),
)

RECOMMENDATIONS_PER_PERSONA = 6


def _date(value) -> F.Column:
    return F.lit(str(value)).cast("date")


def with_risk_bands(assets: DataFrame) -> DataFrame:
    return assets.select(
        "*", *[risk_band(col).alias(f"{prefix}_risk_band") for col, prefix in DIMENSIONS]
    )


def risk_bands(assets: DataFrame) -> DataFrame:
    """Risk band of each of the four lifecycle day counts, one row per asset row."""
    return with_risk_bands(assets).select(
        "company_id", "serial_number", *[f"{prefix}_risk_band" for _, prefix in DIMENSIONS]
    )


def with_company_ranks(assets: DataFrame) -> DataFrame:
    """Within-company percent rank of energy and CO2 on a 0-100 scale, rounded to 2 places."""
    return with_percent_ranks(
        assets,
        [
            RankSpec("estimated_energy_use_kwh", "energy_percentile_rank", ["company_id"], scale=100.0, digits=2),
            RankSpec("carbon_usage_kg", "co2_percentile_rank", ["company_id"], scale=100.0, digits=2),
        ],
    )


def company_percentile_ranks(assets: DataFrame) -> DataFrame:
    return with_company_ranks(assets).select(
        "company_id", "serial_number", "energy_percentile_rank", "co2_percentile_rank"
    )


SNAPSHOT_COLUMNS = (
    "company_id",
    "serial_number",
    "eol_days_remaining",
    "eos_days_remaining",
    "eos_support_days_remaining",
    "contract_days_remaining",
    "eol_risk_band",
    "eos_risk_band",
    "eos_support_risk_band",
    "contract_risk_band",
    "estimated_energy_use_kwh",
    "carbon_usage_kg",
    "energy_percentile_rank",
    "co2_percentile_rank",
    "energy_high_risk_flag",
    "co2_high_risk_flag",
    "missing_date_flag",
    "computed_date",
    "pipeline_run_id",
)


def risk_feature_snapshot(
    assets: DataFrame,
    run_date=DEFAULT_RUN_DATE,
    run_id: str = DEFAULT_RUN_ID,
    energy_threshold: float = HIGH_RISK_PERCENTILE,
    co2_threshold: float = HIGH_RISK_PERCENTILE,
    keep_all_columns: bool = False,
) -> DataFrame:
    """Per-asset risk features stamped with ``run_date`` and ``run_id``.

    ``keep_all_columns`` also carries asset_name and the persona scores, which the company
    metrics and the drill-down need.
    """
    feats = with_company_ranks(with_risk_bands(assets)).select(
        "*",
        (F.col("energy_percentile_rank") >= F.lit(energy_threshold)).alias("energy_high_risk_flag"),
        (F.col("co2_percentile_rank") >= F.lit(co2_threshold)).alias("co2_high_risk_flag"),
        F.greatest(*[F.col(c).isNull() for c, _ in DIMENSIONS]).alias("missing_date_flag"),
        _date(run_date).alias("computed_date"),
        F.lit(run_id).alias("pipeline_run_id"),
    )
    extra = ["asset_name", *SCORE_COLUMNS] if keep_all_columns else []
    return feats.select(*SNAPSHOT_COLUMNS, *extra)


def company_metrics(snapshot: DataFrame) -> DataFrame:
    """One row per company and computed_date: band counts, energy/CO2 figures, persona scores.

    ``snapshot`` must carry the persona score columns (``keep_all_columns=True``).
    """
    aggs = [
        F.count(F.lit(1)).alias("total_assets"),
        F.count_if(F.col("missing_date_flag")).alias("assets_missing_dates"),
    ]
    for prefix, bands in METRIC_BANDS.items():
        for band in bands:
            aggs.append(
                F.count_if(F.col(f"{prefix}_risk_band") == F.lit(band)).alias(f"{prefix}_{band.lower()}_count")
            )
    aggs += [
        F.sum("estimated_energy_use_kwh").alias("total_energy_kwh"),
        F.avg("estimated_energy_use_kwh").alias("avg_energy_kwh_per_device"),
        F.max("estimated_energy_use_kwh").alias("max_energy_kwh_device"),
        F.count_if(F.col("energy_high_risk_flag")).alias("energy_high_risk_count"),
        F.sum("carbon_usage_kg").alias("total_co2_kg"),
        F.avg("carbon_usage_kg").alias("avg_co2_kg_per_device"),
        F.max("carbon_usage_kg").alias("max_co2_kg_device"),
        F.count_if(F.col("co2_high_risk_flag")).alias("co2_high_risk_count"),
    ]
    for score in SCORE_COLUMNS:
        aggs += [F.avg(score).alias(f"avg_{score}"), F.min(score).alias(f"min_{score}")]
    metrics = snapshot.groupBy("company_id", "computed_date").agg(*aggs)
    return metrics.withColumn(
        "agg_id",
        F.sha2(F.concat_ws("|", F.lit("company_metrics"), F.col("company_id"), F.col("computed_date").cast("string")), 256),
    )


def _risk_shares() -> dict[str, F.Column]:
    share = lambda count: F.round(F.col(count) / F.col("total_assets") * F.lit(100.0), 2)
    return {f"{d}_pct_{b}": share(f"{d}_{b}_count") for d, b in PERCENTAGE_BANDS}


def company_risk_percentages(metrics: DataFrame) -> DataFrame:
    """Shares of assets expired, critical or high per dimension, in percent, 2 places."""
    return metrics.select("company_id", "computed_date", *[share.alias(name) for name, share in _risk_shares().items()])


def urgent_eol_assets(snapshot: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` expired-or-critical assets nearest end of life (a top-k report)."""
    urgent = (
        snapshot.where(F.col("eol_risk_band").isin("EXPIRED", "CRITICAL"))
        .select("company_id", "serial_number", "eol_days_remaining", "eol_risk_band")
        .orderBy("eol_days_remaining", "company_id", "serial_number")
        .limit(limit)
    )
    # The top-k is at most ``limit`` rows, so numbering it in one task is bounded.
    pos = F.row_number().over(Window.orderBy("eol_days_remaining", "company_id", "serial_number"))
    return urgent.select(pos.cast("int").alias("rank_pos"), "*")


def company_eol_ranking(metrics: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Companies of ``run_date`` by EOL-critical count (high first), then company_id."""
    day = metrics.where(F.col("computed_date") == _date(run_date)).select(
        "company_id", "eol_critical_count", "total_assets"
    )
    ranked = with_positions(day, [descending("eol_critical_count"), F.col("company_id")])
    return ranked.select("rank_pos", "company_id", "eol_critical_count", "total_assets")


def persona_rows(metrics: DataFrame) -> DataFrame:
    """Each metrics row once per persona, with that persona's average and minimum score."""
    personas = F.array(
        *[
            F.struct(F.lit(code).alias("code"), F.lit(title).alias("title"), F.lit(score).alias("score"))
            for code, title, score in PERSONAS
        ]
    )
    expanded = metrics.withColumn("_persona", F.explode(personas))
    avg_expr = F.col("_persona.code")
    avg_score = F.coalesce(
        *[
            F.when(avg_expr == F.lit(code), F.col(f"avg_{score}"))
            for code, _, score in PERSONAS
        ]
    )
    min_score = F.coalesce(
        *[
            F.when(avg_expr == F.lit(code), F.col(f"min_{score}"))
            for code, _, score in PERSONAS
        ]
    )
    return expanded.select(
        "*",
        F.col("_persona.code").alias("persona_code"),
        F.col("_persona.title").alias("persona_title"),
        F.coalesce(avg_score, F.lit(0.0)).alias("persona_avg_score"),
        F.coalesce(min_score, F.lit(0.0)).alias("persona_min_score"),
    ).drop("_persona")


SYSTEM_PROMPT_TEMPLATE = (
    "You advise the %s of a company on its IT hardware fleet. Use only the figures given. "
    "Scores run from 0 to 100 and lower scores are worse. Reply with a JSON array of "
    "recommendation objects and nothing else."
)

USER_PROMPT_TEMPLATE = (
    "Company %s, snapshot %s, %d assets (%d with missing lifecycle dates).\n"
    "End of life: %d expired (%.2f%%), %d critical (%.2f%%), %d high (%.2f%%), %d medium, %d low, %d unknown.\n"
    "End of sale: %d expired (%.2f%%), %d critical (%.2f%%), %d high (%.2f%%), %d medium.\n"
    "End of support: %d expired (%.2f%%), %d critical (%.2f%%), %d high.\n"
    "Contracts: %d expired (%.2f%%), %d critical (%.2f%%), %d high, %d medium.\n"
    "Energy: %.2f kWh total, %.2f kWh average, %.2f kWh maximum, %d high-consumption assets.\n"
    "CO2: %.2f kg total, %.2f kg average, %.2f kg maximum, %d high-emission assets.\n"
    "%s score: average %.2f, minimum %.2f.\n"
    "Write %d recommendations for the %s as a JSON array. Each object has the keys title, "
    "recommendation_text, action_label, priority (CRITICAL, HIGH, MEDIUM or LOW), category "
    "(EOL, EOS, EOS_SUPPORT, CONTRACT, ENERGY, CO2 or COMPOSITE), metric_value, metric_unit, "
    "metric_label and filter_definition, an object {\"filters\": [{\"field\", \"operator\", \"value\"}]} "
    "over the fields eol_days_remaining, eos_days_remaining, eos_support_days_remaining, "
    "contract_days_remaining, their _risk_band columns, estimated_energy_use_kwh, carbon_usage_kg, "
    "energy_high_risk_flag, co2_high_risk_flag and missing_date_flag with the operators "
    "<, >, <=, >=, =, !=, IS NULL and IS NOT NULL."
)


def _n(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0))


def _x(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0.0))


def persona_prompts(metrics: DataFrame, recommendations: int = RECOMMENDATIONS_PER_PERSONA) -> DataFrame:
    """One prompt per company and persona, built from the company's metrics and shares only."""
    rows = persona_rows(metrics.withColumns(_risk_shares()))
    user = F.format_string(
        USER_PROMPT_TEMPLATE,
        F.col("company_id"),
        F.col("computed_date").cast("string"),
        _n("total_assets"),
        _n("assets_missing_dates"),
        _n("eol_expired_count"), _x("eol_pct_expired"),
        _n("eol_critical_count"), _x("eol_pct_critical"),
        _n("eol_high_count"), _x("eol_pct_high"),
        _n("eol_medium_count"), _n("eol_low_count"), _n("eol_na_count"),
        _n("eos_expired_count"), _x("eos_pct_expired"),
        _n("eos_critical_count"), _x("eos_pct_critical"),
        _n("eos_high_count"), _x("eos_pct_high"),
        _n("eos_medium_count"),
        _n("eos_support_expired_count"), _x("eos_support_pct_expired"),
        _n("eos_support_critical_count"), _x("eos_support_pct_critical"),
        _n("eos_support_high_count"),
        _n("contract_expired_count"), _x("contract_pct_expired"),
        _n("contract_critical_count"), _x("contract_pct_critical"),
        _n("contract_high_count"), _n("contract_medium_count"),
        _x("total_energy_kwh"), _x("avg_energy_kwh_per_device"), _x("max_energy_kwh_device"),
        _n("energy_high_risk_count"),
        _x("total_co2_kg"), _x("avg_co2_kg_per_device"), _x("max_co2_kg_device"),
        _n("co2_high_risk_count"),
        F.col("persona_title"),
        F.col("persona_avg_score"),
        F.col("persona_min_score"),
        F.lit(recommendations),
        F.col("persona_title"),
    )
    system = F.format_string(SYSTEM_PROMPT_TEMPLATE, F.col("persona_title"))
    return rows.select(
        "company_id",
        "persona_code",
        "persona_avg_score",
        "persona_min_score",
        system.alias("system_prompt"),
        user.alias("user_prompt"),
    ).withColumn("prompt_hash", F.sha2(F.concat_ws("\u0000", "system_prompt", "user_prompt"), 256))


# ----------------------------------------------------------------------------------------
# Jobs over the raw tables: each takes (spark, folder holding the Parquet tables).


def query_risk_bands(spark: SparkSession, root: str) -> DataFrame:
    return risk_bands(load_assets(spark, root))


def query_company_percentile_ranks(spark: SparkSession, root: str) -> DataFrame:
    return company_percentile_ranks(load_assets(spark, root))


def query_risk_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return risk_feature_snapshot(load_assets(spark, root))


def query_company_metrics(spark: SparkSession, root: str) -> DataFrame:
    return company_metrics(risk_feature_snapshot(load_assets(spark, root), keep_all_columns=True))


def query_company_risk_percentages(spark: SparkSession, root: str) -> DataFrame:
    return company_risk_percentages(query_company_metrics(spark, root))


def query_urgent_eol_assets(spark: SparkSession, root: str) -> DataFrame:
    return urgent_eol_assets(risk_feature_snapshot(load_assets(spark, root)))


def query_company_eol_ranking(spark: SparkSession, root: str) -> DataFrame:
    return company_eol_ranking(query_company_metrics(spark, root))


def query_persona_prompts(spark: SparkSession, root: str) -> DataFrame:
    return persona_prompts(query_company_metrics(spark, root))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over views named after the input tables) stating what the
# jobs above return; the test suite compares each job with its statement.

_CLEAN_ASSETS_SQL = """
clean AS (
  SELECT company_id, serial_number, asset_name,
    CAST(trunc(TRY_CAST(trim(end_of_support_days_remaining) AS DOUBLE)) AS INTEGER) AS eos_support_days_remaining,
    CAST(trunc(TRY_CAST(trim(end_of_sale_days_remaining) AS DOUBLE)) AS INTEGER) AS eos_days_remaining,
    CAST(trunc(TRY_CAST(trim(end_of_life_days_remaining) AS DOUBLE)) AS INTEGER) AS eol_days_remaining,
    CAST(trunc(TRY_CAST(trim(contract_days_remaining) AS DOUBLE)) AS INTEGER) AS contract_days_remaining,
    estimated_energy_use AS estimated_energy_use_kwh, carbon_usage AS carbon_usage_kg,
    ceo_score, cfo_score, cio_score, security_score, sustainability_score, extracted_at
  FROM assets WHERE company_id IS NOT NULL AND serial_number IS NOT NULL
)"""


def _band_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN 'NA' WHEN {col} < 0 THEN 'EXPIRED' WHEN {col} <= 30 THEN 'CRITICAL' "
        f"WHEN {col} <= 90 THEN 'HIGH' WHEN {col} <= 180 THEN 'MEDIUM' WHEN {col} <= 365 THEN 'LOW' ELSE 'FUTURE' END"
    )


def _round2_sql(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


_FEATURES_SQL = f"""
feat AS (
  SELECT *,
    {_band_sql('eol_days_remaining')} AS eol_risk_band,
    {_band_sql('eos_days_remaining')} AS eos_risk_band,
    {_band_sql('eos_support_days_remaining')} AS eos_support_risk_band,
    {_band_sql('contract_days_remaining')} AS contract_risk_band,
    {_round2_sql('percent_rank() OVER (PARTITION BY company_id ORDER BY estimated_energy_use_kwh ASC NULLS FIRST) * 100.0')} AS energy_percentile_rank,
    {_round2_sql('percent_rank() OVER (PARTITION BY company_id ORDER BY carbon_usage_kg ASC NULLS FIRST) * 100.0')} AS co2_percentile_rank
  FROM clean
),
snap AS (
  SELECT *, energy_percentile_rank >= 75 AS energy_high_risk_flag, co2_percentile_rank >= 75 AS co2_high_risk_flag,
    (eol_days_remaining IS NULL OR eos_days_remaining IS NULL OR eos_support_days_remaining IS NULL
     OR contract_days_remaining IS NULL) AS missing_date_flag,
    DATE '{DEFAULT_RUN_DATE}' AS computed_date, '{DEFAULT_RUN_ID}' AS pipeline_run_id
  FROM feat
)"""

RISK_BANDS_SQL = f"""WITH {_CLEAN_ASSETS_SQL}
SELECT company_id, serial_number,
  {_band_sql('eol_days_remaining')} AS eol_risk_band,
  {_band_sql('eos_days_remaining')} AS eos_risk_band,
  {_band_sql('eos_support_days_remaining')} AS eos_support_risk_band,
  {_band_sql('contract_days_remaining')} AS contract_risk_band
FROM clean"""

COMPANY_PERCENTILE_RANKS_SQL = f"""WITH {_CLEAN_ASSETS_SQL}, {_FEATURES_SQL.strip()}
SELECT company_id, serial_number, energy_percentile_rank, co2_percentile_rank FROM feat"""

RISK_FEATURE_SNAPSHOT_SQL = f"""WITH {_CLEAN_ASSETS_SQL}, {_FEATURES_SQL.strip()}
SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM snap"""

_METRICS_SQL = """
metrics AS (
  SELECT company_id, computed_date, count(*) AS total_assets, count_if(missing_date_flag) AS assets_missing_dates,
    count_if(eol_risk_band = 'EXPIRED') AS eol_expired_count, count_if(eol_risk_band = 'CRITICAL') AS eol_critical_count,
    count_if(eol_risk_band = 'HIGH') AS eol_high_count, count_if(eol_risk_band = 'MEDIUM') AS eol_medium_count,
    count_if(eol_risk_band = 'LOW') AS eol_low_count, count_if(eol_risk_band = 'NA') AS eol_na_count,
    count_if(eos_risk_band = 'EXPIRED') AS eos_expired_count, count_if(eos_risk_band = 'CRITICAL') AS eos_critical_count,
    count_if(eos_risk_band = 'HIGH') AS eos_high_count, count_if(eos_risk_band = 'MEDIUM') AS eos_medium_count,
    count_if(eos_support_risk_band = 'EXPIRED') AS eos_support_expired_count,
    count_if(eos_support_risk_band = 'CRITICAL') AS eos_support_critical_count,
    count_if(eos_support_risk_band = 'HIGH') AS eos_support_high_count,
    count_if(contract_risk_band = 'EXPIRED') AS contract_expired_count,
    count_if(contract_risk_band = 'CRITICAL') AS contract_critical_count,
    count_if(contract_risk_band = 'HIGH') AS contract_high_count,
    count_if(contract_risk_band = 'MEDIUM') AS contract_medium_count,
    sum(estimated_energy_use_kwh) AS total_energy_kwh, avg(estimated_energy_use_kwh) AS avg_energy_kwh_per_device,
    max(estimated_energy_use_kwh) AS max_energy_kwh_device, count_if(energy_high_risk_flag) AS energy_high_risk_count,
    sum(carbon_usage_kg) AS total_co2_kg, avg(carbon_usage_kg) AS avg_co2_kg_per_device,
    max(carbon_usage_kg) AS max_co2_kg_device, count_if(co2_high_risk_flag) AS co2_high_risk_count,
    avg(ceo_score) AS avg_ceo_score, min(ceo_score) AS min_ceo_score,
    avg(cfo_score) AS avg_cfo_score, min(cfo_score) AS min_cfo_score,
    avg(cio_score) AS avg_cio_score, min(cio_score) AS min_cio_score,
    avg(security_score) AS avg_security_score, min(security_score) AS min_security_score,
    avg(sustainability_score) AS avg_sustainability_score, min(sustainability_score) AS min_sustainability_score
  FROM snap GROUP BY company_id, computed_date
)"""

COMPANY_METRICS_SQL = f"""WITH {_CLEAN_ASSETS_SQL}, {_FEATURES_SQL.strip()}, {_METRICS_SQL.strip()}
SELECT * FROM metrics"""

COMPANY_RISK_PERCENTAGES_SQL = f"""WITH {_CLEAN_ASSETS_SQL}, {_FEATURES_SQL.strip()}, {_METRICS_SQL.strip()}
SELECT company_id, computed_date,
{', '.join(_round2_sql(f'{d}_{b}_count / total_assets * 100.0') + f' AS {d}_pct_{b}' for d, b in PERCENTAGE_BANDS)}
FROM metrics"""

URGENT_EOL_ASSETS_SQL = f"""WITH {_CLEAN_ASSETS_SQL}, {_FEATURES_SQL.strip()}
SELECT CAST(row_number() OVER (ORDER BY eol_days_remaining, company_id, serial_number) AS INTEGER) AS rank_pos,
  company_id, serial_number, eol_days_remaining, eol_risk_band
FROM feat WHERE eol_risk_band IN ('EXPIRED', 'CRITICAL')
ORDER BY eol_days_remaining, company_id, serial_number LIMIT 50"""

COMPANY_EOL_RANKING_SQL = f"""WITH {_CLEAN_ASSETS_SQL}, {_FEATURES_SQL.strip()}, {_METRICS_SQL.strip()}
SELECT CAST(row_number() OVER (ORDER BY eol_critical_count DESC, company_id) AS INTEGER) AS rank_pos,
  company_id, eol_critical_count, total_assets FROM metrics"""
