"""Asset health: expiry flags, overlapping risk buckets, narratives and company tiers.

Flow: valid asset rows -> per-asset health features (flags, lifecycle score, critical
dimension count, energy/carbon transforms, company peer figures, within-company ranks)
-> fleet-wide ranks -> one row per asset and bucket it falls in -> bucket summary,
samples and narrative -> link-back; company summary and tier; worst assets per score.
Company figures come from one aggregate joined back on company_id rather than from a
window over company_id, so a company holding a large share of the fleet does not become
one task; ranks use the range-partitioned percent-rank operator for the same reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.functions.lifecycle import days_as_double, expired_flag, urgency_bucket, within_flag
from assetlens.operators.bottom_n import bottom_n_distinct
from assetlens.operators.inference import Completion, answer_prompts
from assetlens.operators.ranks import RankSpec, rank_cutoff, with_percent_ranks
from assetlens.plans.assets import SCORE_COLUMNS, normalize_columns, REQUIRED_COLUMNS
from assetlens.session import cut_lineage, run_store, table_path
from assetlens.sources.tables import overwrite_table, read_table

# Health dimension name and the feed column holding its days.
HEALTH_DIMENSIONS = (
    ("eol", "eol_days_remaining"),
    ("eosa", "eos_days_remaining"),
    ("eos", "eos_support_days_remaining"),
    ("contract", "contract_days_remaining"),
)
EXPIRY_WINDOWS = (30, 60, 90)
HIGH_RANK = 0.75
TOP10_RANK = 0.90

# Bucket code -> readable label. Day buckets: the dimension expired or within 30/60/90 days.
DIMENSION_LABELS = {
    "EOSA": "End of sale",
    "EOL": "End of life",
    "EOS": "End of support",
    "CONTRACT": "Contract",
}
WINDOW_LABELS = {"EXPIRED": "already expired", "30D": "within 30 days", "60D": "within 60 days", "90D": "within 90 days"}
MEASURE_BUCKETS = (
    ("ENERGY_HIGH", "High energy use in its company", "estimated_energy_use_kwh"),
    ("CARBON_HIGH", "High carbon in its company", "carbon_usage_kg"),
    ("ENERGY_TOP10", "Top 10% energy use fleet-wide", "estimated_energy_use_kwh"),
    ("CARBON_TOP10", "Top 10% carbon fleet-wide", "carbon_usage_kg"),
)
WORKLIST_BUCKETS = ("EOSA_30D", "EOSA_60D", "EOSA_EXPIRED")


def health_assets(raw: DataFrame) -> DataFrame:
    """Valid feed rows with the four day counts as doubles (trimmed text, non-numbers NULL)."""
    df = normalize_columns(raw)
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"asset feed lacks required columns {missing}")
    return df.where(F.col("company_id").isNotNull() & F.col("serial_number").isNotNull()).select(
        "company_id",
        "serial_number",
        *[days_as_double(F.col(src).cast("string")).alias(f"{dim}_days") for dim, src in HEALTH_DIMENSIONS],
        F.col("estimated_energy_use_kwh").try_cast("double").alias("estimated_energy_use_kwh"),
        F.col("carbon_usage_kg").try_cast("double").alias("carbon_usage_kg"),
        *[F.col(c).try_cast("double").alias(c) for c in SCORE_COLUMNS],
    )


def load_health_assets(spark: SparkSession, root: str) -> DataFrame:
    return health_assets(read_table(spark, root, "assets"))


def _row_features(assets: DataFrame) -> DataFrame:
    """Features computed from each row alone (flags, lifecycle score, transforms)."""
    flags = []
    for dim, _ in HEALTH_DIMENSIONS:
        days = F.col(f"{dim}_days")
        flags.append(expired_flag(days).alias(f"is_{dim}_expired"))
        for n in EXPIRY_WINDOWS:
            flags.append(within_flag(days, n).alias(f"is_{dim}_{n}d"))
    lifecycle = sum(F.coalesce(F.col(f"{dim}_days"), F.lit(0.0)) for dim, _ in HEALTH_DIMENSIONS)
    energy, carbon = F.col("estimated_energy_use_kwh"), F.col("carbon_usage_kg")
    row = assets.select(
        "*",
        *flags,
        lifecycle.alias("lifecycle_risk_score"),
        F.log1p(energy).alias("log_energy"),
        F.log1p(carbon).alias("log_carbon"),
        F.when(carbon > 0, energy / carbon).alias("energy_carbon_ratio"),
    )
    critical = sum(F.col(f"is_{dim}_expired") + F.col(f"is_{dim}_90d") for dim, _ in HEALTH_DIMENSIONS)
    return row.withColumn("critical_dimension_count", critical.cast("int"))


COMPANY_RANKS = (
    RankSpec("estimated_energy_use_kwh", "energy_pct_rank", ["company_id"]),
    RankSpec("carbon_usage_kg", "carbon_pct_rank", ["company_id"]),
)
GLOBAL_RANKS = (
    RankSpec("estimated_energy_use_kwh", "global_energy_rank"),
    RankSpec("carbon_usage_kg", "global_carbon_rank"),
    RankSpec("lifecycle_risk_score", "global_lifecycle_rank"),
)


def asset_health_features(assets: DataFrame) -> DataFrame:
    """Per-asset health features (one row per valid feed row, repeats kept)."""
    row = _row_features(assets)
    peers = row.groupBy("company_id").agg(
        F.avg("estimated_energy_use_kwh").alias("company_avg_energy"),
        F.avg("carbon_usage_kg").alias("company_avg_carbon"),
        F.count(F.lit(1)).alias("company_asset_count"),
        F.sum("critical_dimension_count").alias("company_critical_sum"),
    )
    ranked = with_percent_ranks(row, COMPANY_RANKS)
    energy, carbon = F.col("estimated_energy_use_kwh"), F.col("carbon_usage_kg")
    feats = ranked.join(peers, on="company_id", how="inner")
    return feats.withColumns(
        {
            "energy_vs_company": energy - F.col("company_avg_energy"),
            "carbon_vs_company": carbon - F.col("company_avg_carbon"),
            "high_energy_flag": (F.col("energy_pct_rank") >= F.lit(HIGH_RANK)).cast("int"),
            "high_carbon_flag": (F.col("carbon_pct_rank") >= F.lit(HIGH_RANK)).cast("int"),
        }
    )


def with_global_ranks(features: DataFrame) -> DataFrame:
    """Fleet-wide percent rank of energy, carbon and lifecycle score (exact, no single task)."""
    return with_percent_ranks(features, GLOBAL_RANKS)


def global_percentile_ranks(features: DataFrame) -> DataFrame:
    return with_global_ranks(features).select(
        "company_id", "serial_number", "global_energy_rank", "global_carbon_rank", "global_lifecycle_rank"
    )


def bucket_codes() -> list[tuple[str, str]]:
    """All 20 bucket codes with their labels, in a fixed order."""
    codes = []
    for dim in ("EOSA", "EOL", "EOS", "CONTRACT"):
        for window in ("EXPIRED", "30D", "60D", "90D"):
            codes.append((f"{dim}_{window}", f"{DIMENSION_LABELS[dim]} {WINDOW_LABELS[window]}"))
    codes += [(code, label) for code, label, _ in MEASURE_BUCKETS]
    return codes


def _bucket_entries(cutoffs: dict[str, float | None]) -> F.Column:
    labels = dict(bucket_codes())
    entries = []
    for dim in ("EOSA", "EOL", "EOS", "CONTRACT"):
        d = dim.lower()
        for window in ("EXPIRED", "30D", "60D", "90D"):
            flag = f"is_{d}_{window.lower()}"
            code = f"{dim}_{window}"
            entries.append(
                F.when(
                    F.col(flag) == 1,
                    F.struct(F.lit(code).alias("bucket_code"), F.lit(labels[code]).alias("bucket_label"),
                             F.col(f"{d}_days").alias("days_remaining")),
                )
            )
    for code, label, measure in MEASURE_BUCKETS:
        high = "high_energy_flag" if code.startswith("ENERGY") else "high_carbon_flag"
        cond = F.col(high) == 1
        if code.endswith("TOP10"):
            top = "estimated_energy_use_kwh" if code.startswith("ENERGY") else "carbon_usage_kg"
            cond = cond & (F.col(top) >= F.lit(cutoffs[top]).cast("double"))
        entries.append(
            F.when(cond, F.struct(F.lit(code).alias("bucket_code"), F.lit(label).alias("bucket_label"),
                                  F.col(measure).alias("days_remaining")))
        )
    return F.array_compact(F.array(*entries))


def asset_bucket_rows(features: DataFrame, measures: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per asset and bucket it falls in.

    The fleet's top tenth is told by two cut-off values, which come from ``measures``: the same
    assets with at least their energy and carbon columns (default: ``features``).
    """
    source = features if measures is None else measures
    cutoffs = {c: rank_cutoff(source, c, TOP10_RANK) for c in ("estimated_energy_use_kwh", "carbon_usage_kg")}
    exploded = features.select("company_id", "serial_number", *carry, F.explode(_bucket_entries(cutoffs)).alias("_b"))
    return exploded.select("company_id", "serial_number", *carry, "_b.bucket_code", "_b.bucket_label", "_b.days_remaining")


def bucket_summary(bucket_rows: DataFrame) -> DataFrame:
    return bucket_rows.groupBy("bucket_code").agg(
        F.first("bucket_label").alias("bucket_label"),
        F.count(F.lit(1)).alias("asset_count"),
        F.min("days_remaining").alias("min_days"),
        F.max("days_remaining").alias("max_days"),
        F.avg("days_remaining").alias("avg_days"),
    )


def bucket_samples(bucket_rows: DataFrame, per_bucket: int = 20) -> DataFrame:
    """The ``per_bucket`` most urgent rows of each bucket (a bounded per-group top-k)."""
    order = Window.partitionBy("bucket_code").orderBy(
        F.col("days_remaining").asc_nulls_first(), "company_id", "serial_number"
    )
    return (
        bucket_rows.select("bucket_code", "company_id", "serial_number", "days_remaining",
                           F.row_number().over(order).alias("sample_pos"))
        .where(F.col("sample_pos") <= per_bucket)
        .select("bucket_code", F.col("sample_pos").cast("int"), "company_id", "serial_number", "days_remaining")
    )


NARRATIVE_SYSTEM_PROMPT = (
    "You write short risk narratives for IT asset managers. Two or three sentences: what the "
    "bucket means, how large it is, and the first action to take."
)


def narrative_prompts(summary: DataFrame, samples: DataFrame, sample_count: int = 10) -> DataFrame:
    """One prompt per bucket from its summary and first ``sample_count`` samples."""
    firsts = (
        samples.where(F.col("sample_pos") <= sample_count)
        .groupBy("bucket_code")
        .agg(F.sort_array(F.collect_list(F.struct("sample_pos", "company_id", "serial_number", "days_remaining"))).alias("s"))
    )
    sample_text = F.array_join(
        F.transform(
            "s",
            lambda x: F.format_string(
                "%s/%s: %s", x["company_id"], x["serial_number"],
                F.coalesce(x["days_remaining"].cast("long").cast("string"), F.lit("N/A")),
            ),
        ),
        "; ",
    )
    user = F.format_string(
        "Bucket %s (%s): %d assets; days remaining min %s, max %s, average %s. Samples: %s.",
        F.col("bucket_code"), F.col("bucket_label"), F.col("asset_count"),
        F.coalesce(F.col("min_days").cast("long").cast("string"), F.lit("N/A")),
        F.coalesce(F.col("max_days").cast("long").cast("string"), F.lit("N/A")),
        F.coalesce(F.format_number(F.round(F.col("avg_days"), 1), 1), F.lit("N/A")),
        F.coalesce(sample_text, F.lit("")),
    )
    prompts = summary.join(firsts, on="bucket_code", how="left").select(
        "bucket_code", "bucket_label", "asset_count",
        F.lit(NARRATIVE_SYSTEM_PROMPT).alias("system_prompt"), user.alias("user_prompt"),
    )
    return prompts.withColumn("prompt_hash", F.sha2(F.concat_ws("\u0000", "system_prompt", "user_prompt"), 256))


def bucket_narratives(
    summary: DataFrame,
    samples: DataFrame,
    complete: Callable[[str, str], Completion | str] | None = None,
    attempts: int = 3,
) -> DataFrame:
    """Narrative per bucket; without a model, or when every attempt fails, a notice instead."""
    prompts = narrative_prompts(summary, samples)
    notice = F.format_string(
        "Narrative unavailable for %s (%d assets); review the bucket directly.",
        F.col("bucket_label"), F.col("asset_count"),
    )
    if complete is None:
        return prompts.select("bucket_code", notice.alias("narrative"), F.lit(False).alias("model_written"))
    # At most one prompt per bucket code (20 codes), so the prompt table is tiny.
    replies = answer_prompts(prompts.withColumn("earlier_attempts", F.lit(0)), complete, attempts=attempts, parallel_calls=4).where("usable").select("prompt_hash", "reply_text")
    joined = prompts.join(F.broadcast(replies), on="prompt_hash", how="left")
    text = F.trim(F.col("reply_text"))
    ok = text.isNotNull() & (F.length(text) > 0)
    return joined.select(
        "bucket_code", F.when(ok, text).otherwise(notice).alias("narrative"), ok.alias("model_written")
    )


def bucket_linkback(bucket_rows: DataFrame, summary: DataFrame, narratives: DataFrame) -> DataFrame:
    """Each asset-bucket row with its bucket's asset count and narrative (one copy of each column)."""
    # Both sides have one row per bucket code, and there are 20 codes: a proven bound.
    per_bucket = summary.select("bucket_code", F.col("asset_count").alias("bucket_asset_count")).join(
        narratives.select("bucket_code", "narrative"), on="bucket_code", how="left"
    )
    return bucket_rows.join(F.broadcast(per_bucket), on="bucket_code", how="left").select(
        "company_id", "serial_number", "bucket_code", "days_remaining", "bucket_asset_count", "narrative"
    )


def company_summary(features: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_assets")]
    for dim, _ in HEALTH_DIMENSIONS:
        aggs += [
            F.sum(f"is_{dim}_expired").alias(f"{dim}_expired_count"),
            F.sum(f"is_{dim}_90d").alias(f"{dim}_critical_90d"),
        ]
    aggs += [
        F.sum("high_energy_flag").alias("high_energy_assets"),
        F.sum("high_carbon_flag").alias("high_carbon_assets"),
        F.avg("lifecycle_risk_score").alias("avg_lifecycle_risk"),
        F.avg("estimated_energy_use_kwh").alias("avg_energy_use"),
        F.avg("carbon_usage_kg").alias("avg_carbon_usage"),
        *[F.avg(c).alias(f"avg_{c}") for c in SCORE_COLUMNS],
        F.sum("critical_dimension_count").alias("total_critical_issues"),
    ]
    return features.groupBy("company_id").agg(*aggs)


def company_risk_tier(summary: DataFrame) -> DataFrame:
    expired = F.col("eol_expired_count") + F.col("eosa_expired_count") + F.col("eos_expired_count")
    near = F.col("eol_critical_90d") + F.col("eosa_critical_90d") + F.col("eos_critical_90d")
    sale_life = F.col("eol_critical_90d") + F.col("eosa_critical_90d")
    tier = (
        F.when(expired >= 3, F.lit("CRITICAL"))
        .when(near >= 5, F.lit("HIGH"))
        .when(sale_life >= 2, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return summary.select("*", tier.alias("company_risk_tier"))


def multi_bucket_assets(bucket_rows: DataFrame, top: int = 20) -> DataFrame:
    grouped = bucket_rows.groupBy("company_id", "serial_number").agg(
        F.sort_array(F.collect_set("bucket_code")).alias("buckets")
    )
    counted = grouped.select("company_id", "serial_number", F.size("buckets").cast("long").alias("bucket_count"), "buckets")
    return counted.where(F.col("bucket_count") >= 2).orderBy(
        F.desc("bucket_count"), "company_id", "serial_number"
    ).limit(top)


def bottom_n_for_score(features: DataFrame, score: str, n: int = 10) -> DataFrame:
    """Rows holding one of the ``n`` lowest distinct values of ``score`` (NULL lowest)."""
    picked = bottom_n_distinct(features.select("company_id", "serial_number", score), score, n, "score_rank")
    return picked.select(F.lit(score.removesuffix("_score")).alias("score_name"), "company_id", "serial_number",
                         F.col(score).alias("score_value"), "score_rank")


def bottom_n_assets(features: DataFrame, n: int = 10) -> DataFrame:
    """For each persona score, rows holding one of its ``n`` lowest distinct values."""
    parts = [bottom_n_for_score(features, score, n) for score in SCORE_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucket_worklist(linked: DataFrame, codes: tuple[str, ...] = WORKLIST_BUCKETS) -> DataFrame:
    return (
        linked.where(F.col("bucket_code").isin(*codes))
        .select("company_id", "serial_number", "bucket_code", "days_remaining")
        .orderBy(F.col("days_remaining").asc_nulls_first(), "company_id", "serial_number", "bucket_code")
    )


def urgency_buckets(assets: DataFrame) -> DataFrame:
    """How urgent each asset's four lifecycle dates are, as one label each."""
    return with_urgency_buckets(assets).select("company_id", "serial_number", *[f"{dim}_urgency" for dim, _ in HEALTH_DIMENSIONS])


def with_urgency_buckets(features: DataFrame) -> DataFrame:
    return features.withColumns({f"{dim}_urgency": urgency_bucket(f"{dim}_days") for dim, _ in HEALTH_DIMENSIONS})


def run_asset_health(
    spark: SparkSession,
    root: str,
    complete: Callable[[str, str], Completion | str] | None = None,
    store: str | None = None,
    bottom_n: int = 10,
) -> DataFrame:
    """Full health run: writes every health table (replacing table and schema) and returns the tiers."""
    features_path = table_path(spark, "asset_health_features", store)
    overwrite_table(with_urgency_buckets(asset_health_features(load_health_assets(spark, root))), features_path)
    features = spark.read.parquet(features_path)

    rows_path = table_path(spark, "asset_bucket_rows", store)
    overwrite_table(asset_bucket_rows(features), rows_path)
    bucket_rows = spark.read.parquet(rows_path)

    summary = bucket_summary(bucket_rows)
    samples = bucket_samples(bucket_rows)
    narratives = bucket_narratives(summary, samples, complete)
    narr_path = table_path(spark, "bucket_summary", store)
    overwrite_table(summary.join(narratives, on="bucket_code", how="left"), narr_path)
    stored = spark.read.parquet(narr_path)

    overwrite_table(
        bucket_linkback(bucket_rows, stored.drop("narrative", "model_written"), stored.select("bucket_code", "narrative")),
        table_path(spark, "bucket_linkback", store),
    )
    tiers_path = table_path(spark, "company_summary", store)
    overwrite_table(company_risk_tier(company_summary(features)), tiers_path)
    for score in SCORE_COLUMNS:
        name = score.removesuffix("_score")
        worst = bottom_n_for_score(features, score, bottom_n)
        overwrite_table(worst, table_path(spark, f"bottom_{name}_assets", store))
    return spark.read.parquet(tiers_path).select(
        "company_id", "total_assets", "total_critical_issues", "company_risk_tier"
    )


# ----------------------------------------------------------------------------------------
# Jobs over the raw tables.

FEATURE_COLUMNS = (
    "company_id", "serial_number", "eol_days", "eosa_days", "eos_days", "contract_days",
    "is_eol_expired", "is_eol_30d", "is_eol_60d", "is_eol_90d",
    "is_eosa_expired", "is_eosa_30d", "is_eosa_60d", "is_eosa_90d",
    "is_eos_expired", "is_eos_30d", "is_eos_60d", "is_eos_90d",
    "is_contract_expired", "is_contract_30d", "is_contract_60d", "is_contract_90d",
    "lifecycle_risk_score", "critical_dimension_count", "log_energy", "log_carbon", "energy_carbon_ratio",
    "company_avg_energy", "company_avg_carbon", "company_asset_count", "company_critical_sum",
    "energy_vs_company", "carbon_vs_company", "energy_pct_rank", "carbon_pct_rank",
    "high_energy_flag", "high_carbon_flag", "estimated_energy_use_kwh", "carbon_usage_kg", *SCORE_COLUMNS,
)


def _features(spark: SparkSession, root: str) -> DataFrame:
    return asset_health_features(load_health_assets(spark, root))


def _bucket_rows(spark: SparkSession, root: str) -> DataFrame:
    assets = load_health_assets(spark, root)
    return asset_bucket_rows(asset_health_features(assets), measures=assets)


def query_asset_health_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).select(*FEATURE_COLUMNS)


def query_global_percentile_ranks(spark: SparkSession, root: str) -> DataFrame:
    return global_percentile_ranks(_row_features(load_health_assets(spark, root)))


def query_asset_bucket_rows(spark: SparkSession, root: str) -> DataFrame:
    return _bucket_rows(spark, root)


def query_bucket_summary(spark: SparkSession, root: str) -> DataFrame:
    return bucket_summary(_bucket_rows(spark, root)).orderBy(F.desc("asset_count"), "bucket_code")


def query_bucket_samples(spark: SparkSession, root: str) -> DataFrame:
    return bucket_samples(_bucket_rows(spark, root))


def query_bucket_narratives(spark: SparkSession, root: str) -> DataFrame:
    rows = cut_lineage(_bucket_rows(spark, root))
    return bucket_narratives(bucket_summary(rows), bucket_samples(rows))


def query_bucket_linkback(spark: SparkSession, root: str) -> DataFrame:
    rows = cut_lineage(_bucket_rows(spark, root))
    summary = bucket_summary(rows)
    return bucket_linkback(rows, summary, bucket_narratives(summary, bucket_samples(rows)))


def query_company_summary(spark: SparkSession, root: str) -> DataFrame:
    return company_summary(_features(spark, root))


def query_company_risk_tier(spark: SparkSession, root: str) -> DataFrame:
    return company_risk_tier(company_summary(_features(spark, root))).select(
        "company_id", "total_assets", "total_critical_issues", "company_risk_tier"
    )


def query_multi_bucket_assets(spark: SparkSession, root: str) -> DataFrame:
    return multi_bucket_assets(_bucket_rows(spark, root))


def query_bottom_n_assets(spark: SparkSession, root: str) -> DataFrame:
    return bottom_n_assets(cut_lineage(load_health_assets(spark, root).select("company_id", "serial_number", *SCORE_COLUMNS)))


def query_bucket_worklist(spark: SparkSession, root: str) -> DataFrame:
    return bucket_worklist(query_bucket_linkback(spark, root))


def query_asset_health_run(spark: SparkSession, root: str) -> DataFrame:
    return run_asset_health(spark, root, store=run_store(spark, "asset-health"))


def query_urgency_buckets(spark: SparkSession, root: str) -> DataFrame:
    return urgency_buckets(load_health_assets(spark, root))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, views named after the input tables) for the jobs above.

def _flag_sql() -> str:
    parts = []
    for dim, _ in HEALTH_DIMENSIONS:
        parts.append(f"CAST({dim}_days < 0 AS INTEGER) AS is_{dim}_expired")
        for n in EXPIRY_WINDOWS:
            parts.append(f"CAST({dim}_days BETWEEN 0 AND {n} AS INTEGER) AS is_{dim}_{n}d")
    return ",\n    ".join(parts)


_HEALTH_BASE_SQL = f"""
h AS (
  SELECT company_id, serial_number,
    TRY_CAST(trim(end_of_life_days_remaining) AS DOUBLE) AS eol_days,
    TRY_CAST(trim(end_of_sale_days_remaining) AS DOUBLE) AS eosa_days,
    TRY_CAST(trim(end_of_support_days_remaining) AS DOUBLE) AS eos_days,
    TRY_CAST(trim(contract_days_remaining) AS DOUBLE) AS contract_days,
    estimated_energy_use AS estimated_energy_use_kwh, carbon_usage AS carbon_usage_kg,
    ceo_score, cfo_score, cio_score, security_score, sustainability_score
  FROM assets WHERE company_id IS NOT NULL AND serial_number IS NOT NULL
),
f1 AS (
  SELECT *, {_flag_sql()},
    coalesce(eol_days, 0) + coalesce(eosa_days, 0) + coalesce(eos_days, 0) + coalesce(contract_days, 0) AS lifecycle_risk_score,
    CASE WHEN estimated_energy_use_kwh > -1 THEN ln(1 + estimated_energy_use_kwh) END AS log_energy,
    CASE WHEN carbon_usage_kg > -1 THEN ln(1 + carbon_usage_kg) END AS log_carbon,
    CASE WHEN carbon_usage_kg > 0 THEN estimated_energy_use_kwh / carbon_usage_kg END AS energy_carbon_ratio
  FROM h
),
f2 AS (
  SELECT *, CAST(is_eol_expired + is_eol_90d + is_eosa_expired + is_eosa_90d + is_eos_expired + is_eos_90d
    + is_contract_expired + is_contract_90d AS INTEGER) AS critical_dimension_count FROM f1
),
feat AS (
  SELECT *,
    avg(estimated_energy_use_kwh) OVER (PARTITION BY company_id) AS company_avg_energy,
    avg(carbon_usage_kg) OVER (PARTITION BY company_id) AS company_avg_carbon,
    count(*) OVER (PARTITION BY company_id) AS company_asset_count,
    CAST(sum(critical_dimension_count) OVER (PARTITION BY company_id) AS BIGINT) AS company_critical_sum,
    estimated_energy_use_kwh - avg(estimated_energy_use_kwh) OVER (PARTITION BY company_id) AS energy_vs_company,
    carbon_usage_kg - avg(carbon_usage_kg) OVER (PARTITION BY company_id) AS carbon_vs_company,
    percent_rank() OVER (PARTITION BY company_id ORDER BY estimated_energy_use_kwh ASC NULLS FIRST) AS energy_pct_rank,
    percent_rank() OVER (PARTITION BY company_id ORDER BY carbon_usage_kg ASC NULLS FIRST) AS carbon_pct_rank
  FROM f2
),
feat2 AS (
  SELECT *, CAST(energy_pct_rank >= {HIGH_RANK} AS INTEGER) AS high_energy_flag,
    CAST(carbon_pct_rank >= {HIGH_RANK} AS INTEGER) AS high_carbon_flag,
    percent_rank() OVER (ORDER BY estimated_energy_use_kwh ASC NULLS FIRST) AS global_energy_rank,
    percent_rank() OVER (ORDER BY carbon_usage_kg ASC NULLS FIRST) AS global_carbon_rank,
    percent_rank() OVER (ORDER BY lifecycle_risk_score ASC NULLS FIRST) AS global_lifecycle_rank
  FROM feat
)"""


def _bucket_union_sql() -> str:
    parts = []
    for dim in ("EOSA", "EOL", "EOS", "CONTRACT"):
        d = dim.lower()
        for window in ("EXPIRED", "30D", "60D", "90D"):
            parts.append(
                f"SELECT company_id, serial_number, '{dim}_{window}' AS bucket_code, {d}_days AS days_remaining "
                f"FROM feat2 WHERE is_{d}_{window.lower()} = 1"
            )
    parts += [
        "SELECT company_id, serial_number, 'ENERGY_HIGH', estimated_energy_use_kwh FROM feat2 WHERE high_energy_flag = 1",
        "SELECT company_id, serial_number, 'CARBON_HIGH', carbon_usage_kg FROM feat2 WHERE high_carbon_flag = 1",
        f"SELECT company_id, serial_number, 'ENERGY_TOP10', estimated_energy_use_kwh FROM feat2 "
        f"WHERE high_energy_flag = 1 AND global_energy_rank >= {TOP10_RANK}",
        f"SELECT company_id, serial_number, 'CARBON_TOP10', carbon_usage_kg FROM feat2 "
        f"WHERE high_carbon_flag = 1 AND global_carbon_rank >= {TOP10_RANK}",
    ]
    return "rows_ AS (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


_BUCKETS_SQL = f"WITH {_HEALTH_BASE_SQL.strip()},\n{_bucket_union_sql()}"

ASSET_HEALTH_FEATURES_SQL = f"""WITH {_HEALTH_BASE_SQL.strip()}
SELECT {', '.join(c for c in FEATURE_COLUMNS)} FROM feat2"""

_URGENCY_SQL = ", ".join(
    f"""CASE WHEN {dim}_days < 0 THEN 'ALREADY_EXPIRED' WHEN {dim}_days <= 30 THEN 'CRITICAL_30D'
    WHEN {dim}_days <= 60 THEN 'CRITICAL_60D' WHEN {dim}_days <= 90 THEN 'CRITICAL_90D'
    WHEN {dim}_days <= 180 THEN 'WARNING_180D' WHEN {dim}_days <= 365 THEN 'MODERATE_365D' ELSE 'OK' END AS {dim}_urgency"""
    for dim, _ in HEALTH_DIMENSIONS
)
URGENCY_BUCKETS_SQL = f"""WITH {_HEALTH_BASE_SQL.strip()}
SELECT company_id, serial_number, {_URGENCY_SQL} FROM feat2"""

GLOBAL_PERCENTILE_RANKS_SQL = f"""WITH {_HEALTH_BASE_SQL.strip()}
SELECT company_id, serial_number, global_energy_rank, global_carbon_rank, global_lifecycle_rank FROM feat2"""

ASSET_BUCKET_ROWS_SQL = f"""{_BUCKETS_SQL}
SELECT company_id, serial_number, bucket_code, days_remaining FROM rows_"""

BUCKET_SUMMARY_SQL = f"""{_BUCKETS_SQL}
SELECT bucket_code, count(*) AS asset_count, min(days_remaining) AS min_days, max(days_remaining) AS max_days,
  avg(days_remaining) AS avg_days FROM rows_ GROUP BY bucket_code"""

BUCKET_SAMPLES_SQL = f"""{_BUCKETS_SQL},
s AS (SELECT bucket_code, CAST(row_number() OVER (PARTITION BY bucket_code
  ORDER BY days_remaining ASC NULLS FIRST, company_id, serial_number) AS INTEGER) AS sample_pos,
  company_id, serial_number, days_remaining FROM rows_)
SELECT * FROM s WHERE sample_pos <= 20"""

BUCKET_LINKBACK_SQL = f"""{_BUCKETS_SQL}
SELECT company_id, serial_number, bucket_code, days_remaining,
  count(*) OVER (PARTITION BY bucket_code) AS bucket_asset_count FROM rows_"""

_COMPANY_SUMMARY_SQL = f"""{_HEALTH_BASE_SQL.strip()},
cs AS (
  SELECT company_id, count(*) AS total_assets,
    {', '.join(f'CAST(sum(is_{d}_expired) AS BIGINT) AS {d}_expired_count, CAST(sum(is_{d}_90d) AS BIGINT) AS {d}_critical_90d' for d, _ in HEALTH_DIMENSIONS)},
    CAST(sum(high_energy_flag) AS BIGINT) AS high_energy_assets, CAST(sum(high_carbon_flag) AS BIGINT) AS high_carbon_assets,
    avg(lifecycle_risk_score) AS avg_lifecycle_risk, avg(estimated_energy_use_kwh) AS avg_energy_use,
    avg(carbon_usage_kg) AS avg_carbon_usage,
    {', '.join(f'avg({c}) AS avg_{c}' for c in SCORE_COLUMNS)},
    CAST(sum(critical_dimension_count) AS BIGINT) AS total_critical_issues
  FROM feat2 GROUP BY company_id
)"""

COMPANY_SUMMARY_SQL = f"""WITH {_COMPANY_SUMMARY_SQL}
SELECT * FROM cs"""

COMPANY_RISK_TIER_SQL = f"""WITH {_COMPANY_SUMMARY_SQL}
SELECT company_id, total_assets, total_critical_issues,
  CASE WHEN eol_expired_count + eosa_expired_count + eos_expired_count >= 3 THEN 'CRITICAL'
       WHEN eol_critical_90d + eosa_critical_90d + eos_critical_90d >= 5 THEN 'HIGH'
       WHEN eol_critical_90d + eosa_critical_90d >= 2 THEN 'MEDIUM' ELSE 'LOW' END AS company_risk_tier
FROM cs"""

MULTI_BUCKET_ASSETS_SQL = f"""{_BUCKETS_SQL}
SELECT company_id, serial_number, count(DISTINCT bucket_code) AS bucket_count,
  list_sort(list_distinct(list(bucket_code))) AS buckets
FROM rows_ GROUP BY company_id, serial_number HAVING count(DISTINCT bucket_code) >= 2
ORDER BY bucket_count DESC, company_id, serial_number LIMIT 20"""

BOTTOM_N_ASSETS_SQL = f"""WITH {_HEALTH_BASE_SQL.strip()}
""" + "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{c.removesuffix('_score')}' AS score_name, company_id, serial_number, {c} AS score_value,
  CAST(dense_rank() OVER (ORDER BY {c} ASC NULLS FIRST) AS INTEGER) AS score_rank FROM feat2) WHERE score_rank <= 10"""
    for c in SCORE_COLUMNS
)

BUCKET_WORKLIST_SQL = f"""{_BUCKETS_SQL}
SELECT company_id, serial_number, bucket_code, days_remaining FROM rows_
WHERE bucket_code IN ('EOSA_30D', 'EOSA_60D', 'EOSA_EXPIRED')"""

ASSET_HEALTH_RUN_SQL = COMPANY_RISK_TIER_SQL
