"""Asset feed ingest: column normalization, typing and quarantine of keyless rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.lifecycle import days_as_int
from assetlens.operators.spread import spread
from assetlens.sources.tables import overwrite_table, read_table
from assetlens.session import run_store, table_path

DAY_COLUMNS = (
    "eol_days_remaining",
    "eos_days_remaining",
    "eos_support_days_remaining",
    "contract_days_remaining",
)
SCORE_COLUMNS = ("ceo_score", "cfo_score", "cio_score", "security_score", "sustainability_score")
MEASURE_COLUMNS = ("estimated_energy_use_kwh", "carbon_usage_kg")

# Raw feed column names (after lower-casing and trimming) mapped to canonical names.
# Feeds arrive both in snake case and with spaced or run-together names, including the
# misspelled end-of-sale header.
COLUMN_ALIASES = {
    "end_of_support_days_remaining": "eos_support_days_remaining",
    "end_of_sale_days_remaining": "eos_days_remaining",
    "endofsaledaysremainig": "eos_days_remaining",
    "end_of_life_days_remaining": "eol_days_remaining",
    "endoflifedaysremaining": "eol_days_remaining",
    "contractdaysremaining": "contract_days_remaining",
    "estimated_energy_use": "estimated_energy_use_kwh",
    "estimated energy use": "estimated_energy_use_kwh",
    "carbon_usage": "carbon_usage_kg",
    "carbon usage": "carbon_usage_kg",
    "ceo score": "ceo_score",
    "cfo score": "cfo_score",
    "cio score": "cio_score",
    "security score": "security_score",
    "sustainability score": "sustainability_score",
}

REQUIRED_COLUMNS = ("company_id", "serial_number", *DAY_COLUMNS, *MEASURE_COLUMNS, *SCORE_COLUMNS)
OPTIONAL_COLUMNS = {"asset_name": "string", "extracted_at": "timestamp"}

ASSET_COLUMNS = (
    "company_id",
    "serial_number",
    "asset_name",
    "eos_support_days_remaining",
    "eos_days_remaining",
    "eol_days_remaining",
    "contract_days_remaining",
    "estimated_energy_use_kwh",
    "carbon_usage_kg",
    *SCORE_COLUMNS,
    "extracted_at",
)


def canonical_name(raw: str) -> str:
    name = raw.strip().lower()
    name = COLUMN_ALIASES.get(name, name)
    return name.replace(" ", "_")


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Rename every column to its canonical name in one projection; unknown columns stay."""
    return raw.toDF(*[canonical_name(c) for c in raw.columns])


def cast_columns(df: DataFrame) -> DataFrame:
    """Type the feed: whole-day ints, double measures and scores, optional columns filled."""
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"asset feed lacks required columns {missing}")
    exprs = {
        "company_id": F.col("company_id").cast("string"),
        "serial_number": F.col("serial_number").cast("string"),
    }
    for c in DAY_COLUMNS:
        exprs[c] = days_as_int(F.col(c).cast("string"))
    for c in (*MEASURE_COLUMNS, *SCORE_COLUMNS):
        exprs[c] = F.col(c).try_cast("double")
    for c, kind in OPTIONAL_COLUMNS.items():
        exprs[c] = F.col(c).cast(kind) if c in df.columns else F.lit(None).cast(kind)
    return df.select(*[exprs[c].alias(c) for c in ASSET_COLUMNS])


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with both keys, and the rest tagged with why they were set aside."""
    has_keys = F.col("company_id").isNotNull() & F.col("serial_number").isNotNull()
    valid = df.where(has_keys)
    reason = (
        F.when(F.col("company_id").isNull() & F.col("serial_number").isNull(), F.lit("NULL_COMPANY_AND_SERIAL"))
        .when(F.col("company_id").isNull(), F.lit("NULL_COMPANY_ID"))
        .otherwise(F.lit("NULL_SERIAL_NUMBER"))
    )
    quarantine = df.where(~has_keys).withColumn("reason", reason)
    return valid, quarantine


def ingest_assets(raw: DataFrame, company_filter: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Normalize and type a raw feed; returns (valid rows, quarantined rows).

    Repeated rows and repeated keys stay; keys are kept exactly as delivered.
    """
    typed = cast_columns(normalize_columns(spread(raw)))
    valid, quarantine = split_valid(typed)
    if company_filter is not None:
        valid = valid.where(F.col("company_id") == F.lit(company_filter))
    return valid, quarantine


def load_assets(spark: SparkSession, root: str, company_filter: str | None = None) -> DataFrame:
    """Valid, typed asset rows of ``<root>/assets.parquet``."""
    return ingest_assets(read_table(spark, root, "assets"), company_filter)[0]


def asset_feed_ingest(spark: SparkSession, raw: DataFrame, store: str | None = None) -> DataFrame:
    """Ingest job: write the normalized feed and its quarantine, return the normalized rows."""
    valid, quarantine = ingest_assets(raw)
    overwrite_table(quarantine, table_path(spark, "asset_quarantine", store))
    path = table_path(spark, "assets_normalized", store)
    overwrite_table(valid, path)
    return spark.read.parquet(path)


def query_asset_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    return asset_feed_ingest(spark, read_table(spark, root, "assets"), run_store(spark, "asset-ingest"))


# Reference SQL (DuckDB, view ``assets``): the normalized, typed rows that have both keys.
ASSET_FEED_INGEST_SQL = """SELECT company_id, serial_number, asset_name,
  CAST(trunc(TRY_CAST(trim(end_of_support_days_remaining) AS DOUBLE)) AS INTEGER) AS eos_support_days_remaining,
  CAST(trunc(TRY_CAST(trim(end_of_sale_days_remaining) AS DOUBLE)) AS INTEGER) AS eos_days_remaining,
  CAST(trunc(TRY_CAST(trim(end_of_life_days_remaining) AS DOUBLE)) AS INTEGER) AS eol_days_remaining,
  CAST(trunc(TRY_CAST(trim(contract_days_remaining) AS DOUBLE)) AS INTEGER) AS contract_days_remaining,
  estimated_energy_use AS estimated_energy_use_kwh, carbon_usage AS carbon_usage_kg,
  ceo_score, cfo_score, cio_score, security_score, sustainability_score,
  timezone('UTC', extracted_at) AS extracted_at
FROM assets WHERE company_id IS NOT NULL AND serial_number IS NOT NULL"""
