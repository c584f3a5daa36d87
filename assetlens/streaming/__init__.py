"""Incremental delivery of the asset feed with Structured Streaming.

The asset jobs are daily batches. When feed files arrive through the day, the same ingest
(normalized rows plus a quarantine of keyless rows) can run as each file lands:
``stream_asset_feed`` reads new Parquet files of a feed folder, applies
``assetlens.plans.assets.ingest_assets`` to every micro-batch and writes both outputs.
Progress lives in a checkpoint folder, so a restarted query (or a lost executor) resumes
without reading a file twice.

``stream_current_assets`` keeps one record for each asset instead. Every micro-batch is reduced to
one mergeable state per asset and written as a partition of its own; ``current_assets`` merges them.
From time to time the stream merges what it has stored, so reading stays cheap.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assetlens.plans.assets import ASSET_FEED_INGEST_SQL, REQUIRED_COLUMNS, SCORE_COLUMNS, ingest_assets
from assetlens.session import cut_lineage, run_store, table_path
from assetlens.sources.tables import read_stored, replace_partitions

#: Micro-batches after which the stored states are merged into one for each asset.
MERGE_EVERY = 100


def stream_asset_feed(
    spark: SparkSession,
    feed_dir: str,
    store: str,
    checkpoint_dir: str,
    schema=None,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the incremental ingest of ``feed_dir``; returns the running query.

    ``schema`` defaults to the schema of the files already in the folder. With
    ``available_now`` the query ingests what is there and stops; otherwise it keeps
    watching the folder. Normalized rows go to ``assets_normalized`` and keyless rows to
    ``asset_quarantine`` under ``store``, each partitioned by ``feed_batch``.
    """
    feed = _feed(spark, feed_dir, schema, max_files_per_batch)
    valid_path = table_path(spark, "assets_normalized", store)
    quarantine_path = table_path(spark, "asset_quarantine", store)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch replaces its own partition, so a batch replayed after a failure
        # rewrites the same rows instead of adding them twice.
        valid, quarantine = ingest_assets(batch)
        replace_partitions(valid.withColumn("feed_batch", F.lit(batch_id)), valid_path, ["feed_batch"])
        replace_partitions(quarantine.withColumn("feed_batch", F.lit(batch_id)), quarantine_path, ["feed_batch"])

    return _start(feed, write_batch, checkpoint_dir, available_now)


def _feed(spark: SparkSession, feed_dir: str, schema, max_files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema or spark.read.parquet(feed_dir).schema)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(feed_dir)


def _start(feed: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB, view ``assets``).

# The newest record of each asset; ties go to the record that sorts first by its values.
ASSET_CURRENT_STATE_SQL = f"""
WITH records AS ({ASSET_FEED_INGEST_SQL})
SELECT company_id, serial_number, eol_days_remaining, eos_days_remaining, eos_support_days_remaining,
  contract_days_remaining, estimated_energy_use_kwh, carbon_usage_kg, asset_name, extracted_at,
  min(extracted_at) OVER asset AS first_extracted_at, count(*) OVER asset AS deliveries
FROM records WINDOW asset AS (PARTITION BY company_id, serial_number)
QUALIFY row_number() OVER (PARTITION BY company_id, serial_number ORDER BY extracted_at DESC,
  eol_days_remaining NULLS FIRST, eos_days_remaining NULLS FIRST, eos_support_days_remaining NULLS FIRST,
  contract_days_remaining NULLS FIRST, estimated_energy_use_kwh NULLS FIRST, carbon_usage_kg NULLS FIRST,
  asset_name NULLS FIRST) = 1"""
