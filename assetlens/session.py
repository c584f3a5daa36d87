"""Session-level helpers: where result tables live and how jobs cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def store_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write.

    The cluster names a shared folder in ``spark.checkpoint.dir``; result tables go under
    it so that every executor sees them and they survive the loss of any one machine.
    Only a local-mode session without that setting gets a fresh private folder, which is
    then also registered as its checkpoint folder.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for result tables"
        )
    folder = tempfile.mkdtemp(prefix="assetlens-store-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def table_path(spark: SparkSession, name: str, store: str | None = None) -> str:
    """Location of a named result table under ``store`` (default: the session's store)."""
    return os.path.join(store or store_root(spark), "tables", name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never a local checkpoint)."""
    spark = df.sparkSession
    root = store_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` written once as compressed Parquet in the shared store and read back from there.

    For large tables that are read several times: they take a fraction of a checkpoint's space, and a
    reader loads only the columns it needs. Rows may be dealt to tasks in another way than in ``df``.
    """
    path = os.path.join(store_root(df.sparkSession), "stored", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_store(spark: SparkSession, job: str) -> str:
    """A folder of its own under the shared store for one run of ``job``.

    Jobs that keep state between runs (a tier config, a transfer log, stored
    recommendations) take a store argument; a caller that wants an independent run over
    the given input tables passes this fresh folder, so earlier runs in the same session
    cannot change the result.
    """
    return os.path.join(store_root(spark), "runs", f"{job}-{uuid.uuid4().hex}")
