"""Reading input tables and writing result tables as Parquet.

Parquet has no MERGE, so every keyed update is a pure function from (stored rows, new rows)
to the new table. The merged rows are checkpointed into the shared checkpoint folder
before the stored location is rewritten, which cuts the read-before-write dependency and
lets a lost executor recompute from the checkpoint rather than from a half-written table.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assetlens.session import cut_lineage


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, optionally only ``columns`` (pruned at the scan)."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks required columns {missing}")
        df = df.select(*columns)
    return df


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored result table, or None when it has not been written yet."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as error:
        # No folder, or a folder that holds no rows yet. Anything else is a damaged table.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a table's rows and schema."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows; readers merge schemas, so a log can gain columns over time."""
    df.write.mode("append").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Create the table partitioned by ``partition_by`` or replace only the partitions in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_groups(rows: DataFrame, path: str, groups: DataFrame, partition_by: Sequence[str]) -> None:
    """Replace all stored rows of ``groups`` by ``rows``; other stored rows stay.

    ``groups`` names what was processed, by columns that include ``partition_by``; a group that
    yields nothing now loses its old rows too. Only partitions with such groups are read and
    rewritten, unless one is left empty: then the table is written anew without it.
    """
    keys = list(partition_by)
    stored = read_stored(rows.sparkSession, path)
    if stored is None:
        replace_partitions(rows, path, keys)
        return
    touched = groups.select(*keys).distinct()
    if set(groups.columns) == set(keys) and not touched.join(rows.select(*keys).distinct(), keys, "left_anti").limit(1).count():
        replace_partitions(rows, path, keys)
        return
    inside = stored.join(touched, keys, "left_semi")
    kept = inside.join(groups, groups.columns, "left_anti").select(*stored.columns)
    merged = cut_lineage(kept.unionByName(rows, allowMissingColumns=True))
    emptied = inside.select(*keys).distinct().join(merged.select(*keys).distinct(), keys, "left_anti")
    if emptied.limit(1).count():
        rest = stored.join(touched, keys, "left_anti").select(*stored.columns)
        overwrite_table(cut_lineage(rest.unionByName(merged, allowMissingColumns=True)), path, keys)
    else:
        replace_partitions(merged, path, keys)


def upsert_table(
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    replace_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Insert-or-update ``source`` into the table at ``path`` on ``keys``.

    Stored rows whose key matches a source row are replaced by it; the rest stay. NULL keys
    never match, so such rows are always kept and always inserted. ``replace_keys`` widens
    the replacement: every stored row sharing those columns with any source row goes (used
    to replace a whole company, persona and date on a rerun). A source holding one key
    twice is rejected. With ``partition_by`` only the partitions that ``source`` touches
    are rewritten. Returns the stored rows after the write.
    """
    spark = source.sparkSession
    all_keys = F.lit(True)
    for k in keys:
        all_keys = all_keys & F.col(k).isNotNull()
    dupes = source.where(all_keys).groupBy(*keys).count().where("count > 1")
    if dupes.limit(1).count() > 0:
        raise ValueError(f"upsert source holds a key of {list(keys)} more than once")
    target = read_stored(spark, path)
    if target is None:
        if partition_by:
            replace_partitions(source, path, partition_by)
        else:
            overwrite_table(source, path)
        return spark.read.parquet(path)
    match_cols = list(replace_keys or keys)
    if partition_by:
        touched = source.select(*partition_by).distinct()
        target = target.join(touched, on=list(partition_by), how="left_semi")
    kept = target.join(source.select(*match_cols).distinct(), on=match_cols, how="left_anti").select(*target.columns)
    merged = cut_lineage(kept.unionByName(source, allowMissingColumns=True))
    if partition_by:
        replace_partitions(merged, path, partition_by)
    else:
        overwrite_table(merged, path)
    return spark.read.parquet(path)


def rewrite_clustered(
    spark: SparkSession, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> tuple[int, int]:
    """Compact a stored table into range-clustered files sorted by ``keys``; rows do not change.

    ``partition_by`` names the columns that the table is partitioned by, which stay so.
    """
    before = spark.read.parquet(path)
    rows_before = before.count()
    order = [*partition_by, *(k for k in keys if k not in partition_by)]
    clustered = cut_lineage(before).repartitionByRange(*order).sortWithinPartitions(*order)
    overwrite_table(clustered, path, partition_by)
    rows_after = spark.read.parquet(path).count()
    return rows_before, rows_after


# Quotes are doubled, outer white space stays, and empty text is quoted while NULL is not.
CSV_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# No field holds a lone NUL character, so only an unquoted empty field reads as NULL.
CSV_READ = {"header": "true", "escape": '"', "multiLine": "true", "nullValue": "\0"}


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Exactly one CSV file with a header, rows in ``order_by`` order, in a new folder ``path``.

    An existing ``path`` is an error: an export never replaces a folder it did not make.
    """
    df.repartition(1).sortWithinPartitions(*order_by).write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def read_single_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that ``write_single_csv`` wrote."""
    return spark.read.options(**CSV_READ).schema(schema).csv(path)
