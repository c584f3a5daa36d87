"""Sharding by extendible hashing: shards of bounded bytes, without sorting the rows.

A directory maps leading bits of a row's hash to shards. It begins with one shard; a shard above
the byte limit is split on one more bit, others stay. Rows are assigned by looking up their hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.frames import free_name
from assetlens.session import cut_lineage, run_store
from assetlens.sources.tables import read_table

#: Bytes of text in a shard at most.
SHARD_BYTES = 64 << 20
HASH_BITS = 63


def prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def split_shards(sizes: DataFrame, shard_bytes: int) -> list[tuple[int, int, int]]:
    """The directory's shards as (depth, prefix, bytes), from columns hash and bytes.

    Cells above the limit are counted by as many further bits as their size needs, so the counts that come
    back are in proportion to the shards. A shard of rows with one and the same hash can't be split and
    stays above the limit.
    """
    shards: list[tuple[int, int, int]] = []
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    waiting = [(0, {0: total})]
    while waiting:
        depth, cells = waiting.pop()
        shards += [(depth, cell, size) for cell, size in cells.items() if size <= shard_bytes or depth == HASH_BITS]
        large: dict[int, list[int]] = {}
        for cell, size in cells.items():
            if size > shard_bytes and depth < HASH_BITS:
                # One bit more than for an even split.
                bits = 1 + (-(-size // shard_bytes) - 1).bit_length()
                large.setdefault(min(HASH_BITS - depth, bits), []).append(cell)
        for bits, parents in large.items():
            inside = sizes.where(prefix(depth).isin(parents)) if depth else sizes
            counts = inside.groupBy(prefix(depth + bits).alias("cell")).agg(F.sum("bytes").alias("bytes")).collect()
            levels = [{c.cell: c.bytes for c in counts}]
            for _ in range(bits):
                above: dict[int, int] = {}
                for cell, size in levels[0].items():
                    above[cell >> 1] = above.get(cell >> 1, 0) + size
                levels.insert(0, above)
            split, deeper = [(1, 2 * cell + bit) for cell in parents for bit in (0, 1)], {}
            while split:
                down, cell = split.pop()
                size = levels[down].get(cell, 0)
                if down == bits:
                    deeper[cell] = size
                elif size <= shard_bytes:
                    shards.append((depth + down, cell, size))
                else:
                    split += [(down + 1, 2 * cell), (down + 1, 2 * cell + 1)]
            waiting.append((depth + bits, deeper))
    return sorted(shards, key=lambda s: s[1] << (HASH_BITS - s[0]))


def with_shards(rows: DataFrame, *, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with the columns bytes, shard_id, shard_depth and shard_bytes, in place of any of these names.

    A row's hash covers its id and its text, so rows that repeat an id spread out. Exact copies of
    a row are numbered and spread as well. Null text has 0 bytes. A row larger than the limit
    has a shard of its own, unless others share its hash.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    content, salt, hashed, cell = (free_name(rows, name) for name in ("content", "salt", "hash", "cell"))
    found = rows.withColumns({content: F.xxhash64(F.col(key), F.col(text)), "bytes": size})
    copied = found.groupBy(content).agg(F.count("*").alias("copies"), F.sum("bytes").alias("held")).where((F.col("copies") > 1) & (F.col("held") > shard_bytes))
    # Few contents fill more than a shard: no more than there are shards.
    hot = cut_lineage(copied.select(content))
    salted = found.withColumn(salt, F.lit(0).cast("long"))
    if not hot.isEmpty():
        # Stored once, because the numbers of equal rows must not change between two readings.
        spread = cut_lineage(found.join(F.broadcast(hot), content, "left_semi").withColumn(salt, F.monotonically_increasing_id()))
        salted = salted.join(F.broadcast(hot), content, "left_anti").unionByName(spread)
    placed = salted.withColumn(hashed, F.shiftrightunsigned(F.xxhash64(content, salt), 1)).drop(content, salt)
    sizes = cut_lineage(placed.select(F.col(hashed).alias("hash"), "bytes"))
    shards = [(i, *shard) for i, shard in enumerate(split_shards(sizes, shard_bytes))]
    if not shards:
        shards = [(0, 0, 0, 0)]
    directory = rows.sparkSession.createDataFrame(shards, f"shard_id int, shard_depth int, `{cell}` long, shard_bytes long")
    depths = sorted({s[1] for s in shards})
    # A hash has one shard, at one of the directory's depths.
    cells = F.array(*(F.struct(F.lit(d).alias("shard_depth"), F.shiftright(hashed, HASH_BITS - d).alias(cell)) for d in depths))
    kept = [f"`{c}`" for c in placed.columns if c not in (hashed, "shard_id", "shard_depth", "shard_bytes")]
    at = placed.select(*kept, F.explode(cells).alias("at")).select(*kept, "at.*")
    return at.join(F.broadcast(directory), ["shard_depth", cell]).select(*kept, "shard_id", "shard_depth", "shard_bytes")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the rows of ``with_shards`` to ``folder``, which must not exist: one folder for each shard."""
    placed.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(folder)


def query_byte_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards; the shard of every document, with the shard's hash bits and bytes."""
    shards = f"{run_store(spark, 'byte-shards')}/shards"
    placed = with_shards(read_table(spark, folder, "documents"))
    write_shards(placed, shards)
    stored = spark.read.schema(placed.schema).parquet(shards)
    return stored.select("doc_id", "bytes", "shard_id", "shard_depth", "shard_bytes")
