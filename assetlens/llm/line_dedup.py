"""Line deduplication: drop the lines that an earlier document already holds.

Only hashes of lines are sorted, never texts. They are dealt out by ranges of (hash, document),
so a line that millions of documents share spreads over many tasks, and each task streams its
rows in order and passes on what is not a first occurrence. The result per document is a
compressed bitmap of the lines to drop, which is then joined with its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.frames import free_name
from assetlens.session import cut_lineage
from assetlens.sources.tables import read_table

#: Shorter lines repeat by chance and always stay.
LEAST_CHARS = 10
STRIPPED = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None, least_chars: int = LEAST_CHARS) -> Iterator[tuple[int, bytes]]:
    """Position and 128-bit hash of each line long enough to count.

    A line's key is the line without outer white space and with A-Z in lower case.
    """
    for position, line in enumerate((text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")):
        key = line.strip(STRIPPED)
        # A character takes four bytes at most.
        if len(key) >= 4 * least_chars or len(key) >= least_chars and len(key.decode("utf-8", "surrogatepass")) >= least_chars:
            yield position, xxhash.xxh3_128_digest(key)


def index_lines(batches: Iterator[pd.DataFrame], least_chars: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        docs, contents, positions, digests = [], [], [], []
        for doc, content, text in zip(batch["doc"], batch["content"], batch["text"]):
            for position, digest in line_keys(text, least_chars):
                docs.append(doc)
                contents.append(content)
                positions.append(position)
                digests.append(digest)
        halves = np.frombuffer(b"".join(digests), ">i8").reshape(-1, 2).astype(np.int64)
        yield pd.DataFrame({"hash": halves[:, 0], "hash2": halves[:, 1], "doc": docs, "content": contents, "position": positions})


def later_occurrences(batches: Iterator[pd.DataFrame], first_docs: dict[tuple[int, int], int]) -> Iterator[pd.DataFrame]:
    """Lines of one sorted range that are not in the first document of their hash.

    ``first_docs`` has the first document of the hashes that a range begins with, which may
    have begun in an earlier range.
    """
    last_key, last_first = None, 0
    for batch in batches:
        if not len(batch):
            continue
        hashes, hashes2, docs = (batch[c].to_numpy() for c in ("hash", "hash2", "doc"))
        begins = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (hashes2[1:] != hashes2[:-1])])
        starts = np.flatnonzero(begins)
        firsts = docs[starts]
        key = (int(hashes[0]), int(hashes2[0]))
        firsts[0] = last_first if key == last_key else first_docs.get(key, firsts[0])
        last_key, last_first = (int(hashes[-1]), int(hashes2[-1])), firsts[-1]
        later = docs != firsts[np.cumsum(begins) - 1]
        yield batch.loc[later, ["doc", "content", "position"]]


def repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per document with such lines: the bitmap of lines to drop, by (doc, content).

    ``content`` is a hash of the whole text: rows that repeat an id with other texts have
    bitmaps of their own, though all count as one document. Rows without an id are left out.
    """
    spark = docs.sparkSession
    lines = (
        docs.where(F.col(key).isNotNull())
        .select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
        .mapInPandas(lambda b: index_lines(b, least_chars), "hash long, hash2 long, doc long, content long, position int")
    )
    # Stored once: the ranges come from a sample, and both readings below must see the same ones.
    ranged = cut_lineage(
        lines.repartitionByRange("hash", "hash2", "doc")
        .sortWithinPartitions("hash", "hash2", "doc", "position")
        .withColumn("range", F.spark_partition_id())
    )
    # A hash that reaches over a boundary is the last of one range and the first of the next.
    edges = (
        ranged.groupBy("range")
        .agg(F.min(F.struct("hash", "hash2", "doc")).alias("low"), F.max(F.struct("hash", "hash2")).alias("high"))
        .collect()
    )
    first_docs: dict[tuple[int, int], int] = {}
    shared = {(e.low.hash, e.low.hash2) for e in edges}
    if shared:
        reaching = F.broadcast(spark.createDataFrame(sorted(shared), "hash long, hash2 long"))
        found = ranged.join(reaching, ["hash", "hash2"]).groupBy("hash", "hash2").agg(F.min("doc").alias("doc"))
        first_docs = {(r.hash, r.hash2): r.doc for r in found.collect()}
    dropped = ranged.drop("range").mapInPandas(
        lambda b: later_occurrences(b, first_docs), "doc long, content long, position int"
    )

    @F.pandas_udf("binary")
    def to_bitmap(positions: pd.Series) -> pd.Series:
        return positions.map(pack_positions)

    return dropped.groupBy("doc", "content").agg(F.collect_set("position").alias("positions")).select(
        "doc", "content", to_bitmap("positions").alias("dropped")
    )


def pack_positions(positions: np.ndarray) -> bytes:
    """Line numbers as a compressed bitmap."""
    bits = np.zeros(int(max(positions)) + 1, np.uint8)
    bits[np.asarray(positions)] = 1
    return zlib.compress(np.packbits(bits).tobytes())


def unpack_positions(bitmap: bytes | None, lines: int) -> np.ndarray:
    """For each of ``lines`` lines: is it in the bitmap?"""
    if bitmap is None:
        return np.zeros(lines, bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[:lines]
    return np.concatenate([bits, np.zeros(lines - len(bits), np.uint8)]).astype(bool)


def with_kept_lines(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", into: str = "kept_lines", least_chars: int = LEAST_CHARS
) -> DataFrame:
    """``docs`` with a struct column ``into``: text (the lines that stay), n_lines and n_dropped.

    A line of ``least_chars`` characters or more that at least two documents hold stays only in
    the document with the smallest id, with all its repeats there. Null counts as empty text,
    which is one empty line. Rows without an id keep all lines and take none from others.
    Any column called ``into`` before is replaced.
    """
    doc, content, dropped = (free_name(docs, c) for c in ("line_doc", "line_content", "line_dropped"))
    bitmaps = repeated_lines(docs, key=key, text=text, least_chars=least_chars).toDF(doc, content, dropped)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
        out = []
        for whole, bitmap in zip(texts, bitmaps):
            lines = (whole or "").split("\n")
            gone = unpack_positions(bitmap, len(lines))
            kept = [line for line, drop in zip(lines, gone) if not drop] if bitmap is not None else lines
            out.append(("\n".join(kept), len(lines), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    matches = (F.col(key).cast("long") == F.col(doc)) & (F.xxhash64(text) == F.col(content))
    joined = docs.join(bitmaps, matches, "left")
    return joined.withColumn(into, keep(F.col(text), F.col(dropped))).drop(doc, content, dropped)


def query_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped as repeats of an earlier document, and what stays."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return with_kept_lines(docs, into="kept").select(
        "doc_id", "kept.n_lines", "kept.n_dropped", F.sha2(F.col("kept.text"), 256).alias("kept_sha256")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text`` and ``n_chars`` counted anew."""
    kept = free_name(docs, "kept_lines")
    found = with_kept_lines(docs, into=kept)
    return found.withColumns({"text": F.col(kept)["text"], "n_chars": F.length(F.col(kept)["text"]).cast("long")}).drop(kept)
