"""Near-duplicate groups by SimHash fingerprints, joined with themselves as a binary trie.

Equal fingerprints become one entry first, so copies cost nothing. The entries form a trie over
their 64 bits. A self-join walks pairs of trie nodes from the root, adds up the bits in which the
two paths differ, and leaves a pair as soon as that number exceeds the allowed distance. The top of
the trie, down to nodes of bounded size, is walked once and deals the pairs of such nodes out as
tasks; each task walks on below. A task returns only as many links as connect its entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.components import smallest_reachable
from assetlens.llm.frames import free_name
from assetlens.llm.sharding import split_shards
from assetlens.session import cut_lineage
from assetlens.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 2
#: Entries below a trie node that one task takes whole ...
NODE_ENTRIES = 200_000
#: ... or more, if this part of all entries is more: it bounds the node pairs that the driver lists.
NODE_PART = 20_000
#: Fingerprints with more than this part of all rows are joined by broadcast; there are fewer of them.
HOT_PART = 1_000
#: Node pairs that a task holds at a time.
PAIRS_AT_ONCE = 1_000_000
SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([digest(joined[first:past], SEED) for first, past in pairs], np.uint64)
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 100_000):
        part = hashes[block : block + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a signed long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64")

    return hashed(text)


def close_pairs(
    a: np.ndarray, b: np.ndarray | None, most_bits: int, depths: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of entries that differ in ``most_bits`` bits or fewer, by a walk over node pairs.

    ``a`` and ``b`` are sorted distinct fingerprints; without ``b``, ``a`` is joined with itself. A
    trie node is a range of positions whose fingerprints begin alike. With ``depths``, the entries of
    ``a`` are themselves nodes that begin at these fingerprints, none inside another; two of them are
    compared in the bits that both have.
    """
    own = b is None
    b = a if own else b
    start = np.array([[0], [len(a)], [0], [len(b)], [0]], np.int64)
    waiting = [(0, start)] if len(a) and len(b) else []
    while waiting:
        depth, nodes = waiting.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            waiting += [(depth, nodes[:, i : i + PAIRS_AT_ONCE]) for i in range(0, nodes.shape[1], PAIRS_AT_ONCE)]
            continue
        single = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        i, j = nodes[0, single], nodes[2, single]
        differing = a[i] ^ b[j]
        if depths is not None:
            differing >>= (64 - np.minimum(depths[i], depths[j])).astype(np.uint64)
        close = np.bitwise_count(differing) <= most_bits
        if own:
            close &= i != j
        if close.any():
            yield i[close], j[close]
        low, past, low2, past2, errors = nodes[:, ~single]
        if not len(low) or depth == 64:
            continue
        bit = np.uint64(1 << (63 - depth))
        above = np.uint64((1 << 64) - (1 << (63 - depth)))
        middle = np.searchsorted(a, a[low] & above | bit)
        middle2 = np.searchsorted(b, b[low2] & above | bit)
        compared = np.ones(len(low), np.int64)
        if depths is not None:
            # An entry that ends here goes along with both halves of the other node.
            ended, ended2 = depths[low] <= depth, depths[low2] <= depth
            middle, middle2 = np.where(ended, past, middle), np.where(ended2, past2, middle2)
            compared[ended | ended2] = 0
        same = own & (low == low2)
        below = []
        for first, last, first2, last2, differ in (
            (low, middle, low2, middle2, 0),
            (middle, past, middle2, past2, 0),
            (low, middle, middle2, past2, compared),
            (middle, past, low2, middle2, compared),
        ):
            fits = (first < last) & (first2 < last2) & (errors + differ <= most_bits)
            if differ is compared and first is middle:
                fits &= ~same
            below.append(np.stack([first, last, first2, last2, errors + differ])[:, fits])
        waiting.append((depth + 1, np.concatenate(below, axis=1)))


def join_roots(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Union by links: afterwards ``roots`` gives equal numbers to linked entries."""
    while len(one):
        low, high = np.minimum(roots[one], roots[other]), np.maximum(roots[one], roots[other])
        apart = low != high
        if not apart.any():
            return
        one, other = one[apart], other[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while not np.array_equal(roots, further := roots[roots]):
            roots[:] = further


def connecting_links(entries: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    """Links that connect what is close among the two nodes of a task: fewer than it has entries.

    ``entries`` has columns bits, first (the entry's smallest document) and side (0, 1, or 2 for a
    node joined with itself).
    """
    entries = entries.assign(bits=entries["bits"].astype("uint64")).sort_values(["side", "bits"], kind="stable")
    bits, firsts, side = entries["bits"].to_numpy(), entries["first"].to_numpy(), entries["side"].to_numpy()
    cut = int(np.searchsorted(side, 1))
    a, b = (bits, None) if cut == 0 and len(side) and side[0] == 2 else (bits[:cut], bits[cut:])
    roots = np.arange(len(bits))
    for i, j in close_pairs(a, b, most_bits):
        join_roots(roots, i, j if b is None else j + cut)
    hung = np.flatnonzero(roots != np.arange(len(bits)))
    return pd.DataFrame({"one": firsts[hung], "other": firsts[roots[hung]]})


def trie_nodes(entries: DataFrame, most_entries: int) -> tuple[np.ndarray, np.ndarray]:
    """First possible fingerprint and depth of the trie nodes that share out all entries, in order.

    A node is split, at any depth, while it has more than ``most_entries`` entries.
    """
    # All bits but the last, and a size of one for each entry.
    sizes = entries.select(F.shiftrightunsigned("bits", 1).alias("hash"), F.lit(1).cast("long").alias("bytes"))
    nodes = [(cell << (64 - depth), depth) for depth, cell, size in split_shards(sizes, most_entries) if size]
    return np.array([n[0] for n in nodes], np.uint64), np.array([n[1] for n in nodes], np.int64)


def deal_node_pairs(lows: np.ndarray, depths: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The tasks of each trie node: one for each node that can hold close entries, itself included.

    Node ``i`` has the rows from ``starts[i]`` to ``starts[i + 1]`` of the second array: a task, and the
    node's side in it (0, 1, or 2 where it is joined with itself).
    """
    own = np.arange(len(lows))
    found = list(close_pairs(lows, None, most_bits, depths))
    one, other = (np.concatenate([own[:0], *(pair[k] for pair in found)]) for k in (0, 1))
    task = len(own) + np.arange(len(one))
    node = np.concatenate([own, one, other])
    rows = np.stack([np.concatenate([own, task, task]), np.repeat([2, 0, 1], [len(own), len(one), len(one)])], axis=1)
    order = np.argsort(node, kind="stable")
    return np.searchsorted(node[order], np.arange(len(own) + 1)), rows[order]


def close_links(entries: DataFrame, most_bits: int = MOST_BITS, node_entries: int = NODE_ENTRIES) -> DataFrame:
    """Links between the ``first`` of entries whose ``bits`` differ in at most ``most_bits``.

    The links connect whatever a chain of close fingerprints connects.
    """
    total = entries.count()
    # Small inputs are split as well, so that many tasks share the walk.
    most_entries = max(min(node_entries, max(1_000, total // 16)), total // NODE_PART)
    lows, depths = trie_nodes(entries, most_entries)
    shared = entries.sparkSession.sparkContext.broadcast((lows, *deal_node_pairs(lows, depths, most_bits)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lows, starts, tasks = shared.value
        for batch in batches:
            bits = batch["bits"].to_numpy()
            node = np.searchsorted(lows, bits.view(np.uint64), side="right") - 1
            times = starts[node + 1] - starts[node]
            row = np.repeat(np.arange(len(bits)), times)
            at = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + starts[node][row]
            yield pd.DataFrame({"task": tasks[at, 0], "side": tasks[at, 1], "bits": bits[row], "first": batch["first"].to_numpy()[row]})

    dealt = entries.select("bits", "first").mapInPandas(deal, "task long, side long, bits long, first long")
    return dealt.groupBy("task").applyInPandas(lambda x: connecting_links(x, most_bits), "one long, other long")


def near_duplicate_groups(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that a chain of fingerprints at ``most_bits`` or fewer
    differing bits reaches, the row's own included. Null and empty texts have fingerprint 0 and are
    linked like any other. Rows that repeat an id are all returned. A row without an id links
    nothing; it takes the smallest id with its fingerprint's group, or null.
    """
    marked = docs.select(F.col(key).alias("id"), fingerprint(F.col(text), shingle_words).alias("bits"))
    return with_components(marked, most_bits).select(F.col("id").alias(key), F.col("bits").alias("fingerprint"), "component_id")


def with_components(marked: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``marked``, which has columns id and bits, with the ``component_id`` of each row."""
    marked = cut_lineage(marked)
    entries = cut_lineage(marked.groupBy("bits").agg(F.min(F.col("id").cast("long")).alias("first"), F.count("*").alias("copies")))
    roots = smallest_reachable(close_links(entries.where("first IS NOT NULL"), most_bits), "one", "other")
    groups = cut_lineage(
        entries.join(roots.toDF("first", "root"), "first", "left").select("bits", "copies", F.coalesce("root", "first").alias("component_id"))
    )
    # Rows of a frequent fingerprint stay where they are; the others are joined by fingerprint.
    often = F.col("copies") > marked.count() // HOT_PART
    hot, rest = F.broadcast(groups.where(often).drop("copies")), groups.where(~often).drop("copies")
    others = marked.join(hot.select("bits"), "bits", "left_anti")
    return marked.join(hot, "bits").unionByName(others.join(rest, "bits"))


def query_simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(docs).select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows that repeat both id and text are one document and stay together. If an id comes
    with different texts, each is judged by itself. A row without an id goes if its fingerprint's
    group has one with an id, and stays otherwise.
    """
    later, later_content = free_name(docs, "later_id"), free_name(docs, "later_content")
    content = F.xxhash64(F.col(text))
    marked = docs.select(F.col(key).alias("id"), content.alias("content"), fingerprint(F.col(text)).alias("bits"))
    gone = with_components(marked).where(~F.col("id").eqNullSafe(F.col("component_id")))
    gone = gone.select(F.col("id").alias(later), F.col("content").alias(later_content)).distinct()
    return docs.join(gone, F.col(key).eqNullSafe(F.col(later)) & (content == F.col(later_content)), "left_anti")
