"""Ranked lexical search: the best documents for each of many search texts.

One pass over the documents counts the terms that any search text uses. Then each task takes its
documents in blocks. For a search text, every document gets a bit mask of the terms that it holds,
and documents with equal masks form a group. No document scores above the best that its mask
allows, so groups are scored from the highest such bound down, until the next bound is below the
worst score kept. Tasks pass on their best documents only, which two small rankings bring together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.session import cut_lineage
from assetlens.sources.tables import read_table

#: Documents returned for each search text.
BEST = 20
#: Characters of search texts that one pass over the documents looks for; more take further passes.
PASS_CHARS = 1_000_000
#: Documents and term counts that a task ranks at a time.
BLOCK_DOCS, BLOCK_POSTINGS = 1 << 16, 2_000_000
#: Bytes of a text that are split into terms at a time.
SPLIT_BYTES = 1 << 20
#: Bits of a mask that are compared at once.
MASK_BITS = 32

#: Digits, letters and everything beyond ASCII make up terms; only A-Z are put in lower case.
FOLDED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

POSTINGS = "doc long, n_terms long, terms array<int>, counts array<int>"


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    folded = (text or b"").translate(FOLDED)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + SPLIT_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ends, terms, counts = [], [0], [], []
        for text in batch.column(1):
            size, found = 0, Counter()
            for part in terms_of(text.as_py()):
                size += len(part)
                found.update(map(vocabulary.get, part))
            found.pop(None, None)
            sizes.append(size)
            terms += found.keys()
            counts += found.values()
            ends.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc", "n_terms", "terms", "counts"])


@dataclass
class Ranking:
    """The best documents for one search text so far, best first; equal scores by ascending id."""

    most: int
    docs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def floor(self) -> int:
        """A lower score can't enter."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        inside = scores >= self.floor
        docs, scores = np.concatenate([self.docs, docs[inside]]), np.concatenate([self.scores, scores[inside]])
        order = np.lexsort((docs, -scores))[: self.most]
        self.docs, self.scores = docs[order], scores[order]


class Block:
    """Some documents with the counts of their terms, by document and by term."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        """``lengths`` has m of each document, ``sizes`` how many entries of terms and counts are its own."""
        self.docs, self.terms = docs, terms
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        owner = np.repeat(np.arange(len(docs)), sizes)
        counts = counts.astype(np.int64)
        self.shares = 1_000_000_000 * counts // (1000 * counts + 12 * lengths[owner])
        order = np.argsort(terms, kind="stable")
        self.known, starts = np.unique(terms[order], return_index=True)
        self.holders = np.split(owner[order], starts[1:])
        self.highest = np.maximum.reduceat(self.shares[order], starts) if len(starts) else starts

    def mask_groups(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each document by the mask of ``terms`` that it holds, and the highest score a group allows."""
        groups, bounds = np.zeros(len(self.docs), np.int64), np.zeros(1, np.int64)
        at = np.searchsorted(self.known, terms)
        inside = at < len(self.known)
        inside[inside] = self.known[at[inside]] == terms[inside]
        at, weights = at[inside], weights[inside]
        for first in range(0, len(at), MASK_BITS):
            part = range(first, min(first + MASK_BITS, len(at)))
            masks = np.zeros(len(self.docs), np.int64)
            for bit, i in enumerate(part):
                masks[self.holders[at[i]]] |= 1 << bit
            # Groups of the terms before are split by the masks of these terms.
            distinct, groups = np.unique(groups << MASK_BITS | masks, return_inverse=True)
            bounds = bounds[distinct >> MASK_BITS]
            for bit, i in enumerate(part):
                bounds += (distinct >> bit & 1) * (weights[i] * self.highest[at[i]])
        return groups, bounds

    def scores(self, docs: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Whole scores of the documents at ``docs``; ``values`` has the weight of every term."""
        sizes = self.bounds[docs + 1] - self.bounds[docs]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.bounds[docs] - begins, sizes)
        # Every document here holds a term, so no sum is over an empty range.
        return np.add.reduceat(values[self.terms[at]] * self.shares[at], begins)

    def rank(self, ranking: Ranking, terms: np.ndarray, weights: np.ndarray, values: np.ndarray) -> None:
        groups, bounds = self.mask_groups(terms, weights)
        descending = np.argsort(-bounds, kind="stable")
        members = np.argsort(np.argsort(descending)[groups], kind="stable")
        ends = np.cumsum(np.bincount(groups, minlength=len(bounds))[descending])
        group = start = 0
        while group < len(bounds) and bounds[descending[group]] >= ranking.floor:
            # Whole groups, and at least as many documents as were scored before.
            group = min(int(np.searchsorted(ends, max(2 * start, ranking.most))) + 1, len(bounds))
            chosen = members[start : ends[group - 1]]
            ranking.add(self.docs[chosen], self.scores(chosen, values))
            start = int(ends[group - 1])


def blocks_of(batches: Iterator[pa.RecordBatch], documents: int, total: int) -> Iterator[Block]:
    """Blocks of documents that hold a term, with their length figure m = 75 + 25 * n * documents / total."""
    held: list[pa.RecordBatch] = []

    def block() -> Block:
        rows = pa.Table.from_batches(held).combine_chunks()
        column = lambda name: rows.column(name).combine_chunks()
        lengths = 75 + 25 * column("n_terms").to_numpy() * documents // total
        terms, counts = (column(c).flatten().to_numpy() for c in ("terms", "counts"))
        return Block(column("doc").to_numpy(), lengths, column("terms").value_lengths().to_numpy(), terms, counts)

    for batch in batches:
        # A slice of a batch is a view.
        step = max(1, min(BLOCK_DOCS, BLOCK_POSTINGS * batch.num_rows // max(1, len(batch.column(2).flatten()))))
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            if sum(b.num_rows for b in held) >= BLOCK_DOCS or sum(len(b.column(2).flatten()) for b in held) >= BLOCK_POSTINGS:
                yield block()
                held.clear()
    if held:
        yield block()


def rank_documents(
    batches: Iterator[pa.RecordBatch], searches: list[tuple[np.ndarray, np.ndarray]], documents: int, total: int, n_terms: int, best: int
) -> Iterator[pa.RecordBatch]:
    """A task's best documents for each of ``searches`` (terms and their weights)."""
    rankings, values = [Ranking(best) for _ in searches], np.zeros(n_terms, np.int64)
    for block in blocks_of(batches, documents, total):
        for ranking, (terms, weights) in zip(rankings, searches):
            values[terms] = weights
            block.rank(ranking, terms, weights, values)
            values[terms] = 0
    for i, ranking in enumerate(rankings):
        rows = [pa.array(np.full(len(ranking.docs), i, np.int32)), pa.array(ranking.docs), pa.array(ranking.scores)]
        yield pa.RecordBatch.from_arrays(rows, ["search", "doc", "score"])


def search_part(docs: DataFrame, searches: list, id_type: str, best: int) -> DataFrame:
    """Ranked documents for a bounded list of (id, text); ``docs`` has the columns doc and text."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    counted = []
    for _, text in searches:
        repeats = Counter(t for part in terms_of((text or "").encode()) for t in part)
        counted.append((np.array([vocabulary.setdefault(t, len(vocabulary)) for t in repeats], np.int64), np.array([*repeats.values()], np.int64)))
    shared = spark.sparkContext.broadcast(vocabulary)
    postings = cut_lineage(docs.mapInArrow(lambda b: count_terms(b, shared.value), POSTINGS))
    documents, total = postings.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the search texts at most.
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    weighted = spark.sparkContext.broadcast([(terms, weight[terms] * repeats) for terms, repeats in counted])
    n_terms = len(vocabulary)
    found = postings.where("doc IS NOT NULL AND size(terms) > 0").mapInArrow(
        lambda b: rank_documents(b, weighted.value, documents, total, n_terms, best), "search int, doc long, score long"
    )
    # First among a share of the tasks, then among all, so that no ranking grows with their number.
    tasks = F.pmod(F.spark_partition_id(), F.lit(256))
    for by in (["search", "tasks"], ["search"]):
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc")
        found = (found.withColumn("tasks", tasks) if "tasks" in by else found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    ids = spark.createDataFrame([(i, s[0]) for i, s in enumerate(searches)], f"search int, item_id {id_type}")
    return found.join(F.broadcast(ids), "search").select("item_id", "rank", F.col("doc").alias("doc_id"), "score")


def best_documents(
    docs: DataFrame,
    searches: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    best: int = BEST,
    pass_chars: int = PASS_CHARS,
) -> DataFrame:
    """The ``best`` documents for each row of ``searches``: item_id, rank, doc_id and score.

    A term counts more the fewer documents hold it, and less with each repeat and in long documents.
    Equal scores go by ascending id, and documents that share no term are not ranked. Search texts
    of more than ``pass_chars`` characters in all are split by a hash, with one pass over the
    documents for each part.

    Ids of documents are whole numbers. A document without an id counts in all statistics but is
    not returned; rows that repeat an id are documents of their own, and so are repeated search
    rows. A null or empty text has no terms. Other columns play no part.
    """
    size = searches.agg(F.sum(F.length(item_text))).first()[0] or 0
    parts = -(-size // pass_chars) or 1
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    kind = searches.schema[item_id].dataType.simpleString()
    found = []
    for part in range(parts):
        inside = searches.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(parts)) == part)
        found.append(search_part(rows, [tuple(r) for r in inside.select(item_id, item_text).collect()], kind, best))
    return reduce(DataFrame.unionByName, found)


def query_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark text."""
    return best_documents(
        read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark", ["item_id", "text"])
    )
