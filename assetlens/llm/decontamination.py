"""Benchmark decontamination: find test passages in documents with a Wu-Manber search.

Every benchmark item gives its windows of ten consecutive words (an item of fewer words is
one window). The search works on words instead of characters: a shift table tells how many
words can be skipped after a block of two words, the block that ends a window selects a
bucket of candidates, its first block narrows the bucket, and a comparison of all words
confirms the occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.frames import free_name
from assetlens.session import cut_lineage
from assetlens.sources.tables import read_table

WINDOW_WORDS = 10
#: Benchmark characters that one broadcast search table is built from: each takes about 150 bytes
#: of memory in every Python process. A larger benchmark is searched in several passes.
TABLE_CHARS = 2_000_000

#: ASCII letters in lower case, digits, and every byte of a non-ASCII character; the rest is space.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<first:int,past:int>>"


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSearch:
    """Wu-Manber tables for windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = defaultdict(dict)
        for words, items in windows.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.farthest), length - end)
            ends, begins = words[-self.block :], words[: self.block]
            self.buckets[ends].setdefault(begins, []).append((list(words), sorted(items)))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """Start of each occurrence in ``words``, in order, with the items that hold the window."""
        shift, length, block, farthest = self.shift, self.length, self.block, self.farthest
        end, size = length, len(words)
        while end <= size:
            suffix = tuple(words[end - block : end])
            skip = shift.get(suffix, farthest)
            if skip:
                end += skip
                continue
            start = end - length
            for window, items in self.buckets[suffix].get(tuple(words[start : start + block]), ()):
                if words[start:end] == window:
                    yield start, items
            end += 1


def build_search(items: Iterable[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    """One search table for each window length among ``items`` (id, text)."""
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = tuple(split_words(text))
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            held = windows[length][words[start : start + length]]
            if item_id is not None:
                held.add(item_id)
    return [WindowSearch(length, found) for length, found in sorted(windows.items())]


def find_windows(search: list[WindowSearch], text: str | None) -> tuple[int, set[str], list[tuple[int, int]]]:
    """Number of words, items found, and the hit word ranges (first, past) in order, without overlap."""
    words = split_words(text)
    items: set[str] = set()
    hits: list[tuple[int, int]] = []
    for table in search:
        for start, found in table.occurrences(words):
            items.update(found)
            if hits and hits[-1][0] <= start <= hits[-1][1]:
                hits[-1] = (hits[-1][0], max(hits[-1][1], start + table.length))
            else:
                hits.append((start, start + table.length))
    return len(words), items, merge_ranges(hits)


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, past in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], past))
        else:
            merged.append((first, past))
    return merged


def hit_rows(search: list[WindowSearch], texts: pd.Series, before: pd.DataFrame | None = None) -> pd.DataFrame:
    """The struct of each text; ``before`` holds what earlier parts of the benchmark gave."""
    out = []
    for i, content in enumerate(texts):
        n_words, items, hits = find_windows(search, content)
        if before is not None:
            items |= set(before["items"].iat[i])
            hits = merge_ranges([*hits, *((s["first"], s["past"]) for s in before["spans"].iat[i])])
        spans = [{"first": first, "past": past} for first, past in hits]
        out.append((n_words, sum(past - first for first, past in hits), sorted(items), spans))
    return pd.DataFrame(out, columns=["n_words", "n_hit", "items", "spans"])


def searched(search: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf(FOUND)
    def first_part(texts: pd.Series) -> pd.DataFrame:
        return hit_rows(search.value, texts)

    return first_part


def searched_again(search: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf(FOUND)
    def next_part(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        return hit_rows(search.value, texts, before)

    return next_part


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "benchmark_hits",
    window_words: int = WINDOW_WORDS,
    table_chars: int = TABLE_CHARS,
) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, items and hit word ranges.

    The documents stay where they are: the search is one pass over them without a shuffle. The
    broadcast table holds about ``table_chars`` characters of the benchmark; a larger one is
    split by a hash of its rows, and each part is one more pass over the stored rows.

    A null or empty text has no words and no hits. Repeated items and items with equal texts
    are all reported; an item without an id marks words but is not listed. Other columns of
    ``docs`` are kept as they are, but any column called ``into`` before is replaced.
    """
    spark = docs.sparkSession
    total = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    parts = -(-total // table_chars) or 1
    for part in range(parts):
        rows = (
            benchmark.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(parts)) == part)
            .select(F.col(item_id).cast("string"), F.col(item_text))
            .collect()
        )
        search = spark.sparkContext.broadcast(build_search(((r[0], r[1]) for r in rows), window_words))

        if part:
            docs = cut_lineage(docs).withColumn(into, searched_again(search)(F.col(text), F.col(into)))
        else:
            docs = docs.withColumn(into, searched(search)(F.col(text)))
    return docs


def query_benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items they come from."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = with_benchmark_hits(docs, read_table(spark, folder, "benchmark", ["item_id", "text"]), into="hits")
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
        F.col("hits.items").alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window."""
    hits = free_name(docs, "benchmark_hits")
    return with_benchmark_hits(docs, benchmark, into=hits).where(F.col(hits)["n_hit"] == 0).drop(hits)
