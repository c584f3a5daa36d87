"""Secret scan: known forms by pattern, unknown random strings by character Markov models.

Two models give the probability of a character after another, one in random strings and one in
ordinary identifiers. A token whose log-likelihood ratio per character exceeds a threshold looks
like a key. Both models are trained on tokens of the corpus itself: values that the patterns
recognise are the random ones, all other tokens the ordinary ones.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.frames import share_by_hash
from assetlens.sources.tables import read_table

#: Forms of secrets: assignment to a telling name, access key id, long hexadecimal number.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_VALUE = 6
KINDS = ["assign", "access", "hex", "random"]

TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+")
LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Log-likelihood ratio per character from which a token counts as random.
LEAST_RATIO = 0.7
#: Texts that the models are trained on, about.
TRAINING_TEXTS = 20_000

Span = tuple[int, int, int]


def known_secrets(text: str) -> list[Span]:
    """(start, end, kind) of the known forms, kind as a position in KINDS; sorted."""
    spans = [(*m.span(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    spans += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    spans += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def transition_counts(texts: Iterator[str]) -> np.ndarray:
    """Pairs of neighbouring characters: [0] in ordinary tokens, [1] in known secrets."""
    counts = np.zeros((2, 128, 128), np.int64)
    for text in texts:
        spans = known_secrets(text)
        masked, last = [], 0
        for start, end, kind in spans:
            secret = ASSIGN.match(text, start).group(2) if kind == 0 else text[start:end]
            add_pairs(counts[1], f" {secret} ")
            masked.append(text[last : max(last, start)])
            last = max(last, end)
        ordinary = " ".join(TOKEN.findall(" ".join([*masked, text[last:]])))
        add_pairs(counts[0], f" {ordinary} ")
    return counts


def add_pairs(counts: np.ndarray, text: str) -> None:
    codes = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    np.add.at(counts, (codes[:-1], codes[1:]), 1)


class RandomStrings:
    """Log-likelihood ratio of a token: random string against ordinary identifier.

    Without any known secret to learn from, all characters are equally likely in random strings.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    @cached_property
    def ratios(self) -> np.ndarray:
        known = np.log((self.counts + 0.5) / (self.counts + 0.5).sum(axis=2, keepdims=True))
        return known[1] - known[0]

    def score(self, token: str) -> float:
        codes = np.frombuffer(token.encode("ascii"), np.uint8)
        return float(self.ratios[codes[:-1], codes[1:]].sum()) / max(1, len(codes) - 1)

    def find(self, text: str, known: list[Span], least_ratio: float) -> list[Span]:
        """Random tokens that touch no known secret; ``known`` is in order of start."""
        starts = [s[0] for s in known]
        # How far the spans that begin before a token reach: at [n], the first n of them.
        reach = [0, *accumulate((s[1] for s in known), max)]
        return [
            (*m.span(), 3)
            for m in LONG_TOKEN.finditer(text)
            if reach[bisect_left(starts, m.end())] <= m.start() and self.score(m.group()) >= least_ratio
        ]


def train_random_strings(docs: DataFrame, *, key: str = "doc_id", text: str = "text", texts: int = TRAINING_TEXTS) -> RandomStrings:
    """Count transitions in about ``texts`` whole texts, chosen by a hash of ``key``."""
    rows = docs.select(F.col(key)).count()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = sum((transition_counts(t for t in b["text"] if t) for b in batches), np.zeros((2, 128, 128), np.int64))
        secret, one, other = np.nonzero(counts)
        yield pd.DataFrame({"secret": secret, "one": one, "other": other, "uses": counts[secret, one, other]})

    part = docs.where(share_by_hash(F.col(key), texts / max(1, rows))).select(F.col(text).alias("text"))
    found = part.mapInPandas(count, "secret int, one int, other int, uses long").groupBy("secret", "one", "other").agg(F.sum("uses").alias("uses"))
    counts = np.zeros((2, 128, 128), np.int64)
    for row in found.collect():
        counts[row.secret, row.one, row.other] = row.uses
    return RandomStrings(counts)


def with_secrets(docs: DataFrame, model: RandomStrings, *, text: str = "text", into: str = "secrets", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with an array column ``into`` of kind, start and end (code points, end exclusive).

    Spans are in order of start, then of kind as in KINDS. Spans of different known forms may
    overlap; a random token is reported only apart from them. Null counts as empty text.
    Any column called ``into`` before is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        out = []
        for content in texts:
            known = known_secrets(content or "")
            spans = known + shared.value.find(content or "", known, least_ratio)
            out.append([{"kind": KINDS[k], "start": a, "end": b} for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))])
        return pd.Series(out)

    return docs.withColumn(into, scan(F.col(text)))


def query_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and all spans as text."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = with_secrets(docs, train_random_strings(docs), into="found")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("found", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in KINDS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )
