"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicons and word beginnings found in labelled texts, and patterns
such as shouting. A generative label model estimates how often each voter fires on toxic and on
clean texts, and how far voters only repeat each other, and gives every training text a
posterior label. A linear classifier trained on those posteriors then scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.llm.frames import held_out, share_by_hash
from assetlens.session import cut_lineage
from assetlens.sources.tables import read_table

#: Labelled texts that lexicons, label model and classifier learn from, about.
TRAINING_TEXTS = 20_000
#: A term needs this many different neighbourhoods in toxic texts (near copies of a text add none) ...
LEAST_CONTEXTS = 3
#: ... and must be this many times as frequent in toxic texts as in clean ones.
LEAST_ODDS = 8.0
#: Letters of the word beginnings that count as terms, so that unseen endings are recognised.
STEM_LETTERS = (3, 5, 7)
#: Words whose terms one Python process remembers.
CACHED_WORDS = 200_000
LEXICON_VOTERS = 12
#: Weight in training of a feature alone, against that of a text.
ALONE = 0.1
TOXIC_FROM = 0.7

WORD = re.compile(r"[^\W\d_]+")
#: Voters by pattern: shouting, runs of punctuation, insults in the second person, a very short text.
PATTERNS = [re.compile(p) for p in (r"\b[A-Z]{4,}(?:\W+[A-Z]{4,}){2}", r"[!?]{3,}", r"(?i)\byou (?:are|re)\b", r"\A.{0,80}\Z")]


def terms_of(word: str) -> list[str]:
    """The word, and its beginnings marked with a hyphen."""
    return [word, *(f"{word[:n]}-" for n in STEM_LETTERS if len(word) > n)]


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Terms of each text once, with a hash of the words on both sides."""
    for batch in batches:
        terms, toxic, contexts = [], [], []
        for text, label in zip(batch["text"], batch["toxic"]):
            words = WORD.findall((text or "").lower())
            around = ["", *words, ""]
            first = {}
            for i, word in enumerate(words):
                for term in terms_of(word):
                    first.setdefault(term, i)
            terms += first
            toxic += [label] * len(first)
            contexts += [crc32(f"{around[i]} {around[i + 2]}".encode()) for i in first.values()]
        yield pd.DataFrame({"term": terms, "toxic": toxic, "context": contexts})


class WordFeatures(dict):
    """Feature numbers of each word's terms, looked up on first use and then remembered."""

    def __init__(self, terms: dict[str, int]):
        self.terms = terms

    def __missing__(self, word: str) -> list[int]:
        found = [self.terms[t] for t in terms_of(word) if t in self.terms]
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found


@dataclass
class Voters:
    """Lexicon terms with their feature numbers, dealt out over lexicon voters."""

    terms: dict[str, int]

    def __reduce__(self):
        return Voters, (self.terms,)

    @property
    def size(self) -> int:
        return len(self.terms) + len(PATTERNS)

    @cached_property
    def of_word(self) -> WordFeatures:
        return WordFeatures(self.terms)

    def features(self, text: str | None) -> list[int]:
        """Numbers of the terms and patterns found in a text."""
        text, of_word = text or "", self.of_word
        found = {i for word in WORD.findall(text.lower()) for i in of_word[word]}
        return sorted(found) + [len(self.terms) + i for i, p in enumerate(PATTERNS) if p.search(text)]

    def votes(self, features: list[np.ndarray]) -> np.ndarray:
        """Votes of each text: one column per lexicon, then one per pattern."""
        out = np.zeros((len(features), LEXICON_VOTERS + len(PATTERNS)))
        for row, found in zip(out, features):
            lexicon = found[found < len(self.terms)]
            row[lexicon % LEXICON_VOTERS] = 1
            row[found[found >= len(self.terms)] - len(self.terms) + LEXICON_VOTERS] = 1
        return out


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability that each text is toxic, from the votes of all voters.

    The given labels are one more voter. Expectation-maximisation estimates how often each
    voter fires on toxic and on clean texts. Voters whose errors go together are correlated:
    each one's evidence is divided by the number of voters that it stands for. The labels are
    independent of them.
    """
    votes = np.column_stack([votes, labels])
    posterior = np.clip(labels.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        on_toxic = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        on_clean = ((1 - posterior) @ votes + 0.5) / ((1 - posterior).sum() + 1)
        errors = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((errors**2).sum(axis=0)) + 1e-9
        stands_for = np.maximum((errors.T @ errors) / np.outer(spread, spread), 0).sum(axis=1)
        stands_for[-1] = 1
        fired, silent = np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean))
        evidence = (votes * fired + (1 - votes) * silent) / np.maximum(1, stands_for)
        posterior = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence.sum(axis=1), -30, 30)))
    return posterior


def train_linear(
    features: list[np.ndarray], posterior: np.ndarray, importance: np.ndarray, size: int, rounds: int = 300, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilistic labels, by gradient steps scaled per weight."""
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate([*features, np.empty(0, np.int64)]).astype(np.int64)
    weights, bias = np.zeros(size), 0.0
    squares, square = np.full(size, 1e-8), 1e-8
    for _ in range(rounds):
        scores = np.bincount(rows, weights[columns], len(features)) + bias
        error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - posterior) * importance / importance.sum()
        slopes, slope = np.bincount(columns, error[rows], size) + decay * weights, error.sum()
        squares, square = squares + slopes**2, square + slope**2
        weights -= 0.5 * slopes / np.sqrt(squares)
        bias -= 0.5 * slope / np.sqrt(square)
    return weights, float(bias)


@dataclass
class ToxicityModel:
    voters: Voters
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = self.voters.features(text)
        return float(1 / (1 + np.exp(-np.clip(self.weights[found].sum() + self.bias, -30, 30))))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", texts: int = TRAINING_TEXTS
) -> ToxicityModel:
    """Learn from about ``texts`` labelled texts, chosen by a hash of their id.

    Rows without a label teach nothing. Of an id with several labels, the highest counts. Copies of
    a text count as one text, toxic if at least half of them are. Without labelled texts every score
    is 0.5 or below.
    """
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("labelled")).agg(F.max(label).cast("int").alias("toxic"))
    rows = labels.count()
    # At most about ``texts`` rows of two numbers.
    part = F.broadcast(labels.where(share_by_hash(F.col("labelled"), texts / max(1, rows))))
    chosen = docs.select(F.col(key).alias("labelled"), F.col(text).alias("text")).join(part, "labelled")
    training = cut_lineage(chosen.groupBy("text").agg(F.round(F.avg("toxic")).cast("int").alias("toxic")))
    sizes = {r[0]: r[1] for r in training.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = (
        training.mapInPandas(count_terms, "term string, toxic int, context long")
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - F.col("toxic")).alias("in_clean"),
            F.count_distinct(F.when(F.col("toxic") == 1, F.col("context"))).alias("contexts"),
        )
        .withColumn("odds", (F.col("in_toxic") + 0.5) / (toxic + 1) / ((F.col("in_clean") + 0.5) / (clean + 1)))
        .where((F.col("contexts") >= LEAST_CONTEXTS) & (F.col("odds") >= LEAST_ODDS))
    )
    kept = [r.term for r in counted.orderBy(F.desc("odds"), "term").collect()]
    voters = Voters({term: i for i, term in enumerate(kept)})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [voters.features(t) for t in batch["text"]]})

    seen = training.mapInPandas(find, "toxic int, found array<int>").toPandas()
    features = [np.asarray(f, np.int64) for f in seen["found"]]
    if not features:
        return ToxicityModel(voters, np.zeros(voters.size), 0.0)
    posterior = label_model(voters.votes(features), seen["toxic"].to_numpy())
    # Every feature is learned alone as well: in texts with many, no single one would need weight.
    alone = np.concatenate(features)[:, None]
    repeated = np.repeat(posterior, [len(f) for f in features])
    importance = np.repeat([1.0, ALONE], [len(features), len(alone)])
    return ToxicityModel(voters, *train_linear([*features, *alone], np.concatenate([posterior, repeated]), importance, voters.size))


def with_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``: the probability from 0 to 1 that a text is toxic.

    A null text scores like an empty one. No row moves between tasks.
    Any column called ``into`` before is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(into, score(F.col(text)))


def query_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    tested = held_out(folds=3, fold=1)
    model = train_toxicity(docs, read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~tested))
    scored = with_toxicity(docs, model, into="score")
    return scored.select("doc_id", tested.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
