"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from assetlens.llm import ranked_search
from assetlens.sources.tables import read_table
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def ranked_by_rule(docs, items, best=20):
    """(item_id, rank, doc_id, score) of the best documents, from every document's whole score."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    counts = [(doc, c, c.total()) for doc, c in counts if c]
    n_docs, total = len(counts), sum(n for _, _, n in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc, c, n in counts:
            m = 75 + 25 * n * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text)
                if t in c
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item_id, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:best])]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def searched():
    """Made-up texts over few words, with copies, long documents and odd rows."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(90)] + ["É", "Über", "漢字", "a-b", "[x]^_`", "2nd"]
    draw = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, draw(rng.choice([3, 20, 200]))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(7, docs[7][1]), (None, docs[7][1]), (2**60 + 1, draw(30)), (2000, None), (2001, ""), (2002, "-- !")]
    items = [("a", docs[7][1]), ("b", draw(6)), ("b", draw(6)), ("long", " ".join(words)), (None, "w1"), ("none", None), ("other", "zzz")]
    return docs, items


@pytest.mark.parametrize("pass_chars", [1_000_000, 60])
def test_best_documents_match_exhaustive_scoring(spark, searched, pass_chars):
    docs, items = searched
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    searches = spark.createDataFrame(items, "item_id string, text string")
    found = ranked_search.best_documents(frame, searches, pass_chars=pass_chars)
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranked_by_rule(docs, items)


def test_small_blocks_rank_alike(searched):
    docs, items = searched
    vocabulary = {t.encode(): i for i, t in enumerate(sorted({t for _, text in docs for t in terms(text)}))}
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 30, 500)
    drawn = [rng.choice(len(vocabulary), n, replace=False) for n in sizes]
    search, weights = np.arange(0, len(vocabulary), 2), rng.integers(1, 9000, (len(vocabulary) + 1) // 2)
    values = np.zeros(len(vocabulary), np.int64)
    values[search] = weights
    lengths = rng.integers(80, 400, 500)
    counts = [rng.integers(1, 5, n) for n in sizes]
    ranking = ranked_search.Ranking(20)
    for part in np.array_split(np.arange(500), 7):
        block = ranked_search.Block(part, lengths[part], sizes[part], np.concatenate([drawn[i] for i in part]), np.concatenate([counts[i] for i in part]))
        block.rank(ranking, search, weights, values)
    whole = [(-int((values[drawn[i]] * (10**9 * counts[i] // (1000 * counts[i] + 12 * lengths[i]))).sum()), i) for i in range(500)]
    assert list(zip((-ranking.scores).tolist(), ranking.docs.tolist())) == sorted(whole)[:20]


def test_empty_tables(spark, searched):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    searches = spark.createDataFrame([("x", "b")], "item_id string, text string")
    assert ranked_search.best_documents(docs.where("false"), searches).count() == 0
    assert ranked_search.best_documents(docs, searches.where("false")).count() == 0
    assert len(ranked_search.best_documents(docs, searches).collect()) == 1


def test_whole_tables(spark):
    root = data_dir("odd")
    docs = [tuple(r) for r in read_table(spark, root, "documents", ["doc_id", "text"]).collect()]
    items = [tuple(r) for r in read_table(spark, root, "benchmark", ["item_id", "text"]).collect()]
    assert sorted((tuple(r) for r in ranked_search.query_ranked_search(spark, root).collect()), key=str) == ranked_by_rule(docs, items)
