"""Mixing sources: targets, exact budgets and reruns, against a plain reading of the rules."""

import pytest
from pyspark.sql import functions as F

from assetlens.llm import mixing
from assetlens.sources.tables import read_table
from tests.conftest import data_dir


def targets_by_rule(sizes: dict, weights: dict, total: float, epochs: int) -> dict:
    """Share ``total`` by weight; stop a source at its limit and share the excess again."""
    stopped = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in stopped}
        left = total - sum(stopped.values())
        given = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = {s: epochs * sizes[s] for s in given if given[s] > epochs * sizes[s]}
        if not above:
            return given | stopped
        stopped |= above


@pytest.fixture(scope="module")
def mixed_rows(spark):
    """Made-up texts: one large source, a tiny one, a null one, repeated rows and odd texts."""
    rows = [(i, "big", "w " * (i % 90)) for i in range(600)]
    rows += [(1000 + i, "small", "one\ttwo\x0bthree") for i in range(4)] + [(2000, "tiny", "x")]
    rows += [(3000 + i, None, "a b\n c\x85d ") for i in range(50)] + [(None, None, "a b")] * 3
    rows += [(4000, "Ünknown", None), (4001, "Ünknown", ""), (4002, "mid", "v " * 3000), (5, "big", "w " * 5), (5, "big", "w " * 5)]
    return spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, source string, text string, TAKEN int")


def test_word_count(spark):
    texts = [None, "", " \n", "a", " a  b\t", "é\x0bü\x0c\r\x85 x", "a\x1cb"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text"))).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 1, 2, 4, 1]


def test_sources_give_their_exact_budget(spark, mixed_rows):
    mixed = mixing.with_mix(mixed_rows, mixing.repeating_weights(mixed_rows))
    assert mixed.columns == [*mixed_rows.columns, "mix"]
    rows = mixed.collect()
    assert len(rows) == mixed_rows.count()
    names = ["big", "mid", "small", "tiny", "Ünknown", None]
    sizes = {s: sum(r.mix["size"] for r in rows if r.source == s) for s in names}
    weights = dict(zip(names, [3, 1, 2, 3, 1, 2]))
    expected = targets_by_rule(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for name in names:
        own = [r.mix for r in rows if r.source == name]
        assert {m["source_size"] for m in own} == {sizes[name]}
        assert own[0]["target"] == pytest.approx(expected[name])
        assert abs(sum(m["taken"] for m in own) - int(own[0]["target"])) <= 1
        passes = int(own[0]["target"]) // max(1, sizes[name])
        partial = [m for m in own if m["taken"] not in (passes * m["size"], (passes + 1) * m["size"])]
        assert len(partial) <= 3
        assert all(passes * m["size"] <= m["taken"] <= 2 * m["size"] for m in own)


def test_reruns_agree_and_seeds_differ(spark, mixed_rows):
    weights = mixing.repeating_weights(mixed_rows)
    taken = lambda docs, seed: sorted(map(str, mixing.with_mix(docs, weights, seed=seed).select("doc_id", "mix.taken").collect()))
    assert taken(mixed_rows, 0) == taken(mixed_rows.repartition(7, "text"), 0) != taken(mixed_rows, 1)


def test_empty_tables_and_missing_weights(spark, mixed_rows):
    weights = mixing.repeating_weights(mixed_rows)
    assert mixing.with_mix(mixed_rows.where("false"), weights).count() == 0
    only = mixing.with_mix(mixed_rows, weights.where("source = 'big'"), mix_share=99)
    assert only.where("source <> 'big' AND mix.taken > 0").count() == 0
    size, taken = only.where("source = 'big'").agg(F.first("mix.source_size"), F.sum("mix.taken")).first()
    assert taken == 2 * size


def test_whole_table_is_mixed(spark):
    root = data_dir("odd")
    mix = mixing.query_source_mix(spark, root)
    sums = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.col("taken") - 2 * F.col("size")).alias("over"))
    rows = sums.collect()
    assert mix.count() == read_table(spark, root, "documents").count()
    assert all(abs(r.taken - int(r.target)) <= 2 and r.over <= 0 for r in rows)
