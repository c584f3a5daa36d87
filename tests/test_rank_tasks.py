"""How many tasks share the ranking of a large table."""

from pyspark.sql import functions as F

from assetlens.operators.ranks import RankSpec, with_percent_ranks


def test_ranks_deal_large_tables_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("assetlens.operators.ranks.WINDOW_TASK_ROWS", 50)
    rows = spark.range(1000).select((F.col("id") % 100).alias("company"), F.col("id").alias("value"))
    ranked = with_percent_ranks(rows, [RankSpec("value", "rank", ["company"])])
    assert ranked.rdd.getNumPartitions() == 20
    assert {r.rank for r in ranked.where("company = 7").collect()} == {i / 9 for i in range(10)}
