import pytest

from assetlens.plans.assets import load_assets
from assetlens.sources.tables import upsert_table
from tests.conftest import data_dir


def _rows(df):
    """(rows with a key sorted, values of rows without a key sorted)."""
    rows = [tuple(r) for r in df.collect()]
    return sorted(r for r in rows if r[0] is not None), sorted(r[2] for r in rows if r[0] is None)


def test_upsert_is_idempotent_and_null_keys_never_match(spark, fresh_store):
    path = f"{fresh_store}/t"
    schema = "k string, d string, v int"
    first = spark.createDataFrame([("a", "x", 1), ("b", "x", 2), (None, "x", 3)], schema)
    upsert_table(first, path, ["k"])
    change = spark.createDataFrame([("a", "x", 10), ("c", "x", 4), (None, "x", 5)], schema)
    keyed, unkeyed = _rows(upsert_table(change, path, ["k"]))
    assert keyed == [("a", "x", 10), ("b", "x", 2), ("c", "x", 4)] and unkeyed == [3, 5]
    keyed_again, unkeyed_again = _rows(upsert_table(change, path, ["k"]))
    assert keyed_again == keyed and unkeyed_again == [3, 5, 5]


def test_upsert_rejects_repeated_source_keys(spark, fresh_store):
    dupes = spark.createDataFrame([("a", "x", 1), ("a", "y", 2)], "k string, d string, v int")
    with pytest.raises(ValueError):
        upsert_table(dupes, f"{fresh_store}/t", ["k"])


def test_upsert_replaces_whole_groups(spark, fresh_store):
    path = f"{fresh_store}/recs"
    schema = "rid string, company string, day string, v int"
    upsert_table(spark.createDataFrame([("r1", "C", "d1", 1), ("r2", "C", "d1", 2), ("r3", "D", "d1", 3)], schema), path, ["rid"])
    rerun = spark.createDataFrame([("r9", "C", "d1", 9)], schema)
    keyed, unkeyed = _rows(upsert_table(rerun, path, ["rid"], replace_keys=["company", "day"]))
    assert keyed == [("r3", "D", "d1", 3), ("r9", "C", "d1", 9)] and unkeyed == []


def test_day_counts_are_read_from_their_text_once(spark):
    plan = load_assets(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 4
