import pytest
from pyspark.sql import functions as F

from assetlens.operators.neighbours import with_running_sums
from assetlens.plans import lookup
from tests.conftest import data_dir
from tests.oracle import assert_same

NAMES = ["ci_request_dedup", "ci_health_resolve", "ci_health_lookup_run", "ci_answer_recheck"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same(getattr(lookup, f"query_{name}")(spark, root), getattr(lookup, f"{name.upper()}_SQL"), root)


def test_all_five_outcomes(spark):
    scores = spark.createDataFrame(
        [
            ("A", "Inactive", 50.0, "p0", 1),
            ("B", "active", None, "p1", 2),
            ("B", "ACTIVE", float("nan"), "p2", 3),
            ("C", "Active", 70.0, None, 4),
            ("D", "ACTIVE", 40.0, None, 5),
            ("D", "Active", 60.0, "later", 7),
            ("D", "Active", 80.0, "first", 6),
            ("D", " Active", 10.0, "padded is not active", 8),
        ],
        "ContractCI_ConfigurationItemCode string, ContractStatusFlag string, Health_Score double, action_plan string, record_seq long",
    )
    requests = spark.createDataFrame(
        [(1, 0, "A"), (1, 1, "B"), (1, 2, "C"), (1, 3, "D"), (1, 4, "Z"), (1, 5, "D"), (1, 6, None), (2, 0, None)],
        "request_id long, request_pos int, ci_code string",
    )
    got = {(r.request_id, r.ci_id): r for r in lookup.ci_health_lookup(requests, scores).collect()}
    assert got[(1, "A")].status == "Inactive" and got[(1, "A")].score_status == "not_available"
    assert got[(1, "B")].status == "Active" and got[(1, "B")].score_status == "not_available_score"
    c = got[(1, "C")]
    assert (c.health_score, c.action_plan, c.total_active_records) == (70.0, None, None)
    d = got[(1, "D")]
    assert (d.health_score, d.action_plan, d.total_active_records, d.request_pos) == (60.0, "first", 3, 3)
    assert got[(1, "Z")].status == "not_available"
    assert got[(2, None)].status == "INVALID_REQUEST"
    assert len(got) == 6


def test_lookups_leave_bucketed_scores_in_place(spark, fresh_store):
    root = data_dir("sf0.01")
    requests, scores = lookup._requests(spark, root), lookup._scores(spark, root)
    stored = lookup.store_scores(scores, "stored_scores", f"{fresh_store}/scores", 8)
    plan = lookup.ci_health_resolve(stored)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    columns = ["request_id", "ci_id", "status", "score_status", "health_score", "total_active_records"]
    answers = lambda s: sorted(map(str, lookup.ci_health_lookup(requests, s).select(*columns).withColumn("health_score", F.round("health_score", 6)).collect()))
    assert answers(stored) == answers(scores)


def test_running_counts_cross_ranges(spark):
    rows = spark.range(300).select((F.col("id") % 3).alias("k"), F.floor(F.col("id") / 6).alias("t"), F.lit(1).alias("n"))
    found = with_running_sums(rows, ["k"], "t", ["n"], num_ranges=13).distinct().collect()
    assert {(r.k, r.t): r.n for r in found} == {(k, t): 2 * (t + 1) for k in range(3) for t in range(50)} and len(found) == 150
