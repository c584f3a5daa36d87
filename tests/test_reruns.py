"""Jobs that store tables, run more than once."""

import os

import pytest
from pyspark.sql import functions as F

from assetlens.functions.numbers import number
from assetlens.functions.replies import json_array_items, json_field
from assetlens.plans import classification, recommendations as rec
from assetlens.session import table_path
from assetlens.sources.tables import read_single_csv, read_table, rewrite_clustered, replace_groups, write_single_csv
from tests.conftest import data_dir
from tests.oracle import assert_same

TABLES = ("risk_feature_snapshot", "company_metrics", "llm_audit_log", "recommendations", "recommendation_assets")


def rows_by_company(spark, store):
    out = {}
    for name in TABLES:
        table = spark.read.parquet(table_path(spark, name, store))
        out[name] = {r.company_id: (r["count"], r.h) for r in table.groupBy("company_id").agg(F.count("*").alias("count"), F.sum(F.xxhash64(*sorted(table.columns)).cast("decimal(38,0)")).alias("h")).collect()}
    return out


def test_filtered_rerun_touches_only_its_company(spark, fresh_store):
    root = data_dir("sf0.001")
    assets, replies = read_table(spark, root, "assets"), read_table(spark, root, "recommendation_replies")
    rec.run_asset_intelligence(spark, assets, replies, fresh_store)
    before = rows_by_company(spark, fresh_store)
    company = sorted(before["recommendation_assets"])[0]
    rec.run_asset_intelligence(spark, assets, replies, fresh_store, company_filter=company)
    assert rows_by_company(spark, fresh_store) == before
    # Made-up failures: the company's calls now give nothing, so its recommendations go.
    failed = replies.withColumn("reply_text", F.lit(None).cast("string"))
    rec.run_asset_intelligence(spark, assets, failed, fresh_store, company_filter=company)
    after = rows_by_company(spark, fresh_store)
    for name in TABLES:
        gone = name in ("recommendations", "recommendation_assets")
        assert (company in after[name]) != gone
        assert {c: v for c, v in after[name].items() if c != company} == {c: v for c, v in before[name].items() if c != company}
    assert after["llm_audit_log"][company][0] == before["llm_audit_log"][company][0]


def test_emptied_dates_leave_the_table(spark, fresh_store):
    path, schema = f"{fresh_store}/t", "k string, v int, day date"
    day = lambda n: F.lit(f"2026-01-0{n}").cast("date")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    for n in (1, 2):
        replace_groups(rows.withColumn("day", day(n)), path, spark.range(1).select(day(n).alias("day")), ["day"])
    replace_groups(spark.createDataFrame([], schema), path, spark.range(1).select(day(1).alias("day")), ["day"])
    assert [str(r.day) for r in spark.read.parquet(path).select("day").distinct().collect()] == ["2026-01-02"]


def test_clustered_rewrite_keeps_later_dates_readable(spark, fresh_store):
    path = f"{fresh_store}/t"
    write = lambda day, n: spark.range(n).withColumn("day", F.lit(day).cast("date")).write.mode("append").partitionBy("day").parquet(path)
    write("2026-01-01", 10)
    assert rewrite_clustered(spark, path, ["id"], ["day"]) == (10, 10)
    write("2026-01-02", 5)
    assert spark.read.parquet(path).count() == 15


ITEM = '{"title": "t", "recommendation_text": "", "action_label": "", "priority": "LOW", "category": "EOL", "metric_value": 1, "metric_unit": "", "metric_label": "", "filter_definition": {"filters": [{"field": "eol_risk_band", "operator": "=", "value": "EXPIRED"}]}}'


def test_dry_run_asks_and_writes_nothing(spark, fresh_store):
    def complete(system_prompt, user_prompt):
        raise AssertionError("asked")

    assets = read_table(spark, data_dir("sf0.001"), "assets")
    counts = rec.run_with_model(spark, assets, fresh_store, complete, dry_run=True)
    assert {r.metric: r.value > 0 for r in counts.collect()} == {"assets_processed": True, "companies": True, "recommendations": False, "drilldown_rows": False}
    assert not os.path.exists(os.path.join(fresh_store, "tables"))


def test_failed_calls_are_logged_without_prompts(spark):
    row = ("c", "CEO", "2026-06-30", 1, None, "down", 1, 1, 1, "m", "system", "user")
    names = "company_id string, persona_code string, run_date string, attempt int, reply_text string, error_message string, tokens_input int, tokens_output int, latency_ms int, model_version string, system_prompt string, user_prompt string"
    logged = rec.llm_audit_log(spark.createDataFrame([row], names)).first()
    assert (logged.raw_llm_response, logged.system_prompt, logged.user_prompt, logged.error_message) == ("", "", "", "down")


def test_each_classification_run_returns_its_own_names(spark, fresh_store):
    def complete(system_prompt, user_prompt):
        # A made-up model for the test: an answer that names nothing.
        return "[]"

    for names in (["Old A", "Old B"], ["New C", "New D"]):
        asked = spark.createDataFrame([(n,) for n in names], "license_name string")
        found = classification.classify_with_model(spark, asked, complete, fresh_store)
        assert sorted(r.license_name for r in found.collect()) == names


def test_csv_gives_back_the_same_text(spark, fresh_store):
    texts = [" outer ", 'say "hi"', "back\\slash", 'end\\"', "two\nlines", "", None, "a,b", "'", "\t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    write_single_csv(rows, f"{fresh_store}/csv", ["n"])
    assert [r.t for r in read_single_csv(spark, f"{fresh_store}/csv", "n int, t string").orderBy("n").collect()] == texts


def test_only_numbers_are_numbers(spark):
    texts = ["30d", "1f", "NaN", "Infinity", "", " ", "0x1", "45.7", " -3 ", "+.5", "1e3", "2."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None] * 7 + [45.7, -3.0, 0.5, 1000.0, 2.0]


@pytest.mark.parametrize(
    ("reply", "unwrap", "count"),
    [
        ('[{"a": 1, "a": 2}, {"b": 3}]', False, 2),
        ('{"note": "[see below", "results": [{"a": 1}]}', True, 1),
        ('{"note": "[1, 2]", "results": [{"a": 1}]}', True, 1),
        ('[{"a": 1}', False, None),
        ('[{"a": 1, "a": 2}] and more [1]', False, None),
        ("[]", False, 0),
    ],
)
def test_replies_are_read_by_json_type(spark, reply, unwrap, count):
    items = spark.createDataFrame([(reply,)], "t string").select(json_array_items(F.col("t"), unwrap).alias("i")).first().i
    assert (None if items is None else len(items)) == count
    if count:
        first = spark.createDataFrame([(items[0],)], "t string").select(json_field(F.col("t"), "a", "double")).first()[0]
        assert first in (1.0, 2.0)


def test_model_call_report_matches_reference_sql(spark):
    assert_same(rec.query_model_call_report(spark, data_dir()), rec.MODEL_CALL_REPORT_SQL, data_dir())
