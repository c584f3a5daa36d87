import csv
import glob
import json
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from assetlens.plans import intelligence, recommendations as rec
from assetlens.plans.assets import load_assets
from assetlens.plans.intelligence import risk_feature_snapshot
from tests.conftest import data_dir

KEYS = ["title", "recommendation_text", "action_label", "priority", "category",
        "metric_value", "metric_unit", "metric_label", "filter_definition"]
SORT = {"EOL": "eol_days_remaining", "EOS": "eos_days_remaining", "EOS_SUPPORT": "eos_support_days_remaining",
        "CONTRACT": "contract_days_remaining", "ENERGY": "estimated_energy_use_kwh", "CO2": "carbon_usage_kg",
        "COMPOSITE": "eol_days_remaining"}


def _items(text):
    if text is None:
        return None
    clean = re.sub(r"```[A-Za-z0-9_+\-]*", "", text).strip()
    try:
        root = json.loads(clean)
    except ValueError:
        return None
    return root if isinstance(root, list) else None


def _latest(root):
    pdf = pd.read_parquet(f"{root}/recommendation_replies.parquet")
    pdf["run_date"] = pd.to_datetime(pdf["run_date"]).dt.date
    return pdf.sort_values("attempt").groupby(["company_id", "persona_code", "run_date"]).tail(1)


def python_validated(root):
    out = {}
    for r in _latest(root).itertuples(index=False):
        items = _items(r.reply_text)
        for pos, item in enumerate(items or []):
            if not isinstance(item, dict) or any(k not in item for k in KEYS):
                continue
            mv = item["metric_value"]
            if mv is None or (isinstance(mv, str) and mv.strip() == ""):
                metric = 0.0
            elif isinstance(mv, bool):
                continue
            elif isinstance(mv, (int, float)):
                metric = float(mv)
            elif isinstance(mv, str):
                try:
                    metric = float(mv)
                except ValueError:
                    continue
            else:
                continue
            pr = str(item["priority"]).upper() if item["priority"] is not None else None
            cat = str(item["category"]).upper() if item["category"] is not None else None
            cat = cat if cat in SORT else "COMPOSITE"
            fd = item["filter_definition"]
            if isinstance(fd, str):
                try:
                    fd = json.loads(fd)
                except ValueError:
                    pass
            title = item["title"]
            out[(r.company_id, r.persona_code, r.run_date, pos)] = dict(
                priority=pr if pr in ("CRITICAL", "HIGH", "MEDIUM", "LOW") else "MEDIUM",
                category=cat, metric_value=metric, sort_metric_col=SORT[cat],
                title=None if title is None else str(title)[:80], filter_definition=fd,
            )
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_responses_match_python(spark, scale):
    root = data_dir(scale)
    got = rec.query_recommendation_responses(spark, root).toPandas()
    expected_items, expected_failures = 0, 0
    for r in _latest(root).itertuples(index=False):
        items = _items(r.reply_text)
        if items is None:
            expected_failures += 1
        else:
            expected_items += len(items)
    assert int(got["parse_ok"].sum()) == expected_items
    assert int((~got["parse_ok"]).sum()) == expected_failures
    assert got.loc[~got["parse_ok"], "error_message"].notna().all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_matches_python(spark, scale):
    root = data_dir(scale)
    expected = python_validated(root)
    got = rec.query_recommendation_validate(spark, root).toPandas()
    assert len(got) == len(expected)
    assert got["recommendation_id"].is_unique
    for r in got.itertuples(index=False):
        e = expected[(r.company_id, r.persona_code, r.computed_date, r.item_pos)]
        assert (r.priority, r.category, r.sort_metric_col, r.title, r.status) == (
            e["priority"], e["category"], e["sort_metric_col"], e["title"], "ACTIVE")
        assert math.isclose(r.metric_value, e["metric_value"])
        assert json.loads(r.filter_definition) == e["filter_definition"]


NUMERIC = ["eol_days_remaining", "eos_days_remaining", "eos_support_days_remaining", "contract_days_remaining",
           "estimated_energy_use_kwh", "carbon_usage_kg"]
TEXT = ["eol_risk_band", "eos_risk_band", "eos_support_risk_band", "contract_risk_band"]
FLAGS = ["energy_high_risk_flag", "co2_high_risk_flag", "missing_date_flag"]
OPS = {"<": lambda a, b: a < b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b,
       "=": lambda a, b: a == b, "!=": lambda a, b: a != b}


def _null(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA


def python_match(row, conditions):
    if not isinstance(conditions, list) or not conditions:
        return False
    for c in conditions:
        if not isinstance(c, dict):
            continue
        field, op, value = c.get("field"), c.get("operator"), c.get("value")
        if field not in NUMERIC + TEXT + FLAGS or (op not in OPS and op not in ("IS NULL", "IS NOT NULL")):
            continue
        v = row[field]
        if op == "IS NULL":
            ok = _null(v)
        elif op == "IS NOT NULL":
            ok = not _null(v)
        else:
            text = None if value is None else (json.dumps(value) if isinstance(value, (dict, list)) else
                                               ("true" if value is True else "false" if value is False else str(value)))
            if field in NUMERIC:
                try:
                    target = float(text.strip()) if text is not None else None
                except ValueError:
                    target = None
                left = None if _null(v) else float(v)
            elif field in TEXT:
                target, left = text, (None if _null(v) else v)
            else:
                t = None if text is None else text.strip().lower()
                target = True if t in ("true", "1") else False if t in ("false", "0") else None
                left = None if _null(v) else bool(v)
            ok = left is not None and target is not None and OPS[op](left, target)
        if not ok:
            return False
    return True


def test_recommendation_assets_match_python(spark):
    root = data_dir("sf0.01")
    recs = rec.query_recommendation_validate(spark, root).toPandas()
    snap = intelligence.risk_feature_snapshot(load_assets(spark, root), keep_all_columns=True).toPandas()
    expected = {}
    by_company = dict(tuple(snap.groupby("company_id")))
    for r in recs.itertuples(index=False):
        conds = json.loads(r.filter_definition) if r.filter_definition else None
        conds = conds.get("filters") if isinstance(conds, dict) else None
        rows = by_company.get(r.company_id)
        if rows is None:
            continue
        hits = [(None if _null(x[r.sort_metric_col]) else float(x[r.sort_metric_col]), x["serial_number"])
                for x in rows.to_dict("records") if python_match(x, conds)]
        hits.sort(key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0.0, t[1]))
        if hits:
            expected[r.recommendation_id] = hits
    linked = rec.query_recommendation_assets(spark, root).toPandas()
    assert linked["rec_asset_id"].is_unique
    got = {}
    for rid, group in linked.groupby("recommendation_id"):
        group = group.sort_values("sort_rank")
        assert list(group["sort_rank"]) == list(range(len(group)))
        got[rid] = [(None if _null(m) else m, s) for m, s in zip(group["metric_value"], group["serial_number"])]
    assert got.keys() == expected.keys()
    for rid in expected:
        assert got[rid] == expected[rid]


def test_rule_edge_cases(spark):
    snapshot = spark.createDataFrame(
        [("C", "S1", 10, "HIGH", True, None), ("C", "S2", -5, "EXPIRED", False, 3.5), ("C", "S3", None, "NA", None, 1.0)],
        "company_id string, serial_number string, eol_days_remaining int, eol_risk_band string, "
        "energy_high_risk_flag boolean, carbon_usage_kg double",
    )

    def serials(definition):
        return sorted(r.serial_number for r in rec.asset_rule_filter(snapshot, "C", definition).collect())

    assert serials('{"filters": []}') == []
    assert serials("{}") == []
    assert serials('{"filters": [{"field": "owner", "operator": "=", "value": "x"}]}') == ["S1", "S2", "S3"]
    assert serials('{"filters": [{"field": "eol_days_remaining", "operator": "<", "value": "20"}]}') == ["S1", "S2"]
    assert serials('{"filters": [{"field": "eol_days_remaining", "operator": "<", "value": "soon"}]}') == []
    assert serials('{"filters": [{"field": "eol_days_remaining", "operator": "is null", "value": null}]}') == ["S1", "S2", "S3"]
    assert serials('{"filters": [{"field": "eol_days_remaining", "operator": "IS NULL", "value": null}]}') == ["S3"]
    assert serials('{"filters": [{"field": "energy_high_risk_flag", "operator": "=", "value": "1"}]}') == ["S1"]
    assert serials('{"filters": [{"field": "energy_high_risk_flag", "operator": "!=", "value": "true"}]}') == ["S2"]
    assert serials('{"filters": [{"field": "eol_risk_band", "operator": "!=", "value": "NA"}, '
                   '{"field": "carbon_usage_kg", "operator": ">=", "value": 3}]}') == ["S2"]
    skipped = rec.asset_rule_filter(snapshot, "C", '{"filters": [{"field": "x", "operator": "=", "value": 1}, '
                                                   '{"field": "eol_days_remaining", "operator": "LIKE", "value": 1}]}')
    assert {r.skipped_conditions for r in skipped.collect()} == {2}


def test_drilldown_page_and_csv(spark):
    root = data_dir("sf0.01")
    linked = rec.query_recommendation_assets(spark, root).cache()
    rid = linked.groupBy("recommendation_id").count().orderBy(F.desc("count"), "recommendation_id").first()[0]
    all_rows = linked.where(F.col("recommendation_id") == rid).orderBy("sort_rank").toPandas()
    page2 = rec.drilldown_page(linked, rid, page=2, page_size=7).toPandas()
    assert list(page2["sort_rank"]) == list(all_rows["sort_rank"][7:14])
    needle = all_rows["serial_number"].iloc[0][:5]
    searched = rec.drilldown_page(linked, rid, page=1, page_size=1000, search=needle).toPandas()
    mask = all_rows["serial_number"].str.contains(needle, regex=False) | all_rows["asset_name"].str.contains(needle, regex=False)
    assert list(searched["sort_rank"]) == list(all_rows.loc[mask, "sort_rank"])
    import tempfile
    out = tempfile.mkdtemp(prefix="drill-") + "/export"
    back = rec.drilldown_csv_export(linked, rid, out).toPandas()
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["serial_number", "asset_name", "metric_value", "metric_col_name", "sort_rank"]
    assert [int(x[4]) for x in lines[1:]] == list(all_rows["sort_rank"])
    assert list(back["sort_rank"]) == list(all_rows["sort_rank"])


def test_latest_and_expire(spark):
    stored = spark.createDataFrame(
        [
            ("r1", "C", "CEO", "2026-06-29", "HIGH", "ACTIVE"),
            ("r2", "C", "CEO", "2026-06-30", "LOW", "ACTIVE"),
            ("r3", "C", "CEO", "2026-06-30", "CRITICAL", "ACTIVE"),
            ("r4", "C", "CEO", "2026-06-30", "urgent", "ACTIVE"),
            ("r5", "D", "CEO", "2026-06-29", "HIGH", "ACTIVE"),
        ],
        "recommendation_id string, company_id string, persona_code string, computed_date string, priority string, status string",
    ).withColumn("computed_date", F.col("computed_date").cast("date")).withColumn("title", F.lit("t"))
    expired = rec.expire_recommendations(stored, "2026-06-30", company_filter="C")
    status = {r.recommendation_id: r.status for r in expired.collect()}
    assert status == {"r1": "EXPIRED", "r2": "ACTIVE", "r3": "ACTIVE", "r4": "ACTIVE", "r5": "ACTIVE"}
    latest = [r.recommendation_id for r in rec.latest_recommendations(expired, "C", "CEO").collect()]
    assert latest == ["r3", "r2", "r4"]
    older = [r.recommendation_id for r in rec.latest_recommendations(expired, "C", "CEO", status="EXPIRED").collect()]
    assert older == ["r1"]


def test_audit_log_failures(spark):
    root = data_dir("odd")
    audit = rec.query_llm_audit_log(spark, root).toPandas()
    latest = _latest(root)
    assert len(audit) == len(latest)
    failed = audit[audit["raw_llm_response"] == ""]
    assert (failed["tokens_input"] == 0).all() and (failed["latency_ms"] == 0).all()
    assert (failed["error_message"].str.len() <= 2000).all()
    only = rec.llm_audit_log(spark.read.parquet(f"{root}/recommendation_replies.parquet"), failures_only=True)
    assert only.where("parsed_successfully").count() == 0


def test_intelligence_run_rerun_and_dry_run(spark, fresh_store):
    root = data_dir("sf0.01")
    raw = spark.read.parquet(f"{root}/assets.parquet")
    replies = spark.read.parquet(f"{root}/recommendation_replies.parquet")
    first = dict(rec.run_asset_intelligence(spark, raw, replies, fresh_store).collect())
    second = dict(rec.run_asset_intelligence(spark, raw, replies, fresh_store).collect())
    assert first == second and first["recommendations"] > 0 and first["drilldown_rows"] > 0
    stored = spark.read.parquet(f"{fresh_store}/tables/recommendations")
    assert stored.count() == first["recommendations"]
    assert stored.select("recommendation_id").distinct().count() == stored.count()
    snap = spark.read.parquet(f"{fresh_store}/tables/risk_feature_snapshot")
    assert snap.count() == first["assets_processed"]
    dry = dict(rec.run_asset_intelligence(spark, raw, replies, fresh_store, dry_run=True).collect())
    assert dry["recommendations"] == 0 and dry["assets_processed"] == first["assets_processed"]
    earlier = dict(rec.run_asset_intelligence(spark, raw, replies, fresh_store, run_date="2026-06-29").collect())
    assert earlier["recommendations"] > 0
    rewritten = {r.table_name: r for r in rec.clustered_rewrite(spark, fresh_store).collect()}
    assert all(r.rows_before == r.rows_after for r in rewritten.values()) and len(rewritten) == 4
    after = spark.read.parquet(f"{fresh_store}/tables/recommendations")
    assert after.count() == first["recommendations"] + earlier["recommendations"]


def test_link_paths_agree(spark, monkeypatch):
    """The shuffle join (above the broadcast bound) and the split ranking of very large
    recommendations give exactly the rows of the default plan."""
    root = data_dir("sf0.01")
    recs = rec.query_recommendation_validate(spark, root).cache()
    snapshot = intelligence.risk_feature_snapshot(load_assets(spark, root), keep_all_columns=True).drop("computed_date").cache()
    cols = ["recommendation_id", "serial_number", "asset_name", "metric_value", "sort_rank", "rec_asset_id"]
    default = rec.recommendation_assets(recs, snapshot).select(*cols)
    split = rec.recommendation_assets(recs, snapshot, hot_rows=50).select(*cols)
    monkeypatch.setattr(rec, "MAX_BROADCAST_RECOMMENDATIONS", 0)
    shuffled = rec.recommendation_assets(recs, snapshot).select(*cols)
    base = default.cache()
    assert base.count() > 0
    assert split.exceptAll(base).count() == 0 and base.exceptAll(split).count() == 0
    assert shuffled.exceptAll(base).count() == 0 and base.exceptAll(shuffled).count() == 0
    big = base.groupBy("recommendation_id").count().where("count > 50").count()
    assert big > 0


def test_each_recommendation_is_read_once(spark):
    plan = rec.query_recommendation_validate(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("jsonObjectKeys") == 1


def test_matches_of_ordinary_companies_are_not_stored_to_be_ranked(spark, monkeypatch):
    root, stored = data_dir("sf0.001"), []
    recs = rec.query_recommendation_validate(spark, root).cache()
    snapshot = risk_feature_snapshot(load_assets(spark, root), keep_all_columns=True).drop("computed_date").cache()
    monkeypatch.setattr(rec, "stored_rows", lambda df: stored.append(df.columns) or df)
    assert rec.recommendation_assets(recs, snapshot).count() > 0
    assert not any("metric_value" in columns for columns in stored)
