"""Plan-shape checks: Python runs only where a rule needs it, and scans read only needed columns."""

import re

import pytest

from assetlens.plans import assets, classification, health, insights, intelligence, lookup, recommendations, transfers
from tests.conftest import data_dir

PYTHON_NODES = re.compile(r"MapInPandas|FlatMapGroupsInPandas|ArrowEvalPython|BatchEvalPython|PythonUDF")

JVM_ONLY = [
    (intelligence, "risk_bands"), (intelligence, "company_percentile_ranks"), (intelligence, "company_metrics"),
    (intelligence, "company_risk_percentages"), (intelligence, "urgent_eol_assets"), (intelligence, "persona_prompts"),
    (health, "asset_health_features"), (health, "global_percentile_ranks"), (health, "asset_bucket_rows"),
    (health, "bucket_samples"), (health, "company_risk_tier"), (health, "bottom_n_assets"),
    (lookup, "ci_health_lookup_run"), (insights, "fleet_insights_report"), (insights, "refresh_savings"),
    (classification, "unclassified_licenses"), (classification, "license_keyword_classify"),
    (classification, "classification_responses"), (classification, "promote_reviews"),
    (classification, "enrich_inventory_tiers"), (transfers, "inventory_validate"), (transfers, "license_balance"),
    (recommendations, "recommendation_responses"), (recommendations, "recommendation_validate"),
    (recommendations, "llm_audit_log"), (assets, "asset_feed_ingest"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JVM_ONLY, ids=[n for _, n in JVM_ONLY])
def test_no_python_stage(spark, module, name):
    df = getattr(module, f"query_{name}")(spark, data_dir("sf0.001"))
    assert not PYTHON_NODES.search(_plan(df))


def test_allocation_is_the_only_python_stage_of_transfers(spark):
    plan = _plan(transfers.license_transfers(transfers._prepared(spark, data_dir("sf0.001"))))
    assert set(PYTHON_NODES.findall(plan)) <= {"FlatMapGroupsInPandas"}


def test_scans_prune_columns_and_push_filters(spark):
    plan = _plan(insights.query_vendor_concentration(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert "model_id:bigint" in schemas
    assert not any("life_score" in s or "assigned_user" in s for s in schemas)
    plan = _plan(insights.query_expiring_serials(spark, data_dir("sf0.001")))
    assert "EqualTo(country," in plan
