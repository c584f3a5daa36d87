import pytest

from assetlens.plans import health
from tests.conftest import data_dir
from tests.oracle import assert_same

NAMES = [
    "asset_health_features", "global_percentile_ranks", "asset_bucket_rows", "bucket_summary",
    "bucket_samples", "bucket_linkback", "company_summary", "company_risk_tier", "multi_bucket_assets",
    "bottom_n_assets", "bucket_worklist", "urgency_buckets",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    job = getattr(health, f"query_{name}")
    sql = getattr(health, f"{name.upper()}_SQL")
    assert_same(job(spark, root), sql, root)


def test_health_run_writes_tables_and_reruns(spark, fresh_store):
    root = data_dir("sf0.001")
    first = health.run_asset_health(spark, root, store=fresh_store).collect()
    second = health.run_asset_health(spark, root, store=fresh_store).collect()
    assert sorted(first) == sorted(second)
    narr = spark.read.parquet(f"{fresh_store}/tables/bucket_summary")
    assert narr.where("narrative IS NULL").count() == 0
    linked = spark.read.parquet(f"{fresh_store}/tables/bucket_linkback")
    rows = spark.read.parquet(f"{fresh_store}/tables/asset_bucket_rows")
    assert linked.count() == rows.count()
    labels = ["company_id", "serial_number", "eol_urgency", "eosa_urgency", "eos_urgency", "contract_urgency"]
    stored = spark.read.parquet(f"{fresh_store}/tables/asset_health_features").select(*labels)
    assert sorted(map(str, stored.collect())) == sorted(map(str, health.query_urgency_buckets(spark, root).select(*labels).collect()))


def test_narratives_use_the_model_and_fall_back_on_failure(spark):
    root = data_dir("sf0.001")
    rows = health.query_asset_bucket_rows(spark, root)
    summary, samples = health.bucket_summary(rows), health.bucket_samples(rows)

    def flaky(system, user):
        if "EOL_" in user:
            raise RuntimeError("model unavailable")
        return "  Plan the refresh now.  "

    out = {r.bucket_code: r for r in health.bucket_narratives(summary, samples, flaky).collect()}
    assert out
    for code, r in out.items():
        if code.startswith("EOL_"):
            assert not r.model_written and "Narrative unavailable" in r.narrative
        else:
            assert r.model_written and r.narrative == "Plan the refresh now."
