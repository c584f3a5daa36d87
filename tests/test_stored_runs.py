from assetlens.plans import recommendations as rec
from assetlens.plans.assets import load_assets
from tests.conftest import data_dir


def test_snapshot_upsert_replaces_only_its_date(spark, fresh_store):
    assets = load_assets(spark, data_dir("sf0.01"))
    path = f"{fresh_store}/snapshot"
    first = rec.feature_snapshot_upsert(spark, assets, path, "2026-06-29").count()
    rec.feature_snapshot_upsert(spark, assets, path, "2026-06-30")
    again = rec.feature_snapshot_upsert(spark, assets, path, "2026-06-30").count()
    stored = spark.read.parquet(path)
    per_day = {r.computed_date.isoformat(): r["count"] for r in stored.groupBy("computed_date").count().collect()}
    assert per_day == {"2026-06-29": first, "2026-06-30": again} and first == again


def test_model_run_failures_are_rows_and_retried(spark, fresh_store):
    assets = load_assets(spark, data_dir("sf0.001"))

    def broken(system_prompt, user_prompt):
        raise TimeoutError("model did not answer")

    stored = rec.recommendation_llm_run(spark, assets, fresh_store, broken, attempts=2, backoff_seconds=0)
    rows = stored.collect()
    assert rows and all(r.reply_text is None and "TimeoutError" in r.error_message for r in rows)
    # Every call is a row: both attempts of each prompt.
    assert [r.attempt for r in rows].count(1) == [r.attempt for r in rows].count(2) == len({r.prompt_hash for r in rows}) == len(rows) / 2
