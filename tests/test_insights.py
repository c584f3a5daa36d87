import pytest

from assetlens.plans import insights
from tests.conftest import data_dir
from tests.oracle import assert_same

NAMES = [
    "fleet_model_join", "expiring_soon", "obsolescence_rate", "life_score_by_region", "fleet_age_profile",
    "software_risk", "total_carbon", "emission_hotspots", "top_polluting_model", "refresh_savings",
    "ghost_assets", "duplicate_serials", "geographic_density", "replacement_forecast",
    "fleet_refresh_plan", "vendor_concentration", "fleet_kpis", "eol_by_year", "expiring_serials", "fleet_insights_report",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    job = getattr(insights, f"query_{name}")
    sql = getattr(insights, f"{name.upper()}_SQL")
    assert_same(job(spark, root), sql, root)


def test_whole_years_counts_completed_anniversaries(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("2020-07-01", 6), ("2020-07-02", 5), ("2024-02-29", 2), ("2026-07-01", 0), (None, None)],
        "install string, expected int",
    ).select(F.col("install").cast("date").alias("d"), "expected")
    got = df.select(insights.whole_years(F.col("d"), F.lit("2026-07-01").cast("date")).alias("y"), "expected")
    assert all(r.y == r.expected for r in got.collect())


def test_refresh_follows_long_chains_and_cycles(spark):
    old, new = "2020-01-01", "2030-01-01"
    # Made-up models: a chain of 150 old ones to model 150, a cycle, a dead end and a missing successor.
    models = [(i, old if i % 7 else None, float(i), i + 1) for i in range(150)] + [(150, new, 10.0, 0)]
    models += [(200, old, 1.0, 201), (201, old, 1.0, 202), (202, None, 1.0, 201), (300, old, 1.0, None), (301, old, None, 999), (302, old, None, 150)]
    models = spark.createDataFrame(models, "model_id long, eol_date string, co2_kg_per_year double, successor_model_id long")
    models = models.withColumn("eol_date", models.eol_date.cast("date"))
    fleet = spark.createDataFrame([("s", i) for i in (1, 1, 7, 149, 150, 200, 201, 300, 301, 302)] + [(None, 1)], "site string, model_id long")
    rows = insights.fleet_refresh_plan(fleet, models).collect()
    found = {(r.site, r.model_id): (r.units, r.outcome, r.target_model_id, r.hops, r.co2_change_kg) for r in rows}
    assert found == {
        ("s", 1): (2, "FOUND", 150, 149, 18.0), (None, 1): (1, "FOUND", 150, 149, 9.0), ("s", 149): (1, "FOUND", 150, 1, -139.0),
        ("s", 200): (1, "CYCLE", None, None, None), ("s", 201): (1, "CYCLE", None, None, None),
        ("s", 300): (1, "NO_SUCCESSOR", None, None, None), ("s", 301): (1, "NO_SUCCESSOR", None, None, None),
        ("s", 302): (1, "FOUND", 150, 1, None),
    }
