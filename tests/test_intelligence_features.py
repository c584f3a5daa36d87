import pytest

from assetlens.plans import intelligence as intel
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (intel.query_risk_bands, intel.RISK_BANDS_SQL),
    (intel.query_company_percentile_ranks, intel.COMPANY_PERCENTILE_RANKS_SQL),
    (intel.query_risk_feature_snapshot, intel.RISK_FEATURE_SNAPSHOT_SQL),
    (intel.query_company_metrics, intel.COMPANY_METRICS_SQL),
    (intel.query_company_risk_percentages, intel.COMPANY_RISK_PERCENTAGES_SQL),
    (intel.query_urgent_eol_assets, intel.URGENT_EOL_ASSETS_SQL),
    (intel.query_company_eol_ranking, intel.COMPANY_EOL_RANKING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


def test_large_key_rank_path_agrees(spark):
    from assetlens.operators.ranks import RankSpec, with_percent_ranks
    from assetlens.plans.assets import load_assets

    assets = load_assets(spark, data_dir("odd")).select("company_id", "serial_number", "estimated_energy_use_kwh", "carbon_usage_kg").cache()
    specs = [
        RankSpec("estimated_energy_use_kwh", "e", ["company_id"], scale=100.0, digits=2),
        RankSpec("carbon_usage_kg", "c", ["company_id"]),
        RankSpec("carbon_usage_kg", "g"),
    ]
    windowed = with_percent_ranks(assets, specs)
    counted = with_percent_ranks(assets, specs, hot_rows=0)
    mixed = with_percent_ranks(assets, specs, hot_rows=100)
    assert windowed.count() == assets.count()
    for other in (counted, mixed):
        assert windowed.exceptAll(other).count() == 0 and other.exceptAll(windowed).count() == 0
