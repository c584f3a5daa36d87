"""Stored layouts that serve lookups by several keys."""
from assetlens.plans import recommendations as rec
from tests.conftest import data_dir


def test_report_covers_all_lookup_keys(spark):
    report = rec.query_lookup_layout_report(spark, data_dir("sf0.01")).collect()
    assert [(r.table_name, r.key_column) for r in report] == [(t, k) for t, keys in rec.LOOKUP_KEYS.items() for k in keys]
    assert all(r.file_count == 64 and r.mean_files_read <= 32 for r in report)
