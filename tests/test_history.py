"""Asset records over time, against SQL and plain loops over each asset's records."""

import os
import tempfile

import pytest
from assetlens.operators.neighbours import with_previous

BANDS = ["EXPIRED", "CRITICAL", "HIGH", "MEDIUM", "LOW", "FUTURE"]


def band_place(days):
    return next((i for i, most in enumerate([-1, 30, 90, 180, 365]) if days <= most), 5)


def test_previous_value_crosses_ranges(spark):
    rows = [("a", i, i if i % 40 == 0 else None) for i in range(200)] + [("b", i, i) for i in range(3)]
    frame = spark.createDataFrame(rows, "k string, t int, v int")
    found = {(r.k, r.t): r.previous_v for r in with_previous(frame, ["k"], "t", ["v"], num_ranges=17).collect()}
    assert found == {("a", i): (i - 1) // 40 * 40 if i else None for i in range(200)} | {("b", 0): None, ("b", 1): 0, ("b", 2): 1}
