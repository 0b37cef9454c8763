"""Station sites and unreported fires, against plain computations over the stored tables."""

import math
import os

import pytest
from pyspark.sql import functions as F
from ashmap.tables import DETECTIONS, read_table


def distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_loading_records_twice_changes_no_drift(spark, sf_small):
    from ashmap.model.drift import feature_drift

    stored = read_table(spark, sf_small, DETECTIONS)
    new = stored.where("id % 3 = 0")
    once, twice = ({(r.month_start, r.feature): r for r in feature_drift(d, stored).collect()} for d in (new, new.unionAll(new)))
    assert all(twice[k].drift == pytest.approx(r.drift) and twice[k].new_rows == 2 * r.new_rows for k, r in once.items())
    assert all(r.drift is None for r in feature_drift(new, stored.limit(0)).collect())
    month = stored.where(F.date_trunc("month", "datetime_utc") == "2024-03-01")
    assert {r.drift for r in feature_drift(month, month).collect()} == {0.0}
