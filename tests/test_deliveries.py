"""Monthly deliveries: the refreshed enrichment equals one computed from scratch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ashmap.operators import deliveries
from ashmap.operators.enrich import DETECTION_COLUMNS, MATCH_COLUMNS, refresh_enrichment
from ashmap.tables import read_table

ENRICHED = (*DETECTION_COLUMNS, *MATCH_COLUMNS)


def rows(table) -> list[str]:
    return sorted(map(repr, table.select(*ENRICHED).collect()))


def test_changes_complete_the_old_enrichment(spark, sf_small):
    detections, incidents = read_table(spark, sf_small, "fire_events"), read_table(spark, sf_small, "incident_reports")
    old, new = ((detections.where(f"id % 5 {sign} 0"), incidents.where(f"id % 3 {sign} 0")) for sign in ("!=", "="))
    before = refresh_enrichment(old[0], old[1])
    changes = deliveries.changed_enrichment(old[0], new[0], old[1], new[1]).cache()
    assert changes.where("is_new").count() == new[0].count()
    changed = changes.where("not is_new")
    assert changed.count() > 5 and changed.join(before, [*ENRICHED[:3], "is_matched"]).count() < changed.count()
    assert changed.select(*ENRICHED).intersect(before.select(*ENRICHED)).isEmpty()
    after = before.join(changes, "id", "left_anti").select(*ENRICHED).unionByName(changes.select(*ENRICHED))
    assert rows(after) == rows(refresh_enrichment(detections, incidents))


def test_months_as_ranges(spark):
    times = ["0001-01-01", "2023-12-31 23:59:59", "2024-01-01", "2024-02-29", "2024-03-01", "2024-07-31", "9999-12-31"]
    table = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp").alias("datetime"))
    months = deliveries.reached_months(table.where("datetime = '2024-01-01' or year(datetime) in (1, 9999)"), 12)
    kept = [str(r[0])[:10] for r in table.where(deliveries.in_months(F.col("datetime"), months)).select(F.col("datetime").cast("string")).collect()]
    assert kept == ["0001-01-01", "2023-12-31", "2024-01-01", "9999-12-31"]
    assert table.where(deliveries.in_months(F.col("datetime"), [])).isEmpty()
