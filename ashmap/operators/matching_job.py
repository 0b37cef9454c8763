"""The matching job: write the match table (or only count in a dry run) and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ashmap.operators import proximity, reports


def run_matching(spark: SparkSession, detections: DataFrame, incidents: DataFrame, out_path: str | None,
                 dry_run: bool = False, max_km: float = 5.0, max_hours: float = 12.0) -> dict:
    """Match detections with incidents and report.

    With ``dry_run`` nothing is written and only the number of matches is computed. Otherwise
    the match table at ``out_path`` is replaced and the reports (match rate, matches per tier,
    ten most frequent matched event types) are computed from the written table.
    Returns ``{"matches": n}`` or ``{"matches": n, "rate": df, "tiers": df, "top_types": df}``.
    """
    matches = proximity.match_events(detections, incidents, max_km, max_hours)
    if dry_run:
        return {"matches": matches.count()}
    matches.write.mode("overwrite").parquet(out_path)
    stored = spark.read.parquet(out_path)
    return {"matches": stored.count(),
            "rate": reports.match_rate(detections, stored),
            "tiers": reports.tier_counts(stored),
            "top_types": reports.top_values(stored, "incident_event_type", 10, "match_count")}
