"""Jobs that enrich and label detections and serve the map's display rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.functions.timeutil import ts_lit, utc
from ashmap.operators import enrich
from ashmap.plans.matching import NEAR_PAIRS_SQL
from ashmap.tables import DETECTIONS, INCIDENTS, read_table

DISPLAY_START = utc(2024, 1, 1)
DISPLAY_END = utc(2024, 1, 2)
SLICE_START = utc(2024, 7, 1)
SLICE_END = utc(2024, 7, 2)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, DETECTIONS), read_table(spark, folder, INCIDENTS)


def refresh_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Every detection with is_matched and the best match's tier, event type and place."""
    det, inc = _inputs(spark, folder)
    return enrich.refresh_enrichment(det, inc)


def label_detections(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled training table."""
    det, inc = _inputs(spark, folder)
    return enrich.label_detections(det, inc)


def display_view(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.display_view(refresh_enrichment(spark, folder))


def display_range(spark: SparkSession, folder: str) -> DataFrame:
    """One day's display rows; both tables are cut to the times that matter before they are joined."""
    det, inc = _inputs(spark, folder)
    reach = timedelta(hours=12)
    det = det.where(F.col("datetime_utc").between(ts_lit(DISPLAY_START), ts_lit(DISPLAY_END)))
    inc = inc.where(F.col("datetime").between(ts_lit(DISPLAY_START - reach), ts_lit(DISPLAY_END + reach)))
    return enrich.display_range(enrich.display_view(enrich.refresh_enrichment(det, inc)), DISPLAY_START, DISPLAY_END)


def attach_palette(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.attach_palette(spark, display_view(spark, folder))


def color_counts(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.color_counts(display_range(spark, folder))


def enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrichment_summary(refresh_enrichment(spark, folder))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.class_counts(label_detections(spark, folder))


def time_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Detections of 2024-07-01 (open start, closed end) with default match fields."""
    return enrich.time_slice(read_table(spark, folder, DETECTIONS), SLICE_START, SLICE_END)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.
# ---------------------------------------------------------------------------------------------

_PAIRS = NEAR_PAIRS_SQL.format(km=5, hours=12)

REFRESH_ENRICHMENT_SQL = f"""
WITH pairs AS ({_PAIRS}),
graded AS (
  SELECT *, CASE WHEN distance_km <= 1 AND time_diff_hours <= 2 THEN 'high'
                 WHEN distance_km <= 2 AND time_diff_hours <= 6 THEN 'medium' ELSE 'low' END AS tier
  FROM pairs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fire_id ORDER BY
      CASE tier WHEN 'high' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END, distance_km, time_diff_hours, incident_id) AS rn
  FROM graded
)
SELECT f.*, CASE WHEN r.fire_id IS NULL THEN 0 ELSE 1 END AS is_matched, r.tier AS match_confidence,
       i.event_type AS matched_event_type, i.place_name AS matched_place_name
FROM fire_events f
LEFT JOIN ranked r ON r.fire_id = f.id AND r.rn = 1
LEFT JOIN incident_reports i ON i.id = r.incident_id
"""

DISPLAY_VIEW_SQL = f"""
SELECT id, datetime_utc, latitude, longitude, brightness, bright_t31,
       CASE match_confidence WHEN 'high' THEN 'purple_high' WHEN 'medium' THEN 'purple_medium'
            WHEN 'low' THEN 'purple_low' ELSE 'default' END AS color_scheme,
       is_matched, match_confidence, matched_event_type, matched_place_name
FROM ({REFRESH_ENRICHMENT_SQL})
"""

DISPLAY_RANGE_SQL = f"""
SELECT * EXCLUDE (match_confidence) FROM ({DISPLAY_VIEW_SQL})
WHERE datetime_utc BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-02 00:00:00+00'
ORDER BY datetime_utc, id
"""

ATTACH_PALETTE_SQL = f"""
WITH palette(color_scheme, hex, red, green, blue, intensity, description) AS (VALUES
  ('purple_high', '#6B46C1', 107, 70, 193, 1.0::DOUBLE, 'High confidence violent event'),
  ('purple_medium', '#9333EA', 147, 51, 234, 0.7::DOUBLE, 'Medium confidence violent event'),
  ('purple_low', '#C084FC', 192, 132, 252, 0.4::DOUBLE, 'Low confidence violent event'),
  ('default', '#FF6B6B', 255, 107, 107, NULL::DOUBLE, 'Regular fire event'))
SELECT v.id, v.color_scheme, p.hex, p.red, p.green, p.blue, p.intensity, p.description
FROM ({DISPLAY_VIEW_SQL}) v LEFT JOIN palette p USING (color_scheme)
"""

COLOR_COUNTS_SQL = f"""
SELECT color_scheme, count(*)::BIGINT AS row_count FROM ({DISPLAY_RANGE_SQL}) GROUP BY color_scheme
"""

ENRICHMENT_SUMMARY_SQL = f"""
WITH e AS ({REFRESH_ENRICHMENT_SQL})
SELECT 'Total fire events' AS metric, count(*)::BIGINT AS count FROM e
UNION ALL SELECT 'Matched fire events', count(*) FILTER (WHERE is_matched = 1) FROM e
UNION ALL SELECT 'High confidence matches', count(*) FILTER (WHERE match_confidence = 'high') FROM e
UNION ALL SELECT 'Medium confidence matches', count(*) FILTER (WHERE match_confidence = 'medium') FROM e
UNION ALL SELECT 'Low confidence matches', count(*) FILTER (WHERE match_confidence = 'low') FROM e
"""

LABEL_DETECTIONS_SQL = f"""
WITH pairs AS ({_PAIRS}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fire_id ORDER BY distance_km, time_diff_hours, incident_id) AS rn
  FROM pairs
)
SELECT f.id, f.datetime_utc, f.latitude, f.longitude, f.brightness, f.bright_t31, f.frp, f.scan, f.track,
       f.confidence AS fire_confidence, f.daynight, f.satellite,
       CASE WHEN r.fire_id IS NULL THEN 0 ELSE 1 END AS is_violent_event,
       CASE WHEN r.fire_id IS NULL THEN NULL
            WHEN r.distance_km <= 1 AND r.time_diff_hours <= 2 THEN 'high'
            WHEN r.distance_km <= 2 AND r.time_diff_hours <= 6 THEN 'medium' ELSE 'low' END AS match_confidence,
       r.distance_km, r.time_diff_hours, i.event_type AS incident_event_type, i.place_name AS incident_place_name,
       hour(f.datetime_utc) AS hour_of_day, dayofweek(f.datetime_utc) AS day_of_week, month(f.datetime_utc) AS month,
       trunc(f.latitude * 10) / 10.0 AS lat_grid, trunc(f.longitude * 10) / 10.0 AS lon_grid
FROM fire_events f
LEFT JOIN ranked r ON r.fire_id = f.id AND r.rn = 1
LEFT JOIN incident_reports i ON i.id = r.incident_id
"""

CLASS_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE is_violent_event = 1)::BIGINT AS positive_rows,
       count(*) FILTER (WHERE is_violent_event = 0)::BIGINT AS negative_rows
FROM ({LABEL_DETECTIONS_SQL})
"""

TIME_SLICE_SQL = """
SELECT *, 0 AS is_matched, NULL::VARCHAR AS match_confidence, NULL::VARCHAR AS matched_event_type,
       NULL::VARCHAR AS matched_place_name
FROM fire_events
WHERE datetime_utc > TIMESTAMPTZ '2024-07-01 00:00:00+00' AND datetime_utc <= TIMESTAMPTZ '2024-07-02 00:00:00+00'
ORDER BY datetime_utc, id
"""
