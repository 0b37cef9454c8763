"""Loading checks and dataset overlap reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.functions.timeutil import ts_lit, utc
from ashmap.operators import enrich, proximity, repeats, reports
from ashmap.plans import matching
from ashmap.plans.enrichment import LABEL_DETECTIONS_SQL
from ashmap.plans.matching import NEAREST_MATCH_SQL
from ashmap.tables import DETECTIONS, INCIDENTS, read_table

PAGE_LIMIT = 10000
PAGE_OFFSET = 20000


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, DETECTIONS), read_table(spark, folder, INCIDENTS)


def table_extent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_extent(*_inputs(spark, folder))


def geo_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geo_bounds(*_inputs(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_counts(read_table(spark, folder, DETECTIONS))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview(*_inputs(spark, folder))


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.keyword_counts(read_table(spark, folder, INCIDENTS))


def top_incident_types(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_values(read_table(spark, folder, INCIDENTS), "event_type", 20, "incident_count")


def top_matched_types(spark: SparkSession, folder: str) -> DataFrame:
    matches = matching.match_fire_incidents(spark, folder)
    return reports.top_values(matches, "incident_event_type", 10, "match_count")


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    det, inc = _inputs(spark, folder)
    return reports.match_rate(det, proximity.has_nearby(det, inc))


def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tier_counts(matching.match_fire_incidents(spark, folder))


def match_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    det, inc = _inputs(spark, folder)
    return reports.match_rate_by_month(enrich.label_detections(det, inc))


def chronological_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chronological_page(read_table(spark, folder, DETECTIONS), PAGE_LIMIT, PAGE_OFFSET)


def overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """The overlap analysis in one long table: (section, item, value, detail).

    Sections: table extents, the 20 top incident types, the 25-cell threshold sweep, keyword
    counts and up to five June-2023 example pairs within 5 km and 6 hours.
    """
    det, inc = _inputs(spark, folder)
    ext = reports.table_extent(det, inc).select(
        F.lit("table_extent").alias("section"), F.col("table_name").alias("item"),
        F.col("row_count").cast("double").alias("value"),
        F.concat_ws(" .. ", F.col("first_time").cast("string"), F.col("last_time").cast("string")).alias("detail"))
    top = reports.top_values(inc, "event_type", 20, "incident_count").select(
        F.lit("top_incident_types").alias("section"), F.col("event_type").alias("item"),
        F.col("incident_count").cast("double").alias("value"), F.lit(None).cast("string").alias("detail"))
    sweep = matching.threshold_sweep(spark, folder).select(
        F.lit("threshold_sweep").alias("section"),
        F.format_string("%d km / %d h", "max_km", "max_hours").alias("item"),
        F.col("match_pct").alias("value"),
        F.format_string("%d of %d", "matched", "detections").alias("detail"))
    kw = reports.keyword_counts(inc).select(
        F.lit("keyword_counts").alias("section"), F.col("keyword").alias("item"),
        F.col("incident_count").cast("double").alias("value"), F.lit(None).cast("string").alias("detail"))
    june = det.where((F.col("datetime_utc") >= ts_lit(utc(2023, 6, 1))) & (F.col("datetime_utc") < ts_lit(utc(2023, 7, 1))))
    pairs = proximity.example_pairs(june, inc, max_hours=6.0, max_km=5.0, n=5).select(
        F.lit("time_band_pairs").alias("section"),
        F.format_string("fire %d / incident %d", "fire_id", "incident_id").alias("item"),
        F.col("distance_km").alias("value"), F.format_string("%.2f h", "time_diff_hours").alias("detail"))
    return ext.unionByName(top).unionByName(sweep).unionByName(kw).unionByName(pairs)


def hot_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates with detections on 30 or more days."""
    return repeats.hot_sources(read_table(spark, folder, DETECTIONS))


def incident_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Incident reports with the copies that were imported again under new ids."""
    return repeats.collapse_copies(read_table(spark, folder, INCIDENTS))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.
# ---------------------------------------------------------------------------------------------

TABLE_EXTENT_SQL = """
SELECT 'fire_events' AS table_name, count(*)::BIGINT AS row_count, min(datetime_utc) AS first_time,
       max(datetime_utc) AS last_time FROM fire_events
UNION ALL
SELECT 'incident_reports', count(*)::BIGINT, min(datetime), max(datetime) FROM incident_reports
"""

GEO_BOUNDS_SQL = """
SELECT 'fire_events' AS table_name, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude FROM fire_events
UNION ALL
SELECT 'incident_reports', min(latitude), max(latitude), min(longitude), max(longitude) FROM incident_reports
"""

CATEGORY_COUNTS_SQL = """
SELECT 'satellite' AS dimension, satellite AS value, count(*)::BIGINT AS row_count FROM fire_events GROUP BY 2
UNION ALL SELECT 'instrument', instrument, count(*)::BIGINT FROM fire_events GROUP BY 2
UNION ALL SELECT 'confidence', confidence, count(*)::BIGINT FROM fire_events GROUP BY 2
"""

PREVIEW_SQL = """
(SELECT 'fire_events' AS table_name, id, datetime_utc AS event_time, latitude, longitude
 FROM fire_events ORDER BY id LIMIT 5)
UNION ALL
(SELECT 'incident_reports', id, datetime, latitude, longitude FROM incident_reports ORDER BY id LIMIT 3)
"""

KEYWORD_COUNTS_SQL = """
SELECT k.keyword, count(i.id)::BIGINT AS incident_count
FROM (VALUES ('fire'), ('airstrike'), ('artillery'), ('explosion'), ('shelling'), ('missile'), ('rocket')) k(keyword)
LEFT JOIN incident_reports i ON instr(lower(i.event_type), k.keyword) > 0
GROUP BY k.keyword
"""

TOP_INCIDENT_TYPES_SQL = """
SELECT event_type, count(*)::BIGINT AS incident_count FROM incident_reports
WHERE event_type IS NOT NULL AND event_type <> ''
GROUP BY event_type ORDER BY incident_count DESC, event_type::BLOB LIMIT 20
"""

TOP_MATCHED_TYPES_SQL = f"""
SELECT incident_event_type AS event_type, count(*)::BIGINT AS match_count FROM ({NEAREST_MATCH_SQL})
WHERE incident_event_type IS NOT NULL AND incident_event_type <> ''
GROUP BY 1 ORDER BY match_count DESC, event_type::BLOB LIMIT 10
"""

MATCH_RATE_SQL = f"""
SELECT (SELECT count(*) FROM fire_events)::BIGINT AS detections_processed,
       (SELECT count(*) FROM ({NEAREST_MATCH_SQL}))::BIGINT AS matches_found,
       100.0 * (SELECT count(*) FROM ({NEAREST_MATCH_SQL})) / nullif((SELECT count(*) FROM fire_events), 0) AS match_rate_pct
"""

TIER_COUNTS_SQL = f"""
SELECT match_confidence, count(*)::BIGINT AS match_count FROM ({NEAREST_MATCH_SQL}) GROUP BY 1
"""

MATCH_RATE_BY_MONTH_SQL = f"""
SELECT date_trunc('month', datetime_utc) AS month_start, count(*)::BIGINT AS detections,
       count(*) FILTER (WHERE is_violent_event = 1)::BIGINT AS matched,
       100.0 * count(*) FILTER (WHERE is_violent_event = 1) / count(*) AS match_rate_pct
FROM ({LABEL_DETECTIONS_SQL}) GROUP BY 1
"""

CHRONOLOGICAL_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY datetime_utc, id) AS row_pos, id, datetime_utc, latitude, longitude
  FROM fire_events)
WHERE row_pos > 20000 AND row_pos <= 30000
"""

HOT_SOURCES_SQL = """
SELECT latitude, longitude, count(*) AS detections, count(DISTINCT datetime_utc::DATE) AS active_days,
       min(datetime_utc) AS first_seen, max(datetime_utc) AS last_seen
FROM fire_events WHERE NOT (latitude = 0 AND longitude = 0)
GROUP BY latitude, longitude HAVING count(DISTINCT datetime_utc::DATE) >= 30
"""

INCIDENT_COPIES_SQL = """
SELECT min(id) AS id, datetime, longitude, latitude, place_name, event_type, headline,
       count(*) - 1 AS copy_count, list_sort(list(id))[2:] AS copy_ids
FROM incident_reports GROUP BY datetime, longitude, latitude, place_name, event_type, headline
"""
