"""Enrichment, labelling and the map's display view.

* ``refresh_enrichment``: every detection with ``is_matched`` and the best candidate's tier,
  event type and place (best = tier, then distance, gap, incident id).
* ``label_detections``: every detection with its nearest incident (distance, gap, id), a 0/1
  label, calendar fields and a 0.1-degree grid: the training table.
* ``display_view`` / ``display_range`` / ``attach_palette`` / ``color_counts``: the map's view.

All of them are left joins of the detections with a per-point result of the proximity join, so
each detection keeps exactly one row; nothing is updated in place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.functions.geo import grid_tenth
from ashmap.functions.timeutil import ts_lit, utc_date, utc_day_of_week, utc_hour, utc_month
from ashmap.operators.proximity import best_incident_per_point, join_points, point_pairs

DETECTION_COLUMNS = ("id", "datetime_utc", "latitude", "longitude", "brightness", "bright_t31", "frp",
                     "confidence", "scan", "track", "satellite", "instrument", "daynight", "type", "version")
MATCH_COLUMNS = ("is_matched", "match_confidence", "matched_event_type", "matched_place_name")

# Colour scheme of a detection by its match tier; 'default' for unmatched detections.
SCHEME_BY_TIER = (("high", "purple_high"), ("medium", "purple_medium"), ("low", "purple_low"))

# Map palette: scheme, hex colour, red, green, blue, marker intensity (NULL: use brightness), text.
PALETTE = (
    ("purple_high", "#6B46C1", 107, 70, 193, 1.0, "High confidence violent event"),
    ("purple_medium", "#9333EA", 147, 51, 234, 0.7, "Medium confidence violent event"),
    ("purple_low", "#C084FC", 192, 132, 252, 0.4, "Low confidence violent event"),
    ("default", "#FF6B6B", 255, 107, 107, None, "Regular fire event"),
)
PALETTE_SCHEMA = ("color_scheme string, hex string, red int, green int, blue int, intensity double, "
                  "description string")

SUMMARY_METRICS = ("Total fire events", "Matched fire events", "High confidence matches",
                   "Medium confidence matches", "Low confidence matches")


def match_per_point(detections: DataFrame, incidents: DataFrame, max_km: float = 5.0, max_hours: float = 12.0,
                    pairs: DataFrame | None = None) -> DataFrame:
    """Best match of every matched detection point: t, lat, lon, incident_id and its tier, event type and place."""
    best = best_incident_per_point(detections, incidents, max_km, max_hours, rule="tier", pairs=pairs)
    return best.select("t", "lat", "lon", "incident_id", "match_confidence").join(
        incidents.select(F.col("id").alias("incident_id"), F.col("event_type").alias("matched_event_type"),
                         F.col("place_name").alias("matched_place_name")),
        on="incident_id", how="inner")


def refresh_enrichment(detections: DataFrame, incidents: DataFrame, max_km: float = 5.0,
                       max_hours: float = 12.0, pairs: DataFrame | None = None) -> DataFrame:
    """Detections plus is_matched and the best match's tier, event type and place name."""
    out = join_points(detections.select(*DETECTION_COLUMNS),
                      match_per_point(detections, incidents, max_km, max_hours, pairs), "left", detections)
    return out.select(*DETECTION_COLUMNS,
                      F.when(F.col("incident_id").isNotNull(), 1).otherwise(0).cast("int").alias("is_matched"),
                      "match_confidence", "matched_event_type", "matched_place_name")


def with_match_defaults(detections: DataFrame) -> DataFrame:
    """Add the match columns with their defaults (0, NULL, NULL, NULL) when they are absent."""
    defaults = {"is_matched": F.lit(0).cast("int"), "match_confidence": F.lit(None).cast("string"),
                "matched_event_type": F.lit(None).cast("string"),
                "matched_place_name": F.lit(None).cast("string")}
    missing = {k: v for k, v in defaults.items() if k not in detections.columns}
    out = detections.withColumns(missing) if missing else detections
    return out.withColumn("is_matched", F.coalesce(F.col("is_matched").cast("int"), F.lit(0)))


def color_scheme(tier):
    expr = None
    for t, scheme in SCHEME_BY_TIER:
        expr = (F.when(tier == t, F.lit(scheme)) if expr is None else expr.when(tier == t, F.lit(scheme)))
    return expr.otherwise(F.lit("default"))


def display_view(enriched: DataFrame) -> DataFrame:
    """The map's per-detection view with a colour scheme derived from the match tier."""
    return enriched.select("id", "datetime_utc", "latitude", "longitude", "brightness", "bright_t31",
                           color_scheme(F.col("match_confidence")).alias("color_scheme"), "is_matched",
                           "match_confidence", "matched_event_type", "matched_place_name")


def display_range(view: DataFrame, start: _dt.datetime | None, end: _dt.datetime | None) -> DataFrame:
    """Display rows with start <= datetime_utc <= end (all rows unless both bounds are given)."""
    out = view
    if start is not None and end is not None:
        out = out.where(F.col("datetime_utc").between(ts_lit(start), ts_lit(end)))
    return out.drop("match_confidence").orderBy("datetime_utc", "id")


def palette(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(PALETTE), PALETTE_SCHEMA)


def attach_palette(spark: SparkSession, view: DataFrame) -> DataFrame:
    """Colour, RGB, intensity and description of each row's scheme (four-row broadcast table)."""
    return view.select("id", "color_scheme").join(F.broadcast(palette(spark)), "color_scheme", "left").select(
        "id", "color_scheme", "hex", "red", "green", "blue", "intensity", "description")


def color_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("color_scheme").agg(F.count(F.lit(1)).alias("row_count"))


def enrichment_summary(enriched: DataFrame) -> DataFrame:
    """Five labelled counts in one pass: total, matched, and matches per tier."""
    agg = enriched.agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(F.col("is_matched") == 1).alias("c1"),
        F.count_if(F.col("match_confidence") == "high").alias("c2"),
        F.count_if(F.col("match_confidence") == "medium").alias("c3"),
        F.count_if(F.col("match_confidence") == "low").alias("c4"))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"c{i}").cast("long").alias("count"))
        for i, m in enumerate(SUMMARY_METRICS)])).alias("s")).select("s.*")


def label_detections(detections: DataFrame, incidents: DataFrame, max_km: float = 5.0,
                     max_hours: float = 12.0, pairs: DataFrame | None = None,
                     replicate: str = "incidents") -> DataFrame:
    """The training table: each detection, its nearest incident, a label, calendar and grid.

    A detection's row depends only on itself and the incidents, so a sample of detections can
    be labelled alone (``replicate='detections'`` for a sample of bounded size).
    """
    best = best_incident_per_point(detections, incidents, max_km, max_hours, rule="nearest", pairs=pairs,
                                   replicate=replicate)
    attrs = best.join(
        incidents.select(F.col("id").alias("incident_id"), F.col("event_type").alias("incident_event_type"),
                         F.col("place_name").alias("incident_place_name")),
        on="incident_id", how="inner")
    out = join_points(detections, attrs, "left", detections if replicate == "incidents" else None)
    t = F.col("datetime_utc")
    return out.select(
        "id", "datetime_utc", "latitude", "longitude", "brightness", "bright_t31", "frp", "scan", "track",
        F.col("confidence").alias("fire_confidence"), "daynight", "satellite",
        F.when(F.col("incident_id").isNotNull(), 1).otherwise(0).cast("int").alias("is_violent_event"),
        "match_confidence", "distance_km", "time_diff_hours", "incident_event_type", "incident_place_name",
        utc_hour(t).alias("hour_of_day"), utc_day_of_week(t).alias("day_of_week"), utc_month(t).alias("month"),
        grid_tenth(F.col("latitude")).alias("lat_grid"), grid_tenth(F.col("longitude")).alias("lon_grid"))


def class_counts(training: DataFrame) -> DataFrame:
    return training.agg(F.count(F.lit(1)).alias("total_rows"),
                        F.count_if(F.col("is_violent_event") == 1).alias("positive_rows"),
                        F.count_if(F.col("is_violent_event") == 0).alias("negative_rows"))


def time_slice(detections: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Rows with start < datetime_utc <= end, in time order, with match fields defaulted."""
    rows = detections.where((F.col("datetime_utc") > ts_lit(start)) & (F.col("datetime_utc") <= ts_lit(end)))
    return with_match_defaults(rows).select(*DETECTION_COLUMNS, *MATCH_COLUMNS).orderBy("datetime_utc", "id")


def write_enrichment(spark: SparkSession, enriched: DataFrame, training: DataFrame, out_root: str,
                     refresh_training: bool = False, view_name: str = "fire_events_ui") -> dict:
    """Persist one enrichment run.

    The enriched table is written as a new version folder (the source table is never edited);
    the training table is created only when absent unless ``refresh_training``; the display
    view is registered over the new version. Returns the paths written.
    """
    import os

    version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    enriched_path = os.path.join(out_root, "enriched", f"version={version}")
    training_path = os.path.join(out_root, "training")
    (enriched.withColumn("ym", F.date_format(utc_date(F.col("datetime_utc")), "yyyy-MM"))
     .repartitionByRange("datetime_utc", "id").sortWithinPartitions("ym", "datetime_utc", "id")
     .write.mode("error").partitionBy("ym").parquet(enriched_path))
    training.write.mode("overwrite" if refresh_training else "ignore").parquet(training_path)
    display_view(spark.read.parquet(enriched_path).drop("ym")).createOrReplaceTempView(view_name)
    return {"enriched": enriched_path, "training": training_path, "view": view_name}


def run_enrichment(spark: SparkSession, detections: DataFrame, incidents: DataFrame, out_root: str,
                   refresh_training: bool = False, max_km: float = 5.0, max_hours: float = 12.0) -> DataFrame:
    """The enrichment job: one proximity join feeds the enriched table, the training table,
    the display view and the summary, which is returned."""
    from ashmap.session import materialize

    pairs = materialize(spark, point_pairs(detections, incidents, max_km, max_hours))
    enriched = refresh_enrichment(detections, incidents, max_km, max_hours, pairs=pairs)
    training = label_detections(detections, incidents, max_km, max_hours, pairs=pairs)
    paths = write_enrichment(spark, enriched, training, out_root, refresh_training)
    return enrichment_summary(spark.read.parquet(paths["enriched"]))
