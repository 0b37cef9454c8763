"""Model features: fourteen numeric columns built with Spark expressions.

The same expressions serve training (from the labelled table) and scoring (from stored
detections or posted requests), so the rules live in one place:
* brightness, bright_t31, frp: NULL or 0 -> 0.0; scan, track: NULL or 0 -> 1.0;
* confidence_score: low 0.33, medium 0.66, high 1.0, anything else 0.33;
* daynight_score: D 1.0, N 0.0, anything else 0.5;
* thermal_intensity = brightness - bright_t31 after defaults;
* hour and month as sine/cosine pairs (NULL hour 12, NULL month 6);
* lat_grid, lon_grid: 0.1-degree grid, NULL or 0 -> 48.0 and 35.0.
Columns that reveal the label (tier, distance, gap, incident fields) are never features.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashmap.functions.geo import grid_tenth
from ashmap.functions.timeutil import utc_hour, utc_month

FEATURES = ("brightness", "bright_t31", "frp", "scan", "track", "confidence_score", "daynight_score",
            "thermal_intensity", "hour_sin", "hour_cos", "month_sin", "month_cos", "lat_grid", "lon_grid")
#: Not among the default features: they only help if fires near incidents keep to certain weekdays.
WEEKDAY_FEATURES = ("weekday_sin", "weekday_cos")
# Confidence label -> score; anything else scores as 'low'.
CONFIDENCE_SCORES = (("low", 0.33), ("medium", 0.66), ("high", 1.0))
DAYNIGHT_SCORES = (("D", 1.0), ("N", 0.0))
DEFAULT_HOUR = 12
DEFAULT_MONTH = 6
GRID_DEFAULTS = {"lat_grid": 48.0, "lon_grid": 35.0}


def _zero_default(c: Column, default: float) -> Column:
    return F.coalesce(F.nullif(c.cast("double"), F.lit(0.0)), F.lit(float(default)))


def _lookup(c: Column, table, default: float) -> Column:
    expr = None
    for key, val in table:
        expr = F.when(c == key, F.lit(val)) if expr is None else expr.when(c == key, F.lit(val))
    return expr.otherwise(F.lit(default))


def feature_columns(brightness: Column, bright_t31: Column, frp: Column, scan: Column, track: Column,
                    confidence: Column, daynight: Column, hour: Column, month: Column,
                    lat_grid: Column, lon_grid: Column) -> list[Column]:
    """The fourteen feature expressions, in model order."""
    b = _zero_default(brightness, 0.0)
    b31 = _zero_default(bright_t31, 0.0)
    h = F.coalesce(hour.cast("double"), F.lit(float(DEFAULT_HOUR)))
    m = F.coalesce(month.cast("double"), F.lit(float(DEFAULT_MONTH)))
    return [
        b.alias("brightness"), b31.alias("bright_t31"), _zero_default(frp, 0.0).alias("frp"),
        _zero_default(scan, 1.0).alias("scan"), _zero_default(track, 1.0).alias("track"),
        _lookup(confidence, CONFIDENCE_SCORES, 0.33).alias("confidence_score"),
        _lookup(daynight, DAYNIGHT_SCORES, 0.5).alias("daynight_score"),
        (b - b31).alias("thermal_intensity"),
        F.sin(F.lit(2 * math.pi) * h / 24.0).alias("hour_sin"), F.cos(F.lit(2 * math.pi) * h / 24.0).alias("hour_cos"),
        F.sin(F.lit(2 * math.pi) * m / 12.0).alias("month_sin"), F.cos(F.lit(2 * math.pi) * m / 12.0).alias("month_cos"),
        _zero_default(lat_grid, GRID_DEFAULTS["lat_grid"]).alias("lat_grid"),
        _zero_default(lon_grid, GRID_DEFAULTS["lon_grid"]).alias("lon_grid"),
    ]


def weekday_columns(day_of_week: Column) -> list[Column]:
    """The day of the week (0 to 6) as a sine/cosine pair."""
    angle = F.lit(2 * math.pi) * day_of_week / 7.0
    return [F.sin(angle).alias("weekday_sin"), F.cos(angle).alias("weekday_cos")]


def build_features(labelled: DataFrame, *more: Column) -> DataFrame:
    """id, label and the fourteen features of each labelled detection, then the columns ``more``."""
    c = F.col
    return labelled.select(
        "id", c("is_violent_event").cast("int").alias("label"),
        *feature_columns(c("brightness"), c("bright_t31"), c("frp"), c("scan"), c("track"), c("fire_confidence"),
                         c("daynight"), c("hour_of_day"), c("month"), c("lat_grid"), c("lon_grid")), *more)


def detection_features(detections: DataFrame, *keep: str | Column) -> DataFrame:
    """id, the columns ``keep`` and the fourteen features straight from stored detections (no matching needed)."""
    c = F.col
    t = c("datetime_utc")
    return detections.select(
        "id", *keep, *feature_columns(c("brightness"), c("bright_t31"), c("frp"), c("scan"), c("track"), c("confidence"),
                               c("daynight"), utc_hour(t), utc_month(t), grid_tenth(c("latitude")),
                               grid_tenth(c("longitude"))))
