"""How far new detections differ from the stored ones, feature by feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ashmap.functions.timeutil import utc_hour, utc_month_start
from ashmap.model.features import detection_features

#: Features whose own values are compared; the hour stands for its sine and cosine.
COMPARED = ("brightness", "bright_t31", "frp", "scan", "track", "confidence_score", "daynight_score", "thermal_intensity",
            "lat_grid", "lon_grid", "hour_of_day")


def value_counts(detections: DataFrame, *keys: Column) -> DataFrame:
    """How many detections have each value of each compared feature, per ``keys``."""
    rows = detection_features(detections, *keys, utc_hour(F.col("datetime_utc")).cast("double").alias("hour_of_day"))
    names = [c for c in rows.columns if c not in ("id", *COMPARED) and not c.endswith(("_sin", "_cos"))]
    return rows.select(*names, F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in COMPARED)))).groupBy(
        *names, "feature", "value").agg(F.count("*").alias("n"))


def with_running(counts: DataFrame, keys: list[str], n: str, upto: str) -> DataFrame:
    """Add ``upto``, the sum of ``n`` over all values of the group that are no greater.

    Values are summed up in ranges of 1/16 first, so no task has to order all values of a group.
    """
    placed = counts.withColumn("_range", F.floor(F.col("value") * 16))
    ranges = placed.groupBy(*keys, "_range").agg(F.sum(n).alias("_in"))
    ranges = ranges.select(*keys, "_range", (F.sum("_in").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_in")).alias("_before"))
    within = F.sum(n).over(Window.partitionBy(*keys, "_range").orderBy("value"))
    return placed.withColumn("_within", within).join(ranges, [*keys, "_range"]).withColumn(
        upto, F.col("_before") + F.col("_within")).drop("_range", "_before", "_within")


def feature_drift(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Greatest difference between the distribution functions of new and stored detections (Kolmogorov-Smirnov).

    One row per feature and UTC month of ``new``; ``drift`` is null if nothing is stored. The new
    function only steps at new values, so the difference is greatest at one of them or just below it.
    """
    fresh = value_counts(new, utc_month_start(F.col("datetime_utc")).alias("month_start"))
    known = value_counts(stored).unionByName(fresh.select("feature", "value", F.lit(0).cast("long").alias("n")))
    known = with_running(known.groupBy("feature", "value").agg(F.sum("n").alias("old")), ["feature"], "old", "old_upto")
    totals = known.groupBy("feature").agg(F.sum("old").alias("stored_rows"))
    fresh = with_running(fresh, ["month_start", "feature"], "n", "upto")
    sizes = fresh.groupBy("month_start", "feature").agg(F.sum("n").alias("new_rows"))
    both = fresh.join(known, ["feature", "value"]).join(sizes, ["month_start", "feature"]).join(totals, "feature")
    share, old = F.col("upto") / F.col("new_rows"), F.try_divide("old_upto", "stored_rows")
    below, old_below = (F.col("upto") - F.col("n")) / F.col("new_rows"), F.try_divide(F.col("old_upto") - F.col("old"), F.col("stored_rows"))
    return both.groupBy("month_start", "feature", "new_rows", "stored_rows").agg(
        F.max(F.greatest(F.abs(share - old), F.abs(below - old_below))).alias("drift"))
