"""Places and days with far more detections than usual there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ashmap.functions.geo import grid_tenth
from ashmap.functions.timeutil import MICROS_PER_DAY, utc_epoch_day


def fire_surges(detections: DataFrame, days: int = 28, least: int = 5, deviations: int = 3) -> DataFrame:
    """Cells of 0.1 degrees and UTC days with at least ``least`` detections and more than usual there.

    Usual is the cell's mean over the last ``days`` observed days, plus ``deviations`` population
    deviations. A day is observed if anything was detected anywhere, so gaps in the data aren't
    taken for quiet. (0, 0) stands for missing coordinates and is no cell.

    Everything after the first count works on cells and days, so a cell with a large share of all
    detections is one row a day. The limit is compared in whole numbers: equality is never a surge.
    """
    counts = detections.groupBy(utc_epoch_day(F.col("datetime_utc")).alias("_day"), "latitude", "longitude").agg(F.count("*").alias("n"))
    # One row per calendar day: small enough to number in one task and to send to all.
    observed = counts.select("_day").distinct().withColumn("_at", F.row_number().over(Window.orderBy("_day")) - 1)
    cells = counts.where("not (latitude = 0 and longitude = 0)").groupBy(
        "_day", grid_tenth(F.col("latitude")).alias("lat_grid"), grid_tenth(F.col("longitude")).alias("lon_grid")).agg(F.sum("n").alias("n"))
    before = Window.partitionBy("lat_grid", "lon_grid").orderBy("_at").rangeBetween(-days, -1)
    total, squares = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (F.col("n"), F.col("n") * F.col("n")))
    known = cells.join(F.broadcast(observed), "_day").withColumns({"_sum": total, "_squares": squares})
    above = days * F.col("n") - F.col("_sum")
    spread = days * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return known.where((F.col("_at") >= days) & (F.col("n") >= least) & (above > 0) & (above * above > deviations ** 2 * spread)).select(
        F.timestamp_micros(F.col("_day") * MICROS_PER_DAY).alias("day"), "lat_grid", "lon_grid",
        F.col("n").alias("detections"), (F.col("_sum") / days).alias("usual"))
