"""Detections that a forward-only live feed misses, because they were loaded after it had passed their window.

The stream comes in load order: a batch's ids follow those of the batches before. The feed has passed a
window once a row from after its end is loaded. So for each window the least id from any later window is
the border: what has a greater id is late. The least ids and the counts per window are all the state there
is. Each batch reads the state that the one before left and writes its own, along with its late rows, under
its number; a batch that is repeated after a failure does the same again.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashmap.functions.timeutil import ts_lit
from ashmap.streaming.replay_stream import has_output, window_end_column

STATE = "window_end timestamp, first_id long, on_time_count long, late_count long"


def _state(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """One row per window after the last batch (of those before number ``before``)."""
    path, last = os.path.join(sink, "windows"), None
    if has_output(spark, path):
        kept = spark.read.schema(f"{STATE}, batch_id long").parquet(path)
        last = (kept if before is None else kept.where(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]
    return spark.createDataFrame([], STATE) if last is None else kept.where(F.col("batch_id") == last).drop("batch_id")


def stream_late_arrivals(spark: SparkSession, stream: DataFrame, checkpoint: str, sink: str, start: _dt.datetime,
                         width_hours: float = 24.0) -> DataFrame:
    """Judge everything available; return ``window_end``, ``on_time_count`` and ``late_count``.

    The late detections themselves are under ``sink``/late, with their ``window_end``, for sending them again.
    """

    def write(batch: DataFrame, number: int) -> None:
        rows = batch.where(F.col("datetime_utc") > ts_lit(start)).withColumn(
            "window_end", window_end_column(F.col("datetime_utc"), start, width_hours)).persist()
        before = _state(batch.sparkSession, sink, number)
        own = rows.groupBy("window_end").agg(F.min("id").alias("first_id"))
        firsts = before.select("window_end", "first_id").unionByName(own).groupBy("window_end").agg(F.min("first_id").alias("first_id"))
        later = Window.orderBy("window_end").rowsBetween(1, Window.unboundedFollowing)  # one row per window
        borders = firsts.withColumn("border", F.min("first_id").over(later))
        late = F.coalesce(F.col("id") > F.col("border"), F.lit(False))
        judged = rows.join(borders.select("window_end", "border"), "window_end").withColumn("late", late).drop("border")
        counts = judged.groupBy("window_end").agg(F.count_if(~F.col("late")).alias("on_time_count"), F.count_if("late").alias("late_count"))
        counts = counts.unionByName(before.drop("first_id")).groupBy("window_end").agg(*(F.sum(c).alias(c) for c in ("on_time_count", "late_count")))
        judged.where("late").drop("late").write.mode("overwrite").parquet(os.path.join(sink, "late", f"batch_id={number}"))
        firsts.join(counts, "window_end").write.mode("overwrite").parquet(os.path.join(sink, "windows", f"batch_id={number}"))
        rows.unpersist()

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
    return _state(spark, sink).drop("first_id")
