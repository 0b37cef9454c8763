"""Flagging detections as soon as both the fire and a report near it are known, in either order.

A pair is known from the later of its two times. A detection's flag is its least pair by that time,
then distance, gap and incident id. The least of all pairs is the least of each batch's least pairs,
so a batch only looks for pairs that hold one of its own rows, and a late row corrects a flag by
bringing a lesser pair. Both inputs are kept under the sink by batch, as is the least pair of each
detection, so a batch that is repeated after a failure does the same again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.operators.proximity import near_pairs
from ashmap.streaming import keyed_sink

POINT = "id long, t timestamp, lat double, lon double"
FLAG = "id long, datetime_utc timestamp, flagged_at timestamp, distance_km double, time_diff_hours double, incident_id long"
ORDER = ("flagged_at", "distance_km", "time_diff_hours", "incident_id")


def _in_reach(rows: DataFrame, of: DataFrame, max_hours: float) -> DataFrame:
    """``rows`` in the time span of ``of``, widened by the limit: most stored row groups are skipped."""
    first, last = of.agg(F.min("t"), F.max("t")).first()
    if first is None:
        return rows.limit(0)
    reach = F.make_dt_interval(hours=F.lit(int(max_hours) + 1))
    return rows.where(F.col("t").between(F.lit(first) - reach, F.lit(last) + reach))


def _pairs(fires: DataFrame, reports: DataFrame, max_km: float, max_hours: float) -> DataFrame:
    """The least pair of every detection that has one, with the columns of a flag."""
    points = reports.groupBy(F.col("t").alias("r_t"), F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon")).agg(F.min("id").alias("incident_id"))
    known = near_pairs(fires, points, max_km, max_hours, table=fires, met=reports).withColumn("flagged_at", F.greatest("t", "r_t"))
    return known.groupBy("id", F.col("t").alias("datetime_utc")).agg(F.min(F.struct(*ORDER)).alias("_least")).select("id", "datetime_utc", "_least.*")


def stream_flags(spark: SparkSession, detections: DataFrame, incidents: DataFrame, checkpoint: str, sink: str,
                 max_km: float = 5.0, max_hours: float = 12.0) -> DataFrame:
    """Flag everything available; return each flagged detection with its incident, time and delay in hours."""
    point = lambda rows, kind, t: rows.select(F.lit(kind).alias("kind"), "id", F.col(t).alias("t"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    both = point(detections, "fires", "datetime_utc").unionByName(point(incidents, "reports", "datetime"))
    stores = {kind: os.path.join(sink, kind) for kind in ("fires", "reports")}
    flags = os.path.join(sink, "flags")

    def write(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        batch.persist()
        new = {kind: batch.where(F.col("kind") == kind).drop("kind") for kind in stores}
        old = {kind: keyed_sink.written(session, path, POINT, number) for kind, path in stores.items()}
        fresh = _pairs(new["fires"], _in_reach(old["reports"], new["fires"], max_hours).unionByName(new["reports"]), max_km, max_hours)
        again = _pairs(_in_reach(old["fires"], new["reports"], max_hours), new["reports"], max_km, max_hours)
        keyed_sink.writer(flags, ["id"], ORDER)(fresh.unionByName(again), number)
        for kind, path in stores.items():
            keyed_sink.writer(path, ["id"])(new[kind], number)
        batch.unpersist()

    query = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
    return keyed_sink.current(spark, flags, ["id"], FLAG, ORDER).select(
        "id", "datetime_utc", "incident_id", "flagged_at",
        ((F.unix_micros("flagged_at") - F.unix_micros("datetime_utc")) / 3.6e9).alias("delay_hours"))
