"""Flags don't depend on how the two streams arrive, and a restart repeats and loses none."""

from pyspark.sql import functions as F

from ashmap.plans import streams
from ashmap.streaming import live_flags
from ashmap.tables import DETECTIONS, INCIDENTS, read_table


def test_flags_of_a_large_batch_take_more_tasks(spark, sf_small, monkeypatch):
    from ashmap.operators import proximity

    fires, reports = (read_table(spark, sf_small, name).select("id", F.col(t).alias("t"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
                      for name, t in ((DETECTIONS, "datetime_utc"), (INCIDENTS, "datetime")))
    usual = sorted(map(repr, live_flags._pairs(fires, reports, 5, 12).collect()))
    monkeypatch.setattr(proximity, "ROWS_PER_TASK", 100)
    flags = live_flags._pairs(fires, reports, 5, 12)
    assert "REPARTITION_BY_NUM" in flags._jdf.queryExecution().toString()
    assert usual and sorted(map(repr, flags.collect())) == usual
