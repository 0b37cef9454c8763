"""Odd records must be accepted, defaulted or set aside, never end a load. All records are made up for the tests."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F
from ashmap.plans import replay, streams


def test_early_stop_is_the_same_in_every_time_zone(spark, sf_small):
    before = sorted(map(str, replay.gap_cutoff(spark, sf_small).collect()))
    rows = [r["stop_at"] and r["stop_at"] for r in replay.gap_cutoff(spark, sf_small).select(F.unix_micros("stop_at").alias("stop_at")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        moved = [r["stop_at"] for r in replay.gap_cutoff(spark, sf_small).select(F.unix_micros("stop_at").alias("stop_at")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before and sorted(map(str, rows)) == sorted(map(str, moved))


def test_stream_reads_folder_tables_and_replaced_ones(spark, sf_small, tmp_path):
    source, folder = spark.read.parquet(os.path.join(sf_small, "fire_events.parquet")), str(tmp_path)
    batch = lambda: sum(r["fire_count"] for r in streams.stream_replay(spark, folder).collect())
    counted = source.where("datetime_utc > '2023-06-01'")
    source.repartition(3).write.parquet(os.path.join(folder, "fire_events.parquet"))
    assert batch() == batch() == counted.count()
    source.where("id % 2 = 0").write.mode("overwrite").parquet(os.path.join(folder, "fire_events.parquet"))
    assert batch() == counted.where("id % 2 = 0").count()
