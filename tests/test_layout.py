"""Tables laid out by place, and coverage without a list of tiles."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ashmap.functions.geo import place_order
from ashmap.functions.timeutil import utc


def test_place_order_mixes_the_bits_of_all_three(spark):
    row = spark.createDataFrame([(1_700_000_000, 48.37, 35.0), (0, -90.0, -180.0)], "s long, lat double, lon double").select(
        place_order(F.timestamp_seconds("s"), F.col("lat"), F.col("lon"))).collect()
    cells = [int(1_700_000_000 // 1350), int((48.37 + 90) * 640), int((35.0 + 180) * 640)]
    mixed = sum((cell >> bit & 1) << (3 * bit + 2 - k) for k, cell in enumerate(cells) for bit in range(21))
    assert [r[0] for r in row] == [mixed, 0]
