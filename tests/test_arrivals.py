"""Files scored once each, and late detections, however the streams are cut and stopped."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ashmap.functions.timeutil import utc
from ashmap.plans import streams
from ashmap.streaming import late_arrivals

# Made-up files for these tests: name, content, and the latitudes of the objects inside (None: rejected).
FILES = {
    "one": ('{"latitude": 1}', [1]), "many": ('\n[ {"latitude": 3},\r\n 5, "{}", null,\n {"latitude": 2, "x": "]}"}, [{}] ]\n', [3, 2]),
    "none": ("[]", []), "bom": ('﻿{"latitude":\n4}', [4]), "copy": ('{"latitude": 1}', [1]), "blank": (" \n", None), "torn": ('[{"latitude": 1}, {"lat', None),
    "after": ('{"latitude": 1} {"latitude": 2}', None), "after array": ('[{"latitude": 1}] x', None), "two arrays": ("[1],[2]", None), "number": ("7", None),
    "text": ('"{}"', None), "null": ("null", None),
}


def test_on_time_and_late_add_up_to_the_replay(spark, sf_small):
    both = streams.late_arrivals(spark, sf_small).select("window_end", (F.col("on_time_count") + F.col("late_count")).alias("fire_count"))
    replay = streams.stream_replay(spark, sf_small).select("window_end", "fire_count")
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, replay.collect()))
