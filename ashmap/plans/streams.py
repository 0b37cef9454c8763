"""Streaming jobs over the detection table of a data folder.

Checkpoints and sinks live under the session's working folder, keyed by the data folder and the
version of its table: running a job again resumes from its checkpoint, and a table that was
replaced is read from the start.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.functions.timeutil import utc
from ashmap.operators import replay
from ashmap.session import sub_dir
from ashmap.plans.matching import PROXIMITY_PAIRS_SQL
from ashmap.streaming import late_arrivals as lateness, live_flags as flags, replay_stream
from ashmap.tables import DETECTIONS, INCIDENTS, PLAYBACK_RUNS, read_table, table_path

FEED_START = utc(2023, 6, 1)
STATE_VERSION = "s2"  # bump when the layout of a stream's state or sink changes, so old checkpoints are not reused
FEED_WIDTH_HOURS = 24.0


def _state_dir(spark: SparkSession, folder: str, job: str) -> str:
    version = replay_stream.table_version(spark, table_path(folder, DETECTIONS))
    key = hashlib.sha1(f"{folder.rstrip('/')} {version}".encode()).hexdigest()[:16]
    return sub_dir(spark, "streams", f"{job}-{STATE_VERSION}-{key}")


def _detections(spark: SparkSession, folder: str) -> DataFrame:
    return replay_stream.table_stream(spark, table_path(folder, DETECTIONS))


def stream_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Daily right-closed window counts from 2023-06-01, computed as a checkpointed stream."""
    state = _state_dir(spark, folder, "stream_replay")
    return replay_stream.stream_window_counts(spark, _detections(spark, folder), os.path.join(state, "checkpoint"),
                                              os.path.join(state, "sink"), FEED_START, FEED_WIDTH_HOURS)


def feed_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid run: rows in range (batch), rows processed and latest time (stream)."""
    state = _state_dir(spark, folder, "feed_progress")
    runs = read_table(spark, folder, PLAYBACK_RUNS)
    live = replay_stream.stream_run_progress(spark, _detections(spark, folder), runs,
                                             os.path.join(state, "checkpoint"), os.path.join(state, "sink"))
    totals = replay.range_count(read_table(spark, folder, DETECTIONS), runs).withColumnRenamed("row_count", "total_rows")
    return (totals.join(live, "run_id", "left")
            .select(F.col("run_id").cast("int"), "total_rows",
                    F.coalesce(F.col("rows_processed"), F.lit(0)).cast("long").alias("rows_processed"),
                    "last_event_time"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Detections per daily window that were loaded in time for the live feed, and too late for it."""
    state = _state_dir(spark, folder, "late_arrivals")
    return lateness.stream_late_arrivals(spark, _detections(spark, folder), os.path.join(state, "checkpoint"),
                                         os.path.join(state, "sink"), FEED_START, FEED_WIDTH_HOURS)


def live_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Detections flagged as soon as a report near them is known, with the delay; both tables are streams."""
    state = _state_dir(spark, folder, f"live_flags-{replay_stream.table_version(spark, table_path(folder, INCIDENTS))}")
    return flags.stream_flags(spark, _detections(spark, folder), replay_stream.table_stream(spark, table_path(folder, INCIDENTS)),
                              os.path.join(state, "checkpoint"), os.path.join(state, "sink"))


LIVE_FLAGS_SQL = f"""
WITH known AS (
  SELECT f.id, f.datetime_utc, p.incident_id, p.distance_km, p.time_diff_hours, greatest(f.datetime_utc, i.datetime) AS known_at
  FROM ({PROXIMITY_PAIRS_SQL}) p JOIN fire_events f ON f.id = p.fire_id JOIN incident_reports i ON i.id = p.incident_id
)
SELECT id, datetime_utc, incident_id, known_at AS flagged_at, (epoch(known_at) - epoch(datetime_utc)) / 3600 AS delay_hours
FROM known QUALIFY row_number() OVER (PARTITION BY id ORDER BY known_at, distance_km, time_diff_hours, incident_id) = 1
"""

LATE_ARRIVALS_SQL = """
WITH loaded AS (
  SELECT *, max(datetime_utc) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest,
         to_timestamp(epoch(TIMESTAMPTZ '2023-06-01 00:00:00+00')
           + ceil((epoch(datetime_utc) - epoch(TIMESTAMPTZ '2023-06-01 00:00:00+00')) / 86400.0) * 86400) AS window_end
  FROM fire_events)
SELECT window_end, count(*) FILTER (latest IS NULL OR latest <= window_end)::BIGINT AS on_time_count,
       count(*) FILTER (latest > window_end)::BIGINT AS late_count
FROM loaded WHERE datetime_utc > TIMESTAMPTZ '2023-06-01 00:00:00+00' GROUP BY 1
"""

STREAM_REPLAY_SQL = """
SELECT to_timestamp(epoch(TIMESTAMPTZ '2023-06-01 00:00:00+00')
         + ceil((epoch(datetime_utc) - epoch(TIMESTAMPTZ '2023-06-01 00:00:00+00')) / 86400.0) * 86400) AS window_end,
       count(*)::BIGINT AS fire_count
FROM fire_events WHERE datetime_utc > TIMESTAMPTZ '2023-06-01 00:00:00+00'
GROUP BY 1
"""

def _feed_progress_sql() -> str:
    from ashmap.plans.replay import _RUNS
    return _RUNS + """
SELECT v.run_id::INT AS run_id, count(f.id)::BIGINT AS total_rows, count(f.id)::BIGINT AS rows_processed,
       max(f.datetime_utc) AS last_event_time
FROM v LEFT JOIN fire_events f ON f.datetime_utc > v.s AND f.datetime_utc <= v.e
GROUP BY v.run_id
"""


FEED_PROGRESS_SQL = _feed_progress_sql()
