"""Replay jobs over the stored detections and the requested playback runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ashmap.operators import replay
from ashmap.tables import DETECTIONS, PLAYBACK_RUNS, SPEED_CHANGES, read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, DETECTIONS), read_table(spark, folder, PLAYBACK_RUNS)


def replay_feed(spark: SparkSession, folder: str) -> DataFrame:
    return replay.replay_feed(*_inputs(spark, folder))


def batch_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return replay.batch_payloads(*_inputs(spark, folder))


def replay_payload_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of all windows in parts of bounded size."""
    return replay.replay_payload_parts(*_inputs(spark, folder))


def range_count(spark: SparkSession, folder: str) -> DataFrame:
    return replay.range_count(*_inputs(spark, folder))


def gap_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return replay.gap_cutoff(*_inputs(spark, folder))


def scheduled_batches(spark: SparkSession, folder: str) -> DataFrame:
    det, runs = _inputs(spark, folder)
    return replay.scheduled_batches(det, runs, read_table(spark, folder, SPEED_CHANGES))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.
# ---------------------------------------------------------------------------------------------

_RUNS = r"""
WITH raw AS (
  SELECT run_id, start_date, end_date,
         CASE speed WHEN 'slowest' THEN 6 WHEN 'slow' THEN 24 WHEN 'normal' THEN 72 WHEN 'fast' THEN 168
                    WHEN 'fastest' THEN 336 ELSE 24 END AS w,
         CASE WHEN speed IN ('slowest', 'slow', 'normal', 'fast', 'fastest') THEN speed ELSE 'slow' END AS speed
  FROM playback_runs
), parsed AS (
  SELECT run_id, w, speed,
    (CASE WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(start_date), '%Y-%m-%d')
          WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(trim(start_date), '%Y-%m-%d %H:%M:%S')
          WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_strptime(trim(start_date), '%Y-%m-%dT%H:%M:%S')
     END)::TIMESTAMPTZ AS s,
    (CASE WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(end_date), '%Y-%m-%d')
          WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(trim(end_date), '%Y-%m-%d %H:%M:%S')
          WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_strptime(trim(end_date), '%Y-%m-%dT%H:%M:%S')
     END)::TIMESTAMPTZ AS e
  FROM raw
), v AS (SELECT * FROM parsed WHERE s IS NOT NULL AND e IS NOT NULL AND e > s),
win AS (
  SELECT run_id, k::INT AS window_index, s + to_hours(((k - 1) * w)::BIGINT) AS window_start,
         least(s + to_hours((k * w)::BIGINT), e) AS window_end, speed, w, s, e
  FROM v, range(1, ceil(epoch(e - s) / 3600.0 / w)::BIGINT + 1) t(k)
), wc AS (
  SELECT win.run_id, win.window_index, any_value(win.window_start) AS window_start,
         any_value(win.window_end) AS window_end, any_value(win.speed) AS speed, any_value(win.w) AS w,
         any_value(win.s) AS s, any_value(win.e) AS e,
         count(f.id)::BIGINT AS fire_count, min(f.datetime_utc) AS first_time
  FROM win LEFT JOIN fire_events f ON f.datetime_utc > win.window_start AND f.datetime_utc <= win.window_end
  GROUP BY 1, 2
)
"""

REPLAY_FEED_SQL = _RUNS + """
SELECT run_id, window_index, window_start, window_end, speed, fire_count,
       sum(fire_count) OVER (PARTITION BY run_id ORDER BY window_index)::BIGINT AS total_fires,
       (fire_count
        + CASE WHEN w <= 72 THEN coalesce(lag(fire_count, 1) OVER o, 0) ELSE 0 END
        + CASE WHEN w <= 24 THEN coalesce(lag(fire_count, 2) OVER o, 0) + coalesce(lag(fire_count, 3) OVER o, 0) ELSE 0 END
       )::BIGINT AS active_count,
       CASE WHEN w <= 24 THEN 2.0 WHEN w <= 72 THEN 1.0 WHEN w <= 168 THEN 0.5 ELSE 0.25 END AS fade_duration
FROM wc WINDOW o AS (PARTITION BY run_id ORDER BY window_index)
"""

RANGE_COUNT_SQL = _RUNS + """
SELECT v.run_id, (SELECT count(*) FROM fire_events f WHERE f.datetime_utc > v.s AND f.datetime_utc <= v.e)::BIGINT AS row_count
FROM v
"""

BATCH_PAYLOADS_SQL = _RUNS + """
SELECT win.run_id, win.window_index, any_value(win.window_end) AS window_end, any_value(win.speed) AS speed,
       any_value(CASE WHEN win.w <= 24 THEN 2.0 WHEN win.w <= 72 THEN 1.0 WHEN win.w <= 168 THEN 0.5 ELSE 0.25 END) AS fade_duration,
       count(*)::BIGINT AS fire_count, list(f.id ORDER BY f.datetime_utc, f.id) AS fire_ids
FROM win JOIN fire_events f ON f.datetime_utc > win.window_start AND f.datetime_utc <= win.window_end
GROUP BY 1, 2
"""

REPLAY_PAYLOAD_PARTS_SQL = _RUNS + """
, numbered AS (
  SELECT win.*, f.id, f.datetime_utc,
         CASE win.speed WHEN 'slowest' THEN 10 WHEN 'normal' THEN 45 WHEN 'fast' THEN 105 WHEN 'fastest' THEN 210 ELSE 15 END AS batch,
         row_number() OVER (PARTITION BY win.run_id, win.window_index ORDER BY f.datetime_utc, f.id) AS k,
         row_number() OVER (PARTITION BY win.run_id ORDER BY win.window_index, f.datetime_utc, f.id) AS of_run,
         count(*) OVER (PARTITION BY win.run_id, win.window_index) AS window_fires
  FROM win JOIN fire_events f ON f.datetime_utc > win.window_start AND f.datetime_utc <= win.window_end
)
SELECT run_id, window_index, ((k - 1) // batch + 1)::INT AS part_no,
       any_value((window_fires + batch - 1) // batch)::INT AS part_count, any_value(window_end) AS window_end,
       any_value(speed) AS speed,
       any_value(CASE WHEN w <= 24 THEN 2.0 WHEN w <= 72 THEN 1.0 WHEN w <= 168 THEN 0.5 ELSE 0.25 END) AS fade_duration,
       count(*) AS part_fires, any_value(window_fires) AS window_fires, max(of_run) AS total_fires,
       list(id ORDER BY datetime_utc, id) AS fire_ids
FROM numbered GROUP BY 1, 2, 3
"""

GAP_CUTOFF_SQL = _RUNS + """
, trig AS (
  SELECT wc.run_id, wc.window_index, wc.window_start FROM wc
  WHERE wc.fire_count = 0 AND NOT EXISTS (
    SELECT 1 FROM fire_events f
    WHERE f.datetime_utc > wc.window_start AND f.datetime_utc <= least(wc.window_start + INTERVAL 30 DAY, wc.e))
), first_trig AS (
  SELECT run_id, min(window_index) AS k, arg_min(window_start, window_index) AS stop_at FROM trig GROUP BY 1
)
SELECT wc.run_id, count(*) FILTER (WHERE ft.k IS NULL OR wc.window_index < ft.k)::INT AS windows_emitted,
       coalesce(sum(wc.fire_count) FILTER (WHERE ft.k IS NULL OR wc.window_index < ft.k), 0)::BIGINT AS rows_emitted,
       any_value(ft.stop_at) AS stop_at
FROM wc LEFT JOIN first_trig ft USING (run_id) GROUP BY wc.run_id
"""

SCHEDULED_BATCHES_SQL = _RUNS + """
, seg0 AS (
  SELECT run_id, 1 AS from_k, w, 1 AS prio FROM v
  UNION ALL
  SELECT c.run_id, c.at_window + 1, CASE c.speed WHEN 'slowest' THEN 6 WHEN 'slow' THEN 24 WHEN 'normal' THEN 72
             WHEN 'fast' THEN 168 WHEN 'fastest' THEN 336 END, 0
  FROM speed_changes c JOIN v USING (run_id)
  WHERE c.speed IN ('slowest', 'slow', 'normal', 'fast', 'fastest') AND c.at_window >= 0
), seg1 AS (
  SELECT run_id, from_k, arg_min(w, (prio, w)) AS w FROM seg0 GROUP BY 1, 2
), seg2 AS (
  SELECT *, lead(from_k) OVER (PARTITION BY run_id ORDER BY from_k) - from_k AS len FROM seg1
), seg3 AS (
  SELECT seg2.*, coalesce(sum(seg2.len * seg2.w) OVER (PARTITION BY seg2.run_id ORDER BY seg2.from_k
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off_h, v.s, v.e
  FROM seg2 JOIN v USING (run_id)
), seg4 AS (
  SELECT *, s + to_hours(off_h::BIGINT) AS s0 FROM seg3
), seg5 AS (
  SELECT *, CASE WHEN len IS NULL THEN ceil(epoch(e - s0) / 3600.0 / w)
                 ELSE least(len, ceil(epoch(e - s0) / 3600.0 / w)) END AS n
  FROM seg4 WHERE s0 < e
), w2 AS (
  SELECT run_id, (from_k + i)::INT AS window_index, s0 + to_hours((i * w)::BIGINT) AS window_start,
         least(s0 + to_hours(((i + 1) * w)::BIGINT), e) AS window_end, w::INT AS width_hours
  FROM seg5, range(0, n::BIGINT) t(i)
)
SELECT w2.run_id, w2.window_index, w2.window_start, w2.window_end, w2.width_hours, count(f.id)::BIGINT AS fire_count
FROM w2 LEFT JOIN fire_events f ON f.datetime_utc > w2.window_start AND f.datetime_utc <= w2.window_end
GROUP BY ALL
"""
