"""Event-time replay of detections: right-closed windows per playback run.

A run replays detections with ``start < datetime_utc <= end`` as consecutive windows
``(start + (k-1) w, min(start + k w, end)]``. The window spine of every run is generated with
``sequence`` + ``explode`` (its size depends on the time span, not on the data). Detections
are assigned to windows with an equi-join on the UTC day, which every window is expanded to,
followed by the exact bound test -- no nested-loop or cross join. Counts are aggregated per
(run, window) with partial aggregation; running totals and look-aheads are window functions
over the small per-window table, partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ashmap.functions.ranking import positions
from ashmap.functions.timeutil import MICROS_PER_HOUR, parse_date_or_datetime, utc_epoch_day

# Replay speeds: key -> window width in data hours. Unknown keys replay at 'slow'.
SPEED_HOURS = (("slowest", 6), ("slow", 24), ("normal", 72), ("fast", 168), ("fastest", 336))
DEFAULT_SPEED = "slow"
# Marker fade by window width: (max width hours, fade seconds); wider windows fade in 0.25 s.
FADE_BY_WIDTH = ((24, 2.0), (72, 1.0), (168, 0.5))
WIDEST_FADE = 0.25
# Most detections in one part of a window's message, by speed.
PART_SIZES = (("slowest", 10), ("slow", 15), ("normal", 45), ("fast", 105), ("fastest", 210))


def _speed_map():
    return F.create_map(*[x for k, h in SPEED_HOURS for x in (F.lit(k), F.lit(h))])


def speed_hours(speed) -> F.Column:
    """Width in hours of a known speed key, NULL otherwise."""
    return F.try_element_at(_speed_map(), speed)


def fade_duration(width_hours) -> F.Column:
    expr = None
    for limit, fade in FADE_BY_WIDTH:
        expr = F.when(width_hours <= limit, F.lit(fade)) if expr is None else expr.when(width_hours <= limit, F.lit(fade))
    return expr.otherwise(F.lit(WIDEST_FADE))


def valid_runs(runs: DataFrame) -> DataFrame:
    """(run_id, start, end, speed, width_hours) of runs with readable dates and end > start."""
    known = speed_hours(F.col("speed")).isNotNull()
    eff = F.when(known, F.col("speed")).otherwise(F.lit(DEFAULT_SPEED))
    parsed = runs.select("run_id", parse_date_or_datetime(F.col("start_date")).alias("start"),
                         parse_date_or_datetime(F.col("end_date")).alias("end"), eff.alias("speed"))
    return (parsed.where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") > F.col("start")))
            .withColumn("width_hours", speed_hours(F.col("speed")).cast("int")))


def run_windows(runs: DataFrame) -> DataFrame:
    """Fixed-width windows of each valid run: run_id, window_index, window_start, window_end, ..."""
    r = valid_runs(runs)
    w_us = F.col("width_hours").cast("long") * MICROS_PER_HOUR
    span = F.unix_micros("end") - F.unix_micros("start")
    k_max = ((span + w_us - 1) / w_us).cast("long")
    out = r.withColumn("window_index", F.explode(F.sequence(F.lit(1).cast("long"), k_max)))
    ws = F.unix_micros("start") + (F.col("window_index") - 1) * w_us
    we = F.least(ws + w_us, F.unix_micros("end"))
    return out.select("run_id", F.col("window_index").cast("int").alias("window_index"),
                      F.timestamp_micros(ws).alias("window_start"), F.timestamp_micros(we).alias("window_end"),
                      "speed", "width_hours", "start", "end")


def assign_to_windows(detections: DataFrame, windows: DataFrame, cols=("id", "datetime_utc")) -> DataFrame:
    """Pair each detection with every window (any run) containing it: ws < t <= we.

    Windows are expanded to the UTC days they touch and joined on the day; a detection meets
    only the few windows of its own day, then the exact test keeps the right one per run.
    """
    days = windows.select("run_id", "window_index", "window_start", "window_end",
                          F.explode(F.sequence(utc_epoch_day(F.col("window_start")),
                                               utc_epoch_day(F.col("window_end")))).alias("_day"))
    det = detections.select(*cols).withColumn("_day", utc_epoch_day(F.col("datetime_utc")))
    return (det.join(days, "_day").where((F.col("datetime_utc") > F.col("window_start"))
                                          & (F.col("datetime_utc") <= F.col("window_end"))).drop("_day"))


def window_counts(detections: DataFrame, windows: DataFrame) -> DataFrame:
    """Every window with fire_count (0 when empty) and the first detection time in it."""
    counts = (assign_to_windows(detections, windows).groupBy("run_id", "window_index")
              .agg(F.count(F.lit(1)).alias("fire_count"), F.min("datetime_utc").alias("first_time")))
    return (windows.join(counts, ["run_id", "window_index"], "left")
            .withColumn("fire_count", F.coalesce(F.col("fire_count"), F.lit(0)).cast("long")))


def replay_feed(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and window: count, running total, still-visible count and fade setting."""
    wc = window_counts(detections, run_windows(runs))
    by_run = Window.partitionBy("run_id").orderBy("window_index")
    fade = fade_duration(F.col("width_hours"))
    life = F.ceil(fade * 2)
    lagged = [F.coalesce(F.lag("fire_count", i).over(by_run), F.lit(0)) for i in (1, 2, 3)]
    active = (F.col("fire_count") + F.when(life >= 2, lagged[0]).otherwise(0)
              + F.when(life >= 3, lagged[1]).otherwise(0) + F.when(life >= 4, lagged[2]).otherwise(0))
    return wc.select(
        "run_id", "window_index", "window_start", "window_end", "speed", "fire_count",
        F.sum("fire_count").over(by_run.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("total_fires"),
        active.cast("long").alias("active_count"), fade.alias("fade_duration"))


def batch_payloads(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """One message per non-empty window: its detection ids in (time, id) order."""
    windows = run_windows(runs)
    rows = assign_to_windows(detections, windows)
    grouped = rows.groupBy("run_id", "window_index").agg(
        F.array_sort(F.collect_list(F.struct("datetime_utc", "id"))).alias("_rows"))
    return (grouped.join(windows, ["run_id", "window_index"]).select(
        "run_id", "window_index", "window_end", "speed", fade_duration(F.col("width_hours")).alias("fade_duration"),
        F.size("_rows").cast("long").alias("fire_count"),
        F.transform("_rows", lambda r: r["id"]).alias("fire_ids")))


def payload_parts(detections: DataFrame, runs: DataFrame, cols=("latitude", "longitude", "brightness", "frp")) -> DataFrame:
    """Each window's detections in (time, id) order, cut into parts of the speed's batch size.

    ``fires`` holds a part's detections with their time, id and ``cols``. Detections are numbered
    from counts per time and block of ids, so neither a window nor an instant has to fit in one task.
    """
    windows = run_windows(runs)
    counts = (assign_to_windows(detections, windows).groupBy("run_id", "window_index")
              .agg(F.count("*").alias("window_fires")))
    earlier = lambda window: F.coalesce(F.sum("window_fires").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    batch = F.create_map(*[F.lit(x) for pair in PART_SIZES for x in pair])[F.col("speed")]
    counts = counts.join(windows, ["run_id", "window_index"]).select(
        "run_id", "window_index", "window_end", "speed", fade_duration(F.col("width_hours")).alias("fade_duration"),
        "window_fires", batch.alias("batch"), earlier(Window.orderBy("run_id", "window_index")).alias("before"),
        earlier(Window.partitionBy("run_id").orderBy("window_index")).alias("before_in_run"))
    rows = assign_to_windows(detections, windows, ("id", "datetime_utc", *cols))
    numbered = positions(rows, ["run_id", "window_index", "datetime_utc"], ["id"], block_by="id")
    parts = (numbered.select("run_id", "window_index", "pos", F.struct("datetime_utc", "id", *cols).alias("fire"))
             .join(counts.select("run_id", "window_index", "before", "batch"), ["run_id", "window_index"])
             .groupBy("run_id", "window_index", F.ceil((F.col("pos") - F.col("before")) / F.col("batch")).cast("int").alias("part_no"))
             .agg(F.array_sort(F.collect_list("fire")).alias("fires")))
    return parts.join(counts, ["run_id", "window_index"]).select(
        "run_id", "window_index", "part_no", F.ceil(F.col("window_fires") / F.col("batch")).cast("int").alias("part_count"),
        "window_end", "speed", "fade_duration", F.size("fires").cast("long").alias("part_fires"), "window_fires",
        (F.col("before_in_run") + F.least(F.col("part_no") * F.col("batch"), F.col("window_fires"))).alias("total_fires"), "fires")


def replay_payload_parts(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """The parts of every window's message, with the ids of their detections."""
    return payload_parts(detections, runs, ()).withColumn("fire_ids", F.col("fires.id")).drop("fires")


def write_payload_parts(detections: DataFrame, runs: DataFrame, path: str) -> None:
    """Write each part as one JSON message that holds all columns of its detections."""
    payload_parts(detections, runs, [c for c in detections.columns if c not in ("id", "datetime_utc")]).write.mode("error").json(path)


def range_count(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows each valid run will replay (the sum of its window counts)."""
    return (window_counts(detections, run_windows(runs)).groupBy("run_id")
            .agg(F.sum("fire_count").cast("long").alias("row_count")))


def gap_cutoff(detections: DataFrame, runs: DataFrame, look_ahead_days: int = 30) -> DataFrame:
    """Where each run stops early: the first empty window with no row in the next days.

    A window (a, b] triggers when it is empty and no detection has a < t <= min(a + days, end).
    Rows after an empty window lie in later windows of the run, so the first later detection
    time is a look-ahead over the per-window table.
    """
    wc = window_counts(detections, run_windows(runs))
    ahead = Window.partitionBy("run_id").orderBy("window_index").rowsBetween(1, Window.unboundedFollowing)
    limit = F.least(F.timestamp_micros(F.unix_micros("window_start") + int(look_ahead_days) * 24 * MICROS_PER_HOUR), F.col("end"))
    nxt = F.min("first_time").over(ahead)
    flagged = wc.withColumn("_trig", (F.col("fire_count") == 0) & (nxt.isNull() | (nxt > limit)))
    first = flagged.where("_trig").groupBy("run_id").agg(
        F.min("window_index").alias("_k"), F.min_by("window_start", "window_index").alias("stop_at"))
    per_run = flagged.join(first, "run_id", "left")
    before = F.col("_k").isNull() | (F.col("window_index") < F.col("_k"))
    return per_run.groupBy("run_id").agg(
        F.count_if(before).cast("int").alias("windows_emitted"),
        F.sum(F.when(before, F.col("fire_count")).otherwise(0)).cast("long").alias("rows_emitted"),
        F.first("stop_at").alias("stop_at"))


def scheduled_windows(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Windows of runs whose width changes: a change at window a applies from window a + 1.

    Changes with unknown speeds are ignored; several at one (run, window) keep the shortest
    width. Segments get their start time from a running sum of the widths before them; each
    segment is expanded into its windows and the run ends at the window that reaches ``end``.
    """
    r = valid_runs(runs)
    base = r.select("run_id", F.lit(1).alias("from_k"), F.col("width_hours").alias("w"), F.lit(1).alias("_prio"))
    ch = (changes.select("run_id", (F.col("at_window") + 1).alias("from_k"),
                         speed_hours(F.col("speed")).alias("w"), F.lit(0).alias("_prio"))
          .where(F.col("w").isNotNull() & (F.col("from_k") >= 1)))
    both = base.unionByName(ch).join(r.select("run_id"), "run_id", "left_semi")
    seg = (both.groupBy("run_id", "from_k").agg(F.min(F.struct("_prio", "w")).alias("_b"))
           .select("run_id", "from_k", F.col("_b.w").cast("int").alias("w")))
    by_run = Window.partitionBy("run_id").orderBy("from_k")
    seg = seg.withColumn("_len", F.lead("from_k").over(by_run) - F.col("from_k"))
    seg = seg.withColumn("_us", F.col("_len").cast("long") * F.col("w").cast("long") * MICROS_PER_HOUR)
    seg = seg.withColumn("_off", F.coalesce(F.sum("_us").over(by_run.rowsBetween(Window.unboundedPreceding, -1)),
                                            F.lit(0)).cast("long"))
    seg = seg.join(r.select("run_id", "start", "end"), "run_id")
    s0 = F.unix_micros("start") + F.col("_off")
    w_us = F.col("w").cast("long") * MICROS_PER_HOUR
    need = ((F.unix_micros("end") - s0 + w_us - 1) / w_us).cast("long")
    n = F.when(F.col("_len").isNull(), need).otherwise(F.least(need, F.col("_len").cast("long")))
    seg = seg.withColumn("_s0", s0).withColumn("_n", n).where(F.col("_s0") < F.unix_micros("end"))
    out = seg.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
    ws = F.col("_s0") + F.col("_i") * w_us
    return out.select("run_id", (F.col("from_k") + F.col("_i")).cast("int").alias("window_index"),
                      F.timestamp_micros(ws).alias("window_start"),
                      F.timestamp_micros(F.least(ws + w_us, F.unix_micros("end"))).alias("window_end"),
                      F.col("w").alias("width_hours"))


def scheduled_batches(detections: DataFrame, runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Per window of a run with speed changes: its bounds, width and detection count."""
    windows = scheduled_windows(runs, changes)
    counts = (assign_to_windows(detections, windows).groupBy("run_id", "window_index")
              .agg(F.count(F.lit(1)).alias("fire_count")))
    return (windows.join(counts, ["run_id", "window_index"], "left")
            .select("run_id", "window_index", "window_start", "window_end", "width_hours",
                    F.coalesce("fire_count", F.lit(0)).cast("long").alias("fire_count")))


def replay_messages(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """The replay feed as messages: one 'fire_update' per non-empty window and one
    'end_of_data' per run, each with a JSON payload.

    A fire_update carries its detections in (time, id) order with position and temperatures,
    the window end as timestamp, the speed and fade setting, and statistics: rows in the run,
    rows processed up to this window and the current event time. Columns: run_id,
    window_index, kind, payload.
    """
    windows = run_windows(runs)
    rows = assign_to_windows(detections, windows, cols=("id", "datetime_utc", "latitude", "longitude",
                                                        "brightness", "frp"))
    fires = rows.groupBy("run_id", "window_index").agg(F.array_sort(F.collect_list(F.struct(
        "datetime_utc", "id", "latitude", "longitude", "brightness", "frp"))).alias("fires"))
    feed = replay_feed(detections, runs)
    per_run = feed.groupBy("run_id").agg(F.sum("fire_count").cast("long").alias("total_rows"),
                                         F.max("window_index").alias("last_window"),
                                         F.max("window_end").alias("end"))
    msgs = (fires.join(feed, ["run_id", "window_index"]).join(per_run, "run_id")
            .select("run_id", "window_index", F.lit("fire_update").alias("kind"),
                    F.to_json(F.struct(
                        F.col("fires"), F.col("window_end").alias("timestamp"), "speed", "fade_duration",
                        F.struct("total_rows", F.col("total_fires").alias("rows_processed"),
                                 F.col("window_end").alias("current_time")).alias("statistics"))).alias("payload")))
    ends = per_run.select("run_id", (F.col("last_window") + 1).cast("int").alias("window_index"),
                          F.lit("end_of_data").alias("kind"),
                          F.to_json(F.struct(F.col("total_rows"), F.col("end").alias("timestamp"))).alias("payload"))
    return msgs.unionByName(ends)


def write_window_rows(detections: DataFrame, runs: DataFrame, path: str) -> None:
    """Write the replay feed as rows, one folder per (run_id, window_index).

    The scalable form of the payloads: rows are range-partitioned on (run, window, time, id)
    and sorted within files, so a consumer reads a window's folder in order and no window is
    ever assembled into a single row, however dense it is.
    """
    rows = assign_to_windows(detections, run_windows(runs),
                             cols=("id", "datetime_utc", "latitude", "longitude", "brightness", "frp"))
    (rows.repartitionByRange("run_id", "window_index", "datetime_utc", "id")
     .sortWithinPartitions("run_id", "window_index", "datetime_utc", "id")
     .write.mode("overwrite").partitionBy("run_id", "window_index").parquet(path))
