"""Replay window edges, stream equals batch across a restart, and exact seeded sampling."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ashmap.operators import replay, sampling
from ashmap.tables import read_table

UTC = dt.timezone.utc


def _det(spark, times):
    rows = [(i + 1, t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "id long, datetime_utc timestamp")


def test_windows_are_right_closed_and_clamped(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    times = [day, day + dt.timedelta(hours=6), day + dt.timedelta(hours=6, minutes=1),
             day + dt.timedelta(hours=15), day + dt.timedelta(hours=15, minutes=1)]
    runs = spark.createDataFrame([(1, "2024-01-01", "2024-01-01 15:00:00", "slowest")],
                                 "run_id int, start_date string, end_date string, speed string")
    feed = replay.replay_feed(_det(spark, times), runs).orderBy("window_index").collect()
    assert [r.window_end.astimezone(UTC).hour for r in feed] == [6, 12, 15]
    assert [r.fire_count for r in feed] == [1, 1, 1]
    assert [r.total_fires for r in feed] == [1, 2, 3]
    payload = replay.batch_payloads(_det(spark, times), runs).orderBy("window_index").collect()
    assert [list(p.fire_ids) for p in payload] == [[2], [3], [4]]


def test_invalid_runs_give_no_rows(spark):
    runs = spark.createDataFrame([(1, "2024-01-01", None, "slow"), (2, "2024-02-01", "2024-01-01", "slow"),
                                  (3, "2024-01-01", "2024-01-03", "warp")],
                                 "run_id int, start_date string, end_date string, speed string")
    feed = replay.replay_feed(_det(spark, [dt.datetime(2024, 1, 2, tzinfo=UTC)]), runs).collect()
    assert {r.run_id for r in feed} == {3}
    assert {r.speed for r in feed} == {"slow"}


def test_scheduled_width_changes(spark):
    runs = spark.createDataFrame([(1, "2024-01-01", "2024-01-10", "slow")],
                                 "run_id int, start_date string, end_date string, speed string")
    changes = spark.createDataFrame([(1, 2, "slowest"), (1, 2, "normal"), (1, 3, "turbo")],
                                    "run_id int, at_window int, speed string")
    w = replay.scheduled_windows(runs, changes).orderBy("window_index").collect()
    assert [r.width_hours for r in w[:4]] == [24, 24, 6, 6]
    assert w[-1].window_end.astimezone(UTC) == dt.datetime(2024, 1, 10, tzinfo=UTC)
    starts = [r.window_start for r in w]
    ends = [r.window_end for r in w]
    assert starts[1:] == ends[:-1]


def test_split_is_exact_and_partition_independent(spark):
    df = spark.range(0, 1003).select(F.col("id"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    a = sampling.stratified_split(df, "label", 0.2, 42)
    b = sampling.stratified_split(df.repartition(13), "label", 0.2, 42)
    counts = {(r.label, r.split): r["count"] for r in a.groupBy("label", "split").count().collect()}
    n1 = df.where("label = 1").count()
    assert counts[(1, "test")] == math.ceil(0.2 * n1)
    assert counts[(0, "test")] == math.ceil(0.2 * (1003 - n1))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_resampling_laws(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 5 == 0).cast("int").alias("label"))
    u = sampling.undersample(df, "label", 42)
    agg = {r.label: (r.n, r.s) for r in u.groupBy("label").agg(F.count("*").alias("n"), F.sum("copies").alias("s")).collect()}
    assert agg[1] == (100, 100) and agg[0][1] == 100
    o = sampling.oversample(df, "label", 42)
    agg = {r.label: r.s for r in o.groupBy("label").agg(F.sum("copies").alias("s")).collect()}
    assert agg == {0: 400, 1: 400}
    assert sorted(map(tuple, u.collect())) == sorted(map(tuple, sampling.undersample(df.repartition(7), "label", 42).collect()))
    none = sampling.undersample(df.where("label = 1"), "label", 42)
    assert none.where("label = 0").count() == 0


def test_random_sample_is_repeatable(spark):
    df = spark.range(0, 5000)
    a = {r.id for r in sampling.random_sample(df, 100, 7).collect()}
    b = {r.id for r in sampling.random_sample(df.repartition(11), 100, 7).collect()}
    assert a == b and len(a) == 100
    assert sampling.random_sample(df.limit(10), 100, 7).count() == 10


def test_positions_split_a_hot_key_without_changing_order(spark):
    from ashmap.functions.ranking import positions
    n = 150_000  # one coarse key holding every row, more than two numbering blocks
    df = spark.range(0, n).select(F.lit("same").alias("k"), (F.col("id") * 3).alias("pos_src"))
    out = positions(df.repartition(9), ["k"], ["pos_src"], name="p", block_by="pos_src")
    bad = out.where(F.col("p") != F.col("pos_src") / 3 + 1).count()
    assert bad == 0 and out.count() == n


@pytest.mark.parametrize("limit, offset", [(300, 1000), (5, 0), (10, 10**9)])
def test_page_equals_a_full_sort(spark, sf_small, limit, offset):
    from ashmap.operators import reports
    det = spark.read.parquet(f"{sf_small}/fire_events.parquet")
    ordered = sorted((r["datetime_utc"], r["id"]) for r in det.select("datetime_utc", "id").collect())
    page = reports.chronological_page(det, limit, offset).orderBy("row_pos").collect()
    assert [(r["row_pos"], r["id"]) for r in page] == [
        (offset + 1 + k, i) for k, (_, i) in enumerate(ordered[offset:offset + limit])]


def test_written_messages_hold_full_records(spark, sf_small, tmp_path):
    detections, runs = read_table(spark, sf_small, "fire_events"), read_table(spark, sf_small, "playback_runs")
    replay.write_payload_parts(detections, runs, str(tmp_path / "messages"))
    fires = spark.read.json(str(tmp_path / "messages")).selectExpr("inline(fires)")
    assert set(fires.columns) == set(detections.columns)
    assert fires.count() == replay.range_count(detections, runs).agg({"row_count": "sum"}).first()[0]
    assert fires.select("id", "satellite", "frp").exceptAll(fires.select("id").join(detections, "id").select("id", "satellite", "frp")).count() == 0


def test_first_by_hash_are_the_lowest_ranks(spark):
    from ashmap.functions.ranking import first_by_hash, hash_ranks

    df = spark.range(3000).withColumn("label", (F.col("id") % 7 == 0).cast("int"))
    for wanted in (F.lit(0), F.lit(100), F.col("_size"), F.ceil(F.col("_size") / 3)):
        first = {r.id for r in first_by_hash(df, "id", 5, wanted, ["label"]).where("_first").collect()}
        assert first == {r.id for r in hash_ranks(df, "id", 5, ["label"]).where(F.col("_rank") < wanted).collect()}
    plan = first_by_hash(df, "id", 5, F.lit(100), ["label"]).where("not _first").select("id")
    assert plan.count() == 2800
