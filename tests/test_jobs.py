"""Job-level steps: match table with dry run and reports, archive verification summary,
replay messages with end markers, request scoring with quarantine."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ashmap.operators import matching_job, replay
from ashmap.tables import read_table


def test_matching_job(spark, sf_small, tmp_path):
    det, inc = read_table(spark, sf_small, "fire_events"), read_table(spark, sf_small, "incident_reports")
    dry = matching_job.run_matching(spark, det, inc, None, dry_run=True)
    out = str(tmp_path / "matches")
    full = matching_job.run_matching(spark, det, inc, out)
    assert dry["matches"] == full["matches"] == spark.read.parquet(out).count()
    assert sum(r.match_count for r in full["tiers"].collect()) == full["matches"]
    assert full["rate"].first().matches_found == full["matches"]


def test_replay_messages(spark, sf_small):
    det, runs = read_table(spark, sf_small, "fire_events"), read_table(spark, sf_small, "playback_runs")
    msgs = replay.replay_messages(det, runs)
    ends = msgs.where("kind = 'end_of_data'").collect()
    feed = replay.replay_feed(det, runs)
    assert {r.run_id for r in ends} == {r.run_id for r in feed.select("run_id").distinct().collect()}
    updates = msgs.where("kind = 'fire_update'")
    nonempty = feed.where("fire_count > 0").count()
    assert updates.count() == nonempty
    one = json.loads(updates.orderBy("run_id", "window_index").first().payload)
    times = [f["datetime_utc"] for f in one["fires"]]
    assert times == sorted(times) and one["statistics"]["rows_processed"] >= len(one["fires"])


def test_request_scoring_job(spark, sf_small, tmp_path):
    from ashmap.plans import model as jobs
    jobs.load_or_train(spark, sf_small)
    posted = read_table(spark, sf_small, "score_requests")
    paths = jobs.run_request_scoring(spark, posted, jobs.model_path(spark, sf_small), str(tmp_path / "s"),
                                     with_features=True)
    scores = spark.read.parquet(paths["scores"])
    assert "thermal_intensity" in scores.columns
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert os.path.exists(paths["rejects"])


def test_window_rows_match_payloads(spark, sf_small, tmp_path):
    det, runs = read_table(spark, sf_small, "fire_events"), read_table(spark, sf_small, "playback_runs")
    out = str(tmp_path / "windows")
    replay.write_window_rows(det, runs, out)
    written = spark.read.parquet(out).groupBy("run_id", "window_index").count()
    payloads = replay.batch_payloads(det, runs).select("run_id", "window_index", F.col("fire_count").alias("count"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, payloads.collect()))
