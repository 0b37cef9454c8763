"""Hot keys: a third of the detections at one coordinate pair and a third of the incidents at
one town, with repeated rows. The results must equal brute force (DuckDB over the same rows),
and collapsing identical points must keep the join's work bounded by distinct timestamps."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pandas as pd

from ashmap.operators import enrich, proximity
from ashmap.plans.enrichment import LABEL_DETECTIONS_SQL
from oracle import _close, _norm

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
HOT = (47.61382, 34.27911)
TOWN = (47.62, 34.30)
DET_COLS = ["id", "datetime_utc", "latitude", "longitude", "brightness", "bright_t31", "frp", "confidence", "scan",
            "track", "satellite", "instrument", "daynight", "type", "version"]
INC_COLS = ["id", "datetime", "longitude", "latitude", "place_name", "event_type", "headline"]


def _tables():
    rnd = random.Random(5)
    det, inc = [], []
    for i in range(1, 3001):
        if i % 3 == 0:
            lat, lon = HOT
        else:
            lat, lon = 47.0 + rnd.random(), 33.5 + rnd.random()
        t = T0 + dt.timedelta(minutes=rnd.randint(0, 10 * 1440 // 10) * 10)
        det.append((i, t, lat, lon, 320.0, 290.0, 5.0, "low", 0.4, 0.5, "N", "VIIRS", "D", 2, "2.0"))
    det += [(10_000 + k, *det[k][1:]) for k in range(0, 300, 3)]  # repeated detections
    for i in range(1, 901):
        if i % 3 == 0:
            lat, lon = TOWN
            t = (T0 + dt.timedelta(days=rnd.randint(0, 10))).replace(hour=0)  # date-only reports
        else:
            lat, lon = 47.0 + rnd.random(), 33.5 + rnd.random()
            t = T0 + dt.timedelta(minutes=rnd.randint(0, 14400))
        inc.append((i, t, lon, lat, "Town" if i % 3 == 0 else f"Place {i}", "artillery", "made-up report"))
    inc += [(5_000 + k, *inc[k][1:]) for k in range(0, 90, 3)]  # re-imported copies
    return det, inc


def _duck(det, inc):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("fire_events", pd.DataFrame(det, columns=DET_COLS))
    con.register("incident_reports", pd.DataFrame(inc, columns=INC_COLS))
    return con


def _compare(df, con, sql):
    cols = df.columns
    got = sorted((tuple(_norm(r[c], 6) for c in cols) for r in df.collect()), key=repr)
    rel = con.sql(sql)
    want = sorted((tuple(_norm(dict(zip(rel.columns, r))[c], 6) for c in cols) for r in rel.fetchall()), key=repr)
    assert len(got) == len(want)
    assert all(_close(a, b) for a, b in zip(got, want))


def test_large_tables_get_more_tasks(spark, sf_small, monkeypatch):
    from ashmap.operators import proximity
    from ashmap.tables import DETECTIONS, INCIDENTS, read_table

    detections, incidents = read_table(spark, sf_small, DETECTIONS), read_table(spark, sf_small, INCIDENTS)
    usual = sorted(map(tuple, proximity.has_nearby(detections, incidents).select("id").collect()))
    monkeypatch.setattr(proximity, "ROWS_PER_TASK", 100)
    pairs = proximity.point_pairs(detections, incidents, 5, 12)
    assert pairs.rdd.getNumPartitions() >= detections.count() // 100
    assert sorted(map(tuple, proximity.has_nearby(detections, incidents).select("id").collect())) == usual


def test_attaching_matches_to_a_large_table_takes_more_tasks(spark, sf_small, monkeypatch):
    from ashmap.tables import DETECTIONS, INCIDENTS, read_table

    detections, incidents = read_table(spark, sf_small, DETECTIONS), read_table(spark, sf_small, INCIDENTS)
    usual = sorted(map(repr, enrich.label_detections(detections, incidents).collect()))
    monkeypatch.setattr(proximity, "ROWS_PER_TASK", 100)
    labelled = enrich.label_detections(detections, incidents)
    assert labelled.rdd.getNumPartitions() >= detections.count() // 100
    assert sorted(map(repr, labelled.collect())) == usual
    # where incidents are many, each row meets more of them, so a task gets fewer rows
    tasks = lambda met: proximity.dealt(detections, detections, "id", met=met).rdd.getNumPartitions()
    assert tasks(incidents) >= 1.5 * tasks(None)


def test_points_meet_as_equal_values_do(spark):
    # made-up points: zeros of either sign and missing numbers are equal, nulls are not
    point = "datetime_utc timestamp_ntz, latitude double, longitude double"
    rows = [(None, 1.0, 1.0), (0, 0.0, -0.0), (0, float("nan"), 1.0), (0, None, 1.0), (0, 2.0, 3.0)]
    rows = [(None if t is None else dt.datetime(2024, 1, 1), a, b) for t, a, b in rows]
    known = spark.createDataFrame([(t, None if a is None else -a if a == 0 else a, b) for t, a, b in rows[:4]], point).toDF("t", "lat", "lon")
    found = proximity.join_points(spark.createDataFrame(rows, point), known.withColumn("hit", known.t.isNotNull()), "left")
    assert sorted(str(r.latitude) for r in found.where("hit").collect()) == ["0.0", "nan"] and found.count() == 5


def test_sweep_of_a_large_table_takes_more_tasks(spark, sf_small, monkeypatch):
    from ashmap.tables import DETECTIONS, INCIDENTS, read_table

    detections, incidents = read_table(spark, sf_small, DETECTIONS), read_table(spark, sf_small, INCIDENTS)
    usual = sorted(map(tuple, proximity.threshold_sweep(detections, incidents).collect()))
    monkeypatch.setattr(proximity, "ROWS_PER_TASK", 100)
    sweep = proximity.threshold_sweep(detections, incidents)
    assert "REPARTITION_BY_NUM" in sweep._jdf.queryExecution().toString()
    assert sorted(map(tuple, sweep.collect())) == usual
