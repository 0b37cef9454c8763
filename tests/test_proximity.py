"""Cell-keyed proximity join against brute force, including poles, the antimeridian and
duplicate points; tier thresholds; and both "best match" rules."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from ashmap.functions.geo import haversine_km
from ashmap.operators import enrich, proximity

T0 = dt.datetime(2024, 3, 15, 12, 0, tzinfo=dt.timezone.utc)
DET_SCHEMA = ("id long, datetime_utc timestamp, latitude double, longitude double, brightness double, "
              "bright_t31 double, frp double, confidence string, scan double, track double, satellite string, "
              "instrument string, daynight string, type int, version string")
INC_SCHEMA = ("id long, datetime timestamp, longitude double, latitude double, place_name string, "
              "event_type string, headline string")


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def det_row(i, t, lat, lon):
    return (i, t, lat, lon, 300.0, 280.0, 1.0, "low", 0.5, 0.5, "N", "VIIRS", "D", 0, "2")


def inc_row(i, t, lat, lon, event="artillery", place="Town"):
    return (i, t, lon, lat, place, event, "made-up headline for a test")


def random_points(n, seed, centres):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        c = rnd.choice(centres)
        lat = max(-90.0, min(90.0, c[0] + rnd.uniform(-0.08, 0.08)))
        lon = ((c[1] + rnd.uniform(-0.12, 0.12) + 180) % 360) - 180
        t = T0 + dt.timedelta(minutes=rnd.randint(-1800, 1800))
        out.append((i + 1, t, lat, lon))
    return out


CENTRES = [(50.0, 30.0), (89.97, 10.0), (-89.98, -120.0), (10.0, 179.99), (10.0, -179.99), (0.0, 0.0), (64.0, -20.0)]


def test_near_pairs_equals_brute_force(spark):
    dets = random_points(400, 1, CENTRES)
    incs = random_points(300, 2, CENTRES)
    # repeated points on both sides
    dets += [(1000 + i, *dets[i][1:]) for i in range(20)]
    incs += [(1000 + i, *incs[i][1:]) for i in range(20)]
    ddf = spark.createDataFrame([det_row(*r) for r in dets], DET_SCHEMA)
    idf = spark.createDataFrame([inc_row(*r) for r in incs], INC_SCHEMA)
    for km, hours in [(5.0, 12.0), (1.0, 2.0), (20.0, 48.0), (0.0, 0.0)]:
        got = {(r.fire_id, r.incident_id) for r in proximity.proximity_pairs(ddf, idf, km, hours).collect()}
        want, edge = set(), set()
        for d, i in itertools.product(dets, incs):
            dist = _hav(d[2:], i[2:])
            gap = abs((d[1] - i[1]).total_seconds()) / 3600.0
            if dist <= km and gap <= hours:
                want.add((d[0], i[0]))
            if abs(dist - km) < 1e-6 and gap <= hours:
                edge.add((d[0], i[0]))  # within rounding of the distance limit: either way is fine
        assert got - edge == want - edge, (km, hours, sorted((got ^ want) - edge)[:5])


@pytest.mark.parametrize("lat, gap_h, tier", [
    (50.008, 2.0, "high"), (50.008, 2.5, "medium"), (50.017, 6.0, "medium"), (50.017, 6.5, "low"),
    (50.044, 12.0, "low"), (50.045, 0.0, None), (50.000, 12.5, None)])
def test_tier_edges(spark, lat, gap_h, tier):
    d = spark.createDataFrame([det_row(1, T0, 50.0, 30.0)], DET_SCHEMA)
    i = spark.createDataFrame([inc_row(7, T0 + dt.timedelta(hours=gap_h), lat, 30.0)], INC_SCHEMA)
    rows = proximity.match_events(d, i).collect()
    if tier is None:
        assert rows == []
    else:
        assert [r.match_confidence for r in rows] == [tier]


def test_best_rules_differ_as_documented(spark):
    """(0.5 km, 10 h) vs (0.9 km, 1 h): enrichment takes the high tier, labelling the nearest."""
    d = spark.createDataFrame([det_row(1, T0, 50.0, 30.0)], DET_SCHEMA)
    near_far_in_time = inc_row(10, T0 + dt.timedelta(hours=10), 50.0 + 0.5 / 111.195, 30.0, "a", "P1")
    far_close_in_time = inc_row(11, T0 + dt.timedelta(hours=1), 50.0 + 0.9 / 111.195, 30.0, "b", "P2")
    i = spark.createDataFrame([near_far_in_time, far_close_in_time], INC_SCHEMA)
    e = enrich.refresh_enrichment(d, i).first()
    lab = enrich.label_detections(d, i).first()
    assert (e.match_confidence, e.matched_event_type) == ("high", "b")
    assert (lab.match_confidence, lab.incident_event_type) == ("low", "a")


def test_repeated_detections_are_matched_independently(spark):
    d = spark.createDataFrame([det_row(1, T0, 50.0, 30.0), det_row(2, T0, 50.0, 30.0)], DET_SCHEMA)
    i = spark.createDataFrame([inc_row(5, T0, 50.001, 30.0), inc_row(4, T0, 50.001, 30.0)], INC_SCHEMA)
    rows = sorted((r.fire_id, r.incident_id) for r in proximity.match_events(d, i).collect())
    assert rows == [(1, 4), (2, 4)]
    assert proximity.proximity_pairs(d, i).count() == 4


def test_empty_incident_table(spark):
    d = spark.createDataFrame([det_row(1, T0, 50.0, 30.0)], DET_SCHEMA)
    i = spark.createDataFrame([], INC_SCHEMA)
    assert proximity.match_events(d, i).count() == 0
    e = enrich.refresh_enrichment(d, i).first()
    assert e.is_matched == 0 and e.match_confidence is None


def test_haversine_expression(spark):
    df = spark.createDataFrame([(50.0, 30.0, 50.008, 30.0)], "a double, b double, c double, d double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(got - 0.8896) < 1e-4


def test_enrichment_writer_versions_and_training_once(spark, sf_small, tmp_path):
    from ashmap.tables import read_table
    det, inc = read_table(spark, sf_small, "fire_events"), read_table(spark, sf_small, "incident_reports")
    enriched, training = enrich.refresh_enrichment(det, inc), enrich.label_detections(det, inc)
    out = str(tmp_path / "enrich")
    first = enrich.write_enrichment(spark, enriched, training, out)
    second = enrich.write_enrichment(spark, enriched, training.limit(0), out)
    assert first["enriched"] != second["enriched"]
    assert spark.read.parquet(second["training"]).count() == det.count()  # kept: created only once
    assert spark.table("fire_events_ui").count() == det.count()
    enrich.write_enrichment(spark, enriched, training.limit(0), out, refresh_training=True)
    assert spark.read.parquet(first["training"]).count() == 0


def test_enrichment_job_shares_one_join(spark, sf_small, tmp_path):
    from ashmap.tables import read_table
    det, inc = read_table(spark, sf_small, "fire_events"), read_table(spark, sf_small, "incident_reports")
    summary = {r.metric: r["count"] for r in enrich.run_enrichment(spark, det, inc, str(tmp_path / "e")).collect()}
    direct = {r.metric: r["count"] for r in enrich.enrichment_summary(enrich.refresh_enrichment(det, inc)).collect()}
    assert summary == direct


def test_replicating_a_sample_gives_the_same_labels(spark, sf_small):
    from ashmap.operators.sampling import random_sample
    from ashmap.tables import read_table
    det, inc = read_table(spark, sf_small, "fire_events"), read_table(spark, sf_small, "incident_reports")
    sample = random_sample(det, 300, 3)
    a = enrich.label_detections(sample, inc, replicate="detections")
    b = enrich.label_detections(det, inc).join(sample.select("id"), "id", "left_semi")
    cols = ["id", "is_violent_event", "match_confidence", "distance_km", "incident_event_type"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))
