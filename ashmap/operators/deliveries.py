"""Loading a new month on top of stored tables, and refreshing only the enrichment that it changes.

A delivery of archive and incident files adds detections and incidents. Which stored detections have
another best incident now follows from the new incidents: only those within their reach are matched
again, and only in the months that a new incident can reach.

The stored tables are a folder with one sub-folder per delivery. It holds the rows that the delivery
added, what it rejected, its audit, and the enriched detections of every month that it changed. A
delivery counts once its entry under ``commits`` is written, which is a single file; a delivery that
stopped before has changed nothing, and its folder is never read. A month's enriched rows are those
of the latest delivery that has the month.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.functions.timeutil import MICROS_PER_HOUR, ts_lit, utc, utc_date
from ashmap.operators.enrich import DETECTION_COLUMNS, MATCH_COLUMNS, match_per_point, refresh_enrichment
from ashmap.operators.proximity import join_points, point_pairs
from ashmap.session import materialize
from ashmap.sources import fire_archive, incident_csv

INCIDENT_COLUMNS = incident_csv.INCIDENT_COLUMNS
COMMIT = "number int, folder string, months array<int>"


def month_number(at: Column) -> Column:
    """UTC months since year 0."""
    return F.year(utc_date(at)) * 12 + F.month(utc_date(at)) - 1


def in_months(at: Column, months: list[int]) -> Column:
    """Whether a time lies in one of the months, as ranges that a Parquet scan can use to skip data.

    Times before year 1 or after 9999 are in any range that begins or ends there.
    """
    found, start = F.lit(False), None
    for month in sorted(set(months)):
        start = month if start is None else start
        if month + 1 not in months:
            bounds = [(start, at.__ge__), (month + 1, at.__lt__)]
            inside = F.lit(True)
            for bound, test in bounds:
                if 1 <= bound // 12 <= 9999:
                    inside &= test(ts_lit(utc(bound // 12, bound % 12 + 1, 1)))
            found, start = found | inside, None
    return found


def reached_months(incidents: DataFrame, max_hours: float) -> list[int]:
    """Months in which a detection can be within ``max_hours`` of an incident (one row each)."""
    span = F.lit(int(max_hours * MICROS_PER_HOUR))
    ends = F.explode(F.array(*(F.timestamp_micros(F.unix_micros("datetime") + s) for s in (-span, span))))
    return [r[0] for r in incidents.select(ends.alias("at")).select(month_number(F.col("at"))).distinct().collect() if r[0] is not None]


def changed_enrichment(detections: DataFrame, new_detections: DataFrame, incidents: DataFrame, new_incidents: DataFrame,
                       max_km: float = 5.0, max_hours: float = 12.0) -> DataFrame:
    """Enriched rows that a delivery adds (``is_new``) or changes; all other stored rows stay as they are.

    ``detections`` and ``incidents`` are the stored ones. A stored detection is here if its tier, event
    type or place, or whether it is matched, differs from what the stored incidents alone give.
    """
    spark = detections.sparkSession
    columns = ["id", "datetime", "latitude", "longitude", "event_type", "place_name"]
    every = incidents.select(*columns).unionByName(new_incidents.select(*columns))
    added = refresh_enrichment(new_detections, every, max_km, max_hours).withColumn("is_new", F.lit(True))

    stored = detections.select(*DETECTION_COLUMNS).where(in_months(F.col("datetime_utc"), reached_months(new_incidents, max_hours)))
    closer = materialize(spark, point_pairs(stored, new_incidents, max_km, max_hours))
    points = closer.select(F.col("t").alias("datetime_utc"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).distinct()
    known = materialize(spark, point_pairs(points, incidents, max_km, max_hours))
    values = F.struct("match_confidence", "matched_event_type", "matched_place_name")
    before = match_per_point(points, incidents, pairs=known).select("t", "lat", "lon", values.alias("_before"))
    after = match_per_point(points, every, pairs=known.unionByName(closer)).drop("incident_id").withColumn("_after", values)
    other = after.join(before, ["t", "lat", "lon"], "left").where(~F.col("_after").eqNullSafe(F.col("_before"))).drop("_before", "_after")
    changed = join_points(stored, other, "inner").withColumns({"is_matched": F.lit(1), "is_new": F.lit(False)})
    return added.unionByName(changed).select(*DETECTION_COLUMNS, *MATCH_COLUMNS, "is_new")


@dataclass(frozen=True)
class Stored:
    """The tables after all deliveries. ``files`` has the source and name of every file loaded."""

    deliveries: int
    detections: DataFrame
    incidents: DataFrame
    enriched: DataFrame
    files: DataFrame


def stored(spark: SparkSession, root: str) -> Stored:
    """Read the tables under ``root`` as the last finished delivery left them."""
    commits = sorted(spark.read.schema(COMMIT).parquet(os.path.join(root, "commits")).collect(), key=lambda c: c["number"])
    latest = {month: c["folder"] for c in commits for month in c["months"]}
    parts = {name: [os.path.join(root, c["folder"], name) for c in commits] for name in ("detections", "incidents", "files")}
    months = [os.path.join(root, folder, "enriched", f"month={month}") for month, folder in sorted(latest.items())]
    read = lambda paths: spark.read.schema(spark.read.parquet(paths[0]).schema).parquet(*paths)
    detections = read(parts["detections"])
    none = detections.limit(0).select("*", *(F.lit(None).cast("int" if c == "is_matched" else "string").alias(c) for c in MATCH_COLUMNS))
    return Stored(len(commits), detections, read(parts["incidents"]), read(months) if months else none, read(parts["files"]))


def begin(spark: SparkSession, root: str, detections: DataFrame, incidents: DataFrame) -> None:
    """Start the tables under ``root`` with existing detections and incidents, and enrich them all."""
    folder = f"start-{uuid.uuid4().hex}"
    new = {"detections": detections.select(*DETECTION_COLUMNS), "incidents": incidents.select(*INCIDENT_COLUMNS),
           "files": spark.createDataFrame([], "source string, file_name string")}
    for name, table in new.items():
        _write(table, os.path.join(root, folder, name))
    kept = {name: spark.read.schema(t.schema).parquet(os.path.join(root, folder, name)) for name, t in new.items()}
    _commit(spark, root, folder, 0, refresh_enrichment(kept["detections"], kept["incidents"]))


def deliver(spark: SparkSession, root: str, archive: DataFrame, reports: DataFrame) -> DataFrame:
    """Load what is new in ``archive`` and ``reports`` (raw records) into the tables under ``root``.

    Returns the enriched rows that this adds or changes. Files already loaded, by name, are skipped, so
    a second run over the same ones returns nothing and writes nothing. Deliveries must not run at the
    same time: the later one fails.
    """
    now = stored(spark, root)
    done = lambda source: now.files.where(F.col("source") == source)
    archive = archive.join(done("fire_archive"), "file_name", "left_anti")
    reports = reports.join(done("incident_csv"), "file_name", "left_anti")
    if archive.isEmpty() and reports.isEmpty():
        return now.enriched.limit(0).withColumn("is_new", F.lit(True))
    folder = f"delivery-{uuid.uuid4().hex}"

    def keep(table: DataFrame, *name: str) -> DataFrame:
        path = os.path.join(root, folder, *name)
        _write(table, path)
        return spark.read.schema(table.schema).parquet(path)

    records = materialize(spark, fire_archive.all_records(archive))
    last = now.detections.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    detections = keep(fire_archive.accepted(records).withColumn("id", F.col("id") + last), "detections")
    incidents = keep(incident_csv.import_incidents(reports, now.incidents), "incidents")
    keep(fire_archive.rejected(records), "rejects", "fire_archive")
    keep(incident_csv.incident_rejects(reports), "rejects", "incident_csv")
    audit = keep(fire_archive.audited(records).unionByName(incident_csv.incident_audit(reports)), "audit")
    headers = reports.select(F.lit("incident_csv").alias("source"), "file_name")  # a file may have a header only
    keep(audit.select("source", "file_name").union(headers).distinct(), "files")
    changes = keep(changed_enrichment(now.detections, detections, now.incidents, incidents), "changes")

    months = [r[0] for r in changes.select(month_number(F.col("datetime_utc"))).distinct().collect()]
    rest = now.enriched.where(in_months(F.col("datetime_utc"), months)).join(changes.select("id"), "id", "left_anti")
    _commit(spark, root, folder, now.deliveries, rest.unionByName(changes.drop("is_new")))
    return changes


def _write(table: DataFrame, path: str) -> None:
    table.write.mode("error").parquet(path)


def _commit(spark: SparkSession, root: str, folder: str, number: int, enriched: DataFrame) -> None:
    """Write whole months of enriched rows, then the delivery's entry, from which on it counts."""
    path = os.path.join(root, folder, "enriched")
    (enriched.withColumn("month", F.coalesce(month_number(F.col("datetime_utc")), F.lit(0))).repartitionByRange("datetime_utc", "id")
     .sortWithinPartitions("month", "datetime_utc", "id").write.mode("error").partitionBy("month").parquet(path))
    written = spark.read.schema("month int").parquet(path).select("month").distinct().collect()
    entry = spark.createDataFrame([(number, folder, [r[0] for r in written])], COMMIT).coalesce(1)
    entry.write.mode("error").parquet(os.path.join(root, "commits", f"entry={number}"))
