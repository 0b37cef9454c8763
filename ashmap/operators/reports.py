"""Profiling reports over the detection and incident tables.

Each report is one aggregation pass (partial aggregation before the shuffle); several
reports that the loader prints separately are computed together where that saves a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashmap.functions.timeutil import utc_month_start

# Fire-related words looked for in incident event types (case-insensitive substrings).
FIRE_KEYWORDS = ("fire", "airstrike", "artillery", "explosion", "shelling", "missile", "rocket")


def _stack(df: DataFrame, rows: list[tuple[str, list]]) -> DataFrame:
    """Turn a one-row aggregate into labelled rows: (label, [column expressions...])."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(label).alias("_label"), *exprs) for label, exprs in rows]))
                     .alias("s")).select("s.*")


def table_extent(detections: DataFrame, incidents: DataFrame) -> DataFrame:
    """Row count, first and last timestamp of each table."""
    def one(df, name, t):
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.min(t).alias("first_time"),
                      F.max(t).alias("last_time")).select(F.lit(name).alias("table_name"), "*")
    return one(detections, "fire_events", "datetime_utc").unionByName(one(incidents, "incident_reports", "datetime"))


def geo_bounds(detections: DataFrame, incidents: DataFrame) -> DataFrame:
    """Minimum and maximum latitude and longitude of each table, nothing filtered."""
    def one(df, name):
        return df.agg(F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
                      F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude")
                      ).select(F.lit(name).alias("table_name"), "*")
    return one(detections, "fire_events").unionByName(one(incidents, "incident_reports"))


def category_counts(detections: DataFrame, dimensions=("satellite", "instrument", "confidence")) -> DataFrame:
    """Rows per value of each dimension, in one scan with grouping sets."""
    cols = [F.col(d) for d in dimensions]
    grouped = detections.groupingSets([[c] for c in cols], *cols).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.grouping(c).alias(f"_g_{d}") for c, d in zip(cols, dimensions)])
    dim = None
    val = None
    for d in dimensions:
        is_d = F.col(f"_g_{d}") == 0
        dim = F.when(is_d, F.lit(d)) if dim is None else dim.when(is_d, F.lit(d))
        val = F.when(is_d, F.col(d)) if val is None else val.when(is_d, F.col(d))
    return grouped.select(dim.alias("dimension"), val.cast("string").alias("value"), "row_count")


def preview(detections: DataFrame, incidents: DataFrame, n_detections: int = 5, n_incidents: int = 3) -> DataFrame:
    """The first rows of each table by id, as a loading check (top-k, no full sort)."""
    d = detections.select(F.lit("fire_events").alias("table_name"), "id",
                          F.col("datetime_utc").alias("event_time"), "latitude", "longitude").orderBy("id").limit(n_detections)
    i = incidents.select(F.lit("incident_reports").alias("table_name"), "id",
                         F.col("datetime").alias("event_time"), "latitude", "longitude").orderBy("id").limit(n_incidents)
    return d.unionByName(i)


def keyword_counts(incidents: DataFrame, keywords=FIRE_KEYWORDS) -> DataFrame:
    """Incidents whose event type contains each keyword (ASCII case ignored), one scan."""
    et = F.lower(F.col("event_type"))
    agg = incidents.agg(*[F.count_if(F.instr(et, k) > 0).alias(f"k{i}") for i, k in enumerate(keywords)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").cast("long").alias("incident_count"))
        for i, k in enumerate(keywords)])).alias("s")).select("s.*")


def top_values(df: DataFrame, column: str, n: int, count_name: str, out_name: str = "event_type") -> DataFrame:
    """The ``n`` most frequent non-empty values, ties by value in binary order."""
    return (df.where(F.col(column).isNotNull() & (F.col(column) != ""))
            .groupBy(F.col(column).alias(out_name)).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.col(out_name).cast("binary")).limit(n))


def match_rate(detections: DataFrame, matches: DataFrame) -> DataFrame:
    """Detections processed, matches found and the percentage."""
    total = detections.agg(F.count(F.lit(1)).alias("detections_processed"))
    found = matches.agg(F.count(F.lit(1)).alias("matches_found"))
    both = total.unionByName(found, allowMissingColumns=True).agg(
        F.max("detections_processed").alias("detections_processed"), F.max("matches_found").alias("matches_found"))
    return both.select("detections_processed", "matches_found",
                       F.try_divide(F.col("matches_found") * 100.0, F.col("detections_processed")).alias("match_rate_pct"))


def tier_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("match_confidence").agg(F.count(F.lit(1)).alias("match_count"))


def match_rate_by_month(labelled: DataFrame) -> DataFrame:
    """Per UTC month: detections, those with an incident nearby, and the percentage."""
    return (labelled.groupBy(utc_month_start(F.col("datetime_utc")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("detections"), F.count_if(F.col("is_violent_event") == 1).alias("matched"))
            .withColumn("match_rate_pct", F.col("matched") * 100.0 / F.col("detections")))


def chronological_page(detections: DataFrame, limit: int, offset: int) -> DataFrame:
    """Rows offset+1 .. offset+limit in (datetime_utc, id) order, with their position.

    Counts per UTC day tell which days the page touches. Only their rows are numbered, by
    timestamp and then in blocks of ids, so no task sorts more than a bounded share of them.
    """
    from pyspark.sql import Window

    from ashmap.functions.ranking import positions
    from ashmap.functions.timeutil import utc_epoch_day

    # ids shifted to be non-negative, as the order-preserving id blocks require
    rows = detections.select("id", "datetime_utc", "latitude", "longitude").withColumns(
        {"_day": utc_epoch_day(F.col("datetime_utc")), "_id0": F.col("id") + F.lit(2 ** 62)})
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = rows.groupBy("_day").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    days = days.where((F.col("_before") < offset + limit) & (F.col("_before") + F.col("_n") > offset))
    skipped = days.agg(F.coalesce(F.min("_before"), F.lit(0))).first()[0]
    numbered = positions(rows.join(days.select("_day"), "_day", "left_semi"), ["_day", "datetime_utc"], ["id"],
                         name="row_pos", block_by="_id0").withColumn("row_pos", F.col("row_pos") + F.lit(skipped).cast("long"))
    return (numbered.where((F.col("row_pos") > offset) & (F.col("row_pos") <= offset + limit))
            .select("row_pos", "id", "datetime_utc", "latitude", "longitude"))
