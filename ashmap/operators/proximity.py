"""Space-time proximity join of detections and incident reports.

A pair is "near" when its haversine distance is at most ``max_km`` and its absolute time gap
at most ``max_hours``, both inclusive. Catalyst cannot turn that condition into a hash join,
so the join is rewritten as an equi-join on cell keys followed by the exact test:

* time buckets of ``s * max_hours`` (epoch micros);
* latitude bands of ``s * max_km / 111`` degrees (a pair never spans more than max_km / 111);
* longitude cells per band, at least ``s`` times the largest longitude span of a pair with a
  point in that band (``asin(sin(d/R) / cos(lat))``), wrapped at +-180 degrees; a band whose
  reach touches a pole is a single cell.

with the cell scale ``s`` (2 by default). The left side keeps one key per row. The right
side is expanded to every cell its search box overlaps (at most 2 x 2 x 2 when s = 2, 3 x 3 x 3
when s = 1), so each qualifying pair meets exactly once. Only keys, times,
coordinates and ids travel through the shuffle; wide columns are attached afterwards.

Skew: identical points are collapsed before the join wherever the result allows it (the
nearest incident of a point is the same for every detection at that point), so a single hot
coordinate contributes at most one row per distinct timestamp; adaptive execution splits any
partition that is still skewed.

Memory: the session's number of shuffle partitions is fixed, and adaptive execution joins those of few
bytes, so tasks would grow with the tables. Large tables are therefore dealt over partitions of at
most half a million rows for the join. Where both tables get denser, pairs grow faster than either, and a
task sorts its pairs to find the best of each point; such joins are dealt finer as the incidents grow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ashmap.functions.geo import EARTH_RADIUS_KM, gap_hours, haversine_km, match_tier, tier_rank
from ashmap.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR

_LAT_DEG_PER_KM = 1.0 / 111.0  # slightly wider than 1 / 111.195, so bands never lose a pair
_MIN_KM = 1e-3
_MIN_MICROS = 1_000_000


ROWS_PER_TASK = 500_000
CELL = ("_tb", "_band", "_lc")
CELL_SCALE = 2.0  # cells twice the limits: each replicated row meets at most 2 x 2 x 2 cells


def dealt(rows: DataFrame, table: DataFrame, *keys: str, met: DataFrame | None = None) -> DataFrame:
    """``rows`` partitioned by ``keys`` so that a task holds about ``ROWS_PER_TASK`` of them at most, if ``table`` is large.

    ``table`` is the stored table that ``rows`` come from, which is quick to count. Streams and tables
    that a single task can hold are left as they are. ``met`` is the stored table that the rows will be paired
    with: tasks then also grow with the root of its size, because rows and partners per row both may.
    """
    if table.isStreaming:
        return rows
    tasks = -(-table.count() // ROWS_PER_TASK)
    if tasks <= 1:
        return rows
    if met is not None:
        tasks = math.ceil(tasks * math.sqrt(max(1.0, met.count() / ROWS_PER_TASK)))
    return rows.repartition(max(tasks, 2 * table.sparkSession.sparkContext.defaultParallelism), *keys)


def _cell_sizes(max_km: float, max_hours: float, scale: float) -> tuple[int, float, float]:
    km = max(float(max_km), _MIN_KM)
    width_us = max(int(math.ceil(float(max_hours) * MICROS_PER_HOUR * scale)), _MIN_MICROS)
    band_deg = km * _LAT_DEG_PER_KM * scale
    return width_us, band_deg, km


def _lon_reach_deg(band: Column, band_deg: float, km: float) -> Column:
    """Largest longitude difference of a pair with one point in ``band`` (NULL: whole circle)."""
    ang = km / EARTH_RADIUS_KM
    edge = F.greatest(F.abs(band * band_deg), F.abs((band + 1) * band_deg)) + F.lit(1e-9)
    reach_pole = edge + F.lit(math.degrees(ang)) >= F.lit(89.999)
    ratio = F.lit(math.sin(ang)) / F.cos(F.radians(edge))
    return F.when(reach_pole | (ratio >= 1.0), F.lit(None).cast("double")).otherwise(
        F.degrees(F.asin(ratio)) * F.lit(1.000001) + F.lit(1e-9))


def _lon_cells_count(reach: Column, scale: float) -> Column:
    return F.when(reach.isNull(), F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.floor(F.lit(360.0) / (reach * F.lit(scale))).cast("int")))


def _lon_cell(lon: Column, n_cells: Column) -> Column:
    width = F.lit(360.0) / n_cells
    return F.pmod(F.floor(F.pmod(lon + F.lit(180.0), F.lit(360.0)) / width).cast("int"), n_cells)


def _with_band_grid(df: DataFrame, band_deg: float, km: float, scale: float) -> DataFrame:
    """Add the longitude grid of each row's ``_band``: ``_reach`` (NULL: whole circle), ``_n`` cells."""
    return (df.withColumn("_reach", _lon_reach_deg(F.col("_band"), band_deg, km))
            .withColumn("_n", _lon_cells_count(F.col("_reach"), scale)))


def _keyed_left(df: DataFrame, t: str, lat: str, lon: str, width_us: int, band_deg: float,
                km: float, scale: float) -> DataFrame:
    tb = F.floor(F.unix_micros(F.col(t)) / F.lit(width_us)).cast("long")
    band = F.floor(F.col(lat) / F.lit(band_deg)).cast("long")
    keyed = _with_band_grid(df.withColumn("_tb", tb).withColumn("_band", band), band_deg, km, scale)
    return keyed.withColumn("_lc", _lon_cell(F.col(lon), F.col("_n"))).drop("_reach", "_n")


def _keyed_right(df: DataFrame, t: str, lat: str, lon: str, width_us: int, band_deg: float,
                 km: float, hours: float, scale: float) -> DataFrame:
    us = F.unix_micros(F.col(t))
    h_us = int(round(hours * MICROS_PER_HOUR))
    t_lo = F.floor((us - F.lit(h_us)) / F.lit(width_us)).cast("long")
    t_hi = F.floor((us + F.lit(h_us)) / F.lit(width_us)).cast("long")
    lat_reach = km * _LAT_DEG_PER_KM
    b_lo = F.floor((F.col(lat) - F.lit(lat_reach)) / F.lit(band_deg)).cast("long")
    b_hi = F.floor((F.col(lat) + F.lit(lat_reach)) / F.lit(band_deg)).cast("long")
    out = (df.withColumn("_tb", F.explode(F.sequence(t_lo, t_hi)))
           .withColumn("_band", F.explode(F.sequence(b_lo, b_hi))))
    out = _with_band_grid(out, band_deg, km, scale)
    n = F.col("_n")
    width = F.lit(360.0) / n
    pos = F.pmod(F.col(lon) + F.lit(180.0), F.lit(360.0))
    r = F.coalesce(F.col("_reach"), F.lit(0.0))
    out = out.withColumns({"_c_lo": F.floor((pos - r) / width).cast("int"),
                           "_c_hi": F.floor((pos + r) / width).cast("int")})
    # Cells the search box overlaps; a range as wide as the whole band is every cell once.
    span_all = (F.col("_c_hi") - F.col("_c_lo") + 1) >= n
    cells = F.when(span_all, F.sequence(F.lit(0), n - 1)).otherwise(F.sequence(F.col("_c_lo"), F.col("_c_hi")))
    return (out.withColumn("_c", F.explode(cells)).withColumn("_lc", F.pmod(F.col("_c"), n))
            .drop("_reach", "_n", "_c_lo", "_c_hi", "_c"))


def near_pairs(left: DataFrame, right: DataFrame, max_km: float, max_hours: float,
               left_cols: tuple[str, str, str] = ("t", "lat", "lon"),
               right_cols: tuple[str, str, str] = ("r_t", "r_lat", "r_lon"),
               right_is_bounded: bool = False, cell_scale: float | None = None, table: DataFrame | None = None,
               met: DataFrame | None = None) -> DataFrame:
    """All (left, right) row pairs within ``max_km`` and ``max_hours``, both inclusive.

    ``left_cols`` and ``right_cols`` name each side's (timestamp, latitude, longitude); all
    other names must differ between the sides. The result has every column of both sides plus
    ``distance_km`` and ``time_diff_hours``. Put the smaller input on the right: it is the
    one replicated into neighbouring cells.

    The replicated side is joined with a shuffle (sort-merge, which adaptive execution can
    split when a cell is hot): size estimates do not account for the replication, so it is
    broadcast only when the caller states it is bounded (``right_is_bounded``, e.g. a sample).
    ``cell_scale`` (>= 1) sets the cell size as a multiple of the limits: 1 gives the fewest
    candidates but up to 27 copies of each right row, 2 (default) at most 8 copies. ``table`` is
    the stored table behind ``left``; if it is given and large, the join gets more partitions. Callers that
    sort the pairs also give ``met``, the stored table behind ``right``, so that a task's pairs stay few.
    """
    scale = CELL_SCALE if cell_scale is None else max(float(cell_scale), 1.0)
    width_us, band_deg, km = _cell_sizes(max_km, max_hours, scale)
    lt, llat, llon = left_cols
    rt, rlat, rlon = right_cols
    lk = _keyed_left(left.where(F.col(lt).isNotNull() & F.col(llat).isNotNull() & F.col(llon).isNotNull()),
                     lt, llat, llon, width_us, band_deg, km, scale)
    rk = _keyed_right(right.where(F.col(rt).isNotNull() & F.col(rlat).isNotNull() & F.col(rlon).isNotNull()),
                      rt, rlat, rlon, width_us, band_deg, km, max_hours, scale)
    if table is not None:
        lk = dealt(lk, table, *CELL, met=met)
    rk = F.broadcast(rk) if right_is_bounded else rk.hint("merge")
    level = F.abs(F.col(llat) - F.col(rlat)) <= F.lit(km * _LAT_DEG_PER_KM)  # quick to test, and true of every near pair
    joined = lk.join(rk, on=list(CELL), how="inner").where(level).drop(*CELL)
    dist = haversine_km(F.col(llat), F.col(llon), F.col(rlat), F.col(rlon))
    gap = gap_hours(F.col(lt), F.col(rt))
    return (joined.withColumn("distance_km", dist).withColumn("time_diff_hours", gap)
            .where((F.col("distance_km") <= F.lit(float(max_km)))
                   & (F.col("time_diff_hours") <= F.lit(float(max_hours)))))


# ---------------------------------------------------------------------------------------------
# Inputs reduced to distinct points
# ---------------------------------------------------------------------------------------------

def detection_points(detections: DataFrame) -> DataFrame:
    """Distinct (t, lat, lon) of the detections; duplicates share their matching result."""
    return (detections.select(F.col("datetime_utc").alias("t"), F.col("latitude").alias("lat"),
                              F.col("longitude").alias("lon"))
            .where(F.col("t").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .distinct())


def detection_point_counts(detections: DataFrame) -> DataFrame:
    """(t, lat, lon, n): detections collapsed to distinct points with their multiplicity."""
    return (detections.groupBy(F.col("datetime_utc").alias("t"), F.col("latitude").alias("lat"),
                               F.col("longitude").alias("lon"))
            .agg(F.count(F.lit(1)).alias("n")))


def incident_points(incidents: DataFrame) -> DataFrame:
    """(r_t, r_lat, r_lon, incident_id, r_n): incidents collapsed to distinct points.

    ``incident_id`` is the least id at the point, which is the tie-breaker every "best
    incident" rule ends with; ``r_n`` counts the reports at the point.
    """
    return (incidents.groupBy(F.col("datetime").alias("r_t"), F.col("latitude").alias("r_lat"),
                              F.col("longitude").alias("r_lon"))
            .agg(F.min("id").alias("incident_id"), F.count(F.lit(1)).alias("r_n")))


def point_pairs(detections: DataFrame, incidents: DataFrame, max_km: float, max_hours: float,
                replicate: str = "incidents") -> DataFrame:
    """Near pairs between distinct detection points and distinct incident points.

    ``replicate='detections'`` copies the detection side into neighbouring cells and
    broadcasts it instead: for a detection sample of bounded size, so the incidents are
    neither replicated nor shuffled.
    """
    if replicate == "incidents":
        return near_pairs(detection_points(detections), incident_points(incidents), max_km, max_hours,
                          table=detections, met=incidents)
    swap = {"t": "r_t", "lat": "r_lat", "lon": "r_lon"}
    inc = incident_points(incidents).withColumnsRenamed({v: k for k, v in swap.items()})
    det = detection_points(detections).withColumnsRenamed(swap)
    pairs = near_pairs(inc, det, max_km, max_hours, right_is_bounded=True)
    # give the names back: detection point as (t, lat, lon), incident point as (r_t, r_lat, r_lon)
    tmp = {k: f"_{k}" for k in swap}
    return (pairs.withColumnsRenamed(tmp).withColumnsRenamed({v: k for k, v in swap.items()})
            .withColumnsRenamed({f"_{k}": v for k, v in swap.items()}))


def best_incident_per_point(detections: DataFrame, incidents: DataFrame, max_km: float = 5.0,
                            max_hours: float = 12.0, rule: str = "nearest",
                            pairs: DataFrame | None = None, replicate: str = "incidents") -> DataFrame:
    """One row per matched detection point with its chosen incident.

    ``rule='nearest'``: least distance, then least gap, then least incident id.
    ``rule='tier'``: best tier (high, medium, low), then the nearest rule.
    ``pairs`` may pass precomputed ``point_pairs`` so several rules share one join.
    Columns: t, lat, lon, incident_id, distance_km, time_diff_hours, match_confidence.
    """
    if pairs is None:
        pairs = point_pairs(detections, incidents, max_km, max_hours, replicate)
    fields = [F.col("distance_km"), F.col("time_diff_hours"), F.col("incident_id")]
    if rule == "tier":
        fields = [tier_rank(match_tier(F.col("distance_km"), F.col("time_diff_hours"))).alias("tier_rank")] + fields
    elif rule != "nearest":
        raise ValueError(f"unknown rule {rule!r}")
    best = pairs.groupBy("t", "lat", "lon").agg(F.min(F.struct(*fields)).alias("b"))
    return best.select("t", "lat", "lon", F.col("b.incident_id").alias("incident_id"),
                       F.col("b.distance_km").alias("distance_km"),
                       F.col("b.time_diff_hours").alias("time_diff_hours"),
                       match_tier(F.col("b.distance_km"), F.col("b.time_diff_hours")).alias("match_confidence"))


def join_points(detections: DataFrame, per_point: DataFrame, how: str, table: DataFrame | None = None) -> DataFrame:
    """Attach per-point results to every detection at that point.

    ``table`` is the stored table behind ``detections``; if it is given and large, the join gets more
    partitions. Points meet by a hash of their time and place, since rows partitioned by doubles are
    shuffled again before a join; the comparisons after it keep points apart that share a hash.
    """
    keyed = detections.withColumn("_point", F.xxhash64("datetime_utc", "latitude", "longitude"))
    if table is not None:
        keyed = dealt(keyed, table, "_point")
    pp = per_point.withColumnsRenamed({"t": "_pt", "lat": "_pla", "lon": "_plo"}).withColumn(
        "_hash", F.xxhash64("_pt", "_pla", "_plo"))
    same = [F.col(mine).between(F.col(own), F.col(own)) for mine, own in (
        ("datetime_utc", "_pt"), ("latitude", "_pla"), ("longitude", "_plo"))]
    return keyed.join(pp, [F.col("_point") == F.col("_hash"), *same], how).drop("_point", "_hash", "_pt", "_pla", "_plo")


def box_filter(incidents: DataFrame, lat0: float, lon0: float, at, max_km: float = 5.0,
               max_hours: float = 12.0) -> DataFrame:
    """Incidents in the time/latitude/longitude box around a point, all bounds inclusive.

    Half-widths are ``max_km / 111`` degrees of latitude and ``max_km / (111 cos lat0)`` of
    longitude. The three ``between`` predicates are pushed down to the Parquet scan.
    """
    from ashmap.functions.timeutil import ts_lit
    import datetime as _dt
    dlat = max_km / 111.0
    dlon = max_km / (111.0 * math.cos(math.radians(lat0)))
    t0 = ts_lit(at)
    span = _dt.timedelta(hours=max_hours)
    return incidents.where(
        F.col("datetime").between(ts_lit(at - span), ts_lit(at + span))
        & F.col("latitude").between(F.lit(lat0 - dlat), F.lit(lat0 + dlat))
        & F.col("longitude").between(F.lit(lon0 - dlon), F.lit(lon0 + dlon))
        & (F.abs(F.unix_micros("datetime") - F.unix_micros(t0)) <= F.lit(int(max_hours * MICROS_PER_HOUR))))


# ---------------------------------------------------------------------------------------------
# Public operators
# ---------------------------------------------------------------------------------------------

def proximity_pairs(detections: DataFrame, incidents: DataFrame, max_km: float = 5.0,
                    max_hours: float = 12.0) -> DataFrame:
    """Every (detection, incident) pair within the limits: fire_id, incident_id, distance, gap."""
    left = detections.select(F.col("id").alias("fire_id"), F.col("datetime_utc").alias("t"),
                             F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    right = incidents.select(F.col("id").alias("incident_id"), F.col("datetime").alias("r_t"),
                             F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon"))
    return near_pairs(left, right, max_km, max_hours).select(
        "fire_id", "incident_id", "distance_km", "time_diff_hours")


def has_nearby(detections: DataFrame, incidents: DataFrame, max_km: float = 5.0,
               max_hours: float = 12.0, replicate: str = "incidents") -> DataFrame:
    """Detections with at least one incident within the limits (a semi join).

    ``replicate`` names the side copied into neighbouring cells: the incidents by default, or
    the detections when they are a sample of bounded size (then broadcast).
    """
    hit = point_pairs(detections, incidents, max_km, max_hours, replicate).select("t", "lat", "lon").distinct()
    return join_points(detections, hit, "left_semi", detections)


def match_events(detections: DataFrame, incidents: DataFrame, max_km: float = 5.0,
                 max_hours: float = 12.0) -> DataFrame:
    """The match table: each detection with an incident in range, paired with the nearest one."""
    best = best_incident_per_point(detections, incidents, max_km, max_hours, "nearest")
    fire = detections.select(
        F.col("id").alias("fire_id"), F.col("datetime_utc"), F.col("latitude"), F.col("longitude"),
        F.col("datetime_utc").alias("fire_datetime"), F.col("latitude").alias("fire_latitude"),
        F.col("longitude").alias("fire_longitude"), F.col("brightness").alias("fire_brightness"),
        F.col("bright_t31").alias("fire_bright_t31"), F.col("frp").alias("fire_frp"),
        F.col("confidence").alias("fire_confidence"), F.col("satellite").alias("fire_satellite"))
    matched = join_points(fire, best, "inner", detections).drop("datetime_utc", "latitude", "longitude")
    inc = incidents.select(
        F.col("id").alias("incident_id"), F.col("datetime").alias("incident_datetime"),
        F.col("latitude").alias("incident_latitude"), F.col("longitude").alias("incident_longitude"),
        F.col("place_name").alias("incident_place_name"), F.col("event_type").alias("incident_event_type"),
        F.col("headline").alias("incident_headline"))
    return matched.join(inc, on="incident_id", how="inner").select(
        "fire_id", "incident_id", "fire_datetime", "fire_latitude", "fire_longitude", "fire_brightness",
        "fire_bright_t31", "fire_frp", "fire_confidence", "fire_satellite", "incident_datetime",
        "incident_latitude", "incident_longitude", "incident_place_name", "incident_event_type",
        "incident_headline", "distance_km", "time_diff_hours", "match_confidence")


def threshold_sweep(detections: DataFrame, incidents: DataFrame,
                    km_limits=(1, 2, 5, 10, 20), hour_limits=(1, 6, 12, 24, 48)) -> DataFrame:
    """Detections with an incident nearby, for every (km, hours) combination, in one join.

    One proximity join at the widest limits; each detection point gets the least gap to an incident within
    each distance, which tells for every combination whether one incident meets both limits; matches are
    weighted by the number of detections at the point and summed. Combinations without matches give 0.
    """
    combos = [(int(k), int(h)) for k in km_limits for h in hour_limits]
    pts = detection_point_counts(detections)
    pairs = near_pairs(pts, incident_points(incidents), max(km_limits), max(hour_limits), table=detections)
    gaps = pairs.groupBy("t", "lat", "lon").agg(
        *(F.min(F.when(F.col("distance_km") <= k, F.col("time_diff_hours"))).alias(f"_gap{k}") for k in {int(k) for k in km_limits}))
    per_point = gaps.select("t", "lat", "lon", *(
        F.when(F.col(f"_gap{k}") <= h, 1).otherwise(0).alias(f"f_{i}") for i, (k, h) in enumerate(combos)))
    sums = pts.join(per_point, on=["t", "lat", "lon"], how="left").agg(
        F.sum("n").alias("detections"),
        *[F.sum(F.coalesce(F.col(f"f_{i}"), F.lit(0)) * F.col("n")).alias(f"m_{i}") for i in range(len(combos))])
    stacked = sums.select(F.coalesce(F.col("detections"), F.lit(0)).cast("long").alias("detections"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("max_km"), F.lit(h).alias("max_hours"),
                 F.coalesce(F.col(f"m_{i}"), F.lit(0)).cast("long").alias("matched"))
        for i, (k, h) in enumerate(combos)])).alias("s"))
    return stacked.select(
        "s.max_km", "s.max_hours", "detections", "s.matched",
        F.try_divide(F.col("s.matched") * 100.0, F.col("detections")).alias("match_pct"))


def _band_counts(times: DataFrame, incidents: DataFrame, h_us: int) -> DataFrame:
    """Incidents at most ``h_us`` microseconds from each distinct time ``t``.

    That is the number up to the band's end less the number before its start. Both come from running
    counts over each day and a running sum of the days before, so no time meets another.
    """
    u = F.unix_micros("t")
    marks = times.select("t", F.explode(F.array(
        F.struct((u + h_us).alias("u"), F.lit(1).alias("sign")),
        F.struct((u - h_us - 1).alias("u"), F.lit(-1).alias("sign")))).alias("m")).select("t", "m.*", F.lit(0).alias("n"))
    reports = incidents.groupBy(F.unix_micros("datetime").alias("u")).agg(F.count("*").alias("n")).select(
        F.lit(None).cast("timestamp").alias("t"), "u", F.lit(0).alias("sign"), "n")
    line = marks.unionByName(reports).withColumn("day", F.floor(F.col("u") / MICROS_PER_DAY))
    days = line.groupBy("day").agg(F.sum("n").alias("of_day")).select(
        "day", (F.sum("of_day").over(Window.orderBy("day")) - F.col("of_day")).alias("before"))
    until = F.sum("n").over(Window.partitionBy("day").orderBy("u"))  # a range: equal times count together
    return line.withColumn("until", until).where("sign != 0").join(days, "day").groupBy("t").agg(
        F.sum(F.col("sign") * (F.col("until") + F.col("before"))).alias("band_incidents"))


def time_band_counts(detections: DataFrame, incidents: DataFrame, max_hours: float = 6.0,
                     max_km: float = 5.0) -> DataFrame:
    """Per detection: incidents within ``max_hours`` anywhere, and those also within ``max_km``."""
    times = detections.select(F.col("datetime_utc").alias("t")).where(F.col("t").isNotNull()).distinct()
    band = _band_counts(times, incidents, int(round(max_hours * MICROS_PER_HOUR)))
    near = (near_pairs(detection_points(detections), incident_points(incidents), max_km, max_hours)
            .groupBy("t", "lat", "lon").agg(F.sum("r_n").alias("near_incidents")))
    out = detections.select(F.col("id").alias("fire_id"), "datetime_utc", "latitude", "longitude")
    out = out.join(band.withColumnRenamed("t", "datetime_utc"), "datetime_utc", "left")
    out = join_points(out, near, "left")
    return out.select("fire_id", F.coalesce("band_incidents", F.lit(0)).cast("long").alias("band_incidents"),
                      F.coalesce("near_incidents", F.lit(0)).cast("long").alias("near_incidents"))


def example_pairs(detections: DataFrame, incidents: DataFrame, max_hours: float = 6.0,
                  max_km: float = 5.0, n: int = 5) -> DataFrame:
    """Up to ``n`` example pairs within the limits, filtered before the limit is applied."""
    return (proximity_pairs(detections, incidents, max_km, max_hours)
            .orderBy("distance_km", "time_diff_hours", "fire_id", "incident_id").limit(n))
