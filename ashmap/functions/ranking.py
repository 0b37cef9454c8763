"""Exact, partition-independent numbering and seeded random ranks.

Spark has no distributed ``zipWithIndex`` for DataFrames, and an unpartitioned window moves
every row into one task. The helpers here number rows in two levels instead: a small table
of per-group counts gives each group its offset, and rows are numbered inside their group.
Both steps are ordinary aggregations, joins and partitioned windows, so the result does not
depend on how the input is partitioned and survives task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_SHIFT = 48  # top 16 bits of a 64-bit hash: 65,536 buckets per group


def seeded_hash(seed: int | Column, *cols) -> Column:
    """A 64-bit hash of ``cols`` salted with ``seed``; its order is a seeded random permutation."""
    return F.xxhash64(F.lit(seed).cast("long"), *cols)


def unit_uniform(seed: int, *cols) -> Column:
    """A seeded uniform double in [0, 1) from the top 53 bits of a 64-bit hash."""
    h = seeded_hash(seed, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


POSITION_BLOCK = 65_536


def positions(df: DataFrame, coarse: list[str], fine: list[str], name: str = "pos",
              block_by: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in (coarse..., fine...) order.

    Rows are counted per coarse key; offsets come in two levels from that count table — a
    running sum over the distinct values of the first coarse column (a small table, e.g. one
    row per date), plus a running sum partitioned by that column over the remaining keys — and
    rows are numbered within their coarse key by the fine columns. ``fine`` must make the order
    total. ``block_by`` names a non-negative integer fine column whose value divided by 65,536
    joins the coarse key: the order is unchanged and no numbering group exceeds 65,536 rows,
    even when one coarse key holds a large share of the input.
    """
    keys = list(coarse)
    if block_by is not None:
        df = df.withColumn("_blk", F.floor(F.col(block_by) / F.lit(POSITION_BLOCK)).cast("long"))
        keys.append("_blk")
    outer, inner = keys[0], keys[1:]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    outer_counts = counts.groupBy(outer).agg(F.sum("_cnt").alias("_ocnt"))
    outer_off = outer_counts.select(outer, F.coalesce(F.sum("_ocnt").over(
        Window.orderBy(F.col(outer).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).cast("long").alias("_o1"))
    if inner:
        by_outer = Window.partitionBy(outer).orderBy(*[F.col(c).asc_nulls_first() for c in inner])
        inner_off = F.coalesce(F.sum("_cnt").over(by_outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    else:
        inner_off = F.lit(0)
    offsets = (counts.select(*keys, inner_off.cast("long").alias("_o2")).join(outer_off, outer)
               .select(*keys, (F.col("_o1") + F.col("_o2")).alias("_off")))
    within = Window.partitionBy(*keys).orderBy(*fine)
    out = (df.join(offsets, on=keys, how="inner")
           .withColumn(name, F.col("_off") + F.row_number().over(within))
           .drop("_off"))
    return out.drop("_blk") if block_by is not None else out


def hash_ranks(df: DataFrame, id_col: str, seed: int | Column, group: list[str] | None = None,
               rank: str = "_rank", size: str = "_size") -> DataFrame:
    """Add ``rank`` (0-based) in seeded random order within ``group`` and ``size`` of the group.

    Order is (hash(seed, id), id), so ranks are a uniform random permutation that depends only
    on the seed and the ids. Counts per (group, hash bucket) give offsets; rows are numbered
    within their bucket. No group ever has to fit in one task.
    """
    group = list(group or [])
    keyed = _with_bucket(df, id_col, seed)
    within = Window.partitionBy(*group, "_bucket").orderBy("_h", id_col)
    return (spread_by(keyed, *group, "_bucket").join(_bucket_offsets(keyed, group, size), on=[*group, "_bucket"], how="inner")
            .withColumn(rank, F.col("_off") + F.row_number().over(within) - 1)
            .drop("_h", "_bucket", "_off"))


def first_by_hash(df: DataFrame, id_col: str, seed: int, wanted: Column, group: list[str] | None = None,
                  name: str = "_first") -> DataFrame:
    """Add ``name``: whether ``hash_ranks`` gives the row a rank below ``wanted``, which may use the group's ``_size``.

    All hash buckets but one per group lie wholly on one side of that border, so only the rows of that
    bucket are numbered and the others need no shuffle. ``group`` stands for few groups, such as classes.
    """
    group = list(group or [])
    keyed = _with_bucket(df, id_col, seed)
    start = _bucket_offsets(keyed, group, "_size").withColumn("_left", wanted - F.col("_off")).where("_left >= 0")
    edge = start.groupBy(*group).agg(F.max(F.struct("_bucket", "_left")).alias("_edge"))
    placed = keyed.join(F.broadcast(edge), group) if group else keyed.crossJoin(F.broadcast(edge))
    within = Window.partitionBy(*group, "_bucket").orderBy("_h", id_col)
    sure = placed.where("_bucket != _edge._bucket").withColumn(name, F.expr("_bucket < _edge._bucket"))
    numbered = placed.where("_bucket = _edge._bucket").withColumn(name, F.row_number().over(within) <= F.col("_edge._left"))
    return sure.unionByName(numbered).drop("_h", "_bucket", "_edge")


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` into the session's number of shuffle partitions.

    Adaptive execution would join partitions of few bytes, but millions of narrow rows are few bytes and long to sort.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _with_bucket(df: DataFrame, id_col: str, seed: int | Column) -> DataFrame:
    return df.withColumn("_h", seeded_hash(seed, F.col(id_col))).withColumn("_bucket", F.shiftright("_h", HASH_BUCKET_SHIFT))


def _bucket_offsets(keyed: DataFrame, group: list[str], size: str) -> DataFrame:
    """For each group and hash bucket the rows in earlier buckets (``_off``), and the group's ``size``."""
    counts = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    return counts.select(
        *group, "_bucket",
        F.coalesce(F.sum("_cnt").over(by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long").alias("_off"),
        F.sum("_cnt").over(by_group).cast("long").alias(size))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    Catalyst may copy an aliased expression into every place that uses it (and into pushed-down
    filters). For costly parsers (``from_json``, ``from_csv``) that multiplies the work, so the
    values are produced by a generator (``inline`` of a one-element array), which the
    optimiser treats as a boundary.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
