"""Seeded, partition-independent sampling: samples, stratified splits and class balancing.

Randomness comes from a 64-bit hash of (seed, id), never from ``rand()``, so a seed and an
input always give the same rows whatever the partitioning or task retries. Exact counts
(``ceil(0.2 n)`` test rows, exactly P draws) use the bucketed ranks of
``ashmap.functions.ranking`` instead of ``sample``/``randomSplit``, which are approximate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashmap.functions.ranking import first_by_hash, hash_ranks, seeded_hash, unit_uniform

DEFAULT_SEED = 42


def random_sample(df: DataFrame, n: int, seed: int = DEFAULT_SEED, id_col: str = "id") -> DataFrame:
    """``min(n, rows)`` distinct rows, every subset of that size equally likely (a seeded top-k)."""
    return df.orderBy(seeded_hash(seed, F.col(id_col)), F.col(id_col)).limit(int(n))


def stratified_split(df: DataFrame, label_col: str = "label", test_fraction: float = 0.2,
                     seed: int = DEFAULT_SEED, id_col: str = "id") -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) random rows of each class are 'test'."""
    n_test = F.ceil(F.col("_size") * F.lit(float(test_fraction)) - F.lit(1e-9))
    ranked = first_by_hash(df, id_col, seed, n_test, [label_col])
    return ranked.withColumn("split", F.when(F.col("_first"), F.lit("test")).otherwise(F.lit("train"))).drop("_first")


def _class_size(df: DataFrame, label_col: str, label: int):
    """Number of rows of one class, as a scalar subquery column (evaluated once)."""
    return df.where(F.col(label_col) == label).agg(F.count(F.lit(1))).scalar()


def resample(df: DataFrame, keep_label: int, draw_label: int, label_col: str = "label",
             seed: int = DEFAULT_SEED, id_col: str = "id") -> DataFrame:
    """Keep every ``keep_label`` row once and draw as many ``draw_label`` rows with replacement.

    Each kept row makes one draw: a seeded uniform index into the other class, whose rows are
    numbered 0..N-1 by seeded rank. Draws are joined back to the numbered rows and counted, so
    the output is one row per distinct row with ``copies`` (how often it was drawn); the copies
    of the drawn class sum to the size of the kept class. No class is collected anywhere.
    """
    keep = df.where(F.col(label_col) == keep_label).select(id_col, label_col, F.lit(1).alias("copies"))
    pool = hash_ranks(df.where(F.col(label_col) == draw_label).select(id_col, label_col), id_col, seed + 1)
    pool_size = _class_size(df, label_col, draw_label)
    draws = (keep.select(F.col(id_col).alias("_src")).where(pool_size > 0)
             .select(F.floor(unit_uniform(seed, F.col("_src")) * pool_size).cast("long").alias("_rank")))
    drawn = (draws.groupBy("_rank").agg(F.count(F.lit(1)).cast("int").alias("copies"))
             .join(pool.select(id_col, label_col, "_rank"), "_rank").drop("_rank"))
    return keep.unionByName(drawn.select(id_col, label_col, "copies"))


def undersample(train: DataFrame, label_col: str = "label", seed: int = DEFAULT_SEED, id_col: str = "id") -> DataFrame:
    """Every positive once; as many negatives drawn with replacement."""
    return resample(train, 1, 0, label_col, seed, id_col)


def oversample(train: DataFrame, label_col: str = "label", seed: int = DEFAULT_SEED, id_col: str = "id") -> DataFrame:
    """Every negative once; as many positives drawn with replacement."""
    return resample(train, 0, 1, label_col, seed, id_col)


def balanced_extract(labelled: DataFrame, label_col: str = "is_violent_event", seed: int = DEFAULT_SEED,
                     id_col: str = "id") -> DataFrame:
    """All positives plus min(P, N) distinct random negatives (without replacement)."""
    pos = labelled.where(F.col(label_col) == 1)
    n_pos = _class_size(labelled, label_col, 1)
    neg = first_by_hash(labelled.where(F.col(label_col) == 0), id_col, seed, n_pos)
    return pos.unionByName(neg.where("_first").drop("_first"))


def holdout_count(n: int, fraction: float = 0.2) -> int:
    """ceil(fraction * n) computed the same way as ``stratified_split``."""
    return math.ceil(n * fraction - 1e-9)
