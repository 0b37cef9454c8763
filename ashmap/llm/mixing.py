"""Mixing sources to target weights by repeating documents.

A mix takes a share of all words. Each source gets a part of it by weight, but at most a given
multiple of its own size; what is cut off goes to the other sources by weight. The target over the
source's size is its repetition rate: every document is taken floor(rate) times, and once more if
a number drawn from its id lies in a range as long as the rate's fraction.

Where that range begins is the source's own choice. One pass sums the words per source and range of
drawn numbers, and of all beginnings the one is used whose documents come closest to the target. So
a few very long documents don't upset a small source, and no document needs to be moved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ashmap.functions.ranking import unit_uniform

WORD = r"[^\x20\x09-\x0D]+"
#: Drawn numbers are counted in so many ranges of equal length (a power of two, so that bounds are exact).
SLOTS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weights_in_turn(documents: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Each ``source`` with a ``weight``: the given ones in turn, by code points, the null source last.

    The distinct sources are numbered in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return documents.select("source").distinct().select("source", F.get(listed, place % len(weights)).alias("weight"))


def targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """``target`` of every source, from its ``source_size`` and ``weight``.

    Sources that reach ``most`` times their size do so in the order of size over weight. One is among
    them if its part of what the earlier ones leave would be too much. One row per source goes
    through one task.
    """
    every = Window.partitionBy(F.lit(0))
    before = every.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    room, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    open_weight = F.sum(weight).over(every) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    full = sizes.withColumn("_full", room * open_weight < left * weight)
    rest = F.sum("source_size").over(every) * F.lit(float(share)) - F.sum(F.when(F.col("_full"), room).otherwise(0.0)).over(every)
    rest_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(weight)).over(every)
    return full.withColumn("target", F.when(F.col("_full"), room).otherwise(F.least(room, rest * weight / rest_weight))).drop("_full")


def first_slot(words: np.ndarray, fraction: float) -> int:
    """The slot from which on a range of ``fraction`` of all slots, closed to a ring, holds nearest that share of the words.

    The slot where the range ends may count in full or not at all; the worse case decides.
    """
    sums = np.concatenate([[0.0], np.cumsum(np.tile(words, 2))])
    start = np.arange(len(words))
    end = np.floor(start + fraction * len(words)).astype(int)
    inside, wanted = sums[end] - sums[start], fraction * words.sum()
    return int(np.maximum(abs(inside - wanted), abs(inside + words[end % len(words)] - wanted)).argmin())


def plan(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """``documents`` with how often the mix takes each: ``source_size``, ``target`` and ``copies``.

    ``documents`` has ``doc_id``, ``source`` and ``size``, and any other columns (but those added);
    ``weights`` has one positive ``weight`` per ``source``. A null source is a source of its own;
    one without a weight isn't taken. ``share`` is the size of the mix relative to all documents,
    ``most`` the most that a source is repeated. The draw depends on ``seed`` and ``doc_id`` alone,
    so rows that repeat an id are taken equally often, and a second run takes the same. Documents
    stay where they are: only sums per source and slot are shuffled.
    """
    drawn = unit_uniform(seed, F.col("doc_id"))
    slots = documents.groupBy("source", F.floor(drawn * SLOTS).cast("int").alias("slot")).agg(F.sum("size").alias("words"))
    weighted = slots.groupBy("source").agg(F.sum("words").alias("source_size")).join(
        weights.select(F.col("source").alias("_of"), "weight"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    rates = targets(weighted, share, most).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)).alias("_rate"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        words = np.zeros(SLOTS)
        words[rows["slot"]] = rows["words"]
        first = rows.iloc[:1][["_source", "source_size", "target", "_rate"]]
        return first.assign(_start=first_slot(words, float(first["_rate"].iloc[0]) % 1) / SLOTS)

    begun = slots.join(rates, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source").applyInPandas(
        choose, "_source string, source_size long, target double, _rate double, _start double")
    whole = F.floor("_rate")
    again = F.pmod(drawn - F.col("_start"), F.lit(1.0)) < F.col("_rate") - whole
    return (documents.join(begun, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("copies", F.coalesce(whole + again.cast("int"), F.lit(0)).cast("int"))
            .drop("_source", "_rate", "_start"))


def emit(planned: DataFrame) -> DataFrame:
    """The mix itself: every document of ``plan`` as many times as it is taken."""
    return planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
