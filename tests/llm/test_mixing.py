"""Source mixes: targets against a plain computation, and whole results on small tables made up here."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ashmap.llm import mixing


def plain_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Share by weight; whoever has too much keeps its most, and the others share again."""
    left, open_sources, found = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > most * sizes[s]}
        if not full:
            return found | {s: unit * weights[s] for s in open_sources}
        found |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return found


@pytest.fixture(scope="module")
def mixed(spark):
    draw = random.Random(5)
    rows = [(k, draw.choice(["b", "b", "b", "b", "a", "é", "Z", "", None]), draw.choice([0, 3, 40, 41, 300])) for k in range(4000)]
    rows += [(9000, "b", 90_000), (9001, "alone", 7), (9002, "empty", 0), (None, "a", 5), (1, "a", 5), (1, "a", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("weight", F.lit("kept"))
    return rows, documents, mixing.plan(documents, mixing.weights_in_turn(documents, (3, 1, 2)))


def test_targets_equal_repeated_sharing(mixed):
    rows, _, planned = mixed
    sizes = defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
    order = sorted((s for s in sizes if s is not None)) + [None]
    wanted = plain_targets(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5, 2)
    found = {r["source"]: (r["source_size"], r["target"]) for r in planned.select("source", "source_size", "target").distinct().collect()}
    assert {s: v[0] for s, v in found.items()} == dict(sizes)
    assert found["b"][1] < 2 * sizes["b"] and any(v[1] == 2 * v[0] > 0 for v in found.values())
    for source, (_, target) in found.items():
        assert target == pytest.approx(wanted[source])


def test_every_document_is_taken_at_its_rate_and_sources_meet_their_targets(mixed):
    rows, documents, planned = mixed
    taken, target = defaultdict(int), {}
    got = planned.collect()
    assert sorted((repr(r["doc_id"]), r["size"]) for r in got) == sorted((repr(i), s) for i, _, s in rows)
    for r in got:
        rate = r["target"] / r["source_size"] if r["source_size"] else 0
        assert int(rate) <= r["copies"] <= rate + 1 and r["copies"] <= 2 and r["weight"] == "kept"
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    for source in target:
        largest = max(size for _, s, size in rows if s == source)
        assert abs(taken[source] - target[source]) <= max(largest, 0.02 * target[source])
    again = mixing.plan(documents.repartition(7), mixing.weights_in_turn(documents, (3, 1, 2)))
    key = lambda r: (repr(r["doc_id"]), r["size"], repr(r["source"]), r["copies"])
    assert sorted(map(key, again.collect())) == sorted(map(key, got))
    assert mixing.emit(planned).count() == sum(r["copies"] for r in got)


def test_draws_have_the_fraction_as_probability(spark):
    documents = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("x").alias("source"), (F.col("id") % 7 + 1).alias("size"))
    weights = mixing.weights_in_turn(documents, (1,))
    runs = [mixing.plan(documents, weights, share=0.3, seed=s).select("doc_id", "copies") for s in range(25)]
    every = runs[0]
    for run in runs[1:]:
        every = every.unionByName(run)
    times = [r["n"] for r in every.groupBy("doc_id").agg(F.sum("copies").alias("n")).collect()]
    assert abs(sum(times) / len(times) / 25 - 0.3) < 0.02 and min(times) < 7 < max(times)


def test_empty_table_and_words(spark):
    nothing = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.plan(nothing, mixing.weights_in_turn(nothing, (3, 1, 2))).count() == 0
    texts = spark.createDataFrame([(" a\tb\x0bc ",), (None,), ("",), ("é x y",)], "text string")
    assert [r[0] for r in texts.select(mixing.word_count(F.col("text"))).collect()] == [3, 0, 0, 2]
