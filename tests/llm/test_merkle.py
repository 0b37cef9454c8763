"""Merkle manifests against a plain tree over small tables made up here."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from ashmap.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of every leaf from its level up."""
    nodes, own, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for k, at in enumerate(own):
            run = at - at % 8
            proofs[k] += [n for i, n in enumerate(nodes[run:run + 8], run) if i != at]
            own[k] = at // 8
        nodes = [sha(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> set:
    groups = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, _, leaf in sorted(groups[g])]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    return {(g, key if known else None, leaf, trees[g][0], root, sha(*own, *shared))
            for g, shared in zip(order, above) for (known, key, leaf), own in zip(sorted(groups[g]), trees[g][1])}


def manifest_rows(found) -> set:
    return {tuple(r) for r in found.select("group", "key", "leaf", "subroot", "root", merkle.proof_digest(F.col("path"))).collect()}


def check(spark, rows: list[tuple], **options) -> None:
    table = spark.createDataFrame([(*r, "x") for r in rows], "group string, key long, leaf string, place string").repartition(5)
    found = merkle.manifest(table, **options)
    assert manifest_rows(found) == plain_manifest(rows) and found.count() == len(rows)
    wrong = found.select(merkle.fold(F.col("leaf"), F.col("path")).alias("right"), merkle.fold(F.sha2("leaf", 256), F.col("path")).alias("wrong"), "root")
    assert wrong.where("right != root or wrong = root").isEmpty()


def test_butterfly_over_ragged_chunks(spark):
    draw = random.Random(2)
    sizes = {None: 1, "": 8, "de": 9, "en": 8 * 8 * 8 + 5, "fr": 8 * 65, "é": 64, "Z": 65, "z": 500, "ﬀ": 2, "𐍈": 3}
    rows = [(g, draw.randrange(10**12), sha(str(draw.random()))) for g, n in sizes.items() for _ in range(n)]
    check(spark, rows, levels=1)


def test_null_and_repeated_keys_and_repeated_rows(spark):
    rows = [("a", None, sha("1")), ("a", None, sha("2")), ("a", -5, sha("3")), ("a", 7, sha("5")), ("a", 7, sha("4")), *[("b", 1, sha("same"))] * 11]
    check(spark, rows)


def test_one_record_and_none(spark):
    check(spark, [("a", 3, sha("only"))])
    assert merkle.manifest(spark.createDataFrame([], "group string, key long, leaf string")).count() == 0


def test_leaf_marks_nulls_and_lengths(spark):
    rows = spark.createDataFrame([(1, None, "ä:b"), (-20, "", None)], "a int, b string, c string")
    found = [r[0] for r in rows.select(merkle.leaf(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [sha("1:1", "-", "4:ä:b"), sha("3:-20", "0:", "-")]
