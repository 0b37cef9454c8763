"""Merkle manifest of a table: one hash for all its records, and a proof for each of them.

The records of a group, in order, are the leaves of a tree whose every ``FANOUT`` consecutive nodes
have one parent. The roots of all groups are the leaves of a last tree. A record's path lists its
siblings up to the root, so that anyone can check the record without the rest of the table.

The leaves are cut into aligned chunks, and each chunk hashes its own leaves up to one node. Then
the chunks exchange nodes like a butterfly: in each round, chunks that stand at the same place in
neighbouring subtrees meet, at most ``FANOUT`` of them. Each learns the nodes of the others, adds them
to its path and hashes the common parent itself. When the rounds end, every chunk knows its path to
the root, and nothing has to be handed down. No task ever holds more than a chunk of leaves or one
such meeting, however large a group is.
"""

from __future__ import annotations

import hashlib
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ashmap.session import materialize

FANOUT = 8
#: Levels that one chunk hashes, unless told otherwise: it has up to FANOUT ** CHUNK_LEVELS leaves.
CHUNK_LEVELS = 4
STEP = "struct<before: string, after: string>"


def leaf(*values: Column) -> Column:
    """SHA-256 (hex) of a record: each value as ``-`` if null, else its UTF-8 byte count, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(node: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, node, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 (hex) of all siblings on a path, from the leaf's level up, left to right."""
    return F.sha2(F.aggregate(path, F.lit(""), lambda text, step: F.concat(text, step["before"], step["after"])), 256)


def parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[k:k + FANOUT]).encode()).hexdigest() for k in range(0, len(nodes), FANOUT)]


def chunk_nodes(leaves: list[str], levels: int, whole: bool) -> list[list[str]]:
    """The nodes of one chunk by level, from its leaves up to its single top.

    A tree that is ``whole`` here ends with its root; any other chunk has all ``levels``, even above one leaf.
    """
    nodes = [leaves]
    while len(nodes[-1]) > 1 if whole else len(nodes) <= levels:
        nodes.append(parents(nodes[-1]))
    return nodes


def siblings(nodes: list[str]) -> list[tuple[str, str]]:
    """For every node, those before and after it under the same parent."""
    runs = [nodes[k:k + FANOUT] for k in range(0, len(nodes), FANOUT)]
    return [("".join(run[:k]), "".join(run[k + 1:])) for run in runs for k in range(len(run))]


def climb(nodes: DataFrame, most: int) -> DataFrame:
    """Add each node's ``path`` to the root of its ``tree``, and turn ``node`` into that root.

    ``nodes`` has ``tree``, ``size`` (its number of nodes, at most ``most``), ``place`` (from 0) and ``node``.
    In a round, a subtree has ``width`` members that all know its root. Members at one offset of the
    subtrees under one parent meet. The last subtree may lack members; those it has then also go to
    the meetings that would miss its root, and don't return from there.
    """
    nodes = nodes.withColumn("path", F.array().cast(f"array<{STEP}>"))
    width = 1
    while width < most:
        subtree, offset = F.floor(F.col("place") / width), F.col("place") % width
        last = F.floor((F.col("size") - 1) / width)
        short = (F.col("size") > width) & (subtree == last) & (last % FANOUT != 0)
        meetings = F.when(short, F.sequence(offset, F.lit(width - 1).cast("long"), F.col("size") - last * width)).otherwise(F.array(offset))
        sent = nodes.withColumns({"_subtree": subtree, "_own": offset}).withColumn("_at", F.explode(meetings))
        met = Window.partitionBy("tree", F.floor(F.col("_subtree") / FANOUT), "_at").orderBy("_subtree").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)
        place = (F.col("_subtree") % FANOUT).cast("int")
        joined = lambda start, count: F.array_join(F.slice("_run", start, count), "")
        step = F.struct(joined(F.lit(1), place).alias("before"), joined(place + 2, F.lit(FANOUT)).alias("after"))
        climbs = F.col("size") > width
        nodes = (sent.withColumn("_run", F.collect_list("node").over(met)).where("_at = _own")
                 .withColumn("path", F.when(climbs, F.concat("path", F.array(step))).otherwise(F.col("path")))
                 .withColumn("node", F.when(climbs, F.sha2(F.array_join("_run", ""), 256)).otherwise(F.col("node")))
                 .select("tree", "size", "place", "node", "path"))
        width *= FANOUT
    return nodes


def ordered_leaves(records: DataFrame) -> DataFrame:
    """``records`` with ``place`` (from 0) and ``size`` in their ``tree``, by ``key``, then ``leaf``.

    They are written in ranges of that order, so places follow from how many rows of the tree the
    earlier ranges hold. A large tree has many ranges.
    """
    spark, order = records.sparkSession, [F.col("tree"), F.col("key").asc_nulls_first(), F.col("leaf")]
    hashed = materialize(spark, records)  # the ranges are chosen from a sample: hash the texts only once
    rows = materialize(spark, hashed.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_row", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_row", 33)))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("_rows").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = rows.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")).select(
        "tree", "_range", (earlier - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return rows.join(ranges, ["tree", "_range"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")


def manifest(records: DataFrame, keep: tuple[str, ...] = (), levels: int = CHUNK_LEVELS) -> DataFrame:
    """One row per record: ``group``, ``key``, ``leaf``, ``subroot`` (its group's), ``root`` and ``path``.

    ``records`` has ``group`` (text), ``key`` (its order there) and ``leaf`` (see there); the columns
    named in ``keep`` are returned too, any others aren't. The null group comes first, the others by their
    UTF-8 bytes; the null key comes first; rows with the same key stand in the order of their hashes, and
    a repeated row is a leaf each time. A group of one record has its leaf as root. An empty table gives no rows.
    """
    size = FANOUT ** levels
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    leaves = ordered_leaves(records.select(tree.alias("tree"), "group", "key", "leaf", *keep)).withColumn(
        "chunk", F.floor(F.col("place") / size))

    def top(table: pa.Table) -> pa.Table:
        table, whole = table.sort_by("place"), table["size"][0].as_py() <= size
        node = chunk_nodes(table["leaf"].to_pylist(), levels, whole)[-1][0]
        return table.slice(0, 1).select(["tree", "size", "chunk"]).append_column("node", pa.array([node]))

    chunks = leaves.select("tree", "size", "chunk", "place", "leaf").groupBy("tree", "chunk").applyInArrow(
        top, "tree string, size long, chunk long, node string")
    most = leaves.agg(F.max("size"), F.count_distinct("tree")).first()
    known = materialize(records.sparkSession, climb(
        chunks.select("tree", F.ceil(F.col("size") / size).alias("size"), F.col("chunk").alias("place"), "node"), ceil((most[0] or 0) / size)))
    groups = known.where("place = 0").select(
        F.lit("").alias("tree"), F.lit(most[1]).cast("long").alias("size"), F.col("tree").alias("_of"), "node",
        (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"))  # one row per group
    above = climb(groups.drop("_of"), most[1]).select("place", F.col("node").alias("root"), F.col("path").alias("_above"))
    upper = known.join(groups.select("place", F.col("_of").alias("tree")).join(above, "place").drop("place"), "tree").select(
        "tree", F.col("place").alias("chunk"), F.col("node").alias("subroot"), "root", F.concat("path", "_above").alias("path"))

    def prove(table: pa.Table, above: pa.Table) -> pa.Table:
        table, whole = table.sort_by("place"), table["size"][0].as_py() <= size
        own = [siblings(nodes) for nodes in chunk_nodes(table["leaf"].to_pylist(), levels, whole)[:-1]]
        shared = [(s["before"], s["after"]) for s in above["path"][0].as_py()]
        steps = [step for k in range(len(table)) for step in (*(level[k // FANOUT ** i] for i, level in enumerate(own)), *shared)]
        pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
        ends = pa.array(range(0, len(steps) + 1, len(own) + len(shared)) if steps else [0] * (len(table) + 1), pa.int32())
        same = {c: pa.array([above[c][0].as_py()] * len(table)) for c in ("subroot", "root")}
        out = table.select(["group", "key", "leaf", *keep])
        for name, column in (same | {"path": pa.ListArray.from_arrays(ends, pairs)}).items():
            out = out.append_column(name, column)
        return out

    types = {f.name: f.dataType.simpleString() for f in leaves.schema}
    schema = ", ".join(f"`{c}` {types[c]}" for c in ("group", "key", "leaf", *keep)) + f", subroot string, root string, path array<{STEP}>"
    return leaves.groupBy("tree", "chunk").cogroup(upper.groupBy("tree", "chunk")).applyInArrow(prove, schema)
