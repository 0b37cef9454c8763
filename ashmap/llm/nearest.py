"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after a learned rotation that keeps the codes as close to
the vectors as it can. Codes are cut into substrings, each with an index from its values to the
vectors that hold them. If two codes differ in at most r bits, some substring differs in at most
r / substrings of them; so probing every value that near finds every code within the radius. The
vectors found are ranked by their exact distance.

The radius rises until the k-th distance is safe: a sample tells how near two vectors must be for
their codes to lie within each radius. Queries with close neighbours therefore end early; vectors
that are all about equally far from each other have to be compared nearly in full.

Vectors are spread over groups of bounded size. A task indexes its group once, and all queries
stream past the index; neither passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the rotation and the radius are learned from, chosen by a hash of their id.
FIT_VECTORS = 8_000
#: Numbers (vectors times length) in one indexed group at most, on average.
GROUP_NUMBERS = 1 << 24
#: Share of the pairs at a safe distance whose codes lie within the radius.
WITHIN = 0.985
ROTATIONS, SUBSTRING = 2, 16


@dataclass(frozen=True)
class Coder:
    """Centre, rotation to code bits, and the safe distance for each number of bits probed per substring."""

    centre: np.ndarray
    rotation: np.ndarray
    safe: np.ndarray

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings per vector."""
        bits = (vectors - self.centre) @ self.rotation > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING)))
        return np.packbits(bits, axis=1).view(np.uint16)


def learn(sample: np.ndarray, k: int = 10, rounds: int = 30) -> Coder:
    """Rotations that align the sample with its own signs, found by turns of coding and fitting."""
    centre, size = sample.mean(axis=0), sample.shape[1]
    x, random = sample - centre, np.random.default_rng(5)
    turns = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn))
            turn = u @ v
        turns.append(turn)
    coder = Coder(centre, np.hstack(turns), np.zeros(0))
    codes, apart, bits = coder.codes(sample), [], []
    for q in range(0, len(sample), max(1, len(sample) // 200)):
        distance = np.sqrt(((sample - sample[q]) ** 2).sum(axis=1))
        near = np.argsort(distance, kind="stable")[1:20 * k + 1]
        apart.append(distance[near])
        bits.append(np.bitwise_count(codes[near] ^ codes[q]).sum(axis=1))
    apart, bits = np.concatenate(apart), np.concatenate(bits)
    order, safe = np.argsort(apart, kind="stable"), []
    for probed in range(SUBSTRING + 1):
        share = np.cumsum(bits[order] < codes.shape[1] * (probed + 1)) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(share >= WITHIN)
        safe.append(apart[order[good[-1]]] if len(good) else 0.0)
    return Coder(centre, coder.rotation, np.array(safe))


class CodeIndex:
    """Vectors with, per substring of their codes, its distinct values and the vectors that hold each."""

    def __init__(self, names: np.ndarray, vectors: np.ndarray, coder: Coder):
        self.names, self.vectors, self.coder = names, vectors, coder
        self.codes, self.tables = coder.codes(vectors), []
        for column in self.codes.T:
            order = np.argsort(column, kind="stable")
            values, sizes = np.unique(column, return_counts=True)
            self.tables.append((values, sizes, order))

    def nearest(self, name: int, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and distances of the ``k`` nearest found, and how many vectors were compared."""
        away = [np.bitwise_count(values ^ part) for part, (values, _, _) in zip(code, self.tables)]
        bits = np.full(len(self.codes), np.iinfo(np.int64).max)
        score, found, compared = np.zeros(0), np.zeros(0, dtype=np.int64), 0
        for probed in range(SUBSTRING + 1):
            fresh = np.zeros(len(bits), dtype=bool)
            for far, (_, sizes, order) in zip(away, self.tables):
                if (far == probed).any():
                    fresh[order[np.repeat(far == probed, sizes)]] = True
            fresh = np.flatnonzero(fresh)
            bits[fresh] = np.bitwise_count(self.codes[fresh] ^ code).sum(axis=1)
            parts = len(self.tables)
            near = np.flatnonzero((bits >= parts * probed) & (bits < parts * (probed + 1)) & (self.names != name))
            if len(near):
                compared += len(near)
                score = np.concatenate([score, np.sqrt(((self.vectors[near].astype(np.float64) - vector) ** 2).sum(axis=1))])
                found = np.concatenate([found, self.names[near]])
                order = np.lexsort((found, score))
                _, first = np.unique(found[order], return_index=True)  # repeated ids count once
                order = order[np.sort(first)][:k]
                score, found = score[order], found[order]
            if len(score) == k and score[-1] <= self.coder.safe[probed]:
                break
        return found, score, compared


def usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """id and vector where all components are finite and one isn't zero; of length ``size`` if given."""
    ok = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    return vectors.where(F.coalesce(ok, F.lit(False)) & (F.size("vector") == size if size else F.lit(True)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def stream_past(vectors: DataFrame, queries: DataFrame, numbers: int, index: Callable, answer: Callable, schema: str) -> DataFrame:
    """Show all ``queries`` to each group of ``vectors`` of their length (both have id and vector).

    ``numbers`` is how many numbers the vectors hold in all. ``index(ids, matrix)`` is called once a
    group, and ``answer(index, ids, matrix)`` gives the record batch for some queries.
    """
    groups = max(-(-numbers // GROUP_NUMBERS), vectors.sparkSession.sparkContext.defaultParallelism)
    # the scan's partition also spreads rows that repeat one id
    own = F.pmod(F.xxhash64("id", F.spark_partition_id()), F.lit(groups)).cast("int")
    columns = F.size("vector").alias("size"), F.col("id").cast("long").alias("id"), "vector"
    rows = vectors.select(own.alias("part"), F.lit(False).alias("asks"), *columns).unionByName(
        queries.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), F.lit(True).alias("asks"), *columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, held, ready = None, [], None
        for batch in batches:
            kinds = batch["size"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
            for first, end in zip(cuts, cuts[1:]):
                if first == end:
                    continue
                some = batch.slice(first, end - first)
                ids, matrix = some["id"].to_numpy(), _matrix(some["vector"])
                length, asks = divmod(int(kinds[first]), 2)
                if length != size:
                    size, held, ready = length, [], None
                if not asks:
                    held.append((ids, matrix))
                elif held:
                    if ready is None:
                        ready = index(np.concatenate([i for i, _ in held]), np.concatenate([m for _, m in held]))
                        held = held[:1]
                    yield answer(ready, ids, matrix)

    return (rows.repartitionById(groups, F.col("part")).sortWithinPartitions("size", "asks")
            .select("size", "asks", "id", "vector").mapInArrow(run, schema))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest found among ``vectors`` for each of ``queries``; both have id and vector.

    Returns query_id, rank (from 1), vec_id, score (Euclidean distance in double precision) and
    compared (vectors whose distance was computed for the query), nearest first, ties to the
    smaller id. A query isn't its own candidate. Vectors that are null, all zero, or hold null or
    non-finite components take no part, nor do those without an id or whose length isn't the
    commonest one. Of repeated ids, the nearest row counts.
    """
    spark = vectors.sparkSession
    vectors, queries = vectors.where("id IS NOT NULL"), queries.where("id IS NOT NULL")
    lengths = usable(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double, compared long")
    vectors, queries = usable(vectors, lengths["n"]), usable(queries, lengths["n"])
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).select("vector").toArrow()
    coder = learn(_matrix(sample["vector"].combine_chunks()).astype(np.float64), k)

    def answer(index: CodeIndex, ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
        matrix = matrix.astype(np.float64)
        best = [index.nearest(i, v, c, k) for i, v, c in zip(ids.tolist(), matrix, coder.codes(matrix))]
        sizes = [len(found) for found, _, _ in best]
        compared = np.concatenate([np.arange(n) == 0 for n in sizes]) * np.repeat([c for _, _, c in best], sizes)
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, sizes), pa.int64()), pa.array(np.concatenate([f for f, _, _ in best]), pa.int64()),
                                           pa.array(np.concatenate([s for _, s, _ in best]), pa.float64()), pa.array(compared, pa.int64())],
                                          ["query_id", "vec_id", "score", "compared"])

    found = stream_past(vectors, queries, lengths["n"] * lengths["count"], lambda ids, matrix: CodeIndex(ids, matrix, coder), answer,
                        "query_id long, vec_id long, score double, compared long")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"), F.sum("compared").alias("compared"))
    own = Window.partitionBy("query_id")
    return (found.withColumn("rank", F.row_number().over(own.orderBy("score", "vec_id"))).withColumn("compared", F.sum("compared").over(own))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "compared"))


def recall(vectors: DataFrame, k: int = 10) -> DataFrame:
    """For every usable vector: how many of its ``k`` most similar ones (by cosine) ``search`` finds.

    Returns id, true_count (``k``, or the number of other vectors of its length if fewer),
    tenth_similarity (that of the last of them), found and recall (null without neighbours). A
    vector found counts if it is at most 1e-6 less similar than the last, so ties at the edge are
    right. The truth compares each vector with all others, in blocks. Ids are unique.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    units = usable(vectors.where("id IS NOT NULL")).withColumn("length", length).select(
        "id", F.transform("vector", lambda x: x.cast("double") / F.col("length")).alias("vector"))

    def answer(group: tuple[np.ndarray, np.ndarray], ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
        names, own = group
        queries, scores = [], []
        for first in range(0, len(ids), 64):
            some = ids[first:first + 64]
            similar = matrix[first:first + 64] @ own.T
            similar[some[:, None] == names] = -np.inf
            best = -np.partition(-similar, min(k, len(names)) - 1, axis=1)[:, :k]
            row, column = np.nonzero(best > -np.inf)
            queries.append(some[row])
            scores.append(best[row, column])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(queries), pa.int64()), pa.array(np.concatenate(scores), pa.float64())], ["id", "similarity"])

    numbers = units.agg(F.sum(F.size("vector"))).first()[0] or 0
    every = stream_past(units, units, numbers, lambda ids, matrix: (ids, matrix), answer, "id long, similarity double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity")))
    truth = every.withColumn("rank", rank).where(F.col("rank") <= k).groupBy("id").agg(
        F.count("*").cast("int").alias("true_count"), F.min("similarity").alias("tenth_similarity"))
    hits = search(units, units, k).select(F.col("query_id").alias("id"), (1 - F.col("score") * F.col("score") / 2).alias("similarity"))
    return (units.select("id").join(truth, "id", "left").join(hits, "id", "left").groupBy("id", "true_count", "tenth_similarity")
            .agg(F.count_if(F.col("similarity") >= F.col("tenth_similarity") - 1e-6).cast("int").alias("found"))
            .select("id", F.coalesce("true_count", F.lit(0)).alias("true_count"), "tenth_similarity", "found",
                    (F.col("found") / F.col("true_count")).alias("recall")))
