"""SimHash near-duplicates, found with tables of distances to reference fingerprints (pivots).

If two fingerprints differ in r bits, their distances to any third one differ by at most r. So
each fingerprint gets a row of distances to many pivots, and a pair whose rows differ by more
than r anywhere can't be near.

The pivots are chosen so that this also works as a join key. One pivot is zero; each other one
has the bits of one narrow band set. The distances to both tell how many bits a fingerprint has
set in that band, and a differing bit changes the count of one band only. With the bands in
r + 2 groups, near fingerprints therefore agree on all counts of at least two groups: they meet
under one of the keys made of two groups' counts. Only pairs that meet are compared.

Where very many fingerprints meet under one key, pairs would grow with the square of their
number. There, each fingerprint is posted under itself and everything one or more bits away, up
to half the limit, and is linked to the smallest fingerprint posted under the same value. For an
even limit this joins exactly the fingerprints that the pairs would join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.functions.components import connected_components
from ashmap.session import write_copy

SEED = 42
BITS = 64
BAND = 2
#: Fingerprints under one key up to which all their pairs are compared.
PAIRED = 64
PIVOTS = (0, *(((1 << BAND) - 1) << at for at in range(0, BITS, BAND)))


def simhash(data: bytes, shingle: int) -> int:
    """Bits set in over half the hashes of a text's ``shingle``-word sequences, repeats included.

    A-Z is lowered and words end at ASCII white space. A text with fewer words is hashed as one
    sequence; a text without words has fingerprint 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in runs], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(bits), 255):
        counts += bits[k:k + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and 64-bit fingerprint (as a signed long) of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t or b"", shingle) for t in batch["text"].cast(pa.binary()).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def pivot_table(prints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Add ``distances``: the Hamming distance to each of PIVOTS."""
    return prints.withColumn("distances", F.array(*[distance(F.col(column), F.lit(_signed(p))).cast("byte") for p in PIVOTS]))


def pivot_keys(limit: int) -> list[Column]:
    """Keys over ``distances``; fingerprints within ``limit`` bits agree on at least one of them."""
    d = F.col("distances")
    counts = [(d[0] - d[k] + F.lit(BAND)) / F.lit(2) for k in range(1, len(PIVOTS))]  # bits set in each band
    groups = [counts[g::limit + 2] for g in range(limit + 2)]
    return [F.xxhash64(F.lit(n), *[c.cast("byte") for g in pair for c in g]) for n, pair in enumerate(combinations(groups, 2))]


def near_links(spark: SparkSession, prints: DataFrame, limit: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints up to ``limit`` bits apart; ``limit`` must be even."""
    if limit % 2:
        raise ValueError("limit must be even")
    table = pivot_table(prints.select("fingerprint").distinct())
    keyed = table.select("fingerprint", "distances", F.explode(F.array(*pivot_keys(limit))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met, _ = write_copy(spark, keyed.join(shared, "key"))
    few = met.where(F.col("members") <= PAIRED).select("key", "fingerprint", "distances")
    pairs = few.alias("x").join(few.alias("y"), "key").where(F.col("x.fingerprint") < F.col("y.fingerprint"))
    apart = F.array_max(F.zip_with("x.distances", "y.distances", lambda p, q: F.abs(p - q)))
    pairs = pairs.where(apart <= limit).where(distance(F.col("x.fingerprint"), F.col("y.fingerprint")) <= limit)
    links = pairs.select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))

    flips = [_signed(sum(1 << k for k in at)) for n in range(limit // 2 + 1) for at in combinations(range(BITS), n)]
    many = met.where(F.col("members") > PAIRED).select("fingerprint").distinct()
    posted = many.select("fingerprint", F.explode(F.array(*[F.lit(x) for x in flips])).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    first = posted.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return links.unionByName(posted.join(first, "value").where("fingerprint != b").select(
        F.col("fingerprint").alias("a"), "b")).distinct()


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle: int = 3, limit: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``limit`` bits are linked; component_id is the
    smallest doc_id that links lead to. Null texts count as empty; texts without words have
    fingerprint 0 and are linked like others. Repeated rows stay repeated.
    """
    prints, _ = write_copy(spark, fingerprints(documents, shingle))
    roots = connected_components(spark, near_links(spark, prints, limit)).select(F.col("node").alias("fingerprint"), "root")
    owners = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = owners.join(roots, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    component = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(spark: SparkSession, documents: DataFrame, shingle: int = 3, limit: int = 2) -> DataFrame:
    """``documents`` with one of each group of near-duplicates: the one with the smallest doc_id.

    If several rows have that id, those with equal texts are one document too.
    """
    groups = near_duplicates(spark, documents, shingle, limit)
    first = documents.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)
    again = groups.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    if again.isEmpty():
        return first
    return first.join(again, "doc_id", "left_anti").unionByName(
        first.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*documents.columns)
