"""Document fingerprints: quartile bucket digests.

Every byte triplet of a text (every second byte of a five-byte window) is hashed into one of
512 buckets. A digest keeps, for each bucket, the quartile its count falls into, and the length
on a logarithmic scale. Like texts fill like buckets, so digests are compared by the sum of
their quartile differences, bounded to give a likeness from 0 to 1.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.session import write_copy

BUCKETS = 512
#: Most that two lengths, in steps of a tenth, add to a difference.
LENGTH_BOUND = 12
SHIFTS = np.array([6, 4, 2, 0], dtype=np.uint8)


def digest(data: bytes) -> bytes:
    """One byte for the length, then two bits per bucket. Texts under five bytes are padded with zeros."""
    x = np.frombuffer(data.ljust(5, b"\0") if data else b"", dtype=np.uint8).astype(np.uint32)
    h = x[:-4] * np.uint32(0x9E3779B1) + x[2:-2] * np.uint32(0x85EBCA77) + x[4:] * np.uint32(0xC2B2AE3D)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(23)
    counts = np.bincount(h, minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    codes = (counts[:, None] > cuts).sum(axis=1, dtype=np.uint8)
    length = min(255, round(math.log(len(data) + 1) / math.log(1.1)))
    return bytes([length]) + (codes.reshape(-1, 4) << SHIFTS).sum(axis=1, dtype=np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, 0 for digests that share nothing."""
    x, y = ((np.frombuffer(d, dtype=np.uint8)[1:, None] >> SHIFTS & 3).astype(np.int32) for d in (a, b))
    difference = int(np.abs(x - y).sum()) + min(LENGTH_BOUND, abs(a[0] - b[0]))
    return 1 - difference / (int((x + y).sum()) + LENGTH_BOUND)


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and hexadecimal fingerprint of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "fingerprint": [digest((t or "").encode()).hex() for t in batch["text"].to_pylist()]})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint string")


COMPARED = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
            "near_edited double, near_next double")


def compare(doc_id: int, text: str, next_text: str, own: bytes, other: bytes) -> tuple:
    """One row of COMPARED: the text against its edited form and against the next text."""
    half = len(text) // 2
    edited = (text[:len(text) - half] + next_text[:half]).encode()
    changed = digest(edited)
    return (doc_id, len(text), hashlib.sha256(edited).digest(), own, changed, likeness(own, changed), likeness(own, other))


def against_next(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Compare each text with an edited form of itself and with the next document's text.

    The next document has the next smaller doc_id; after the last comes the first. The edited
    form keeps a text but for its last half, which the beginning of the next text replaces.
    Null texts count as empty. Ids must be unique and not null.

    Documents are range-partitioned by id, so all but the last of a partition find their
    neighbour beside them. Each partition also hands on its first and last text, and those few
    are joined with each other.
    """
    fields = [x.split()[0] for x in COMPARED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}[x.split()[1]])
                            for n, x in zip(fields, COMPARED.split(", "))] + [("end", pa.string()), ("text", pa.string())])
        last = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = text or ""
                own = digest(text.encode())
                if last is None:
                    rows.append((doc_id, *[None] * 6, "first", text))
                else:
                    rows.append((*compare(*last[:2], text, last[2], own), None, None))
                last = doc_id, text, own
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)
        if last is not None:
            row = (last[0], *[None] * 6, "last", last[1])
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, schema.types)], schema=schema)

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id")))
    rows, _ = write_copy(spark, ordered.mapInArrow(run, f"{COMPARED}, end string, text string"))
    ends = rows.where("end is not null").select("doc_id", "end", "text")
    ids = {end: sorted((r["doc_id"] for r in ends.where(F.col("end") == end).select("doc_id").collect()), reverse=True)
           for end in ("first", "last")}  # one id of each kind per partition
    follows = list(zip(ids["last"], ids["first"][1:] + ids["first"][:1]))
    pairs = (spark.createDataFrame(follows, "doc_id long, next_id long")
             .join(ends.where("end = 'last'").select("doc_id", "text"), "doc_id")
             .join(ends.where("end = 'first'").select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text")), "next_id")
             .select("doc_id", "text", "next_text"))

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [compare(d, t, u, digest(t.encode()), digest(u.encode())) for d, t, u in zip(*(batch[c].to_pylist() for c in batch.schema.names))]
            yield pa.RecordBatch.from_pylist([dict(zip(fields, row)) for row in done])

    text = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return rows.where("end is null").select(*fields).unionByName(pairs.mapInArrow(stitch, COMPARED)).withColumns(text)
