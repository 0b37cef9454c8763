"""Records of large CSV files and JSON arrays, read in parallel splits.

A line break in a CSV file ends a record only outside quotes, and a ``}`` in a JSON array ends one only
outside strings and at the array's own depth. Whether it does depends on everything before it. So a
first pass sums up each split: in what state it ends if it begins outside or inside of quotes, and how
much deeper. Chained from the file's start, these tell the state at the start of every split. A second
pass then cuts all splits at once. Records that cross splits come in fragments, at most two a split,
which are put together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashmap.session import materialize

#: The complete fields of a CSV line, each with a comma before it. Only a quote at its start opens a field.
CSV_FIELDS = re.compile(r'(?:,(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+))*+')
JSON_STRING = re.compile(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"?', re.DOTALL)
ESCAPED = re.compile(r"\\.", re.DOTALL)
SPLIT = "file_name string, block long, bytes long, first string, pieces long, read long, ends array<boolean>, deeper array<long>"
CUT = "file_name string, block long, place long, piece long, kind int, text string"
WHOLE, HEAD, TAIL = 0, 1, 2
BATCH = 10_000
#: White space and the byte-order mark.
BLANKS = "\ufeff \t\r\n"


def csv_state(line: str, inside: bool, ended: bool) -> tuple[bool, int]:
    """Whether quotes are open after a line; a CSV file has no depth."""
    if '"' not in line:
        return inside, 0
    text = f',"{line}' if inside else f",{line}"
    return CSV_FIELDS.match(text).end() < len(text), 0


def json_state(piece: str, inside: bool, ended: bool) -> tuple[bool, int]:
    """Whether a string is open after a piece and its ``}`` (if it ``ended`` with one), and how much deeper that is."""
    text = f'"{piece}' if inside else piece
    inside = (ESCAPED.sub("", text) if "\\" in text else text).count('"') % 2 == 1
    bare = JSON_STRING.sub("", text)
    return inside, bare.count("{") + bare.count("[") - bare.count("]") - (ended and not inside)


def csv_record(text: str, complete: bool) -> list[str]:
    """A record without its line end; none if it is blank."""
    text = text.removesuffix("\n").removesuffix("\r")
    return [text] if text else []


def json_items(text: str, complete: bool) -> list[str]:
    """Texts of the array items in a part of an array that begins with ``[``, with a comma or (no array) with an item.

    What can't be read is one item, to the part's end.
    """
    text = text.lstrip(BLANKS)
    text = text[1:].lstrip() if text[:1] in ("[", ",") else text
    if complete and text[:1] == "{":
        return [text]  # the part ends where its first object does
    items, at = [], 0
    while at < len(text) and text[at] != "]":
        try:
            end = json.JSONDecoder().raw_decode(text, at)[1]
        except ValueError:
            return [*items, text[at:].rstrip()]
        items.append(text[at:end])
        at = len(text) - len(text[end:].lstrip(" \t\r\n"))
        if text[at:at + 1] == ",":
            at = len(text) - len(text[at + 1:].lstrip(" \t\r\n"))
    return items


@dataclass(frozen=True)
class Format:
    separator: str
    state: Callable[[str, bool, bool], tuple[bool, int]]
    records: Callable[[str, bool], list[str]]


CSV, JSON = Format("\n", csv_state, csv_record), Format("}", json_state, json_items)


@dataclass(frozen=True)
class Start:
    """How a split begins: inside of quotes, how deep, after how many pieces of the file.

    Records end at depth ``level`` of the file. ``unended`` is the split's last piece, if no separator follows it.
    """

    inside: bool
    depth: int
    pieces: int
    level: int
    unended: int | None


def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], int, bytes]]:
    """The split, file size and content of every piece."""
    for batch in batches:
        names, blocks, sizes, values = (batch[c].to_pylist() for c in ("file_name", "block", "bytes", "value"))
        yield from zip(zip(names, blocks), sizes, values)


def summaries(form: Format) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per split, as in SPLIT."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own = None, None
        for split, size, value in pieces_of(batches):
            if split != key:
                if own:
                    yield pa.RecordBatch.from_pylist([own], schema)
                key = split
                own = {"file_name": key[0], "block": key[1], "bytes": size, "first": "", "pieces": 0, "read": 0,
                       "ends": [False, True], "deeper": [0, 0]}
            text = value.decode("utf-8", "replace")
            own["first"] = own["first"] or text.lstrip(BLANKS)[:1]
            own["pieces"] += 1
            own["read"] += len(value) + 1
            for k in (0, 1):
                own["ends"][k], deeper = form.state(text, own["ends"][k], True)
                own["deeper"][k] += deeper
        if own:
            yield pa.RecordBatch.from_pylist([own], schema)

    schema = pa.schema([("file_name", pa.string()), ("block", pa.int64()), ("bytes", pa.int64()), ("first", pa.string()), ("pieces", pa.int64()),
                        ("read", pa.int64()), ("ends", pa.list_(pa.bool_())), ("deeper", pa.list_(pa.int64()))])
    return run


def starts(splits: list) -> dict[tuple[str, int], Start]:
    """Chain the summaries of all splits, file by file."""
    found = {}
    for _, own in groupby(sorted(splits, key=lambda r: (r["file_name"], r["block"])), key=lambda r: r["file_name"]):
        own = list(own)
        inside, depth, pieces, level = False, 0, 0, int(own[0]["first"] == "[")
        # Spark leaves out a byte-order mark (3 bytes); one byte more than the file has is a separator that isn't there.
        unended = sum(r["read"] for r in own) - own[-1]["bytes"] in (1, -2)
        for row in own:
            last = row["pieces"] - 1 if unended and row is own[-1] else None
            found[row["file_name"], row["block"]] = Start(inside, depth, pieces, level, last)
            depth += row["deeper"][inside]
            inside, pieces = row["ends"][inside], pieces + row["pieces"]
    return found


def cut(form: Format, known: dict[tuple[str, int], Start]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The records of every split, and the fragments at its ends, as in CUT.

    ``place`` numbers them within the split, ``piece`` is that of the file in which one begins.
    """
    names = [f.split()[0] for f in CUT.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, out = None, [], []
        for split, _, value in pieces_of(batches):
            if split != key:
                if held:
                    out.append((*key, place, first, HEAD if continued else TAIL, "".join(held)))
                key, start, held, at, place = split, known[split], [], 0, 0
                inside, depth, first = start.inside, start.depth, start.pieces
                continued = inside or depth > start.level and first > 0
            ended, text = at != start.unended, value.decode("utf-8", "replace")
            inside, deeper = form.state(text, inside, ended)
            held.append(text + form.separator * ended)
            depth, at = depth + deeper, at + 1
            if ended and not inside and depth <= start.level:
                if continued:
                    out.append((*key, 0, first, HEAD, "".join(held)))
                else:
                    for record in form.records("".join(held), True):
                        out.append((*key, place, first, WHOLE, record))
                        place += 1
                held, continued, first = [], False, start.pieces + at
                if len(out) >= BATCH:
                    yield table(out)
                    out = []
        if held:
            out.append((*key, place, first, HEAD if continued else TAIL, "".join(held)))
        yield table(out)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(names), types)], names)

    return run


def read_records(spark: SparkSession, path: str, form: Format) -> DataFrame:
    """file_name, block, place (order within the split), piece and text of every record in the files at ``path``.

    The driver gets one small row per split, as it does for any scan.
    """
    pieces = spark.read.text(path, lineSep=form.separator).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("bytes"), F.col("value").cast("binary").alias("value"))
    known = starts(pieces.mapInArrow(summaries(form), SPLIT).collect())
    found = materialize(spark, pieces.mapInArrow(cut(form, known), CUT))
    # A record that crosses splits is the last fragment of one and the first of the next; those between have nothing else.
    line = Window.partitionBy("file_name").orderBy("block", "kind")
    parts = found.where(F.col("kind") != WHOLE).withColumn("run", F.count_if(F.col("kind") == TAIL).over(line))
    joined = parts.groupBy("file_name", "run").agg(
        F.min(F.struct("block", "kind", "place", "piece")).alias("at"), F.sort_array(F.collect_list(F.struct("block", "kind", "text"))).alias("parts"))
    joined = joined.select("file_name", "at.block", "at.place", "at.piece", F.array_join("parts.text", "").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row | {"text": text, "place": row["place"] + k} for row in batch.to_pylist() for k, text in enumerate(form.records(row["text"], False))]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return found.where(F.col("kind") == WHOLE).drop("kind").unionByName(joined.mapInArrow(read, joined.schema))
