"""Packing documents into training sequences by lexical retrieval.

Texts become token ids with one end-of-document id each. Documents are sorted by the rarest ids
that they share with others, over the whole table, and cut into shards of bounded size, so related
ones meet wherever they are stored. A shard has an inverted BM25 index over its distinct texts. The
document that opens a sequence is the seed: while the sequence has room, the unused document that
scores highest against the seed's tokens follows. One that is too long is cut, and its rest opens
the next sequence, so sequences are full. What is left at a shard's end goes into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ashmap.session import materialize

WINDOW = 1024
END = 0
#: A shard is packed when it holds this many ids or documents.
SHARD_IDS, SHARD_DOCUMENTS = 4_000_000, 4_000
#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75
#: How many of a document's rarest shared ids it is sorted by, and the bits that each has in the key.
SORT_IDS, ID_BITS = 3, 21
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Runs of white space that the quicker encoder can't take.
LONG_RUN = re.compile(r"\s{100000}")


class ByteBpe:
    """Token ids of a byte-level BPE file in the ``tokenizers`` format: the ids that library gives, sooner.

    Texts with very long runs of white space go to that library itself.
    """

    def __init__(self, definition: str):
        self.definition = definition
        content = json.loads(definition)
        special = {t["content"]: t["id"] for t in content.get("added_tokens", []) if t["special"]}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others follow from 256
        symbols = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(symbols[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)

    def encode(self, text: str) -> np.ndarray:
        if LONG_RUN.search(text):
            return np.array(Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids, dtype="<u4")
        special = "all" if any(s in text for s in self.special) else set()
        return self.encoding.encode_to_numpy(text, allowed_special=special, disallowed_special=())


@dataclass(frozen=True)
class Frequencies:
    """In how many of all ``documents`` each id occurs, and their mean length."""

    holders: np.ndarray
    documents: int
    length: float

    def sort_key(self, ids: np.ndarray) -> int:
        """The rarest ids that other documents have too, rarest first, as one number."""
        own = np.unique(ids)
        own = own[self.holders[own] > 1]
        own, key = own[np.argsort(self.holders[own], kind="stable")][:SORT_IDS].tolist(), 0
        for k in range(SORT_IDS):
            key = key << ID_BITS | (own[k] if k < len(own) else 0)
        return key


def frequencies(documents: list[np.ndarray]) -> Frequencies:
    holders = np.bincount(np.concatenate([np.unique(d) for d in documents]))
    return Frequencies(holders, len(documents), sum(map(len, documents)) / len(documents))


class ShardIndex:
    """BM25 postings over the distinct texts of one shard, for every id that at least two of them hold.

    Ids that over a tenth of the texts hold have a row of weights for all texts instead of postings.
    """

    def __init__(self, documents: list[np.ndarray], known: Frequencies):
        number: dict[bytes, int] = {}
        self.text = np.array([number.setdefault(d.tobytes(), len(number)) for d in documents])
        texts = [documents[d] for d in np.unique(self.text, return_index=True)[1]]
        n = self.n = len(texts)
        length = np.array([len(d) for d in texts])
        key, count = np.unique(np.concatenate(texts).astype(np.int64) * n + np.repeat(np.arange(n), length), return_counts=True)
        term, text = np.divmod(key, n)
        shared = (np.bincount(term) > 1)[term]
        term, self.holder, count = term[shared], text[shared], count[shared]
        terms, self.begin, holders = np.unique(term, return_index=True, return_counts=True)
        self.end = self.begin + holders
        idf = np.log(1 + (known.documents - known.holders[terms] + 0.5) / (known.holders[terms] + 0.5))
        norm = K1 * (1 - B + B * length / known.length)
        self.weight = np.repeat(idf, holders) * count * (K1 + 1) / (count + norm[self.holder])
        own = np.repeat(np.arange(len(terms)), holders)
        common = holders > max(2, n / 10)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), n), dtype=np.float32)
        dense = common[own]
        self.rows[self.row[own[dense]], self.holder[dense]] = self.weight[dense]
        order = np.argsort(self.holder, kind="stable")
        self.own, self.cuts = own[order], np.searchsorted(self.holder[order], np.arange(n + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for the seed's ids; copies of the seed come first."""
        text = self.text[seed]
        terms = self.own[self.cuts[text]:self.cuts[text + 1]]
        row = self.row[terms]
        found = self.rows[row[row >= 0]].sum(axis=0, dtype=np.float32).astype(float)
        begin, size = self.begin[terms[row < 0]], (self.end - self.begin)[terms[row < 0]]
        at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        found += np.bincount(self.holder[at], self.weight[at], self.n)
        found[text] = np.inf
        return found[self.text]


def pack_shard(documents: list[np.ndarray], window: int = WINDOW, known: Frequencies | None = None) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every id of ``documents`` once.

    ``known`` has the frequencies over all documents; without it these are all.
    """
    index, unused = ShardIndex(documents, known or frequencies(documents)), np.ones(len(documents), dtype=bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence, offset, following, scores = 0, 0, 0, None
    for _ in range(len(documents)):
        if scores is None:
            while not unused[following]:
                following += 1
            document = following
        else:
            document = int(np.where(unused, scores, -1.0).argmax())
        unused[document] = False
        start, size = 0, len(documents[document])
        while start < size:
            if offset == 0:
                seed = document
            length = min(window - offset, size - start)
            pieces.append((document, start, length, sequence, offset))
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0
        scores = None if offset == 0 else index.scores(seed) if scores is None or seed == document else scores
    if offset == 0:
        return pieces
    # The last, unfilled sequence becomes ones of 512, 256, ... ids.
    tail = [p for p in pieces if p[3] == sequence]
    pieces = [p for p in pieces if p[3] != sequence]
    size = 1 << (offset.bit_length() - 1)
    left, at = offset, 0
    for document, start, length, _, _ in tail:
        while length:
            part = min(length, size - at)
            pieces.append((document, start, part, sequence, at))
            start, length, at = start + part, length - part, at + part
            if at == size:
                left -= size
                sequence, at, size = sequence + 1, 0, 1 << max(0, left.bit_length() - 1)
    return pieces


def encode(documents: DataFrame, definition: str, width: str) -> DataFrame:
    """doc_id and ids (as ``width``, with the end-of-document id) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(definition)
        for batch in batches:
            ids = [np.append(encoder.encode(text.as_py() or ""), np.uint32(END)).astype(width).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary")


def count_holders(encoded: DataFrame, width: str) -> Frequencies:
    """Frequencies over all rows of ``encoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, length = np.zeros(1, dtype=np.int64), 0, 0
        for batch in batches:
            for ids in batch["ids"]:
                own = np.frombuffer(ids.as_buffer(), dtype=width)
                documents, length, own = documents + 1, length + len(own), np.unique(own)
                if own[-1] >= len(holders):
                    holders = np.append(holders, np.zeros(int(own[-1]) + 1, dtype=np.int64))
                holders[own] += 1
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"id": np.append(held, [-1, -2]), "n": np.append(holders[held], [documents, length])})

    rows = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    found = {r["id"]: r["n"] for r in rows}  # one row per id of the vocabulary
    documents, length = found.pop(-1, 0), found.pop(-2, 0)
    holders = np.zeros(max(found, default=0) + 1, dtype=np.int64)
    holders[list(found)] = list(found.values())
    return Frequencies(holders, documents, length / max(1, documents))


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(documents: DataFrame, definition: str, with_ids: bool = False) -> DataFrame:
    """Pack every whole text (null: empty) with the tokenizer that the JSON text ``definition`` describes.

    One row per piece: its document, the document's ids before it, its length, the CRC-32 of its
    ids (unsigned 32-bit, little-endian), the document's ids in all, the sequence and the place
    there. ``with_ids`` adds the ids themselves. Repeated rows are packed each time.
    """
    fields = [f.split()[0] for f in PIECES.split(", ")]
    width = "<u2" if ByteBpe(definition).encoding.max_token_value < 1 << 16 else "<u4"
    encoded = materialize(documents.sparkSession, encode(documents, definition, width))
    known = count_holders(encoded, width)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [known.sort_key(np.frombuffer(ids.as_buffer(), dtype=width)) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(own, pa.int64())], ["doc_id", "ids", "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        names, ids, held = [], [], 0
        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                names.append(doc_id)
                ids.append(np.frombuffer(own.as_py(), dtype=width).astype("<u4"))
                held += len(ids[-1])
                if held >= SHARD_IDS or len(ids) >= SHARD_DOCUMENTS:
                    out, sequence = rows(names, ids, sequence)
                    yield out
                    names, ids, held = [], [], 0
        if ids:
            yield rows(names, ids, sequence)[0]

    def rows(names: list[int], ids: list[np.ndarray], sequence: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack_shard(ids, known=known)
        parts = [ids[d][s:s + n] for d, s, n, _, _ in pieces]
        document, start, length, own, offset = np.array(pieces, dtype=np.int64).T
        columns = [np.array(names, dtype=np.int64)[document], start, length, np.array([zlib.crc32(p.tobytes()) for p in parts]),
                   np.array([len(x) for x in ids])[document], own + sequence, offset]
        arrays = [pa.array(c, pa.int64()) for c in columns]
        if with_ids:
            cuts = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(parts).astype(np.int32))))
        return pa.RecordBatch.from_arrays(arrays, fields + ["ids"] * with_ids), sequence + int(own[-1]) + 1

    # Copies stand together, yet the id in the order lets a large group of them spread over tasks.
    order = ["key", F.crc32("ids"), "doc_id"]
    related = encoded.mapInArrow(keys, "doc_id long, ids binary, key long").repartitionByRange(*order).sortWithinPartitions(*order)
    return related.select("doc_id", "ids").mapInArrow(run, PIECES + ", ids array<int>" * with_ids)
