"""SentencePiece encoding and decoding for BPE models, as a batched Viterbi search in numpy.

A text is cut where no piece crosses, as before each run of spaces, and every distinct word is encoded
once. Words of equal length advance together, one character at a time: hashes of all
substrings are looked up among the sorted hashes of the pieces, and for each prefix the search
keeps the last piece of its encoding as a back-pointer. Overlapping blocks of a long word, such
as a text without spaces, advance together in the same way and are joined where their paths meet.

In a BPE model the scores are merge ranks, not probabilities, so a path isn't valued by their sum.
A path is right exactly when every two neighbouring pieces are stable: BPE, run on the two alone,
merges nothing across their border. That leaves one piece per prefix, and the ids that the
``sentencepiece`` library gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
LETTER, MARK = "A-Za-zÀ-ÖØ-öø-ɏͰ-ϿЀ-ӿ", r"\x00-@\[-`{-\x7f"
#: Words with what follows them, and, for vocabularies whose pieces never mix the two, runs of letters
#: and of ASCII marks apart. Other characters stay with their neighbours.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
RUN = re.compile(f"{SPACE}*(?:[{LETTER}]++(?![^{MARK}{SPACE}])|[{MARK}]++(?![^{LETTER}{SPACE}])|[^{SPACE}]+)|{SPACE}+")
BASE, ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Words whose ids a task remembers, and code points that are encoded together.
REMEMBERED, TOGETHER = 500_000, 2_000_000
#: Longer words are cut into blocks of this many code points, which overlap by at least ``OVERLAP``.
BLOCK, OVERLAP = 256, 64
NONE, FILL = -1, 0x110000


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: piece hashes, how each piece is made, and which neighbours merge.

    ``texts`` are the decoded bytes by id, ``bytes_at`` the id of byte 0. ``left``, ``right`` and
    ``rank`` tell the last merge that makes a piece (rank 0: a single character). ``pairs`` are the
    sorted codes left * n + right of neighbours that merge, ``merged`` the ranks of the results.
    """

    texts: list[bytes]
    bytes_at: int
    keys: np.ndarray
    ids: np.ndarray
    longest: int
    left: np.ndarray
    right: np.ndarray
    rank: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    word: re.Pattern


def substring_hashes(points: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per length k: hashes of the k code points from each place on, row by row."""
    h = np.zeros(points.shape, dtype=np.uint64)
    for k in range(1, min(longest, points.shape[1]) + 1):
        h = (h[:, :points.shape[1] - k + 1] + points[:, k - 1:] + np.uint64(1)) * BASE
        yield k, (h ^ (h >> np.uint64(31))) * ODD


def load(path: str) -> Pieces:
    """Read a SentencePiece BPE model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    texts = [b""] * n
    for i in plain:
        texts[i] = names[i].replace(SPACE, " ").encode()
    bytes_at = next(i for i in range(n) if model.is_byte(i))
    for b in range(256):
        texts[bytes_at + b] = bytes([b])
    number = {names[i]: i for i in plain}
    order = sorted(plain, key=lambda i: (-model.get_score(i), i))
    rank = np.zeros(n, dtype=np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    left, right = np.full(n, NONE), np.full(n, NONE)
    pairs: dict[int, int] = {}
    usable = []
    for i in plain:
        name = names[i]
        for cut in range(1, len(name)):
            a, b = number.get(name[:cut]), number.get(name[cut:])
            if a is not None and b is not None:
                pairs[a * n + b] = int(rank[i])
        parts = merge(name, number, rank)
        if len(name) == 1 or parts:
            usable.append(i)
            if parts:
                left[i], right[i] = parts
    for i in plain:
        if len(names[i]) == 1:
            rank[i] = 0
    keys = np.zeros(len(usable), dtype=np.uint64)
    longest = max(len(names[i]) for i in usable)
    for size in range(1, longest + 1):
        own = [k for k, i in enumerate(usable) if len(names[i]) == size]
        if own:
            points = np.array([[ord(c) for c in names[usable[k]]] for k in own], dtype=np.uint64)
            keys[own] = [h for k, h in substring_hashes(points, size) if k == size][0][:, 0]
    by_key, codes = np.argsort(keys), np.array(sorted(pairs), dtype=np.int64)
    return Pieces(texts, bytes_at, keys[by_key], np.array(usable)[by_key], longest, left, right, rank, codes,
                  np.array([pairs[c] for c in codes.tolist()], dtype=np.int64),
                  RUN if all(len(RUN.findall(names[i])) == 1 for i in plain) else WORD)


def merge(name: str, number: dict[str, int], rank: np.ndarray) -> tuple[int, int] | None:
    """The last two parts from which BPE makes the piece ``name``, or None if it never does."""
    parts, last = list(name), None
    while len(parts) > 1:
        found = [(rank[number[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in number]
        if not found:
            return None
        k = min(found)[1]
        last = number.get(parts[k], NONE), number.get(parts[k + 1], NONE)
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return last


def stable(a: np.ndarray, b: np.ndarray, p: Pieces) -> np.ndarray:
    """Whether BPE leaves the border between the pieces a and b alone; unknown characters never merge.

    Undoes the merges of both pieces, latest first. At each point the parts that then met at the
    border would have merged if their merge ranks before the one undone. Of equal ranks the left goes first.
    """
    code, back = np.unique(a * len(p.texts) + b, return_inverse=True)
    x, y = np.divmod(code, len(p.texts))
    good = np.ones(len(code), dtype=bool)
    limit = np.full(len(code), np.iinfo(np.int64).max)
    live = np.arange(len(code))
    while len(live):
        u, v = x[live], y[live]
        at = np.minimum(np.searchsorted(p.pairs, u * len(p.texts) + v), len(p.pairs) - 1)
        crossed = (p.pairs[at] == u * len(p.texts) + v) & (p.merged[at] < limit[live])
        good[live[crossed]] = False
        rx, ry = p.rank[u], p.rank[v]
        undo_left = rx > ry
        x[live] = np.where(undo_left, p.right[u], u)
        y[live] = np.where(undo_left, v, p.left[v])
        limit[live] = np.where(undo_left, rx, ry + 1)
        live = live[~crossed & ((rx > 0) | (ry > 0))]
    return good[back]


def points_of(words: list[str], size: int) -> np.ndarray:
    """Code points, one row per word; shorter words are filled up with ``FILL``, which no piece holds."""
    data = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.full((len(words), size), FILL, dtype=np.uint64)
    points[np.arange(size) < np.array([len(w) for w in words])[:, None]] = data
    return points


def search(points: np.ndarray, p: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The encoding of each row: its parts in order and where each ends, after zeros.

    A part is a piece id, or -1 - code point for a character without a piece.
    """
    count, size = points.shape
    found = {}
    for k, h in substring_hashes(points, p.longest):
        at = np.minimum(np.searchsorted(p.keys, h), len(p.keys) - 1)
        found[k] = np.where(p.keys[at] == h, p.ids[at], NONE)
    last, back = np.full((count, size + 1), NONE), np.zeros((count, size + 1), dtype=np.int64)
    for end in range(1, size + 1):
        for k in range(1, min(end, p.longest) + 1):
            piece, before = found[k][:, end - k], last[:, end - k]
            row = np.flatnonzero((piece >= 0) & ((back[:, end - k] > 0) | (end == k)))
            if len(row):
                known = before[row] >= 0
                fits = np.ones(len(row), dtype=bool)
                fits[known] = stable(before[row[known]], piece[row[known]], p)
                row = row[fits]
                last[row, end], back[row, end] = piece[row], k  # the longest that fits
        alone = np.flatnonzero(found[1][:, end - 1] < 0)
        last[alone, end], back[alone, end] = NONE, 1
    at, steps, ends, rows = np.full(count, size), [], [], np.arange(count)
    while (at > 0).any():
        go = at > 0
        steps.append(np.where(go, np.where(last[rows, at] >= 0, last[rows, at], -1 - points[rows, at - 1].astype(np.int64)), 0))
        ends.append(at)
        at = at - np.where(go, back[rows, at], 0)
    return np.array(steps[::-1]).T, np.array(ends[::-1]).T


def to_ids(parts: np.ndarray, p: Pieces) -> bytes:
    """Ids (little-endian 32-bit) of parts; characters without a piece become their bytes."""
    parts = parts[(parts != 0) & (parts != -1 - FILL)]
    if (parts < 0).any():
        parts = np.array([i for x in parts.tolist() for i in ([x] if x > 0 else [p.bytes_at + b for b in chr(-1 - x).encode()])])
    return parts.astype("<i4").tobytes()


def encode_equal(words: list[str], p: Pieces) -> list[bytes]:
    """Ids of words that all have the same number of characters."""
    parts, _ = search(points_of(words, len(words[0])), p)
    ends = np.cumsum((parts != 0).sum(axis=1)) * 4
    data = parts[parts != 0].astype("<i4").tobytes()
    out = [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    for k in np.flatnonzero((parts < 0).any(axis=1)):
        out[k] = to_ids(parts[k], p)
    return out


def borders(blocks: list[str], p: Pieces) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per distinct block and place: the part that ends there and the part that starts there (0: none)."""
    blocks = list(dict.fromkeys(blocks))
    parts, ends = search(points_of(blocks, BLOCK), p)
    row, column = np.nonzero(parts)
    value, end = parts[row, column], ends[row, column]
    start = np.where(np.append(True, row[1:] != row[:-1]), 0, np.append(0, end[:-1]))
    ending, starting = np.zeros((2, len(blocks), BLOCK + 1), dtype=np.int64)
    ending[row, end], starting[row, start] = value, value
    return dict(zip(blocks, zip(ending, starting)))


def joint(ending: np.ndarray, starting: np.ndarray, p: Pieces) -> int | None:
    """The first place where a part of one path may be followed by a part of the other."""
    both = np.flatnonzero((ending != 0) & (starting != 0))
    good = (ending[both] < 0) | (starting[both] < 0)
    good[~good] = stable(ending[both[~good]], starting[both[~good]], p)
    return int(both[good.argmax()]) if good.any() else None


def encode_long(word: str, p: Pieces) -> bytes:
    """Ids of a long word, whose overlapping blocks advance together.

    Two blocks are joined where both have a border and the pieces before and behind it are stable.
    All neighbours in the joined path are then stable, so it is the encoding of the whole word. In
    periodic text the borders of two blocks can miss each other; blocks that start a little later
    are tried there, and a word that can't be joined at all is encoded in one go.
    """
    step, at_once = BLOCK - OVERLAP, TOGETHER // BLOCK
    out, path, cut, start = [], borders([word[:BLOCK]], p)[word[:BLOCK]][0], 0, 0
    todo = range(step, len(word) - OVERLAP, step)
    for first in range(0, len(todo), at_once):
        some, shifts = todo[first:first + at_once], range(1)
        known = borders([word[s:s + BLOCK] for s in some], p)
        for s in some:
            while True:
                for shift in shifts:
                    ending, starting = known[word[s + shift:s + shift + BLOCK]]
                    apart = s + shift - start
                    place = joint(path[apart:], starting[:BLOCK + 1 - apart], p)
                    if place is not None:
                        break
                if place is not None or len(shifts) > 1:
                    break
                shifts = range(p.longest)
                later = [word[x + t:x + t + BLOCK] for x in some if x >= s for t in shifts]
                for k in range(0, len(later), at_once):
                    known |= borders(later[k:k + at_once], p)
            if place is None:
                return encode_equal([word], p)[0]
            out.append(path[cut + 1:apart + place + 1])
            path, cut, start = ending, place, s + shift
    return to_ids(np.concatenate([*out, path[cut + 1:]]), p)


def encode_texts(texts: list[str], p: Pieces, known: dict[str, bytes]) -> list[np.ndarray]:
    """Ids of whole texts. ``known`` keeps those of earlier words."""
    parts = [p.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    new = set().union(*parts) - known.keys()
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = set().union(*parts)
    by_size: dict[int, list[str]] = {}
    for w in new:
        if len(w) > BLOCK:
            known[w] = encode_long(w, p)
        else:
            by_size.setdefault(len(w), []).append(w)
    for words in by_size.values():
        known.update(zip(words, encode_equal(words, p)))
    return [np.frombuffer(b"".join([known[w] for w in x]), dtype="<i4") for x in parts]


def decode_ids(ids: list[int], p: Pieces) -> str:
    """The text of piece ids, without the space that encoding puts in front."""
    return b"".join([p.texts[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def encode(documents: DataFrame, p: Pieces, check: bool = False) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; null for null, empty for empty.

    ``check`` adds ``exact``: whether decoding the ids gives the text again. That fails only for
    texts that hold the character which stands for a space in pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            texts, first, size = batch["text"].to_pylist(), 0, 0
            for k, text in enumerate(texts):
                size += len(text or "")
                if size >= TOGETHER or k == len(texts) - 1:
                    own = texts[first:k + 1]
                    ids = encode_texts([t or "" for t in own], p, known)
                    null = np.array([t is None for t in own])
                    cuts = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32), mask=np.append(null, False))
                    arrays = [batch["doc_id"].slice(first, len(own)), pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(ids)))]
                    if check:
                        arrays.append(pa.array([None if t is None else decode_ids(x.tolist(), p) == t for t, x in zip(own, ids)], pa.bool_()))
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "ids", "exact"][:len(arrays)])
                    first, size = k + 1, 0

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>" + ", exact boolean" * check)


def decode(encoded: DataFrame, p: Pieces) -> DataFrame:
    """doc_id and text of every row of ``encoded`` (doc_id, ids); null for null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                some = batch.slice(first, 1000)
                texts = [None if x is None else decode_ids(x, p) for x in some["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
