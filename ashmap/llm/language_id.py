"""Language identification by cross-parsing entropy.

A text is cut, from left to right, into the longest phrases that occur in a reference text of a
language. A suffix automaton of the reference finds each longest match one byte at a time. The
fewer phrases a language needs, the closer the text is to it; ``phrases * log2(reference
length) / text length`` estimates the cross entropy, and the language with the lowest wins.

Texts are compared as UTF-8 bytes in lower case with every run of other bytes as one space. They
are parsed in blocks, so thousands of blocks advance together in numpy; a block's end also ends
a phrase, for every language alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashmap.llm.text_arrays import LOWER, WORD_BYTE, chunks

#: Most bytes of reference text per language and for all languages, and about how many
#: distinct texts of a language they are taken from.
REFERENCE_BYTES, ALL_BYTES = 24_000, 1_200_000
REFERENCE_TEXTS = 400
#: A longer text adds so many passages of so many characters, evenly spread from its beginning to its end, so that
#: none fills a reference alone.
PASSAGES, PASSAGE_CHARS = 4, 300
BLOCK = 256
UNKNOWN = "und"
SPACE = 32

LETTER = WORD_BYTE.copy()
LETTER[48:58] = False


@dataclass(frozen=True)
class LanguageModel:
    """One transition table over the suffix automata of all languages.

    ``steps[state * width + symbol]`` is twice the next state times ``width``, plus 1 if the move
    began a new phrase; the last column, ``padding``, leads nowhere. ``symbols`` maps bytes to
    columns; ``roots`` (where a block begins) and ``bits`` (the cost of a phrase) belong to ``languages``, which stand in
    order of their share, commonest first.
    """

    languages: list[str]
    steps: np.ndarray
    symbols: np.ndarray
    roots: np.ndarray
    bits: np.ndarray
    padding: int


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letter bytes with one space for each run of others; the offsets move along."""
    plain = np.where(LETTER[data], LOWER[data], np.uint8(SPACE))
    keep = plain != SPACE
    keep[1:] |= plain[:-1] != SPACE
    kept = np.concatenate([[0], np.cumsum(keep)])
    return plain[keep], kept[offsets]


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``data``."""
    step, link, length, last = [{}], [-1], [0], 0
    for symbol in data:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if length[target] > length[at] + 1:
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return step


def build(references: dict[str, bytes]) -> LanguageModel:
    """A model from plain reference text per language, commonest language first."""
    seen = sorted(set().union(*references.values()))
    symbols = np.zeros(256, dtype=np.int64)  # column 0: bytes that no reference has
    symbols[seen] = np.arange(1, len(seen) + 1)
    width, tables, roots, begin = len(seen) + 2, [], [], 0
    for text in references.values():
        states = suffix_automaton(text)
        table = np.full((len(states) + 1, width), -1, dtype=np.int64)  # the last state is between phrases
        for k, moves in enumerate(states):
            for symbol, to in moves.items():
                table[k, symbols[symbol]] = to
        restart = np.where(table[0] >= 0, table[0], len(states))  # an unseen byte is a phrase of its own
        steps = np.where(table >= 0, table, restart)
        new = table < 0
        new[:, -1] = False
        tables.append(((steps + begin) * width * 2 + new).astype(np.int32))
        roots.append((begin + len(states)) * width)
        begin += len(table)
    bits = np.array([math.log2(max(2, len(x))) for x in references.values()])
    return LanguageModel(list(references), np.concatenate(tables).ravel(), symbols, np.array(roots, dtype=np.int32), bits,
                         width - 1)


def passages(text: Column) -> Column:
    """A whole text, or evenly spread passages of a long one."""
    length = F.length(text)
    parts = [text.substr((F.lit(1) + (length - PASSAGE_CHARS) * k / (PASSAGES - 1)).cast("int"), F.lit(PASSAGE_CHARS)) for k in range(PASSAGES)]
    return F.when(length <= PASSAGES * PASSAGE_CHARS, text).otherwise(F.concat_ws(" ", *parts))


def fit(labelled: DataFrame) -> LanguageModel | None:
    """Learn from ``labelled`` (doc_id, text, lang): for each language, distinct texts in order of a
    hash of their content until REFERENCE_BYTES are full. Null labels don't count; without any
    labelled text there is no model.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
    place = F.xxhash64("text")
    found = rows.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct(place).alias("texts")).collect()
    counts = {r["lang"]: r["rows"] for r in found}
    if not counts:
        return None
    # About REFERENCE_TEXTS texts per language pass the hash, so what is collected has a bound. Copies
    # pass or fail together, so the share follows from the distinct texts.
    share = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], min(1.0, REFERENCE_TEXTS / max(1, r["texts"])))])
    some = (rows.where(F.shiftrightunsigned(place, 11) / float(1 << 53) < share[F.col("lang")])
            .select("lang", place.alias("place"), passages(F.col("text")).alias("text"))
            .distinct().orderBy("place", "lang").limit(2 * REFERENCE_TEXTS * len(counts)).collect())
    references, size = {}, min(REFERENCE_BYTES, ALL_BYTES // len(counts))
    for lang in sorted(counts, key=lambda x: (-counts[x], x)):
        texts = pa.array([r["text"] + " " for r in some if r["lang"] == lang], type=pa.string())
        data = b"".join(letters_only(d, o)[0].tobytes() for _, _, d, o in chunks(texts))[:size]
        if data.strip():
            references[lang] = data
    return build(references) if references else None


def parse(symbols: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that each language needs for each column of ``symbols`` (languages x columns)."""
    at = np.repeat(model.roots[:, None], symbols.shape[1], axis=1)
    phrases = np.zeros(at.shape, dtype=np.int32)
    for row in symbols:
        move = model.steps[at + row]
        phrases += move & 1
        at = move >> 1
    return phrases


def phrase_counts(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases per text and language, and the number of bytes parsed; every text starts a block."""
    counts, lengths = np.zeros((len(column), len(model.languages))), np.zeros(len(column), dtype=np.int64)
    for first, end, data, offsets in chunks(column):
        plain, cuts = letters_only(data, offsets)
        size = np.diff(cuts)
        blocks = -(-size // BLOCK)
        begin = np.concatenate([[0], np.cumsum(blocks)])
        symbols = np.full(begin[-1] * BLOCK, model.padding, dtype=np.int32)
        symbols[np.arange(len(plain)) + np.repeat(begin[:-1] * BLOCK - cuts[:-1], size)] = model.symbols[plain]
        found = parse(np.ascontiguousarray(symbols.reshape(-1, BLOCK).T), model)
        total = np.concatenate([np.zeros((len(found), 1), dtype=np.int64), np.cumsum(found, axis=1)], axis=1)
        counts[first:end] = (total[:, begin[1:]] - total[:, begin[:-1]]).T
        lengths[first:end] = size
    return counts, lengths


def predict_texts(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: index of the best language, confidence, and cross entropy in bits per byte.

    Equal costs go to the commoner language. The confidence is the best language's share when
    each phrase more makes a language e times less likely.
    """
    phrases, length = phrase_counts(column, model)
    cost = phrases * model.bits
    best = cost.argmin(axis=1) if len(column) else np.zeros(0, dtype=np.int64)
    rows = np.arange(len(best))
    confidence = 1 / np.exp((cost[rows, best, None] - cost) / model.bits).sum(axis=1)
    return best, confidence, cost[rows, best] / np.maximum(length, 1)


def predict(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and entropy of every whole text.

    Texts that are null or hold no letter get ``und``, score 0 and null entropy, as does every
    text when there is no model. Repeated rows are each predicted.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                            F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = np.array(batch["_letters"].to_pylist(), dtype=bool) & (model is not None)
            names, score, entropy = np.full(len(letters), UNKNOWN, dtype=object), np.zeros(len(letters)), np.zeros(len(letters))
            if letters.any():
                best, sure, bits = predict_texts(batch["text"], model)
                names[letters] = np.array(model.languages, dtype=object)[best[letters]]
                score[letters], entropy[letters] = sure[letters], bits[letters]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(entropy, mask=~letters)],
                ["doc_id", "lang_pred", "score", "entropy"])

    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, entropy double")
