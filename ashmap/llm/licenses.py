"""Licence scans with a positional index of rare words.

Licence notices are templates. Each template is posted under its rarest words, with the place
where the word stands in it. A file's rare licence words are looked up there; words that agree
on where the template would begin in the file name a candidate place. There the mandatory key
phrase must stand word for word, and enough of the template's other words must stand in place.

Word rarity (inverse document frequency) is counted over all files that are scanned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashmap.llm.text_arrays import LOWER, WORD_BYTE, chunks, span_hashes, spans, word_counts, word_hash


@dataclass(frozen=True)
class Template:
    """A notice in lower-case words; ``key`` must stand in it word for word, ``cover`` of its words in all."""

    label: str
    text: str
    key: str
    cover: float = 0.8


#: Phrases whose every occurrence counts.
PHRASES = (
    Template("gpl", "gnu general public license", "gnu general public license", 1.0),
    Template("apache", "apache license", "apache license", 1.0),
    Template("cc-by", "cc by", "cc by", 1.0),
    Template("mit", "mit license", "mit license", 1.0),
)
#: Titles, standard headers and short names by which texts name a licence with its version or variant.
NAMES = {
    **{f"gpl-{v}.0": (
        *(f"gnu general public license {x}" for x in (f"version {v}", f"v{v}", f"v {v}", v, f"gpl version {v}", f"gpl v{v}")),
        *(f"gnu general public license as published by the free software foundation {x}version {v}" for x in ("", "either ")),
        f"version {v} of the gnu general public license", f"gpl version {v}", f"gpl v{v}", f"gpl {v}", f"gplv{v}", f"gpl{v}")
       for v in "23"},
    "lgpl": ("gnu lesser general public license", "gnu library general public license", "lgpl", "lgplv2", "lgplv3"),
    "agpl": ("gnu affero general public license", "agpl", "agplv3"),
    "apache-2.0": ("apache license version 2 0", "apache license v2 0", "apache license v 2 0", "apache license 2 0",
                   "apache software license version 2 0", "apache version 2 0", "apache v2 0", "apache 2 0"),
    **{f"cc-{short.replace(' ', '-')}-4.0": (
        f"cc {short} 4 0", f"creativecommons org licenses {short} 4 0",
        *(f"creative commons {name} {x}4 0" for name in names for x in ("", "international ", "license ")))
       for short, names in {"by": ("attribution",), "by sa": ("attribution sharealike", "attribution share alike"),
                            "by nc": ("attribution noncommercial", "attribution non commercial")}.items()},
    "bsd": ("bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"),
    "mpl-2.0": ("mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license v2 0",
                "mozilla public license 2 0", "mpl version 2 0", "mpl v2 0", "mpl 2 0"),
}
#: What also names the version or variant: each name in full, or most of a longer notice.
NOTICES = (
    *(Template(label, name, name, 1.0) for label, names in NAMES.items() for name in names),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
)
#: Rare words each template is posted under.
POSTINGS = 2


def words_of(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: first, end, hashes of the lower-case words, and the n + 1 offsets of each text's words."""
    for first, end, data, offsets in chunks(column):
        data = LOWER[data]
        starts, ends = spans(WORD_BYTE[data], offsets)
        yield first, end, span_hashes(data, starts, ends), word_counts(starts, offsets)


class Vocabulary:
    """Finds the few licence words among all words; one look-up settles nearly every other word."""

    def __init__(self, templates: tuple[Template, ...]):
        self.words = sorted({w for t in templates for w in t.text.split()})
        hashes = np.array([word_hash(w) for w in self.words], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.gate = np.zeros(1 << 16, dtype=bool)
        self.gate[self.hashes >> np.uint64(48)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of licence words and their numbers in ``words``."""
        may = np.flatnonzero(self.gate[words >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.hashes, words[may]), len(self.hashes) - 1)
        hit = self.hashes[at] == words[may]
        return may[hit], self.order[at[hit]]


def rarity(documents: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of every template word over all texts of ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(templates)
        total, files = np.zeros(len(vocabulary.words), dtype=np.int64), 0
        for batch in batches:
            files += len(batch)
            for first, end, words, offsets in words_of(batch["text"]):
                place, word = vocabulary.find(words)
                text = np.searchsorted(offsets, place, side="right") - 1
                total += np.bincount(np.unique(text * len(total) + word) % len(total), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"word": ["", *vocabulary.words], "files": [files, *total.tolist()]})

    rows = (documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, files long")
            .groupBy("word").agg(F.sum("files").alias("files")).collect())  # one row per template word
    files = {r["word"]: r["files"] for r in rows}
    return {w: math.log(1 + files.get("", 0) / (1 + n)) for w, n in files.items() if w}


class LicenseIndex:
    """Templates posted under their rarest words."""

    def __init__(self, templates: tuple[Template, ...], idf: dict[str, float]):
        self.templates = templates
        self.vocabulary = Vocabulary(templates)
        number = {w: k for k, w in enumerate(self.vocabulary.words)}
        self.words = [np.array([word_hash(w) for w in t.text.split()], dtype=np.uint64) for t in templates]
        self.keys = []
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for k, t in enumerate(templates):
            words, key = t.text.split(), t.key.split()
            begin = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            self.keys.append((begin, begin + len(key)))
            inside = sorted(range(begin, begin + len(key)), key=lambda i: (-idf.get(words[i], math.inf), i))
            for i in inside[:POSTINGS]:  # from the mandatory phrase, so no true place is missed
                self.postings.setdefault(number[words[i]], []).append((k, i))

    def places(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per template: its number, and text, first word and share of words in place of each occurrence."""
        place, word = self.vocabulary.find(words)
        for k, template in enumerate(self.templates):
            posted = [(w, i) for w, found in self.postings.items() for t, i in found if t == k]
            begins = [place[word == w] - i for w, i in posted]
            begin, votes = np.unique(np.concatenate(begins), return_counts=True)
            begin = begin[votes == len(posted)]  # all rare words agree on where the template begins
            lo, hi = self.keys[k]
            text = np.searchsorted(offsets, begin + lo, side="right") - 1
            inside = begin + hi <= offsets[text + 1]
            begin, text = begin[inside], text[inside]
            at = begin[:, None] + np.arange(len(self.words[k]))
            here = (at >= offsets[text][:, None]) & (at < offsets[text + 1][:, None])
            same = here & (words[np.clip(at, 0, len(words) - 1)] == self.words[k]) if len(words) else here
            cover = same.mean(axis=1)
            good = same[:, lo:hi].all(axis=1) & (cover >= template.cover)
            yield k, text[good], (begin - offsets[text])[good], cover[good]


def scan(documents: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licences named in every whole text; null counts as empty, repeated rows are each scanned.

    Returns doc_id, n_words, n_phrases (all occurrences of ``phrases``), first_word and last_word
    (the smallest and largest word position, from 0, where one begins, else null), phrase_labels
    and labels (of the phrases, and of notices too; distinct, sorted, comma-joined) and score (the
    largest share of a template's words found in place; 0 without a label).
    """
    templates = (*phrases, *notices)
    idf = rarity(documents, templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(templates, idf)
        for batch in batches:
            n = len(batch)
            n_words, n_phrases, score = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
            low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            own, every = [set() for _ in range(n)], [set() for _ in range(n)]
            for first, end, words, offsets in words_of(batch["text"]):
                n_words[first:end] = np.diff(offsets)
                for k, text, begin, cover in index.places(words, offsets):
                    text = text + first
                    np.maximum.at(score, text, cover)
                    if k < len(phrases):
                        np.add.at(n_phrases, text, 1)
                        np.minimum.at(low, text, begin)
                        np.maximum.at(high, text, begin)
                    for t in np.unique(text):
                        every[t].add(templates[k].label)
                        if k < len(phrases):
                            own[t].add(templates[k].label)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(n_phrases), pa.array(low, mask=high < 0), pa.array(high, mask=high < 0),
                 pa.array([",".join(sorted(x)) for x in own]), pa.array([",".join(sorted(x)) for x in every]), pa.array(score)],
                ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels string, labels string, score double")
