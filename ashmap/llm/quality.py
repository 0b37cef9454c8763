"""Quality classifier trained without labels: weak labellers, EM, and a hashed linear scorer.

Several simple heuristics each call a text poor or fine, or abstain. They overlap and err, so
expectation-maximisation estimates, from how often they agree over the whole corpus, how each one
votes on poor and on fine texts, and thereby how likely a text with given votes is poor. These
posteriors are the training targets of a linear model over hashed features of form (how letters,
digits, spaces and marks follow each other, and how words repeat), which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashmap.llm.text_arrays import chunks, keep_rows, mixed, span_hashes, spans, word_counts

#: About how many texts the scorer is fitted on, chosen by a hash of their content.
FIT_TEXTS = 8_000
BUCKETS = 1024
#: Consecutive words whose variety is measured; that of a whole text would fall with its length.
WINDOW = 100
POOR, FINE, ABSTAIN = 2, 1, 0

#: Class of each byte: letters and digits share one each, white space one, any other mark is its own.
FORM = np.arange(256, dtype=np.int64)
FORM[[9, 10, 11, 12, 13]] = 32
FORM[65:91], FORM[97:123], FORM[128:], FORM[48:58] = 65, 97, 97, 48
#: Marks that ordinary prose uses.
PROSE = np.isin(np.arange(256), np.frombuffer(b".,;:'\"-?()", dtype=np.uint8)) | np.isin(FORM, [32, 65, 97, 48])


@dataclass(frozen=True)
class Profile:
    """What labellers and scorer see of some texts: measures per text, and weighted hashed features."""

    marks: np.ndarray
    capitals: np.ndarray
    repeats: np.ndarray
    variety: np.ndarray
    words: np.ndarray
    text: np.ndarray
    bucket: np.ndarray
    value: np.ndarray


#: Name, measure, from where on it says poor, up to where it says fine, least number of words.
LABELLERS = (
    ("marks", lambda p: p.marks, 0.3, 0.05, 1),
    ("many marks", lambda p: p.marks, 0.8, 0.2, 1),
    ("capitals", lambda p: p.capitals, 0.4, 0.1, 10),
    ("repeats", lambda p: p.repeats, 0.2, 0.05, 10),
    ("sameness", lambda p: 1 - p.variety, 0.6, 0.45, 30),
)


def profiles(column: pa.Array) -> Iterator[tuple[int, int, Profile]]:
    """Measures of every whole text, chunk by chunk."""
    for first, end, data, offsets in chunks(column):
        n = end - first
        form = FORM[data]
        total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
        starts, ends = spans(form != 32, offsets)
        words, cuts = span_hashes(data, starts, ends), word_counts(starts, offsets)
        count = np.diff(cuts)
        owner = np.repeat(np.arange(n), count)
        same = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        repeats = np.bincount(owner[1:][same], minlength=n) / np.maximum(count - 1, 1)
        capitals, small = total(form == 65), total(form == 97)
        variety = _variety(owner, words, cuts)

        change = np.ones(len(form), dtype=bool)
        change[1:] = form[1:] != form[:-1]
        change[offsets[:-1][np.diff(offsets) > 0]] = True
        at = np.flatnonzero(change)
        run, text = form[at], np.searchsorted(offsets, at, side="right") - 1
        inside = text[2:] == text[:-2]
        grams = (mixed((run[:-2] << 16 | run[1:-1] << 8 | run[2:]).astype(np.uint64)) % np.uint64(BUCKETS - 2)).astype(np.int64)[inside]
        text = text[:-2][inside]
        share = 1 / np.maximum(np.bincount(text, minlength=n), 1)
        every = np.arange(n)
        yield first, end, Profile(
            total(~PROSE[data]) / np.maximum(count, 1), capitals / np.maximum(capitals + small, 1), repeats, variety, count,
            np.concatenate([text, every, every]), np.concatenate([grams, np.full(n, BUCKETS - 2), np.full(n, BUCKETS - 1)]),
            np.concatenate([share[text], repeats, 1 - variety]))


def _variety(owner: np.ndarray, words: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Mean share of distinct words over all windows of WINDOW consecutive words of each text (1 without words).

    A shorter text is one window. Each word counts in the windows where it stands first among its equals.
    """
    key = words ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    again = key[order[1:]] == key[order[:-1]]
    after = cuts[:-1][owner]  # the first window that doesn't hold an equal word before this one
    after[order[1:][again]] = order[:-1][again] + 1
    count = np.diff(cuts)
    size = np.minimum(count, WINDOW)
    at = np.arange(len(words))
    windows = np.minimum(at, (cuts[1:] - size)[owner]) - np.maximum(after, at - size[owner] + 1) + 1
    first = np.bincount(owner, np.maximum(windows, 0), len(count))
    return np.where(count, first / np.maximum(size * (count - size + 1), 1), 1.0)


def votes(profile: Profile) -> np.ndarray:
    """Each text's votes as one number, a base-3 digit per labeller."""
    pattern = np.zeros(len(profile.words), dtype=np.int64)
    for k, (_, measure, poor, fine, least) in enumerate(LABELLERS):
        x = measure(profile)
        vote = np.where(x >= poor, POOR, np.where(x <= fine, FINE, ABSTAIN))
        pattern += np.where(profile.words >= least, vote, ABSTAIN) * 3**k
    return pattern


def estimate(counts: dict[int, int], rounds: int = 50) -> np.ndarray:
    """Probability that a text is poor for each of the 3^n vote patterns, by EM over ``counts``.

    Starts from the belief that one vote for poor outweighs the others; abstaining tells nothing.
    """
    patterns = np.arange(3 ** len(LABELLERS))
    digits = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    seen = np.array([counts.get(int(p), 0) for p in patterns], dtype=float)
    poor = np.where((digits == POOR).any(axis=1), 0.9, 0.05)
    for _ in range(rounds if seen.sum() else 0):
        prior = (seen @ poor + 1) / (seen.sum() + 2)
        log = np.full(len(patterns), np.log(prior / (1 - prior)))
        for k in range(len(LABELLERS)):
            rate = {}
            for vote in (POOR, FINE):
                here, spoke = digits[:, k] == vote, digits[:, k] != ABSTAIN
                rate[vote] = [(seen[here] @ w[here] + 1) / (seen[spoke] @ w[spoke] + 2) for w in (poor, 1 - poor)]
                log[here] += np.log(rate[vote][0] / rate[vote][1])
        poor = 1 / (1 + np.exp(-np.clip(log, -30, 30)))
    return poor


def fit_scorer(features: np.ndarray, poor: np.ndarray, rounds: int = 400, rate: float = 2.0, l2: float = 1e-5) -> np.ndarray:
    """Weights (and, last, the intercept) of a logistic model towards the targets ``poor``."""
    scale = 1 / np.maximum(np.sqrt((features**2).mean(axis=0)), 1e-3)
    x = np.hstack([features * scale, np.ones((len(features), 1))])
    w, momentum = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate /= max(1.0, float((x**2).sum(axis=1).mean()) / 4)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        momentum = 0.9 * momentum + x.T @ (p - poor) / max(1, len(x)) + l2 * w
        w = w - rate * momentum
    return np.append(w[:-1] * scale, w[-1])


def fit(documents: DataFrame) -> np.ndarray:
    """Learn from the texts of ``documents`` alone: votes are counted over all of them, the scorer is
    fitted on about FIT_TEXTS. Repeated texts count once in that sample."""
    texts = documents.select(F.col("text").cast("string")).where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(3 ** len(LABELLERS), dtype=np.int64)
        for batch in batches:
            for _, _, profile in profiles(batch["text"]):
                seen += np.bincount(votes(profile), minlength=len(seen))
        yield pa.RecordBatch.from_pydict({"pattern": np.flatnonzero(seen), "texts": seen[seen > 0]})

    rows = texts.mapInArrow(count, "pattern long, texts long").groupBy("pattern").agg(F.sum("texts").alias("texts")).collect()
    counts = {r["pattern"]: r["texts"] for r in rows}  # at most 3^5 rows
    poor = estimate(counts)
    # Copies pass or fail the hash together, so the share follows from the distinct texts.
    share = min(1.0, FIT_TEXTS / max(1, texts.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, targets = [np.zeros((0, BUCKETS), dtype=np.float32)], [np.zeros(0)]
        for batch in batches:
            for first, end, p in profiles(batch["text"]):
                cells = np.bincount(p.text * BUCKETS + p.bucket, p.value, (end - first) * BUCKETS)
                features.append(cells.reshape(-1, BUCKETS).astype(np.float32))
                targets.append(poor[votes(p)])
        yield pa.RecordBatch.from_pydict({"weight": fit_scorer(np.concatenate(features), np.concatenate(targets))})

    place = F.xxhash64("text")
    sample = texts.where(F.shiftrightunsigned(place, 11) / float(1 << 53) < share).select("text").distinct()
    weights = sample.orderBy(F.xxhash64("text"), "text").limit(2 * FIT_TEXTS).coalesce(1).mapInArrow(train, "weight double")
    found = [r["weight"] for r in weights.collect()]
    return np.array(found) if found else np.zeros(BUCKETS + 1)  # nothing to learn from: every text is accepted


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is fine; 0 for null and empty texts, which have nothing to keep."""
    out, empty = np.full(len(column), weights[-1]), np.zeros(len(column), dtype=bool)
    for first, end, p in profiles(column):
        out[first:end] += np.bincount(p.text, p.value * weights[p.bucket], end - first)
        empty[first:end] = p.words == 0
    return np.where(empty, 0.0, 1 / (1 + np.exp(np.clip(out, -30, 30))))


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, quality (0 to 1) and accepted (from 0.5) of every whole text; repeated rows are each scored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = score_texts(batch["text"], weights)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(q), pa.array(q >= 0.5)], ["doc_id", "quality", "accepted"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, quality double, accepted boolean")


def remove_poor(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` without the texts that ``score`` doesn't accept."""
    return keep_rows(documents, lambda batch: score_texts(batch["text"], weights) >= 0.5)
