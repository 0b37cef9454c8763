"""Toxicity: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text's features are the 64-bit hashes of its words, of neighbouring word pairs and of pairs
with one word between them, each counted once. Per-coordinate learning rates and the L1 penalty
leave a few thousand weights, which travel to the tasks as two small arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashmap.llm.text_arrays import LOWER, WORD_BYTE, chunks, keep_rows, mixed, span_hashes, spans, word_counts

#: Most labelled texts of each class that a model is fitted on, chosen by a hash of the id.
MAX_TOXIC, MAX_CLEAN = 4_000, 8_000
PAIR, SKIP = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)
GATE_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their non-zero weights, and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: first, end, the feature hashes and the text each belongs to."""
    for first, end, data, offsets in chunks(column):
        data = LOWER[data]
        starts, ends = spans(WORD_BYTE[data], offsets)
        words = span_hashes(data, starts, ends)
        text = np.repeat(np.arange(first, end), np.diff(word_counts(starts, offsets)))
        near, far = text[1:] == text[:-1], text[2:] == text[:-2]
        pairs = mixed(words[:-1] * PAIR + words[1:])[near]
        skips = mixed(words[:-2] * SKIP + words[2:])[far]
        yield first, end, np.concatenate([words, pairs, skips]), np.concatenate([text, text[:-1][near], text[:-2][far]])


def fit_weights(features: list[np.ndarray], labels: np.ndarray, prior: float, epochs: int = 3, alpha: float = 10.0,
                beta: float = 1.0, l1: float = 6.0, l2: float = 0.5, least: int = 3) -> ToxicityModel:
    """FTRL-proximal over texts given as sets of feature hashes.

    Features of fewer than ``least`` texts are left out. ``prior`` is the share of toxic texts
    where the model will be used; the intercept is moved there from the share in the sample.
    """
    keys, counts = np.unique(np.concatenate(features) if features else np.zeros(0, np.uint64), return_counts=True)
    keys = keys[counts >= least]
    rows = []
    for own in features:
        at = np.searchsorted(keys, own)
        at[at == len(keys)] = 0
        rows.append(at[keys[at] == own] if len(keys) else at[:0])
    z, n = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)  # the last coordinate is the intercept
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at = np.append(rows[k], len(keys))
            penalty = np.full(len(at), l1)
            penalty[-1] = 0.0
            w = _weights(z[at], n[at], penalty, alpha, beta, l2)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = _weights(z, n, np.append(np.full(len(keys), l1), 0.0), alpha, beta, l2)
    share = min(max(float(np.mean(labels)) if len(labels) else prior, 1e-6), 1 - 1e-6)
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(keys[kept], w[kept], float(w[-1] + _logit(prior) - _logit(share)))


def _weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray, alpha: float, beta: float, l2: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))


def _logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1 or null) and the texts of ``documents``.

    Fitted on at most MAX_TOXIC toxic and MAX_CLEAN other texts; the share of toxic labels is
    counted over all of them. Without labels of both classes every text gets that share.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("_toxic")).where("_toxic in (0, 1)")
    sizes = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    prior = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), _logit(prior))
    chosen = [known.where(F.col("_toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for label, most in ((1, MAX_TOXIC), (0, MAX_CLEAN))]
    texts = (documents.select("doc_id", F.col("text").alias("_text"))
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
             .select("doc_id", "_toxic", "_text"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, toxic, ids = [], [], []
        for batch in batches:
            ids += batch["doc_id"].to_pylist()
            toxic += batch["_toxic"].to_pylist()
            for first, end, hashes, text in text_features(batch["_text"]):
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(text[order], np.arange(first + 1, end))
                features += [np.unique(x) for x in np.split(hashes[order], cuts)]
        order = np.argsort(np.array(ids, dtype=np.int64), kind="stable")  # the same model however rows arrive
        model = fit_weights([features[k] for k in order], np.array(toxic, dtype=float)[order], prior)
        yield pa.RecordBatch.from_pydict({"key": np.append(model.keys.view(np.int64), 0),
                                          "weight": np.append(model.weights, model.bias),
                                          "bias": np.arange(len(model.keys) + 1) == len(model.keys)})

    # The documents are read and joined in parallel; only the chosen texts come together.
    rows = texts.repartition(1).mapInArrow(train, "key long, weight double, bias boolean").collect()
    if not rows:  # none of the labelled documents is there
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), _logit(prior))
    weights = {r["key"]: r["weight"] for r in rows if not r["bias"]}
    keys = np.array(list(weights), dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    return ToxicityModel(keys[order], np.array(list(weights.values()))[order], next(r["weight"] for r in rows if r["bias"]))


def score_texts(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic; empty and null texts get that of the intercept."""
    out = np.full(len(column), model.bias)
    if len(model.keys):
        gate = np.zeros(1 << GATE_BITS, dtype=bool)  # most features have no weight: one lookup tells
        shift = np.uint64(64 - GATE_BITS)
        gate[model.keys >> shift] = True
        for first, _, hashes, text in text_features(column):
            may = np.flatnonzero(gate[hashes >> shift])
            at = np.minimum(np.searchsorted(model.keys, hashes[may]), len(model.keys) - 1)
            hit = model.keys[at] == hashes[may]
            once, key = np.divmod(np.unique(text[may][hit] * len(model.keys) + at[hit]), len(model.keys))
            out += np.bincount(once, model.weights[key], len(out))
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5) of every whole text, repeated rows included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = score_texts(batch["text"], model)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, predicted int")


def remove_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` without the texts that ``score`` predicts to be toxic."""
    return keep_rows(documents, lambda batch: score_texts(batch["text"], model) < 0.5)
