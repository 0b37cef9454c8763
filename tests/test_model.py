"""Classifier: quality floor, exact reload, metrics consistency, request parsing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ashmap.model.features import FEATURES
from ashmap.plans import model as jobs


@pytest.fixture(scope="module")
def trained(spark, sf_mid):
    return jobs.train_classifier(spark, sf_mid).first()


def test_training_quality_floor(trained):
    assert trained.roc_auc >= 0.6
    assert 0 < trained.test_positives < trained.test_rows


def test_reload_scores_identically(spark, sf_mid, trained):
    rt = jobs.model_roundtrip(spark, sf_mid)
    assert rt.agg(F.max(F.abs(F.col("score_before") - F.col("score_after")))).first()[0] <= 1e-12


def test_cubic_map_is_the_kernel():
    from ashmap.model.classifier import feature_map_fn

    x = np.random.default_rng(1).normal(size=(6, 14))
    mapped = feature_map_fn("poly", 0.3, [], [])(x)
    assert np.allclose(mapped @ mapped.T, (0.3 * x @ x.T) ** 3, atol=1e-9)


def test_scores_take_cosines_in_single_precision(spark):
    from ashmap.model.classifier import feature_map_fn, make_kernel_map, margin_column

    kmap, x = make_kernel_map("rbf", 1 / 14, 1), np.random.default_rng(8).normal(size=(3000, 14))
    mapped = feature_map_fn(kmap.kernel, kmap.gamma, kmap.matrix, kmap.offset)(x)
    exact = np.sqrt(2 / 256) * np.cos(x @ np.array(kmap.matrix).T + kmap.offset)
    assert mapped.dtype == np.float32 and np.abs(mapped - exact).max() < 1e-6
    coef = np.linspace(-1, 1, 256)  # three blocks of rows, the last one partly filled
    rows = spark.createDataFrame(pd.DataFrame(x, columns=list(FEATURES))).coalesce(1)
    margins = [r[0] for r in rows.select(margin_column(kmap, coef.tolist(), 0.5)).collect()]
    assert np.allclose(margins, exact @ coef + 0.5, atol=1e-5)


def test_probabilities_mean_what_they_say(spark, sf_mid, trained):
    scored = jobs._test_scored(spark, sf_mid).cache()
    mean = scored.agg(F.avg("label"), F.avg("natural_probability")).first()
    assert mean[1] == pytest.approx(mean[0], abs=0.05)
    bands = {(r["scale"], r["band"]): r for r in jobs.calibrated_risk(spark, sf_mid).collect()}
    assert len(bands) == 6
    for scale in ("balanced", "natural"):
        assert sum(r.detections for (s, _), r in bands.items() if s == scale) == trained.test_rows
    for r in bands.values():
        if r["scale"] == "natural" and r.detections >= 1000:
            assert r.mean_probability == pytest.approx(r.reported_share, abs=0.1)
    rows = sorted((r.probability, r.natural_probability) for r in scored.collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(rows, rows[1:]))
    # On the balanced scale, each class weighs half: the error there is no greater than that of a fit on training margins was.
    half = F.when(F.col("label") == 1, 0.5 / mean[0]).otherwise(0.5 / (1 - mean[0]))
    assert scored.agg(F.sum(half * F.col("probability")) / F.sum(half)).first()[0] == pytest.approx(0.5, abs=0.05)


def test_a_report_labels_the_detections_once(spark, sf_small, tmp_path, monkeypatch):
    (tmp_path / "data").symlink_to(sf_small)  # a folder without a saved model
    calls, label = [], jobs._labelled
    monkeypatch.setattr(jobs, "_labelled", lambda *args: calls.append(args) or label(*args))
    report = {r.label: r for r in jobs.classification_report(spark, str(tmp_path / "data")).collect()}
    assert len(calls) == 1
    assert report["0"].support + report["1"].support == report["accuracy"].support
