"""Kernel support vector classifier on Spark: explicit feature map + linear SVM + Platt scaling.

MLlib has no kernel SVM, so the kernel is replaced by an explicit feature map and a linear
SVM is trained on the mapped rows:

* rbf: random Fourier features ``sqrt(2/D) cos(W x + b)``, W ~ N(0, 2 gamma), b ~ U[0, 2 pi)
  (Rahimi and Recht, 2007);
* poly: all monomials of degree 3 of ``sqrt(gamma) x``, each times the root of its multinomial coefficient,
  so that products of mapped rows equal ``(gamma x . y)^3`` exactly;
* sigmoid: ``tanh(gamma x . l_k)`` against landmark rows ``l_k`` drawn from the training data.

Margins become probabilities by a logistic curve (Platt, 1999) on one of two scales: balanced, as
if both classes were equally frequent, and natural, at their real shares. Every matrix is small
(D x 14) and lives in the saved model; the map is applied with an Arrow-batched pandas UDF, one
matrix product per batch.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ashmap.model.features import FEATURES

DEFAULT_DIM = 256
DEFAULT_LANDMARKS = 64
#: Rows mapped at a time: few enough that their mapped features stay in a core's cache.
BLOCK = 1_024


@dataclass
class Scaler:
    """z-score with the fitted mean and population deviation (0 -> 1)."""
    mean: list[float]
    scale: list[float]

    def apply(self, features=FEATURES) -> list[Column]:
        return [((F.col(f) - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in zip(features, self.mean, self.scale)]


def fit_scaler(df: DataFrame, weight_col: str | None = None, features=FEATURES) -> tuple[Scaler, float]:
    """Fit the scaler in one aggregation (weighted by ``weight_col`` when given).

    Returns the scaler and the variance of all scaled values pooled over the features, which
    sets gamma='scale'. Only the 2 x 14 statistics reach the driver.
    """
    return scaler_from(df.agg(*_sums(weight_col, features)).collect(), len(features))


def fold_sums(df: DataFrame, weight_col: str, features=FEATURES) -> dict[int, Row]:
    """For each ``fold`` its summed weight ``_n`` and the sums that ``scaler_from`` takes, all in one aggregation."""
    return {r["fold"]: r for r in df.groupBy("fold").agg(*_sums(weight_col, features)).collect()}


def _sums(weight_col: str | None, features) -> list[Column]:
    w = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    return [F.sum(w).alias("_n"), *(F.sum(w * value).alias(f"{name}{i}") for i, f in enumerate(features)
                                    for name, value in (("s", F.col(f)), ("q", F.col(f) * F.col(f))))]


def scaler_from(sums: Iterable[Row], size: int) -> tuple[Scaler, float]:
    """What ``fit_scaler`` returns, for the rows behind all of ``sums`` together."""
    sums = list(sums)
    total = lambda name: math.fsum(float(r[name] or 0.0) for r in sums)
    n = total("_n") or 1.0
    means, scales, ratios = [], [], []
    for i in range(size):
        m = total(f"s{i}") / n
        var = max(total(f"q{i}") / n - m * m, 0.0)
        sd = math.sqrt(var)
        means.append(m)
        scales.append(sd if sd > 1e-12 else 1.0)
        ratios.append(var / scales[-1] ** 2)
    return Scaler(means, scales), sum(ratios) / len(ratios)


def exact_scaler_table(df: DataFrame, features=FEATURES) -> DataFrame:
    """Mean and population deviation per feature using Spark's own two-pass-stable aggregates."""
    agg = df.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
                 *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col(f"s{i}") > 0, F.col(f"s{i}")).otherwise(F.lit(1.0)).alias("scale"))
        for i, f in enumerate(features)])).alias("r")).select("r.*")


@dataclass
class KernelMap:
    """Explicit feature map of a kernel; all parameters are plain lists so they serialise."""
    kernel: str
    gamma: float
    matrix: list[list[float]] = field(default_factory=list)  # rbf: W; sigmoid: landmarks
    offset: list[float] = field(default_factory=list)        # rbf: b


def feature_map_fn(kernel: str, gamma: float, matrix, offset):
    """A plain numpy function x -> phi(x) for a kernel map.

    It closes over numpy arrays only, so when a UDF captures it, it is shipped to the workers
    by value and needs nothing but numpy there. The result has the precision of ``x``, except that
    cosines are always in single precision, which takes a sixth of the time.
    """
    if kernel == "rbf":
        w = np.asarray(matrix, dtype=float)
        b = np.asarray(offset, dtype=float)
        scale = math.sqrt(2.0 / w.shape[0])

        def rbf(x):
            z = x @ w.T.astype(x.dtype)
            z += b.astype(x.dtype)
            z = np.cos(z.astype(np.float32, copy=False))
            z *= scale
            return z
        return rbf
    if kernel == "sigmoid":
        land = np.asarray(matrix, dtype=float)
        norm = math.sqrt(land.shape[0])
        g = float(gamma)

        def sigmoid(x):
            return np.tanh(g * (x @ land.T.astype(x.dtype))) / norm
        return sigmoid
    if kernel == "poly":
        root = math.sqrt(float(gamma))

        def poly(x):
            size = x.shape[1]
            terms = np.array(list(itertools.combinations_with_replacement(range(size), 3)))
            distinct = 1 + (np.diff(terms, axis=1) != 0).sum(axis=1)
            orders = np.sqrt(np.array([0, 1, 3, 6])[distinct]).astype(x.dtype)  # ways to arrange a term's three factors
            factors, out, at = np.ascontiguousarray((x * root).T), np.empty((len(terms), len(x)), x.dtype), 0
            for i, j in itertools.combinations_with_replacement(range(size), 2):
                np.multiply(factors[i] * factors[j], factors[j:], out=out[at:at + size - j])
                at += size - j
            out *= orders[:, None]
            return out.T
        return poly
    raise ValueError(f"unknown kernel {kernel!r}")


def make_kernel_map(kernel: str, gamma: float, seed: int, landmarks: np.ndarray | None = None,
                    dim: int = DEFAULT_DIM, n_features: int = len(FEATURES)) -> KernelMap:
    rng = np.random.default_rng(seed)
    if kernel == "rbf":
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dim, n_features))
        b = rng.uniform(0.0, 2 * math.pi, size=dim)
        return KernelMap("rbf", gamma, w.tolist(), b.tolist())
    if kernel == "sigmoid":
        if landmarks is None or len(landmarks) == 0:
            landmarks = np.zeros((1, n_features))
        return KernelMap("sigmoid", gamma, np.asarray(landmarks).tolist(), [])
    if kernel == "poly":
        return KernelMap("poly", gamma, [], [])
    raise ValueError(f"unknown kernel {kernel!r}")


def scaled_map(scaler: Scaler, kmap: KernelMap):
    """A plain numpy function from unscaled features to mapped ones, in single precision for the many passes of a fit."""
    mean, scale = np.array(scaler.mean), np.array(scaler.scale)
    phi = feature_map_fn(kmap.kernel, kmap.gamma, kmap.matrix, kmap.offset)
    return lambda x: phi(((x - mean) / scale).astype(np.float32))


def margin_column(kmap: KernelMap, coef: list[float], intercept: float, features=FEATURES) -> Column:
    """Arrow-batched UDF: the SVM margin w . phi(x) + c of the (scaled) feature columns."""
    fmap = feature_map_fn(kmap.kernel, kmap.gamma, kmap.matrix, kmap.offset)
    w = np.asarray(coef, dtype=float)
    c0 = float(intercept)

    def apply(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        out = np.empty(len(x))
        for n in range(0, len(x), BLOCK):
            out[n:n + BLOCK] = fmap(x[n:n + BLOCK]) @ w + c0
        return pd.Series(out)

    udf = F.pandas_udf(apply, DoubleType())
    return udf(*[F.col(f) for f in features])


@dataclass
class Calibration:
    """Probability of the positive class at a margin: 1 / (1 + exp(-(slope * margin + offset))), slope >= 0."""
    slope: float
    offset: float

    def probability(self, margin: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(self.slope) * margin + F.lit(self.offset))))


@dataclass
class KernelSVM:
    scaler: Scaler
    kmap: KernelMap
    coef: list[float]
    intercept: float
    balanced: Calibration
    natural: Calibration
    c: float
    features: tuple[str, ...] = FEATURES

    def probability(self, features_df: DataFrame, keep=("id",)) -> DataFrame:
        """keep columns + ``margin`` + the positive class's ``probability`` and ``natural_probability``.

        The first takes both classes as equally frequent, as in training; the second is for their real shares.
        """
        scaled = features_df.select(*keep, *self.scaler.apply(self.features))
        m = scaled.withColumn("margin", margin_column(self.kmap, self.coef, self.intercept, self.features))
        return m.select(*keep, "margin", self.balanced.probability(F.col("margin")).alias("probability"),
                        self.natural.probability(F.col("margin")).alias("natural_probability"))


def gamma_value(gamma: str | float, scaler_var_ratio: float, n_features: int = len(FEATURES)) -> float:
    """'scale': 1 / (n_features * variance of all scaled values); 'auto': 1 / n_features."""
    if gamma == "scale":
        return 1.0 / (n_features * scaler_var_ratio) if scaler_var_ratio > 0 else 1.0
    if gamma == "auto":
        return 1.0 / n_features
    return float(gamma)
