"""Classifier jobs: features, split, balancing, scaler, training, tuning, evaluation, scoring.

Training reads the labelled detections of a data folder; the fitted model is saved under the
session's working folder (``spark.checkpoint.dir`` on a cluster), keyed by the data folder,
and the scoring jobs load it from there (training it first when it is absent).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashmap.functions.timeutil import utc
from ashmap.model import bundle, metrics, protocols, training
from ashmap.model.classifier import KernelSVM
from ashmap.model.features import FEATURES, build_features as _build_features, detection_features, weekday_columns
from ashmap.operators import enrich, sampling
from ashmap.session import materialize, sub_dir
from ashmap.sources import requests
from ashmap.tables import DETECTIONS, INCIDENTS, SCORE_REQUESTS, read_table

SPOT_CHECK_ROWS = 5
TUNED = "near-incident-tuned"
#: Models compared on later data learn from detections before this time.
COMPARED_FROM = utc(2025, 1, 1)


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.label_detections(read_table(spark, folder, DETECTIONS), read_table(spark, folder, INCIDENTS))


def model_path(spark: SparkSession, folder: str, kind: str = "near-incident") -> str:
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return sub_dir(spark, "models", f"{kind}-{bundle.FORMAT_TAG}-{key}")


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(spark, _build_features(_labelled(spark, folder)))


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """id, label and the fourteen model features of every detection."""
    return _build_features(_labelled(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly ceil(20%) of each class to 'test', seeded; the labelled rows are materialised first."""
    labels = materialize(spark, build_features(spark, folder).select("id", "label"))
    return sampling.stratified_split(labels, "label", 0.2, training.SEED)


def _train_ids(spark: SparkSession, folder: str) -> DataFrame:
    split = materialize(spark, stratified_split(spark, folder))
    return split.where(F.col("split") == "train").select("id", "label")


def undersample(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.undersample(_train_ids(spark, folder), "label", training.SEED)


def oversample(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.oversample(_train_ids(spark, folder), "label", training.SEED)


def balanced_extract(spark: SparkSession, folder: str) -> DataFrame:
    labelled = materialize(spark, _labelled(spark, folder).select("id", "is_violent_event"))
    return sampling.balanced_extract(labelled, "is_violent_event", training.SEED)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Scaler fitted on every feature row: position, feature, mean, population deviation."""
    from ashmap.model.classifier import exact_scaler_table
    return exact_scaler_table(build_features(spark, folder))


def _prepared(spark: SparkSession, folder: str) -> training.Prepared:
    return training.prepare(_features(spark, folder), training.SEED)


def fit_and_save(spark: SparkSession, folder: str, kernel: str = training.DEFAULT_KERNEL,
                 c: float = training.DEFAULT_C, gamma=training.DEFAULT_GAMMA, kind: str = "near-incident",
                 prep: training.Prepared | None = None) -> tuple:
    """Train on the balanced training split, evaluate on the test split, save the bundle."""
    prep = prep or _prepared(spark, folder)
    pool = materialize(spark, prep.pool)
    model = training.fit(pool, kernel, c, gamma, training.SEED)
    result = training.evaluate(model, prep.test)
    result["train_rows"] = int(pool.agg(F.sum("copies")).first()[0] or 0)
    params = {"kernel": kernel, "C": c, "gamma": str(gamma), "gamma_value": model.kmap.gamma,
              "seed": training.SEED, "map_dim": len(model.kmap.matrix)}
    bundle.save(spark, model, model_path(spark, folder, kind), result, params)
    return model, result, prep


def load_or_train(spark: SparkSession, folder: str):
    path = model_path(spark, folder)
    if not bundle.exists(spark, path):
        fit_and_save(spark, folder)
    return bundle.load(spark, path)[0]


def model_and_test(spark: SparkSession, folder: str) -> tuple[KernelSVM, DataFrame]:
    """The saved model and the rows held out from it; a model trained for this call brings its rows along."""
    path = model_path(spark, folder)
    test = (_prepared(spark, folder) if bundle.exists(spark, path) else fit_and_save(spark, folder)[2]).test
    return bundle.load(spark, path)[0], test


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save the classifier; one row of held-out metrics."""
    _, r, _ = fit_and_save(spark, folder)
    return spark.createDataFrame(
        [(r["train_rows"], r["test_rows"], r["test_positives"], r["roc_auc"], r["accuracy"], r["precision"],
          r["recall"], r["f1"])],
        "train_rows long, test_rows long, test_positives long, roc_auc double, accuracy double, precision double, "
        "recall double, f1 double")


def _test_scored(spark: SparkSession, folder: str) -> DataFrame:
    model, test = model_and_test(spark, folder)
    return model.probability(test, keep=("id", "label"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(_test_scored(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(confusion_matrix(spark, folder))


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold AUC of the default settings: mean and two population deviations."""
    import statistics
    folded = materialize(spark, training.with_folds(_prepared(spark, folder).train))
    aucs = training.fold_aucs(folded, training.DEFAULT_KERNEL, training.DEFAULT_C, training.DEFAULT_GAMMA)
    return spark.createDataFrame([(training.FOLDS, statistics.fmean(aucs), 2 * statistics.pstdev(aucs))],
                                 "folds int, mean_auc double, two_std double")


def tune_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search over kernel, C and gamma by five-fold AUC; the best is refit and saved beside the default model."""
    prep = _prepared(spark, folder)
    folded = materialize(spark, training.with_folds(prep.train))
    table = training.tune(spark, folded, training.grid())
    table = materialize(spark, table)
    best = table.where("is_best").first()
    fit_and_save(spark, folder, best["kernel"], best["c"],
                 best["gamma"] if best["gamma"] in ("scale", "auto") else float(best["gamma"]), kind=TUNED, prep=prep)
    return table


def tuning_report(spark: SparkSession, folder: str) -> dict:
    """Tune, refit and save the best candidate; return the grid, its held-out metrics and the
    top feature importances of the saved model."""
    grid = tune_classifier(spark, folder)
    model, result = bundle.load(spark, model_path(spark, folder, TUNED))
    importances = training.permutation_importance(model, _prepared(spark, folder).test, training.SEED)
    return {"grid": grid, "metrics": result["metrics"], "params": result["params"], "importances": importances}


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    return training.permutation_importance(*model_and_test(spark, folder), training.SEED)


def score_events(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every stored detection from the saved model."""
    model = load_or_train(spark, folder)
    return model.probability(detection_features(read_table(spark, folder, DETECTIONS))).select("id", "probability")


def probability_bands(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.probability_bands(score_events(spark, folder))


def natural_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every stored detection at the real share of reported fires, from the saved model."""
    model = load_or_train(spark, folder)
    return model.probability(detection_features(read_table(spark, folder, DETECTIONS))).select("id", "natural_probability")


def calibrated_risk(spark: SparkSession, folder: str) -> DataFrame:
    """What the low, medium and high band mean on the held-out rows, for the balanced and the natural scale."""
    return metrics.band_reliability(_test_scored(spark, folder))


def compare_protocols(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out metrics of the classifier under three ways to split the data, without and with weekday features."""
    rows = _build_features(_labelled(spark, folder), *weekday_columns(F.col("day_of_week")), F.col("datetime_utc"))
    return protocols.compare(spark, materialize(spark, rows), COMPARED_FROM, training.SEED)


def spot_check(spark: SparkSession, folder: str) -> DataFrame:
    """Five random labelled detections: actual label beside the predicted probability.

    Labelled rows are one per detection, so the five are drawn from the detections and only
    they are labelled (the sample is the replicated side of the proximity join).
    """
    det, inc = read_table(spark, folder, DETECTIONS), read_table(spark, folder, INCIDENTS)
    picked = sampling.random_sample(det, SPOT_CHECK_ROWS, training.SEED)
    labelled = enrich.label_detections(picked, inc, replicate="detections").select(
        "id", F.col("is_violent_event").alias("actual"))
    model = load_or_train(spark, folder)
    return labelled.join(model.probability(detection_features(picked)).select("id", "probability"), "id")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from the model in memory and from the same model saved and loaded again."""
    model, _, _ = fit_and_save(spark, folder)
    other = spark.newSession()
    reloaded, _ = bundle.load(other, model_path(spark, folder))
    feats = detection_features(read_table(spark, folder, DETECTIONS))
    before = model.probability(feats).select("id", F.col("probability").alias("score_before"))
    after = reloaded.probability(feats).select("id", F.col("probability").alias("score_after"))
    return before.join(after, "id")


def score_requests(model, posted: DataFrame, with_features: bool = False) -> DataFrame:
    """Probability of every object in the posted request bodies; optionally with its features."""
    feats = requests.request_features(posted)
    extra = [f"_{f}" for f in FEATURES]
    feats = feats.withColumns({f"_{f}": F.col(f) for f in FEATURES})
    scored = model.probability(feats, keep=("request_id", "item_pos", "hour_of_day", "month", *extra))
    out = [F.col("_lat_grid").alias("lat_grid"), F.col("_lon_grid").alias("lon_grid")]
    if with_features:
        out = [F.col(f"_{f}").alias(f) for f in FEATURES]
    return scored.select("request_id", "item_pos", "hour_of_day", "month", *out, "probability")


def run_request_scoring(spark: SparkSession, posted: DataFrame, model_dir: str, out_root: str,
                        with_features: bool = False) -> dict[str, str]:
    """Load the saved model once, score every posted object, quarantine malformed requests."""
    model, _ = bundle.load(spark, model_dir)
    paths = {"scores": os.path.join(out_root, "scores"), "rejects": os.path.join(out_root, "request_rejects")}
    score_requests(model, posted, with_features).write.mode("overwrite").parquet(paths["scores"])
    requests.request_rejects(posted).write.mode("overwrite").parquet(paths["rejects"])
    return paths


def score_request_file(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every object posted in the scoring requests."""
    return score_requests(load_or_train(spark, folder), read_table(spark, folder, SCORE_REQUESTS))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic parts.
# ---------------------------------------------------------------------------------------------

def _feature_sql(src: str) -> str:
    return f"""
SELECT id, is_violent_event AS label,
  coalesce(nullif(brightness, 0), 0.0) AS brightness, coalesce(nullif(bright_t31, 0), 0.0) AS bright_t31,
  coalesce(nullif(frp, 0), 0.0) AS frp, coalesce(nullif(scan, 0), 1.0) AS scan, coalesce(nullif(track, 0), 1.0) AS track,
  CASE fire_confidence WHEN 'low' THEN 0.33 WHEN 'medium' THEN 0.66 WHEN 'high' THEN 1.0 ELSE 0.33 END::DOUBLE AS confidence_score,
  CASE daynight WHEN 'D' THEN 1.0 WHEN 'N' THEN 0.0 ELSE 0.5 END::DOUBLE AS daynight_score,
  coalesce(nullif(brightness, 0), 0.0) - coalesce(nullif(bright_t31, 0), 0.0) AS thermal_intensity,
  sin(2 * pi() * coalesce(hour_of_day, 12) / 24) AS hour_sin, cos(2 * pi() * coalesce(hour_of_day, 12) / 24) AS hour_cos,
  sin(2 * pi() * coalesce(month, 6) / 12) AS month_sin, cos(2 * pi() * coalesce(month, 6) / 12) AS month_cos,
  coalesce(nullif(lat_grid, 0), 48.0) AS lat_grid, coalesce(nullif(lon_grid, 0), 35.0) AS lon_grid
FROM ({src})"""


def _build_sql():
    from ashmap.plans.enrichment import LABEL_DETECTIONS_SQL
    return _feature_sql(LABEL_DETECTIONS_SQL)


BUILD_FEATURES_SQL = _build_sql()

STANDARDIZE_SQL = "WITH f AS (" + BUILD_FEATURES_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS feature, avg({name}) AS mean, "
    f"CASE WHEN stddev_pop({name}) > 0 THEN stddev_pop({name}) ELSE 1.0 END AS scale FROM f"
    for i, name in enumerate(FEATURES))
