"""Model jobs: fit, tune and explain next-day direction classifiers on the study panel.

The model frame is built from bars on trading sessions with company and
regime columns (18 features, imputed, complete cases), split at the cutoff
date: earlier rows train, later rows test.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.operators import evaluate as ev
from marketpanel.operators import models as md
from marketpanel.operators.frames import CUTOFF, STANDARD_FEATURES, model_frame, sample_rows, validation_tail
from marketpanel.plans.frames import study_panel
from marketpanel.sources.tables import output_path, stable_path, write_table

LOGISTIC_C = 0.00163
SWEEP_CS = [0.001, 0.01, 0.1, 1.0, 10.0]
TREE_DEPTHS = list(range(2, md.DEEPEST_TREE + 1))
TOP_FEATURES = 12


# Fitted models and prepared frames, kept per Spark application and state of the input folder
# so that jobs sharing a model (benchmark, sector evaluation, importances, attributions)
# fit it once.  Entries for an earlier state of the folder are released.
_STORE: dict[tuple, object] = {}

MODELS = {
    "decision_tree": lambda train: md.decision_tree(19),
    "logistic": lambda train: md.logistic(LOGISTIC_C, train.count()),
    "random_forest": lambda train: md.random_forest(),
    "histogram_boosting": lambda train: md.histogram_boosting(),
    "sampled_boosting": lambda train: md.sampled_boosting(),
}
SCALED = {"logistic"}


def _key(spark: SparkSession, data_dir: str, *parts) -> tuple:
    folder = (spark.sparkContext.applicationId, stable_path(data_dir))
    files = spark.read.format("binaryFile").load(os.path.join(data_dir, "*.parquet")).select("path", "length", "modificationTime")
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    state = tuple(str(v) for v in state)
    for old in [k for k in _STORE if k[:2] == folder and k[2] != state]:
        entry = _STORE.pop(old)
        for frame in entry if isinstance(entry, tuple) else ():
            frame.unpersist()
    return (*folder, state, *parts)


def prepared(spark: SparkSession, data_dir: str, scaled: bool = False):
    """``(train, test)`` assembled model frames, lineage cut so every fit rescans nothing upstream."""
    key = _key(spark, data_dir, "frame", scaled)
    if key not in _STORE:
        frame = model_frame(study_panel(spark, data_dir))
        if scaled:
            frame = md.standardized(frame, STANDARD_FEATURES, CUTOFF)
        data = md.training_layout(md.assemble(frame, STANDARD_FEATURES))
        _STORE[key] = md.split_frame(data, CUTOFF)
    return _STORE[key]


def fitted(spark: SparkSession, data_dir: str, *names: str) -> list:
    """The named classifiers fitted on the training rows, each fitted once per application and folder.

    Those still to be fitted are fitted side by side: boosting runs thousands of short Spark jobs one
    after another, and each leaves most cores idle.
    """
    base = _key(spark, data_dir, "model")
    missing = [name for name in names if (*base, name) not in _STORE]
    rows = {name: prepared(spark, data_dir, name in SCALED)[0] for name in missing}
    folder = md.scratch_dir(spark)

    def fit(name: str):
        return md.without_summary(MODELS[name](rows[name]).fit(rows[name]), folder)

    with ThreadPoolExecutor(max_workers=len(MODELS)) as pool:
        for name, model in zip(missing, pool.map(fit, missing)):
            _STORE[(*base, name)] = model
    return [_STORE[(*base, name)] for name in names]


def model_predictions(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Test predictions of the named classifiers, one long table."""
    parts = [
        md.predictions(model, prepared(spark, data_dir, name in SCALED)[1], name)
        for name, model in zip(names, fitted(spark, data_dir, *names))
    ]
    return reduce(DataFrame.unionByName, parts)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_predictions(spark, data_dir, "decision_tree")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_predictions(spark, data_dir, "logistic")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_predictions(spark, data_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_predictions(spark, data_dir, "histogram_boosting", "sampled_boosting")


def benchmark_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the five classifiers, one long table."""
    return model_predictions(spark, data_dir, *MODELS)


def benchmark_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the five classifiers before the cutoff and write their test predictions."""
    path = out_dir or output_path(spark, "model_predictions", data_dir)
    return write_table(benchmark_predictions(spark, data_dir), path)


def evaluate_models_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every model per sector; write the overall, sector and best-by-sector tables."""
    preds = md.persist(benchmark_predictions(spark, data_dir))
    overall = ev.model_leaderboard(preds)
    sectors = ev.sector_scorecard(preds)
    best = ev.best_model_by_sector(sectors)
    write_table(overall, output_path(spark, "overall_results", data_dir))
    stored = write_table(sectors, output_path(spark, "model_sector_results", data_dir))
    write_table(best, output_path(spark, "model_best_by_sector", data_dir))
    return stored


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = prepared(spark, data_dir)
    return md.tune_tree_depth(train, TREE_DEPTHS)


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-3 tree with at least 500 rows per leaf, as a node table."""
    train, _ = prepared(spark, data_dir)
    model = md.decision_tree(3, min_leaf=500).fit(train)
    nodes = md.tree_nodes(model, STANDARD_FEATURES, md.scratch_dir(spark))
    schema = (
        "node int, depth int, parent int, side string, leaf boolean, rule string, rows long, "
        "prediction double, impurity double, gain double, feature string"
    )
    return spark.createDataFrame([tuple(n.values()) for n in nodes], schema)


def tune_logistic(spark: SparkSession, data_dir: str, grid: int = 100) -> DataFrame:
    """Cross-validated accuracy over a log grid of C from 1e-4 to 1e4, best value flagged."""
    train, _ = prepared(spark, data_dir, scaled=True)
    cs = [float(c) for c in np.logspace(-4, 4, grid)]
    curve = md.tune_logistic(train, cs)
    best = curve.orderBy(F.col("cv_accuracy").desc(), F.col("c").asc()).first()["c"]
    return curve.withColumn("best", F.col("c") == F.lit(best))


def regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = prepared(spark, data_dir, scaled=True)
    n = train.count()
    est = md.logistic(1.0, n)
    maps = [{est.regParam: 1.0 / (c * n)} for c in SWEEP_CS]
    rows = [(SWEEP_CS[i], md.accuracy(m, test)) for i, m in est.fitMultiple(train, maps)]
    return spark.createDataFrame(rows, "c double, test_accuracy double")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    (model,) = fitted(spark, data_dir, "logistic")
    coefs = [(f, float(c), abs(float(c))) for f, c in zip(STANDARD_FEATURES, model.coefficients.toArray())]
    df = spark.createDataFrame(coefs, "feature string, coefficient double, magnitude double")
    return df.orderBy(F.col("magnitude").desc(), F.col("feature").asc())


def early_stopped_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation log loss per round up to the stop, with the best round flagged and refitted."""
    train, test = prepared(spark, data_dir)
    tail = validation_tail(train)
    fit = md.persist(tail.where(F.col("part") == "fit").drop("part", "cut"))
    val = md.persist(tail.where(F.col("part") == "validate").drop("part", "cut"))
    best_round, curve, refit = md.early_stopped_boosting(fit, val, depth=6)
    test_acc = md.accuracy(refit, test)
    rows = [(i + 1, loss, i + 1 == best_round, test_acc) for i, loss in enumerate(curve)]
    return spark.createDataFrame(rows, "round int, valid_log_loss double, best boolean, refit_test_accuracy double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the tree models and split gain of the boosted one, top 12 per model and kind."""
    rows = []
    names = ("decision_tree", "random_forest", "sampled_boosting")
    models = dict(zip(names, fitted(spark, data_dir, *names)))
    for name, model in models.items():
        for f, v in zip(STANDARD_FEATURES, model.featureImportances.toArray()):
            rows.append((name, "impurity", f, float(v), None, None))
    impurity = spark.createDataFrame(
        rows, "model string, kind string, feature string, importance double, splits long, mean_cover double"
    )
    gain = md.split_importance(models["sampled_boosting"], STANDARD_FEATURES, md.scratch_dir(spark))
    gain = gain.select(
        F.lit("sampled_boosting").alias("model"), F.lit("split_gain").alias("kind"), "feature",
        F.col("mean_gain").alias("importance"), "splits", "mean_cover",
    )
    df = impurity.unionByName(gain)
    w = Window.partitionBy("model", "kind").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_FEATURES)


def shapley_attribution(spark: SparkSession, data_dir: str, n: int = 10_000, permutations: int = 8) -> DataFrame:
    """Per-row contributions on a reproducible sample, against the whole training set, with each feature's mean absolute value."""
    train, test = prepared(spark, data_dir)
    (model,) = fitted(spark, data_dir, "sampled_boosting")
    sample = sample_rows(test.unionByName(train), n, 42)
    contrib = md.shapley_values(model, sample, train, STANDARD_FEATURES, permutations)
    return contrib.withColumn(
        "mean_abs_contribution", F.avg(F.abs("contribution")).over(Window.partitionBy("feature"))
    )
