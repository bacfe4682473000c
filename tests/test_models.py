"""Classifiers: fitted, tuned and scored in any session."""

import threading
import uuid

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketpanel.operators import models as md
from marketpanel.plans import models as plans


@pytest.fixture(scope="module")
def rows(spark):
    """1,200 rows whose label follows the first of two features, with some noise."""
    values = [((i * 37 % 101) / 50 - 1, (i * 53 % 89) / 44 - 1) for i in range(1200)]
    data = [(f"2020-01-{i % 28 + 1:02d}", f"T{i}", "Tech", Vectors.dense(v), float(v[0] + (i % 7 - 3) / 5 > 0)) for i, v in enumerate(values)]
    frame = spark.createDataFrame(data, ["date", "ticker", "sector", "features", "label"])
    return frame.withColumn("date", F.to_date("date")).cache()


def observe_something(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3


@pytest.mark.parametrize("name", ["logistic", "random_forest"])
def test_fitted_models_predict_after_a_query_was_observed(spark, rows, name, monkeypatch):
    observe_something(spark)
    monkeypatch.setattr(plans, "prepared", lambda *_: (rows, rows))
    monkeypatch.setitem(plans.MODELS, "random_forest", lambda train: md.random_forest(trees=3, min_leaf=5))
    monkeypatch.setattr(plans, "_key", lambda spark, data_dir, *parts: (uuid.uuid4(), *parts))
    assert plans.model_predictions(spark, "", name).where("label = prediction").count() > 900


def test_regularization_sweep_after_a_query_was_observed(spark, rows, monkeypatch):
    observe_something(spark)
    monkeypatch.setattr(plans, "prepared", lambda *_, **__: (rows, rows))
    found = {row["c"]: row["test_accuracy"] for row in plans.regularization_sweep(spark, "").collect()}
    assert sorted(found) == plans.SWEEP_CS and min(found.values()) > 0.75


def test_models_of_a_benchmark_are_fitted_side_by_side_and_once(spark, rows, monkeypatch):
    together, fits = threading.Barrier(2, timeout=60), []

    class Learner:
        def __init__(self, name):
            self.name = name

        def fit(self, train):
            together.wait()  # breaks unless the other fit runs at the same time
            fits.append(self.name)
            return self.name

    for name in ("decision_tree", "sampled_boosting"):
        monkeypatch.setitem(plans.MODELS, name, lambda train, name=name: Learner(name))
    monkeypatch.setattr(plans, "prepared", lambda *_: (rows, rows))
    folder = uuid.uuid4()
    monkeypatch.setattr(plans, "_key", lambda spark, data_dir, *parts: (folder, *parts))
    for _ in range(2):
        assert plans.fitted(spark, "", "sampled_boosting", "decision_tree") == ["sampled_boosting", "decision_tree"]
    assert sorted(fits) == ["decision_tree", "sampled_boosting"]


def test_small_training_frames_are_spread_over_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    parts = [md.training_layout(spark.range(n)).rdd.getNumPartitions() for n in (0, 10_000, 60_000, 900_000)]
    assert parts == [1, 1, 2, max(cores, 4)]


def test_logistic_models_are_scored_together_as_one_by_one(spark, rows):
    models = [md.logistic(c, 1200).fit(rows) for c in (1e-4, 0.01, 10.0)]
    alone = [md.accuracy(m, rows) for m in models]
    assert [hits / 1200 for hits in md.logistic_hits(models, rows)] == pytest.approx(alone, abs=1e-12)


def test_tuning_scores_each_fold_in_one_pass(spark, rows, monkeypatch):
    passes, score = [], md.logistic_hits
    monkeypatch.setattr(md, "logistic_hits", lambda models, df: passes.append(len(models)) or score(models, df))
    curve = {row["c"]: row for row in md.tune_logistic(rows, [0.001, 1.0], k=3).collect()}
    assert passes == [2, 2, 2]
    folded = md.stratified_folds(rows, 3)
    for c, row in curve.items():
        alone = []
        for f in range(3):
            fit = folded.where(F.col("fold") != f)
            alone.append(md.accuracy(md.logistic(c, fit.count()).fit(fit), folded.where(F.col("fold") == f)))
        assert row["folds"] == 3 and row["cv_accuracy"] == pytest.approx(sum(alone) / 3, abs=1e-12)
