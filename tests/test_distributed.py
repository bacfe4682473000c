"""Exact quantiles against NumPy, stream resume, planted signals and planted clusters."""

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from marketpanel.functions import quantiles
from marketpanel.operators import clusters as cl
from marketpanel.operators import models as md
from marketpanel.operators import news
from marketpanel.sources.tables import SCHEMAS
from marketpanel.streaming.scoring import resumable_scoring, scored_stream


@pytest.mark.parametrize("fetch_limit", [50_000, 7])
def test_exact_quantiles_match_numpy_on_both_paths(spark, monkeypatch, fetch_limit):
    monkeypatch.setattr(quantiles, "FETCH_LIMIT", fetch_limit)
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=300), np.full(200, 1.5), rng.exponential(size=100)])
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = quantiles.exact_quantiles(df, probs)
    assert got == pytest.approx(np.quantile(values, probs).tolist(), rel=0, abs=0)


@pytest.mark.parametrize("fetch_limit", [1, 50_000])
def test_quantiles_of_extreme_and_mixed_numbers(spark, monkeypatch, fetch_limit):
    monkeypatch.setattr(quantiles, "FETCH_LIMIT", fetch_limit)
    rng = np.random.default_rng(2)
    wide = np.concatenate([rng.normal(size=300) * 10.0 ** rng.integers(-300, 300, 300), [0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308], np.full(400, 3.5)])
    near = 1 + rng.integers(0, 50, len(wide)) * 2.0**-52
    rows = [(float(a), float(b), x) for a, b, x in zip(wide, near, [float("nan"), float("inf"), None, 2.0] * len(wide))]
    probs = [0, 0.01, 0.25, 0.5, 0.77, 0.99, 1]
    out = quantiles.column_quantiles(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"], probs)
    # Interpolation between neighbours is compared as NumPy does it.
    assert out["a"] == np.quantile(wide, probs).tolist() and out["b"] == np.quantile(near, probs).tolist() and set(out["c"]) == {2.0}


def test_column_quantiles_skip_nulls_and_handle_empty(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (3.0, None)], "a double, b double")
    out = quantiles.column_quantiles(df, ["a", "b"], [0.5])
    assert out == {"a": [2.0], "b": [None]}


def _write_headlines(spark, folder, rows, name):
    df = spark.createDataFrame(rows, SCHEMAS["headlines"])
    path = os.path.join(folder, name)
    df.coalesce(1).write.parquet(path)
    # Move the single part file up so the folder holds plain headline files.
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(path, part), os.path.join(folder, f"{name}.parquet"))


def test_stream_resumes_without_rescoring_or_losing_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, staging = os.path.join(root, "src"), os.path.join(root, "staging")
    os.makedirs(source)
    # Made-up headlines for the test.
    first = [(i, f"Firm {i} beats", "u", "p", "2019-03-04 16:45:00-05:00", "AAA") for i in range(5)]
    second = [(10 + i, f"Firm {i} misses", "u", "p", "2019-03-05 16:45:00-05:00", "BBB") for i in range(4)]
    _write_headlines(spark, staging, first, "headlines_a")
    _write_headlines(spark, staging, second, "headlines_b")
    shutil.copy(os.path.join(staging, "headlines_a.parquet"), source)
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    after_first = resumable_scoring(spark, source, sink, ckpt).count()
    shutil.copy(os.path.join(staging, "headlines_b.parquet"), source)
    resumed = resumable_scoring(spark, source, sink, ckpt)
    again = resumable_scoring(spark, source, sink, ckpt)
    batch = scored_stream(spark.read.schema(SCHEMAS["headlines"]).parquet(source))
    assert after_first == 5
    assert sorted(resumed.select("article_id").toPandas()["article_id"]) == list(range(5)) + list(range(10, 14))
    assert again.count() == 9
    assert sorted(batch.toPandas()["label"]) == sorted(resumed.toPandas()["label"])


def _frame(spark, n, signal, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] > 0).astype(float) if signal else rng.integers(0, 2, n).astype(float)
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(label=y)
    df = spark.createDataFrame(pdf)
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def test_planted_signal_is_learned_and_shuffled_labels_stay_near_chance(spark):
    train, test = _frame(spark, 2000, True, 1), _frame(spark, 1000, True, 2)
    tree = md.decision_tree(3).fit(train)
    assert md.accuracy(tree, test) > 0.95
    noisy_train, noisy_test = _frame(spark, 2000, False, 3), _frame(spark, 1000, False, 4)
    logit = md.logistic(1.0, 2000).fit(noisy_train)
    assert abs(md.accuracy(logit, noisy_test) - 0.5) < 0.06


def test_planted_clusters_are_recovered(spark):
    rng = np.random.default_rng(0)
    centers = np.array([[0, 0], [10, 10], [-10, 10]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.5, size=(40, 2)) for c in centers])
    truth = np.repeat([0, 1, 2], 40)
    df = spark.createDataFrame(pd.DataFrame({"x": pts[:, 0], "y": pts[:, 1], "truth": truth}))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df).cache()
    assigned = cl.group_points(vec, 3, restarts=5)
    found = assigned.toPandas()
    # Every planted group maps to exactly one cluster.
    assert found.groupby("truth")["cluster"].nunique().max() == 1
    assert sorted(found["cluster"].unique()) == [0, 1, 2] and set(found["k"]) == {3}
    sil = cl.silhouette(assigned).first()
    assert sil["silhouette"] > 0.8 and sil["n"] == 120


def test_few_distinct_points_are_clusters_of_their_own(spark):
    df = spark.createDataFrame([(i % 3 * 1.5, -1.0 * (i % 3)) for i in range(9)], "x double, y double")
    found = cl.group_points(VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df), 5, 2).toPandas()
    assert sorted(found.groupby("x")["cluster"].unique().map(tuple)) == [(0,), (1,), (2,)] and set(found["k"]) == {3}


@pytest.mark.parametrize("block", [7, 2048])
def test_silhouette_equals_its_definition(spark, monkeypatch, block):
    monkeypatch.setattr(cl, "BLOCK_POINTS", block)
    rng = np.random.default_rng(1)
    x, c = np.vstack([rng.normal(size=(40, 3)), np.zeros((3, 3))]), np.append(rng.integers(0, 3, 42), 9)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    want = []
    for i in range(len(x)):
        own = c == c[i]
        a, b = d[i, own].sum() / max(own.sum() - 1, 1), min(d[i, c == k].mean() for k in set(c) - {c[i]})
        want.append((b - a) / max(a, b) if own.sum() > 1 else 0)
    rows = [(*map(float, p), int(k)) for p, k in zip(x, c)]
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(spark.createDataFrame(rows, "x double, y double, z double, cluster int"))
    found = cl.silhouette(vec).first()
    assert found["n"] == len(x) and found["silhouette"] == pytest.approx(np.mean(want), abs=1e-12)
    assert tuple(cl.silhouette(vec.limit(0)).first()) == (None, 0)


def test_shapley_contributions_add_up(spark):
    train = _frame(spark, 600, True, 7).withColumns({"date": F.lit("2020-01-01").cast("date"), "ticker": F.col("a").cast("string")})
    model = md.decision_tree(3).fit(train)
    sample = train.limit(20)
    background = train.limit(1)
    contrib = md.shapley_values(model, sample, background, ["a", "b", "c"], permutations=3).toPandas()
    pred = model.transform(sample).select("ticker", vector_to_array("probability")[1].alias("p")).toPandas()
    base = float(model.transform(background).select(vector_to_array("probability")[1]).first()[0])
    sums = contrib.groupby("ticker")["contribution"].sum()
    merged = pred.set_index("ticker").join(sums)
    assert (merged["p"] - base - merged["contribution"]).abs().max() < 1e-9


def test_daily_sentiment_ignores_null_tickers(spark):
    rows = [(None, None, "positive", 0.9)]
    df = spark.createDataFrame(rows, "date date, ticker string, label string, confidence double")
    assert news.daily_sentiment(df).count() == 0


def test_rows_are_numbered_across_uneven_partitions(spark):
    df = spark.range(100).repartitionByRange(7, "id").where("id % 10 < 3 or id > 70").checkpoint()
    rows, n = md.numbered(df, "row")
    assert n == df.count() and sorted(r.row for r in rows.collect()) == list(range(n))
    assert md.numbered(df.limit(0), "row")[1] == 0


def test_trees_deeper_than_the_library_allows_are_refused():
    with pytest.raises(ValueError, match="at most 30"):
        md.decision_tree(31)


def test_cut_deep_tree_scores_like_shallow_fits(spark):
    train = _frame(spark, 3000, False, 11).withColumn("label", (F.col("a") + 0.5 * F.col("b") > F.col("c")).cast("double"))
    deep = md.decision_tree(8).fit(train)
    cut = md.truncated_accuracy(deep, train, [1, 2, 4, 8], md.scratch_dir(spark))
    for d in (1, 2, 4, 8):
        assert cut[d] == pytest.approx(md.accuracy(md.decision_tree(d).fit(train), train), abs=1e-12)


def test_each_output_folder_gets_its_own_stream_progress(spark, sf001):
    from marketpanel.streaming.scoring import resumable_news_scoring

    previous = spark.conf.get("marketpanel.output.dir")
    try:
        counts = []
        for _ in range(2):
            spark.conf.set("marketpanel.output.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
            counts.append(resumable_news_scoring(spark, sf001).count())
            counts.append(resumable_news_scoring(spark, sf001).count())
    finally:
        spark.conf.set("marketpanel.output.dir", previous)
    assert counts[0] > 0
    assert counts == [counts[0]] * 4
