"""MLlib classifiers for next-day direction, their tuning and their explanations.

The model frame is assembled once into a feature vector, cut from its
lineage (checkpoint when the session has a shared checkpoint folder, else
cache) and reused by every fit.  Fitting is distributed by MLlib; only model
parameters and small metric tables reach the driver.  Predictions come back
in the long layout ``(model, date, ticker, sector, label, prediction)``
shared with the baseline rules, so one evaluation serves both.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.functions.joins import broadcast_if_small
from marketpanel.operators.frames import expanding_folds, standardize
from marketpanel.sources.tables import output_root

KEYS = ["date", "ticker", "sector"]


# ---------------------------------------------------------------- data preparation


ROWS_PER_PARTITION = 250_000
FEWEST_ROWS_PER_PARTITION = 25_000


def persist(df: DataFrame) -> DataFrame:
    """Cut lineage: checkpoint to the shared checkpoint folder if configured, else cache."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.cache()


def training_layout(df: DataFrame) -> DataFrame:
    """Persist a model frame with partitions sized to its row count.

    Iterative learners run one Spark job per tree level or optimiser step;
    each job pays per-task overhead, so a frame of a few thousand rows spread
    over hundreds of partitions spends its time scheduling.  Partitions hold
    about ``ROWS_PER_PARTITION`` rows; a frame too small to give every core
    one of that size is spread over the cores in smaller ones, down to
    ``FEWEST_ROWS_PER_PARTITION`` rows.
    """
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-n // ROWS_PER_PARTITION), min(cores, n // FEWEST_ROWS_PER_PARTITION))
    return persist(df.repartition(parts))


def assemble(frame: DataFrame, features: list[str], label: str = "target") -> DataFrame:
    """``features`` vector and double ``label`` next to the keys."""
    vec = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(
        frame.withColumns({f: F.col(f).cast("double") for f in features})
    )
    return vec.select(*KEYS, "features", F.col(label).cast("double").alias("label"))


def split_frame(frame: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    c = F.lit(cutoff).cast("date")
    return frame.where(F.col("date") < c), frame.where(F.col("date") >= c)


def standardized(frame: DataFrame, features: list[str], cutoff: str) -> DataFrame:
    """Z-score with the training period's mean and population std (a zero std divides by 1)."""
    return standardize(frame, features, F.col("date") < F.lit(cutoff).cast("date"))


# ---------------------------------------------------------------- estimators


# MLlib numbers nodes in 32 bits, so its trees go no deeper.
DEEPEST_TREE = 30


def decision_tree(depth: int = 19, min_leaf: int = 1, seed: int = 42) -> DecisionTreeClassifier:
    """Gini tree of at most ``depth`` levels below the root."""
    if depth > DEEPEST_TREE:
        raise ValueError(f"trees can be at most {DEEPEST_TREE} levels deep, not {depth}")
    return DecisionTreeClassifier(
        maxDepth=depth, minInstancesPerNode=min_leaf, impurity="gini", seed=seed, maxBins=64,
        cacheNodeIds=True,
    )


def logistic(c: float, n: int, max_iter: int = 1000) -> LogisticRegression:
    """L2 logistic regression with inverse strength ``c`` on ``n`` training rows.

    ``C * sum(loss) + |w|^2 / 2`` equals ``n * C`` times MLlib's
    ``mean(loss) + regParam * |w|^2 / 2`` with ``regParam = 1 / (C * n)``.
    Inputs are standardised beforehand, so MLlib's own scaling is off.
    """
    return LogisticRegression(
        regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-6
    )


def random_forest(trees: int = 300, depth: int = 8, min_leaf: int = 200, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt",
        seed=seed, cacheNodeIds=True,
    )


def histogram_boosting(rounds: int = 300, depth: int = 8, min_leaf: int = 200, rate: float = 0.05, seed: int = 42) -> GBTClassifier:
    """Gradient boosting on 255-bin histograms of the features.

    Trees this shallow are cheap to ship to the executors each round, so node
    ids are not cached: caching persists and checkpoints an extra RDD per
    round and gives the same trees.
    """
    return GBTClassifier(
        maxIter=rounds, maxDepth=depth, minInstancesPerNode=min_leaf, stepSize=rate, maxBins=255,
        seed=seed, cacheNodeIds=False, checkpointInterval=10,
    )


def sampled_boosting(rounds: int = 300, depth: int = 6, rate: float = 0.05, seed: int = 42) -> GBTClassifier:
    """Boosting with 80% row and feature sampling per round.

    A minimum child weight of 50 at p = 0.5 is about 200 rows; MLlib has no
    L1/L2 leaf penalty, so those settings have no counterpart.
    """
    return GBTClassifier(
        maxIter=rounds, maxDepth=depth, stepSize=rate, subsamplingRate=0.8, featureSubsetStrategy="0.8",
        minInstancesPerNode=200, seed=seed, cacheNodeIds=False, checkpointInterval=10,
    )


def predictions(model: Model, test: DataFrame, name: str) -> DataFrame:
    """Long predictions of one fitted model."""
    out = model.transform(test)
    return out.select(
        F.lit(name).alias("model"), "date", "ticker", "sector",
        F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
    )


def accuracy(model: Model, df: DataFrame) -> float:
    ev = MulticlassClassificationEvaluator(metricName="accuracy")
    return float(ev.evaluate(without_summary(model, scratch_dir(df.sparkSession)).transform(df)))


# ---------------------------------------------------------------- tuning


def expanding_fold_frames(train: DataFrame, k: int = 5):
    """Yield ``(fold, fit_rows, validation_rows)`` of expanding time folds over distinct dates."""
    bounds = expanding_folds(train.select("date"), k).collect()
    for b in bounds:
        if b["valid_start"] is None:
            continue
        fit = train.where(F.col("date") <= F.lit(b["train_end"]))
        val = train.where((F.col("date") >= F.lit(b["valid_start"])) & (F.col("date") <= F.lit(b["valid_end"])))
        yield b["fold"], fit, val


def node_table(model, workdir: str) -> DataFrame:
    """A fitted decision tree's nodes as a DataFrame read from MLlib's saved model.

    Columns: ``id, prediction, feature, threshold, left, right`` (children
    are -1 at a leaf).  Node 0 is the root.
    """
    path = os.path.join(workdir, f"tree-{uuid.uuid4().hex}")
    model.write().save(path)
    spark = SparkSession.getActiveSession()
    data = spark.read.parquet(os.path.join(path, "data"))
    return data.select(
        F.col("id").cast("int").alias("id"),
        F.col("prediction"),
        F.col("split.featureIndex").cast("int").alias("feature"),
        F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        F.col("leftChild").cast("int").alias("left"),
        F.col("rightChild").cast("int").alias("right"),
    )


def truncated_accuracy(model, df: DataFrame, depths: list[int], workdir: str) -> dict[int, float]:
    """Accuracy of the tree cut at each depth, from one fitted deep tree.

    A tree grown greedily level by level chooses each node's split from the
    node's rows alone, so the tree fitted with ``maxDepth = d`` is the deep
    tree cut at depth ``d``, every node predicting its majority class.  Rows
    are counted once per leaf and label; these counts, summed up the tree,
    give what each node predicts rightly.  They are no more than the model's
    own nodes, which the driver holds anyway.
    """
    nodes = node_table(model, workdir).toPandas().sort_values("id", ignore_index=True)
    left, right = nodes["left"].to_numpy(), nodes["right"].to_numpy()
    parent, depth = np.full(len(nodes), -1), np.zeros(len(nodes), dtype=int)
    for i in np.flatnonzero(left >= 0):  # parents come before their children
        parent[[left[i], right[i]]] = i
        depth[[left[i], right[i]]] = depth[i] + 1
    leaves = np.flatnonzero(left < 0)
    counts = model.transform(df, {model.leafCol: "leaf"}).groupBy("leaf", "label").count().toPandas()
    rows = np.zeros((len(nodes), model.numClasses), dtype=np.int64)
    rows[leaves[counts["leaf"].to_numpy(dtype=int)], counts["label"].to_numpy(dtype=int)] = counts["count"]
    for level in range(depth.max(), 0, -1):
        own = np.flatnonzero(depth == level)
        np.add.at(rows, parent[own], rows[own])
    right_rows = rows[np.arange(len(nodes)), nodes["prediction"].to_numpy(dtype=int)]
    reached = lambda d: (depth == d) | ((left < 0) & (depth < d))
    return {d: float(right_rows[reached(d)].sum() / max(rows[0].sum(), 1)) for d in depths}


def tune_tree_depth(train: DataFrame, depths: list[int], k: int = 5, workdir: str | None = None) -> DataFrame:
    """Mean train and validation accuracy per depth over expanding time folds.

    Each fold fits one tree at the deepest depth and scores every shallower
    depth by cutting it (see ``truncated_accuracy``).
    """
    spark = train.sparkSession
    workdir = workdir or scratch_dir(spark)
    rows = []
    for fold, fit, val in expanding_fold_frames(train, k):
        fit = persist(fit)
        model = decision_tree(max(depths)).fit(fit)
        on_fit = truncated_accuracy(model, fit, depths, workdir)
        on_val = truncated_accuracy(model, val, depths, workdir)
        rows += [(d, fold, on_fit[d], on_val[d]) for d in depths]
        fit.unpersist()
    df = spark.createDataFrame(rows, "depth int, fold int, train_acc double, valid_acc double")
    return df.groupBy("depth").agg(
        F.avg("train_acc").alias("train_accuracy"), F.avg("valid_acc").alias("valid_accuracy"),
        F.count(F.lit(1)).alias("folds"),
    )


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """``fold`` column from a seeded hash of the keys, drawn separately per class.

    Every row picks its fold independently, so each fold holds about 1/k of
    each class without ranking a whole class in one task.
    """
    h = F.xxhash64(F.lit(seed), F.col("label"), "date", "ticker")
    return train.withColumn("fold", F.pmod(h, F.lit(k)).cast("int"))


def logistic_hits(models: list[Model], rows: DataFrame) -> list[int]:
    """How many of ``rows`` each binary logistic model predicts rightly, all models in one pass."""
    weights = np.array([m.coefficients.toArray() for m in models]).T
    intercepts = np.array([m.intercept for m in models])

    # The task code refers only to NumPy and PyArrow, so executors need nothing from this package.
    def count(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 8192):
                part = batch.slice(start, 8192)
                x = part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)
                ups = part.column("label").to_numpy() == 1
                hits = ((x @ weights + intercepts > 0) == ups[:, None]).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"model": np.arange(len(hits)), "hits": hits.astype(np.int64)})

    counts = rows.select(vector_to_array("features").alias("x"), "label").mapInArrow(count, "model long, hits long")
    found = {row["model"]: row["hits"] for row in counts.groupBy("model").agg(F.sum("hits").alias("hits")).collect()}
    return [found.get(i, 0) for i in range(len(models))]


def tune_logistic(train: DataFrame, cs: list[float], k: int = 5, seed: int = 42, parallel: int = 8) -> DataFrame:
    """Mean cross-validated accuracy per inverse strength ``C`` on stratified folds.

    The rows are held in memory (on disk where they don't fit) for all fits, which run as concurrent
    Spark jobs, ``parallel`` at a time.  One pass over a fold's rows scores all its models.
    """
    spark = train.sparkSession
    folded = stratified_folds(train, k, seed).select("features", "label", "fold").persist()
    sizes = {row["fold"]: row["count"] for row in folded.groupBy("fold").count().collect()}
    rows = []
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for f in range(k):
            fit, n = folded.where(F.col("fold") != f), sizes.get(f, 0)
            models = list(pool.map(lambda c: logistic(c, sum(sizes.values()) - n).fit(fit), cs))
            hits = logistic_hits(models, folded.where(F.col("fold") == f))
            rows += [(float(c), f, right / n if n else 0.0) for c, right in zip(cs, hits)]
    folded.unpersist()
    df = spark.createDataFrame(rows, "c double, fold int, accuracy double")
    return df.groupBy("c").agg(F.avg("accuracy").alias("cv_accuracy"), F.count(F.lit(1)).alias("folds"))


# ---------------------------------------------------------------- boosting with early stopping


def log_loss_curve(model, val: DataFrame) -> list[float]:
    """Validation log loss after each boosting round.

    MLlib's logistic boosting loss is ``2 log(1 + exp(-2yF))``, twice the
    usual log loss of the probability ``1 / (1 + exp(-2F))``; halve it.
    """
    return [float(x) / 2.0 for x in model.evaluateEachIteration(val)]


def early_stopped_boosting(fit: DataFrame, val: DataFrame, rounds: int = 1000, patience: int = 30, start: int = 64, **kw):
    """Boost until ``patience`` rounds pass without a lower validation log loss.

    Rounds are deterministic prefixes of one another (no row sampling), so
    the run grows the round budget by doubling until the patience window
    closes inside it, rather than always paying for ``rounds``.  Returns
    ``(best_round, curve, refitted_model)``.
    """
    budget = min(start, rounds)
    while True:
        model = histogram_boosting(rounds=budget, **kw).fit(fit)
        curve = log_loss_curve(model, val)
        best, best_i, stop = math.inf, 0, None
        for i, loss in enumerate(curve):
            if loss < best:
                best, best_i = loss, i
            elif i - best_i >= patience:
                stop = i
                break
        if stop is not None or budget >= rounds:
            break
        budget = min(budget * 2, rounds)
    if stop is not None:
        curve = curve[: stop + 1]
    best_round = best_i + 1
    refit = histogram_boosting(rounds=best_round, **kw).fit(fit)
    return best_round, curve, refit


# ---------------------------------------------------------------- tree structure


def tree_nodes(model, features: list[str], workdir: str) -> list[dict]:
    """Nodes of a fitted decision tree with split rules, depths and row counts.

    The model is saved under ``workdir`` and its node table read back, so
    the structure comes from MLlib's own storage format.
    """
    path = os.path.join(workdir, f"tree-{uuid.uuid4().hex}")
    model.write().save(path)
    spark = SparkSession.getActiveSession()
    nodes = {r["id"]: r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(path, "data")).collect()}
    out, stack = [], [(0, 0, None, "root")]
    while stack:
        nid, depth, parent, side = stack.pop()
        n = nodes[nid]
        is_leaf = n["leftChild"] < 0
        split = n["split"]
        rule = None
        if not is_leaf:
            thr = split["leftCategoriesOrThreshold"]
            rule = f"{features[split['featureIndex']]} <= {thr[0]:.6g}" if split["numCategories"] < 0 else f"{features[split['featureIndex']]} in {thr}"
            stack.append((n["rightChild"], depth + 1, nid, "right"))
            stack.append((n["leftChild"], depth + 1, nid, "left"))
        stats = n.get("impurityStats") or []
        out.append(
            {
                "node": int(nid), "depth": depth, "parent": parent, "side": side, "leaf": is_leaf, "rule": rule,
                "rows": int(n.get("rawCount") or round(sum(stats))), "prediction": float(n["prediction"]),
                "impurity": float(n["impurity"]), "gain": None if is_leaf else float(n["gain"]),
                "feature": None if is_leaf else features[split["featureIndex"]],
            }
        )
    return sorted(out, key=lambda r: r["node"])


def split_importance(model, features: list[str], workdir: str) -> DataFrame:
    """Per feature over all trees of an ensemble: split count, mean gain and mean cover.

    The ensemble is saved once; its node table (one row per tree and node)
    is aggregated by Spark, so nothing per tree passes through Python.
    Cover is the number of training rows reaching the split.
    """
    path = os.path.join(workdir, f"ensemble-{uuid.uuid4().hex}")
    model.write().save(path)
    spark = SparkSession.getActiveSession()
    nodes = spark.read.parquet(os.path.join(path, "data")).select("treeID", "nodeData.*")
    splits = nodes.where(F.col("leftChild") >= 0)
    names = F.create_map(*[v for i, f in enumerate(features) for v in (F.lit(i), F.lit(f))])
    cover = F.coalesce(F.col("rawCount").cast("double"), F.aggregate("impurityStats", F.lit(0.0), lambda a, x: a + x))
    return splits.groupBy(F.element_at(names, F.col("split.featureIndex")).alias("feature")).agg(
        F.count(F.lit(1)).alias("splits"), F.avg("gain").alias("mean_gain"), F.avg(cover).alias("mean_cover")
    )


def scratch_dir(spark: SparkSession) -> str:
    """A fresh folder for model files: under the shared checkpoint folder when set, else the output folder."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        root = root[len("file:"):] if root.startswith("file:") else root
    else:
        root = output_root(spark)
    return os.path.join(root, f"models-{uuid.uuid4().hex}")


def without_summary(model: Model, workdir: str) -> Model:
    """The same model read back from storage, if it came with a summary of its training; else the model itself.

    The summary would travel with the model into every task that predicts.  It refers to the Spark
    session, which can't be sent to tasks any more once the session has observed a query's metrics.
    """
    if not getattr(model, "hasSummary", False):
        return model
    path = os.path.join(workdir, f"model-{uuid.uuid4().hex}")
    model.write().save(path)
    return type(model).load(path)


# ---------------------------------------------------------------- attributions


def numbered(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``df`` with its rows numbered from 0 in ``column``, and their count.

    Rows are numbered within their partition, and partitions start where the one before ends.  So
    nothing is sorted or gathered; pass a stored table, whose rows keep their places.
    """
    placed = df.withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    starts = np.cumsum([0, *[row["count"] for row in sizes]]).tolist()
    offsets = df.sparkSession.createDataFrame([(row["_part"], start) for row, start in zip(sizes, starts)], "_part long, _start long")
    rows = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return rows.withColumn(column, F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_start"), starts[-1]


def shapley_values(
    model: Model,
    sample: DataFrame,
    background: DataFrame,
    features: list[str],
    permutations: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Sampled Shapley contributions per row and feature (Strumbelj and Kononenko, 2014).

    For each sampled row and each of ``permutations`` random feature orders,
    features are switched one at a time from a background row to the row's
    own values; the change in predicted up-probability is credited to the
    feature switched.  Everything is expressed as Spark generators, arrays
    and windows: rows x permutations x (features + 1) predictions, then a
    ``lag`` over each permutation's path.  Per row, contributions sum to the
    prediction minus the mean background prediction over its permutations.
    Every permutation draws its own row from the whole of ``background``.
    """
    d = len(features)
    bg, nb = numbered(background.select(vector_to_array("features").alias("z")), "bg_id")
    x = sample.select("date", "ticker", vector_to_array("features").alias("x"))
    x = x.withColumn("perm", F.explode(F.sequence(F.lit(0), F.lit(permutations - 1))))
    x = x.withColumn("bg_id", F.pmod(F.xxhash64(F.lit(seed), "date", "ticker", "perm"), F.lit(nb)))
    x = bg.join(broadcast_if_small(x), "bg_id")
    # A random feature order per (row, permutation): sort feature ids by a seeded hash.
    keyed = F.transform(
        F.sequence(F.lit(0), F.lit(d - 1)),
        lambda k: F.struct(F.xxhash64(F.lit(seed), "date", "ticker", "perm", k).alias("h"), k.alias("k")),
    )
    x = x.withColumn("order", F.transform(F.array_sort(keyed), lambda s: s["k"]))
    x = x.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(d))))
    # Features among the first `step` of the order take the row's value, the rest the background's.
    hybrid = F.transform(
        F.sequence(F.lit(0), F.lit(d - 1)),
        lambda k: F.when(F.array_position("order", k) <= F.col("step"), F.element_at("x", k + 1)).otherwise(
            F.element_at("z", k + 1)
        ),
    )
    x = x.withColumn("features", array_to_vector(hybrid))
    scored = model.transform(x).withColumn("p", vector_to_array("probability")[1])
    w = Window.partitionBy("date", "ticker", "perm").orderBy("step")
    scored = scored.withColumn("delta", F.col("p") - F.lag("p").over(w)).where(F.col("step") > 0)
    scored = scored.withColumn("feature_id", F.element_at("order", F.col("step")))
    names = F.create_map(*[v for i, f in enumerate(features) for v in (F.lit(i), F.lit(f))])
    contrib = scored.groupBy("date", "ticker", "feature_id").agg(F.avg("delta").alias("contribution"))
    return contrib.select("date", "ticker", F.element_at(names, F.col("feature_id")).alias("feature"), "contribution")


def dense(values: list[float]):
    return Vectors.dense(np.asarray(values, dtype=float))
