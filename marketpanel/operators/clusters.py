"""Ticker and day profiles, k-means regimes, silhouettes, PCA and mixture regimes.

Profiles are grouped aggregates of the panel: one row per ticker (bounded by
the universe) or per trading day (bounded by the calendar), so the models
fitted on them are small whatever the size of the bar table.  Fitting uses
MLlib; restarts run with distinct seeds and keep the lowest cost.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.explore import crosstab_percent
from marketpanel.operators.frames import standardize
from marketpanel.operators.models import persist

TICKER_FEATURES = [
    "ret_mean", "ret_std", "sharpe", "hl_mean", "vol_norm_mean", "pma_mean", "sentiment",
    "up_rate", "log_cap", "growth", "weight",
]
DAY_FEATURES = ["ret_mean", "ret_std", "breadth", "hl_mean", "vol_norm_mean", "vix", "spread", "index_ret"]
DAY_NAMES = ["Bearish", "Weak", "Moderate", "Bullish"]
REGIME_NAMES = ["Calm", "Normal", "Stressful"]

# Points of one block when all points are compared with each other.
BLOCK_POINTS = 2048


def ticker_profiles(rows: DataFrame) -> DataFrame:
    """One behaviour profile per ticker; tickers with any NULL profile value are dropped.

    ``rows`` holds per-bar ``daily_return, target, hl_range, vol_norm,
    price_to_ma20, sentiment_mean, marketcap, revenuegrowth, weight, sector``.
    A ticker's rows are bounded by the calendar, so its medians stay small.
    """
    prof = rows.groupBy("ticker").agg(
        F.avg("daily_return").alias("ret_mean"),
        F.stddev_samp("daily_return").alias("ret_std"),
        F.avg("hl_range").alias("hl_mean"),
        F.avg("vol_norm").alias("vol_norm_mean"),
        F.avg("price_to_ma20").alias("pma_mean"),
        F.avg(F.coalesce(F.col("sentiment_mean"), F.lit(0.0))).alias("sentiment"),
        F.avg("target").cast("double").alias("up_rate"),
        F.log1p(F.median("marketcap")).alias("log_cap"),
        F.median("revenuegrowth").alias("growth"),
        F.max("weight").alias("weight"),
        F.max("sector").alias("sector"),
    )
    prof = prof.withColumn("sharpe", F.col("ret_mean") / (F.col("ret_std") + F.lit(1e-9)))
    cols = ["ticker", *TICKER_FEATURES, "sector"]
    return prof.select(*cols).na.drop()


def day_profiles(rows: DataFrame, index: DataFrame) -> DataFrame:
    """One market profile per date, complete dates only, with the index return between them.

    ``rows`` holds per-bar ``date, daily_return, target, hl_range, vol_norm,
    vix, yield_spread``.  The date table is bounded by the calendar, so the
    un-partitioned window that links consecutive dates stays small.
    """
    days = rows.groupBy("date").agg(
        F.avg("daily_return").alias("ret_mean"),
        F.stddev_samp("daily_return").alias("ret_std"),
        F.avg("target").cast("double").alias("breadth"),
        F.avg("hl_range").alias("hl_mean"),
        F.avg("vol_norm").alias("vol_norm_mean"),
        F.max("vix").alias("vix"),
        F.max("yield_spread").alias("spread"),
    )
    days = days.join(index.select("date", F.col("level").alias("index_level")), "date", "left").na.drop()
    w = Window.orderBy("date")
    days = days.withColumn("index_ret", F.try_divide(F.col("index_level"), F.lag("index_level").over(w)) - 1)
    days = days.withColumn("_first", F.row_number().over(w) == 1).where(~F.col("_first"))
    return days.select("date", *DAY_FEATURES)


def scaled_vectors(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Assemble features z-scored with their population std (a zero std divides by 1).

    The raw feature columns are kept alongside the vector.
    """
    copies = df.withColumns({f"_z_{f}": F.col(f) for f in features})
    scaled = standardize(copies, [f"_z_{f}" for f in features], F.lit(True))
    vec = VectorAssembler(inputCols=[f"_z_{f}" for f in features], outputCol=out).transform(scaled)
    return vec.drop(*[f"_z_{f}" for f in features])


def fit_kmeans(vectors: DataFrame, ks: list[int], restarts: int, seed: int = 0, max_iter: int = 300, parallel: int = 8) -> dict[int, tuple]:
    """For every k the best of ``restarts`` fits, as ``(inertia, model)``.

    Fits run side by side, ``parallel`` at a time, since each step of one is a short Spark job.
    A fit that left a cluster empty counts as worse than any that did not.  Pass a stored table:
    every step of every fit reads it.
    """

    def fit(job: tuple[int, int]) -> tuple:
        k, restart = job
        model = KMeans(k=k, seed=seed + restart, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
        used = sum(size > 0 for size in model.summary.clusterSizes)
        return k, -used, model.summary.trainingCost, restart, model

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        fits = list(pool.map(fit, [(k, r) for k in ks for r in range(restarts)]))
    return {k: min(f[1:] for f in fits if f[0] == k)[1:4:2] for k in ks}


def group_points(vectors: DataFrame, k: int, restarts: int) -> DataFrame:
    """Add ``cluster``, numbered from 0, and ``k``, their number: no more than there are distinct points."""
    vectors = persist(vectors)
    points = vectors.select("features").distinct().limit(k + 1).collect()
    if len(points) > k:
        return fit_kmeans(vectors, [k], restarts)[k][1].transform(vectors).withColumn("k", F.lit(k))
    # As few distinct points as clusters: each is one.
    own = F.lit(None).cast("int")
    for i, row in enumerate(sorted(points, key=lambda r: r.features.toArray().tolist())):
        own = F.when(vector_to_array("features") == F.array(*map(F.lit, row.features.toArray().tolist())), F.lit(i)).otherwise(own)
    return vectors.withColumn("cluster", own).withColumn("k", F.lit(len(points)))


def silhouette(assigned: DataFrame, features: str = "features", cluster: str = "cluster") -> DataFrame:
    """Mean Euclidean silhouette and point count, one row; exact, whatever the number of points.

    Every point is compared with all others, as the measure demands.  The points are dealt into blocks
    of about ``BLOCK_POINTS``; each task takes two blocks and adds up the distances from each point
    of the one to each cluster of the other.
    """
    rows = persist(assigned.select(vector_to_array(features).alias("x"), F.col(cluster).cast("int").alias("c")))
    blocks = rows.count() // BLOCK_POINTS + 1
    # The stored rows keep their order, so the numbers are the same in every read.
    points = rows.withColumn("id", F.monotonically_increasing_id()).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    dealt = points.groupBy("block").agg(F.collect_list(F.struct("id", "c", "x")).alias("own"))
    columns = lambda side: [F.transform("own", lambda p: p[c]).alias(f"{c}_{side}") for c in ("id", "c")] + [F.flatten(F.transform("own", lambda p: p["x"])).alias(f"x_{side}")]
    left = dealt.select(*columns("a"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    pairs = left.join(dealt.select("block", *columns("b")), "block").repartition(max(blocks * blocks, 1), "id_a", "block")

    # The task code refers only to NumPy and pandas, so executors need nothing from this package.
    def distances(batches):
        for batch in batches:
            for row in batch.itertuples():
                a, b = (np.reshape(x, (len(i), -1)) for x, i in ((row.x_a, row.id_a), (row.x_b, row.id_b)))
                for kind in np.unique(row.c_b):
                    others = b[row.c_b == kind]
                    total = sum(np.sqrt(((a - other) ** 2).sum(axis=1)) for other in others)
                    yield pd.DataFrame({"id": row.id_a, "c": row.c_a, "other": kind, "total": total, "n": len(others)})

    sums = pairs.drop("block").mapInPandas(distances, "id long, c int, other int, total double, n long")
    sums = sums.groupBy("id", "c", "other").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    mine = F.col("c") == F.col("other")
    scored = sums.groupBy("id").agg(
        F.max(F.when(mine, F.try_divide(F.col("total"), F.col("n") - 1))).alias("a"), F.min(F.when(~mine, F.col("total") / F.col("n"))).alias("b"))
    # Points alone in their cluster, and those without another cluster, score 0.
    score = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    score = F.when(F.col("a").isNull() | F.col("b").isNull(), F.lit(0.0)).otherwise(score)
    return scored.agg(F.avg(score).alias("silhouette"), F.count(F.lit(1)).alias("n"))


def name_by_rank(assigned: DataFrame, score: str, names: list[str], cluster: str = "cluster") -> DataFrame:
    """Name clusters in order of rising mean ``score`` (ties by cluster number)."""
    means = assigned.groupBy(cluster).agg(F.avg(score).alias("_m"))
    ranked = means.withColumn("_r", F.row_number().over(Window.orderBy(F.col("_m").asc(), F.col(cluster).asc())) - 1)
    name_map = F.create_map(*[x for i, nm in enumerate(names) for x in (F.lit(i), F.lit(nm))])
    ranked = ranked.select(cluster, F.try_element_at(name_map, F.col("_r").cast("int")).alias("name"))
    return assigned.join(F.broadcast(ranked), cluster, "left")


def cluster_profiles(assigned: DataFrame, features: list[str], group: str = "name") -> DataFrame:
    """Per-cluster feature means rounded to 4 places, z-scored across clusters."""
    means = assigned.groupBy(group).agg(*[F.bround(F.avg(f), 4).alias(f) for f in features])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean")) for f in features])
    long = means.select(group, F.inline(pairs))
    w = Window.partitionBy("feature")
    z = (F.col("mean") - F.avg("mean").over(w)) / (F.stddev_samp("mean").over(w) + F.lit(1e-9))
    return long.withColumn("z", z)


def compare_regimes(named: DataFrame, macro: DataFrame) -> DataFrame:
    """Percent of each macro regime's days in each named day cluster, zero cells included."""
    names = sorted(r[0] for r in named.select("name").where(F.col("name").isNotNull()).distinct().collect())
    joined = named.join(macro.select("date", "regime_label"), "date", "inner").where(F.col("regime_label").isNotNull())
    return crosstab_percent(joined, "regime_label", "name", names)


def pca_projection(vectors: DataFrame, k: int = 2, keys: list[str] | None = None) -> tuple[DataFrame, list[float]]:
    """Coordinates on the first ``k`` principal components and their explained-variance ratios.

    Input vectors are centred (they come standardised); each component's
    sign is fixed so its largest-magnitude loading is positive.
    """
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(vectors)
    pcs = model.pc.toArray()
    signs = np.sign(pcs[np.abs(pcs).argmax(axis=0), range(pcs.shape[1])])
    signs[signs == 0] = 1.0
    coords = model.transform(vectors).select(*(keys or []), vector_to_array("pc").alias("_pc"))
    coords = coords.select(*(keys or []), *[(F.col("_pc")[i] * F.lit(float(signs[i]))).alias(f"pc{i + 1}") for i in range(k)])
    return coords, [float(v) for v in model.explainedVariance.toArray()]


def mixture_regimes(daily: DataFrame, features: list[str], k: int = 3, seed: int = 42, names: list[str] | None = None) -> DataFrame:
    """Gaussian-mixture states of daily macro series, named in order of rising mean VIX."""
    names = names or REGIME_NAMES
    data = daily.select("date", *features).na.drop()
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    model = GaussianMixture(k=k, seed=seed, featuresCol="features", maxIter=200).fit(vec)
    means = [float(g.mean.toArray()[0]) for g in model.gaussians]
    order = sorted(range(k), key=lambda i: (means[i], i))
    rank_of = {comp: r for r, comp in enumerate(order)}
    rank_map = F.create_map(*[x for comp, r in rank_of.items() for x in (F.lit(comp), F.lit(r))])
    name_map = F.create_map(*[x for r, nm in enumerate(names) for x in (F.lit(r), F.lit(nm))])
    out = model.transform(vec).withColumn("state", F.try_element_at(rank_map, F.col("prediction")))
    return out.select(
        "date",
        *features,
        F.col("state").cast("int").alias("state"),
        F.try_element_at(name_map, F.col("state")).alias("state_label"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
