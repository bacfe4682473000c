"""Profile and clustering jobs: tickers and trading days as points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import clusters as cl
from marketpanel.operators import news
from marketpanel.operators import panel as pn
from marketpanel.operators.frames import basic_features
from marketpanel.operators.models import training_layout
from marketpanel.plans.inputs import Inputs
from marketpanel.plans.sql_fragments import COMPANY_DIMENSION, FEATURE_ROWS, SENTIMENT_BY_DAY

STAND_IN_CLUSTERS = 4


def ticker_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    df = basic_features(t.clean_bars())
    df = news.join_sentiment(df, t.daily_sentiment())
    return pn.join_company(df, t.companies(), ["sector", "marketcap", "revenuegrowth", "weight"])


def ticker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.ticker_profiles(ticker_rows(spark, data_dir))


def day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    df = pn.join_regimes(basic_features(t.clean_bars()), t.macro_daily)
    df = pn.impute_median(df, ["vix", "yield_spread"])
    return cl.day_profiles(df, t.index_levels)


def _stand_in_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day profiles with a fixed assignment (day of month modulo 4), for checking the cluster tools."""
    days = day_profiles(spark, data_dir)
    return days.withColumn("cluster", (F.dayofmonth("date") % STAND_IN_CLUSTERS).cast("int"))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    vec = cl.scaled_vectors(_stand_in_days(spark, data_dir), cl.DAY_FEATURES)
    return cl.silhouette(vec)


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    named = cl.name_by_rank(_stand_in_days(spark, data_dir), "ret_mean", cl.DAY_NAMES)
    return named.select("date", "cluster", "name")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    named = cl.name_by_rank(_stand_in_days(spark, data_dir), "ret_mean", cl.DAY_NAMES)
    return cl.cluster_profiles(named, cl.DAY_FEATURES).select("name", "feature", "mean", "z")


def compare_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    named = cl.name_by_rank(_stand_in_days(spark, data_dir), "ret_mean", cl.DAY_NAMES)
    return cl.compare_regimes(named.select("date", "name"), Inputs(spark, data_dir).macro_daily)


def ticker_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the tickers with bars and of their peers outside the index, those with all features."""
    own = ticker_profiles(spark, data_dir).select("ticker", *cl.TICKER_FEATURES)
    return own.unionByName(Inputs(spark, data_dir).peer_profiles.select("ticker", *cl.TICKER_FEATURES)).na.drop()


def kmeans_sweep(spark: SparkSession, data_dir: str, restarts: int = 10) -> DataFrame:
    """Inertia and silhouette per k for ticker profiles (k 2-12) and day profiles (k 2-10)."""
    rows = []
    targets = (
        ("ticker", ticker_points(spark, data_dir), cl.TICKER_FEATURES, range(2, 13)),
        ("day", day_profiles(spark, data_dir), cl.DAY_FEATURES, range(2, 11)),
    )
    for kind, profiles, features, ks in targets:
        points = training_layout(cl.scaled_vectors(profiles, features).select("features"))
        n = points.count()
        usable = [k for k in ks if k < n]
        for k, (inertia, model) in cl.fit_kmeans(points, usable, restarts).items():
            score = cl.silhouette(model.transform(points)).first()["silhouette"]
            rows.append((kind, k, float(inertia), score, n))
    return spark.createDataFrame(rows, "profile string, k int, inertia double, silhouette double, points long")


def cluster_tickers(spark: SparkSession, data_dir: str, k: int = 5, restarts: int = 20) -> DataFrame:
    """The group of each ticker, and how many groups there are."""
    points = training_layout(cl.scaled_vectors(ticker_points(spark, data_dir), cl.TICKER_FEATURES))
    return cl.group_points(points, k, restarts).select("ticker", "cluster", "k")


def cluster_days(spark: SparkSession, data_dir: str, k: int = 4, restarts: int = 20) -> DataFrame:
    points = training_layout(cl.scaled_vectors(day_profiles(spark, data_dir), cl.DAY_FEATURES))
    named = cl.name_by_rank(cl.group_points(points, k, restarts), "ret_mean", cl.DAY_NAMES)
    return named.select("date", *cl.DAY_FEATURES, "cluster", "name")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = ticker_profiles(spark, data_dir)
    vec = cl.scaled_vectors(prof, cl.TICKER_FEATURES)
    coords, ratios = cl.pca_projection(vec, 2, ["ticker", "sector"])
    return coords.select("ticker", "sector", "pc1", "pc2", *[F.lit(r).alias(f"explained_{i + 1}") for i, r in enumerate(ratios)])


def mixture_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    macro = Inputs(spark, data_dir).macro_daily
    fitted = cl.mixture_regimes(macro, ["vix", "yield_spread", "sp500_return"])
    return fitted.join(macro.select("date", "regime_label"), "date", "left")


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

TICKER_PROFILES_SQL = f"""WITH {FEATURE_ROWS},
{SENTIMENT_BY_DAY},
{COMPANY_DIMENSION},
rows AS (
  SELECT f.ticker, f.daily_return, f.target, f.hl_range, f.vol_norm, f.price_to_ma20,
    coalesce(d.sentiment_mean, 0) AS sentiment, c.marketcap, c.revenuegrowth, c.weight,
    coalesce(c.sector, 'Unknown') AS sector
  FROM features f
  LEFT JOIN daily d ON d.date = f.date AND d.ticker = f.ticker
  LEFT JOIN company c ON c.symbol = f.ticker),
prof AS (
  SELECT ticker, avg(daily_return) AS ret_mean, stddev_samp(daily_return) AS ret_std,
    avg(hl_range) AS hl_mean, avg(vol_norm) AS vol_norm_mean, avg(price_to_ma20) AS pma_mean,
    avg(sentiment) AS sentiment, avg(target) AS up_rate, ln(1 + median(marketcap)) AS log_cap,
    median(revenuegrowth) AS growth, max(weight) AS weight, max(sector) AS sector
  FROM rows GROUP BY ticker)
SELECT ticker, ret_mean, ret_std, ret_mean / (ret_std + 1e-9) AS sharpe, hl_mean, vol_norm_mean, pma_mean,
  sentiment, up_rate, log_cap, growth, weight, sector
FROM prof
WHERE ret_mean IS NOT NULL AND ret_std IS NOT NULL AND hl_mean IS NOT NULL AND vol_norm_mean IS NOT NULL
  AND pma_mean IS NOT NULL AND sentiment IS NOT NULL AND up_rate IS NOT NULL AND log_cap IS NOT NULL
  AND growth IS NOT NULL AND weight IS NOT NULL AND sector IS NOT NULL"""

DAY_PROFILES_SQL = f"""WITH {FEATURE_ROWS},
joined AS (
  SELECT f.date, f.daily_return, f.target, f.hl_range, f.vol_norm, m.vix, m.yield_spread
  FROM features f LEFT JOIN macro_daily m ON m.date = f.date),
med AS (SELECT median(vix) AS vix, median(yield_spread) AS ys FROM joined),
days AS (
  SELECT j.date, avg(daily_return) AS ret_mean, stddev_samp(daily_return) AS ret_std, avg(target) AS breadth,
    avg(hl_range) AS hl_mean, avg(vol_norm) AS vol_norm_mean, max(coalesce(j.vix, med.vix)) AS vix,
    max(coalesce(j.yield_spread, med.ys)) AS spread
  FROM joined j, med GROUP BY j.date),
complete AS (
  SELECT d.*, i.level AS index_level FROM days d LEFT JOIN index_levels i ON i.date = d.date
  WHERE ret_mean IS NOT NULL AND ret_std IS NOT NULL AND breadth IS NOT NULL AND hl_mean IS NOT NULL
    AND vol_norm_mean IS NOT NULL AND vix IS NOT NULL AND spread IS NOT NULL AND i.level IS NOT NULL),
linked AS (
  SELECT *, CASE WHEN lag(index_level) OVER (ORDER BY date) <> 0
                 THEN index_level / lag(index_level) OVER (ORDER BY date) - 1 END AS index_ret,
    row_number() OVER (ORDER BY date) AS k
  FROM complete)
SELECT date, ret_mean, ret_std, breadth, hl_mean, vol_norm_mean, vix, spread, index_ret FROM linked WHERE k > 1"""

# Day profiles with the fixed day-of-month assignment and the rank-based names.
_NAMED_DAYS = f"""days AS ({DAY_PROFILES_SQL}),
assigned AS (SELECT *, CAST(dayofmonth(date) % 4 AS INTEGER) AS cluster FROM days),
ranked AS (
  SELECT cluster, row_number() OVER (ORDER BY avg(ret_mean), cluster) AS r FROM assigned GROUP BY cluster),
named AS (
  SELECT a.*, ['Bearish', 'Weak', 'Moderate', 'Bullish'][k.r] AS name
  FROM assigned a JOIN ranked k ON k.cluster = a.cluster)"""

NAME_CLUSTERS_SQL = f"WITH {_NAMED_DAYS} SELECT date, cluster, name FROM named"

CLUSTER_PROFILES_SQL = f"""WITH {_NAMED_DAYS},
means AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT name, '{c}' AS feature, round_even(avg({c}), 4) AS mean FROM named GROUP BY name" for c in cl.DAY_FEATURES
) + """)
SELECT name, feature, mean,
  (mean - avg(mean) OVER (PARTITION BY feature)) / (stddev_samp(mean) OVER (PARTITION BY feature) + 1e-9) AS z
FROM means"""

COMPARE_REGIMES_SQL = f"""WITH {_NAMED_DAYS},
tagged AS (
  SELECT m.regime_label, n.name FROM named n JOIN macro_daily m ON m.date = n.date WHERE m.regime_label IS NOT NULL),
cells AS (SELECT r.regime_label, c.name FROM (SELECT DISTINCT regime_label FROM tagged) r, (SELECT DISTINCT name FROM named) c)
SELECT c.regime_label, c.name,
  100.0 * count(t.name) / (SELECT count(*) FROM tagged t2 WHERE t2.regime_label = c.regime_label) AS pct
FROM cells c LEFT JOIN tagged t ON t.regime_label = c.regime_label AND t.name = c.name
GROUP BY c.regime_label, c.name"""

SILHOUETTE_SCORE_SQL = f"""WITH days AS ({DAY_PROFILES_SQL}),
scaled AS (
  SELECT row_number() OVER () AS id, CAST(dayofmonth(date) % 4 AS INTEGER) AS cluster, """ + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () <> 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () "
    f"ELSE {c} - avg({c}) OVER () END AS {c}"
    for c in cl.DAY_FEATURES
) + """ FROM days),
dist AS (
  SELECT p.id, p.cluster, q.cluster AS other, sqrt(""" + " + ".join(f"pow(p.{c} - q.{c}, 2)" for c in cl.DAY_FEATURES) + """) AS d
  FROM scaled p JOIN scaled q ON p.id <> q.id),
per_cluster AS (SELECT id, cluster, other, avg(d) AS md FROM dist GROUP BY id, cluster, other),
ab AS (
  SELECT s.id,
    max(CASE WHEN pc.other = s.cluster THEN pc.md END) AS a,
    min(CASE WHEN pc.other <> s.cluster THEN pc.md END) AS b
  FROM scaled s LEFT JOIN per_cluster pc ON pc.id = s.id
  GROUP BY s.id)
SELECT avg(CASE WHEN a IS NULL THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette, count(*) AS n FROM ab"""
