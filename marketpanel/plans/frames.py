"""Model-frame, split and fold jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import frames as fr
from marketpanel.operators import news
from marketpanel.operators import panel as pn
from marketpanel.plans.inputs import Inputs
from marketpanel.plans.sql_fragments import FEATURE_ROWS

FEATURE_SUBSET = ["lag_return_1", "price_to_ma20", "vol_norm", "hl_range"]


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.time_split(Inputs(spark, data_dir).bars.select("date", "ticker")).select("date", "ticker", "split")


def validation_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = Inputs(spark, data_dir).bars.select("date", "ticker")
    train = bars.where(F.col("date") < F.lit(fr.CUTOFF).cast("date"))
    return fr.validation_tail(train).select("date", "ticker", "part", "cut")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = Inputs(spark, data_dir).bars.select("date", "ticker")
    return fr.expanding_folds(bars.where(F.col("date") < F.lit(fr.CUTOFF).cast("date")), k=5)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = fr.basic_features(Inputs(spark, data_dir).clean_bars())
    df = df.select("date", "ticker", *FEATURE_SUBSET).na.drop(subset=FEATURE_SUBSET)
    return fr.standardize(df, FEATURE_SUBSET, F.col("date") < F.lit(fr.CUTOFF).cast("date"))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    return fr.sample_rows(Inputs(spark, data_dir).bars.select("date", "ticker", "adj_close"), n, seed)


def study_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars on trading sessions with company and regime columns: the models' input panel."""
    t = Inputs(spark, data_dir)
    sessions = t.sessions.select(F.col("session_date").alias("date"))
    bars = t.clean_bars().join(sessions, "date", "left_semi")
    df = pn.join_company(bars, t.companies(), ["sector", "log_marketcap", "revenuegrowth", "weight"])
    return pn.join_regimes(df, t.macro_daily)


def news_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense member panel with company, regime and daily-sentiment columns."""
    t = Inputs(spark, data_dir)
    grid = pn.densify_calendar(t.bars, t.sessions, t.constituents)
    df = pn.join_company(grid, t.companies(), ["sector", "log_marketcap", "revenuegrowth", "weight"])
    df = pn.join_regimes(df, t.macro_daily)
    return news.join_sentiment(df, t.daily_sentiment())


def build_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.model_frame(news_panel(spark, data_dir))


def build_extended_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.extended_model_frame(news_panel(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

TIME_SPLIT_SQL = """SELECT date, ticker, CASE WHEN date < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS split
FROM bars"""

VALIDATION_TAIL_SQL = """WITH train AS (SELECT date, ticker FROM bars WHERE date < DATE '2023-01-01'),
q AS (SELECT DATE '1970-01-01' + CAST(floor(quantile_cont(date - DATE '1970-01-01', 0.9)) AS INTEGER) AS cut FROM train)
SELECT t.date, t.ticker, CASE WHEN t.date >= q.cut THEN 'validate' ELSE 'fit' END AS part, q.cut
FROM train t, q"""

STANDARDIZE_FEATURES_SQL = f"""WITH {FEATURE_ROWS},
complete AS (
  SELECT date, ticker, lag_return_1, price_to_ma20, vol_norm, hl_range FROM features
  WHERE lag_return_1 IS NOT NULL AND price_to_ma20 IS NOT NULL AND vol_norm IS NOT NULL AND hl_range IS NOT NULL),
fit AS (
  SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in ("lag_return_1", "price_to_ma20", "vol_norm", "hl_range")
) + """ FROM complete WHERE date < DATE '2023-01-01')
SELECT date, ticker, """ + ", ".join(
    f"CASE WHEN s_{c} <> 0 THEN ({c} - m_{c}) / s_{c} ELSE {c} - m_{c} END AS {c}"
    for c in ("lag_return_1", "price_to_ma20", "vol_norm", "hl_range")
) + " FROM complete, fit"

EXPANDING_FOLDS_SQL = """WITH units AS (
  SELECT date, count(*) AS rows, row_number() OVER (ORDER BY date) AS rk
  FROM bars WHERE date < DATE '2023-01-01' GROUP BY date),
size AS (SELECT count(*) AS n, count(*) // 6 AS b FROM units),
folds AS (SELECT CAST(i AS INTEGER) AS fold, n - (6 - i) * b AS train_end_rank, n - (5 - i) * b AS valid_end_rank
          FROM size, range(1, 6) t(i))
SELECT f.fold,
  min(u.date) FILTER (WHERE u.rk <= f.train_end_rank) AS train_start,
  max(u.date) FILTER (WHERE u.rk <= f.train_end_rank) AS train_end,
  min(u.date) FILTER (WHERE u.rk > f.train_end_rank AND u.rk <= f.valid_end_rank) AS valid_start,
  max(u.date) FILTER (WHERE u.rk > f.train_end_rank AND u.rk <= f.valid_end_rank) AS valid_end,
  coalesce(sum(u.rows) FILTER (WHERE u.rk <= f.train_end_rank), 0) AS train_rows,
  coalesce(sum(u.rows) FILTER (WHERE u.rk > f.train_end_rank AND u.rk <= f.valid_end_rank), 0) AS valid_rows
FROM folds f, units u
GROUP BY f.fold"""
