"""Exploratory statistics jobs over the bars and their joined attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.windows import series
from marketpanel.operators import explore as ex
from marketpanel.operators import indicators as ind
from marketpanel.operators import news
from marketpanel.operators import panel as pn
from marketpanel.operators.frames import basic_features, time_split
from marketpanel.operators.prepare import PRICE_COLUMNS
from marketpanel.plans.inputs import Inputs
from marketpanel.plans.sql_fragments import CLEAN_BARS, COMPANY_DIMENSION, FEATURE_ROWS, LABELLED_BARS, SENTIMENT_BY_DAY


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market index as a series of its own over the study's span."""
    t = Inputs(spark, data_dir)
    return ex.index_series(t.index_levels, t.sessions, "2016-02-10", "2026-02-09")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars per sector, those without one as ``Unknown``."""
    t = Inputs(spark, data_dir)
    return ex.category_counts(pn.join_company(t.clean_bars(), t.companies(), ["sector"]), "sector")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return ex.dataset_overview(pn.join_company(t.bars.select("date", "ticker"), t.companies(), ["sector"]))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.describe_columns(Inputs(spark, data_dir).clean_bars(), PRICE_COLUMNS)


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.missingness(Inputs(spark, data_dir).company_profiles)


CORRELATION_FEATURES = ["daily_return", "hl_range", "oc_gap", "vol_chg", "rolling_std_20", "price_to_ma20", "vol_norm"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.volume_change(basic_features(Inputs(spark, data_dir).clean_bars()), spec=series())
    return ex.correlation_matrix(df, CORRELATION_FEATURES)


def clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.padded_returns(Inputs(spark, data_dir).clean_bars())
    return ex.clipped_histogram(df, "daily_return", 0.2, 100)


def grouped_density(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    df = pn.join_regimes(ind.padded_returns(t.clean_bars()), t.macro_daily)
    df = df.where(F.col("daily_return").isNotNull() & F.col("regime_label").isNotNull())
    return ex.grouped_density(df, "regime_label", "daily_return", 0.1, 80)


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    df = ind.padded_returns(t.clean_bars())
    return ex.daily_market_summary(df, t.macro_daily, t.index_levels)


def group_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    df = pn.join_company(ind.padded_returns(t.clean_bars()), t.companies(), ["sector"])
    return ex.group_return_stats(df, "sector")


def coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.coverage_by_day(Inputs(spark, data_dir).bars)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.class_balance(time_split(Inputs(spark, data_dir).labelled_bars()))


def quantile_bin_means(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    df = news.join_sentiment(t.labelled_bars(), t.daily_sentiment())
    return ex.quantile_bin_means(df, "sentiment_mean", "next_return", 10)


def volume_volatility_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series()
    df = basic_features(Inputs(spark, data_dir).clean_bars())
    df = ind.simple_returns(df, horizons=(1,), spec=w)
    df = ind.rolling_return_stats(df, windows=(20,), spec=w)
    return ex.volume_volatility_grid(df, "vol_norm", "vol_ret_20", (0.0, 10.0), 20)


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests


COVERAGE_BY_DAY_SQL = "SELECT date, count(*) AS rows, count(DISTINCT ticker) AS tickers FROM bars GROUP BY date"

DATASET_OVERVIEW_SQL = f"""WITH {COMPANY_DIMENSION}
SELECT count(*) AS rows, min(b.date) AS first_date, max(b.date) AS last_date, count(DISTINCT b.ticker) AS tickers,
       count(DISTINCT coalesce(c.sector, 'Unknown')) AS sectors
FROM bars b LEFT JOIN company c ON c.symbol = b.ticker"""

GROUP_RETURN_STATS_SQL = f"""WITH {LABELLED_BARS}, {COMPANY_DIMENSION}
SELECT coalesce(c.sector, 'Unknown') AS sector, avg(l.daily_return) AS mean, stddev_samp(l.daily_return) AS std,
       count(l.daily_return) AS count
FROM labelled l LEFT JOIN company c ON c.symbol = l.ticker GROUP BY 1"""

CLASS_BALANCE_SQL = f"""WITH {LABELLED_BARS},
t AS (SELECT CASE WHEN date < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS split,
             CASE WHEN next_return > 0 THEN 1 ELSE 0 END AS target FROM labelled),
s AS (SELECT 'all' AS scope, count(*) AS rows, avg(target) AS up_rate FROM t
      UNION ALL SELECT split, count(*), avg(target) FROM t GROUP BY split)
SELECT scope, rows, rows / (SELECT count(*) FROM t) AS share, up_rate, 1 - up_rate AS down_rate FROM s"""

_PROFILE_COLUMNS = [
    "symbol", "exchange", "shortname", "longname", "sector", "industry", "city", "state", "country",
    "currentprice", "marketcap", "ebitda", "revenuegrowth", "fulltimeemployees", "weight",
    "longbusinesssummary", "as_of",
]
_DOUBLE_COLUMNS = {"currentprice", "marketcap", "ebitda", "revenuegrowth", "fulltimeemployees", "weight"}

MISSINGNESS_SQL = (
    "WITH m AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", 100.0 * count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in _DOUBLE_COLUMNS else "")
        + ") / count(*) AS pct FROM company_profiles"
        for c in _PROFILE_COLUMNS
    )
    + ') SELECT CAST(row_number() OVER (ORDER BY pct DESC, "column") AS INTEGER) AS rank, "column", pct FROM m WHERE pct > 0'
)

_W = "PARTITION BY ticker ORDER BY date"


def _histogram_sql(values: str, bins: int) -> str:
    """Equal-width bins over each group's min and max with NumPy's edges: bin i holds lo <= x < hi, the last
    bin also its upper edge.  ``values`` names a table of ``(g, x)``."""
    return f"""span AS (SELECT g, min(x) AS mn, max(x) AS mx, count(*) AS n FROM {values} GROUP BY g),
edges AS (
  SELECT s.g, CAST(i.bin AS INTEGER) AS bin, s.n,
    s.mn + i.bin * ((s.mx - s.mn) / {bins}) AS lo,
    CASE WHEN i.bin = {bins - 1} THEN s.mx ELSE s.mn + (i.bin + 1) * ((s.mx - s.mn) / {bins}) END AS hi
  FROM span s, range({bins}) i(bin)),
counted AS (
  SELECT e.g, e.bin, e.lo, e.hi, e.n, count(v.x) AS count
  FROM edges e LEFT JOIN {values} v
    ON v.g IS NOT DISTINCT FROM e.g AND v.x >= e.lo AND (v.x < e.hi OR (e.bin = {bins - 1} AND v.x <= e.hi))
  GROUP BY e.g, e.bin, e.lo, e.hi, e.n)"""


CLIPPED_HISTOGRAM_SQL = f"""WITH {LABELLED_BARS},
vals AS (SELECT 0 AS g, least(greatest(daily_return, -0.2), 0.2) AS x FROM returns WHERE daily_return IS NOT NULL),
{_histogram_sql("vals", 100)}
SELECT bin, lo, hi, count FROM counted"""

GROUPED_DENSITY_SQL = f"""WITH {LABELLED_BARS},
vals AS (
  SELECT m.regime_label AS g, least(greatest(r.daily_return, -0.1), 0.1) AS x
  FROM returns r JOIN macro_daily m ON m.date = r.date
  WHERE r.daily_return IS NOT NULL AND m.regime_label IS NOT NULL),
{_histogram_sql("vals", 80)}
SELECT g AS regime_label, bin, lo, hi, count / (n * (hi - lo)) AS density FROM counted"""

DAILY_MARKET_SUMMARY_SQL = f"""WITH {LABELLED_BARS},
daily AS (SELECT date, avg(daily_return) AS mean_return FROM returns GROUP BY date)
SELECT d.date, d.mean_return, m.vix, m.yield_spread, i.level AS index_level
FROM daily d JOIN macro_daily m ON m.date = d.date JOIN index_levels i ON i.date = d.date
WHERE d.mean_return IS NOT NULL AND m.vix IS NOT NULL AND m.yield_spread IS NOT NULL AND i.level IS NOT NULL"""

DESCRIBE_COLUMNS_SQL = f"WITH {CLEAN_BARS} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max
FROM clean_bars"""
    for c in PRICE_COLUMNS
)

CORRELATION_MATRIX_SQL = f"""WITH {LABELLED_BARS},
stats AS (
  SELECT *,
    CASE WHEN count(adj_close) OVER w20 = 20 THEN avg(adj_close) OVER w20 END AS ma20,
    CASE WHEN count(adj_close) OVER w20 = 20 THEN stddev_samp(adj_close) OVER w20 END AS rolling_std_20,
    avg(volume) OVER w20 AS vol_mean,
    CASE WHEN close <> 0 THEN (high - low) / close END AS hl_range,
    CASE WHEN lag(close) OVER ({_W}) <> 0 THEN (open - lag(close) OVER ({_W})) / lag(close) OVER ({_W}) END AS oc_gap,
    CASE WHEN lag(volume) OVER ({_W}) <> 0 THEN volume / lag(volume) OVER ({_W}) - 1 END AS vol_chg
  FROM labelled
  WINDOW w20 AS ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
feats AS (
  SELECT daily_return, hl_range, oc_gap, vol_chg, rolling_std_20,
    CASE WHEN ma20 <> 0 THEN close / ma20 - 1 END AS price_to_ma20,
    CASE WHEN volume IS NOT NULL AND vol_mean <> 0 THEN least(greatest(volume / vol_mean, 0), 10) END AS vol_norm
  FROM stats)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b,
  CASE WHEN stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) * stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) <> 0
       THEN covar_samp({a}, {b}) / (stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a} END)
                                   * stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b} END)) END AS corr
FROM feats"""
    for a in CORRELATION_FEATURES
    for b in CORRELATION_FEATURES
)

VOLUME_VOLATILITY_GRID_SQL = f"""WITH {FEATURE_ROWS},
pts AS (SELECT vol_norm AS x, vol_ret_20 AS y FROM features WHERE vol_norm IS NOT NULL AND vol_ret_20 IS NOT NULL),
span AS (
  SELECT CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS lo,
         CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS hi FROM pts),
xe AS (SELECT CAST(i AS INTEGER) AS bin, i * (10.0 / 20) AS lo, CASE WHEN i = 19 THEN 10.0 ELSE (i + 1) * (10.0 / 20) END AS hi
       FROM range(20) t(i)),
ye AS (SELECT CAST(i AS INTEGER) AS bin, s.lo + i * ((s.hi - s.lo) / 20) AS lo,
              CASE WHEN i = 19 THEN s.hi ELSE s.lo + (i + 1) * ((s.hi - s.lo) / 20) END AS hi
       FROM span s, range(20) t(i))
SELECT xe.bin AS xbin, ye.bin AS ybin, count(*) AS count
FROM pts
JOIN xe ON pts.x >= xe.lo AND (pts.x < xe.hi OR (xe.bin = 19 AND pts.x <= xe.hi))
JOIN ye ON pts.y >= ye.lo AND (pts.y < ye.hi OR (ye.bin = 19 AND pts.y <= ye.hi))
GROUP BY 1, 2"""

QUANTILE_BIN_MEANS_SQL = f"""WITH {LABELLED_BARS},
{SENTIMENT_BY_DAY},
pts AS (
  SELECT d.sentiment_mean AS x, l.next_return AS y
  FROM labelled l JOIN daily d ON d.date = l.date AND d.ticker = l.ticker
  WHERE d.sentiment_mean IS NOT NULL AND l.next_return IS NOT NULL),
qs AS (SELECT DISTINCT unnest(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e FROM pts),
edges AS (SELECT e, CAST(row_number() OVER (ORDER BY e) - 1 AS INTEGER) AS i FROM qs),
bins AS (
  SELECT a.i AS bin, a.e AS lo, b.e AS hi FROM edges a JOIN edges b ON b.i = a.i + 1
  UNION ALL SELECT 0, e, e FROM edges WHERE (SELECT count(*) FROM edges) = 1)
SELECT bins.bin, bins.lo, bins.hi, count(*) AS n, avg(pts.y) AS mean_next_return
FROM pts JOIN bins ON (pts.x > bins.lo OR (bins.bin = 0 AND pts.x >= bins.lo)) AND pts.x <= bins.hi
GROUP BY 1, 2, 3"""

INDEX_SERIES_SQL = """SELECT i.date, i.level FROM index_levels i JOIN sessions s ON s.session_date = i.date
WHERE i.date BETWEEN DATE '2016-02-10' AND DATE '2026-02-09' AND isfinite(i.level)"""

CATEGORY_COUNTS_SQL = f"""WITH {COMPANY_DIMENSION}
SELECT coalesce(c.sector, 'Unknown') AS sector, count(*) AS n
FROM bars b LEFT JOIN company c ON c.symbol = b.ticker GROUP BY 1"""
