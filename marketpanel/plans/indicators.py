"""Indicator jobs: per-ticker technical features of the bars of one data folder.

All of them scan the bars once, hash-partition by ticker once and compute
every window over that one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.functions.joins import broadcast_if_small
from marketpanel.functions.windows import series
from marketpanel.operators import indicators as ind
from marketpanel.operators import panel as pn
from marketpanel.operators.frames import basic_features
from marketpanel.operators.prepare import filter_date_range
from marketpanel.operators import prepare
from marketpanel.plans.inputs import Inputs
from marketpanel.sources.tables import output_path, write_table
from marketpanel.plans.sql_fragments import CLEAN_BARS, FEATURE_ROWS, LABELLED_BARS, MARKET_RETURN

INDICATOR_START = "2020-01-01"
INDICATOR_END = "2025-12-31"
_KEYS = ["date", "ticker"]


def _bars(spark, data_dir, cols=("open", "high", "low", "close", "adj_close", "volume")) -> DataFrame:
    return Inputs(spark, data_dir).clean_bars().select(*_KEYS, *cols)


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.simple_returns(_bars(spark, data_dir, ["adj_close"]))
    return df.select(*_KEYS, *[f"ret_{h}" for h in ind.RETURN_HORIZONS])


def padded_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.padded_returns(_bars(spark, data_dir, ["adj_close"]))
    return df.select(*_KEYS, "daily_return", "cum_return_5", "cum_return_10")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.log_returns(_bars(spark, data_dir, ["adj_close"]))
    return df.select(*_KEYS, *[f"logret_{h}" for h in ind.RETURN_HORIZONS])


def bar_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.bar_shape(_bars(spark, data_dir, ["open", "high", "low", "close"]))
    return df.select(*_KEYS, "hl_range", "oc_gap", "co_move")


def volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.volume_change(_bars(spark, data_dir, ["close", "volume"]))
    return df.select(*_KEYS, "vol_chg", "dollar_vol")


def rolling_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series()
    df = ind.simple_returns(_bars(spark, data_dir, ["adj_close"]), horizons=(1,), spec=w)
    df = ind.rolling_return_stats(df, spec=w)
    return df.select(*_KEYS, *[c for n in ind.STAT_WINDOWS for c in (f"mean_ret_{n}", f"vol_ret_{n}")])


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series()
    df = ind.log_returns(_bars(spark, data_dir, ["adj_close"]), horizons=(1,), spec=w)
    df = ind.realized_volatility(df, spec=w)
    return df.select(*_KEYS, *[f"rv_{n}" for n in ind.STAT_WINDOWS], "rv20_min5")


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series()
    df = ind.true_range(_bars(spark, data_dir, ["high", "low", "close"]), spec=w)
    df = ind.average_true_range(df, spec=w)
    return df.select(*_KEYS, "tr", *[f"atr_{n}" for n in ind.RANGE_WINDOWS])


def range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series()
    df = ind.bar_shape(_bars(spark, data_dir, ["open", "high", "low", "close"]), spec=w)
    df = ind.range_stats(df, spec=w)
    return df.select(*_KEYS, *[c for n in ind.RANGE_WINDOWS for c in (f"hl_mean_{n}", f"hl_std_{n}")])


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.rolling_price_stats(_bars(spark, data_dir, ["adj_close"]))
    return df.select(*_KEYS, "rolling_mean_20", "rolling_std_20")


def volume_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.volume_sma(_bars(spark, data_dir, ["volume"]))
    df = ind.recursive_indicators(df, rsi_periods=(), macd_spans=None)
    return df.select(*_KEYS, *[c for n in ind.VOLUME_WINDOWS for c in (f"vol_sma_{n}", f"vol_ema_{n}")])


def volume_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series()
    df = ind.volume_change(_bars(spark, data_dir, ["close", "volume"]), spec=w)
    df = ind.volume_zscores(df, spec=w)
    return df.select(*_KEYS, *[f"vol_z_{n}" for n in ind.VOLUME_WINDOWS], *[f"dvol_z_{n}" for n in ind.VOLUME_WINDOWS])


def price_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    w = series()
    df = ind.simple_returns(_bars(spark, data_dir, ["adj_close"]), horizons=(1,), spec=w)
    df = ind.price_zscores(df, spec=w)
    return df.select(*_KEYS, *ind.ZSCORES)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.recursive_indicators(_bars(spark, data_dir, ["adj_close"]), vol_spans=(), macd_spans=None)
    return df.select(*_KEYS, *[f"rsi_{p}" for p in ind.RSI_PERIODS])


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.recursive_indicators(_bars(spark, data_dir, ["adj_close"]), vol_spans=(), rsi_periods=())
    return df.select(*_KEYS, "macd", "macd_signal", "macd_hist")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ind.bollinger_bands(_bars(spark, data_dir, ["adj_close"]))
    return df.select(*_KEYS, *ind.BANDS)


def market_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).market()


def _with_market(spark, data_dir) -> DataFrame:
    t = Inputs(spark, data_dir)
    w = series()
    df = ind.simple_returns(t.clean_bars().select(*_KEYS, "adj_close"), horizons=(1,), spec=w)
    df = df.join(broadcast_if_small(t.market()), "date", "left")
    return ind.market_beta(df, spec=w)


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_market(spark, data_dir).select(*_KEYS, "beta_60", "alpha_60")


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_market(spark, data_dir).select(*_KEYS, "corr_60")


def model_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    df = basic_features(_bars(spark, data_dir))
    return df.select(*_KEYS, "lag_return_1", "lag_return_2", "lag_return_5", "price_to_ma20", "vol_norm",
                     "hl_range", "oc_gap")


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic feature rows in which every feature is present."""
    features = model_features_basic(spark, data_dir)
    return prepare.complete_cases(features, features.columns, [c for c in features.columns if c not in _KEYS])


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).labelled_bars().select(*_KEYS, "next_return", "target")


def forward_return(spark: SparkSession, data_dir: str, horizon: int = 5) -> DataFrame:
    w = series()
    df = ind.carry_price(_bars(spark, data_dir, ["adj_close"]), spec=w)
    return ind.forward_return(df, horizon=horizon, spec=w).select(*_KEYS, "fwd_ret", "fwd_up")


def sequence_windows(spark: SparkSession, data_dir: str, length: int = 32) -> DataFrame:
    w = series()
    df = ind.padded_returns(_bars(spark, data_dir), spec=w)
    df = ind.bar_shape(df, spec=w)
    df = ind.volume_change(df, spec=w)
    df = ind.direction_label(df, spec=w)
    return ind.sequence_windows(df, ["daily_return", "hl_range", "vol_chg"], length=length, spec=w)


def indicator_frame(spark: SparkSession, data_dir: str, with_market: bool = True,
                    start: str = INDICATOR_START, end: str = INDICATOR_END) -> DataFrame:
    """95 indicators (99 with the market block) computed after the date filter."""
    t = Inputs(spark, data_dir)
    bars = filter_date_range(t.clean_bars(), start, end)
    market = pn.index_returns(t.index_levels) if with_market else None
    return ind.indicator_table(bars, market)


def build_indicator_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The indicator table with the market block, written as Parquet and read back."""
    df = indicator_frame(spark, data_dir)
    path = out_dir or output_path(spark, "indicators", data_dir)
    return write_table(df, path)


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests


_W = "PARTITION BY ticker ORDER BY date"
_H = (1, 2, 3, 5, 10, 14, 20, 30, 60)

SIMPLE_RETURNS_SQL = (
    f"WITH {CLEAN_BARS} SELECT date, ticker, "
    + ", ".join(
        f"CASE WHEN lag(adj_close, {h}) OVER ({_W}) <> 0 THEN adj_close / lag(adj_close, {h}) OVER ({_W}) - 1 END AS ret_{h}"
        for h in _H
    )
    + " FROM clean_bars"
)

LOG_RETURNS_SQL = (
    f"WITH {CLEAN_BARS} SELECT date, ticker, "
    + ", ".join(
        f"CASE WHEN adj_close > 0 AND lag(adj_close, {h}) OVER ({_W}) > 0 "
        f"THEN ln(adj_close) - ln(lag(adj_close, {h}) OVER ({_W})) END AS logret_{h}"
        for h in _H
    )
    + " FROM clean_bars"
)

BAR_SHAPE_SQL = f"""WITH {CLEAN_BARS}
SELECT date, ticker,
  CASE WHEN close <> 0 THEN (high - low) / close END AS hl_range,
  CASE WHEN lag(close) OVER ({_W}) <> 0 THEN (open - lag(close) OVER ({_W})) / lag(close) OVER ({_W}) END AS oc_gap,
  CASE WHEN open <> 0 THEN (close - open) / open END AS co_move
FROM clean_bars"""

VOLUME_CHANGE_SQL = f"""WITH {CLEAN_BARS}
SELECT date, ticker,
  CASE WHEN lag(volume) OVER ({_W}) <> 0 THEN volume / lag(volume) OVER ({_W}) - 1 END AS vol_chg,
  close * volume AS dollar_vol
FROM clean_bars"""

ROLLING_PRICE_STATS_SQL = f"""WITH {CLEAN_BARS}
SELECT date, ticker,
  CASE WHEN count(adj_close) OVER w = 20 THEN avg(adj_close) OVER w END AS rolling_mean_20,
  CASE WHEN count(adj_close) OVER w = 20 THEN stddev_samp(adj_close) OVER w END AS rolling_std_20
FROM clean_bars
WINDOW w AS ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

PADDED_RETURNS_SQL = f"""WITH {CLEAN_BARS},
filled AS (
  SELECT *, last_value(adj_close IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM clean_bars)
SELECT date, ticker,
  CASE WHEN lag(f, 1) OVER ({_W}) <> 0 THEN f / lag(f, 1) OVER ({_W}) - 1 END AS daily_return,
  CASE WHEN lag(f, 5) OVER ({_W}) <> 0 THEN f / lag(f, 5) OVER ({_W}) - 1 END AS cum_return_5,
  CASE WHEN lag(f, 10) OVER ({_W}) <> 0 THEN f / lag(f, 10) OVER ({_W}) - 1 END AS cum_return_10
FROM filled"""

DIRECTION_LABEL_SQL = f"""WITH {LABELLED_BARS}
SELECT date, ticker, next_return, CASE WHEN next_return > 0 THEN 1 ELSE 0 END AS target FROM labelled"""

MARKET_RETURN_SQL = f"WITH {MARKET_RETURN} SELECT date, market_ret FROM market"


def _rows(n: int) -> str:
    return f"{_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"


def _guarded_sql(agg: str, x: str, n: int, need: int | None = None) -> str:
    return f"CASE WHEN count({x}) OVER ({_rows(n)}) >= {need or n} THEN {agg}({x}) OVER ({_rows(n)}) END"


def _zscore_sql(x: str, n: int) -> str:
    std = _guarded_sql("stddev_samp", x, n)
    return f"CASE WHEN ({std}) <> 0 THEN ({x} - {_guarded_sql('avg', x, n)}) / ({std}) END"


# One-day simple and log returns and the bar shape, the inputs of the trailing statistics.
_DAILY = f"""{CLEAN_BARS},
daily AS (
  SELECT *,
    CASE WHEN lag(adj_close) OVER ({_W}) <> 0 THEN adj_close / lag(adj_close) OVER ({_W}) - 1 END AS ret_1,
    CASE WHEN adj_close > 0 AND lag(adj_close) OVER ({_W}) > 0
         THEN ln(adj_close) - ln(lag(adj_close) OVER ({_W})) END AS logret_1,
    CASE WHEN close <> 0 THEN (high - low) / close END AS hl_range,
    greatest(high - low, abs(high - lag(close) OVER ({_W})), abs(low - lag(close) OVER ({_W}))) AS tr,
    close * volume AS dollar_vol
  FROM clean_bars)"""

ROLLING_RETURN_STATS_SQL = (
    f"WITH {_DAILY} SELECT date, ticker, "
    + ", ".join(
        f"{_guarded_sql('avg', 'ret_1', n)} AS mean_ret_{n}, {_guarded_sql('stddev_samp', 'ret_1', n)} AS vol_ret_{n}"
        for n in ind.STAT_WINDOWS
    )
    + " FROM daily"
)

REALIZED_VOLATILITY_SQL = (
    f"WITH {_DAILY} SELECT date, ticker, "
    + ", ".join(f"({_guarded_sql('stddev_samp', 'logret_1', n)}) * sqrt(252) AS rv_{n}" for n in ind.STAT_WINDOWS)
    + f", ({_guarded_sql('stddev_samp', 'logret_1', 20, 5)}) * sqrt(252) AS rv20_min5 FROM daily"
)

AVERAGE_TRUE_RANGE_SQL = (
    f"WITH {_DAILY} SELECT date, ticker, tr, "
    + ", ".join(f"{_guarded_sql('avg', 'tr', n)} AS atr_{n}" for n in ind.RANGE_WINDOWS)
    + " FROM daily"
)

RANGE_STATS_SQL = (
    f"WITH {_DAILY} SELECT date, ticker, "
    + ", ".join(
        f"{_guarded_sql('avg', 'hl_range', n)} AS hl_mean_{n}, {_guarded_sql('stddev_samp', 'hl_range', n)} AS hl_std_{n}"
        for n in ind.RANGE_WINDOWS
    )
    + " FROM daily"
)

VOLUME_ZSCORES_SQL = (
    f"WITH {_DAILY} SELECT date, ticker, "
    + ", ".join(f"{_zscore_sql('volume', n)} AS vol_z_{n}" for n in ind.VOLUME_WINDOWS)
    + ", "
    + ", ".join(f"{_zscore_sql('dollar_vol', n)} AS dvol_z_{n}" for n in ind.VOLUME_WINDOWS)
    + " FROM daily"
)

PRICE_ZSCORES_SQL = (
    f"WITH {_DAILY} SELECT date, ticker, "
    + ", ".join(f"{_zscore_sql('adj_close', n)} AS px_z_{n}" for n in ind.ZSCORE_WINDOWS)
    + ", "
    + ", ".join(f"{_zscore_sql('ret_1', n)} AS ret_z_{n}" for n in ind.ZSCORE_WINDOWS)
    + " FROM daily"
)

BOLLINGER_BANDS_SQL = f"""WITH {CLEAN_BARS},
mid AS (
  SELECT date, ticker, adj_close,
    {_guarded_sql('avg', 'adj_close', 20)} AS bb_mid,
    {_guarded_sql('stddev_samp', 'adj_close', 20)} AS s
  FROM clean_bars),
bands AS (SELECT *, bb_mid + 2 * s AS bb_up, bb_mid - 2 * s AS bb_dn FROM mid)
SELECT date, ticker, bb_mid, bb_up, bb_dn,
  CASE WHEN bb_mid <> 0 THEN (bb_up - bb_dn) / bb_mid END AS bb_width,
  CASE WHEN bb_up - bb_dn <> 0 THEN (adj_close - bb_dn) / (bb_up - bb_dn) END AS bb_pos
FROM bands"""

# Sixty-row beta, alpha and correlation against the session-calendar market return.
_BETA = f"""{_DAILY},
{MARKET_RETURN},
pairs AS (
  SELECT d.date, d.ticker, d.ret_1, m.market_ret,
    CASE WHEN d.ret_1 IS NOT NULL AND m.market_ret IS NOT NULL THEN d.ret_1 END AS r,
    CASE WHEN d.ret_1 IS NOT NULL AND m.market_ret IS NOT NULL THEN m.market_ret END AS mk
  FROM daily d LEFT JOIN market m ON m.date = d.date),
stats AS (
  SELECT date, ticker, ret_1, market_ret,
    count(r) OVER ({_rows(60)}) AS n,
    covar_samp(r, mk) OVER ({_rows(60)}) AS cv,
    var_samp(mk) OVER ({_rows(60)}) AS vm,
    stddev_samp(r) OVER ({_rows(60)}) AS sr,
    stddev_samp(mk) OVER ({_rows(60)}) AS sm
  FROM pairs),
beta AS (
  SELECT *,
    CASE WHEN n = 60 AND vm <> 0 THEN cv / vm END AS beta_60,
    CASE WHEN n = 60 AND sr * sm <> 0 THEN cv / (sr * sm) END AS corr_60
  FROM stats)"""

ROLLING_BETA_SQL = f"WITH {_BETA} SELECT date, ticker, beta_60, ret_1 - beta_60 * market_ret AS alpha_60 FROM beta"

ROLLING_CORRELATION_SQL = f"WITH {_BETA} SELECT date, ticker, corr_60 FROM beta"

FORWARD_RETURN_SQL = f"""WITH {CLEAN_BARS},
filled AS (
  SELECT *, last_value(adj_close IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM clean_bars),
fwd AS (SELECT date, ticker, CASE WHEN f <> 0 THEN lead(f, 5) OVER ({_W}) / f - 1 END AS fwd_ret FROM filled)
SELECT date, ticker, fwd_ret, CAST(fwd_ret > 0 AS INTEGER) AS fwd_up FROM fwd"""

MODEL_FEATURES_BASIC_SQL = f"""WITH {LABELLED_BARS},
feats AS (
  SELECT date, ticker,
    daily_return AS lag_return_1,
    lag(daily_return, 1) OVER ({_W}) AS lag_return_2,
    lag(daily_return, 4) OVER ({_W}) AS lag_return_5,
    close, volume, {_guarded_sql('avg', 'adj_close', 20)} AS ma20,
    avg(volume) OVER ({_rows(20)}) AS vol_mean,
    CASE WHEN close <> 0 THEN (high - low) / close END AS hl_range,
    CASE WHEN lag(close) OVER ({_W}) <> 0 THEN (open - lag(close) OVER ({_W})) / lag(close) OVER ({_W}) END AS oc_gap
  FROM labelled)
SELECT date, ticker, lag_return_1, lag_return_2, lag_return_5,
  CASE WHEN ma20 <> 0 THEN close / ma20 - 1 END AS price_to_ma20,
  CASE WHEN volume IS NOT NULL AND vol_mean <> 0 THEN least(greatest(volume / vol_mean, 0), 10) END AS vol_norm,
  hl_range, oc_gap
FROM feats"""

COMPLETE_CASES_SQL = f"""SELECT * FROM ({MODEL_FEATURES_BASIC_SQL})
WHERE lag_return_1 IS NOT NULL AND lag_return_2 IS NOT NULL AND lag_return_5 IS NOT NULL AND price_to_ma20 IS NOT NULL
  AND vol_norm IS NOT NULL AND hl_range IS NOT NULL AND oc_gap IS NOT NULL"""


def _ewm_step(prev: str, x: str, alpha: float) -> str:
    """One step of the seeded exponential average: NULL rows repeat it, a value ``g`` rows after the previous
    one is weighted against ``(1 - alpha) ** g``.  ``r.g`` counts the NULL rows since that value."""
    q = f"pow({1.0 - alpha!r}, r.g + 1)"
    return f"CASE WHEN {x} IS NULL THEN r.{prev} WHEN r.{prev} IS NULL THEN {x} ELSE ({q} * r.{prev} + {alpha!r} * {x}) / ({q} + {alpha!r}) END"


def _ewm_sql(inputs: str, x_cols: list[str], emas: dict[str, tuple[str, float]], src: str = "src", rec: str = "rec") -> str:
    """Recursive restatement of exponential averages over ``inputs`` (``ticker, date`` and ``x_cols``; the
    ``x_cols`` are NULL on the same rows).  ``emas`` maps an output name to its input column and alpha; the
    numbered rows and the recursion are the tables ``src`` and ``rec``."""
    first = ", ".join(f"{x} AS {name}" for name, (x, _) in emas.items())
    step = ", ".join(f"{_ewm_step(name, 's.' + x, a)} AS {name}" for name, (x, a) in emas.items())
    seeded = " OR ".join(f"r.{name} IS NOT NULL" for name in emas)
    return f"""{src} AS (SELECT *, row_number() OVER ({_W}) AS rn FROM {inputs}),
{rec} AS (
  SELECT ticker, rn, date, {first}, 0 AS g FROM {src} WHERE rn = 1
  UNION ALL
  SELECT s.ticker, s.rn, s.date, {step},
    CASE WHEN s.{x_cols[0]} IS NULL AND ({seeded}) THEN r.g + 1 ELSE 0 END
  FROM {rec} r JOIN {src} s ON s.ticker = r.ticker AND s.rn = r.rn + 1)"""


VOLUME_AVERAGES_SQL = f"""WITH RECURSIVE {CLEAN_BARS},
vols AS (SELECT ticker, date, volume FROM clean_bars),
{_ewm_sql("vols", ["volume"], {f"e{n}": ("volume", 2.0 / (n + 1.0)) for n in ind.VOLUME_WINDOWS})},
sma AS (SELECT date, ticker, """ + ", ".join(
    f"{_guarded_sql('avg', 'volume', n)} AS vol_sma_{n}" for n in ind.VOLUME_WINDOWS
) + """ FROM clean_bars)
SELECT m.date, m.ticker, """ + ", ".join(f"m.vol_sma_{n}, r.e{n} AS vol_ema_{n}" for n in ind.VOLUME_WINDOWS) + """
FROM sma m JOIN rec r ON r.ticker = m.ticker AND r.date = m.date"""

RSI_SQL = f"""WITH RECURSIVE {CLEAN_BARS},
moves AS (
  SELECT ticker, date, adj_close - lag(adj_close) OVER ({_W}) AS d FROM clean_bars),
parts AS (SELECT ticker, date, CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0 END AS gain,
                 CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0 END AS loss FROM moves),
{_ewm_sql("parts", ["gain", "loss"], {**{f"g{p}": ("gain", 1.0 / p) for p in ind.RSI_PERIODS}, **{f"l{p}": ("loss", 1.0 / p) for p in ind.RSI_PERIODS}})}
SELECT date, ticker, """ + ", ".join(
    f"CASE WHEN l{p} <> 0 THEN 100 - 100 / (1 + g{p} / l{p}) END AS rsi_{p}" for p in ind.RSI_PERIODS
) + " FROM rec"

MACD_SQL = f"""WITH RECURSIVE {CLEAN_BARS},
prices AS (SELECT ticker, date, adj_close FROM clean_bars),
{_ewm_sql("prices", ["adj_close"], {"fast": ("adj_close", 2.0 / 13.0), "slow": ("adj_close", 2.0 / 27.0)})},
lines AS (SELECT ticker, date, fast - slow AS line FROM rec),
{_ewm_sql("lines", ["line"], {"signal": ("line", 2.0 / 10.0)}, src="src2", rec="rec2")}
SELECT r.date, r.ticker, l.line AS macd, r.signal AS macd_signal, l.line - r.signal AS macd_hist
FROM rec2 r JOIN lines l ON l.ticker = r.ticker AND l.date = r.date"""

SEQUENCE_WINDOWS_SQL = f"""WITH {FEATURE_ROWS},
complete AS (SELECT * FROM features WHERE daily_return IS NOT NULL AND hl_range IS NOT NULL AND vol_chg IS NOT NULL),
windows AS (
  SELECT date, ticker,
    list([CAST(daily_return AS FLOAT), CAST(hl_range AS FLOAT), CAST(vol_chg AS FLOAT)])
      OVER ({_W} ROWS BETWEEN 31 PRECEDING AND CURRENT ROW) AS x,
    CAST(target AS FLOAT) AS y
  FROM complete)
SELECT date, ticker, x, y FROM windows WHERE len(x) = 32"""
