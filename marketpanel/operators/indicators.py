"""Per-ticker technical indicators over a long ``(date, ticker)`` bar table.

Every function takes a DataFrame with ``date`` and ``ticker`` plus the price
columns it reads, and returns it with new columns added.  Row order lives in
the window specification ``partitionBy(ticker).orderBy(date)``: one hash
exchange on ticker and one sort serve every indicator, and a ticker's history
(about 250 rows a year) bounds each window partition no matter how large the
table grows.

Columns that depend on other window results are added in layers (a window
expression cannot nest another), each layer a single projection.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.functions.columns import change, clip, positive_log, ratio
from marketpanel.functions.windows import (
    Rows,
    SharedWindow,
    carried_forward,
    lagged,
    rolling_mean,
    rolling_std,
    rolling_zscore,
    series,
    trailing,
)

RETURN_HORIZONS = (1, 2, 3, 5, 10, 14, 20, 30, 60)
STAT_WINDOWS = (5, 10, 20, 30, 60)
RANGE_WINDOWS = (5, 10, 14, 20, 60)
VOLUME_WINDOWS = (5, 10, 20, 60)
ZSCORE_WINDOWS = (10, 20, 60)
RSI_PERIODS = (7, 14, 21)
BAND_WINDOW = 20
ANNUALISATION = math.sqrt(252.0)


def _spec(spec: Rows | None) -> Rows:
    return spec if spec is not None else series()


# ---------------------------------------------------------------- one-day and multi-horizon


def simple_returns(df: DataFrame, horizons=RETURN_HORIZONS, price: str = "adj_close", spec=None) -> DataFrame:
    """``ret_w = p / p[-w] - 1`` over rows, unfilled: NULL if either price is NULL or the old one is 0."""
    w = _spec(spec)
    return df.withColumns({f"ret_{h}": change(price, lagged(price, h, w)) for h in horizons})


def momentum(df: DataFrame, horizons=RETURN_HORIZONS[1:], price: str = "adj_close", spec=None) -> DataFrame:
    """``mom_w``: the unfilled w-row price change, numerically the same as ``ret_w``."""
    w = _spec(spec)
    return df.withColumns({f"mom_{h}": change(price, lagged(price, h, w)) for h in horizons})


def log_returns(df: DataFrame, horizons=RETURN_HORIZONS, price: str = "adj_close", spec=None) -> DataFrame:
    """``logret_w = ln p - ln p[-w]``; NULL if either is NULL, absent or not positive."""
    w = _spec(spec)
    return df.withColumns(
        {f"logret_{h}": positive_log(price) - positive_log(lagged(price, h, w)) for h in horizons}
    )


def carry_price(df: DataFrame, price: str = "adj_close", out: str = "filled_price", spec=None) -> DataFrame:
    """The price carried forward over NULLs within the ticker."""
    return df.withColumn(out, carried_forward(price, _spec(spec)))


def padded_returns(
    df: DataFrame, horizons=(1, 5, 10), price: str = "adj_close", spec=None, names=None
) -> DataFrame:
    """Returns of the forward-filled price: ``f / f[-w] - 1``.

    Default names are ``daily_return``, ``cum_return_5`` and ``cum_return_10``.
    """
    w = _spec(spec)
    names = names or {1: "daily_return", 5: "cum_return_5", 10: "cum_return_10"}
    df = carry_price(df, price, "filled_price", w)
    return df.withColumns(
        {names.get(h, f"pad_ret_{h}"): change("filled_price", F.lag("filled_price", h).over(w)) for h in horizons}
    )


def bar_shape(df: DataFrame, spec=None) -> DataFrame:
    """``hl_range = (h-l)/c``, ``oc_gap = (o-c[-1])/c[-1]``, ``co_move = (c-o)/o``."""
    w = _spec(spec)
    prev_close = lagged("close", 1, w)
    return df.withColumns(
        {
            "hl_range": ratio(F.col("high") - F.col("low"), F.col("close")),
            "oc_gap": ratio(F.col("open") - prev_close, prev_close),
            "co_move": ratio(F.col("close") - F.col("open"), F.col("open")),
        }
    )


def volume_change(df: DataFrame, spec=None) -> DataFrame:
    """``vol_chg = v / v[-1] - 1`` and ``dollar_vol = c * v``."""
    w = _spec(spec)
    return df.withColumns(
        {
            "vol_chg": change("volume", lagged("volume", 1, w)),
            "dollar_vol": F.col("close") * F.col("volume"),
        }
    )


def true_range(df: DataFrame, spec=None) -> DataFrame:
    """Largest non-NULL of ``h-l``, ``|h-c[-1]|``, ``|l-c[-1]|``; the first row is ``h-l``."""
    w = _spec(spec)
    pc = lagged("close", 1, w)
    return df.withColumn(
        "tr",
        F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc)),
    )


def direction_label(df: DataFrame, spec=None, unknown: str = "down") -> DataFrame:
    """``next_return`` (the next row's ``daily_return``) and ``target``.

    By default an unknown or flat next day is labelled 0 ("down");
    ``unknown="null"`` leaves the target NULL where the next return is.
    """
    w = _spec(spec)
    nxt = F.lead("daily_return", 1).over(w)
    df = df.withColumn("next_return", nxt)
    if unknown == "null":
        target = F.when(F.col("next_return").isNotNull(), (F.col("next_return") > 0).cast("int"))
    else:
        target = F.when(F.col("next_return") > 0, F.lit(1)).otherwise(F.lit(0))
    return df.withColumn("target", target)


def forward_return(df: DataFrame, horizon: int = 5, price: str = "filled_price", spec=None) -> DataFrame:
    """Return over the next ``horizon`` rows of the padded price, and its up flag."""
    w = _spec(spec)
    fwd = change(F.lead(price, horizon).over(w), F.col(price))
    return df.withColumn("fwd_ret", fwd).withColumn(
        "fwd_up", F.when(F.col("fwd_ret").isNotNull(), (F.col("fwd_ret") > 0).cast("int"))
    )


def lagged_returns(df: DataFrame, spec=None) -> DataFrame:
    """``lag_return_1/2/5`` are shifts of 0, 1 and 4 rows of ``daily_return``."""
    w = _spec(spec)
    return df.withColumns(
        {
            "lag_return_1": F.col("daily_return"),
            "lag_return_2": F.lag("daily_return", 1).over(w),
            "lag_return_5": F.lag("daily_return", 4).over(w),
        }
    )


# ---------------------------------------------------------------- trailing statistics


def rolling_price_stats(df: DataFrame, window: int = 20, price: str = "adj_close", spec=None) -> DataFrame:
    w = _spec(spec)
    return df.withColumns(
        {
            f"rolling_mean_{window}": rolling_mean(price, w, window),
            f"rolling_std_{window}": rolling_std(price, w, window),
        }
    )


def rolling_return_stats(df: DataFrame, windows=STAT_WINDOWS, ret: str = "ret_1", spec=None) -> DataFrame:
    w = _spec(spec)
    cols = {}
    for n in windows:
        cols[f"mean_ret_{n}"] = rolling_mean(ret, w, n)
        cols[f"vol_ret_{n}"] = rolling_std(ret, w, n)
    return df.withColumns(cols)


def realized_volatility(
    df: DataFrame, windows=STAT_WINDOWS, ret: str = "logret_1", spec=None, extra_min5: bool = True
) -> DataFrame:
    """``rv_w``: annualised sample std of one-day log returns; ``rv20_min5`` needs only 5 values."""
    w = _spec(spec)
    cols = {f"rv_{n}": rolling_std(ret, w, n) * F.lit(ANNUALISATION) for n in windows}
    if extra_min5:
        cols["rv20_min5"] = rolling_std(ret, w, 20, min_periods=5) * F.lit(ANNUALISATION)
    return df.withColumns(cols)


def average_true_range(df: DataFrame, windows=RANGE_WINDOWS, spec=None) -> DataFrame:
    """Simple (not Wilder) trailing means of ``tr``."""
    w = _spec(spec)
    return df.withColumns({f"atr_{n}": rolling_mean("tr", w, n) for n in windows})


def range_stats(df: DataFrame, windows=RANGE_WINDOWS, spec=None) -> DataFrame:
    w = _spec(spec)
    cols = {}
    for n in windows:
        cols[f"hl_mean_{n}"] = rolling_mean("hl_range", w, n)
        cols[f"hl_std_{n}"] = rolling_std("hl_range", w, n)
    return df.withColumns(cols)


def volume_sma(df: DataFrame, windows=VOLUME_WINDOWS, spec=None) -> DataFrame:
    w = _spec(spec)
    return df.withColumns({f"vol_sma_{n}": rolling_mean("volume", w, n) for n in windows})


def volume_zscores(df: DataFrame, windows=VOLUME_WINDOWS, spec=None) -> DataFrame:
    w = _spec(spec)
    cols = {}
    for n in windows:
        cols[f"vol_z_{n}"] = rolling_zscore("volume", w, n)
    for n in windows:
        cols[f"dvol_z_{n}"] = rolling_zscore("dollar_vol", w, n)
    return df.withColumns(cols)


def price_zscores(df: DataFrame, windows=ZSCORE_WINDOWS, price: str = "adj_close", spec=None) -> DataFrame:
    w = _spec(spec)
    cols = {f"px_z_{n}": rolling_zscore(price, w, n) for n in windows}
    cols.update({f"ret_z_{n}": rolling_zscore("ret_1", w, n) for n in windows})
    return df.withColumns(cols)


def bollinger_bands(df: DataFrame, window: int = BAND_WINDOW, width: float = 2.0, price: str = "adj_close", spec=None) -> DataFrame:
    w = _spec(spec)
    df = df.withColumns({"bb_mid": rolling_mean(price, w, window), "_bb_s": rolling_std(price, w, window)})
    up = F.col("bb_mid") + F.lit(width) * F.col("_bb_s")
    dn = F.col("bb_mid") - F.lit(width) * F.col("_bb_s")
    df = df.withColumns({"bb_up": up, "bb_dn": dn})
    return df.withColumns(
        {
            "bb_width": ratio(F.col("bb_up") - F.col("bb_dn"), F.col("bb_mid")),
            "bb_pos": ratio(F.col(price) - F.col("bb_dn"), F.col("bb_up") - F.col("bb_dn")),
        }
    ).drop("_bb_s")


def market_beta(df: DataFrame, window: int = 60, ret: str = "ret_1", market: str = "market_ret", spec=None) -> DataFrame:
    """Rolling ``beta = cov(r, m) / var(m)``, ``alpha = r - beta * m`` and Pearson ``corr``.

    Only complete ``(r, m)`` pairs enter the statistics, and all ``window``
    rows of the frame must be complete pairs.
    """
    frame = trailing(_spec(spec), window)
    both = F.col(ret).isNotNull() & F.col(market).isNotNull()
    r, m = F.when(both, F.col(ret)), F.when(both, F.col(market))
    df = df.withColumns(
        {"_pairs": F.count(F.when(both, F.lit(1))).over(frame), "_cov": F.covar_samp(r, m).over(frame),
         "_var_r": F.var_samp(r).over(frame), "_var_m": F.var_samp(m).over(frame)}
    )
    full = F.col("_pairs") == window
    df = df.withColumns(
        {f"beta_{window}": F.when(full, F.try_divide("_cov", "_var_m")),
         f"corr_{window}": F.when(full, F.try_divide("_cov", F.sqrt("_var_r") * F.sqrt("_var_m")))}
    ).drop("_pairs", "_cov", "_var_r", "_var_m")
    return df.withColumn(f"alpha_{window}", F.col(ret) - F.col(f"beta_{window}") * F.col(market))


# ---------------------------------------------------------------- model features


def price_to_average(df: DataFrame, price: str = "close", average: str = "rolling_mean_20") -> DataFrame:
    """``price / average - 1``; by default the raw close over the adjusted 20-row mean."""
    return df.withColumn("price_to_ma20", change(price, average))


def relative_volume(df: DataFrame, window: int = 20, spec=None) -> DataFrame:
    """Volume over its trailing mean (one value suffices), clipped to [0, 10]."""
    w = _spec(spec)
    mean = F.avg("volume").over(trailing(w, window))
    return df.withColumn("vol_norm", clip(ratio(F.col("volume"), mean), 0.0, 10.0))


# ---------------------------------------------------------------- recursive (exponential) averages


def _recursive_kernel(price, volume, vol_spans, rsi_periods, macd_spans, order):
    # The kernel refers only to NumPy and pandas, so executors need nothing from this package.
    def _ewm(values: pd.Series, alpha: float) -> pd.Series:
        # adjust=False with absolute-position weights: a value arriving g rows after the
        # previous one gives y = (q*y + a*x) / (q + a), q = (1-a)^g; NULL rows repeat y.
        return values.ewm(alpha=alpha, adjust=False, ignore_na=False).mean()

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        new = {}
        if vol_spans:
            v = pdf[volume].astype("float64")
            for s in vol_spans:
                new[f"vol_ema_{s}"] = _ewm(v, 2.0 / (s + 1.0))
        if rsi_periods:
            d = pdf[price].astype("float64").diff()
            gain, loss = d.clip(lower=0), (-d).clip(lower=0)
            for p in rsi_periods:
                g, lo = _ewm(gain, 1.0 / p), _ewm(loss, 1.0 / p)
                rs = g / lo.where(lo != 0)
                new[f"rsi_{p}"] = 100.0 - 100.0 / (1.0 + rs)
        if macd_spans:
            fast, slow, sig = macd_spans
            p = pdf[price].astype("float64")
            line = _ewm(p, 2.0 / (fast + 1.0)) - _ewm(p, 2.0 / (slow + 1.0))
            signal = _ewm(line, 2.0 / (sig + 1.0))
            new["macd"], new["macd_signal"], new["macd_hist"] = line, signal, line - signal
        out = pd.concat([pdf, pd.DataFrame(new)], axis=1)
        return out.replace([np.inf, -np.inf], np.nan)

    return kernel


def recursive_indicators(
    df: DataFrame,
    vol_spans=VOLUME_WINDOWS,
    rsi_periods=RSI_PERIODS,
    macd_spans=(12, 26, 9),
    price: str = "adj_close",
    volume: str = "volume",
    key: str = "ticker",
    order: str = "date",
) -> DataFrame:
    """Exponential volume averages, RSI and MACD in one grouped pass per ticker.

    These recursions have no window-function form, so each ticker's rows go
    through one vectorised pandas call.  A group is one ticker's history, so
    its size is bounded by the calendar, not by the table.  All input columns
    pass through, so no join back is needed; project first to keep the Arrow
    transfer narrow.
    """
    fields = []
    fields += [f"vol_ema_{s}" for s in (vol_spans or ())]
    fields += [f"rsi_{p}" for p in (rsi_periods or ())]
    fields += ["macd", "macd_signal", "macd_hist"] if macd_spans else []
    schema = T.StructType(list(df.schema.fields) + [T.StructField(f, T.DoubleType(), True) for f in fields])
    kernel = _recursive_kernel(price, volume, vol_spans, rsi_periods, macd_spans, order)
    return df.groupBy(key).applyInPandas(kernel, schema=schema)


# ---------------------------------------------------------------- sequences


def sequence_windows(
    df: DataFrame,
    features: list[str],
    length: int = 32,
    target: str = "target",
    spec=None,
) -> DataFrame:
    """Stride-one windows of ``length`` feature rows per ticker, oldest first, as float.

    Rows with a NULL feature are removed first, so a window may span gaps.
    Each window is keyed and labelled by its last row.
    """
    complete = df.where(_all_present(features))
    w = _spec(spec)
    vec = F.array(*[F.col(f).cast("float") for f in features])
    frame = trailing(w, length)
    out = complete.select(
        "date",
        "ticker",
        F.collect_list(vec).over(frame).alias("x"),
        F.col(target).cast("float").alias("y"),
    )
    return out.where(F.size("x") == length)


def _all_present(cols: list[str]):
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- the indicator table

ONE_DAY = ["ret_1", "logret_1", "hl_range", "oc_gap", "co_move", "vol_chg", "dollar_vol"]
MULTI_HORIZON = (
    [f"ret_{h}" for h in RETURN_HORIZONS[1:]]
    + [f"logret_{h}" for h in RETURN_HORIZONS[1:]]
    + [f"mom_{h}" for h in RETURN_HORIZONS[1:]]
)
VOLATILITY = (
    [c for n in STAT_WINDOWS for c in (f"mean_ret_{n}", f"vol_ret_{n}")] + [f"rv_{n}" for n in STAT_WINDOWS]
)
RANGE = ["tr"] + [f"atr_{n}" for n in RANGE_WINDOWS] + [c for n in RANGE_WINDOWS for c in (f"hl_mean_{n}", f"hl_std_{n}")]
VOLUME = (
    [c for n in VOLUME_WINDOWS for c in (f"vol_sma_{n}", f"vol_ema_{n}")]
    + [f"vol_z_{n}" for n in VOLUME_WINDOWS]
    + [f"dvol_z_{n}" for n in VOLUME_WINDOWS]
)
ZSCORES = [f"px_z_{n}" for n in ZSCORE_WINDOWS] + [f"ret_z_{n}" for n in ZSCORE_WINDOWS]
OSCILLATORS = [f"rsi_{p}" for p in RSI_PERIODS] + ["macd", "macd_signal", "macd_hist"]
BANDS = ["bb_mid", "bb_up", "bb_dn", "bb_width", "bb_pos"]
INDICATORS = ONE_DAY + MULTI_HORIZON + VOLATILITY + RANGE + VOLUME + ZSCORES + OSCILLATORS + BANDS
MARKET_BLOCK = ["market_ret", "beta_60", "alpha_60", "corr_60"]


def indicator_table(bars: DataFrame, market: DataFrame | None = None) -> DataFrame:
    """The 95 indicators per ticker and day, or 99 with a ``(date, market_ret)`` table.

    ``bars`` must already hold clean prices (non-finite as NULL).
    """
    w = series()
    df = bars.select(*[c for c in ("date", "ticker", "open", "high", "low", "close", "adj_close", "volume")])
    if market is not None:
        df = df.join(market.select("date", "market_ret"), "date", "left")
    # The pandas pass goes first, while rows are narrow: its exchange on ticker is the only one, and
    # the window layers below reuse it (they add a sort, not a shuffle).
    df = recursive_indicators(df)
    # Two layers of window columns, which all indicators below read.
    shared = SharedWindow(w)
    df = shared.add(df, lags={"adj_close": RETURN_HORIZONS, "close": [1], "volume": [1]})
    df = simple_returns(df, spec=shared)
    df = log_returns(df, spec=shared)
    df = df.withColumns({f"mom_{h}": F.col(f"ret_{h}") for h in RETURN_HORIZONS[1:]})
    df = bar_shape(df, spec=shared)
    df = volume_change(df, spec=shared)
    df = true_range(df, spec=shared)
    df = shared.add(df, stats={
        "ret_1": STAT_WINDOWS + ZSCORE_WINDOWS, "logret_1": STAT_WINDOWS, "tr": RANGE_WINDOWS, "hl_range": RANGE_WINDOWS,
        "volume": VOLUME_WINDOWS, "dollar_vol": VOLUME_WINDOWS, "adj_close": (*ZSCORE_WINDOWS, BAND_WINDOW),
    })
    df = rolling_return_stats(df, spec=shared)
    df = realized_volatility(df, spec=shared, extra_min5=False)
    df = average_true_range(df, spec=shared)
    df = range_stats(df, spec=shared)
    df = volume_sma(df, spec=shared)
    df = volume_zscores(df, spec=shared)
    df = price_zscores(df, spec=shared)
    df = bollinger_bands(df, spec=shared)
    if market is not None:
        df = market_beta(df, spec=w)
    extra = MARKET_BLOCK if market is not None else []
    return df.select("date", "ticker", *INDICATORS, *extra)
