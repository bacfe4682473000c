"""Model frames, splits and folds for next-day direction models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.quantiles import column_quantiles, exact_quantiles
from marketpanel.functions.windows import series
from marketpanel.operators import indicators as ind
from marketpanel.operators.panel import encode_category, impute_median

CUTOFF = "2023-01-01"

STANDARD_FEATURES = [
    "lag_return_1", "lag_return_2", "lag_return_5", "rolling_std_20", "price_to_ma20", "hl_range",
    "oc_gap", "vol_norm", "vix", "yield_spread", "regime_gmm", "sentiment_mean", "sentiment_ratio",
    "has_news", "log_marketcap", "revenuegrowth", "weight", "sector_encoded",
]
EXTENDED_FEATURES = STANDARD_FEATURES + ["cum_return_5", "cum_return_10", "rv_20", "log_news_count"]


def basic_features(bars: DataFrame) -> DataFrame:
    """Per-ticker model features: padded returns, lags, 20-row statistics, bar shape, volume."""
    w = series()
    df = ind.padded_returns(bars, spec=w)
    df = ind.rolling_price_stats(df, spec=w)
    df = ind.bar_shape(df, spec=w)
    df = ind.relative_volume(df, spec=w)
    df = ind.lagged_returns(df, spec=w)
    df = ind.price_to_average(df)
    df = ind.direction_label(df, spec=w)
    return df


def time_split(df: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``split`` = ``train`` before the cutoff date, else ``test``."""
    return df.withColumn(
        "split", F.when(F.col("date") < F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("test"))
    )


def date_quantile(df: DataFrame, q: float) -> F.Column:
    """Row-weighted ``q`` quantile of ``date``, interpolated then truncated to a whole day."""
    v = exact_quantiles(df.select(F.unix_date("date").cast("double").alias("v")), [q])[0]
    if v is None:
        return F.lit(None).cast("date")
    return F.date_from_unix_date(F.lit(int(math.floor(v))))


def validation_tail(train: DataFrame, q: float = 0.9) -> DataFrame:
    """``part`` = ``validate`` on or after the row-weighted ``q`` date quantile, else ``fit``."""
    cut = date_quantile(train, q)
    out = train.withColumn("cut", cut)
    return out.withColumn("part", F.when(F.col("date") >= F.col("cut"), F.lit("validate")).otherwise(F.lit("fit")))


def expanding_folds(df: DataFrame, k: int = 5) -> DataFrame:
    """``k`` expanding time folds over the distinct dates of ``df``.

    Dates are counted once per date (a calendar-sized table), ranked, and
    each fold's bounds and row counts come from one conditional aggregate.
    """
    per_date = df.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    ranked = per_date.withColumn("rk", F.row_number().over(Window.orderBy("date")))
    n = per_date.count()
    b = n // (k + 1)
    aggs, folds = [], []
    rk = F.col("rk")
    for i in range(1, k + 1):
        t_end = n - (k - i + 1) * b
        v_end = n - (k - i) * b
        tr, va = rk <= t_end, (rk > t_end) & (rk <= v_end)
        aggs += [
            F.min(F.when(tr, F.col("date"))).alias(f"ts{i}"), F.max(F.when(tr, F.col("date"))).alias(f"te{i}"),
            F.min(F.when(va, F.col("date"))).alias(f"vs{i}"), F.max(F.when(va, F.col("date"))).alias(f"ve{i}"),
            F.coalesce(F.sum(F.when(tr, F.col("rows"))), F.lit(0)).cast("long").alias(f"tr{i}"),
            F.coalesce(F.sum(F.when(va, F.col("rows"))), F.lit(0)).cast("long").alias(f"vr{i}"),
        ]
        folds.append(
            F.struct(
                F.lit(i).alias("fold"), F.col(f"ts{i}").alias("train_start"), F.col(f"te{i}").alias("train_end"),
                F.col(f"vs{i}").alias("valid_start"), F.col(f"ve{i}").alias("valid_end"),
                F.col(f"tr{i}").alias("train_rows"), F.col(f"vr{i}").alias("valid_rows"),
            )
        )
    return ranked.agg(*aggs).select(F.inline(F.array(*folds)))


def fold_assignments(df: DataFrame, k: int = 5) -> DataFrame:
    """Per distinct date: its rank among the dates, for building expanding folds on the rows."""
    per_date = df.select("date").distinct()
    return per_date.withColumn("date_rank", F.row_number().over(Window.orderBy("date")))


def standardize(df: DataFrame, cols: list[str], fit_rows: F.Column) -> DataFrame:
    """Z-score with the mean and population std of the rows selected by ``fit_rows``.

    The statistics are one aggregate row; a zero std divides by 1.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(F.when(fit_rows, F.col(c))).alias(f"m_{c}"), F.stddev_pop(F.when(fit_rows, F.col(c))).alias(f"s_{c}")]
    stats = df.agg(*aggs).first()
    out = {}
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        m = 0.0 if m is None else m
        s = 1.0 if not s else s
        out[c] = (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def sample_rows(df: DataFrame, n: int, seed: int = 42, keys=("date", "ticker")) -> DataFrame:
    """Up to ``n`` rows without replacement, chosen by a seeded hash of the keys.

    A distributed top-n on the hash: each partition keeps its ``n`` best rows,
    so the merge never sees more than ``n`` rows per partition.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")


def model_frame(panel: DataFrame, fit_before: str | None = None) -> DataFrame:
    """The 18-feature complete-case frame with ``target``.

    ``panel`` holds bars plus company, regime and (optionally) sentiment
    columns.  VIX, spread and regime are filled with medians over all panel
    rows (or over rows before ``fit_before``), sentiment, growth and weight
    with 0, and sector with ``Unknown`` before it is encoded.
    """
    df = basic_features(panel)
    for c, dtype in (("sentiment_mean", "double"), ("sentiment_ratio", "double"), ("has_news", "int"), ("news_count", "long")):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(dtype))
    df = df.withColumn("regime_gmm", F.col("regime_gmm").cast("double"))
    if fit_before:
        src = df.where(F.col("date") < F.lit(fit_before).cast("date"))
        medians = column_quantiles(src, ["vix", "yield_spread", "regime_gmm"], [0.5], cache=True)
        df = df.withColumns({c: F.coalesce(F.col(c), F.lit(m[0]).cast("double")) for c, m in medians.items()})
    else:
        df = impute_median(df, ["vix", "yield_spread", "regime_gmm"])
    df = df.withColumns(
        {
            "sentiment_mean": F.coalesce(F.col("sentiment_mean"), F.lit(0.0)),
            "sentiment_ratio": F.coalesce(F.col("sentiment_ratio"), F.lit(0.0)),
            "has_news": F.coalesce(F.col("has_news"), F.lit(0)).cast("double"),
            "revenuegrowth": F.coalesce(F.col("revenuegrowth"), F.lit(0.0)),
            "weight": F.coalesce(F.col("weight"), F.lit(0.0)),
            "sector": F.coalesce(F.col("sector"), F.lit("Unknown")),
            "log_marketcap": F.coalesce(F.col("log_marketcap"), F.lit(0.0)),
        }
    )
    df = encode_category(df, "sector", "sector_encoded").withColumn(
        "sector_encoded", F.col("sector_encoded").cast("double")
    )
    keep = ["date", "ticker", "sector", "daily_return", "next_return", "target", *STANDARD_FEATURES]
    return df.select(*keep).na.drop(subset=STANDARD_FEATURES + ["target"])


def extended_model_frame(panel: DataFrame) -> DataFrame:
    """The 22-feature frame: NULLs kept but for a missing market cap (0), only the first two lags required."""
    w = series()
    df = basic_features(panel)
    df = ind.log_returns(df, horizons=(1,), spec=w)
    df = ind.realized_volatility(df, windows=(), spec=w, extra_min5=True).withColumnRenamed("rv20_min5", "rv_20")
    for c, dtype in (("sentiment_mean", "double"), ("sentiment_ratio", "double"), ("has_news", "int"), ("news_count", "long")):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(dtype))
    df = df.withColumns(
        {
            "log_news_count": F.log1p(F.coalesce(F.col("news_count"), F.lit(0)).cast("double")),
            "has_news": F.coalesce(F.col("has_news"), F.lit(0)).cast("double"),
            "regime_gmm": F.col("regime_gmm").cast("double"),
            "log_marketcap": F.coalesce(F.col("log_marketcap"), F.lit(0.0)),
        }
    )
    df = encode_category(df, "sector", "sector_encoded").withColumn(
        "sector_encoded", F.col("sector_encoded").cast("double")
    )
    keep = ["date", "ticker", "sector", "daily_return", "next_return", "target", *EXTENDED_FEATURES]
    return df.select(*keep).na.drop(subset=["lag_return_1", "lag_return_2"])
