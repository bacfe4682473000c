"""Build the daily panel: calendar grid, dimensions and the joins that widen it.

The panel is a long ``(date, ticker)`` table.  Dimension tables -- companies
(one row per symbol), the index and macro regimes (one row per date), sector
codes -- are small and joined by broadcast after a size check; the bar-sized
inputs (bars, second-venue quotes, daily sentiment) are joined by shuffle on
``(date, ticker)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import blank_to, change, finite, positive_log, vendor_symbol
from marketpanel.functions.joins import broadcast_if_small, scalar_row
from marketpanel.functions.quantiles import column_quantiles
from marketpanel.functions.windows import carried_forward, rolling_mean, rolling_std, series
from marketpanel.operators.prepare import PRICE_COLUMNS, null_non_finite

PANEL_START = "2016-02-10"
PANEL_END = "2026-02-09"

# Tasks among which the tickers are dealt to generate the calendar grid.
GRID_PARTITIONS = 64

COMPANY_COLUMNS = [
    "exchange", "shortname", "longname", "sector", "industry", "city", "state", "country",
    "longbusinesssummary", "currentprice", "marketcap", "ebitda", "revenuegrowth",
    "fulltimeemployees", "weight",
]


# ---------------------------------------------------------------- calendar


def session_dates(sessions: DataFrame, start: str = PANEL_START, end: str = PANEL_END) -> DataFrame:
    """Trading session dates within ``[start, end]``, one row per date."""
    d = F.col("session_date")
    return sessions.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date"))).select(
        d.alias("date")
    )


def universe(constituents: DataFrame) -> DataFrame:
    """Member tickers in vendor form (``BRK.B`` -> ``BRK-B``)."""
    return constituents.select(vendor_symbol("symbol").alias("ticker")).distinct()


def calendar_grid(tickers: DataFrame, dates: DataFrame, start: str, end: str) -> DataFrame:
    """Every ``(date, ticker)`` of ``dates x tickers``.

    Each ticker generates its calendar days from a ``sequence`` in its own
    partition and an equi-join to the session calendar keeps trading days, so
    the grid is built without a cartesian product and without moving the
    universe through one task.
    """
    # The few tickers may sit in one partition, which would then make the whole grid.
    days = tickers.repartition(GRID_PARTITIONS, "ticker").select(
        "ticker",
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"),
    )
    return days.join(broadcast_if_small(dates), "date", "inner")


def densify_calendar(
    bars: DataFrame,
    sessions: DataFrame,
    constituents: DataFrame,
    start: str = PANEL_START,
    end: str = PANEL_END,
) -> DataFrame:
    """Bars laid onto sessions x members; absent bars are NULL rows, off-grid bars are dropped.

    This is the left join of the grid with the bars, planned so that the
    bar-sized data moves once: bars are kept on the grid by semi-joins with
    the two small dimensions (members and sessions, broadcast after a size
    check), unioned with an empty row per grid cell, and hashed by ticker.
    An empty row survives only where its cell has no bar.  The result is
    hash-partitioned by ticker, so the per-ticker windows that follow add no
    exchange; an equi-join on ``(date, ticker)`` would shuffle by both keys
    and the windows would shuffle again by ticker.
    """
    members = universe(constituents)
    dates = session_dates(sessions, start, end).distinct()
    values = null_non_finite(bars.select("date", "ticker", *PRICE_COLUMNS))
    on_grid = values.join(broadcast_if_small(members), "ticker", "left_semi").join(
        broadcast_if_small(dates), "date", "left_semi"
    )
    empty = calendar_grid(members, dates, start, end).select(
        "date", "ticker", *[F.lit(None).cast("double").alias(c) for c in PRICE_COLUMNS]
    )
    cells = on_grid.withColumn("_bar", F.lit(1)).unionByName(empty.withColumn("_bar", F.lit(0))).repartition("ticker")
    cells = cells.withColumn("_bars", F.max("_bar").over(Window.partitionBy("ticker", "date")))
    return cells.where((F.col("_bar") == 1) | (F.col("_bars") == 0)).select("date", "ticker", *PRICE_COLUMNS)


def bar_gaps(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each ticker's runs of sessions without a bar, between its first and its last one.

    Sessions are numbered and know their neighbours' dates, so a jump in the numbers of a
    ticker's successive bars is a run: no grid is built, and only bars are shuffled.
    """
    order = Window.orderBy("date")
    dates = sessions.select(F.col("session_date").alias("date")).distinct()
    numbered = dates.select("date", F.row_number().over(order).alias("n"), F.lag("date").over(order).alias("day_before"),
                            F.lead("date").over(order).alias("day_after"))
    held = bars.select("date", "ticker").join(broadcast_if_small(numbered), "date")
    w = series()
    runs = held.select(
        "ticker", F.lag("day_after").over(w).alias("first_missing"), F.col("day_before").alias("last_missing"),
        (F.col("n") - F.lag("n").over(w) - 1).cast("long").alias("missing"),
    )
    return runs.where("missing > 0")


def survivorship_bias(returns: DataFrame, constituents: DataFrame) -> DataFrame:
    """Per year: rows, mean return and share of rising days of today's members, overall and since they joined.

    ``returns`` has ``date, ticker, daily_return``.  Members without a joining date are left out.
    """
    members = constituents.where(F.col("date_added").isNotNull()).select(vendor_symbol("symbol").alias("ticker"), "date_added")
    held = returns.where(F.col("daily_return").isNotNull()).join(broadcast_if_small(members), "ticker")
    since = F.col("date") >= F.col("date_added")
    up = (F.col("daily_return") > 0).cast("int")
    return held.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("all_rows"), F.count_if(since).alias("joined_rows"),
        F.avg("daily_return").alias("all_return"), F.avg(F.when(since, F.col("daily_return"))).alias("joined_return"),
        F.avg(up).alias("all_up"), F.avg(F.when(since, up)).alias("joined_up"),
    )


def base_panel(grid: DataFrame, window: int = 20) -> DataFrame:
    """The 12-column base panel: grid bars, padded returns and 20-row price statistics."""
    w = series()
    df = grid.withColumn("_f", carried_forward("adj_close", w))
    prev = F.lag("_f", 1).over(w)
    df = df.withColumns(
        {
            "daily_return": change("_f", prev),
            "log_return": positive_log(F.try_divide(F.col("_f"), prev)),
            f"rolling_mean_{window}": rolling_mean("adj_close", w, window),
            f"rolling_std_{window}": rolling_std("adj_close", w, window),
        }
    )
    return df.drop("_f")


def index_returns(index: DataFrame) -> DataFrame:
    """One-day index return over the index's own dates, missing levels carried forward."""
    w = Window.orderBy("date")
    lv = index.select("date", finite("level").alias("level"))
    lv = lv.withColumn("_l", F.last("level", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return lv.select("date", change("_l", F.lag("_l", 1).over(w)).alias("market_ret"))


def market_return(
    index: DataFrame, sessions: DataFrame, start: str = PANEL_START, end: str = PANEL_END
) -> DataFrame:
    """One-day market return per session, the level carried forward over gaps.

    The table has one row per session date, so its size is fixed by the
    calendar; its one un-partitioned window (the carry-forward) runs over a
    few thousand rows whatever the size of the bar table.
    """
    dates = session_dates(sessions, start, end)
    levels = index.select("date", finite("level").alias("level"))
    cal = dates.join(broadcast_if_small(levels), "date", "left")
    w = Window.orderBy("date")
    cal = cal.withColumn("_l", F.last("level", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return cal.select("date", change("_l", F.lag("_l", 1).over(w)).alias("market_ret"))


# ---------------------------------------------------------------- dimensions


def latest_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """The row with the largest ``order`` per ``key``, whatever its other values.

    ``max_by`` over a struct keeps the whole row; unlike ``dropDuplicates``
    or ``first`` the choice is deterministic.
    """
    row = F.max_by(F.struct(*cols, F.col(order).alias("_o")), F.col(order))
    return df.groupBy(key).agg(row.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols], F.col(f"_r._o").alias(order))


def company_snapshot(profiles: DataFrame) -> DataFrame:
    """One row per symbol: the latest profile snapshot, columns as delivered."""
    return latest_per_key(profiles, "symbol", "as_of", COMPANY_COLUMNS)


def company_dimension(profiles: DataFrame) -> DataFrame:
    """Latest snapshot per symbol, with ``log_marketcap`` and a blank sector as ``Unknown``."""
    snap = company_snapshot(profiles)
    return snap.withColumns(
        {
            "sector": blank_to("sector", "Unknown"),
            "log_marketcap": F.log1p(F.coalesce(F.col("marketcap"), F.lit(0.0))),
        }
    )


def encode_category(df: DataFrame, col: str, code_col: str | None = None) -> DataFrame:
    """Alphabetical (binary order) integer codes of the distinct non-NULL values; NULL is -1."""
    code_col = code_col or f"{col}_code"
    codes = (
        df.select(col).where(F.col(col).isNotNull()).distinct()
        .withColumn(code_col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))
    )
    out = df.join(broadcast_if_small(codes), col, "left")
    return out.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(-1)))


def join_company(panel: DataFrame, companies: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Left join of company attributes on ``ticker = symbol``; no profile gives ``Unknown`` sector."""
    cols = cols or [c for c in companies.columns if c not in ("symbol", "as_of")]
    dim = companies.select(F.col("symbol").alias("ticker"), *cols)
    out = panel.join(broadcast_if_small(dim), "ticker", "left")
    if "sector" in cols:
        out = out.withColumn("sector", F.coalesce(F.col("sector"), F.lit("Unknown")))
    return out


def join_index(panel: DataFrame, index: DataFrame) -> DataFrame:
    """Left join of the index level on date; absent dates stay NULL (no filling)."""
    dim = index.select("date", F.col("level").alias("index_level"))
    return panel.join(broadcast_if_small(dim), "date", "left")


def join_regimes(panel: DataFrame, macro: DataFrame, how: str = "left") -> DataFrame:
    """VIX, yield spread and regime of the bar's date."""
    dim = macro.select("date", "vix", "yield_spread", "regime_gmm", "regime_label")
    return panel.join(broadcast_if_small(dim), "date", how)


def restrict_to_span(df: DataFrame, other: DataFrame, col: str = "date") -> DataFrame:
    """Rows dated within ``other``'s first and last date, both inclusive.

    The bounds are one aggregate row; as literals they become a pushed-down
    range filter on the scan.
    """
    row = scalar_row(other.agg(F.min(col).alias("lo"), F.max(col).alias("hi")))
    if row["lo"] is None:
        return df.where(F.lit(False))
    return df.where(F.col(col).between(F.lit(row["lo"]), F.lit(row["hi"])))


def impute_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULLs with the exact median of each column over all rows of ``df``.

    The medians are computed before any train/test split, over rows (not
    distinct dates); filled columns become double.
    """
    medians = column_quantiles(df, cols, [0.5], cache=True)
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c][0]).cast("double")) for c in cols}
    )


def impute_constant(df: DataFrame, values: dict) -> DataFrame:
    """Fill NULLs with fixed values (0 for sentiment, growth and weight; ``Unknown`` for sector)."""
    return df.na.fill(values)


# ---------------------------------------------------------------- second venue


def _venue_side(venue: DataFrame, feed: str, suffix: str) -> DataFrame:
    return venue.where(F.col("feed") == feed).select(
        "date", "ticker", *[F.col(c).alias(f"{c}{suffix}") for c in ("open", "high", "low", "close")]
    )


def outer_join_venues(venue: DataFrame, left: str = "primary", right: str = "alt") -> DataFrame:
    """Two feeds side by side, full outer on ``(date, ticker)``; repeated keys multiply."""
    a = _venue_side(venue, left, f"_{left}")
    b = _venue_side(venue, right, f"_{right}")
    return a.join(b, ["date", "ticker"], "full")


def join_venue_prices(panel: DataFrame, venue: DataFrame, feed: str = "primary", suffix: str = "_nr") -> DataFrame:
    """Left join of one feed's four prices; a restated or resent quote yields an extra row."""
    return panel.join(_venue_side(venue, feed, suffix), ["date", "ticker"], "left")


# ---------------------------------------------------------------- symbols


def map_symbols(stocks: DataFrame, constituents: DataFrame, col: str = "stock") -> DataFrame:
    """Map free-form symbols to vendor form and to the member list, passing unknowns through."""
    members = constituents.groupBy(vendor_symbol("symbol").alias("vendor_symbol")).agg(
        F.min("symbol").alias("member_symbol")
    )
    distinct = stocks.select(col).where(F.col(col).isNotNull()).distinct()
    out = distinct.withColumn("vendor_symbol", vendor_symbol(col)).join(
        broadcast_if_small(members), "vendor_symbol", "left"
    )
    return out.select(
        col,
        "vendor_symbol",
        F.col("member_symbol").isNotNull().alias("member"),
        F.coalesce(F.col("member_symbol"), F.col(col)).alias("member_symbol"),
    )


def to_date(value: str) -> dt.date:
    return dt.date.fromisoformat(value)
