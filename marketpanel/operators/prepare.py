"""Bar clean-up and reshaping: required columns, finite values, wide layout, date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import finite

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
BAR_COLUMNS = ["date", "ticker", *PRICE_COLUMNS]


class MissingColumnsError(ValueError):
    """An input lacks columns a job cannot run without."""


def require_columns(df: DataFrame, required: tuple[str, ...] | list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")


def null_non_finite(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN, +inf and -inf become NULL in the given numeric columns; other values stay."""
    cols = [c for c in (cols or PRICE_COLUMNS) if c in df.columns]
    return df.withColumns({c: finite(c) for c in cols})


def clean_bars(bars: DataFrame) -> DataFrame:
    """Bars with the standard columns and non-finite values as NULL."""
    return null_non_finite(bars.select(*BAR_COLUMNS))


def long_to_wide(bars: DataFrame, fields: list[str] = PRICE_COLUMNS) -> DataFrame:
    """The lines of one wide CSV text per year: ``year, line, text, tickers, cells``.

    Line 1 names a column ``ticker|field`` for each of the year's tickers and each field; then comes a
    line per date with a bar, missing and non-finite values being empty.  ``cells`` counts the
    line's values.  A line is as long as the universe is wide, however long the history.
    """
    year = F.year("date").alias("year")
    values = null_non_finite(bars.select("date", "ticker", *fields), fields).dropDuplicates(["date", "ticker"])
    numbers = F.array(*[F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields])
    texts = values.select("date", "ticker", F.array_join(numbers, ",").alias("own"), sum(F.col(f).isNotNull().cast("long") for f in fields).alias("filled"))
    tickers = bars.groupBy(year).agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
    names = F.transform("tickers", lambda t: F.array_join(F.array(*[F.concat(t, F.lit(f"|{f}")) for f in fields]), ","))
    headers = tickers.select("year", F.lit(None).cast("date").alias("date"), F.concat(F.lit("Date,"), F.array_join(names, ",")).alias("text"),
                             F.size("tickers").cast("long").alias("tickers"), F.lit(0).cast("long").alias("cells"))
    grid = bars.select(year, "date").distinct().join(tickers, "year").select("year", "date", F.explode("tickers").alias("ticker"))
    filled = grid.join(texts, ["date", "ticker"], "left").withColumn("own", F.coalesce("own", F.lit("," * (len(fields) - 1))))
    lines = filled.groupBy("year", "date").agg(
        F.array_sort(F.collect_list(F.struct("ticker", "own"))).alias("row"), F.count("*").alias("tickers"), F.coalesce(F.sum("filled"), F.lit(0)).alias("cells"))
    text = F.concat(F.col("date").cast("string"), F.lit(","), F.array_join(F.transform("row", lambda r: r["own"]), ","))
    order = Window.partitionBy("year").orderBy(F.asc_nulls_first("date"))
    return headers.union(lines.select("year", "date", text, "tickers", "cells")).select("year", F.row_number().over(order).alias("line"), "text", "tickers", "cells")


def filter_date_range(df: DataFrame, start: str | None, end: str | None, col: str = "date") -> DataFrame:
    """Rows with ``start <= col <= end``; either bound may be omitted."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return df.where(cond)


def complete_cases(df: DataFrame, cols: list[str], subset: list[str] | None = None) -> DataFrame:
    """Project to ``cols`` and drop rows with a NULL in ``subset`` (default: all of them)."""
    return df.select(*cols).na.drop(subset=subset or cols)
