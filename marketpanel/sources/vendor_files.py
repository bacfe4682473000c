"""Vendor CSV files of daily bars, whatever their layout, as one long table.

Vendors send the same data in two layouts: long files have a ticker column, wide ones a column
``TICKER|Field`` for each ticker and field.  Column order and spelling differ from file to file.
So each file's header is turned into the positions of every ticker's fields, and its lines are
read through these positions.  Files of all layouts go through one pass, each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.columns import finite
from marketpanel.operators.prepare import BAR_COLUMNS, PRICE_COLUMNS

# What a number looks like; the cast alone would also take Java forms such as 1d or 0x1p3.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DAY = r"^\d{4}-\d{2}-\d{2}$"


def read_csv_dir(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The files of ``folder`` as rows ``file_id, file_name, received, content``.

    A file is one value, so it must be far below 2 GB.  ``received`` is when it was last changed.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    return files.select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received"), F.col("value").alias("content"),
    )


def coerce_numeric(text: Column) -> Column:
    """The finite number that a text holds, else NULL."""
    return finite(F.when(text.rlike(NUMBER), text.try_cast("double")))


def field_name(name: Column) -> Column:
    """A header name without white space and underscores, in lower case."""
    return F.lower(F.regexp_replace(name, r"[\s_]+", ""))


def _header_names(header: Column) -> Column:
    """Comparable names of all columns; the ticker of a wide column stays as written."""
    wide = lambda c: F.concat(F.substring_index(c, "|", 1), F.lit("|"), field_name(F.substring_index(c, "|", -1)))
    return F.transform(F.split(header, ","), lambda c: F.when(F.contains(c, F.lit("|")), wide(c)).otherwise(field_name(c)))


def normalize_bars(files: DataFrame) -> DataFrame:
    """``file_id, received, line, date, ticker`` and the six value columns of every file's bars.

    Fields that a file lacks, and values that are no finite numbers, are NULL.  Lines without a
    real date give no row, nor do tickers of a wide file without any value on that line.  A file
    without a date column raises an error, even if it has no lines; one with neither a ticker
    column nor wide ones gives no row.  ``line`` counts from the header, 1.
    """
    lines = F.split(F.coalesce("content", F.lit("")), r"\r?\n")
    named = files.select("file_id", "file_name", "received", lines.alias("lines")).withColumn("names", _header_names(F.get("lines", F.lit(0))))
    where = lambda name: F.array_position("names", name).cast("int") - 1
    tickers = F.array_distinct(F.transform(F.filter("names", lambda n: F.contains(n, F.lit("|"))), lambda n: F.substring_index(n, "|", 1)))
    at = named.withColumns({"date_at": where(F.lit("date")), "ticker_at": where(F.lit("ticker"))})
    # Long files have one set of positions, wide ones a set per ticker.
    owner = F.when(F.col("ticker_at") >= 0, F.array(F.lit(None).cast("string"))).otherwise(tickers)
    position = lambda t, f: where(F.concat(F.coalesce(F.concat(t, F.lit("|")), F.lit("")), F.lit(f.replace("_", ""))))
    slots = F.transform(owner, lambda t: F.struct(t.alias("ticker"), *[position(t, f).alias(f) for f in PRICE_COLUMNS]))
    refuse = F.raise_error(F.concat(F.lit("vendor file without a date column: "), F.coalesce("file_name", F.col("file_id").cast("string"))))
    rows = at.withColumn("slots", F.when(F.col("date_at") >= 0, slots).otherwise(refuse)).select(
        "file_id", "received", "date_at", "ticker_at", "slots", F.posexplode("lines").alias("line", "text"))
    rows = rows.where("line > 0").withColumn("cells", F.split("text", ","))
    day = F.get("cells", "date_at")
    rows = rows.withColumn("date", F.when(day.rlike(DAY), day.try_cast("date"))).where("date is not null")
    rows = rows.select("file_id", "received", (F.col("line") + 1).alias("line"), "date", "ticker_at", "cells", F.inline("slots"))
    rows = rows.select(
        "file_id", "received", "line", "date", "ticker_at",
        F.when(F.col("ticker_at") >= 0, F.get("cells", "ticker_at")).otherwise(F.col("ticker")).alias("ticker"),
        *[coerce_numeric(F.get("cells", f)).alias(f) for f in PRICE_COLUMNS],
    )
    return rows.where((F.col("ticker_at") >= 0) | F.coalesce(*PRICE_COLUMNS).isNotNull()).drop("ticker_at")


def merge_deliveries(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored bars brought up to date with rows of ``normalize_bars``, one row per date and ticker.

    Each value is taken by itself: the latest delivered one, else the stored one.  So a restated price
    replaces the old one, and a file without volumes erases none.  The latest is that of the file received
    last, then of the greatest ``file_id``, then of the last line; the order of reading doesn't matter.
    """
    key = ["date", "ticker"]
    ranked = delivered.withColumn("_order", F.struct("received", "file_id", "line"))
    latest = ranked.groupBy(*key).agg(*[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("_order"))).alias(f"new_{f}") for f in PRICE_COLUMNS])
    # Stored rows with the same key are copies of one another.
    kept = stored.select(*key, *[finite(f).alias(f) for f in PRICE_COLUMNS]).groupBy(*key).agg(*[F.max(f).alias(f) for f in PRICE_COLUMNS])
    merged = kept.join(latest, key, "full")
    return merged.select(*key, *[F.coalesce(f"new_{f}", f).alias(f) for f in PRICE_COLUMNS]).select(BAR_COLUMNS)
