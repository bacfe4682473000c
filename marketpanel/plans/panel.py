"""Panel-building jobs over a folder of input tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs and returns
a DataFrame; jobs whose product is a stored table write it (Parquet,
overwritten) under the session's output folder and return it read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import panel as pn
from marketpanel.operators.news import SENTIMENT_COLUMNS, join_sentiment
from marketpanel.operators.indicators import padded_returns
from marketpanel.operators.models import persist
from marketpanel.operators.prepare import BAR_COLUMNS, long_to_wide, null_non_finite, require_columns
from marketpanel.plans.inputs import Inputs
from marketpanel.sources import vendor_files
from marketpanel.sources.tables import REQUIRED, latest_version, output_path, write_table, write_version
from marketpanel.plans.sql_fragments import CLEAN_BARS, COMPANY_DIMENSION, LABELLED_BARS

log = logging.getLogger("marketpanel")


def ingest_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read vendor bars with the declared schema, validate, null non-finite values, write.

    Input missing ``date``, ``ticker`` or ``close`` fails before anything is
    written.  The job is idempotent: re-ingesting its own output changes nothing.
    """
    raw = Inputs(spark, data_dir).bars
    require_columns(raw, REQUIRED["bars"])
    report = Observation("bars")
    clean = null_non_finite(raw.select(*BAR_COLUMNS).observe(report, F.count("*").alias("rows"), F.count("close").alias("closes")))
    path = out_dir or output_path(spark, "clean_bars", data_dir)
    stored = write_table(clean, path)
    log.warning("ingested %(rows)d bars, %(closes)d of them with a close", report.get)
    return stored


def load_vendor_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bars of all delivered CSV files, long or wide, stored as one table with their file and line."""
    bars = vendor_files.normalize_bars(Inputs(spark, data_dir).vendor_files).select("file_id", "line", *BAR_COLUMNS)
    return write_version(bars, out_dir or output_path(spark, "vendor_bars", data_dir))


def refresh_bars(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stored bars with the restated, missing and new values of the delivered files.

    ``table`` names a bar table that an earlier refresh wrote: its newest version is brought up to
    date and stored as the next one.  Without it, or before its first version, the bars come from
    ``data_dir``.
    """
    t = Inputs(spark, data_dir)
    stored = latest_version(spark, table) if table else None
    merged = vendor_files.merge_deliveries(t.bars if stored is None else stored, vendor_files.normalize_bars(t.vendor_files))
    return write_version(merged, table or output_path(spark, "refreshed_bars", data_dir))


def export_wide_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the bars as one wide CSV file per year, and list the files with what they hold."""
    bars = Inputs(spark, data_dir).bars
    unfit = bars.where(F.col("ticker").rlike(r'[,"|\r\n]')).select("ticker").first()
    if unfit:
        raise ValueError(f"ticker {unfit[0]!r} cannot stand in a header without quotes")
    path = out_dir or output_path(spark, "wide_files", data_dir)
    # One text column, parted by a character that it can't hold, is written as it is.
    lines = persist(long_to_wide(bars))
    ordered = lines.repartition("year").sortWithinPartitions("year", "line").select("year", "text")
    plain = {"sep": "\x01", "quote": "\x02", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    ordered.write.mode("overwrite").partitionBy("year").options(**plain).csv(path)
    files = spark.read.format("binaryFile").load(f"{path}/year=*").select(
        F.regexp_extract("path", r"year=(\d+)", 1).cast("int").alias("year"), F.substring_index("path", "/", -1).alias("file_name"))
    held = lines.groupBy("year").agg((F.count("*") - 1).alias("lines"), F.max("tickers").alias("tickers"), F.sum("cells").alias("cells"))
    return held.join(files, "year").select("year", "file_name", "lines", "tickers", "cells")


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of today's index members by year, with and without the years before they joined."""
    t = Inputs(spark, data_dir)
    return pn.survivorship_bias(padded_returns(t.clean_bars()), t.constituents)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return pn.bar_gaps(t.bars, t.sessions)


def densify_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return pn.densify_calendar(t.bars, t.sessions, t.constituents)


def base_panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return pn.base_panel(pn.densify_calendar(t.bars, t.sessions, t.constituents))


def build_base_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense base panel written as Parquet partitioned by year, returned as stored."""
    panel = base_panel_frame(spark, data_dir).withColumn("year", F.year("date"))
    path = out_dir or output_path(spark, "base_panel", data_dir)
    stored = write_table(panel, path, partition_by=["year"])
    return stored.drop("year")


def map_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return pn.map_symbols(t.headlines, t.constituents)


def extract_company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = Inputs(spark, data_dir).companies()
    return dim.select("symbol", "sector", "industry", "marketcap", "log_marketcap", "revenuegrowth", "weight", "as_of")


def encode_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = pn.company_snapshot(Inputs(spark, data_dir).company_profiles)
    return pn.encode_category(snap.select("symbol", "sector"), "sector", "sector_code").select(
        "symbol", "sector", "sector_code"
    )


def join_company(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    out = pn.join_company(
        t.bars.select("date", "ticker", "adj_close"), t.companies(),
        ["sector", "industry", "log_marketcap", "revenuegrowth", "weight"],
    )
    return out.select("date", "ticker", "adj_close", "sector", "industry", "log_marketcap", "revenuegrowth", "weight")


def join_index(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    out = pn.join_index(t.bars.select("date", "ticker", "adj_close"), t.index_levels)
    return out.select("date", "ticker", "adj_close", "index_level")


def outer_join_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.outer_join_venues(Inputs(spark, data_dir).venue_bars)


def join_venue_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    out = pn.join_venue_prices(t.bars.select("date", "ticker", "close"), t.venue_bars)
    return out.select("date", "ticker", "close", "open_nr", "high_nr", "low_nr", "close_nr")


def restrict_to_span(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return pn.restrict_to_span(t.bars.select(*BAR_COLUMNS), t.macro_daily)


def join_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    out = pn.join_regimes(t.bars.select("date", "ticker", "adj_close"), t.macro_daily)
    return out.select("date", "ticker", "adj_close", "vix", "yield_spread", "regime_gmm", "regime_label")


def impute_macro_median(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    joined = pn.join_regimes(t.bars.select("date", "ticker"), t.macro_daily)
    filled = pn.impute_median(joined, ["vix", "yield_spread", "regime_gmm"])
    return filled.select("date", "ticker", "vix", "yield_spread", "regime_gmm")


def merged_panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base panel + company (15) + index (1) + second venue (4) + regimes (4) + sentiment (7)."""
    t = Inputs(spark, data_dir)
    base = pn.base_panel(pn.densify_calendar(t.bars, t.sessions, t.constituents))
    df = pn.join_company(base, t.companies(), pn.COMPANY_COLUMNS)
    df = pn.join_index(df, t.index_levels)
    df = pn.join_venue_prices(df, t.venue_bars)
    df = pn.join_regimes(df, t.macro_daily)
    df = join_sentiment(df, t.daily_sentiment()).drop("has_news")
    cols = (
        ["date", "ticker", "open", "high", "low", "close", "adj_close", "volume", "daily_return", "log_return",
         "rolling_mean_20", "rolling_std_20"]
        + pn.COMPANY_COLUMNS + ["index_level", "open_nr", "high_nr", "low_nr", "close_nr",
                                "vix", "yield_spread", "regime_gmm", "regime_label"] + SENTIMENT_COLUMNS
    )
    return df.select(*cols)


def build_merged_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 43-column merged panel, written as Parquet partitioned by year."""
    panel = merged_panel_frame(spark, data_dir).withColumn("year", F.year("date"))
    path = out_dir or output_path(spark, "merged_panel", data_dir)
    return write_table(panel, path, partition_by=["year"]).drop("year")


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests


JOIN_INDEX_SQL = """SELECT b.date, b.ticker, b.adj_close, i.level AS index_level
FROM bars b LEFT JOIN index_levels i ON i.date = b.date"""

JOIN_REGIMES_SQL = """SELECT b.date, b.ticker, b.adj_close, m.vix, m.yield_spread, m.regime_gmm, m.regime_label
FROM bars b LEFT JOIN macro_daily m ON m.date = b.date"""

RESTRICT_TO_SPAN_SQL = """SELECT * FROM bars
WHERE date BETWEEN (SELECT min(date) FROM macro_daily) AND (SELECT max(date) FROM macro_daily)"""

OUTER_JOIN_VENUES_SQL = """WITH p AS (SELECT * FROM venue_bars WHERE feed = 'primary'),
a AS (SELECT * FROM venue_bars WHERE feed = 'alt')
SELECT coalesce(p.date, a.date) AS date, coalesce(p.ticker, a.ticker) AS ticker,
  p.open AS open_primary, p.high AS high_primary, p.low AS low_primary, p.close AS close_primary,
  a.open AS open_alt, a.high AS high_alt, a.low AS low_alt, a.close AS close_alt
FROM p FULL OUTER JOIN a ON p.date = a.date AND p.ticker = a.ticker"""

JOIN_VENUE_PRICES_SQL = """SELECT b.date, b.ticker, b.close, v.open AS open_nr, v.high AS high_nr, v.low AS low_nr, v.close AS close_nr
FROM bars b LEFT JOIN (SELECT * FROM venue_bars WHERE feed = 'primary') v ON v.date = b.date AND v.ticker = b.ticker"""

EXTRACT_COMPANY_DIMENSION_SQL = f"WITH {COMPANY_DIMENSION} SELECT * FROM company"

JOIN_COMPANY_SQL = f"""WITH {COMPANY_DIMENSION}
SELECT b.date, b.ticker, b.adj_close, coalesce(c.sector, 'Unknown') AS sector, c.industry, c.log_marketcap,
       c.revenuegrowth, c.weight
FROM bars b LEFT JOIN company c ON c.symbol = b.ticker"""

ENCODE_SECTOR_SQL = """WITH latest AS (
  SELECT symbol, sector FROM company_profiles
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY as_of DESC) = 1),
codes AS (SELECT sector, CAST(row_number() OVER (ORDER BY sector) - 1 AS INTEGER) AS sector_code
          FROM (SELECT DISTINCT sector FROM latest WHERE sector IS NOT NULL))
SELECT l.symbol, l.sector, coalesce(c.sector_code, -1) AS sector_code
FROM latest l LEFT JOIN codes c ON c.sector = l.sector"""

MAP_SYMBOLS_SQL = """WITH members AS (
  SELECT replace(symbol, '.', '-') AS vendor, min(symbol) AS member_symbol FROM constituents GROUP BY 1),
stocks AS (SELECT DISTINCT stock FROM headlines WHERE stock IS NOT NULL)
SELECT s.stock, replace(s.stock, '.', '-') AS vendor_symbol, m.member_symbol IS NOT NULL AS member,
       coalesce(m.member_symbol, s.stock) AS member_symbol
FROM stocks s LEFT JOIN members m ON m.vendor = replace(s.stock, '.', '-')"""

DENSIFY_CALENDAR_SQL = """WITH grid AS (
  SELECT s.session_date AS date, u.ticker
  FROM (SELECT DISTINCT session_date FROM sessions WHERE session_date BETWEEN DATE '2016-02-10' AND DATE '2026-02-09') s,
       (SELECT DISTINCT replace(symbol, '.', '-') AS ticker FROM constituents) u)
SELECT g.date, g.ticker,
  CASE WHEN isfinite(b.open) THEN b.open END AS open, CASE WHEN isfinite(b.high) THEN b.high END AS high,
  CASE WHEN isfinite(b.low) THEN b.low END AS low, CASE WHEN isfinite(b.close) THEN b.close END AS close,
  CASE WHEN isfinite(b.adj_close) THEN b.adj_close END AS adj_close,
  CASE WHEN isfinite(b.volume) THEN b.volume END AS volume
FROM grid g LEFT JOIN bars b ON b.date = g.date AND b.ticker = g.ticker"""

INGEST_BARS_SQL = f"WITH {CLEAN_BARS} SELECT * FROM clean_bars"

_PW = "PARTITION BY ticker ORDER BY date"

BUILD_BASE_PANEL_SQL = f"""WITH dense AS ({DENSIFY_CALENDAR_SQL}),
filled AS (
  SELECT *, last_value(adj_close IGNORE NULLS) OVER ({_PW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM dense),
ratios AS (
  SELECT *, CASE WHEN lag(f) OVER ({_PW}) <> 0 THEN f / lag(f) OVER ({_PW}) END AS r,
    CASE WHEN count(adj_close) OVER w20 = 20 THEN avg(adj_close) OVER w20 END AS rolling_mean_20,
    CASE WHEN count(adj_close) OVER w20 = 20 THEN stddev_samp(adj_close) OVER w20 END AS rolling_std_20
  FROM filled
  WINDOW w20 AS ({_PW} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT date, ticker, open, high, low, close, adj_close, volume, r - 1 AS daily_return,
  CASE WHEN r > 0 THEN ln(r) END AS log_return, rolling_mean_20, rolling_std_20
FROM ratios"""

IMPUTE_MACRO_MEDIAN_SQL = """WITH joined AS (
  SELECT b.date, b.ticker, m.vix, m.yield_spread, CAST(m.regime_gmm AS DOUBLE) AS regime_gmm
  FROM bars b LEFT JOIN macro_daily m ON m.date = b.date),
med AS (SELECT median(vix) AS vix, median(yield_spread) AS ys, median(regime_gmm) AS rg FROM joined)
SELECT j.date, j.ticker, coalesce(j.vix, med.vix) AS vix, coalesce(j.yield_spread, med.ys) AS yield_spread,
  coalesce(j.regime_gmm, med.rg) AS regime_gmm
FROM joined j, med"""

# Every cell of every file as a row, then put together again by line and ticker.
_VENDOR_BARS = """lines AS (SELECT file_id, received, string_split(content, chr(10)) AS l FROM vendor_files),
cells AS (
  SELECT file_id, received, i AS line, k, string_split(l[1], ',') AS names, string_split(l[i], ',') AS c
  FROM lines, unnest(range(2, len(l) + 1)) t(i), unnest(range(1, len(string_split(l[1], ',')) + 1)) u(k)),
named AS (
  SELECT file_id, received, line, c[k] AS value, CASE WHEN contains(names[k], '|') THEN split_part(names[k], '|', 1) END AS owner,
         lower(regexp_replace(split_part(names[k], '|', -1), '[\\s_]', '', 'g')) AS field,
         CASE WHEN isfinite(TRY_CAST(c[k] AS DOUBLE)) THEN TRY_CAST(c[k] AS DOUBLE) END AS number
  FROM cells),
days AS (
  SELECT file_id, line, max(TRY_CAST(value AS DATE)) FILTER (field = 'date') AS date, max(value) FILTER (field = 'ticker') AS ticker
  FROM named GROUP BY file_id, line HAVING date IS NOT NULL),
vendor_bars AS (
  SELECT n.file_id, n.received, n.line, d.date, coalesce(n.owner, d.ticker) AS ticker,
         """ + ", ".join(f"max(number) FILTER (field = '{c.replace('_', '')}') AS {c}" for c in BAR_COLUMNS[2:]) + """
  FROM named n JOIN days d USING (file_id, line)
  WHERE d.ticker IS NOT NULL OR n.owner IS NOT NULL
  GROUP BY ALL
  HAVING bool_or(d.ticker IS NOT NULL) OR coalesce(open, high, low, close, adj_close, volume) IS NOT NULL)"""

LOAD_VENDOR_FILES_SQL = f"WITH {_VENDOR_BARS} SELECT * EXCLUDE (received) FROM vendor_bars"

REFRESH_BARS_SQL = f"""WITH {_VENDOR_BARS}, {CLEAN_BARS},
both_kinds AS (
  SELECT NULL::TIMESTAMPTZ AS received, NULL AS file_id, NULL AS line, * FROM clean_bars
  UNION ALL BY NAME SELECT * FROM vendor_bars)
SELECT date, ticker, {", ".join(f"last({c} ORDER BY received NULLS FIRST, file_id, line) FILTER ({c} IS NOT NULL) AS {c}" for c in BAR_COLUMNS[2:])}
FROM both_kinds GROUP BY date, ticker"""

# Every missing cell of the grid, then runs by the distance between its number and its rank.
BAR_GAPS_SQL = """WITH numbered AS (SELECT session_date AS date, row_number() OVER (ORDER BY session_date) AS n FROM sessions),
held AS (SELECT DISTINCT ticker, date, n FROM bars JOIN numbered USING (date)),
spans AS (SELECT ticker, min(n) AS lo, max(n) AS hi FROM held GROUP BY ticker),
absent AS (SELECT s.ticker, d.date, d.n FROM spans s JOIN numbered d ON d.n BETWEEN s.lo AND s.hi ANTI JOIN held h ON h.ticker = s.ticker AND h.n = d.n),
ranked AS (SELECT *, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS run FROM absent)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing FROM ranked GROUP BY ticker, run"""

SURVIVORSHIP_BIAS_SQL = f"""WITH {LABELLED_BARS},
held AS (
  SELECT year(l.date) AS year, l.daily_return AS r, l.date >= c.date_added AS joined
  FROM labelled l JOIN constituents c ON l.ticker = replace(c.symbol, '.', '-')
  WHERE l.daily_return IS NOT NULL AND c.date_added IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, count(*) AS all_rows, count(*) FILTER (joined) AS joined_rows, avg(r) AS all_return, avg(r) FILTER (joined) AS joined_return,
  avg(CAST(r > 0 AS INTEGER)) AS all_up, avg(CAST(r > 0 AS INTEGER)) FILTER (joined) AS joined_up
FROM held GROUP BY year"""
