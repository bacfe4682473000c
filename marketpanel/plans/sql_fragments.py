"""Shared DuckDB SQL fragments for the reference queries beside each job.

Each reference query restates a job's result in plain SQL over the input
tables registered as views under their own names; tests run both and
compare.  These common table expressions are the building blocks.
"""

from __future__ import annotations

PRICES = ("open", "high", "low", "close", "adj_close", "volume")

# Bars with NaN and infinities as NULL.
CLEAN_BARS = (
    "clean_bars AS (SELECT date, ticker, "
    + ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in PRICES)
    + " FROM bars)"
)

# Padded (forward-filled) daily return and the next-day label per bar.
LABELLED_BARS = f"""{CLEAN_BARS},
filled AS (
  SELECT *, last_value(adj_close IGNORE NULLS) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM clean_bars),
returns AS (
  SELECT *, CASE WHEN lag(f) OVER (PARTITION BY ticker ORDER BY date) <> 0
                 THEN f / lag(f) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS daily_return
  FROM filled),
labelled AS (
  SELECT *, lead(daily_return) OVER (PARTITION BY ticker ORDER BY date) AS next_return
  FROM returns)"""

# Latest company snapshot per symbol with the blank-sector fill.
COMPANY_DIMENSION = """company AS (
  SELECT symbol,
         CASE WHEN sector IS NULL OR regexp_full_match(sector, '\\s*') THEN 'Unknown' ELSE sector END AS sector,
         industry, marketcap, ln(1 + coalesce(marketcap, 0)) AS log_marketcap, revenuegrowth, weight, as_of
  FROM company_profiles
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY as_of DESC) = 1)"""

# Session-calendar market return with the index level carried forward.
MARKET_RETURN = """cal AS (
  SELECT s.session_date AS date, CASE WHEN isfinite(i.level) THEN i.level END AS level
  FROM sessions s LEFT JOIN index_levels i ON i.date = s.session_date
  WHERE s.session_date BETWEEN DATE '2016-02-10' AND DATE '2026-02-09'),
carried AS (
  SELECT date, last_value(level IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l
  FROM cal),
market AS (
  SELECT date, CASE WHEN lag(l) OVER (ORDER BY date) <> 0 THEN l / lag(l) OVER (ORDER BY date) - 1 END AS market_ret
  FROM carried)"""

# Baseline-rule predictions on test bars with a return, long layout.
RULE_PREDICTIONS = f"""{LABELLED_BARS},
{COMPANY_DIMENSION},
{MARKET_RETURN},
test_rows AS (
  SELECT l.date, l.ticker, coalesce(c.sector, 'Unknown') AS sector,
         CASE WHEN l.next_return > 0 THEN 1 ELSE 0 END AS label,
         l.daily_return, m.market_ret
  FROM labelled l
  LEFT JOIN company c ON c.symbol = l.ticker
  LEFT JOIN market m ON m.date = l.date
  WHERE l.date >= DATE '2023-01-01' AND l.daily_return IS NOT NULL),
preds AS (
  SELECT 'always_up' AS model, date, ticker, sector, label, 1 AS prediction FROM test_rows
  UNION ALL
  SELECT 'momentum', date, ticker, sector, label, CASE WHEN daily_return > 0 THEN 1 ELSE 0 END FROM test_rows
  UNION ALL
  SELECT 'market', date, ticker, sector, label, CASE WHEN market_ret > 0 THEN 1 ELSE 0 END FROM test_rows)"""

# Cleaned and keyword-scored headlines.
SCORED_HEADLINES = """parsed AS (
  SELECT article_id, stock AS ticker, title AS headline,
         CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}')
              THEN DATE '1970-01-01' + CAST(floor(epoch(try_strptime(date, '%Y-%m-%d %H:%M:%S%z')) / 86400) AS INTEGER)
         END AS date
  FROM headlines),
cleaned AS (
  SELECT date, ticker, headline FROM parsed
  WHERE date BETWEEN DATE '2016-01-01' AND DATE '2020-12-31'
    AND headline IS NOT NULL AND regexp_matches(headline, '[^\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]')),
scored AS (
  SELECT *,
    CASE WHEN regexp_matches(lower(substr(headline, 1, 512)), '(^|[^a-z])(beats|upgrade|raises|boosts)([^a-z]|$)') THEN 'positive'
         WHEN regexp_matches(lower(substr(headline, 1, 512)), '(^|[^a-z])(misses|downgrade|cuts|trims)([^a-z]|$)') THEN 'negative'
         ELSE 'neutral' END AS label
  FROM cleaned),
scored_conf AS (
  SELECT *, CASE WHEN label = 'neutral' THEN 0.6 ELSE 0.9 END AS confidence FROM scored)"""

# Daily sentiment per (date, ticker) of the keyword-scored headlines, as the table ``daily``.
SENTIMENT_BY_DAY = f"""{SCORED_HEADLINES},
signed AS (SELECT *, confidence * CASE label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS score
           FROM scored_conf WHERE ticker IS NOT NULL),
daily AS (
  SELECT date, ticker, count(*) AS news_count, avg(score) AS sentiment_mean, sum(score) AS sentiment_sum,
  count(*) FILTER (WHERE label = 'positive') AS positive_count,
  count(*) FILTER (WHERE label = 'negative') AS negative_count,
  count(*) FILTER (WHERE label = 'neutral') AS neutral_count,
  (count(*) FILTER (WHERE label = 'positive') - count(*) FILTER (WHERE label = 'negative')) / count(*) AS sentiment_ratio
FROM signed GROUP BY date, ticker)"""


# Per-bar model features (lags, 20-row statistics, bar shape, relative volume) with the label.
FEATURE_ROWS = f"""{LABELLED_BARS},
feature_stats AS (
  SELECT *,
    CASE WHEN count(adj_close) OVER w20 = 20 THEN avg(adj_close) OVER w20 END AS rolling_mean_20,
    CASE WHEN count(adj_close) OVER w20 = 20 THEN stddev_samp(adj_close) OVER w20 END AS rolling_std_20,
    avg(volume) OVER w20 AS vol_mean_20,
    CASE WHEN count(ret_1) OVER w20 = 20 THEN stddev_samp(ret_1) OVER w20 END AS vol_ret_20,
    CASE WHEN close <> 0 THEN (high - low) / close END AS hl_range,
    CASE WHEN lag(close) OVER bw <> 0 THEN (open - lag(close) OVER bw) / lag(close) OVER bw END AS oc_gap,
    CASE WHEN lag(volume) OVER bw <> 0 THEN volume / lag(volume) OVER bw - 1 END AS vol_chg
  FROM (SELECT *, CASE WHEN lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) <> 0
                       THEN adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS ret_1
        FROM labelled)
  WINDOW bw AS (PARTITION BY ticker ORDER BY date),
         w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
features AS (
  SELECT *,
    daily_return AS lag_return_1,
    lag(daily_return, 1) OVER (PARTITION BY ticker ORDER BY date) AS lag_return_2,
    lag(daily_return, 4) OVER (PARTITION BY ticker ORDER BY date) AS lag_return_5,
    CASE WHEN rolling_mean_20 <> 0 THEN close / rolling_mean_20 - 1 END AS price_to_ma20,
    CASE WHEN volume IS NOT NULL AND vol_mean_20 <> 0 THEN least(greatest(volume / vol_mean_20, 0), 10) END AS vol_norm,
    CASE WHEN next_return > 0 THEN 1 ELSE 0 END AS target
  FROM feature_stats)"""
