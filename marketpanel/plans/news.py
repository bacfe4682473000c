"""News jobs: headline cleaning, scoring, daily sentiment and its audits."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.joins import broadcast_if_small
from marketpanel.operators import news
from marketpanel.operators.indicators import simple_returns
from marketpanel.operators.frames import CUTOFF
from marketpanel.operators.explore import news_coverage as coverage
from marketpanel.plans.inputs import Inputs
from marketpanel.sources.tables import all_versions, latest_number, latest_version, output_path, write_table, write_version
from marketpanel.plans.sql_fragments import CLEAN_BARS, MARKET_RETURN, SCORED_HEADLINES, SENTIMENT_BY_DAY

log = logging.getLogger("marketpanel")


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.parse_event_date(Inputs(spark, data_dir).headlines)


def clean_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned headlines; the rows loaded and kept are reported to the log."""
    raw = Inputs(spark, data_dir).headlines
    news.cleaning_report(raw)
    return news.clean_headlines(raw)


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).scored_headlines().select("date", "ticker", "headline", "label", "confidence")


def classify_headlines(spark: SparkSession, data_dir: str, scorer_factory: Callable[[], news.Scorer] | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Score cleaned headlines with the caller's classifier, store them, and log how many it failed on.

    ``scorer_factory`` runs once per task and returns the classifier.  By default that is the keyword
    scorer, which here fails on texts with the word 'probe', as a learned classifier may on some.
    """
    cleaned = news.clean_headlines(Inputs(spark, data_dir).headlines)
    scored = news.score_with_model(cleaned, scorer_factory or partial(news.keyword_classifier, "probe"))
    report = Observation("classified headlines")
    counted = scored.observe(report, F.count("*").alias("rows"), F.count_if("failed").alias("failed"))
    stored = write_version(counted.drop("failed"), out_dir or output_path(spark, "classified_headlines", data_dir))
    log.warning("classified %(rows)d headlines; the classifier failed on %(failed)d", report.get)
    return stored


def fold_articles(headlines: DataFrame, store: str, scorer_factory: Callable[[], news.Scorer] | None = None) -> DataFrame:
    """Fold delivered ``headlines`` into the daily sentiment kept at ``store``, and return it.

    ``store`` holds the score of every article dealt with, and the daily sentiment of each state of
    these scores.  Only articles without a score are scored, whatever was delivered before.  New scores
    are stored in one step, and the daily sentiment is worked out from the stored scores alone: a run
    that stops in between is completed by the next.
    """
    spark = headlines.sparkSession
    known = all_versions(spark, f"{store}/articles")
    new = headlines if known is None else headlines.join(known.select("article_id"), "article_id", "left_anti")
    if known is None or not new.isEmpty():
        report = Observation("new articles")
        write_version(news.score_articles(new, scorer_factory).observe(report, F.count("*").alias("new")), f"{store}/articles")
        log.warning("folded in %(new)d new articles", report.get)
        known = all_versions(spark, f"{store}/articles")
    else:
        log.warning("folded in no new articles")
    state = f"{store}/daily/articles={latest_number(spark, f'{store}/articles')}"
    done = latest_version(spark, state)
    return done if done is not None else write_version(news.daily_sentiment(known), state)


def refresh_sentiment(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Daily sentiment in which each article counts once, however often and in whatever pieces it is delivered."""
    return fold_articles(Inputs(spark, data_dir).headlines, store or output_path(spark, "sentiment_store", data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily sentiment per ``(date, ticker)``, written as a table and read back."""
    daily = Inputs(spark, data_dir).daily_sentiment()
    path = out_dir or output_path(spark, "daily_sentiment", data_dir)
    return write_table(daily, path)


def session_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment by the session that can first react, so evening, weekend and holiday news is kept."""
    t = Inputs(spark, data_dir)
    raw = t.headlines.withColumn("event_ts", news.event_timestamp("date"))
    scored = news.keyword_scores(news.clean_headlines(raw, keep=("event_ts",)))
    return news.daily_sentiment(news.first_session_after(scored, t.sessions))


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns over the market in the days around good and bad news."""
    t = Inputs(spark, data_dir)
    bars = simple_returns(t.clean_bars(), horizons=(1,)).join(broadcast_if_small(t.market()), "date", "left")
    balance = F.col("positive_count") - F.col("negative_count")
    tone = F.when(balance > 0, "good").when(balance < 0, "bad")
    events = session_sentiment(spark, data_dir).select("date", "ticker", tone.alias("tone")).where("tone is not null")
    return news.event_study(bars, events)


def score_news_sentiment(spark: SparkSession, data_dir: str, scorer_factory=None, out_dir: str | None = None) -> DataFrame:
    """Clean, score, aggregate and write daily sentiment.

    With ``scorer_factory`` the headlines go through the batched model
    scorer on the executors; without one the keyword scorer runs JVM-side.
    """
    t = Inputs(spark, data_dir)
    raw = t.headlines
    news.cleaning_report(raw)
    cleaned = news.clean_headlines(raw)
    scored = news.score_with_model(cleaned, scorer_factory) if scorer_factory else news.keyword_scores(cleaned)
    daily = news.daily_sentiment(scored)
    path = out_dir or output_path(spark, "scored_daily_sentiment", data_dir)
    return write_table(daily, path)


def audit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.audit_labels(Inputs(spark, data_dir).scored_headlines())


def audit_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.audit_daily_sentiment(Inputs(spark, data_dir).daily_sentiment())


def join_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    out = news.join_sentiment(t.bars.select("date", "ticker", "adj_close"), t.daily_sentiment())
    return out.select("date", "ticker", "adj_close", *news.SENTIMENT_COLUMNS, "has_news")


def news_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.news_volume_by_day(news.clean_headlines(Inputs(spark, data_dir).headlines))


def news_coverage(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    t = Inputs(spark, data_dir)
    joined = news.join_sentiment(t.bars.select("date", "ticker"), t.daily_sentiment())
    return coverage(joined, cutoff).select("scope", "rows", "with_news", "share")


def top_news_tickers(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    return news.top_news_tickers(Inputs(spark, data_dir).headlines, k)


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests


STAND_IN_SCORES_SQL = f"WITH {SCORED_HEADLINES} SELECT date, ticker, headline, label, confidence FROM scored_conf"

DAILY_SENTIMENT_SQL = f"WITH {SENTIMENT_BY_DAY} SELECT * FROM daily"

NEWS_VOLUME_BY_DAY_SQL = f"""WITH {SCORED_HEADLINES}
SELECT date, count(*) AS articles, count(DISTINCT ticker) AS tickers FROM cleaned GROUP BY date"""

TOP_NEWS_TICKERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY articles DESC, stock) AS INTEGER) AS rank, stock, articles
FROM (SELECT stock, count(*) AS articles FROM headlines WHERE stock IS NOT NULL GROUP BY stock)
ORDER BY articles DESC, stock LIMIT 12"""

_STAMP = "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}'"

PARSE_EVENT_DATE_SQL = f"""WITH stamped AS (
  SELECT article_id,
    CASE WHEN regexp_full_match(date, {_STAMP}) THEN try_strptime(date, '%Y-%m-%d %H:%M:%S%z') END AS event_ts
  FROM headlines)
SELECT article_id, event_ts,
  DATE '1970-01-01' + CAST(floor(epoch(event_ts) / 86400) AS INTEGER) AS event_date
FROM stamped"""

CLEAN_HEADLINES_SQL = f"WITH {SCORED_HEADLINES} SELECT date, ticker, headline FROM cleaned"

AUDIT_LABELS_SQL = f"""WITH {SCORED_HEADLINES},
mix AS (
  SELECT count(*) AS total,
    100.0 * count(*) FILTER (WHERE label = 'positive') / count(*) AS positive_pct,
    100.0 * count(*) FILTER (WHERE label = 'negative') / count(*) AS negative_pct,
    100.0 * count(*) FILTER (WHERE label = 'neutral') / count(*) AS neutral_pct
  FROM scored_conf)
SELECT *,
  CASE WHEN greatest(positive_pct, negative_pct, neutral_pct) > 90 THEN 'skewed'
       WHEN least(positive_pct, negative_pct) < 1 THEN 'degenerate' ELSE 'ok' END AS status
FROM mix"""

NEWS_COVERAGE_SQL = f"""WITH {SCORED_HEADLINES},
daily AS (SELECT DISTINCT date, ticker FROM scored_conf WHERE ticker IS NOT NULL),
joined AS (
  SELECT b.date, d.ticker IS NOT NULL AS has_news
  FROM bars b LEFT JOIN daily d ON d.date = b.date AND d.ticker = b.ticker),
scoped AS (
  SELECT 'all' AS scope, has_news FROM joined
  UNION ALL SELECT 'train', has_news FROM joined WHERE date < DATE '{CUTOFF}'
  UNION ALL SELECT 'test', has_news FROM joined WHERE date >= DATE '{CUTOFF}'),
scopes AS (SELECT * FROM (VALUES ('all'), ('train'), ('test')) AS s(scope))
SELECT s.scope, count(x.scope) AS rows, count(x.scope) FILTER (WHERE x.has_news) AS with_news,
  CASE WHEN count(x.scope) > 0 THEN count(x.scope) FILTER (WHERE x.has_news) / count(x.scope) END AS share
FROM scopes s LEFT JOIN scoped x ON x.scope = s.scope
GROUP BY s.scope"""

JOIN_SENTIMENT_SQL = f"""WITH {SENTIMENT_BY_DAY}
SELECT b.date, b.ticker, b.adj_close, d.news_count, d.sentiment_mean, d.sentiment_sum, d.positive_count,
  d.negative_count, d.neutral_count, d.sentiment_ratio, CASE WHEN d.ticker IS NULL THEN 0 ELSE 1 END AS has_news
FROM bars b LEFT JOIN daily d ON d.date = b.date AND d.ticker = b.ticker"""

AUDIT_DAILY_SENTIMENT_SQL = f"""WITH {SENTIMENT_BY_DAY}
SELECT count(*) AS rows, count(DISTINCT ticker) AS tickers, count(*) FILTER (WHERE sentiment_mean IS NULL) AS null_mean_rows,
  count(sentiment_mean) = 0 AS all_means_null, count(*) < 100 AS too_few_rows, count(DISTINCT ticker) < 10 AS too_few_tickers
FROM daily"""

CLASSIFY_HEADLINES_SQL = f"""WITH {SCORED_HEADLINES},
failed AS (SELECT *, regexp_matches(lower(substr(headline, 1, 512)), '(^|[^a-z])probe([^a-z]|$)') AS fails FROM scored_conf)
SELECT date, ticker, headline, CASE WHEN fails THEN 'neutral' ELSE label END AS label, CASE WHEN fails THEN 0.5 ELSE confidence END AS confidence
FROM failed"""

# The same aggregate as for all rows, over one row per article.
REFRESH_SENTIMENT_SQL = f"WITH {SENTIMENT_BY_DAY.replace('FROM headlines)', 'FROM (SELECT DISTINCT ON (article_id) * FROM headlines))', 1)} SELECT * FROM daily"

_BY_SESSION = f"""{SCORED_HEADLINES.replace("SELECT article_id,", "SELECT try_strptime(date, '%Y-%m-%d %H:%M:%S%z') AS ts, article_id,", 1)
                   .replace("SELECT date, ticker, headline FROM parsed", "SELECT ts, date, ticker, headline FROM parsed", 1)},
closes AS (SELECT DISTINCT session_date, (session_date + CAST(close_time AS TIME)) AT TIME ZONE 'America/New_York' AS closed FROM sessions),
by_session AS (
  SELECT c.session_date AS date, a.ticker, a.label, a.confidence * CASE a.label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS score
  FROM scored_conf a ASOF JOIN closes c ON a.ts < c.closed WHERE a.ticker IS NOT NULL),
session_days AS (
  SELECT date, ticker, count(*) AS news_count, avg(score) AS sentiment_mean, sum(score) AS sentiment_sum,
  count(*) FILTER (label = 'positive') AS positive_count, count(*) FILTER (label = 'negative') AS negative_count,
  count(*) FILTER (label = 'neutral') AS neutral_count,
  (count(*) FILTER (label = 'positive') - count(*) FILTER (label = 'negative')) / count(*) AS sentiment_ratio
  FROM by_session GROUP BY date, ticker)"""

SESSION_SENTIMENT_SQL = f"WITH {_BY_SESSION} SELECT * FROM session_days"

# Bars are numbered, and each event is joined with its eleven neighbours.
NEWS_EVENT_STUDY_SQL = f"""WITH {_BY_SESSION}, {CLEAN_BARS}, {MARKET_RETURN},
numbered AS (
  SELECT b.date, b.ticker, row_number() OVER w AS n,
         CASE WHEN lag(adj_close) OVER w <> 0 THEN adj_close / lag(adj_close) OVER w - 1 END - m.market_ret AS excess
  FROM clean_bars b LEFT JOIN market m USING (date) WINDOW w AS (PARTITION BY b.ticker ORDER BY b.date)),
events AS (
  SELECT CASE WHEN positive_count > negative_count THEN 'good' ELSE 'bad' END AS tone, n.ticker, n.n
  FROM session_days s JOIN numbered n USING (date, ticker) WHERE positive_count <> negative_count),
cells AS (SELECT tone, CAST(k AS INTEGER) AS "offset" FROM (VALUES ('good'), ('bad')) t(tone), range(-5, 6) r(k)),
means AS (
  SELECT c.tone, c."offset", count(n.excess) AS events, avg(n.excess) AS mean_excess
  FROM cells c LEFT JOIN events e ON e.tone = c.tone LEFT JOIN numbered n ON n.ticker = e.ticker AND n.n = e.n + c."offset" GROUP BY ALL)
SELECT *, coalesce(sum(mean_excess) OVER (PARTITION BY tone ORDER BY "offset"), 0) AS cumulative FROM means"""
