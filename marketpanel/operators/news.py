"""News headlines: parse, clean, score, aggregate to daily sentiment per ticker.

Cleaning, the keyword scorer and every aggregate are built-in expressions.
A learned classifier plugs in through ``score_with_model``: Arrow batches go
to a Python worker that loads the model once per task and scores fixed-size
batches, so inference scales with the number of executors.

News is dated in UTC and joined to bars on equal dates, so weekend and
holiday headlines match no bar.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.functions.columns import has_visible_text
from marketpanel.functions.joins import broadcast_if_small
from marketpanel.functions.windows import history, series

log = logging.getLogger("marketpanel")

NEWS_START = "2016-01-01"
NEWS_END = "2020-12-31"
SCORE_CHARS = 512

# Accepted timestamp layout: 'YYYY-MM-DD HH:MM:SS+HH:MM' (offset sign either way).
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"

# Stand-in classifier vocabulary: a headline is positive when it has one of
# the positive words, else negative when it has one of the negative words.
POSITIVE_WORDS = ("beats", "upgrade", "raises", "boosts")
NEGATIVE_WORDS = ("misses", "downgrade", "cuts", "trims")
KEYWORD_CONFIDENCE = 0.9
NEUTRAL_CONFIDENCE = 0.6

Scorer = Callable[[list[str]], list[tuple[str, float]]]

LABEL_SIGN = {"positive": 1.0, "neutral": 0.0, "negative": -1.0}


def event_timestamp(raw: str | F.Column) -> F.Column:
    """The instant written as ``YYYY-MM-DD HH:MM:SS+HH:MM``; anything else is NULL.

    The offset inside the text fixes the instant, so the result does not
    depend on the session time zone.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(raw.rlike(TIMESTAMP_SHAPE), F.try_to_timestamp(raw, F.lit(TIMESTAMP_PATTERN)))


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of an instant in UTC, computed from epoch seconds (session-zone free)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def parse_event_date(headlines: DataFrame) -> DataFrame:
    ts = event_timestamp("date")
    return headlines.select("article_id", ts.alias("event_ts")).withColumn("event_date", utc_date(F.col("event_ts")))


def clean_headlines(raw: DataFrame, start: str = NEWS_START, end: str = NEWS_END, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dated, in-range, non-blank headline rows: ``(date, ticker, headline)`` after the columns ``keep``.

    Repeated deliveries and syndicated copies are all kept; the title is not
    trimmed and the ticker is the delivered stock symbol.
    """
    dated = raw.select(
        *keep,
        utc_date(event_timestamp("date")).alias("date"),
        F.col("stock").alias("ticker"),
        F.col("title").alias("headline"),
    )
    usable = (
        F.col("date").isNotNull()
        & (F.col("date") >= F.lit(start).cast("date"))
        & (F.col("date") <= F.lit(end).cast("date"))
        & has_visible_text("headline")
    )
    return dated.where(usable)


def cleaning_report(raw: DataFrame, start: str = NEWS_START, end: str = NEWS_END) -> dict:
    """Rows loaded and kept by ``clean_headlines``, in one pass."""
    d = utc_date(event_timestamp("date"))
    keep = (
        d.isNotNull()
        & (d >= F.lit(start).cast("date"))
        & (d <= F.lit(end).cast("date"))
        & has_visible_text("title")
    )
    row = raw.agg(F.count(F.lit(1)).alias("loaded"), F.count_if(keep).alias("kept")).first()
    report = {"loaded": row["loaded"], "kept": row["kept"]}
    log.info("headlines loaded %d, kept %d", report["loaded"], report["kept"])
    return report


def _word_pattern(words: tuple[str, ...]) -> str:
    # A word is a maximal run of ASCII letters in the lower-cased text.
    return "(?<![a-z])(" + "|".join(words) + ")(?![a-z])"


def keyword_scores(cleaned: DataFrame, text: str = "headline") -> DataFrame:
    """Label and confidence per headline from a fixed keyword list, JVM-side.

    Only the first 512 characters are read, as the production classifier's
    input is truncated the same way.
    """
    head = F.lower(F.substring(F.col(text), 1, SCORE_CHARS))
    label = (
        F.when(head.rlike(_word_pattern(POSITIVE_WORDS)), F.lit("positive"))
        .when(head.rlike(_word_pattern(NEGATIVE_WORDS)), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
    conf = F.when(label == "neutral", F.lit(NEUTRAL_CONFIDENCE)).otherwise(F.lit(KEYWORD_CONFIDENCE))
    return cleaned.withColumns({"label": label, "confidence": conf})


def keyword_classifier(refused: str | None = None) -> Scorer:
    """The keyword scorer as a classifier of lists of texts, to try out what a learned one would do.

    Like a learned one, it may fail: for any list with a text that has the word ``refused``.
    """
    positive, negative = (re.compile(_word_pattern(words)) for words in (POSITIVE_WORDS, NEGATIVE_WORDS))
    fatal = re.compile(_word_pattern((refused,))) if refused else None

    def classify(texts: list[str]) -> list[tuple[str, float]]:
        lowered = [text.lower() for text in texts]
        if fatal and any(map(fatal.search, lowered)):
            raise ValueError(f"text with the word {refused!r}")
        labels = ["positive" if positive.search(t) else "negative" if negative.search(t) else "neutral" for t in lowered]
        return [(label, NEUTRAL_CONFIDENCE if label == "neutral" else KEYWORD_CONFIDENCE) for label in labels]

    return classify


def score_with_model(
    cleaned: DataFrame,
    scorer_factory: Callable[[], Scorer],
    batch_size: int = 256,
    text: str = "headline",
) -> DataFrame:
    """Score headlines with a learned classifier in Arrow batches on the executors.

    ``scorer_factory`` is called once per task and returns a function mapping
    a list of texts to ``(label, confidence)`` pairs.  A failing batch is
    retried row by row; a row that still fails becomes ``neutral`` at 0.5 and
    is marked in ``failed``.
    """
    schema = T.StructType(
        list(cleaned.schema.fields)
        + [
            T.StructField("label", T.StringType(), True),
            T.StructField("confidence", T.DoubleType(), True),
            T.StructField("failed", T.BooleanType(), True),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = scorer_factory()
        for pdf in batches:
            texts = [("" if t is None else str(t))[:SCORE_CHARS] for t in pdf[text].tolist()]
            labels, confs, failed = [], [], []
            for i in range(0, len(texts), batch_size):
                chunk = texts[i : i + batch_size]
                try:
                    res = list(scorer(chunk))
                    if len(res) != len(chunk):
                        raise ValueError("scorer returned a wrong number of results")
                    flags = [False] * len(chunk)
                except Exception:
                    res, flags = [], []
                    for t in chunk:
                        try:
                            res.append(tuple(scorer([t])[0]))
                            flags.append(False)
                        except Exception:
                            res.append(("neutral", 0.5))
                            flags.append(True)
                labels += [r[0] for r in res]
                confs += [float(r[1]) for r in res]
                failed += flags
            yield pdf.assign(label=labels, confidence=confs, failed=failed)

    return cleaned.mapInPandas(run, schema=schema)


def score_articles(raw: DataFrame, scorer_factory: Callable[[], Scorer] | None = None) -> DataFrame:
    """``article_id, date, ticker, label, confidence``: one row per article, however often it was delivered.

    Articles that can't count, for want of a usable date, title or ticker, have NULLs and aren't scored.
    """
    articles = raw.dropDuplicates(["article_id"])
    usable = clean_headlines(articles.where(F.col("stock").isNotNull()), keep=("article_id",))
    scored = score_with_model(usable, scorer_factory).drop("failed") if scorer_factory else keyword_scores(usable)
    return articles.select("article_id").join(scored.drop("headline"), "article_id", "left")


def signed_sentiment(scored: DataFrame) -> DataFrame:
    """``score`` = +1, 0 or -1 times confidence; unknown labels give NULL."""
    sign = (
        F.when(F.col("label") == "positive", F.lit(1.0))
        .when(F.col("label") == "neutral", F.lit(0.0))
        .when(F.col("label") == "negative", F.lit(-1.0))
    )
    return scored.withColumn("score", sign * F.col("confidence"))


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """One row per ``(date, ticker)`` with news: counts, mean, sum and net label ratio.

    Partial aggregation before the shuffle keeps a ticker that carries a large
    share of all articles from landing whole in one task.
    """
    s = signed_sentiment(scored).where(F.col("ticker").isNotNull())
    agg = s.groupBy("date", "ticker").agg(
        F.count(F.lit(1)).alias("news_count"),
        F.avg("score").alias("sentiment_mean"),
        F.sum("score").alias("sentiment_sum"),
        F.count_if(F.col("label") == "positive").alias("positive_count"),
        F.count_if(F.col("label") == "negative").alias("negative_count"),
        F.count_if(F.col("label") == "neutral").alias("neutral_count"),
    )
    return agg.withColumn(
        "sentiment_ratio",
        F.try_divide(F.col("positive_count") - F.col("negative_count"), F.col("news_count").cast("double")),
    )


def first_session_after(news: DataFrame, sessions: DataFrame, instant: str = "event_ts", zone: str = "America/New_York") -> DataFrame:
    """``news`` dated by the first session that closes after its ``instant``; later rows are dropped.

    Every calendar day leads to the next session, so the match is an equality join with a small
    table.  Only on the day of a session does the time decide, by the exchange's own clock.
    """
    order = Window.orderBy("session_date")
    days = sessions.select("session_date", "close_time").distinct().withColumns(
        {"before": F.lag("session_date").over(order), "after": F.lead("session_date").over(order)})
    days = days.select("*", F.explode(F.sequence(F.coalesce(F.date_add("before", 1), "session_date"), "session_date")).alias("_day"))
    # Seconds since 1970 as a wall clock of UTC, then of the exchange: free of the session's time zone.
    utc = F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({instant}))")
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    first = sessions.agg(F.min("session_date")).first()[0]
    placed = news.withColumn("_local", local).withColumn("_day", F.greatest(F.to_date("_local"), F.lit(first).cast("date")))
    found = placed.join(broadcast_if_small(days), "_day")
    closed = F.to_date("_local") == F.col("session_date")
    closed = closed & (F.date_format("_local", "HH:mm") >= F.col("close_time"))
    dated = found.withColumn("date", F.when(closed, F.col("after")).otherwise(F.col("session_date")))
    return dated.where("date is not null").select(*news.columns)


def event_study(bars: DataFrame, events: DataFrame, reach: int = 5) -> DataFrame:
    """Mean return over the market from ``reach`` bars before good and bad news to as many after.

    ``bars`` has ``date, ticker, ret_1, market_ret``; ``events`` has ``date, ticker, tone``.  Each bar looks
    up its neighbours' excess returns in its ticker's window, so events are joined once.
    """
    w = series()
    offsets = range(-reach, reach + 1)
    excess = bars.withColumn("_excess", F.col("ret_1") - F.col("market_ret"))
    around = F.array(*[F.struct(F.lit(k).alias("offset"), F.lead("_excess", k).over(w).alias("excess")) for k in offsets])
    near = excess.select("date", "ticker", around.alias("_around")).join(events, ["date", "ticker"])
    means = near.select("tone", F.inline("_around")).groupBy("tone", "offset").agg(F.count("excess").alias("events"), F.avg("excess").alias("mean_excess"))
    cells = bars.sparkSession.createDataFrame([(tone, k) for tone in ("good", "bad") for k in offsets], "tone string, offset int")
    out = cells.join(means, ["tone", "offset"], "left").fillna(0, ["events"])
    so_far = history(Window.partitionBy("tone").orderBy("offset"))
    return out.withColumn("cumulative", F.coalesce(F.sum("mean_excess").over(so_far), F.lit(0.0)))


SENTIMENT_COLUMNS = [
    "news_count", "sentiment_mean", "sentiment_sum", "positive_count",
    "negative_count", "neutral_count", "sentiment_ratio",
]


def join_sentiment(panel: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join on exact ``(date, ticker)``; ``has_news`` is 1 where a row matched."""
    out = panel.join(daily.select("date", "ticker", *SENTIMENT_COLUMNS), ["date", "ticker"], "left")
    return out.withColumn("has_news", F.when(F.col("news_count").isNotNull(), F.lit(1)).otherwise(F.lit(0)))


def audit_labels(scored: DataFrame, skew_pct: float = 90.0, floor_pct: float = 1.0) -> DataFrame:
    """Label mix in percent and a status: ``skewed``, ``degenerate`` or ``ok``."""
    total = F.count(F.lit(1))

    def pct(lbl: str) -> F.Column:
        return F.try_divide(F.count_if(F.col("label") == lbl) * F.lit(100.0), total)

    agg = scored.agg(
        total.alias("total"),
        pct("positive").alias("positive_pct"),
        pct("negative").alias("negative_pct"),
        pct("neutral").alias("neutral_pct"),
    )
    p, n, u = F.col("positive_pct"), F.col("negative_pct"), F.col("neutral_pct")
    status = (
        F.when((p > skew_pct) | (n > skew_pct) | (u > skew_pct), F.lit("skewed"))
        .when((p < floor_pct) | (n < floor_pct), F.lit("degenerate"))
        .otherwise(F.lit("ok"))
    )
    return agg.withColumn("status", status)


def audit_daily_sentiment(daily: DataFrame, min_rows: int = 100, min_tickers: int = 10) -> DataFrame:
    """Plausibility flags for a daily sentiment table."""
    agg = daily.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_if(F.col("sentiment_mean").isNull()).alias("null_mean_rows"),
    )
    return agg.select(
        "rows",
        "tickers",
        "null_mean_rows",
        (F.col("null_mean_rows") == F.col("rows")).alias("all_means_null"),
        (F.col("rows") < min_rows).alias("too_few_rows"),
        (F.col("tickers") < min_tickers).alias("too_few_tickers"),
    )


def news_volume_by_day(cleaned: DataFrame) -> DataFrame:
    """Articles (repeats included) and distinct non-NULL tickers per UTC day."""
    return cleaned.groupBy("date").agg(
        F.count(F.lit(1)).alias("articles"), F.count_distinct("ticker").alias("tickers")
    )


def top_news_tickers(headlines: DataFrame, k: int = 12, col: str = "stock") -> DataFrame:
    """The ``k`` stocks with the most delivered articles, ties by symbol.

    Counting is a partial-then-final aggregate; the top-k is a distributed
    ``TakeOrderedAndProject``, so only k rows ever reach one task.
    """
    counts = headlines.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("articles"))
    top = counts.orderBy(F.col("articles").desc(), F.col(col).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("articles").desc(), F.col(col).asc()))
    return top.select(rank.cast("int").alias("rank"), col, "articles")
