"""Supplied classifiers, the daily sentiment kept up to date by deliveries, and the backtest of the naive rules."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marketpanel.operators import news
from marketpanel.operators.evaluate import backtest
from marketpanel.plans.news import fold_articles
from marketpanel.sources.tables import latest_number, write_version


@pytest.fixture
def store():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_growth_and_drawdown_of_held_tickers(spark):
    days = [dt.date(2025, 5, d) for d in (1, 2, 5, 6, 7)]
    # Returns of the held tickers per day; None marks a held ticker without a next bar.
    held = {"plain": [[0.1], [-0.5], [], [None], [0.2, 0.0]], "ruin": [[-1.0], [0.5], [0.1], [], []]}
    rows = [(m, days[i], 1, r) for m, own in held.items() for i, returns in enumerate(own) for r in returns]
    rows += [(m, d, 0, 9.0) for m in held for d in days]
    out = backtest(spark.createDataFrame(rows, "model string, date date, prediction int, next_return double")).orderBy("model", "date").collect()
    values = [[round(r[c], 9) for r in out] for c in ("held", "day_return", "growth", "drawdown")]
    assert values[0] == [1, 1, 0, 0, 2, 1, 1, 1, 0, 0]
    assert values[1] == [0.1, -0.5, 0, 0, 0.1, -1, 0.5, 0.1, 0, 0]
    assert values[2] == [1.1, 0.55, 0.55, 0.55, 0.605, 0, 0, 0, 0, 0]
    assert values[3] == [0, -0.5, -0.5, -0.5, -0.45, -1, -1, -1, -1, -1]


def test_a_failing_classifier_costs_only_the_texts_it_fails_on(spark):
    # Headlines made up for the test; the classifier fails on lists that hold the word probe.
    texts = ["Firm beats forecast", "PROBE into firm that beats all", "probes and upgrade", "Firm trims", "x" * 511 + " probe", "", "plain"]
    df = spark.createDataFrame([(t,) for t in texts], "headline string")
    want = ["positive", "neutral", "positive", "negative", "neutral", "neutral", "neutral"]
    for size in (1, 3, 100):
        found = {r.headline: r for r in news.score_with_model(df, lambda: news.keyword_classifier("probe"), batch_size=size).collect()}
        assert [found[t].label for t in texts] == want
        assert [t for t in texts if found[t].failed] == [texts[1]] and found[texts[1]].confidence == 0.5


def rows_of(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_deliveries_in_pieces_give_what_one_delivery_gives(spark, sf0001, store):
    raw = spark.read.parquet(f"{sf0001}/headlines.parquet").cache()
    whole = rows_of(fold_articles(raw, f"{store}/whole"))
    assert whole == rows_of(news.daily_sentiment(news.keyword_scores(news.clean_headlines(raw.dropDuplicates(["article_id"])))))
    part = F.pmod(F.xxhash64("article_id"), F.lit(4))
    for piece in (part == 2, part != 1, part <= 1):
        last = fold_articles(raw.where(piece), f"{store}/pieces")
    assert rows_of(last) == whole
    assert rows_of(fold_articles(raw.where(part == 3), f"{store}/pieces")) == whole
    assert latest_number(spark, f"{store}/pieces/articles") == 3


def test_known_articles_are_not_scored_and_a_stopped_run_is_completed(spark, sf0001, store):
    raw = spark.read.parquet(f"{sf0001}/headlines.parquet")
    # A run that stopped between storing the scores and the daily sentiment.
    write_version(news.score_articles(raw), f"{store}/articles")

    def refuse():
        raise AssertionError("nothing is left to score")

    assert rows_of(fold_articles(raw, store, refuse)) == rows_of(fold_articles(raw, f"{store}/other"))


def test_an_empty_delivery_gives_an_empty_table(spark, sf0001, store):
    raw = spark.read.parquet(f"{sf0001}/headlines.parquet").limit(0)
    assert fold_articles(raw, store).count() == 0


def test_articles_belong_to_the_first_session_that_closes_after_them(spark):
    # Thursday, an early close on Friday, a holiday on Monday, Tuesday.
    sessions = spark.createDataFrame([(dt.date(2019, 7, d), c) for d, c in ((4, "16:00"), (5, "13:00"), (9, "16:00"))], "session_date date, close_time string")
    cases = {"2019-07-04 15:59:59-04:00": 4, "2019-07-04 16:00:00-04:00": 5, "2019-07-05 12:59:00-04:00": 5, "2019-07-05 13:00:00-04:00": 9,
             "2019-07-05 12:30:00-05:00": 9, "2019-07-07 10:00:00-04:00": 9, "2019-07-09 20:00:00+00:00": None, "2016-01-01 23:00:00+00:00": 4}
    raw = spark.createDataFrame([(t,) for t in cases], "written string").withColumn("event_ts", news.event_timestamp("written")).withColumn("date", F.current_date())
    found = {r.written: r.date.day for r in news.first_session_after(raw, sessions).collect()}
    assert found == {t: d for t, d in cases.items() if d}


def test_event_study_averages_neighbouring_bars(spark):
    days = [dt.date(2025, 5, d) for d in range(1, 8)]
    bars = spark.createDataFrame([(d, "A", 0.1 * i if i else None, 0.1) for i, d in enumerate(days)], "date date, ticker string, ret_1 double, market_ret double")
    events = spark.createDataFrame([(days[1], "A", "good"), (days[3], "A", "good"), (days[3], "B", "bad")], "date date, ticker string, tone string")
    rows = {(r.tone, r.offset): r for r in news.event_study(bars, events, reach=2).collect()}
    assert [rows["good", k].events for k in range(-2, 3)] == [1, 1, 2, 2, 2]
    assert [round(rows["good", k].mean_excess, 9) for k in range(-2, 3)] == [0, 0.1, 0.1, 0.2, 0.3]
    assert round(rows["good", 2].cumulative, 9) == 0.7
    assert [tuple(rows["bad", k])[2:] for k in range(-2, 3)] == [(0, None, 0.0)] * 5
