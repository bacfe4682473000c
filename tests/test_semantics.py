"""Hand-made cases for the rules that differ between the obvious Spark expression and the intended result."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketpanel.functions.windows import series
from marketpanel.operators import evaluate as ev
from marketpanel.operators import indicators as ind
from marketpanel.operators import news
from marketpanel.operators import panel as pn
from marketpanel.operators.prepare import null_non_finite

BAR_SCHEMA = "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double"


def bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def day(i):
    return dt.date(2020, 1, 1) + dt.timedelta(days=i)


def collect(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("ticker", "date").collect()]


def test_padded_and_unfilled_returns(spark):
    prices = [1.0, None, 2.0, None]
    df = bars(spark, [(day(i), "A", p, p, p, p, p, 1.0) for i, p in enumerate(prices)])
    padded = ind.padded_returns(df)
    assert [r[0] for r in collect(padded, ["daily_return"])] == [None, 0.0, 1.0, 0.0]
    unfilled = ind.simple_returns(df, horizons=(1,))
    assert [r[0] for r in collect(unfilled, ["ret_1"])] == [None, None, None, None]


def test_non_finite_values_become_null_and_clip_keeps_null(spark):
    rows = [
        (day(0), "A", 1.0, 1.0, 1.0, 0.0, 1.0, None),
        (day(1), "A", 1.0, float("nan"), 1.0, 1.0, float("inf"), 5.0),
        (day(2), "A", 1.0, 2.0, 1.0, 1.0, 1.0, float("-inf")),
    ]
    df = null_non_finite(bars(spark, rows))
    out = collect(df, ["high", "adj_close", "volume"])
    assert out[1][0] is None and out[1][1] is None and out[2][2] is None
    shaped = ind.bar_shape(df)
    # Zero close gives a NULL range, not an error or infinity.
    assert collect(shaped, ["hl_range"])[0][0] is None
    rel = ind.relative_volume(df)
    assert collect(rel, ["vol_norm"])[0][0] is None


def test_rolling_windows_need_full_frames_and_never_cross_tickers(spark):
    rows = [(day(i), "A", 1.0, 1.0, 1.0, 1.0, float(i + 1), 1.0) for i in range(19)]
    rows += [(day(i), "B", 1.0, 1.0, 1.0, 1.0, None if i == 25 else float(i + 1), 1.0) for i in range(40)]
    df = ind.rolling_price_stats(bars(spark, rows))
    got = {(r["ticker"], r["date"]): r["rolling_mean_20"] for r in df.collect()}
    assert all(got[("A", day(i))] is None for i in range(19))
    assert got[("B", day(19))] == pytest.approx(sum(range(1, 21)) / 20)
    # Frames holding the missing value at row 25 (rows 25..44) are NULL.
    assert all(got[("B", day(i))] is None for i in range(25, 40))


def test_ewm_seeds_with_first_value_and_repeats_over_gaps(spark):
    vols = [1.0, 2.0, 5.0]
    df = bars(spark, [(day(i), "A", 1.0, 1.0, 1.0, 1.0, 1.0, v) for i, v in enumerate(vols)])
    out = ind.recursive_indicators(df, vol_spans=(9,), rsi_periods=(), macd_spans=None)  # alpha = 2/(9+1) = 0.2
    assert [r[0] for r in collect(out, ["vol_ema_9"])] == pytest.approx([1.0, 1.2, 1.96])
    gaps = [None, 1.0, None, 3.0]
    df = bars(spark, [(day(i), "A", 1.0, 1.0, 1.0, 1.0, 1.0, v) for i, v in enumerate(gaps)])
    out = [r[0] for r in collect(ind.recursive_indicators(df, vol_spans=(9,), rsi_periods=(), macd_spans=None), ["vol_ema_9"])]
    q = 0.8**2
    assert out[0] is None and out[1] == 1.0 and out[2] == 1.0
    assert out[3] == pytest.approx((q * 1.0 + 0.2 * 3.0) / (q + 0.2))
    expected = pd.Series(gaps).ewm(alpha=0.2, adjust=False).mean().tolist()
    assert out[1:] == pytest.approx(expected[1:])


def test_constant_and_rising_prices_give_null_ratios(spark):
    const = [(day(i), "C", 5.0, 5.0, 5.0, 5.0, 5.0, 10.0) for i in range(70)]
    rising = [(day(i), "R", 1.0, 1.0, 1.0, 1.0, float(i + 1), 10.0) for i in range(70)]
    df = bars(spark, const + rising)
    z = ind.price_zscores(ind.simple_returns(df, horizons=(1,)))
    assert all(r["px_z_20"] is None for r in z.where(F.col("ticker") == "C").collect())
    bb = ind.bollinger_bands(df)
    assert all(r["bb_pos"] is None for r in bb.where(F.col("ticker") == "C").collect())
    rsi = ind.recursive_indicators(df, vol_spans=(), macd_spans=None)
    assert all(r["rsi_14"] is None for r in rsi.where(F.col("ticker") == "R").collect())


def test_two_shuffled_tickers_match_pandas_per_ticker(spark):
    import random

    rng = random.Random(3)
    rows = []
    for t in ("A", "B"):
        p = 100.0
        for i in range(70):
            p *= 1 + rng.uniform(-0.02, 0.02)
            rows.append((day(i), t, p, p * 1.01, p * 0.99, p, p, float(rng.randint(100, 1000))))
    rng.shuffle(rows)
    df = ind.rolling_return_stats(ind.simple_returns(bars(spark, rows), horizons=(1,)), windows=(5,))
    got = df.toPandas().sort_values(["ticker", "date"])
    for t, g in got.groupby("ticker"):
        ret = g["adj_close"].pct_change(fill_method=None)
        exp = ret.rolling(5).std()
        assert g["vol_ret_5"].tolist() == pytest.approx(exp.tolist(), nan_ok=True)


def test_median_interpolates_between_middle_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    filled = pn.impute_median(df, ["x"]).collect()
    assert sorted(r["x"] for r in filled) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_category_codes_are_alphabetical_with_null_minus_one(spark):
    df = spark.createDataFrame([("s1", "b"), ("s2", "a"), ("s3", None)], "symbol string, sector string")
    out = {r["symbol"]: r["sector_code"] for r in pn.encode_category(df, "sector").collect()}
    assert out == {"s1": 1, "s2": 0, "s3": -1}


def test_headline_dates_are_utc_and_junk_or_blank_rows_drop(spark):
    rows = [
        (1, "Beats estimates", "u", "p", "2020-01-15 21:30:00-04:00", "AAA"),
        (2, "anything", "u", "p", "2019-02-30 10:00:00-05:00", "AAA"),
        (3, "\t 　", "u", "p", "2020-01-15 10:00:00-05:00", "AAA"),
        (4, "ok", "u", "p", " 2020-01-15 10:00:00-05:00", "AAA"),
        (5, "fine", "u", "p", "15/01/2020 09:30", "AAA"),
    ]
    raw = spark.createDataFrame(rows, "article_id long, title string, url string, publisher string, date string, stock string")
    cleaned = news.clean_headlines(raw).collect()
    assert [(r["date"], r["headline"]) for r in cleaned] == [(dt.date(2020, 1, 16), "Beats estimates")]
    parsed = {r["article_id"]: r["event_date"] for r in news.parse_event_date(raw).collect()}
    assert parsed == {1: dt.date(2020, 1, 16), 2: None, 3: dt.date(2020, 1, 15), 4: None, 5: None}


def test_keyword_scorer_reads_only_first_512_characters(spark):
    rows = [(dt.date(2020, 1, 2), "A", "Upgrade!"), (dt.date(2020, 1, 2), "A", "x" * 520 + " beats"),
            (dt.date(2020, 1, 2), "A", "profit CUTS"), (dt.date(2020, 1, 2), "A", "outbeats trimsy")]
    df = spark.createDataFrame(rows, "date date, ticker string, headline string")
    labels = [r["label"] for r in news.keyword_scores(df).collect()]
    assert labels == ["positive", "neutral", "negative", "neutral"]


def test_daily_sentiment_example(spark):
    rows = [(dt.date(2020, 1, 2), "A", "h", "positive", 0.9), (dt.date(2020, 1, 2), "A", "h", "negative", 0.6),
            (dt.date(2020, 1, 2), "A", "h", "neutral", 0.8), (dt.date(2020, 1, 2), None, "h", "positive", 0.9)]
    df = spark.createDataFrame(rows, "date date, ticker string, headline string, label string, confidence double")
    (r,) = news.daily_sentiment(df).collect()
    assert (r["news_count"], r["positive_count"], r["negative_count"], r["neutral_count"]) == (3, 1, 1, 1)
    assert r["sentiment_sum"] == pytest.approx(0.3) and r["sentiment_mean"] == pytest.approx(0.1)
    assert r["sentiment_ratio"] == 0.0


def test_model_scorer_retries_rows_and_marks_only_the_failing_one(spark):
    def failing_scorer_factory():
        # Made-up scorer for the test: rejects any text containing "boom".
        def score(texts):
            if any("boom" in t for t in texts):
                raise RuntimeError("model failure")
            return [("positive", 0.7) for _ in texts]

        return score

    rows = [(dt.date(2020, 1, 2), "A", t) for t in ("good", "boom", "fine")]
    df = spark.createDataFrame(rows, "date date, ticker string, headline string").coalesce(1)
    out = {r["headline"]: (r["label"], r["confidence"], r["failed"]) for r in news.score_with_model(df, failing_scorer_factory, 8).collect()}
    assert out == {"good": ("positive", 0.7, False), "boom": ("neutral", 0.5, True), "fine": ("positive", 0.7, False)}


def test_scorecard_null_recall_and_alphabetical_ties(spark):
    rows = [("m_b", dt.date(2020, 1, 2), "A", "Up", 1, 1), ("m_a", dt.date(2020, 1, 2), "A", "Up", 1, 1),
            ("m_b", dt.date(2020, 1, 3), "A", "Up", 1, 0), ("m_a", dt.date(2020, 1, 3), "A", "Up", 1, 0)]
    preds = spark.createDataFrame(rows, "model string, date date, ticker string, sector string, label int, prediction int")
    card = ev.sector_scorecard(preds)
    assert all(r["down_recall"] is None and r["balanced_accuracy"] == 0.5 for r in card.collect())
    (best,) = ev.best_model_by_sector(card).collect()
    assert best["model"] == "m_a"


def test_confusion_matrix_keeps_zero_cells(spark):
    rows = [("m", dt.date(2020, 1, 2), "A", "S", 1, 1)]
    preds = spark.createDataFrame(rows, "model string, date date, ticker string, sector string, label int, prediction int")
    cells = {(r["label"], r["prediction"]): r["n"] for r in ev.confusion_matrix(preds).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 1}


def test_sequences_from_34_complete_rows(spark):
    rows = [(day(i), "A", 1.0 + i, 2.0 + i, 0.5 + i, 1.5 + i, 1.5 + i, 100.0 + i) for i in range(35)]
    w = series()
    df = ind.padded_returns(bars(spark, rows), spec=w)
    df = ind.volume_change(ind.bar_shape(df, spec=w), spec=w)
    df = ind.direction_label(df, spec=w)
    # The first row lacks a return and a volume change, leaving 34 complete rows.
    seq = ind.sequence_windows(df, ["daily_return", "hl_range", "vol_chg"], 32).orderBy("date").collect()
    assert len(seq) == 3
    assert len(seq[0]["x"]) == 32 and len(seq[0]["x"][0]) == 3
    assert seq[0]["x"][0][1] == pytest.approx(1.5 / 2.5, rel=1e-6)
    assert seq[0]["date"] == day(32) and seq[-1]["date"] == day(34)


def test_flat_and_last_days_are_labelled_down(spark):
    rows = [(day(0), "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (day(1), "A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    df = ind.direction_label(ind.padded_returns(bars(spark, rows)))
    assert [r[0] for r in collect(df, ["target"])] == [0, 0]


def test_nan_is_not_positive_after_cleaning(spark):
    df = null_non_finite(spark.createDataFrame([(float("nan"),)], "volume double"), ["volume"])
    assert df.select((F.col("volume") > 0).alias("up")).first()["up"] is None
    assert not math.isnan(0.0)


def test_calendar_grid_equals_the_plain_left_join_on_odd_rows(spark):
    # Sessions on days 0-3 of 2020 (day 2 listed twice, day 9 outside the span), members A and B.dot.
    sessions = spark.createDataFrame([(day(i),) for i in (0, 1, 2, 2, 3, 9)], "session_date date")
    members = spark.createDataFrame([("A",), ("B.DOT",), ("A",)], "symbol string")
    nan, inf = float("nan"), float("inf")
    rows = [
        (day(0), "A", 1.0, 1.0, 1.0, 1.0, 1.0, 10.0),
        (day(1), "A", nan, 2.0, inf, 2.0, 2.0, 20.0),
        (day(1), "A", 3.0, 3.0, 3.0, 3.0, 3.0, 30.0),    # a second bar for the same cell
        (day(2), "B-DOT", 4.0, 4.0, 4.0, 4.0, 4.0, 40.0),
        (day(3), "C", 5.0, 5.0, 5.0, 5.0, 5.0, 50.0),    # not a member
        (day(5), "A", 6.0, 6.0, 6.0, 6.0, 6.0, 60.0),    # not a session
        (day(9), "A", 7.0, 7.0, 7.0, 7.0, 7.0, 70.0),    # outside the span
        (None, "A", 8.0, 8.0, 8.0, 8.0, 8.0, 80.0),
        (day(0), None, 9.0, 9.0, 9.0, 9.0, 9.0, 90.0),
    ]
    b = bars(spark, rows)
    start, end = str(day(0)), str(day(4))
    got = pn.densify_calendar(b, sessions, members, start, end)
    dates = pn.session_dates(sessions, start, end).distinct()
    grid = pn.universe(members).crossJoin(dates)
    want = grid.join(null_non_finite(b), ["date", "ticker"], "left").select(got.columns)
    cols = got.columns
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(collect(got, cols), key=key) == sorted(collect(want, cols), key=key)
    assert got.count() == 2 * 4 + 1
