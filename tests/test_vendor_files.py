"""Vendor files of every layout, and stored tables brought up to date with them."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from marketpanel.operators.panel import bar_gaps
from marketpanel.plans import panel
from marketpanel.sources.tables import latest_version, write_version
from marketpanel.sources.vendor_files import merge_deliveries, normalize_bars, read_csv_dir

BARS = "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double"


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def files(spark, *contents):
    """Deliveries made up for the tests, one a day."""
    rows = [(i, f"{i}.csv", dt.datetime(2025, 5, i), text) for i, text in enumerate(contents, 1)]
    return spark.createDataFrame(rows, "file_id long, file_name string, received timestamp, content string")


def values(df):
    return sorted((str(r.date), r.ticker, r.open, r.high, r.low, r.close, r.adj_close, r.volume) for r in df.collect())


def test_layouts_and_spellings_give_the_same_bars(spark):
    long = "Date,Ticker,Open,High,Low,Close,Adj Close,Volume\n2025-01-02,A B,1,2,0.5,1.5,1.4,100\n2025-01-02,C,7,,n/a,-,inf,1e2\n"
    mixed = " ADJ_CLOSE,volume,Dividends,TICKER , Date,low,close,HIGH,open\r\n1.4,100,0,A B,2025-01-02,0.5,1.5,2,1\r\n\r\nNaN,100,0,C,2025-01-02,1d,0x1p3,,7\r\n"
    wide = "C|volume,A B|AdjClose,date,A B|Open,A B|High,A B|Low,A B| close,A B|Volume,C|open,D|Open\n100,1.4,2025-01-02,1,2,.5,1.5,+100,7,\n"
    wanted = [("2025-01-02", "A B", 1.0, 2.0, 0.5, 1.5, 1.4, 100.0), ("2025-01-02", "C", 7.0, None, None, None, None, 100.0)]
    for text in (long, mixed, wide):
        assert values(normalize_bars(files(spark, text))) == wanted
    assert [r.line for r in normalize_bars(files(spark, mixed)).orderBy("line").collect()] == [2, 4]


def test_only_real_days_count_and_empty_long_rows_stay(spark):
    text = "Date,Ticker,Close\n2025-02-30,A,1\n15/01/2025,A,1\n,A,1\n2025-02-28,A\n2025-03-01\n"
    assert [(str(r.date), r.ticker, r.close, r.line) for r in normalize_bars(files(spark, text)).orderBy("line").collect()] == [
        ("2025-02-28", "A", None, 5), ("2025-03-01", None, None, 6)]
    assert normalize_bars(files(spark, "Date,A|Close\n2025-02-28,\n")).count() == 0


@pytest.mark.parametrize("text", ["Ticker,Close\nA,1\n", "Ticker,Close", "", None])
def test_a_file_without_a_date_column_fails_and_leaves_the_stored_table(spark, folder, text):
    good = files(spark, "Date,Ticker,Close\n2025-01-02,A,1\n")
    good.write.parquet(f"{folder}/vendor_files.parquet")
    assert panel.load_vendor_files(spark, folder, f"{folder}/out").count() == 1
    files(spark, "Date,Ticker,Close\n2025-01-02,B,1\n", text).write.mode("overwrite").parquet(f"{folder}/vendor_files.parquet")
    with pytest.raises(PySparkException, match="without a date column"):
        panel.load_vendor_files(spark, folder, f"{folder}/out")
    assert [r.ticker for r in latest_version(spark, f"{folder}/out").collect()] == ["A"]


def test_a_folder_of_files_is_read_whole(spark, folder):
    for name, text in {"b.csv": "Close,Date,Ticker\n2,2025-01-03,B\n", "a.csv": "Date,A|Close\n2025-01-02,1\n", "notes.txt": "no bars"}.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write(text)
    found = read_csv_dir(spark, folder)
    assert sorted(r.file_name for r in found.collect()) == ["a.csv", "b.csv"] and found.where("received is null").count() == 0
    assert [(t, c) for _, t, _, _, _, c, _, _ in values(normalize_bars(found))] == [("A", 1.0), ("B", 2.0)]


def test_the_latest_value_of_each_field_wins(spark):
    day = dt.date(2025, 1, 2)
    stored = spark.createDataFrame([(day, "A", 1.0, 2.0, 0.5, 1.5, float("nan"), 100.0), (day, "Z", 9.0, None, None, None, None, None)], BARS)
    first = "Date,Ticker,Open,Close,Volume\n2025-01-02,A,1.1,,\n2025-01-02,A,1.2,1.7,\n2025-01-03,N,5,5,5\n"
    second = "Date,Ticker,Close\n2025-01-02,A,1.8\n2025-01-02,A,\n"
    delivered = normalize_bars(files(spark, first, second))
    wanted = [("2025-01-02", "A", 1.2, 2.0, 0.5, 1.8, None, 100.0), ("2025-01-02", "Z", 9.0, None, None, None, None, None),
              ("2025-01-03", "N", 5.0, None, None, 5.0, None, 5.0)]
    merged = merge_deliveries(stored, delivered)
    assert values(merged) == wanted
    assert values(merge_deliveries(merged, delivered)) == wanted
    assert values(merge_deliveries(stored, delivered.orderBy("line", ascending=False))) == wanted
    assert values(merge_deliveries(stored, delivered.limit(0)))[0][:7] == ("2025-01-02", "A", 1.0, 2.0, 0.5, 1.5, None)


def test_a_stored_table_is_refreshed_in_place(spark, sf0001, folder):
    first = panel.refresh_bars(spark, sf0001, folder)
    before = values(first)
    assert values(panel.refresh_bars(spark, sf0001, folder)) == before
    assert values(first) == before and values(latest_version(spark, folder)) == before


def test_versions_are_numbered_past_unfinished_ones(spark, folder):
    assert latest_version(spark, folder) is None
    write_version(spark.range(1), folder)
    os.makedirs(f"{folder}/version=2")
    assert latest_version(spark, folder).count() == 1
    grown = latest_version(spark, folder).union(spark.range(5))
    assert write_version(grown, folder).count() == 6 and os.path.isdir(f"{folder}/version=3")


def test_runs_of_missing_sessions(spark):
    # Thursday, Friday, Monday, Tuesday, Wednesday.
    days = [dt.date(2025, 5, d) for d in (1, 2, 5, 6, 7)]
    sessions = spark.createDataFrame([(d,) for d in days], "session_date date")
    held = {"gap": [0, 3], "full": [0, 1, 2], "one": [2], "two": [0, 2, 4], "repeated": [1, 1, 3]}
    rows = [(days[i], t) for t, own in held.items() for i in own] + [(dt.date(2025, 5, 3), "full"), (dt.date(2025, 5, 10), "one")]
    found = {(r.ticker, r.first_missing.day, r.last_missing.day, r.missing) for r in bar_gaps(spark.createDataFrame(rows, "date date, ticker string"), sessions).collect()}
    assert found == {("gap", 2, 5, 2), ("two", 2, 2, 1), ("two", 6, 6, 1), ("repeated", 5, 5, 1)}


def test_exported_files_load_back_as_the_same_bars(spark, sf0001, folder):
    found = panel.export_wide_files(spark, sf0001, f"{folder}/wide").collect()
    again = panel.export_wide_files(spark, sf0001, f"{folder}/wide").orderBy("year").collect()
    assert [tuple(r)[::2] for r in sorted(found)] == [tuple(r)[::2] for r in again]
    files = read_csv_dir(spark, f"{folder}/wide/*")
    assert sorted(r.file_name for r in files.collect()) == sorted(r.file_name for r in again)
    bars = merge_deliveries(spark.read.parquet(f"{sf0001}/bars.parquet"), normalize_bars(files).limit(0))
    filled = bars.where("coalesce(open, high, low, close, adj_close, volume) is not null")
    assert values(normalize_bars(files)) == values(filled)
    assert sum(r.cells for r in again) == sum(v is not None for row in values(filled) for v in row[2:])
    assert sum(r.lines for r in again) == bars.select("date").distinct().count()


def test_a_ticker_that_would_break_the_header_stops_the_export(spark, folder):
    row = (dt.date(2025, 1, 2), "A,B", *[1.0] * 6)
    spark.createDataFrame([row], BARS).write.parquet(f"{folder}/bars.parquet")
    with pytest.raises(ValueError, match="A,B"):
        panel.export_wide_files(spark, folder, f"{folder}/wide")
    assert not os.path.exists(f"{folder}/wide")
