"""Inputs that are incomplete, come as folders of part files, or change while a session runs."""

import os
import tempfile

import pytest

from marketpanel.plans import models, panel
from marketpanel.sources.tables import output_path
from marketpanel.streaming.scoring import resumable_news_scoring, scored_stream


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("column", ["date", "ticker", "close"])
def test_bars_without_a_required_column_are_refused(spark, sf001, folder, column):
    spark.read.parquet(f"{sf001}/bars.parquet").drop(column).write.parquet(f"{folder}/bars.parquet")
    with pytest.raises(ValueError, match=column):
        panel.ingest_bars(spark, folder)
    assert not os.path.exists(output_path(spark, "clean_bars", folder))


def test_part_files_are_scored_once_and_a_lost_output_is_rebuilt(spark, sf001, folder):
    raw = spark.read.parquet(f"{sf001}/headlines.parquet")
    raw.repartition(5).write.parquet(f"{folder}/headlines.parquet")
    want = scored_stream(raw).count()
    previous = spark.conf.get("marketpanel.output.dir")
    try:
        spark.conf.set("marketpanel.output.dir", f"{folder}/out")
        assert [resumable_news_scoring(spark, folder).count() for _ in range(2)] == [want, want]
        os.rename(f"{folder}/out", f"{folder}/moved")
        assert resumable_news_scoring(spark, folder).count() == want > 0
    finally:
        spark.conf.set("marketpanel.output.dir", previous)


def test_replaced_input_gets_a_new_model_frame(spark, sf001, folder):
    spark.read.parquet(f"{sf001}/bars.parquet").write.parquet(f"{folder}/bars.parquet")
    first = models._key(spark, folder, "frame")
    assert models._key(spark, folder, "frame") == first
    models._STORE[first] = ()
    spark.read.parquet(f"{sf001}/bars.parquet").where("date < '2020-01-01'").write.mode("overwrite").parquet(f"{folder}/bars.parquet")
    assert models._key(spark, folder, "frame") != first and first not in models._STORE
