"""The run summary: one nested metrics document for the study, saved as JSON.

Each section is a small aggregate computed by Spark; only those few rows
reach the driver, where they are nested into one document.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import evaluate as ev
from marketpanel.operators import explore as ex
from marketpanel.operators import news
from marketpanel.operators import panel as pn
from marketpanel.operators.frames import CUTOFF, time_split
from marketpanel.plans.evaluate import RULE_MODELS
from marketpanel.plans.inputs import Inputs
from marketpanel.sources.tables import output_path


def _rows(df: DataFrame) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def _plain(value):
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def summary_document(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> dict:
    t = Inputs(spark, data_dir)
    labelled = pn.join_company(t.labelled_bars(), t.companies(), ["sector"])
    overview = _rows(ex.dataset_overview(labelled))[0]
    balance = _rows(ex.class_balance(time_split(labelled, cutoff)))
    with_news = news.join_sentiment(labelled.select("date", "ticker"), t.daily_sentiment())
    coverage = _rows(ex.news_coverage(with_news, cutoff))
    preds = ev.rule_predictions(t.test_rows(cutoff), RULE_MODELS)
    leaderboard = _rows(ev.model_leaderboard(preds).orderBy("rank"))
    scorecard = ev.sector_scorecard(preds)
    lift = _rows(ev.sector_lift_summary(ev.best_model_by_sector(scorecard)))[0]
    means = _rows(ev.model_sector_means(scorecard).orderBy("model"))
    return _plain(
        {
            "dataset": overview,
            "split": {"cutoff": cutoff, "scopes": sorted(balance, key=lambda r: r["scope"])},
            "news_coverage": sorted(coverage, key=lambda r: r["scope"]),
            "leaderboard": leaderboard,
            "sector_lift": lift,
            "model_sector_means": means,
        }
    )


def summary_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The summary document written as JSON, returned as one row with the text and its top-level figures."""
    doc = summary_document(spark, data_dir)
    text = json.dumps(doc, sort_keys=True)
    path = out_dir or output_path(spark, "summary_metrics", data_dir)
    row = spark.createDataFrame([(text,)], "document string")
    row.coalesce(1).write.mode("overwrite").text(path)
    stored = spark.read.text(path).withColumnRenamed("value", "document")
    ds = doc["dataset"]
    return stored.select(
        F.lit(ds["rows"]).cast("long").alias("rows"),
        F.lit(ds["tickers"]).cast("long").alias("tickers"),
        F.lit(ds["sectors"]).cast("long").alias("sectors"),
        F.lit(doc["sector_lift"]["positive"]).cast("long").alias("sectors_beating_majority"),
        "document",
    )
