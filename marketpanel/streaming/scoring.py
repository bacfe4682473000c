"""Resumable headline scoring as a Structured Streaming job.

Headline files are read as a file stream, cleaned and scored, and appended
to a Parquet table.  The checkpoint records which files each micro-batch
consumed and the file sink commits each batch atomically, so a job stopped
at any point resumes where it left off: no article is scored twice and none
is lost.  ``trigger(availableNow=True)`` drains whatever has arrived and then
stops, which suits a scheduled batch run as well as a long-lived stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import news
from marketpanel.sources.tables import SCHEMAS, output_path

SCORED_COLUMNS = ["article_id", "date", "ticker", "headline", "label", "confidence"]


def scored_stream(raw_stream: DataFrame, scorer_factory=None) -> DataFrame:
    """Clean and score a stream (or a batch) of raw headline rows, keeping the article id."""
    cleaned = news.clean_headlines(raw_stream, keep=("article_id",))
    if scorer_factory is not None:
        return news.score_with_model(cleaned, scorer_factory).drop("failed")
    return news.keyword_scores(cleaned)


def resumable_scoring(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    scorer_factory=None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score every headline file under ``source`` not yet scored, append to ``sink``, return the sink.

    ``source`` is a folder of Parquet headline files or a pattern of files and folders;
    ``checkpoint`` must live on storage shared by the cluster.  A batch takes all files that
    have arrived unless ``files_per_batch`` says otherwise.
    """
    reader = spark.readStream.schema(SCHEMAS["headlines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = scored_stream(reader.parquet(source), scorer_factory).select(*SCORED_COLUMNS)
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(sink)


def resumable_news_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the headline files of ``data_dir`` through scoring; a rerun only scores new files.

    Progress lies inside the output folder, so a removed output is rebuilt in full.
    """
    sink = output_path(spark, "scored_headlines", data_dir)
    return resumable_scoring(spark, os.path.join(data_dir, "headlines*.parquet"), sink, os.path.join(sink, "_progress"))
