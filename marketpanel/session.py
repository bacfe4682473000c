"""Session construction for running the jobs outside an existing application."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "marketpanel", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    Joins on ``(date, ticker)`` may reuse a partitioning by ticker alone
    (``spark.sql.requireAllClusterKeysForCoPartition=false``): the panel is
    hashed by ticker for its per-ticker windows, and its joins with the second
    venue and the daily sentiment then shuffle only those inputs, not the
    panel again.

    On a cluster leave ``master`` unset so the launcher's settings apply.  A
    checkpoint folder is set only when the session has none configured.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``; ``fallback`` only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or fallback
    if path and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()
