"""Connected components of a link table, as joins and aggregations that halve the paths each time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``) but the smallest of each component.

    Alternating star contraction: first every node hands its larger neighbours to its
    smallest one, then its smaller ones.  Lineage is cut after each step with a checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        moved = larger.join(root, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = moved.union(root).distinct().checkpoint()
        last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
