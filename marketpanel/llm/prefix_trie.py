"""The tree of shared conversation openings, with totals for every subtree.

Conversations that begin with the same turns share nodes.  Each node is known by a hash of
all turns up to it, so the tree needs no pass per level.  Totals go up the tree in bands of
``BAND`` levels: a node adds its share only to its ancestors within its own band.  Below the
top band, the nodes on the last level of each band first receive all that lies beneath them.
These form a tree of their own, ``BAND`` times shallower, which is summed up the same way.
So no row is copied more than ``BAND`` times, and the steps grow with the logarithm of the
longest conversation.

Defined results: a NULL role or text counts as empty.  Turns are taken by number, NULL first;
those with equal numbers are taken in the order of their hashes, so repeated rows are turns
of their own.  Rows with a NULL conversation id belong to no conversation and are left out.
An empty table has no nodes.  Extra columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.session import ensure_checkpoint_dir

# Levels of one band.
BAND = 32

_KEY = ["k1", "k2"]


def trace_paths(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One stored row per conversation and node on its way: the input of the other functions.

    ``ids`` names all conversations in its column ``id_col``; those without turns end at the
    root.  By default these are the ids in ``turns``.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    own = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), F.lit(1).alias("level"), F.col(turn_col).alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"),
        F.char_length(text).cast("long").alias("size"),
    )
    roots = (turns if ids is None else ids).select(F.col(id_col).alias("conv_id")).where("conv_id is not null").distinct()
    zero = F.lit(0).cast("long")
    roots = roots.select("conv_id", F.lit(0).alias("level"), F.lit(None).cast(own.schema["turn"].dataType).alias("turn"),
                         zero.alias("h1"), zero.alias("h2"), zero.alias("size"))
    order = Window.partitionBy("conv_id").orderBy("level", "turn", "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # A turn's hash depends on its depth, so the exclusive or over a path tells orders apart.
    placed = lambda h: F.when(F.col("depth") > 0, F.xxhash64(h, "depth")).otherwise(zero)
    rows = (
        roots.union(own)
        .withColumn("depth", F.row_number().over(order) - 1)
        .withColumn("last", F.lead("level").over(order).isNull())
        .withColumns({"k1": F.bit_xor(placed("h1")).over(so_far), "k2": F.bit_xor(placed("h2")).over(so_far)})
        .withColumn("trail", F.collect_list(F.struct(*_KEY)).over(order.rowsBetween(-BAND, 0)))
    )
    ensure_checkpoint_dir(turns.sparkSession)
    return rows.select("conv_id", "depth", *_KEY, "last", "size", "trail").checkpoint()


def _levels_above(depth: Column) -> Column:
    """How many ancestors a node has within its band; the root belongs to the first one."""
    return F.when(depth <= BAND, depth).otherwise(F.pmod(depth - 1, F.lit(BAND)))


def _own_band(rows: DataFrame) -> DataFrame:
    """Cut ``trail`` to the node and its ancestors in its band; ``above`` is the last node of the band above."""
    count = _levels_above(F.col("depth")) + 1
    above = F.when(F.col("depth") > BAND, F.try_element_at("trail", -(count + 1)))
    return rows.withColumns({"above": above, "trail": F.slice("trail", -count, count)})


def _add_up(nodes: DataFrame, paths: DataFrame, deepest: int, totals: list[str]) -> DataFrame:
    """``k1, k2`` and the sums of ``totals`` over each node's subtree.

    ``nodes`` has ``k1, k2, depth, trail`` and the nodes' own values; ``paths`` has the rows
    of single conversations, from which the trails of the shallower tree are taken.
    """
    banded = _own_band(nodes)
    if deepest > BAND:
        inner = F.pmod("depth", F.lit(BAND)) != 0
        beneath = banded.where(inner & F.col("above").isNotNull()).select("above.*", *totals)
        own = banded.where(~inner).select(*_KEY, *totals)
        own = own.union(beneath).groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in totals])
        # Every BAND-th node of each conversation: a tree with the same root.
        order = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-BAND, 0)
        sparse = paths.where(F.pmod("depth", F.lit(BAND)) == 0).select("conv_id", (F.col("depth") / BAND).cast("int").alias("depth"), *_KEY)
        sparse = sparse.withColumn("trail", F.collect_list(F.struct(*_KEY)).over(order))
        trails = sparse.groupBy(*_KEY).agg(F.any_value("depth").alias("depth"), F.any_value("trail").alias("trail"))
        complete = _add_up(trails.join(own, _KEY), sparse, deepest // BAND, totals)
        ends = banded.where(~inner & (F.col("depth") > 0)).select(*_KEY, "trail").join(complete, _KEY)
        banded = banded.where(inner | (F.col("depth") == 0)).select(*_KEY, "trail", *totals).union(ends)
    shares = banded.select(F.explode("trail").alias("to"), *totals).select("to.*", *totals)
    return shares.groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in totals])


def summarise_nodes(paths: DataFrame) -> DataFrame:
    """One row per node of the tree of ``trace_paths``.

    A node is named by its smallest conversation ``conv_id`` and its ``depth``.  ``n_convs``
    conversations pass through it, ``n_ends`` end there.  Over the subtree, ``n_leaves``
    counts nodes without children and ``saved`` the characters that sharing nodes saves.
    ``k1, k2`` is the node's hash, ``parent_conv_id`` the name of its parent (NULL at the root).
    """
    nodes = paths.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"),
        F.max("size").alias("size"), F.max("depth").alias("depth"), F.any_value("trail").alias("trail"),
    )
    valued = nodes.withColumns({
        "n_leaves": (F.col("n_convs") == F.col("n_ends")).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("size"),
    })
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    totals = _add_up(valued, paths, deepest, ["n_leaves", "saved"])
    parent = F.try_element_at("trail", F.lit(-2))
    named = nodes.select(*_KEY, "conv_id", "depth", "n_convs", "n_ends", parent.k1.alias("p1"), parent.k2.alias("p2"))
    children = named.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    full = named.join(totals, _KEY).join(children, _KEY, "left").fillna(0, ["n_children"])
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return full.join(parents, ["p1", "p2"], "left").drop("p1", "p2")


def digest_ends(paths: DataFrame) -> DataFrame:
    """``k1, k2, ends_sha256`` of every node where conversations end: the hash of their ids, ascending, joined by commas.

    The ids stream through in order, so any number of equal conversations fits in memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in batch.groupby(_KEY, sort=False)["conv_id"]:
                text = ",".join(map(str, ids.tolist())).encode()
                if key == node:
                    digest.update(b"," + text)
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=[*_KEY, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*_KEY, "ends_sha256"])

    ends = paths.where("last").select(*_KEY, "conv_id").repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
    return ends.mapInPandas(run, "k1 long, k2 long, ends_sha256 string")
