"""Mix sources to target weights by a threshold on each document's hash.

A source's share of the mix is its weight's share of all words, but no more than
``most_repeats`` times what the source has; what it can't take is shared out again.  Whole
rounds of a source are taken first.  For the rest, a histogram of words over the leading bits
of the hash shows which bucket the threshold falls in, and only the documents of that bucket
are counted again by further bits.  Nothing is sorted, a larger budget only adds documents, and
the same documents are taken in every run.

Defined results: a NULL text has no words.  Rows with a NULL source form a source of their
own.  A source without a weight takes no words.  Rows that are equal in id and text are taken
alike.  An empty table gives an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.joins import broadcast_if_small
from marketpanel.session import ensure_checkpoint_dir

# A run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# The hash has HASH_BITS bits; each histogram looks at BUCKET_BITS more of them.
HASH_BITS, BUCKET_BITS = 60, 10


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size, hash``, stored: all that the mix needs to know of the documents."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col, text), 64 - HASH_BITS).alias("hash"),
    ).checkpoint()


def share_out(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: shares by weight, none above its limit.

    Only sums reach the driver.  Each step fixes the sources at their limit and raises the
    words per weight for the others, until no further source reaches its limit.
    """
    limit = F.col("source_size") * most_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, F.lit(False)
    while True:
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (taken or 0)) / weight if weight else level
        if raised <= level:
            break
        level = raised
        full = limit <= F.col("weight") * F.lit(level)
    return sources.withColumn("target", F.least(F.lit(level) * F.col("weight"), limit.cast("double")))


def find_thresholds(sized: DataFrame, needs: DataFrame) -> DataFrame:
    """``source, cut`` for every source of ``needs``: its documents with a hash below ``cut`` hold about ``need`` words.

    The document on the border is in if that comes nearer to ``need``.
    """
    found = None
    open_, known = needs.select("source", "need", F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("bucket")), 0
    while known < HASH_BITS:
        inside = F.shiftright("hash", HASH_BITS - known) == F.col("bucket")
        known += BUCKET_BITS
        rows = sized.withColumnRenamed("source", "of").join(broadcast_if_small(open_), F.col("of").eqNullSafe(F.col("source"))).where(inside)
        sums = rows.groupBy("source", "need", "before", F.shiftright("hash", HASH_BITS - known).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        sums = sums.withColumn("upto", F.col("before") + F.sum("size").over(order))
        border = sums.where((F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("size") < F.col("need"))).checkpoint()
        before = F.col("upto") - F.col("size")
        nearer = F.col("upto") - F.col("need") <= F.col("need") - before
        single = F.col("low") == F.col("high")
        done = border.where(single).select("source", F.when(nearer, F.col("low") + 1).otherwise(F.col("low")).alias("cut"))
        found = done if found is None else found.union(done)
        open_ = border.where(~single).select("source", "need", before.alias("before"), "bucket")
        if open_.isEmpty():
            break
    return found


def mix_sources(sized: DataFrame, weights: DataFrame, most_repeats: int = 3) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``measure``.

    ``weights`` has one row per source: ``source, weight``.  ``taken`` counts the words that the mix
    takes from the document, up to ``most_repeats`` times its size.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("of"), "weight")
    sources = sizes.join(named, F.col("of").eqNullSafe(F.col("source")), "left").drop("of").fillna(0, ["weight"]).checkpoint()
    shared = share_out(sources, most_repeats)
    rounds = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    shared = shared.withColumn("rounds", rounds).withColumn("need", F.col("target") - F.col("rounds") * F.col("source_size"))
    cuts = find_thresholds(sized, shared.where("need > 0")).withColumnRenamed("source", "of")
    plan = shared.join(cuts, F.col("of").eqNullSafe(F.col("source")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "rounds", F.coalesce("cut", F.lit(0)).alias("cut"))
    planned = sized.join(broadcast_if_small(plan), F.col("of").eqNullSafe(F.col("source")))
    taken = F.col("size") * (F.col("rounds") + (F.col("hash") < F.col("cut")).cast("long"))
    return planned.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
