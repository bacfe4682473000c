"""Every text beside its successor by id, and fingerprints of both and of an edit that splices them.

Rows are dealt into ranges of ids that start at ids found in the table.  Each range also
gets a copy of the next range's first row (the last one that of the first), so a task sees
every row's successor while it streams its ranges in order; no window spans the table.

Defined results: NULL texts count as empty.  In a table of one row the row follows itself.
Rows that repeat an id stand in the order of their texts.  Rows with a NULL id have no place in
that order and are left out.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm import order_minhash

# Id ranges for each shuffle partition; several of them even out what a partition gets.
RANGES_PER_PARTITION = 4


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_successors(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``text``) in sorted id ranges, each closed by the row that follows it (``copy``)."""
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = partitions * RANGES_PER_PARTITION
    ids = rows.select(F.col("doc_id").cast("long").alias("doc_id"))
    least = ids.agg(F.min("doc_id")).first()[0]
    if least is None:
        return rows.select(F.lit(0).alias("part"), "doc_id", "text", F.lit(False).alias("copy")).limit(0)
    cuts = ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    largest = np.iinfo(np.int64).max
    bounds = np.array(sorted({least, *(min(int(cut), largest) for cut in cuts)}), dtype=np.int64)

    def part_of(starts: np.ndarray) -> Column:
        return F.pandas_udf(lambda ids: pd.Series(np.searchsorted(starts, ids.to_numpy(), side="right") - 1), "int")("doc_id")

    # Quantiles are doubles, which long ids don't survive: each range starts at the least id found in it.
    found = ids.groupBy(part_of(bounds).alias("part")).agg(F.min("doc_id").alias("start")).collect()
    starts = np.array(sorted(row["start"] for row in found), dtype=np.int64)
    heads = spark.createDataFrame([(int(s), (i - 1) % len(starts)) for i, s in enumerate(starts)], "doc_id long, part int")
    copies = rows.join(F.broadcast(heads), "doc_id").groupBy("part", "doc_id").agg(F.min("text").alias("text"))
    own = rows.select(part_of(starts).alias("part"), "doc_id", "text", F.lit(False).alias("copy"))
    return (
        own.union(copies.select("part", "doc_id", "text", F.lit(True).alias("copy")))
        .repartition(partitions, "part").sortWithinPartitions("part", "copy", "doc_id", "text")
    )


def fingerprint_with_edit(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its splice with the next one, and how like they are.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; the last two are shares of agreeing fingerprint parts, 0 to 1.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            rest = rows.tail(1)
            texts, at = rows["text"].tolist(), np.flatnonzero(~rows["copy"].to_numpy()[:-1])
            if not len(at):
                continue
            edited = [splice(texts[i], texts[i + 1]) for i in at.tolist()]
            own, other = order_minhash.sketch(texts), order_minhash.sketch(edited)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy()[at],
                "n_chars": [len(texts[i]) for i in at.tolist()],
                "edited_sha256": [hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited],
                "fingerprint": order_minhash.to_text(own[at]),
                "edited_fingerprint": order_minhash.to_text(other),
                "near_edited": order_minhash.likeness(own[at], other),
                "near_next": order_minhash.likeness(own[at], own[at + 1]),
            })

    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return with_successors(rows.where(F.col("doc_id").isNotNull())).mapInPandas(run, schema)
