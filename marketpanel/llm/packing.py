"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest.  The histogram of
piece lengths goes to the driver (one row per length), where column generation finds the
patterns; pieces are then ranked within their length class and the patterns handed out by
rank.  Ranking runs in salted groups with offsets, so no length is ranked by one task.

Defined results: a NULL or empty text is one piece that holds the end id only.  Repeated
rows are packed one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.bytelevel import load_encoder
from marketpanel.llm.cutting_stock import Slots, class_of, solve
from marketpanel.llm.words import slices
from marketpanel.session import ensure_checkpoint_dir

# Groups that pieces of one length class are ranked in.
SALTS = 64


def cut_documents(df: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens`` for pieces of at most ``capacity`` ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = df.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(tokenizer.value)
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            for first, last in slices(texts):
                for i, ids in enumerate(encoder.encode_batch(texts[first:last]), first):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        rows.append((i, start, len(piece) // 4, zlib.crc32(piece), total))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"], dtype="int64")
            out["doc_id"] = batch["doc_id"].to_numpy()[out["doc_id"].to_numpy()]
            yield out

    rows = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    ``pieces`` is read three times: pass a stored table.
    """
    spark = pieces.sparkSession

    @F.pandas_udf("long")
    def size_class(length: pd.Series) -> pd.Series:
        return pd.Series(class_of(length.to_numpy()))

    salted = pieces.withColumn("size", size_class("length")).withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)).cast("int"))
    groups = salted.groupBy("size", "salt").count().toPandas().sort_values(["size", "salt"], ignore_index=True)
    demand = groups.groupby("size")["count"].sum()
    slots = Slots(solve(demand.index.to_numpy(dtype=np.int64), demand.to_numpy(dtype=np.int64), capacity))
    before = groups.groupby("size")["count"].cumsum() - groups["count"]
    offsets = dict(zip(zip(groups["size"], groups["salt"], strict=True), before, strict=True))
    shared = spark.sparkContext.broadcast((slots, offsets))

    @F.pandas_udf("long")
    def sequence(size: pd.Series, salt: pd.Series, rank: pd.Series) -> pd.Series:
        slots, offsets = shared.value
        base = np.fromiter((offsets[key] for key in zip(size, salt, strict=True)), dtype=np.int64, count=len(size))
        return pd.Series(slots.sequence(size.to_numpy(), base + rank.to_numpy()))

    order = Window.partitionBy("size", "salt").orderBy("doc_id", "start", "ids_crc32")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank", "salt")
    return (
        salted.withColumn("rank", F.row_number().over(order) - 1)
        .withColumn("sequence_id", sequence("size", "salt", F.col("rank").cast("long")))
        .withColumn("offset", F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
        .drop("size", "salt", "rank")
    )


def pack_documents(df: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack all rows of ``df``; the pieces are stored once in the checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return pack(cut_documents(df, tokenizer_file, capacity, end_id, id_col, text_col).checkpoint(), capacity)
