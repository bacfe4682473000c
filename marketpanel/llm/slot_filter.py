"""A bit table of fixed size that tells which keys may be in a table, for filters ahead of a shuffle.

A set bit may be a coincidence, so a join or check must follow.  The table's size does not
depend on the data: more keys only let more rows through.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot_of(column: str, bits: int) -> Column:
    """The bit that stands for a key."""
    return F.pmod(F.xxhash64(column), F.lit(bits)).cast("long")


def bit_words(slots: DataFrame, *more: Column) -> DataFrame:
    """The set bits for the values of column ``slot``, 64 to a row, with aggregates of other columns for each row."""
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("slot", F.lit(64)).cast("int"))
    return slots.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(one).alias("bits"), *more)


def filled_table(filled: pd.DataFrame, bits: int) -> np.ndarray:
    """The bit table of the collected rows of ``bit_words``."""
    table = np.zeros(bits // 64, dtype=np.int64)
    table[filled["word"].to_numpy(dtype=np.int64)] = filled["bits"].to_numpy(dtype=np.int64)
    return table


def bit_table(slots: DataFrame, bits: int) -> np.ndarray:
    """Bits set for the values of column ``slot``; at most ``bits / 64`` rows reach the driver."""
    return filled_table(bit_words(slots).toArrow().to_pandas(), bits)


def contains(table: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set."""
    return (table[slot // 64] >> (slot % 64)) & 1 == 1


def _marked(df: DataFrame, ids: DataFrame, id_col: str, bits: int) -> DataFrame:
    """``df`` with ``__maybe``: whether a row's id may be in ``ids``."""
    table = df.sparkSession.sparkContext.broadcast(bit_table(ids.select(slot_of(id_col, bits).alias("slot")), bits))

    @F.pandas_udf("boolean")
    def maybe(slot: pd.Series) -> pd.Series:
        return pd.Series(contains(table.value, slot.to_numpy(dtype=np.int64)))

    return df.withColumn("__maybe", maybe(slot_of(id_col, bits)))


def drop_ids(df: DataFrame, ids: DataFrame, id_col: str = "doc_id", bits: int = 1 << 23) -> DataFrame:
    """``df`` without the rows whose id is in ``ids`` (one column of that name); only rows that may be are shuffled."""
    marked = _marked(df, ids, id_col, bits)
    return marked.where("not __maybe").union(marked.where("__maybe").join(ids, id_col, "left_anti").select(marked.columns)).drop("__maybe")


def keep_ids(df: DataFrame, ids: DataFrame, id_col: str = "doc_id", bits: int = 1 << 23) -> DataFrame:
    """The rows of ``df`` whose id is in ``ids`` (one column of that name); only rows that may be are shuffled."""
    return _marked(df, ids, id_col, bits).where("__maybe").join(ids, id_col, "left_semi").select(df.columns)
