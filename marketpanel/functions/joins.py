"""Join helpers: broadcast a dimension only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimension tables (companies, calendar days, regimes, sectors) hold at most a
# few hundred thousand short rows; anything larger is joined by shuffle instead.
BROADCAST_ROW_LIMIT = 500_000
BROADCAST_BYTE_LIMIT = 64 << 20


def _row_bytes(df: DataFrame):
    """About how many bytes a row takes: 16 per column and the length of every text.

    Columns of other types without a fixed width are measured by their text form.
    """
    size = F.lit(16 * max(len(df.columns), 1)).cast("long")
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(c), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))
    return size


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows and ``max_bytes`` bytes, else ``df`` unchanged.

    Both are measured in one aggregation, so a few rows with very long texts are not
    broadcast either; above the limits the planner falls back to a shuffle join.
    """
    rows, size = df.agg(F.count("*"), F.sum(_row_bytes(df))).first()
    return F.broadcast(df) if rows <= limit and (size or 0) <= max_bytes else df


def scalar_row(df: DataFrame):
    """The single row of a global aggregate, fetched to the driver (a handful of values)."""
    return df.first()
