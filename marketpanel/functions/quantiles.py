"""Exact quantiles without gathering or shuffling a column's values.

``percentile`` keeps every value of a group in one aggregation buffer, which does not survive a
column of billions of rows.  Here the first scan counts rows in buckets that keep the order of
numbers: sign, exponent and leading digits.  Only the buckets that hold a wanted rank are looked at
again, divided evenly between their least and greatest value, until a bucket holds one value
or few enough rows that its values can be counted one by one.  Bucket counts are summed before the
shuffle, so a few thousand rows per column and scan are all that moves.  All columns share the
scans.  Quantiles interpolate linearly between neighbouring order statistics, as pandas and
NumPy do by default.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.columns import finite

# First buckets per doubling of the value, and later ones per bucket.
OCTAVE_BUCKETS = 512
BUCKETS = 4096
# Rows of one bucket whose values may be counted one by one.
FETCH_LIMIT = 50_000


@dataclass
class _Region:
    """A bucket that holds wanted ranks: its column, bounds, rows before it and rows in it."""

    column: str
    low: float
    high: float
    before: int
    rows: int
    ranks: list[int]


def _ordered_bucket(v: Column) -> Column:
    """A bucket number that never falls as ``v`` rises: the logarithm's steps, mirrored for negative numbers."""
    # Doubles lie between 2^-1074 and 2^1024, so the shift keeps the steps of positive numbers positive.
    step = F.floor(F.log2(F.abs(v)) * OCTAVE_BUCKETS).cast("int") + 1100 * OCTAVE_BUCKETS
    return F.when(v == 0, F.lit(0)).otherwise(F.signum(v).cast("int") * step)


def _split(column: str, rows: list, before: int, ranks: list[int]) -> list[_Region]:
    """The buckets among ``rows`` (``low, high, w``) that hold one of ``ranks``."""
    found = []
    for row in sorted(rows, key=lambda r: r["low"]):
        own = [r for r in ranks if before <= r < before + row["w"]]
        if own:
            found.append(_Region(column, row["low"], row["high"], before, row["w"], own))
        before += row["w"]
    return found


def _narrow(values: DataFrame, regions: list[_Region]) -> list[_Region]:
    """Divide the given regions further, all in one scan."""
    v = F.col("v")
    part = F.lit(None).cast("struct<region:int,bucket:double>")
    for i, r in enumerate(regions):
        # Halved before they are subtracted, so that bounds of opposite signs can't overflow.
        width = r.high / 2 - r.low / 2
        place = (v / 2 - r.low / 2) / (width or 1.0)
        bucket = v if r.rows <= FETCH_LIMIT or not width else F.least(F.floor(place * BUCKETS), F.lit(BUCKETS - 1)).cast("double")
        inside = (F.col("name") == r.column) & (v >= r.low) & (v <= r.high)
        part = F.when(inside, F.struct(F.lit(i).alias("region"), bucket.alias("bucket"))).otherwise(part)
    parts = values.select(part.alias("part"), "v").where("part is not null").groupBy("part").agg(
        F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("w"))
    rows: dict[int, list] = {i: [] for i in range(len(regions))}
    for row in parts.collect():
        rows[row["part"]["region"]].append(row)
    return [new for i, r in enumerate(regions) for new in _split(r.column, rows[i], r.before, r.ranks)]


def _interpolate(stats: dict[int, float], positions: list[float], n: int) -> list[float]:
    result = []
    for h in positions:
        k = int(math.floor(h))
        lo, hi = stats[k], stats[min(k + 1, n - 1)]
        frac = h - k
        # NumPy's interpolation form, so results agree to the last bit.
        if not frac:
            result.append(lo)
        elif frac >= 0.5:
            result.append(hi - (hi - lo) * (1 - frac))
        else:
            result.append(lo + (hi - lo) * frac)
    return result


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float], cache: bool = False) -> dict[str, list[float | None]]:
    """Quantiles of the finite values of several columns; None for a column without any.

    ``df`` is scanned two to four times.  ``cache`` keeps its ``cols`` in between, for a table
    that is dear to compute.
    """
    if cache:
        kept = df.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return column_quantiles(kept, cols, probs)
        finally:
            kept.unpersist()
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), finite(F.col(c).cast("double")).alias("v")) for c in cols])
    values = df.select(F.inline(pairs)).where(F.col("v").isNotNull())
    buckets = values.groupBy("name", _ordered_bucket(F.col("v")).alias("b")).agg(
        F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("w"))
    first: dict[str, list] = {c: [] for c in cols}
    for row in buckets.collect():
        first[row["name"]].append(row)
    sizes = {c: sum(row["w"] for row in rows) for c, rows in first.items()}
    positions = {c: [(n - 1) * p for p in probs] for c, n in sizes.items() if n}
    open_ = []
    for c, own in positions.items():
        ranks = {k for h in own for k in (int(math.floor(h)), min(int(math.floor(h)) + 1, sizes[c] - 1))}
        open_ += _split(c, first[c], 0, sorted(ranks))
    stats: dict[str, dict[int, float]] = {c: {} for c in cols}
    while open_:
        for r in open_:
            if r.low == r.high:
                stats[r.column].update(dict.fromkeys(r.ranks, r.low))
        open_ = [r for r in open_ if r.low < r.high]
        open_ = _narrow(values, open_) if open_ else []
    return {c: _interpolate(stats[c], positions[c], sizes[c]) if sizes[c] else [None for _ in probs] for c in cols}


def exact_quantiles(values: DataFrame, probs: list[float], column: str = "v", cache: bool = False) -> list[float | None]:
    """Linear-interpolation quantiles of the non-NULL ``column`` (None when it has no values)."""
    return column_quantiles(values, [column], probs, cache)[column]
