"""Equal-width histogram bins that agree with NumPy's edges.

``width_bucket`` puts the maximum into an extra bin and rounds differently at
the edges.  ``equal_width_bin`` computes NumPy's ``linspace`` edges and
assigns each value by comparing against them, so a value sitting exactly on
an edge lands where ``numpy.histogram`` puts it: bin ``i`` holds
``edge_i <= x < edge_{i+1}`` and the last bin also holds its upper edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.functions.columns import col


def adjusted_range(lo: float, hi: float) -> tuple[float, float]:
    """NumPy widens a degenerate range by 0.5 on each side."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def edge(i: Column, lo: Column | float, hi: Column | float, bins: int) -> Column:
    """The i-th of ``bins + 1`` equally spaced edges, the last one exactly ``hi``."""
    lo_c, hi_c = F.lit(lo) if not isinstance(lo, Column) else lo, F.lit(hi) if not isinstance(hi, Column) else hi
    step = (hi_c - lo_c) / F.lit(float(bins))
    return F.when(i >= bins, hi_c).otherwise(lo_c + i.cast("double") * step)


def equal_width_bin(x: str | Column, lo: Column | float, hi: Column | float, bins: int) -> Column:
    """Bin number 0..bins-1 of ``x`` in ``[lo, hi]``; NULL outside the range or for NULL."""
    x = col(x)
    lo_c = F.lit(lo) if not isinstance(lo, Column) else lo
    hi_c = F.lit(hi) if not isinstance(hi, Column) else hi
    norm = F.lit(float(bins)) / (hi_c - lo_c)
    raw = F.floor((x - lo_c) * norm).cast("int")
    first = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    lowered = F.when(x < edge(first, lo_c, hi_c, bins), first - 1).otherwise(first)
    raised = F.when(
        (x >= edge(lowered + 1, lo_c, hi_c, bins)) & (lowered != bins - 1), lowered + 1
    ).otherwise(lowered)
    return F.when((x >= lo_c) & (x <= hi_c), raised)
