"""Null-safe scalar column expressions shared by every operator.

Market data arrives with NaN, infinities and zero prices.  Spark treats NaN as
a value (``NaN > 0`` is true) and, under ANSI mode, ``/`` raises on a zero
divisor, so every operator goes through these helpers instead of raw
arithmetic.  All of them are built-in Catalyst expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

# Java regular expression for "has at least one character that is not Unicode
# white space"; ``trim`` only removes ASCII spaces and would keep tab-only text.
VISIBLE_TEXT = r"[^\p{IsWhite_Space}]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and +-inf become NULL)."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` with NULL for a zero or NULL denominator."""
    return F.try_divide(col(num), col(den))


def change(cur: str | Column, prev: str | Column) -> Column:
    """Relative change ``cur / prev - 1``; NULL when either side is NULL or prev is 0."""
    return ratio(cur, prev) - F.lit(1.0)


def positive_log(c: str | Column) -> Column:
    """Natural log where the argument is strictly positive, else NULL."""
    c = col(c)
    return F.when(c > 0, F.ln(c))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clip into ``[lo, hi]`` keeping NULL as NULL (``greatest`` alone would turn NULL into lo)."""
    c = col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def vendor_symbol(c: str | Column) -> Column:
    """Vendor symbol form: every '.' class separator becomes '-' (``BRK.B`` -> ``BRK-B``)."""
    return F.translate(col(c), ".", "-")


def has_visible_text(c: str | Column) -> Column:
    """True when the string holds a character other than Unicode white space."""
    c = col(c)
    return c.isNotNull() & c.rlike(VISIBLE_TEXT)


def blank_to(c: str | Column, label: str) -> Column:
    """Replace NULL, empty or white-space-only strings with ``label``."""
    c = col(c)
    return F.when(has_visible_text(c), c).otherwise(F.lit(label))


def up_flag(c: str | Column) -> Column:
    """1 when the value is strictly positive, else 0 (NULL counts as not up)."""
    return F.when(col(c) > 0, F.lit(1)).otherwise(F.lit(0))


def correlation(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation aggregate over complete pairs.

    Both sides are masked to rows where both are present; the result is NULL
    for fewer than two pairs or a constant side (``F.corr`` divides by zero).
    """
    a, b = col(a), col(b)
    both = a.isNotNull() & b.isNotNull()
    am, bm = F.when(both, a), F.when(both, b)
    return F.try_divide(F.covar_samp(am, bm), F.stddev_samp(am) * F.stddev_samp(bm))
