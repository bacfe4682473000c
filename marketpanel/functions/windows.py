"""Per-ticker window specifications and guarded trailing statistics.

Every trailing statistic is a row frame over ``partitionBy(ticker)
.orderBy(date)``.  A frame at the start of a history, or one holding a
missing value, is shorter than requested; pandas returns NaN there, Spark
would aggregate the partial frame.  The guards below count the non-NULL
values in the frame and return NULL unless enough are present.

All expressions built on one partition/order specification are planned by
Catalyst into a single exchange and sort, whatever their frames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketpanel.functions.columns import col


def series(key: str = "ticker", order: str = "date") -> WindowSpec:
    """Rows of one ticker in date order."""
    return Window.partitionBy(key).orderBy(order)


def trailing(spec: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return spec.rowsBetween(1 - n, 0)


def history(spec: WindowSpec) -> WindowSpec:
    """All rows up to and including the current one."""
    return spec.rowsBetween(Window.unboundedPreceding, 0)


def carried_forward(c: str | Column, spec: WindowSpec) -> Column:
    """Latest non-NULL value at or before the current row."""
    return F.last(col(c), ignorenulls=True).over(history(spec))


class SharedWindow:
    """Lags and trailing statistics of named columns, each computed once and read by all who ask for it.

    Spark computes a window expression anew wherever it is written.  ``add`` puts lags, counts,
    means and deviations into columns of their own; functions that are handed a ``SharedWindow``
    in place of a specification then read these columns.
    """

    def __init__(self, spec: WindowSpec):
        self.spec = spec

    def add(self, df: DataFrame, lags: dict[str, Iterable[int]] | None = None, stats: dict[str, Iterable[int]] | None = None) -> DataFrame:
        """``df`` with the lags of each column by rows, and its statistics over each window length."""
        columns = {self.name("lag", c, n): F.lag(c, n).over(self.spec) for c, rows in (lags or {}).items() for n in sorted(set(rows))}
        for c, lengths in (stats or {}).items():
            for n in sorted(set(lengths)):
                frame = trailing(self.spec, n)
                columns |= {self.name(kind, c, n): f(c).over(frame) for kind, f in _STATISTICS.items()}
        return df.withColumns(columns)

    @staticmethod
    def name(kind: str, column: str, n: int) -> str:
        return f"_{kind}_{column}_{n}"


_STATISTICS = {"count": F.count, "avg": F.avg, "stddev_samp": F.stddev_samp}

Rows = WindowSpec | SharedWindow


def lagged(c: str, n: int, spec: Rows) -> Column:
    """The value ``n`` rows earlier."""
    return F.col(spec.name("lag", c, n)) if isinstance(spec, SharedWindow) else F.lag(c, n).over(spec)


def _statistic(kind: str, c: str | Column, spec: Rows, n: int) -> Column:
    return F.col(spec.name(kind, c, n)) if isinstance(spec, SharedWindow) else _STATISTICS[kind](col(c)).over(trailing(spec, n))


def _guarded(kind: str, c: str | Column, spec: Rows, n: int, min_periods: int | None) -> Column:
    need = n if min_periods is None else min_periods
    return F.when(_statistic("count", c, spec, n) >= need, _statistic(kind, c, spec, n))


def rolling_mean(c, spec: Rows, n: int, min_periods: int | None = None) -> Column:
    return _guarded("avg", c, spec, n, min_periods)


def rolling_std(c, spec: Rows, n: int, min_periods: int | None = None) -> Column:
    """Sample standard deviation over the trailing frame."""
    return _guarded("stddev_samp", c, spec, n, min_periods)


def rolling_zscore(c, spec: Rows, n: int) -> Column:
    """``(x - mean) / std`` with the current row inside the frame; NULL for a zero std."""
    return F.try_divide(col(c) - rolling_mean(c, spec, n), rolling_std(c, spec, n))
