"""Exploratory statistics over the panel: summaries, histograms, correlations.

Each is one or two grouped aggregates.  Global quantiles use the exact
histogram-refinement helper, so no column is gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.binning import adjusted_range, edge, equal_width_bin
from marketpanel.functions.columns import clip, correlation
from marketpanel.functions.quantiles import column_quantiles, exact_quantiles
from marketpanel.operators.prepare import null_non_finite


def dataset_overview(panel: DataFrame) -> DataFrame:
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("sector").alias("sectors"),
    )


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column, one row per column."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__std"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    moments = df.agg(*aggs)
    quart = column_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        q = quart[c]
        rows.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.lit(q[0]).cast("double").alias("p25"),
                F.lit(q[1]).cast("double").alias("p50"),
                F.lit(q[2]).cast("double").alias("p75"),
                F.col(f"{c}__max").alias("max"),
            )
        )
    return moments.select(F.inline(F.array(*rows)))


def missingness(df: DataFrame) -> DataFrame:
    """Percent missing (NULL, or NaN for doubles) per column, non-zero only, largest first."""
    dtypes = dict(df.dtypes)

    def missing(c: str) -> F.Column:
        m = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            m = m | F.isnan(c)
        return m

    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(c)).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("missing")) for c in df.columns])
    long = agg.select(F.col("_rows"), F.inline(pairs))
    long = long.select("column", F.try_divide(F.col("missing") * F.lit(100.0), F.col("_rows")).alias("pct"))
    long = long.where(F.col("pct") > 0)
    rank = F.row_number().over(Window.orderBy(F.col("pct").desc(), F.col("column").asc()))
    return long.select(rank.cast("int").alias("rank"), "column", "pct")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair, in one aggregate pass."""
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(correlation(a, b).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{a}__{b}" if i <= j else f"{b}__{a}"
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(key).alias("corr")))
    return wide.select(F.inline(F.array(*cells)))


def clipped_histogram(df: DataFrame, col: str, clip_at: float = 0.2, bins: int = 100) -> DataFrame:
    """Equal-width histogram of ``col`` clipped to ``[-clip_at, clip_at]``, empty bins included."""
    x = df.select(clip(col, -clip_at, clip_at).alias("x")).where(F.col("x").isNotNull())
    b = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    ids = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if b["lo"] is None:
        return ids.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
                          F.lit(0).cast("long").alias("count"))
    lo, hi = adjusted_range(b["lo"], b["hi"])
    counts = x.groupBy(equal_width_bin("x", lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = ids.join(counts, "bin", "left")
    return out.select(
        "bin",
        edge(F.col("bin"), lo, hi, bins).alias("lo"),
        edge(F.col("bin") + 1, lo, hi, bins).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def grouped_density(df: DataFrame, by: str, col: str, clip_at: float = 0.1, bins: int = 80) -> DataFrame:
    """Per-group density histograms, each group with its own equal-width edges.

    Group bounds are one small aggregate joined back by key; bins are then
    counted per ``(group, bin)`` and normalised to ``count / (n * width)``.
    """
    x = df.select(by, clip(col, -clip_at, clip_at).alias("x")).where(F.col("x").isNotNull())
    bounds = x.groupBy(by).agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    bounds = bounds.withColumns(
        {
            "lo": F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")),
            "hi": F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")),
        }
    )
    binned = x.join(F.broadcast(bounds), by).select(by, equal_width_bin("x", F.col("lo"), F.col("hi"), bins).alias("bin"))
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(by, "lo", "hi", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [by, "bin"], "left")
    lo_e = edge(F.col("bin"), F.col("lo"), F.col("hi"), bins)
    hi_e = edge(F.col("bin") + 1, F.col("lo"), F.col("hi"), bins)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    density = F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * width)
    return out.select(by, F.col("bin").cast("int").alias("bin"), lo_e.alias("lo"), hi_e.alias("hi"), density.alias("density"))


def daily_market_summary(panel: DataFrame, macro: DataFrame, index: DataFrame, ret: str = "daily_return") -> DataFrame:
    """Mean return per date with that date's VIX, spread and index level; complete dates only.

    The bar-sized input is aggregated to one row per date before the two
    date-dimension joins.
    """
    daily = panel.groupBy("date").agg(F.avg(ret).alias("mean_return"))
    out = daily.join(macro.select("date", "vix", "yield_spread"), "date", "left").join(
        index.select("date", F.col("level").alias("index_level")), "date", "left"
    )
    return out.na.drop(subset=["mean_return", "vix", "yield_spread", "index_level"])


def group_return_stats(df: DataFrame, by: str, ret: str = "daily_return", null_group: str | None = None) -> DataFrame:
    """Mean, sample std and count of returns per group; NULL groups dropped or relabelled."""
    if null_group is None:
        df = df.where(F.col(by).isNotNull())
    else:
        df = df.withColumn(by, F.coalesce(F.col(by), F.lit(null_group)))
    return df.groupBy(by).agg(F.avg(ret).alias("mean"), F.stddev_samp(ret).alias("std"), F.count(ret).alias("count"))


def coverage_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers"))


def category_counts(df: DataFrame, col: str, missing: str = "Unknown") -> DataFrame:
    """Rows per category, most frequent first; missing ones are a category of their own."""
    return df.groupBy(F.coalesce(F.col(col), F.lit(missing)).alias(col)).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"))


def index_series(index_levels: DataFrame, sessions: DataFrame, first: str, last: str) -> DataFrame:
    """One finite index level per session date from ``first`` to ``last``; gaps stay gaps."""
    days = sessions.select(F.col("session_date").alias("date")).where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    levels = null_non_finite(index_levels).where(F.col("level").isNotNull())
    return levels.join(days, "date", "left_semi").select("date", "level").orderBy("date")


def class_balance(frame: DataFrame) -> DataFrame:
    """Rows, share and up/down rates for all rows and for each split.

    One aggregate pass computes all three scopes; a generator turns them into rows.
    """
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    agg = frame.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.avg("target").alias("up_all"),
        F.count_if(is_train).alias("n_train"),
        F.avg(F.when(is_train, F.col("target"))).alias("up_train"),
        F.count_if(is_test).alias("n_test"),
        F.avg(F.when(is_test, F.col("target"))).alias("up_test"),
    )
    scopes = F.array(
        *[
            F.struct(F.lit(s).alias("scope"), F.col(f"n_{s}").alias("rows"), F.col(f"up_{s}").cast("double").alias("up_rate"))
            for s in ("all", "train", "test")
        ]
    )
    out = agg.select(F.col("n_all"), F.inline(scopes))
    return out.select(
        "scope",
        "rows",
        F.try_divide(F.col("rows").cast("double"), F.col("n_all").cast("double")).alias("share"),
        "up_rate",
        (F.lit(1.0) - F.col("up_rate")).alias("down_rate"),
    )


def quantile_bin_means(df: DataFrame, x: str, y: str, q: int = 10) -> DataFrame:
    """Mean of ``y`` per quantile bin of ``x``; tied edges merge, bins are right-closed.

    The first bin also holds the minimum.  Edges are exact quantiles, so tied
    values never split across bins the way ``ntile`` would split them.
    """
    rows = df.select(F.col(x).alias("x"), F.col(y).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    edges = exact_quantiles(rows.select(F.col("x").alias("v")), [i / q for i in range(q + 1)], cache=True)
    if edges[0] is None:
        return rows.select(
            F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("n"),
            F.lit(None).cast("double").alias("mean_next_return"),
        ).limit(0)
    uniq = sorted(set(edges))
    below = sum((F.when(F.col("x") > F.lit(e), 1).otherwise(0) for e in uniq), F.lit(0))
    idx = F.greatest(below - 1, F.lit(0))
    if len(uniq) == 1:
        idx = F.lit(0)
    binned = rows.withColumn("bin", idx.cast("int"))
    agg = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean_next_return"))
    lo_map = F.create_map(*[v for i, e in enumerate(uniq[:-1] or uniq) for v in (F.lit(i), F.lit(e))])
    hi_map = F.create_map(*[v for i, e in enumerate(uniq[1:] or uniq) for v in (F.lit(i), F.lit(e))])
    return agg.select(
        "bin",
        F.try_element_at(lo_map, F.col("bin")).alias("lo"),
        F.try_element_at(hi_map, F.col("bin")).alias("hi"),
        "n",
        "mean_next_return",
    )


def volume_volatility_grid(df: DataFrame, x: str, y: str, x_range=(0.0, 10.0), bins: int = 20) -> DataFrame:
    """2-D counts: ``x`` in equal bins over a fixed range, ``y`` over its observed range."""
    rows = df.select(F.col(x).alias("x"), F.col(y).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    b = rows.agg(F.min("y").alias("lo"), F.max("y").alias("hi")).first()
    if b["lo"] is None:
        return rows.select(F.lit(0).alias("xbin"), F.lit(0).alias("ybin"), F.lit(0).cast("long").alias("count")).limit(0)
    ylo, yhi = adjusted_range(b["lo"], b["hi"])
    return rows.groupBy(
        equal_width_bin("x", x_range[0], x_range[1], bins).alias("xbin"),
        equal_width_bin("y", ylo, yhi, bins).alias("ybin"),
    ).agg(F.count(F.lit(1)).alias("count"))


def news_coverage(panel: DataFrame, cutoff: str) -> DataFrame:
    """Share of rows with news overall and before/after the cutoff; NULL share for no rows."""
    train = F.col("date") < F.lit(cutoff).cast("date")
    test = F.col("date") >= F.lit(cutoff).cast("date")
    news = F.col("has_news") == 1
    agg = panel.agg(
        F.count(F.lit(1)).alias("r_all"), F.count_if(news).alias("w_all"),
        F.count_if(train).alias("r_train"), F.count_if(train & news).alias("w_train"),
        F.count_if(test).alias("r_test"), F.count_if(test & news).alias("w_test"),
    )
    scopes = F.array(
        *[F.struct(F.lit(s).alias("scope"), F.col(f"r_{s}").alias("rows"), F.col(f"w_{s}").alias("with_news"))
          for s in ("all", "train", "test")]
    )
    out = agg.select(F.inline(scopes))
    return out.withColumn("share", F.try_divide(F.col("with_news").cast("double"), F.col("rows").cast("double")))


def crosstab_percent(df: DataFrame, row: str, col: str, values: list | None = None) -> DataFrame:
    """Long zero-filled crosstab: percent of each ``row`` value's rows falling in each ``col`` value.

    ``col`` takes a handful of values (cluster names); they are fetched once
    and exploded per row value to build the zero-filled grid without a join
    of all pairs.
    """
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(row).agg(F.sum("n").alias("total"))
    if values is None:
        values = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
    grid = totals.select(row, "total", F.explode(F.array(*[F.lit(v) for v in values])).alias(col))
    out = grid.join(counts, [row, col], "left")
    return out.select(row, col, (F.coalesce(F.col("n"), F.lit(0)) * F.lit(100.0) / F.col("total")).alias("pct"))
