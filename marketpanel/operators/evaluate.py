"""Baseline rules and evaluation of next-day direction predictions.

Predictions, from rules or from fitted models, share one long layout:
``(model, date, ticker, sector, label, prediction)``.  Every metric is a
grouped aggregate over that table, so rule-based and learned predictions are
scored by the same code and a new model only adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.columns import up_flag
from marketpanel.functions.joins import broadcast_if_small
from marketpanel.functions.windows import history

PREDICTION_COLUMNS = ["model", "date", "ticker", "sector", "label", "prediction"]

def _correct() -> F.Column:
    return (F.col("prediction") == F.col("label")).cast("double")


def baseline_random(seed: int = 42) -> F.Column:
    """A reproducible coin flip per ``(ticker, date)`` from a seeded hash."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.col("ticker"), F.col("date")), F.lit(2))).cast("int")


def baseline_always_up() -> F.Column:
    return F.lit(1)


def baseline_momentum(ret: str = "daily_return") -> F.Column:
    """Predict today's direction again tomorrow."""
    return up_flag(ret)


def baseline_market(market: str = "market_ret") -> F.Column:
    """Predict today's index direction; a missing index return predicts 0."""
    return up_flag(market)


RULES = {
    "always_up": baseline_always_up,
    "momentum": baseline_momentum,
    "market": baseline_market,
}


def rule_predictions(frame: DataFrame, rules: list[str] | None = None, seed: int = 42, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long predictions of the baseline rules for every row of ``frame``, with its columns ``keep``.

    ``frame`` holds ``date, ticker, sector, target, daily_return, market_ret``.
    The wide rule columns are unpivoted with a generator, not a union of scans.
    """
    rules = rules or ["always_up", "momentum", "market"]
    exprs = {
        "always_up": baseline_always_up(),
        "momentum": baseline_momentum(),
        "market": baseline_market(),
        "random": baseline_random(seed),
    }
    wide = frame.select(
        "date", "ticker", "sector", F.col("target").cast("int").alias("label"), *keep,
        *[exprs[r].cast("int").alias(f"p_{r}") for r in rules],
    )
    pairs = F.array(*[F.struct(F.lit(r).alias("model"), F.col(f"p_{r}").alias("prediction")) for r in rules])
    return wide.select("date", "ticker", "sector", "label", *keep, F.inline(pairs)).select(*PREDICTION_COLUMNS, *keep)


def backtest(preds: DataFrame) -> DataFrame:
    """Daily return, growth and drawdown of holding, in equal parts, what each model predicts to rise.

    ``preds`` has ``model, date, prediction, next_return``.  Tickers are averaged before the shuffle, so
    only one row per model and date reaches the running product.  A day without holdings returns 0.
    """
    earned = F.when(F.col("prediction") == 1, F.col("next_return"))
    daily = preds.groupBy("model", "date").agg(F.count(earned).alias("held"), F.coalesce(F.avg(earned), F.lit(0.0)).alias("day_return"))
    so_far = history(Window.partitionBy("model").orderBy("date"))
    grown = daily.withColumn("growth", F.product(1 + F.col("day_return")).over(so_far))
    peak = F.greatest(F.max("growth").over(so_far), F.lit(1.0))
    return grown.withColumn("drawdown", F.col("growth") / peak - 1)


def accuracy_table(preds: DataFrame) -> DataFrame:
    """Rows and accuracy per model."""
    return preds.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(_correct()).alias("accuracy"))


def _confusion_counts(preds: DataFrame, by: list[str]) -> DataFrame:
    y, p = F.col("label"), F.col("prediction")
    return preds.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Four ``(label, prediction)`` cells per model, zero counts included."""
    c = _confusion_counts(preds, ["model"])
    cells = F.array(
        *[
            F.struct(F.lit(lbl).alias("label"), F.lit(prd).alias("prediction"), F.col(name).alias("n"))
            for lbl, prd, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return c.select("model", F.inline(cells))


def _zero_div(a: F.Column, b: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(preds: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted means, per model."""
    c = _confusion_counts(preds, ["model"])
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = _zero_div(tp, tp + fp), _zero_div(tp, tp + fn)
    p0, r0 = _zero_div(tn, tn + fn), _zero_div(tn, tn + fp)
    c = c.withColumns({"p1": p1, "r1": r1, "p0": p0, "r0": r0, "s0": tn + fp, "s1": tp + fn})
    c = c.withColumns(
        {
            "f1_1": _zero_div(F.lit(2.0) * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
            "f1_0": _zero_div(F.lit(2.0) * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
        }
    )

    def weighted(a: str, b: str) -> F.Column:
        return _zero_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = F.array(
        F.struct(F.lit("0").alias("class"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f1_0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("class"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1_1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
                 ((F.col("f1_0") + F.col("f1_1")) / 2).alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), weighted("p0", "p1").alias("precision"),
                 weighted("r0", "r1").alias("recall"), weighted("f1_0", "f1_1").alias("f1"),
                 F.col("n").alias("support")),
    )
    return c.select("model", F.inline(rows))


def _recalls(c: DataFrame) -> DataFrame:
    """Down and up recall (NULL for an absent class) and their mean over present classes."""
    down = F.try_divide(F.col("tn").cast("double"), (F.col("tn") + F.col("fp")).cast("double"))
    up = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    c = c.withColumns({"down_recall": down, "up_recall": up})
    present = F.when(F.col("down_recall").isNotNull(), 1).otherwise(0) + F.when(
        F.col("up_recall").isNotNull(), 1
    ).otherwise(0)
    total = F.coalesce(F.col("down_recall"), F.lit(0.0)) + F.coalesce(F.col("up_recall"), F.lit(0.0))
    return c.withColumn("balanced_accuracy", F.try_divide(total, present.cast("double")))


def _majority(c: DataFrame, name: str) -> DataFrame:
    p = F.try_divide((F.col("tp") + F.col("fn")).cast("double"), F.col("n").cast("double"))
    return c.withColumn(name, F.greatest(p, F.lit(1.0) - p))


def model_leaderboard(preds: DataFrame) -> DataFrame:
    """Accuracy, balanced accuracy and majority-class rate per model, best first."""
    c = _confusion_counts(preds, ["model"])
    c = c.withColumn("accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n").cast("double")))
    c = _majority(_recalls(c), "majority_rate")
    rank = F.row_number().over(Window.orderBy(F.col("accuracy").desc(), F.col("model").asc()))
    return c.select(rank.cast("int").alias("rank"), "model", "accuracy", "balanced_accuracy", "majority_rate")


def rolling_accuracy(preds: DataFrame, window: int = 60, min_periods: int = 20) -> DataFrame:
    """Daily accuracy per model and its unweighted trailing mean over ``window`` dates.

    Each model's series has one row per test date, so a window partition is
    bounded by the calendar.
    """
    daily = preds.groupBy("model", "date").agg(F.avg(_correct()).alias("daily_acc"))
    w = Window.partitionBy("model").orderBy("date").rowsBetween(1 - window, 0)
    acc = F.when(F.count("daily_acc").over(w) >= min_periods, F.avg("daily_acc").over(w))
    return daily.withColumn(f"acc_{window}", acc)


def conditional_accuracy(preds: DataFrame, market: DataFrame) -> DataFrame:
    """Accuracy on market-up days (return > 0) versus the other days, per model."""
    m = broadcast_if_small(market.select("date", "market_ret"))
    df = preds.join(m, "date", "left")
    up = F.col("market_ret") > 0
    down = ~F.coalesce(up, F.lit(False))
    agg = df.groupBy("model").agg(
        F.avg(F.when(up, _correct())).alias("acc_up"),
        F.count_if(up).alias("n_up"),
        F.avg(F.when(down, _correct())).alias("acc_down"),
        F.count_if(down).alias("n_down"),
    )
    return agg.withColumn("diff", F.col("acc_up") - F.col("acc_down"))


def accuracy_by_sector(preds: DataFrame, null_group: str | None = None) -> DataFrame:
    """Accuracy per sector and model; NULL sectors are dropped or relabelled."""
    df = preds
    if null_group is None:
        df = df.where(F.col("sector").isNotNull())
    else:
        df = df.withColumn("sector", F.coalesce(F.col("sector"), F.lit(null_group)))
    return df.groupBy("sector", "model").agg(F.count(F.lit(1)).alias("n"), F.avg(_correct()).alias("accuracy"))


def sector_scorecard(preds: DataFrame) -> DataFrame:
    """Per ``(model, sector)``: rows, accuracy, balanced accuracy, recalls, majority rate, lift.

    Models are scored on each sector's rows; they are not refitted per sector.
    """
    c = _confusion_counts(preds, ["model", "sector"])
    c = c.withColumn("accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n").cast("double")))
    c = _majority(_recalls(c), "sector_baseline")
    c = c.withColumn("delta", F.col("accuracy") - F.col("sector_baseline"))
    return c.select(
        "model", "sector", "n", "accuracy", "balanced_accuracy", "down_recall", "up_recall",
        "sector_baseline", "delta",
    )


def best_model_by_sector(scorecard: DataFrame) -> DataFrame:
    """The most accurate model per sector; ties go to the alphabetically first model."""
    w = Window.partitionBy("sector").orderBy(F.col("accuracy").desc(), F.col("model").asc())
    best = scorecard.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select("sector", "model", "n", "accuracy", "balanced_accuracy", "sector_baseline", "delta")


def metric_matrix(scorecard: DataFrame, models: list[str], metric: str = "accuracy") -> DataFrame:
    """Sector-by-model table of one metric, sectors ordered by their mean over models."""
    wide = scorecard.groupBy("sector").pivot("model", models).agg(F.first(metric))
    vals = [F.col(f"`{m}`") for m in models]
    present = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals), F.lit(0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
    wide = wide.withColumn("row_mean", F.try_divide(total, present.cast("double")))
    pos = F.row_number().over(Window.orderBy(F.col("row_mean").desc_nulls_last(), F.col("sector").asc()))
    return wide.select(pos.cast("int").alias("position"), "sector", *vals, "row_mean")


def model_sector_means(scorecard: DataFrame) -> DataFrame:
    """Unweighted means over sectors of each model's lift and recalls."""
    return scorecard.groupBy("model").agg(
        F.avg("delta").alias("mean_delta"),
        F.avg("down_recall").alias("mean_down_recall"),
        F.avg("up_recall").alias("mean_up_recall"),
    )


def sector_lift_summary(best: DataFrame) -> DataFrame:
    """Sectors whose best model beats the majority rate, and the best and worst sector."""
    # Struct ordering keys (delta, then sector) send ties to the alphabetically first sector.
    best_row = F.min_by(F.struct("sector", "delta"), F.struct((-F.col("delta")).alias("d"), F.col("sector").alias("s")))
    worst_row = F.min_by(F.struct("sector", "delta"), F.struct(F.col("delta").alias("d"), F.col("sector").alias("s")))
    agg = best.agg(
        F.count(F.lit(1)).alias("sectors"),
        F.count_if(F.col("delta") > 0).alias("positive"),
        best_row.alias("_b"),
        worst_row.alias("_w"),
    )
    return agg.select(
        "sectors",
        "positive",
        F.col("_b.sector").alias("best_sector"),
        F.col("_b.delta").alias("best_delta"),
        F.col("_w.sector").alias("worst_sector"),
        F.col("_w.delta").alias("worst_delta"),
    )
