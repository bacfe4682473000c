"""Evaluation jobs for the deterministic baseline rules on the test period.

Predictions are built once per job as a long table and every metric is an
aggregate over it; the sector tables are written out as the study's result
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import evaluate as ev
from marketpanel.plans.inputs import Inputs
from marketpanel.sources.tables import output_path, write_table
from marketpanel.plans.sql_fragments import RULE_PREDICTIONS

RULE_MODELS = ["always_up", "market", "momentum"]


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rule_predictions(Inputs(spark, data_dir).test_rows(), RULE_MODELS)


def baseline_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = ev.rule_predictions(Inputs(spark, data_dir).test_rows(), ["random", *RULE_MODELS])
    return ev.accuracy_table(preds).select("model", "n", "accuracy")


def backtest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.backtest(ev.rule_predictions(Inputs(spark, data_dir).test_rows(), RULE_MODELS, keep=("next_return",)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(rule_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(rule_predictions(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_leaderboard(rule_predictions(spark, data_dir))


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rolling_accuracy(rule_predictions(spark, data_dir))


def conditional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return ev.conditional_accuracy(ev.rule_predictions(t.test_rows(), RULE_MODELS), t.market())


def accuracy_by_sector(spark: SparkSession, data_dir: str, missing: str = "drop") -> DataFrame:
    """Accuracy of each rule per sector; rows without a sector are dropped or kept as ``Unknown``."""
    if missing not in ("drop", "keep"):
        raise ValueError("missing must be 'drop' or 'keep'")
    found = ev.accuracy_by_sector(rule_predictions(spark, data_dir), "Unknown")
    return (found if missing == "keep" else found.where("sector <> 'Unknown'")).select("model", "sector", "n", "accuracy")


def sector_scorecard_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.sector_scorecard(rule_predictions(spark, data_dir))


def sector_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-sector scorecard of the rules, written as the sector results table."""
    path = out_dir or output_path(spark, "sector_results", data_dir)
    return write_table(sector_scorecard_frame(spark, data_dir), path)


def best_model_by_sector(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best rule per sector, written as the best-by-sector table."""
    best = ev.best_model_by_sector(sector_scorecard_frame(spark, data_dir))
    path = out_dir or output_path(spark, "best_by_sector", data_dir)
    return write_table(best, path)


def metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metric_matrix(sector_scorecard_frame(spark, data_dir), RULE_MODELS)


def model_sector_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_sector_means(sector_scorecard_frame(spark, data_dir))


def sector_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.sector_lift_summary(ev.best_model_by_sector(sector_scorecard_frame(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests


RULE_PREDICTIONS_SQL = f"WITH {RULE_PREDICTIONS} SELECT model, date, ticker, sector, label, prediction FROM preds"

ACCURACY_BY_SECTOR_SQL = f"""WITH {RULE_PREDICTIONS}
SELECT model, sector, count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM preds WHERE sector <> 'Unknown' GROUP BY model, sector"""

CONFUSION_MATRIX_SQL = f"""WITH {RULE_PREDICTIONS},
cells AS (SELECT m.model, l.label, p.prediction FROM (SELECT DISTINCT model FROM preds) m,
          (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction))
SELECT c.model, c.label, c.prediction, count(x.model) AS n
FROM cells c LEFT JOIN preds x ON x.model = c.model AND x.label = c.label AND x.prediction = c.prediction
GROUP BY 1, 2, 3"""

# The per-sector scorecard of the rules as the common table ``card``.
_SCORECARD = f"""{RULE_PREDICTIONS},
s AS (SELECT model, sector, count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
        avg(CASE WHEN prediction = 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE label = 0) AS down_recall,
        avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE label = 1) AS up_recall,
        avg(label) AS p
      FROM preds GROUP BY model, sector),
card AS (
  SELECT model, sector, n, accuracy,
    (coalesce(down_recall, 0) + coalesce(up_recall, 0)) /
      ((CASE WHEN down_recall IS NULL THEN 0 ELSE 1 END) + (CASE WHEN up_recall IS NULL THEN 0 ELSE 1 END)) AS balanced_accuracy,
    down_recall, up_recall, greatest(p, 1 - p) AS sector_baseline, accuracy - greatest(p, 1 - p) AS delta
  FROM s)"""

SECTOR_SCORECARD_SQL = f"WITH {_SCORECARD} SELECT * FROM card"

BASELINE_SCOREBOARD_RULES_SQL = f"""WITH {RULE_PREDICTIONS}
SELECT model, count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM preds GROUP BY model"""

CLASSIFICATION_REPORT_SQL = f"""WITH {RULE_PREDICTIONS},
classes AS (SELECT m.model, c.k FROM (SELECT DISTINCT model FROM preds) m, (VALUES (0), (1)) c(k)),
counts AS (
  SELECT c.model, c.k,
    count(x.model) FILTER (WHERE x.prediction = c.k AND x.label = c.k) AS tp,
    count(x.model) FILTER (WHERE x.prediction = c.k AND x.label <> c.k) AS fp,
    count(x.model) FILTER (WHERE x.prediction <> c.k AND x.label = c.k) AS fn
  FROM classes c LEFT JOIN preds x ON x.model = c.model
  GROUP BY c.model, c.k),
pr AS (
  SELECT model, k, tp + fn AS support,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM counts),
per_class AS (
  SELECT model, CAST(k AS VARCHAR) AS class, precision, recall,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1, support
  FROM pr)
SELECT * FROM per_class
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per_class GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support)
FROM per_class GROUP BY model"""

MODEL_LEADERBOARD_SQL = f"""WITH {RULE_PREDICTIONS},
recalls AS (
  SELECT model, label, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS recall
  FROM preds GROUP BY model, label),
overall AS (
  SELECT model, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy, avg(label) AS p
  FROM preds GROUP BY model)
SELECT CAST(row_number() OVER (ORDER BY o.accuracy DESC, o.model) AS INTEGER) AS rank, o.model, o.accuracy,
  (SELECT avg(r.recall) FROM recalls r WHERE r.model = o.model) AS balanced_accuracy,
  greatest(o.p, 1 - o.p) AS majority_rate
FROM overall o"""

CONDITIONAL_ACCURACY_SQL = f"""WITH {RULE_PREDICTIONS},
cond AS (
  SELECT p.model, coalesce(m.market_ret > 0, false) AS up, CASE WHEN p.prediction = p.label THEN 1.0 ELSE 0.0 END AS hit
  FROM preds p LEFT JOIN market m ON m.date = p.date),
agg AS (
  SELECT model, avg(hit) FILTER (WHERE up) AS acc_up, count(*) FILTER (WHERE up) AS n_up,
    avg(hit) FILTER (WHERE NOT up) AS acc_down, count(*) FILTER (WHERE NOT up) AS n_down
  FROM cond GROUP BY model)
SELECT model, acc_up, n_up, acc_down, n_down, acc_up - acc_down AS diff FROM agg"""

_BEST = f"""{_SCORECARD},
best AS (
  SELECT sector, model, n, accuracy, balanced_accuracy, sector_baseline, delta FROM card
  QUALIFY row_number() OVER (PARTITION BY sector ORDER BY accuracy DESC, model) = 1)"""

BEST_MODEL_BY_SECTOR_SQL = f"WITH {_BEST} SELECT * FROM best"

METRIC_MATRIX_SQL = f"""WITH {_SCORECARD},
wide AS (
  SELECT sector,
    max(accuracy) FILTER (WHERE model = 'always_up') AS always_up,
    max(accuracy) FILTER (WHERE model = 'market') AS market,
    max(accuracy) FILTER (WHERE model = 'momentum') AS momentum,
    avg(accuracy) FILTER (WHERE model IN ('always_up', 'market', 'momentum')) AS row_mean
  FROM card GROUP BY sector)
SELECT CAST(row_number() OVER (ORDER BY row_mean DESC NULLS LAST, sector) AS INTEGER) AS position, * FROM wide"""

MODEL_SECTOR_MEANS_SQL = f"""WITH {_SCORECARD}
SELECT model, avg(delta) AS mean_delta, avg(down_recall) AS mean_down_recall, avg(up_recall) AS mean_up_recall
FROM card GROUP BY model"""

SECTOR_LIFT_SUMMARY_SQL = f"""WITH {_BEST}
SELECT count(*) AS sectors, count(*) FILTER (WHERE delta > 0) AS positive,
  (SELECT sector FROM best ORDER BY delta DESC, sector LIMIT 1) AS best_sector,
  (SELECT delta FROM best ORDER BY delta DESC, sector LIMIT 1) AS best_delta,
  (SELECT sector FROM best ORDER BY delta ASC, sector LIMIT 1) AS worst_sector,
  (SELECT delta FROM best ORDER BY delta ASC, sector LIMIT 1) AS worst_delta
FROM best"""

ROLLING_ACCURACY_SQL = f"""WITH {RULE_PREDICTIONS},
daily AS (
  SELECT model, date, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS daily_acc
  FROM preds GROUP BY model, date)
SELECT model, date, daily_acc,
  CASE WHEN count(*) OVER w >= 20 THEN avg(daily_acc) OVER w END AS acc_60
FROM daily
WINDOW w AS (PARTITION BY model ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"""

BACKTEST_RULES_SQL = f"""WITH {RULE_PREDICTIONS},
daily AS (
  SELECT p.model, p.date, count(l.next_return) FILTER (p.prediction = 1) AS held,
         coalesce(avg(l.next_return) FILTER (p.prediction = 1), 0) AS day_return
  FROM preds p LEFT JOIN (SELECT DISTINCT date, ticker, next_return FROM labelled) l USING (date, ticker) GROUP BY ALL),
grown AS (SELECT *, product(1 + day_return) OVER so_far AS growth FROM daily WINDOW so_far AS (PARTITION BY model ORDER BY date))
SELECT *, growth / greatest(1, max(growth) OVER (PARTITION BY model ORDER BY date)) - 1 AS drawdown FROM grown"""
