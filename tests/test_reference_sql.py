"""Each job against its plain-SQL restatement in DuckDB over the same Parquet tables."""

import math
import numbers
import os

import duckdb
import pandas as pd
import pytest

from marketpanel.plans import clusters, evaluate, explore, frames, indicators, news, panel

TABLES = [
    "bars", "venue_bars", "index_levels", "macro_daily", "sessions", "company_profiles", "constituents", "headlines",
    "vendor_files", "peer_profiles",
]

CASES = [
    ("index_series", explore.index_series, explore.INDEX_SERIES_SQL, ["date"]),
    ("category_counts", explore.category_counts, explore.CATEGORY_COUNTS_SQL, ["sector"]),
    ("accuracy_by_sector", evaluate.accuracy_by_sector, evaluate.ACCURACY_BY_SECTOR_SQL, ["model", "sector"]),
    ("complete_cases", indicators.complete_cases, indicators.COMPLETE_CASES_SQL, ["date", "ticker"]),
    ("simple_returns", indicators.simple_returns, indicators.SIMPLE_RETURNS_SQL, ["date", "ticker"]),
    ("log_returns", indicators.log_returns, indicators.LOG_RETURNS_SQL, ["date", "ticker"]),
    ("bar_shape", indicators.bar_shape, indicators.BAR_SHAPE_SQL, ["date", "ticker"]),
    ("volume_change", indicators.volume_change, indicators.VOLUME_CHANGE_SQL, ["date", "ticker"]),
    ("rolling_price_stats", indicators.rolling_price_stats, indicators.ROLLING_PRICE_STATS_SQL, ["date", "ticker"]),
    ("padded_returns", indicators.padded_returns, indicators.PADDED_RETURNS_SQL, ["date", "ticker"]),
    ("direction_label", indicators.direction_label, indicators.DIRECTION_LABEL_SQL, ["date", "ticker"]),
    ("rolling_return_stats", indicators.rolling_return_stats, indicators.ROLLING_RETURN_STATS_SQL, ["date", "ticker"]),
    ("realized_volatility", indicators.realized_volatility, indicators.REALIZED_VOLATILITY_SQL, ["date", "ticker"]),
    ("average_true_range", indicators.average_true_range, indicators.AVERAGE_TRUE_RANGE_SQL, ["date", "ticker"]),
    ("range_stats", indicators.range_stats, indicators.RANGE_STATS_SQL, ["date", "ticker"]),
    ("volume_zscores", indicators.volume_zscores, indicators.VOLUME_ZSCORES_SQL, ["date", "ticker"]),
    ("price_zscores", indicators.price_zscores, indicators.PRICE_ZSCORES_SQL, ["date", "ticker"]),
    ("bollinger_bands", indicators.bollinger_bands, indicators.BOLLINGER_BANDS_SQL, ["date", "ticker"]),
    ("rolling_beta", indicators.rolling_beta, indicators.ROLLING_BETA_SQL, ["date", "ticker"]),
    ("rolling_correlation", indicators.rolling_correlation, indicators.ROLLING_CORRELATION_SQL, ["date", "ticker"]),
    ("forward_return", indicators.forward_return, indicators.FORWARD_RETURN_SQL, ["date", "ticker"]),
    ("model_features_basic", indicators.model_features_basic, indicators.MODEL_FEATURES_BASIC_SQL, ["date", "ticker"]),
    ("volume_averages", indicators.volume_averages, indicators.VOLUME_AVERAGES_SQL, ["date", "ticker"]),
    ("rsi", indicators.rsi, indicators.RSI_SQL, ["date", "ticker"]),
    ("macd", indicators.macd, indicators.MACD_SQL, ["date", "ticker"]),
    ("sequence_windows", indicators.sequence_windows, indicators.SEQUENCE_WINDOWS_SQL, ["date", "ticker"]),
    ("market_return", indicators.market_return, indicators.MARKET_RETURN_SQL, ["date"]),
    ("load_vendor_files", panel.load_vendor_files, panel.LOAD_VENDOR_FILES_SQL, ["file_id", "line", "ticker"]),
    ("refresh_bars", panel.refresh_bars, panel.REFRESH_BARS_SQL, ["date", "ticker"]),
    ("bar_gaps", panel.bar_gaps, panel.BAR_GAPS_SQL, ["ticker", "first_missing"]),
    ("backtest_rules", evaluate.backtest_rules, evaluate.BACKTEST_RULES_SQL, ["model", "date"]),
    ("classify_headlines", news.classify_headlines, news.CLASSIFY_HEADLINES_SQL, None),
    ("refresh_sentiment", news.refresh_sentiment, news.REFRESH_SENTIMENT_SQL, ["date", "ticker"]),
    ("session_sentiment", news.session_sentiment, news.SESSION_SENTIMENT_SQL, ["date", "ticker"]),
    ("news_event_study", news.news_event_study, news.NEWS_EVENT_STUDY_SQL, ["tone", "offset"]),
    ("survivorship_bias", panel.survivorship_bias, panel.SURVIVORSHIP_BIAS_SQL, ["year"]),
    ("ingest_bars", panel.ingest_bars, panel.INGEST_BARS_SQL, ["date", "ticker"]),
    ("build_base_panel", panel.build_base_panel, panel.BUILD_BASE_PANEL_SQL, ["date", "ticker"]),
    ("impute_macro_median", panel.impute_macro_median, panel.IMPUTE_MACRO_MEDIAN_SQL, ["date", "ticker"]),
    ("join_index", panel.join_index, panel.JOIN_INDEX_SQL, ["date", "ticker"]),
    ("join_regimes", panel.join_regimes, panel.JOIN_REGIMES_SQL, ["date", "ticker"]),
    ("restrict_to_span", panel.restrict_to_span, panel.RESTRICT_TO_SPAN_SQL, ["date", "ticker"]),
    ("outer_join_venues", panel.outer_join_venues, panel.OUTER_JOIN_VENUES_SQL, None),
    ("join_venue_prices", panel.join_venue_prices, panel.JOIN_VENUE_PRICES_SQL, None),
    ("extract_company_dimension", panel.extract_company_dimension, panel.EXTRACT_COMPANY_DIMENSION_SQL, ["symbol"]),
    ("join_company", panel.join_company, panel.JOIN_COMPANY_SQL, ["date", "ticker"]),
    ("encode_sector", panel.encode_sector, panel.ENCODE_SECTOR_SQL, ["symbol"]),
    ("map_symbols", panel.map_symbols, panel.MAP_SYMBOLS_SQL, ["stock"]),
    ("densify_calendar", panel.densify_calendar, panel.DENSIFY_CALENDAR_SQL, ["date", "ticker"]),
    ("stand_in_scores", news.stand_in_scores, news.STAND_IN_SCORES_SQL, None),
    ("daily_sentiment", news.daily_sentiment, news.DAILY_SENTIMENT_SQL, ["date", "ticker"]),
    ("parse_event_date", news.parse_event_date, news.PARSE_EVENT_DATE_SQL, ["article_id", "event_ts"]),
    ("clean_headlines", news.clean_headlines, news.CLEAN_HEADLINES_SQL, ["date", "ticker", "headline"]),
    ("audit_labels", news.audit_labels, news.AUDIT_LABELS_SQL, None),
    ("news_coverage", news.news_coverage, news.NEWS_COVERAGE_SQL, ["scope"]),
    ("join_sentiment", news.join_sentiment, news.JOIN_SENTIMENT_SQL, ["date", "ticker"]),
    ("audit_daily_sentiment", news.audit_daily_sentiment, news.AUDIT_DAILY_SENTIMENT_SQL, None),
    ("news_volume_by_day", news.news_volume_by_day, news.NEWS_VOLUME_BY_DAY_SQL, ["date"]),
    ("top_news_tickers", news.top_news_tickers, news.TOP_NEWS_TICKERS_SQL, ["rank"]),
    ("clipped_histogram", explore.clipped_histogram, explore.CLIPPED_HISTOGRAM_SQL, ["bin"]),
    ("grouped_density", explore.grouped_density, explore.GROUPED_DENSITY_SQL, ["regime_label", "bin"]),
    ("daily_market_summary", explore.daily_market_summary, explore.DAILY_MARKET_SUMMARY_SQL, ["date"]),
    ("describe_columns", explore.describe_columns, explore.DESCRIBE_COLUMNS_SQL, ["column"]),
    ("correlation_matrix", explore.correlation_matrix, explore.CORRELATION_MATRIX_SQL, ["a", "b"]),
    ("volume_volatility_grid", explore.volume_volatility_grid, explore.VOLUME_VOLATILITY_GRID_SQL, ["xbin", "ybin"]),
    ("quantile_bin_means", explore.quantile_bin_means, explore.QUANTILE_BIN_MEANS_SQL, ["bin"]),
    ("ticker_profiles", clusters.ticker_profiles, clusters.TICKER_PROFILES_SQL, ["ticker"]),
    ("day_profiles", clusters.day_profiles, clusters.DAY_PROFILES_SQL, ["date"]),
    ("silhouette_score", clusters.silhouette_score, clusters.SILHOUETTE_SCORE_SQL, None),
    ("name_clusters", clusters.name_clusters, clusters.NAME_CLUSTERS_SQL, ["date"]),
    ("cluster_profiles", clusters.cluster_profiles, clusters.CLUSTER_PROFILES_SQL, ["name", "feature"]),
    ("compare_regimes", clusters.compare_regimes, clusters.COMPARE_REGIMES_SQL, ["regime_label", "name"]),
    ("coverage_by_day", explore.coverage_by_day, explore.COVERAGE_BY_DAY_SQL, ["date"]),
    ("dataset_overview", explore.dataset_overview, explore.DATASET_OVERVIEW_SQL, None),
    ("group_return_stats", explore.group_return_stats, explore.GROUP_RETURN_STATS_SQL, ["sector"]),
    ("class_balance", explore.class_balance, explore.CLASS_BALANCE_SQL, ["scope"]),
    ("missingness", explore.missingness, explore.MISSINGNESS_SQL, ["column"]),
    ("validation_tail", frames.validation_tail, frames.VALIDATION_TAIL_SQL, ["date", "ticker"]),
    ("standardize_features", frames.standardize_features, frames.STANDARDIZE_FEATURES_SQL, ["date", "ticker"]),
    ("expanding_folds", frames.expanding_folds, frames.EXPANDING_FOLDS_SQL, ["fold"]),
    ("time_split", frames.time_split, frames.TIME_SPLIT_SQL, ["date", "ticker"]),
    ("rule_predictions", evaluate.rule_predictions, evaluate.RULE_PREDICTIONS_SQL, ["model", "date", "ticker"]),
    ("confusion_matrix", evaluate.confusion_matrix, evaluate.CONFUSION_MATRIX_SQL, ["model", "label", "prediction"]),
    ("classification_report", evaluate.classification_report, evaluate.CLASSIFICATION_REPORT_SQL, ["model", "class"]),
    ("model_leaderboard", evaluate.model_leaderboard, evaluate.MODEL_LEADERBOARD_SQL, ["model"]),
    ("conditional_accuracy", evaluate.conditional_accuracy, evaluate.CONDITIONAL_ACCURACY_SQL, ["model"]),
    ("best_model_by_sector", evaluate.best_model_by_sector, evaluate.BEST_MODEL_BY_SECTOR_SQL, ["sector"]),
    ("metric_matrix", evaluate.metric_matrix, evaluate.METRIC_MATRIX_SQL, ["sector"]),
    ("model_sector_means", evaluate.model_sector_means, evaluate.MODEL_SECTOR_MEANS_SQL, ["model"]),
    ("sector_lift_summary", evaluate.sector_lift_summary, evaluate.SECTOR_LIFT_SUMMARY_SQL, None),
    ("rolling_accuracy", evaluate.rolling_accuracy, evaluate.ROLLING_ACCURACY_SQL, ["model", "date"]),
    ("sector_scorecard", evaluate.sector_scorecard_frame, evaluate.SECTOR_SCORECARD_SQL, ["model", "sector"]),
]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def plain(v):
    """Arrays of either engine as nested Python lists of floats."""
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [plain(x) for x in v]
    return float(v) if isinstance(v, numbers.Number) else v


def normalise(df: pd.DataFrame, cols, keys):
    df = df[cols].copy()
    for c in cols:
        if df[c].dtype == object and any(hasattr(v, "__len__") and not isinstance(v, str) for v in df[c].dropna()):
            df[c] = df[c].map(lambda v: None if v is None else str(plain(v)))
            continue
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].dt.tz_localize(None) if getattr(df[c].dt, "tz", None) is not None else df[c]
            df[c] = df[c].astype("datetime64[us]").astype(str).replace("NaT", None)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    order = keys or cols
    return df.sort_values(order, na_position="first", kind="stable").reset_index(drop=True)


def same(a, b) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, numbers.Number) and isinstance(b, numbers.Number) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return str(a) == str(b)


# sf0.01, and a small copy of the tables with NULLs, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql, keys):
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir).toPandas()
    want = duck(data_dir).execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    assert len(got) == len(want)
    g, w = normalise(got, cols, keys), normalise(want, cols, keys)
    bad = [(i, c, g.at[i, c], w.at[i, c]) for c in cols for i in range(len(g)) if not same(g.at[i, c], w.at[i, c])]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", FOLDERS)
def test_baseline_scoreboard_fixed_rules_and_fair_coin(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = evaluate.baseline_scoreboard(spark, data_dir).toPandas().set_index("model")
    want = duck(data_dir).execute(evaluate.BASELINE_SCOREBOARD_RULES_SQL).df().set_index("model")
    assert sorted(got.index) == sorted([*want.index, "random"])
    for model, row in want.iterrows():
        assert got.at[model, "n"] == row["n"]
        assert math.isclose(got.at[model, "accuracy"], row["accuracy"], rel_tol=1e-9)
    n = got.at["random", "n"]
    assert n == want["n"].iloc[0]
    assert abs(got.at["random", "accuracy"] - 0.5) <= 3 / math.sqrt(n)
