"""Check every query that has an exact result against its reference SQL in DuckDB."""

import re

import pytest

from fitloom.jobs import regress, regress_sql
from fitloom.plans import (
    exploration,
    exploration_sql,
    fuel,
    fuel_sql,
    intake,
    intake_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    segments,
    segments_sql,
    text_features,
    text_features_sql,
)
from fitloom.streaming import ingest, learning, monitors, results_sql
from tests.support import assert_matches_sql, physical_plan

SQL_BY_QUERY = {
    intake.csv_read_tweets: intake_sql.MESSAGE_LINES,
    intake.csv_load_mpg: intake_sql.LOADED_FUEL_TESTS,
    intake.csv_header_report: intake_sql.HEADER_VALIDATION,
    intake.input_validate: intake_sql.VALIDATION_ERROR_COUNTS,
    intake.input_quarantine: intake_sql.REJECTED_ROWS,
    preparation.tweets_clean: preparation_sql.CLEAN_MESSAGES,
    preparation.specs_clean: preparation_sql.CLEAN_LISTINGS,
    preparation.mpg_clean: preparation_sql.CLEAN_FUEL_TESTS,
    preparation.horsepower_impute_mean: preparation_sql.IMPUTED_HORSEPOWER,
    preparation.specs_row_ids: preparation_sql.LISTING_ROW_IDS,
    preparation.tweets_split_folds: preparation_sql.MESSAGE_SPLIT,
    preparation.specs_scaler_stats: preparation_sql.SCALER_STATISTICS,
    preparation.specs_scaled_vectors: preparation_sql.SCALED_LISTINGS,
    preparation.mpg_scale_train_test: preparation_sql.SCALED_FUEL_TESTS,
    preparation.wide_vectors_standardize: preparation_sql.SCALED_EMBEDDINGS,
    exploration.mpg_preview: exploration_sql.FUEL_TEST_PREVIEW,
    exploration.input_profile: exploration_sql.COLUMN_PROFILES,
    exploration.encoding_audit: exploration_sql.ENCODED_VALUES,
    exploration.author_label_counts: exploration_sql.AUTHOR_COUNTS,
    exploration.mpg_correlations: exploration_sql.MPG_CORRELATIONS,
    exploration.mpg_correlations_by_year: exploration_sql.YEARLY_MPG_CORRELATIONS,
    exploration.specs_correlation_matrix: exploration_sql.LISTING_CORRELATIONS,
    text_features.tweets_tokenize: text_features_sql.TOKENS,
    text_features.vocabulary_idf: text_features_sql.VOCABULARY,
    text_features.tweets_exact_tfidf: text_features_sql.EXACT_TFIDF,
    text_features.term_label_correlation: text_features_sql.TERM_CORRELATIONS,
    text_features.author_top_terms: text_features_sql.AUTHOR_TOP_TERMS,
    monitoring.score_confusion_matrix: monitoring_sql.CONFUSION_MATRIX,
    monitoring.score_accuracy: monitoring_sql.ACCURACY,
    monitoring.score_auc_exact: monitoring_sql.ROC_AREA,
    monitoring.score_roc_curve: monitoring_sql.ROC_CURVE,
    monitoring.score_best_threshold: monitoring_sql.BEST_THRESHOLDS,
    monitoring.score_calibration: monitoring_sql.CALIBRATION,
    segments.grouping_wssse: segments_sql.CATEGORY_COSTS,
    fuel.ridge_coefficients: fuel_sql.COEFFICIENTS,
    fuel.ridge_test_metrics: fuel_sql.FIT_QUALITY,
    fuel.ridge_errors_by_year: fuel_sql.YEARLY_ERRORS,
    fuel.ridge_largest_errors: fuel_sql.LARGEST_ERRORS,
    fuel.ridge_learning_curve: fuel_sql.LEARNING_CURVE,
    fuel.ridge_cross_validate: fuel_sql.FOLD_ERRORS,
    fuel.ridge_repeated_splits: fuel_sql.REPEATED_SPLITS,
    fuel.ridge_per_make: fuel_sql.MODELS_PER_MAKE,
    fuel.ridge_fill_missing_mpg: fuel_sql.IMPUTED_MPG,
    regress.mpg_regression_job: regress_sql.TEST_PREDICTIONS,
    regress.mpg_delivery_check_job: regress_sql.FILE_DIAGNOSTICS,
    ingest.stream_specs_ingest: results_sql.INGESTED_LISTINGS,
    monitors.stream_daily_accuracy: results_sql.DAILY_ACCURACY,
    monitors.stream_unseen_terms: results_sql.UNSEEN_TERMS,
    learning.stream_ridge_refit: results_sql.REFITTED_MODEL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_matches_sql(result, data_dir, SQL_BY_QUERY[query])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
