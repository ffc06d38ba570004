"""Check that jobs with a SQL equivalent match DuckDB in column names, types and values."""

import pytest

from lotworth.plans import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    fits,
    fits_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    uploads,
    uploads_sql,
)
from lotworth.streaming import listings, listings_sql, requests, requests_sql
from tests.compare import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingest.read_csv_with_schema: ingest_sql.READ_CSV_WITH_SCHEMA,
    ingest.infer_csv_schema: ingest_sql.INFER_CSV_SCHEMA,
    ingest.malformed_csv_lines: ingest_sql.MALFORMED_CSV_LINES,
    ingest.load_clean_table_from_csv: ingest_sql.LOAD_CLEAN_TABLE_FROM_CSV,
    ingest.merge_listing_changes: ingest_sql.MERGE_LISTING_CHANGES,
    uploads.read_uploads_by_header: uploads_sql.READ_UPLOADS_BY_HEADER,
    uploads.validate_uploads: uploads_sql.VALIDATE_UPLOADS,
    uploads.upload_schema_conformity: uploads_sql.UPLOAD_SCHEMA_CONFORMITY,
    uploads.replace_dealer_stock: uploads_sql.REPLACE_DEALER_STOCK,
    cleaning.preview_listings: cleaning_sql.PREVIEW_LISTINGS,
    cleaning.parse_unit_numbers: cleaning_sql.PARSE_UNIT_NUMBERS,
    cleaning.clean_listings: cleaning_sql.CLEAN_LISTINGS,
    cleaning.dropped_listings: cleaning_sql.DROPPED_LISTINGS,
    cleaning.unit_text_forms: cleaning_sql.UNIT_TEXT_FORMS,
    cleaning.null_counts: cleaning_sql.NULL_COUNTS,
    cleaning.stage_row_counts: cleaning_sql.STAGE_ROW_COUNTS,
    cleaning.monthly_data_quality: cleaning_sql.MONTHLY_DATA_QUALITY,
    quality.validation_issues: quality_sql.VALIDATION_ISSUES,
    quality.profile_cleaned_listings: quality_sql.PROFILE_CLEANED_LISTINGS,
    quality.request_feature_drift: quality_sql.REQUEST_FEATURE_DRIFT,
    quality.request_category_drift: quality_sql.REQUEST_CATEGORY_DRIFT,
    features.category_vocabulary: features_sql.CATEGORY_VOCABULARY,
    features.index_request_categories: features_sql.INDEX_REQUEST_CATEGORIES,
    features.index_car_names: features_sql.INDEX_CAR_NAMES,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.preview_feature_vectors: features_sql.PREVIEW_FEATURE_VECTORS,
    features.feature_vectors_train_only: features_sql.FEATURE_VECTORS_TRAIN_ONLY,
    features.feature_covariances: features_sql.FEATURE_COVARIANCES,
    features.keyed_split: features_sql.KEYED_SPLIT,
    fits.single_feature_fits: fits_sql.SINGLE_FEATURE_FITS,
    fits.fit_per_car_name: fits_sql.FIT_PER_CAR_NAME,
    scoring.score_requests: scoring_sql.SCORE_REQUESTS,
    scoring.score_requests_as_of: scoring_sql.SCORE_REQUESTS_AS_OF,
    scoring.explain_predictions: scoring_sql.EXPLAIN_PREDICTIONS,
    monitoring.evaluate_saved_models: monitoring_sql.EVALUATE_SAVED_MODELS,
    monitoring.residual_report: monitoring_sql.RESIDUAL_REPORT,
    monitoring.error_by_segment: monitoring_sql.ERROR_BY_SEGMENT,
    monitoring.error_by_dealer: monitoring_sql.ERROR_BY_DEALER,
    monitoring.worst_errors_per_car_name: monitoring_sql.WORST_ERRORS_PER_CAR_NAME,
    monitoring.calibration_by_price_band: monitoring_sql.CALIBRATION_BY_PRICE_BAND,
    monitoring.evaluate_asking_prices: monitoring_sql.EVALUATE_ASKING_PRICES,
    monitoring.realized_error_by_month: monitoring_sql.REALIZED_ERROR_BY_MONTH,
    listings.stream_clean_csv_files: listings_sql.STREAM_CLEAN_CSV_FILES,
    listings.stream_upsert_listings: listings_sql.STREAM_UPSERT_LISTINGS,
    requests.stream_daily_validation: requests_sql.STREAM_DAILY_VALIDATION,
    requests.stream_unseen_categories: requests_sql.STREAM_UNSEEN_CATEGORIES,
    requests.stream_score_requests: requests_sql.STREAM_SCORE_REQUESTS,
    requests.stream_realized_error: requests_sql.STREAM_REALIZED_ERROR,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


def get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@parametrize_jobs
def test_job_matches_sql(spark, market, job):
    actual = job(spark, market).toArrow()
    expected = run_sql(market, SQL_BY_JOB[job])
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


@parametrize_jobs
def test_job_matches_sql_with_large_data_settings_and_ansi_off(
    spark, odd, job, configure, as_if_large
):
    configure({"spark.sql.ansi.enabled": "false"})
    assert_same_rows(job(spark, odd), run_sql(odd, SQL_BY_JOB[job]))
