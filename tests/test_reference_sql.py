"""Each report with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from rightsize.plans import capacity_jobs as C
from rightsize.plans import exploration as X
from rightsize.plans import feature_jobs as FJ
from rightsize.plans import monitoring_jobs as M
from rightsize.plans import prelaunch as P
from rightsize.plans import scoring_jobs as S
from rightsize.plans import trace_jobs as T
from rightsize.streaming import jobs as ST
from tests.compare import duck, rows_match

CASES = {
    "machine_peak_load": (C.machine_peak_load, C.MACHINE_PEAK_LOAD_SQL),
    "past_usage_features": (P.past_usage_features, P.PAST_USAGE_FEATURES_SQL),
    "explain_predictions": (S.explain_predictions, S.EXPLAIN_PREDICTIONS_SQL),
    "cluster_capacity_timeline": (C.cluster_capacity_timeline, C.CLUSTER_CAPACITY_TIMELINE_SQL),
    "eviction_recovery": (C.eviction_recovery, C.EVICTION_RECOVERY_SQL),
    "rightsizing_plan": (C.rightsizing_plan, C.RIGHTSIZING_PLAN_SQL),
    "parse_resource_dicts_default": (T.parse_resource_dicts_default, T.PARSE_RESOURCE_DICTS_DEFAULT_SQL),
    "coerce_types": (T.coerce_types, T.COERCE_TYPES_SQL),
    "build_feature_table": (FJ.build_feature_table, FJ.BUILD_FEATURE_TABLE_SQL),
    "write_training_manifest": (FJ.write_training_manifest, FJ.WRITE_TRAINING_MANIFEST_SQL),
    "ingest_trace": (T.ingest_trace, T.INGEST_TRACE_SQL),
    "score_request_stream": (ST.score_request_stream, ST.SCORE_REQUEST_STREAM_SQL),
    "rolling_rmse_drift_stream": (ST.rolling_rmse_drift_stream, ST.ROLLING_RMSE_DRIFT_STREAM_SQL),
    "append_live_trace": (ST.append_live_trace, ST.APPEND_LIVE_TRACE_SQL),
    "feature_histogram": (X.feature_histogram, X.FEATURE_HISTOGRAM_SQL),
    "residual_histogram": (M.residual_histogram, M.RESIDUAL_HISTOGRAM_SQL),
    "request_features_form": (S.request_features_form, S.REQUEST_FEATURES_FORM_SQL),
    "score_form_requests": (S.score_form_requests, S.SCORE_FORM_REQUESTS_SQL),
    "enrich_trace": (T.enrich_trace, T.ENRICH_TRACE_SQL),
    "dataset_stats": (T.dataset_stats, T.DATASET_STATS_SQL),
    "distinct_domains": (T.distinct_domains, T.DISTINCT_DOMAINS_SQL),
    "column_inventory": (T.column_inventory, T.COLUMN_INVENTORY_SQL),
    "epoch_to_timestamp": (T.epoch_to_timestamp, T.EPOCH_TO_TIMESTAMP_SQL),
    "scan_trace_projected": (T.scan_trace_projected, T.SCAN_TRACE_PROJECTED_SQL),
    "cluster_request_drift": (M.cluster_request_drift, M.CLUSTER_REQUEST_DRIFT_SQL),
    "cpu_by_priority_band": (X.cpu_by_priority_band, X.CPU_BY_PRIORITY_BAND_SQL),
    "count_by_collection_type": (X.count_by_collection_type, X.COUNT_BY_COLLECTION_TYPE_SQL),
    "failure_rate_by_class": (X.failure_rate_by_class, X.FAILURE_RATE_BY_CLASS_SQL),
    "hourly_usage": (X.hourly_usage, X.HOURLY_USAGE_SQL),
    "peak_vs_offpeak": (X.peak_vs_offpeak, X.PEAK_VS_OFFPEAK_SQL),
    "peak_hour_load_map": (X.peak_hour_load_map, X.PEAK_HOUR_LOAD_MAP_SQL),
    "duration_by_class": (X.duration_by_class, X.DURATION_BY_CLASS_SQL),
    "clip_to_percentile": (X.clip_to_percentile, X.CLIP_TO_PERCENTILE_SQL),
    "trim_above_quantile": (X.trim_above_quantile, X.TRIM_ABOVE_QUANTILE_SQL),
    "cpu_memory_trend": (X.cpu_memory_trend, X.CPU_MEMORY_TREND_SQL),
    "cpu_memory_correlation": (X.cpu_memory_correlation, X.CPU_MEMORY_CORRELATION_SQL),
    "parse_resource_dicts": (T.parse_resource_dicts, T.PARSE_RESOURCE_DICTS_SQL),
    "preview_rows": (T.preview_rows, T.PREVIEW_ROWS_SQL),
    "calendar_features": (T.calendar_features, T.CALENDAR_FEATURES_SQL),
    "job_duration": (T.job_duration, T.JOB_DURATION_SQL),
    "priority_band": (T.priority_band, T.PRIORITY_BAND_SQL),
    "decode_labels": (T.decode_labels, T.DECODE_LABELS_SQL),
    "filter_trace": (T.filter_trace, T.FILTER_TRACE_SQL),
    "missing_profile": (T.missing_profile, T.MISSING_PROFILE_SQL),
    "describe_numeric": (T.describe_numeric, T.DESCRIBE_NUMERIC_SQL),
}


CASES.update({
    "request_features_epoch": (S.request_features_epoch, S.REQUEST_FEATURES_EPOCH_SQL),
    "predict_requests": (S.predict_requests, S.PREDICT_REQUESTS_SQL),
    "physical_units": (S.physical_units, S.PHYSICAL_UNITS_SQL),
    "utilisation_bands": (S.utilisation_bands, S.UTILISATION_BANDS_SQL),
    "score_requests_batch": (S.score_requests_batch, S.SCORE_REQUESTS_BATCH_SQL),
    "validate_requests": (S.validate_requests, S.VALIDATE_REQUESTS_SQL),
    "score_live_jobs": (S.score_live_jobs, S.SCORE_LIVE_JOBS_SQL),
    "regression_metrics": (M.regression_metrics, M.REGRESSION_METRICS_SQL),
    "deployment_tier": (M.deployment_tier, M.DEPLOYMENT_TIER_SQL),
    "residual_analysis": (M.residual_analysis, M.RESIDUAL_ANALYSIS_SQL),
    "misallocation_cost": (M.misallocation_cost, M.MISALLOCATION_COST_SQL),
    "rolling_rmse_drift": (M.rolling_rmse_drift, M.ROLLING_RMSE_DRIFT_SQL),
    "periodic_r2": (M.periodic_r2, M.PERIODIC_R2_SQL),
    "unseen_categories": (M.unseen_categories, M.UNSEEN_CATEGORIES_SQL),
    "impute_median": (FJ.impute_median, FJ.IMPUTE_MEDIAN_SQL),
    "feature_matrix": (FJ.feature_matrix, FJ.FEATURE_MATRIX_SQL),
    "standard_scale": (FJ.standard_scale, FJ.STANDARD_SCALE_SQL),
    "one_hot_fit": (FJ.one_hot_fit, FJ.ONE_HOT_FIT_SQL),
    "feature_build_health": (FJ.feature_build_health, FJ.FEATURE_BUILD_HEALTH_SQL),
    "correlation_matrix": (X.correlation_matrix, X.CORRELATION_MATRIX_SQL),
    "clip_by_group": (X.clip_by_group, X.CLIP_BY_GROUP_SQL),
    "box_stats_by_group": (X.box_stats_by_group, X.BOX_STATS_BY_GROUP_SQL),
})


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    fn, sql = CASES[name]
    df = fn(spark, tables)
    got = [tuple(r) for r in df.collect()]
    con = duck(tables)
    rel = con.sql(sql)
    assert [c for c in rel.columns] == df.columns
    want = [tuple(r) for r in rel.fetchall()]
    ok, msg = rows_match(got, want)
    assert ok, msg
