"""Declared schemas of the trace tables and of the typed tables we write.

Tables are always read with these schemas, never inferred, so a file with a
missing or retyped column fails fast instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, D, S, I, T = LongType(), DoubleType(), StringType(), IntegerType(), TimestampType()

# The four dict-text columns and the two numbers each one carries.
DICT_COLUMNS: dict[str, tuple[str, str]] = {
    "resource_request": ("resource_request_cpus", "resource_request_memory"),
    "average_usage": ("avg_usage_cpus", "avg_usage_memory"),
    "maximum_usage": ("max_usage_cpus", "max_usage_memory"),
    "random_sample_usage": ("sample_cpus", "sample_memory"),
}

JOB_TRACE = _struct(
    ("row_id", L), ("time", L), ("instance_events_type", L), ("collection_id", L),
    ("scheduling_class", L), ("collection_type", L), ("priority", L),
    ("alloc_collection_id", L), ("instance_index", L), ("machine_id", L),
    ("resource_request", S), ("constraint", S), ("collections_events_type", L),
    ("user", S), ("collection_name", S), ("collection_logical_name", S),
    ("start_after_collection_ids", S), ("vertical_scaling", D), ("scheduler", D),
    ("start_time", L), ("end_time", L), ("average_usage", S), ("maximum_usage", S),
    ("random_sample_usage", S), ("assigned_memory", D), ("page_cache_memory", D),
    ("cycles_per_instruction", D), ("memory_accesses_per_instruction", D),
    ("sample_rate", D), ("cpu_usage_distribution", S),
    ("tail_cpu_usage_distribution", S), ("cluster", L), ("event", S), ("failed", L),
)

INCOMING_JOBS = _struct(
    ("row_id", L), ("arrival_time", L), ("time", L), ("collection_id", L),
    ("scheduling_class", L), ("collection_type", L), ("priority", L),
    ("instance_index", L), ("vertical_scaling", D), ("scheduler", D),
    ("start_time", L), ("end_time", L), ("resource_request", S),
    ("average_usage", S), ("maximum_usage", S), ("random_sample_usage", S),
    ("assigned_memory", D), ("page_cache_memory", D), ("cycles_per_instruction", D),
    ("memory_accesses_per_instruction", D), ("sample_rate", D), ("cluster", L),
    ("event", S), ("failed", L), ("user", S),
)

SCORING_REQUESTS = _struct(
    ("request_id", L), ("scheduling_class", L), ("collection_type", L),
    ("priority", L), ("instance_index", L), ("vertical_scaling", D), ("scheduler", D),
    ("avg_usage_cpus", D), ("avg_usage_memory", D), ("max_usage_cpus", D),
    ("max_usage_memory", D), ("sample_cpus", D), ("sample_memory", D),
    ("assigned_memory", D), ("page_cache_memory", D), ("cycles_per_instruction", D),
    ("memory_accesses_per_instruction", D), ("sample_rate", D), ("start_time", L),
    ("end_time", L), ("cluster", L), ("event", S),
)

FORM_REQUESTS = _struct(
    ("request_id", L), ("submitted_at", T), ("scheduling_class", L),
    ("collection_type", L), ("priority", L), ("instance_index", L),
    ("vertical_scaling", D), ("scheduler", D), ("avg_usage_cpus", D),
    ("avg_usage_memory", D), ("max_usage_cpus", D), ("max_usage_memory", D),
    ("sample_cpus", D), ("sample_memory", D), ("assigned_memory", D),
    ("page_cache_memory", D), ("cpi", D), ("mapi", D), ("sample_rate", D),
    ("start_dt", T), ("end_dt", T), ("job_duration_sec", D), ("cluster", L),
    ("event", S),
)

METRICS_STRUCT = _struct(("rmse", D), ("mae", D), ("r2", D))

FROZEN_MANIFEST = _struct(
    ("version", S), ("time_unit", S), ("target_cpu", S), ("target_memory", S),
    ("feature_columns", ArrayType(S)), ("event_columns", ArrayType(S)),
    ("cluster_columns", ArrayType(S)), ("n_features", L), ("cpu_clip_upper", D),
    ("mem_clip_upper", D), ("cpi_median_fill", D), ("mapi_median_fill", D),
    ("best_cpu_model_file", S), ("best_mem_model_file", S), ("train_rows", L),
    ("test_rows", L), ("best_cpu_metrics", METRICS_STRUCT),
    ("best_mem_metrics", METRICS_STRUCT),
)

FROZEN_MODEL = _struct(
    ("target", S), ("position", I), ("feature", S), ("centre", D), ("scale", D),
    ("weight", D),
)

TRACE_CSV = _struct(("line_id", L), ("header", S), ("line", S))

TABLE_SCHEMAS: dict[str, StructType] = {
    "trace_csv": TRACE_CSV,
    "job_trace": JOB_TRACE,
    "incoming_jobs": INCOMING_JOBS,
    "scoring_requests": SCORING_REQUESTS,
    "form_requests": FORM_REQUESTS,
    "frozen_manifest": FROZEN_MANIFEST,
    "frozen_model": FROZEN_MODEL,
}

# Columns of the typed trace, in output order (the raw table minus the dict
# texts and the never-used profile-only columns, plus eight parsed numbers).
TYPED_TRACE_COLUMNS: list[str] = [
    "row_id", "time", "collection_id", "scheduling_class", "collection_type",
    "priority", "instance_index", "machine_id", "user", "vertical_scaling",
    "scheduler", "start_time", "end_time",
    "resource_request_cpus", "resource_request_memory",
    "avg_usage_cpus", "avg_usage_memory", "max_usage_cpus", "max_usage_memory",
    "sample_cpus", "sample_memory",
    "assigned_memory", "page_cache_memory", "cycles_per_instruction",
    "memory_accesses_per_instruction", "sample_rate", "cluster", "event", "failed",
]

TARGET_CPU = "resource_request_cpus"
TARGET_MEMORY = "resource_request_memory"
TARGETS: dict[str, str] = {"cpu": TARGET_CPU, "memory": TARGET_MEMORY}

# Event and cluster levels of the deployed feature layout.
EVENTS: list[str] = [
    "ENABLE", "EVICT", "FAIL", "FINISH", "KILL", "LOST", "QUEUE", "SCHEDULE",
    "UPDATE_PENDING", "UPDATE_RUNNING",
]
CLUSTERS: list[int] = [1, 2, 3, 4, 5, 6, 7, 8]

# The 42 model features in binding order.
NUMERIC_FEATURES: list[str] = [
    "scheduling_class", "collection_type", "priority", "instance_index",
    "vertical_scaling", "scheduler",
    "avg_usage_cpus", "avg_usage_memory", "max_usage_cpus", "max_usage_memory",
    "sample_cpus", "sample_memory", "assigned_memory", "page_cache_memory",
    "cycles_per_instruction", "memory_accesses_per_instruction", "cpi_missing",
    "mapi_missing", "sample_rate",
    "hour_of_day", "day_of_week", "is_peak_hour", "job_duration_sec",
    "time_of_week_sec",
]
FEATURE_COLUMNS: list[str] = (
    NUMERIC_FEATURES
    + [f"event_{e}" for e in EVENTS]
    + [f"cluster_{c}" for c in CLUSTERS]
)
