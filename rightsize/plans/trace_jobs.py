"""Jobs over the raw and typed trace: ingest, row-level features, profiles.

Each job takes the Spark session and the folder holding the trace tables and
returns a DataFrame; jobs that persist results also write them under the
session's output folder (see ``sources.tables.output_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsize.functions import calendar as cal
from rightsize.functions import labels
from rightsize.operators import clean, profile
from rightsize.operators.clean import null_if_nan
from rightsize.operators.features import calendar_exprs
from rightsize.operators.quantiles import group_quantiles
from rightsize.plans.common import (
    TYPED_TRACE_SQL,
    dict_sql,
    duration_sql,
    hour_sql,
    manifest,
    nan_sql,
    time_of_week_sql,
    trace,
    weekday_sql,
)
from rightsize.sources.schema import DICT_COLUMNS, JOB_TRACE, TARGET_CPU, TARGET_MEMORY, TYPED_TRACE_COLUMNS
from rightsize.sources.tables import job_dir, location_key, read_table
from rightsize.sources import storage


# -------------------------------------------------------------------- ingest


def ingest_trace(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw trace with its declared schema, parse it, quarantine
    unreadable dict texts and store the typed trace partitioned by cluster and
    event day.  A rerun replaces the output.  Returns the stored table."""
    raw = read_table(spark, tables_dir, "job_trace")
    out_dir = out_dir or job_dir(spark, "typed_trace", location_key(spark, tables_dir))
    storage.write_typed_trace(clean.typed_trace(raw), out_dir)
    storage.overwrite(clean.dict_quarantine(raw), out_dir + "_quarantine")
    return storage.read_typed_trace(spark, out_dir)


# The trace columns the analysis table is built from (row_id plus 19).
PROJECTED_COLUMNS = [
    "scheduling_class", "collection_type", "priority", "instance_index",
    "vertical_scaling", "scheduler", "start_time", "end_time",
    "average_usage", "maximum_usage", "random_sample_usage",
    "assigned_memory", "page_cache_memory",
    "cycles_per_instruction", "memory_accesses_per_instruction",
    "sample_rate", "cluster", "event", "resource_request",
]


def scan_trace_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """row_id and the 19 columns the analysis table needs, as stored; the
    projection reaches the Parquet scan, so other columns are never read."""
    return read_table(spark, tables_dir, "job_trace").select("row_id", *PROJECTED_COLUMNS)


def parse_resource_dicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight request and usage numbers read from the four dict texts; null where a
    value cannot be read."""
    raw = read_table(spark, tables_dir, "job_trace")
    return clean.parse_resource_dicts(raw.select("row_id", "resource_request", "average_usage",
                                                 "maximum_usage", "random_sample_usage"))


def parse_resource_dicts_default(spark: SparkSession, tables_dir: str, default: float = 0.0) -> DataFrame:
    """The eight parsed numbers with unreadable values read as ``default``
    (the dashboard's convention, which keeps every row in averages)."""
    raw = read_table(spark, tables_dir, "job_trace")
    return raw.select("row_id", *clean.parsed_dict_columns(default=default))


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes truncated from their numeric reading, floats with NaN
    and null as 0, and a null event as UNKNOWN."""
    raw = read_table(spark, tables_dir, "job_trace").select(
        "row_id", *clean.INT_COLUMNS, *clean.FLOAT_COLUMNS, "event")
    return clean.coerce_types(raw)


def preview_rows(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k rows with the smallest row_id (a top-k: per-partition heaps, one
    merge of k rows per partition)."""
    return trace(spark, tables_dir).orderBy("row_id").limit(k).select(*TYPED_TRACE_COLUMNS)


def epoch_to_timestamp(spark: SparkSession, tables_dir: str, unit: str = "us") -> DataFrame:
    """Start and end times as seconds and UTC timestamps; an instant past year 9999
    keeps its seconds but gets a null timestamp."""
    t = read_table(spark, tables_dir, "job_trace")
    return t.select(
        "row_id",
        cal.to_seconds(F.col("start_time"), unit).alias("start_sec"),
        cal.to_seconds(F.col("end_time"), unit).alias("end_sec"),
        cal.to_timestamp(F.col("start_time"), unit).alias("start_ts"),
        cal.to_timestamp(F.col("end_time"), unit).alias("end_ts"),
    )


def calendar_features(spark: SparkSession, tables_dir: str, unit: str = "us") -> DataFrame:
    """Hour, Monday-based weekday, peak flag and position in the week of each start
    time; a null start gives zeros."""
    t = read_table(spark, tables_dir, "job_trace")
    c = calendar_exprs(F.col("start_time"), unit)
    return t.select(
        "row_id",
        c["hour_of_day"].cast("int").alias("hour_of_day"),
        c["day_of_week"].cast("int").alias("day_of_week"),
        c["is_peak_hour"].cast("int").alias("is_peak_hour"),
        c["time_of_week_sec"].cast("long").alias("time_of_week_sec"),
    )


def job_duration(spark: SparkSession, tables_dir: str, unit: str = "us") -> DataFrame:
    """Run time in seconds floored at zero (0 when a time is missing), and its log for
    positive run times."""
    t = read_table(spark, tables_dir, "job_trace")
    d = cal.duration_seconds(F.col("start_time"), F.col("end_time"), unit)
    return t.select("row_id", d.alias("job_duration_sec")).withColumn(
        "log_duration", F.when(F.col("job_duration_sec") > 0, F.log1p("job_duration_sec"))
    )


def priority_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five ordered priority bands with their labels; priorities outside 0-500 get none."""
    t = read_table(spark, tables_dir, "job_trace")
    band = labels.priority_band(F.col("priority"))
    return t.select("row_id", "priority", band.alias("priority_band")).withColumn(
        "band_label", labels.band_label(F.col("priority_band"))
    )


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable labels for scheduling class, collection type and vertical scaling;
    unknown codes print as themselves."""
    t = read_table(spark, tables_dir, "job_trace")
    return t.select(
        "row_id",
        labels.decode(F.col("scheduling_class"), labels.SCHEDULING_CLASS_LABELS).alias("scheduling_class_label"),
        labels.decode(F.col("collection_type"), labels.COLLECTION_TYPE_LABELS).alias("collection_type_label"),
        labels.decode(null_if_nan(F.col("vertical_scaling")), labels.VERTICAL_SCALING_LABELS).alias(
            "vertical_scaling_label"
        ),
    )


def filter_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard filter with production and monitoring classes, jobs (not
    alloc sets), failed outcomes, clusters 1-4, priorities 100-400 and positive
    run time."""
    out = clean.filter_trace(
        trace(spark, tables_dir),
        scheduling_classes=[2, 3],
        collection_types=[0],
        failed=[1],
        clusters=[1, 2, 3, 4],
        priority_range=(100, 400),
        positive_duration=True,
    )
    return out.select("row_id", "scheduling_class", "collection_type", "failed", "cluster", "priority",
                      "job_duration_sec")


def sample_exact(spark: SparkSession, tables_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly n row ids (all rows when n exceeds them)."""
    return clean.sample_exact(read_table(spark, tables_dir, "job_trace").select("row_id"), n, seed)


# ------------------------------------------------------------ analysis table


def enrich(raw: DataFrame, cpi_fill: float, mapi_fill: float, unit: str = "us") -> DataFrame:
    """The analysis table: zero-default parsing, calendar features with null
    times read as 0, stored-median CPI/MAPI fills and coerced types."""
    zero = F.lit(0).cast("long")
    start = F.coalesce(F.col("start_time"), zero)
    end = F.coalesce(F.col("end_time"), zero)
    hour = cal.hour_of_day(start, unit)
    parsed = clean.parsed_dict_columns(default=0.0)
    base = raw.select(
        "row_id", "scheduling_class", "collection_type", "priority", "instance_index", "cluster",
        "vertical_scaling", "scheduler", "start_time", "end_time", "assigned_memory",
        "page_cache_memory",
        F.coalesce(null_if_nan(F.col("cycles_per_instruction")), F.lit(cpi_fill)).alias("cycles_per_instruction"),
        F.coalesce(null_if_nan(F.col("memory_accesses_per_instruction")), F.lit(mapi_fill)).alias(
            "memory_accesses_per_instruction"
        ),
        "sample_rate", *parsed,
        hour.alias("hour_of_day"),
        cal.day_of_week(start, unit).alias("day_of_week"),
        cal.peak_flag(hour).alias("is_peak_hour"),
        cal.duration_seconds(start, end, unit).alias("job_duration_sec"),
        "event",
    )
    return clean.coerce_types(base)


def enrich_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table over the whole trace, with the deployed manifest supplying the
    CPI and MAPI fills."""
    m = manifest(spark, tables_dir)
    raw = read_table(spark, tables_dir, "job_trace")
    return enrich(raw, m["cpi_median_fill"], m["mapi_median_fill"], m.get("time_unit") or "us")


def dataset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and the mean and median CPU and memory request of the analysis table."""
    e = enrich_trace(spark, tables_dir)
    means = e.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.avg(TARGET_CPU).alias("cpu_mean"),
        F.avg(TARGET_MEMORY).alias("memory_mean"),
    )
    cpu = group_quantiles(e, [], TARGET_CPU, [0.5], ["cpu_median"]).drop("n")
    mem = group_quantiles(e, [], TARGET_MEMORY, [0.5], ["memory_median"]).drop("n")
    return means.crossJoin(cpu).crossJoin(mem).select(
        "total_rows", "cpu_mean", "cpu_median", "memory_mean", "memory_median")


def distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct classes, collection types, events and clusters, for filter
    choices."""
    e = enrich_trace(spark, tables_dir)
    return profile.distinct_domains(
        e, {"scheduling_class": True, "collection_type": True, "event": False, "cluster": True}
    )


# ----------------------------------------------------------------- profiling


def column_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw trace column: its type, present values and the percentage missing."""
    return profile.column_inventory(read_table(spark, tables_dir, "job_trace"))


MODEL_COLUMNS = [
    "resource_request_cpus", "resource_request_memory", "avg_usage_cpus", "avg_usage_memory",
    "max_usage_cpus", "max_usage_memory", "sample_cpus", "sample_memory", "assigned_memory",
    "page_cache_memory", "cycles_per_instruction", "memory_accesses_per_instruction",
    "scheduling_class", "collection_type", "priority", "vertical_scaling", "scheduler",
    "sample_rate", "start_time", "end_time", "cluster", "failed",
]


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-relevant columns ranked by missing share, flagging those missing for
    over a fifth of rows."""
    return profile.missing_profile(trace(spark, tables_dir), MODEL_COLUMNS)


DESCRIBE_COLUMNS = [
    "resource_request_cpus", "resource_request_memory", "avg_usage_cpus", "avg_usage_memory",
    "max_usage_cpus", "max_usage_memory", "priority", "scheduling_class", "assigned_memory",
    "cycles_per_instruction",
]


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of key numeric
    columns."""
    return profile.describe_numeric(trace(spark, tables_dir), DESCRIBE_COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the row-level transforms and profiles.

_T = f"WITH t AS ({TYPED_TRACE_SQL})"

PARSE_RESOURCE_DICTS_SQL = f"""{_T}
SELECT row_id, resource_request_cpus, resource_request_memory, avg_usage_cpus, avg_usage_memory,
  max_usage_cpus, max_usage_memory, sample_cpus, sample_memory FROM t"""

PREVIEW_ROWS_SQL = f"""{_T}
SELECT * FROM t ORDER BY row_id LIMIT 3"""

CALENDAR_FEATURES_SQL = f"""SELECT row_id,
  COALESCE({hour_sql('start_time')}, 0) AS hour_of_day,
  COALESCE({weekday_sql('start_time')}, 0) AS day_of_week,
  CAST(COALESCE({hour_sql('start_time')} BETWEEN 9 AND 17, false) AS INTEGER) AS is_peak_hour,
  COALESCE({time_of_week_sql('start_time')}, 0) AS time_of_week_sec
FROM job_trace"""

JOB_DURATION_SQL = f"""WITH d AS (SELECT row_id, {duration_sql('start_time', 'end_time')} AS job_duration_sec FROM job_trace)
SELECT row_id, job_duration_sec, CASE WHEN job_duration_sec > 0 THEN ln(1 + job_duration_sec) END AS log_duration
FROM d"""

PRIORITY_BAND_SQL = """WITH b AS (SELECT row_id, priority,
  CASE WHEN priority BETWEEN 0 AND 99 THEN 0 WHEN priority > 99 AND priority <= 199 THEN 1
    WHEN priority > 199 AND priority <= 299 THEN 2 WHEN priority > 299 AND priority <= 399 THEN 3
    WHEN priority > 399 AND priority <= 500 THEN 4 END AS band FROM job_trace)
SELECT row_id, priority, CAST(band AS INTEGER) AS priority_band,
  CASE band WHEN 0 THEN '0-99' WHEN 1 THEN '100-199' WHEN 2 THEN '200-299' WHEN 3 THEN '300-399'
    WHEN 4 THEN '400-500' END AS band_label
FROM b"""

DECODE_LABELS_SQL = """SELECT row_id,
  CASE scheduling_class WHEN 0 THEN '0 — Batch (Free-tier)' WHEN 1 THEN '1 — Best-Effort'
    WHEN 2 THEN '2 — Production' WHEN 3 THEN '3 — Monitoring (Critical)'
    ELSE CAST(scheduling_class AS VARCHAR) END AS scheduling_class_label,
  CASE collection_type WHEN 0 THEN '0 — Job' WHEN 1 THEN '1 — Alloc Set'
    ELSE CAST(collection_type AS VARCHAR) END AS collection_type_label,
  CASE WHEN isnan(vertical_scaling) THEN NULL
    WHEN vertical_scaling = 0 THEN '0 — Disabled' WHEN vertical_scaling = 1 THEN '1 — Enabled'
    WHEN vertical_scaling = 2 THEN '2 — Partial'
    WHEN vertical_scaling = floor(vertical_scaling) THEN CAST(CAST(vertical_scaling AS BIGINT) AS VARCHAR)
    ELSE CAST(vertical_scaling AS VARCHAR) END AS vertical_scaling_label
FROM job_trace"""

FILTER_TRACE_SQL = f"""WITH d AS (SELECT row_id, scheduling_class, collection_type, failed, cluster, priority,
  {duration_sql('start_time', 'end_time')} AS job_duration_sec FROM job_trace)
SELECT * FROM d WHERE scheduling_class IN (2, 3) AND collection_type IN (0) AND failed IN (1)
  AND cluster IN (1, 2, 3, 4) AND priority BETWEEN 100 AND 400 AND job_duration_sec > 0"""

MISSING_PROFILE_SQL = f"""{_T}, m AS (
  UNPIVOT (SELECT {', '.join(f'CAST(count(*) - count({c}) AS DOUBLE) * 100 / count(*) AS {c}' for c in MODEL_COLUMNS)} FROM t)
  ON COLUMNS(*) INTO NAME column_name VALUE missing_pct)
SELECT column_name, missing_pct,
  CAST(row_number() OVER (ORDER BY missing_pct DESC, column_name ASC) AS INTEGER) AS rank,
  missing_pct > 20 AS high
FROM m WHERE missing_pct > 0"""

DESCRIBE_NUMERIC_SQL = f"""{_T}, l AS (
  UNPIVOT (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in DESCRIBE_COLUMNS)} FROM t)
  ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY column_name"""

SCAN_TRACE_PROJECTED_SQL = "SELECT row_id, " + ", ".join(PROJECTED_COLUMNS) + " FROM job_trace"

_ENRICH_PARSED = ", ".join(
    f"COALESCE({dict_sql(text, key)}, 0.0) AS {name}"
    for text, names in DICT_COLUMNS.items() for key, name in zip(("cpus", "memory"), names)
)


def _coerce_int_sql(c: str) -> str:
    return f"COALESCE(CAST(trunc({c}) AS BIGINT), 0) AS {c}"


def _coerce_float_sql(c: str) -> str:
    return f"COALESCE({nan_sql(c)}, 0.0) AS {c}"


ENRICH_TRACE_SQL = f"""WITH m AS (SELECT * FROM frozen_manifest)
SELECT row_id, {', '.join(_coerce_int_sql(c) for c in ('scheduling_class', 'collection_type', 'priority', 'instance_index', 'cluster'))},
  {_coerce_float_sql('vertical_scaling')}, {_coerce_float_sql('scheduler')}, start_time, end_time,
  {_coerce_float_sql('assigned_memory')}, {_coerce_float_sql('page_cache_memory')},
  COALESCE({nan_sql('cycles_per_instruction')}, m.cpi_median_fill) AS cycles_per_instruction,
  COALESCE({nan_sql('memory_accesses_per_instruction')}, m.mapi_median_fill) AS memory_accesses_per_instruction,
  {_coerce_float_sql('sample_rate')}, {_ENRICH_PARSED},
  {hour_sql('COALESCE(start_time, 0)')} AS hour_of_day,
  {weekday_sql('COALESCE(start_time, 0)')} AS day_of_week,
  CAST({hour_sql('COALESCE(start_time, 0)')} BETWEEN 9 AND 17 AS INTEGER) AS is_peak_hour,
  {duration_sql('COALESCE(start_time, 0)', 'COALESCE(end_time, 0)')} AS job_duration_sec,
  COALESCE(event, 'UNKNOWN') AS event
FROM job_trace, m"""

DATASET_STATS_SQL = f"""WITH e AS ({ENRICH_TRACE_SQL})
SELECT CAST(count(*) AS BIGINT) AS total_rows, avg(resource_request_cpus) AS cpu_mean,
  quantile_cont(resource_request_cpus, 0.5) AS cpu_median, avg(resource_request_memory) AS memory_mean,
  quantile_cont(resource_request_memory, 0.5) AS memory_median FROM e"""

DISTINCT_DOMAINS_SQL = f"""WITH e AS ({ENRICH_TRACE_SQL}),
d AS (SELECT DISTINCT 'scheduling_class' AS domain, CAST(scheduling_class AS VARCHAR) AS value,
        CAST(scheduling_class AS DOUBLE) AS num FROM e
      UNION SELECT DISTINCT 'collection_type', CAST(collection_type AS VARCHAR), CAST(collection_type AS DOUBLE) FROM e
      UNION SELECT DISTINCT 'event', event, NULL FROM e
      UNION SELECT DISTINCT 'cluster', CAST(cluster AS VARCHAR), CAST(cluster AS DOUBLE) FROM e)
SELECT domain, value, CAST(row_number() OVER (PARTITION BY domain ORDER BY num NULLS FIRST, value) - 1 AS INTEGER)
  AS position FROM d"""

def _present_sql(field) -> str:
    q = f'"{field.name}"'
    return f"{q} IS NOT NULL" + (f" AND NOT isnan({q})" if field.dataType.simpleString() == "double" else "")


COLUMN_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString().replace('bigint', 'long')}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {_present_sql(f)}) AS BIGINT) AS non_null, "
    f"round_even(100.0 * (count(*) - count(*) FILTER (WHERE {_present_sql(f)})) / count(*), 2) AS null_pct "
    f"FROM job_trace"
    for f in JOB_TRACE.fields
)

EPOCH_TO_TIMESTAMP_SQL = """SELECT row_id, start_time / 1e6 AS start_sec, end_time / 1e6 AS end_sec,
  CASE WHEN start_time BETWEEN -62135596800000000 AND 253402300799999999 THEN make_timestamp(start_time) END AS start_ts,
  CASE WHEN end_time BETWEEN -62135596800000000 AND 253402300799999999 THEN make_timestamp(end_time) END AS end_ts
FROM job_trace"""

INGEST_TRACE_SQL = TYPED_TRACE_SQL

PARSE_RESOURCE_DICTS_DEFAULT_SQL = f"SELECT row_id, {_ENRICH_PARSED} FROM job_trace"

COERCE_TYPES_SQL = f"""SELECT row_id, {', '.join(_coerce_int_sql(c) for c in clean.INT_COLUMNS)},
  {', '.join(_coerce_float_sql(c) for c in clean.FLOAT_COLUMNS)}, COALESCE(event, 'UNKNOWN') AS event
FROM job_trace"""
