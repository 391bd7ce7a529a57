"""Exploratory reports over the typed trace (the tables behind the charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rightsize.operators import analysis
from rightsize.plans.common import (
    TYPED_TRACE_SQL,
    duration_sql,
    histogram_sql,
    hour_sql,
    trace,
    weekday_sql,
)


def cpu_by_priority_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do higher-priority jobs request more CPU?  Mean unclipped CPU request
    per priority band."""
    return analysis.cpu_by_priority_band(trace(spark, tables_dir))


def box_stats_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of CPU request per priority band, after capping each band at
    its 95th percentile."""
    return analysis.box_stats_by_band(trace(spark, tables_dir))


def duration_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, mean and count of positive run times per scheduling class."""
    return analysis.duration_by_class(trace(spark, tables_dir))


def duration_density_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density of log run time per scheduling class on 100 points, with median and
    extremes."""
    return analysis.duration_density_by_class(trace(spark, tables_dir), points=100)


def hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, spread and count of CPU usage per hour of day, with a quarter-deviation
    band and the peak flag."""
    return analysis.hourly_usage(trace(spark, tables_dir))


def peak_vs_offpeak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of hourly CPU usage in and out of peak hours, and the percentage
    gap."""
    return analysis.peak_vs_offpeak(analysis.hourly_usage(trace(spark, tables_dir)))


def count_by_collection_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs with both requests present, per collection type."""
    return analysis.count_by_collection_type(trace(spark, tables_dir))


def density_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density of each request per collection type after capping at the type's 97th
    percentile."""
    return analysis.density_by_group(trace(spark, tables_dir), q=0.97, points=1000)


def failure_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and density of each request for failed and successful jobs after one
    global 98th-percentile cap."""
    return analysis.failure_signature(trace(spark, tables_dir), q=0.98, points=1000)


def failure_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rate and count per scheduling class, with its name and a two-place
    percentage."""
    return analysis.failure_rate_by_class(trace(spark, tables_dir))


def trim_above_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose CPU and memory requests are both at or below their 99th percentile."""
    t = analysis.trim_above_quantile(trace(spark, tables_dir), 0.99)
    return t.select("row_id", "resource_request_cpus", "resource_request_memory", "scheduling_class")


def cpu_memory_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of memory request on CPU request over the trimmed jobs."""
    return analysis.cpu_memory_trend(analysis.trim_above_quantile(trace(spark, tables_dir), 0.99))


def cpu_memory_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of CPU and memory requests over the trimmed jobs."""
    return analysis.cpu_memory_correlation(analysis.trim_above_quantile(trace(spark, tables_dir), 0.99))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower triangle of the Pearson matrix of six request, usage and scheduling columns
    over complete rows."""
    return analysis.correlation_matrix(trace(spark, tables_dir))


def peak_hour_load_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CPU usage for each weekday and hour of day."""
    return analysis.peak_hour_load_map(trace(spark, tables_dir))


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram (20 bins) of average CPU usage per cluster, as counts and
    densities."""
    return analysis.feature_histogram(trace(spark, tables_dir), "avg_usage_cpus", 20, "cluster")


def approx_request_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster p50, p90 and p99 of both requests from a mergeable sketch."""
    return analysis.approx_request_quantiles(trace(spark, tables_dir))


def clip_to_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both requests clipped to zero and their 99th percentile, with the bounds used."""
    out, _ = analysis.clip_to_percentile(trace(spark, tables_dir), 0.99)
    return out


def clip_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU capped at its priority band's 95th percentile; both requests capped at their
    collection type's 97th."""
    return analysis.clip_by_group(trace(spark, tables_dir), 0.95, 0.97)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what some reports return; the test
# suite compares each report with its statement.

_T = f"WITH t AS ({TYPED_TRACE_SQL})"
_BAND = (
    "CASE WHEN priority BETWEEN 0 AND 99 THEN 0 WHEN priority > 99 AND priority <= 199 THEN 1 "
    "WHEN priority > 199 AND priority <= 299 THEN 2 WHEN priority > 299 AND priority <= 399 THEN 3 "
    "WHEN priority > 399 AND priority <= 500 THEN 4 END"
)

CPU_BY_PRIORITY_BAND_SQL = f"""{_T}, b AS (SELECT {_BAND} AS priority_band, resource_request_cpus FROM t
  WHERE resource_request_cpus IS NOT NULL)
SELECT CAST(priority_band AS INTEGER) AS priority_band,
  CASE priority_band WHEN 0 THEN '0-99' WHEN 1 THEN '100-199' WHEN 2 THEN '200-299'
    WHEN 3 THEN '300-399' ELSE '400-500' END AS band_label,
  CAST(count(*) AS BIGINT) AS rows, avg(resource_request_cpus) AS mean_cpu_request
FROM b WHERE priority_band IS NOT NULL GROUP BY priority_band"""

COUNT_BY_COLLECTION_TYPE_SQL = f"""{_T}
SELECT collection_type, CAST(count(*) AS BIGINT) AS rows FROM t
WHERE resource_request_cpus IS NOT NULL AND resource_request_memory IS NOT NULL AND collection_type IS NOT NULL
GROUP BY collection_type"""

FAILURE_RATE_BY_CLASS_SQL = """SELECT scheduling_class,
  CASE scheduling_class WHEN 0 THEN 'Batch' WHEN 1 THEN 'Best-Effort' WHEN 2 THEN 'Production'
    WHEN 3 THEN 'Monitoring' END AS class_name,
  CAST(count(*) AS BIGINT) AS rows, avg(failed) AS failure_rate,
  printf('%.2f%%', avg(failed) * 100) AS failure_pct
FROM job_trace WHERE scheduling_class IS NOT NULL AND failed IS NOT NULL GROUP BY scheduling_class"""

HOURLY_USAGE_SQL = f"""{_T}, h AS (SELECT {hour_sql('start_time')} AS hour_of_day, avg_usage_cpus FROM t
  WHERE avg_usage_cpus IS NOT NULL AND start_time IS NOT NULL)
SELECT hour_of_day, avg(avg_usage_cpus) AS mean_cpu_usage, stddev_samp(avg_usage_cpus) AS sd_cpu_usage,
  CAST(count(*) AS BIGINT) AS rows, avg(avg_usage_cpus) - stddev_samp(avg_usage_cpus) / 4 AS band_low,
  avg(avg_usage_cpus) + stddev_samp(avg_usage_cpus) / 4 AS band_high, hour_of_day BETWEEN 9 AND 17 AS is_peak
FROM h GROUP BY hour_of_day"""

PEAK_VS_OFFPEAK_SQL = f"""WITH hu AS ({HOURLY_USAGE_SQL}),
m AS (SELECT avg(CASE WHEN is_peak THEN mean_cpu_usage END) AS peak_mean,
             avg(CASE WHEN NOT is_peak THEN mean_cpu_usage END) AS offpeak_mean FROM hu)
SELECT peak_mean, offpeak_mean,
  CASE WHEN offpeak_mean IS NULL OR offpeak_mean = 0 THEN NULL ELSE (peak_mean / offpeak_mean - 1) * 100 END AS delta_pct
FROM m"""

PEAK_HOUR_LOAD_MAP_SQL = f"""{_T}
SELECT {weekday_sql('start_time')} AS day_of_week, {hour_sql('start_time')} AS hour_of_day,
  avg(avg_usage_cpus) AS mean_cpu_usage, CAST(count(*) AS BIGINT) AS rows
FROM t WHERE avg_usage_cpus IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL"""

DURATION_BY_CLASS_SQL = f"""{_T}, d AS (SELECT scheduling_class, {duration_sql('start_time', 'end_time')} AS dur FROM t)
SELECT scheduling_class, round_even(median(dur), 0) AS median_sec, round_even(avg(dur), 0) AS mean_sec,
  CAST(count(*) AS BIGINT) AS rows
FROM d WHERE dur > 0 AND scheduling_class IS NOT NULL GROUP BY scheduling_class"""

CLIP_TO_PERCENTILE_SQL = f"""{_T}, q AS (SELECT quantile_cont(resource_request_cpus, 0.99) AS c,
  quantile_cont(resource_request_memory, 0.99) AS m FROM t)
SELECT row_id,
  CASE WHEN resource_request_cpus IS NOT NULL THEN LEAST(GREATEST(resource_request_cpus, 0.0), c) END AS resource_request_cpus,
  CASE WHEN resource_request_memory IS NOT NULL THEN LEAST(GREATEST(resource_request_memory, 0.0), m) END AS resource_request_memory,
  c AS cpu_clip_upper, m AS mem_clip_upper
FROM t, q"""

TRIM_ABOVE_QUANTILE_SQL = f"""{_T}, q AS (SELECT quantile_cont(resource_request_cpus, 0.99) AS c,
  quantile_cont(resource_request_memory, 0.99) AS m FROM t)
SELECT row_id, resource_request_cpus, resource_request_memory, scheduling_class FROM t, q
WHERE resource_request_cpus <= c AND resource_request_memory <= m"""

CPU_MEMORY_TREND_SQL = f"""WITH tr AS ({TRIM_ABOVE_QUANTILE_SQL})
SELECT CASE WHEN min(resource_request_cpus) < max(resource_request_cpus)
    THEN regr_slope(resource_request_memory, resource_request_cpus) END AS slope,
  CASE WHEN min(resource_request_cpus) < max(resource_request_cpus)
    THEN regr_intercept(resource_request_memory, resource_request_cpus) END AS intercept,
  min(resource_request_cpus) AS cpu_min, max(resource_request_cpus) AS cpu_max, CAST(count(*) AS BIGINT) AS rows
FROM tr"""

CPU_MEMORY_CORRELATION_SQL = f"""WITH tr AS ({TRIM_ABOVE_QUANTILE_SQL})
SELECT CASE WHEN count(*) >= 2 AND min(resource_request_cpus) < max(resource_request_cpus)
    AND min(resource_request_memory) < max(resource_request_memory)
    THEN corr(resource_request_cpus, resource_request_memory) END AS r, CAST(count(*) AS BIGINT) AS rows
FROM tr"""

CORRELATION_MATRIX_SQL = f"""{_T}, c AS (SELECT * FROM t WHERE {' AND '.join(f'{c} IS NOT NULL' for c in analysis.CORRELATION_COLUMNS)})
{' UNION ALL '.join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN min({a}) < max({a}) THEN 1.0 END AS r FROM c" if a == b else
       f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS r FROM c")
    for i, a in enumerate(analysis.CORRELATION_COLUMNS) for b in analysis.CORRELATION_COLUMNS[: i + 1])}"""

CLIP_BY_GROUP_SQL = f"""{_T}, b AS (SELECT *, {_BAND} AS priority_band FROM t),
pb AS (SELECT priority_band, quantile_cont(resource_request_cpus, 0.95) AS cap FROM b
  WHERE priority_band IS NOT NULL AND resource_request_cpus IS NOT NULL GROUP BY priority_band),
ct AS (SELECT collection_type, quantile_cont(resource_request_cpus, 0.97) AS cc FROM b
  WHERE collection_type IS NOT NULL AND resource_request_cpus IS NOT NULL GROUP BY collection_type),
mt AS (SELECT collection_type, quantile_cont(resource_request_memory, 0.97) AS mc FROM b
  WHERE collection_type IS NOT NULL AND resource_request_memory IS NOT NULL GROUP BY collection_type)
SELECT b.row_id, CAST(b.priority_band AS INTEGER) AS priority_band, b.collection_type,
  CASE WHEN b.resource_request_cpus IS NOT NULL AND pb.cap IS NOT NULL THEN LEAST(b.resource_request_cpus, pb.cap) END
    AS cpu_capped_by_band,
  CASE WHEN b.resource_request_cpus IS NOT NULL AND ct.cc IS NOT NULL THEN LEAST(b.resource_request_cpus, ct.cc) END
    AS cpu_capped_by_type,
  CASE WHEN b.resource_request_memory IS NOT NULL AND mt.mc IS NOT NULL THEN LEAST(b.resource_request_memory, mt.mc) END
    AS memory_capped_by_type
FROM b LEFT JOIN pb ON b.priority_band = pb.priority_band LEFT JOIN ct ON b.collection_type = ct.collection_type
  LEFT JOIN mt ON b.collection_type = mt.collection_type"""

BOX_STATS_BY_GROUP_SQL = f"""WITH v AS (SELECT priority_band, cpu_capped_by_band AS x FROM ({CLIP_BY_GROUP_SQL})
  WHERE cpu_capped_by_band IS NOT NULL AND priority_band IS NOT NULL),
q AS (SELECT priority_band, count(*) AS rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q3 FROM v GROUP BY priority_band),
f AS (SELECT v.priority_band, v.x, q.q1 - 1.5 * (q.q3 - q.q1) AS lo, q.q3 + 1.5 * (q.q3 - q.q1) AS hi
  FROM v JOIN q USING (priority_band))
SELECT q.priority_band, CAST(q.rows AS BIGINT) AS rows, q.q1, q.median, q.q3,
  min(CASE WHEN f.x >= f.lo AND f.x <= f.hi THEN f.x END) AS whisker_low,
  max(CASE WHEN f.x >= f.lo AND f.x <= f.hi THEN f.x END) AS whisker_high,
  CAST(count(*) FILTER (WHERE NOT (f.x >= f.lo AND f.x <= f.hi)) AS BIGINT) AS outliers
FROM q JOIN f USING (priority_band) GROUP BY q.priority_band, q.rows, q.q1, q.median, q.q3"""

FEATURE_HISTOGRAM_SQL = histogram_sql(f"({TYPED_TRACE_SQL})", "cluster", "avg_usage_cpus", 20)
