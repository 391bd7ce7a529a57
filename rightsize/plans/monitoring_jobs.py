"""Monitoring jobs over live jobs scored by the deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsize.functions import calendar as cal
from rightsize.operators import monitoring
from rightsize.plans.common import (
    TYPED_TRACE_SQL,
    deployed_predictor,
    deployed_state,
    floor_div_sql,
    histogram_sql,
    live_jobs,
    manifest,
    trace,
)
from rightsize.plans.scoring_jobs import LIVE_TYPED_SQL, SCORED_LIVE_SQL, live_scored, scored_live
from rightsize.sources.tables import materialize


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R² of unclamped deployed predictions on live jobs."""
    return monitoring.regression_metrics(scored_live(spark, tables_dir), "raw")


def deployment_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each target's predictions may be used, from the R squared on live jobs."""
    return monitoring.deployment_tier(regression_metrics(spark, tables_dir))


def residual_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live job's residual per target, with the target's residual mean, deviation
    and range."""
    return monitoring.residual_analysis(scored_live(spark, tables_dir, reuse=True))


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residuals per target in 80 equal-width density bins, with the fitted normal
    density."""
    residuals = materialize(residual_analysis(spark, tables_dir))
    return monitoring.residual_histogram(residuals, bins=80)


def misallocation_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU prediction error on live jobs as stranded and at-risk vCPUs, servers and
    cost."""
    return monitoring.misallocation_cost(scored_live(spark, tables_dir), 96.0, 0.048)


def baselines(m: dict) -> dict[str, float]:
    """The recorded RMSE of the deployed best model per target."""
    return {"cpu": m["best_cpu_metrics"]["rmse"], "memory": m["best_mem_metrics"]["rmse"]}


def rolling_rmse_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling RMSE per target and live day, with the drift alert."""
    m = manifest(spark, tables_dir)
    daily = monitoring.daily_error_sums(scored_live(spark, tables_dir))
    return monitoring.rolling_drift(daily, baselines(m), 7, 1.2)


def periodic_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R squared of the deployed model on each 30-day period of live jobs."""
    return monitoring.periodic_r2(scored_live(spark, tables_dir), 30)


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live events and clusters the deployed vocabulary lacks, and the action each calls
    for."""
    m = manifest(spark, tables_dir)
    events = [c[len("event_"):] for c in m["event_columns"]]
    clusters = [c[len("cluster_"):] for c in m["cluster_columns"]]
    live = live_jobs(spark, tables_dir).withColumn("day", cal.day_number(F.col("time")))
    return monitoring.unseen_categories(live, events, clusters)


def distribution_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample KS test of live CPU requests against the trace's, with an alert."""
    base = trace(spark, tables_dir).select("resource_request_cpus")
    live = live_jobs(spark, tables_dir).select("resource_request_cpus")
    return monitoring.two_sample_ks(base, live, "resource_request_cpus", 0.05)


def cluster_request_drift(spark: SparkSession, tables_dir: str, threshold_pct: float = 20.0) -> DataFrame:
    """Per cluster and live day: mean CPU request against the trace's mean
    for that cluster; alert when it moved by more than ``threshold_pct``."""
    live = live_jobs(spark, tables_dir).withColumn("day", cal.day_number(F.col("time")))
    return monitoring.cluster_request_drift(trace(spark, tables_dir), live, threshold_pct)


def ab_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eviction rate and CPU utilisation of a seeded tenth of live jobs sized by the
    model, against the rest."""
    _, st = deployed_state(spark, tables_dir)
    # Usage rides along with the scored row, so no join back to the events.
    scored = live_scored(live_jobs(spark, tables_dir), st, deployed_predictor(spark, tables_dir),
                         keep=("avg_usage_cpus",))
    return monitoring.ab_comparison(scored, 0.1, 42)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the monitoring reports.

_LONG = f"""WITH s AS ({SCORED_LIVE_SQL}),
l AS (SELECT row_id, day, 'cpu' AS target, actual_cpu AS actual, raw_cpu AS raw, predicted_cpu AS clamped FROM s
      UNION ALL
      SELECT row_id, day, 'memory', actual_memory, raw_memory, predicted_memory FROM s)"""

REGRESSION_METRICS_SQL = f"""{_LONG}
SELECT target, CAST(count(*) AS BIGINT) AS rows, sqrt(avg((actual - raw) ^ 2)) AS rmse, avg(abs(actual - raw)) AS mae,
  CASE WHEN min(actual) < max(actual) THEN 1 - sum((actual - raw) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM l WHERE actual IS NOT NULL GROUP BY target"""

DEPLOYMENT_TIER_SQL = f"""WITH r AS ({REGRESSION_METRICS_SQL})
SELECT target, r2, CASE WHEN r2 IS NULL THEN NULL WHEN r2 < 0.5 THEN 'hint' WHEN r2 < 0.75 THEN 'soft_bounds'
  WHEN r2 < 0.9 THEN 'quota' ELSE 'hard_cap' END AS tier FROM r"""

RESIDUAL_ANALYSIS_SQL = f"""{_LONG}, r AS (SELECT row_id, target, actual, raw AS predicted, actual - raw AS residual
  FROM l WHERE actual IS NOT NULL)
SELECT row_id, target, actual, predicted, residual,
  avg(residual) OVER (PARTITION BY target) AS mean_residual,
  stddev_pop(residual) OVER (PARTITION BY target) AS sd_residual,
  min(residual) OVER (PARTITION BY target) AS min_residual,
  max(residual) OVER (PARTITION BY target) AS max_residual
FROM r"""

MISALLOCATION_COST_SQL = f"""WITH s AS ({SCORED_LIVE_SQL}), a AS (
  SELECT count(*) AS jobs, count(*) FILTER (WHERE predicted_cpu > actual_cpu) AS over_jobs,
    count(*) FILTER (WHERE predicted_cpu < actual_cpu) AS under_jobs,
    COALESCE(sum(CASE WHEN predicted_cpu > actual_cpu THEN predicted_cpu - actual_cpu ELSE 0 END), 0) AS o,
    COALESCE(sum(CASE WHEN predicted_cpu < actual_cpu THEN actual_cpu - predicted_cpu ELSE 0 END), 0) AS u,
    avg((predicted_cpu - actual_cpu) ^ 2) AS mse
  FROM s WHERE actual_cpu IS NOT NULL)
SELECT CAST(jobs AS BIGINT) AS jobs, CAST(over_jobs AS BIGINT) AS over_jobs, CAST(under_jobs AS BIGINT) AS under_jobs,
  96.0 * o AS over_vcpus, 96.0 * u AS under_vcpus, 96.0 * sqrt(mse) * jobs AS rmse_vcpus,
  96.0 * sqrt(mse) * jobs / 96.0 AS servers, 96.0 * sqrt(mse) * jobs * 0.048 AS hourly_cost,
  96.0 * sqrt(mse) * jobs * 0.048 * 24 AS daily_cost
FROM a"""

ROLLING_RMSE_DRIFT_SQL = f"""{_LONG}, d AS (
  SELECT day, target, count(actual) AS rows, sum(CASE WHEN actual IS NOT NULL THEN (actual - clamped) ^ 2 END) AS sse
  FROM l WHERE day IS NOT NULL GROUP BY day, target),
w AS (SELECT day, target,
  sum(rows) OVER (PARTITION BY target ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS rows_7d,
  sum(sse) OVER (PARTITION BY target ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS sse_7d FROM d),
m AS (SELECT best_cpu_metrics.rmse AS c, best_mem_metrics.rmse AS mm FROM frozen_manifest)
SELECT CAST(day AS BIGINT) AS day, target, CAST(rows_7d AS BIGINT) AS rows_7d,
  CASE WHEN rows_7d > 0 THEN sqrt(sse_7d / rows_7d) END AS rmse_7d,
  CASE WHEN target = 'cpu' THEN m.c ELSE m.mm END AS baseline_rmse,
  COALESCE(CASE WHEN rows_7d > 0 THEN sqrt(sse_7d / rows_7d) END > 1.2 * CASE WHEN target = 'cpu' THEN m.c ELSE m.mm END,
    false) AS drift_alert
FROM w, m"""

PERIODIC_R2_SQL = f"""{_LONG}
SELECT CAST(30 * floor(day / 30) AS BIGINT) AS period_start_day, target, CAST(count(*) AS BIGINT) AS rows,
  CASE WHEN min(actual) < max(actual) THEN 1 - sum((actual - clamped) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM l WHERE actual IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

UNSEEN_CATEGORIES_SQL = f"""WITH live AS ({LIVE_TYPED_SQL}),
v AS (SELECT event_columns AS ev, cluster_columns AS cl FROM frozen_manifest),
x AS (SELECT *, {floor_div_sql('time', '86400000000')} AS day FROM live)
SELECT 'event' AS source, event AS value, CAST(count(*) AS BIGINT) AS rows, min(day) AS first_day,
  'encode_as_zeros' AS action
FROM x, v WHERE event IS NOT NULL AND NOT list_contains(v.ev, 'event_' || event) GROUP BY event
UNION ALL
SELECT 'cluster', CAST(cluster AS VARCHAR), CAST(count(*) AS BIGINT), min(day), 'retrain'
FROM x, v WHERE cluster IS NOT NULL AND NOT list_contains(v.cl, 'cluster_' || CAST(cluster AS VARCHAR)) GROUP BY cluster"""

CLUSTER_REQUEST_DRIFT_SQL = f"""WITH live AS ({LIVE_TYPED_SQL}), t AS ({TYPED_TRACE_SQL}),
b AS (SELECT cluster, avg(resource_request_cpus) AS baseline_mean FROM t
  WHERE cluster IS NOT NULL AND resource_request_cpus IS NOT NULL GROUP BY cluster),
l AS (SELECT cluster, {floor_div_sql('time', '86400000000')} AS day, count(*) AS rows,
  avg(resource_request_cpus) AS live_mean FROM live
  WHERE cluster IS NOT NULL AND time IS NOT NULL AND resource_request_cpus IS NOT NULL GROUP BY ALL)
SELECT l.cluster, l.day, CAST(l.rows AS BIGINT) AS rows, l.live_mean, b.baseline_mean,
  CASE WHEN b.baseline_mean IS NULL OR b.baseline_mean = 0 THEN NULL
    ELSE (l.live_mean / b.baseline_mean - 1) * 100 END AS delta_pct,
  CASE WHEN b.baseline_mean IS NULL OR b.baseline_mean = 0 THEN NULL
    ELSE abs(l.live_mean / b.baseline_mean - 1) * 100 > 20 END AS drift_alert
FROM l LEFT JOIN b USING (cluster)"""

RESIDUAL_HISTOGRAM_SQL = f"""WITH ra AS ({RESIDUAL_ANALYSIS_SQL}),
h AS ({histogram_sql('ra', 'target', 'residual', 80)}),
mo AS (SELECT target, avg(residual) AS mu, stddev_pop(residual) AS sigma FROM ra GROUP BY target)
SELECT h.target, h.bin, h.lower, h.upper, h.rows, h.density,
  CASE WHEN mo.sigma > 0 THEN exp(-0.5 * (((h.lower + h.upper) / 2 - mo.mu) / mo.sigma) ^ 2)
    / (mo.sigma * sqrt(2 * pi())) END AS normal_density
FROM h JOIN mo USING (target)"""
