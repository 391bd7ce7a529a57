"""Feature-building jobs: vocabularies, fills, the feature table and manifest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsize.functions import calendar as cal
from rightsize.operators import clean, features
from rightsize.operators.features import FeatureState, fit_feature_state
from rightsize.plans.common import TYPED_TRACE_SQL, features_sql, hour_sql, trace
from rightsize.sources import storage
from rightsize.sources.schema import FEATURE_COLUMNS, TARGET_CPU, TARGET_MEMORY
from rightsize.sources.tables import job_dir, location_key

MANIFEST_SCHEMA = (
    "time_unit string, feature_columns array<string>, event_columns array<string>, "
    "cluster_columns array<string>, n_features long, cpu_clip_upper double, mem_clip_upper double, "
    "cpi_median_fill double, mapi_median_fill double, feature_rows long"
)


def fitted_state(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, FeatureState]:
    """The typed trace and the feature state fitted on all of its rows."""
    t = trace(spark, tables_dir)
    return t, fit_feature_state(t)


def one_hot_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event and cluster vocabularies of the trace with the indicator column each value
    maps to."""
    return features.one_hot_fit(trace(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-reading flags and median fills of CPI and MAPI."""
    t, st = fitted_state(spark, tables_dir)
    cpi, mapi = F.col("cycles_per_instruction"), F.col("memory_accesses_per_instruction")
    return t.select(
        "row_id",
        cpi.isNull().cast("int").alias("cpi_missing"),
        mapi.isNull().cast("int").alias("mapi_missing"),
        F.coalesce(cpi, F.lit(st.cpi_median_fill).cast("double")).alias("cycles_per_instruction"),
        F.coalesce(mapi, F.lit(st.mapi_median_fill).cast("double")).alias("memory_accesses_per_instruction"),
    )


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 42 ordered features and both clipped targets for every row with both targets."""
    t, st = fitted_state(spark, tables_dir)
    return features.feature_matrix(t, st)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 42 features as z-scores over all feature rows (a constant feature becomes
    zeros)."""
    fm = feature_matrix(spark, tables_dir)
    scaler = features.fit_scaler(fm)
    return scaler.apply(fm, ["row_id"])


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The seeded train/test side of every feature row, about 80/20."""
    fm = feature_matrix(spark, tables_dir)
    return fm.select("row_id", clean.split_column(F.col("row_id"), 0.2, seed).alias("split"))


def feature_build_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanity counts of feature building, from one pass over the trace."""
    t, st = fitted_state(spark, tables_dir)
    hour = F.coalesce(cal.hour_of_day(F.col("start_time")), F.lit(0))
    cpu = features.clip_target(F.col(TARGET_CPU), st.cpu_clip_upper)
    mem = features.clip_target(F.col(TARGET_MEMORY), st.mem_clip_upper)
    return t.agg(
        F.count(TARGET_CPU).alias("cpu_targets"),
        F.count(TARGET_MEMORY).alias("memory_targets"),
        F.min(hour).cast("int").alias("min_hour"),
        F.max(hour).cast("int").alias("max_hour"),
        F.count_if(F.col("cycles_per_instruction").isNull()).alias("cpi_filled"),
        F.count_if(F.col("memory_accesses_per_instruction").isNull()).alias("mapi_filled"),
        F.avg(cpu).alias("cpu_mean"),
        F.stddev_samp(cpu).alias("cpu_sd"),
        F.avg(mem).alias("memory_mean"),
        F.stddev_samp(mem).alias("memory_sd"),
        F.count_if(F.col(TARGET_CPU).isNotNull() & F.col(TARGET_MEMORY).isNotNull()).alias("feature_rows"),
    )


def manifest_frame(spark: SparkSession, state: FeatureState) -> DataFrame:
    """The one-row manifest of a fitted feature state."""
    return spark.createDataFrame([state.manifest_row()], MANIFEST_SCHEMA)


def write_manifest(spark: SparkSession, state: FeatureState, path: str) -> DataFrame:
    """Write the one-row manifest as JSON and return it read back."""
    manifest_frame(spark, state).coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def write_training_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fitted feature state as a one-row JSON manifest and return it read
    back."""
    _, st = fitted_state(spark, tables_dir)
    path = out_dir or job_dir(spark, "training_manifest", location_key(spark, tables_dir))
    return write_manifest(spark, st, path)


def build_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the feature state on the whole trace, write the feature table and a
    manifest of the fitted values next to it, and return the written table."""
    t, st = fitted_state(spark, tables_dir)
    root = out_dir or job_dir(spark, "feature_table", location_key(spark, tables_dir))
    table_path = os.path.join(root, "features")
    storage.overwrite(features.feature_matrix(t, st), table_path)
    write_manifest(spark, st, os.path.join(root, "manifest"))
    return spark.read.parquet(table_path).select("row_id", *FEATURE_COLUMNS, TARGET_CPU, TARGET_MEMORY)



# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the feature jobs.

_T = f"WITH t AS ({TYPED_TRACE_SQL})"
_STATE = """st AS (SELECT quantile_cont(cycles_per_instruction, 0.5) AS cpi,
  quantile_cont(memory_accesses_per_instruction, 0.5) AS mapi,
  quantile_cont(resource_request_cpus, 0.99) AS chi, quantile_cont(resource_request_memory, 0.99) AS mhi FROM t)"""

IMPUTE_MEDIAN_SQL = f"""{_T}, {_STATE}
SELECT row_id, CAST(cycles_per_instruction IS NULL AS INTEGER) AS cpi_missing,
  CAST(memory_accesses_per_instruction IS NULL AS INTEGER) AS mapi_missing,
  COALESCE(cycles_per_instruction, st.cpi) AS cycles_per_instruction,
  COALESCE(memory_accesses_per_instruction, st.mapi) AS memory_accesses_per_instruction
FROM t, st"""

_FM_FEATURES = features_sql(
    "(SELECT * FROM t WHERE resource_request_cpus IS NOT NULL AND resource_request_memory IS NOT NULL)",
    "row_id", cpi_fill="(SELECT cpi FROM st)", mapi_fill="(SELECT mapi FROM st)", null_time_as_epoch=False,
)
FEATURE_MATRIX_SQL = f"""{_T}, {_STATE}, f AS ({_FM_FEATURES}),
y AS (SELECT row_id,
  LEAST(GREATEST(resource_request_cpus, 0.0), (SELECT chi FROM st)) AS resource_request_cpus,
  LEAST(GREATEST(resource_request_memory, 0.0), (SELECT mhi FROM st)) AS resource_request_memory
  FROM t WHERE resource_request_cpus IS NOT NULL AND resource_request_memory IS NOT NULL)
SELECT f.*, y.resource_request_cpus, y.resource_request_memory FROM f JOIN y USING (row_id)"""

STANDARD_SCALE_SQL = f"""WITH fm AS ({FEATURE_MATRIX_SQL})
SELECT row_id, {', '.join(
    f"CASE WHEN min({c}) OVER () = max({c}) OVER () THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in FEATURE_COLUMNS)}
FROM fm"""

ONE_HOT_FIT_SQL = """WITH e AS (SELECT DISTINCT event FROM job_trace WHERE event IS NOT NULL),
c AS (SELECT DISTINCT cluster FROM job_trace WHERE cluster IS NOT NULL)
SELECT 'event' AS source, event AS value, 'event_' || event AS indicator,
  CAST(row_number() OVER (ORDER BY event) - 1 AS INTEGER) AS position FROM e
UNION ALL
SELECT 'cluster', CAST(cluster AS VARCHAR), 'cluster_' || CAST(cluster AS VARCHAR),
  CAST(row_number() OVER (ORDER BY cluster) - 1 AS INTEGER) FROM c"""

FEATURE_BUILD_HEALTH_SQL = f"""{_T}, {_STATE},
c AS (SELECT t.*, CASE WHEN resource_request_cpus IS NOT NULL
    THEN LEAST(GREATEST(resource_request_cpus, 0.0), st.chi) END AS cc,
  CASE WHEN resource_request_memory IS NOT NULL THEN LEAST(GREATEST(resource_request_memory, 0.0), st.mhi) END AS mc,
  COALESCE({hour_sql('start_time')}, 0) AS hour FROM t, st)
SELECT CAST(count(resource_request_cpus) AS BIGINT) AS cpu_targets,
  CAST(count(resource_request_memory) AS BIGINT) AS memory_targets,
  CAST(min(hour) AS INTEGER) AS min_hour, CAST(max(hour) AS INTEGER) AS max_hour,
  CAST(count(*) FILTER (WHERE cycles_per_instruction IS NULL) AS BIGINT) AS cpi_filled,
  CAST(count(*) FILTER (WHERE memory_accesses_per_instruction IS NULL) AS BIGINT) AS mapi_filled,
  avg(cc) AS cpu_mean, stddev_samp(cc) AS cpu_sd, avg(mc) AS memory_mean, stddev_samp(mc) AS memory_sd,
  CAST(count(*) FILTER (WHERE resource_request_cpus IS NOT NULL AND resource_request_memory IS NOT NULL) AS BIGINT)
    AS feature_rows
FROM c"""

BUILD_FEATURE_TABLE_SQL = FEATURE_MATRIX_SQL

WRITE_TRAINING_MANIFEST_SQL = f"""{_T}, {_STATE},
ev AS (SELECT list('event_' || event ORDER BY event) AS l FROM (SELECT DISTINCT event FROM t WHERE event IS NOT NULL)),
cl AS (SELECT list('cluster_' || CAST(cluster AS VARCHAR) ORDER BY cluster) AS l
  FROM (SELECT DISTINCT cluster FROM t WHERE cluster IS NOT NULL))
SELECT 'us' AS time_unit, [{', '.join(repr(c) for c in FEATURE_COLUMNS)}] AS feature_columns,
  ev.l AS event_columns, cl.l AS cluster_columns, CAST({len(FEATURE_COLUMNS)} AS BIGINT) AS n_features,
  st.chi AS cpu_clip_upper, st.mhi AS mem_clip_upper, st.cpi AS cpi_median_fill, st.mapi AS mapi_median_fill,
  (SELECT CAST(count(*) AS BIGINT) FROM t WHERE resource_request_cpus IS NOT NULL
     AND resource_request_memory IS NOT NULL) AS feature_rows
FROM st, ev, cl"""
