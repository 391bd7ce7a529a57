"""Shared loading steps of the jobs: typed trace, deployed manifest and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rightsize.operators.clean import dedupe_latest, distinct_by_key, typed_trace
from rightsize.operators.features import FeatureState, state_from_manifest
from rightsize.operators.scoring import LinearPredictor, load_predictor
from rightsize.sources.storage import read_typed_trace
from rightsize.sources.tables import read_table


TYPED_TRACE_CONF = "spark.rightsize.typedTrace"
TYPED_TRACE_SOURCE_CONF = "spark.rightsize.typedTraceSource"


def trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed job trace: parsed dict texts, NaN as null.

    When ``spark.rightsize.typedTrace`` names a typed trace written by
    ``ingest_trace``, that columnar table is read instead of parsing the raw
    texts again; reports then scan only the columns they use and can prune by
    cluster and day.  ``spark.rightsize.typedTraceSource`` names the tables
    folder it was made from; other folders are always read themselves.
    """
    stored = spark.conf.get(TYPED_TRACE_CONF, None)
    if stored and spark.conf.get(TYPED_TRACE_SOURCE_CONF, None) == tables_dir:
        return read_typed_trace(spark, stored)
    return typed_trace(read_table(spark, tables_dir, "job_trace"))


def live_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming job events, one row per row_id - the latest arrival wins -
    typed like the trace."""
    raw = dedupe_latest(read_table(spark, tables_dir, "incoming_jobs"), "row_id", "arrival_time")
    return typed_trace(raw, extra=["arrival_time"])


def manifest(spark: SparkSession, tables_dir: str) -> dict:
    """The deployed manifest as a plain dict (a single, fixed-size row)."""
    row = read_table(spark, tables_dir, "frozen_manifest").limit(2).collect()
    if len(row) != 1:
        raise ValueError("a manifest table holds exactly one row")
    d = row[0].asDict(recursive=True)
    return d


def deployed_state(spark: SparkSession, tables_dir: str) -> tuple[dict, FeatureState]:
    m = manifest(spark, tables_dir)
    return m, state_from_manifest(m)


def deployed_predictor(spark: SparkSession, tables_dir: str) -> LinearPredictor:
    return load_predictor(read_table(spark, tables_dir, "frozen_model"))


def scoring_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch-dialect requests, client retries (exact copies) collapsed."""
    return distinct_by_key(read_table(spark, tables_dir, "scoring_requests"), "request_id")


def form_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "form_requests")



# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the typed trace, used as the first step of
# the reference SQL of the reports.  Dict texts are read with the same
# dict-literal pattern as the Spark parser; NaN becomes NULL.

def _dict_sql(col: str, key: str) -> str:
    from rightsize.functions.dicts import DICT_LITERAL, value_pattern

    lit = DICT_LITERAL.replace("'", "''")
    val = value_pattern(key).replace("'", "''")
    return (
        f"CASE WHEN regexp_full_match({col}, '{lit}') "
        f"THEN TRY_CAST(NULLIF(regexp_extract({col}, '{val}', 1), '') AS DOUBLE) END"
    )


def _nan_sql(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


TYPED_TRACE_SQL = (
    "SELECT row_id, time, collection_id, scheduling_class, collection_type, priority, "
    "instance_index, machine_id, \"user\", " + _nan_sql("vertical_scaling") + " AS vertical_scaling, "
    + _nan_sql("scheduler") + " AS scheduler, start_time, end_time, "
    + _dict_sql("resource_request", "cpus") + " AS resource_request_cpus, "
    + _dict_sql("resource_request", "memory") + " AS resource_request_memory, "
    + _dict_sql("average_usage", "cpus") + " AS avg_usage_cpus, "
    + _dict_sql("average_usage", "memory") + " AS avg_usage_memory, "
    + _dict_sql("maximum_usage", "cpus") + " AS max_usage_cpus, "
    + _dict_sql("maximum_usage", "memory") + " AS max_usage_memory, "
    + _dict_sql("random_sample_usage", "cpus") + " AS sample_cpus, "
    + _dict_sql("random_sample_usage", "memory") + " AS sample_memory, "
    + _nan_sql("assigned_memory") + " AS assigned_memory, "
    + _nan_sql("page_cache_memory") + " AS page_cache_memory, "
    + _nan_sql("cycles_per_instruction") + " AS cycles_per_instruction, "
    + _nan_sql("memory_accesses_per_instruction") + " AS memory_accesses_per_instruction, "
    + _nan_sql("sample_rate") + " AS sample_rate, cluster, event, failed FROM job_trace"
)


def pmod_sql(a: str, b: str) -> str:
    return f"((({a}) % ({b})) + ({b})) % ({b})"


def floor_div_sql(a: str, b: str) -> str:
    return f"((({a}) - {pmod_sql(a, b)}) // ({b}))"


def hour_sql(t: str) -> str:
    return f"CAST({pmod_sql(floor_div_sql(t, '1000000'), '86400')} // 3600 AS INTEGER)"


def weekday_sql(t: str) -> str:
    return f"CAST({pmod_sql(floor_div_sql(t, '86400000000') + ' + 3', '7')} AS INTEGER)"


def time_of_week_sql(t: str) -> str:
    return f"CAST({pmod_sql(floor_div_sql(t, '1000000'), '604800')} AS BIGINT)"


def duration_sql(start: str, end: str) -> str:
    return f"COALESCE(GREATEST(CAST(({end}) - ({start}) AS DOUBLE) / 1e6, 0.0), 0.0)"


def _num_sql(col: str) -> str:
    return f"COALESCE(CAST(CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE {col} END AS DOUBLE), 0.0)"


def features_sql(source: str, key: str, *, cpi_fill: str, mapi_fill: str, null_time_as_epoch: bool,
                 event: str = "event", cpi: str = "cycles_per_instruction",
                 mapi: str = "memory_accesses_per_instruction", duration: str | None = None) -> str:
    """SELECT of key plus the 42 features (manifest order) over ``source``."""
    from rightsize.operators.features import PLAIN_NUMERIC
    from rightsize.sources.schema import CLUSTERS, EVENTS

    start, end = ("COALESCE(start_time, 0)", "COALESCE(end_time, 0)") if null_time_as_epoch else ("start_time", "end_time")
    cpi_v = f"CASE WHEN isnan({cpi}) THEN NULL ELSE {cpi} END"
    mapi_v = f"CASE WHEN isnan({mapi}) THEN NULL ELSE {mapi} END"
    cols = [f"{_num_sql(c)} AS {c}" for c in PLAIN_NUMERIC]
    cols += [
        f"COALESCE({cpi_v}, {cpi_fill}) AS cycles_per_instruction",
        f"COALESCE({mapi_v}, {mapi_fill}) AS memory_accesses_per_instruction",
        f"CAST({cpi_v} IS NULL AS DOUBLE) AS cpi_missing",
        f"CAST({mapi_v} IS NULL AS DOUBLE) AS mapi_missing",
        f"{_num_sql('sample_rate')} AS sample_rate",
        f"CAST(COALESCE({hour_sql(start)}, 0) AS DOUBLE) AS hour_of_day",
        f"CAST(COALESCE({weekday_sql(start)}, 0) AS DOUBLE) AS day_of_week",
        f"CAST(COALESCE({hour_sql(start)} BETWEEN 9 AND 17, false) AS DOUBLE) AS is_peak_hour",
        f"{duration or duration_sql(start, end)} AS job_duration_sec",
        f"CAST(COALESCE({time_of_week_sql(start)}, 0) AS DOUBLE) AS time_of_week_sec",
    ]
    cols += [f"CAST(COALESCE({event} = '{e}', false) AS DOUBLE) AS event_{e}" for e in EVENTS]
    cols += [f"CAST(COALESCE(cluster = {c}, false) AS DOUBLE) AS cluster_{c}" for c in CLUSTERS]
    return f"SELECT {key}, " + ", ".join(cols) + f" FROM {source}"


def prediction_sql(features: str, key: str, model: str = "frozen_model") -> str:
    """Long-form linear prediction: key, target, raw."""
    from rightsize.sources.schema import FEATURE_COLUMNS

    return f"""SELECT f.{key}, m.target,
  any_value(i.weight) + SUM(m.weight * (f.value - m.centre) / CASE WHEN m.scale = 0 THEN 1 ELSE m.scale END) AS raw
FROM (UNPIVOT ({features}) ON {', '.join(FEATURE_COLUMNS)} INTO NAME feature VALUE value) f
JOIN {model} m ON m.feature = f.feature AND m.position >= 0
JOIN {model} i ON i.target = m.target AND i.position = -1
GROUP BY f.{key}, m.target"""


MANIFEST_FILL_CPI = "(SELECT cpi_median_fill FROM frozen_manifest)"
MANIFEST_FILL_MAPI = "(SELECT mapi_median_fill FROM frozen_manifest)"


def dict_sql(col: str, key: str) -> str:
    """Reference SQL reading ``key`` from a dict-text column."""
    return _dict_sql(col, key)


def nan_sql(col: str) -> str:
    return _nan_sql(col)


def histogram_sql(source: str, group: str, value: str, bins: int) -> str:
    """Equal-width histogram per group over [min, max] (the maximum in the
    last bin, empty bins included), as reference SQL."""
    w = f"((s.vmax - s.vmin) / {float(bins)})"

    def edge(i: str) -> str:
        return f"(CASE WHEN ({i}) >= {bins} THEN s.vmax ELSE s.vmin + ({i}) * {w} END)"

    raw = f"LEAST(GREATEST(CAST(floor((v.x - s.vmin) * ({float(bins)} / (s.vmax - s.vmin))) AS BIGINT), 0), {bins - 1})"
    return f"""WITH v AS (SELECT {group} AS g, {value} AS x FROM {source} WHERE {group} IS NOT NULL AND {value} IS NOT NULL),
s AS (SELECT g, count(*) AS n, min(x) AS vmin, max(x) AS vmax FROM v GROUP BY g),
r AS (SELECT v.g, v.x, s.vmin, s.vmax, CASE WHEN s.vmax = s.vmin THEN 0 ELSE {raw} END AS raw FROM v JOIN s USING (g)),
b AS (SELECT r.g, CASE WHEN r.vmax = r.vmin THEN 0 ELSE LEAST(GREATEST(r.raw
    - CASE WHEN r.x < {edge('r.raw').replace('s.', 'r.')} THEN 1 ELSE 0 END
    + CASE WHEN r.x >= {edge('r.raw + 1').replace('s.', 'r.')} AND r.raw + 1 < {bins} THEN 1 ELSE 0 END, 0), {bins - 1})
    END + 1 AS bin FROM r),
c AS (SELECT g, bin, count(*) AS rows FROM b GROUP BY g, bin),
grid AS (SELECT s.*, CAST(gs.bin AS INTEGER) AS bin FROM s, range(1, {bins + 1}) gs(bin))
SELECT grid.g AS {group}, grid.bin, {edge('grid.bin - 1').replace('s.', 'grid.')} AS lower,
  {edge('grid.bin').replace('s.', 'grid.')} AS upper, CAST(COALESCE(c.rows, 0) AS BIGINT) AS rows,
  CASE WHEN (grid.vmax - grid.vmin) / {float(bins)} > 0
    THEN COALESCE(c.rows, 0) / (grid.n * ((grid.vmax - grid.vmin) / {float(bins)})) END AS density
FROM grid LEFT JOIN c ON grid.g = c.g AND grid.bin = c.bin"""
