"""Scoring jobs: request features, predictions, audit notes, live scoring.

Scoring is a single projection per row (features, then the compiled linear
predictor, then clamping), so these plans have no shuffle apart from the
retry de-duplication of request tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsize.functions import calendar as cal
from rightsize.operators import scoring
from rightsize.operators.features import FeatureState, feature_exprs
from rightsize.plans.common import (
    MANIFEST_FILL_CPI,
    MANIFEST_FILL_MAPI,
    TYPED_TRACE_SQL,
    deployed_predictor,
    deployed_state,
    features_sql,
    floor_div_sql,
    form_requests,
    live_jobs,
    manifest,
    prediction_sql,
    scoring_requests,
)
from rightsize.sources import storage
from rightsize.sources.schema import FEATURE_COLUMNS, TARGET_CPU, TARGET_MEMORY
from rightsize.sources.tables import job_dir, location_key, materialize


def request_features_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 42 features of each epoch-dialect request, with documented defaults for
    absent fields."""
    _, st = deployed_state(spark, tables_dir)
    return scoring.epoch_request_features(scoring_requests(spark, tables_dir), st)


def request_features_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 42 features of each form-dialect request, with calendar timestamps and form
    defaults."""
    _, st = deployed_state(spark, tables_dir)
    return scoring.form_request_features(form_requests(spark, tables_dir), st)


def predicted_epoch_requests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict, FeatureState]:
    """Raw and clamped predictions of the epoch-dialect requests, with the manifest and
    feature state."""
    m, st = deployed_state(spark, tables_dir)
    feats = scoring.epoch_request_features(scoring_requests(spark, tables_dir), st)
    return scoring.predict(feats, deployed_predictor(spark, tables_dir), st), m, st


def predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and clamped CPU and memory predictions of each epoch-dialect request."""
    p, _, _ = predicted_epoch_requests(spark, tables_dir)
    return p


def physical_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted requests in vCPUs and gigabytes of a 96-core, 256 GB machine."""
    p, _, _ = predicted_epoch_requests(spark, tables_dir)
    return scoring.physical_units(p, cores=96.0, memory_gb=256.0)


def utilisation_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction on a zero-to-clip-bound gauge, banded low, medium or high."""
    p, _, st = predicted_epoch_requests(spark, tables_dir)
    return scoring.utilisation_bands(p, scoring.bounds(st), 0.5, 0.8)


def validate_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag requests missing critical fields; route the invalid ones to a
    rejected-requests table and score only the valid ones."""
    reqs = scoring_requests(spark, tables_dir)
    checked = scoring.validate_requests(reqs, scoring.DEFAULT_REQUIRED)
    root = out_dir or job_dir(spark, "request_validation", location_key(spark, tables_dir))
    storage.overwrite(checked, root + "/checked")
    checked = spark.read.parquet(root + "/checked")
    rejected = reqs.join(checked.where(~F.col("valid")).select("request_id", "missing"), "request_id")
    storage.overwrite(rejected, root + "/rejected")
    m, st = deployed_state(spark, tables_dir)
    valid = reqs.join(checked.where(F.col("valid")).select("request_id"), "request_id", "left_semi")
    scored = _audited(valid, m, st, deployed_predictor(spark, tables_dir))
    storage.overwrite(scored, root + "/scored")
    return checked


def _audited(reqs: DataFrame, m: dict, st: FeatureState, predictor) -> DataFrame:
    feats = scoring.epoch_request_features(reqs, st)
    p = scoring.predict(feats, predictor, st)
    return scoring.audited_predictions(p, scoring.confidence_note(m))


def score_epoch_requests(requests: DataFrame, m: dict, st: FeatureState, predictor) -> DataFrame:
    """Audited predictions for a frame of epoch-dialect requests (one per id)."""
    return _audited(requests, m, st, predictor)


def score_requests_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the request table and write predictions keyed by request_id; a
    rerun overwrites."""
    m, st = deployed_state(spark, tables_dir)
    scored = _audited(scoring_requests(spark, tables_dir), m, st, deployed_predictor(spark, tables_dir))
    path = out_dir or job_dir(spark, "request_predictions", location_key(spark, tables_dir))
    storage.overwrite(scored, path)
    return spark.read.parquet(path)


def score_form_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audited predictions of the form-dialect requests, written keyed by request_id."""
    m, st = deployed_state(spark, tables_dir)
    feats = scoring.form_request_features(form_requests(spark, tables_dir), st)
    p = scoring.predict(feats, deployed_predictor(spark, tables_dir), st)
    scored = scoring.audited_predictions(p, scoring.confidence_note(m))
    path = out_dir or job_dir(spark, "form_predictions", location_key(spark, tables_dir))
    storage.overwrite(scored, path)
    return spark.read.parquet(path)


def one_hot_apply(spark: SparkSession, tables_dir: str, normalise: bool = False) -> DataFrame:
    """Event and cluster indicators of live jobs against the deployed
    vocabulary (the manifest's indicator names, in its order): a value the
    vocabulary lacks sets none; ``normalise`` trims and upper-cases events."""
    m = manifest(spark, tables_dir)
    live = live_jobs(spark, tables_dir)
    event = scoring.normalise_event(F.col("event")) if normalise else F.col("event")
    ev = [F.coalesce((event == F.lit(c[len("event_"):])).cast("int"), F.lit(0)).alias(c) for c in m["event_columns"]]
    cl = [F.coalesce((F.col("cluster").cast("string") == F.lit(c[len("cluster_"):])).cast("int"), F.lit(0)).alias(c)
          for c in m["cluster_columns"]]
    return live.select("row_id", *ev, *cl)


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much did each feature raise or lower each suggested request?

    Contributions are ranked by size inside their request's row, so no shuffle
    is needed beyond dropping retries.
    """
    _, st = deployed_state(spark, tables_dir)
    feats = scoring.epoch_request_features(scoring_requests(spark, tables_dir), st)
    predictor = deployed_predictor(spark, tables_dir)
    targets = []
    for target in ("cpu", "memory"):
        terms = []
        for position, (name, centre, scale, weight) in enumerate(predictor.terms[target]):
            contribution = F.lit(weight) * ((F.col(name) - F.lit(centre)) / F.lit(scale or 1.0))
            terms.append(F.struct((-F.abs(contribution)).alias("order"), F.lit(position).alias("position"), F.lit(name).alias("feature"),
                                  F.col(name).alias("value"), contribution.alias("contribution")))
        targets.append(F.struct(F.lit(target).alias("target"), F.sort_array(F.array(*terms)).alias("terms")))
    ranked = feats.select("request_id", F.inline(F.array(*targets))).select("request_id", "target", F.posexplode("terms").alias("place", "term"))
    return ranked.select("request_id", "target", "term.feature", "term.value", "term.contribution", (F.col("place") + 1).alias("influence_rank"))


def live_scored(typed_live: DataFrame, st: FeatureState, predictor, keep: tuple[str, ...] = ()) -> DataFrame:
    """Live events with clamped and raw predictions next to actual requests
    (plus any ``keep`` columns of the input)."""
    feats = typed_live.select(
        "row_id", "cluster", "event", "time", *[F.col(c).alias(f"_keep_{c}") for c in keep],
        F.col(TARGET_CPU).alias("actual_cpu"), F.col(TARGET_MEMORY).alias("actual_memory"),
        *feature_exprs(st),
    )
    hi = scoring.bounds(st)
    raw_cpu = predictor.expression("cpu")
    raw_mem = predictor.expression("memory")
    return feats.select(
        "row_id",
        cal.day_number(F.col("time"), st.time_unit).alias("day"),
        "cluster", "event", "actual_cpu", "actual_memory",
        scoring.clamp(raw_cpu, hi["cpu"]).alias("predicted_cpu"),
        scoring.clamp(raw_mem, hi["memory"]).alias("predicted_memory"),
        raw_cpu.alias("raw_cpu"),
        raw_mem.alias("raw_memory"),
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
    )


def scored_live(spark: SparkSession, tables_dir: str, reuse: bool = False) -> DataFrame:
    """Live jobs with predictions (clamped and raw).  With ``reuse`` the
    result is checkpointed, for reports that read it several times."""
    _, st = deployed_state(spark, tables_dir)
    scored = live_scored(live_jobs(spark, tables_dir), st, deployed_predictor(spark, tables_dir))
    return materialize(scored) if reuse else scored


SCORED_LIVE_COLUMNS = ["row_id", "day", "cluster", "event", "actual_cpu", "actual_memory",
                       "predicted_cpu", "predicted_memory"]


def score_live_jobs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the scored live table (the base of all monitoring)."""
    path = out_dir or job_dir(spark, "scored_live_jobs", location_key(spark, tables_dir))
    storage.overwrite(scored_live(spark, tables_dir), path)
    return spark.read.parquet(path).select(*SCORED_LIVE_COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the scoring jobs.

_REQ = "(SELECT DISTINCT * FROM scoring_requests)"
_EPOCH_FEATURES = features_sql(
    f"(SELECT * REPLACE (COALESCE(event, 'SCHEDULE') AS event) FROM {_REQ})", "request_id",
    cpi_fill=MANIFEST_FILL_CPI, mapi_fill=MANIFEST_FILL_MAPI, null_time_as_epoch=True,
)
REQUEST_FEATURES_EPOCH_SQL = _EPOCH_FEATURES

_RAW = f"""WITH p AS ({prediction_sql(_EPOCH_FEATURES, 'request_id')}),
m AS (SELECT * FROM frozen_manifest),
w AS (SELECT request_id, max(CASE WHEN target = 'cpu' THEN raw END) AS raw_cpu,
        max(CASE WHEN target = 'memory' THEN raw END) AS raw_memory FROM p GROUP BY request_id)"""

EXPLAIN_PREDICTIONS_SQL = f"""SELECT request_id, target, feature, value, contribution, CAST(row_number() OVER (
  PARTITION BY request_id, target ORDER BY abs(contribution) DESC, position) AS INTEGER) AS influence_rank
FROM (SELECT f.request_id, m.target, f.feature, f.value, m.position,
    m.weight * ((f.value - m.centre) / CASE WHEN m.scale = 0 THEN 1 ELSE m.scale END) AS contribution
  FROM (UNPIVOT ({_EPOCH_FEATURES}) ON {', '.join(FEATURE_COLUMNS)} INTO NAME feature VALUE value) f
  JOIN frozen_model m ON m.feature = f.feature AND m.position >= 0)"""

PREDICT_REQUESTS_SQL = f"""{_RAW}
SELECT request_id, raw_cpu, raw_memory,
  LEAST(GREATEST(raw_cpu, 0.0), m.cpu_clip_upper) AS predicted_cpu,
  LEAST(GREATEST(raw_memory, 0.0), m.mem_clip_upper) AS predicted_memory
FROM w, m"""

PHYSICAL_UNITS_SQL = f"""WITH pr AS ({PREDICT_REQUESTS_SQL})
SELECT request_id, predicted_cpu * 96.0 AS cpu_vcpus, predicted_memory * 256.0 AS memory_gb FROM pr"""

UTILISATION_BANDS_SQL = f"""WITH pr AS ({PREDICT_REQUESTS_SQL}), m AS (SELECT * FROM frozen_manifest),
l AS (SELECT request_id, 'cpu' AS target, predicted_cpu AS value, m.cpu_clip_upper AS mx FROM pr, m
      UNION ALL SELECT request_id, 'memory', predicted_memory, m.mem_clip_upper FROM pr, m)
SELECT request_id, target, value, CASE WHEN mx = 0 THEN NULL ELSE value / mx END AS fraction,
  CASE WHEN value > 0.8 * mx THEN 'high' WHEN value > 0.5 * mx THEN 'medium' WHEN value IS NOT NULL THEN 'low' END AS band
FROM l"""

SCORE_REQUESTS_BATCH_SQL = f"""WITH pr AS ({PREDICT_REQUESTS_SQL}), m AS (SELECT * FROM frozen_manifest)
SELECT request_id, round_even(predicted_cpu, 6) AS predicted_cpu_request,
  round_even(predicted_memory, 6) AS predicted_memory_request,
  'Model v' || m.version || ' | CPU ' || m.best_cpu_model_file || ' R²=' || printf('%.3f', m.best_cpu_metrics.r2)
  || ' | MEM ' || m.best_mem_model_file || ' R²=' || printf('%.3f', m.best_mem_metrics.r2)
  || ' | Trained on ' || format('{{:,}}', m.train_rows) || ' samples' AS confidence_note
FROM pr, m"""

VALIDATE_REQUESTS_SQL = f"""SELECT request_id, list_filter([
    CASE WHEN scheduling_class IS NULL THEN 'scheduling_class' END,
    CASE WHEN priority IS NULL THEN 'priority' END,
    CASE WHEN max_usage_cpus IS NULL OR isnan(max_usage_cpus) THEN 'max_usage_cpus' END,
    CASE WHEN max_usage_memory IS NULL OR isnan(max_usage_memory) THEN 'max_usage_memory' END,
    CASE WHEN start_time IS NULL THEN 'start_time' END], lambda x: x IS NOT NULL) AS missing,
  len(list_filter([
    CASE WHEN scheduling_class IS NULL THEN 'scheduling_class' END,
    CASE WHEN priority IS NULL THEN 'priority' END,
    CASE WHEN max_usage_cpus IS NULL OR isnan(max_usage_cpus) THEN 'max_usage_cpus' END,
    CASE WHEN max_usage_memory IS NULL OR isnan(max_usage_memory) THEN 'max_usage_memory' END,
    CASE WHEN start_time IS NULL THEN 'start_time' END], lambda x: x IS NOT NULL)) = 0 AS valid
FROM {_REQ}"""

LIVE_TYPED_SQL = (
    TYPED_TRACE_SQL.replace("machine_id, ", "NULL::BIGINT AS machine_id, ")
    .replace("FROM job_trace", "FROM (SELECT * FROM incoming_jobs QUALIFY row_number() OVER "
             "(PARTITION BY row_id ORDER BY arrival_time DESC) = 1)")
)
_LIVE_FEATURES = features_sql(
    "live", "row_id", cpi_fill=MANIFEST_FILL_CPI, mapi_fill=MANIFEST_FILL_MAPI, null_time_as_epoch=False,
)
SCORED_LIVE_SQL = f"""WITH live AS ({LIVE_TYPED_SQL}),
p AS ({prediction_sql(_LIVE_FEATURES, 'row_id')}),
w AS (SELECT row_id, max(CASE WHEN target = 'cpu' THEN raw END) AS raw_cpu,
        max(CASE WHEN target = 'memory' THEN raw END) AS raw_memory FROM p GROUP BY row_id),
m AS (SELECT * FROM frozen_manifest)
SELECT live.row_id, {floor_div_sql('live.time', '86400000000')} AS day, live.cluster, live.event,
  live.resource_request_cpus AS actual_cpu, live.resource_request_memory AS actual_memory,
  LEAST(GREATEST(raw_cpu, 0.0), m.cpu_clip_upper) AS predicted_cpu,
  LEAST(GREATEST(raw_memory, 0.0), m.mem_clip_upper) AS predicted_memory,
  raw_cpu, raw_memory
FROM live JOIN w USING (row_id), m"""

SCORE_LIVE_JOBS_SQL = f"""SELECT row_id, day, cluster, event, actual_cpu, actual_memory, predicted_cpu, predicted_memory
FROM ({SCORED_LIVE_SQL})"""

_FORM = """(SELECT request_id, scheduling_class, collection_type, priority, instance_index, vertical_scaling,
    scheduler, avg_usage_cpus, avg_usage_memory, max_usage_cpus, max_usage_memory, sample_cpus, sample_memory,
    assigned_memory, page_cache_memory, cpi, mapi, sample_rate, COALESCE(cluster, 1) AS cluster,
    CASE WHEN event IS NULL THEN 'SCHEDULE'
      ELSE upper(regexp_replace(event, '^[\\s\\p{Z}\\x{0085}]+|[\\s\\p{Z}\\x{0085}]+$', '', 'g')) END AS event,
    epoch_us(COALESCE(start_dt, submitted_at)) AS start_time,
    epoch_us(COALESCE(end_dt, COALESCE(start_dt, submitted_at) + INTERVAL 1 HOUR)) AS end_time,
    CASE WHEN isnan(job_duration_sec) THEN NULL ELSE GREATEST(job_duration_sec, 0.0) END AS explicit_duration
  FROM form_requests)"""
_FORM_FEATURES = features_sql(
    _FORM, "request_id", cpi_fill=MANIFEST_FILL_CPI, mapi_fill=MANIFEST_FILL_MAPI, null_time_as_epoch=False,
    cpi="cpi", mapi="mapi",
    duration="COALESCE(explicit_duration, GREATEST(CAST(end_time - start_time AS DOUBLE) / 1e6, 0.0))",
)
REQUEST_FEATURES_FORM_SQL = _FORM_FEATURES

SCORE_FORM_REQUESTS_SQL = f"""WITH p AS ({prediction_sql(_FORM_FEATURES, 'request_id')}),
m AS (SELECT * FROM frozen_manifest),
w AS (SELECT request_id, max(CASE WHEN target = 'cpu' THEN raw END) AS raw_cpu,
        max(CASE WHEN target = 'memory' THEN raw END) AS raw_memory FROM p GROUP BY request_id)
SELECT request_id, round_even(LEAST(GREATEST(raw_cpu, 0.0), m.cpu_clip_upper), 6) AS predicted_cpu_request,
  round_even(LEAST(GREATEST(raw_memory, 0.0), m.mem_clip_upper), 6) AS predicted_memory_request,
  'Model v' || m.version || ' | CPU ' || m.best_cpu_model_file || ' R²=' || printf('%.3f', m.best_cpu_metrics.r2)
  || ' | MEM ' || m.best_mem_model_file || ' R²=' || printf('%.3f', m.best_mem_metrics.r2)
  || ' | Trained on ' || format('{{:,}}', m.train_rows) || ' samples' AS confidence_note
FROM w, m"""
