"""Checkpointed streaming jobs: request scoring, drift alerts, live trace upsert.

All three read Parquet tables as file streams and process each micro-batch
with ``foreachBatch``.  Every batch writes only its own ``batch_id=N`` folder
(overwritten if Spark replays the batch after a failure), so a restart from
the checkpoint resumes after the last committed batch without loss or
duplicates.  Readers of the outputs collapse rows by key, which makes any
split of the input into batches give the same final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsize.operators import clean, monitoring
from rightsize.operators.clean import typed_trace
from rightsize.plans.common import TYPED_TRACE_SQL, deployed_predictor, deployed_state, trace
from rightsize.plans.monitoring_jobs import ROLLING_RMSE_DRIFT_SQL, baselines
from rightsize.plans.scoring_jobs import SCORE_REQUESTS_BATCH_SQL, live_scored, score_epoch_requests
from rightsize.plans.training_jobs import data_key
from rightsize.sources import storage
from rightsize.sources.schema import INCOMING_JOBS, SCORING_REQUESTS
from rightsize.sources.tables import checkpoint_root, job_dir, location_key, table_path


def _stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a table: a folder of files (new files landing there
    are picked up by later triggers), or a single file in ``tables_dir``."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if storage.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)


def _checkpoint(spark: SparkSession, name: str, key: str, root: str) -> str:
    """Checkpoint folder of a stream from one input to one output: a new output starts from the beginning."""
    return os.path.join(checkpoint_root(spark), name, f"{key}-{location_key(spark, root)}")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> None:
    """Run a foreachBatch stream until the available input is processed."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


PREDICTIONS_SCHEMA = ("request_id long, predicted_cpu_request double, predicted_memory_request double, "
                      "confidence_note string, bucket int, batch_id long")
SEEN_SCHEMA = ("row_id long, arrival_time long, day long, has_cpu long, sse_cpu double, has_memory long, "
               "sse_memory double, bucket int, batch_id long")
DAILY_SCHEMA = "day long, target string, n_all long, rows long, sse double, batch_id long"


def _batches(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """All batch folders under ``root`` (None before the first batch)."""
    if not storage.path_exists(spark, root):
        return None
    return spark.read.schema(schema).parquet(root)


def _other_batches(spark: SparkSession, root: str, batch_id: int, schema: str, columns: list[str]) -> DataFrame | None:
    """Rows already written by other batches (partition-pruned on batch_id)."""
    df = _batches(spark, root, schema)
    if df is None:
        return None
    return df.where(F.col("batch_id") != F.lit(int(batch_id))).select(*columns)


# ------------------------------------------------------- request scoring


def score_request_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive; each request_id is written once."""
    key = location_key(spark, tables_dir)
    out = out_dir or job_dir(spark, "request_stream_predictions", key)
    ckpt = checkpoint or _checkpoint(spark, "score_request_stream", key, out)
    m, st = deployed_state(spark, tables_dir)
    predictor = deployed_predictor(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        bucket = F.pmod(F.xxhash64("request_id"), F.lit(SEEN_BUCKETS)).cast("int")
        fresh = keep_for_batch(clean.distinct_by_key(batch, "request_id").withColumn("bucket", bucket))
        # Earlier batches' ids, read only from the hash buckets this batch touches.
        buckets = [r[0] for r in fresh.select("bucket").distinct().collect()]
        seen = _other_batches(s, out, batch_id, PREDICTIONS_SCHEMA, ["request_id", "bucket"])
        todo = fresh
        if seen is not None:
            todo = fresh.join(seen.where(F.col("bucket").isin(buckets)).select("request_id"), "request_id",
                              "left_anti")
        scored = score_epoch_requests(todo, m, st, predictor).withColumn("bucket", bucket)
        storage.overwrite(scored, storage.batch_folder(out, batch_id), ["bucket"])
        fresh.unpersist()

    _run(_stream(spark, tables_dir, "scoring_requests", SCORING_REQUESTS, max_files_per_trigger), handle, ckpt)
    return predictions_table(spark, out)


def predictions_table(spark: SparkSession, out: str) -> DataFrame:
    """The streamed predictions, one row per request_id."""
    cols = ["request_id", "predicted_cpu_request", "predicted_memory_request", "confidence_note"]
    df = _batches(spark, out, PREDICTIONS_SCHEMA)
    if df is None:
        df = spark.createDataFrame([], PREDICTIONS_SCHEMA)
    return clean.distinct_by_key(df.select(*cols), "request_id")


# ------------------------------------------------------ drift alerts


SEEN_BUCKETS = 64


def rolling_rmse_drift_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Seven-day rolling RMSE alerts kept current as live events stream in.

    Every scored row's contribution (day, rows with an actual, squared
    error, per target) is recorded in a seen-row table partitioned by a
    row_id hash bucket.  A batch looks up only the buckets its row_ids fall
    in; a row_id seen before with an earlier arrival is replaced - its old
    contribution is subtracted and the new one added - and one seen with a
    later or equal arrival is ignored, so the latest arrival wins however the
    events are split into batches, and late rows always count.  The per-day
    deltas are summed into a small alerts table (one row per day and target)
    rewritten after each batch.
    """
    key = location_key(spark, tables_dir)
    root = out_dir or job_dir(spark, "drift_stream", key)
    ckpt = checkpoint or _checkpoint(spark, "rolling_rmse_drift_stream", key, root)
    seen_root, daily_root, alerts = (os.path.join(root, p) for p in ("seen", "daily", "alerts"))
    m, st = deployed_state(spark, tables_dir)
    predictor = deployed_predictor(spark, tables_dir)
    base = baselines(m)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        live = typed_trace(clean.dedupe_latest(batch, "row_id", "arrival_time"), extra=["arrival_time"])
        scored = live_scored(live, st, predictor, keep=("arrival_time",))
        contrib = keep_for_batch(scored.select(
            "row_id", "arrival_time", "day",
            *[x for t in ("cpu", "memory") for x in (
                F.col(f"actual_{t}").isNotNull().cast("long").alias(f"has_{t}"),
                F.coalesce((F.col(f"actual_{t}") - F.col(f"predicted_{t}")) ** 2, F.lit(0.0)).alias(f"sse_{t}"),
            )],
            F.pmod(F.xxhash64("row_id"), F.lit(SEEN_BUCKETS)).alias("bucket"),
        ))
        buckets = [r[0] for r in contrib.select("bucket").distinct().collect()]
        prev = _other_batches(s, seen_root, batch_id, SEEN_SCHEMA, SEEN_COLUMNS + ["bucket"])
        if prev is not None:
            prev = clean.dedupe_latest(
                prev.where(F.col("bucket").isin(buckets)).drop("bucket"), "row_id", "arrival_time"
            ).select("row_id", *[F.col(c).alias(f"p_{c}") for c in SEEN_COLUMNS if c != "row_id"])
            decided = contrib.join(prev, "row_id", "left")
        else:
            decided = contrib.select("*", *[F.lit(None).cast(t).alias(f"p_{c}") for c, t in SEEN_TYPES.items()])
        win = F.col("p_arrival_time").isNull() | (F.col("arrival_time") > F.col("p_arrival_time"))
        decided = decided.where(win)
        storage.overwrite(decided.select(*SEEN_COLUMNS, "bucket"), storage.batch_folder(seen_root, batch_id),
                          ["bucket"])
        storage.overwrite(_deltas(decided), storage.batch_folder(daily_root, batch_id))
        contrib.unpersist()
        storage.overwrite(alerts_from_daily(s, daily_root, base), alerts)

    _run(_stream(spark, tables_dir, "incoming_jobs", INCOMING_JOBS, max_files_per_trigger), handle, ckpt)
    if not storage.path_exists(spark, alerts):
        return spark.createDataFrame([], "day long, target string, rows_7d long, rmse_7d double, "
                                         "baseline_rmse double, drift_alert boolean")
    return spark.read.parquet(alerts)


SEEN_TYPES = {"arrival_time": "long", "day": "long", "has_cpu": "long", "sse_cpu": "double",
              "has_memory": "long", "sse_memory": "double"}
SEEN_COLUMNS = ["row_id", *SEEN_TYPES]


def _deltas(decided: DataFrame) -> DataFrame:
    """Per (day, target): +1 row and the errors of each new winner, and -1 row
    and the old errors of each replaced row."""
    parts = []
    for t in ("cpu", "memory"):
        parts.append(decided.where(F.col("day").isNotNull()).select(
            "day", F.lit(t).alias("target"), F.lit(1).cast("long").alias("n_all"),
            F.col(f"has_{t}").alias("rows"), F.col(f"sse_{t}").alias("sse")))
        parts.append(decided.where(F.col("p_arrival_time").isNotNull() & F.col("p_day").isNotNull()).select(
            F.col("p_day").alias("day"), F.lit(t).alias("target"), F.lit(-1).cast("long").alias("n_all"),
            (-F.col(f"p_has_{t}")).alias("rows"), (-F.col(f"p_sse_{t}")).alias("sse")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("day", "target").agg(F.sum("n_all").alias("n_all"), F.sum("rows").alias("rows"),
                                            F.sum("sse").alias("sse"))


def keep_for_batch(df: DataFrame) -> DataFrame:
    """Batch frames are small and reused several times; keep them in memory
    for the batch (they are rebuilt from the source files if lost)."""
    return df.persist()


def alerts_from_daily(spark: SparkSession, daily_root: str, base: dict[str, float]) -> DataFrame:
    daily = spark.read.schema(DAILY_SCHEMA).parquet(daily_root).groupBy("day", "target").agg(
        F.sum("n_all").alias("n_all"), F.sum("rows").alias("rows"), F.sum("sse").alias("sse")
    )
    rolled = monitoring.rolling_drift(daily, base, 7, 1.2)
    present = daily.where(F.col("n_all") > 0).select("day", "target")
    return rolled.join(present, ["day", "target"], "left_semi")


# ---------------------------------------------------- live trace upsert


def append_live_trace(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving job events into the stored typed trace.

    The stored table starts as the parsed trace and takes it in again whenever
    the trace table has changed.  Each micro-batch of incoming events is typed
    and merged by row_id, so replays and any batch split give the same table.
    """
    key = location_key(spark, tables_dir)
    root = out_dir or job_dir(spark, "live_trace", key)
    ckpt = checkpoint or _checkpoint(spark, "append_live_trace", key, root)
    storage.finish_merge(spark, root)
    source, taken = data_key(spark, tables_dir), os.path.join(root, "history_taken")
    if not storage.path_exists(spark, os.path.join(taken, "_SUCCESS")) or spark.read.text(taken).first()[0] != source:
        storage.merge_live_trace(trace(spark, tables_dir).withColumn("arrival_time", F.lit(None).cast("long")), root)
        spark.createDataFrame([(source,)], "source string").coalesce(1).write.mode("overwrite").text(taken)

    def handle(batch: DataFrame, batch_id: int) -> None:
        storage.merge_live_trace(typed_trace(batch, extra=["arrival_time"]), root)

    _run(_stream(spark, tables_dir, "incoming_jobs", INCOMING_JOBS, max_files_per_trigger), handle, ckpt)
    return storage.read_live_trace(spark, root)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): over a whole input the streams end equal to
# the batch results.

SCORE_REQUEST_STREAM_SQL = SCORE_REQUESTS_BATCH_SQL
ROLLING_RMSE_DRIFT_STREAM_SQL = ROLLING_RMSE_DRIFT_SQL
APPEND_LIVE_TRACE_SQL = f"""SELECT *, CAST(NULL AS BIGINT) AS arrival_time FROM ({TYPED_TRACE_SQL})
UNION ALL
SELECT * FROM ({TYPED_TRACE_SQL.replace("machine_id, ", "NULL::BIGINT AS machine_id, ").replace(
    " FROM job_trace", ", arrival_time FROM (SELECT * FROM incoming_jobs QUALIFY row_number() OVER "
    "(PARTITION BY row_id ORDER BY arrival_time DESC) = 1)")})"""
