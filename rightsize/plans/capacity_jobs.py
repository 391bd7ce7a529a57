"""Capacity reports over the raw trace: reserved and used machines by hour,
recovery from evictions, and what the model's suggestions would free."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rightsize.operators.clean import typed_trace
from rightsize.plans.common import (
    MANIFEST_FILL_CPI,
    MANIFEST_FILL_MAPI,
    TYPED_TRACE_SQL,
    deployed_predictor,
    deployed_state,
    dict_sql,
    features_sql,
    prediction_sql,
)
from rightsize.plans.scoring_jobs import live_scored
from rightsize.sources.tables import read_table

HOUR_US = 3_600_000_000
TRACE_HOURS = 31 * 24
VCPUS = 96.0  # of one machine


def marked_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed trace with ``content``, a digest of every stored column but
    row_id: rows that repeat an event under a new row_id share it."""
    raw = read_table(spark, tables_dir, "job_trace")
    content = F.sha2(F.to_json(F.struct(*[c for c in raw.columns if c != "row_id"])), 256)
    return typed_trace(raw.withColumn("content", content), extra=["content"])


def _within_trace(time: Column) -> Column:
    return F.least(F.greatest(time, F.lit(0)), F.lit(TRACE_HOURS * HOUR_US))


def cluster_capacity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each cluster was reserved, and how much used, in each hour?

    A run is cut into its first hour, its last hour and the whole hours between
    them.  Cuts over the same hours are summed before they are spread over
    those hours, so long runs cost no more than short ones.
    """
    amounts = {
        "reserved_cpus": "resource_request_cpus", "used_cpus": "avg_usage_cpus",
        "reserved_memory": "resource_request_memory", "used_memory": "avg_usage_memory",
    }
    runs = (
        marked_trace(spark, tables_dir)
        .where("cluster IS NOT NULL AND start_time < end_time")
        .dropna(subset=list(amounts.values()))
        .select("content", "cluster", _within_trace(F.col("start_time")).alias("s"),
                _within_trace(F.col("end_time")).alias("e"), *amounts.values())
        .where("s < e")
        .dropDuplicates(["content"])
        .withColumns({"first": F.expr(f"s div {HOUR_US}"), "last": F.expr(f"(e - 1) div {HOUR_US}")})
    )

    def cut(since: Column, until: Column, share: Column) -> Column:
        return F.struct(since.alias("since"), until.alias("until"), share.alias("share"))

    first, last, start, end = F.col("first"), F.col("last"), F.col("s"), F.col("e")
    cuts = F.array(
        cut(first, first, (F.least(end, (first + 1) * HOUR_US) - start) / HOUR_US),
        F.when(last > first, cut(last, last, (end - last * HOUR_US) / HOUR_US)),
        F.when(last > first + 1, cut(first + 1, last - 1, F.lit(1.0))),
    )
    spans = runs.select("cluster", *amounts.values(), F.inline(F.filter(cuts, lambda c: c.isNotNull())))
    summed = spans.groupBy("cluster", "since", "until").agg(
        F.count("*").alias("runs"), *(F.sum(F.col("share") * F.col(c)).alias(name) for name, c in amounts.items()))
    hours = summed.select("cluster", F.explode(F.sequence("since", "until")).alias("hour"), "runs", *amounts)
    return hours.groupBy("cluster", "hour").agg(*(F.sum(c).alias(c) for c in ("runs", *amounts))).withColumn(
        "cpu_utilisation", F.when(F.col("reserved_cpus") != 0, F.col("used_cpus") / F.col("reserved_cpus")))


def machine_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much did the runs on each machine reserve at one time, and for how
    long was that more than the machine has?

    Runs are cut at midnight, so that the sums over time of a machine are built
    day by day in tasks of their own.  Requests are summed as decimals: what
    one run gives back is exactly what it took.
    """
    amount, day_us = "decimal(28,20)", 24 * HOUR_US
    runs = (
        marked_trace(spark, tables_dir)
        .where("machine_id IS NOT NULL AND start_time < end_time")
        .dropna(subset=["resource_request_cpus", "resource_request_memory"])
        .select("content", "machine_id", _within_trace(F.col("start_time")).alias("s"), _within_trace(F.col("end_time")).alias("e"),
                *(F.col(f"resource_request_{k}").cast(amount).alias(k) for k in ("cpus", "memory")))
        .where("s < e")
        .dropDuplicates(["content"])
    )
    days = runs.select("*", F.explode(F.sequence(F.expr(f"s div {day_us}"), F.expr(f"(e - 1) div {day_us}"))).alias("day"))
    begin, end = F.greatest("s", F.col("day") * day_us), F.least("e", (F.col("day") + 1) * day_us)

    def change(time: Column, sign: int) -> Column:
        new = F.when(F.col("s") == time, F.lit(1)).otherwise(0) if sign > 0 else F.lit(0)
        return F.struct(time.alias("time"), F.lit(sign).alias("n"), new.alias("new"),
                        *((F.col(k) * sign).cast(amount).alias(k) for k in ("cpus", "memory")))

    changes = days.select("machine_id", "day", F.inline(F.array(change(begin, 1), change(end, -1)))).groupBy(
        "machine_id", "day", "time").agg(*(F.sum(c).alias(c) for c in ("n", "new", "cpus", "memory")))
    in_time = Window.partitionBy("machine_id", "day").orderBy("time")
    held = changes.select(
        "machine_id", "new", (F.lead("time").over(in_time) - F.col("time")).alias("lasts"),
        *(F.sum(c).over(in_time).alias(c) for c in ("n", "cpus", "memory")))
    over = F.when((F.col("cpus") > 1) | (F.col("memory") > 1), F.col("lasts"))
    return held.groupBy("machine_id").agg(
        F.sum("new").alias("runs"), F.max("n").alias("peak_runs"), F.max("cpus").cast("double").alias("peak_cpus"),
        F.max("memory").cast("double").alias("peak_memory"), (F.coalesce(F.sum(over), F.lit(0)) / 1e6).alias("overcommitted_sec"))


def eviction_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long did each evicted instance wait to be scheduled again, and had
    it outgrown its request?"""
    outgrew = F.lit(False)
    for kind in ("cpus", "memory"):
        outgrew |= F.coalesce(F.col(f"max_usage_{kind}") > F.col(f"resource_request_{kind}"), F.lit(False))
    events = (
        typed_trace(read_table(spark, tables_dir, "job_trace"))
        .where(F.col("event").isin("EVICT", "SCHEDULE"))
        .dropna(subset=["collection_id", "instance_index", "time"])
        .select("row_id", "collection_id", "instance_index", "time", "event", outgrew.alias("outgrew_request"))
    )
    instance = ["collection_id", "instance_index"]
    later = Window.partitionBy(*instance).orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, -1)
    alike = Window.partitionBy(*instance, "event").orderBy("time")
    return (
        events.withColumn("rescheduled_at", F.min(F.when(F.col("event") == "SCHEDULE", F.col("time"))).over(later))
        .withColumn("earlier_evictions", (F.dense_rank().over(alike) - 1).cast("long"))
        .where("event = 'EVICT'")
        .select("row_id", *instance, F.col("time").alias("evicted_at"), "rescheduled_at",
                ((F.col("rescheduled_at") - F.col("time")) / 1e6).alias("wait_sec"),
                "earlier_evictions", "outgrew_request")
    )


def rightsizing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much idle reservation would the deployed model's CPU suggestions
    free in each collection, and how many runs would outgrow them?"""
    kept = ("content", "collection_id", "start_time", "end_time", "avg_usage_cpus", "max_usage_cpus")
    runs = marked_trace(spark, tables_dir).where("collection_id IS NOT NULL AND start_time < end_time").dropna(
        subset=["resource_request_cpus", "avg_usage_cpus", "max_usage_cpus"])
    _, state = deployed_state(spark, tables_dir)
    hours = (_within_trace(F.col("end_time")) - _within_trace(F.col("start_time"))) / HOUR_US
    scored = (
        live_scored(runs, state, deployed_predictor(spark, tables_dir), keep=kept)
        .select("content", "collection_id", hours.alias("hours"), "actual_cpu", "predicted_cpu",
                "avg_usage_cpus", "max_usage_cpus")
        .dropDuplicates(["content"])
    )
    sums = []
    for total, prefix, reserved in (
        ("requested_vcpu_hours", "", F.col("actual_cpu")),
        ("suggested_vcpu_hours", "suggested_", F.col("predicted_cpu")),
    ):
        idle = F.greatest(reserved - F.col("avg_usage_cpus"), F.lit(0.0))
        sums += [
            (VCPUS * F.sum(reserved * F.col("hours"))).alias(total),
            (VCPUS * F.sum(idle * F.col("hours"))).alias(f"{prefix}stranded_vcpu_hours"),
            F.count_if(F.col("max_usage_cpus") > reserved).alias(f"{prefix}burst_runs"),
        ]
    return scored.groupBy("collection_id").agg(F.count("*").alias("runs"), *sums)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the capacity reports.

_RUNS_SQL = TYPED_TRACE_SQL.replace(
    "FROM job_trace", "FROM (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM job_trace GROUP BY ALL)")

CLUSTER_CAPACITY_TIMELINE_SQL = f"""WITH r AS ({_RUNS_SQL}),
h AS (SELECT r.*, g.hour, (LEAST(end_time, (g.hour + 1) * {HOUR_US}) - GREATEST(start_time, g.hour * {HOUR_US}))
    / {HOUR_US}.0::DOUBLE AS share
  FROM r, range({TRACE_HOURS}) g(hour)
  WHERE start_time < end_time AND start_time < (g.hour + 1) * {HOUR_US} AND end_time > g.hour * {HOUR_US}
    AND cluster IS NOT NULL AND resource_request_cpus IS NOT NULL AND resource_request_memory IS NOT NULL
    AND avg_usage_cpus IS NOT NULL AND avg_usage_memory IS NOT NULL),
a AS (SELECT cluster, hour, count(*) AS runs, sum(share * resource_request_cpus) AS reserved_cpus,
    sum(share * avg_usage_cpus) AS used_cpus, sum(share * resource_request_memory) AS reserved_memory,
    sum(share * avg_usage_memory) AS used_memory FROM h GROUP BY cluster, hour)
SELECT *, CASE WHEN reserved_cpus <> 0 THEN used_cpus / reserved_cpus END AS cpu_utilisation FROM a"""

EVICTION_RECOVERY_SQL = f"""WITH t AS ({TYPED_TRACE_SQL}),
e AS (SELECT * FROM t WHERE event = 'EVICT' AND collection_id IS NOT NULL AND instance_index IS NOT NULL AND time IS NOT NULL),
n AS (SELECT e.*,
  (SELECT min(s.time) FROM t s WHERE s.event = 'SCHEDULE' AND s.collection_id = e.collection_id
    AND s.instance_index = e.instance_index AND s.time > e.time) AS rescheduled_at,
  (SELECT count(DISTINCT p.time) FROM e p WHERE p.collection_id = e.collection_id
    AND p.instance_index = e.instance_index AND p.time < e.time) AS earlier_evictions FROM e)
SELECT row_id, collection_id, instance_index, time AS evicted_at, rescheduled_at,
  (rescheduled_at - time) / 1e6 AS wait_sec, earlier_evictions,
  COALESCE(max_usage_cpus > resource_request_cpus, false)
    OR COALESCE(max_usage_memory > resource_request_memory, false) AS outgrew_request FROM n"""

_RUN_FEATURES_SQL = features_sql(
    "r", "row_id", cpi_fill=MANIFEST_FILL_CPI, mapi_fill=MANIFEST_FILL_MAPI, null_time_as_epoch=False)
_CLIPPED = "LEAST(GREATEST({}, 0), " + str(TRACE_HOURS * HOUR_US) + ")"

RIGHTSIZING_PLAN_SQL = f"""WITH r AS (SELECT * FROM ({_RUNS_SQL}) WHERE collection_id IS NOT NULL AND start_time < end_time
  AND resource_request_cpus IS NOT NULL AND avg_usage_cpus IS NOT NULL AND max_usage_cpus IS NOT NULL),
p AS ({prediction_sql(_RUN_FEATURES_SQL, 'row_id')}),
x AS (SELECT r.collection_id, resource_request_cpus AS q, avg_usage_cpus AS u, max_usage_cpus AS mx,
    LEAST(GREATEST(p.raw, 0.0), m.cpu_clip_upper) AS s,
    ({_CLIPPED.format('end_time')} - {_CLIPPED.format('start_time')}) / {HOUR_US}.0::DOUBLE AS h
  FROM r JOIN p ON p.row_id = r.row_id AND p.target = 'cpu', frozen_manifest m)
SELECT collection_id, count(*) AS runs, {VCPUS} * sum(q * h) AS requested_vcpu_hours,
  {VCPUS} * sum(GREATEST(q - u, 0.0) * h) AS stranded_vcpu_hours, count(*) FILTER (mx > q) AS burst_runs,
  {VCPUS} * sum(s * h) AS suggested_vcpu_hours,
  {VCPUS} * sum(GREATEST(s - u, 0.0) * h) AS suggested_stranded_vcpu_hours,
  count(*) FILTER (mx > s) AS suggested_burst_runs
FROM x GROUP BY collection_id"""

MACHINE_PEAK_LOAD_SQL = f"""WITH runs AS (
  SELECT machine_id, s, e, CAST(cpus AS DECIMAL(28,20)) AS cpus, CAST(memory AS DECIMAL(28,20)) AS memory, row_number() OVER () AS run
  FROM (SELECT DISTINCT * EXCLUDE (row_id, cpus, memory), cpus, memory FROM (
    SELECT *, GREATEST(start_time, 0) AS s, LEAST(end_time, {TRACE_HOURS * HOUR_US}) AS e,
      {dict_sql("resource_request", "cpus")} AS cpus, {dict_sql("resource_request", "memory")} AS memory FROM job_trace)
    WHERE machine_id IS NOT NULL AND start_time < end_time AND s < e AND cpus IS NOT NULL AND memory IS NOT NULL)),
moments AS (SELECT machine_id, s AS t FROM runs UNION SELECT machine_id, e FROM runs),
spans AS (SELECT machine_id, t, lead(t) OVER (PARTITION BY machine_id ORDER BY t) AS until FROM moments),
held AS (SELECT p.machine_id, p.t, p.until, count(*) AS n, sum(r.cpus) AS cpus, sum(r.memory) AS memory
  FROM spans p JOIN runs r ON r.machine_id = p.machine_id AND r.s <= p.t AND r.e > p.t GROUP BY ALL)
SELECT machine_id, (SELECT count(*) FROM runs r WHERE r.machine_id = h.machine_id) AS runs, max(n) AS peak_runs,
  CAST(max(cpus) AS DOUBLE) AS peak_cpus, CAST(max(memory) AS DOUBLE) AS peak_memory,
  CAST(COALESCE(sum(until - t) FILTER (cpus > 1 OR memory > 1), 0) AS DOUBLE) / 1e6 AS overcommitted_sec
FROM held h GROUP BY machine_id"""
