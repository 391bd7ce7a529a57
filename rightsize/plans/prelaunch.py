"""What is known about a job before it starts."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rightsize.operators import clean, models
from rightsize.plans.capacity_jobs import marked_trace
from rightsize.plans.common import dict_sql
from rightsize.plans.training_jobs import SEED, TARGET_ORDER, training_data
from rightsize.sources import storage
from rightsize.sources.schema import CLUSTERS, FEATURE_COLUMNS, TARGETS
from rightsize.sources.tables import ensure_checkpoint_dir

PAST_USAGE = ["past_runs", "past_avg_usage_cpus", "past_avg_usage_memory", "past_max_usage_cpus", "past_max_usage_memory"]
#: What a scheduler knows of a job before it runs.
BEFORE_START = [
    "scheduling_class", "collection_type", "priority", "instance_index", "vertical_scaling", "scheduler",
    "hour_of_day", "day_of_week", "is_peak_hour", "time_of_week_sec", *(f"cluster_{c}" for c in CLUSTERS), *PAST_USAGE,
]
FEATURE_SETS = {"own_run": FEATURE_COLUMNS, "before_start": BEFORE_START}
PERIOD_US = 6 * 3_600_000_000  # a collection's history is summed in periods of six hours


def past_usage_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much did the earlier runs of each job's collection use, as known when it starts?

    Ended runs and starting jobs of a collection form one timeline.  It is cut
    into periods: a window over the periods' totals, few rows however many runs
    there are, brings forward what came before, and a window inside each period
    adds the rest.  So a collection with most of the rows is spread over tasks.
    """
    trace = marked_trace(spark, tables_dir)
    usage = {"avg_cpus": "avg_usage_cpus", "avg_memory": "avg_usage_memory", "max_cpus": "max_usage_cpus", "max_memory": "max_usage_memory"}
    ended = trace.where("collection_id IS NOT NULL AND start_time < end_time").dropDuplicates(["content"]).select(
        "collection_id", F.lit(None).cast("long").alias("row_id"), F.col("end_time").alias("time"), F.lit(1).alias("run"),
        *(F.col(c).alias(k) for k, c in usage.items()))
    starting = trace.where("collection_id IS NOT NULL AND start_time IS NOT NULL").select(
        "collection_id", "row_id", F.col("start_time").alias("time"), F.lit(0).alias("run"), *(F.lit(None).cast("double").alias(k) for k in usage))
    timeline = ended.unionByName(starting).withColumn("period", F.floor(F.col("time") / PERIOD_US))

    totals = {"past_runs": F.sum("run")}
    for kind in ("cpus", "memory"):
        value = F.col(f"avg_{kind}").cast("decimal(28,20)")  # sums that don't depend on the order of rows
        totals |= {f"sum_{kind}": F.sum(value), f"n_{kind}": F.count(f"avg_{kind}"), f"top_{kind}": F.max(f"max_{kind}")}
    before = Window.partitionBy("collection_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = timeline.groupBy("collection_id", "period").agg(*(t.alias(k) for k, t in totals.items()))
    earlier = periods.select("collection_id", "period", *(
        (F.max(k) if k.startswith("top") else F.sum(k)).over(before).alias(f"earlier_{k}") for k in totals))
    so_far = Window.partitionBy("collection_id", "period").orderBy("time")  # runs that end as a job starts are past
    within = timeline.select("collection_id", "period", "row_id", *(t.over(so_far).alias(k) for k, t in totals.items())).where("row_id IS NOT NULL")
    joined = within.join(earlier, ["collection_id", "period"])

    def both(name: str):
        if name.startswith("top"):
            return F.greatest(name, f"earlier_{name}")
        return F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"earlier_{name}"), F.lit(0))

    known = joined.select(
        "row_id", both("past_runs").alias("past_runs"),
        *(F.try_divide(both(f"sum_{k}").cast("double"), both(f"n_{k}")).alias(f"past_avg_usage_{k}") for k in ("cpus", "memory")),
        *(both(f"top_{k}").alias(f"past_max_usage_{k}") for k in ("cpus", "memory")))
    others = trace.where("collection_id IS NULL OR start_time IS NULL").select("row_id")
    return known.unionByName(others, allowMissingColumns=True).select(
        "row_id", F.coalesce("past_runs", F.lit(0)).cast("long").alias("past_runs"), *(F.coalesce(c, F.lit(0.0)).alias(c) for c in known.columns[2:]))


def train_prelaunch_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much accuracy does it cost to predict requests before a job has run?

    Boosted trees learn each target once from all features, many of them measured
    during the job's own run, and once from what is known before it starts.  Both
    use the same training and test rows.  The models that need no run are saved
    with their feature order, and all test predictions with their row_id, in the
    ``prelaunch`` folder of the training data.
    """
    ensure_checkpoint_dir(spark)
    data = training_data(spark, tables_dir)
    root = os.path.join(data.root, "prelaunch")
    path = os.path.join(root, "features")
    storage.overwrite(data.table.join(past_usage_features(spark, tables_dir), "row_id"), path)
    table = spark.read.parquet(path).withColumn(
        "is_valid", clean.hash_unit(F.col("row_id"), "early_stop", SEED) < models.BoostingParams().validation_share)
    train, test = (table.where(F.col("split") == side) for side in ("train", "test"))

    def fit(target: str, feature_set: str) -> DataFrame:
        """Test predictions of a new model."""
        columns, label = FEATURE_SETS[feature_set], TARGETS[target]
        model = models.fit_boosting(models.assemble(train, columns), label, validation_col="is_valid")
        if feature_set == "before_start":
            model.write().overwrite().save(os.path.join(root, "models", target))
        return model.transform(models.assemble(test, columns)).select(
            "row_id", F.lit(target).alias("target"), F.lit(feature_set).alias("feature_set"),
            F.col(label).alias("actual"), F.col("prediction").alias("predicted"))

    predicted = models.side_by_side(spark, [partial(fit, t, f) for t in TARGET_ORDER for f in FEATURE_SETS], table.count())
    kept = predicted[0]
    for p in predicted[1:]:
        kept = kept.unionByName(p)
    storage.overwrite(kept, os.path.join(root, "test_predictions"))
    order = spark.createDataFrame(list(enumerate(BEFORE_START)), "position int, feature string")
    storage.overwrite(order.coalesce(1), os.path.join(root, "feature_order"))

    kept = spark.read.parquet(os.path.join(root, "test_predictions"))
    metrics = kept.groupBy("target", "feature_set").agg(*models.metric_aggs(F.col("actual"), F.col("predicted")))
    return metrics.select("target", "feature_set", "rmse", "mae", "r2",
                          F.lit(train.count()).cast("long").alias("train_rows"), F.col("rows").alias("test_rows"))


_USAGE = ", ".join(f"{dict_sql(text, key)} AS {name}_{key}" for text, name in (("average_usage", "a"), ("maximum_usage", "m")) for key in ("cpus", "memory"))
PAST_USAGE_FEATURES_SQL = f"""WITH runs AS (SELECT collection_id, end_time, {_USAGE} FROM (
  SELECT DISTINCT * EXCLUDE (row_id) FROM job_trace WHERE collection_id IS NOT NULL AND start_time < end_time))
SELECT j.row_id, count(r.end_time) AS past_runs, COALESCE(avg(a_cpus), 0.0) AS past_avg_usage_cpus,
  COALESCE(avg(a_memory), 0.0) AS past_avg_usage_memory, COALESCE(max(m_cpus), 0.0) AS past_max_usage_cpus,
  COALESCE(max(m_memory), 0.0) AS past_max_usage_memory
FROM job_trace j LEFT JOIN runs r ON r.collection_id = j.collection_id AND r.end_time <= j.start_time GROUP BY j.row_id"""
