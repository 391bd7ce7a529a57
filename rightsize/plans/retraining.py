"""Retraining on newer jobs, with promotion only of models that do better."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsize.functions import calendar as cal
from rightsize.operators import scoring
from rightsize.operators.features import feature_exprs
from rightsize.plans.common import live_jobs
from rightsize.plans.scoring_jobs import scored_live
from rightsize.plans.training_jobs import TARGET_ORDER, Bundle, data_key, saved_bundle, write_training_data
from rightsize.sources import storage
from rightsize.sources.tables import job_dir, location_key
from rightsize.streaming.jobs import append_live_trace

TEST_DAYS = 7


def challenger_predictions(challenger: Bundle, typed: DataFrame) -> DataFrame:
    """``row_id, challenger_cpu, challenger_memory`` of typed jobs, clamped to the bundle's clip bounds."""
    raw = challenger.predict(typed.select("row_id", *feature_exprs(challenger.state)), "row_id")
    upper = scoring.bounds(challenger.state)
    return raw.select("row_id", *(scoring.clamp(F.col(f"raw_{t}"), upper[t]).alias(f"challenger_{t}") for t in TARGET_ORDER))


def decisions(predictions: DataFrame, last_day: int) -> DataFrame:
    """Test errors of both models per target; the challenger is promoted where its error is the lower."""
    rows = []
    for t in TARGET_ORDER:
        actual = F.col(f"actual_{t}")
        deployed, challenger = (F.sqrt(F.avg(F.pow(F.col(f"{side}_{t}") - actual, 2))) for side in ("deployed", "challenger"))
        rows.append(predictions.agg(
            F.lit(t).alias("target"), F.lit(last_day).cast("long").alias("last_day"), F.count(actual).alias("test_rows"),
            deployed.alias("deployed_rmse"), challenger.alias("challenger_rmse"),
        ))
    return rows[0].unionByName(rows[1]).withColumn(
        "promoted", F.coalesce(F.col("challenger_rmse") < F.col("deployed_rmse"), F.lit(False)))


def retrain_and_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Are models trained on newer jobs better than the deployed ones?

    Challengers learn from the merged trace up to a week before the last live
    day, with an indicator for every event and cluster that is new by then.
    Both models predict that last week.  The bundle, both predictions and a
    record of the model that each target uses from now on are kept in a folder
    per state of the input tables; the record names the challengers' bundle
    where they won and the deployed model where not.
    """
    merged = append_live_trace(spark, tables_dir)
    deployed = scored_live(spark, tables_dir)
    last_day = deployed.agg(F.max("day")).first()[0]
    if last_day is None:
        return spark.createDataFrame([], DECISION)
    day = cal.day_number(F.col("time"))
    root = os.path.join(job_dir(spark, "retraining", location_key(spark, tables_dir)), data_key(spark, tables_dir, "job_trace", "incoming_jobs"))
    td = write_training_data(spark, lambda: merged.where(day <= last_day - TEST_DAYS).drop("arrival_time"), root, new_levels=True, stored=True)
    challenger = Bundle.load(spark, saved_bundle(spark, td).root)

    week = day.between(last_day - TEST_DAYS + 1, last_day)
    tested = deployed.where(F.col("day").between(last_day - TEST_DAYS + 1, last_day)).select(
        "row_id", "day", "actual_cpu", "actual_memory", *(F.col(f"predicted_{t}").alias(f"deployed_{t}") for t in TARGET_ORDER))
    both = tested.join(challenger_predictions(challenger, live_jobs(spark, tables_dir).where(week)), "row_id")
    kept = os.path.join(root, "latest_week")
    storage.overwrite(both, kept)

    decided = os.path.join(root, "decisions")
    storage.overwrite(decisions(spark.read.parquet(kept), last_day), decided)
    found = spark.read.schema(DECISION).parquet(decided)
    names = F.create_map(*(F.lit(x) for t in TARGET_ORDER for x in (t, f"{t}_{challenger.best[t]}")))
    storage.overwrite(found.select(
        "target", "last_day", F.when(F.col("promoted"), names[F.col("target")]).otherwise(F.lit("deployed")).alias("model"),
        F.when(F.col("promoted"), F.lit(challenger.root)).alias("bundle"),
    ), os.path.join(root, "models_in_use"))
    return found


DECISION = "target string, last_day long, test_rows long, deployed_rmse double, challenger_rmse double, promoted boolean"
