"""Tables that grow, writes that were stopped, streams that go on, targets without actual values."""

import os

import pytest
from pyspark.sql import functions as F

from rightsize.operators import monitoring
from rightsize.operators.quantiles import group_quantiles
from rightsize.plans import exploration, scoring_jobs
from rightsize.sources import storage
from rightsize.sources.tables import read_table
from rightsize.streaming import jobs as streams


def test_reports_see_rows_that_arrive_later(spark, sf0001, tmp_path):
    trace = read_table(spark, sf0001, "job_trace")
    folder = str(tmp_path / "job_trace.parquet")
    trace.filter("scheduling_class < 2").write.parquet(folder)
    before = {r.scheduling_class for r in exploration.duration_by_class(spark, str(tmp_path)).collect()}
    trace.filter("scheduling_class >= 2").write.mode("append").parquet(folder)
    spark.catalog.refreshByPath(folder)
    after = sorted(map(tuple, exploration.duration_by_class(spark, str(tmp_path)).collect()), key=str)
    assert len(after) > len(before)
    assert after == sorted(map(tuple, exploration.duration_by_class(spark, sf0001).collect()), key=str)


@pytest.mark.parametrize("accuracy", [10, 100_000])
def test_quantiles_are_exact_on_either_side_of_the_sketch_size(spark, accuracy):
    df = spark.range(997).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 1009 / 3).alias("v"))
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", probs).alias("q")).collect()}
    for row in group_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect():
        assert list(row[2:]) == pytest.approx(want[row.g])


def test_a_stopped_write_is_replaced_and_foreign_files_are_not(spark, tmp_path):
    stopped = tmp_path / "table"
    (stopped / "_temporary" / "0").mkdir(parents=True)
    (stopped / "part-00000-1234.snappy.parquet").write_text("cut short")
    storage.overwrite(spark.range(3), str(stopped))
    assert spark.read.parquet(str(stopped)).count() == 3
    (stopped / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        storage.overwrite(spark.range(3), str(stopped))


def test_a_stream_goes_on_when_a_file_arrives(spark, sf0001, tmp_path):
    for name in ("frozen_manifest", "frozen_model"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    requests = read_table(spark, sf0001, "scoring_requests")
    folder = str(tmp_path / "scoring_requests.parquet")
    requests.filter("request_id % 2 = 0").coalesce(1).write.parquet(folder)
    first = streams.score_request_stream(spark, str(tmp_path)).count()
    requests.filter("request_id % 2 = 1").coalesce(1).write.mode("append").parquet(folder)
    predictions = streams.score_request_stream(spark, str(tmp_path))
    assert predictions.count() == requests.select("request_id").distinct().count() > first
    out = streams.job_dir(spark, "request_stream_predictions", streams.location_key(spark, str(tmp_path)))
    batches = spark.read.parquet(out).groupBy("batch_id").count().collect()
    assert sum(r["count"] for r in batches) == predictions.count() and len(batches) == 2  # nothing was scored again


def test_results_of_two_inputs_stay_readable(spark, sf0001, sf001):
    small = scoring_jobs.score_requests_batch(spark, sf0001)
    large = scoring_jobs.score_requests_batch(spark, sf001)
    assert 0 < small.count() < large.count()


def test_a_target_without_actual_values_keeps_its_row(spark):
    scored = spark.createDataFrame([(1, 0.5, None, 0.4, 0.1), (2, 0.7, None, 0.8, 0.2)], "day long, actual_cpu double, actual_memory double, raw_cpu double, raw_memory double")
    metrics = {r.target: r for r in monitoring.regression_metrics(scored).collect()}
    assert (metrics["cpu"].rows, metrics["memory"].rows, metrics["memory"].rmse) == (2, 0, None)
    assert {r.target: r.tier for r in monitoring.deployment_tier(monitoring.regression_metrics(scored)).collect()}["memory"] is None
    scored = scored.withColumnsRenamed({"raw_cpu": "predicted_cpu", "raw_memory": "predicted_memory"})
    assert {(r.target, r.rows) for r in monitoring.periodic_r2(scored).collect()} == {("cpu", 2), ("memory", 0)}
