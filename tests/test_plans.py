"""Properties of the physical plans and invariants across code paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rightsize.operators import features, scoring
from rightsize.plans.common import deployed_predictor, deployed_state, trace
from rightsize.sources.schema import FEATURE_COLUMNS
from rightsize.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm(spark, sf001):
    t = trace(spark, sf001)
    st = features.fit_feature_state(t)
    plan = _plan(features.feature_matrix(t, st))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scoring_is_a_projection(spark, sf001):
    _, st = deployed_state(spark, sf001)
    reqs = read_table(spark, sf001, "scoring_requests")
    scored = scoring.predict(scoring.epoch_request_features(reqs, st), deployed_predictor(spark, sf001), st)
    plan = _plan(scored)
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from rightsize.plans import exploration

    plan = _plan(exploration.cpu_by_priority_band(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "priority" in scan and "resource_request" in scan and "average_usage" not in scan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from rightsize.operators import analysis

    t = trace(spark, sf001)
    a = sorted(tuple(r) for r in analysis.box_stats_by_band(t).collect())
    b = sorted(tuple(r) for r in analysis.box_stats_by_band(t.repartition(13)).collect())
    assert a == b


def test_training_and_scoring_build_equal_features(spark, sf001):
    """A trace row sent as an epoch-dialect request gets the same features."""
    t = trace(spark, sf001).where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & F.col("event").isNotNull()
        & F.col("resource_request_cpus").isNotNull() & F.col("resource_request_memory").isNotNull())
    st = features.fit_feature_state(trace(spark, sf001))
    train = {r["row_id"]: r for r in features.feature_matrix(t, st).collect()}
    as_requests = t.withColumnRenamed("row_id", "request_id")
    served = {r["request_id"]: r for r in scoring.epoch_request_features(as_requests, st).collect()}
    assert train and set(train) == set(served)
    for rid, row in train.items():
        for c in FEATURE_COLUMNS:
            assert served[rid][c] == pytest.approx(row[c]), c


def test_reports_can_read_the_ingested_trace(spark, sf001, sf0001, tmp_path):
    from rightsize.plans import exploration, trace_jobs
    from rightsize.plans.common import TYPED_TRACE_CONF, TYPED_TRACE_SOURCE_CONF, trace

    direct = sorted(tuple(r) for r in exploration.cpu_by_priority_band(spark, sf001).collect())
    path = str(tmp_path / "typed")
    trace_jobs.ingest_trace(spark, sf001, path)
    spark.conf.set(TYPED_TRACE_CONF, path)
    spark.conf.set(TYPED_TRACE_SOURCE_CONF, sf001)
    try:
        assert "RLIKE" in _plan(trace(spark, sf0001)).upper()  # another folder is read itself
        df = exploration.cpu_by_priority_band(spark, sf001)
        plan = _plan(df)
        via_table = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.unset(TYPED_TRACE_CONF)
        spark.conf.unset(TYPED_TRACE_SOURCE_CONF)
    assert "RLIKE" not in plan.upper()
    assert [r[:3] for r in via_table] == [r[:3] for r in direct]
    assert [r[3] for r in via_table] == pytest.approx([r[3] for r in direct])


def test_command_line_lists_every_job():
    from rightsize.__main__ import jobs

    names = set(jobs())
    assert {"cpu_by_priority_band", "train_resource_models", "score_request_stream", "ingest_trace"} <= names
    assert "fitted_state" not in names


def test_invalid_requests_are_routed_not_scored(spark, sf001, tmp_path):
    from rightsize.plans import scoring_jobs

    root = str(tmp_path / "validation")
    checked = scoring_jobs.validate_requests(spark, sf001, out_dir=root)
    valid = {r["request_id"] for r in checked.where(F.col("valid")).collect()}
    invalid = {r["request_id"] for r in checked.where(~F.col("valid")).collect()}
    rejected = {r["request_id"] for r in spark.read.parquet(root + "/rejected").collect()}
    scored = {r["request_id"] for r in spark.read.parquet(root + "/scored").collect()}
    assert invalid and rejected == invalid
    assert scored == valid and not (scored & invalid)
    for r in checked.collect():
        assert r["valid"] == (len(r["missing"]) == 0)


def test_ingest_partitions_quarantines_and_replaces(spark, sf0001, tmp_path):
    import os

    from rightsize.operators.clean import dict_quarantine
    from rightsize.plans import trace_jobs

    out = str(tmp_path / "typed")
    first = trace_jobs.ingest_trace(spark, sf0001, out).count()
    again = trace_jobs.ingest_trace(spark, sf0001, out).count()
    assert first == again == read_table(spark, sf0001, "job_trace").count()
    top = sorted(p for p in os.listdir(out) if p.startswith("cluster="))
    assert top and all(any(q.startswith("day=") for q in os.listdir(os.path.join(out, p))) for p in top)
    quarantined = spark.read.parquet(out + "_quarantine").count()
    assert quarantined == dict_quarantine(read_table(spark, sf0001, "job_trace")).count() > 0


def test_split_share_on_the_largest_tables(spark, data_root):
    import os

    from rightsize.plans import feature_jobs

    tables = os.path.join(data_root, "sf0.1")
    split = feature_jobs.train_test_split(spark, tables)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert total > 10_000
    assert abs(counts["test"] / total - 0.2) <= 0.01
    assert split.select("row_id").distinct().count() == total
