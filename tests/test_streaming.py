"""Streams equal their batch counterparts for any batch split and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from rightsize.plans import monitoring_jobs, scoring_jobs, trace_jobs
from rightsize.sources import storage
from rightsize.sources.tables import read_table
from rightsize.streaming import jobs
from tests.compare import rows_match


@pytest.fixture()
def split_tables(spark, sf001):
    """A table folder whose request and live-job tables are split into files,
    so a stream sees several batches; the rest is copied as is."""
    root = tempfile.mkdtemp(prefix="stream-tables-")
    for name in ("frozen_manifest", "frozen_model", "job_trace"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    for name, key in (("scoring_requests", "request_id"), ("incoming_jobs", "arrival_time")):
        df = read_table(spark, sf001, name)
        # Four files in key order, like arrivals landing over time.
        df.repartitionByRange(4, key).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_request_stream_equals_batch_across_restart(spark, sf001, split_tables):
    batch = scoring_jobs.score_requests_batch(spark, sf001)
    out = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    first = jobs.score_request_stream(spark, split_tables, out_dir=out, checkpoint=ckpt, max_files_per_trigger=1)
    ok, msg = rows_match(_rows(first), _rows(batch))
    assert ok, msg
    # A restart on the same checkpoint finds nothing new and changes nothing.
    again = jobs.score_request_stream(spark, split_tables, out_dir=out, checkpoint=ckpt, max_files_per_trigger=2)
    assert again.count() == batch.count()
    assert again.groupBy("request_id").count().where(F.col("count") > 1).count() == 0


def test_drift_stream_equals_batch(spark, sf001, split_tables):
    batch = monitoring_jobs.rolling_rmse_drift(spark, sf001)
    out = tempfile.mkdtemp(prefix="drift-out-")
    ckpt = tempfile.mkdtemp(prefix="drift-ckpt-")
    streamed = jobs.rolling_rmse_drift_stream(spark, split_tables, out_dir=out, checkpoint=ckpt,
                                              max_files_per_trigger=1)
    ok, msg = rows_match(_rows(streamed.select(*batch.columns)), _rows(batch))
    assert ok, msg


def test_live_trace_upsert_is_idempotent(spark, sf001, split_tables):
    out = tempfile.mkdtemp(prefix="live-out-")
    ckpt = tempfile.mkdtemp(prefix="live-ckpt-")
    merged = jobs.append_live_trace(spark, split_tables, out_dir=out, checkpoint=ckpt, max_files_per_trigger=1)
    history = trace_jobs.trace(spark, sf001).count()
    live = read_table(spark, sf001, "incoming_jobs").select("row_id").distinct().count()
    assert merged.count() == history + live
    assert merged.groupBy("row_id").count().where(F.col("count") > 1).count() == 0
    # Replaying everything under a fresh checkpoint into the same store adds nothing.
    again = jobs.append_live_trace(spark, split_tables, out_dir=out, checkpoint=tempfile.mkdtemp(prefix="ck2-"))
    assert again.count() == history + live
    merged = storage.read_live_trace(spark, out)
    # The latest arrival wins for a repeated row_id.
    inc = read_table(spark, sf001, "incoming_jobs")
    latest = inc.groupBy("row_id").agg(F.max("arrival_time").alias("a"))
    got = merged.where(F.col("arrival_time").isNotNull()).select("row_id", F.col("arrival_time").alias("b"))
    assert latest.join(got, "row_id").where(F.col("a") != F.col("b")).count() == 0


def test_drift_stream_latest_arrival_wins_on_odd_rows(spark, data_root):
    """On tables whose repeated row_ids carry different content, the stream
    keeps the latest arrival, as the batch report does."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    root = tempfile.mkdtemp(prefix="odd-stream-")
    for name in ("frozen_manifest", "frozen_model", "job_trace"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    read_table(spark, odd, "incoming_jobs").repartitionByRange(5, "arrival_time").write.parquet(
        os.path.join(root, "incoming_jobs.parquet"))
    batch = monitoring_jobs.rolling_rmse_drift(spark, odd)
    streamed = jobs.rolling_rmse_drift_stream(spark, root, out_dir=tempfile.mkdtemp(prefix="odd-out-"),
                                              checkpoint=tempfile.mkdtemp(prefix="odd-ck-"), max_files_per_trigger=1)
    ok, msg = rows_match(_rows(streamed.select(*batch.columns)), _rows(batch))
    assert ok, msg


def test_live_trace_follows_a_trace_that_grows(spark, sf0001):
    root, out = tempfile.mkdtemp(prefix="grow-tables-"), tempfile.mkdtemp(prefix="grow-out-")
    shutil.copy(os.path.join(sf0001, "incoming_jobs.parquet"), os.path.join(root, "incoming_jobs.parquet"))
    history = read_table(spark, sf0001, "job_trace")
    history.where("row_id < 300").write.parquet(os.path.join(root, "job_trace.parquet"))
    ckpt = tempfile.mkdtemp(prefix="grow-ck-")
    before = jobs.append_live_trace(spark, root, out_dir=out, checkpoint=ckpt).count()
    history.where("row_id >= 300").write.mode("append").parquet(os.path.join(root, "job_trace.parquet"))
    after = jobs.append_live_trace(spark, root, out_dir=out, checkpoint=ckpt)
    assert after.count() == before + history.where("row_id >= 300").count()
    assert after.select("row_id").distinct().count() == after.count()


def test_a_merge_that_stopped_is_finished_without_loss(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="merge-")
    typed = trace_jobs.trace(spark, sf0001).withColumn("arrival_time", F.lit(None).cast("long"))
    storage.merge_live_trace(typed, root)
    newer = typed.where("row_id < 10").withColumns({"arrival_time": F.lit(5).cast("long"), "failed": F.lit(7).cast("long")})
    monkeypatch.setattr(storage, "finish_merge", lambda *_: None)  # stops when the new rows are only noted
    storage.merge_live_trace(newer, root)
    monkeypatch.undo()
    shutil.rmtree(os.path.join(root, "trace", "id_range=0"))  # and half-way through putting them in place
    storage.finish_merge(spark, root)
    got = storage.read_live_trace(spark, root)
    assert got.count() == typed.count() and got.where("failed = 7 and arrival_time = 5").count() == 10
