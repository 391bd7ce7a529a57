"""Retraining: the new layout, the test week, and who gets promoted."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rightsize.plans import retraining, scoring_jobs
from rightsize.plans.training_jobs import Bundle
from rightsize.sources.tables import job_dir, location_key
from rightsize.streaming.jobs import append_live_trace


@pytest.fixture(scope="module")
def decided(spark, sf001):
    return {r.target: r for r in retraining.retrain_and_promote(spark, sf001).collect()}


@pytest.fixture(scope="module")
def folder(spark, sf001, decided):
    return glob.glob(os.path.join(job_dir(spark, "retraining", location_key(spark, sf001)), "*"))[0]


def test_decisions_recompute_from_the_kept_predictions(spark, sf001, decided, folder):
    kept = spark.read.parquet(os.path.join(folder, "latest_week")).toPandas()
    live = scoring_jobs.scored_live(spark, sf001).where(F.col("day") > decided["cpu"].last_day - 7)
    assert sorted(kept.row_id) == sorted(r.row_id for r in live.select("row_id").collect())
    for t, row in decided.items():
        rows = kept[kept[f"actual_{t}"].notna()]
        errors = [np.sqrt(((rows[f"{side}_{t}"] - rows[f"actual_{t}"]) ** 2).mean()) for side in ("deployed", "challenger")]
        assert (row.test_rows, row.deployed_rmse, row.challenger_rmse) == (len(rows), *map(pytest.approx, errors))
        assert row.promoted == (errors[1] < errors[0])
    assert set(decided) == {"cpu", "memory"}


def test_challengers_know_the_events_and_clusters_of_their_rows(spark, sf001, decided, folder):
    bundle = Bundle.load(spark, os.path.join(folder, "bundle"))
    seen = append_live_trace(spark, sf001).where(F.floor(F.col("time") / 86_400_000_000) <= decided["cpu"].last_day - 7)
    for name, known in (("event", bundle.state.events), ("cluster", bundle.state.clusters)):
        assert known == sorted(r[0] for r in seen.select(name).distinct().collect() if r[0] is not None)
    assert set(bundle.state.event_columns + bundle.state.cluster_columns) <= set(bundle.scaler.columns)
    assert len(bundle.scaler.columns) > 42
    used = {r.target: r for r in spark.read.parquet(os.path.join(folder, "models_in_use")).collect()}
    for t, row in decided.items():
        assert used[t].model == (f"{t}_{bundle.best[t]}" if row.promoted else "deployed")


def test_a_worse_challenger_is_not_promoted(spark):
    rows = [(1, 0.2, None, 0.2, 0.1, 0.9, 0.1), (2, 0.4, None, 0.5, 0.1, 0.9, 0.1), (3, None, None, 0.5, 0.1, 0.9, 0.1)]
    columns = ", ".join(f"{side}_{t} double" for side in ("actual", "deployed", "challenger") for t in ("cpu", "memory"))
    got = {r.target: r for r in retraining.decisions(spark.createDataFrame(rows, f"row_id long, {columns}"), 44).collect()}
    assert got["cpu"].test_rows == 2 and not got["cpu"].promoted
    assert got["cpu"].deployed_rmse == pytest.approx(np.sqrt(0.005)) and got["cpu"].deployed_rmse < got["cpu"].challenger_rmse
    assert (got["memory"].test_rows, got["memory"].deployed_rmse, got["memory"].promoted) == (0, None, False)


def test_the_merged_trace_is_read_from_where_it_is(folder):
    assert os.path.isdir(os.path.join(folder, "features")) and not os.path.exists(os.path.join(folder, "typed_trace"))
