"""Linear solvers against closed forms; tree models and the bundle by their laws."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from rightsize.plans import training_jobs
from rightsize.plans.common import trace
from rightsize.sources.schema import FEATURE_COLUMNS


def _frame(spark, n=500, p=4, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    x[:, 3] = 2.0  # a constant column
    y = 0.5 + x[:, 0] * 1.5 - x[:, 1] * 0.25 + rng.normal(scale=0.1, size=n)
    y2 = x[:, 2] * 0.3 + rng.normal(scale=0.05, size=n)
    rows = [(i % 5 + 1, *map(float, x[i]), float(y[i]), float(y2[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "fold int, a double, b double, c double, d double, y double, z double")
    return df.repartition(4), x, np.column_stack([y, y2])


@pytest.fixture(scope="module")
def bundle(spark, sf001):
    return training_jobs.trained_bundle(spark, sf001)


def test_training_laws(spark, sf001, bundle):
    metrics = training_jobs.train_resource_models(spark, sf001).collect()
    td = training_jobs.training_data(spark, sf001)
    assert len(metrics) == 6
    n = td.table.count()
    for m in metrics:
        assert m["train_rows"] + m["test_rows"] == n
        if m["model"] != "ridge":
            assert m["r2"] > 0
    for t in ("cpu", "memory"):
        assert sum(1 for m in metrics if m["target"] == t and m["is_best"]) == 1
        best = [m for m in metrics if m["target"] == t and m["is_best"]][0]
        assert best["rmse"] == min(m["rmse"] for m in metrics if m["target"] == t)
    # Metrics recompute exactly from the saved test predictions.
    preds = spark.read.parquet(os.path.join(td.root, "test_predictions"))
    again = training_jobs.evaluate(preds, metrics[0]["train_rows"], metrics[0]["test_rows"])
    for a, b in zip(sorted(again, key=lambda m: (m["target"], m["model"])),
                    sorted([m.asDict() for m in metrics], key=lambda m: (m["target"], m["model"]))):
        assert a["rmse"] == pytest.approx(b["rmse"], rel=1e-12)


def test_leaderboard_comes_from_the_saved_bundle(spark, sf001, bundle, monkeypatch):
    def refuse(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(training_jobs, "train_bundle", refuse)
    board = training_jobs.model_leaderboard(spark, sf001)
    assert board.columns == ["target", "model", "rmse", "mae", "r2", "is_best"]
    saved = {(m["target"], m["model"]): m["rmse"] for m in bundle.metrics}
    rows = board.collect()
    assert {(r.target, r.model): r.rmse for r in rows} == saved and len(rows) == 6
    assert sorted(r.target for r in rows if r.is_best) == ["cpu", "memory"]


def test_large_feature_tables_are_dealt_evenly(spark):
    parts = training_jobs._spread(spark.range(200_000).withColumnRenamed("id", "row_id"), 200_000).rdd.glom().map(len).collect()
    assert len(parts) == spark.sparkContext.defaultParallelism and max(parts) < 1.1 * min(parts)


def test_forest_predictions_in_training_range(spark, sf001, bundle):
    td = training_jobs.training_data(spark, sf001)
    lim = td.table.where(F.col("split") == "train").agg(
        F.min("resource_request_cpus"), F.max("resource_request_cpus")).first()
    p = training_jobs.fit_random_forest(spark, sf001)
    r = p.agg(F.min("predicted_cpu"), F.max("predicted_cpu")).first()
    assert r[0] >= lim[0] - 1e-12 and r[1] <= lim[1] + 1e-12


def test_importances_sum_to_one(spark, sf001, bundle):
    rows = training_jobs.feature_importances(spark, sf001).collect()
    assert len(rows) == len(FEATURE_COLUMNS)
    for col in ("cpu_importance", "memory_importance"):
        vals = [r[col] for r in rows]
        assert min(vals) >= 0 and sum(vals) == pytest.approx(1.0)


def test_bundle_roundtrip_scores_identically(spark, sf001, bundle):
    rows = training_jobs.model_bundle_roundtrip(spark, sf001).collect()
    hi = bundle.state
    assert rows
    for r in rows:
        assert r["cpu_before"] == r["cpu_after"] and r["memory_before"] == r["memory_after"]
        assert 0 <= r["cpu_before"] <= round(hi.cpu_clip_upper, 6) and 0 <= r["memory_before"] <= round(hi.mem_clip_upper, 6)


def test_cross_validation_covers_all_rows(spark, sf001, bundle):
    rows = training_jobs.cross_validate(spark, sf001).collect()
    n = training_jobs.training_data(spark, sf001).table.count()
    for t in ("cpu", "memory"):
        mine = [r for r in rows if r["target"] == t]
        assert sorted(r["fold"] for r in mine) == [1, 2, 3, 4, 5]
        assert sum(r["fold_rows"] for r in mine) == n
        assert mine[0]["mean_rmse"] == pytest.approx(np.mean([r["rmse"] for r in mine]))


def test_grid_search_picks_lowest(spark, sf001):
    rows = training_jobs.ridge_grid_search(spark, sf001).collect()
    for t in ("cpu", "memory"):
        mine = [r for r in rows if r["target"] == t]
        best = min(mine, key=lambda r: (r["cv_rmse"], r["alpha"]))
        assert [r["alpha"] for r in mine if r["chosen"]] == [best["alpha"]]


def test_learning_curve_sizes_are_exact(spark, sf001):
    rows = training_jobs.learning_curve(spark, sf001).collect()
    td = training_jobs.training_data(spark, sf001)
    counts = [r["count"] for r in td.table.groupBy("fold").count().collect()]
    total = sum(counts)
    for r in rows:
        want = np.mean([max(1, int(r["train_fraction"] * (total - c))) for c in counts])
        assert r["train_rows"] == pytest.approx(want)
        assert r["valid_sd"] >= 0 and r["train_rmse"] > 0
    assert len(rows) == 16


def _standardised(spark, tables):
    td = training_jobs.training_data(spark, tables)
    rows = td.table.orderBy("row_id").collect()
    x = np.array([[r[c] for c in FEATURE_COLUMNS] for r in rows], dtype=float)
    sd = x.std(axis=0)
    const = (x.max(axis=0) == x.min(axis=0))
    z = np.where(const, 0.0, (x - x.mean(axis=0)) / np.where(sd == 0, 1.0, sd))
    y = np.array([[r["resource_request_cpus"], r["resource_request_memory"]] for r in rows])
    return [r["row_id"] for r in rows], z, y


def test_fit_ridge_matches_closed_form(spark, sf0001):
    ids, z, y = _standardised(spark, sf0001)
    got = training_jobs.fit_ridge(spark, sf0001).collect()
    zc = z - z.mean(axis=0)
    for ti, t in enumerate(("cpu", "memory")):
        yc = y[:, ti] - y[:, ti].mean()
        w = np.linalg.solve(zc.T @ zc + np.eye(z.shape[1]), zc.T @ yc)
        mine = sorted((r["position"], r["weight"]) for r in got if r["target"] == t)
        assert mine[0][1] == pytest.approx(y[:, ti].mean() - z.mean(axis=0) @ w, abs=1e-9)
        assert [v for _, v in mine[1:]] == pytest.approx(list(w), abs=1e-9)


def test_fit_ols_lasso_fitted_values(spark, sf0001):
    ids, z, y = _standardised(spark, sf0001)
    got = {r["row_id"]: r for r in training_jobs.fit_ols_lasso(spark, sf0001).collect()}
    a = np.column_stack([np.ones(len(z)), z])
    n = len(z)
    for ti, t in enumerate(("cpu", "memory")):
        coef, *_ = np.linalg.lstsq(a, y[:, ti], rcond=None)
        want = a @ coef
        assert [got[i][f"ols_{t}"] for i in ids] == pytest.approx(list(want), abs=1e-7)
        fitted = np.array([got[i][f"lasso_{t}"] for i in ids])
        grad = z.T @ (y[:, ti] - fitted) / n
        assert np.max(np.abs(grad)) <= 1e-4 + 1e-7  # the penalty bounds every gradient
