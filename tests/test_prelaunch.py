"""Models of what is known before a job starts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from rightsize.plans import prelaunch
from rightsize.plans.training_jobs import training_data


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return prelaunch.train_prelaunch_models(spark, sf001).toPandas().set_index(["target", "feature_set"])


def test_metrics_recompute_from_the_kept_predictions(spark, sf001, trained):
    data = training_data(spark, sf001)
    kept = spark.read.parquet(os.path.join(data.root, "prelaunch", "test_predictions")).toPandas()
    assert len(trained) == 4 and trained.train_rows.nunique() == trained.test_rows.nunique() == 1
    assert (trained.train_rows + trained.test_rows == data.table.count()).all()
    means = data.table.where("split = 'train'").agg(F.avg("resource_request_cpus"), F.avg("resource_request_memory")).first()
    for key, rows in kept.groupby(["target", "feature_set"]):
        want, error = trained.loc[key], rows.actual - rows.predicted
        assert rows.row_id.is_unique and len(rows) == want.test_rows
        assert want.rmse == pytest.approx(np.sqrt((error**2).mean())) and want.mae == pytest.approx(error.abs().mean())
        assert want.r2 == pytest.approx(1 - (error**2).sum() / ((rows.actual - rows.actual.mean()) ** 2).sum())
        assert want.rmse < np.sqrt(((rows.actual - means[key[0] != "cpu"]) ** 2).mean())
