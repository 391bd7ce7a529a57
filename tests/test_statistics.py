"""Aggregates and estimates checked against NumPy brute force on small rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rightsize.operators import analysis, density, features, monitoring
from rightsize.operators.clean import sample_exact, split_column


def test_median_and_percentile_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = df.agg(F.percentile("x", 0.5).alias("m"), F.percentile("x", 0.99).alias("p")).first()
    assert r["m"] == 2.5
    assert r["p"] == pytest.approx(9.79)


def test_scaler_population_sd_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "a double, b double")
    s = features.fit_scaler(df, ["a", "b"])
    assert s.scales[0] == pytest.approx(3.535534, rel=1e-6)
    out = s.apply(df, [])
    assert [r["b"] for r in out.collect()] == [0.0] * 4
    assert np.mean([r["a"] for r in out.collect()]) == pytest.approx(0.0, abs=1e-12)


def test_clip_keeps_nulls(spark):
    df = spark.createDataFrame([(-0.1,), (0.9,), (None,)], "x double")
    got = [r[0] for r in df.select(features.clip_target(F.col("x"), 0.5)).collect()]
    assert got == [0.0, 0.5, None]


def _kde_numpy(v, xs):
    v = np.asarray(v, float)
    h = v.std(ddof=1) * len(v) ** -0.2
    return [float(np.sum(np.exp(-0.5 * ((x - v) / h) ** 2)) / (len(v) * h * math.sqrt(2 * math.pi))) for x in xs]


def test_kde_matches_brute_force(spark):
    # Repeated values on purpose: equal values are counted once with a weight.
    rows = [(g, float(v)) for g, vals in ((1, [1, 2, 2, 3, 7]), (2, [0.5, 0.5, 0.75])) for v in vals]
    rows += [(3, 4.0), (3, 4.0)]  # one distinct value: omitted
    df = spark.createDataFrame(rows, "g int, v double")
    out = density.kde(df, ["g"], "v", points=11, widen=0.5).orderBy("g", "point").collect()
    assert {r["g"] for r in out} == {1, 2}
    for g, vals in ((1, [1, 2, 2, 3, 7]), (2, [0.5, 0.5, 0.75])):
        lo, hi = min(vals), max(vals)
        r = hi - lo
        xs = np.linspace(lo - r / 2, hi + r / 2, 11)
        want = _kde_numpy(vals, xs)
        got = [(row["x"], row["density"]) for row in out if row["g"] == g]
        assert [x for x, _ in got] == pytest.approx(list(xs))
        assert [d for _, d in got] == pytest.approx(want, rel=1e-9)


def test_histogram_matches_numpy(spark):
    vals = [0.0, 0.1, 0.25, 0.25, 0.5, 0.99, 1.0]
    df = spark.createDataFrame([(1, v) for v in vals] + [(2, 3.0), (2, 3.0)], "g int, v double")
    out = density.histogram(df, ["g"], "v", 4).orderBy("g", "bin").collect()
    counts, edges = np.histogram(vals, bins=4)
    assert [r["rows"] for r in out if r["g"] == 1] == list(counts)
    assert [r["lower"] for r in out if r["g"] == 1] == pytest.approx(list(edges[:-1]))
    g2 = [r for r in out if r["g"] == 2]
    assert g2[0]["rows"] == 2 and g2[0]["density"] is None and sum(r["rows"] for r in g2) == 2


def _ks_numpy(a, b):
    a, b = np.sort(a), np.sort(b)
    allv = np.concatenate([a, b])
    d = np.max(np.abs(np.searchsorted(a, allv, side="right") / len(a) - np.searchsorted(b, allv, side="right") / len(b)))
    lam = d * math.sqrt(len(a) * len(b) / (len(a) + len(b)))
    p = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 200))
    return d, min(max(p, 0.0), 1.0), lam


def test_two_sample_ks_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    a = np.round(rng.normal(0.3, 0.1, 400), 3)
    b = np.round(rng.normal(0.33, 0.1, 300), 3)
    base = spark.createDataFrame([(float(x),) for x in a], "v double")
    live = spark.createDataFrame([(float(x),) for x in b] + [(None,)], "v double")
    r = monitoring.two_sample_ks(base, live, "v").first()
    d, p, lam = _ks_numpy(a, b)
    assert (r["n_base"], r["n_live"]) == (400, 300)
    assert r["ks_stat"] == pytest.approx(d)
    if lam >= 1.18:
        assert r["p_value"] == pytest.approx(p, rel=1e-9)
    assert 0.0 <= r["p_value"] <= 1.0 and r["alert"] == (r["p_value"] < 0.05)


def test_ks_p_value_small_lambda_continuous(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 0.5, 1.0, 1.17, 1.19, 2.0)], "l double")
    got = [r[0] for r in df.select(monitoring.ks_p_value(F.col("l"))).collect()]
    # The alternating series converges for these lambdas with enough terms.
    want = [min(1.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 400)))
            for x in (0.5, 1.0, 1.17, 1.19, 2.0)]
    assert got[0] == 1.0
    assert got[1:] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 6.3, 5.0)], "a double, b double, c double")
    out = {(r["col_a"], r["col_b"]): r["r"] for r in analysis.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("c", "c")] is None and out[("c", "a")] is None and out[("a", "a")] == 1.0
    assert out[("b", "a")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 6.3])[0, 1])


def test_peak_vs_offpeak_skips_absent_hours(spark):
    hourly = spark.createDataFrame(
        [(h, float(h), h in range(9, 18)) for h in range(24) if h != 3 and h != 12],
        "hour_of_day int, mean_cpu_usage double, is_peak boolean")
    r = analysis.peak_vs_offpeak(hourly).first()
    peak = [h for h in range(9, 18) if h != 12]
    off = [h for h in range(24) if h not in range(9, 18) and h != 3]
    assert r["peak_mean"] == pytest.approx(np.mean(peak))
    assert r["offpeak_mean"] == pytest.approx(np.mean(off))


def test_sample_exact_properties(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "row_id").repartition(7)
    a = {r[0] for r in sample_exact(df, 100, 42).collect()}
    b = {r[0] for r in sample_exact(df.repartition(3), 100, 42).collect()}
    c = {r[0] for r in sample_exact(df, 100, 43).collect()}
    assert len(a) == 100 and a == b and a != c
    assert len(sample_exact(df, 5000, 42).collect()) == 1000


def test_split_is_stable_and_near_share(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "row_id")
    s1 = df.select("row_id", split_column(F.col("row_id")).alias("s"))
    share = s1.where(F.col("s") == "test").count() / 20000
    assert abs(share - 0.2) < 0.01
    s2 = df.repartition(5).select("row_id", split_column(F.col("row_id")).alias("s2"))
    assert s1.join(s2, "row_id").where(F.col("s") != F.col("s2")).count() == 0


def test_distributed_quantiles_match_numpy(spark):
    from rightsize.operators.quantiles import global_quantiles, group_quantiles

    rng = np.random.default_rng(1)
    rows = []
    groups = {
        0: [1.41],
        1: list(np.round(rng.lognormal(0, 1, 7), 2)),
        # A hot repeated value plus spread: exercises the bracket path below.
        2: list(np.concatenate([np.full(2000, 0.5), rng.normal(1, 0.3, 3000)])),
    }
    for g, vals in groups.items():
        rows += [(g, float(x)) for x in vals]
    rows.append((3, None))
    df = spark.createDataFrame(rows, "g int, x double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.97, 0.99, 1.0]
    # A small sketch makes the 5,000-row group take the bracket path.
    out = {r["g"]: r for r in group_quantiles(df, ["g"], "x", probs, accuracy=100).collect()}
    assert set(out) == {0, 1, 2}
    for g, vals in groups.items():
        got = [out[g][f"q{i}"] for i in range(len(probs))]
        assert got == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12)
    allv = [x for _, x in rows if x is not None]
    q = global_quantiles(df, {"m": ("x", 0.5), "p": ("x", 0.99)}, accuracy=100)
    assert [q["m"], q["p"]] == pytest.approx(list(np.quantile(allv, [0.5, 0.99])), rel=1e-12)


def _kde_grid(vals, points, widen=0.5):
    lo, hi = min(vals), max(vals)
    r = hi - lo
    xs = np.linspace(lo - widen * r, hi + widen * r, points)
    return xs, _kde_numpy(vals, xs)


def test_density_by_group_brute_force(spark, sf0001):
    from rightsize.plans import exploration
    from rightsize.plans.common import trace

    rows = trace(spark, sf0001).select("collection_type", "resource_request_cpus", "resource_request_memory").collect()
    got = exploration.density_by_group(spark, sf0001).collect()
    for ct in {r[0] for r in rows if r[0] is not None}:
        for t, i in (("cpu", 1), ("memory", 2)):
            vals = [r[i] for r in rows if r[0] == ct and r[i] is not None]
            cap = float(np.quantile(vals, 0.97))
            capped = [min(v, cap) for v in vals]
            mine = sorted((r["point"], r["x"], r["density"]) for r in got if r["collection_type"] == ct and r["target"] == t)
            if len(set(capped)) < 2:
                assert not mine
                continue
            xs, dens = _kde_grid(capped, 1000)
            assert [m[1] for m in mine] == pytest.approx(list(xs), rel=1e-9, abs=1e-12)
            assert [m[2] for m in mine] == pytest.approx(dens, rel=1e-7)


def test_failure_signature_brute_force(spark, sf0001):
    from rightsize.plans import exploration
    from rightsize.plans.common import trace

    rows = [r for r in trace(spark, sf0001).select("failed", "resource_request_cpus", "resource_request_memory").collect()
            if r[1] is not None and r[2] is not None]
    got = exploration.failure_signature(spark, sf0001).collect()
    for t, i in (("cpu", 1), ("memory", 2)):
        cap = float(np.quantile([r[i] for r in rows], 0.98))
        for f in (0, 1):
            capped = [min(r[i], cap) for r in rows if r[0] == f]
            mine = sorted((r["point"], r["density"], r["median"], r["rows"]) for r in got
                          if r["failed"] == f and r["target"] == t)
            _, dens = _kde_grid(capped, 1000)
            assert mine[0][2] == pytest.approx(float(np.median(capped))) and mine[0][3] == len(capped)
            assert [m[1] for m in mine] == pytest.approx(dens, rel=1e-7)


def test_approx_quantiles_rank_error(spark, sf001):
    from rightsize.plans import exploration
    from rightsize.plans.common import trace

    rows = trace(spark, sf001).select("cluster", "resource_request_cpus", "resource_request_memory").collect()
    for r in exploration.approx_request_quantiles(spark, sf001).collect():
        i = 1 if r["target"] == "cpu" else 2
        vals = np.sort([x[i] for x in rows if x[0] == r["cluster"] and x[i] is not None])
        n = len(vals)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in set(vals.tolist())
            lo = np.searchsorted(vals, got, side="left")
            hi = np.searchsorted(vals, got, side="right")
            # Some copy of the value sits within 1% of n of the exact rank.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distribution_shift_on_tables(spark, sf001):
    from rightsize.plans import monitoring_jobs
    from rightsize.plans.common import live_jobs, trace

    base = [r[0] for r in trace(spark, sf001).select("resource_request_cpus").collect() if r[0] is not None]
    live = [r[0] for r in live_jobs(spark, sf001).select("resource_request_cpus").collect() if r[0] is not None]
    r = monitoring_jobs.distribution_shift(spark, sf001).first()
    d, _, _ = _ks_numpy(np.array(base), np.array(live))
    assert (r["n_base"], r["n_live"]) == (len(base), len(live))
    assert r["ks_stat"] == pytest.approx(d)


def test_ab_comparison_formulas(spark, sf001):
    from rightsize.operators.clean import hash_unit
    from rightsize.plans import monitoring_jobs
    from rightsize.plans.common import deployed_predictor, deployed_state, live_jobs
    from rightsize.plans.scoring_jobs import live_scored

    _, st = deployed_state(spark, sf001)
    scored = live_scored(live_jobs(spark, sf001), st, deployed_predictor(spark, sf001), keep=("avg_usage_cpus",))
    rows = scored.where(F.col("actual_cpu").isNotNull()).withColumn(
        "u", hash_unit(F.col("row_id"), "ab", 42)).collect()
    got = {r["arm"]: r for r in monitoring_jobs.ab_comparison(spark, sf001).collect()}
    for arm in ("model", "control"):
        mine = [r for r in rows if (r["u"] < 0.1) == (arm == "model")]
        alloc = [(r["predicted_cpu"] if arm == "model" else r["actual_cpu"]) for r in mine]
        util = [r["avg_usage_cpus"] / a for r, a in zip(mine, alloc) if r["avg_usage_cpus"] is not None and a > 0]
        assert got[arm]["rows"] == len(mine)
        assert got[arm]["eviction_rate"] == pytest.approx(np.mean([r["event"] == "EVICT" for r in mine]))
        assert got[arm]["cpu_utilisation"] == pytest.approx(np.mean(util))


def test_importance_ranking_rules(spark):
    from rightsize.operators.ranking import importance_shares, top_features

    # Made-up importances with a tie, for the test.
    imp = spark.createDataFrame(
        [(f"f{i:02d}", i, v, 1.0 - v) for i, v in enumerate([0.4, 0.2, 0.2] + [0.2 / 12] * 12)],
        "feature string, position int, cpu_importance double, memory_importance double")
    top = top_features(imp, 3).orderBy("rank").collect()
    assert [r["feature"] for r in top] == ["f00", "f01", "f02"]
    shares = importance_shares(imp, "cpu_importance", 10).orderBy("rank").collect()
    assert [r["feature"] for r in shares[:3]] == ["f00", "f02", "f01"]  # ties by name descending
    assert shares[-1]["feature"] == "other" and shares[-1]["rank"] == 11
    assert shares[-1]["importance"] == pytest.approx(5 * 0.2 / 12)
    assert shares[0]["pct"] == "40.0%" and shares[0]["tier"] == "high"
    assert shares[1]["tier"] == "medium" and shares[5]["tier"] == "low"


def test_scaler_skips_nulls_per_column(spark):
    df = spark.createDataFrame([(1, None, 2.0, None), (2, 4.0, 2.0, None), (6, 8.0, None, None)], "a int, b double, c double, d double")
    s = features.fit_scaler(df, ["a", "b", "c", "d"])
    assert s.means == [3.0, 6.0, 2.0, 0.0]
    assert np.allclose(s.scales, [np.std([1, 2, 6]), 2.0, 1.0, 1.0])
    assert s.constant == [False, False, True, True]
    assert features.fit_scaler(df.limit(0), ["a", "b"]).constant == [True, True]
