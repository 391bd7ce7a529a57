"""Monitoring of deployed predictions: error metrics, drift, shift, coverage.

All inputs are scored live rows (row_id, day, cluster, event, actual_*,
predicted_*, raw_*).  Metrics are additive sums per group (rows, squared and
absolute errors, moments), so they aggregate map-side and, on a stream, can
be maintained per day and combined over any window of days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rightsize.operators.clean import hash_unit
from rightsize.operators import density as dens
from rightsize.operators.joins import join_small

TARGET_NAMES = ("cpu", "memory")


def long_by_target(scored: DataFrame, keep: list[str], predicted: str = "raw", every: bool = False) -> DataFrame:
    """One row per scored row and target: keep..., target, actual, predicted.

    ``predicted`` picks the unclamped (``raw``) or clamped (``predicted``)
    prediction.  Rows without an actual value are left out unless ``every``.
    """
    parts = []
    for t in TARGET_NAMES:
        parts.append(scored.select(
            *keep, F.lit(t).alias("target"),
            F.col(f"actual_{t}").alias("actual"),
            F.col(f"{predicted}_{t}").alias("predicted"),
        ))
    both = parts[0].unionByName(parts[1])
    return both if every else both.where(F.col("actual").isNotNull())


def error_aggs() -> list[Column]:
    err = F.col("actual") - F.col("predicted")
    return [
        F.count("actual").alias("rows"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.var_pop("actual").alias("var_actual"),
        (F.min("actual") < F.max("actual")).alias("varies"),
    ]


def r2_expr() -> Column:
    sst = F.col("var_actual") * F.col("rows")
    return F.when(F.col("varies"), F.lit(1.0) - F.try_divide(F.col("sse"), sst))


def regression_metrics(scored: DataFrame, predicted: str = "raw") -> DataFrame:
    g = long_by_target(scored, [], predicted, every=True).groupBy("target").agg(*error_aggs())
    return g.select(
        "target", "rows",
        F.sqrt(F.try_divide(F.col("sse"), F.col("rows"))).alias("rmse"),
        F.try_divide(F.col("sae"), F.col("rows")).alias("mae"),
        r2_expr().alias("r2"),
    )


def deployment_tier(metrics: DataFrame) -> DataFrame:
    r2 = F.col("r2")
    tier = (
        F.when(r2.isNull(), F.lit(None).cast("string"))
        .when(r2 < 0.50, F.lit("hint"))
        .when(r2 < 0.75, F.lit("soft_bounds"))
        .when(r2 < 0.90, F.lit("quota"))
        .otherwise(F.lit("hard_cap"))
    )
    return metrics.select("target", "r2", tier.alias("tier"))


def residual_analysis(scored: DataFrame) -> DataFrame:
    long_form = long_by_target(scored, ["row_id"], "raw").withColumn(
        "residual", F.col("actual") - F.col("predicted")
    )
    stats = long_form.groupBy("target").agg(
        F.avg("residual").alias("mean_residual"),
        F.stddev_pop("residual").alias("sd_residual"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
    )
    # One statistics row per target: a proven-tiny side to broadcast.
    return long_form.join(F.broadcast(stats), "target").select(
        "row_id", "target", "actual", "predicted", "residual",
        "mean_residual", "sd_residual", "min_residual", "max_residual",
    )


def residual_histogram(residuals: DataFrame, bins: int = 80) -> DataFrame:
    h = dens.histogram(residuals, ["target"], "residual", bins)
    moments = residuals.groupBy("target").agg(
        F.avg("residual").alias("mu"), F.stddev_pop("residual").alias("sigma")
    )
    centre = (F.col("lower") + F.col("upper")) / 2
    z = (centre - F.col("mu")) / F.col("sigma")
    normal = F.when(
        F.col("sigma") > 0,
        F.exp(F.lit(-0.5) * z * z) / (F.col("sigma") * F.lit(math.sqrt(2 * math.pi))),
    )
    return h.join(F.broadcast(moments), "target").select(
        "target", "bin", "lower", "upper", "rows", "density", normal.alias("normal_density")
    )


def misallocation_cost(scored: DataFrame, cores: float = 96.0, price_per_vcpu_hour: float = 0.048) -> DataFrame:
    s = scored.where(F.col("actual_cpu").isNotNull())
    diff = F.col("predicted_cpu") - F.col("actual_cpu")
    g = s.agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(diff > 0).alias("over_jobs"),
        F.count_if(diff < 0).alias("under_jobs"),
        F.sum(F.when(diff > 0, diff).otherwise(F.lit(0.0))).alias("over"),
        F.sum(F.when(diff < 0, -diff).otherwise(F.lit(0.0))).alias("under"),
        F.avg(diff * diff).alias("mse"),
    )
    rmse_vcpus = F.lit(cores) * F.sqrt(F.col("mse")) * F.col("jobs")
    return g.select(
        "jobs", "over_jobs", "under_jobs",
        (F.lit(cores) * F.coalesce(F.col("over"), F.lit(0.0))).alias("over_vcpus"),
        (F.lit(cores) * F.coalesce(F.col("under"), F.lit(0.0))).alias("under_vcpus"),
        rmse_vcpus.alias("rmse_vcpus"),
        (rmse_vcpus / F.lit(cores)).alias("servers"),
        (rmse_vcpus * F.lit(price_per_vcpu_hour)).alias("hourly_cost"),
        (rmse_vcpus * F.lit(price_per_vcpu_hour) * 24).alias("daily_cost"),
    )


def daily_error_sums(scored: DataFrame) -> DataFrame:
    """Per day and target: rows with an actual and the squared-error sum of
    the clamped prediction; every day present appears for both targets."""
    parts = []
    for t in TARGET_NAMES:
        err = F.col(f"actual_{t}") - F.col(f"predicted_{t}")
        has = F.col(f"actual_{t}").isNotNull()
        parts.append(scored.where(F.col("day").isNotNull()).groupBy("day").agg(
            F.count_if(has).alias("rows"),
            F.sum(F.when(has, err * err)).alias("sse"),
        ).withColumn("target", F.lit(t)))
    return parts[0].unionByName(parts[1])


def rolling_drift(daily: DataFrame, baselines: dict[str, float], window_days: int = 7,
                  threshold: float = 1.2) -> DataFrame:
    """Seven-day rolling RMSE per target and day, and the drift alert.

    The window runs over the per-day sums (one row per day and target), so it
    sorts days, never rows.
    """
    w = Window.partitionBy("target").orderBy("day").rangeBetween(-(window_days - 1), 0)
    rolled = daily.select(
        "day", "target",
        F.sum("rows").over(w).alias("rows_7d"),
        F.sum("sse").over(w).alias("sse_7d"),
    )
    base = F.create_map(*[x for t, v in baselines.items() for x in (F.lit(t), F.lit(float(v)))])
    rmse = F.when(F.col("rows_7d") > 0, F.sqrt(F.col("sse_7d") / F.col("rows_7d")))
    return rolled.select(
        F.col("day").cast("long").alias("day"), "target",
        F.col("rows_7d").cast("long").alias("rows_7d"),
        rmse.alias("rmse_7d"),
        base[F.col("target")].alias("baseline_rmse"),
    ).withColumn(
        "drift_alert", F.coalesce(F.col("rmse_7d") > F.lit(threshold) * F.col("baseline_rmse"), F.lit(False))
    )


def periodic_r2(scored: DataFrame, period_days: int = 30) -> DataFrame:
    period = (F.floor(F.col("day") / period_days) * period_days).cast("long")
    long_form = long_by_target(
        scored.where(F.col("day").isNotNull()).withColumn("period_start_day", period),
        ["period_start_day"], "predicted", every=True,
    )
    g = long_form.groupBy("period_start_day", "target").agg(*error_aggs())
    return g.select("period_start_day", "target", "rows", r2_expr().alias("r2"))


def unseen_categories(live: DataFrame, events: list[str], clusters: list[str]) -> DataFrame:
    """Live event and cluster values missing from a vocabulary (a fixed-size
    list, so the test is an ``isin`` in the scan, not a join)."""
    ev = live.where(F.col("event").isNotNull() & ~F.col("event").isin(events)).groupBy(
        F.col("event").alias("value")
    ).agg(F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day")).select(
        F.lit("event").alias("source"), "value", "rows", "first_day",
        F.lit("encode_as_zeros").alias("action"),
    )
    ctext = F.col("cluster").cast("string")
    cl = live.where(F.col("cluster").isNotNull() & ~ctext.isin(clusters)).groupBy(
        ctext.alias("value")
    ).agg(F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day")).select(
        F.lit("cluster").alias("source"), "value", "rows", "first_day", F.lit("retrain").alias("action"),
    )
    return ev.unionByName(cl)


def cluster_request_drift(history: DataFrame, live: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Daily mean CPU request per cluster in live data against the history's
    per-cluster mean (a table with one row per cluster, size-checked before
    it is broadcast); an unseen cluster has no baseline and no alert."""
    base = history.where(F.col("cluster").isNotNull() & F.col("resource_request_cpus").isNotNull()).groupBy(
        "cluster").agg(F.avg("resource_request_cpus").alias("baseline_mean"))
    daily = live.where(
        F.col("cluster").isNotNull() & F.col("day").isNotNull() & F.col("resource_request_cpus").isNotNull()
    ).groupBy("cluster", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("resource_request_cpus").alias("live_mean"))
    joined = join_small(daily, base, "cluster", "left")
    ratio = F.try_divide(F.col("live_mean"), F.when(F.col("baseline_mean") != 0, F.col("baseline_mean")))
    return joined.select(
        "cluster", "day", "rows", "live_mean", "baseline_mean",
        ((ratio - 1) * 100).alias("delta_pct"),
        (F.abs(ratio - 1) * 100 > F.lit(threshold_pct)).alias("drift_alert"),
    )


def ab_comparison(scored_with_usage: DataFrame, share: float = 0.1, seed: int = 42) -> DataFrame:
    s = scored_with_usage.where(F.col("actual_cpu").isNotNull())
    arm = F.when(hash_unit(F.col("row_id"), "ab", seed) < F.lit(share), F.lit("model")).otherwise(F.lit("control"))
    s = s.withColumn("arm", arm)
    allocated = F.when(F.col("arm") == "model", F.col("predicted_cpu")).otherwise(F.col("actual_cpu"))
    util = F.when(F.col("avg_usage_cpus").isNotNull() & (allocated > 0), F.col("avg_usage_cpus") / allocated)
    return s.groupBy("arm").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.coalesce((F.col("event") == "EVICT").cast("double"), F.lit(0.0))).alias("eviction_rate"),
        F.avg(util).alias("cpu_utilisation"),
    )


# ------------------------------------------------------------- two-sample KS

KS_BUCKETS = 64


def ks_p_value(lam: Column, terms: int = 25) -> Column:
    """Asymptotic Kolmogorov survival function Q(lambda), in [0, 1].

    Uses the alternating series for lambda >= 1.18 and the equivalent theta
    series (which converges fast for small lambda) below it.
    """
    series = F.lit(0.0)
    for k in range(1, terms + 1):
        sign = 1.0 if k % 2 == 1 else -1.0
        series = series + F.lit(sign) * F.exp(F.lit(-2.0 * k * k) * lam * lam)
    large = F.lit(2.0) * series
    theta = F.lit(0.0)
    for k in range(1, terms + 1):
        theta = theta + F.exp(F.lit(-((2 * k - 1) ** 2) * math.pi ** 2 / 8.0) / (lam * lam))
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * theta
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.18, small).otherwise(large)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def two_sample_ks(base: DataFrame, live: DataFrame, value: str, alpha: float = 0.05) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test of ``value`` in two frames.

    Equal values are counted first.  Distinct values are then cut into value
    ranges by approximate quantiles (a bounded list of cut points), cumulative
    counts are taken within each range by a window partitioned by range, and
    each range's offset comes from a tiny per-range total table - so no step
    sorts all values in one task.
    """
    counts = (
        base.select(F.col(value).alias("v"), F.lit(1).alias("b"), F.lit(0).alias("l"))
        .unionByName(live.select(F.col(value).alias("v"), F.lit(0).alias("b"), F.lit(1).alias("l")))
        .where(F.col("v").isNotNull())
        .groupBy("v").agg(F.sum("b").alias("cb"), F.sum("l").alias("cl"))
    )
    cuts_row = counts.agg(
        F.percentile_approx("v", [i / KS_BUCKETS for i in range(1, KS_BUCKETS)], 10_000).alias("c")
    ).first()
    cuts = sorted(set(x for x in (cuts_row["c"] or []) if x is not None))
    bucket = F.lit(0)
    for i, c in enumerate(cuts):
        bucket = F.when(F.col("v") > F.lit(c), F.lit(i + 1)).otherwise(bucket)
    tagged = counts.withColumn("bucket", bucket.cast("int"))
    totals = tagged.groupBy("bucket").agg(F.sum("cb").alias("tb"), F.sum("cl").alias("tl"))
    ow = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("tb").over(ow), F.lit(0)).alias("ob"),
        F.coalesce(F.sum("tl").over(ow), F.lit(0)).alias("ol"),
    )
    n = counts.agg(F.sum("cb").alias("n_base"), F.sum("cl").alias("n_live"))
    iw = Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = tagged.join(F.broadcast(offsets), "bucket").select(
        (F.col("ob") + F.sum("cb").over(iw)).alias("cum_b"),
        (F.col("ol") + F.sum("cl").over(iw)).alias("cum_l"),
    )
    gap = cum.crossJoin(F.broadcast(n)).select(
        F.abs(F.try_divide(F.col("cum_b"), F.col("n_base")) - F.try_divide(F.col("cum_l"), F.col("n_live"))).alias("gap")
    ).agg(F.max("gap").alias("ks_stat"))
    res = n.crossJoin(gap).select(
        F.col("n_base").cast("long").alias("n_base"),
        F.col("n_live").cast("long").alias("n_live"),
        F.coalesce(F.col("ks_stat"), F.lit(0.0)).alias("ks_stat"),
    )
    lam = F.col("ks_stat") * F.sqrt(
        F.col("n_base").cast("double") * F.col("n_live") / (F.col("n_base") + F.col("n_live"))
    )
    p = ks_p_value(lam)
    return res.select("n_base", "n_live", "ks_stat", p.alias("p_value"), (p < F.lit(alpha)).alias("alert"))
