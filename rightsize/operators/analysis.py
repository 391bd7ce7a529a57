"""Exploratory analysis of the typed trace: distributions, trends, profiles.

Every function takes a typed trace frame (see ``clean.typed_trace``) and
returns a small result frame.  Group statistics are computed with grouped
aggregates (map-side partial aggregation) and attached back to rows through
joins whose small side is size-checked before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsize.functions import calendar as cal
from rightsize.functions import labels
from rightsize.operators import density as dens
from rightsize.operators import quantiles
from rightsize.operators.joins import join_small, small_table
from rightsize.sources.schema import TARGET_CPU, TARGET_MEMORY


def global_quantiles(df: DataFrame, spec: dict[str, tuple[str, float]]) -> dict[str, float | None]:
    """Exact interpolated quantiles of whole columns, one aggregate job.

    ``spec`` maps an output name to (column, q); only the scalar results reach
    the Spark driver.
    """
    return quantiles.global_quantiles(df, spec)


# ------------------------------------------------------------------ clipping


def clip_to_percentile(df: DataFrame, q: float = 0.99) -> tuple[DataFrame, dict[str, float | None]]:
    """Clip both targets to [0, their q-th percentile]; returns the bounds."""
    b = global_quantiles(df, {"cpu": (TARGET_CPU, q), "memory": (TARGET_MEMORY, q)})
    out = df.select(
        "row_id",
        *[
            F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.lit(0.0)), F.lit(b[t]).cast("double"))).alias(c)
            for t, c in (("cpu", TARGET_CPU), ("memory", TARGET_MEMORY))
        ],
        F.lit(b["cpu"]).cast("double").alias("cpu_clip_upper"),
        F.lit(b["memory"]).cast("double").alias("mem_clip_upper"),
    )
    return out, b


def group_quantile(df: DataFrame, group: str, value: str, q: float, name: str) -> DataFrame:
    """Exact q-th percentile of ``value`` per non-null ``group``."""
    return quantiles.group_quantiles(df, [group], value, [q], [name]).drop("n")


def clip_by_group(df: DataFrame, band_q: float = 0.95, type_q: float = 0.97) -> DataFrame:
    """CPU capped at its priority band's quantile; both targets capped at their
    collection type's quantile; null when the group or value is null.

    All three kinds of cap come from one stacked quantile computation over
    (kind, group, target) keys.
    """
    with_band = df.withColumn("priority_band", labels.priority_band(F.col("priority")))
    stacked = with_band.select(F.explode(F.array(
        F.struct(F.lit("band").alias("kind"), F.col("priority_band").cast("long").alias("gid"),
                 F.lit("cpu").alias("target"), F.col(TARGET_CPU).alias("v")),
        F.struct(F.lit("type").alias("kind"), F.col("collection_type").alias("gid"),
                 F.lit("cpu").alias("target"), F.col(TARGET_CPU).alias("v")),
        F.struct(F.lit("type").alias("kind"), F.col("collection_type").alias("gid"),
                 F.lit("memory").alias("target"), F.col(TARGET_MEMORY).alias("v")),
    )).alias("x")).select("x.*")
    caps = small_table(quantiles.group_quantiles(stacked, ["kind", "gid", "target"], "v", [band_q, type_q], ["qb", "qt"]))
    band_cap = caps.where(F.col("kind") == "band").select(
        F.col("gid").cast("int").alias("priority_band"), F.col("qb").alias("cap_band"))
    type_caps = caps.where(F.col("kind") == "type").groupBy(F.col("gid").alias("collection_type")).agg(
        F.max(F.when(F.col("target") == "cpu", F.col("qt"))).alias("cap_type_cpu"),
        F.max(F.when(F.col("target") == "memory", F.col("qt"))).alias("cap_type_mem"),
    )
    # Five priority bands at most: a proven-small side, broadcast so a hot
    # band never meets in one task.
    joined = with_band.join(F.broadcast(band_cap), "priority_band", "left")
    joined = join_small(joined, type_caps, "collection_type", "left")
    return joined.select(
        "row_id", "priority_band", "collection_type",
        _null_safe_least(F.col(TARGET_CPU), F.col("cap_band")).alias("cpu_capped_by_band"),
        _null_safe_least(F.col(TARGET_CPU), F.col("cap_type_cpu")).alias("cpu_capped_by_type"),
        _null_safe_least(F.col(TARGET_MEMORY), F.col("cap_type_mem")).alias("memory_capped_by_type"),
    )


def _null_safe_least(value: Column, cap: Column) -> Column:
    # ``least`` skips nulls, so a null cap or value must be guarded to give null.
    return F.when(value.isNotNull() & cap.isNotNull(), F.least(value, cap))


def trim_above_quantile(df: DataFrame, q: float = 0.99) -> DataFrame:
    """Rows whose both targets are at or below their q-th percentile."""
    b = global_quantiles(df, {"cpu": (TARGET_CPU, q), "memory": (TARGET_MEMORY, q)})
    if b["cpu"] is None or b["memory"] is None:
        return df.where(F.lit(False))
    return df.where((F.col(TARGET_CPU) <= F.lit(b["cpu"])) & (F.col(TARGET_MEMORY) <= F.lit(b["memory"])))


# ------------------------------------------------------------- group profiles


def cpu_by_priority_band(df: DataFrame) -> DataFrame:
    band = labels.priority_band(F.col("priority"))
    return (
        df.where(F.col(TARGET_CPU).isNotNull())
        .withColumn("priority_band", band)
        .where(F.col("priority_band").isNotNull())
        .groupBy("priority_band")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(TARGET_CPU).alias("mean_cpu_request"))
        .select("priority_band", labels.band_label(F.col("priority_band")).alias("band_label"),
                "rows", "mean_cpu_request")
    )


def box_stats(values: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group."""
    v = values.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    q = quantiles.group_quantiles(v, [group], value, [0.25, 0.5, 0.75], ["q1", "median", "q3"]).withColumnRenamed(
        "n", "rows")
    lo_fence = F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    fenced = join_small(v, q.select(group, lo_fence.alias("lo_f"), hi_fence.alias("hi_f")), group)
    x = F.col(value)
    inside = (x >= F.col("lo_f")) & (x <= F.col("hi_f"))
    w = fenced.groupBy(group).agg(
        F.min(F.when(inside, x)).alias("whisker_low"),
        F.max(F.when(inside, x)).alias("whisker_high"),
    )
    # A value outside the fences is exactly a value outside the whiskers.
    outl = fenced.groupBy(group).agg(F.count_if(~inside).alias("outliers"))
    return q.join(w, group).join(outl, group).select(group, "rows", "q1", "median", "q3", "whisker_low", "whisker_high",
                                        F.col("outliers").cast("long").alias("outliers"))


def box_stats_by_band(df: DataFrame, q: float = 0.95) -> DataFrame:
    capped = clip_by_group(df, band_q=q)
    return box_stats(capped, "priority_band", "cpu_capped_by_band").withColumn(
        "priority_band", F.col("priority_band").cast("int")
    )


def with_duration(df: DataFrame, unit: str = "us") -> DataFrame:
    d = cal.duration_seconds(F.col("start_time"), F.col("end_time"), unit)
    return df.withColumn("job_duration_sec", d).withColumn(
        "log_duration", F.when(F.col("job_duration_sec") > 0, F.log1p("job_duration_sec"))
    )


def duration_by_class(df: DataFrame, unit: str = "us") -> DataFrame:
    d = with_duration(df, unit).where((F.col("job_duration_sec") > 0) & F.col("scheduling_class").isNotNull())
    med = quantiles.group_quantiles(d, ["scheduling_class"], "job_duration_sec", [0.5], ["median"])
    mean = d.groupBy("scheduling_class").agg(F.avg("job_duration_sec").alias("mean"))
    return med.join(mean, "scheduling_class").select(
        "scheduling_class",
        F.bround("median", 0).alias("median_sec"),
        F.bround("mean", 0).alias("mean_sec"),
        F.col("n").alias("rows"),
    )


def duration_density_by_class(df: DataFrame, points: int = 100, unit: str = "us") -> DataFrame:
    d = with_duration(df, unit).where(F.col("scheduling_class").isNotNull())
    k = dens.kde(d, ["scheduling_class"], "log_duration", points, widen=0.0, with_median=True)
    return k.select(
        "scheduling_class", "point", "x", "density", "median",
        F.col("vmin").alias("min_value"), F.col("vmax").alias("max_value"),
    )


def hourly_usage(df: DataFrame, unit: str = "us") -> DataFrame:
    v = df.where(F.col("avg_usage_cpus").isNotNull() & F.col("start_time").isNotNull())
    v = v.withColumn("hour_of_day", cal.hour_of_day(F.col("start_time"), unit))
    g = v.groupBy("hour_of_day").agg(
        F.avg("avg_usage_cpus").alias("mean_cpu_usage"),
        F.stddev_samp("avg_usage_cpus").alias("sd_cpu_usage"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.select(
        "hour_of_day", "mean_cpu_usage", "sd_cpu_usage", "rows",
        (F.col("mean_cpu_usage") - F.col("sd_cpu_usage") / 4).alias("band_low"),
        (F.col("mean_cpu_usage") + F.col("sd_cpu_usage") / 4).alias("band_high"),
        F.col("hour_of_day").between(cal.PEAK_FIRST_HOUR, cal.PEAK_LAST_HOUR).alias("is_peak"),
    )


def peak_vs_offpeak(hourly: DataFrame) -> DataFrame:
    """Unweighted mean of hourly means in and out of peak hours, and the gap."""
    peak = F.col("is_peak")
    g = hourly.agg(
        F.avg(F.when(peak, F.col("mean_cpu_usage"))).alias("peak_mean"),
        F.avg(F.when(~peak, F.col("mean_cpu_usage"))).alias("offpeak_mean"),
    )
    return g.select(
        "peak_mean", "offpeak_mean",
        ((F.try_divide(F.col("peak_mean"), F.col("offpeak_mean")) - 1) * 100).alias("delta_pct"),
    )


def count_by_collection_type(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col(TARGET_CPU).isNotNull() & F.col(TARGET_MEMORY).isNotNull() & F.col("collection_type").isNotNull())
        .groupBy("collection_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def density_by_group(df: DataFrame, q: float = 0.97, points: int = 1000) -> DataFrame:
    """Density of each target per collection type after capping at the type's
    q-th percentile: one cap computation and one KDE over (type, target)."""
    long_form = df.where(F.col("collection_type").isNotNull()).select(F.explode(F.array(
        F.struct(F.col("collection_type").alias("collection_type"), F.lit("cpu").alias("target"),
                 F.col(TARGET_CPU).alias("v")),
        F.struct(F.col("collection_type").alias("collection_type"), F.lit("memory").alias("target"),
                 F.col(TARGET_MEMORY).alias("v")),
    )).alias("x")).select("x.*").where(F.col("v").isNotNull())
    caps = quantiles.group_quantiles(long_form, ["collection_type", "target"], "v", [q], ["cap"]).drop("n")
    capped = join_small(long_form, caps, ["collection_type", "target"]).select(
        "collection_type", "target", F.least(F.col("v"), F.col("cap")).alias("capped"))
    k = dens.kde(capped, ["collection_type", "target"], "capped", points, widen=0.5)
    return k.select("collection_type", "target", "point", "x", "density")


def failure_signature(df: DataFrame, q: float = 0.98, points: int = 1000) -> DataFrame:
    """Median and density of each target per outcome after one global cap per
    target (both caps from one stacked quantile computation)."""
    both = df.where(F.col(TARGET_CPU).isNotNull() & F.col(TARGET_MEMORY).isNotNull())
    long_form = both.select("failed", F.explode(F.array(
        F.struct(F.lit("cpu").alias("target"), F.col(TARGET_CPU).alias("v")),
        F.struct(F.lit("memory").alias("target"), F.col(TARGET_MEMORY).alias("v")),
    )).alias("x")).select("failed", "x.*")
    caps = quantiles.group_quantiles(long_form, ["target"], "v", [q], ["cap"]).drop("n")
    # One cap per target (two rows): broadcast.
    capped = long_form.where(F.col("failed").isNotNull()).join(F.broadcast(caps), "target").select(
        "failed", "target", F.least(F.col("v"), F.col("cap")).alias("capped"))
    k = dens.kde(capped, ["failed", "target"], "capped", points, widen=0.5, with_median=True)
    return k.select("failed", "target", "point", F.col("n").alias("rows"), "median", "x", "density")


def failure_rate_by_class(df: DataFrame) -> DataFrame:
    g = (
        df.where(F.col("scheduling_class").isNotNull() & F.col("failed").isNotNull())
        .groupBy("scheduling_class")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("failed").alias("failure_rate"))
    )
    return g.select(
        "scheduling_class",
        labels.class_name(F.col("scheduling_class")).alias("class_name"),
        "rows", "failure_rate",
        F.concat(F.format_string("%.2f", F.col("failure_rate") * 100), F.lit("%")).alias("failure_pct"),
    )


def cpu_memory_trend(trimmed: DataFrame) -> DataFrame:
    x, y = F.col(TARGET_CPU), F.col(TARGET_MEMORY)
    g = trimmed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.min(x).alias("cpu_min"),
        F.max(x).alias("cpu_max"),
    )
    slope = F.when(F.col("cpu_min") < F.col("cpu_max"), F.try_divide(F.col("cxy"), F.col("vx")))
    return g.select(
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        "cpu_min", "cpu_max", "rows",
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson r as an aggregate; null (not an error) for a constant column."""
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), F.try_divide(F.covar_pop(x, y), sx * sy))


def cpu_memory_correlation(trimmed: DataFrame) -> DataFrame:
    r = pearson(F.col(TARGET_CPU), F.col(TARGET_MEMORY))
    return trimmed.agg(
        F.when(F.count(F.lit(1)) >= 2, r).alias("r"), F.count(F.lit(1)).alias("rows")
    )


CORRELATION_COLUMNS = [
    TARGET_CPU, TARGET_MEMORY, "avg_usage_cpus", "avg_usage_memory", "priority", "scheduling_class",
]


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Lower triangle (diagonal included) of the Pearson matrix over rows with
    no null in any listed column, from one aggregate job."""
    cols = list(columns)
    complete = df
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    complete = complete.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[: i + 1]):
            if i == j:
                # A column correlates with itself exactly, unless it is constant.
                r = F.when(F.min(F.col(a)) < F.max(F.col(a)), F.lit(1.0))
            else:
                r = pearson(F.col(a), F.col(b))
            aggs.append(r.alias(f"r_{i}_{j}"))
            pairs.append((i, j, a, b))
    wide = complete.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r_{i}_{j}").alias("r"))
        for i, j, a, b in pairs
    ])).alias("p")
    return wide.select(stack).select("p.col_a", "p.col_b", "p.r")


def peak_hour_load_map(df: DataFrame, value: str = "avg_usage_cpus", unit: str = "us") -> DataFrame:
    v = df.where(F.col(value).isNotNull() & F.col("start_time").isNotNull())
    return v.groupBy(
        cal.day_of_week(F.col("start_time"), unit).alias("day_of_week"),
        cal.hour_of_day(F.col("start_time"), unit).alias("hour_of_day"),
    ).agg(F.avg(value).alias("mean_cpu_usage"), F.count(F.lit(1)).alias("rows"))


def feature_histogram(df: DataFrame, column: str = "avg_usage_cpus", bins: int = 20, group: str = "cluster") -> DataFrame:
    h = dens.histogram(df, [group], column, bins)
    return h.select(group, "bin", "lower", "upper", "rows", "density")


def approx_request_quantiles(df: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Per-cluster p50/p90/p99 of both requests from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and partition (rank
    error about 1/accuracy of the group size), so hot clusters cost no more
    memory than small ones.
    """
    parts = []
    for target, col in (("cpu", TARGET_CPU), ("memory", TARGET_MEMORY)):
        v = df.where(F.col("cluster").isNotNull() & F.col(col).isNotNull())
        g = v.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(col, list(probs), accuracy).alias("qs"),
        )
        parts.append(g.select(
            "cluster", F.lit(target).alias("target"), "rows",
            *[F.col("qs")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)],
        ))
    return parts[0].unionByName(parts[1])
