"""Exact, linearly interpolated quantiles that never hold a whole group in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
task's memory - fine for values on a small grid, an out-of-memory risk for
high-cardinality telemetry (CPI, durations) at scale.  Here each quantile is
found in three distributed steps:

1. a mergeable sketch (``percentile_approx``) brackets the wanted order
   statistics between two values, and the group's row count is taken;
2. rows below the bracket are counted, and rows inside it are reduced to
   (value, count) pairs - a repeated value costs one row, however hot;
3. cumulative counts over the bracket's distinct values (a window per group
   over a bracket of about 4n/accuracy values) pick the two order statistics
   around position q x (n - 1), which are interpolated like NumPy's default.

The brackets are computed first and sent to every task, so rows are counted where
they are.  The result equals ``percentile`` exactly; only the bracket ever meets in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rightsize.operators.joins import small_table

DEFAULT_ACCURACY = 100_000


def group_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row per group (non-null keys) with ``names`` holding the exact
    interpolated quantiles of the non-null ``value``s; also ``n``.

    Nothing is kept between calls, so new rows always count.  A quantile whose
    bracket missed it would fail the query rather than come out as null.
    """
    groups = list(groups)
    probs = [float(p) for p in probs]
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    slack = 2.0 / accuracy
    lows = [max(0.0, p - slack) for p in probs]
    highs = [min(1.0, p + slack) for p in probs]
    k = len(probs)

    v = df.where(F.col(value).isNotNull())
    for g in groups:
        v = v.where(F.col(g).isNotNull())
    v = v.select(*groups, F.col(value).cast("double").alias("v"))

    # Row count and a bracket [lo_i, hi_i] per quantile.  In a group with fewer
    # rows than the sketch tells apart, the bracket is the group's whole range.
    whole = F.concat(F.array_repeat(F.min("v"), k), F.array_repeat(F.max("v"), k))
    n = F.count(F.lit(1))
    bounds = small_table(v.groupBy(*groups).agg(
        n.alias("n"), F.when(n <= accuracy, whole).otherwise(F.percentile_approx("v", lows + highs, accuracy)).alias("qa")
    ))
    found = _bracketed(v, bounds, groups, probs, k)
    base = bounds.select(*groups, "n")
    out = base.join(found, groups, "left") if groups else _cross_left(base, found)
    missed = F.raise_error(F.lit(f"no quantile of {value} found in its bracket")).cast("double")
    return out.select(*groups, "n", *[
        F.when(F.col(f"b_{i}").isNull() & (F.col("n") > 0), missed).otherwise(F.col(f"b_{i}")).alias(names[i]) for i in range(k)
    ])


def _bracketed(v: DataFrame, bounds: DataFrame, groups: list[str], probs: list[float], k: int) -> DataFrame:
    """Quantiles of the groups from their brackets."""
    tagged = v.join(bounds, groups) if groups else v.crossJoin(bounds)
    # Per quantile, rows below the bracket collapse to one null key and rows
    # inside it to (value, count) pairs.
    per_q = F.explode(F.array(*[
        F.when(F.col("v") <= F.col("qa")[k + i], F.struct(
            F.lit(i).alias("i"),
            F.when(F.col("v") >= F.col("qa")[i], F.col("v")).alias("vv"),
        )) for i in range(k)
    ])).alias("e")
    counts = (
        tagged.select(*groups, "n", per_q)
        .where(F.col("e").isNotNull())
        .groupBy(*groups, F.col("e.i").alias("i"), F.col("e.vv").alias("vv"))
        .agg(F.count(F.lit(1)).alias("c"), F.first("n").alias("n"))
    )
    # Cumulative counts over the bracket (the below-row sorts first, as null).
    w = Window.partitionBy(*groups, "i").orderBy(F.asc_nulls_first("vv"))
    ranked = counts.withColumn("cum", F.sum("c").over(w)).where(F.col("vv").isNotNull())
    prob = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1)
    pos = prob * (F.col("n") - 1)
    k0, k1 = F.floor(pos), F.ceil(pos)
    first_rank = F.col("cum") - F.col("c")
    last_rank = F.col("cum") - 1
    picked = ranked.groupBy(*groups, "i").agg(
        F.max(F.when((k0 >= first_rank) & (k0 <= last_rank), F.col("vv"))).alias("v0"),
        F.max(F.when((k1 >= first_rank) & (k1 <= last_rank), F.col("vv"))).alias("v1"),
        F.first(pos - k0).alias("frac"),
    ).select(*groups, "i", (F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))).alias("q"))
    return picked.groupBy(*groups).agg(*[
        F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"b_{i}") for i in range(k)
    ])


def _cross_left(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a one-row-or-empty frame to a one-row frame."""
    return left.join(right, F.lit(True), "left")


def global_quantiles(df: DataFrame, spec: dict[str, tuple[str, float]], accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Exact quantiles of whole columns: ``spec`` maps a name to (column, q).
    Only the resulting scalars reach the Spark driver; an empty column gives None."""
    out: dict[str, float | None] = {}
    by_col: dict[str, list[tuple[str, float]]] = {}
    for name, (col, q) in spec.items():
        by_col.setdefault(col, []).append((name, q))
    for col, items in by_col.items():
        res = group_quantiles(df, [], col, [q for _, q in items], [n for n, _ in items], accuracy)
        row = res.first()
        for name, _ in items:
            out[name] = None if row is None or row["n"] == 0 else row[name]
    return out
