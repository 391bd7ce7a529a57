"""Kernel density estimates and equal-width histograms, per group.

Rows stay in their partitions: the statistics of each group (range, bandwidth)
are computed first and joined to the rows, then every partition sums its rows
into one vector per group, as long as the grid, and only these sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsize.operators.joins import small_table

_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)
_HELD_GROUPS = 1_000  # groups whose sums a task holds before it passes them on
_BLOCK = 1_000  # values put on the grid at once


def linspace(lo: Column, hi: Column, i: Column, points: int) -> Column:
    """The i-th of ``points`` evenly spaced values from lo to hi (last = hi)."""
    step = (hi - lo) / F.lit(float(points - 1))
    return F.when(i == F.lit(points - 1), hi).otherwise(lo + i.cast("double") * step)


def group_moments(df: DataFrame, groups: Sequence[str], value: str, with_median: bool = False) -> DataFrame:
    """n, sample sd, min, max (and exact median) of a value per group."""
    aggs = [
        F.count(value).alias("n"),
        F.stddev_samp(value).alias("sd"),
        F.min(value).alias("vmin"),
        F.max(value).alias("vmax"),
    ]
    moments = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(*aggs)
    if with_median:
        from rightsize.operators.quantiles import group_quantiles

        med = group_quantiles(df, groups, value, [0.5], ["median"]).drop("n")
        moments = moments.join(med, list(groups))
    return moments


def _kernel_sums(groups: list[str], points: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A partition's kernel sums on each group's grid, for ``mapInPandas``."""

    def rows(held: dict[tuple, np.ndarray]) -> pd.DataFrame:
        keys = {g: [key[i] for key in held] for i, g in enumerate(groups)}
        return pd.DataFrame(keys | {"sums": list(held.values())})

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, part in batch.groupby(groups, sort=False):
                lo, hi, h = (part[c].iloc[0] for c in ("lo", "hi", "h"))
                x = np.linspace(lo, hi, points)[:, None]
                values, times = np.unique(part["v"].to_numpy(), return_counts=True)
                total = held.setdefault(key, np.zeros(points))
                for at in range(0, len(values), _BLOCK):
                    z = (x - values[at : at + _BLOCK]) / h
                    total += np.exp(-0.5 * z * z) @ times[at : at + _BLOCK]
            if len(held) > _HELD_GROUPS:
                yield rows(held)
                held = {}
        if held:
            yield rows(held)

    return sums


def kde(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    points: int,
    widen: float = 0.5,
    with_median: bool = False,
) -> DataFrame:
    """Gaussian KDE of ``value`` per group on ``points`` evenly spaced points.

    The grid runs from min - widen*r to max + widen*r (r = max - min); the
    bandwidth is the sample deviation times n^(-1/5); groups with fewer than
    two distinct values are omitted.  Output: groups, point, x, density, n,
    (median), vmin, vmax.
    """
    groups = list(groups)
    r = F.col("vmax") - F.col("vmin")
    stats = small_table(group_moments(df, groups, value, with_median).where(r > 0).select(
        *groups, "n", "vmin", "vmax", *(["median"] if with_median else []),
        (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        (F.col("vmin") - F.lit(widen) * r).alias("lo"), (F.col("vmax") + F.lit(widen) * r).alias("hi"),
    ))
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("v"))
    rows = rows.join(stats.select(*groups, "lo", "hi", "h"), groups)
    keys = ", ".join(f"`{g}` {rows.schema[g].dataType.simpleString()}" for g in groups)
    parts = rows.mapInPandas(_kernel_sums(groups, points), f"{keys}, sums array<double>")
    dens = parts.select(*groups, F.posexplode("sums").alias("point", "s")).groupBy(*groups, "point").agg(F.sum("s").alias("s"))
    return dens.join(stats, groups).select(
        *groups, "point", linspace(F.col("lo"), F.col("hi"), F.col("point"), points).alias("x"),
        (F.col("s") * F.lit(_INV_SQRT_2PI) / (F.col("n") * F.col("h"))).alias("density"),
        "n", "vmin", "vmax", *(["median"] if with_median else []),
    )


def edge(vmin: Column, vmax: Column, i: Column, bins: int) -> Column:
    """The i-th of bins+1 equal-width edges over [vmin, vmax] (last = vmax)."""
    return F.when(i >= F.lit(bins), vmax).otherwise(vmin + i.cast("double") * ((vmax - vmin) / F.lit(float(bins))))


def histogram(df: DataFrame, groups: Sequence[str], value: str, bins: int) -> DataFrame:
    """Equal-width histogram per group over [min, max]; the maximum falls in
    the last bin; empty bins are included.  A group with min = max puts all
    rows in bin 1 with density null.

    Output: groups, bin (1..bins), lower, upper, rows, density, n, plus the
    group's min and max.
    """
    groups = list(groups)
    vals = df.where(F.col(value).isNotNull())
    for g in groups:
        vals = vals.where(F.col(g).isNotNull())
    stats = small_table(vals.groupBy(*groups).agg(
        F.count(value).alias("n"), F.min(value).alias("vmin"), F.max(value).alias("vmax")
    ))
    with_stats = vals.select(*groups, F.col(value).alias("v")).join(stats, groups)
    span = F.col("vmax") - F.col("vmin")
    raw_idx = F.floor((F.col("v") - F.col("vmin")) * (F.lit(float(bins)) / span)).cast("int")
    raw_idx = F.least(F.greatest(raw_idx, F.lit(0)), F.lit(bins - 1))
    lower_edge = edge(F.col("vmin"), F.col("vmax"), raw_idx, bins)
    upper_edge = edge(F.col("vmin"), F.col("vmax"), raw_idx + 1, bins)
    fixed = (
        raw_idx
        - F.when(F.col("v") < lower_edge, 1).otherwise(0)
        + F.when((F.col("v") >= upper_edge) & (raw_idx + 1 < F.lit(bins)), 1).otherwise(0)
    )
    idx = F.when(span == 0, F.lit(0)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
    counts = with_stats.groupBy(*groups, (idx + 1).alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = stats.select(*groups, "n", "vmin", "vmax", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, [*groups, "bin"], "left")
    width = (F.col("vmax") - F.col("vmin")) / F.lit(float(bins))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return full.select(
        *groups,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("vmin"), F.col("vmax"), F.col("bin") - 1, bins).alias("lower"),
        edge(F.col("vmin"), F.col("vmax"), F.col("bin"), bins).alias("upper"),
        rows.alias("rows"),
        F.when(width > 0, rows / (F.col("n") * width)).alias("density"),
        "n", "vmin", "vmax",
    )
