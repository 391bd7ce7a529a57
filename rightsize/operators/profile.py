"""Profiling: column inventory, missing shares, numeric summaries, domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rightsize.operators.quantiles import group_quantiles


def _present(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def column_inventory(df: DataFrame) -> DataFrame:
    """Per column: type, row count, non-null (and non-NaN) count, null %.

    One aggregate pass computes every count; the wide row is then unpivoted
    into one row per column.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(_present(df, n)).alias(f"nn_{i}") for i, n in enumerate(names)
    ]
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString().replace("bigint", "long") for f in df.schema.fields}
    stack = F.explode(
        F.array(*[
            F.struct(
                F.lit(n).alias("column_name"),
                F.lit(types[n]).alias("data_type"),
                F.col(f"nn_{i}").alias("non_null"),
                F.lit(i).alias("ordinal"),
            )
            for i, n in enumerate(names)
        ])
    ).alias("c")
    long_form = wide.select(F.col("__rows").alias("rows"), stack)
    return long_form.select(
        F.col("c.column_name").alias("column_name"),
        F.col("c.data_type").alias("data_type"),
        F.col("rows"),
        F.col("c.non_null").alias("non_null"),
        F.bround(
            F.try_divide((F.col("rows") - F.col("c.non_null")) * F.lit(100.0), F.col("rows")), 2
        ).alias("null_pct"),
    )


def missing_profile(df: DataFrame, columns: Sequence[str], high_pct: float = 20.0) -> DataFrame:
    """Missing share of the given columns, ranked; only columns with any gap."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~_present(df, c)).alias(f"m_{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing"))
            for i, c in enumerate(columns)
        ])
    ).alias("c")
    long_form = wide.select(F.col("__rows").alias("rows"), stack).select(
        F.col("c.column_name").alias("column_name"),
        (F.col("c.missing") * F.lit(100.0) / F.col("rows")).alias("missing_pct"),
    ).where(F.col("missing_pct") > 0)
    # At most one row per listed column, so this window sorts a tiny frame.
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("missing_pct"), F.asc("column_name"))
    return long_form.select(
        "column_name", "missing_pct", F.row_number().over(w).cast("int").alias("rank"),
        (F.col("missing_pct") > F.lit(high_pct)).alias("high"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample sd, min, exact quartiles, max per column.

    The frame is unpivoted to (column, value) and aggregated by column, so each
    column's statistics are computed in parallel with map-side partial
    aggregation.
    """
    long_form = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                for c in columns
            ])
        ).alias("x")
    ).select("x.column_name", F.nanvl("x.v", F.lit(None).cast("double")).alias("v")).where(
        F.col("v").isNotNull()
    )
    moments = long_form.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    qs = group_quantiles(long_form, ["column_name"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("n")
    stats = moments.join(qs, "column_name")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(stats), "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def distinct_domains(df: DataFrame, domains: dict[str, bool]) -> DataFrame:
    """Sorted distinct values per domain; ``domains`` maps a column to whether
    it sorts numerically."""
    from pyspark.sql import Window

    parts = []
    for col, numeric in domains.items():
        d = df.select(
            F.lit(col).alias("domain"),
            F.col(col).cast("string").alias("value"),
            (F.col(col).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
        ).where(F.col(col).isNotNull()).distinct()
        parts.append(d)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("domain").orderBy("num", "value")
    return out.select("domain", "value", (F.row_number().over(w) - 1).cast("int").alias("position"))
