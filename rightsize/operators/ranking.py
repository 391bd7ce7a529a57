"""Ranked views of feature importances (one row per feature, so small)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_features(imp: DataFrame, k: int = 10) -> DataFrame:
    """The k features with the largest CPU importance (ties by name), with the
    memory importance alongside."""
    w = Window.orderBy(F.desc("cpu_importance"), F.asc("feature"))
    ranked = imp.select("feature", "cpu_importance", "memory_importance",
                        F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "cpu_importance", "memory_importance")


def importance_shares(imp: DataFrame, column: str = "cpu_importance", keep: int = 10,
                      high: float = 0.3, medium: float = 0.1) -> DataFrame:
    """Ranked percentage shares; the tail beyond ``keep`` folds into 'other'."""
    w = Window.orderBy(F.desc(column), F.desc("feature"))
    ranked = imp.select("feature", F.col(column).alias("importance"), F.row_number().over(w).alias("rn"))
    total = imp.agg(F.sum(column).alias("total"))
    head = ranked.where(F.col("rn") <= keep).select(F.col("rn").alias("rank"), "feature", "importance")
    tail = ranked.where(F.col("rn") > keep).agg(
        F.count(F.lit(1)).alias("n"), F.sum("importance").alias("importance")
    ).where(F.col("n") > 0).select(F.lit(keep + 1).alias("rank"), F.lit("other").alias("feature"), "importance")
    both = head.unionByName(tail).crossJoin(F.broadcast(total))
    pct = F.try_divide(F.col("importance") * 100, F.col("total"))
    tier = F.when(F.col("importance") > high, "high").when(F.col("importance") > medium, "medium").otherwise("low")
    return both.select(
        F.col("rank").cast("int").alias("rank"), "feature", "importance",
        F.concat(F.format_string("%.1f", pct), F.lit("%")).alias("pct"),
        tier.alias("tier"),
    )
