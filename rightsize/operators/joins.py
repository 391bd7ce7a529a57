"""Joins of row-level data to one row of statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_ROWS = 10_000  # a table of statistics up to this size is sent to every task


def small_table(df: DataFrame) -> DataFrame:
    """``df`` computed once and marked for broadcasting, or as it is if it has over ``SMALL_ROWS`` rows."""
    rows = df.limit(SMALL_ROWS + 1).collect()
    if len(rows) > SMALL_ROWS:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema).coalesce(1))


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Join a table of statistics (one row per group) to row-level data.

    The statistics are computed first and their rows counted.  Up to
    ``SMALL_ROWS`` groups they go to every task, so the rows stay where they
    are and a group with most of them loads no single task.
    """
    return big.join(small_table(small), on, how)
