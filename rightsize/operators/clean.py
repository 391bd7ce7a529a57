"""Cleaning, typing, filtering and sampling of the job trace."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from rightsize.functions import calendar as cal
from rightsize.functions.dicts import dict_is_readable, dict_or_struct_value, dict_value
from rightsize.sources.schema import DICT_COLUMNS, JOB_TRACE, TYPED_TRACE_COLUMNS


def null_if_nan(c: Column) -> Column:
    """NaN to null (pandas-style missing), leaving other values alone."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by null in floating columns, so counts and means skip them."""
    names = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)) and (names is None or f.name in names):
            out.append(null_if_nan(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def parsed_dict_columns(default: float | None = None) -> list[Column]:
    """Eight parsed numbers from the four dict-text columns."""
    cols = []
    for text_col, (cpu_name, mem_name) in DICT_COLUMNS.items():
        for key, name in (("cpus", cpu_name), ("memory", mem_name)):
            value = dict_value(F.col(text_col), key)
            if default is not None:
                value = F.coalesce(value, F.lit(float(default)))
            cols.append(value.alias(name))
    return cols


def parse_resource_dicts(df: DataFrame, default: float | None = None, keep_raw: bool = False) -> DataFrame:
    """Add the eight parsed request/usage numbers; drop the dict texts unless
    ``keep_raw``.  ``default`` replaces unreadable values (the dashboard's 0.0)."""
    parsed = parsed_dict_columns(default)
    keep = [F.col(c) for c in df.columns if keep_raw or c not in DICT_COLUMNS]
    return df.select(*keep, *parsed)


def resource_numbers(df: DataFrame, default: float = 0.0) -> DataFrame:
    """row_id and the eight request and usage numbers, whether a column holds
    dict texts or records with fields cpus and memory; missing values are ``default``."""
    numbers = []
    for column, names in DICT_COLUMNS.items():
        is_record = not isinstance(df.schema[column].dataType, StringType)
        for key, name in zip(("cpus", "memory"), names):
            value = dict_or_struct_value(F.col(column), key, is_record)
            numbers.append(F.coalesce(value, F.lit(float(default))).alias(name))
    return df.select("row_id", *numbers)


def typed_trace(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The typed trace: parsed dict texts, NaN as null, text left untouched.

    Columns a source lacks (``machine_id`` of live events) come out null.
    """
    out = []
    dict_exprs = {}
    for text_col, (cpu_name, mem_name) in DICT_COLUMNS.items():
        dict_exprs[cpu_name] = dict_value(F.col(text_col), "cpus")
        dict_exprs[mem_name] = dict_value(F.col(text_col), "memory")
    types = {f.name: f.dataType for f in raw.schema.fields}
    for name in list(TYPED_TRACE_COLUMNS) + list(extra):
        if name in dict_exprs:
            out.append(dict_exprs[name].alias(name))
        elif name not in types:
            out.append(F.lit(None).cast(JOB_TRACE[name].dataType).alias(name))
        elif isinstance(types[name], (DoubleType, FloatType)):
            out.append(null_if_nan(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return raw.select(*out)


def dict_quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose non-blank dict text yields no value at all.

    One row per (row_id, column) with the raw text, for inspection and repair;
    the four dict columns are checked in one scan.
    """
    checks = []
    for text_col in DICT_COLUMNS:
        t = F.col(text_col)
        bad = (
            t.isNotNull()
            & (F.trim(t) != "")
            & (~dict_is_readable(t) | (dict_value(t, "cpus").isNull() & dict_value(t, "memory").isNull()))
        )
        checks.append(F.when(bad, F.struct(F.lit(text_col).alias("column"), t.alias("raw_text"))))
    return raw.select("row_id", F.explode(F.array(*checks)).alias("q")).where(F.col("q").isNotNull()).select(
        "row_id", "q.column", "q.raw_text")


INT_COLUMNS = ["scheduling_class", "collection_type", "priority", "instance_index", "cluster"]
FLOAT_COLUMNS = ["vertical_scaling", "scheduler", "assigned_memory", "page_cache_memory", "sample_rate"]


def coerce_number(c: Column, integral: bool) -> Column:
    """Numeric text or number to a number; unreadable or null to 0.

    Integral columns truncate toward zero after reading as a double, so '3.7'
    becomes 3 and 'x' becomes 0.
    """
    as_double = F.coalesce(null_if_nan(c.try_cast("double")), F.lit(0.0))
    if integral:
        return F.when(as_double.between(-9.2e18, 9.2e18), as_double.cast("long")).otherwise(F.lit(0).cast("long"))
    return as_double


def coerce_types(df: DataFrame, int_columns: Sequence[str] = INT_COLUMNS,
                 float_columns: Sequence[str] = FLOAT_COLUMNS,
                 event_column: str | None = "event") -> DataFrame:
    """Force numeric types with 0 for bad values, and UNKNOWN for a null event."""
    repl = {c: coerce_number(F.col(c), True) for c in int_columns}
    repl.update({c: coerce_number(F.col(c), False) for c in float_columns})
    if event_column:
        repl[event_column] = F.coalesce(F.col(event_column), F.lit("UNKNOWN"))
    return df.withColumns(repl)


def filter_trace(
    df: DataFrame,
    scheduling_classes: Iterable[int] | None = None,
    collection_types: Iterable[int] | None = None,
    failed: Iterable[int] | None = None,
    clusters: Iterable[int] | None = None,
    priority_range: tuple[int, int] | None = None,
    positive_duration: bool = False,
    time_unit: str = "us",
) -> DataFrame:
    """Dashboard-style dynamic filter; an unset parameter filters nothing and a
    null never matches a set filter.  Adds ``job_duration_sec``."""
    out = df.withColumn(
        "job_duration_sec", cal.duration_seconds(F.col("start_time"), F.col("end_time"), time_unit)
    )
    conds: list[Column] = []
    for col, values in (
        ("scheduling_class", scheduling_classes),
        ("collection_type", collection_types),
        ("failed", failed),
        ("cluster", clusters),
    ):
        if values is not None:
            conds.append(F.col(col).isin(list(values)))
    if priority_range is not None:
        lo, hi = priority_range
        conds.append(F.col("priority").between(lo, hi))
    if positive_duration:
        conds.append(F.col("job_duration_sec") > 0)
    for c in conds:
        out = out.where(F.coalesce(c, F.lit(False)))
    return out


def hash_unit(key: Column, salt: str, seed: int) -> Column:
    """A deterministic pseudo-uniform number in [0, 1) from a key, a salt and a
    seed; the same on any partitioning or row order."""
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), key)
    return F.pmod(h, F.lit(1 << 40)).cast("double") / F.lit(float(1 << 40))


def sample_exact(df: DataFrame, n: int = 50_000, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniform without replacement, seeded.

    Each row gets a seeded hash rank in [0, 1); the sample is the n smallest.
    A first pass counts the rows; a threshold a few binomial deviations above
    n / rows then keeps slightly more than n rows in a plain filter, so the
    final ordering and cut only ever see about n rows - never partitions x n.
    """
    u = hash_unit(F.col(key), "sample", seed)
    ranked = df.withColumn("_u", u)
    total = ranked.count()
    n = int(n)
    if n >= total:
        return df
    p = n / total
    threshold = min(1.0, p + 6.0 * (p * (1 - p) / total) ** 0.5 + 16.0 / total)
    while True:
        kept = ranked.where(F.col("_u") < F.lit(threshold))
        if threshold >= 1.0 or kept.count() >= n:
            break
        threshold = min(1.0, threshold * 2)
    return kept.orderBy("_u", key).limit(n).drop("_u")


def split_column(key: Column, test_share: float = 0.2, seed: int = 42) -> Column:
    """'test' for about ``test_share`` of keys, else 'train'; depends only on the key."""
    return F.when(hash_unit(key, "split", seed) < F.lit(float(test_share)), F.lit("test")).otherwise(F.lit("train"))


def fold_column(key: Column, folds: int = 5, seed: int = 42, salt: str = "fold") -> Column:
    """Fold number 1..folds from a seeded hash of the key."""
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), key)
    return (F.pmod(h, F.lit(int(folds))) + F.lit(1)).cast("int")


def train_test_split(df: DataFrame, test_share: float = 0.2, seed: int = 42, key: str = "row_id") -> DataFrame:
    return df.withColumn("split", split_column(F.col(key), test_share, seed))


def dedupe_latest(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one with the largest ``order`` (ties by full row).

    A grouped ``max_by`` aggregates map-side first, so a hot key costs one
    partial row per partition rather than all its copies in one task.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(key).agg(F.max_by(packed, F.struct(F.col(order), packed)).alias("_row"))
    return agg.select(key, *[F.col("_row")[c].alias(c) for c in others])


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key for tables whose repeated keys are exact copies."""
    return df.dropDuplicates([key])
