"""The 42-feature layout: fitted feature state, feature building and scaling.

One definition of every feature serves training, live scoring and both
request dialects, so the model sees the same columns however a job arrives.
All features are built with JVM-side column expressions in one projection;
fitted values (medians, clip bounds) enter the plan as literals.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsize.functions import calendar as cal
from rightsize.operators.clean import null_if_nan
from rightsize.sources.schema import (
    CLUSTERS,
    EVENTS,
    FEATURE_COLUMNS,
    TARGET_CPU,
    TARGET_MEMORY,
)

PLAIN_NUMERIC = [
    "scheduling_class", "collection_type", "priority", "instance_index",
    "vertical_scaling", "scheduler",
    "avg_usage_cpus", "avg_usage_memory", "max_usage_cpus", "max_usage_memory",
    "sample_cpus", "sample_memory", "assigned_memory", "page_cache_memory",
]
CLIP_PERCENTILE = 0.99


@dataclass
class FeatureState:
    """Values fitted on the trace that the features and targets depend on."""

    cpi_median_fill: float | None
    mapi_median_fill: float | None
    cpu_clip_upper: float | None
    mem_clip_upper: float | None
    events: list[str] = field(default_factory=lambda: list(EVENTS))
    clusters: list[int] = field(default_factory=lambda: list(CLUSTERS))
    feature_rows: int | None = None
    time_unit: str = "us"
    feature_columns: list[str] = field(default_factory=lambda: list(FEATURE_COLUMNS))

    def with_new_levels(self) -> "FeatureState":
        """This state with an indicator, behind the others, for every fitted
        event and cluster that the standard layout lacks."""
        new = [c for c in self.event_columns + self.cluster_columns if c not in self.feature_columns]
        return replace(self, feature_columns=[*self.feature_columns, *new])

    @property
    def event_columns(self) -> list[str]:
        return [f"event_{e}" for e in self.events]

    @property
    def cluster_columns(self) -> list[str]:
        return [f"cluster_{c}" for c in self.clusters]

    def manifest_row(self) -> dict:
        return {
            "time_unit": self.time_unit,
            "feature_columns": self.feature_columns,
            "event_columns": self.event_columns,
            "cluster_columns": self.cluster_columns,
            "n_features": len(self.feature_columns),
            "cpu_clip_upper": self.cpu_clip_upper,
            "mem_clip_upper": self.mem_clip_upper,
            "cpi_median_fill": self.cpi_median_fill,
            "mapi_median_fill": self.mapi_median_fill,
            "feature_rows": self.feature_rows,
        }

    def to_dict(self) -> dict:
        return asdict(self)


def fit_feature_state(typed: DataFrame, accuracy: int = 100_000) -> FeatureState:
    """Fit medians, clip bounds and vocabularies over all rows in one job.

    Quantiles are NumPy-style interpolated ones, by the distributed bracket
    method of ``operators.quantiles``.
    """

    spec = {
        "cpi": ("cycles_per_instruction", 0.5),
        "mapi": ("memory_accesses_per_instruction", 0.5),
        "cpu_hi": (TARGET_CPU, CLIP_PERCENTILE),
        "mem_hi": (TARGET_MEMORY, CLIP_PERCENTILE),
    }
    qs = stacked_quantiles(typed, spec, accuracy)
    row = typed.agg(
        F.sort_array(F.collect_set("event")).alias("events"),
        F.sort_array(F.collect_set("cluster")).alias("clusters"),
        F.count_if(F.col(TARGET_CPU).isNotNull() & F.col(TARGET_MEMORY).isNotNull()).alias("rows"),
    ).first()
    row = {**qs, **row.asDict()}
    return FeatureState(
        cpi_median_fill=row["cpi"],
        mapi_median_fill=row["mapi"],
        cpu_clip_upper=row["cpu_hi"],
        mem_clip_upper=row["mem_hi"],
        events=list(row["events"]),
        clusters=[int(c) for c in row["clusters"]],
        feature_rows=int(row["rows"]),
    )


def stacked_quantiles(df: DataFrame, spec: dict[str, tuple[str, float]], accuracy: int) -> dict:
    """Several columns' quantiles in one distributed computation: the columns
    are stacked into (name, value) rows and grouped by name."""
    from rightsize.operators.quantiles import group_quantiles

    cols = sorted({c for c, _ in spec.values()})
    probs = sorted({p for _, p in spec.values()})
    long_form = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("x")).select("x.name", "x.v")
    res = {r["name"]: r for r in group_quantiles(long_form, ["name"], "v", probs, accuracy=accuracy).collect()}
    out = {}
    for key, (c, p) in spec.items():
        r = res.get(c)
        out[key] = None if r is None else r[f"q{probs.index(p)}"]
    return out


def state_from_manifest(manifest_row) -> FeatureState:
    """Feature state stored in a manifest row (deployed or freshly written)."""
    ev = [c[len("event_"):] for c in manifest_row["event_columns"]]
    cl = [int(c[len("cluster_"):]) for c in manifest_row["cluster_columns"]]
    d = manifest_row.asDict() if hasattr(manifest_row, "asDict") else dict(manifest_row)
    return FeatureState(
        cpi_median_fill=d["cpi_median_fill"],
        mapi_median_fill=d["mapi_median_fill"],
        cpu_clip_upper=d["cpu_clip_upper"],
        mem_clip_upper=d["mem_clip_upper"],
        events=ev,
        clusters=cl,
        feature_rows=d.get("feature_rows", d.get("train_rows")),
        time_unit=d.get("time_unit") or "us",
        feature_columns=list(d["feature_columns"]),
    )


def clip_target(c: Column, upper: float | None) -> Column:
    """Clip to [0, upper]; null stays null (never becomes a training row)."""
    if upper is None:
        return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(float(upper))))


def calendar_exprs(start: Column, unit: str = "us", null_as_epoch: bool = False) -> dict[str, Column]:
    """hour_of_day, day_of_week, is_peak_hour and time_of_week_sec of a start
    time.  A null start gives 0 for all four, unless ``null_as_epoch`` reads it
    as time 0 (a Thursday, so weekday 3)."""
    s = F.coalesce(start, F.lit(0).cast("long")) if null_as_epoch else start
    hour = cal.hour_of_day(s, unit)
    exprs = {
        "hour_of_day": hour,
        "day_of_week": cal.day_of_week(s, unit),
        "is_peak_hour": cal.peak_flag(hour),
        "time_of_week_sec": cal.time_of_week(s, unit),
    }
    return {k: F.coalesce(v, F.lit(0)) for k, v in exprs.items()}


def feature_exprs(
    state: FeatureState,
    *,
    start: Column | None = None,
    end: Column | None = None,
    duration: Column | None = None,
    calendar: dict[str, Column] | None = None,
    event: Column | None = None,
    cluster: Column | None = None,
    cpi: Column | None = None,
    mapi: Column | None = None,
    null_time_as_epoch: bool = False,
) -> list[Column]:
    """The features (doubles, in the order of ``state``) of a frame holding the
    plain numeric columns under their feature names.

    ``start``/``end`` are epoch values in ``state.time_unit``; ``duration`` (in
    seconds) replaces ``end - start`` when given; ``calendar`` replaces the
    derived calendar columns.  Nulls in plain features become 0; missing CPI
    and MAPI take the fitted medians and set their flags; ``event`` and
    ``cluster`` set the indicator of the level they equal exactly.
    """
    unit = state.time_unit
    start = F.col("start_time") if start is None else start
    end = F.col("end_time") if end is None else end
    event = F.col("event") if event is None else event
    cluster = F.col("cluster") if cluster is None else cluster
    cpi = F.col("cycles_per_instruction") if cpi is None else cpi
    mapi = F.col("memory_accesses_per_instruction") if mapi is None else mapi

    if null_time_as_epoch:
        zero = F.lit(0).cast("long")
        start, end = F.coalesce(start, zero), F.coalesce(end, zero)
    if calendar is None:
        calendar = calendar_exprs(start, unit)
    if duration is None:
        duration = cal.duration_seconds(start, end, unit)

    def dbl(c: Column) -> Column:
        return F.coalesce(null_if_nan(c.cast("double")), F.lit(0.0))

    cpi_v, mapi_v = null_if_nan(cpi.cast("double")), null_if_nan(mapi.cast("double"))
    values: dict[str, Column] = {name: dbl(F.col(name)) for name in PLAIN_NUMERIC}
    values["cycles_per_instruction"] = F.coalesce(cpi_v, F.lit(state.cpi_median_fill).cast("double"), F.lit(0.0))
    values["memory_accesses_per_instruction"] = F.coalesce(
        mapi_v, F.lit(state.mapi_median_fill).cast("double"), F.lit(0.0)
    )
    values["cpi_missing"] = cpi_v.isNull().cast("double")
    values["mapi_missing"] = mapi_v.isNull().cast("double")
    values["sample_rate"] = dbl(F.col("sample_rate"))
    for k, v in calendar.items():
        values[k] = dbl(v)
    values["job_duration_sec"] = dbl(duration)
    for e in dict.fromkeys([*EVENTS, *state.events]):
        values[f"event_{e}"] = F.coalesce((event == F.lit(e)).cast("double"), F.lit(0.0))
    for c in dict.fromkeys([*CLUSTERS, *state.clusters]):
        values[f"cluster_{c}"] = F.coalesce((cluster == F.lit(c)).cast("double"), F.lit(0.0))
    return [values[name].alias(name) for name in state.feature_columns]


def feature_matrix(typed: DataFrame, state: FeatureState) -> DataFrame:
    """row_id, the 42 features and both clipped targets, for every row whose
    two parsed targets are present."""
    both = typed.where(F.col(TARGET_CPU).isNotNull() & F.col(TARGET_MEMORY).isNotNull())
    return both.select(
        "row_id",
        *feature_exprs(state),
        clip_target(F.col(TARGET_CPU), state.cpu_clip_upper).alias(TARGET_CPU),
        clip_target(F.col(TARGET_MEMORY), state.mem_clip_upper).alias(TARGET_MEMORY),
    )


def one_hot_fit(typed: DataFrame) -> DataFrame:
    """Distinct events (text order) and clusters (numeric order) with their
    indicator names, computed as a distributed distinct + window over the
    (small) vocabulary."""
    from pyspark.sql import Window

    ev = typed.where(F.col("event").isNotNull()).select(
        F.lit("event").alias("source"), F.col("event").alias("value"), F.lit(0).cast("long").alias("num")
    ).distinct()
    cl = typed.where(F.col("cluster").isNotNull()).select(
        F.lit("cluster").alias("source"), F.col("cluster").cast("string").alias("value"),
        F.col("cluster").alias("num"),
    ).distinct()
    both = ev.unionByName(cl)
    w = Window.partitionBy("source").orderBy("num", "value")
    return both.select(
        "source",
        "value",
        F.concat(F.col("source"), F.lit("_"), F.col("value")).alias("indicator"),
        (F.row_number().over(w) - 1).cast("int").alias("position"),
    )


# ---------------------------------------------------------------- scaling


@dataclass
class Scaler:
    """Per-feature centre and scale (population deviation; a constant column
    gets scale 1 and maps to 0)."""

    columns: list[str]
    means: list[float]
    scales: list[float]
    constant: list[bool]

    def exprs(self) -> list[Column]:
        out = []
        for c, m, s, k in zip(self.columns, self.means, self.scales, self.constant):
            if k:
                out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
        return out

    def apply(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*keep, *self.exprs())


def fit_scaler(df: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> Scaler:
    """Mean and population deviation of each column in one aggregate job.

    Values are grouped by their column: a few aggregates, compiled, take a fraction of
    the time of four for every column.
    """
    values = df.select(F.posexplode(F.array(*(F.col(c).cast("double") for c in columns))).alias("at", "x"))
    found = values.groupBy("at").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"), (F.min("x") == F.max("x")).alias("k"))
    row = dict.fromkeys(f"{kind}_{c}" for kind in "msk" for c in columns)
    for r in found.collect():
        row |= {f"{kind}_{columns[r['at']]}": r[kind] for kind in "msk"}
    return scaler_from_moments(columns, row)


def scaler_from_moments(columns: list[str], row) -> Scaler:
    means, scales, constant = [], [], []
    for c in columns:
        m, s, k = row[f"m_{c}"], row[f"s_{c}"], row[f"k_{c}"]
        const = bool(k) or k is None or s is None or s == 0.0
        means.append(float(m) if m is not None else 0.0)
        scales.append(1.0 if const else float(s))
        constant.append(const)
    return Scaler(list(columns), means, scales, constant)
