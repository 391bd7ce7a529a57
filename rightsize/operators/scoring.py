"""Scoring job requests with a deployed linear predictor.

A deployed predictor is a small table of (target, position, feature, centre,
scale, weight) rows - one per feature plus the intercept - so its size is
fixed by the feature layout, not by the data.  It is read once on the Spark driver
and compiled into a single column expression per target; Catalyst folds the
constants and scoring runs as one shuffle-free projection, for a table or a
stream alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsize.functions import calendar as cal
from rightsize.operators.features import FeatureState, feature_exprs
from rightsize.sources.schema import FEATURE_COLUMNS

# A deployed predictor has one row per feature and target plus intercepts;
# anything far larger is not a predictor table.
MAX_PREDICTOR_ROWS = 10_000


@dataclass
class LinearPredictor:
    """Per target: intercept and (feature, centre, scale, weight) terms."""

    intercepts: dict[str, float]
    terms: dict[str, list[tuple[str, float, float, float]]]

    def expression(self, target: str, features: dict[str, Column] | None = None) -> Column:
        """intercept + sum of weight * (x - centre) / scale; scale 0 reads as 1,
        summed in feature order."""
        expr = F.lit(float(self.intercepts.get(target, 0.0)))
        for name, centre, scale, weight in self.terms[target]:
            x = F.col(name) if features is None else features[name]
            s = 1.0 if scale == 0.0 else scale
            expr = expr + F.lit(weight) * ((x - F.lit(centre)) / F.lit(s))
        return expr

    @property
    def targets(self) -> list[str]:
        return sorted(self.terms)


def load_predictor(frozen_model: DataFrame) -> LinearPredictor:
    """Read a predictor table (bounded size, checked) into a LinearPredictor."""
    rows = frozen_model.limit(MAX_PREDICTOR_ROWS + 1).collect()
    if len(rows) > MAX_PREDICTOR_ROWS:
        raise ValueError("predictor table is too large to be a linear model")
    intercepts: dict[str, float] = {}
    seen: dict[tuple[str, int], tuple] = {}
    for r in rows:
        seen[(r["target"], int(r["position"]))] = (r["feature"], r["centre"], r["scale"], r["weight"])
    terms: dict[str, list] = {}
    for (target, position), (feature, centre, scale, weight) in sorted(seen.items()):
        if position < 0:
            intercepts[target] = float(weight)
        else:
            terms.setdefault(target, []).append((feature, float(centre), float(scale), float(weight)))
    for t in terms:
        terms[t].sort(key=lambda x: FEATURE_COLUMNS.index(x[0]) if x[0] in FEATURE_COLUMNS else 999)
    return LinearPredictor(intercepts, terms)


def clamp(c: Column, upper: float | None) -> Column:
    lo = F.greatest(c, F.lit(0.0))
    return lo if upper is None else F.least(lo, F.lit(float(upper)))


def bounds(state: FeatureState) -> dict[str, float | None]:
    return {"cpu": state.cpu_clip_upper, "memory": state.mem_clip_upper}


def confidence_note(manifest: dict) -> str:
    """Audit note naming the model version, the best models, their R² and the
    training size."""
    cpu_r2 = manifest["best_cpu_metrics"]["r2"]
    mem_r2 = manifest["best_mem_metrics"]["r2"]
    return (
        f"Model v{manifest['version']} | CPU {manifest['best_cpu_model_file']} R²={cpu_r2:.3f} "
        f"| MEM {manifest['best_mem_model_file']} R²={mem_r2:.3f} "
        f"| Trained on {int(manifest['train_rows']):,} samples"
    )


# ------------------------------------------------------------ request dialects


def epoch_request_features(requests: DataFrame, state: FeatureState, key: str = "request_id") -> DataFrame:
    """42 features of epoch-dialect requests: absent numbers 0, absent times 0
    (the epoch), CPI/MAPI fills with flags, a null event read as SCHEDULE and
    matched exactly, clusters outside 1-8 setting no indicator."""
    feats = feature_exprs(
        state,
        event=F.coalesce(F.col("event"), F.lit("SCHEDULE")),
        null_time_as_epoch=True,
    )
    return requests.select(key, *feats)


_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalise_event(c: Column) -> Column:
    """Trim white space of any kind (tabs, non-breaking spaces) and upper-case."""
    return F.upper(F.regexp_replace(c, _EDGE_SPACE, ""))


def form_request_features(form: DataFrame, state: FeatureState, key: str = "request_id") -> DataFrame:
    """42 features of form-dialect requests: timestamps with caller defaults
    (start = submitted_at, end = start + 1 hour), an explicit duration wins and
    is floored at 0, events trimmed and upper-cased, a null cluster read as 1."""
    start = F.coalesce(F.col("start_dt"), F.col("submitted_at"))
    end = F.coalesce(F.col("end_dt"), start + F.expr("INTERVAL 1 HOUR"))
    start_us, end_us = F.unix_micros(start), F.unix_micros(end)
    derived = F.greatest((end_us - start_us).cast("double") / F.lit(1e6), F.lit(0.0))
    explicit = F.greatest(F.nanvl(F.col("job_duration_sec"), F.lit(None).cast("double")), F.lit(0.0))
    duration = F.coalesce(explicit, derived)
    hour = cal.hour_of_day(start_us, "us")
    calendar = {
        "hour_of_day": hour,
        "day_of_week": cal.day_of_week(start_us, "us"),
        "is_peak_hour": cal.peak_flag(hour),
        "time_of_week_sec": cal.time_of_week(start_us, "us"),
    }
    event = F.when(F.col("event").isNull(), F.lit("SCHEDULE")).otherwise(normalise_event(F.col("event")))
    feats = feature_exprs(
        state,
        duration=duration,
        calendar=calendar,
        event=event,
        cluster=F.coalesce(F.col("cluster"), F.lit(1).cast("long")),
        cpi=F.col("cpi"),
        mapi=F.col("mapi"),
    )
    return form.select(key, *feats)


def predict(features: DataFrame, predictor: LinearPredictor, state: FeatureState,
            key: str = "request_id", keep: list[str] | None = None) -> DataFrame:
    """raw_cpu, raw_memory and their clamped versions, one projection."""
    hi = bounds(state)
    cols = [F.col(key)] + [F.col(c) for c in (keep or [])]
    out = []
    for t in ("cpu", "memory"):
        raw = predictor.expression(t)
        out += [raw.alias(f"raw_{t}")]
    scored = features.select(*cols, *out)
    return scored.select(
        *cols, "raw_cpu", "raw_memory",
        clamp(F.col("raw_cpu"), hi["cpu"]).alias("predicted_cpu"),
        clamp(F.col("raw_memory"), hi["memory"]).alias("predicted_memory"),
    )


def audited_predictions(predicted: DataFrame, note: str, key: str = "request_id", digits: int = 6) -> DataFrame:
    """Round predictions half to even and attach the audit note."""
    return predicted.select(
        key,
        F.bround("predicted_cpu", digits).alias("predicted_cpu_request"),
        F.bround("predicted_memory", digits).alias("predicted_memory_request"),
        F.lit(note).alias("confidence_note"),
    )


def physical_units(predicted: DataFrame, cores: float = 96.0, memory_gb: float = 256.0,
                   key: str = "request_id") -> DataFrame:
    """Machine fractions to vCPUs and gigabytes of a reference machine."""
    return predicted.select(
        key,
        (F.col("predicted_cpu") * F.lit(float(cores))).alias("cpu_vcpus"),
        (F.col("predicted_memory") * F.lit(float(memory_gb))).alias("memory_gb"),
    )


def utilisation_bands(predicted: DataFrame, maxima: dict[str, float], low_share: float = 0.5,
                      high_share: float = 0.8, key: str = "request_id") -> DataFrame:
    """Each prediction on a 0-to-max gauge: fraction and low/medium/high band
    (strictly above a threshold moves up a band)."""
    parts = []
    for t in ("cpu", "memory"):
        mx = float(maxima[t])
        v = F.col(f"predicted_{t}")
        band = (
            F.when(v > F.lit(high_share * mx), F.lit("high"))
            .when(v > F.lit(low_share * mx), F.lit("medium"))
            .when(v.isNotNull(), F.lit("low"))
        )
        parts.append(
            predicted.select(
                key, F.lit(t).alias("target"), v.alias("value"),
                F.try_divide(v, F.lit(mx)).alias("fraction"), band.alias("band"),
            )
        )
    return parts[0].unionByName(parts[1])


DEFAULT_REQUIRED = ["scheduling_class", "priority", "max_usage_cpus", "max_usage_memory", "start_time"]


def missing_fields(df: DataFrame, required: list[str]) -> Column:
    """Array of the required fields that are null (or NaN), in the given order."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    names = []
    for c in required:
        miss = F.col(c).isNull()
        if types.get(c) in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        names.append(F.when(miss, F.lit(c)))
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def validate_requests(df: DataFrame, required: list[str] = DEFAULT_REQUIRED, key: str = "request_id") -> DataFrame:
    missing = missing_fields(df, required)
    return df.select(key, missing.alias("missing")).withColumn("valid", F.size("missing") == 0)
