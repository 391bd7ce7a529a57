"""Generated-input properties: dict parsing, calendar arithmetic, de-duplication."""

from __future__ import annotations

import ast

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rightsize.functions.dicts import dict_value

_space = st.sampled_from(["", " ", "  ", "\t"])
_number = st.one_of(
    st.integers(min_value=0, max_value=10**6).map(str),
    st.floats(min_value=0, max_value=1e6, allow_nan=False, allow_infinity=False).map(repr),
    st.floats(min_value=1e-9, max_value=1e-3).map(lambda x: f"{x:e}"),
)
_value = st.one_of(
    _number,
    _number.map(lambda s: f"'{s}'"),
    st.just("None"),
    st.just("'abc'"),
)


@st.composite
def dict_texts(draw):
    keys = draw(st.lists(st.sampled_from(["cpus", "memory", "other"]), unique=True, max_size=3))
    items = []
    for k in keys:
        q = draw(st.sampled_from(["'", '"']))
        items.append(f"{q}{k}{q}{draw(_space)}:{draw(_space)}{draw(_value)}")
    body = ("," + draw(_space)).join(items)
    if items and draw(st.booleans()):
        body += ","
    text = "{" + draw(_space) + body + draw(_space) + "}"
    cut = draw(st.integers(min_value=0, max_value=3))
    # Made-up damage for the test: sometimes drop the closing characters.
    return text[: len(text) - cut] if cut and draw(st.booleans()) else text


def _python_reading(text: str, key: str):
    try:
        d = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    if not isinstance(d, dict):
        return None
    v = d.get(key)
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.data_too_large, HealthCheck.too_slow])
@given(st.lists(dict_texts(), min_size=100, max_size=100))
def test_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["c"], r["m"]) for r in df.select(
        "i", dict_value(F.col("t"), "cpus").alias("c"), dict_value(F.col("t"), "memory").alias("m")).collect()}
    for i, t in enumerate(texts):
        want = (_python_reading(t, "cpus"), _python_reading(t, "memory"))
        assert got[i] == want, t


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.data_too_large, HealthCheck.too_slow])
@given(st.lists(st.integers(min_value=-(6 * 10**16), max_value=2 * 10**17), min_size=200, max_size=200))
def test_calendar_matches_python_datetime(spark, micros):
    import datetime as dt

    from rightsize.functions import calendar as cal

    df = spark.createDataFrame([(i, m) for i, m in enumerate(micros)], "i int, t long")
    got = {r["i"]: r for r in df.select(
        "i", cal.hour_of_day(F.col("t")).alias("h"), cal.day_of_week(F.col("t")).alias("d"),
        cal.time_of_week(F.col("t")).alias("w")).collect()}
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for i, m in enumerate(micros):
        when = epoch + dt.timedelta(microseconds=m)
        assert got[i]["h"] == when.hour
        assert got[i]["d"] == when.weekday()
        assert got[i]["w"] == (m // 1_000_000) % 604_800


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.data_too_large, HealthCheck.too_slow])
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 50), st.integers(0, 5)), min_size=50, max_size=300))
def test_latest_row_wins(spark, rows):
    from rightsize.operators.clean import dedupe_latest

    # Key 0 is made hot on purpose: it repeats with many arrival times.
    rows = rows + [(0, a, a % 3) for a in range(60)]
    df = spark.createDataFrame(rows, "k long, arrival long, v long").repartition(4)
    got = {r["k"]: (r["arrival"], r["v"]) for r in dedupe_latest(df, "k", "arrival").collect()}
    want = {}
    for k, a, v in rows:
        if k not in want or (a, v) > want[k]:
            want[k] = (a, v)
    assert {k: w[0] for k, w in want.items()} == {k: g[0] for k, g in got.items()}
