"""Row-level functions on small hand-made rows, including malformed ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rightsize.functions import calendar as cal
from rightsize.functions import dicts
from rightsize.functions.dicts import dict_value
from rightsize.operators import clean
from rightsize.operators.scoring import normalise_event

# Dict texts as the trace stores them, good and malformed (made up for the test).
DICT_CASES = [
    ("{'cpus': 0.02, 'memory': None}", 0.02, None),
    ("{'cpus': 9.5e-07, 'memory': 1}", 9.5e-07, 1.0),
    ("{'cpus': '0.5'}", 0.5, None),
    ("{'memory': 0.25, 'cpus': 0.125}", 0.125, 0.25),
    ("{ 'cpus' :  0.5 ,'memory':0.25 }", 0.5, 0.25),
    ("{'cpus': 0.5, 'memory': 0.25,}", 0.5, 0.25),
    ('{"cpus": 0.5, "memory": 2E-3}', 0.5, 0.002),
    (None, None, None),
    ("", None, None),
    ("{}", None, None),
    ("{'cpus': 0.02", None, None),
    ("{'cpus': 0.03, 'memory'", None, None),
    ("[1, 2]", None, None),
    ("{'cpus': None, 'memory': None}", None, None),
    ("{'cpus': 'abc', 'memory': 0.1}", None, 0.1),
]


def test_dict_parsing(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(DICT_CASES)], "i int, t string")
    got = {r["i"]: (r["c"], r["m"]) for r in df.select(
        "i", dict_value(F.col("t"), "cpus").alias("c"), dict_value(F.col("t"), "memory").alias("m")
    ).collect()}
    for i, (_, c, m) in enumerate(DICT_CASES):
        assert got[i] == (c, m), DICT_CASES[i][0]


def test_default_parsing_gives_zero(spark):
    df = spark.createDataFrame([(None, None, None, None), ("[1, 2]", "{}", "", "{'cpus': 1")],
                               "resource_request string, average_usage string, maximum_usage string, "
                               "random_sample_usage string")
    rows = clean.parse_resource_dicts(df, default=0.0).collect()
    for r in rows:
        assert all(v == 0.0 for v in r)


def test_calendar_edges(spark):
    df = spark.createDataFrame([(0,), (-1_000_000,), (None,)], "t long")
    r = df.select(
        cal.day_of_week(F.col("t")).alias("dow"), cal.time_of_week(F.col("t")).alias("tow"),
        cal.hour_of_day(F.col("t")).alias("h"),
    ).collect()
    assert (r[0]["dow"], r[0]["tow"], r[0]["h"]) == (3, 0, 0)
    assert (r[1]["dow"], r[1]["tow"], r[1]["h"]) == (2, 604_799, 23)
    assert r[2]["dow"] is None


def test_peak_flag(spark):
    df = spark.createDataFrame([(8,), (9,), (17,), (18,)], "h int")
    assert [r[0] for r in df.select(cal.peak_flag(F.col("h"))).collect()] == [0, 1, 1, 0]


def test_duration(spark):
    df = spark.createDataFrame(
        [(10_000_000, 5_000_000), (0, None), (5, 9_223_372_036_854_775_807), (-9_000_000_000_000_000_000, 9_000_000_000_000_000_000)],
        "s long, e long")
    got = [r[0] for r in df.select(cal.duration_seconds(F.col("s"), F.col("e"))).collect()]
    assert got[0] == 0.0 and got[1] == 0.0
    assert got[2] == pytest.approx((9_223_372_036_854_775_807 - 5) / 1e6)
    assert got[3] == pytest.approx(1.8e13)


def test_timestamp_range(spark):
    df = spark.createDataFrame([(0,), (9_223_372_036_854_775_807,), (None,)], "t long")
    got = [r[0] for r in df.select(cal.to_timestamp(F.col("t"))).collect()]
    assert got[0] is not None and got[1] is None and got[2] is None


def test_coerce_types(spark):
    df = spark.createDataFrame([("3.7",), ("x",), (None,)], "priority string")
    got = [r[0] for r in clean.coerce_types(df, ["priority"], [], None).collect()]
    assert got == [3, 0, 0]


def test_event_normalisation(spark):
    # Made-up form inputs with tabs and a non-breaking space.
    df = spark.createDataFrame([(" evict ",), (" Queue\t",), ("NEW",)], "e string")
    assert [r[0] for r in df.select(normalise_event(F.col("e"))).collect()] == ["EVICT", "QUEUE", "NEW"]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,)], "x double")
    got = [r[0] for r in clean.nan_to_null(df).collect()]
    assert got[0] is None and got[1] == 1.0 and not any(isinstance(g, float) and math.isnan(g) for g in got)


def test_csv_reader_round_trip(spark, sf0001, tmp_path):
    """A trace written as headed CSV (dict texts quoted, columns reordered)
    reads back to the same typed rows as the Parquet table."""
    from rightsize.operators.clean import typed_trace
    from rightsize.sources.tables import read_table, read_trace_csv

    raw = read_table(spark, sf0001, "job_trace")
    cols = raw.columns
    shuffled = [cols[0]] + list(reversed(cols[1:]))
    path = str(tmp_path / "trace_csv")
    raw.select(*shuffled).write.option("header", True).option("escape", '"').csv(path)
    back = read_trace_csv(spark, path)
    a = typed_trace(raw).orderBy("row_id").collect()
    b = typed_trace(back).orderBy("row_id").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for k in x.asDict():
            vx, vy = x[k], y[k]
            if isinstance(vx, float):
                assert vy == pytest.approx(vx, rel=1e-12), k
            elif vx == "" or vx is None:
                assert vy in ("", None), k
            else:
                assert vx == vy, k


def test_one_hot_apply_brute_force(spark, sf001):
    from rightsize.plans import scoring_jobs
    from rightsize.plans.common import live_jobs, manifest

    m = manifest(spark, sf001)
    out = {r["row_id"]: r for r in scoring_jobs.one_hot_apply(spark, sf001).collect()}
    live = {r["row_id"]: r for r in live_jobs(spark, sf001).select("row_id", "event", "cluster").collect()}
    assert set(out) == set(live)
    for rid, r in live.items():
        for c in m["event_columns"]:
            assert out[rid][c] == int(r["event"] == c[len("event_"):])
        for c in m["cluster_columns"]:
            assert out[rid][c] == int(r["cluster"] is not None and str(r["cluster"]) == c[len("cluster_"):])


def test_quarantine_lists_unreadable_texts(spark):
    # Made-up malformed dict texts for the test.
    rows = [(1, "{'cpus': 0.1, 'memory': 0.2}", "{}", None, ""),
            (2, "[1, 2]", "{'cpus': 0.1}", "{'cpus': 0.1", "{'cpus': None, 'memory': None}")]
    df = spark.createDataFrame(rows, "row_id long, resource_request string, average_usage string, "
                                     "maximum_usage string, random_sample_usage string")
    got = sorted((r["row_id"], r["column"]) for r in clean.dict_quarantine(df).collect())
    assert got == [(1, "average_usage"), (2, "maximum_usage"), (2, "random_sample_usage"), (2, "resource_request")]


def test_resource_numbers_read_texts_and_records_alike(spark):
    from rightsize.operators.clean import resource_numbers

    record = "struct<memory: double, cpus: double>"  # fields in another order
    rows = [
        (1, "{'cpus': 0.5, 'memory': 0.25}", (0.25, 0.5), None, ""),
        (2, None, None, (None, 0.125), "{'memory': 1e-3"),
    ]
    df = spark.createDataFrame(
        rows, f"row_id long, resource_request string, average_usage {record}, maximum_usage {record}, "
        "random_sample_usage string")
    got = [tuple(r) for r in resource_numbers(df).orderBy("row_id").collect()]
    assert got == [(1, 0.5, 0.25, 0.5, 0.25, 0.0, 0.0, 0.0, 0.0), (2, 0.0, 0.0, 0.0, 0.0, 0.125, 0.0, 0.0, 0.0)]


def test_usual_dict_texts_are_cut_as_the_patterns_read_them(spark):
    # Made-up texts for the test, some of them damaged.
    values = ["0.25", "1.", ".5", "-2E-3", "+1", "None", "NaN", "1d", "1e", "", " 1", "'1'", "1e999", "1-2", "1\n"]
    texts = [f"{{'cpus': {v}, 'memory': {w}}}{end}" for v in values for w in values for end in ("", " ", "}")]
    texts += [None, "{'cpus': 1, 'cpus': 4, 'memory': 3}", "{'cpus': 1, 'memory': 2, 'memory': 3}", "{'cpus': 1, 'memory': 2, 'disk': 3}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for key in ("cpus", "memory"):
        number = F.regexp_extract("t", dicts.value_pattern(key), 1)
        by_pattern = F.when(F.col("t").rlike(dicts.DICT_LITERAL), number.try_cast("double"))
        assert df.where(~dicts.dict_value(F.col("t"), key).eqNullSafe(by_pattern)).collect() == []
    usual = dicts._usual(F.col("t"))[0]
    assert df.where(usual).count() == 49  # seven of the values are right, for either key
