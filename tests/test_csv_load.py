"""Loading of CSV lines against Python's csv module and on damaged lines."""

from __future__ import annotations

import csv
import math
import os
import re

import pytest

from rightsize.plans.csv_load import load_trace_csv, parse_lines
from rightsize.sources.schema import JOB_TRACE

HEADER = ",".join(JOB_TRACE.names)


def parsed_by_hand(header, line):
    """What a line says, or its fault."""
    if line is None or line.count('"') % 2:
        return "fields", None
    names, fields = header.split(","), next(csv.reader([line]), [""])
    if len(names) != len(fields):
        return "fields", None
    row = dict(zip(names, fields))
    for column in JOB_TRACE:
        text, kind = row.get(column.name) or None, column.dataType.simpleString()
        if text is not None and kind == "bigint":
            if not re.fullmatch("-?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
                return "value", None
            text = int(text)
        elif text is not None and kind == "double":
            if not re.fullmatch(r"-?[0-9.]+([eE][-+]?[0-9]+)?", text):
                return "value", None
            text = float(text)
        row[column.name] = text
    return ("value", None) if row["row_id"] is None else (None, tuple(row[c] for c in JOB_TRACE.names))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_line_reads_as_by_the_csv_module(spark, data_root, scale, tmp_path):
    tables = os.path.join(data_root, scale)
    given = spark.read.parquet(os.path.join(tables, "trace_csv.parquet")).collect()
    got = {r.line_id: r for r in load_trace_csv(spark, tables, str(tmp_path / "csv")).collect()}
    assert len(got) == len(given)
    for row in given:
        fault, values = parsed_by_hand(row.header, row.line)
        assert (got[row.line_id].fault, tuple(got[row.line_id][2:])) == (fault, values or (None,) * len(JOB_TRACE)), row.line
    bad = spark.read.parquet(str(tmp_path / "csv" / "quarantine"))
    assert {r.line_id for r in bad.collect()} == {i for i, r in got.items() if r.fault}
    assert spark.read.parquet(str(tmp_path / "csv" / "trace")).count() == len(given) - bad.count()


def test_made_up_damaged_lines(spark):
    header = "row_id,event,sample_rate,cluster,user"
    lines = {
        '1,"a, ""b"" \\",1e-3,2,': (None, 'a, "b" \\', 0.001, 2, None), "-5, x ,,,": (None, " x ", None, None, None),
        '1,"open,1,2,': ("fields",), "1,x,1": ("fields",), "1,x,1,2,u,": ("fields",), ",x,1,2,u": ("value",), "1,x,1.5x,2,u": ("value",),
        "9223372036854775808,x,1,2,u": ("value",), "1,x,1,2.0,u": ("value",), "": ("fields",), "1,x, 1,2,u": ("value",), None: ("fields",),
    }
    df = spark.createDataFrame([(i, header, line) for i, line in enumerate(lines)], "line_id long, header string, line string")
    for row in parse_lines(df).collect():
        want = lines[row.line]
        assert row.fault == want[0], row.line
        assert (row.event, row.sample_rate, row.cluster, row.user) == (want[1:] or (None,) * 4)
        assert math.isfinite(row.sample_rate or 0)
