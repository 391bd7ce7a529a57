"""Loading a CSV export of the trace line by line, damaged lines set aside."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from rightsize.operators.clean import typed_trace
from rightsize.sources import storage
from rightsize.sources.schema import JOB_TRACE
from rightsize.sources.tables import job_dir, location_key, read_table

LONG = r"^-?[0-9]+$"
DOUBLE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def split_csv(line: Column) -> Column:
    """The fields of one line of CSV, null where a quote stays open.

    Cutting the line at its quotes leaves text outside and inside of quotes in
    turn; only commas outside become line breaks, which no field can hold.
    """
    parts = F.split(line, '"', -1)
    marked = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", "\n")).otherwise(part))
    fields = F.split(F.array_join(marked, '"'), "\n", -1)
    plain = F.transform(fields, lambda f: F.when(f.rlike('(?s)^".*"$'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(F.size(parts) % 2 == 1, plain)


def parse_lines(lines: DataFrame) -> DataFrame:
    """``line_id, line, fault`` and the trace columns of every line of ``lines``.

    ``header`` names the columns in the order of that line.  ``fault`` is
    'fields' when the line is null, a quote stays open or the number of fields
    is another than the header's, and 'value' when a number can't be read or
    there is no row_id; all trace columns are null then.
    """
    cut = lines.select("line_id", "line", F.split("header", ",", -1).alias("names"), split_csv(F.col("line")).alias("fields"))
    texts, values, unread = {}, {}, F.lit(False)
    for column in JOB_TRACE:
        text = F.get("fields", (F.array_position("names", F.lit(column.name)) - 1).cast("int"))
        texts[column.name] = F.when(text != "", text).alias(column.name)
        values[column.name] = F.col(column.name)
        if isinstance(column.dataType, (LongType, DoubleType)):
            pattern = LONG if isinstance(column.dataType, LongType) else DOUBLE
            values[column.name] = F.when(F.col(column.name).rlike(pattern), F.col(column.name).try_cast(column.dataType))
            unread |= F.col(column.name).isNotNull() & values[column.name].isNull()
    broken = F.col("fields").isNull() | (F.size("fields") != F.size("names"))
    read = cut.select("line_id", "line", broken.alias("broken"), *texts.values())
    fault = F.when(F.col("broken"), "fields").when(unread | F.col("row_id").isNull(), "value")
    found = read.select("line_id", "line", fault.alias("fault"), *(v.alias(c) for c, v in values.items()))
    return found.select("line_id", "line", "fault", *(F.when(F.col("fault").isNull(), F.col(c)).alias(c) for c in values))


def load_trace_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which lines of a CSV export could be read, and what do they say?

    Lines are parsed once into ``lines``; the good ones become a typed trace
    under ``trace``, the others go to ``quarantine`` with their fault and text.
    """
    root = out_dir or job_dir(spark, "trace_csv", location_key(spark, tables_dir))
    parsed = os.path.join(root, "lines")
    storage.overwrite(parse_lines(read_table(spark, tables_dir, "trace_csv")), parsed)
    lines = spark.read.parquet(parsed)
    storage.write_typed_trace(typed_trace(lines.where("fault IS NULL")), os.path.join(root, "trace"))
    storage.overwrite(lines.where("fault IS NOT NULL").select("line_id", "fault", "line"), os.path.join(root, "quarantine"))
    return lines.drop("line")
