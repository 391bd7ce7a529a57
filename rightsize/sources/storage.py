"""Storage layout of the tables the jobs write.

* The typed trace is Parquet partitioned by ``cluster`` and event ``day``, so
  filters on either prune whole folders.  Rows are rebalanced by (cluster,
  day) before the write: adaptive execution splits a hot cluster-day over
  several tasks and merges small ones, so folders get few, evenly sized files.
* The live trace is one Parquet table partitioned by ranges of ``row_id``.  A
  batch of arrivals is merged into it by rewriting only the ranges it touches;
  redeliveries carry ids near the newest ones, so the old history stays as it is.
* Other streams write every micro-batch to its own folder (``batch_id=N``),
  overwritten if the batch is replayed.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rightsize.functions import calendar as cal
from rightsize.operators.clean import dedupe_latest
from rightsize.sources.schema import DICT_COLUMNS, JOB_TRACE, TYPED_TRACE_COLUMNS

MAX_RECORDS_PER_FILE = 5_000_000
ROWS_PER_RANGE = 1_000_000  # row_ids in a partition of the live trace
#: Names that Spark's Parquet writer gives to what it makes.
_WRITTEN = re.compile(r"_SUCCESS|_temporary|part-\d{5}-.+\.parquet|\w+=.*|\..+\.crc|\.spark-staging-.+")


def typed_trace_schema(extra: list[tuple[str, object]] = ()) -> StructType:
    """Schema of the typed trace (plus any extra columns)."""
    fields = []
    parsed = {name for pair in DICT_COLUMNS.values() for name in pair}
    for name in TYPED_TRACE_COLUMNS:
        dtype = DoubleType() if name in parsed else JOB_TRACE[name].dataType
        fields.append(StructField(name, dtype, True))
    for name, dtype in extra:
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier table there.

    Only what a write left there is replaced: a finished table, or the
    ``_temporary`` folder, part files and partition folders of one that was
    stopped.  A folder that holds anything else is left alone and the write
    fails instead.
    """
    spark = df.sparkSession
    if is_directory(spark, path) and not all(_WRITTEN.fullmatch(name) for name in names_in(spark, path)):
        raise FileExistsError(f"{path} holds files that are not a written table; not replacing it")
    w = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def with_event_day(df: DataFrame, unit: str = "us") -> DataFrame:
    return df.withColumn("day", cal.day_number(F.col("time"), unit))


def write_typed_trace(typed: DataFrame, path: str, unit: str = "us") -> None:
    """Write the typed trace partitioned by cluster and event day."""
    d = with_event_day(typed, unit)
    spread = d.hint("rebalance", "cluster", "day")
    overwrite(spread, path, ["cluster", "day"])


def read_typed_trace(spark: SparkSession, path: str, extra: list[tuple[str, object]] = ()) -> DataFrame:
    schema = typed_trace_schema(extra)
    fields = list(schema.fields)
    # The partition folders carry cluster and day.
    file_schema = StructType([f for f in fields if f.name != "cluster"] + [
        StructField("cluster", LongType(), True), StructField("day", LongType(), True)
    ])
    df = spark.read.schema(file_schema).parquet(path)
    return df.select(*[f.name for f in fields])


def _live_schema() -> StructType:
    return typed_trace_schema([("arrival_time", LongType())])


def read_live_trace(spark: SparkSession, root: str) -> DataFrame:
    """The merged trace under ``root``: history and arrived events, one row per row_id."""
    path = os.path.join(root, "trace")
    return spark.read.schema(_live_schema().add("id_range", LongType())).parquet(path).drop("id_range")


def merge_live_trace(rows: DataFrame, root: str) -> None:
    """Merge typed rows into the live trace under ``root`` by row_id.

    Of rows with one row_id the latest arrival stays, the given one in a tie.
    The ranges of row_ids that ``rows`` touch are first written in full beside
    the table, then noted as pending, then put in place.  A merge that stops
    half-way is finished from there by :func:`finish_merge`, so no stored row
    is ever lost, and merging the same rows again changes nothing.
    """
    spark = rows.sparkSession
    given = rows.withColumns({"id_range": F.floor(F.col("row_id") / ROWS_PER_RANGE), "given": F.lit(1)})
    if path_exists(spark, os.path.join(root, "trace")):
        stored = spark.read.schema(_live_schema().add("id_range", LongType())).parquet(os.path.join(root, "trace"))
        touched = stored.join(given.select("id_range").distinct(), "id_range", "left_semi")
        given = given.unionByName(touched.withColumn("given", F.lit(0)))
    newest = given.withColumn("order", F.struct("arrival_time", "given"))
    merged = dedupe_latest(newest, "row_id", "order").drop("order", "given")
    beside = os.path.join(root, "pending", uuid.uuid4().hex)
    overwrite(merged.hint("rebalance", "id_range"), beside, ["id_range"])
    _note_pending(spark, root, beside)
    if finish_merge(spark, root):
        written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(beside)  # by this call, and in place now
        written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(written, True)


def finish_merge(spark: SparkSession, root: str) -> bool:
    """Put the ranges of a pending merge in place; whether there was one."""
    note = os.path.join(root, "pending_merge")
    noted = [r[0] for r in spark.read.text(note).collect()] if path_exists(spark, os.path.join(note, "_SUCCESS")) else []
    for beside in filter(None, noted):
        new = spark.read.schema(_live_schema().add("id_range", LongType())).parquet(beside)
        new.hint("rebalance", "id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "id_range").parquet(os.path.join(root, "trace"))
        _note_pending(spark, root, "")
        return True
    return False


def _note_pending(spark: SparkSession, root: str, beside: str) -> None:
    spark.createDataFrame([(beside,)], "path string").coalesce(1).write.mode("overwrite").text(os.path.join(root, "pending_merge"))


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={int(batch_id)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def names_in(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath)]
