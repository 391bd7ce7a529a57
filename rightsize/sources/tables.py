"""Reading the trace tables and locating where jobs write their outputs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsize.sources.schema import JOB_TRACE, TABLE_SCHEMAS

OUTPUT_DIR_CONF = "spark.rightsize.outputDir"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table with its declared schema (never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_trace_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a raw trace exported as headed CSV.

    The first column is the row id; dict fields are quoted because they hold
    commas.  Columns are matched by header name and cast to the declared
    schema, so a file whose column order differs still reads correctly.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    first = raw.columns[0]
    if first != "row_id":
        raw = raw.withColumnRenamed(first, "row_id")
    cols = []
    for field in JOB_TRACE.fields:
        if field.name in raw.columns:
            cols.append(raw[field.name].try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def output_root(spark: SparkSession) -> str:
    """Shared folder where jobs write their tables.

    Taken from ``spark.rightsize.outputDir`` when set, else a folder under the
    cluster's ``spark.checkpoint.dir``.  Only a local session may leave both
    out; it writes to Spark's warehouse folder.
    """
    conf = spark.conf
    explicit = conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if ckpt:
        return os.path.join(ckpt, "rightsize-tables")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints (streams, lineage cuts)."""
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if ckpt:
        return ckpt
    return os.path.join(output_root(spark), "_checkpoints")


def job_dir(spark: SparkSession, name: str, run: str | None = None) -> str:
    """Folder owned by one named job; ``run`` separates independent runs."""
    base = os.path.join(output_root(spark), name)
    return os.path.join(base, run) if run else base


def location_key(spark: SparkSession, tables_dir: str) -> str:
    """Short name for a tables folder, the same as long as it stays in its place.

    Outputs and stream checkpoints are kept apart by it: two inputs never share
    a folder, and new files in a table don't start a stream afresh.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.sha256(files.makeQualified(path).toString().encode()).hexdigest()[:16]


def fresh_run_id() -> str:
    return uuid.uuid4().hex[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` usable, reusing the configured shared folder."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    path = checkpoint_root(spark)
    sc.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that later steps reuse many times.

    The frame is written to the session's reliable checkpoint folder (the
    cluster's shared ``spark.checkpoint.dir``), so a lost executor re-reads it
    instead of recomputing the whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
