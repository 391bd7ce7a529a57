"""Shared folder and table helpers of the corpus operators."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder that every executor can reach, removed when the session's JVM ends.

    It lies under ``spark.checkpoint.dir``.  Only a local session, whose tasks
    share this machine's disk, may leave that setting out.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.gettempdir()
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return re.sub("^file:/+", "file:///", files.makeQualified(path).toString())


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df`` written once to the shared folder and read back.

    Later stages then restart from files instead of recomputing, which also
    survives the loss of executors.
    """
    path = f"{new_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(rows: DataFrame, *by: Column, amount: str | None = None) -> DataFrame:
    """``rows`` written in the global order of ``by``, with ``place`` (from 0) and ``before``.

    ``before`` is the sum of the long column ``amount`` over the rows ahead.
    Each task numbers a range of rows; only the tasks' totals meet, one row per
    task.  ``rows`` is read twice, so it should be a stored table.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = pc.fill_null(batch.column(amount), 0).to_numpy(zero_copy_only=False) if amount else np.zeros(batch.num_rows, np.int64)
            ends = total + np.cumsum(sizes)
            added = np.full(batch.num_rows, task), place + np.arange(batch.num_rows), ends - sizes, ends
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added)], [*batch.schema.names, "task", "place", "before", "after"])
            place, total = place + batch.num_rows, int(ends[-1]) if len(ends) else total

    schema = StructType([*rows.schema, *(StructField(name, LongType()) for name in ("task", "place", "before", "after"))])
    local = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(number, schema), "ordered")
    ends = local.groupBy("task").agg(F.max("place") + 1, F.max("after")).orderBy("task").collect()
    starts, at = [], (0, 0)
    for task, n, total in ends:
        starts.append((task, *at))
        at = at[0] + n, at[1] + total
    found = rows.sparkSession.createDataFrame(starts, "task long, first long, ahead long")
    return local.join(F.broadcast(found), "task").select(
        *rows.columns, (F.col("place") + F.col("first")).alias("place"), (F.col("before") + F.col("ahead")).alias("before")
    )


def text_blocks(batches: Iterator[pa.RecordBatch], text: int, size: int) -> Iterator[pa.Table]:
    """Rows put together until their texts, in column ``text``, reach ``size`` characters."""
    held, amount = [], 0
    for batch in batches:
        lengths = np.cumsum(np.nan_to_num(pc.utf8_length(batch.column(text)).to_numpy(zero_copy_only=False)))
        at = 0
        while at < batch.num_rows:
            before = lengths[at - 1] if at else 0
            end = min(batch.num_rows, int(np.searchsorted(lengths, before + size - amount)) + 1)
            held.append(batch.slice(at, end - at))
            amount += lengths[end - 1] - before
            at = end
            if amount >= size:
                yield pa.Table.from_batches(held)
                held, amount = [], 0
    if held:
        yield pa.Table.from_batches(held)


def write_files(
    df: DataFrame, folder: str, suffix: str, write: Callable[[BinaryIO, Iterator[pa.RecordBatch]], int]
) -> list[tuple[str, int]]:
    """One file per partition of ``df``, as ``(path, what write returned)`` in partition order.

    Each attempt of a task writes a file of its own, and only those of
    successful attempts are listed, so lost executors and repeated tasks do no
    harm.  Any file system that pyarrow can open will do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        files, root = FileSystem.from_uri(folder)
        name = f"part-{task:05d}-{uuid.uuid4().hex}{suffix}"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            amount = write(out, batches)
        yield pa.RecordBatch.from_pydict({"task": [task], "path": [f"{folder}/{name}"], "amount": [amount]})

    rows = df.mapInArrow(run, "task long, path string, amount long").collect()
    return [(row.path, row.amount) for row in sorted(rows)]


def read_files(
    spark: SparkSession, files: list[tuple[str, int]], schema: str,
    read: Callable[[BinaryIO, str, int], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """What ``read(stream, path, number)`` yields for every ``(path, number)``, each file in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, number in zip(*batch.to_pydict().values()):
                source, name = FileSystem.from_uri(path)
                with source.open_input_file(name) as stream:
                    yield from read(stream, path, number)

    listed = spark.createDataFrame(files, "path string, number long").repartition(max(1, len(files)))
    return listed.mapInArrow(run, schema)
