"""Harmonic packing of documents into fixed-length training sequences.

Lengths fall into classes up to ``capacity // k``, and a bin of class ``k`` holds
exactly ``k`` pieces.  Each task numbers its own pieces class by class, so the
bins follow from counts alone and no token is shuffled.  A document is cut only
where its class would leave much room unused, and not into tiny pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rightsize.llm.common import stored
from rightsize.llm.tokenizer import encoder

LEAST = 32  # tokens in a piece of a cut document
CUT = 1 / 512  # of a sequence may stay empty to save a cut


@cache
def _first_piece(length: int, capacity: int) -> tuple[float, int, int]:
    """``cost, size, k`` of the first piece of the cheapest cut; costs are unused places and ``CUT`` for each cut."""
    k = capacity // length if length <= capacity else 0
    best = (capacity / k - length, length, k) if k else (inf, 0, 0)
    for k in range(capacity // length + 1, capacity // LEAST + 1):
        size = capacity // k
        cost = capacity / k - size + CUT * capacity
        if cost < best[0] and LEAST <= length - size <= capacity:
            best = min(best, (cost + _first_piece(length - size, capacity)[0], size, k))
    return best


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """``size, k`` of the pieces of a document, of ``LEAST`` tokens or more unless it is shorter itself."""
    while length >= capacity + LEAST:
        yield capacity, 1
        length -= capacity
    while length:
        _, size, k = _first_piece(length, capacity)
        yield size, k
        length -= size


def _fill(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Place left-over pieces, longest first, where they leave the least room."""
    free: list[int] = []
    bins, offsets = [], []
    pieces = pieces.sort_values(["length", "task", "at"], ascending=[False, True, True])
    for size in pieces["length"]:
        fits = [(room, i) for i, room in enumerate(free) if room >= size]
        room, i = min(fits) if fits else (capacity, len(free))
        if not fits:
            free.append(capacity)
        bins.append(i)
        offsets.append(capacity - room)
        free[i] -= size
    return pieces.assign(sequence_id=pieces["full"] + bins, offset=offsets)


def pack(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of every document, with its place in a sequence.

    Columns: the id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset``.  A null or empty text is the end id alone;
    repeated rows are packed like any other.  At most ``k - 1`` pieces of each
    class are left over in the whole corpus (under 10,000 at capacity 2048),
    which one task places.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, end = TaskContext.get().partitionId(), Counter(), end_id.to_bytes(4, "little")
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = encode(text.as_py()) + end, 0
                for size, k in cut(total := len(ids) // 4, capacity):
                    rows.append((doc, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)]), total, task, k, seen[k]))
                    seen[k] += 1
                    start += size
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "task", "k", "at"]
    types = [pa.int64()] * len(names)
    schema = ", ".join(f"`{n}` long" for n in names)
    pieces = stored(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema), "pieces")

    counts = pieces.groupBy("task", "k").agg(F.count("*").alias("n"))
    classes = counts.groupBy("k").agg(F.sum("n").alias("total")).withColumn("bins", F.floor(F.col("total") / F.col("k")))
    first = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.withColumns({
        "base": F.coalesce(F.sum("bins").over(first), F.lit(0)),
        "full": F.sum("bins").over(Window.partitionBy()),
    })
    earlier = Window.partitionBy("k").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(classes, "k").drop("n", "total")
    placed = pieces.join(places, ["task", "k"]).withColumn("rank", F.col("before") + F.col("at"))
    full = F.col("rank") < F.col("bins") * F.col("k")
    out = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    ahead = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    regular = placed.filter(full).withColumn("sequence_id", F.col("base") + F.floor(F.col("rank") / F.col("k")))
    regular = regular.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
    rest = placed.filter(~full).select(*names, "full").groupBy("full").applyInPandas(
        lambda pdf: _fill(pdf, capacity)[out], ", ".join(f"`{n}` long" for n in out)
    )
    return regular.select(out).union(rest)
