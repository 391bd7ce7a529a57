"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and of each its mean and its deviation from it
are kept.  Their products bound the inner product from above (by Cauchy-Schwarz
within segments), so most candidates fall at a coarse resolution, more at finer
ones, and exact products are taken of the survivors only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rightsize.llm.common import stored

QUERIES = 8192  # queries held by a task at once
PILOT = 2048  # vectors that give each query its first threshold
TILE = 1 << 20  # query-candidate pairs looked at together
RESOLUTIONS = (1, 4, 16)  # segments


def quantised(column: pa.Array, scale: float, width: int | None = None) -> np.ndarray:
    """floor(scale * x) of each component, shorter vectors filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    for row, part in zip(out, np.split(flat, np.cumsum(sizes)[:-1])):
        row[: len(part)] = part[:width]
    return out


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of each segment; products of two rows bound the vectors' product."""
    columns = []
    for part in np.array_split(vectors.astype(np.float64), min(segments, max(1, vectors.shape[1])), axis=1):
        mean = part.mean(axis=1, keepdims=True) if part.shape[1] else np.zeros((len(part), 1))
        columns += [mean[:, 0] * np.sqrt(part.shape[1]), np.sqrt(((part - mean) ** 2).sum(axis=1))]
    return np.stack(columns, axis=1)


def _best(query: np.ndarray, score: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best rows of each query, ties to the smaller id."""
    order = np.lexsort((name, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


class _Search:
    """Running top k of a block of queries over batches of candidates."""

    def __init__(self, names: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.names, self.vectors, self.k = names, vectors, k
        self.levels = [statistics(vectors, s) for s in RESOLUTIONS]
        self.least = np.full(len(names), -np.inf)
        self.found = tuple(np.empty(0, np.int64) for _ in range(3))

    def add(self, names: np.ndarray, vectors: np.ndarray, keep: bool = True) -> None:
        """Take in candidates; with ``keep=False`` only their thresholds stay."""
        levels = [statistics(vectors, s) for s in RESOLUTIONS]
        step = max(1, TILE // max(1, len(self.names)))
        for at in range(0, len(names), step):
            part = slice(at, at + step)
            bound = self.levels[0] @ levels[0][part].T
            q, c = np.nonzero(bound * (1 + 1e-9) + 1 >= self.least[:, None])
            c += at
            for mine, theirs in zip(self.levels[1:], levels[1:]):
                bound = np.einsum("ij,ij->i", mine[q], theirs[c])
                left = bound + np.abs(bound) * 1e-9 + 1 >= self.least[q]
                q, c = q[left], c[left]
            other = self.names[q] != names[c]
            q, c = q[other], c[other]
            score = np.einsum("ij,ij->i", self.vectors[q], vectors[c])
            rows = [np.concatenate(x) for x in zip(self.found, (q, score, names[c]))]
            best = _best(*rows, self.k)
            self.found = tuple(x[best] for x in rows)
            counts = np.bincount(self.found[0], minlength=len(self.names))
            full = np.flatnonzero(counts >= self.k)
            self.least[full] = np.maximum(self.least[full], self.found[1][np.cumsum(counts)[full] - 1])
        if not keep:
            self.found = tuple(x[:0] for x in self.found)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, id_col, score``: the k best other rows of every query row.

    Scores are integer products of ``floor(scale * x)``.  Vectors that are
    null or hold a null or a non-finite number, and rows without an id, take no
    part; a shorter vector counts as filled with zeros.  Rows that share the
    query's id are its own.  Queries are taken in blocks of bounded size, each
    against all rows.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("q"))
    queries = stored(rows.filter("q").select("id", "v").dropDuplicates(["id"]), "queries")
    blocks = -(-queries.count() * 5 // (4 * QUERIES)) or 1  # a fifth of slack for uneven hashing
    found = None
    for block in range(blocks):
        asked = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        column = asked["v"].combine_chunks()
        names, mine = asked["id"].to_numpy(), quantised(column, scale)
        search = _Search(names, mine, k)
        search.add(names[:PILOT], mine[:PILOT], keep=False)
        shared = vectors.sparkSession.sparkContext.broadcast((names, mine, search.least))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, mine, least = shared.value
            search = _Search(names, mine, k)
            search.least = least.copy()
            for batch in batches:
                search.add(batch.column(0).to_numpy(), quantised(batch.column(1), scale, mine.shape[1]))
            q, score, name = search.found
            yield pa.RecordBatch.from_pydict({"query_id": names[q], "id": name, "score": score})

        part = rows.select("id", "v").mapInArrow(run, "query_id long, id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
