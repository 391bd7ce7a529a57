"""Near-duplicate documents by SimHash fingerprints and deletion variants.

Fingerprints that differ in at most ``d`` of 64 bits are cut into ``d // 2 + 1``
segments, so at least one segment differs in at most one bit.  Each segment is
indexed as it is and once per bit with that bit left out; equal keys bring
candidates together, and their full distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsize.llm.common import stored
from rightsize.llm.components import connected_components

BLOCK = 512  # members of a crowded key compared in one piece


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint of the word shingles of a text, 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fp`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp)], [id_col, "fp"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` long, fp long")


def _keys(prints: DataFrame, distance: int) -> DataFrame:
    """``fp, key, side``: every segment whole (side null) and with each bit left out (side: that bit)."""
    segments, cuts = distance // 2 + 1, []
    edges = [64 * i // segments for i in range(segments + 1)]
    for low, high in zip(edges, edges[1:]):
        whole = (1 << high) - (1 << low)
        cuts += [(whole, 0), *((whole - (1 << bit), 1 << bit) for bit in range(low, high))]
    signed = np.array(cuts, np.uint64).view(np.int64).tolist()
    cut = F.array(*(F.struct(F.lit(keep).alias("keep"), F.lit(hole).alias("hole")) for keep, hole in signed))
    side = F.when(F.col("hole") != 0, (F.col("fp").bitwiseAND(F.col("hole")) != 0).cast("int"))
    return prints.select("fp", F.inline(cut)).select(
        "fp", F.xxhash64("keep", F.col("fp").bitwiseAND(F.col("keep"))).alias("key"), side.alias("side")
    )


def _group_links(key: np.ndarray, fp: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint with the smallest one it is chained to inside its group; rows are sorted by group."""
    size = len(key)
    left, right = [], []
    for lag in range(1, size):
        same = np.flatnonzero(key[lag:] == key[:-lag])
        if not len(same):
            break
        near = same[np.bitwise_count((fp[same] ^ fp[same + lag]).view(np.uint64)) <= distance]
        left.append(near)
        right.append(near + lag)
    if not left:
        return fp[:0], fp[:0]
    a, b, root = np.concatenate(left), np.concatenate(right), np.arange(size)
    while True:
        old = root.copy()
        np.minimum.at(root, b, root[a])
        np.minimum.at(root, a, root[b])
        root = root[root]
        if (root == old).all():
            break
    moved = np.flatnonzero(root != np.arange(size))
    return fp[moved], fp[root[moved]]


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints (column ``fp``) that connect all within ``distance`` bits.

    A key shared by many fingerprints is cut into blocks and every two blocks
    meet in a task of their own.  A task returns a tree of links, not all pairs.
    """
    # Fingerprints take little room but have dozens of keys each, so all tasks share them.
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = _keys(prints.select("fp").repartition(spread, "fp").distinct(), distance)
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.sum("side").alias("ones"))
    shared = shared.filter("n > 1 and (ones is null or (ones > 0 and ones < n))")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    met = (
        keys.join(shared.hint("merge"), "key")  # too many keys to broadcast, whatever the fingerprints' size
        .select("key", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "fp")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, fp = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in (*batches, None):
            if batch is not None:
                cell = np.concatenate([cell, batch.column(0).to_numpy()])
                fp = np.concatenate([fp, batch.column(1).to_numpy()])
            whole = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            a, b = _group_links(cell[:whole], fp[:whole], distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            cell, fp = cell[whole:], fp[whole:]

    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits.  Texts that are null or have no words share
    fingerprint zero.  Repeated rows each get their row; a null id keeps its
    row and never names a component unless no member has an id.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    linked = connected_components(fingerprint_links(prints, distance))
    groups = stored(
        prints.groupBy("fp").agg(F.min(id_col).alias("least"))
        .join(linked.withColumnRenamed("node", "fp"), "fp", "left")
        .select("fp", "least", F.coalesce("component", "fp").alias("component")),
        "groups",
    )
    roots = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(roots, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest id.

    Rows without an id can't be told apart and stay.
    """
    groups = near_duplicate_groups(docs, shingle, distance, id_col, text_col)
    kept = groups.filter(F.col(id_col) == F.col("component_id")).select(F.col(id_col)).distinct()
    named = docs.join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return named.select(docs.columns).union(docs.filter(F.col(id_col).isNull()))
