"""Removal of passages that repeat across or inside documents.

A passage is a window of ``window`` words.  Hashes are first taken only at
positions that lie in a difference cover modulo a period: of any two equal
windows, some shared offset is a cover position in both, so their anchors (short
word runs) there agree.  Only windows around repeated anchors are then hashed in
full, and all but the first of equal windows are removed.

Hashes travel in arrays, many to a row.  Equal ones within a batch are settled
there, so a passage found in very many documents sends one hash per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Perfect difference sets: period and cover.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}
PART_BYTES = 16 << 20  # text per group of documents or hashes
NO_ID = 1 << 62  # documents without an id come after all others
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The widest period that leaves anchors of a third of the window or more."""
    return max(((p, c) for p, c in COVERS.items() if window - p + 1 >= window / 3), default=(1, (0,)))


def _pack(values: np.ndarray) -> bytes:
    """Differences, byte plane by byte plane, which the shuffle's compression shrinks well."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _hash_runs(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of the ``length`` word hashes from each start."""
    out = np.zeros(len(starts), np.uint64)
    for k in range(length):
        out = out * _MULTIPLIER + words[starts + k]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(32)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _repeats(keys: np.ndarray, docs: np.ndarray, at: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose key occurs more than once (``later``: only those after its first place), and each key's first row."""
    order = np.lexsort((at, docs, keys))
    same = keys[order][1:] == keys[order][:-1]
    after, before = np.append(False, same), np.append(same, False)[: len(keys)]
    return order[after[: len(keys)] if later else after[: len(keys)] | before], order[~after[: len(keys)]]


_ASK = "bucket long, known boolean, keys binary, docs binary, places binary"
_TELL = "part long, docs binary, places binary"


def _ask(keys: np.ndarray, docs: np.ndarray, at: np.ndarray, buckets: int, later: bool) -> pa.Table:
    """Rows that send one entry per key to its bucket, and what is known already past it."""
    known, first = _repeats(keys, docs, at, later)
    rows = [(int(known[0]) % buckets, True, b"", _pack(docs[known]), _pack(at[known]))] if len(known) else []
    first.sort()
    bucket = (keys[first] >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(part):
            i = first[part]
            sent = keys[i] if later else keys[i].astype("<u4")  # anchors only propose; the bucket adds its own bits
            rows.append((int(bucket[part[0]]), False, sent.tobytes(), _pack(docs[i]), _pack(at[i])))
    columns = zip(*rows) if rows else [[]] * 5
    types = (pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "known", "keys", "docs", "places"])


def _answer(asked: DataFrame, parts: int, later: bool) -> DataFrame:
    """Places of repeated keys, sent to the group of documents they lie in."""

    def run(table: pa.Table) -> pa.Table:
        docs, at, keys = [], [], []
        for _, known, sent, doc, place in zip(*(c.to_pylist() for c in table.columns)):
            if known:
                docs.append(_unpack(doc))
                at.append(_unpack(place))
            else:
                keys.append((np.frombuffer(sent, np.uint64 if later else "<u4"), _unpack(doc), _unpack(place)))
        if keys:
            k, d, a = map(np.concatenate, zip(*keys))
            found, _ = _repeats(k, d, a, later)
            docs.append(d[found])
            at.append(a[found])
        d, a = np.concatenate(docs), np.concatenate(at)
        part = d % parts
        order = np.lexsort((a, d, part))
        rows = [
            (int(part[i[0]]), _pack(d[i]), _pack(a[i]))
            for i in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(i)
        ]
        columns = zip(*rows) if rows else [[]] * 3
        types = (pa.int64(), pa.binary(), pa.binary())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "docs", "places"])

    return asked.groupBy("bucket").applyInArrow(run, _TELL)


def _places(table: pa.Table) -> dict[int, np.ndarray]:
    """Told places by document."""
    if not table.num_rows:
        return {}
    docs = np.concatenate([_unpack(x) for x in table["docs"].to_pylist()])
    at = np.concatenate([_unpack(x) for x in table["places"].to_pylist()])
    order = np.argsort(docs, kind="stable")
    docs, at = docs[order], at[order]
    edges = np.flatnonzero(np.diff(docs)) + 1
    return dict(zip(docs[np.append(0, edges)].tolist(), np.split(at, edges)))


def _texts(table: pa.Table) -> Iterator[tuple[int, int | None, int, list[bytes]]]:
    """``doc, id, copy, words``; texts that share an id are numbered in text order, equal ones alike."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("doc", "id", "text"))), key=lambda r: (r[0], r[2]))
    copy, last = 0, (None, None)
    for doc, name, text in rows:
        copy = copy + (text != last[1]) if doc == last[0] else 0
        last = doc, text
        yield doc, name, copy, text.encode("utf-8", "replace").split()


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False
) -> DataFrame:
    """``id_col, n_words, n_removed, kept_sha256`` (and the ``kept`` text) for every row of ``docs``.

    A word goes if a window over it has an equal one that starts earlier: in a
    document with a smaller id, or earlier in the same document.  Null texts
    have no words.  Texts that share an id are ordered by their text; exactly
    repeated rows count as one and get equal results.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    rows = rows.select(F.coalesce("id", F.lit(NO_ID) + F.xxhash64("text").bitwiseAND(F.lit(NO_ID // 2 - 1))).alias("doc"), "id", "text")
    parts = int(rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // PART_BYTES + 7
    while any(parts % i == 0 for i in range(2, isqrt(parts) + 1)):  # a prime spreads ids of any stride
        parts += 1
    period, cover = cover_for(window)
    length = window - period + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, names, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for doc, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words.as_py().encode("utf-8", "replace").split()
                if len(words) >= window:
                    place = np.arange(len(words) - length + 1)
                    place = place[np.isin(place % period, cover)]
                    keys.append(_hash_runs(_word_hashes(words), place, length))
                    names.append(np.full(len(place), doc))
                    at.append(place)
            yield from _ask(*map(np.concatenate, (keys, names, at)), parts, later=False).to_batches()

    def windows(texts: pa.Table, told: pa.Table) -> pa.Table:
        near = _places(told)
        keys, names, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        last = None
        for doc, _, copy, words in _texts(texts):
            if doc not in near or len(words) < window or (doc, copy) == last:
                continue
            last = doc, copy
            hit = np.zeros(len(words) + window + 1, np.int64)  # windows that hold a repeated anchor
            places = near[doc][near[doc] <= len(words) - length]
            np.add.at(hit, np.maximum(places - (window - length), 0), 1)
            np.add.at(hit, places + 1, -1)
            place = np.flatnonzero(np.cumsum(hit)[: len(words) - window + 1])
            keys.append(_hash_runs(_word_hashes(words), place, window))
            names.append(np.full(len(place), doc))
            at.append(place + (copy << 32))
        return _ask(*map(np.concatenate, (keys, names, at)), parts, later=True)

    def clean(texts: pa.Table, told: pa.Table) -> pa.Table:
        repeated, out = _places(told), []
        for doc, name, copy, words in _texts(texts):
            starts = repeated.get(doc, np.empty(0, np.int64))
            starts = starts[starts >> 32 == copy] & 0xFFFFFFFF
            kept = words
            if len(starts):
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + window, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
            body = b" ".join(kept)
            out.append((name, len(words), len(words) - len(kept), hashlib.sha256(body).hexdigest(), *([body.decode()] if with_text else [])))
        columns = zip(*out) if out else [[]] * len(names)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [id_col, "n_words", "n_removed", "kept_sha256", *(["kept"] if with_text else [])]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), *([pa.string()] if with_text else [])]
    schema = f"`{id_col}` long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    grouped = rows.withColumn("part", F.pmod("doc", F.lit(parts))).groupBy("part")
    candidates = _answer(rows.select("doc", "text").mapInArrow(anchors, _ASK), parts, later=False)
    asked = grouped.cogroup(candidates.groupBy("part")).applyInArrow(windows, _ASK)
    repeated = _answer(asked, parts, later=True)
    return grouped.cogroup(repeated.groupBy("part")).applyInArrow(clean, schema)
