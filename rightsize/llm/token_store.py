"""Token ids in binary files, packed by Simple-8b coding.

A file is a run of 64-bit little-endian words.  The top 4 bits of a word select
how many ids it holds and how wide they are; selector 15 is an escape whose
value, too wide for the other 60 bits, fills the next word.  Every ``BLOCK`` ids
start a new word.  Behind the words come three tables of 64-bit integers
(block ends in words; document ids; document ends in ids), then their lengths.
A null document id is stored as the smallest 64-bit integer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsize.llm.common import new_folder, read_files, write_files
from rightsize.llm.tokenizer import encoder

BLOCK = 1 << 14
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])  # ids per word, by selector
WIDTHS = 60 // COUNTS
BY_COUNT = {int(n): s for s, n in enumerate(COUNTS)}
ESCAPE = 15
NO_ID = np.iinfo(np.int64).min


def pack_words(values: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned 64-bit values; the last word may hold spare zeros."""
    n = len(values)
    selector = np.full(n, ESCAPE, np.uint8)
    bits = np.zeros(n + 60, np.uint8)
    bits[:n] = np.frexp(values.astype(np.float64))[1]
    widest = bits[:n].copy()  # of the ids from each place on
    for count in range(1, 61):
        np.maximum(widest, bits[count - 1 : count - 1 + n], out=widest)
        if count in BY_COUNT:
            fits = widest <= 60 // count
            if not fits.any():
                break
            selector[fits] = BY_COUNT[count]
    step = np.append(COUNTS, [1, 1])[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for s in np.unique(chosen):
        of, to = starts[chosen == s], place[chosen == s]
        if s == ESCAPE:
            words[to], words[to + 1] = np.uint64(ESCAPE) << np.uint64(60), values[of]
            continue
        k = np.arange(COUNTS[s])
        shifted = padded[of[:, None] + k] << (k * WIDTHS[s]).astype(np.uint64)
        words[to] = np.bitwise_or.reduce(shifted, axis=1) | np.uint64(s) << np.uint64(60)
    return words


def unpack_words(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values of a block's words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == ESCAPE):  # a word behind an escape isn't one itself
        if not raw[i]:
            raw[i + 1] = True
    heads = np.flatnonzero(~raw)
    selector = selector[heads]
    counts = np.append(COUNTS, [1, 1])[selector]
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for s in np.unique(selector):
        of, to = heads[selector == s], (ends - counts)[selector == s]
        if s == ESCAPE:
            out[to] = words[of + 1]
            continue
        k = np.arange(COUNTS[s])
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        out[to[:, None] + k] = words[of][:, None] >> (k * WIDTHS[s]).astype(np.uint64) & mask
    return out[:n]


def write_documents(out: BinaryIO, documents: Iterator[tuple[int | None, bytes]]) -> int:
    """Write ``(id, ids as little-endian uint32)`` pairs; returns the number of ids."""
    blocks, names, ends, waiting, held, total = [0], [], [], [], 0, 0

    def flush(final: bool) -> None:
        nonlocal waiting, held
        ids = np.frombuffer(b"".join(waiting), "<u4").astype(np.uint64)
        whole = len(ids) if final else len(ids) // BLOCK * BLOCK
        for at in range(0, whole, BLOCK):
            words = pack_words(ids[at : min(at + BLOCK, whole)])
            out.write(words.astype("<u8").tobytes())
            blocks.append(blocks[-1] + len(words))
        waiting, held = [ids[whole:].astype("<u4").tobytes()], len(ids) - whole

    for name, ids in documents:
        total += len(ids) // 4
        names.append(NO_ID if name is None else name)
        ends.append(total)
        waiting.append(ids)
        held += len(ids) // 4
        if held >= 16 * BLOCK:
            flush(final=False)
    flush(final=True)
    for part in (blocks[1:], names, ends, (len(blocks) - 1, len(names))):
        out.write(np.array(part, "<i8").tobytes())
    return total


def read_documents(stream: BinaryIO, first: int = 0, last: int | None = None) -> Iterator[tuple[int | None, int, list[np.ndarray]]]:
    """``id, ids before it, pieces of its ids`` of documents ``first`` to ``last`` of a file.

    Only the blocks that hold those documents are read, one at a time.
    """
    size = stream.seek(0, 2)
    stream.seek(size - 16)
    n_blocks, n_docs = np.frombuffer(stream.read(16), "<i8").tolist()
    stream.seek(size - 16 - 8 * (n_blocks + 2 * n_docs))
    tables = np.frombuffer(stream.read(8 * (n_blocks + 2 * n_docs)), "<i8")
    blocks = np.append(0, tables[:n_blocks])
    names, ends = tables[n_blocks : n_blocks + n_docs], np.append(0, tables[n_blocks + n_docs :])
    now, ids = -1, np.empty(0, np.uint64)
    for doc in range(first, n_docs if last is None else last):
        at, end, parts = int(ends[doc]), int(ends[doc + 1]), []
        while at < end:
            if at // BLOCK != now:
                now = at // BLOCK
                stream.seek(8 * int(blocks[now]))
                words = np.frombuffer(stream.read(8 * int(blocks[now + 1] - blocks[now])), "<u8")
                ids = unpack_words(words, min(BLOCK, int(ends[-1]) - now * BLOCK))
            stop = min(end, (now + 1) * BLOCK)
            parts.append(ids[at - now * BLOCK : stop - now * BLOCK])
            at = stop
        yield None if names[doc] == NO_ID else int(names[doc]), int(ends[doc]), parts


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[str, int]]:
    """Encode every text, add ``end_id``, and write files in ascending id order; ``(path, ids)`` of each.

    Null texts count as empty and null ids come first.  Repeated rows are kept.
    """

    def write(out: BinaryIO, batches: Iterator[pa.RecordBatch]) -> int:
        encode, end = encoder(tokenizer_path).encode, end_id.to_bytes(4, "little")
        return write_documents(
            out, ((name.as_py(), encode(text.as_py()) + end) for b in batches for name, text in zip(*b.columns))
        )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return write_files(ordered, new_folder(docs.sparkSession, "tokens"), ".s8b", write)


def token_digest(docs: DataFrame, files: list[tuple[str, int]], id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, ids_crc32`` of every document, read back from its file."""
    before = np.cumsum([0, *(n for _, n in files)]).tolist()

    def read(stream: BinaryIO, path: str, start: int) -> Iterator[pa.RecordBatch]:
        rows = []
        for name, at, parts in read_documents(stream):
            crc = 0
            for part in parts:
                crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
            rows.append((name, start + at, sum(map(len, parts)), crc))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [id_col, "start", "n_tokens", "ids_crc32"])

    listed = [(path, start) for (path, _), start in zip(files, before)]
    return read_files(docs.sparkSession, listed, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long", read)
