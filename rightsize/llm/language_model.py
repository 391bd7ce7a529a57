"""Scoring of text by a weighted backoff automaton over word n-grams.

A state is a history that occurs in the training texts; an arc reads a word
behind it, and a failure arc leads to the next shorter history at the price of
the probability that its longer one leaves to other words.  A text is read from
left to right once, carrying the state and adding up log-probabilities.

Probabilities are smoothed by a Dirichlet prior: a word's count behind a history
is joined by ``PRIOR`` further words, dealt out as the next shorter history
expects.  All n-grams count, also those seen once.  Texts are kept in blocks.
Each block asks for the counts of its own n-grams and gets the part of the
automaton that its texts can reach, so no task ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsize.llm.common import new_folder, read_files, stored, text_blocks, write_files

ORDER = 3
PRIOR = 3.0  # words that the prior adds to every history
BLOCK = 2_000_000  # characters scored together
TOGETHER = 8  # blocks of a file whose n-grams travel in the same rows
BLOCKS_PER_SHARD = 4  # n-grams of that many blocks are counted at once
END = b""
ROOT = 0  # the n-gram without words
HASH_BITS = 56  # of an n-gram, its length included


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end token."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


class _Hashes(dict):
    """64-bit hashes that stand for words."""

    def __missing__(self, word: bytes) -> int:
        key = self[word] = xxhash.xxh64_intdigest(word)
        return key


def grams(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in ascending order, those that end at each token by length, and tokens per text.

    An n-gram is a hash whose last two bits tell its length.  Where a text has
    too few tokens before, it is ``ROOT``, the first of the distinct ones.
    """
    words = [tokens(text) for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word = np.fromiter(map(_Hashes().__getitem__, chain.from_iterable(words)), np.uint64, int(lengths.sum()))
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    run, found = word, []
    for n in range(1, ORDER + 1):
        if n > 1:
            run = np.roll(run, 1) * np.uint64(0x9E3779B97F4A7C15) + word
            run = (run ^ run >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            run ^= run >> np.uint64(32)
        found.append(np.where(place >= n - 1, run >> np.uint64(66 - HASH_BITS) << np.uint64(2) | np.uint64(n), np.uint64(ROOT)))
    distinct, at = np.unique(np.concatenate(found), return_inverse=True)
    return distinct, at.reshape(ORDER, -1), lengths


def squeeze(values: np.ndarray) -> bytes:
    """64-bit integers, compressed byte by byte of equal weight."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


class Automaton:
    """The part of the model that a block of texts can reach.

    ``at`` holds the n-grams that end at each token (see :func:`grams`),
    ``counts`` how often each distinct one occurs in the training texts.
    States and arcs are numbered like the n-grams.
    """

    def __init__(self, at: np.ndarray, counts: np.ndarray, total: int, distinct: int) -> None:
        size = len(counts)
        self.size, self.arcs = size, {}
        unseen = PRIOR / (distinct + 1)
        chance, back, fail, target = np.full(size, unseen / (total + PRIOR)), np.zeros(size), np.zeros(size, np.int64), np.arange(size)
        self.unknown = float(np.log10(chance[ROOT]))
        place = np.arange(at.shape[1])
        for n, ends in enumerate(at):
            where = np.full(size, -1)
            where[ends] = place  # some token at which each n-gram ends
            where[ROOT] = -1
            ngram = np.flatnonzero(where >= 0)
            first = where[ngram]
            history = at[n - 1][first - 1] if n else np.zeros(len(first), np.int64)
            shorter = at[n - 1][first] if n else history
            seen, before = counts[ngram], counts[history] if n else total
            chance[ngram] = (seen + (PRIOR * chance[shorter] if n else unseen)) / (before + PRIOR)
            back[ngram], fail[ngram] = np.log10(PRIOR / (seen + PRIOR)), shorter
            if n == ORDER - 1:
                target[ngram] = shorter  # histories are one word shorter than the longest n-grams
            known = seen > 0
            self.arcs.update(zip((history[known] * size + at[0][first[known]]).tolist(), ngram[known].tolist()))
        self.weight, self.back, self.fail, self.target = np.log10(chance).tolist(), back.tolist(), fail.tolist(), target.tolist()

    def read(self, words: list[int]) -> float:
        """The log10 probability of a text, given as its words' n-gram numbers."""
        arc_from, size, weight, back, fail, target = self.arcs.get, self.size, self.weight, self.back, self.fail, self.target
        state, total = ROOT, 0.0
        for word in words:
            arc = arc_from(state * size + word)
            if arc is None:
                while arc is None and state:
                    total += back[state]
                    state = fail[state]
                    arc = arc_from(state * size + word)
                if arc is None:
                    total += self.unknown
                    continue
            total += weight[arc]
            state = target[arc]
        return total


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows where ``learned`` is true.  ``score`` is its
    log10 probability of the text and its end, ``base_score`` that of single
    words with 0.1 added to each count.  A null text is empty.  Repeated rows
    each count and get their row.
    """

    def write(out: BinaryIO, batches: Iterator[pa.RecordBatch]) -> int:
        writer, n = None, 0
        for n, block in enumerate(text_blocks(batches, 1, BLOCK), 1):
            writer = writer or pq.ParquetWriter(out, block.schema, compression="zstd")
            writer.write_table(block, row_group_size=len(block))
        if writer:
            writer.close()
        return n

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    files = [(path, n) for path, n in write_files(rows, new_folder(docs.sparkSession, "blocks"), ".parquet", write) if n]
    shards = -(-sum(n for _, n in files) // BLOCKS_PER_SHARD)

    def ask(stream: BinaryIO, path: str, blocks: int) -> Iterator[pa.RecordBatch]:
        texts = pq.ParquetFile(stream)
        edges = np.array([(i << HASH_BITS) // shards for i in range(1, shards)], np.uint64)
        for first in range(0, blocks, TOGETHER):
            ngrams, counts = [], []
            for block in range(first, min(blocks, first + TOGETHER)):
                part = texts.read_row_group(block)
                distinct, at, lengths = grams(part["text"].to_pylist())
                own = np.repeat(part["learned"].to_numpy().astype(np.float64), lengths)
                cuts = np.searchsorted(distinct, edges)
                ngrams.append(np.split(distinct, cuts))
                counts.append(np.split(np.bincount(at.ravel(), np.tile(own, ORDER), len(distinct)).astype(np.uint64), cuts))
            yield pa.RecordBatch.from_pydict({
                "path": [path] * shards, "first": [first] * shards, "shard": range(shards), "sizes": [list(map(len, k)) for k in zip(*ngrams)],
                "ngrams": [squeeze(np.diff(np.concatenate(k), prepend=np.uint64(0))) for k in zip(*ngrams)],
                "counts": [squeeze(np.concatenate(n)) for n in zip(*counts)],
            })

    def add_up(asked: pa.Table) -> pa.Table:
        ends = np.cumsum([sum(sizes) for sizes in asked["sizes"].to_pylist()])
        distinct, at = np.unique(np.concatenate([np.cumsum(expand(k), dtype=np.uint64) for k in asked["ngrams"].to_pylist()]), return_inverse=True)
        totals = np.bincount(at, np.concatenate([expand(n) for n in asked["counts"].to_pylist()]), len(distinct)).astype(np.int64)
        words = totals[distinct & np.uint64(3) == 1]
        answers = [squeeze(totals[part]) for part in np.split(at, ends[:-1])]
        once = np.arange(len(answers)) == 0
        return asked.drop(["ngrams", "counts"]).append_column("counts", pa.array(answers)).append_column(
            "total", pa.array(words.sum() * once)
        ).append_column("distinct", pa.array((words > 0).sum() * once))

    place = "path string, first long, shard long, sizes array<long>"
    asked = read_files(docs.sparkSession, files, f"{place}, ngrams binary, counts binary", ask)
    answers = stored(asked.groupBy("shard").applyInArrow(add_up, f"{place}, counts binary, total long, distinct long"), "counts")
    total, distinct = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score_block(part: pa.Table, counts: np.ndarray) -> pa.Table:
        _, at, lengths = grams(part["text"].to_pylist())
        automaton, ends = Automaton(at, counts, total, distinct), np.cumsum(lengths)
        seen, words = counts[at[0]], at[0].tolist()
        scores = [automaton.read(words[end - n : end]) for n, end in zip(lengths.tolist(), ends.tolist())]
        base = np.log10((seen + 0.1) / (total + 0.1 * (distinct + 1)))
        known, base = (np.add.reduceat(x, ends - lengths) for x in ((seen > 0).astype(np.int64), base))
        found = map(pa.array, (lengths, known, np.full(len(lengths), total), base, scores))
        return pa.table([part["id"], *found], names=[id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def score(answered: pa.Table) -> pa.Table:
        answered = answered.sort_by("shard")
        counts = [np.split(expand(n).astype(np.int64), np.cumsum(sizes)[:-1]) for n, sizes in zip(answered["counts"].to_pylist(), answered["sizes"].to_pylist())]
        source, name = FileSystem.from_uri(answered["path"][0].as_py())
        with source.open_input_file(name) as stream:
            texts, first = pq.ParquetFile(stream), answered["first"][0].as_py()
            return pa.concat_tables(
                score_block(texts.read_row_group(first + i, columns=["id", "text"]), np.concatenate(block)) for i, block in enumerate(zip(*counts)))

    return answers.drop("total", "distinct").groupBy("path", "first").applyInArrow(
        score, f"`{id_col}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
