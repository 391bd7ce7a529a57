"""Documents drawn so that the sample resembles a target text.

Word runs are hashed into a fixed number of buckets.  A bucket's gain is the log
of how much more frequent it is in the target than in the corpus, and a
document weighs the sum of its runs' gains.  Adding Gumbel noise to the weights
and keeping the highest scores draws without replacement, in proportion to
importance.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsize.llm.common import in_order, stored, text_blocks

BUCKETS = 10_000
LONGEST = 3  # words in a feature
BLOCK = 4_000_000  # characters looked at together
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and lower-case letters


def features(texts: pa.Array, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words per text; then, by length of run, the text and the bucket of every run of words."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    coded, owner = words.filter(filled).dictionary_encode(), owner.filter(filled).to_numpy()
    word = coded.indices.to_numpy().astype(np.int64)
    known = [w.encode() for w in coded.dictionary.to_pylist()]
    spaced = [b" " + w for w in known]
    crc, run, found = np.fromiter(map(zlib.crc32, known), np.int64, len(known)), word, []
    for n in range(1, longest + 1):
        if n > 1:  # runs of n - 1 words, each with the word behind it
            inside = owner[n - 1 :] == owner[: len(owner) - n + 1]
            pairs = np.where(inside, run[: len(inside)] * len(known) + word[n - 1 :], -1)
            coded = pa.array(pairs).dictionary_encode()
            run, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
            left, right = np.divmod(distinct, max(1, len(known)))
            # the pair -1, across two texts, takes the last word's place and is left out below
            crc = np.fromiter(map(zlib.crc32, map(spaced.__getitem__, right.tolist()), crc[left].tolist()), np.int64, len(distinct))
            run = run.astype(np.int64)
            found.append((owner[: len(inside)][inside], (crc % buckets)[run[inside]]))
        else:
            found.append((owner, (crc % buckets)[run]))
    return np.bincount(owner, minlength=len(texts)), found


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for block in text_blocks(batches, 0, BLOCK):
            for _, bucket in features(block.column(0).combine_chunks(), longest, buckets)[1]:
                total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # at most one row per bucket
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, one added to each count."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = ((b + 1) * (s + n) / ((a + 1) * (t + n)) for a, b in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_features, weight`` of every row; a null text has no words and weighs 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 1, BLOCK):
            n_words, found = features(block.column(1).combine_chunks(), longest, len(gains))
            n_features, weight = np.zeros((2, len(block)), np.int64)
            for owner, bucket in found:
                n_features += np.bincount(owner, minlength=len(block))
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                if len(first):
                    weight[owner[first]] += np.add.reduceat(gains[bucket], first)
            yield pa.RecordBatch.from_arrays(
                [block.column(0).combine_chunks(), *map(pa.array, (n_words, n_features, weight))], [id_col, "n_words", "n_features", "weight"]
            )

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id_col, n_words, n_features, weight, score, rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    ranked from 1 by score and then by id; the others have no rank.  The noise
    is a hash of seed and id, so reruns draw the same.  Rows without an id share
    one draw of noise, and repeated rows each get their row and rank.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    name = F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string"))
    chance = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(2.0**32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    rows = stored(weigh(docs, gains, id_col=id_col, text_col=text_col).withColumn("score", score), "weights")
    eligible = F.col("n_words") >= least_words
    drawn = rows.filter(eligible).count() * percent // 100
    placed = in_order(rows, eligible.desc(), F.desc("score"), F.asc(id_col))
    return placed.select(*rows.columns, F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
