"""Finding test items of a benchmark in training text.

The items form a BM25 inverted index with block maxima.  Every passage of every
document is a query; block-max WAND retrieves all items that score above a
threshold, and a match counts once the overlap of question and answer is
checked word by word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsize.llm.common import stored

K1, B = 1.2, 0.75
THRESHOLD = 0.6  # of the score an item gives to itself
OVERLAP = 0.8  # of the question's shingles, and of the answer's words
SHINGLE = 5
BLOCK = 64  # postings under one maximum
INDEX_BYTES = 16 << 20  # item text in one index
_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class ItemIndex:
    """Inverted index of ``(id, question, answer)`` items with scores as shares of each item's own.

    An index of a part of the items takes the number of all items, their mean
    length and how many hold each word; otherwise its own items give these.
    """

    def __init__(
        self, items: list[tuple[int, str, str | None]], threshold: float = THRESHOLD,
        statistics: tuple[int, float, dict[str, int]] | None = None,
    ) -> None:
        self.items = [(i, words_of(q), words_of(a)) for i, q, a in items]
        self.items = [x for x in self.items if x[1]]
        self.threshold = threshold
        texts = [Counter(q + a) for _, q, a in self.items]
        sizes = [t.total() for t in texts]
        number, mean, spread = statistics or (len(sizes), sum(sizes) / max(1, len(sizes)), Counter(w for t in texts for w in t))
        postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        #: Words without which an item can't reach the threshold: (item, weight).
        self.needed: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.rest = []  # what all its other words add at most
        for n, (text, size) in enumerate(zip(texts, sizes)):
            weights = {
                w: log(1 + (number - spread[w] + 0.5) / (spread[w] + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size / mean))
                for w, tf in text.items()
            }
            total, rest = sum(weights.values()), 1.0
            for w, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
                postings[w].append((n, weight / total))
                if rest > threshold / 2:
                    self.needed[w].append((n, weight / total))
                    rest -= weight / total
            self.rest.append(rest)
        self.postings = {
            w: ([n for n, _ in p], [x for _, x in p], [max(x for _, x in p[i : i + BLOCK]) for i in range(0, len(p), BLOCK)])
            for w, p in postings.items()
        }
        self.longest = max(sizes, default=1)

    def retrieve(self, words: set[str]) -> list[tuple[int, float]]:
        """All items that score at least the threshold for a passage, by block-max WAND."""
        lists = [[0, *self.postings[w], max(self.postings[w][2])] for w in words if w in self.postings]
        found, least = [], self.threshold - 1e-9
        while True:
            lists = sorted((x for x in lists if x[0] < len(x[1])), key=lambda x: x[1][x[0]])
            bound, pivot = 0.0, None
            for at, x in enumerate(lists):
                bound += x[4]
                if bound >= least:
                    pivot = at
                    break
            if pivot is None:
                return found
            item = lists[pivot][1][lists[pivot][0]]
            while pivot + 1 < len(lists) and lists[pivot + 1][1][lists[pivot + 1][0]] == item:
                pivot += 1
            front = lists[: pivot + 1]
            places = [bisect_left(x[1], item, x[0]) for x in front]
            blocks = [(x[3][at // BLOCK], (at // BLOCK + 1) * BLOCK) if at < len(x[1]) else (0.0, at) for x, at in zip(front, places)]
            if sum(b for b, _ in blocks) < least:  # no item can pass before the first of these blocks ends
                ends = [x[1][end] for x, (_, end) in zip(front, blocks) if end < len(x[1])]
                following = [x[1][x[0]] for x in lists[pivot + 1 : pivot + 2]]
                item = max(item + 1, min([*ends, *following], default=len(self.items)))
                for x in front:
                    x[0] = bisect_left(x[1], item, x[0])
                continue
            score = sum(x[2][at] for x, at in zip(front, places) if at < len(x[1]) and x[1][at] == item)
            if score >= least:
                found.append((item, score))
            for x, at in zip(front, places):
                x[0] = at + (at < len(x[1]) and x[1][at] == item)

    def leaks(self, text: str | None) -> list[tuple[int, float, float]]:
        """``item id, score, question overlap`` of every item found in a text."""
        words = words_of(text)
        needed, span, near = self.needed, self.longest, defaultdict(dict)
        for at, word in enumerate(words):
            if word in needed:  # each passage spans two strides, so any item lies whole in one
                for passage in {at // span, max(0, at // span - 1)}:
                    near[passage][word] = True
        best: dict[int, tuple[float, float]] = {}
        for passage, hits in near.items():
            reach: dict[int, float] = defaultdict(float)
            for word in hits:
                for item, weight in needed[word]:
                    reach[item] += weight
            if all(weight + self.rest[item] < self.threshold for item, weight in reach.items()):
                continue
            part = words[passage * span : (passage + 2) * span]
            present, grams = set(part), None
            for item, score in self.retrieve(present):
                name, question, answer = self.items[item]
                asked = shingles(question)
                if grams is None or len(question) < SHINGLE:
                    size = min(SHINGLE, len(question))
                    grams = {tuple(part[i : i + size]) for i in range(len(part) - size + 1)}
                overlap = len(asked & grams) / len(asked)
                if len(question) < SHINGLE:
                    grams = None
                if overlap >= OVERLAP and sum(w in present for w in answer) >= OVERLAP * len(answer):
                    best[name] = max(best.get(name, (0.0, 0.0)), (score, overlap))
        return [(name, *x) for name, x in sorted(best.items())]


def _indexes(items: DataFrame, id_col: str, question_col: str, answer_col: str | None) -> Iterator[Broadcast]:
    """Indexes over parts of the items, each of a bounded amount of text, with the statistics of all."""
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    rows = items.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(question_col).cast("string").alias("q"), answer.alias("a")
    )
    size = rows.agg(F.sum(F.octet_length(F.concat_ws(" ", "q", "a")).cast("long"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    rows = rows.distinct().select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), "id", "q", "a")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(part.as_py(), words_of(q.as_py()), words_of(a.as_py())) for part, _, q, a in zip(*batch.columns)]
            found = [(part, sorted({*q, *a}), len(q) + len(a)) for part, q, a in texts if q]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), ["part", "words", "size"])

    counted = stored(rows.mapInArrow(count, "part long, words array<string>, size long"), "item-words")
    number, mean = counted.agg(F.count("*"), F.avg("size")).first()
    spread = counted.select("part", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    spread = stored(spread, "item-word-counts")
    for part in range(parts):
        some = rows.filter(F.col("part") == part).orderBy("id", "q", "a").select("id", "q", "a").collect()
        known = dict(map(tuple, spread.filter(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "n").collect()))
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in some], statistics=(number, mean, known)))


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
) -> DataFrame:
    """``id_col, item_id_col, score, overlap``: every item found in every document.

    ``score`` is the BM25 score as a share of the item's own, ``overlap`` the
    share of the question's five-word shingles in the passage; a shorter
    question must appear whole.  Null or empty texts and items match nothing;
    repeated rows each get their matches.
    """
    found = None
    for index in _indexes(items, item_id_col, question_col, answer_col):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(name.as_py(), *leak) for name, text in zip(*batch.columns) for leak in index.value.leaks(text.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*rows))], names)

        names = [id_col, item_id_col, "score", "overlap"]
        rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
        part = rows.mapInArrow(run, f"`{id_col}` long, `{item_id_col}` long, score double, overlap double")
        found = part if found is None else found.union(part)
    return found


def drop_leaks(
    docs: DataFrame, items: DataFrame, text_col: str = "text",
    item_id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
) -> DataFrame:
    """``docs`` without the rows whose text holds a test item; null and empty texts stay, and so do clean repeated rows."""
    at = docs.columns.index(text_col)
    for index in _indexes(items, item_id_col, question_col, answer_col):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.value.leaks(t.as_py()) for t in batch.column(at)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
