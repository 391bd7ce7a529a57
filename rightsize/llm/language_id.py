"""Language identification of mixed-language text.

The script of a word (its Unicode range) narrows the candidate languages, its
character n-grams score them, and a Viterbi pass with a penalty for switching
labels every word, so that spans of other languages stand out.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16  # hashed n-gram features per language
SWITCH = 12.0  # what a change of language costs, in log-probability
RARE_SCRIPT = 0.001  # a language uses a script if more than this share of its words does
PART_WORDS = 500_000  # words labelled at once
KEPT_WORDS = 400_000  # words whose scores a worker keeps between tasks
UNKNOWN = "und"

#: First code point of each writing system's range; "" is anything in between.
SCRIPT_STARTS = [
    (0x0041, "latin"), (0x0250, ""), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, ""), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, ""), (0x0B80, "tamil"), (0x0C00, ""), (0x0E00, "thai"), (0x0E80, ""), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, ""), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, ""), (0x3040, "kana"),
    (0x3100, ""), (0x3400, "han"), (0xA000, ""), (0xAC00, "hangul"), (0xD7B0, ""), (0xF900, "han"), (0xFB00, ""),
]
_STARTS = [start for start, _ in SCRIPT_STARTS]
_WORD = re.compile(r"[^\W\d_]+")
LONGEST = 64  # letters of a word; longer runs without spaces are cut


def _pieces() -> re.Pattern:
    """Matches up to ``LONGEST`` characters of one script."""
    ranges: dict[str, str] = defaultdict(str)
    for (start, script), end in zip(SCRIPT_STARTS, [*_STARTS[1:], 0x110000]):
        ranges[script] += f"\\U{start:08x}-\\U{end - 1:08x}"
    return re.compile("|".join(f"[{r}]{{1,{LONGEST}}}" for r in ranges.values()))


_PIECE = _pieces()
_NOT_LATIN = re.compile("[^\0-\u024f]")


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, cut where the script changes and after every ``LONGEST`` letters."""
    words = _WORD.findall((text or "").lower())
    letters = "".join(words)
    if _NOT_LATIN.search(letters) or max(map(len, words), default=0) > LONGEST:
        words = _PIECE.findall(" ".join(words))
    return words if letters.isalpha() else [w for w in words if any(map(str.isalpha, w))]


def script_of(word: str) -> str:
    return SCRIPT_STARTS[max(0, bisect_right(_STARTS, ord(word[0])) - 1)][1]


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams (one to three characters, word ends marked) of words, and the word each is from."""
    marked = [f"<{word}>" for word in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, marked), np.int64, len(words)))
    key, grams, owners = np.zeros(len(codes), np.uint64), [], []
    for n in (1, 2, 3):
        size = max(0, len(codes) - n + 1)
        key = (key[:size] + codes[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        inside = owner[:size] == owner[n - 1 :]
        grams.append((key[inside] >> np.uint64(40)) % np.uint64(BUCKETS))
        owners.append(owner[:size][inside])
    return np.concatenate(grams).astype(np.int64), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Log-probabilities per n-gram and language, and the languages written in each script."""

    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    scripts: dict[str, np.ndarray]  # 0 for a candidate, a large penalty otherwise
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on every row that has a language.

    Tasks count n-grams; what reaches the driver is one number per n-gram
    bucket and language, whatever the size of the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            rows = []
            for lang, words in seen.items():
                scripts = Counter()
                for word, n in words.items():
                    scripts[script_of(word)] += n
                found, owner = features(list(words))
                grams = np.bincount(found, np.array(list(words.values()), float)[owner], BUCKETS)
                rows += [(lang, None, int(i), float(grams[i])) for i in np.flatnonzero(grams)]
                rows += [(lang, script, None, float(n)) for script, n in scripts.items()]
            seen.clear()
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.string(), pa.string(), pa.int32(), pa.float64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "script", "gram", "n"])

        for batch in batches:
            for lang, text in zip(*batch.columns):
                seen[lang.as_py()].update(words_of(text.as_py()))
            if sum(map(len, seen.values())) > 500_000:
                yield counted()
        yield counted()

    rows = labelled.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
    counts = rows.mapInArrow(run, "lang string, script string, gram int, n double")
    table = counts.groupBy("lang", "script", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    place = table["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    grams = table["gram"].notna().to_numpy()
    weights = np.full((BUCKETS, len(languages)), 0.5)
    weights[table["gram"][grams].to_numpy(np.int64), place[grams]] += table["n"][grams]
    scripts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for row, i in zip(table[~grams].itertuples(), place[~grams]):
        scripts[row.script][i] = row.n
    total = np.maximum(sum(scripts.values(), np.zeros(len(languages))), 1)
    return LanguageModel(
        languages, np.log(weights / weights.sum(axis=0)),
        {
            name: np.where(n / total > RARE_SCRIPT, 0.0, -1000.0)
            for name, n in scripts.items() if (n / total > RARE_SCRIPT).any()
        },
    )


class _Scores(dict):
    """Row of each known word in a table of scores."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model = model
        self.table = np.zeros((max(1 << 12, (1 << 22) // max(1, len(model.languages))), len(model.languages)), np.float32)

    def add(self, words: list[str]) -> None:
        while len(self) + len(words) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        grams, owner = features(words)
        root = np.sqrt(np.bincount(owner, minlength=len(words)))  # overlapping n-grams repeat evidence
        score = np.stack([np.bincount(owner, w[grams], len(words)) / root for w in self.model.weights.T], axis=1)
        score -= score.max(axis=1, keepdims=True)
        none = np.zeros(score.shape[1])
        allowed = [self.model.scripts.get(script_of(word), none) for word in words]
        self.table[len(self) : len(self) + len(words)] = score + np.array(allowed)
        self.update(zip(words, range(len(self), len(self) + len(words))))


def viterbi(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Best language of every word; texts lie one after the other and are labelled side by side."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    kinds = np.arange(scores.shape[1])
    back = np.zeros(scores.shape, np.int16)
    best = np.zeros((len(lengths), scores.shape[1]))
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left").tolist()
    for t in range(longest):
        k = active[t]
        now, at = best[:k], starts[:k] + t
        top = now.argmax(axis=1)
        changed = now[np.arange(k), top] - switch
        stay = now >= changed[:, None]
        back[at] = np.where(stay, kinds, top[:, None])
        best[:k] = scores[at] + np.where(stay, now, changed[:, None])
    labels, now = np.zeros(len(scores), np.int16), best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at = starts[:k] + t
        labels[at] = now[:k]
        now[:k] = back[at, now[:k]]
    return labels


class _Labeller:
    """Labels texts with a model, remembering the scores of words."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.known = model, _Scores(model)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[str, float, list[tuple[str, int]]]]:
        """``language, score, spans`` of each text."""
        waiting, held = [], 0
        for text in texts:
            waiting.append(words_of(text.as_py()) if self.model.languages else [])
            held += len(waiting[-1])
            if held > PART_WORDS:
                yield from self._label(waiting)
                waiting, held = [], 0
        if waiting:
            yield from self._label(waiting)
        if len(self.known) > KEPT_WORDS:
            self.known = _Scores(self.model)

    def _label(self, texts: list[list[str]]) -> Iterator[tuple[str, float, list[tuple[str, int]]]]:
        names, known = self.model.languages, self.known
        if not names:
            yield from ((UNKNOWN, 0.0, []) for _ in texts)
            return
        lengths = np.array([len(words) for words in texts], np.int64)
        if new := list({w for words in texts for w in words if w not in known}):
            known.add(new)
        rows = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, int(lengths.sum()))
        labels = viterbi(known.table[rows], lengths)
        for words in np.split(labels, np.cumsum(lengths)[:-1]):
            if not len(words):
                yield UNKNOWN, 0.0, []
                continue
            share = np.bincount(words) / len(words)
            turns = np.flatnonzero(np.diff(words, prepend=-1))
            spans = zip(words[turns].tolist(), np.diff(turns, append=len(words)).tolist())
            yield names[int(share.argmax())], float(share.max()), [(names[i], n) for i, n in spans]


_kept: list[_Labeller] = []  # of this Python worker


def _labeller(model: LanguageModel) -> _Labeller:
    """The labeller of a model, with the words it has met in earlier tasks."""
    if not _kept or _kept[0].model.key != model.key:
        _kept[:] = [_Labeller(model)]
    return _kept[0]


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, spans`` for every row of ``docs``.

    ``lang_pred`` is the language of most words and ``score`` its share of
    them; a span is a language with its number of words, in text order.  A text
    that is null or has no letter, or a model without languages, gives ``und``
    with score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _labeller(shared.value)
        for batch in batches:
            if batch.num_rows:
                lang, score, spans = zip(*label(batch.column(1)))
                spans = [[{"lang": a, "words": n} for a, n in x] for x in spans]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(lang), pa.array(score), pa.array(spans, span)],
                    [id_col, "lang_pred", "score", "spans"],
                )

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` long, lang_pred string, score double, spans array<struct<lang: string, words: long>>")


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text has no language.

    A model without languages can't tell, so all texts with a letter stay.
    """
    if not model.languages:
        return docs.filter(F.col(f"`{text_col}`").cast("string").rlike(r"\p{L}"))
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _labeller(shared.value)
        for batch in batches:
            yield batch.filter(pa.array([lang != UNKNOWN for lang, *_ in label(batch.column(at))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
