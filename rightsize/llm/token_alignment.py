"""Alignment of two tokenizers' ids over the same text.

Both tokenizers encode each text whole.  Where a token of both ends on the same
byte and the next one starts with a space, the text is cut, which leaves short
windows of ids on either side.  The same words give the same windows again and
again, so the alignment inside a window is remembered by its ids.

A link joins two tokens that end on the same byte.  One of them is then a
suffix of the other, so the vocabularies alone list every link that can occur;
counts per link are arrays of that fixed length, however large the corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rightsize.llm.common import text_blocks
from rightsize.llm.tokenizer import encoder

BLOCK = 1_000_000  # characters aligned at once
KNOWN_WINDOWS = 100_000  # memory bound of the remembered windows, without effect on results
FORGET = 30  # windows met in vain, for each remembered one, until all are forgotten
LONG_WINDOW = 400  # bytes of ids from which a window is not worth remembering


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.

    Printable characters of Latin-1 stand for their own byte; the other bytes,
    in order, are written as the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = encoder(path).tokenizer.get_vocab(with_added_tokens=False)
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        found[i] = bytes(map(byte.__getitem__, token))
    return found


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of each id of a SentencePiece model; control pieces have none."""
    found = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            found.append(bytes([int(piece[3:-1], 16)]))
        else:
            found.append(b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace("▁", " ").encode())
    return found


def possible_links(first: list[bytes], second: list[bytes]) -> dict[tuple[int, int], int]:
    """Places, from 0, of the pairs ``first id, second id`` of which one token is a suffix of the other."""
    places: dict[tuple[int, int], int] = {}
    sides = [{}, {}]
    for ids, tokens in zip(sides, (first, second)):
        for i, token in enumerate(tokens):
            ids.setdefault(token, []).append(i)
    for token, ids in sides[0].items():
        for at in range(len(token)):
            for j in sides[1].get(token[at:], ()):
                for i in ids:
                    places[i, j] = len(places)
    for token, ids in sides[1].items():
        for at in range(1, len(token)):
            for i in sides[0].get(token[at:], ()):
                for j in ids:
                    places[i, j] = len(places)
    return places


class Aligner(dict):
    """Aligns texts, and remembers ``groups, number of groups, links`` of each window by its ids."""

    def __init__(self, first_path: str, second_path: str) -> None:
        import sentencepiece

        super().__init__()
        self.unknown = 0
        self.encode = encoder(first_path).encode
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=second_path)
        self.tokens = byte_level_tokens(first_path), piece_tokens(self.pieces)
        self.places = possible_links(*self.tokens)
        self.arrays = [pa.array(t, pa.binary()) for t in self.tokens]
        self.lengths = [list(map(len, t)) for t in self.tokens]
        self.names = [list(map(str, range(len(t)))) for t in self.tokens]
        self.widths = [np.array(t) for t in self.lengths]

    def __missing__(self, window: tuple[bytes, bytes]) -> tuple[str, int, bytes]:
        first, second = (memoryview(side).cast("I").tolist() for side in window)
        (lengths, others), (names, other_names), places = self.lengths, self.names, self.places
        groups, links, start, also, at, ahead = [], [], 0, 0, 0, 0
        for j, right in enumerate(second, 1):
            ahead -= others[right]
            while ahead < 0:
                ahead += lengths[first[at]]
                at += 1
            if not ahead:
                left = names[first[start]] if at == start + 1 else ",".join([names[i] for i in first[start:at]])
                groups.append(f"{left}|{other_names[right] if j == also + 1 else ','.join([other_names[i] for i in second[also:j]])}")
                links.append(places[first[at - 1], right])
                start, also = at, j
        found = ";".join(groups), len(links), array("I", links).tobytes()
        self.unknown += 1
        if self.unknown > FORGET * KNOWN_WINDOWS:  # other texts than before
            self.unknown = 0
            self.clear()
        if len(self) < KNOWN_WINDOWS and sum(map(len, window)) < LONG_WINDOW:
            self[window] = found
        return found

    def _encoded(self, texts: list[str | None]) -> tuple[list[bool], list[np.ndarray], list[np.ndarray], bytes]:
        """Which texts both tokenizers keep to the byte; their ids, ids per text, and bytes in a row."""
        given = [b" " + t.encode() if t else b"" for t in texts]
        first = [np.frombuffer(self.encode(" " + t) if t else b"", "<u4") for t in texts]
        second = [np.array(ids, "<u4") for ids in self.pieces.encode([t or "" for t in texts], num_threads=1)]
        kept = [bool(t) for t in texts]
        for side, array, length in zip((first, second), self.arrays, self.widths):
            ids = np.concatenate(side)
            joined = array.take(pa.array(ids)).cast(pa.large_binary()).buffers()[2]
            joined = joined.to_pybytes() if joined else b""
            ends = np.append(0, np.cumsum(length[ids]))[np.cumsum([0, *map(len, side)])].tolist()
            kept = [k and joined[a:b] == g for k, a, b, g in zip(kept, ends, ends[1:], given)]
        sides = [list(compress(side, kept)) for side in (first, second)]
        counts = [np.fromiter(map(len, side), np.int64, len(side)) for side in sides]
        return kept, [np.concatenate([np.empty(0, "<u4"), *s]) for s in sides], counts, b"".join(compress(given, kept))

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, bytes]]:
        """``first ids, second ids, groups`` as numbers, then the groups and their links, of each text."""
        kept, ids, counts, joined = self._encoded(texts)
        ends = [np.cumsum(length[i]) for length, i in zip(self.widths, ids)]
        marks = np.zeros((2, len(joined) + 1), bool)
        for mark, end in zip(marks, ends):
            mark[end] = True
        starts_word = np.append(np.frombuffer(joined, np.uint8) == 32, True)
        anchor = marks[0] & marks[1] & starts_word
        cuts = [np.append(0, np.flatnonzero(anchor[end]) + 1) for end in ends]
        sides = []
        for side, cut in zip(ids, cuts):
            data, at = side.tobytes(), (4 * cut).tolist()
            sides.append([data[a:b] for a, b in zip(at, at[1:])])
        windows = list(map(self.__getitem__, zip(*sides)))
        bounds = np.searchsorted(cuts[0], np.cumsum(counts[0])).tolist()
        found, at = iter(zip(*(c.tolist() for c in counts), bounds)), 0
        rows = []
        for keep in kept:
            if not keep:
                rows.append((0, 0, 0, "", b""))
                continue
            n_first, n_second, end = next(found)
            groups, sizes, links = zip(*windows[at:end])
            rows.append((n_first, n_second, sum(sizes), ";".join(groups), b"".join(links)))
            at = end
        return rows


@cache
def aligner(first_path: str, second_path: str) -> Aligner:
    """One aligner per Python worker and pair of files."""
    return Aligner(first_path, second_path)


def align_tokens(
    docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, n_a, n_b, n_groups, groups, links`` of every row.

    ``first_path`` is a byte-level vocabulary, which reads a space before the
    text; ``second_path`` a SentencePiece model, which adds one itself.
    ``groups`` lists the ids between shared ends (``a1,a2|b1;a3|b2,b3``) and
    ``links`` packs the place of each group's last two ids in
    :func:`possible_links` as 32-bit integers.  Null and empty texts, and those
    that a tokenizer changes, have no tokens: zeros and empty groups.  Repeated
    rows each get their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(first_path, second_path).align
        for block in text_blocks(batches, 1, BLOCK):
            rows = zip(*align(block.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [block.column(0).combine_chunks(), *map(pa.array, rows)], [id_col, "n_a", "n_b", "n_groups", "groups", "links"]
            )

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` long, n_a long, n_b long, n_groups long, groups string, links binary")


def link_support(aligned: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of ``links``.

    A link counts as often as its two ids are linked in all rows; it is best
    where no other link of the same second id counts more, and ties are all
    best.  ``aligned`` is read twice, so it should be a stored table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            slots = np.frombuffer(b"".join(filter(None, batch.column(0).to_pylist())), "<u4")
            more = np.bincount(slots, minlength=len(total))
            more[: len(total)] += total
            total = more
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    counted = aligned.select("links").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counted.toArrow()  # at most one row per possible link
    second = np.array([j for _, j in aligner(first_path, second_path).places], np.int64)
    counts = np.zeros(len(second), np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    best = counts == highest[second]
    names, numbers = [c for c in aligned.columns if c != "links"], ["n_links", "n_best", "count_sum"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(x or b"", "<u4") for x in batch.column(batch.num_columns - 1).to_pylist()]
            sums = [[len(x), int(best[x].sum()), int(counts[x].sum())] for x in links]
            added = np.array(sums, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, added)], [*names, *numbers])

    schema = StructType([*aligned.select(*names).schema, *(StructField(name, LongType()) for name in numbers)])
    return aligned.select(*names, "links").mapInArrow(add_up, schema)
