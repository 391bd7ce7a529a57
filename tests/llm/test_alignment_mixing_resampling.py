"""Token alignment, source mixing and resampling against plain Python versions, on made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rightsize.llm import curriculum, resampling, token_alignment
from rightsize.llm.common import in_order, stored

SCHEMA = "doc_id long, text string, source string, place long, task string"  # two names that operators use inside


def words(seed, n, vocabulary=300):
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "Über", f"w{pick.randrange(vocabulary)}", "it's", "中文", "a-b"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = [
        None, "", " ", "one", "two  words\n\n", words(1, 20_000), words(2, 300), words(2, 300), "▁ changed by one tokenizer",
        "<|endoftext|> and <s> as plain text", "x" * 5000, "tab\tand\r\nline \x00 \xa0 é é 😀", words(3, 50),
    ]
    out = [(i, t, "ab"[i % 2] if i % 5 else None, 1, "x") for i, t in enumerate(texts)]
    return out + [out[6], (None, words(4, 40), None, None, None), (None, None, "Z", None, None), (30, words(5, 900), "Z", 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def aligned_by_hand(text, first, second):
    """Ids between shared ends, with the whole text encoded at once."""
    if not text:
        return [], 0, 0
    letters = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(letters)))}
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a.ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return [], 0, 0
    groups, i, left, right = [], 0, [], []
    ahead = 0
    for j, piece in zip(b, b_bytes):
        right.append(j)
        ahead += len(piece)
        while ahead > 0:
            left.append(a.ids[i])
            ahead -= len(a_bytes[i])
            i += 1
        if ahead == 0:
            groups.append((left, right))
            left, right = [], []
    return groups, len(a.ids), len(b)


def test_alignment_equals_whole_text_version(spark, docs, rows):
    first, second = Tokenizer.from_file(file(FILES[0])), sentencepiece.SentencePieceProcessor(model_file=file(FILES[1]))
    first.encode_special_tokens = True
    hand = [aligned_by_hand(r[1], first, second) for r in rows]
    counts = Counter((a[-1], b[-1]) for groups, *_ in hand for a, b in groups)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = []
    for row, (groups, n_a, n_b) in zip(rows, hand):
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((row[0], n_a, n_b, len(groups), text, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)))
    files = [file(f) for f in FILES]
    got = token_alignment.link_support(stored(token_alignment.align_tokens(docs, *files), "test"), *files).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert sum(w[3] > 0 for w in want) > 8 and want[8][1] == 0


def test_alignment_of_an_empty_table(none):
    files = [file(f) for f in FILES]
    assert token_alignment.link_support(token_alignment.align_tokens(none, *files), *files).collect() == []


def test_rows_in_order_carry_places_and_running_sums(spark):
    pick = random.Random(4)
    rows = [(pick.randrange(50), i, pick.randrange(9)) for i in range(2000)]
    placed = in_order(spark.createDataFrame(rows, "k long, i long, n long").repartition(7), *map(spark_col, "ki"), amount="n")
    before = 0
    for place, row in enumerate(sorted(placed.collect(), key=lambda r: r.place)):
        assert (row.place, row.before, row.k, row.i, row.n) == (place, before, *sorted(rows)[place])
        before += row.n


def spark_col(name):
    from pyspark.sql import functions as F

    return F.col(name)


def targets_by_hand(sizes, weights, repeats):
    full, words = set(), sum(sizes.values())
    while True:
        free = sum(weights[s] for s in sizes if s not in full)
        level = (words - sum(repeats * sizes[s] for s in full)) / free if free else 0
        more = {s for s in sizes if s not in full and weights[s] * level > repeats * sizes[s]}
        if not more:
            return {s: repeats * sizes[s] if s in full else weights[s] * level for s in sizes}
        full |= more


def test_mix_meets_targets(docs, rows):
    names = sorted({r[2] for r in rows if r[2]}) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    want = targets_by_hand(sizes, weights, 3)
    given = curriculum.cycled_weights(docs, [[5, 5], [2, 2], [1, 1]])
    order = curriculum.training_order(docs, given).collect()
    taken, per_pass, start = Counter(), Counter(), 0
    for r in (r for r in order if r["pass"] == 0):
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert len([r for r in order if r["pass"] == 0]) == len(rows)
    for r in sorted((r for r in order if r.words), key=lambda r: r.start):
        assert r.start == start and 0 <= r.progress <= 1
        start += r.words
        per_pass[r.source] += r.words
    assert taken == per_pass and all(taken[s] == round(want[s]) for s in names)
    assert any(want[s] == 3 * sizes[s] for s in names)
    assert sorted(order, key=str) == sorted(curriculum.training_order(docs.repartition(5), given).collect(), key=str)


def test_changing_weights_move_a_source_through_the_training(spark):
    docs = spark.createDataFrame([(i, "one two three four five", "ab"[i % 2]) for i in range(4000)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", [1.0, 0.5, 0.0]), ("b", [0.0, 0.5, 1.0]), ("unused", [9.0, 9.0, 9.0])][:2], "source string, weights array<double>")
    order = [r for r in curriculum.training_order(docs, weights, moments=3).collect() if r.words]
    for low in (0.0, 0.25, 0.5, 0.75):  # a's share falls from 1 to 0, so its mean over each quarter is known
        part = [r.source for r in order if low * 20_000 <= r.start < (low + 0.25) * 20_000]
        assert part.count("a") / len(part) == pytest.approx(1 - low - 0.125, abs=0.02)


def test_mix_of_an_empty_table(none):
    assert curriculum.training_order(none, curriculum.cycled_weights(none, [[1, 1]])).collect() == []


def features_by_hand(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_resampling_equals_plain_version(spark, docs, rows):
    items = [(1, words(3, 60)), (2, None), (3, "The W1 it's."), (4, "")]
    corpus, target = Counter(), Counter()
    for text in [r[1] for r in rows]:
        corpus.update(features_by_hand(text)[1])
    for _, text in items:
        target.update(features_by_hand(text)[1])
    s, t, want = sum(corpus.values()), sum(target.values()), []
    for row in rows:
        n, found = features_by_hand(row[1])
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{row[0]}".encode()).hexdigest()[:8], 16)
        want.append([row[0], n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], -1 if w[0] is None else w[0]))
    ranks = {id(w): i + 1 for i, w in enumerate(able[: len(able) * 50 // 100])}
    got = resampling.resample(docs, spark.createDataFrame(items, "item_id long, text string"), percent=50).collect()
    plain = [tuple(w + [ranks.get(id(w))]) for w in want if w[0] is not None]
    assert sorted(str(tuple(r)) for r in got if r.doc_id is not None) == sorted(map(str, plain))
    assert len(got) == len(rows) and len(ranks) > 2


def test_resampling_of_and_towards_nothing(spark, docs, none):
    assert resampling.resample(none, docs).collect() == []
    assert len(resampling.resample(docs, none).collect()) == docs.count()
