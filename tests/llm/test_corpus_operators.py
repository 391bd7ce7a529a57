"""Corpus operators against brute force, round trips and odd rows, all made up here."""

import base64
import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rightsize.llm import decontamination, language_id, language_model, near_duplicates, packing
from rightsize.llm import repeated_passages, surrogates, token_store, tokenizer, vector_search, web_archive

SCHEMA = "doc_id long, text string, lang string, key string, task long"  # two names that operators use inside


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = words(1, 30_000, 5000)
    texts = [None, "", " \n\t", "one", "two words", long, long, words(2, 300), words(2, 300) + " tail", words(3, 50)]
    out = [(i, t, "en", "x", 1) for i, t in enumerate(texts)]
    return out + [out[7], (None, words(4, 40), None, None, None), (None, None, None, None, None), (9, "other text", "en", None, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicate_groups_equal_brute_force(spark, docs, rows):
    prints = np.array([near_duplicates.simhash(r[1]) for r in rows], np.uint64)
    group = np.arange(len(rows))
    for _ in rows:
        for i in range(len(rows)):
            near = np.bitwise_count(prints ^ prints[i]) <= 3
            group[near] = group[near].min()
    want = sorted(
        (str(r[0]), f"{int(p):016x}", str(min((rows[j][0] for j in np.flatnonzero(group == g) if rows[j][0] is not None), default=None)))
        for r, p, g in zip(rows, prints, group)
    )
    assert sorted(tuple(map(str, r[:1])) + (r[1], str(r[2])) for r in near_duplicates.near_duplicate_groups(docs).collect()) == want


def test_links_join_all_chains_of_near_fingerprints(spark):
    pick = random.Random(5)
    bases = [pick.getrandbits(64) for _ in range(20)]
    made = {b ^ sum(1 << i for i in pick.sample(range(64), pick.randrange(7))) for b in bases for _ in range(80)}
    prints = np.array(sorted(made), np.uint64)
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    root = {int(p): int(p) for p in prints.view(np.int64)}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for row in near_duplicates.fingerprint_links(df).collect():
        assert (row.a ^ row.b) & (1 << 64) - 1
        root[find(row.a)] = find(row.b)
    for i, p in enumerate(prints):
        for q in prints[np.flatnonzero(np.bitwise_count(prints ^ p) <= 3)]:
            assert find(int(p.view(np.int64))) == find(int(q.view(np.int64)))


def test_dropping_near_duplicates_keeps_one_of_each_group(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) == [0, 3, 4, 5, 7, 9]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_like_whole_texts(name):
    encoder = tokenizer.ChunkEncoder(file(name))
    texts = ["a\t b  \n c ", " ", "\x1c!\x1c! x", "x  y \xa0z", "é ́x", "'S it's  'll", "\r\n\r\nb\0 c", "12 <|endoftext|>", ""]
    for text in texts:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()


def test_documents_are_not_cut_into_tiny_pieces():
    for length in range(1, 7000):
        parts = list(packing.cut(length, 2048))
        assert sum(size for size, _ in parts) == length and all(size * k <= 2048 for size, k in parts)
        assert len(parts) == 1 or min(size for size, _ in parts) >= packing.LEAST


def test_packed_pieces_cover_every_document_once(docs, rows):
    got = packing.pack(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), file("word_bpe_49k.json"), capacity=64).toPandas()
    encode = tokenizer.encoder(file("word_bpe_49k.json")).encode
    texts = {r[0]: r[1] for r in rows if r[0] != 9}
    for doc, parts in got[got.doc_id != 9].sort_values("start").groupby("doc_id"):
        ids = encode(texts[doc]) + b"\1\0\0\0"
        assert (parts.start == parts.length.cumsum() - parts.length).all() and parts.length.sum() == len(ids) // 4
        assert [zlib.crc32(ids[4 * s : 4 * (s + n)]) for s, n in zip(parts.start, parts.length)] == parts.ids_crc32.tolist()
    bins = got.sort_values("offset").groupby("sequence_id").length
    assert bins.sum().max() <= 64 and (bins.cumsum() - got.sort_values("offset").length == got.sort_values("offset").offset).all()
    assert bins.sum().sum() > 0.98 * 64 * len(bins)


@pytest.mark.parametrize("bits", [1, 3, 16, 31, 59, 60, 61, 64])
def test_packed_words_give_back_any_values(bits):
    pick = np.random.default_rng(bits)
    for n in (0, 1, 59, 60, 61, 1000):
        values = pick.integers(0, 2**bits - 1, n, np.uint64, endpoint=True)
        assert (token_store.unpack_words(token_store.pack_words(values), n) == values).all()


def test_single_documents_can_be_read_from_a_token_file():
    made = [(None, b""), *((i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate((3, 40_000, 0, 17)))]
    out = io.BytesIO()
    assert token_store.write_documents(out, iter(made)) == 40_020
    for at, (name, ids) in enumerate(made):
        (found, _, parts), = token_store.read_documents(out, at, at + 1)
        assert found == name and b"".join(p.astype("<u4").tobytes() for p in parts) == ids


def test_salvage_recovers_records_around_damage():
    payloads = [b"page %d " % i * 40 for i in range(30)]
    made = [web_archive.record(i, "u", p, hashlib.sha256(p).hexdigest(), None, "2020-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    made[20] = zlib.decompress(made[20], 31)  # a plain record among compressed ones
    starts = np.cumsum([0, *map(len, made)])
    data = bytearray(b"".join(made))
    data[starts[3] + 40] ^= 0xFF  # damage made for this test
    data[starts[9]] ^= 1
    del data[starts[25] + 5 : starts[25] + 20]
    found = list(web_archive.salvage(io.BytesIO(bytes(data))))
    assert [x["payload"] for x in found if "payload" in x] == [p for i, p in enumerate(payloads) if i not in (3, 9, 25)]
    gaps = [(x["offset"], x["length"]) for x in found if "reason" in x]
    assert gaps == [(starts[i], len(made[i]) - (15 if i == 25 else 0)) for i in (3, 9, 25)]
    assert sum(x["length"] for x in found) == len(data)


def test_digests_of_public_crawls_are_checked():
    made = zlib.decompress(web_archive.record(1, "u", b"some page", "0", None, "2020-01-01T00:00:00Z"), 31)
    assert b"\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n" in made
    sha1 = hashlib.sha1(b"some page")
    labels = [f"sha1:{base64.b32encode(sha1.digest()).decode()}", f"sha1:{sha1.hexdigest()}", "sha1:" + "A" * 32, "crc9:1"]
    found = [list(web_archive.salvage(io.BytesIO(made.replace(b"sha256:0", label.encode())))) for label in labels]
    assert [x[0].get("reason") for x in found] == [None, None, "wrong digest", None]


def test_a_damaged_length_does_not_pull_in_the_rest_of_the_file():
    payloads = [b"page %d " % i * 40_000 for i in range(30)]
    made = [zlib.decompress(web_archive.record(i, "u", p, hashlib.sha256(p).hexdigest(), None, ""), 31) for i, p in enumerate(payloads)]
    made[1] = made[1].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 9")  # damage made for this test
    stream = io.BytesIO(b"".join(made))
    records = web_archive.salvage(stream)
    assert next(records)["payload"] == payloads[0] and next(records)["reason"] == "wrong length"
    assert stream.tell() < 4 << 20 and [x["payload"] for x in records] == payloads[2:]


def test_equal_pages_are_archived_once(spark):
    page = "<p>" + "x" * 200
    pages = spark.createDataFrame([(5, "u", page), (2, "u", page), (3, None, "short"), (4, "u", "short"), (None, "u", page), (6, "u", None)], "page_id long, url string, html string")
    files = web_archive.write_archives(pages)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in web_archive.read_archives(spark, [f for f, _ in files]).collect()}
    assert got == {5: ("revisit", 2, 203), 2: ("response", None, 203), 3: ("response", None, 5), 4: ("response", None, 5), None: ("response", None, 203), 6: ("response", None, 0)}


def test_repeated_passages_equal_brute_force(spark):
    shared = words(8, 60, 10_000).split()
    made = []
    for i in range(40):
        text = words(100 + i, 30 + i, 10_000).split()
        text[i % 20 : i % 20] = shared[i % 7 : 20 + i]
        made.append((39 - i, " ".join(text)))
    made += [(50, words(9, 5) + " a" * 60), (51, None), (52, "short text")]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(made, "doc_id long, text string"), with_text=True)
    got, seen = {r.doc_id: r for r in got.collect()}, set()
    for doc, text in sorted(made):
        text = (text or "").split()
        gone = set()
        for i in range(len(text) - 19):
            if (window := tuple(text[i : i + 20])) in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(text) if i not in gone)
        assert (got[doc].n_words, got[doc].n_removed, got[doc].kept) == (len(text), len(gone), kept)


def test_search_equals_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = [(i, pick.normal(size=12).tolist()) for i in range(600)]
    odd = [(700, None), (701, [1.0, None]), (702, [float("nan")] * 12), (703, [float("inf")] * 12), (704, [0.5]), (None, [1.0] * 12), (705, vectors[1][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v + [0.0] * (12 - len(v)))).astype(int) for i, v in vectors + [odd[4], odd[6]]}
    got = vector_search.top_k(df, F.col("vec_id") % 50 == 0).collect()
    for q in range(0, 600, 50):
        want = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_index_retrieves_every_item_above_the_threshold():
    items = [(i, words(i, 30, 300), None) for i in range(500)]
    index = decontamination.ItemIndex(items)
    for seed in range(40):
        passage = set((items[seed * 3][1] + " " + words(900 + seed, 60, 300)).split()[seed % 12 :])
        scores = {i: sum(p[1][p[0].index(i)] for w, p in index.postings.items() if w in passage and i in p[0]) for i in range(500)}
        assert {i for i, _ in index.retrieve(passage)} == {i for i, s in scores.items() if s >= index.threshold - 1e-9}


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    items = spark.createDataFrame([(i, words(i, 12 + i % 9, 90)) for i in range(60)], "item_id long, text string")
    made = [(i, words(500 + i, 40, 90) + " " + " ".join(words(i, 12 + i % 9, 90).split()[i % 3 :]) + " end") for i in range(60)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    whole = sorted((r.doc_id, r.item_id, round(r.score, 9), r.overlap) for r in decontamination.find_leaks(docs, items).collect())
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 1500)
    parts = sorted((r.doc_id, r.item_id, round(r.score, 9), r.overlap) for r in decontamination.find_leaks(docs, items).collect())
    assert parts == whole and len(whole) >= 20


def test_leaks_need_question_and_answer(spark):
    question = "which of these rivers is the longest one in the country"
    items = spark.createDataFrame([(1, question, "the blue river"), (2, "tiny item", None), (3, None, None)], "item_id long, text string, answer string")
    made = [
        (1, words(1, 200) + f" {question.upper()}? The blue river. " + words(2, 200)), (2, words(1, 200) + question + words(3, 90)),
        (3, "a tiny item here"), (4, "item tiny"), (5, None), (6, ""),
    ]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    found = decontamination.find_leaks(docs, items, answer_col="answer").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2)]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, items, answer_col="answer").collect()) == [2, 4, 5, 6]


class PlainModel:
    """Word probabilities straight from counts in dictionaries."""

    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            found = self.tokens(text)
            self.counts.update(tuple(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))
        self.words = {g[0]: n for g, n in self.counts.items() if len(g) == 1}
        self.total = sum(self.words.values())

    @staticmethod
    def tokens(text):
        return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["</s>"]

    def chance(self, history, word):
        prior = language_model.PRIOR
        if history is None:
            return 1 / (len(self.words) + 1)
        shorter = self.chance(history[1:] if history else None, word)
        return (self.counts[(*history, word)] + prior * shorter) / ((self.counts[history] if history else self.total) + prior)

    def score(self, text):
        found = self.tokens(text)
        return sum(np.log10(self.chance(tuple(found[max(0, i - 2) : i]), w)) for i, w in enumerate(found))

    def base(self, text):
        return sum(np.log10((self.words.get(w, 0) + 0.1) / (self.total + 0.1 * (len(self.words) + 1))) for w in self.tokens(text))


def test_scores_equal_a_plain_model(docs, rows, monkeypatch):
    for name, small in (("BLOCK", 900), ("TOGETHER", 2), ("BLOCKS_PER_SHARD", 1)):
        monkeypatch.setattr(language_model, name, small)
    rows = [r for r in rows if r[0] != 5]
    plain = PlainModel([r[1] for r in rows if r[0] is not None and r[0] % 3])
    for history in ((), ("w1",), ("w1", "w2"), ("two", "words"), ("one",), ("unseen", "one")):
        assert sum(plain.chance(history, w) for w in [*plain.words, "unseen"]) == pytest.approx(1)
    got = language_model.score_texts(docs.filter("doc_id is null or doc_id != 5").repartition(3), F.col("doc_id") % 3 != 0).collect()
    want = [(r[0], len(plain.tokens(r[1])), sum(w in plain.words for w in plain.tokens(r[1])), plain.total, plain.base(r[1]), plain.score(r[1])) for r in rows]

    def order(row):
        return row[0] is None, row[0] or 0, row[1], row[4]

    for a, b in zip(sorted(got, key=order), sorted(want, key=order), strict=True):
        assert tuple(a[:4]) == b[:4] and tuple(a[4:]) == pytest.approx(b[4:])


def test_rare_word_pairs_count_however_large_the_corpus(spark):
    texts = [(i, words(i, 60_000, 30_000) + " left right") for i in (0, 1)] + [(2, "w1 left right"), (3, "w1 right left")]
    scored = language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 2)
    got = {r.doc_id: r for r in scored.collect()}
    assert got[2].base_score == pytest.approx(got[3].base_score) and got[2].score > got[3].score + 3


def test_scores_without_training_or_texts(docs, none):
    assert language_model.score_texts(none, F.lit(True)).collect() == []
    untrained = language_model.score_texts(docs, F.lit(False))
    assert untrained.count() == docs.count() and untrained.filter("n_known != 0 or train_tokens != 0 or isnan(score)").count() == 0


def test_languages_of_held_out_and_mixed_texts(spark):
    sounds = {"xa": "pa pe pi po", "xb": "gru gra gri", "xc": "жа жу жо"}

    def text(lang, seed, n=40):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(sounds[lang].split(), k=3)) for _ in range(n))

    model = language_id.train(spark.createDataFrame([(text(x, i), x) for x in sounds for i in range(20)] + [(None, "xa"), ("?", None)], "text string, lang string"))
    made = [(i, text(x, 99 + i)) for i, x in enumerate(sounds)] + [(3, text("xa", 5) + " " + text("xb", 6, 30)), (4, None), (5, "12 !?"), (6, "語")]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(made, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["xa", "xb", "xc", "xa", "und", "und"] and got[6].lang_pred in sounds
    assert [(s.lang, s.words) for s in got[3].spans] == [("xa", 40), ("xb", 30)] and got[3].score == pytest.approx(4 / 7)


def test_texts_stay_when_no_document_names_its_language(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "語", None), (3, "12 !?", None), (4, None, None), (5, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert sorted(r.doc_id for r in language_id.drop_unidentified(docs, model).collect()) == [1, 2]
    assert {(r.lang_pred, r.score, len(r.spans)) for r in language_id.identify(docs, model).collect()} == {("und", 0.0, 0)}


def test_runs_without_spaces_are_read_to_their_end():
    assert language_id.words_of("Ünïted привет語" + "ab" * 70) == ["ünïted", "привет", "語", "ab" * 32, "ab" * 32, "ab" * 6]
    assert language_id.words_of("x² ½ naïve") == ["x²", "naïve"]


def test_surrogates_keep_kind_format_and_identity(spark):
    # Invented contact data.
    made = [
        (1, "Mail Ann.Lee@shop.example or ann.lee@shop.example, call +1 (606) 555-7814 or 606-555-7814."),
        (2, "Frau Anna Weber met Herr Weber; card 4111 1111 1111 1111, host 10.20.30.40, password=hunter22"),
        (3, "Nothing here 12 34."), (4, None), (5, ""), (None, "Herr Weber"),
    ]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(made, "doc_id long, text string"), "k").collect()}
    one = re.fullmatch(r"Mail (\S+@\S+) or (\S+), call \+1 \((\d{3})\) (\d{3}-\d{4}) or (\S+)\.", got[1])
    assert one[1] == one[2] != "ann.lee@shop.example" and f"{one[3]}-{one[4]}" == one[5] != "606-555-7814"
    two = re.fullmatch(r"Frau (\w+na) (\w+) met Herr (\w+); card (\d{4} \d{4} \d{4} \d{4}), host ([\d.]+), password=(\w{8})", got[2])
    assert two[2] == two[3] != "Weber" and got[None] == f"Herr {two[2]}" and two[6] != "hunter22"
    digits = [int(d) for d in reversed(two[4].replace(" ", ""))]
    assert sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert (got[3], got[4], got[5]) == (made[2][1], None, "")


def masked(spark, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.replace_personal_data(df, "k").orderBy("doc_id").collect()]


def test_secrets_are_replaced_inside_quotes_and_after_spaces(spark):
    # Invented credentials.
    secret = "24be640f" * 5
    got = masked(
        spark, f'token = "{secret}"; TOKEN = {secret}', f"{{'api_key': '{secret}', \"password\": \"two words\"}}",
        f'token: str = "{secret}"', 'token = "", user = "bob"',
    )
    one = re.fullmatch(r'token = "(\w{40})"; TOKEN = (\w{40})', got[0])
    two = re.fullmatch(r"""\{'api_key': '(\w{40})', "password": "(\w{3} \w{5})"\}""", got[1])
    three = re.fullmatch(r'token: str = "(\w{40})"', got[2])
    assert one[1] == one[2] == two[1] == three[1] != secret and two[2] != "two words"
    assert got[3] == 'token = "", user = "bob"'


def test_secrets_of_any_characters_get_surrogates(spark):
    # Invented credentials: padding at the end, no letter or digit, no ASCII letter, every single digit.
    digits = " ".join(f"token={i}" for i in range(10))
    got = masked(spark, "token=dGVzdA== x", "password=**** x", "password=пароль x", digits)
    assert re.fullmatch(r"token=\w{6}==\ x", got[0]) and "dGVzdA" not in got[0]
    assert re.fullmatch(r"password=[a-z]{4} x", got[1]) and re.fullmatch(r"password=[a-z]{6} x", got[2])
    new = re.findall(r"token=(\w+)", got[3])
    assert len(set(new)) == 10 and not set(new) & set("0123456789")


def test_personal_data_is_found_right_after_other_text(spark):
    # Invented contact data.
    got = masked(spark, "联系ann@shop.example谢谢", "an müller@example.com.", "Tel555-123-4567", "请见Dr Smith", "dbpassword=hunter22")
    assert re.fullmatch(r"联系[a-z]+@[a-z]+\.example\.org谢谢", got[0]) and "ann@" not in got[0]
    assert re.fullmatch(r"an [a-z]{6}@[a-z]+\.example\.org\.", got[1]) and "ller" not in got[1]
    assert re.fullmatch(r"Tel\d{3}-\d{3}-\d{4}", got[2]) and got[2] != "Tel555-123-4567"
    assert re.fullmatch(r"请见Dr \w+", got[3]) and "Smith" not in got[3]
    assert re.fullmatch(r"dbpassword=\w{8}", got[4]) and "hunter22" not in got[4]


def test_telephone_numbers_of_any_country_keep_code_and_grouping(spark):
    # Invented numbers.
    got = masked(spark, "Tel. +49 30 1234567, +49 (0)30 1234567", "+33 1 23 45 67 89!", "+442079460958", "+1 606 555 7814 2 or 606-555-7814", "3 + 4, +12 345")
    one = re.fullmatch(r"Tel\. \+49 (\d\d \d{7}), \+49 \(0\)(\d\d \d{7})", got[0])
    assert one[1] == one[2] != "30 1234567"
    assert re.fullmatch(r"\+33 \d \d\d \d\d \d\d \d\d!", got[1]) and got[1] != "+33 1 23 45 67 89!"
    assert re.fullmatch(r"\+44\d{10}", got[2]) and got[2] != "+442079460958"
    four = re.fullmatch(r"\+1 (\d{3} \d{3} \d{4}) 2 or (\S+)", got[3])
    assert four[1] == four[2].replace("-", " ") != "606 555 7814" and got[4] == "3 + 4, +12 345"


def test_names_are_replaced_at_every_mention_of_their_text(spark):
    # Invented people.
    got = masked(
        spark, "Frau Anna Weber called. Weber said Anna's Webern, Weber's too.", "Weber is not named here.",
        "Mr McDonald and Dr. Jean-Luc O'Brien; McDonald, O'Brien's",
    )
    one = re.fullmatch(r"Frau (\w+) (\w+) called\. (\w+) said (\w+)'s Webern, (\w+)'s too\.", got[0])
    assert one[2] == one[3] == one[5] != "Weber" and one[1] == one[4] != "Anna"
    assert got[1] == "Weber is not named here."
    two = re.fullmatch(r"Mr (\w+) and Dr\. (\w+) (\w+); (\w+), (\w+)'s", got[2])
    assert two[1] == two[4] != "McDonald" and two[3] == two[5]


def test_names_of_any_length_and_without_titles_are_replaced(spark):
    # Invented people, and well-known ones.
    got = masked(spark, "Dr Martin Luther King spoke. King left.", "Yesterday John Miller and Anna F. van Dyke met; Miller paid John.", "Mrs Joan Miller")
    one = re.fullmatch(r"Dr (\w+) (\w+) (\w+) spoke\. (\w+) left\.", got[0])
    assert one[3] == one[4] and not {"Martin", "Luther", "King"} & set(one.groups())
    two = re.fullmatch(r"Yesterday (\w+n) (\w+) and (\w+na) F\. van (\w+) met; (\w+) paid (\w+)\.", got[1])
    assert two[2] == two[5] and two[1] == two[6] and not {"John", "Miller", "Anna", "Dyke"} & set(two.groups())
    assert re.fullmatch(rf"Mrs \w+na {two[2]}", got[2])


def test_plain_prose_stays_as_it_is(spark):
    made = [
        "The secret: never give up", "Token: a unit", "secret = parser.next()", "Update to v10.2.3.4 or version 10.2.3.4", "ISBN 9780306406157",
        "Peter said so. Miller Street",
    ]
    assert masked(spark, *made) == made


def test_surrogates_grow_where_a_format_is_used_up(spark):
    real = spark.range(100).select(F.lit("ssn").alias("kind"), F.lpad(F.col("id").cast("string"), 2, "0").alias("identity"))
    got = surrogates.assign_surrogates(real, "k").toPandas()  # all numbers of two digits
    assert got.identity.nunique() == got.surrogate.nunique() == 100 and not set(got.surrogate) & set(got.identity)


def test_surrogates_are_distinct_and_never_real(spark):
    real = spark.range(30_000).select(F.lit("ssn").alias("kind"), F.lpad((F.col("id") * 3).cast("string"), 5, "0").alias("identity"))
    got = surrogates.assign_surrogates(real, "k").toPandas()  # nearly a third of all five-digit numbers
    assert len(got) == got.identity.nunique() == got.surrogate.nunique() == 30_000 and not set(got.surrogate) & set(got.identity)


def test_empty_tables(spark, none):
    model = language_id.train(none)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_duplicates.near_duplicate_groups(none), near_duplicates.drop_near_duplicates(none), packing.pack(none, file("word_bpe_49k.json")),
        token_store.token_digest(none, token_store.write_token_files(none, file("byte_bpe_50k.json"))), language_id.identify(none, model),
        repeated_passages.remove_repeated_passages(none), decontamination.find_leaks(none, items), surrogates.replace_personal_data(none, "k"),
        vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_odd_rows_and_clashing_columns_pass(docs, rows):
    n = len(rows)
    assert packing.pack(docs, file("word_bpe_49k.json")).select("doc_id").distinct().count() == 11
    assert token_store.token_digest(docs, token_store.write_token_files(docs, file("byte_bpe_50k.json"))).count() == n
    assert repeated_passages.remove_repeated_passages(docs).count() == n
    assert surrogates.replace_personal_data(docs, "k").exceptAll(docs).count() == 0
    assert language_id.drop_unidentified(docs, language_id.train(docs)).columns == docs.columns


def test_fingerprint_keys_are_never_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fp"))
    plan = near_duplicates.fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
