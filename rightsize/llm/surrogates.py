"""Replacement of personal data by keyed surrogates of the same kind and format.

Every detected value is reduced to an identity (an e-mail address in lower case,
a telephone number without its country code), which gets one surrogate everywhere, so
mentions of a person still agree.  A name is found behind a title or when it starts
with a common given name; its words are also replaced where they stand alone in the
same text.  A surrogate that equals another one or a real value is drawn again.
Everything runs in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsize.llm.common import stored

#: Titles that come before a name, by the gender they show ("" for none).
TITLES = {
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа"],
    "": ["Mx", "Dr", "Prof"],
}
#: Common given names that are no ordinary words, by gender; one of them and a capitalised word are a name.
GIVEN = {
    "m": (
        "Ahmed Alan Albert Alexander Ali Andreas Andrew Anthony Antonio Arthur Benjamin Brian Carlos Charles Christopher Daniel David "
        "Dennis Diego Donald Douglas Edward Eric Fernando François Fritz Gary George Gerald Hans Harold Henry Ivan Jacques James Javier "
        "Jean Jeffrey Johann John Jonathan José Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Larry Lars Luis Manuel Martin Matthew "
        "Michael Miguel Mohammed Nicholas Omar Patrick Paul Pedro Peter Philip Pierre Raymond Richard Robert Roger Ronald Samuel "
        "Sergei Stefan Stephen Steven Thomas Timothy Walter William Wolfgang Александр Алексей Дмитрий Иван Михаил Сергей"
    ).split(),
    "f": (
        "Alice Amanda Amy Andrea Angela Ann Anna Anne Barbara Betty Brenda Carmen Carol Catherine Christine Claire Claudia Cynthia "
        "Deborah Diana Donna Dorothy Elena Elizabeth Emily Emma Fatima Françoise Hannah Heather Helen Ingrid Isabel Jane Janet Jennifer "
        "Jessica Joan Julia Julie Karen Katherine Kathleen Laura Linda Lisa Lucía Margaret Maria Marie María Martha Mary Megan Melissa "
        "Michelle Monika Nancy Natalia Nicole Olga Pamela Patricia Rachel Rebecca Ruth Sabine Samantha Sandra Sarah Sharon Sofia "
        "Stephanie Susan Teresa Ursula Анна Елена Мария Наталья Ольга Татьяна"
    ).split(),
}
#: Syllables of invented names, by script, and the endings that show a gender.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no pa po ra re ro sa se ta".split(),
    "cyrillic": "ба бе бо да де до ва ве га го ка ке ко ла ле ло ма ме мо на не но па по ра ре ро са се та".split(),
}
ENDINGS = {"latin": {"m": "n", "f": "na", "": "l"}, "cyrillic": {"m": "н", "f": "на", "": "ль"}}

#: Letters of scripts that put spaces between words and appear in e-mail addresses.
_ALPHA = r"A-Za-z\u00C0-\u024F\u0300-\u052F\u1E00-\u1FFF"
#: Country codes, which prefix no other one.
_COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What may stand between the digits of a telephone number.
_GAP = r"[\h./\u2010-\u2013-]{0,3}"
_CASED = r"[\p{Lu}\p{Ll}\p{M}]"
#: One word of a name, such as McDonald, Jean-Luc or O'Brien, without an English ending like 's.
_NAME = rf"\p{{Lu}}(?:['’]\p{{Lu}})?{_CASED}+(?:-{_CASED}+|['’](?!(?i:s|d|ll|re|ve)(?!{_CASED})){_CASED}+)*"
_MENTION = rf"(?<!{_CASED}){_NAME}"
#: Further words of a name, with initials and particles between them.
_WORDS = rf"(?: (?:\p{{Lu}}\. |(?:van|von|de|der|den|del|la|di|da|du) )*+{_NAME})+"


def _one_of(words: list[str]) -> str:
    """A pattern for any of the words that looks at the first letter once."""
    return "|".join(f"{c}(?:{'|'.join(w[1:] for w in words if w[0] == c)})" for c in sorted({w[0] for w in words}))


_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_OPENING = [w for words in (*TITLES.values(), *GIVEN.values()) for w in words]
#: The name of a secret up to its value: ``token=``, ``"password": ``, ``api_key: str = ``.
_ASSIGNED = r"(?i:password|passwd|secret|token|api_key)[\"']?(?:\h*:\h*(?i:str|string|bytes)(?=\h*=))?\h*+[:=]++>?+\h*+"
#: A value in quotes, which may hold spaces and escaped quotes, or else all up to a space, comma or semicolon.
#: Unless it follows "=" at once, a value without quotes must look unlike a word, so that prose stays.
_VALUE = r"""(?:"(?!")[^\n]+?(?<!\\)"|'(?!')[^\n]+?(?<!\\)'|(?!(?:""|'')(?:[\s,;)]|$))(?:(?<==)|(?=[^\s,;]{6})(?=[^\s,;]*[\d*#$%&@!+/=~^]))[^\s,;]+)"""
#: Three groups of a secret: what comes before the value proper, the opening quote, the value.
_SECRET_PARTS = rf"(?s)^({_ASSIGNED}([\"']?))(.+?)\2$"
#: What counts as personal data or a secret, by kind; the first that matches a value names its kind.
PATTERNS = {
    "email": rf"(?<![{_ALPHA}0-9])[{_ALPHA}0-9][{_ALPHA}0-9._%+-]*+@[{_ALPHA}0-9-]+(?:\.[{_ALPHA}0-9-]+)+",
    "secret": _ASSIGNED + _VALUE,
    "access_key": r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])",
    "ip": r"(?=\d{1,3}\.\d)(?<![\d.])(?<!(?<![A-Za-z])[vV]|(?i:version|release)\h)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<!\d)(?!97[89]\d{10}(?!\d))[1-9]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
        rf"|\+[1-9]\d{{0,2}}{_GAP}\(\d{{1,5}}\)(?:{_GAP}\d){{4,12}}(?!\d)|\+[1-9](?:{_GAP}\d){{6,14}}(?!\d)"
    ),
    "name": rf"(?<![{_ALPHA}])(?:{_one_of(_OPENING)})\.?{_WORDS}",
}
_INITIALS = "".join(sorted({w[0] for w in _OPENING}))
#: Any of them; each has its own rule for what may come before.  A look at the first character saves most attempts.
PATTERN = "|".join([
    PATTERNS["email"], rf"(?=[PSTApsta]){PATTERNS['secret']}", PATTERNS["access_key"],
    rf"(?=[\d(+])(?:{'|'.join(PATTERNS[k] for k in ('ip', 'card', 'ssn', 'phone'))})", rf"(?=[{_INITIALS}]){PATTERNS['name']}",
])


def _kind(value: Column) -> Column:
    return F.coalesce(*(F.when(value.rlike(rf"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()), F.lit("name"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _national(value: Column) -> Column:
    """The digits of a telephone number without country code and the (0) that only callers inside the country dial."""
    digits = _digits(F.regexp_replace(value, r"\(0\)", ""))
    return F.when(value.startswith("+"), F.regexp_replace(digits, _COUNTRY, "")).otherwise(digits)


def _identity(kind: Column, value: Column) -> Column:
    """What mentions of the same thing have in common."""
    return (
        F.when(kind == "email", F.lower(value))
        .when(kind == "phone", _national(value))
        .when(kind.isin("card", "ssn"), _digits(value))
        .when(kind == "secret", F.regexp_extract(value, _SECRET_PARTS, 3))
        .otherwise(value)
    )


def _parts(kind: Column, value: Column) -> Column:
    """``place, kind, identity`` of what gets a surrogate in a value: all of it or, for a name, each word.

    Given names have a kind for each gender; titles, initials and particles stay.
    """
    title = F.regexp_extract(value, rf"^({_TITLE})\.? ", 1)

    def word(w: Column, i: Column) -> Column:
        gender = F.lit("")
        for g in ("m", "f"):
            gender = F.when(w.isin(GIVEN[g]), F.lit(g)).otherwise(gender)
        for g in ("m", "f"):
            gender = F.when(title.isin(TITLES[g]), F.lit(g)).otherwise(gender)
        return F.struct(i.alias("place"), F.when(i == F.size(words) - 1, F.lit("name")).otherwise(F.concat(F.lit("name_"), gender)).alias("kind"), w.alias("identity"))

    words = F.split(value, " ")
    named = F.filter(F.transform(words, word), lambda x: x.identity.rlike(r"^\p{Lu}[^.]") & ((x.place > 0) | (title == "")))
    return F.when(kind == "name", named).otherwise(F.array(F.struct(F.lit(0).alias("place"), kind.alias("kind"), _identity(kind, value).alias("identity"))))


def _stream(seed: Column, salt: str) -> Column:
    """128 hexadecimal digits drawn from a seed."""
    return F.sha2(F.concat(F.lit(f"{salt}|"), seed), 512)


def _number(stream: Column, at: int) -> Column:
    """Eight hexadecimal digits of a stream as a number."""
    return F.conv(F.substring(stream, 8 * at + 1, 8), 16, 10).cast("long")


def _reshaped(value: Column, seed: Column) -> Column:
    """Every digit replaced by a digit and every letter by an ASCII letter, the rest kept."""
    digits = F.translate(_stream(seed, "digits"), "abcdef", "135792")
    lower = F.translate(_stream(seed, "letters"), "0123456789", "ghklmnprst")

    def one(char: Column, i: Column) -> Column:
        at = i % 128 + 1
        return (
            F.when(char.rlike(r"\p{N}"), F.substr(digits, at, F.lit(1)))
            .when(char.rlike(r"\p{Lu}"), F.upper(F.substr(lower, at, F.lit(1))))
            .when(char.rlike(r"\p{L}"), F.substr(lower, at, F.lit(1)))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), one), "")


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit fits the others (Luhn)."""
    body = F.reverse(number.substr(F.lit(1), F.length(number) - 1))
    parts = F.transform(
        F.regexp_extract_all(body, F.lit("."), F.lit(0)),
        lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 % 10 + F.floor(c.cast("int") / 5)).otherwise(c.cast("int")).cast("int"),
    )
    total = F.aggregate(parts, F.lit(0), lambda a, x: a + x)
    return F.concat(number.substr(F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _script(word: Column) -> Column:
    return F.when(word.rlike(r"^\p{IsCyrillic}"), F.lit("cyrillic")).otherwise(F.lit("latin"))


def _invented(word: Column, seed: Column, gender: Column, length: int = 4) -> Column:
    """A name of ``length`` syllables in the word's script with the ending of its gender."""
    stream, out = _stream(seed, "name"), None
    for script, syllables in SYLLABLES.items():
        parts = [F.element_at(F.array(*map(F.lit, syllables)), (_number(stream, i) % len(syllables) + 1).cast("int")) for i in range(length)]
        ending = reduce(lambda c, g: c.when(gender == g, F.lit(ENDINGS[script][g])), ("m", "f"), F.when(F.lit(False), F.lit("")))
        name = F.initcap(F.concat(*parts, ending.otherwise(F.lit(ENDINGS[script][""]))))
        out = F.when(_script(word) == script, name) if out is None else out.when(_script(word) == script, name)
    return out


def _surrogate(kind: Column, identity: Column, key: str, attempt: int) -> Column:
    """The new identity that a key draws for an old one at some attempt.

    Surrogates grow with the attempts, as all short ones may be taken; network
    addresses go on in the longer format.
    """
    seed = F.concat_ws("|", F.lit(key), F.lit(str(attempt)), kind, identity)
    stream, mixed = _stream(seed, "parts"), _reshaped(identity, seed)
    octets = [(_number(stream, i) % (223 if i == 0 else 254) + 1).cast("string") for i in range(4)]
    leading = (_number(stream, 0) % 8 + 2).cast("string")
    exchange = F.when(F.length(identity) == 10, (_number(stream, 1) % 8 + 2).cast("string")).otherwise(mixed.substr(4, 1))
    phone = F.concat(leading, mixed.substr(2, 2), exchange, mixed.substr(F.lit(5), F.length(mixed)))
    letters = F.translate(stream, "0123456789", "ghklmnprst")
    secret = F.when(identity.rlike(r"[\p{L}\p{N}]"), mixed).otherwise(F.substr(letters, F.lit(1), F.length(identity)))
    more = F.substring(_reshaped(F.lit("0" * 64), seed), 1, attempt // 8)
    longer = F.concat_ws(":", F.lit("2001:db8"), *(F.substring(stream, 4 * i + 1, 4) for i in range(6)))
    email = F.concat(F.substring_index(mixed, "@", 1), F.lit("@"), F.substring(letters, 1, 8), F.lit(".example.org"))
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", F.concat_ws(".", *octets) if attempt < 40 else longer)
        .when(kind == "phone", F.concat(phone, more))
        .when(kind == "card", _with_check_digit(F.concat(identity.substr(1, 1), mixed.substr(F.lit(2), F.length(mixed)), more)))
        .when(kind == "access_key", F.concat(F.lit("AKIA"), mixed.substr(5, 16)))
        .when(kind.startswith("name"), _invented(identity, seed, F.regexp_extract(kind, "_(.*)", 1), min(16, 4 + attempt // 4)))
        .when(kind == "secret", F.concat(secret, F.substring(letters, 65, attempt // 4)))
        .otherwise(F.concat(mixed, more))
    )


def assign_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """``kind, identity, surrogate``, one to one, none of them a real identity of its kind.

    Given and family names count as one kind here.  Rows whose surrogate is
    taken draw again, each time fewer and in the end from longer formats.
    """
    pool = F.when(F.col("kind").startswith("name"), F.lit("name")).otherwise(F.col("kind")).alias("pool")
    waiting, settled, attempt = stored(identities.select("kind", "identity").distinct(), "identities"), None, 0
    real = waiting.select(pool, F.col("identity").alias("surrogate")).distinct()
    while True:
        drawn = waiting.select("*", pool, _surrogate(F.col("kind"), F.col("identity"), key, attempt).alias("surrogate"))
        first = drawn.groupBy("pool", "surrogate").agg(F.min(F.struct("kind", "identity")).alias("owner"))
        first = first.join(real, ["pool", "surrogate"], "left_anti")
        if settled is not None:
            first = first.join(settled.select(pool, "surrogate"), ["pool", "surrogate"], "left_anti")
        chosen = stored(first.select("owner.*", "surrogate"), "surrogates")
        settled = chosen if settled is None else settled.union(chosen)
        waiting = stored(waiting.join(chosen, ["kind", "identity"], "left_anti"), "collisions")
        attempt += 1
        if waiting.isEmpty():
            return settled


def _formatted(kind: Column, value: Column, new: Column) -> Column:
    """A value with the surrogates ``new`` (by place) written the way it was."""
    surrogate, size = new[F.lit(0)], F.length(_identity(kind, value))
    digits = F.regexp_extract_all(value, F.lit(r"\d|\D"), F.lit(0))
    seen = lambda i: F.length(_digits(value.substr(F.lit(1), i + 1)))  # digits up to and with place i
    lead = F.length(_digits(value)) - size  # a country code stays
    numeric = F.array_join(
        F.transform(digits, lambda c, i: F.when(c.rlike(r"\d") & (seen(i) > lead), F.substr(surrogate, (seen(i) - lead).cast("int"), F.lit(1))).otherwise(c)), ""
    )
    return (
        F.when(kind.isin("phone", "card", "ssn"), F.concat(numeric, F.substr(surrogate, size + 1)))
        .when(kind == "secret", F.concat(F.regexp_extract(value, _SECRET_PARTS, 1), surrogate, F.regexp_extract(value, _SECRET_PARTS, 2)))
        .when(kind == "name", F.array_join(F.transform(F.split(value, " "), lambda w, i: F.coalesce(new[i], w)), " "))
        .otherwise(surrogate)
    )


def _entries(kind: Column, value: Column, new: Column) -> Column:
    """``old, order, new`` of a value and, for a name, of each of its words; family names go first."""
    whole = F.array(F.struct(value.alias("old"), F.lit(0).alias("order"), _formatted(kind, value, new).alias("new")))
    words = F.split(value, " ")
    pairs = F.transform(words, lambda w, i: F.struct(w.alias("old"), (F.size(words) - 1 - i).alias("order"), new[i].alias("new")))
    return F.when(kind == "name", F.concat(whole, F.filter(pairs, lambda x: x.new.isNotNull()))).otherwise(whole)


def _renamed(text: Column, new: Column) -> Column:
    """``text`` with the names that ``new`` maps replaced wherever they are whole words."""
    words = F.regexp_extract_all(text, F.lit(_MENTION), F.lit(0))
    pieces = F.zip_with(F.split(text, _MENTION, -1), words, lambda gap, w: F.array(gap, F.coalesce(new[w], w)))
    return F.array_join(F.flatten(pieces), "")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with all detected values in its text replaced; other columns and texts are unchanged.

    The same key gives the same surrogates.  Null and empty texts stay as they
    are, repeated rows get equal texts.
    """
    row, text = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{text_col}`").cast("string")
    found = docs.select(row, text.alias("text")).filter(F.col("text").rlike(PATTERN))
    found = found.withColumn("same", F.struct(F.xxhash64("text"), F.hash("text"), F.length("text")))
    values = found.select("same", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))).alias("value")).distinct()
    values = stored(values.withColumn("kind", _kind(F.col("value"))), "personal-data")
    parts = values.select("value", "kind").distinct().select("value", F.inline(_parts(F.col("kind"), F.col("value"))))
    parts = parts.join(assign_surrogates(parts, key), ["kind", "identity"])
    new = parts.groupBy("value").agg(F.map_from_entries(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    new = values.join(new, "value")
    new = new.select("same", (F.col("kind") == "name").alias("named"), F.inline(_entries(F.col("kind"), F.col("value"), F.col("new"))))
    new = new.groupBy("same", "old").agg(F.max("named").alias("named"), F.min(F.struct("order", "new")).alias("first"))
    maps = new.groupBy("same").agg(F.max("named").alias("named"), F.map_from_entries(F.collect_list(F.struct("old", "first.new"))).alias("new"))

    gaps = F.transform(F.split("text", PATTERN, -1), lambda gap: F.when(F.col("named"), _renamed(gap, F.col("new"))).otherwise(gap))
    news = F.transform(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)), lambda v: F.col("new")[v])
    pieces = F.flatten(F.zip_with(gaps, news, lambda gap, v: F.array(F.coalesce(gap, F.lit("")), F.coalesce(v, F.lit("")))))
    changed = found.join(maps, "same").select("row", F.array_join(pieces, "").alias("text"))
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return docs.filter(~F.coalesce(text.rlike(PATTERN), F.lit(False))).union(changed.select(columns))
