"""A training order that mixes sources by weights that change over time.

Each source has a weight at evenly spaced moments of the training, linear in
between.  Its share of the words at any moment is its weight among all weights;
the integral of that share is the source's demand for words.  Documents of a
source stand in a seeded order, repeated as often as the demand asks, and the
inverse of the demand tells when the training reaches each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rightsize.llm.common import in_order, stored

WORD = r"[^\x20\x09-\x0D]+"
EXACT = "decimal(38,30)"  # sums that don't depend on the order of rows


def cycled_weights(docs: DataFrame, weights: list[list[float]], source_col: str = "source") -> DataFrame:
    """``source, weights``: sources by code point, null last, take turns in ``weights``."""
    names = stored(docs.select(F.col(source_col).cast("string").alias("source")).distinct(), "sources")
    turn = (F.col("place") % len(weights)).cast("int")
    choices = F.array(*(F.array(*(F.lit(float(w)) for w in one)) for one in weights))
    return in_order(names, F.asc_nulls_last("source")).select("source", F.get(choices, turn).alias("weights"))


def source_targets(sources: DataFrame, moments: int, repeats: int) -> DataFrame:
    """``sources`` (``source_size, weights``) with ``shares`` at each moment and ``target`` words.

    All targets add up to all words.  A target stops at ``repeats`` times the
    source's size, and what it leaves is shared by weight among the others,
    until none is above.
    """
    at = [F.coalesce(F.get("weights", F.lit(k)), F.lit(0.0)) for k in range(moments)]
    sums = sources.agg(*(F.sum(w.cast(EXACT)).cast("double") for w in at)).first()
    shares = [w / F.lit(total) if total else F.lit(0.0) for w, total in zip(at, sums)]
    mean = sum(a + b for a, b in zip(shares, shares[1:])) / F.lit(2.0 * (moments - 1))
    rows = stored(sources.withColumn("shares", F.array(*shares)).withColumn("mean", mean), "shares")
    cap, level, full = repeats * F.col("source_size"), 0.0, None
    while True:
        capped = F.lit(False) if full is None else cap < F.lit(level) * F.col("mean")
        words, held, free, n = rows.agg(
            F.sum("source_size"), F.sum(F.when(capped, cap).otherwise(0)),
            F.sum(F.when(capped, 0).otherwise(F.col("mean").cast(EXACT))).cast("double"), F.count_if(capped),
        ).first()
        if n == full or not free:
            break
        level, full = (words - held) / free, n
    return rows.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("mean"))).drop("mean")


def reached_at(part: Column, shares: Column, moments: int) -> Column:
    """When, from 0 to 1, a source has had ``part`` of its demand."""
    width = 1.0 / (moments - 1)
    low, high = (lambda k, by=by: F.get(shares, k + by) for by in (0, 1))
    steps = F.sequence(F.lit(0), F.lit(moments - 2))
    areas = F.transform(steps, lambda k: (low(k) + high(k)) * (width / 2))
    ahead = F.transform(steps, lambda k: F.aggregate(F.slice(areas, 1, k), F.lit(0.0), lambda total, area: total + area))
    wanted = part * F.aggregate(areas, F.lit(0.0), lambda total, area: total + area)
    # the last step that starts at or before the wanted area and has some area itself
    step = F.array_max(F.filter(steps, lambda k: (F.get(ahead, k) <= wanted) & (F.get(areas, k) > 0)))
    rest, start = wanted - F.get(ahead, step), low(step)
    root = F.sqrt(F.greatest(F.lit(0.0), start * start + 2 * (high(step) - start) / width * rest))
    return F.least(F.lit(1.0), width * step + F.coalesce(F.try_divide(2 * rest, start + root), F.lit(0.0)))


def training_order(
    docs: DataFrame, weights: DataFrame, moments: int = 2, repeats: int = 3, seed: int = 42,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """One row per document and pass over it, in training order.

    ``weights`` has each source's name and its weights at ``moments`` evenly
    spaced moments, the first at the start and the last at the end; sources
    without a row get no share.  Columns: ``id_col, source, size`` (words),
    ``source_size, target, taken`` (the document's words in all passes),
    ``pass`` (from 0), ``words`` (those of this pass), ``progress`` (0 to 1) and
    ``start`` (words trained on before).  The last document that a source needs
    may be taken in part.  Documents that aren't taken have one row, without
    progress and start.  Null texts have no words; repeated rows count as
    documents of their own.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
    order = F.xxhash64(F.lit(seed), "id")
    placed = in_order(stored(named, "sizes"), F.asc_nulls_last("source"), order, F.asc("id"), amount="size").drop("place")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("first"))
    given = weights.select(F.col("source").alias("name"), "weights")
    sources = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    targets = stored(source_targets(stored(sources, "sources"), moments, repeats).withColumnRenamed("source", "name"), "targets")

    own, wanted = F.col("before") - F.col("first"), F.round("target").cast("long")
    begin = F.col("pass") * F.col("source_size") + own  # words of the source before this pass over the document
    words = F.greatest(F.lit(0), F.least("size", wanted - begin))
    passes = placed.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    progress = F.when(F.col("words") > 0, reached_at(begin / wanted, F.col("shares"), moments))
    every = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: F.greatest(F.lit(0), F.least("size", wanted - k * F.col("source_size") - own)))
    taken = F.aggregate(every, F.lit(0).cast("long"), lambda total, part: total + part)
    rows = passes.withColumn("words", words).filter("words > 0 or pass = 0").select(
        "id", "source", "size", "source_size", "target", taken.alias("taken"), "pass", "words", progress.alias("progress")
    )
    ordered = in_order(stored(rows, "passes"), F.asc_nulls_last("progress"), order, F.asc("pass"), amount="words")
    start = F.when(F.col("words") > 0, F.col("before")).alias("start")
    return ordered.select(F.col("id").alias(id_col), *rows.columns[1:], start)
