"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rightsize.llm.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them.

    ``larger`` moves the neighbours above the node, otherwise those below it
    and the node itself.  Both keep the graph's connectivity.
    """
    pairs = edges.select("a", "b")
    if larger:
        pairs = pairs.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    joined = pairs.join(least.withColumn("m", F.least("a", "m")), "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the long pairs ``a, b``.

    The component is its smallest node.  Alternates star operations until the
    edges are stars around component minima; each round is written out, so
    plans stay short.  Self-links are ignored; an empty graph gives no rows.
    """
    edges = stored(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            break
        before = after
        edges = stored(_star(_star(edges, larger=True), larger=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
