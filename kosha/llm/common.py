"""Helpers shared by the corpus operators: exact word splitting, checked broadcasts, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything that ends a word once A-Z are lower-cased: ASCII other than digits and a-z.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows of bounded width that are sent to every executor at once.
BROADCAST_ROWS = 200_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and all non-ASCII characters. NULL has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def blocks(side: DataFrame, rows: int = BROADCAST_ROWS) -> list[DataFrame]:
    """Split a written side of a join into parts of about ``rows`` rows, each safe to broadcast.

    Rows are dealt by the hash of all their columns.  A side that fits is one
    part; a larger one costs one pass over the other side for each part.
    """
    n = -(-side.count() // rows) or 1
    if n == 1:
        return [side]
    return [side.where(F.pmod(F.xxhash64(*side.columns), F.lit(n)) == i) for i in range(n)]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node that links reach.

    Alternating star contraction: every node's larger neighbours are tied to
    its smallest neighbour, then every node's smaller neighbours are, until
    each component is a star around its smallest node.  Each step is a grouped
    minimum (combined before the shuffle, so a node with very many links costs
    one row per task) and a join whose skewed keys Spark splits.  The number
    of rounds grows with the logarithm of the longest chain.
    """
    a, b = F.col("a"), F.col("b")
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
                        "links")
    mark = _mark(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where(b > a).join(low, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        edges = materialize(small, "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select(a.alias("node"), b.alias("component")).unionByName(
        edges.select(b.alias("node"), b.alias("component")).distinct())


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free hash of a set of edges: equal only when a round changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
