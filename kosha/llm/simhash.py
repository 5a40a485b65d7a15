"""SimHash near-duplicate detection with a binary trie self-join.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form groups.  Pairs are found by a trie that
is joined with itself: two nodes at the same depth are followed down together,
the bits in which they differ are added up, and the pair is dropped once they
exceed the budget.

To spread the trie over tasks the fingerprint is cut into ``distance + 2``
blocks.  Two fingerprints within ``distance`` bits agree in at least two of
them, so one trie is built for every pair of blocks with these blocks at its
top, and each subtree below them is joined on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.common import connected_components
from kosha.llm.forest import join_rows
from kosha.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: A subtree with more fingerprints is cut into parts of this size, joined two at a time in tasks of their own.
SUBTREE_ROWS = 16_384
_BIT_OF_BYTE = np.array([[byte >> bit & 1 for bit in range(8)] for byte in range(256)])


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a text: a bit is set where more than half of the shingle hashes have it."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts, ends = [0, *ends[:max(0, len(tokens) - shingle)]], ends[min(shingle, len(tokens)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e - 1], SEED) for s, e in zip(starts, ends)), "<u8", len(starts))
    counts = np.zeros((8, 256), np.int64)
    for part in range(0, len(hashes), 1 << 16):
        byte = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
        counts += np.bincount(byte.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BIT_OF_BYTE).ravel() * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def trie_links(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows within ``distance`` bits among the rows of equal ``group``, as links to one row per component.

    Rows have to be sorted by group and fingerprint: a trie node is then a
    range of rows.  Node pairs are followed level by level for many pairs at
    once; a finished set of pairs is reduced to its components before the next.
    """
    n = len(prints)
    root = np.arange(n)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    last = np.r_[first[1:], n]
    some = last - first > 1
    first, last = first[some], last[some]
    todo = [(0, first, last, first, last, np.zeros(len(first), np.int8))]
    while todo:
        depth, a, b, c, d, spent = todo.pop()
        if len(a) > 1 << 18:  # keep the frontier small: deal with one half after the other
            h = len(a) // 2
            todo += [(depth, *(x[h:] for x in (a, b, c, d, spent))), (depth, *(x[:h] for x in (a, b, c, d, spent)))]
            continue
        small = (b - a) * (d - c) <= 16 if depth < 64 else np.ones(len(a), bool)
        if small.any():
            _compare(root, prints, distance, *(x[small] for x in (a, b, c, d)))
            a, b, c, d, spent = (x[~small] for x in (a, b, c, d, spent))
        if not len(a):
            continue
        ones = np.r_[0, np.cumsum((prints >> np.uint64(63 - depth) & np.uint64(1)).astype(np.int64))]
        m, k = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        same = a == c
        grown = [np.concatenate(x) for x in zip(
            (a, m, c, k, spent), (m, b, k, d, spent), (a, m, k, d, spent + 1),
            tuple(x[~same] for x in (m, b, c, k, spent + 1)))]
        keep = (grown[0] < grown[1]) & (grown[2] < grown[3]) & (grown[4] <= distance)
        todo.append((depth + 1, *(x[keep] for x in grown)))
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def _compare(root: np.ndarray, prints: np.ndarray, distance: int, a, b, c, d) -> None:
    """Compare all rows of small node pairs and join the components of those within the distance."""
    wide = d - c
    size = (b - a) * wide
    for part in np.array_split(np.arange(len(size)), max(1, int(size.sum()) >> 21)):
        each = np.repeat(part, size[part])
        nth = np.arange(len(each)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        x, y = a[each] + nth // wide[each], c[each] + nth % wide[each]
        near = (x != y) & (np.bitwise_count(prints[x] ^ prints[y]) <= distance)
        join_rows(root, x[near], y[near])


def _links_of(distance: int):
    """Task over rows sorted by ``trie, subtree, part, fingerprint``: joins each subtree with itself."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        rows = 0

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            group = rows.groupby(["subtree", "part"], sort=False).ngroup().to_numpy()
            node = rows["node"].to_numpy()
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            order = np.lexsort((prints, group))
            x, y = trie_links(group[order], prints[order], distance)
            return pd.DataFrame({"a": node[order][x], "b": node[order][y]})

        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= 1 << 17:
                whole = pd.concat(held, ignore_index=True)
                end = whole.iloc[-1]
                last = ((whole["subtree"] == end["subtree"]) & (whole["part"] == end["part"])).to_numpy()
                held, rows = [whole[last]], int(last.sum())
                yield links(whole[~last])
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return join


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect the ``node`` rows whose ``fingerprint`` lies within ``distance`` bits.

    ``prints(node, fingerprint)`` holds each fingerprint once.  Rows that the
    links connect are exactly those that chains of near fingerprints connect;
    a dense set gets one link per row and task, not all its pairs.
    """
    cut = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    blocks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(cut, cut[1:])]
    masks = [(x | y) - (1 << 64 if (x | y) >> 63 else 0) for x, y in combinations(blocks, 2)]
    subtrees = F.transform(F.array(*[F.lit(m).cast("long") for m in masks]),
                           lambda m: F.xxhash64(m, m.bitwiseAND(F.col("fingerprint"))))
    tries = prints.select("node", "fingerprint", F.explode(subtrees).alias("subtree"))
    large = materialize(tries.groupBy("subtree").agg(F.ceil(F.count(F.lit(1)) / subtree_rows).alias("parts"))
                        .where(F.col("parts") > 1), "large")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    with_each = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                            lambda p: F.least(p, own) * F.col("parts") + F.greatest(p, own))
    work = tries.join(large, "subtree", "left").select(
        "node", "fingerprint", "subtree",
        F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(with_each)).alias("part"))
    return (work.repartition("subtree", "part").sortWithinPartitions("subtree", "part")
            .mapInPandas(_links_of(distance), "a long, b long"))


def group_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed 64-bit number) and ``component_id`` of every document.

    ``component_id`` is the smallest id that links reach.  Texts that are NULL
    or hold no word have fingerprint zero and are linked like any other.  A
    shorter text than a shingle is one shingle.  Ids are expected to be unique
    integers; rows that repeat one are returned each, and rows without one only
    join the group of their own fingerprint.  Other columns are ignored.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    found = materialize(documents.select(F.col(id_column).alias("doc_id"), prints(F.col(text_column)).alias("fingerprint")),
                        "fingerprints")
    classes = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    components = connected_components(near_links(classes.where(F.col("node").isNotNull()), distance))
    named = classes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
