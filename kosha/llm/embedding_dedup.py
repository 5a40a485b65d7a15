"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least ``c`` lie within ``eps = sqrt(2 - 2c)``
of each other.  Vectors are sorted by their grid cells (of width ``eps``) along
the leading principal directions and cut into intervals of that order.  The
length that those directions leave out is one more coordinate: two vectors are
never nearer to each other than their coordinates are.  Two intervals meet only
where their boxes come within ``eps``; others are never shuffled.  The join
halves both again and again, skips halves that are provably distant, and
compares what is left exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.common import connected_components
from kosha.llm.forest import join_rows
from kosha.session import materialize

MIN_COSINE = 0.9
#: Directions of the grid, and the vectors from which they are derived; neither changes which links are found.
DIRECTIONS, FIT_VECTORS = 6, 10_000
#: Vectors in an interval, and in the parts whose products are taken at once.
INTERVAL, TILE = 8192, 1024
#: Distances this much above the limit are still compared exactly.
SLACK = 1e-9


def _unit(vectors: list) -> np.ndarray:
    x = np.stack([np.asarray(v, float) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # very large or small components keep a finite length
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _box(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x.min(axis=0), x.max(axis=0)


def _distant(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    """Whether no row of ``a`` can be within ``eps`` of a row of ``b``, by their boxes."""
    (a_lo, a_hi), (b_lo, b_hi) = _box(a), _box(b)
    gap = np.maximum(0, np.maximum(a_lo - b_hi, b_lo - a_hi))
    return float(gap @ gap) > (eps + SLACK) ** 2


def _excess(a: str, b: str) -> Column:
    """Squared length of what ``a`` is greater than ``b``, coordinate by coordinate."""
    over = F.zip_with(a, b, lambda x, y: F.greatest(x - y, F.lit(0.0)))
    return F.aggregate(over, F.lit(0.0), lambda total, x: total + x * x)


def near_intervals(boxes: DataFrame, eps: float) -> DataFrame:
    """Pairs ``one <= two`` of intervals whose boxes come within ``eps``.

    ``boxes`` has ``interval``, ``dims`` and the corners ``low`` and ``high``.  Near
    boxes share a cell along the first coordinate, or have neighbouring ones.
    """
    def cell(corner: str) -> Column:
        return F.floor(F.element_at(corner, 1) / eps)

    left, right = (boxes.select("dims", *[F.col(c).alias(f"{c}_{k}") for c in ("interval", "low", "high")], F.explode(cells).alias("cell"))
                   for k, cells in (("one", F.sequence(cell("low"), cell("high"))), ("two", F.sequence(cell("low") - 1, cell("high") + 1))))
    near = _excess("low_one", "high_two") + _excess("low_two", "high_one") <= (eps + SLACK) ** 2
    return (left.join(right, ["dims", "cell"]).where((F.col("interval_one") <= F.col("interval_two")) & near)
            .select(F.col("interval_one").alias("one"), F.col("interval_two").alias("two")).distinct())


def interval_links(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, cosine: float) -> Iterator[tuple]:
    """Numbers ``(i, j)`` of linked rows of two intervals, in parts; ``px`` and ``py`` are their coordinates."""
    eps = np.sqrt(2 - 2 * cosine)
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        if _distant(px[a:b], py[c:d], eps):
            continue
        if max(b - a, d - c) > TILE:
            m, k = (a + b + 1) // 2, (c + d + 1) // 2
            todo += [(p, q, r, s) for p, q in {(a, m), (m, b)} for r, s in {(c, k), (k, d)} if p < q and r < s]
            continue
        i, j = np.nonzero(x[a:b] @ y[c:d].T >= cosine)
        if len(i):
            yield i + a, j + c


def near_embeddings(vectors: DataFrame, cosine: float = MIN_COSINE, interval: int = INTERVAL,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id`` of every row.

    NULL and all-zero vectors, and vectors that hold a NULL or a non-finite
    number, link with nothing; so do vectors of different lengths with each
    other.  Equal vectors are one class while links are searched, and count
    one by one.  Ids are expected to be unique; other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda e: e != 0), F.lit(False))
    # zero and minus zero are equal numbers, but not equal when grouped in an array
    key = F.when(usable, F.transform("v", lambda e: e + F.lit(0.0)))
    keyed = materialize(rows.select("vec_id", key.alias("v")), "vectors")
    classes = materialize(keyed.where(F.col("v").isNotNull()).groupBy("v").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).withColumn("dims", F.size("v")), "classes")

    sample = classes.orderBy(F.xxhash64("node")).limit(FIT_VECTORS).select("dims", "v").toPandas()
    axes = {int(n): np.linalg.svd(_unit(list(g)), full_matrices=False)[2][:DIRECTIONS] if len(g) > 1
            else np.eye(int(n))[:DIRECTIONS] for n, g in sample.groupby("dims")["v"]}
    eps = float(np.sqrt(2 - 2 * cosine))

    def project(x: np.ndarray) -> np.ndarray:
        """Coordinates along the leading directions, and the length of the rest."""
        directions = axes.get(x.shape[1], np.eye(x.shape[1])[:DIRECTIONS])
        along = x @ directions.T
        return np.column_stack([along, np.linalg.norm(x - along @ directions, axis=1)])

    @F.pandas_udf("array<int>")
    def cells(vs: pd.Series) -> pd.Series:
        return pd.Series([np.floor(project(_unit([v]))[0] / eps).astype(np.int32) for v in vs])

    n_parts = max(1, -(-classes.count() // (4 * interval)))
    ordered = (classes.withColumn("cell", cells("v")).repartitionByRange(n_parts, "dims", "cell", "node")
               .sortWithinPartitions("dims", "cell", "node").select("dims", "node", "copies", "v"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Intervals of the order: one row each, with the box of its coordinates."""
        def packed(rows: pd.DataFrame) -> pd.DataFrame:
            x = _unit(list(rows["v"]))
            low, high = _box(project(x))
            return pd.DataFrame([{"interval": int(rows["node"].iloc[0]), "dims": x.shape[1],
                                  "low": low, "high": high,
                                  "nodes": rows["node"].to_numpy("<i8").tobytes(),
                                  "copies": rows["copies"].to_numpy("<i8").tobytes(), "unit": x.astype("<f8").tobytes()}])
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while len(held) and (len(held) >= interval or held["dims"].iloc[0] != held["dims"].iloc[-1]):
                n = min(interval, int((held["dims"] == held["dims"].iloc[0]).sum()))
                yield packed(held[:n])
                held = held[n:]
        if held is not None and len(held):
            yield packed(held)

    intervals = materialize(ordered.mapInPandas(
        cut, "interval long, dims int, low array<double>, high array<double>, nodes binary, copies binary, unit binary"), "intervals")
    pairs = near_intervals(intervals.select("interval", "dims", "low", "high"), eps)
    sides = [intervals.select(F.col("interval").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in ("nodes", "copies", "unit")])
             for k in ("one", "two")]
    work = pairs.repartition("one", "two").join(sides[0], "one").join(sides[1], "two")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per vector of an interval pair: the linked copies, and one link that ties it to its component."""
        for batch in batches:
            for r in batch.itertuples():
                ids, copies = ([np.frombuffer(b, "<i8") for b in p] for p in ((r.nodes_one, r.nodes_two), (r.copies_one, r.copies_two)))
                x, y = (np.frombuffer(b, "<f8").reshape(len(n), -1) for b, n in zip((r.unit_one, r.unit_two), ids))
                counts = [np.zeros(len(n), np.int64) for n in ids]
                both = np.concatenate(ids) if r.one != r.two else ids[0]
                root, shift = np.arange(len(both)), len(both) - len(ids[1])
                for i, j in interval_links(x, y, project(x), project(y), cosine):
                    if r.one == r.two:
                        i, j = i[i != j], j[i != j]
                    np.add.at(counts[0], i, copies[1][j])
                    if r.one != r.two:
                        np.add.at(counts[1], j, copies[0][i])
                    join_rows(root, i, j + shift)
                linked = np.concatenate(counts) if r.one != r.two else counts[0]
                yield pd.DataFrame({"node": both, "linked": linked, "tied_to": both[root]})[linked > 0]

    found = materialize(work.mapInPandas(join, "node long, linked long, tied_to long"), "found")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("tied_to").alias("b")))
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    named = (classes.join(linked, "node", "left").join(components, "node", "left")
             .select(F.col("v").alias("class"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return keyed.join(named, F.col("v") == F.col("class"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its number of links, its near-duplicate group, and whether it stands for the group."""
    found = near_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
