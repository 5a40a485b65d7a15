"""Exact ranks and linearly interpolated percentiles of groups of any size.

Rows are first reduced to ``(group, value, count)``.  These are sorted over all
tasks, so that each task holds one range of groups and values; the totals of
the ranges give every range the number of rows before it, and a running count
inside the range does the rest.  No task ever holds a whole group, and equal
values count once however many rows have them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosha.session import materialize


def ordered_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Distinct non-null values per group with ``_count`` rows, ``_before`` rows of smaller values and ``_n`` in the group."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_count"))
    # written, because the number of a range has to stay the same for both of its uses
    dealt = materialize(counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()), "ranges")
    before = (Window.unboundedPreceding, -1)
    # one row per range, and one more for each group that begins inside a range
    ranges = dealt.groupBy("_range", *groups).agg(F.sum("_count").alias("_rows")).select(
        "_range", *groups, F.sum("_rows").over(Window.partitionBy(*groups)).alias("_n"),
        F.coalesce(F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(*before)), F.lit(0))
        .alias("_ranges_before"))
    inside = F.sum("_count").over(Window.partitionBy("_range", *groups).orderBy(value).rowsBetween(*before))
    return _join(dealt.withColumn("_inside", F.coalesce(inside, F.lit(0))), ranges, ["_range", *groups]).select(
        *groups, value, "_count", (F.col("_ranges_before") + F.col("_inside")).alias("_before"), "_n")


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                      prefix: str = "p") -> DataFrame:
    """One row per group with columns ``{prefix}0, {prefix}1, ...`` for ``probs`` (NULLs ignored).

    Groups with no non-null value give no row; a NULL group key is a group.
    Without ``groups`` there is one row, of NULLs if there is no value.
    """
    counts = ordered_counts(df.select(*groups, F.col(value).cast("double").alias("_v")), groups, "_v")

    def at(rank):
        return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_count")), F.col("_v")))

    found = []
    for i, p in enumerate(probs):
        place = (F.col("_n") - 1) * F.lit(float(p))
        found += [at(F.floor(place)).alias(f"_lo{i}"), at(F.ceil(place)).alias(f"_hi{i}"),
                  F.max(place - F.floor(place)).alias(f"_part{i}")]
    lo, hi, part = ([F.col(f"_{x}{i}") for i in range(len(probs))] for x in ("lo", "hi", "part"))
    return counts.groupBy(*groups).agg(*found).select(*groups, *[
        F.when(a == b, a).otherwise(a + (b - a) * f).alias(f"{prefix}{i}") for i, (a, b, f) in enumerate(zip(lo, hi, part))])


def average_ranks(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Add ``rank`` (from 1, the average among ties, NULL for a NULL value) and ``n``, the group's non-null values.

    ``df`` is read twice.  ``n`` is NULL in a group without any value.
    """
    counts = ordered_counts(df, groups, value)
    ranks = counts.select(*groups, value, (F.col("_before") + (F.col("_count") + 1) / 2).alias("rank"))
    sizes = df.groupBy(*groups).agg(F.nullif(F.count(value), F.lit(0)).alias("n"))
    return _join(_join(df, ranks, [*groups, value], "left"), sizes, groups)


def fractional_ranks(df: DataFrame, key: str, columns: Mapping[str, bool]) -> DataFrame:
    """Add ``{column}_rank`` for each column: its average rank among the column's values, divided by their number.

    ``columns`` says whether small values rank first.  ``key`` is unique and
    not NULL.  A NULL value has a NULL rank.
    """
    staged = materialize(df, "ranked")
    long = staged.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("_column"), (F.col(c) if up else -F.col(c)).cast("double").alias("_value"))
        for c, up in columns.items()])))
    ranks = average_ranks(long, ["_column"], "_value").groupBy(key).agg(*[
        F.max(F.when(F.col("_column") == c, F.col("rank") / F.col("n"))).alias(f"{c}_rank") for c in columns])
    return staged.join(ranks, key)


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal; the key columns appear once."""
    other = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    return left.join(other, reduce(and_, [left[k].eqNullSafe(other[f"_r_{k}"]) for k in keys]), how).drop(
        *[f"_r_{k}" for k in keys])
