"""Peer-group comparison: percentiles, profile scaling, the comparison table
with medians, and peer pairs.

Ranks and means are computed from grouped counts and sums, so no task has to
hold a whole peer group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.functions.numeric import half_away
from kosha.operators.quantiles import average_ranks, exact_percentiles
from kosha.session import materialize

c = F.col

PERCENTILE_METRICS = ["roe", "roce", "net_margin", "debt_to_equity", "fcf", "net_profit_cagr_5y",
                      "sales_cagr_5y", "eps_cagr_5y", "interest_coverage", "asset_turnover"]
PROFILE_METRICS = ["roe", "roce", "net_margin", "debt_to_equity", "fcf", "net_profit_cagr_5y",
                   "sales_cagr_5y", "quality_score"]
LOWER_IS_BETTER = {"debt_to_equity"}


def members(groups: DataFrame, period_metrics: DataFrame) -> DataFrame:
    """Peer-group rows whose company has metrics for the period, with those metrics."""
    return groups.join(period_metrics, "company_id", "inner")


def long_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """``(peer_group_name, company_id, is_benchmark, metric, value)`` rows."""
    return df.select("peer_group_name", "company_id", "is_benchmark", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), c(m).cast("double").alias("value")) for m in metrics])))


def peer_percentiles(groups: DataFrame, period_metrics: DataFrame, period: str,
                     metrics: Sequence[str] = PERCENTILE_METRICS) -> DataFrame:
    """``(average rank - 1) / (n - 1)`` per group and metric over non-null values, 4 dp.

    D/E ranks descending.  With one or no non-null value every member gets 0.5.
    """
    key = F.when(c("metric").isin(list(LOWER_IS_BETTER)), -c("value")).otherwise(c("value"))
    long = materialize(long_metrics(members(groups, period_metrics), metrics).withColumn("_k", key), "peer_metrics")
    ranked = average_ranks(long, ["peer_group_name", "metric"], "_k")
    n = F.coalesce("n", F.lit(0))
    pct = F.when(n <= 1, F.lit(0.5)).otherwise(half_away((c("rank") - 1) / (n - 1), 4))
    return ranked.select("company_id", "peer_group_name", "metric", F.lit(period).alias("year"), "value",
                         pct.alias("percentile_rank"), "is_benchmark")


def peer_profile(groups: DataFrame, period_metrics: DataFrame,
                 metrics: Sequence[str] = PROFILE_METRICS) -> DataFrame:
    """Metrics scaled 0-100 against the group mean ``p``: ``v / (1.5 max(|v|, |p|, 1))``.

    D/E uses one minus that ratio; results are clamped to 0-100 and a NULL value gives 0.
    """
    long = long_metrics(members(groups, period_metrics), metrics)
    means = long.groupBy("peer_group_name", "metric").agg(F.avg("value").alias("_p"))
    long = long.join(means, ["peer_group_name", "metric"])
    r = c("value") / (1.5 * F.greatest(F.abs(c("value")), F.abs(c("_p")), F.lit(1.0)))
    raw = F.when(c("metric").isin(list(LOWER_IS_BETTER)), (1.0 - r) * 100.0).otherwise(r * 100.0)
    scaled = F.when(c("value").isNull(), F.lit(0.0)).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))
    return long.select("peer_group_name", "company_id", "metric", scaled.alias("scaled"))


def peer_comparison(percentiles: DataFrame) -> DataFrame:
    """Member rows with Top / Middle / Bottom bands, plus a ``MEDIAN`` row per group and metric."""
    percentiles = materialize(percentiles, "percentiles")
    pr = c("percentile_rank")
    band = F.when(pr.isNull(), F.lit(None).cast("string")).when(pr >= 0.75, "Top").when(pr >= 0.25, "Middle") \
        .otherwise("Bottom")
    rows = percentiles.select("peer_group_name", "company_id", "metric", "value", "percentile_rank",
                              c("is_benchmark").cast("int"), band.alias("band"))
    groups = percentiles.select("peer_group_name", "metric").distinct()
    middle = exact_percentiles(percentiles, ["peer_group_name", "metric"], "value", [0.5], "value")
    medians = groups.join(middle, ["peer_group_name", "metric"], "left").select(
        "peer_group_name", F.lit("MEDIAN").alias("company_id"), "metric", c("value0").alias("value"))
    return rows.unionByName(medians, allowMissingColumns=True)


def peer_pairs(groups: DataFrame, companies: DataFrame, block: int = 500) -> DataFrame:
    """Every ordered pair of distinct members of each peer group, with both names.

    The output is quadratic in group size by definition.  The members of each
    group are dealt by a hash of their ticker into blocks of about ``block``,
    and every two blocks are paired on their own.  The number of tasks follows
    the number of such block pairs, so a task writes about as many pairs
    however large the groups are.
    """
    names = companies.select(c("id").alias("company_id"), "company_name")
    m = groups.select("peer_group_name", "company_id").distinct()
    sizes = m.groupBy("peer_group_name").agg(F.ceil(F.count(F.lit(1)) / block).alias("_n"))
    cells = sizes.agg(F.sum(c("_n") * c("_n"))).first()[0] or 0
    dealt = m.join(names, "company_id", "left").join(sizes, "peer_group_name").withColumn(
        "_own", F.pmod(F.xxhash64("company_id"), "_n"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), c("_n") - 1))
    keys = ["peer_group_name", "_a", "_b"]
    a = dealt.select("peer_group_name", "company_id", "company_name", c("_own").alias("_a"), others.alias("_b"))
    b = dealt.select("peer_group_name", c("company_id").alias("peer_id"), c("company_name").alias("peer_name"),
                     c("_own").alias("_b"), others.alias("_a"))
    tasks = cells // 4 + 1
    return (a.repartition(tasks, *keys).join(b.repartition(tasks, *keys), keys).where(c("company_id") != c("peer_id"))
            .select("peer_group_name", "company_id", "peer_id", "company_name", "peer_name"))
