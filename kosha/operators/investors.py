"""Investor analytics over cleaned transactions.

Transactions are the largest table and are skewed: one fund can hold a large
share of rows and investor activity is heavy-tailed.  Every operator here is
a ``groupBy`` that Spark combines map-side before the shuffle, and joins are
made only after reducing to one row per investor (or investor and fund), so
no hot key is ever shuffled row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PURCHASES = ("SIP", "Lumpsum")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    An equi-join on a constant key against a broadcast single row: no cartesian
    product is planned and ``df`` is not shuffled.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def net_amount() -> Column:
    """Purchases count positive, redemptions negative."""
    return F.when(F.col("transaction_type").isin(*PURCHASES), F.col("amount_inr")).when(
        _is("transaction_type", "Redemption"), -F.col("amount_inr")).otherwise(F.lit(0))


def investor_cohorts(tx: DataFrame) -> DataFrame:
    """Per cohort (year of each investor's first transaction): investors, mean SIP,
    SIP plus Lumpsum total and the most frequent fund (ties: lowest code).

    One map-side-combined aggregate reduces the transactions to one row per
    investor and fund; a window over those rows, partitioned by investor,
    attaches the cohort (an investor holds at most one row per fund, so a hot
    investor cannot overload a task).  Both the statistics and the top fund
    then come from one small aggregate per cohort and fund, so the
    transactions are scanned and deduplicated once.
    """
    sip = _is("transaction_type", "SIP")
    per_pair = tx.groupBy("investor_id", "amfi_code").agg(
        F.min("transaction_date").alias("_first"), F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(sip, F.col("amount_inr"))).alias("_sip_sum"), F.count(F.when(sip, 1)).alias("_sip_n"),
        F.sum(F.when(F.col("transaction_type").isin(*PURCHASES), F.col("amount_inr"))).alias("_inv"))
    inv = Window.partitionBy("investor_id")
    tagged = per_pair.select(
        "amfi_code", "_rows", "_sip_sum", "_sip_n", "_inv",
        F.year(F.min("_first").over(inv)).alias("cohort"),
        # exactly one row per investor carries the flag, so counting flags counts investors
        (F.row_number().over(inv.orderBy("amfi_code")) == 1).alias("_one"))
    per_fund = tagged.groupBy("cohort", "amfi_code").agg(
        F.count_if("_one").alias("_investors"), F.sum("_rows").alias("_rows"),
        F.sum("_sip_sum").alias("_sip_sum"), F.sum("_sip_n").alias("_sip_n"), F.sum("_inv").alias("_inv"))
    out = per_fund.groupBy("cohort").agg(
        F.sum("_investors").alias("investors"),
        F.try_divide(F.sum("_sip_sum"), F.sum("_sip_n")).alias("avg_sip"),
        F.sum("_inv").alias("invested"),
        F.min_by("amfi_code", F.struct(-F.col("_rows"), F.col("amfi_code"))).alias("top_fund"))
    return out.select(F.col("cohort").cast("int"), F.col("investors").cast("long"), "avg_sip",
                      F.col("invested").cast("long"), "top_fund")


def sip_schedule(tx: DataFrame) -> DataFrame:
    """Per SIP investor: number of SIP instalments and the first and last SIP date."""
    return tx.where(_is("transaction_type", "SIP")).groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("sips"), F.min("transaction_date").alias("_a"),
        F.max("transaction_date").alias("_b"))


def _continuity(schedule: DataFrame, min_sips: int, gap: float) -> DataFrame:
    kept = schedule.where(F.col("sips") >= min_sips)
    mean_gap = F.datediff("_b", "_a") / (F.col("sips") - 1)
    return kept.select("investor_id", "sips", mean_gap.cast("double").alias("mean_gap_days"),
                       F.when(mean_gap > gap, "At-Risk").otherwise("Regular").alias("status"))


def sip_continuity(tx: DataFrame, min_sips: int = 6, gap: float = 35.0) -> DataFrame:
    """Mean days between an investor's SIP instalments and a Regular / At-Risk status.

    The mean of successive gaps telescopes to ``(last - first) / (n - 1)``, so
    one map-side-combined aggregate replaces an ordered window per investor.
    """
    return _continuity(sip_schedule(tx), min_sips, gap)


def sip_continuity_summary(tx: DataFrame, min_sips: int = 6, gap: float = 35.0,
                           approx: bool = False,
                           stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """SIP investors, qualified investors, at-risk count and share, mean and median gap.

    Every figure comes from the per-investor SIP schedule, so the transactions
    are reduced once; ``stage`` (for instance writing it to the checkpoint
    folder) is applied to that schedule before its three uses.  The median is
    exact by default, computed without gathering all investors in one task;
    ``approx=True`` uses a sketch instead.
    """
    from kosha.operators.quantiles import exact_percentiles
    schedule = sip_schedule(tx)
    if stage is not None:
        schedule = stage(schedule)
    cont = _continuity(schedule, min_sips, gap)
    stats = cont.agg(
        F.count(F.lit(1)).alias("qualified"), F.count_if(_is("status", "At-Risk")).alias("at_risk"),
        F.avg("mean_gap_days").alias("mean_gap"))
    if approx:
        median = cont.agg(F.percentile_approx("mean_gap_days", 0.5, 100000).alias("median_gap"))
    else:
        median = exact_percentiles(cont, [], "mean_gap_days", [0.5], prefix="median_gap")
        median = median.withColumnRenamed("median_gap0", "median_gap")
    stats = stats.withColumn("_one", F.lit(1)).join(median.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")
    out = attach_scalars(schedule.agg(F.count(F.lit(1)).alias("sip_investors")), stats)
    return out.select("sip_investors", "qualified", "at_risk",
                      F.try_divide(F.col("at_risk") * 100.0, F.col("qualified")).alias("at_risk_pct"),
                      "mean_gap", F.col("median_gap").cast("double"))


def investor_demographics(tx: DataFrame, dim: str = "gender", top: int | None = None) -> DataFrame:
    """Investors counted once by the attribute on their earliest transaction.

    Ties on the earliest date take the smallest attribute value; NULL counts only where there is no other.
    ``state`` keeps the ten largest counts by default.
    """
    if dim not in ("gender", "state"):
        raise ValueError(f"unknown demographic: {dim!r}")
    first = tx.groupBy("investor_id").agg(F.min(F.struct("transaction_date", F.col(dim).isNull(), dim)).alias("_f"))
    counts = first.groupBy(F.col(f"_f.{dim}").alias("value")).agg(F.count(F.lit(1)).alias("investors"))
    if top is None and dim == "state":
        top = 10
    if top is not None:
        counts = counts.orderBy(F.col("investors").desc(), F.col("value").asc_nulls_first()).limit(top)
    return counts


def investor_kpis(tx: DataFrame) -> DataFrame:
    """Distinct investors, transactions, mean and total amount (redemptions as positive)."""
    return tx.agg(F.count_distinct("investor_id").alias("investors"),
                  F.count(F.lit(1)).alias("transactions"), F.avg("amount_inr").alias("avg_amount"),
                  F.sum("amount_inr").cast("long").alias("total_amount"))


def investor_dashboard(tx: DataFrame, types: Sequence[str] | None = None,
                       stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Headline figures and the month, type, gender and state panels as ``(panel, label, ...)`` rows.

    ``types`` restricts every panel but ``total``, which is there even without
    any row.  In ``gender`` and ``state`` an investor belongs to the value on the
    earliest of their transactions (ties: the smallest, NULL last).  All panels
    come from one row per investor, month and type; ``stage`` (for instance
    writing it to the checkpoint folder) is applied to those rows.
    """
    def earliest(column: str) -> Column:
        return F.min(F.struct("transaction_date", F.col(column).isNull().alias("none"), F.col(column).alias("value")))

    base = tx.groupBy("investor_id", F.date_format("transaction_date", "yyyy-MM").alias("month"),
                      F.col("transaction_type").alias("type")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_inr").alias("amount"),
        earliest("gender").alias("gender"), earliest("state").alias("state"))
    if stage is not None:
        base = stage(base)
    passing = base if types is None else base.where(F.col("type").isin(list(types)))
    own = passing.groupBy("investor_id").agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("amount"), F.min("gender").alias("gender"), F.min("state").alias("state"))

    def panel(name: str, rows: DataFrame, label: Column, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(
            F.count_distinct("investor_id").alias("investors"), F.coalesce(F.sum("rows"), F.lit(0)).alias("transactions"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("amount_inr")).select(
            F.lit(name).alias("panel"), label.alias("label"), "investors", "transactions", "amount_inr")

    return reduce(DataFrame.unionByName, [
        panel("total", base, F.lit("all")), panel("month", passing, F.col("month"), "month"),
        panel("type", passing, F.col("type"), "type"),
        *[panel(k, own.withColumn("label", F.col(f"{k}.value")), F.col("label"), "label") for k in ("gender", "state")]])


def fund_prices(days: DataFrame, nav: DataFrame) -> DataFrame:
    """Price of a fund on each of the ``(amfi_code, day)`` rows, and its last NAV; both NULL without any NAV.

    The price is the first NAV on or after the day, or the last one if none follows.
    """
    dated = days.select("amfi_code", "day", F.lit(None).cast("double").alias("nav")).unionByName(
        nav.select("amfi_code", F.col("nav_date").alias("day"), "nav"))
    # backwards in time, the last value seen is the next one to come
    back = Window.partitionBy("amfi_code").orderBy(F.col("day").desc(), F.col("nav").desc_nulls_last())
    following = F.last("nav", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.first("nav", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return dated.select("amfi_code", "day", "nav", last.alias("last_nav"), following.alias("next_nav")).where(
        F.col("nav").isNull()).select("amfi_code", "day", "last_nav", F.coalesce("next_nav", "last_nav").alias("price"))


def trading_days(tx: DataFrame) -> DataFrame:
    """Every fund and day that has a transaction; repeats in ``tx`` don't matter."""
    return tx.select("amfi_code", F.col("transaction_date").alias("day")).distinct()


def _priced(tx: DataFrame, prices: DataFrame) -> DataFrame:
    """Transactions with the units they bought or redeemed and the fund's last NAV."""
    return tx.withColumnRenamed("transaction_date", "day").join(prices, ["amfi_code", "day"]).select(
        "investor_id", "amfi_code", "day", net_amount().alias("net"), (net_amount() / F.col("price")).alias("units"), "last_nav")


def holdings_value(tx: DataFrame, nav: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Units, net invested amount and present value per investor and fund.

    A transaction buys or redeems at the first NAV on or after its date, or at
    the fund's last one if none follows; units are valued at the last NAV.  A
    fund without any NAV keeps its row with NULL units and value.  The price is
    found once for each fund and day, so the transactions of a popular fund are
    spread over tasks by their dates.  If ``tx`` is spread by fund and date
    already, only the sums per investor and fund are shuffled.  ``days`` are the
    ``trading_days``, where they can be had without cleaning the transactions.
    """
    held = _priced(tx, fund_prices(trading_days(tx) if days is None else days, nav)).groupBy("investor_id", "amfi_code").agg(
        F.sum("units").alias("units"), F.sum("net").cast("long").alias("net_invested"), F.max("last_nav").alias("last_nav"))
    return held.select("investor_id", "amfi_code", "units", "net_invested", (F.col("units") * F.col("last_nav")).alias("value"))


def money_weighted_returns(tx: DataFrame, nav: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Invested, redeemed and present value per investor, and the yearly rate at which they balance.

    ``nav`` is read twice; ``days`` are as in ``holdings_value``.  Funds that can't be valued, or of which
    more units were redeemed than bought, are left out.  Of several rates between
    -99% and 1000% the one nearest to 0 counts; NULL if there is none, or if all
    transactions are of the last day.  An investor's transactions are brought
    together once; all later steps find them in one task.
    """
    days = trading_days(tx) if days is None else days
    today = days.select("day").unionByName(nav.select(F.col("nav_date").alias("day"))).agg(F.max("day").alias("today"))
    flows = _priced(tx, fund_prices(days, nav)).where(F.col("last_nav").isNotNull()).repartition("investor_id")
    whole = F.sum("units").over(Window.partitionBy("investor_id", "amfi_code"))
    # an investor's days are bounded by the calendar
    daily = attach_scalars(flows.withColumn("_units", whole).where(F.col("_units") >= -0.001).groupBy("investor_id", "day").agg(
        F.sum(F.greatest("net", F.lit(0))).alias("paid"), F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("back"),
        F.sum(F.col("units") * F.col("last_nav")).alias("value")), today)
    per = daily.groupBy("investor_id").agg(
        F.sum("paid").cast("long").alias("invested"), F.sum("back").cast("long").alias("redeemed"), F.sum("value").alias("value"),
        F.collect_list(F.struct((F.date_diff("today", "day") / 365).alias("years"),
                                (F.col("paid") - F.col("back")).cast("double").alias("net"))).alias("flows"))

    @F.arrow_udf("double")
    def rate(flows: pa.Array, value: pa.Array) -> pa.Array:
        return balancing_rates(flows, value.to_numpy(zero_copy_only=False))

    return per.select("investor_id", "invested", "redeemed", "value", rate("flows", "value").alias("annual_return"))


def balancing_rates(flows: pa.Array, value: np.ndarray) -> pa.Array:
    """Rate at which each list of net payments, ``years`` ago, has grown to ``value``; all lists are solved together."""
    years, net = (flows.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("years", "net"))
    owner = np.repeat(np.arange(len(flows)), pc.list_value_length(flows).to_numpy())

    def gap(growth: np.ndarray) -> np.ndarray:
        return np.bincount(owner, net * growth[owner] ** years, len(flows)) - value

    def nearest(edge: float) -> np.ndarray:
        """The first rate between 0 and ``edge`` at which the gap changes its sign, or infinity."""
        near, far, before = np.ones(len(flows)), np.full(len(flows), np.inf), gap(np.ones(len(flows)))
        last = 1.0
        for growth in np.geomspace(1, edge, 150)[1:]:
            here = gap(np.full(len(flows), growth))
            found = np.isinf(far) & (before * here <= 0)
            near[found], far[found] = last, growth
            last, before = growth, here
        solved = np.isfinite(far)
        far[~solved], start = 1.0, gap(near)
        for _ in range(50):
            middle = (near + far) / 2
            same = gap(middle) * start > 0
            near, far = np.where(same, middle, near), np.where(same, far, middle)
        return np.where(solved, (near + far) / 2 - 1, np.inf)

    below, above = nearest(0.01), nearest(11.0)
    found = np.where(np.abs(below) < np.abs(above), below, above)
    moved = np.bincount(owner, years, len(flows)) > 0
    return pa.array(found, mask=np.isinf(found) | ~moved)


def monthly_transactions(tx: DataFrame) -> DataFrame:
    """Count and amount of transactions per month (first day of month)."""
    return tx.groupBy(F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount_inr").cast("long").alias("amount"))


def amount_by_type(tx: DataFrame) -> DataFrame:
    """Total amount per type and its share of all types."""
    per = tx.groupBy("transaction_type").agg(F.sum("amount_inr").cast("long").alias("amount"))
    total = per.agg(F.sum("amount").alias("_total"))
    return attach_scalars(per, total).select(
        "transaction_type", "amount", (F.col("amount") * 100.0 / F.col("_total")).alias("share_pct"))


def redemption_volume(tx: DataFrame) -> DataFrame:
    """Total redeemed amount (0 if none) and the number of redemptions."""
    red = _is("transaction_type", "Redemption")
    return tx.agg(F.coalesce(F.sum(F.when(red, F.col("amount_inr"))), F.lit(0)).cast("long").alias("redeemed"),
                  F.count_if(red).alias("redemptions"))


def average_by_age(tx: DataFrame, tx_type: str | None = None) -> DataFrame:
    """Mean amount and row count per age group, over all types or one type."""
    src = tx if tx_type is None else tx.where(_is("transaction_type", tx_type))
    return src.groupBy("age_group").agg(F.avg("amount_inr").alias("avg_amount"),
                                        F.count(F.lit(1)).alias("transactions"))


VALUE_COUNT_COLUMNS = ("state", "transaction_type", "age_group", "gender", "city_tier", "kyc_status",
                       "payment_mode")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows and share of all rows per value of ``col`` (NULL is a value)."""
    per = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    total = per.agg(F.sum("rows").alias("_total"))
    return attach_scalars(per, total).select(
        "value", "rows", (F.col("rows") * 100.0 / F.col("_total")).alias("share_pct"))


def box_stats(df: DataFrame, by: str, value: str, approx: bool = False) -> DataFrame:
    """Quartiles, 1.5 IQR whisker ends and outlier counts of ``value`` per ``by`` group.

    Exact quartiles by default, computed without gathering a group in one task
    (``approx=True`` uses a sketch).  The one-row-per-group quartiles are joined
    to the distinct values with their counts, not to the rows; a row lies outside the whiskers exactly when it lies
    outside the fences, so the whiskers and the outlier count share one pass.
    """
    from kosha.operators.quantiles import exact_percentiles
    if approx:
        q = df.groupBy(by).agg(F.percentile_approx(value, [0.25, 0.5, 0.75], 100000).alias("_q")).select(
            by, F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"))
    else:
        q = exact_percentiles(df, [by], value, [0.25, 0.5, 0.75], prefix="_q").select(
            by, F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).withColumnRenamed(by, "_g")
    v = F.col(value)
    counts = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_rows"))
    joined = counts.join(q, counts[by].eqNullSafe(q["_g"]))
    outside = (v < F.col("_lo")) | (v > F.col("_hi"))
    return joined.groupBy(by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).cast("double").alias("lower"),
        F.max(F.when(v <= F.col("_hi"), v)).cast("double").alias("upper"),
        F.sum(F.when(outside, F.col("_rows")).otherwise(0)).alias("outliers"))


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins over ``[min, max]``; the maximum falls in the last bin.

    Empty bins are kept.  When every value is equal one bin holds them all.
    """
    v = F.col(col).cast("double")
    rng = df.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    nb = F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1))
    edges = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), nb)).alias("bin"),
                       nb.alias("_nb"))
    edges = edges.select(
        "bin", (F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / F.col("_nb")).alias("lo"),
        (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / F.col("_nb")).alias("hi"))
    idx = F.when(F.col("_hi") > F.col("_lo"),
                 F.least(F.floor((v - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins).cast("int") + 1,
                         F.lit(bins))).otherwise(F.lit(1))
    counts = (attach_scalars(df.where(v.isNotNull()), rng).groupBy(idx.alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def top_states(tx: DataFrame, tx_type: str | None = None, n: int = 10) -> DataFrame:
    """States by invested amount, rank 1 largest (ties: smaller name)."""
    src = tx if tx_type is None else tx.where(_is("transaction_type", tx_type))
    per = src.groupBy("state").agg(F.sum("amount_inr").cast("long").alias("amount"))
    top = per.orderBy(F.col("amount").desc(), F.col("state").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("amount").desc(), F.col("state").asc_nulls_first())
    return top.select(F.row_number().over(w).alias("rank"), "state", "amount")
