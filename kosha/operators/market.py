"""Industry views: flows by fund house and sub-category, SIP series, index
closes and portfolio concentration.

Flows are first summed per fund and period (map-side combined, so a hot fund
is reduced before any shuffle) and only then joined to the fund dimension,
which has one row per fund.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.operators.cleaning import fund_dimension
from kosha.operators.investors import net_amount


def quarter_label(date: Column | str) -> Column:
    """``2024Q1`` style label of a date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def fund_flows(tx: DataFrame, period: Column, name: str = "period") -> DataFrame:
    """Net flow (purchases minus redemptions) per fund and period."""
    return tx.groupBy("amfi_code", period.alias(name)).agg(F.sum(net_amount()).alias("net_flow"))


def quarter_number(date: str = "transaction_date") -> Column:
    return F.year(date) * 10 + F.quarter(date)


def house_flows(tx: DataFrame, funds: DataFrame) -> DataFrame:
    """Net flow per fund house and quarter; codes without a listing are dropped."""
    flows = fund_flows(tx, quarter_number(), "quarter")
    dim = fund_dimension(funds).select("amfi_code", "fund_house")
    return (flows.join(dim, "amfi_code").groupBy("fund_house", "quarter")
            .agg(F.sum("net_flow").alias("net_flow")))


def house_ranking(tx: DataFrame, funds: DataFrame, scope: str = "all", n: int = 5) -> DataFrame:
    """Fund houses by net flow summed over all quarters (``all``) or in the latest quarter of any transaction (``latest``)."""
    flows = house_flows(tx, funds)
    if scope == "latest":
        latest = tx.agg(F.max(quarter_number()).alias("quarter"))
        flows = flows.join(F.broadcast(latest), "quarter")
    elif scope != "all":
        raise ValueError(f"unknown scope: {scope!r}")
    per = flows.groupBy("fund_house").agg(F.sum("net_flow").cast("long").alias("net_flow"))
    return per.orderBy(F.col("net_flow").desc(), F.col("fund_house").asc_nulls_first()).limit(n)


def category_flows(tx: DataFrame, funds: DataFrame) -> DataFrame:
    """Net flow per sub-category and month ``YYYY-MM``."""
    return by_category(monthly_flows(tx), funds)


def monthly_flows(tx: DataFrame) -> DataFrame:
    """Net flow per fund and month ``YYYY-MM``."""
    return fund_flows(tx, F.date_format("transaction_date", "yyyy-MM"), "month")


def by_category(flows: DataFrame, funds: DataFrame) -> DataFrame:
    """Monthly fund flows per sub-category; funds without a listing are dropped."""
    dim = fund_dimension(funds).select("amfi_code", "sub_category")
    return (flows.join(dim, "amfi_code").groupBy("sub_category", "month")
            .agg(F.sum("net_flow").alias("net_inflow")))


def inflow_pivot(flows: DataFrame, months: list[str], fill: bool = False) -> DataFrame:
    """Sub-category by month grid of net inflows; empty cells NULL, or 0 with ``fill``.

    The month list is explicit (bounded by the calendar) so the pivot needs no
    extra pass to find its columns.
    """
    grid = flows.groupBy("sub_category").pivot("month", months).agg(F.sum("net_inflow"))
    if fill:
        grid = grid.fillna(0, subset=months)
    return grid


def top_categories(tx: DataFrame, funds: DataFrame, fy: int = 2026, n: int = 5) -> DataFrame:
    """Sub-categories with the largest net inflow from April of ``fy - 1`` to March of ``fy``."""
    d = F.col("transaction_date")
    window = tx.where((d >= F.lit(f"{fy - 1}-04-01").cast("date")) & (d <= F.lit(f"{fy}-03-31").cast("date")))
    per = category_flows(window, funds).groupBy("sub_category").agg(
        F.sum("net_inflow").cast("long").alias("net_inflow"))
    return per.orderBy(F.col("net_inflow").desc(), F.col("sub_category").asc_nulls_first()).limit(n)


def sip_series(tx: DataFrame) -> DataFrame:
    """Monthly SIP inflow ``(month 'YYYY-MM', sip_inflow)``."""
    return (tx.where(F.col("transaction_type") == "SIP")
            .groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"))
            .agg(F.sum("amount_inr").cast("long").alias("sip_inflow")))


def sip_growth(tx: DataFrame) -> DataFrame:
    """Monthly SIP inflow with growth over the same month a year earlier."""
    s = sip_series(tx)
    prior = s.select(F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 12), "yyyy-MM")
                     .alias("month"), F.col("sip_inflow").alias("_prev"))
    return s.join(prior, "month", "left").select(
        "month", "sip_inflow", ((F.try_divide(F.col("sip_inflow"), F.col("_prev")) - 1) * 100.0)
        .alias("yoy_growth_pct"))


def monthly_close(index: DataFrame, tx: DataFrame, index_name: str = "IDX 100") -> DataFrame:
    """Last close per month of one index beside that month's SIP inflow, every month of the span."""
    closes = (index.where((F.col("index_name") == index_name) & F.col("close_value").isNotNull())
              .groupBy(F.trunc("date", "month").alias("month"))
              .agg(F.max_by("close_value", F.struct("date", "close_value")).alias("close")))
    sips = (tx.where(F.col("transaction_type") == "SIP")
            .groupBy(F.trunc("transaction_date", "month").alias("month"))
            .agg(F.sum("amount_inr").cast("long").alias("sip_inflow")))
    span = closes.select("month").unionByName(sips.select("month")).agg(
        F.min("month").alias("_a"), F.max("month").alias("_b"))
    months = span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(closes, "month", "left").join(sips, "month", "left").select(
        "month", "close", "sip_inflow")


def sector_hhi(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Herfindahl index of sector weights per equity fund and snapshot, with its band.

    Above 2500 Highly Concentrated, above 1500 Moderately Concentrated, else
    Diversified.  A NULL sector is its own sector.
    """
    equity = funds.where(F.col("category") == "Equity").select("amfi_code").distinct()
    held = holdings.distinct().join(equity, "amfi_code", "left_semi")
    sectors = held.groupBy("amfi_code", "portfolio_date", "sector").agg(F.sum("weight_pct").alias("_w"))
    hhi = sectors.groupBy("amfi_code", "portfolio_date").agg(F.sum(F.col("_w") * F.col("_w")).alias("hhi"))
    band = (F.when(F.col("hhi") > 2500, "Highly Concentrated")
            .when(F.col("hhi") > 1500, "Moderately Concentrated").otherwise("Diversified"))
    return hhi.withColumn("class", band)


def top_sectors(holdings: DataFrame, n: int = 10) -> DataFrame:
    """Sectors by summed holding weight across all funds and snapshots."""
    per = (holdings.distinct().where(F.col("sector").isNotNull()).groupBy("sector")
           .agg(F.sum("weight_pct").alias("weight")))
    return per.orderBy(F.col("weight").desc(), F.col("sector")).limit(n)


def industry_kpis(tx: DataFrame, funds: DataFrame) -> DataFrame:
    """Dashboard header figures from the transaction book and the fund master.

    Stand-ins for the industry series: ``total_aum`` is the cumulative net
    invested amount, ``latest_sip_inflow`` and ``active_sip_accounts`` come
    from the latest month with SIPs, ``folios`` counts investor-fund pairs.
    """
    sip = tx.where(F.col("transaction_type") == "SIP")
    month = F.trunc("transaction_date", "month")
    sip_months = sip.groupBy(month.alias("month")).agg(
        F.sum("amount_inr").alias("sip_inflow"), F.count_distinct("investor_id").alias("accounts"))
    latest = sip_months.agg(F.max_by(F.struct("month", "sip_inflow", "accounts"), "month").alias("_l"))
    book = tx.agg(F.sum(net_amount()).cast("long").alias("total_aum"),
                  F.max("transaction_date").alias("as_of"))
    folios = tx.select("investor_id", "amfi_code").distinct().agg(F.count(F.lit(1)).alias("folios"))
    counts = funds.agg(F.count_distinct("amfi_code").alias("schemes"),
                       F.count_distinct("fund_house").alias("fund_houses"))
    from kosha.operators.investors import attach_scalars
    out = attach_scalars(attach_scalars(attach_scalars(book, latest), folios), counts)
    return out.select("as_of", "total_aum", F.col("_l.month").alias("latest_sip_month"),
                      F.col("_l.sip_inflow").cast("long").alias("latest_sip_inflow"),
                      F.col("_l.accounts").alias("active_sip_accounts"), "folios", "schemes",
                      "fund_houses")


def fund_sectors(holdings: DataFrame) -> DataFrame:
    """Share of each sector in a fund's latest snapshot, in percent; a missing sector is one of its own.

    Exact repeats count once, and rows without a weight above 0 don't count.
    """
    weighted = holdings.where((F.col("weight_pct") > 0) & ~F.isnan("weight_pct")).distinct()
    per = weighted.groupBy("amfi_code", "portfolio_date", "sector").agg(F.sum("weight_pct").alias("_w"))
    fund = Window.partitionBy("amfi_code")
    latest = per.withColumn("_last", F.max("portfolio_date").over(fund)).where(F.col("portfolio_date") == F.col("_last"))
    return latest.select("amfi_code", "sector", (F.col("_w") / F.sum("_w").over(fund) * 100).alias("weight"))


def investor_sectors(held: DataFrame, sectors: DataFrame) -> DataFrame:
    """Value-weighted sector weights of every investor, beside the number of their funds and the mean concentration of these.

    Funds worth less than a rupee and those without holdings don't count.  An
    investor's funds are brought together before they are split into sectors;
    each fund's own figures go with its first sector.
    """
    own = F.sum(F.col("weight") * F.col("weight"))
    hhi = sectors.groupBy("amfi_code").agg(own.alias("_hhi"), F.collect_list(F.struct("sector", "weight")).alias("_sectors"))
    # a merge join leaves the rows of a fund together, so their equal lists of sectors hardly take room in the shuffle
    worth = held.where(F.col("value") >= 1).join(hhi.hint("merge"), "amfi_code").select(
        "investor_id", "value", "_hhi", "_sectors").repartition("investor_id")
    first = F.col("_at") == 0
    parts = worth.select("investor_id", "value", "_hhi", F.posexplode("_sectors").alias("_at", "_s")).groupBy(
        "investor_id", F.col("_s.sector").alias("sector")).agg(
        F.sum(F.col("value") * F.col("_s.weight")).alias("_w"), F.count_if(first).alias("_funds"),
        F.sum(F.when(first, F.col("value"))).alias("_value"), F.sum(F.when(first, F.col("value") * F.col("_hhi"))).alias("_own"))
    # an investor has one row for each sector here
    investor = Window.partitionBy("investor_id")
    total = F.sum("_value").over(investor)
    return parts.select("investor_id", "sector", (F.col("_w") / total).alias("weight"), F.sum("_funds").over(investor).alias("funds"),
                        (F.sum("_own").over(investor) / total).alias("mean_fund_hhi"))


def investor_concentration(weights: DataFrame) -> DataFrame:
    """Sum of squared sector weights of every investor, and its class."""
    hhi = F.sum(F.col("weight") * F.col("weight"))
    return weights.groupBy("investor_id").agg(F.first("funds").alias("funds"), hhi.alias("hhi"), F.first("mean_fund_hhi").alias("mean_fund_hhi")).select(
        "investor_id", "funds", "hhi", F.when(F.col("hhi") > 2500, "Highly Concentrated").when(F.col("hhi") > 1500, "Moderately Concentrated")
        .otherwise("Diversified").alias("class"), "mean_fund_hhi")


def compare_indices(index: DataFrame, names: list[str]) -> DataFrame:
    """Indices side by side: one row per date of any index, one column per index name.

    ``names`` is the explicit column list (a short list of index names), so the
    pivot needs no pass of its own to find its columns.  Where an index has two
    closes on a date the higher is shown.
    """
    return (index.where(F.col("close_value").isNotNull()).groupBy("date")
            .pivot("index_name", names).agg(F.max("close_value")))


def unpivot_series(wide: DataFrame, names: list[str], date: str = "date") -> DataFrame:
    """Inverse of :func:`compare_indices`: ``(date, index_name, close_value)`` rows, NULL cells dropped."""
    long = wide.unpivot([date], names, "index_name", "close_value")
    return long.where(F.col("close_value").isNotNull())


def house_aum_series(tx: DataFrame, funds: DataFrame) -> DataFrame:
    """Stand-in AUM per fund house and month: the running sum of its monthly net flows.

    Flows are reduced to one row per house and month before the running sum,
    whose window per house is bounded by the number of months.
    """
    flows = fund_flows(tx, F.trunc("transaction_date", "month"), "month")
    dim = fund_dimension(funds).select("amfi_code", "fund_house")
    monthly = flows.join(dim, "amfi_code").groupBy("fund_house", "month").agg(F.sum("net_flow").alias("_f"))
    w = Window.partitionBy("fund_house").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("fund_house", "month", F.sum("_f").over(w).cast("long").alias("aum"))


def every_month(series: DataFrame) -> DataFrame:
    """The series with a row for each house and month since its first; months without flows carry the level."""
    from kosha.operators.investors import attach_scalars
    houses = series.groupBy("fund_house").agg(F.min("month").alias("_start"))
    last = series.agg(F.max("month").alias("_end"))
    grid = attach_scalars(houses, last).select(
        "fund_house", F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    w = Window.partitionBy("fund_house").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(series, ["fund_house", "month"], "left").withColumn(
        "aum", F.last("aum", ignorenulls=True).over(w))


def aum_trend(series: DataFrame) -> DataFrame:
    """Total stand-in AUM per month over all houses (houses without flows that month carry their level)."""
    return every_month(series).groupBy("month").agg(F.sum("aum").cast("long").alias("total_aum"))


def yearly_aum(series: DataFrame) -> DataFrame:
    """Mean month-end stand-in AUM per calendar year and fund house, over every month."""
    return every_month(series).groupBy(F.year("month").alias("year"), "fund_house").agg(F.avg("aum").alias("avg_aum"))
