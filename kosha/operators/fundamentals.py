"""Company fundamentals: the statement panel, ratios, cash-flow KPIs, growth
rates and the banded quality score.

All ratio work is column expressions over one panel per company period, so
it is a single narrow stage after the panel's joins.  Values are rounded to
two places (half away from zero) before labels and bands use them.  Growth
looks back exactly ``n`` fiscal years with the same closing month through a
range window partitioned by company and closing month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.numeric import half_away, ratio

c = F.col

# Labels of the cash-flow sign patterns (operating, investing, financing; zero counts as +).
ALLOCATION_PATTERNS = {"+--": "Reinvestor", "++-": "Liquidating Assets", "-++": "Distress Signal",
                       "--+": "Growth Funded by Debt", "+++": "Cash Accumulator", "---": "Pre-Revenue",
                       "+-+": "Mixed", "-+-": "Restructuring"}
GROWTH_METRICS = ("sales", "net_profit", "eps")
GROWTH_YEARS = (3, 5, 10)


def is_financial(sector: Column) -> Column:
    """Broad sector containing ``financ`` in any case; a NULL sector is not financial."""
    return F.coalesce(F.lower(sector).contains("financ"), F.lit(False))


def statement_panel(pl: DataFrame, bs: DataFrame | None = None, cf: DataFrame | None = None,
                    sectors: DataFrame | None = None) -> DataFrame:
    """Loaded P&L rows with the balance sheet and cash flow of the same period, and the sector."""
    panel = pl
    if bs is not None:
        panel = panel.join(bs.drop("fy", "fy_month"), ["company_id", "year"], "left")
    if cf is not None:
        panel = panel.join(cf.drop("fy", "fy_month"), ["company_id", "year"], "left")
    if sectors is not None:
        panel = panel.join(sectors.select("company_id", "broad_sector"), "company_id", "left")
    return panel


def ratio_columns(p: DataFrame | None = None) -> dict[str, Column]:
    """Rounded profitability, return, leverage, coverage and turnover ratios of a panel row."""
    equity = c("equity_capital") + c("reserves")
    debt = F.coalesce(c("borrowings"), F.lit(0.0))
    earnings = c("operating_profit") + F.coalesce(c("other_income"), F.lit(0.0))
    capital = equity + c("borrowings")
    de = half_away(F.when(equity > 0, debt / equity))
    icr = half_away(F.when(c("interest").isNotNull() & (c("interest") != 0), ratio(earnings, c("interest"))))
    return {
        "net_margin": half_away(ratio(c("net_profit"), c("sales")) * 100.0),
        "op_margin": half_away(ratio(c("operating_profit"), c("sales")) * 100.0),
        "roe": half_away(F.when(equity > 0, c("net_profit") / equity * 100.0)),
        "roce": half_away(F.when(capital > 0, earnings / capital * 100.0)),
        "roa": half_away(ratio(c("net_profit"), c("total_assets")) * 100.0),
        "debt_to_equity": de,
        "interest_coverage": icr,
        "icr_label": (F.when(c("interest").isNull() | (c("interest") == 0), "Debt Free")
                      .when(icr < 1.5, "At Risk").otherwise("")),
        "net_debt": half_away(debt - F.coalesce(c("investments"), F.lit(0.0))),
        "asset_turnover": half_away(ratio(c("sales"), c("total_assets"))),
    }


RATIO_CORE_COLUMNS = ["company_id", "year", "net_margin", "op_margin", "roe", "roce", "roa", "debt_to_equity",
                      "leverage_flag", "interest_coverage", "icr_label", "net_debt", "asset_turnover"]


def leverage_flag(max_leverage: float = 5.0) -> Column:
    """1 when debt to equity is above ``max_leverage`` outside financials."""
    return F.when((c("debt_to_equity") > max_leverage) & ~is_financial(c("broad_sector")), 1).otherwise(0).cast("int")


def ratio_core(panel: DataFrame, max_leverage: float = 5.0) -> DataFrame:
    """Ratios and leverage flag per company period."""
    out = panel.select("company_id", "year", "broad_sector", *[v.alias(k) for k, v in ratio_columns().items()])
    return out.withColumn("leverage_flag", leverage_flag(max_leverage)).select(*RATIO_CORE_COLUMNS)


def sign(col: Column) -> Column:
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col >= 0, "+").otherwise("-")


def allocation_pattern(cfo: Column, cfi: Column, cff: Column) -> Column:
    """Label of the three cash-flow signs; any NULL flow gives ``Unknown``."""
    lookup = F.create_map(*[x for k, v in ALLOCATION_PATTERNS.items() for x in (F.lit(k), F.lit(v))])
    key = F.concat(sign(cfo), sign(cfi), sign(cff))
    return F.when(key.isNull(), "Unknown").otherwise(F.coalesce(F.element_at(lookup, key), F.lit("Unknown")))


def cash_flow_columns() -> dict[str, Column]:
    cfo, cfi, cff = c("operating_activity"), c("investing_activity"), c("financing_activity")
    fcf = half_away(cfo + cfi)
    quality = half_away(ratio(cfo, c("net_profit")))
    intensity = half_away(ratio(F.abs(cfi), c("sales")) * 100.0)
    return {
        "fcf": fcf,
        "capex": half_away(F.abs(cfi)),
        "cfo_quality": quality,
        "cfo_quality_label": (F.when(quality.isNull(), "").when(quality > 1, "High Quality")
                              .when(quality >= 0.5, "Moderate").otherwise("Accrual Risk")),
        "capex_intensity": intensity,
        "capex_label": (F.when(intensity.isNull(), "").when(intensity < 3, "Asset Light")
                        .when(intensity <= 8, "Moderate").otherwise("Capital Intensive")),
        "fcf_conversion": half_away(ratio(fcf, c("operating_profit")) * 100.0),
        "allocation_pattern": allocation_pattern(cfo, cfi, cff),
    }


CASH_FLOW_KPI_COLUMNS = ["company_id", "year", "fcf", "capex", "cfo_quality", "cfo_quality_label",
                         "capex_intensity", "capex_label", "fcf_conversion", "allocation_pattern"]


def cash_flow_kpis(panel: DataFrame) -> DataFrame:
    """Free cash flow, capex, cash conversion, capex intensity and allocation pattern per period."""
    return panel.select("company_id", "year", *[v.alias(k) for k, v in cash_flow_columns().items()])


def capital_allocation(cf: DataFrame) -> DataFrame:
    """Signs of the three flows and the allocation label for every loaded cash-flow row."""
    cfo, cfi, cff = c("operating_activity"), c("investing_activity"), c("financing_activity")
    return cf.select("company_id", "year", sign(cfo).alias("cfo_sign"), sign(cfi).alias("cfi_sign"),
                     sign(cff).alias("cff_sign"), allocation_pattern(cfo, cfi, cff).alias("pattern"))


def cfo_quality_average(pl: DataFrame, cf: DataFrame) -> DataFrame:
    """Mean unrounded CFO / net profit per company over usable periods, with its band."""
    joined = pl.select("company_id", "year", "net_profit").join(
        cf.select("company_id", "year", "operating_activity"), ["company_id", "year"], "left")
    avg = joined.groupBy("company_id").agg(F.avg(ratio(c("operating_activity"), c("net_profit")))
                                           .alias("avg_cfo_quality"))
    q = c("avg_cfo_quality")
    label = F.when(q.isNull(), "").when(q > 1, "High Quality").when(q >= 0.5, "Moderate").otherwise("Accrual Risk")
    return avg.withColumn("label", label)


def growth_rate(start: Column, end: Column, years: int, ttm: Column) -> tuple[Column, Column]:
    """Compound growth ``((end/start)^(1/n) - 1) * 100`` at 2 dp and its flag.

    Flags, first match: INSUFFICIENT (TTM, a missing endpoint, n <= 0),
    ZERO_BASE, TURNAROUND, DECLINE_TO_LOSS, BOTH_NEGATIVE; flagged rows get
    NULL growth and unflagged rows a NULL flag.  A zero end gives -100.
    """
    flag = (F.when(ttm | start.isNull() | end.isNull() | F.lit(years <= 0), "INSUFFICIENT")
            .when(start == 0, "ZERO_BASE")
            .when((start < 0) & (end > 0), "TURNAROUND")
            .when((start > 0) & (end < 0), "DECLINE_TO_LOSS")
            .when((start < 0) & (end < 0), "BOTH_NEGATIVE"))
    value = F.when(end == 0, F.lit(-100.0)).otherwise(
        half_away((F.pow(end / start, F.lit(1.0 / years) if years > 0 else F.lit(None)) - 1.0) * 100.0))
    return F.when(flag.isNull(), value), flag


def prior_value(col: str, years: int) -> Column:
    """Value of ``col`` exactly ``years`` fiscal years earlier with the same closing month."""
    w = Window.partitionBy("company_id", "fy_month").orderBy("fy").rangeBetween(-years, -years)
    return F.when(c("fy").isNotNull(), F.max(col).over(w))


def growth_panel(pl: DataFrame, metrics: Sequence[str] = GROWTH_METRICS,
                 years: Sequence[int] = GROWTH_YEARS, keep: Sequence[str] = ("company_id", "year")) -> DataFrame:
    """3, 5 and 10 year growth of sales, net profit and EPS per company period, with flags.

    All lookbacks share one window partitioning (company, closing month), so
    the panel is shuffled once.  ``keep`` names the columns returned beside them.
    """
    ttm = c("year") == "TTM"
    cols = []
    starts = pl.withColumns({f"_s_{m}_{n}": prior_value(m, n) for m in metrics for n in years})
    for m in metrics:
        for n in years:
            g, f = growth_rate(c(f"_s_{m}_{n}"), c(m), n, ttm)
            cols += [g.alias(f"{m}_cagr_{n}y"), f.alias(f"{m}_cagr_{n}y_flag")]
    return starts.select(*keep, *cols)


def quality_points_column(roe: str = "roe", roce: str = "roce", net_margin: str = "net_margin",
                          debt_to_equity: str = "debt_to_equity", interest_coverage: str = "interest_coverage",
                          cfo_quality: str = "cfo_quality") -> Column:
    """Banded points out of 100 from six rounded ratios; a NULL ratio takes the lowest band."""
    roe, roce, nm = c(roe), c(roce), c(net_margin)
    de, icr, cq = c(debt_to_equity), c(interest_coverage), c(cfo_quality)
    pts = (F.when(roe >= 15, 25).when(roe >= 10, 15).otherwise(5)
           + F.when(roce >= 20, 20).when(roce >= 12, 12).otherwise(4)
           + F.when(nm >= 15, 15).when(nm >= 8, 10).otherwise(3)
           + F.when(de < 0.5, 15).when(de < 1, 10).when(de < 2, 5).otherwise(0)
           + F.when(icr > 5, 10).when(icr > 2, 6).when(icr > 1, 3).otherwise(0)
           + F.when(cq > 1, 15).when(cq > 0.5, 10).otherwise(3))
    return F.least(pts, F.lit(100)).cast("int")


def company_metrics(panel: DataFrame) -> DataFrame:
    """The panel with ratios, cash-flow KPIs and quality score of each row, in one projection."""
    out = panel.withColumns(ratio_columns() | cash_flow_columns())
    return out.withColumns({"leverage_flag": leverage_flag(), "score": quality_points_column()})


def with_history(metrics: DataFrame) -> DataFrame:
    """Company metrics with their growth columns and the debt to equity of the year before.

    All of them look back in the same window partitions, so the rows are shuffled once.
    """
    before = metrics.withColumn("prior_debt_to_equity", prior_value("debt_to_equity", 1))
    return growth_panel(before, keep=before.columns)


def financial_ratios(panel: DataFrame, growth: DataFrame, face_value: float = 10.0) -> DataFrame:
    """The full ratio table: one row per company period with ratios, labels, growth and score."""
    ratios = ratio_columns()
    flows = cash_flow_columns()
    equity = c("equity_capital") + c("reserves")
    shares = c("equity_capital") / F.lit(face_value)
    base = panel.select(
        "company_id", "year", "broad_sector",
        ratios["net_margin"].alias("net_profit_margin_pct"), ratios["op_margin"].alias("operating_profit_margin_pct"),
        ratios["roe"].alias("return_on_equity_pct"), ratios["roce"].alias("roce_pct"),
        ratios["roa"].alias("roa_pct"), ratios["debt_to_equity"].alias("debt_to_equity"),
        ratios["interest_coverage"].alias("interest_coverage"), ratios["icr_label"].alias("icr_label"),
        ratios["net_debt"].alias("net_debt_cr"), ratios["asset_turnover"].alias("asset_turnover"),
        flows["fcf"].alias("free_cash_flow_cr"), flows["capex"].alias("capex_cr"),
        half_away(c("operating_activity")).alias("cash_from_operations_cr"),
        flows["cfo_quality"].alias("cfo_quality_score"), flows["cfo_quality_label"].alias("cfo_quality_label"),
        flows["capex_intensity"].alias("capex_intensity_pct"),
        flows["capex_label"].alias("capex_intensity_label"), flows["fcf_conversion"].alias("fcf_conversion_pct"),
        flows["allocation_pattern"].alias("capital_allocation_pattern"),
        c("eps").alias("earnings_per_share"),
        half_away(F.when(shares > 0, equity / shares)).alias("book_value_per_share"),
        c("dividend_payout").alias("dividend_payout_ratio_pct"),
        F.coalesce(c("borrowings"), F.lit(0.0)).alias("total_debt_cr"))
    base = base.withColumn("high_leverage_flag", F.when(
        (c("debt_to_equity") > 5) & ~is_financial(c("broad_sector")), 1).otherwise(0).cast("int"))
    renames = {"sales": "revenue", "net_profit": "pat", "eps": "eps"}
    g = growth.select("company_id", "year", *[
        c(f"{m}_cagr_{n}y{s}").alias(f"{renames[m]}_cagr_{n}yr{s}")
        for m in GROWTH_METRICS for n in GROWTH_YEARS for s in ("", "_flag")])
    out = base.join(g, ["company_id", "year"], "left")
    score = quality_points_column("return_on_equity_pct", "roce_pct", "net_profit_margin_pct", "debt_to_equity",
                                  "interest_coverage", "cfo_quality_score")
    return out.withColumn("composite_quality_score", score.cast("double")).drop("broad_sector")
