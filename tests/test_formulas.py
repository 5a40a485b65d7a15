"""Ratio, cash-flow and growth formulas on small rows built here, including zero and sign edges."""

import pytest
from pyspark.sql import functions as F

from kosha.operators import fundamentals as fu

PANEL_COLS = ["company_id", "year", "sales", "operating_profit", "other_income", "interest", "net_profit",
              "equity_capital", "reserves", "borrowings", "investments", "total_assets", "operating_activity",
              "investing_activity", "financing_activity", "broad_sector"]


def panel(spark, rows):
    full = [tuple(r.get(c) for c in PANEL_COLS) for r in rows]
    schema = ", ".join(f"{c} {'string' if c in ('company_id', 'year', 'broad_sector') else 'double'}"
                       for c in PANEL_COLS)
    return spark.createDataFrame(full, schema)


def one(spark, **kw):
    row = {"company_id": "A", "year": "2024-03", **kw}
    p = panel(spark, [row])
    return fu.ratio_core(p).join(fu.cash_flow_kpis(p), ["company_id", "year"]).first()


def test_margins(spark):
    assert one(spark, sales=1000.0, net_profit=150.0).net_margin == 15.0
    assert one(spark, sales=0.0, net_profit=150.0).net_margin is None
    assert one(spark, sales=1000.0, operating_profit=200.0).op_margin == 20.0


def test_returns_and_leverage(spark):
    r = one(spark, net_profit=100.0, equity_capital=200.0, reserves=300.0, borrowings=0.0)
    assert r.roe == 20.0 and r.debt_to_equity == 0.0
    assert one(spark, net_profit=100.0, equity_capital=50.0, reserves=-100.0).roe is None
    assert one(spark, equity_capital=100.0, reserves=400.0, borrowings=250.0).debt_to_equity == 0.5
    assert one(spark, equity_capital=50.0, reserves=-100.0, borrowings=100.0).debt_to_equity is None
    r = one(spark, operating_profit=200.0, other_income=50.0, equity_capital=100.0, reserves=400.0,
            borrowings=500.0)
    assert r.roce == 25.0
    assert one(spark, net_profit=100.0, total_assets=0.0).roa is None
    assert one(spark, sales=5000.0, total_assets=10000.0).asset_turnover == 0.5


def test_leverage_flag(spark):
    hi = dict(equity_capital=10.0, reserves=0.0, borrowings=60.0)
    assert one(spark, **hi).leverage_flag == 1
    assert one(spark, **hi, broad_sector="Financial Services").leverage_flag == 0
    assert one(spark, **hi, broad_sector=None).leverage_flag == 1


def test_interest_cover(spark):
    r = one(spark, operating_profit=500.0, other_income=50.0, interest=0.0)
    assert r.interest_coverage is None and r.icr_label == "Debt Free"
    r = one(spark, operating_profit=400.0, other_income=100.0, interest=100.0)
    assert r.interest_coverage == 5.0 and r.icr_label == ""
    assert one(spark, operating_profit=100.0, interest=100.0).icr_label == "At Risk"


def test_cash_flow_kpis(spark):
    r = one(spark, operating_activity=500.0, investing_activity=-200.0, financing_activity=-100.0,
            sales=1000.0, operating_profit=300.0, net_profit=250.0)
    assert r.fcf == 300.0 and r.capex == 200.0
    assert r.allocation_pattern == "Reinvestor"
    assert r.fcf_conversion == 100.0
    assert r.cfo_quality == 2.0 and r.cfo_quality_label == "High Quality"
    r = one(spark, investing_activity=-20.0, sales=1000.0)
    assert r.capex_intensity == 2.0 and r.capex_label == "Asset Light"
    r = one(spark, operating_activity=1.0, investing_activity=None, financing_activity=1.0)
    assert r.allocation_pattern == "Unknown" and r.cfo_quality_label == ""


@pytest.mark.parametrize("start,end,n,value,flag", [
    (100.0, 200.0, 5, 14.87, None), (-100.0, 200.0, 5, None, "TURNAROUND"),
    (200.0, -50.0, 5, None, "DECLINE_TO_LOSS"), (-100.0, -200.0, 5, None, "BOTH_NEGATIVE"),
    (0.0, 200.0, 5, None, "ZERO_BASE"), (100.0, 200.0, 0, None, "INSUFFICIENT"),
    (None, 200.0, 5, None, "INSUFFICIENT"), (100.0, 0.0, 3, -100.0, None), (-100.0, 0.0, 3, -100.0, None),
])
def test_growth_rate(spark, start, end, n, value, flag):
    df = spark.createDataFrame([(start, end)], "s double, e double")
    g, f = fu.growth_rate(F.col("s"), F.col("e"), n, F.lit(False))
    row = df.select(g.alias("g"), f.alias("f")).first()
    assert row.f == flag
    assert row.g == value


def test_growth_panel_uses_same_month_and_skips_gaps(spark):
    # made-up statement rows: one company closes in March, then moves to December; one year is missing
    rows = [("A", "2015-03", 100.0), ("A", "2016-03", 110.0), ("A", "2018-03", 150.0),
            ("A", "2019-12", 160.0), ("A", "2020-03", 999.0), ("A", "TTM", 170.0)]
    pl = spark.createDataFrame([(c, y, s, s / 10, s / 100) for c, y, s in rows],
                               "company_id string, year string, sales double, net_profit double, eps double")
    pl = pl.withColumn("fy", F.when(F.col("year") != "TTM", F.substring("year", 1, 4).cast("int"))) \
           .withColumn("fy_month", F.when(F.col("year") != "TTM", F.substring("year", 6, 2).cast("int")))
    g = {r.year: r for r in fu.growth_panel(pl).collect()}
    assert g["2018-03"].sales_cagr_3y == 14.47          # against 2015-03
    assert g["2019-12"].sales_cagr_3y_flag == "INSUFFICIENT"   # no December three years earlier
    assert g["TTM"].sales_cagr_3y_flag == "INSUFFICIENT"
    assert g["2020-03"].sales_cagr_3y_flag == "INSUFFICIENT"   # 2017-03 is missing
    assert g["2020-03"].sales_cagr_5y == round(((999 / 100) ** 0.2 - 1) * 100, 2)


def test_quality_points(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None), (20.0, 25.0, 16.0, 0.2, 6.0, 1.5),
                                (10.0, 12.0, 8.0, 1.5, 1.5, 0.6)],
                               "roe double, roce double, net_margin double, debt_to_equity double, "
                               "interest_coverage double, cfo_quality double")
    pts = [r[0] for r in df.select(fu.quality_points_column()).collect()]
    assert pts == [15, 100, 15 + 12 + 10 + 5 + 3 + 10]
