"""Quality rules and the ratio table on made-up rows: one that fires, one just inside the limit, one with a NULL."""

import pytest

from kosha.operators import company_rules, fundamentals, warehouse
from kosha.sources.tables import SCHEMAS


def table(spark, name, *rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def standard(spark, **tables):
    names = ("companies", "profit_loss", "balance_sheet", "cash_flow")
    return {n: warehouse.standardize(table(spark, n, *tables.get(n, [])), n) for n in names}


def found(issues):
    return sorted((r.rule_id, r.company_id or "", r.column_name, r.value or "") for r in issues.collect())


def test_key_rules(spark):
    std = standard(
        spark,
        companies=[{"id": "AA", "company_name": "A"}, {"id": "NSE:aa", "company_name": "A again"}, {"id": "BB", "company_name": " "},
                   {"id": None, "company_name": "no id"}],
        profit_loss=[{"company_id": "AA", "year": "Mar 2021"}, {"company_id": "AA", "year": "FY21"}, {"company_id": "AA", "year": "2022"},
                     {"company_id": "ZZ", "year": "2021"}, {"company_id": None, "year": "2021"}, {"company_id": "BB", "year": "abc"}])
    assert found(company_rules.key_rules(std)) == sorted([
        ("DQ-01", "AA", "id", "AA"), ("DQ-01", "AA", "id", "NSE:aa"), ("DQ-14", "BB", "company_name", " "), ("DQ-14", "", "id", ""),
        ("DQ-02", "AA", "year", "Mar 2021"), ("DQ-02", "AA", "year", "FY21"), ("DQ-03", "ZZ", "company_id", "ZZ"),
        ("DQ-14", "", "company_id", ""), ("DQ-14", "BB", "year", "abc")])


# rule, table, a row that fires, one just inside the limit, one whose missing value keeps the rule silent
STATEMENT_CASES = [
    ("DQ-04", "balance_sheet", {"total_assets": 1000.0, "total_liabilities": 989.0}, {"total_assets": 1000.0, "total_liabilities": 990.0},
     {"total_assets": 1000.0}),
    ("DQ-04", "balance_sheet", {"total_assets": 5000.0, "total_liabilities": 4949.0}, {"total_assets": 0.0, "total_liabilities": 99.0},
     {"total_liabilities": 5.0}),
    ("DQ-05", "profit_loss", {"sales": 100.0, "expenses": 50.0, "operating_profit": 61.0},
     {"sales": 100.0, "expenses": 50.0, "operating_profit": 60.0}, {"sales": 100.0, "operating_profit": 61.0}),
    ("DQ-06", "profit_loss", {"sales": 0.0}, {"sales": 0.01}, {"sales": None}),
    ("DQ-07", "cash_flow", {"operating_activity": 1.0, "investing_activity": 1.0, "financing_activity": 1.0, "net_cash_flow": 8.01},
     {"operating_activity": 1.0, "investing_activity": 1.0, "financing_activity": 1.0, "net_cash_flow": 8.0},
     {"operating_activity": 1.0, "investing_activity": 1.0, "net_cash_flow": 99.0}),
    ("DQ-08", "profit_loss", {"tax_percentage": 100.1}, {"tax_percentage": 100.0}, {"tax_percentage": None}),
    ("DQ-08", "profit_loss", {"tax_percentage": -0.1}, {"tax_percentage": 0.0}, {"tax_percentage": None}),
    ("DQ-11", "profit_loss", {"eps": -1.0, "net_profit": 5.0}, {"eps": 0.0, "net_profit": 5.0}, {"eps": -1.0}),
    ("DQ-15", "profit_loss", {"year": "Mar 1999"}, {"year": "Mar 2000"}, {"year": None}),
    ("DQ-15", "profit_loss", {"year": "Mar 2027"}, {"year": "Mar 2026"}, {"year": "TTM"}),
]


def test_statement_rules(spark):
    rows, want = {"profit_loss": [], "balance_sheet": [], "cash_flow": []}, []
    for n, (rule, name, fires, inside, missing) in enumerate(STATEMENT_CASES):
        for kind, row in (("FIRES", fires), ("INSIDE", inside), ("MISSING", missing)):
            rows[name].append({"company_id": f"{kind}{n}", "year": "Mar 2024", **row})
        want.append((rule, f"FIRES{n}"))
    got = company_rules.statement_rules(standard(spark, **rows)).collect()
    assert sorted((r.rule_id, r.company_id) for r in got) == sorted(want)
    assert {r.severity for r in got} == {"WARNING"}


def test_company_rules(spark):
    sites = {"A1": "example.org", "A2": "http://nodots", "A3": "HTTPS://a-b.example.org:80/x", "A4": "ftp://10.0.0.1", "A5": "NaN", "A6": " ", "A7": None}
    companies = [{"id": i, "website": s} for i, s in sites.items()] + [{"id": "b b"}, {"id": " m&m-x "}]
    ratios = spark.createDataFrame([("C1", "2024-03", 15.01), ("C2", "2024-03", 15.0), ("C3", "2024-03", None)],
                                   "company_id string, year string, debt_to_equity double")
    got = company_rules.company_rules(standard(spark, companies=companies)["companies"], ratios).collect()
    assert sorted((r.rule_id, r.value) for r in got) == [
        ("DQ-10", "example.org"), ("DQ-10", "http://nodots"), ("DQ-13", "b b"), ("DQ-16", "15.01")]


def test_every_column_of_the_ratio_table(spark):
    def load(name, *rows):
        return warehouse.with_fiscal_columns(table(spark, name, *rows))

    now, then = {"company_id": "A", "year": "2024-03"}, {"company_id": "A", "year": "2021-03"}
    pl = load("profit_loss", {**now, "sales": 1331.0, "operating_profit": 300.0, "other_income": 50.0, "interest": 70.0, "net_profit": 133.1,
                              "eps": -2.0, "dividend_payout": 30.0},
              {**then, "sales": 1000.0, "net_profit": -10.0, "eps": 4.0})
    bs = load("balance_sheet", {**now, "equity_capital": 100.0, "reserves": 400.0, "borrowings": 200.0, "investments": 50.0, "total_assets": 1000.0})
    cf = load("cash_flow", {**now, "operating_activity": 200.0, "investing_activity": -80.0, "financing_activity": -20.0, "net_cash_flow": 100.0})
    panel = fundamentals.statement_panel(pl, bs, cf, table(spark, "company_sectors", {"company_id": "A", "broad_sector": "Energy"}))
    row = fundamentals.financial_ratios(panel, fundamentals.growth_panel(pl)).where("year = '2024-03'").first().asDict()
    want = {
        "company_id": "A", "year": "2024-03", "net_profit_margin_pct": 10.0, "operating_profit_margin_pct": 22.54,
        "return_on_equity_pct": 26.62, "roce_pct": 50.0, "roa_pct": 13.31, "debt_to_equity": 0.4, "interest_coverage": 5.0, "icr_label": "",
        "net_debt_cr": 150.0, "asset_turnover": 1.33, "free_cash_flow_cr": 120.0, "capex_cr": 80.0, "cash_from_operations_cr": 200.0,
        "cfo_quality_score": 1.5, "cfo_quality_label": "High Quality", "capex_intensity_pct": 6.01, "capex_intensity_label": "Moderate",
        "fcf_conversion_pct": 40.0, "earnings_per_share": -2.0, "book_value_per_share": 50.0, "dividend_payout_ratio_pct": 30.0,
        "total_debt_cr": 200.0, "high_leverage_flag": 0, "revenue_cagr_3yr": 10.0, "revenue_cagr_3yr_flag": None,
        "pat_cagr_3yr": None, "pat_cagr_3yr_flag": "TURNAROUND", "eps_cagr_3yr": None, "eps_cagr_3yr_flag": "DECLINE_TO_LOSS",
        # 25 + 20 + 10 + 15 + 6 + 15 points
        "composite_quality_score": 91.0}
    for metric in ("revenue", "pat", "eps"):
        for years in (5, 10):
            want |= {f"{metric}_cagr_{years}yr": None, f"{metric}_cagr_{years}yr_flag": "INSUFFICIENT"}
    pattern = row.pop("capital_allocation_pattern")
    assert pattern == fundamentals.ALLOCATION_PATTERNS["+--"]
    assert set(row) - set(want) == set()
    assert row == pytest.approx(want)
