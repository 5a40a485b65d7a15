"""Cases whose result is set by definition, on hand-made rows."""

import datetime
import os
import tempfile

from kosha.operators import cleaning, investors, market, portfolio, timeseries
from kosha.plans import companies, funds
from kosha.plans import investors as plans

DAY = datetime.date


def test_covariance_lists_pairs_without_common_dates(spark):
    returns = spark.createDataFrame([(1, DAY(2024, 1, 1), 0.1), (1, DAY(2024, 1, 2), 0.2), (2, DAY(2024, 2, 1), 0.1)],
                                    "amfi_code long, nav_date date, r double")
    chosen = spark.createDataFrame([(1,), (2,)], "amfi_code long")
    rows = portfolio.return_covariance(returns, chosen).collect()
    assert sorted((r.fund_a, r.fund_b) for r in rows) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_highest_close_of_a_date_counts(spark):
    index = spark.createDataFrame([(DAY(2024, 1, 1), "X", 100.0), (DAY(2024, 1, 2), "X", 90.0), (DAY(2024, 1, 2), "X", 110.0),
                                   (DAY(2024, 1, 3), "X", None), (DAY(2024, 1, 4), "X", 121.0)], "date date, index_name string, close_value double")
    got = {str(r.date): round(r.b, 9) for r in timeseries.index_returns(index, "X").collect()}
    assert got == {"2024-01-02": 0.1, "2024-01-04": 0.1}


def test_yearly_aum_carries_months_without_flows(spark):
    series = spark.createDataFrame([("A", DAY(2023, 1, 1), 100), ("A", DAY(2023, 12, 1), 200)],
                                   "fund_house string, month date, aum long")
    assert round(market.yearly_aum(series).first().avg_aum, 2) == 108.33


def test_rebased_series_have_one_value_a_day(spark, data_dir):
    rows = funds.rebase_100(spark, os.path.join(data_dir, "odd"))
    assert rows.groupBy("series", "date").count().where("count > 1").count() == 0


def test_empty_filter_map_keeps_every_company(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert companies.stock_screen(spark, root, filters={}).count() == companies.screen_universe(spark, root).count()


def test_dashboard_slicers(spark):
    tx = spark.createDataFrame([
        ("i", DAY(2024, 1, 5), 1, "SIP", 100, "F", "Goa"), ("i", DAY(2024, 1, 5), 1, "Lumpsum", 50, None, "Assam"),
        ("i", DAY(2024, 2, 1), 1, "SIP", 10, "M", "Goa"), ("j", DAY(2024, 2, 1), 1, "Redemption", 7, None, None)],
        "investor_id string, transaction_date date, amfi_code long, transaction_type string, amount_inr long, gender string, state string")

    def panels(**slicers):
        return {(r.panel, r.label): (r.investors, r.transactions, r.amount_inr) for r in investors.investor_dashboard(tx, **slicers).collect()}

    assert panels() == {
        ("total", "all"): (2, 4, 167), ("month", "2024-01"): (1, 2, 150), ("month", "2024-02"): (2, 2, 17), ("type", "SIP"): (1, 2, 110),
        ("type", "Lumpsum"): (1, 1, 50), ("type", "Redemption"): (1, 1, 7), ("gender", "F"): (1, 3, 160), ("gender", None): (1, 1, 7),
        ("state", "Assam"): (1, 3, 160), ("state", None): (1, 1, 7)}
    assert panels(types=[]) == {("total", "all"): (2, 4, 167)}
    assert panels(types=["SIP"])["state", "Goa"] == (1, 2, 110)


def test_fund_slicers_hold_for_one_listing_at_once(spark):
    funds = spark.createDataFrame([(1, "H", "Equity", "Low"), (1, "H", "Debt", "High"), (2, "K", "Equity", "High")],
                                  "amfi_code long, fund_house string, category string, risk_category string")
    assert cleaning.listings(funds, ["H"], ["Equity"], ["High"]).count() == 0
    assert [r.amfi_code for r in cleaning.listings(funds, risks=["High"], categories=["Debt"]).collect()] == [1]
    assert cleaning.listings(funds, houses=[]).count() == 0


def test_risk_slicer_reaches_every_investor_job(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    whole = plans.monthly_transactions(spark, root).agg({"transactions": "sum"}).first()[0]
    for job, rows in ((plans.monthly_transactions, "transactions"), (plans.average_by_age, "transactions"), (plans.value_counts, "rows")):
        part = job(spark, root, risks=["High"]).agg({rows: "sum"}).first()[0]
        assert 0 < part < whole
        assert job(spark, root, risks=[]).count() == 0
    assert plans.amount_by_type(spark, root, types=["SIP"]).count() == 1
    assert plans.top_states(spark, root, risks=[]).count() == plans.investor_demographics(spark, root, houses=[]).count() == 0


def test_holdings_are_priced_at_the_next_nav(spark):
    tx = spark.createDataFrame([("i", DAY(2024, 1, 2), 1, "SIP", 100), ("i", DAY(2024, 1, 9), 1, "Redemption", 40), ("i", DAY(2024, 1, 2), 2, "SIP", 5)],
                               "investor_id string, transaction_date date, amfi_code long, transaction_type string, amount_inr long")
    nav = spark.createDataFrame([(1, DAY(2024, 1, 1), 5.0), (1, DAY(2024, 1, 3), 10.0), (1, DAY(2024, 1, 5), 20.0)], "amfi_code long, nav_date date, nav double")
    got = {r.amfi_code: (r.units, r.net_invested, r.value) for r in investors.holdings_value(tx, nav).collect()}
    assert got == {1: (8.0, 60, 160.0), 2: (None, 5, None)}


def test_own_presets_from_a_file(spark, data_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "presets.json")
    with open(path, "w") as f:
        f.write('{"everyone": {}, "nobody": {"roe_min": 1e9}}')
    root = os.path.join(data_dir, "sf0.001")
    rows = companies.screener_report(spark, root, presets=companies.read_presets(spark, path)).collect()
    assert {r.preset for r in rows} == {"everyone"}
    assert [r.position for r in sorted(rows, key=lambda r: (-r.score, r.company_id))] == list(range(1, len(rows) + 1))
