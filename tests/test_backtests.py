"""What is known later never changes an earlier decision."""

import datetime as dt

import pytest

from kosha.operators import prices, risk, screening
from kosha.plans import funds


def test_later_prices_do_not_change_earlier_picks(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    nav = spark.read.parquet(f"{root}/nav_history.parquet")
    # the series end at New Year 2025, so the last picks are those of 2023
    nav.where("date < '2025'").write.parquet(f"{tmp_path}/nav_history.parquet")
    spark.read.parquet(f"{root}/fund_master.parquet").write.parquet(f"{tmp_path}/fund_master.parquet")
    columns = ["quarter_end", "appetite", "rank", "amfi_code", "sharpe_ratio"]
    short = {tuple(r) for r in funds.recommender_backtest(spark, str(tmp_path)).select(*columns).collect()}
    whole = {tuple(r) for r in funds.recommender_backtest(spark, root).select(*columns).collect()}
    last = max(r[0] for r in short)
    assert dt.date(2023, 9, 30) <= last <= dt.date(2023, 12, 31) and short == {r for r in whole if r[0] <= last}


def test_quarters_between_two_navs(spark):
    days = [dt.date(2023, 1, 31), dt.date(2023, 3, 31), dt.date(2023, 11, 1), dt.date(2024, 4, 1)]
    nav = spark.createDataFrame([(1, d, 10.0 + k) for k, d in enumerate(days)], "amfi_code long, nav_date date, nav double")
    state = {str(r.quarter_end): (r.nav, r.returns) for r in risk.quarterly_state(nav).collect()}
    assert state == {"2023-03-31": (11, 1), "2023-06-30": (11, 1), "2023-09-30": (11, 1), "2023-12-31": (12, 2), "2024-03-31": (12, 2)}
    moved = risk.following_year(risk.quarterly_state(nav), min_returns=1).collect()
    assert [(str(r.quarter_end), r.next_year_return) for r in moved] == [("2023-03-31", pytest.approx(100 / 11))]


def test_returns_of_preset_hits(spark):
    days = [("A", "2024-06-03", 9.0), ("A", "2024-06-28", 10.0), ("A", "2025-06-30", 12.0), ("B", "2024-06-28", 10.0), ("C", "2024-06-28", 10.0),
            ("C", "2025-06-01", 5.0)]
    daily = spark.createDataFrame([(i, dt.date.fromisoformat(d), p) for i, d, p in days], "company_id string, price_date date, adjusted_close double")
    returns = {(r.company_id, str(r.month)): r["return"] for r in prices.yearly_returns(daily).collect()}
    assert returns == {("A", "2024-06-01"): pytest.approx(20), ("C", "2024-06-01"): pytest.approx(-50)}
    rows = [("2024-03", "A", 20.0, 20.0), ("2024-03", "B", 20.0, None), ("2024-03", "C", 1.0, -50.0), ("2023-03", "A", 20.0, None)]
    priced = spark.createDataFrame(rows, "period string, company_id string, roe double, return double")
    got = screening.preset_returns(priced, {"good": {"roe_min": 15}, "best": {"roe_min": 50}}).collect()
    assert sorted(tuple(r) for r in got) == [("2024-03", "best", 0, 0, None, -15.0), ("2024-03", "good", 2, 1, 20.0, -15.0)]
