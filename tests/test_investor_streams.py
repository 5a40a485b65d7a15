"""SIP reminders, money-weighted returns and sector look-through on made-up rows."""

import datetime as dt

import pytest

from kosha.operators import investors, market
from kosha.plans.investors import sip_nudges
from kosha.sources.sinks import current_table
from kosha.sources.tables import INVESTOR_TRANSACTIONS


def transactions(spark, *rows):
    """``investor, date, type, amount`` of one fund; the other columns are empty."""
    return spark.createDataFrame([(i, dt.date.fromisoformat(d), 1, t, a, *[None] * 8) for i, d, t, a in rows], INVESTOR_TRANSACTIONS)


def test_late_instalments_end_pauses_and_withdraw_reminders(spark, tmp_path):
    def deliver(*rows):
        transactions(spark, *rows).write.mode("append").parquet(f"{tmp_path}/investor_transactions.parquet")
        found = sip_nudges(spark, str(tmp_path), folder=f"{tmp_path}/out").collect()
        return {(r.investor_id, str(r.last_sip), r.amount_inr, str(r.resumed), r.days) for r in found}

    def listed(name):
        return {(r.investor_id, str(r.last_sip)) for r in current_table(spark, f"{tmp_path}/out/{name}").collect()}

    first = [("a", "2024-01-01", " sip ", 5), ("a", "2024-01-01", "SIP", 9), ("b", "2024-02-06", "SIP", 1), ("b", "2024-03-12", "SIP", 1),
             ("c", "2024-01-01", "Lumpsum", 5)]
    assert deliver(*first) == {("a", "2024-01-01", 9, "None", 71)}
    assert listed("reminders") == {("a", "2024-01-01")} and not listed("withdrawn")
    # an instalment that arrives late splits the pause; the rest of the delivery is known already
    assert deliver(("a", "2024-02-10", "SIP", 3), *first) == {("a", "2024-01-01", 9, "2024-02-10", 40)}
    assert not listed("reminders") and listed("withdrawn") == {("a", "2024-01-01")}
    assert deliver(("a", "2024-01-20", "SIP", 3)) == set()


def test_money_weighted_returns(spark):
    nav = spark.createDataFrame([(1, dt.date(2023, 1, 1), 10.0), (1, dt.date(2024, 1, 1), 12.0)], "amfi_code long, nav_date date, nav double")
    tx = transactions(spark, ("gain", "2023-01-01", "SIP", 100), ("even", "2023-01-01", "SIP", 100), ("even", "2024-01-01", "Redemption", 120),
                      ("today", "2024-01-01", "Lumpsum", 50), ("short", "2023-01-01", "Redemption", 10))
    got = {r.investor_id: r for r in investors.money_weighted_returns(tx, nav).collect()}
    assert set(got) == {"gain", "even", "today"}, "more was redeemed than bought by the last one"
    assert got["gain"].annual_return == pytest.approx(0.2, abs=1e-6) and got["gain"].value == pytest.approx(120)
    assert got["even"].annual_return == pytest.approx(0.2, abs=1e-6) and (got["even"].invested, got["even"].redeemed) == (100, 120)
    assert got["today"].annual_return is None


def test_concentration_behind_funds(spark):
    day, old = dt.date(2026, 3, 31), dt.date(2025, 12, 31)
    holdings = spark.createDataFrame(
        [(1, "IT", 30.0, day), (1, "IT", 30.0, day), (1, None, 10.0, day), (1, "Oil", 99.0, old), (2, "IT", 50.0, day), (2, "Oil", float("nan"), day)],
        "amfi_code long, sector string, weight_pct double, portfolio_date date")
    held = spark.createDataFrame([("a", 1, 100.0), ("a", 2, 100.0), ("b", 1, 5.0), ("b", 3, 5.0), ("c", 2, 0.5), ("c", 1, None)],
                                 "investor_id string, amfi_code long, value double")
    weights = market.investor_sectors(held, market.fund_sectors(holdings))
    got = {r.investor_id: r for r in market.investor_concentration(weights).collect()}
    assert set(got) == {"a", "b"} and (got["a"].funds, got["b"].funds) == (2, 1)
    assert got["a"].hhi == pytest.approx(87.5**2 + 12.5**2) and got["a"].mean_fund_hhi == pytest.approx((75**2 + 25**2 + 100**2) / 2)
    assert got["b"].hhi == pytest.approx(got["b"].mean_fund_hhi) and got["b"]["class"] == "Highly Concentrated"
