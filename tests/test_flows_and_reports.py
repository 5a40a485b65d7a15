"""Ties, unlisted funds and written folders of the investor, market and company reports, on made-up rows."""

import datetime as dt

from kosha.operators import investors, market
from kosha.plans import companies
from kosha.sources import sinks
from kosha.sources.tables import FUND_MASTER, INVESTOR_TRANSACTIONS


def transactions(spark, *rows):
    """``investor, date, fund, type, amount, gender``; the other columns are empty."""
    return spark.createDataFrame([(i, dt.date.fromisoformat(d), f, t, a, *[None] * 4, g, None, None, None) for i, d, f, t, a, g in rows],
                                 INVESTOR_TRANSACTIONS)


def listings(spark, *rows):
    names = FUND_MASTER.names
    return spark.createDataFrame([tuple({"amfi_code": code, "fund_house": house, "sub_category": "Cap", "expense_ratio_pct": 1.0}.get(n)
                                        for n in names) for code, house in rows], FUND_MASTER)


def flows(spark):
    return transactions(spark, ("a", "2024-01-05", 1, "SIP", 100, None), ("a", "2024-01-05", 1, "Lumpsum", 50, "F"),
                        ("b", "2024-02-05", 1, "Redemption", 30, None), ("c", "2024-05-01", 99, "SIP", 7, "M"))


def test_a_known_gender_wins_on_a_tied_date(spark):
    assert {r.value: r.investors for r in investors.investor_demographics(flows(spark)).collect()} == {"F": 1, None: 1, "M": 1}


def test_latest_quarter_is_that_of_all_transactions(spark):
    funds = listings(spark, (1, "House"))
    assert [tuple(r) for r in market.house_ranking(flows(spark), funds).collect()] == [("House", 120)]
    # the last quarter holds nothing but a fund without a listing
    assert market.house_ranking(flows(spark), funds, "latest").count() == 0


def test_months_of_unlisted_funds_have_a_column(spark, tmp_path):
    from kosha.plans.investors import category_inflow_pivot
    flows(spark).write.parquet(f"{tmp_path}/investor_transactions.parquet")
    listings(spark, (1, "House")).write.parquet(f"{tmp_path}/fund_master.parquet")
    grid = category_inflow_pivot(spark, str(tmp_path))
    assert grid.columns == ["sub_category", "2024-01", "2024-02", "2024-05"] and [tuple(r) for r in grid.collect()] == [("Cap", 150, -30, None)]


def test_industry_figures(spark):
    row = market.industry_kpis(flows(spark), listings(spark, (1, "House"), (2, "Other"))).first()
    assert (row.total_aum, row.latest_sip_inflow, row.active_sip_accounts, row.folios, row.schemes, row.fund_houses) == (127, 7, 1, 3, 2, 2)


def test_one_folder_per_group(spark, tmp_path):
    rows = spark.createDataFrame([("a b", 1), ("c/d", 2), ("a b", 3)], "g string, v long")
    sinks.write_by_group(rows, str(tmp_path / "out"), "g")
    assert len([p for p in (tmp_path / "out").iterdir() if p.is_dir()]) == 2
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).select("g", "v").collect())) == sorted(map(tuple, rows.collect()))


def test_notes_follow_the_latest_ratios(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ratios = companies.ratio_core(spark, root).where("year <> 'TTM'").toPandas().sort_values("year").drop_duplicates("company_id", keep="last")
    notes = companies.company_notes(spark, root).toPandas()
    assert set(notes["type"]) <= {"pro", "con"}
    good = notes[notes["text"].str.startswith("Return on equity of")]
    assert set(good["company_id"]) == set(ratios["company_id"][ratios["roe"] >= 15])
