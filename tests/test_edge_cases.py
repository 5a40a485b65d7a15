"""Edge cases of the fund, investor and peer operators on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from kosha.operators import cleaning, investors, market, peers, risk
from kosha.operators import timeseries as ts
from kosha.operators.quantiles import average_ranks, exact_percentiles, fractional_ranks


def nav_rows(spark, series):
    rows = []
    for code, values in series.items():
        day = dt.date(2024, 1, 1)
        for v in values:
            rows.append((code, day.isoformat(), v))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "amfi_code long, date string, nav double")


FUNDS_SCHEMA = ("amfi_code long, fund_house string, scheme_name string, category string, sub_category string, "
                "plan string, launch_date string, benchmark string, expense_ratio_pct double, exit_load_pct double, "
                "min_sip_amount long, min_lumpsum_amount long, fund_manager string, risk_category string, "
                "sebi_category_code string")


def funds(spark, rows):
    return spark.createDataFrame([(c, "H", f"F{c}", "Equity", "Large Cap", "Direct", "2020-01-01", "B", e, 0.0,
                                   100, 1000, "M", "Low", "EQ") for c, e in rows], FUNDS_SCHEMA)


def test_clean_nav_fill_then_filter(spark):
    raw = spark.createDataFrame([
        (1, "2024-01-01", None), (1, "2024-01-02", 10.0), (1, "2024-01-03", None), (1, "2024-01-04", -1.0),
        (1, "2024-01-05", None), (1, "02-01-2024", 11.0), (1, "2024-01-02", 10.0), (1, "2024-01-06", 12.0),
        (1, "2024-01-06", 13.0)], "amfi_code long, date string, nav double")
    got = {r.nav_date.isoformat(): r.nav for r in cleaning.clean_nav(raw).collect()}
    # leading NULL dropped, gap filled, negative NAV dropped and carried into the next NULL then dropped
    assert got == {"2024-01-02": 10.0, "2024-01-03": 10.0, "2024-01-06": 13.0}


def test_scorecard_needs_thirty_returns_and_flat_series_scores_zero(spark):
    nav = cleaning.clean_nav(nav_rows(spark, {1: [10.0 + i for i in range(30)], 2: [10.0 + i for i in range(31)],
                                              3: [10.0] * 40}))
    card = {r.amfi_code: r for r in risk.scorecard_metrics(nav).collect()}
    assert set(card) == {2, 3}
    assert card[2].observations == 30
    assert card[3].sharpe_ratio == 0.0 and card[3].max_drawdown_pct == 0.0


def test_cvar_not_above_var_and_drawdown_bounds(spark):
    import random
    rnd = random.Random(7)
    values, v = [], 100.0
    for _ in range(200):
        v *= 1 + rnd.uniform(-0.03, 0.03)
        values.append(v)
    nav = cleaning.clean_nav(nav_rows(spark, {1: values}))
    r = risk.scorecard_metrics(nav).first()
    assert r.cvar_pct <= r.var_95_pct
    dd = ts.drawdown(nav).agg(F.min("drawdown"), F.max("drawdown")).first()
    assert -1.0 <= dd[0] <= dd[1] <= 0.0


def test_capm_needs_more_than_thirty_pairs(spark):
    n = 31
    nav = cleaning.clean_nav(nav_rows(spark, {1: [10.0 * (1.01 ** i) for i in range(n + 1)],
                                              2: [10.0 * (1.01 ** i) for i in range(n)]}))
    day = dt.date(2024, 1, 1)
    idx = spark.createDataFrame([(day + dt.timedelta(days=i), "IDX 50", 100.0 + i + (i % 3)) for i in range(n + 1)],
                                "date date, index_name string, close_value double")
    got = {r.amfi_code: r for r in risk.capm_alpha_beta(nav, funds(spark, [(1, 1.0), (2, 1.0)]), idx).collect()}
    assert got[1].beta is not None      # 31 pairs
    assert got[2].beta is None          # 30 pairs


def test_sip_gap_of_exactly_35_is_regular(spark):
    def sips(inv, count, gap):
        d0 = dt.date(2023, 1, 1)
        return [(inv, d0 + dt.timedelta(days=gap * i), 1, "SIP", 1000) for i in range(count)]
    rows = sips("a", 6, 35) + sips("b", 6, 36) + sips("c", 5, 30)
    tx = spark.createDataFrame(rows, "investor_id string, transaction_date date, amfi_code long, "
                                     "transaction_type string, amount_inr long")
    got = {r.investor_id: r.status for r in investors.sip_continuity(tx).collect()}
    assert got == {"a": "Regular", "b": "At-Risk"}


def test_hhi_band_edges(spark):
    d = dt.date(2025, 12, 31)
    rows = [(1, "S1", "n", "A", 50.0, 0.0, 0.0, d), (1, "S2", "n", "B", 50.0, 0.0, 0.0, d),   # 5000
            (2, "S1", "n", "A", 30.0, 0.0, 0.0, d), (2, "S2", "n", "B", 40.0, 0.0, 0.0, d),
            (2, "S3", "n", "C", 30.0, 0.0, 0.0, d)]                                         # 3400
    h = spark.createDataFrame(rows, "amfi_code long, stock_symbol string, stock_name string, sector string, "
                                    "weight_pct double, market_value_cr double, current_price_inr double, "
                                    "portfolio_date date")
    # fund 3: 30^2 + 6 * 10^2 = 1500 exactly; fund 4: 50^2 = 2500 exactly
    exact = spark.createDataFrame([(3, "S0", "n", "A", 30.0, 0.0, 0.0, d)]
                                  + [(3, f"S{i}", "n", f"B{i}", 10.0, 0.0, 0.0, d) for i in range(1, 7)]
                                  + [(4, "S1", "n", "A", 50.0, 0.0, 0.0, d)], h.schema)
    f = funds(spark, [(1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0)])
    got = {r.amfi_code: r["class"] for r in market.sector_hhi(h.unionByName(exact), f).collect()}
    assert got[1] == "Highly Concentrated" and got[2] == "Highly Concentrated"
    assert got[4] == "Moderately Concentrated"
    assert got[3] == "Diversified"


def test_peer_percentile_ties_and_singletons(spark):
    groups = spark.createDataFrame([("G", "A", 1), ("G", "B", 0), ("G", "C", 0), ("G", "D", 0), ("S", "A", 0)],
                                   "peer_group_name string, company_id string, is_benchmark int")
    metrics = spark.createDataFrame([("A", 1.0, 1.0), ("B", 2.0, 2.0), ("C", 2.0, None), ("D", 3.0, 3.0)],
                                    "company_id string, roe double, debt_to_equity double")
    got = {(r.peer_group_name, r.company_id, r.metric): r.percentile_rank
           for r in peers.peer_percentiles(groups, metrics, "2024-03", ["roe", "debt_to_equity"]).collect()}
    assert got[("G", "B", "roe")] == 0.5 and got[("G", "C", "roe")] == 0.5
    assert got[("G", "A", "roe")] == 0.0 and got[("G", "D", "roe")] == 1.0
    assert got[("G", "A", "debt_to_equity")] == 1.0 and got[("G", "C", "debt_to_equity")] is None
    assert got[("S", "A", "roe")] == 0.5


def test_fractional_rank_is_not_cume_dist(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0), (5, None)], "k int, v double").withColumn("w", F.col("v"))
    got = {r.k: (r.v_rank, r.w_rank) for r in fractional_ranks(df, "k", {"v": True, "w": False}).collect()}
    assert got == {1: (0.25, 1.0), 2: (0.625, 0.625), 3: (0.625, 0.625), 4: (1.0, 0.25), 5: (None, None)}


def test_average_ranks_across_ranges_match_counting(spark):
    """Every value's rank is the number of smaller values and half of the ties, also where a range ends inside a group."""
    rows = [(g, float(i * i % 37)) for g in ("a", "b", None) for i in range(200)] + [("a", None), ("z", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep the ranges apart
    try:
        got = average_ranks(df, ["g"], "v").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(rows)
    for r in got:
        same = [v for g, v in rows if g == r.g and v is not None]
        want = None if r.v is None else sum(v < r.v for v in same) + (sum(v == r.v for v in same) + 1) / 2
        assert (r["rank"], r.n) == (want, len(same) or None)


def test_histogram_keeps_empty_bins_and_maximum(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (10.0,)], "v double")
    got = [(r.bin, r["count"]) for r in investors.histogram(df, "v", 5).orderBy("bin").collect()]
    assert got == [(1, 2), (2, 0), (3, 0), (4, 0), (5, 1)]
    flat = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    assert [(r.bin, r["count"]) for r in investors.histogram(flat, "v", 5).collect()] == [(1, 2)]


def test_exact_percentiles_match_spark_percentile(spark):
    import math
    import random
    rnd = random.Random(5)
    rows = ([("a", float(rnd.randint(0, 50))) for _ in range(3000)] + [(None, rnd.random()) for _ in range(2000)]
            + [("c", 7.0), ("d", 1.0), ("d", 2.0), ("e", None)] + [("f", 5.0)] * 1500 + [("f", 6.0)])
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    want = {r.g: list(r.q) for r in df.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect() if r.q is not None}
    for coalesce in ("true", "false"):  # one range, or ranges that end inside groups
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        got = {r.g: [r[f"p{i}"] for i in range(len(probs))] for r in exact_percentiles(df, ["g"], "v", probs).collect()}
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert set(got) == set(want)
        for g in want:
            assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[g], want[g])), g
