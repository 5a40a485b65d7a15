from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kosha.functions.keys import standard_ticker, with_standard_period

PERIODS = [
    ("2021", "2021-03"), ("2021.0", "2021-03"), (" 2021 ", "2021-03"), ("FY21", "2021-03"), ("FY 21", "2021-03"),
    ("FY2021", "2021-03"), ("FY 2021", "2021-03"), ("2020-21", "2021-03"), ("FY 2020-21", "2021-03"),
    ("March 2021", "2021-03"), ("Mar 2021", "2021-03"), ("2021/03/31", "2021-03"), ("2020.0", "2020-03"),
    ("2021-22", "2022-03"), ("2021-2022", "2022-03"), ("1999-00", "2000-03"), ("FY 00", "2000-03"),
    ("FY99", "1999-03"), ("TTM", "TTM"), (" ttm ", "TTM"), ("Dec 2020", "2020-12"), ("2020-12", "2020-12"),
    ("2011-12", "2012-03"), ("FY20-21", "2021-03"), ("FY23-24", "2024-03"), ("2021-03", "2021-03"),
    ("\t2019-20\n", "2020-03"),
]


def test_period_vectors(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in PERIODS], "y string")
    got = {r.y: (r.period, r.rejected) for r in with_standard_period(df, "y").collect()}
    for raw, want in PERIODS:
        assert got[raw] == (want, False), raw


def test_period_rejects_and_blanks(spark):
    df = spark.createDataFrame([("abc",), ("",), ("   ",), (None,), ("n.a.",)], "y string")
    got = {r.y: (r.period, r.rejected) for r in with_standard_period(df, "y").collect()}
    assert got["abc"] == (None, True)
    assert got["n.a."] == (None, True)
    assert got[""] == (None, False)
    assert got["   "] == (None, False)
    assert got[None] == (None, False)


def test_standard_period_is_idempotent(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in PERIODS], "y string")
    once = with_standard_period(df, "y").select(F.col("period").alias("p1"))
    twice = with_standard_period(once, "p1").select("p1", "period").collect()
    for r in twice:
        assert r.p1 == r.period


TICKERS = [
    ("RELIANCE", "RELIANCE"), ("  reliance ", "RELIANCE"), ("RELIANCE.NS", "RELIANCE"),
    ("NSE:RELIANCE", "RELIANCE"), ("NSE:RELIANCE.NS", "RELIANCE"), ("TCS.BO", "TCS"), ("500325", "500325"),
    (" 500325 ", "500325"), ("BSE:500325", "500325"), ("BOM:500325", "500325"), ("BOM : 500325", "500325"),
    ("M&M", "M&M"), ("SBI-E", "SBI-E"), ("", None), (None, None), ("BSE: ", None),
]


def test_ticker_vectors(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in TICKERS], "t string")
    got = dict(df.select("t", standard_ticker("t").alias("s")).collect())
    for raw, want in TICKERS:
        assert got[raw] == want, raw


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="ABCDEFXYZ0123456789&-", min_size=1, max_size=8))
def test_standard_ticker_maps_to_itself(spark, ticker):
    row = spark.createDataFrame([(ticker, "  " + ticker.lower() + " ")], "a string, b string").select(
        standard_ticker("a").alias("a"), standard_ticker("b").alias("b")).first()
    assert row.a == ticker
    assert row.b == ticker
