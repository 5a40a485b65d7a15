"""Landing of NAV responses and replaced tables, on rows that are made up for the tests."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from kosha.operators import prices
from kosha.plans import companies, funds
from kosha.sources import sinks
from kosha.sources.tables import COMPANY_TABLES, NAV_PAYLOADS, SCHEMAS, read_table
from kosha.streaming import nav_landing


def response(number, hour, points, status="SUCCESS", name="Fund", code=7):
    meta = (code, name, None, "Open", "Debt") if status == "SUCCESS" else None
    return (number, code, dt.datetime(2024, 5, 1, hour), status, meta, points)


RESPONSES = [
    response(1, 9, [("02-01-2024", "10.5"), ("1-1-2024", " 10 "), ("31-02-2024", "9"), ("03-01-2024", "N.A."), ("04-01-24", "1")]),
    response(2, 12, [("02-01-2024", "11"), ("02-01-2024", "12"), ("05-01-2024", "-3"), ("06-01-2024", "0")], name=None),
    response(3, 10, [("02-01-2024", "99"), ("01-01-2024", "10.25"), ("07-01-2024", "1e5"), ("08-01-2024", None), (None, "1")]),
    response(4, 12, [("01-01-2024", "7")], name="Ähm"), response(5, 12, [("01-01-2024", "6")]),
    response(6, 13, None, "FAIL"), response(7, 13, []), response(8, 14, [("01-01-2024", "1")], "FAIL"),
]
WANT = {("2024-01-01", 6.0, "Fund"), ("2024-01-02", 12.0, ""), ("2024-01-05", -3.0, ""), ("2024-01-06", 0.0, "")}


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, NAV_PAYLOADS).coalesce(1).write.mode("append").parquet(f"{folder}/nav_payloads.parquet")


def landed(spark, folder, target):
    return {(str(r.nav_date), r.nav, r.scheme_name) for r in funds.fund_payload_landing(spark, str(folder), str(target)).collect()}


@pytest.mark.parametrize("split", [[8], [1, 7], [3, 3, 2]])
def test_order_and_batches_do_not_matter(spark, tmp_path, split):
    rows = iter(RESPONSES if len(split) < 3 else RESPONSES[::-1])
    for n in split:  # the stream stops and starts again after every delivery
        deliver(spark, tmp_path, list(itertools.islice(rows, n)))
        found = landed(spark, tmp_path, tmp_path / "out")
    assert found == WANT
    deliver(spark, tmp_path, RESPONSES[:3])  # sent again, months late
    assert landed(spark, tmp_path, tmp_path / "out") == WANT
    assert nav_landing.landed_until(spark, str(tmp_path / "out")) == dt.datetime(2024, 5, 1, 14)
    batches = spark.read.parquet(str(tmp_path / "out" / "batches"))
    assert batches.agg(F.sum("payloads")).first()[0] == 11, "no response is read twice"


def test_dropped_points_are_logged(spark, tmp_path):
    deliver(spark, tmp_path, RESPONSES)
    landed(spark, tmp_path, tmp_path / "out")
    log = spark.read.parquet(str(tmp_path / "out" / "dropped")).groupBy("reason").count().collect()
    assert dict(map(tuple, log)) == {"failed response": 2, "no data": 1, "unreadable date": 3, "unreadable price": 3}


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    """The last batch lost its mark of completion, as after a crash, and is landed once more."""
    deliver(spark, tmp_path, RESPONSES[:4])
    landed(spark, tmp_path, tmp_path / "out")
    deliver(spark, tmp_path, RESPONSES[4:])
    landed(spark, tmp_path, tmp_path / "out")
    commits = tmp_path / "out" / "checkpoint" / "commits"
    for file in (commits / "1", commits / ".1.crc"):
        file.unlink(missing_ok=True)
    assert landed(spark, tmp_path, tmp_path / "out") == WANT
    assert spark.read.parquet(str(tmp_path / "out" / "batches")).agg(F.sum("payloads")).first()[0] == 8


def test_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        sinks.current_table(spark, path)
    sinks.replace_table(spark.range(3), path)
    broken = spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made up")).cast("long")))
    for _ in range(2):
        with pytest.raises(Exception, match="made up"):
            sinks.replace_table(broken, path)
        assert sinks.current_table(spark, path).count() == 3
    sinks.replace_table(sinks.current_table(spark, path).where("id > 0"), path)  # a table computed from itself
    assert sorted(r.id for r in sinks.current_table(spark, path).collect()) == [1, 2]


def test_only_given_partitions_are_replaced(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.replace_table(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "v long, p string"), path, ["p"])
    sinks.replace_partitions(spark.createDataFrame([(9, "b"), (8, "c")], "v long, p string"), path, ["p"])
    assert sorted(map(tuple, sinks.current_table(spark, path).collect())) == [(1, "a"), (8, "c"), (9, "b")]


def test_price_growth_over_a_leap_day(spark):
    days = [("nse: ab", "2024-02-29", 200.0), ("AB.NS", "2021-02-28", 100.0), ("AB", "2021-03-01", 50.0), ("AB", "2024-02-29", 180.0),
            ("AB", "2019-02-27", float("nan")), ("AB", "2019-02-28", -1.0), ("AB", "2019-02-26", 25.0), ("CD", "2024-01-01", 5.0)]
    raw = spark.createDataFrame([(i, dt.date.fromisoformat(d), None, None, None, 1.0, 1, p) for i, d, p in days], SCHEMAS["stock_prices"])
    got = {r.company_id: r for r in prices.price_growth(prices.daily_prices(raw)).collect()}
    assert got["AB"].price_cagr_3y == pytest.approx((2 ** (365.25 / 1096) - 1) * 100)
    assert got["AB"].price_cagr_5y == pytest.approx((8 ** (365.25 / 1829) - 1) * 100)
    assert (got["CD"].price_cagr_3y, got["CD"].price_cagr_5y) == (None, None)


def test_refreshed_ratios(spark, data_dir, tmp_path):
    tables = {n: read_table(spark, f"{data_dir}/odd", n) for n in COMPANY_TABLES}
    path = str(tmp_path / "ratios")
    companies.store_ratios(spark, tables, path)
    assert companies.refresh_ratios(spark, tables, path).count() == 0
    before = sinks.current_table(spark, path)
    one = before.where("year <> 'TTM' AND roe IS NOT NULL").orderBy("company_id", "year").first()
    # a statement restated to no profit, in its standard spelling and greater than any other row of its key
    row = tables["profit_loss"].limit(1).withColumns({"company_id": F.lit(one.company_id.lower()), "year": F.lit("~ " + one.year[:4] + "-03"),
                                                      "sales": F.lit(1e9), "net_profit": F.lit(0.0)})
    changed = companies.refresh_ratios(spark, tables | {"profit_loss": tables["profit_loss"].unionByName(row)}, path).collect()
    assert len(changed) == 1 and "roe" in changed[0].changed and changed[0].changed == sorted(changed[0].changed)
    assert companies.refresh_ratios(spark, tables, path).count() == 1
    after = sinks.current_table(spark, path)
    assert after.count() == after.distinct().count()


def test_peers_that_are_not_loaded_keep_their_pairs(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    for name in COMPANY_TABLES:
        table = read_table(spark, root, name)
        if name == "peer_groups":  # made-up members, one of them unknown to the company master
            known = companies.Companies(spark, root).load["companies"].first().id
            table = spark.createDataFrame([("G", known, 1), ("G", "NOSUCH", 0)], table.schema)
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    pairs = companies.peer_pairs(spark, str(tmp_path)).collect()
    assert sorted((p.company_id == "NOSUCH", p.company_name is None) for p in pairs) == [(False, False), (True, True)]
