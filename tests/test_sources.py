"""Readers and writers: round trips through files written in a fresh temporary folder."""

import os
import tempfile

from pyspark.sql import types as T

from kosha.sources import sinks
from kosha.sources.nav_payload import flatten_nav_payloads, parse_payloads
from kosha.sources.sheets import scan_sheet_export


def test_csv_round_trip(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    df = spark.createDataFrame([(1, "a", 1.5), (2, None, None)], "k long, s string, v double")
    sinks.write_csv(df, path)
    back = spark.read.schema(df.schema).option("header", True).csv(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_sheet_scan_drops_banner_and_header(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(root, "pl.csv"), "w") as f:
        f.write("Profit and loss,,\ncompany_id,year,sales\n ABC ,Mar 2021, 10.5\nXYZ,2021,n/a\n\"A,B\",,\n")
    schema = T.StructType([T.StructField("company_id", T.StringType()), T.StructField("year", T.StringType()),
                           T.StructField("sales", T.DoubleType())])
    rows = sorted(scan_sheet_export(spark, root, schema, "Profit and loss").collect(), key=str)
    # a company row with nothing but its id is no banner
    assert [tuple(r) for r in rows] == [("A,B", None, None), ("ABC", "Mar 2021", 10.5), ("XYZ", "2021", None)]


def test_nav_payload_flatten(spark):
    # made-up API responses: one good, one failed, one empty, one with bad points
    docs = [
        '{"status": "SUCCESS", "meta": {"scheme_code": "101", "scheme_name": "F"}, '
        '"data": [{"date": "5-1-2024", "nav": "10.5"}, {"date": "31-02-2024", "nav": "11"}]}',
        '{"status": "FAIL", "meta": {"scheme_code": "102"}, "data": [{"date": "5-1-2024", "nav": "1"}]}',
        '{"status": "SUCCESS", "meta": {"scheme_code": "103"}, "data": []}',
        '{"status": "SUCCESS", "meta": {"scheme_code": "104"}, "data": [{"date": "6-1-2024", "nav": "x"}, '
        '{"date": "07-01-2024", "nav": "-3"}, {"date": "08-01-2024", "nav": "4.25"}]}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "payload string")
    got = sorted((r.amfi_code, str(r.nav_date), r.nav) for r in flatten_nav_payloads(parse_payloads(df)).collect())
    assert got == [(101, "2024-01-05", 10.5), (104, "2024-01-08", 4.25)]


def test_scan_table_reads_one_period_of_the_written_warehouse(spark, data_dir, tmp_path):
    from kosha.plans import companies
    from kosha.sources.warehouse import register_views, scan_table
    root = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.kosha.output.dir", None)
    spark.conf.set("spark.kosha.output.dir", str(tmp_path))
    try:
        companies.company_warehouse_load(spark, root).collect()
        pl = scan_table(spark, "profit_loss", "2024-03", ["company_id", "year", "sales"])
        plan = pl._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(year,2024-03)" in plan
        assert pl.columns == ["company_id", "year", "sales"]
        whole = sinks.current_table(spark, str(tmp_path / "company" / "profit_loss"))
        want = whole.where("year = '2024-03'").select("company_id", "year", "sales")
        assert pl.exceptAll(want).count() == 0 and want.exceptAll(pl).count() == 0
        names = register_views(spark)
        assert "profit_loss" in names and "financial_ratios" not in names
        assert spark.sql("SELECT count(*) AS n FROM profit_loss").first().n == whole.count()
    finally:
        if before is None:
            spark.conf.unset("spark.kosha.output.dir")
        else:
            spark.conf.set("spark.kosha.output.dir", before)
