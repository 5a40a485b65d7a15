"""Folders of CSV exports and index sheets, written by the tests."""

import csv

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosha.operators.market import compare_indices
from kosha.plans import intake
from kosha.sources.intake import read_folder
from kosha.sources.sheets import read_index_sheet

SCHEMA = T.StructType([T.StructField("Code", T.LongType()), T.StructField("name", T.StringType()), T.StructField("day", T.DateType()),
                       T.StructField("price", T.DoubleType())])


def write(path, rows, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as f:
        csv.writer(f, lineterminator=end).writerows(rows)


@pytest.fixture
def folder(tmp_path):
    """Made-up exports: another column order and spelling, a lacking and an unknown column, and text with breaks and quotes."""
    write(tmp_path / "t" / "a.csv", [["code", "name", "day", "price"], [1, ' a,"b"\nc ', "2024-01-02", "1.5"], [2, "N/A", "02-01-2024", "NaN"]])
    write(tmp_path / "t" / "b [2].csv", [[" PRICE ", "extra", "Name", "CODE"], ["x", "?", "", "3.5"], ["", "?", " ", " 4 "]])
    write(tmp_path / "t" / "empty.csv", [["code", "name", "day", "price"]])
    with (tmp_path / "t" / "a.csv").open("a") as f:
        f.write("9,short\n")
    return tmp_path


def test_files_with_differing_headers(spark, folder):
    found = read_folder(spark, str(folder), {"t": SCHEMA, "absent": SCHEMA})
    assert found.missing == ["absent"]
    rows = sorted(found.tables["t"].collect(), key=str)
    assert [(r.Code, r.name, str(r.day), r.price) for r in rows] == [
        (1, ' a,"b"\nc ', "2024-01-02", 1.5), (2, "N/A", "None", None), (4, " ", "None", None), (None, None, "None", None)]
    assert {r.column_name: (r.rows, r.filled, r.unreadable) for r in found.columns.collect()} == {
        "Code": (4, 3, 1), "name": (4, 3, 0), "day": (4, 1, 1), "price": (4, 1, 1)}
    assert sorted((r.column_name, r.text) for r in found.rejects.collect()) == [("Code", "3.5"), ("day", "02-01-2024"), ("price", "x")]
    assert [r.text.strip() for r in found.malformed.collect()] == ["9,short"]
    sizes = {r.file.rsplit("/", 1)[1]: tuple(r)[2:] for r in found.files.collect()}
    assert sizes["empty.csv"] == (len("code,name,day,price\n"), 0, 0, 0)
    assert sizes["a.csv"][1:] == (2, 1, 1) and sorted(s[1] for s in sizes.values()) == [0, 2, 2]


def test_strict_intake(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="absent"):
        read_folder(spark, str(folder), {"t": SCHEMA, "absent": SCHEMA}, strict=True)
    with pytest.raises(ValueError, match="unreadable|malformed"):
        read_folder(spark, str(folder), {"t": SCHEMA}, strict=True)
    write(tmp_path / "good" / "t" / "a.csv", [["price", "code"], ["1", "2"]], "\r\n")
    assert [tuple(r) for r in read_folder(spark, str(tmp_path / "good"), {"t": SCHEMA}, strict=True).tables["t"].collect()] == [(2, None, None, 1.0)]


def test_index_names_come_back_exactly(spark, tmp_path):
    names = ["IDX 100", "idx 100", " IDX 100", 'a.b"c`', "é, ü", "date "]
    write(tmp_path / "sheet.csv", [["date", *names], ["2024-01-02", 0, 2, "", "x", 5, "NaN"], ["2024-01-01", "", 4, 3, "", "", 1]])
    got = {(str(r.date), r.index_name): (r.close_value, r.rebased) for r in intake.index_closes(spark, str(tmp_path / "sheet.csv")).collect()}
    assert got == {("2024-01-02", names[0]): (0, None), ("2024-01-02", names[1]): (2, 50), ("2024-01-01", names[1]): (4, 100),
                   ("2024-01-01", names[2]): (3, 100), ("2024-01-02", names[4]): (5, 100), ("2024-01-01", names[5]): (1, 100)}


def test_side_by_side_and_back(spark, tmp_path):
    rows = spark.createDataFrame([("2024-01-01", "a", 1.0), ("2024-01-01", "b", 2.0), ("2024-01-02", "b", 3.0)],
                                 "date string, index_name string, close_value double").withColumn("date", F.to_date("date"))
    compare_indices(rows, ["a", "b"]).write.option("header", True).csv(str(tmp_path / "wide"))
    back = read_index_sheet(spark, str(tmp_path / "wide"))
    assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0


def test_inventory_of_files(spark, data_dir):
    files = intake.source_inventory(spark, f"{data_dir}/odd").where("table_name = 'fund_master'").collect()
    assert sum(f.rows for f in files) == spark.read.parquet(f"{data_dir}/odd/fund_master.parquet").count() and all(f.bytes > 0 for f in files)
