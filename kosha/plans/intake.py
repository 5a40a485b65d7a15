"""Intake jobs: folders of CSV exports, sheets with a column per index, and the files behind the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosha.session import output_path
from kosha.sources import sinks
from kosha.sources.intake import read_folder, table_files
from kosha.sources.sheets import read_index_sheet
from kosha.sources.tables import COMPANY_TABLES, FUND_TABLES, SCHEMAS, table_path

#: Columns that the raw tables keep as text and the intake reads as dates.
DATES = {"nav_history": "date", "fund_master": "launch_date"}


def intake_schemas() -> dict[str, T.StructType]:
    """Types of the fund tables as the intake reads them."""
    return {n: T.StructType([T.StructField(f.name, T.DateType()) if f.name == DATES.get(n) else f for f in SCHEMAS[n].fields])
            for n in FUND_TABLES}


def folder_intake(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Read a folder of fund exports, write the typed tables and report rows, filled and unreadable cells per column.

    Under ``intake/`` in the output folder, ``<table>`` holds the typed rows,
    ``rejects`` every unreadable cell, ``malformed`` the lines set aside, ``files``
    size and rows of each file, and ``missing`` the names of missing tables.
    """
    found = read_folder(spark, folder, intake_schemas(), strict)
    missing = spark.createDataFrame([(n,) for n in found.missing], "table_name string")
    reports = {"rejects": found.rejects, "malformed": found.malformed, "files": found.files, "missing": missing}
    sinks.replace_tables_counted({n: (df, output_path(spark, "intake", n)) for n, df in (found.tables | reports).items()})
    return found.columns


def index_closes(spark: SparkSession, path: str) -> DataFrame:
    """One row per date and index from a sheet with a column per index, rebased to 100 at the index's first close."""
    closes = read_index_sheet(spark, path)
    first = F.first("close_value").over(Window.partitionBy("index_name").orderBy("date"))
    return closes.withColumn("rebased", F.try_divide("close_value", first) * 100)


def source_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Size and rows of every file behind the raw tables."""
    return table_files(spark, {n: table_path(root, n) for n in [*FUND_TABLES, *COMPANY_TABLES, "stock_prices", "nav_payloads"]})
