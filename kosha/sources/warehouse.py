"""Readers of the written company warehouse (``company/<table>`` under the output folder).

Downstream jobs and ad-hoc SQL read the loaded tables instead of re-running
the load.  A period filter and a column list are part of the scan, so Spark
pushes the filter into the Parquet reader and reads only the listed columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.session import output_path
from kosha.sources.sinks import current_table, current_version

WAREHOUSE_TABLES = ("companies", "company_sectors", "peer_groups", "profit_loss", "balance_sheet",
                    "cash_flow", "valuations", "issue_log", "financial_ratios", "peer_percentiles", "stock_prices", "analysis")


def warehouse_path(spark: SparkSession, name: str, folder: str | None = None) -> str:
    base = folder.rstrip("/") if folder else output_path(spark, "company")
    return f"{base}/{name}"


def scan_table(spark: SparkSession, name: str, year: str | None = None, cols: Sequence[str] | None = None,
               folder: str | None = None) -> DataFrame:
    """One written warehouse table, optionally one period (``year`` such as ``2024-03`` or ``TTM``)
    and only some columns.  ``folder`` defaults to the session's ``company`` output folder."""
    df = current_table(spark, warehouse_path(spark, name, folder))
    if year is not None:
        df = df.where(F.col("year") == F.lit(year))
    return df.select(*cols) if cols else df


def register_views(spark: SparkSession, folder: str | None = None,
                   names: Sequence[str] = WAREHOUSE_TABLES) -> list[str]:
    """Register each written warehouse table as a temporary view of its own name, for ``spark.sql``.

    Tables not written yet are skipped; the registered names are returned.
    """
    done = []
    for name in names:
        if current_version(spark, warehouse_path(spark, name, folder)):
            scan_table(spark, name, folder=folder).createOrReplaceTempView(name)
            done.append(name)
    return done
