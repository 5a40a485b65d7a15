"""Landed NAV API responses: one JSON document per fund.

A document is ``{status, meta{scheme_code, scheme_name, fund_house,
scheme_type, scheme_category}, data[{date, nav}]}`` with dates written
day-month-year.  Flattening keeps successful, non-empty payloads and emits
one row per point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosha.functions.numeric import nan_to_null, strip_ws

META_FIELDS = ["scheme_code", "scheme_name", "fund_house", "scheme_type", "scheme_category"]
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("meta", T.StructType([T.StructField(f, T.StringType()) for f in META_FIELDS])),
    T.StructField("data", T.ArrayType(T.StructType([T.StructField("date", T.StringType()),
                                                   T.StructField("nav", T.StringType())]))),
])


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines payload files with the declared payload schema."""
    return spark.read.schema(PAYLOAD_SCHEMA).json(path)


def parse_payloads(text: DataFrame, col: str = "payload") -> DataFrame:
    """Decode a string column of JSON payloads (e.g. from a stream or a table)."""
    return text.select(F.from_json(F.col(col), PAYLOAD_SCHEMA).alias("_p")).select("_p.*")


def flatten_nav_payloads(payloads: DataFrame) -> DataFrame:
    """One row per fund and point: code, the meta fields, ``nav_date`` and ``nav``.

    Failed and empty payloads are skipped; dates are parsed ``d-M-yyyy`` and
    rows with an unreadable date or a non-numeric or non-positive NAV are dropped.
    """
    ok = payloads.where(F.coalesce(F.upper(strip_ws("status")) != "FAIL", F.lit(True))
                        & (F.size("data") > 0))
    points = ok.select("meta", F.inline("data"))
    out = points.select(
        F.col("meta.scheme_code").try_cast("long").alias("amfi_code"),
        *[F.col(f"meta.{f}").alias(f) for f in META_FIELDS[1:]],
        F.try_to_date(strip_ws("date"), "d-M-yyyy").alias("nav_date"),
        nan_to_null(strip_ws("nav").try_cast("double")).alias("nav"))
    return out.where(F.col("nav_date").isNotNull() & (F.col("nav") > 0) & F.col("amfi_code").isNotNull())
