"""Spreadsheet exports: CSV files whose header may sit below a banner row.

Exported core sheets start with a title row (one filled cell) above the
header; supporting sheets start with the header.  Both are read as plain
CSV with an all-text schema, banner and header rows are dropped by content,
and the remaining cells are trimmed and cast to the declared types, so
unreadable cells become NULL instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosha.functions.numeric import nan_to_null, strip_ws
from kosha.operators.market import unpivot_series


def scan_sheet_export(spark: SparkSession, path: str, schema: T.StructType, title: str | None = None) -> DataFrame:
    """Read sheet exports under ``path`` into ``schema``.

    Rows whose cells equal the column names are headers.  Rows
    that hold nothing but ``title`` in their first cell are banners.
    """
    names = [f.name for f in schema.fields]
    text = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    raw = (spark.read.schema(text).option("header", False).option("recursiveFileLookup", True)
           .option("mode", "PERMISSIVE").csv(path))
    cells = [strip_ws(F.col(n)) for n in names]
    is_header = F.lit(True)
    for n, c in zip(names, cells):
        is_header = is_header & F.coalesce(F.lower(c) == n.lower(), F.lit(False))
    keep = ~is_header
    if title is not None:
        rest_empty = F.lit(True)
        for c in cells[1:]:
            rest_empty = rest_empty & (c.isNull() | (c == ""))
        keep = keep & ~(F.coalesce(cells[0] == title, F.lit(False)) & rest_empty)
    body = raw.where(keep)
    out = []
    for f, c in zip(schema.fields, cells):
        if isinstance(f.dataType, T.StringType):
            out.append(F.nullif(c, F.lit("")).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(c.try_cast("double")).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(F.try_to_date(c).alias(f.name))
        else:
            out.append(c.try_cast(f.dataType).alias(f.name))
    return body.select(*out)


def read_index_sheet(spark: SparkSession, path: str, date: str = "date") -> DataFrame:
    """``date``, ``index_name`` and ``close_value`` from a CSV sheet with one column per index.

    Only the date column is known beforehand.  Columns are read by their place,
    so names come back exactly, also those that differ in nothing but case.  All
    files of a sheet have the same header.  Cells without a number are no close.
    """
    cells = spark.read.options(multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    names = list(cells.csv(path).first() or [date])
    places = [f"_{i}" for i in range(len(names))]
    wide = cells.schema(T.StructType([T.StructField(p, T.StringType()) for p in places])).option("header", True).csv(path)
    at = names.index(date)
    own = {p: n for p, n in zip(places, names) if p != places[at]}
    if not own:
        return spark.createDataFrame([], "date date, index_name string, close_value double")
    numbers = wide.select(F.try_to_date(places[at]).alias("date"), *[nan_to_null(F.col(p).try_cast("double")).alias(p) for p in own])
    named = spark.createDataFrame([(p, n or "") for p, n in own.items()], "place string, index_name string")
    long = unpivot_series(numbers.where(F.col("date").isNotNull()), list(own)).withColumnRenamed("index_name", "place")
    return long.join(F.broadcast(named), "place").select("date", "index_name", "close_value")
