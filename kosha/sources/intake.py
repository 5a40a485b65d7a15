"""Typed tables from folders of CSV exports whose files differ in their headers.

Each table has a folder of files.  Known columns are found under any order, case
and surrounding white space of the header; lacking ones are empty and unknown
ones are left out.  Files with the same header are read together, so a folder of
many files is a few scans.  Cells may hold line breaks, and so a file is read by
one task.  Cells that don't fit their column's type and lines that don't fit
their header are kept with their file and text.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosha.functions.numeric import nan_to_null, strip_ws
from kosha.operators.cleaning import iso_date
from kosha.session import materialize, modified_at

#: Cells come as they are written: quotes are doubled inside quotes, and white space belongs to the text.
CSV_CELLS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


@dataclass
class Intake:
    """What a folder holds: typed tables, and what could not be read."""

    tables: dict[str, DataFrame]
    columns: DataFrame  # table_name, column_name, rows, filled, unreadable
    rejects: DataFrame  # table_name, file, column_name, text: a row for each unreadable cell
    malformed: DataFrame  # table_name, file, text: lines with too few or too many cells
    files: DataFrame  # table_name, file, bytes, rows, unreadable, malformed
    missing: list[str]


def typed_cell(text: Column, kind: T.DataType) -> tuple[Column, Column]:
    """Value of a cell and whether it is unreadable.  Empty cells and NaN are NULL; dates are written ``yyyy-MM-dd``."""
    filled = F.nullif(text, F.lit(""))
    if isinstance(kind, T.StringType):
        return filled, F.lit(False)
    if isinstance(kind, T.DateType):
        value = iso_date(filled)
    elif isinstance(kind, T.DoubleType):
        value = nan_to_null(filled.try_cast("double"))
    else:
        value = filled.try_cast(kind)
    empty = filled.isNull() | (F.lower(strip_ws(filled)) == "nan" if isinstance(kind, T.DoubleType) else F.lit(False))
    return value, value.isNull() & ~empty


def _files_by_header(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """The files of a folder with their sizes, and the files under each header line."""
    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
             .select(F.col("_metadata.file_path").alias("file"), "path", F.col("length").alias("bytes")))
    lines = (spark.read.option("pathGlobFilter", "*.csv").text(folder).where("_metadata.file_block_start = 0")
             .select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at")))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = first.join(found, "file").groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    return found.select("file", "bytes"), {g.header.removeprefix("\ufeff"): g.paths for g in groups}


def _read_group(spark: SparkSession, header: str, paths: list[str], schema: T.StructType) -> DataFrame:
    """Text cells of ``schema`` from files with one header, with ``_file`` and the text of a malformed line."""
    names = [n.strip().lower() for n in next(csv.reader([header]))]
    cells = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))] + [T.StructField("_malformed", T.StringType())])
    raw = (spark.read.schema(cells).options(header=True, multiLine=True, columnNameOfCorruptRecord="_malformed", **CSV_CELLS)
           .csv([re.sub(r"([\[{*?])", r"\\\1", p) for p in paths]))
    own = [(F.col(f"_{names.index(f.name.lower())}") if f.name.lower() in names else F.lit(None).cast("string")).alias(f.name)
           for f in schema.fields]
    return raw.select(F.col("_metadata.file_path").alias("_file"), "_malformed", *own)


def read_exports(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """All rows of one table's folder, read once and written, and its files with their sizes.

    The rows have the columns of ``schema``, ``_file``, ``_malformed`` (the line,
    if it doesn't fit its header) and ``_rejects`` (column and text of every unreadable cell).
    """
    files, headers = _files_by_header(spark, folder)
    if not headers:
        text = T.StructType([T.StructField(n, T.StringType()) for n in ("_file", "_malformed", *schema.names)])
        raw = spark.createDataFrame([], text)
    else:
        raw = reduce(DataFrame.unionByName, [_read_group(spark, h, p, schema) for h, p in headers.items()])
    cells = {f.name: typed_cell(F.col(f.name), f.dataType) for f in schema.fields}
    rejects = F.filter(F.array(*[F.when(bad, F.struct(F.lit(n).alias("column_name"), F.col(n).alias("text")))
                                 for n, (_, bad) in cells.items()]), lambda r: r.isNotNull())
    whole = F.col("_malformed").isNull()
    return materialize(raw.select("_file", "_malformed", *[F.when(whole, v).alias(n) for n, (v, _) in cells.items()],
                                  F.when(whole, rejects).otherwise(F.filter(rejects, lambda r: F.lit(False))).alias("_rejects")),
                       "exports"), files


def read_folder(spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType], strict: bool = False) -> Intake:
    """Read the tables named in ``schemas`` from ``folder/<table>/*.csv``.

    Missing tables are named and skipped.  In strict mode a missing table, an
    unreadable cell or a malformed line ends the intake with a ``ValueError``.
    """
    missing = [n for n in schemas if modified_at(spark, f"{folder}/{n}") is None]
    if strict and missing:
        raise ValueError(f"missing tables: {', '.join(missing)}")
    tables, columns, rejects, malformed, files = {}, [], [], [], []
    for name, schema in schemas.items():
        if name in missing:
            continue
        rows, sizes = read_exports(spark, f"{folder}/{name}", schema)
        table = F.lit(name).alias("table_name")
        broken, whole = F.col("_malformed").isNotNull(), F.col("_malformed").isNull()
        if strict and (bad := rows.where(broken | (F.size("_rejects") > 0)).select("_file", "_malformed", "_rejects").first()):
            raise ValueError(f"{bad[0]}: " + (f"malformed line {bad[1]!r}" if bad[1] else "unreadable {1!r} in {0}".format(*bad[2][0])))
        tables[name] = rows.where(whole).select(*schema.names)
        columns.append(rows.agg(F.count_if(whole).alias("rows"), *[
            F.struct(F.count(n).alias("filled"), F.count_if(F.array_contains("_rejects.column_name", n)).alias("unreadable")).alias(f"_{n}")
            for n in schema.names]).select(table, "rows", F.inline(F.array(*[
                F.struct(F.lit(n).alias("column_name"), f"_{n}.filled", f"_{n}.unreadable") for n in schema.names]))))
        rejects.append(rows.select(table, F.col("_file").alias("file"), F.inline("_rejects")))
        malformed.append(rows.where(broken).select(table, F.col("_file").alias("file"), F.col("_malformed").alias("text")))
        read = rows.groupBy(F.col("_file").alias("file")).agg(
            F.count_if(whole).alias("rows"), F.sum(F.size("_rejects")).alias("unreadable"), F.count_if(broken).alias("malformed"))
        files.append(sizes.join(read, "file", "left").fillna(0).select(table, "file", "bytes", "rows", "unreadable", "malformed"))
    if not tables:
        raise ValueError(f"{folder} holds none of the tables {', '.join(schemas)}")
    columns, rejects, malformed, files = (reduce(DataFrame.unionByName, x) for x in (columns, rejects, malformed, files))
    return Intake(tables, columns.select("table_name", "column_name", "rows", "filled", "unreadable"), rejects, malformed, files, missing)


def table_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``table_name``, ``file``, ``bytes`` and ``rows`` of every Parquet file of the given tables.

    Files without rows are missing; nothing but their footers is read.
    """
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(path).groupBy("_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.col("file_path").alias("file"), F.col("file_size").alias("bytes"), "rows")
        for name, path in paths.items()])
