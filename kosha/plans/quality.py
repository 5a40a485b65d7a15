"""Data-quality jobs over the raw fund tables, and the fund star-schema load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kosha.operators import cleaning, profiling
from kosha.operators.market import quarter_label
from kosha.plans import funds
from kosha.plans.sql_parts import CLEAN_NAV_CTE, CLEAN_TX_CTE, FUND_DIM_CTE, rnd
from kosha.session import output_path
from kosha.sources import sinks
from kosha.sources.tables import COMPANY_TABLES, FUND_TABLES, SCHEMAS, Tables, read_table

_NUMERIC = ("long", "double", "int")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _cols(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields]


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row, column, NULL and duplicate counts per raw fund table.

    Five sample rows per table are written beside the profile
    (``profile/samples`` under the output folder).
    """
    t = Tables(spark, root)
    sinks.replace_table(_union([profiling.sample_rows(t[n], n) for n in FUND_TABLES]),
                        output_path(spark, "profile", "samples"))
    return _union([profiling.profile_table(t[n], n) for n in FUND_TABLES])


def _profile_sql(name: str) -> str:
    cols = _cols(name)
    nulls = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in cols)
    return f"""SELECT '{name}' AS dataset, count(*) AS rows, CAST({len(cols)} AS INTEGER) AS columns,
       CAST({nulls} AS BIGINT) AS null_cells,
       {rnd(f"({nulls}) * 100.0 / (count(*) * {len(cols)})", 2)} AS null_pct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_rows
FROM {name}"""


PROFILE_TABLES_SQL = "\nUNION ALL\n".join(_profile_sql(n) for n in FUND_TABLES)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics per column of every raw fund table."""
    t = Tables(spark, root)
    return profiling.describe_columns({n: t[n] for n in FUND_TABLES})


def _describe_sql(name: str) -> str:
    parts = []
    for f in SCHEMAS[name].fields:
        c = f'"{f.name}"'
        if f.dataType.typeName() in _NUMERIC or f.dataType.typeName() == "integer":
            v = f"CAST({c} AS DOUBLE)"
            parts.append(f"""SELECT '{name}' AS dataset, '{f.name}' AS column_name, count({v}) AS count,
  avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min, quantile_cont({v}, 0.25) AS p25,
  quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75, max({v}) AS max,
  CAST(NULL AS BIGINT) AS "distinct", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM {name}""")
        else:
            v = f"CAST({c} AS VARCHAR)"
            parts.append(f"""SELECT '{name}' AS dataset, '{f.name}' AS column_name,
  coalesce(sum(n), 0) AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25,
  NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS max, count(v) AS "distinct",
  arg_min(v, (-n, v)) AS top, CAST(max(n) AS BIGINT) AS freq
FROM (SELECT {v} AS v, count(*) AS n FROM {name} WHERE {c} IS NOT NULL GROUP BY 1)""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(_describe_sql(n) for n in FUND_TABLES)


def missing_value_issues(spark: SparkSession, root: str) -> DataFrame:
    """Columns with NULLs per raw fund table, graded by the share missing."""
    t = Tables(spark, root)
    return _union([profiling.missing_value_issues(t[n], n) for n in FUND_TABLES])


def _missing_sql(name: str) -> str:
    parts = []
    for c in _cols(name):
        pct = rnd(f'count(*) FILTER (WHERE "{c}" IS NULL) * 100.0 / count(*)', 2)
        parts.append(f"""SELECT '{name}' AS dataset, 'missing_values' AS "check", '{c}' AS column_name,
  count(*) FILTER (WHERE "{c}" IS NULL) AS count, {pct} AS pct,
  CASE WHEN {pct} > 20 THEN 'HIGH' WHEN {pct} > 5 THEN 'MEDIUM' ELSE 'LOW' END AS severity FROM {name}""")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_ISSUES_SQL = ("SELECT * FROM (" + "\nUNION ALL\n".join(_missing_sql(n) for n in FUND_TABLES)
                            + ") WHERE count > 0")


def duplicate_row_issues(spark: SparkSession, root: str) -> DataFrame:
    """Raw fund tables holding exact repeated rows."""
    t = Tables(spark, root)
    return _union([profiling.duplicate_row_issues(t[n], n) for n in FUND_TABLES])


def _dup_sql(name: str) -> str:
    d = f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))"
    return f"""SELECT '{name}' AS dataset, 'duplicate_rows' AS "check", 'ALL' AS column_name, {d} AS count,
  {rnd(f"{d} * 100.0 / count(*)", 2)} AS pct, 'MEDIUM' AS severity FROM {name}"""


DUPLICATE_ROW_ISSUES_SQL = ("SELECT * FROM (" + "\nUNION ALL\n".join(_dup_sql(n) for n in FUND_TABLES)
                            + ") WHERE count > 0")


def fund_master_issues(spark: SparkSession, root: str) -> DataFrame:
    """Domain checks on the raw fund master."""
    return profiling.fund_master_issues(Tables(spark, root).fund_master)


_ISO = r"regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}$') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL"


def _issue_sql(check: str, col: str, cond: str, sev: str, table: str) -> str:
    return f"""SELECT '{table}' AS dataset, '{check}' AS "check", '{col}' AS column_name,
  count(*) FILTER (WHERE {cond}) AS count, {rnd(f"count(*) FILTER (WHERE {cond}) * 100.0 / count(*)", 2)} AS pct,
  '{sev}' AS severity FROM {table}"""


FUND_MASTER_ISSUES_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join([
    _issue_sql("invalid_amfi_code", "amfi_code", "amfi_code <= 0", "HIGH", "fund_master"),
    _issue_sql("invalid_launch_date", "launch_date",
               "launch_date IS NULL OR trim(launch_date) = '' OR NOT coalesce(" + _ISO.format(c="launch_date")
               + ", false)", "HIGH", "fund_master"),
    _issue_sql("invalid_risk_category", "risk_category",
               "NOT coalesce(risk_category IN ('Low', 'Moderate', 'Moderately High', 'High', 'Very High'), false)",
               "MEDIUM", "fund_master"),
    """SELECT 'fund_master', 'unknown_category', 'category', count(DISTINCT category) FILTER (
  WHERE category NOT IN ('Equity', 'Debt', 'Hybrid', 'Solution Oriented', 'Other')), 0.0, 'INFO' FROM fund_master""",
]) + ") WHERE count > 0"


def performance_issues(spark: SparkSession, root: str) -> DataFrame:
    """Missing or unknown risk grades in the fund scorecard."""
    return profiling.performance_issues(funds.scorecard_of(spark, root))


PERFORMANCE_ISSUES_SQL = f"""
WITH card AS ({funds.FUND_SCORECARD_SQL}),
n AS (SELECT count(*) AS rows, count(*) FILTER (WHERE risk_grade IS NULL OR risk_grade NOT IN
             ('Low', 'Moderate', 'Moderately High', 'High', 'Very High')) AS bad FROM card)
SELECT 'fund_scorecard' AS dataset, 'invalid_risk_grade' AS "check", 'risk_grade' AS column_name, bad AS count,
       round(bad * 100.0 / rows, 2) AS pct, 'MEDIUM' AS severity FROM n WHERE bad > 0"""


def nav_issues(spark: SparkSession, root: str) -> DataFrame:
    """Raw NAV rows with non-positive values or unreadable dates."""
    return profiling.nav_issues(Tables(spark, root).nav_history)


NAV_ISSUES_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join([
    _issue_sql("non_positive_nav", "nav", "nav <= 0", "HIGH", "nav_history"),
    _issue_sql("invalid_date", "date", "date IS NOT NULL AND trim(date) <> '' AND NOT coalesce("
               + _ISO.format(c="date") + ", false)", "HIGH", "nav_history"),
]) + ") WHERE count > 0"


def transaction_issues(spark: SparkSession, root: str) -> DataFrame:
    """Raw transactions with negative amounts or unrecognised KYC states."""
    return profiling.transaction_issues(Tables(spark, root).investor_transactions)


TRANSACTION_ISSUES_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join([
    _issue_sql("negative_amount", "amount_inr", "amount_inr < 0", "HIGH", "investor_transactions"),
    _issue_sql("invalid_kyc", "kyc_status",
               "NOT coalesce(kyc_status IN ('Verified', 'Pending', 'Rejected'), false)", "MEDIUM",
               "investor_transactions"),
]) + ") WHERE count > 0"


def dimension_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values and row counts of six fund master dimensions."""
    return profiling.dimension_summary(Tables(spark, root).fund_master)


DIMENSION_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, {d} AS value, count(*) AS rows FROM fund_master GROUP BY {d}"
    for d in profiling.DIMENSIONS)


def ingest_checklist(spark: SparkSession, root: str) -> DataFrame:
    """Five pass/fail checks over the raw fund tables."""
    t = Tables(spark, root)
    return profiling.ingest_checklist(t.fund_master, t.nav_history, t.investor_transactions)


INGEST_CHECKLIST_SQL = r"""
WITH d AS (
  SELECT 'all_funds_have_nav' AS "check",
         (SELECT count(*) FROM (SELECT DISTINCT amfi_code FROM fund_master
                                WHERE amfi_code NOT IN (SELECT amfi_code FROM nav_history))) AS detail
  UNION ALL SELECT 'nav_positive', (SELECT count(*) FROM nav_history WHERE nav <= 0)
  UNION ALL SELECT 'amounts_positive', (SELECT count(*) FROM investor_transactions WHERE amount_inr <= 0)
  UNION ALL SELECT 'metric_columns_present', 0
  UNION ALL SELECT 'codes_unique', (SELECT count(*) FROM (SELECT amfi_code FROM fund_master GROUP BY 1
                                                          HAVING count(*) > 1)))
SELECT "check", detail = 0 AS passed, CAST(detail AS BIGINT) AS detail FROM d"""


def all_issues(t: Tables) -> DataFrame:
    parts = [profiling.missing_value_issues(t[n], n) for n in FUND_TABLES]
    parts += [profiling.duplicate_row_issues(t[n], n) for n in FUND_TABLES]
    parts += [profiling.fund_master_issues(t.fund_master), profiling.nav_issues(t.nav_history),
              profiling.transaction_issues(t.investor_transactions)]
    return _union(parts)


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row totals of the fund table profiles and issue list."""
    t = Tables(spark, root)
    profiles = _union([profiling.profile_table(t[n], n) for n in FUND_TABLES])
    return profiling.quality_summary(profiles, all_issues(t))


QUALITY_SUMMARY_SQL = f"""
WITH p AS ({PROFILE_TABLES_SQL}),
i AS ({MISSING_VALUE_ISSUES_SQL} UNION ALL {DUPLICATE_ROW_ISSUES_SQL} UNION ALL {FUND_MASTER_ISSUES_SQL}
      UNION ALL {NAV_ISSUES_SQL} UNION ALL {TRANSACTION_ISSUES_SQL})
SELECT CAST(count(*) AS INTEGER) AS datasets, CAST(sum(rows) AS BIGINT) AS total_rows,
       CAST(sum(columns) AS BIGINT) AS total_columns, CAST(sum(null_cells) AS BIGINT) AS total_nulls,
       CAST(sum(duplicate_rows) AS BIGINT) AS total_duplicates, (SELECT count(*) FROM i) AS total_issues FROM p"""


ALL_TABLES = FUND_TABLES + COMPANY_TABLES


def null_only_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns without a single value, per input table."""
    return _union([profiling.null_only_columns(read_table(spark, root, n), n) for n in ALL_TABLES])


NULL_ONLY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dataset, '{c}' AS column_name FROM {n} HAVING count(\"{c}\") = 0"
    for n in ALL_TABLES for c in _cols(n))


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Fund code coverage of the master by each fact table."""
    t = Tables(spark, root)
    return _union([profiling.key_coverage(t.fund_master, t[n], "amfi_code", n)
                   for n in ("nav_history", "investor_transactions", "portfolio_holdings")])


KEY_COVERAGE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{n}' AS fact_table,
  count(*) FILTER (WHERE m.k IS NOT NULL AND f.k IS NOT NULL) AS matched,
  count(*) FILTER (WHERE f.k IS NULL) AS missing, count(*) FILTER (WHERE m.k IS NULL) AS extra,
  coalesce(count(*) FILTER (WHERE m.k IS NOT NULL AND f.k IS NOT NULL) * 100.0
           / nullif(count(*) FILTER (WHERE m.k IS NOT NULL), 0), 0.0) AS coverage_pct
FROM (SELECT DISTINCT amfi_code AS k FROM fund_master WHERE amfi_code IS NOT NULL) m
FULL OUTER JOIN (SELECT DISTINCT amfi_code AS k FROM {n} WHERE amfi_code IS NOT NULL) f ON m.k = f.k"""
                                        for n in ("nav_history", "investor_transactions", "portfolio_holdings"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw row count of every input table."""
    return profiling.table_row_counts({n: read_table(spark, root, n) for n in ALL_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}"
                                            for n in ALL_TABLES)

STAR_TABLES = {"dim_fund": "fund_master", "fact_nav": "nav_history",
               "fact_transactions": "investor_transactions", "fact_holdings": "portfolio_holdings",
               "fact_index": "index_history"}


def star_schema(t: Tables) -> dict[str, DataFrame]:
    """The cleaned fund star schema as DataFrames, each with a quarter label."""
    dim = cleaning.fund_dimension(t.fund_master)
    dim = dim.withColumn("launch_quarter", quarter_label(cleaning.iso_date("launch_date")))
    nav = cleaning.clean_nav(t.nav_history).withColumn("quarter", quarter_label("nav_date"))
    tx = cleaning.clean_transactions(t.investor_transactions).withColumn(
        "quarter", quarter_label("transaction_date"))
    holdings = t.portfolio_holdings.distinct().withColumn("quarter", quarter_label("portfolio_date"))
    index = cleaning.clean_index(t.index_history).withColumn("quarter", quarter_label("date"))
    return {"dim_fund": dim, "fact_nav": nav, "fact_transactions": tx, "fact_holdings": holdings,
            "fact_index": index}


def fund_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Read, clean and write the fund star schema; report rows read and written per table.

    Tables are written as Parquet under ``fund_star/<table>`` in the output
    folder, replacing earlier runs.  The five writes are independent and run
    as concurrent jobs; written rows are counted while writing (an observed
    metric of the write itself), and the raw counts come from one job over
    the Parquet footers.
    """
    t = Tables(spark, root)
    written = sinks.replace_tables_counted(
        {name: (df, output_path(spark, "fund_star", name)) for name, df in star_schema(t).items()})
    read = profiling.table_row_counts({name: t[src] for name, src in STAR_TABLES.items()})
    counts = spark.createDataFrame(sorted(written.items()), "table_name string, rows_written long")
    return read.withColumnRenamed("rows", "rows_read").join(counts, "table_name")


FUND_STAR_LOAD_SQL = "WITH" + CLEAN_NAV_CTE + "," + CLEAN_TX_CTE + "," + FUND_DIM_CTE + r"""
SELECT 'dim_fund' AS table_name, (SELECT count(*) FROM fund_master) AS rows_read,
       (SELECT count(*) FROM fund_dim) AS rows_written
UNION ALL SELECT 'fact_nav', (SELECT count(*) FROM nav_history), (SELECT count(*) FROM clean_nav)
UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM investor_transactions), (SELECT count(*) FROM clean_tx)
UNION ALL SELECT 'fact_holdings', (SELECT count(*) FROM portfolio_holdings),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM portfolio_holdings))
UNION ALL SELECT 'fact_index', (SELECT count(*) FROM index_history),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM index_history WHERE close_value IS NOT NULL))"""
