"""Profiling and data-quality checks of raw tables.

Each check is one aggregate pass over its table (map-side combined), with
results reshaped into long issue rows ``(dataset, check, column_name, count,
pct, severity)``.  Only checks that found something produce a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosha.functions.numeric import half_away
from kosha.operators.cleaning import KYC_STATES, MASTER_CATEGORIES, RISK_GRADES, iso_date
from kosha.operators.investors import attach_scalars
from kosha.operators.quantiles import exact_percentiles

ISSUE_COLUMNS = ["dataset", "check", "column_name", "count", "pct", "severity"]
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, NUMERIC_TYPES)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _pct(count: Column, rows: Column) -> Column:
    return half_away(F.try_divide(count * 100.0, rows), 2)


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Rows, columns, NULL cells, their share of all cells and surplus duplicate rows."""
    cols = df.columns
    nulls = sum((F.count_if(_q(c).isNull()) for c in cols), F.lit(0))
    base = df.agg(F.count(F.lit(1)).alias("rows"), nulls.cast("long").alias("null_cells"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    out = attach_scalars(base, distinct)
    return out.select(
        F.lit(name).alias("dataset"), "rows", F.lit(len(cols)).cast("int").alias("columns"), "null_cells",
        _pct(F.col("null_cells"), F.col("rows") * len(cols)).alias("null_pct"),
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"))


def sample_rows(df: DataFrame, name: str, n: int = 5) -> DataFrame:
    """``n`` rows of a table as JSON text, kept beside its profile."""
    return df.limit(n).select(F.lit(name).alias("dataset"), F.to_json(F.struct(*[_q(c) for c in df.columns]))
                              .alias("row"))


def describe_columns(tables: Mapping[str, DataFrame], approx: bool = False) -> DataFrame:
    """Per column of every table: numeric count, mean, sd, min, quartiles and max; or text count,
    distinct values, top value (ties: smallest) and its frequency.

    Moments come from one aggregate per table and the quartiles of all columns
    from one call of the distributed exact percentiles (``approx=True`` uses a
    sketch instead).  Text and date columns are unpivoted to ``(column, value)``
    and counted with one grouped aggregate, so a column with many distinct
    values is spread over the cluster.
    """
    stats = reduce(DataFrame.unionByName, [part for name, df in tables.items() for part in _column_stats(df, name)])
    key = ["dataset", "column_name"]
    nothing = F.struct(F.lit("").alias("column_name"), F.lit(None).cast("double").alias("value"))
    values = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("dataset"), F.inline(F.array(nothing, *[
        F.struct(F.lit(f.name).alias("column_name"), _q(f.name).cast("double").alias("value"))
        for f in df.schema.fields if is_numeric(f)]))) for name, df in tables.items()]).where(F.col("value").isNotNull())
    if approx:
        quartiles = values.groupBy(*key).agg(F.percentile_approx("value", [0.25, 0.5, 0.75], 100000).alias("_q")).select(
            *key, *[F.col("_q")[i].alias(f"_p{i}") for i in range(3)])
    else:
        quartiles = exact_percentiles(values, key, "value", [0.25, 0.5, 0.75], prefix="_p")
    return stats.join(quartiles, key, "left").select(
        *key, "count", "mean", "std", "min", F.col("_p0").alias("p25"), F.col("_p1").alias("p50"), F.col("_p2").alias("p75"),
        "max", "distinct", "top", "freq")


def _column_stats(df: DataFrame, name: str) -> list[DataFrame]:
    """Everything but the quartiles, for the numeric and for the other columns of one table."""
    numeric = [f.name for f in df.schema.fields if is_numeric(f)]
    text = [f.name for f in df.schema.fields if not is_numeric(f)]
    parts = []
    if numeric:
        none = [F.lit(None).cast("long").alias("distinct"), F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("long").alias("freq")]
        one = df.agg(*[
            F.struct(F.lit(name).alias("dataset"), F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                     F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"), *none).alias(f"_n{i}")
            for i, (c, v) in enumerate((c, _q(c).cast("double")) for c in numeric)])
        parts.append(one.select(F.inline(F.array(*one.columns))))
    if text:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in text])))
        counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("_n"))
        per = counts.groupBy("column_name").agg(
            F.sum("_n").alias("count"), F.count(F.lit(1)).alias("distinct"),
            F.min(F.struct((-F.col("_n")).alias("minus"), F.col("value"))).alias("_top"))
        names = df.sparkSession.createDataFrame([(c,) for c in text], "column_name string")
        parts.append(names.join(per, "column_name", "left").select(
            F.lit(name).alias("dataset"), "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "max")],
            F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
            F.col("_top.value").alias("top"), (-F.col("_top.minus")).cast("long").alias("freq")))
    return parts


def _issue(dataset: str, check: str, column: str, count: Column, rows: Column, severity: str,
           pct: Column | None = None) -> Column:
    return F.struct(F.lit(dataset).alias("dataset"), F.lit(check).alias("check"),
                    F.lit(column).alias("column_name"), count.cast("long").alias("count"),
                    (pct if pct is not None else _pct(count, rows)).alias("pct"),
                    F.lit(severity).alias("severity"))


def _issues(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    out = df.select(F.inline(F.array(*structs)))
    return out.where(F.col("count") > 0)


def missing_value_issues(df: DataFrame, name: str) -> DataFrame:
    """One issue per column with NULLs: HIGH above 20%, MEDIUM above 5%, else LOW (on the 2 dp share)."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_q(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    structs = []
    for i, c in enumerate(cols):
        pct = _pct(F.col(f"_m{i}"), F.col("_rows"))
        sev = F.when(pct > 20, "HIGH").when(pct > 5, "MEDIUM").otherwise("LOW")
        structs.append(F.struct(F.lit(name).alias("dataset"), F.lit("missing_values").alias("check"),
                                F.lit(c).alias("column_name"), F.col(f"_m{i}").cast("long").alias("count"),
                                pct.alias("pct"), sev.alias("severity")))
    return _issues(one, structs)


def duplicate_row_issues(df: DataFrame, name: str) -> DataFrame:
    """Surplus exact copies of rows, as one MEDIUM issue on column ``ALL``."""
    p = profile_table(df, name)
    return _issues(p, [_issue(name, "duplicate_rows", "ALL", F.col("duplicate_rows"), F.col("rows"), "MEDIUM")])


def fund_master_issues(funds: DataFrame, name: str = "fund_master") -> DataFrame:
    """Codes that are not positive, unreadable launch dates, unknown risk grades, unknown categories."""
    bad_date = F.col("launch_date").isNull() | (F.trim(F.col("launch_date")) == "") | iso_date("launch_date").isNull()
    bad_risk = ~F.coalesce(F.col("risk_category").isin(RISK_GRADES), F.lit(False))
    one = funds.agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("amfi_code") <= 0).alias("_code"),
        F.count_if(bad_date).alias("_date"), F.count_if(bad_risk).alias("_risk"),
        F.count_distinct(F.when(~F.col("category").isin(MASTER_CATEGORIES), F.col("category"))).alias("_cat"))
    r = F.col("_rows")
    return _issues(one, [
        _issue(name, "invalid_amfi_code", "amfi_code", F.col("_code"), r, "HIGH"),
        _issue(name, "invalid_launch_date", "launch_date", F.col("_date"), r, "HIGH"),
        _issue(name, "invalid_risk_category", "risk_category", F.col("_risk"), r, "MEDIUM"),
        _issue(name, "unknown_category", "category", F.col("_cat"), r, "INFO", pct=F.lit(0.0)),
    ])


def performance_issues(scorecard: DataFrame, name: str = "fund_scorecard") -> DataFrame:
    """Scorecard rows whose risk grade is missing or isn't exactly one of the five grades."""
    bad = ~F.coalesce(F.col("risk_grade").isin(RISK_GRADES), F.lit(False))
    one = scorecard.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(bad).alias("_risk"))
    return _issues(one, [_issue(name, "invalid_risk_grade", "risk_grade", F.col("_risk"), F.col("_rows"), "MEDIUM")])


def nav_issues(nav: DataFrame, name: str = "nav_history") -> DataFrame:
    """Non-positive NAVs and non-blank dates that are not ``yyyy-MM-dd``."""
    d = F.col("date")
    bad_date = d.isNotNull() & (F.trim(d) != "") & iso_date(d).isNull()
    one = nav.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("nav") <= 0).alias("_nav"),
                  F.count_if(bad_date).alias("_date"))
    r = F.col("_rows")
    return _issues(one, [_issue(name, "non_positive_nav", "nav", F.col("_nav"), r, "HIGH"),
                         _issue(name, "invalid_date", "date", F.col("_date"), r, "HIGH")])


def transaction_issues(tx: DataFrame, name: str = "investor_transactions") -> DataFrame:
    """Negative amounts and KYC states outside Verified, Pending and Rejected."""
    bad_kyc = ~F.coalesce(F.col("kyc_status").isin(KYC_STATES), F.lit(False))
    one = tx.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("amount_inr") < 0).alias("_neg"),
                 F.count_if(bad_kyc).alias("_kyc"))
    r = F.col("_rows")
    return _issues(one, [_issue(name, "negative_amount", "amount_inr", F.col("_neg"), r, "HIGH"),
                         _issue(name, "invalid_kyc", "kyc_status", F.col("_kyc"), r, "MEDIUM")])


DIMENSIONS = ["fund_house", "category", "sub_category", "plan", "risk_category", "benchmark"]


def dimension_summary(funds: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Distinct values and their row counts per fund master dimension (NULL is a value)."""
    long = funds.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])))
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))


def ingest_checklist(funds: DataFrame, nav: DataFrame, tx: DataFrame) -> DataFrame:
    """Five pass/fail checks before loading, each with the number of offending rows or codes."""
    codes = funds.select("amfi_code").distinct()
    missing = codes.join(nav.select("amfi_code").distinct(), "amfi_code", "left_anti").agg(
        F.count(F.lit(1)).alias("d"))
    nav_bad = nav.agg(F.count_if(F.col("nav") <= 0).alias("d"))
    amt_bad = tx.agg(F.count_if(F.col("amount_inr") <= 0).alias("d"))
    dup = funds.groupBy("amfi_code").count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("d"))
    present = int(not all(c in funds.columns for c in ("expense_ratio_pct", "risk_category")))
    cols = funds.sparkSession.createDataFrame([(present,)], "d long")

    def row(name, df):
        return df.select(F.lit(name).alias("check"), (F.col("d") == 0).alias("passed"),
                         F.col("d").cast("long").alias("detail"))
    return (row("all_funds_have_nav", missing).unionByName(row("nav_positive", nav_bad))
            .unionByName(row("amounts_positive", amt_bad)).unionByName(row("metric_columns_present", cols))
            .unionByName(row("codes_unique", dup)))


def null_only_columns(df: DataFrame, name: str) -> DataFrame:
    """Columns whose every value is NULL (all columns of an empty table)."""
    cols = df.columns
    one = df.agg(*[F.count(_q(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    long = one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("_n")) for i, c in enumerate(cols)])))
    return long.where(F.col("_n") == 0).select(F.lit(name).alias("dataset"), "column_name")


def key_coverage(master: DataFrame, fact: DataFrame, key: str, name: str) -> DataFrame:
    """Matched, missing and extra distinct keys; coverage = matched / master keys * 100 (0 if empty)."""
    m = master.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_m", F.lit(1))
    f = fact.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_f", F.lit(1))
    both = m.join(f, "_k", "full_outer")
    out = both.agg(F.count_if(F.col("_m").isNotNull() & F.col("_f").isNotNull()).alias("matched"),
                   F.count_if(F.col("_f").isNull()).alias("missing"),
                   F.count_if(F.col("_m").isNull()).alias("extra"),
                   F.count_if(F.col("_m").isNotNull()).alias("_masters"))
    return out.select(F.lit(name).alias("fact_table"), "matched", "missing", "extra",
                      F.coalesce(F.try_divide(F.col("matched") * 100.0, F.col("_masters")), F.lit(0.0))
                      .alias("coverage_pct"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table (UNION ALL of counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_summary(profiles: DataFrame, issues: DataFrame) -> DataFrame:
    """One-row totals of the profiles and the number of issues."""
    p = profiles.agg(F.count(F.lit(1)).cast("int").alias("datasets"),
                     F.sum("rows").cast("long").alias("total_rows"),
                     F.sum("columns").cast("long").alias("total_columns"),
                     F.sum("null_cells").cast("long").alias("total_nulls"),
                     F.sum("duplicate_rows").cast("long").alias("total_duplicates"))
    i = issues.agg(F.count(F.lit(1)).alias("total_issues"))
    return attach_scalars(p, i)

