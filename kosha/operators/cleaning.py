"""Cleaning of the raw fund tables.

Each cleaner is row-wise plus at most one shuffle: deduplication hashes whole
rows (so a hot fund or investor spreads evenly), and the NAV forward fill
partitions by fund, whose series length is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.numeric import nan_to_null, strip_ws

# Canonical spellings of transaction types, keyed by their lower-case form.
TRANSACTION_TYPES = {"sip": "SIP", "lumpsum": "Lumpsum", "redemption": "Redemption"}
# Risk grades, master categories and KYC states accepted as valid.
RISK_GRADES = ["Low", "Moderate", "Moderately High", "High", "Very High"]
MASTER_CATEGORIES = ["Equity", "Debt", "Hybrid", "Solution Oriented", "Other"]
KYC_STATES = ["Verified", "Pending", "Rejected"]

# Rows that one task compares to find repeats; larger tables are spread over more tasks.
ROWS_PER_TASK = 500_000

ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"


def iso_date(col: Column | str) -> Column:
    """Parse text written exactly ``yyyy-MM-dd``; anything else is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def greatest_row_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is greatest comparing ``order_cols`` in order (NULL lowest).

    An aggregate of ``max(struct(...))`` instead of a window: it combines map-side,
    so a key holding a large share of the rows never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}") for c in others])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return agg.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in others]).select(*df.columns)


def forward_fill(df: DataFrame, key: str, order: str, col: str) -> DataFrame:
    """Carry the last non-null value of ``col`` into later NULL cells of the same key.

    NULL cells sort before filled cells of the same ``order`` value, so a NULL
    only ever takes a value from a strictly earlier position.  No rows are added.
    """
    w = (Window.partitionBy(key).orderBy(F.col(order), F.col(col).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(col, F.last(col, ignorenulls=True).over(w))


def clean_nav(nav: DataFrame) -> DataFrame:
    """Clean NAV series: ``(amfi_code, nav_date, nav)``, one row per fund and date.

    Dates must be written ``yyyy-MM-dd``; the rest are dropped.  A NULL NAV takes
    the fund's last earlier non-null NAV, then only positive NAVs remain, and a
    fund-date left with two rows keeps the higher NAV.  Rows are first reduced to
    the highest NAV and one missing NAV per fund and date, so a fund that was sent
    many times takes no more room in the fill window than its calendar.  Both steps
    are spread by the number of raw rows, which are counted first: neither a large
    file nor many funds make a task hold more.
    """
    parsed = (nav.select("amfi_code", iso_date("date").alias("nav_date"), nan_to_null("nav").alias("nav"))
              .where(F.col("nav_date").isNotNull()))
    total = nav.count()
    daily = (spread(parsed, ["amfi_code", "nav_date"], total)
             .groupBy("amfi_code", "nav_date", F.col("nav").isNull().alias("_gap")).agg(F.max("nav").alias("nav")))
    filled = forward_fill(spread(daily, ["amfi_code"], total), "amfi_code", "nav_date", "nav").where(F.col("nav") > 0)
    return filled.groupBy("amfi_code", "nav_date").agg(F.max("nav").alias("nav"))


def canonical_type(col: Column | str) -> Column:
    """Trimmed, case-insensitive transaction type -> SIP / Lumpsum / Redemption, else NULL."""
    lookup = F.create_map(*[x for k, v in TRANSACTION_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, F.lower(strip_ws(col)))


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Raw transactions of a known type, with a positive amount and a date; repeats are still in it."""
    return tx.where(canonical_type("transaction_type").isNotNull()
                    & (F.col("amount_inr") > 0) & F.col("transaction_date").isNotNull())


def as_one_text(columns: Sequence[str]) -> Column:
    """Text columns as one text, equal exactly where all of them are: each value follows its length, ``-`` is NULL."""
    return F.concat(F.lit(""), *[F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns])


def spread(rows: DataFrame, by: Sequence[str], total: int, joined: bool = False) -> DataFrame:
    """Bring rows that are equal in ``by``, or in all columns, together: one task per ``ROWS_PER_TASK`` of ``total`` rows.

    A table of fewer such tasks than there are cores is left to Spark, which
    uses them all.  For rows that are ``joined`` later by the same columns the
    session's number of shuffle partitions is the least, because the other
    tables have it too.
    """
    tasks = -(-total // ROWS_PER_TASK)
    spark = rows.sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = usual if joined else min(usual, spark.sparkContext.defaultParallelism)
    keys = by or rows.columns
    return rows.repartition(tasks, *keys) if tasks > least else rows.repartition(*keys)


def clean_transactions(tx: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Clean transactions: known types only (canonical spelling), positive amounts, dated rows.

    Exact repeats of the raw rows count once; two raw spellings of a type stay
    two rows.  Few rows are repeats, so they are spread over the tasks before
    they are compared: a task that reads a large file doesn't have to remember
    all of its rows.  The raw rows are counted first, for the number of tasks;
    a stream keeps its own.  Rows that are equal in the columns ``by`` stay in one
    task; grouping by these and others then needs no further shuffle.  With
    ``columns`` only these are returned, and the other texts, which are merely
    compared, travel as one.
    """
    rows = valid_transactions(tx)
    if columns is not None:
        packed = [f.name for f in tx.schema if f.name not in {*columns, "transaction_type"} and f.dataType.typeName() == "string"]
        rows = rows.withColumn("_others", as_one_text(packed)).drop(*packed)
    total = 0 if tx.isStreaming else tx.count()
    clean = spread(rows, by, total, joined=bool(by)).distinct().withColumn("transaction_type", canonical_type("transaction_type"))
    return clean if columns is None else clean.select(*columns)


def clean_index(index: DataFrame) -> DataFrame:
    """Index closes with NULL closes and exact repeats dropped."""
    return index.where(F.col("close_value").isNotNull()).distinct()


def fund_dimension(funds: DataFrame) -> DataFrame:
    """One listing per fund code: the one with the lowest expense ratio.

    Ties fall to the smaller scheme name and then the other columns, so the
    result does not depend on file order.
    """
    order = [F.col("expense_ratio_pct").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in funds.columns if c not in ("amfi_code", "expense_ratio_pct")]
    w = Window.partitionBy("amfi_code").orderBy(*order)
    return (funds.where(F.col("amfi_code").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def listings(funds: DataFrame, houses=None, categories=None, risks=None) -> DataFrame:
    """Fund listings whose house, category and risk grade are in the given lists; an absent list restricts nothing."""
    for column, chosen in (("fund_house", houses), ("category", categories), ("risk_category", risks)):
        if chosen is not None:
            funds = funds.where(F.col(column).isin(list(chosen)))
    return funds


def slice_facts(fact: DataFrame, funds: DataFrame | None = None, *, codes=None, houses=None,
                categories=None, risks=None, date_col: str | None = None, start=None, end=None,
                types=None) -> DataFrame:
    """Dashboard slicers: inclusion lists and an inclusive date range, all ANDed.

    House, category and risk grade lists are resolved through the fund dimension
    with a semi join, so the fact table is never widened.
    """
    out = fact
    if codes is not None:
        out = out.where(F.col("amfi_code").isin(list(codes)))
    if (houses, categories, risks) != (None, None, None):
        dim = listings(fund_dimension(funds), houses, categories, risks)
        out = out.join(dim.select("amfi_code"), "amfi_code", "left_semi")
    if date_col is not None and start is not None:
        out = out.where(F.col(date_col) >= F.lit(start).cast("date"))
    if date_col is not None and end is not None:
        out = out.where(F.col(date_col) <= F.lit(end).cast("date"))
    if types is not None:
        out = out.where(F.col("transaction_type").isin(list(types)))
    return out


def low_cost_funds(funds: DataFrame, limit: float = 1.0) -> DataFrame:
    """Raw listings with an expense ratio below ``limit``."""
    return funds.where(F.col("expense_ratio_pct") < limit).select(
        "amfi_code", "scheme_name", "expense_ratio_pct")


def expense_anomalies(funds: DataFrame, low: float = 0.1, high: float = 2.5) -> DataFrame:
    """Raw listings whose expense ratio lies outside [low, high]."""
    e = F.col("expense_ratio_pct")
    return funds.where((e < low) | (e > high)).select("amfi_code", "scheme_name", "expense_ratio_pct")
