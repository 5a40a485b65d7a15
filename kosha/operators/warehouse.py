"""Company warehouse load: standardise keys, keep one row per key, drop orphans.

Tables arrive with raw ticker spellings and fiscal labels.  The load turns
them into the standard ticker and period, drops rows whose key cannot be
read, keeps the greatest row among repeats of a key (column by column in
schema order, NULL lowest, so the pick never depends on file order), and
drops child rows whose company is not in the master.  Repeats are resolved
with a ``max(struct)`` aggregate that combines map-side, so a key repeated
many times never gathers in one task; orphans are removed with a semi join
against the distinct master tickers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.functions.keys import fiscal_month, fiscal_year, standard_ticker, with_standard_period
from kosha.operators.cleaning import greatest_row_per_key
from kosha.operators.investors import attach_scalars

# Key column of the master and of each child table; period-keyed tables also carry ``year``.
ID_COLUMN = {"companies": "id", "company_sectors": "company_id", "peer_groups": "company_id",
             "profit_loss": "company_id", "balance_sheet": "company_id", "cash_flow": "company_id",
             "valuations": "company_id"}
PERIOD_TABLES = ("profit_loss", "balance_sheet", "cash_flow", "valuations")
STATEMENTS = ("profit_loss", "balance_sheet", "cash_flow")
CHILD_TABLES = ("company_sectors", "peer_groups", "profit_loss", "balance_sheet", "cash_flow", "valuations")


def key_columns(name: str) -> list[str]:
    id_col = ID_COLUMN[name]
    if name in PERIOD_TABLES:
        return [id_col, "year"]
    if name == "peer_groups":
        return ["peer_group_name", id_col]
    return [id_col]


def standardize(df: DataFrame, name: str) -> DataFrame:
    """Add ``_raw_id`` (and ``_raw_year``) and rewrite the keys to standard form.

    Period tables also get ``_rejected`` (a label that could not be read).
    """
    id_col = ID_COLUMN[name]
    out = df.withColumn("_raw_id", F.col(id_col)).withColumn(id_col, standard_ticker(id_col))
    if name in PERIOD_TABLES:
        out = with_standard_period(out.withColumnRenamed("year", "_raw_year"), "_raw_year", "year", "_rejected")
        out = out.select(*df.columns, "_raw_id", "_raw_year", "_rejected")
    return out


def bad_key(name: str):
    cols = key_columns(name)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def dedup(std: DataFrame, name: str, raw_columns: list[str]) -> DataFrame:
    """One row per key: the greatest row comparing the raw columns in schema order."""
    keys = key_columns(name)
    order = [("_raw_id" if c == ID_COLUMN[name] else "_raw_year" if c == "year" else c) for c in raw_columns]
    return greatest_row_per_key(std.where(~bad_key(name)), keys, order)


def with_fiscal_columns(df: DataFrame) -> DataFrame:
    """Integer fiscal year and closing month of the standard period (NULL for TTM)."""
    return df.withColumn("fy", fiscal_year("year")).withColumn("fy_month", fiscal_month("year"))


@dataclass
class CompanyLoad:
    """The standardised inputs and loaded tables of one company load."""

    standardized: dict[str, DataFrame]
    deduped: dict[str, DataFrame]
    loaded: dict[str, DataFrame]
    raw: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.loaded[name]

    def audit(self) -> DataFrame:
        """Rows read, loaded and rejected per table, rejects split by reason.

        Reasons are attributed in order: unreadable key, repeat of a kept key,
        company missing from the master.
        """
        parts = []
        for name in ID_COLUMN:
            read = self.standardized[name].agg(F.count(F.lit(1)).alias("rows_read"),
                                               F.count_if(bad_key(name)).alias("bad_key"))
            kept = self.deduped[name].agg(F.count(F.lit(1)).alias("_kept"))
            loaded = self.loaded[name].agg(F.count(F.lit(1)).alias("rows_loaded"))
            row = attach_scalars(attach_scalars(read, kept), loaded)
            parts.append(row.select(
                F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "bad_key",
                (F.col("rows_read") - F.col("bad_key") - F.col("_kept")).alias("duplicate"),
                (F.col("_kept") - F.col("rows_loaded")).alias("orphan")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def load_companies(raw: Mapping[str, DataFrame]) -> CompanyLoad:
    """Standardise, deduplicate and drop orphans in the seven company tables.

    Statement tables get integer ``fy`` and ``fy_month`` columns.
    """
    standardized = {n: standardize(raw[n], n) for n in ID_COLUMN}
    deduped = {n: dedup(standardized[n], n, raw[n].columns).select(*raw[n].columns) for n in ID_COLUMN}
    master = deduped["companies"]
    tickers = master.select(F.col("id").alias("company_id"))
    loaded = {"companies": master}
    for n in CHILD_TABLES:
        kept = deduped[n].join(tickers, "company_id", "left_semi")
        loaded[n] = with_fiscal_columns(kept) if n in STATEMENTS else kept
    return CompanyLoad(standardized, deduped, loaded, dict(raw))


def foreign_key_violations(children: Mapping[str, DataFrame], companies: DataFrame,
                           standardize_ids: bool = True) -> DataFrame:
    """Per child table: rows whose non-null ticker is not a master ticker, and distinct such tickers."""
    master = companies.select(
        (standard_ticker("id") if standardize_ids else F.col("id")).alias("company_id")).distinct()
    parts = []
    for name, df in children.items():
        ids = df.select((standard_ticker("company_id") if standardize_ids else F.col("company_id"))
                        .alias("company_id")).where(F.col("company_id").isNotNull())
        orphans = ids.join(master, "company_id", "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                                 F.count_distinct("company_id").alias("orphan_companies"))
                     .select(F.lit(name).alias("table_name"), "orphan_rows", "orphan_companies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
