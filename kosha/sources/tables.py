"""Declared schemas of the raw input tables and a reader for a table folder.

Each table is one Parquet file (or folder) named ``<table>.parquet`` under a
root folder.  Reading with a declared schema means a drifted file fails fast
instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, I, DT = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FUND_MASTER = _schema(
    ("amfi_code", L), ("fund_house", S), ("scheme_name", S), ("category", S), ("sub_category", S),
    ("plan", S), ("launch_date", S), ("benchmark", S), ("expense_ratio_pct", D), ("exit_load_pct", D),
    ("min_sip_amount", L), ("min_lumpsum_amount", L), ("fund_manager", S), ("risk_category", S),
    ("sebi_category_code", S))
NAV_HISTORY = _schema(("amfi_code", L), ("date", S), ("nav", D))
INVESTOR_TRANSACTIONS = _schema(
    ("investor_id", S), ("transaction_date", DT), ("amfi_code", L), ("transaction_type", S),
    ("amount_inr", L), ("state", S), ("city", S), ("city_tier", S), ("age_group", S), ("gender", S),
    ("annual_income_lakh", D), ("payment_mode", S), ("kyc_status", S))
PORTFOLIO_HOLDINGS = _schema(
    ("amfi_code", L), ("stock_symbol", S), ("stock_name", S), ("sector", S), ("weight_pct", D),
    ("market_value_cr", D), ("current_price_inr", D), ("portfolio_date", DT))
INDEX_HISTORY = _schema(("date", DT), ("index_name", S), ("close_value", D))

COMPANIES = _schema(
    ("id", S), ("company_logo", S), ("company_name", S), ("chart_link", S), ("about_company", S),
    ("website", S), ("nse_profile", S), ("bse_profile", S), ("face_value", L), ("book_value", D),
    ("roce_percentage", D), ("roe_percentage", D))
COMPANY_SECTORS = _schema(
    ("company_id", S), ("broad_sector", S), ("sub_sector", S), ("index_weight_pct", D),
    ("market_cap_category", S))
PEER_GROUPS = _schema(("peer_group_name", S), ("company_id", S), ("is_benchmark", I))
PROFIT_LOSS = _schema(
    ("company_id", S), ("year", S), *[(c, D) for c in (
        "sales", "expenses", "operating_profit", "opm_percentage", "other_income", "interest",
        "depreciation", "profit_before_tax", "tax_percentage", "net_profit", "eps", "dividend_payout")])
BALANCE_SHEET = _schema(
    ("company_id", S), ("year", S), *[(c, D) for c in (
        "equity_capital", "reserves", "borrowings", "other_liabilities", "total_liabilities",
        "fixed_assets", "cwip", "investments", "other_asset", "total_assets")])
CASH_FLOW = _schema(
    ("company_id", S), ("year", S), *[(c, D) for c in (
        "operating_activity", "investing_activity", "financing_activity", "net_cash_flow")])
VALUATIONS = _schema(
    ("company_id", S), ("year", S), *[(c, D) for c in (
        "market_cap_crore", "enterprise_value_crore", "pe_ratio", "pb_ratio", "ev_ebitda",
        "dividend_yield_pct")])

STOCK_PRICES = _schema(
    ("company_id", S), ("price_date", DT), ("open_price", D), ("high_price", D), ("low_price", D), ("close_price", D),
    ("volume", L), ("adjusted_close", D))

NAV_PAYLOADS = _schema(
    ("payload_id", L), ("amfi_code", L), ("fetched_at", T.TimestampType()), ("status", S),
    ("meta", _schema(("scheme_code", L), ("scheme_name", S), ("fund_house", S), ("scheme_type", S), ("scheme_category", S))),
    ("data", T.ArrayType(_schema(("date", S), ("nav", S)))))

FUND_TABLES = ["fund_master", "nav_history", "investor_transactions", "portfolio_holdings",
               "index_history"]
COMPANY_TABLES = ["companies", "company_sectors", "peer_groups", "profit_loss", "balance_sheet",
                  "cash_flow", "valuations"]
STATEMENT_TABLES = ["profit_loss", "balance_sheet", "cash_flow"]

SCHEMAS: dict[str, T.StructType] = {
    "fund_master": FUND_MASTER,
    "nav_history": NAV_HISTORY,
    "investor_transactions": INVESTOR_TRANSACTIONS,
    "portfolio_holdings": PORTFOLIO_HOLDINGS,
    "index_history": INDEX_HISTORY,
    "companies": COMPANIES,
    "company_sectors": COMPANY_SECTORS,
    "peer_groups": PEER_GROUPS,
    "profit_loss": PROFIT_LOSS,
    "balance_sheet": BALANCE_SHEET,
    "cash_flow": CASH_FLOW,
    "valuations": VALUATIONS,
    "stock_prices": STOCK_PRICES,
    "nav_payloads": NAV_PAYLOADS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, root).nav_history``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
