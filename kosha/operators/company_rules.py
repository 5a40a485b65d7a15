"""Row-level data-quality rules of the company tables.

Each table is scanned once: every rule is a ``when(condition, issue struct)``
and the non-null issues of a row are exploded with ``inline``.  Rules on
repeated keys count rows per key with an aggregate and join the counts back,
rather than a window over the key, so a heavily repeated key is not
buffered whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.functions.numeric import strip_ws

ISSUE_FIELDS = ["table_name", "rule_id", "severity", "company_id", "year", "column_name", "value", "message"]

# Website rule: http(s) or ftp(s), ://, a dotted host name or an IPv4 address, optional port and path.
URL_RE = (r"(?i)^(https?|ftps?)://(([a-z0-9-]+\.)+[a-z0-9-]+|\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})"
          r"(:\d+)?(/.*)?$")
TICKER_RE = r"^[A-Z0-9&-]+$"


def issue(table: str, rule: str, severity: str, column: str, value: Column, message: str,
          year: Column | None = None) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule_id"),
                    F.lit(severity).alias("severity"), F.col("company_id").alias("company_id"),
                    (year if year is not None else F.col("year")).cast("string").alias("year"),
                    F.lit(column).alias("column_name"), value.cast("string").alias("value"),
                    F.lit(message).alias("message"))


def emit(df: DataFrame, rules: Sequence[tuple[Column, Column]]) -> DataFrame:
    """One output row per (row, rule) whose condition holds; a NULL condition never fires."""
    arr = F.array(*[F.when(cond, st) for cond, st in rules])
    return df.select(F.inline(F.array_compact(arr))).select(*ISSUE_FIELDS)


def _with_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Attach the number of rows sharing each non-null key (NULL for rows with a NULL key part)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, list(keys), "left")


def key_rules(std: dict[str, DataFrame]) -> DataFrame:
    """DQ-01, DQ-02, DQ-03 and DQ-14 on standardised rows, before any deduplication."""
    comp = std["companies"].withColumn("company_id", F.col("id"))
    comp = _with_count(comp, ["company_id"], "_n")
    comp_rules = [
        (F.col("_n") > 1, issue("companies", "DQ-01", "CRITICAL", "id", F.col("_raw_id"),
                                "company id occurs on more than one row", F.lit(None))),
        (F.col("company_id").isNull(), issue("companies", "DQ-14", "CRITICAL", "id", F.col("_raw_id"),
                                             "company id is missing", F.lit(None))),
        (F.col("company_name").isNull() | (strip_ws("company_name") == ""),
         issue("companies", "DQ-14", "CRITICAL", "company_name", F.col("company_name"),
               "company name is missing", F.lit(None))),
    ]
    parts = [emit(comp, comp_rules)]
    tickers = std["companies"].select(F.col("id").alias("company_id")).where(
        F.col("company_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    for name in ("profit_loss", "balance_sheet", "cash_flow"):
        df = _with_count(std[name], ["company_id", "year"], "_n").join(tickers, "company_id", "left")
        rules = [
            (F.col("_n") > 1, issue(name, "DQ-02", "CRITICAL", "year", F.col("_raw_year"),
                                    "period occurs more than once for the company")),
            (F.col("company_id").isNotNull() & F.col("_known").isNull(),
             issue(name, "DQ-03", "CRITICAL", "company_id", F.col("_raw_id"), "company not in master")),
            (F.col("company_id").isNull(), issue(name, "DQ-14", "CRITICAL", "company_id", F.col("_raw_id"),
                                                 "company id is missing")),
            (F.col("year").isNull(), issue(name, "DQ-14", "CRITICAL", "year", F.col("_raw_year"),
                                           "period is missing or unreadable")),
        ]
        parts.append(emit(df, rules))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def statement_rules(std: dict[str, DataFrame], first_year: int = 2000, last_year: int = 2026) -> DataFrame:
    """Warning-level consistency rules on every standardised statement row."""
    c = F.col
    pl = std["profit_loss"]
    op_gap = F.abs(c("operating_profit") - (c("sales") - c("expenses")))
    py = F.substring("year", 1, 4).try_cast("int")
    pl_rules = [
        ((c("sales") > 0) & (op_gap > 10) & (op_gap > 0.01 * F.abs(c("operating_profit")))
         & (c("operating_profit") != 0),
         issue("profit_loss", "DQ-05", "WARNING", "operating_profit", c("operating_profit"),
               "operating profit differs from sales minus expenses")),
        (c("sales") <= 0, issue("profit_loss", "DQ-06", "WARNING", "sales", c("sales"),
                                "sales are zero or negative")),
        ((c("tax_percentage") < 0) | (c("tax_percentage") > 100),
         issue("profit_loss", "DQ-08", "WARNING", "tax_percentage", c("tax_percentage"),
               "tax rate outside 0-100")),
        (F.signum("eps") * F.signum("net_profit") < 0,
         issue("profit_loss", "DQ-11", "WARNING", "eps", c("eps"), "EPS and net profit have opposite signs")),
        ((c("year") != "TTM") & ((py < first_year) | (py > last_year)),
         issue("profit_loss", "DQ-15", "WARNING", "year", c("_raw_year"),
               f"period year outside {first_year}-{last_year}")),
    ]
    bs = std["balance_sheet"]
    bal_gap = F.abs(c("total_assets") - c("total_liabilities"))
    bs_rules = [((bal_gap > 10) & (bal_gap > 0.01 * F.abs(c("total_assets"))) & (c("total_assets") != 0),
                 issue("balance_sheet", "DQ-04", "WARNING", "total_assets", c("total_assets"),
                       "assets differ from liabilities"))]
    cf = std["cash_flow"]
    flow_gap = F.abs(c("net_cash_flow") - (c("operating_activity") + c("investing_activity")
                                           + c("financing_activity")))
    cf_rules = [(flow_gap > 5, issue("cash_flow", "DQ-07", "WARNING", "net_cash_flow", c("net_cash_flow"),
                                     "net cash flow differs from the sum of its parts"))]
    return emit(pl, pl_rules).unionByName(emit(bs, bs_rules)).unionByName(emit(cf, cf_rules))


def company_rules(std_companies: DataFrame, ratios: DataFrame, max_leverage: float = 15.0) -> DataFrame:
    """DQ-10 websites, DQ-13 raw tickers and DQ-16 leverage above ``max_leverage``."""
    c = F.col
    site = strip_ws("website")
    comp = std_companies.withColumn("company_id", c("id"))
    rules = [
        (c("website").isNotNull() & (site != "") & (F.lower(site) != "nan") & ~site.rlike(URL_RE),
         issue("companies", "DQ-10", "WARNING", "website", c("website"), "website is not a valid URL",
               F.lit(None))),
        (~F.upper(strip_ws("_raw_id")).rlike(TICKER_RE),
         issue("companies", "DQ-13", "WARNING", "id", c("_raw_id"), "ticker is not in standard form",
               F.lit(None))),
    ]
    lev = [(c("debt_to_equity") > max_leverage,
            issue("balance_sheet", "DQ-16", "WARNING", "debt_to_equity", c("debt_to_equity"),
                  f"debt to equity above {max_leverage:g}"))]
    return emit(comp, rules).unionByName(emit(ratios, lev))
