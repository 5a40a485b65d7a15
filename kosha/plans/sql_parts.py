"""Reusable SQL fragments for the SQL statements of the jobs' results (DuckDB dialect)."""


def rnd(expr: str, digits: int = 2) -> str:
    """Round half away from zero, as ``kosha.functions.half_away`` does."""
    return f"round({expr}, {digits})"


# Clean NAV series: ISO dates only, forward fill per fund, positive NAVs, highest NAV per day.
CLEAN_NAV_CTE = r"""
clean_nav_parsed AS (
  SELECT amfi_code,
         CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS nav_date,
         CASE WHEN isnan(nav) THEN NULL ELSE nav END AS nav
  FROM nav_history),
clean_nav_filled AS (
  SELECT amfi_code, nav_date,
         last_value(nav IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY nav_date, nav NULLS FIRST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nav
  FROM clean_nav_parsed WHERE nav_date IS NOT NULL),
clean_nav AS (
  SELECT amfi_code, nav_date, max(nav) AS nav FROM clean_nav_filled WHERE nav > 0 GROUP BY 1, 2)"""

# Daily returns of the clean NAV series.
NAV_RETURNS_CTE = CLEAN_NAV_CTE + r""",
nav_r AS (
  SELECT amfi_code, nav_date, nav,
         nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date, nav) - 1 AS r
  FROM clean_nav),
fund_returns AS (SELECT amfi_code, nav_date, r FROM nav_r WHERE r IS NOT NULL)"""

# Clean transactions: distinct raw rows of known type, positive amount and a date; canonical type.
CLEAN_TX_CTE = r"""
clean_tx AS (
  SELECT investor_id, transaction_date, amfi_code,
         CASE lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g'))
              WHEN 'sip' THEN 'SIP' WHEN 'lumpsum' THEN 'Lumpsum' WHEN 'redemption' THEN 'Redemption'
         END AS transaction_type,
         amount_inr, state, city, city_tier, age_group, gender, annual_income_lakh, payment_mode,
         kyc_status
  FROM (SELECT DISTINCT * FROM investor_transactions
        WHERE lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g'))
              IN ('sip', 'lumpsum', 'redemption')
          AND amount_inr > 0 AND transaction_date IS NOT NULL))"""

# One listing per fund code: lowest expense ratio, then the other columns in order.
FUND_DIM_CTE = r"""
fund_dim AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY amfi_code
      ORDER BY expense_ratio_pct, fund_house, scheme_name, category, sub_category, plan, launch_date,
               benchmark, exit_load_pct, min_sip_amount, min_lumpsum_amount, fund_manager,
               risk_category, sebi_category_code) AS rn
    FROM fund_master WHERE amfi_code IS NOT NULL) WHERE rn = 1)"""


def index_returns_cte(name: str, benchmark: str) -> str:
    """Daily returns of one index from its closes, the highest of each date."""
    return f"""
{name}_closes AS (SELECT date, max(close_value) AS close_value FROM index_history
                 WHERE close_value IS NOT NULL AND index_name = '{benchmark}' GROUP BY 1),
{name} AS (
  SELECT date, b FROM (
    SELECT date, close_value / lag(close_value) OVER (ORDER BY date) - 1 AS b FROM {name}_closes)
  WHERE b IS NOT NULL)"""


# ---------------------------------------------------------------- company side

def ticker_sql(col: str) -> str:
    """Standard ticker of a raw id (same steps as ``kosha.functions.keys.standard_ticker``)."""
    t = f"upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    t = f"regexp_replace({t}, '^(BSE|NSE|BOM)\\s*:\\s*', '')"
    t = f"regexp_replace({t}, '\\.(NS|BO)$', '')"
    t = f"regexp_replace({t}, '[^A-Z0-9&-]', '', 'g')"
    return f"nullif({t}, '')"


def _period_case() -> str:
    def two(x):
        return f"(CASE WHEN TRY_CAST({x} AS INTEGER) <= 50 THEN TRY_CAST({x} AS INTEGER) + 2000 " \
               f"ELSE TRY_CAST({x} AS INTEGER) + 1900 END)"
    y, e = "TRY_CAST(_pr_year AS INTEGER)", "TRY_CAST(_pr_end AS INTEGER)"
    ce = f"((({y}) // 100) * 100 + {e})"
    months = " ".join(f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(
        ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]))
    return f"""CASE WHEN _t IS NULL OR _t = '' THEN NULL
  WHEN upper(_t) = 'TTM' THEN 'TTM'
  WHEN _pm_name <> '' THEN printf('%04d-%02d', TRY_CAST(_pm_year AS INTEGER),
                                  CASE lower(substr(_pm_name, 1, 3)) {months} END)
  WHEN _pr_year <> '' THEN CASE
    WHEN length(_pr_end) = 2 AND {e} BETWEEN 1 AND 12 AND {e} <> ({y} + 1) % 100
      THEN printf('%04d-%02d', {y}, {e})
    WHEN length(_pr_end) = 4 THEN printf('%04d-03', {e})
    ELSE printf('%04d-03', CASE WHEN {ce} <= {y} THEN {ce} + 100 ELSE {ce} END) END
  WHEN _pf_end <> '' THEN printf('%04d-03', {two('_pf_end')})
  WHEN _pf_year <> '' THEN printf('%04d-03', CASE WHEN length(_pf_year) = 2 THEN {two('_pf_year')}
                                                  ELSE TRY_CAST(_pf_year AS INTEGER) END)
  WHEN _pp_year <> '' THEN printf('%04d-03', TRY_CAST(_pp_year AS INTEGER))
  WHEN _pa_year <> '' THEN printf('%04d-03', TRY_CAST(_pa_year AS INTEGER))
END"""


def period_ctes(name: str, src: str, col: str) -> str:
    """CTEs ``{name}`` = ``src`` plus ``period`` and ``rejected`` for label column ``col``."""
    from kosha.functions.keys import (ANY_YEAR_RE, FY_SHORT_RANGE_RE, FY_YEAR_RE, MONTH_YEAR_RE,
                                      PLAIN_YEAR_RE, RANGE_RE)
    caps = {"_pm_name": (MONTH_YEAR_RE, 1), "_pm_year": (MONTH_YEAR_RE, 2), "_pr_year": (RANGE_RE, 2),
            "_pr_end": (RANGE_RE, 3), "_pf_end": (FY_SHORT_RANGE_RE, 2), "_pf_year": (FY_YEAR_RE, 1),
            "_pp_year": (PLAIN_YEAR_RE, 1), "_pa_year": (ANY_YEAR_RE, 1)}
    extracts = ", ".join(f"regexp_extract(_t, '{rx}', {g}) AS {k}" for k, (rx, g) in caps.items())
    drop = ", ".join(["_t", *caps])
    return f"""{name}_t AS (SELECT *, regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS _t FROM {src}),
{name}_c AS (SELECT *, {extracts} FROM {name}_t),
{name}_p AS (SELECT *, {_period_case()} AS period FROM {name}_c),
{name} AS (SELECT * EXCLUDE ({drop}), (_t IS NOT NULL AND _t <> '' AND period IS NULL) AS rejected
           FROM {name}_p)"""


def _cols(table: str) -> list[str]:
    from kosha.sources.tables import SCHEMAS
    return [f.name for f in SCHEMAS[table].fields]


def company_load_ctes() -> str:
    """``std_<table>`` (standardised keys, raw texts kept) and ``l_<table>`` (loaded) CTEs."""
    parts = []
    # master
    cc = _cols("companies")
    parts.append(f"""std_companies AS (
  SELECT {ticker_sql('id')} AS id, {', '.join(c for c in cc if c != 'id')}, id AS _raw_id FROM companies)""")
    order = ", ".join(["_raw_id DESC NULLS LAST", *[f"{c} DESC NULLS LAST" for c in cc if c != "id"]])
    parts.append(f"""l_companies AS (
  SELECT * EXCLUDE (_rn, _raw_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS _rn FROM std_companies
    WHERE id IS NOT NULL) WHERE _rn = 1)""")
    for t, keys in (("company_sectors", ["company_id"]), ("peer_groups", ["peer_group_name", "company_id"])):
        cols = _cols(t)
        sel = ", ".join(ticker_sql(c) + " AS company_id" if c == "company_id" else c for c in cols)
        parts.append(f"std_{t} AS (SELECT {sel}, company_id AS _raw_id FROM {t})")
        order = ", ".join(("_raw_id" if c == "company_id" else c) + " DESC NULLS LAST" for c in cols)
        nn = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"""d_{t} AS (
  SELECT * EXCLUDE (_rn, _raw_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _rn FROM std_{t}
    WHERE {nn}) WHERE _rn = 1),
l_{t} AS (SELECT * FROM d_{t} WHERE company_id IN (SELECT id FROM l_companies))""")
    for t in ("profit_loss", "balance_sheet", "cash_flow", "valuations"):
        cols = _cols(t)
        values = [c for c in cols if c not in ("company_id", "year")]
        parts.append(period_ctes(f"per_{t}", t, "year"))
        parts.append(f"""std_{t} AS (
  SELECT {ticker_sql('company_id')} AS company_id, period AS year, {', '.join(values)},
         company_id AS _raw_id, year AS _raw_year, rejected AS _rejected FROM per_{t})""")
        order = ", ".join(["_raw_id DESC NULLS LAST", "_raw_year DESC NULLS LAST",
                           *[f"{c} DESC NULLS LAST" for c in values]])
        fy = ", CASE WHEN year <> 'TTM' THEN TRY_CAST(substr(year, 1, 4) AS INTEGER) END AS fy, " \
             "CASE WHEN year <> 'TTM' THEN TRY_CAST(substr(year, 6, 2) AS INTEGER) END AS fy_month" \
            if t != "valuations" else ""
        parts.append(f"""d_{t} AS (
  SELECT * EXCLUDE (_rn, _raw_id, _raw_year, _rejected) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, year ORDER BY {order}) AS _rn FROM std_{t}
    WHERE company_id IS NOT NULL AND year IS NOT NULL) WHERE _rn = 1),
l_{t} AS (SELECT *{fy} FROM d_{t} WHERE company_id IN (SELECT id FROM l_companies))""")
    return ",\n".join(parts)


# Ratio, cash-flow and score columns of the panel (same rules as kosha.operators.fundamentals).
RATIO_SELECT = r"""
  round(CASE WHEN sales <> 0 THEN net_profit / sales * 100 END, 2) AS net_margin,
  round(CASE WHEN sales <> 0 THEN operating_profit / sales * 100 END, 2) AS op_margin,
  round(CASE WHEN equity_capital + reserves > 0 THEN net_profit / (equity_capital + reserves) * 100 END, 2) AS roe,
  round(CASE WHEN equity_capital + reserves + borrowings > 0
             THEN (operating_profit + coalesce(other_income, 0)) / (equity_capital + reserves + borrowings) * 100 END, 2)
    AS roce,
  round(CASE WHEN total_assets <> 0 THEN net_profit / total_assets * 100 END, 2) AS roa,
  round(CASE WHEN equity_capital + reserves > 0 THEN coalesce(borrowings, 0) / (equity_capital + reserves) END, 2)
    AS debt_to_equity,
  round(CASE WHEN interest IS NOT NULL AND interest <> 0
             THEN (operating_profit + coalesce(other_income, 0)) / interest END, 2) AS interest_coverage,
  round(coalesce(borrowings, 0) - coalesce(investments, 0), 2) AS net_debt,
  round(CASE WHEN total_assets <> 0 THEN sales / total_assets END, 2) AS asset_turnover,
  coalesce(lower(broad_sector) LIKE '%financ%', false) AS is_fin"""

CASH_SELECT = r"""
  round(operating_activity + investing_activity, 2) AS fcf,
  round(abs(investing_activity), 2) AS capex,
  round(CASE WHEN net_profit <> 0 THEN operating_activity / net_profit END, 2) AS cfo_quality,
  round(CASE WHEN sales <> 0 THEN abs(investing_activity) / sales * 100 END, 2) AS capex_intensity,
  round(CASE WHEN operating_profit <> 0
             THEN round(operating_activity + investing_activity, 2) / operating_profit * 100 END, 2) AS fcf_conversion,
  CASE WHEN operating_activity IS NULL OR investing_activity IS NULL OR financing_activity IS NULL THEN 'Unknown'
       ELSE CASE (CASE WHEN operating_activity >= 0 THEN '+' ELSE '-' END
                  || CASE WHEN investing_activity >= 0 THEN '+' ELSE '-' END
                  || CASE WHEN financing_activity >= 0 THEN '+' ELSE '-' END)
            WHEN '+--' THEN 'Reinvestor' WHEN '++-' THEN 'Liquidating Assets' WHEN '-++' THEN 'Distress Signal'
            WHEN '--+' THEN 'Growth Funded by Debt' WHEN '+++' THEN 'Cash Accumulator' WHEN '---' THEN 'Pre-Revenue'
            WHEN '+-+' THEN 'Mixed' WHEN '-+-' THEN 'Restructuring' END END AS allocation_pattern"""


def company_metric_ctes() -> str:
    """Panel and metric CTEs over the loaded tables: ``panel``, ``metrics``."""
    return company_load_ctes() + r""",
panel AS (
  SELECT p.*, b.* EXCLUDE (company_id, year), c.* EXCLUDE (company_id, year), s.broad_sector
  FROM l_profit_loss p
  LEFT JOIN l_balance_sheet b USING (company_id, year)
  LEFT JOIN l_cash_flow c USING (company_id, year)
  LEFT JOIN (SELECT company_id, broad_sector FROM l_company_sectors) s USING (company_id)),
m0 AS (SELECT company_id, year, fy, fy_month, sales, dividend_payout, broad_sector, interest,""" + RATIO_SELECT + "," \
        + CASH_SELECT + r""" FROM panel),
metrics AS (
  SELECT *,
    CASE WHEN debt_to_equity > 5 AND NOT is_fin THEN 1 ELSE 0 END AS leverage_flag,
    CASE WHEN interest IS NULL OR interest = 0 THEN 'Debt Free' WHEN interest_coverage < 1.5 THEN 'At Risk'
         ELSE '' END AS icr_label,
    CASE WHEN cfo_quality IS NULL THEN '' WHEN cfo_quality > 1 THEN 'High Quality'
         WHEN cfo_quality >= 0.5 THEN 'Moderate' ELSE 'Accrual Risk' END AS cfo_quality_label,
    CASE WHEN capex_intensity IS NULL THEN '' WHEN capex_intensity < 3 THEN 'Asset Light'
         WHEN capex_intensity <= 8 THEN 'Moderate' ELSE 'Capital Intensive' END AS capex_label,
    CAST(least(
      (CASE WHEN roe >= 15 THEN 25 WHEN roe >= 10 THEN 15 ELSE 5 END)
      + (CASE WHEN roce >= 20 THEN 20 WHEN roce >= 12 THEN 12 ELSE 4 END)
      + (CASE WHEN net_margin >= 15 THEN 15 WHEN net_margin >= 8 THEN 10 ELSE 3 END)
      + (CASE WHEN debt_to_equity < 0.5 THEN 15 WHEN debt_to_equity < 1 THEN 10 WHEN debt_to_equity < 2 THEN 5
              ELSE 0 END)
      + (CASE WHEN interest_coverage > 5 THEN 10 WHEN interest_coverage > 2 THEN 6 WHEN interest_coverage > 1 THEN 3
              ELSE 0 END)
      + (CASE WHEN cfo_quality > 1 THEN 15 WHEN cfo_quality > 0.5 THEN 10 ELSE 3 END), 100) AS INTEGER) AS score
  FROM m0)"""


def growth_cte() -> str:
    """``growth``: n-year growth of sales, net profit and EPS with flags (after ``l_profit_loss``)."""
    cols = []
    joins = []
    for n in (3, 5, 10):
        joins.append(f"LEFT JOIN l_profit_loss p{n} ON p{n}.company_id = p.company_id AND p{n}.fy_month = p.fy_month "
                     f"AND p{n}.fy = p.fy - {n} AND p.year <> 'TTM'")
        for m in ("sales", "net_profit", "eps"):
            s, e = f"p{n}.{m}", f"p.{m}"
            flag = (f"CASE WHEN p.year = 'TTM' OR {s} IS NULL OR {e} IS NULL THEN 'INSUFFICIENT' "
                    f"WHEN {s} = 0 THEN 'ZERO_BASE' WHEN {s} < 0 AND {e} > 0 THEN 'TURNAROUND' "
                    f"WHEN {s} > 0 AND {e} < 0 THEN 'DECLINE_TO_LOSS' WHEN {s} < 0 AND {e} < 0 THEN 'BOTH_NEGATIVE' END")
            val = f"CASE WHEN {e} = 0 THEN -100.0 ELSE round((pow({e} / {s}, 1.0 / {n}) - 1) * 100, 2) END"
            cols.append(f"CASE WHEN ({flag}) IS NULL THEN {val} END AS {m}_cagr_{n}y, {flag} AS {m}_cagr_{n}y_flag")
    return "growth AS (SELECT p.company_id, p.year, " + ",\n  ".join(cols) + "\nFROM l_profit_loss p " \
        + " ".join(joins) + ")"
