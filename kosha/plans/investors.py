"""Investor, flow and holdings jobs over the transaction book and fund master."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.operators import cleaning, investors, market
from kosha.plans.sql_parts import CLEAN_NAV_CTE, CLEAN_TX_CTE, FUND_DIM_CTE
from kosha.session import materialize, output_path, scratch_root
from kosha.sources import sinks
from kosha.sources.tables import Tables
from kosha.streaming import keyed, sip_reminders


FLOW_COLUMNS = ["investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr"]


def clean_tx_of(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_transactions(Tables(spark, root).investor_transactions)


def sliced_tx(spark: SparkSession, root: str, **slicers) -> DataFrame:
    """Clean transactions under the slicers of ``slice_facts``: ``codes``, ``houses``, ``categories``, ``risks``,
    ``start``, ``end`` and ``types``.  Without any, all of them."""
    return cleaning.slice_facts(clean_tx_of(spark, root), Tables(spark, root).fund_master,
                                date_col="transaction_date", **slicers)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned transactions: canonical types, positive amounts, dated, distinct."""
    return clean_tx_of(spark, root)


CLEAN_TRANSACTIONS_SQL = "WITH" + CLEAN_TX_CTE + "\nSELECT * FROM clean_tx"


def investor_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Investors grouped by the year of their first transaction."""
    return investors.investor_cohorts(clean_tx_of(spark, root))


INVESTOR_COHORTS_SQL = "WITH" + CLEAN_TX_CTE + r""",
firsts AS (SELECT investor_id, year(min(transaction_date)) AS cohort FROM clean_tx GROUP BY 1),
t AS (SELECT c.*, f.cohort FROM clean_tx c JOIN firsts f USING (investor_id)),
fund_rows AS (SELECT cohort, amfi_code, count(*) AS n FROM t GROUP BY 1, 2),
top AS (SELECT cohort, arg_min(amfi_code, (-n, amfi_code)) AS top_fund FROM fund_rows GROUP BY 1)
SELECT CAST(cohort AS INTEGER) AS cohort, count(DISTINCT investor_id) AS investors,
       avg(amount_inr) FILTER (WHERE transaction_type = 'SIP') AS avg_sip,
       CAST(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')) AS BIGINT) AS invested,
       any_value(top.top_fund) AS top_fund
FROM t JOIN top USING (cohort) GROUP BY cohort"""


def sip_continuity(spark: SparkSession, root: str, min_sips: int = 6, gap: float = 35.0) -> DataFrame:
    """Mean gap between SIP instalments per investor, Regular or At-Risk."""
    return investors.sip_continuity(clean_tx_of(spark, root), min_sips, gap)


SIP_CONTINUITY_CTE = CLEAN_TX_CTE + r""",
sip_cont AS (
  SELECT investor_id, count(*) AS sips,
         date_diff('day', min(transaction_date), max(transaction_date)) / (count(*) - 1) AS mean_gap_days
  FROM clean_tx WHERE transaction_type = 'SIP' GROUP BY 1 HAVING count(*) >= 6)"""

SIP_CONTINUITY_SQL = "WITH" + SIP_CONTINUITY_CTE + r"""
SELECT investor_id, sips, mean_gap_days,
       CASE WHEN mean_gap_days > 35 THEN 'At-Risk' ELSE 'Regular' END AS status FROM sip_cont"""


def sip_continuity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of SIP investors and their continuity."""
    return investors.sip_continuity_summary(clean_tx_of(spark, root), stage=materialize)


SIP_CONTINUITY_SUMMARY_SQL = "WITH" + SIP_CONTINUITY_CTE + r"""
SELECT (SELECT count(DISTINCT investor_id) FROM clean_tx WHERE transaction_type = 'SIP') AS sip_investors,
       count(*) AS qualified, count(*) FILTER (WHERE mean_gap_days > 35) AS at_risk,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE mean_gap_days > 35) * 100.0 / count(*) END
         AS at_risk_pct,
       avg(mean_gap_days) AS mean_gap, quantile_cont(mean_gap_days, 0.5) AS median_gap
FROM sip_cont"""


def investor_demographics(spark: SparkSession, root: str, dim: str = "gender", **slicers) -> DataFrame:
    """Investors by gender (or by state, top ten) from each one's first transaction."""
    return investors.investor_demographics(sliced_tx(spark, root, **slicers), dim)


INVESTOR_DEMOGRAPHICS_SQL = "WITH" + CLEAN_TX_CTE + r""",
firsts AS (SELECT investor_id, first(gender ORDER BY transaction_date, gender NULLS LAST) AS value
           FROM clean_tx GROUP BY 1)
SELECT value, count(*) AS investors FROM firsts GROUP BY 1"""


def investor_kpis(spark: SparkSession, root: str, **slicers) -> DataFrame:
    """Headline investor figures."""
    return investors.investor_kpis(sliced_tx(spark, root, **slicers))


INVESTOR_KPIS_SQL = "WITH" + CLEAN_TX_CTE + r"""
SELECT count(DISTINCT investor_id) AS investors, count(*) AS transactions, avg(amount_inr) AS avg_amount,
       CAST(sum(amount_inr) AS BIGINT) AS total_amount FROM clean_tx"""


def investor_dashboard(spark: SparkSession, root: str, houses=None, categories=None, risks=None, types=None,
                       start=None, end=None) -> DataFrame:
    """Headline figures and the month, type, gender and state panels under the same slicers.

    A fund passes if one of its listings meets all fund slicers; funds that
    aren't listed never count.  ``types`` leaves the headline figures alone.
    """
    t = Tables(spark, root)
    clean = cleaning.clean_transactions(t.investor_transactions, ["investor_id"], [*FLOW_COLUMNS, "gender", "state"])
    tx = cleaning.slice_facts(clean, date_col="transaction_date", start=start, end=end)
    funds = cleaning.listings(t.fund_master, houses, categories, risks).select("amfi_code")
    return investors.investor_dashboard(tx.join(funds, "amfi_code", "left_semi"), types, stage=materialize)


INVESTOR_DASHBOARD_SQL = "WITH" + CLEAN_TX_CTE + r""",
t AS (SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM clean_tx
      WHERE amfi_code IN (SELECT amfi_code FROM fund_master)),
own AS (SELECT investor_id, first(gender ORDER BY transaction_date, gender NULLS LAST) AS own_gender,
               first(state ORDER BY transaction_date, state NULLS LAST) AS own_state FROM t GROUP BY 1),
rows AS (SELECT t.*, own_gender, own_state FROM t JOIN own USING (investor_id)),
panels AS (
  SELECT 'total' AS panel, 'all' AS label, investor_id, amount_inr FROM rows
  UNION ALL SELECT 'month', month, investor_id, amount_inr FROM rows
  UNION ALL SELECT 'type', transaction_type, investor_id, amount_inr FROM rows
  UNION ALL SELECT 'gender', own_gender, investor_id, amount_inr FROM rows
  UNION ALL SELECT 'state', own_state, investor_id, amount_inr FROM rows)
SELECT panel, label, count(DISTINCT investor_id) AS investors, count(*) AS transactions,
       CAST(sum(amount_inr) AS BIGINT) AS amount_inr FROM panels GROUP BY 1, 2"""


def priced_inputs(t: Tables) -> dict[str, DataFrame]:
    """Clean transactions, spread by fund and date as their prices are, and their days, which need no cleaning."""
    raw = t.investor_transactions
    return {"tx": cleaning.clean_transactions(raw, ["amfi_code", "transaction_date"], FLOW_COLUMNS),
            "days": investors.trading_days(cleaning.valid_transactions(raw))}


def investor_holdings_value(spark: SparkSession, root: str) -> DataFrame:
    """Units, net invested amount and present value of every investor's funds."""
    t = Tables(spark, root)
    return investors.holdings_value(nav=cleaning.clean_nav(t.nav_history), **priced_inputs(t))


INVESTOR_HOLDINGS_VALUE_SQL = "WITH" + CLEAN_TX_CTE + "," + CLEAN_NAV_CTE + r""",
ends AS (SELECT amfi_code, arg_max(nav, nav_date) AS last_nav FROM clean_nav GROUP BY 1),
priced AS (
  SELECT c.investor_id, c.amfi_code, CASE WHEN transaction_type = 'Redemption' THEN -amount_inr ELSE amount_inr END AS net, n.nav
  FROM clean_tx c ASOF LEFT JOIN clean_nav n ON c.amfi_code = n.amfi_code AND c.transaction_date <= n.nav_date)
SELECT investor_id, amfi_code, sum(net / coalesce(nav, last_nav)) AS units, CAST(sum(net) AS BIGINT) AS net_invested,
       sum(net / coalesce(nav, last_nav)) * any_value(last_nav) AS value
FROM priced LEFT JOIN ends USING (amfi_code) GROUP BY 1, 2"""


def sip_nudges(spark: SparkSession, root: str, gap: int = 35, folder: str | None = None) -> DataFrame:
    """Every pause of more than ``gap`` days in an investor's SIP instalments, followed as a stream.

    ``folder`` keeps the landed instalments and the reminder list; another call
    with it takes in only what has arrived since.
    """
    folder = folder or f"{scratch_root(spark)}/{uuid.uuid4().hex}/sip_reminders"
    sip_reminders.land_instalments(keyed.table_stream(spark, root, "investor_transactions"), folder).awaitTermination()
    return sip_reminders.current_pauses(spark, folder, gap)


SIP_NUDGES_SQL = "WITH" + CLEAN_TX_CTE + r""",
days AS (SELECT investor_id, transaction_date AS last_sip, max(amount_inr) AS amount_inr FROM clean_tx
         WHERE transaction_type = 'SIP' GROUP BY 1, 2),
gaps AS (SELECT *, lead(last_sip) OVER (PARTITION BY investor_id ORDER BY last_sip) AS resumed, max(last_sip) OVER () AS today FROM days)
SELECT investor_id, last_sip, amount_inr, resumed, date_diff('day', last_sip, coalesce(resumed, today)) AS days
FROM gaps WHERE date_diff('day', last_sip, coalesce(resumed, today)) > 35"""


def investor_diversification(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated every investor is in the sectors behind their funds; writes the sector weights of each."""
    t = Tables(spark, root)
    exposure = market.investor_sectors(investor_holdings_value(spark, root), market.fund_sectors(t.portfolio_holdings))
    path = output_path(spark, "investors", "sector_weights")
    sinks.replace_table(exposure, path)
    return market.investor_concentration(sinks.current_table(spark, path))


INVESTOR_DIVERSIFICATION_SQL = "WITH held AS (" + INVESTOR_HOLDINGS_VALUE_SQL + r"""),
rows AS (SELECT DISTINCT * FROM portfolio_holdings WHERE weight_pct > 0 AND NOT isnan(weight_pct)),
last AS (SELECT amfi_code, sector, weight_pct FROM rows QUALIFY portfolio_date = max(portfolio_date) OVER (PARTITION BY amfi_code)),
fund AS (SELECT amfi_code, sector, 100 * sum(weight_pct) / sum(sum(weight_pct)) OVER (PARTITION BY amfi_code) AS w FROM last GROUP BY 1, 2),
own AS (SELECT investor_id, amfi_code, value FROM held WHERE value >= 1 AND amfi_code IN (SELECT amfi_code FROM fund)),
total AS (SELECT investor_id, count(*) AS funds, sum(value) AS total FROM own GROUP BY 1),
weights AS (SELECT investor_id, sector, sum(value * w / total) AS w FROM own JOIN fund USING (amfi_code) JOIN total USING (investor_id) GROUP BY 1, 2),
each AS (SELECT investor_id, sum(value * f.hhi / total) AS mean_fund_hhi FROM own JOIN total USING (investor_id)
         JOIN (SELECT amfi_code, sum(w * w) AS hhi FROM fund GROUP BY 1) f USING (amfi_code) GROUP BY 1)
SELECT investor_id, any_value(funds) AS funds, sum(w * w) AS hhi,
       CASE WHEN sum(w * w) > 2500 THEN 'Highly Concentrated' WHEN sum(w * w) > 1500 THEN 'Moderately Concentrated' ELSE 'Diversified' END AS class,
       any_value(mean_fund_hhi) AS mean_fund_hhi
FROM weights JOIN total USING (investor_id) JOIN each USING (investor_id) GROUP BY 1"""


def investor_returns(spark: SparkSession, root: str) -> DataFrame:
    """Money-weighted yearly return of every investor over purchases, redemptions and present value."""
    t = Tables(spark, root)
    nav = materialize(cleaning.clean_nav(t.nav_history), "clean_nav")
    return investors.money_weighted_returns(nav=nav, **priced_inputs(t))


def monthly_transactions(spark: SparkSession, root: str, **slicers) -> DataFrame:
    """Number and amount of cleaned transactions per month."""
    return investors.monthly_transactions(sliced_tx(spark, root, **slicers))


MONTHLY_TRANSACTIONS_SQL = "WITH" + CLEAN_TX_CTE + r"""
SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS transactions,
       CAST(sum(amount_inr) AS BIGINT) AS amount FROM clean_tx GROUP BY 1"""


def amount_by_type(spark: SparkSession, root: str, **slicers) -> DataFrame:
    """Total amount and share per transaction type."""
    return investors.amount_by_type(sliced_tx(spark, root, **slicers))


AMOUNT_BY_TYPE_SQL = "WITH" + CLEAN_TX_CTE + r"""
SELECT transaction_type, CAST(sum(amount_inr) AS BIGINT) AS amount,
       sum(amount_inr) * 100.0 / sum(sum(amount_inr)) OVER () AS share_pct FROM clean_tx GROUP BY 1"""


def redemption_volume(spark: SparkSession, root: str, **slicers) -> DataFrame:
    """Total redeemed and the number of redemptions."""
    return investors.redemption_volume(sliced_tx(spark, root, **slicers))


REDEMPTION_VOLUME_SQL = "WITH" + CLEAN_TX_CTE + r"""
SELECT CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS BIGINT) AS redeemed,
       count(*) FILTER (WHERE transaction_type = 'Redemption') AS redemptions FROM clean_tx"""


def average_by_age(spark: SparkSession, root: str, tx_type: str | None = None, **slicers) -> DataFrame:
    """Mean amount per age group over all types (or one type)."""
    return investors.average_by_age(sliced_tx(spark, root, **slicers), tx_type)


AVERAGE_BY_AGE_SQL = "WITH" + CLEAN_TX_CTE + r"""
SELECT age_group, avg(amount_inr) AS avg_amount, count(*) AS transactions FROM clean_tx GROUP BY 1"""


def value_counts(spark: SparkSession, root: str, col: str = "state", **slicers) -> DataFrame:
    """Rows and share of cleaned transactions per value of one column."""
    if col not in investors.VALUE_COUNT_COLUMNS:
        raise ValueError(f"unsupported column: {col!r}")
    return investors.value_counts(sliced_tx(spark, root, **slicers), col)


VALUE_COUNTS_SQL = "WITH" + CLEAN_TX_CTE + r"""
SELECT state AS value, count(*) AS rows, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM clean_tx GROUP BY 1"""


def sip_amount_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers of SIP amounts per age group."""
    sip = clean_tx_of(spark, root).where(F.col("transaction_type") == "SIP")
    return investors.box_stats(sip, "age_group", "amount_inr")


SIP_AMOUNT_BOX_STATS_SQL = "WITH" + CLEAN_TX_CTE + r""",
s AS (SELECT age_group, amount_inr AS v FROM clean_tx WHERE transaction_type = 'SIP'),
q AS (SELECT age_group, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM s GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.age_group, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       CAST(min(v) FILTER (WHERE v >= lo) AS DOUBLE) AS lower,
       CAST(max(v) FILTER (WHERE v <= hi) AS DOUBLE) AS upper,
       count(*) FILTER (WHERE v < lo OR v > hi) AS outliers
FROM s JOIN f ON s.age_group IS NOT DISTINCT FROM f.age_group GROUP BY f.age_group"""


def sip_amount_histogram(spark: SparkSession, root: str, what: str = "amount") -> DataFrame:
    """Equal-width histogram of SIP amounts (30 bins) or SIP mean gaps (40 bins)."""
    tx = clean_tx_of(spark, root)
    if what == "amount":
        return investors.histogram(tx.where(F.col("transaction_type") == "SIP"), "amount_inr", 30)
    if what == "gap":
        return investors.histogram(investors.sip_continuity(tx), "mean_gap_days", 40)
    raise ValueError(f"unknown histogram: {what!r}")


SIP_AMOUNT_HISTOGRAM_SQL = "WITH" + CLEAN_TX_CTE + r""",
s AS (SELECT CAST(amount_inr AS DOUBLE) AS v FROM clean_tx WHERE transaction_type = 'SIP'),
r AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN max(v) > min(v) THEN 30 ELSE 1 END AS nb FROM s),
bins AS (SELECT range AS bin FROM r, range(1, r.nb + 1)),
c AS (SELECT CASE WHEN r.hi > r.lo THEN least(CAST(floor((v - r.lo) / (r.hi - r.lo) * 30) AS INTEGER) + 1, 30)
                  ELSE 1 END AS bin, count(*) AS n FROM s, r GROUP BY 1)
SELECT CAST(bins.bin AS INTEGER) AS bin, r.lo + (bins.bin - 1) * (r.hi - r.lo) / r.nb AS lo,
       r.lo + bins.bin * (r.hi - r.lo) / r.nb AS hi, coalesce(c.n, 0) AS count
FROM bins CROSS JOIN r LEFT JOIN c ON c.bin = bins.bin"""


def top_states(spark: SparkSession, root: str, tx_type: str | None = None, n: int = 10, **slicers) -> DataFrame:
    """States ranked by invested amount."""
    return investors.top_states(sliced_tx(spark, root, **slicers), tx_type, n)


TOP_STATES_SQL = "WITH" + CLEAN_TX_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY sum(amount_inr) DESC, state NULLS FIRST) AS INTEGER) AS rank, state,
       CAST(sum(amount_inr) AS BIGINT) AS amount
FROM clean_tx GROUP BY state ORDER BY amount DESC, state NULLS FIRST LIMIT 10"""


def house_aum_ranking(spark: SparkSession, root: str, scope: str = "all", n: int = 5) -> DataFrame:
    """Fund houses ranked by net invested amount (stand-in for AUM)."""
    t = Tables(spark, root)
    return market.house_ranking(cleaning.clean_transactions(t.investor_transactions), t.fund_master, scope, n)


HOUSE_AUM_RANKING_SQL = "WITH" + CLEAN_TX_CTE + "," + FUND_DIM_CTE + r"""
SELECT d.fund_house, CAST(sum(CASE WHEN transaction_type IN ('SIP', 'Lumpsum') THEN amount_inr
                                   WHEN transaction_type = 'Redemption' THEN -amount_inr ELSE 0 END) AS BIGINT)
         AS net_flow
FROM clean_tx c JOIN fund_dim d USING (amfi_code) GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5"""


def category_inflow_pivot(spark: SparkSession, root: str, fill: bool = False) -> DataFrame:
    """Net inflow per sub-category (rows) and month (columns)."""
    t = Tables(spark, root)
    flows = materialize(market.monthly_flows(cleaning.clean_transactions(t.investor_transactions)), "flows")
    months = sorted(r["month"] for r in flows.select("month").distinct().collect())
    return market.inflow_pivot(market.by_category(flows, t.fund_master), months, fill)


def top_categories(spark: SparkSession, root: str, fy: int = 2026, n: int = 5) -> DataFrame:
    """Sub-categories with the largest net inflow in an April-March year."""
    t = Tables(spark, root)
    return market.top_categories(cleaning.clean_transactions(t.investor_transactions), t.fund_master, fy, n)


TOP_CATEGORIES_SQL = "WITH" + CLEAN_TX_CTE + "," + FUND_DIM_CTE + r"""
SELECT d.sub_category, CAST(sum(CASE WHEN transaction_type IN ('SIP', 'Lumpsum') THEN amount_inr
                                     WHEN transaction_type = 'Redemption' THEN -amount_inr ELSE 0 END) AS BIGINT)
         AS net_inflow
FROM clean_tx c JOIN fund_dim d USING (amfi_code)
WHERE transaction_date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5"""


def sip_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly SIP inflow with year-on-year growth."""
    return market.sip_growth(clean_tx_of(spark, root))


SIP_GROWTH_SQL = "WITH" + CLEAN_TX_CTE + r""",
s AS (SELECT strftime(transaction_date, '%Y-%m') AS month, CAST(sum(amount_inr) AS BIGINT) AS sip_inflow
      FROM clean_tx WHERE transaction_type = 'SIP' GROUP BY 1)
SELECT a.month, a.sip_inflow, (a.sip_inflow / p.sip_inflow - 1) * 100 AS yoy_growth_pct
FROM s a LEFT JOIN s p ON p.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')"""


def monthly_index_close(spark: SparkSession, root: str, index_name: str = "IDX 100") -> DataFrame:
    """Last index close per month beside SIP inflow, over every month of the span."""
    t = Tables(spark, root)
    return market.monthly_close(t.index_history, cleaning.clean_transactions(t.investor_transactions),
                                index_name)


MONTHLY_INDEX_CLOSE_SQL = "WITH" + CLEAN_TX_CTE + r""",
c AS (SELECT date_trunc('month', date)::DATE AS month, arg_max(close_value, (date, close_value)) AS close
      FROM index_history WHERE index_name = 'IDX 100' AND close_value IS NOT NULL GROUP BY 1),
s AS (SELECT date_trunc('month', transaction_date)::DATE AS month, CAST(sum(amount_inr) AS BIGINT) AS sip_inflow
      FROM clean_tx WHERE transaction_type = 'SIP' GROUP BY 1),
span AS (SELECT min(month) AS a, max(month) AS b FROM (SELECT month FROM c UNION ALL SELECT month FROM s)),
m AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT m.month, c.close, s.sip_inflow FROM m LEFT JOIN c USING (month) LEFT JOIN s USING (month)"""


def industry_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard header: book size, latest SIP month, folios, schemes and houses."""
    t = Tables(spark, root)
    return market.industry_kpis(cleaning.clean_transactions(t.investor_transactions), t.fund_master)


def sector_hhi(spark: SparkSession, root: str) -> DataFrame:
    """Sector concentration (HHI) per equity fund and snapshot."""
    t = Tables(spark, root)
    return market.sector_hhi(t.portfolio_holdings, t.fund_master)


SECTOR_HHI_CTE = r"""
hhi_sectors AS (
  SELECT amfi_code, portfolio_date, sector, sum(weight_pct) AS w
  FROM (SELECT DISTINCT * FROM portfolio_holdings)
  WHERE amfi_code IN (SELECT amfi_code FROM fund_master WHERE category = 'Equity')
  GROUP BY 1, 2, 3),
hhi AS (
  SELECT amfi_code, portfolio_date, sum(w * w) AS hhi FROM hhi_sectors GROUP BY 1, 2)"""

SECTOR_HHI_SQL = "WITH" + SECTOR_HHI_CTE + r"""
SELECT amfi_code, portfolio_date, hhi,
       CASE WHEN hhi > 2500 THEN 'Highly Concentrated' WHEN hhi > 1500 THEN 'Moderately Concentrated'
            ELSE 'Diversified' END AS class FROM hhi"""


def top_sectors(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Sectors with the largest summed holding weight."""
    return market.top_sectors(Tables(spark, root).portfolio_holdings, n)


TOP_SECTORS_SQL = r"""
SELECT sector, sum(weight_pct) AS weight FROM (SELECT DISTINCT * FROM portfolio_holdings)
WHERE sector IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def low_cost_funds(spark: SparkSession, root: str, limit: float = 1.0) -> DataFrame:
    """Fund listings with an expense ratio below ``limit``."""
    return cleaning.low_cost_funds(Tables(spark, root).fund_master, limit)


LOW_COST_FUNDS_SQL = "SELECT amfi_code, scheme_name, expense_ratio_pct FROM fund_master WHERE expense_ratio_pct < 1"


def expense_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Fund listings with an implausible expense ratio."""
    return cleaning.expense_anomalies(Tables(spark, root).fund_master)


EXPENSE_ANOMALIES_SQL = r"""
SELECT amfi_code, scheme_name, expense_ratio_pct FROM fund_master
WHERE expense_ratio_pct < 0.1 OR expense_ratio_pct > 2.5"""


def aum_trend(spark: SparkSession, root: str) -> DataFrame:
    """Total assets per month, with cumulative net invested amounts standing in for AUM."""
    t = Tables(spark, root)
    series = market.house_aum_series(cleaning.clean_transactions(t.investor_transactions), t.fund_master)
    return market.aum_trend(series)


def yearly_aum(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly stand-in AUM per year and fund house."""
    t = Tables(spark, root)
    series = market.house_aum_series(cleaning.clean_transactions(t.investor_transactions), t.fund_master)
    return market.yearly_aum(series)


HOUSE_AUM_CTE = CLEAN_TX_CTE + "," + FUND_DIM_CTE + r""",
hm AS (SELECT d.fund_house, date_trunc('month', transaction_date)::DATE AS month,
              sum(CASE WHEN transaction_type IN ('SIP', 'Lumpsum') THEN amount_inr
                       WHEN transaction_type = 'Redemption' THEN -amount_inr ELSE 0 END) AS f
       FROM clean_tx c JOIN fund_dim d USING (amfi_code) GROUP BY 1, 2),
series AS (SELECT fund_house, month, CAST(sum(f) OVER (PARTITION BY fund_house ORDER BY month
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS aum FROM hm)"""

EVERY_MONTH_CTE = HOUSE_AUM_CTE + r""",
starts AS (SELECT fund_house, min(month) AS s FROM series GROUP BY 1),
grid AS (SELECT fund_house, CAST(unnest(generate_series(s, (SELECT max(month) FROM series), INTERVAL 1 MONTH))
                                 AS DATE) AS month FROM starts),
filled AS (SELECT g.fund_house, g.month,
                  last_value(aum IGNORE NULLS) OVER (PARTITION BY g.fund_house ORDER BY g.month
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS aum
           FROM grid g LEFT JOIN series s USING (fund_house, month))"""

AUM_TREND_SQL = "WITH" + EVERY_MONTH_CTE + r"""
SELECT month, CAST(sum(aum) AS BIGINT) AS total_aum FROM filled GROUP BY 1"""

YEARLY_AUM_SQL = "WITH" + EVERY_MONTH_CTE + r"""
SELECT year(month) AS year, fund_house, avg(aum) AS avg_aum FROM filled GROUP BY 1, 2"""
