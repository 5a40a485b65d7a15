"""Fund jobs: clean NAV series, returns and the risk and return reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kosha.operators import cleaning, risk
from kosha.operators import timeseries as ts
from kosha.plans.sql_parts import (CLEAN_NAV_CTE, FUND_DIM_CTE, NAV_RETURNS_CTE, index_returns_cte,
                                   rnd)
from kosha.session import materialize, output_path, scratch_root
from kosha.sources import sinks
from kosha.sources.nav_payload import flatten_nav_payloads
from kosha.sources.tables import Tables
from kosha.streaming import keyed, nav_landing


def clean_nav_of(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_nav(Tables(spark, root).nav_history)


def clean_nav_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily NAVs: one row per fund and date."""
    return clean_nav_of(spark, root)


CLEAN_NAV_HISTORY_SQL = "WITH" + CLEAN_NAV_CTE + "\nSELECT * FROM clean_nav"


def nav_payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every readable point of the NAV service's responses, as often as it was sent."""
    return flatten_nav_payloads(Tables(spark, root).nav_payloads)


NAV_PAYLOAD_FLATTEN_SQL = r"""
WITH points AS (
  SELECT meta, unnest(data) AS point FROM nav_payloads WHERE upper(trim(status)) IS DISTINCT FROM 'FAIL'),
parsed AS (
  SELECT meta.scheme_code AS amfi_code, meta.scheme_name, meta.fund_house, meta.scheme_type, meta.scheme_category,
         CAST(try_strptime(trim(point.date), '%d-%m-%Y') AS DATE) AS nav_date, try_cast(trim(point.nav) AS DOUBLE) AS nav FROM points)
SELECT * FROM parsed WHERE nav_date IS NOT NULL AND nav > 0 AND amfi_code IS NOT NULL"""


def fund_payload_landing(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Land the NAV service's responses as a stream and return the current NAV of every fund and date.

    ``folder`` keeps the landed table; another call with it takes in only what has arrived since.
    Without it the responses are landed afresh.
    """
    folder = folder or f"{scratch_root(spark)}/{uuid.uuid4().hex}/nav_landing"
    nav_landing.land_payloads(keyed.table_stream(spark, root, "nav_payloads"), folder).awaitTermination()
    return nav_landing.current_navs(spark, folder)


FUND_PAYLOAD_LANDING_SQL = r"""
WITH points AS (
  SELECT amfi_code, fetched_at, payload_id, meta, unnest(data) AS point FROM nav_payloads WHERE status IS DISTINCT FROM 'FAIL'),
parsed AS (
  SELECT amfi_code, fetched_at, payload_id, regexp_replace(point.nav, '^\s+|\s+$', '', 'g') AS price,
         CASE WHEN regexp_full_match(point.date, '\d{1,2}-\d{1,2}-\d{4}')
              THEN CAST(try_strptime(point.date, '%d-%m-%Y') AS DATE) END AS nav_date,
         coalesce(meta.scheme_name, '') AS scheme_name, coalesce(meta.fund_house, '') AS fund_house,
         coalesce(meta.scheme_type, '') AS scheme_type, coalesce(meta.scheme_category, '') AS scheme_category FROM points),
ranked AS (
  SELECT *, CAST(price AS DOUBLE) AS nav, row_number() OVER (
           PARTITION BY amfi_code, nav_date ORDER BY fetched_at DESC, payload_id DESC, CAST(price AS DOUBLE) DESC,
           scheme_name DESC, fund_house DESC, scheme_type DESC, scheme_category DESC) AS place
  FROM parsed WHERE nav_date IS NOT NULL AND regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)'))
SELECT amfi_code, nav_date, nav, scheme_name, fund_house, scheme_type, scheme_category FROM ranked WHERE place = 1"""


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each clean NAV over the fund's previous clean NAV, minus one."""
    return ts.daily_returns(clean_nav_of(spark, root))


DAILY_RETURNS_SQL = "WITH" + NAV_RETURNS_CTE + "\nSELECT * FROM fund_returns"


def nav_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Running peak, drawdown from it and each fund's worst drawdown."""
    dd = ts.drawdown(clean_nav_of(spark, root))
    return dd.select("amfi_code", "nav_date", "peak", "drawdown", "max_drawdown")


NAV_DRAWDOWN_SQL = "WITH" + CLEAN_NAV_CTE + r""",
p AS (SELECT amfi_code, nav_date, nav,
             max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM clean_nav)
SELECT amfi_code, nav_date, peak, nav / peak - 1 AS drawdown,
       min(nav / peak - 1) OVER (PARTITION BY amfi_code) AS max_drawdown FROM p"""


def rolling_sharpe(spark: SparkSession, root: str, n: int = 90) -> DataFrame:
    """Sharpe ratio over each fund's last ``n`` daily returns, no risk-free rate."""
    return ts.rolling_sharpe(daily_returns(spark, root), n)


ROLLING_SHARPE_SQL = "WITH" + NAV_RETURNS_CTE + r""",
w AS (SELECT amfi_code, nav_date,
             avg(r) OVER win AS m, stddev_samp(r) OVER win AS s, count(r) OVER win AS n
      FROM fund_returns
      WINDOW win AS (PARTITION BY amfi_code ORDER BY nav_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW))
SELECT amfi_code, nav_date, CASE WHEN s <> 0 THEN m / s * sqrt(252) END AS sharpe FROM w WHERE n = 90"""


def monthly_average_nav(spark: SparkSession, root: str) -> DataFrame:
    """Mean NAV per calendar month, all funds pooled."""
    nav = clean_nav_of(spark, root)
    return (nav.groupBy(F.date_format("nav_date", "yyyy-MM").alias("month"))
            .agg(F.avg("nav").alias("avg_nav")))


MONTHLY_AVERAGE_NAV_SQL = "WITH" + CLEAN_NAV_CTE + r"""
SELECT strftime(nav_date, '%Y-%m') AS month, avg(nav) AS avg_nav FROM clean_nav GROUP BY 1"""


def nav_landmarks(spark: SparkSession, root: str) -> DataFrame:
    """First, last and peak NAV with dates, and the row count per fund."""
    lm = ts.series_landmarks(clean_nav_of(spark, root), "amfi_code", "nav_date", "nav")
    return lm.select("amfi_code", "first_date", F.col("first_value").alias("first_nav"), "last_date",
                     F.col("last_value").alias("last_nav"), "peak_date",
                     F.col("peak_value").alias("peak_nav"), "rows")


NAV_LANDMARKS_SQL = "WITH" + CLEAN_NAV_CTE + r"""
SELECT amfi_code, min(nav_date) AS first_date, arg_min(nav, nav_date) AS first_nav,
       max(nav_date) AS last_date, arg_max(nav, nav_date) AS last_nav,
       min(nav_date) FILTER (WHERE nav = peak) AS peak_date, max(nav) AS peak_nav, count(*) AS rows
FROM (SELECT *, max(nav) OVER (PARTITION BY amfi_code) AS peak FROM clean_nav) GROUP BY 1"""


def most_observed(nav: DataFrame, n: int) -> DataFrame:
    counts = nav.groupBy("amfi_code").agg(F.count(F.lit(1)).alias("observations"))
    return counts.orderBy(F.col("observations").desc(), F.col("amfi_code")).limit(n)


def most_observed_funds(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` funds with the most clean NAV rows (ties: lower code)."""
    return most_observed(clean_nav_of(spark, root), n)


MOST_OBSERVED_FUNDS_SQL = "WITH" + CLEAN_NAV_CTE + r"""
SELECT amfi_code, count(*) AS observations FROM clean_nav GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def annualized_risk_return(spark: SparkSession, root: str) -> DataFrame:
    """Annualised mean return, volatility and clipped Sortino per fund."""
    return risk.annualized_stats(daily_returns(spark, root))


ANNUALIZED_RISK_RETURN_SQL = "WITH" + NAV_RETURNS_CTE + r"""
SELECT amfi_code, count(r) AS returns, avg(r) * 252 AS ann_return,
       stddev_samp(r) * sqrt(252) AS ann_volatility,
       CASE WHEN stddev_samp(least(r, 0.0)) <> 0
            THEN (avg(r) * 252 - 0.065) / (stddev_samp(least(r, 0.0)) * sqrt(252)) END AS sortino_clipped
FROM fund_returns GROUP BY 1"""


def scorecard_of(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return risk.fund_scorecard(cleaning.clean_nav(t.nav_history), t.fund_master)


def fund_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Risk and return scorecard per fund, written with its tail-risk subset.

    Writes ``fund_scorecard`` (sorted by Sharpe) and ``var_cvar_report`` as CSV
    under the session's output folder and returns the scorecard.
    """
    card = materialize(scorecard_of(spark, root), "fund_scorecard")
    card = card.orderBy(F.col("sharpe_ratio").desc(), F.col("amfi_code"))
    sinks.write_csv(card, output_path(spark, "reports", "fund_scorecard"))
    sinks.write_csv(card.select("amfi_code", "scheme_name", "var_95_pct", "cvar_pct"),
                    output_path(spark, "reports", "var_cvar_report"))
    return card


_E = "(r - 0.065::DOUBLE / 252)"
SCORECARD_CTE = NAV_RETURNS_CTE + "," + FUND_DIM_CTE + rf""",
sc_rows AS (
  SELECT amfi_code, nav_date, nav, r,
         max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM nav_r WHERE r IS NOT NULL),
sc_var AS (SELECT amfi_code, quantile_cont(r, 0.05) AS v FROM sc_rows GROUP BY 1),
sc_agg AS (
  SELECT s.amfi_code, count(r) AS n, avg({_E}) AS me, stddev_samp({_E}) AS se,
         stddev_samp(CASE WHEN {_E} < 0 THEN {_E} END) AS sd, any_value(v.v) AS v,
         avg(CASE WHEN r <= v.v THEN r END) AS cvar, arg_min(nav, nav_date) AS second_nav,
         arg_max(nav, nav_date) AS last_nav, min(nav / peak - 1) AS dd
  FROM sc_rows s JOIN sc_var v USING (amfi_code) GROUP BY 1 HAVING count(r) >= 30),
scorecard AS (
  SELECT a.amfi_code,
         coalesce(d.scheme_name, CAST(a.amfi_code AS VARCHAR)) AS scheme_name,
         coalesce(d.fund_house, 'Unknown') AS fund_house, coalesce(d.category, 'Unknown') AS category,
         coalesce(d.risk_category, 'Unknown') AS risk_grade,
         {rnd("CASE WHEN se <> 0 THEN me / se * sqrt(252) ELSE 0.0 END", 4)} AS sharpe_ratio,
         {rnd("CASE WHEN sd <> 0 THEN me / sd * sqrt(252) ELSE 0.0 END", 4)} AS sortino_ratio,
         {rnd("dd * 100", 2)} AS max_drawdown_pct,
         {rnd("v * 100", 4)} AS var_95_pct,
         {rnd("cvar * 100", 4)} AS cvar_pct,
         {rnd("(pow(last_nav / second_nav, 252.0 / n) - 1) * 100", 2)} AS cagr_pct,
         n AS observations
  FROM sc_agg a LEFT JOIN fund_dim d USING (amfi_code))"""

FUND_SCORECARD_SQL = "WITH" + SCORECARD_CTE + "\nSELECT * FROM scorecard ORDER BY sharpe_ratio DESC, amfi_code"


def capm_alpha_beta(spark: SparkSession, root: str, benchmark: str = "IDX 50") -> DataFrame:
    """CAPM alpha (annual %) and beta of each fund against ``benchmark``."""
    t = Tables(spark, root)
    return risk.capm_alpha_beta(cleaning.clean_nav(t.nav_history), t.fund_master,
                                cleaning.clean_index(t.index_history), benchmark)


CAPM_ALPHA_BETA_SQL = "WITH" + NAV_RETURNS_CTE + "," + FUND_DIM_CTE + "," + index_returns_cte(
    "bench", "IDX 50") + r""",
pairs AS (SELECT f.amfi_code, f.r, b.b FROM fund_returns f JOIN bench b ON f.nav_date = b.date),
st AS (SELECT amfi_code, count(*) AS n, covar_samp(r, b) AS c, var_samp(b) AS vb, avg(r) AS mr,
              avg(b) AS mb FROM pairs GROUP BY 1),
be AS (SELECT *, CASE WHEN vb = 0 THEN 0.0 ELSE c / vb END AS beta FROM st)
SELECT f.amfi_code, coalesce(d.scheme_name, CAST(f.amfi_code AS VARCHAR)) AS scheme_name,
       CASE WHEN n > 30 THEN (mr - 0.065::DOUBLE / 252 - beta * (mb - 0.065::DOUBLE / 252)) * 252 * 100 END
         AS alpha,
       CASE WHEN n > 30 THEN beta END AS beta
FROM (SELECT DISTINCT amfi_code FROM fund_returns) f LEFT JOIN be USING (amfi_code)
LEFT JOIN fund_dim d USING (amfi_code)"""


def ols_alpha_beta(spark: SparkSession, root: str, benchmark: str = "IDX 100") -> DataFrame:
    """Regression alpha (annual fraction) and beta on the broad index."""
    t = Tables(spark, root)
    return risk.ols_alpha_beta(cleaning.clean_nav(t.nav_history), cleaning.clean_index(t.index_history),
                               benchmark)


OLS_ALPHA_BETA_SQL = "WITH" + NAV_RETURNS_CTE + "," + index_returns_cte("bench", "IDX 100") + r""",
pairs AS (SELECT f.amfi_code, f.r, b.b FROM fund_returns f JOIN bench b ON f.nav_date = b.date),
st AS (SELECT amfi_code, count(*) AS pairs, var_samp(b) AS vb, covar_samp(r, b) AS c, avg(r) AS mr,
              avg(b) AS mb FROM pairs GROUP BY 1)
SELECT f.amfi_code,
       CASE WHEN pairs >= 50 AND vb <> 0 THEN (mr - c / vb * mb) * 252 END AS alpha,
       CASE WHEN pairs >= 50 AND vb <> 0 THEN c / vb END AS beta,
       coalesce(pairs, 0) AS pairs
FROM (SELECT DISTINCT amfi_code FROM fund_returns) f LEFT JOIN st USING (amfi_code)"""


def tracking_error(spark: SparkSession, root: str, benchmark: str = "IDX 100") -> DataFrame:
    """Annualised tracking error against the broad index."""
    t = Tables(spark, root)
    return risk.tracking_error(cleaning.clean_nav(t.nav_history), cleaning.clean_index(t.index_history),
                               benchmark)


TRACKING_ERROR_SQL = "WITH" + NAV_RETURNS_CTE + "," + index_returns_cte("bench", "IDX 100") + r""",
pairs AS (SELECT f.amfi_code, f.r, b.b FROM fund_returns f JOIN bench b ON f.nav_date = b.date),
st AS (SELECT amfi_code, count(*) AS pairs, stddev_samp(r - b) AS sd FROM pairs GROUP BY 1)
SELECT f.amfi_code, coalesce(pairs, 0) AS pairs, sd * sqrt(252) AS tracking_error
FROM (SELECT DISTINCT amfi_code FROM fund_returns) f LEFT JOIN st USING (amfi_code)"""


def trailing_cagr(spark: SparkSession, root: str) -> DataFrame:
    """1, 3 and 5 year trailing NAV growth per fund, back from its own last date."""
    return risk.trailing_cagr(clean_nav_of(spark, root))


def _trailing_cols(horizons=(1, 3, 5)) -> str:
    parts = []
    for h in horizons:
        parts.append(f"""min(nav_date) FILTER (WHERE nav_date >= end_date - INTERVAL {h} YEAR) AS sd{h},
       arg_min(nav, nav_date) FILTER (WHERE nav_date >= end_date - INTERVAL {h} YEAR) AS sn{h}""")
    return ",\n       ".join(parts)


TRAILING_CTE = CLEAN_NAV_CTE + f""",
tc_base AS (SELECT *, max(nav_date) OVER (PARTITION BY amfi_code) AS end_date FROM clean_nav),
tc_agg AS (SELECT amfi_code, max(nav_date) AS e_date, arg_max(nav, nav_date) AS e_nav,
       {_trailing_cols()}
       FROM tc_base GROUP BY 1),
trailing_growth AS (
  SELECT amfi_code,
  {", ".join(f"CASE WHEN date_diff('day', sd{h}, e_date) > 0 AND sn{h} > 0 THEN pow(e_nav / sn{h}, 365.25 / date_diff('day', sd{h}, e_date)) - 1 END AS cagr_{h}y" for h in (1, 3, 5))}
  FROM tc_agg)"""

TRAILING_CAGR_SQL = "WITH" + TRAILING_CTE + "\nSELECT * FROM trailing_growth"


def composite_fund_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted percentile score per fund from five metrics."""
    t = Tables(spark, root)
    # five metrics read the clean series: it is cleaned and written once instead of five times
    nav = materialize(cleaning.clean_nav(t.nav_history), "clean_nav")
    return risk.composite_fund_score(nav, t.fund_master, cleaning.clean_index(t.index_history))


#: Risk grades that suit each appetite.
APPETITES = {"low": ["Low"], "moderate": ["Moderate"], "high": ["High", "Moderately High", "Very High"]}


def recommend(card: DataFrame, appetite: str, n: int = 3) -> DataFrame:
    grades = APPETITES.get(appetite.strip().lower() if isinstance(appetite, str) else None)
    if grades is None:
        raise ValueError(f"unknown risk appetite: {appetite!r}")
    kept = card.where(F.col("risk_grade").isin(grades))
    top = kept.orderBy(F.col("sharpe_ratio").desc(), F.col("amfi_code")).limit(n)
    w = Window.orderBy(F.col("sharpe_ratio").desc(), F.col("amfi_code"))
    return top.select(F.row_number().over(w).alias("rank"), "amfi_code", "scheme_name", "risk_grade",
                      "sharpe_ratio")


def recommend_funds(spark: SparkSession, root: str, appetite: str = "high", n: int = 3) -> DataFrame:
    """Top ``n`` funds by Sharpe for a risk appetite (low, moderate or high)."""
    return recommend(scorecard_of(spark, root), appetite, n)


RECOMMEND_FUNDS_SQL = "WITH" + SCORECARD_CTE + r"""
SELECT row_number() OVER (ORDER BY sharpe_ratio DESC, amfi_code) AS rank, amfi_code, scheme_name,
       risk_grade, sharpe_ratio
FROM scorecard WHERE risk_grade IN ('High', 'Moderately High', 'Very High')
ORDER BY sharpe_ratio DESC, amfi_code LIMIT 3"""


def recommender_backtest(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """What the recommender would have picked at each quarter end, and how these funds did in the following year.

    ``tier_return`` is the mean return of all funds it could have picked for the appetite.
    """
    t = Tables(spark, root)
    state = materialize(risk.quarterly_state(materialize(cleaning.clean_nav(t.nav_history), "clean_nav")), "quarters")
    rated = risk.enrich_funds(risk.following_year(state), t.fund_master)
    appetite = F.array_compact(F.array(*[F.when(F.col("risk_grade").isin(grades), F.lit(a)) for a, grades in APPETITES.items()]))
    eligible = rated.select("quarter_end", F.explode(appetite).alias("appetite"), "amfi_code", "sharpe_ratio", "next_year_return")
    tiers = eligible.groupBy("quarter_end", "appetite").agg(F.avg("next_year_return").alias("tier_return"))
    best = Window.partitionBy("quarter_end", "appetite").orderBy(F.col("sharpe_ratio").desc(), "amfi_code")
    picks = eligible.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return picks.join(tiers, ["quarter_end", "appetite"]).select(
        "quarter_end", "appetite", "rank", "amfi_code", "sharpe_ratio", "next_year_return", "tier_return")


RECOMMENDER_BACKTEST_SQL = "WITH" + NAV_RETURNS_CTE + "," + FUND_DIM_CTE + rf""",
span AS (SELECT min(nav_date) AS first_date, max(nav_date) AS last_date FROM clean_nav),
quarters AS (
  SELECT CAST(q AS DATE) - 1 AS quarter_end FROM span, unnest(generate_series(date_trunc('quarter', first_date) + INTERVAL 3 MONTH,
         CAST(last_date AS TIMESTAMP), INTERVAL 3 MONTH)) u(q) WHERE last_day(CAST(q AS DATE) - 1 + INTERVAL 1 YEAR) <= last_date),
cards AS (
  SELECT quarter_end, amfi_code, {rnd("CASE WHEN stddev_samp(r) <> 0 THEN avg(r - 0.065 / 252) / stddev_samp(r - 0.065 / 252) * sqrt(252) ELSE 0.0 END", 4)} AS sharpe_ratio
  FROM quarters JOIN nav_r ON nav_date <= quarter_end WHERE r IS NOT NULL GROUP BY 1, 2 HAVING count(r) >= 30),
moves AS (
  SELECT quarter_end, amfi_code, arg_max(nav, nav_date) FILTER (WHERE nav_date <= quarter_end) AS before, max(nav_date) AS latest,
         arg_max(nav, nav_date) AS after
  FROM quarters JOIN clean_nav ON nav_date <= last_day(quarter_end + INTERVAL 1 YEAR) GROUP BY 1, 2),
eligible AS (
  SELECT quarter_end, appetite, amfi_code, sharpe_ratio, CASE WHEN latest > quarter_end THEN (after / before - 1) * 100 END AS next_year_return
  FROM cards JOIN moves USING (quarter_end, amfi_code) JOIN fund_dim USING (amfi_code)
  JOIN (VALUES ('low', 'Low'), ('moderate', 'Moderate'), ('high', 'High'), ('high', 'Moderately High'), ('high', 'Very High')) g(appetite, grade)
    ON grade = risk_category)
SELECT quarter_end, appetite, CAST(row_number() OVER (PARTITION BY quarter_end, appetite ORDER BY sharpe_ratio DESC, amfi_code) AS INTEGER) AS rank,
       amfi_code, sharpe_ratio, next_year_return, avg(next_year_return) OVER (PARTITION BY quarter_end, appetite) AS tier_return
FROM eligible QUALIFY rank <= 3"""


def rebase_100(spark: SparkSession, root: str, years: int = 3, top: int = 5) -> DataFrame:
    """The best-Sharpe funds and every index rebased to 100 over the last ``years`` years."""
    t = Tables(spark, root)
    nav = materialize(cleaning.clean_nav(t.nav_history), "clean_nav")
    # an index can have two closes on one date; the higher one counts
    index = cleaning.clean_index(t.index_history).groupBy("index_name", "date").agg(F.max("close_value").alias("close_value"))
    card = risk.scorecard_metrics(nav)
    best = card.orderBy(F.col("sharpe_ratio").desc(), F.col("amfi_code")).limit(top).select("amfi_code")
    funds_s = nav.join(F.broadcast(best), "amfi_code", "left_semi").select(
        F.col("amfi_code").cast("string").alias("series"), F.col("nav_date").alias("date"),
        F.col("nav").alias("value"))
    idx_s = index.select(F.col("index_name").alias("series"), "date", F.col("close_value").alias("value"))
    series = funds_s.unionByName(idx_s)
    from kosha.operators.investors import attach_scalars
    last = nav.select(F.col("nav_date").alias("d")).unionByName(index.select(F.col("date").alias("d"))).agg(
        F.add_months(F.max("d"), -12 * years).alias("_start"))
    with_start = attach_scalars(series, last)
    return ts.rebase(with_start, F.col("_start"), "series", "date", "value").select("series", "date", "rebased")


REBASE_100_SQL = "WITH" + SCORECARD_CTE + r""",
idx AS (SELECT index_name, date, max(close_value) AS close_value FROM index_history
        WHERE close_value IS NOT NULL GROUP BY 1, 2),
best AS (SELECT amfi_code FROM sc_agg a ORDER BY
         """ + rnd("CASE WHEN se <> 0 THEN me / se * sqrt(252) ELSE 0.0 END", 4) + r""" DESC, amfi_code LIMIT 5),
series AS (SELECT CAST(amfi_code AS VARCHAR) AS series, nav_date AS date, nav AS value FROM clean_nav
           WHERE amfi_code IN (SELECT amfi_code FROM best)
           UNION ALL SELECT index_name, date, close_value FROM idx),
st AS (SELECT CAST(max(d) - INTERVAL 3 YEAR AS DATE) AS s FROM
       (SELECT nav_date AS d FROM clean_nav UNION ALL SELECT date FROM idx)),
kept AS (SELECT series.* FROM series, st WHERE date >= st.s)
SELECT series, date, value / first_value(value) OVER (PARTITION BY series ORDER BY date, value) * 100 AS rebased
FROM kept"""


def top_funds(spark: SparkSession, root: str, metric: str = "sharpe_ratio", n: int | None = 10) -> DataFrame:
    """Funds ranked by Sharpe (scorecard) or CAPM alpha, with names."""
    from pyspark.sql import Window
    if metric == "sharpe_ratio":
        src = scorecard_of(spark, root).select("amfi_code", "scheme_name", F.col("sharpe_ratio").alias("value"))
    elif metric == "alpha":
        src = capm_alpha_beta(spark, root).select("amfi_code", "scheme_name", F.col("alpha").alias("value"))
    else:
        raise ValueError(f"unknown metric: {metric!r}")
    order = [F.col("value").desc(), F.col("amfi_code")]
    src = src.where(F.col("value").isNotNull())
    if n is not None:
        src = src.orderBy(*order).limit(n)
    return src.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "amfi_code", "scheme_name",
                      "value")


TOP_FUNDS_SQL = "WITH" + SCORECARD_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY sharpe_ratio DESC, amfi_code) AS INTEGER) AS rank, amfi_code,
       scheme_name, sharpe_ratio AS value
FROM scorecard WHERE sharpe_ratio IS NOT NULL ORDER BY sharpe_ratio DESC, amfi_code LIMIT 10"""


def riskiest_funds(spark: SparkSession, root: str, what: str = "var", n: int = 10) -> DataFrame:
    """Worst value at risk, most concentrated holdings or longest SIP gaps."""
    from pyspark.sql import Window
    from kosha.operators import investors as inv
    from kosha.operators import market
    t = Tables(spark, root)
    if what == "var":
        src = scorecard_of(spark, root).select(F.col("amfi_code").cast("string").alias("id"),
                                                F.col("var_95_pct").alias("value"))
        order = [F.col("value").asc(), F.col("amfi_code_sort")]
        src = src.withColumn("amfi_code_sort", F.col("id").cast("long"))
    elif what == "hhi":
        src = market.sector_hhi(t.portfolio_holdings, t.fund_master).select(
            F.col("amfi_code").cast("string").alias("id"), F.col("hhi").alias("value"),
            F.col("amfi_code").alias("amfi_code_sort"), "portfolio_date")
        order = [F.col("value").desc(), F.col("amfi_code_sort"), F.col("portfolio_date")]
    elif what == "gap":
        src = inv.sip_continuity(cleaning.clean_transactions(t.investor_transactions)).select(
            F.col("investor_id").alias("id"), F.col("mean_gap_days").alias("value"),
            F.col("investor_id").alias("amfi_code_sort"))
        order = [F.col("value").desc(), F.col("amfi_code_sort")]
    else:
        raise ValueError(f"unknown ranking: {what!r}")
    top = src.where(F.col("value").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id",
                      F.col("value").cast("double").alias("value"))


RISKIEST_FUNDS_SQL = "WITH" + SCORECARD_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY var_95_pct, amfi_code) AS INTEGER) AS rank,
       CAST(amfi_code AS VARCHAR) AS id, var_95_pct AS value
FROM scorecard ORDER BY var_95_pct, amfi_code LIMIT 10"""


def risk_tier_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Mean one-year return and Sharpe per risk grade, best return first."""
    t = Tables(spark, root)
    nav = materialize(cleaning.clean_nav(t.nav_history), "clean_nav")
    card = risk.fund_scorecard(nav, t.fund_master)
    cagr = risk.trailing_cagr(nav, (1,))
    joined = card.join(cagr, "amfi_code", "left")
    out = joined.groupBy("risk_grade").agg(F.count(F.lit(1)).alias("funds"),
                                           (F.avg("cagr_1y") * 100.0).alias("avg_return_1y_pct"),
                                           F.avg("sharpe_ratio").alias("avg_sharpe"))
    return out.orderBy(F.col("avg_return_1y_pct").desc_nulls_last(), F.col("risk_grade"))


RISK_TIER_RANKING_SQL = "WITH" + SCORECARD_CTE + "," + TRAILING_CTE.replace(CLEAN_NAV_CTE + ",", "", 1) + r"""
SELECT risk_grade, count(*) AS funds, avg(cagr_1y) * 100 AS avg_return_1y_pct, avg(sharpe_ratio) AS avg_sharpe
FROM scorecard LEFT JOIN trailing_growth USING (amfi_code) GROUP BY 1 ORDER BY 3 DESC NULLS LAST, 1"""


def chosen_funds(spark: SparkSession, root: str, n: int | None = None,
                 funds_list=None) -> tuple[DataFrame, DataFrame, list[int]]:
    """Clean NAVs of a short list of funds, the list as a table and as codes.

    The list is ``funds_list`` or the ``n`` most observed funds.  Its length is
    bounded by the parameter, so its codes are gathered once and used as
    literals: ``amfi_code IN (...)`` reaches the Parquet scans of later plans,
    which then read only those funds' rows, and the list is not recomputed from
    the whole NAV table at each of its uses.  NAV cleaning works fund by fund,
    so cleaning the chosen funds' rows equals choosing from the clean table.
    """
    if funds_list is None:
        funds_list = [r["amfi_code"] for r in most_observed(clean_nav_of(spark, root), n).collect()]
    codes = [int(x) for x in funds_list]
    chosen = spark.createDataFrame([(x,) for x in codes], "amfi_code long")
    nav = cleaning.clean_nav(Tables(spark, root).nav_history.where(F.col("amfi_code").isin(codes)))
    return nav, chosen, codes


def return_correlation(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Correlation matrix of the most observed funds' daily returns on complete dates."""
    from kosha.operators import portfolio
    nav, chosen, _ = chosen_funds(spark, root, top)
    return portfolio.return_correlation(ts.daily_returns(nav), chosen)


def _complete_cte(k: int) -> str:
    return NAV_RETURNS_CTE + f""",
chosen AS (SELECT amfi_code FROM clean_nav GROUP BY 1 ORDER BY count(*) DESC, amfi_code LIMIT {k}),
picked AS (SELECT * FROM fund_returns WHERE amfi_code IN (SELECT amfi_code FROM chosen)),
full_dates AS (SELECT nav_date FROM picked GROUP BY 1 HAVING count(*) = (SELECT count(*) FROM chosen)),
cr AS (SELECT * FROM picked WHERE nav_date IN (SELECT nav_date FROM full_dates)),
pairs AS (SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b, a.r AS ra, b.r AS rb
          FROM cr a JOIN cr b ON a.nav_date = b.nav_date)"""


RETURN_CORRELATION_SQL = "WITH" + _complete_cte(10) + r""",
st AS (SELECT fund_a, fund_b, covar_samp(ra, rb) AS c, stddev_samp(ra) AS sa, stddev_samp(rb) AS sb
       FROM pairs GROUP BY 1, 2)
SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b,
       CASE WHEN sa <> 0 AND sb <> 0 THEN c / (sa * sb) END AS correlation
FROM chosen a CROSS JOIN chosen b LEFT JOIN st ON st.fund_a = a.amfi_code AND st.fund_b = b.amfi_code"""


def moments_of(spark: SparkSession, root: str, funds_list=None, k: int = 5):
    from kosha.operators import portfolio
    nav, chosen, codes = chosen_funds(spark, root, k, funds_list)
    return nav, chosen, codes, portfolio.return_covariance(ts.daily_returns(nav), chosen)


def return_covariance(spark: SparkSession, root: str, funds_list=None) -> DataFrame:
    """Annualised mean returns and covariance of chosen funds (default: five most observed)."""
    return moments_of(spark, root, funds_list)[3]


RETURN_COVARIANCE_CTE = _complete_cte(5) + r""",
moments AS (SELECT fund_a, fund_b, avg(ra) * 252 AS mean_a, covar_samp(ra, rb) * 252 AS cov
            FROM pairs GROUP BY 1, 2)"""

RETURN_COVARIANCE_SQL = "WITH" + RETURN_COVARIANCE_CTE + "\nSELECT * FROM moments"


def portfolio_scores_of(spark: SparkSession, root: str):
    from kosha.operators import portfolio
    from kosha.plans.investors import clean_tx_of
    _, chosen, codes, moments = moments_of(spark, root)
    # the k x k moment table feeds three joins: written once, it is not recomputed from the NAVs
    moments = materialize(moments, "moments")
    tx = clean_tx_of(spark, root).where(F.col("amfi_code").isin(codes))
    # weights feed the return, the variance self-join and the chosen allocations: written once,
    # the transactions are deduplicated and reduced a single time
    weights = materialize(portfolio.investor_weights(tx, chosen), "weights")
    return chosen, weights, portfolio.score_portfolios(weights, moments)


def portfolio_scores(spark: SparkSession, root: str) -> DataFrame:
    """Return, volatility and Sharpe of each investor's holdings across the five most observed funds."""
    return portfolio_scores_of(spark, root)[2].withColumnRenamed("portfolio", "investor_id")


def _portfolio_cte() -> str:
    from kosha.plans.sql_parts import CLEAN_TX_CTE
    return RETURN_COVARIANCE_CTE + "," + CLEAN_TX_CTE + r""",
w0 AS (SELECT investor_id, amfi_code,
              sum(CASE WHEN transaction_type IN ('SIP', 'Lumpsum') THEN amount_inr
                       WHEN transaction_type = 'Redemption' THEN -amount_inr ELSE 0 END) AS w
       FROM clean_tx WHERE amfi_code IN (SELECT amfi_code FROM chosen) GROUP BY 1, 2),
w1 AS (SELECT *, sum(w) OVER (PARTITION BY investor_id) AS tot, min(w) OVER (PARTITION BY investor_id) AS mn
       FROM w0),
wts AS (SELECT investor_id, amfi_code, CAST(w AS DOUBLE) / tot AS weight FROM w1 WHERE mn >= 0 AND tot > 0),
pr AS (SELECT investor_id, sum(weight * mean_a) AS ret FROM wts JOIN moments m
       ON m.fund_a = wts.amfi_code AND m.fund_b = wts.amfi_code GROUP BY 1),
pv AS (SELECT a.investor_id, sum(a.weight * b.weight * m.cov) AS v FROM wts a JOIN wts b USING (investor_id)
       JOIN moments m ON m.fund_a = a.amfi_code AND m.fund_b = b.amfi_code GROUP BY 1),
scores AS (SELECT investor_id, ret, sqrt(greatest(v, 0.0)) AS vol,
                  CASE WHEN sqrt(greatest(v, 0.0)) <> 0 THEN (ret - 0.065) / sqrt(greatest(v, 0.0)) END AS sharpe
           FROM pr JOIN pv USING (investor_id))"""


PORTFOLIO_SCORES_SQL = "WITH" + _portfolio_cte() + "\nSELECT * FROM scores"


def best_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-Sharpe and minimum-volatility investor portfolios with their fund weights."""
    from kosha.operators import portfolio
    chosen, weights, scores = portfolio_scores_of(spark, root)
    best = portfolio.best_portfolios(scores, weights, chosen)
    return best.withColumnRenamed("portfolio", "investor_id")


BEST_PORTFOLIOS_SQL = "WITH" + _portfolio_cte() + r""",
picks AS (SELECT 'max_sharpe' AS choice, investor_id FROM
            (SELECT investor_id FROM scores WHERE sharpe IS NOT NULL ORDER BY sharpe DESC, investor_id LIMIT 1)
          UNION ALL
          SELECT 'min_vol', investor_id FROM
            (SELECT investor_id FROM scores WHERE vol IS NOT NULL ORDER BY vol, investor_id LIMIT 1))
SELECT p.choice, p.investor_id, c.amfi_code, coalesce(w.weight, 0.0) AS weight
FROM picks p CROSS JOIN chosen c LEFT JOIN wts w ON w.investor_id = p.investor_id AND w.amfi_code = c.amfi_code"""


def projection_bands(spark: SparkSession, root: str, days: int = 1260) -> DataFrame:
    """Lognormal NAV percentile bands per fund for each of the next ``days`` trading days."""
    from kosha.operators import portfolio
    return portfolio.projection_bands(clean_nav_of(spark, root), days)


PROJECTION_BANDS_SQL = "WITH" + NAV_RETURNS_CTE + r""",
st AS (SELECT amfi_code, avg(r) AS mu, stddev_samp(r) AS sg FROM fund_returns GROUP BY 1 HAVING count(r) >= 2),
la AS (SELECT amfi_code, arg_max(nav, nav_date) AS last FROM clean_nav GROUP BY 1),
b AS (SELECT * FROM st JOIN la USING (amfi_code)),
steps AS (SELECT b.*, CAST(t AS INTEGER) AS t FROM b, range(1, 1261) AS r(t))
SELECT amfi_code, t,
  last * exp((mu - sg * sg / 2) * t + sg * sqrt(t) * -1.6448536269514722) AS p5,
  last * exp((mu - sg * sg / 2) * t + sg * sqrt(t) * -1.2815515655446004) AS p10,
  last * exp((mu - sg * sg / 2) * t + sg * sqrt(t) * 0.0) AS p50,
  last * exp((mu - sg * sg / 2) * t + sg * sqrt(t) * 1.2815515655446004) AS p90,
  last * exp((mu - sg * sg / 2) * t + sg * sqrt(t) * 1.6448536269514722) AS p95
FROM steps"""


COMPOSITE_FUND_SCORE_SQL = "WITH" + TRAILING_CTE + "," + FUND_DIM_CTE + r""",
cn AS (SELECT * FROM clean_nav WHERE amfi_code IN (SELECT amfi_code FROM fund_dim)),
rr AS (SELECT amfi_code, nav_date, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1 AS r FROM cn),
fr AS (SELECT * FROM rr WHERE r IS NOT NULL),
sh AS (SELECT amfi_code, CASE WHEN stddev_samp(r) * sqrt(252) <> 0
                             THEN (avg(r) * 252 - 0.065) / (stddev_samp(r) * sqrt(252)) END AS sharpe
       FROM fr GROUP BY 1),
dd AS (SELECT amfi_code, min(nav / pk - 1) AS max_drawdown FROM
       (SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk FROM cn) GROUP BY 1),
""" + index_returns_cte("bench", "IDX 100") + r""",
pairs AS (SELECT f.amfi_code, f.r, b.b FROM fr f JOIN bench b ON f.nav_date = b.date),
ols AS (SELECT amfi_code, CASE WHEN count(*) >= 50 AND var_samp(b) <> 0
                              THEN (avg(r) - covar_samp(r, b) / var_samp(b) * avg(b)) * 252 END AS alpha
        FROM pairs GROUP BY 1),
base AS (SELECT f.amfi_code, t.cagr_3y, sh.sharpe, ols.alpha, d.expense_ratio_pct, dd.max_drawdown
         FROM (SELECT DISTINCT amfi_code FROM cn) f LEFT JOIN trailing_growth t USING (amfi_code)
         LEFT JOIN sh USING (amfi_code) LEFT JOIN ols USING (amfi_code) LEFT JOIN fund_dim d USING (amfi_code)
         LEFT JOIN dd USING (amfi_code)),
rk AS (SELECT *,
  CASE WHEN cagr_3y IS NOT NULL THEN (rank() OVER (ORDER BY cagr_3y) + (count(*) OVER (PARTITION BY cagr_3y) - 1) / 2.0) / count(cagr_3y) OVER () END AS r1,
  CASE WHEN sharpe IS NOT NULL THEN (rank() OVER (ORDER BY sharpe) + (count(*) OVER (PARTITION BY sharpe) - 1) / 2.0) / count(sharpe) OVER () END AS r2,
  CASE WHEN alpha IS NOT NULL THEN (rank() OVER (ORDER BY alpha) + (count(*) OVER (PARTITION BY alpha) - 1) / 2.0) / count(alpha) OVER () END AS r3,
  CASE WHEN expense_ratio_pct IS NOT NULL THEN (rank() OVER (ORDER BY expense_ratio_pct DESC) + (count(*) OVER (PARTITION BY expense_ratio_pct) - 1) / 2.0) / count(expense_ratio_pct) OVER () END AS r4,
  CASE WHEN max_drawdown IS NOT NULL THEN (rank() OVER (ORDER BY max_drawdown) + (count(*) OVER (PARTITION BY max_drawdown) - 1) / 2.0) / count(max_drawdown) OVER () END AS r5
  FROM base)
SELECT amfi_code, cagr_3y, sharpe, alpha, expense_ratio_pct, max_drawdown,
       100 * (0.30 * r1 + 0.25 * r2 + 0.20 * r3 + 0.15 * r4 + 0.10 * r5) AS score FROM rk"""


def compare_indices(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Index closes side by side on the union of their dates (default: every index)."""
    from kosha.operators import market
    index = cleaning.clean_index(Tables(spark, root).index_history)
    if names is None:
        names = sorted(r["index_name"] for r in index.select("index_name").distinct().collect())
    return market.compare_indices(index, names)
