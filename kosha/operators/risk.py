"""Fund risk and return metrics from clean NAV series.

The per-fund lag, running maximum, partition percentile and the final
aggregate all partition by ``amfi_code``, so Spark plans them over a single
exchange on the fund.  Benchmarks are single-index series (bounded by the
calendar) and are broadcast to the fund returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.numeric import RISK_FREE, SQRT_252, TRADING_DAYS, half_away
from kosha.operators import timeseries as ts
from kosha.operators.cleaning import fund_dimension
from kosha.operators.investors import attach_scalars
from kosha.operators.quantiles import fractional_ranks


def _daily_rf(rf: float) -> Column:
    return F.lit(rf / TRADING_DAYS)


def annualized_stats(returns: DataFrame, rf: float = RISK_FREE) -> DataFrame:
    """Per fund: returns, ``mean*252``, ``sd*sqrt(252)`` and the clipped Sortino.

    Clipped Sortino = ``(mean*252 - rf) / (sd(min(r, 0)) * sqrt(252))`` with gains
    counted as zeros; NULL when that deviation is zero or undefined.
    """
    downside = F.stddev_samp(F.least(F.col("r"), F.lit(0.0)))
    out = returns.groupBy("amfi_code").agg(
        F.count("r").alias("returns"), F.avg("r").alias("_m"), F.stddev_samp("r").alias("_s"),
        downside.alias("_d"))
    return out.select(
        "amfi_code", "returns", (F.col("_m") * TRADING_DAYS).alias("ann_return"),
        (F.col("_s") * SQRT_252).alias("ann_volatility"),
        F.when(F.col("_d") != 0, (F.col("_m") * TRADING_DAYS - rf) / (F.col("_d") * SQRT_252))
        .alias("sortino_clipped"))


def enrich_funds(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Left lookup of name, house, category and risk grade from the fund dimension.

    A missing name becomes the code as text and other missing attributes
    ``Unknown``.  The dimension has one row per fund; Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    dim = fund_dimension(funds).select("amfi_code", "scheme_name", "fund_house", "category",
                                       F.col("risk_category").alias("risk_grade"))
    out = df.join(dim, "amfi_code", "left")
    return out.withColumns({
        "scheme_name": F.coalesce("scheme_name", F.col("amfi_code").cast("string")),
        "fund_house": F.coalesce("fund_house", F.lit("Unknown")),
        "category": F.coalesce("category", F.lit("Unknown")),
        "risk_grade": F.coalesce("risk_grade", F.lit("Unknown")),
    })


SCORECARD_COLUMNS = ["amfi_code", "scheme_name", "fund_house", "category", "risk_grade",
                     "sharpe_ratio", "sortino_ratio", "max_drawdown_pct", "var_95_pct", "cvar_pct",
                     "cagr_pct", "observations"]


def scorecard_metrics(nav: DataFrame, rf: float = RISK_FREE, min_returns: int = 30) -> DataFrame:
    """Per-fund Sharpe, Sortino, VaR, CVaR, CAGR, drawdown and observation count.

    ``nav`` is a clean series ``(amfi_code, nav_date, nav)``.  Funds with fewer
    than ``min_returns`` returns are left out.  CAGR and drawdown start at the
    second NAV, the first row that has a return.
    """
    w = Window.partitionBy("amfi_code").orderBy("nav_date")
    fund = Window.partitionBy("amfi_code")
    with_r = ts.with_returns(nav)
    peak = F.max(F.when(F.col("r").isNotNull(), F.col("nav"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (with_r.withColumn("_peak", peak)
            .where(F.col("r").isNotNull())
            .withColumn("_var", F.percentile("r", 0.05).over(fund)))
    e = F.col("r") - _daily_rf(rf)
    agg = rows.groupBy("amfi_code").agg(
        F.count("r").alias("n"), F.avg(e).alias("_me"), F.stddev_samp(e).alias("_se"),
        F.stddev_samp(F.when(e < 0, e)).alias("_sd"), F.first("_var").alias("_var"),
        F.avg(F.when(F.col("r") <= F.col("_var"), F.col("r"))).alias("_cvar"),
        F.min_by("nav", "nav_date").alias("_second"), F.max_by("nav", "nav_date").alias("_last"),
        F.min(F.col("nav") / F.col("_peak") - 1.0).alias("_dd"))
    agg = agg.where(F.col("n") >= min_returns)
    return agg.select(
        "amfi_code",
        sharpe_ratio(F.col("_me"), F.col("_se")).alias("sharpe_ratio"),
        sharpe_ratio(F.col("_me"), F.col("_sd")).alias("sortino_ratio"),
        half_away(F.col("_dd") * 100.0, 2).alias("max_drawdown_pct"),
        half_away(F.col("_var") * 100.0, 4).alias("var_95_pct"),
        half_away(F.col("_cvar") * 100.0, 4).alias("cvar_pct"),
        half_away((F.pow(F.col("_last") / F.col("_second"), F.lit(float(TRADING_DAYS)) / F.col("n"))
                   - 1.0) * 100.0, 2).alias("cagr_pct"),
        F.col("n").alias("observations"))


def sharpe_ratio(mean: Column, deviation: Column) -> Column:
    """Yearly Sharpe ratio of daily excess returns; 0 for a flat series."""
    return half_away(F.when(deviation != 0, mean / deviation * SQRT_252).otherwise(0.0), 4)


def quarterly_state(nav: DataFrame, rf: float = RISK_FREE) -> DataFrame:
    """What was known of each fund at every quarter end: number of returns, Sharpe ratio, last NAV and its date.

    One pass over each series carries the running moments; a row stands for all
    quarter ends up to the fund's next NAV.
    """
    w = Window.partitionBy("amfi_code").orderBy("nav_date")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = F.col("r") - _daily_rf(rf)
    running = ts.with_returns(nav).select(
        "amfi_code", "nav_date", "nav", F.lead("nav_date").over(w).alias("_next"), F.count("r").over(so_far).alias("returns"),
        sharpe_ratio(F.avg(e).over(so_far), F.stddev_samp(e).over(so_far)).alias("sharpe_ratio"))
    span = nav.agg(F.min("nav_date").alias("_first"), F.max("nav_date").alias("_last"))
    ends = F.transform(F.sequence(F.trunc("_first", "quarter"), F.trunc("_last", "quarter"), F.expr("INTERVAL 3 MONTH")),
                       lambda q: F.last_day(F.add_months(q, 2)))
    known = F.filter("_ends", lambda q: (q >= F.col("nav_date")) & (q < F.coalesce("_next", F.date_add("_last", 1))))
    return attach_scalars(running, span.select("_last", ends.alias("_ends"))).select(
        F.explode(known).alias("quarter_end"), "amfi_code", "nav_date", "nav", "returns", "sharpe_ratio")


def following_year(state: DataFrame, min_returns: int = 30) -> DataFrame:
    """Funds with enough returns at each quarter end that lies a year back, and their return in percent in that year."""
    after = state.select(F.last_day(F.add_months("quarter_end", -12)).alias("quarter_end"), "amfi_code",
                         F.col("nav").alias("_after"), F.col("nav_date").alias("_latest"))
    years = after.select("quarter_end").distinct()
    moved = F.when(F.col("_latest") > F.col("quarter_end"), (F.col("_after") / F.col("nav") - 1) * 100)
    return (state.where(F.col("returns") >= min_returns).join(years, "quarter_end", "left_semi")
            .join(after, ["quarter_end", "amfi_code"], "left").select("quarter_end", "amfi_code", "sharpe_ratio", moved.alias("next_year_return")))


def fund_scorecard(nav: DataFrame, funds: DataFrame, rf: float = RISK_FREE,
                   min_returns: int = 30) -> DataFrame:
    """Scorecard with fund attributes, sorted by Sharpe descending (ties: lower code)."""
    metrics = scorecard_metrics(nav, rf, min_returns)
    return (enrich_funds(metrics, funds).select(*SCORECARD_COLUMNS)
            .orderBy(F.col("sharpe_ratio").desc(), F.col("amfi_code")))


def benchmark_moments(nav: DataFrame, index: DataFrame, benchmark: str) -> DataFrame:
    """Moments of each fund's daily returns and the index returns of the same dates; ``pairs`` is their number, 0 included."""
    paired = ts.align_benchmark(ts.daily_returns(nav), ts.index_returns(index, benchmark), how="left")
    return paired.groupBy("amfi_code").agg(
        F.count("b").alias("pairs"), F.covar_samp("r", "b").alias("_cov"), F.var_samp("b").alias("_vb"),
        F.avg(F.when(F.col("b").isNotNull(), F.col("r"))).alias("_mr"), F.avg("b").alias("_mb"),
        F.stddev_samp(F.col("r") - F.col("b")).alias("_gap"))


def capm_alpha_beta(nav: DataFrame, funds: DataFrame, index: DataFrame, benchmark: str = "IDX 50",
                    rf: float = RISK_FREE, min_pairs: int = 30) -> DataFrame:
    """CAPM beta ``cov(r, b)/var(b)`` (0 at zero variance) and annualised alpha in percent.

    Both NULL unless a fund has more than ``min_pairs`` date-matched pairs.
    """
    stats = benchmark_moments(nav, index, benchmark)
    beta = F.when(F.col("_vb") == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("_cov"), F.col("_vb")))
    drf = _daily_rf(rf)
    stats = stats.select("amfi_code", "pairs", beta.alias("_beta"), "_mr", "_mb")
    alpha = (F.col("_mr") - drf - F.col("_beta") * (F.col("_mb") - drf)) * TRADING_DAYS * 100.0
    ok = F.col("pairs") > min_pairs
    out = stats.select("amfi_code", F.when(ok, alpha).alias("alpha"), F.when(ok, F.col("_beta")).alias("beta"))
    return enrich_funds(out, funds).select("amfi_code", "scheme_name", "alpha", "beta")


def ols_alpha_beta(nav: DataFrame, index: DataFrame, benchmark: str = "IDX 100",
                   min_pairs: int = 50) -> DataFrame:
    """Least squares ``r = a + beta * b``: beta = slope, alpha = a * 252 (fraction), no risk-free rate."""
    ok = (F.col("pairs") >= min_pairs) & (F.col("_vb") != 0)
    slope = F.try_divide(F.col("_cov"), F.col("_vb"))
    intercept = F.col("_mr") - slope * F.col("_mb")
    return benchmark_moments(nav, index, benchmark).select(
        "amfi_code", F.when(ok, intercept * TRADING_DAYS).alias("alpha"), F.when(ok, slope).alias("beta"), "pairs")


def tracking_error(nav: DataFrame, index: DataFrame, benchmark: str = "IDX 100") -> DataFrame:
    """``sd(r - b) * sqrt(252)`` on common dates; NULL with fewer than two pairs."""
    return benchmark_moments(nav, index, benchmark).select(
        "amfi_code", "pairs", (F.col("_gap") * SQRT_252).alias("tracking_error"))


def trailing_cagr(nav: DataFrame, horizons=(1, 3, 5)) -> DataFrame:
    """Per fund ``(end/start)^(365.25/days) - 1`` for each horizon in years.

    ``start`` is the first NAV on or after the fund's own last date minus the
    horizon (a forward as-of lookup); NULL if days or the start NAV are not positive.
    """
    fund = Window.partitionBy("amfi_code")
    tagged = nav.withColumn("_end", F.max("nav_date").over(fund))
    aggs = [F.max_by("nav", "nav_date").alias("_end_nav"), F.max("nav_date").alias("_end_date")]
    for h in horizons:
        on_or_after = F.when(F.col("nav_date") >= F.add_months(F.col("_end"), -12 * h), F.col("nav_date"))
        aggs += [F.min(on_or_after).alias(f"_sd{h}"), F.min_by("nav", on_or_after).alias(f"_sn{h}")]
    agg = tagged.groupBy("amfi_code").agg(*aggs)
    cols = ["amfi_code"]
    for h in horizons:
        days = F.datediff(F.col("_end_date"), F.col(f"_sd{h}"))
        ok = (days > 0) & (F.col(f"_sn{h}") > 0)
        cols.append(F.when(ok, F.pow(F.col("_end_nav") / F.col(f"_sn{h}"), F.lit(365.25) / days) - 1.0)
                    .alias(f"cagr_{h}y"))
    return agg.select(*cols)


def composite_fund_score(nav: DataFrame, funds: DataFrame, index: DataFrame,
                         rf: float = RISK_FREE, benchmark: str = "IDX 100") -> DataFrame:
    """100 x weighted fractional ranks of five fund metrics; NULL if any metric is NULL.

    Weights: 3-year CAGR 0.30, Sharpe 0.25, regression alpha 0.20, expense ratio
    (lower is better) 0.15, max drawdown 0.10.  Ranks run over one row per fund.
    """
    dim = fund_dimension(funds).select("amfi_code", "expense_ratio_pct")
    clean = nav.join(dim.select("amfi_code"), "amfi_code", "left_semi")
    r = ts.daily_returns(clean)
    sharpe = r.groupBy("amfi_code").agg(F.avg("r").alias("_m"), F.stddev_samp("r").alias("_s")).select(
        "amfi_code", F.try_divide(F.col("_m") * TRADING_DAYS - rf, F.col("_s") * SQRT_252).alias("sharpe"))
    dd = ts.drawdown(clean).groupBy("amfi_code").agg(F.min("drawdown").alias("max_drawdown"))
    cagr = trailing_cagr(clean, (3,)).select("amfi_code", "cagr_3y")
    alpha = ols_alpha_beta(clean, index, benchmark).select("amfi_code", "alpha")
    base = (clean.select("amfi_code").distinct()
            .join(cagr, "amfi_code", "left").join(sharpe, "amfi_code", "left")
            .join(alpha, "amfi_code", "left").join(dim, "amfi_code", "left")
            .join(dd, "amfi_code", "left"))
    ranked = fractional_ranks(base, "amfi_code", {
        "cagr_3y": True, "sharpe": True, "alpha": True, "expense_ratio_pct": False, "max_drawdown": True})
    score = 100.0 * (0.30 * F.col("cagr_3y_rank") + 0.25 * F.col("sharpe_rank") + 0.20 * F.col("alpha_rank")
                     + 0.15 * F.col("expense_ratio_pct_rank") + 0.10 * F.col("max_drawdown_rank"))
    return ranked.select("amfi_code", "cagr_3y", "sharpe", "alpha", "expense_ratio_pct", "max_drawdown",
                         score.alias("score"))
