"""Multi-fund statistics: correlation and covariance of returns, portfolio
scoring and lognormal projection bands.

Pairwise work is quadratic in the number of funds chosen, so funds are
chosen first (a bounded list) and pairs are formed by a self-join on date of
the chosen funds' returns only.  Portfolios are long tables
``(portfolio, fund, weight)`` and never leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.numeric import RISK_FREE, TRADING_DAYS
from kosha.operators.timeseries import with_returns

# Standard normal quantiles of the projection bands, by percentile.
NORMAL_QUANTILES = {5: -1.6448536269514722, 10: -1.2815515655446004, 50: 0.0,
                    90: 1.2815515655446004, 95: 1.6448536269514722}


def complete_date_returns(returns: DataFrame, chosen: DataFrame) -> DataFrame:
    """Returns of the chosen funds on the dates where every chosen fund has one."""
    from kosha.operators.investors import attach_scalars
    picked = returns.join(F.broadcast(chosen.select("amfi_code")), "amfi_code", "left_semi")
    k = chosen.agg(F.count_distinct("amfi_code").alias("_k"))
    per_date = picked.groupBy("nav_date").agg(F.count(F.lit(1)).alias("_n"))
    full = attach_scalars(per_date, k).where(F.col("_n") == F.col("_k"))
    return picked.join(full.select("nav_date"), "nav_date", "left_semi")


def ordered_pairs(chosen: DataFrame) -> DataFrame:
    """Every ordered pair ``(fund_a, fund_b)`` of a short list of chosen funds, self-pairs included.

    The list is gathered into one array and exploded twice: no join is planned.
    """
    codes = chosen.agg(F.sort_array(F.collect_list("amfi_code")).alias("_c"))
    return (codes.select(F.explode("_c").alias("fund_a"), "_c")
            .select("fund_a", F.explode("_c").alias("fund_b")))


def _pairs(rets: DataFrame) -> DataFrame:
    a = rets.select("nav_date", F.col("amfi_code").alias("fund_a"), F.col("r").alias("ra"))
    b = rets.select("nav_date", F.col("amfi_code").alias("fund_b"), F.col("r").alias("rb"))
    return a.join(b, "nav_date")


def return_correlation(returns: DataFrame, chosen: DataFrame) -> DataFrame:
    """Pearson correlation for every ordered pair of chosen funds (self-pairs included).

    NULL when either deviation is zero or there are fewer than two dates.
    """
    p = _pairs(complete_date_returns(returns, chosen))
    stats = p.groupBy("fund_a", "fund_b").agg(F.covar_samp("ra", "rb").alias("_c"),
                                              F.stddev_samp("ra").alias("_sa"),
                                              F.stddev_samp("rb").alias("_sb"))
    corr = F.when((F.col("_sa") != 0) & (F.col("_sb") != 0),
                  F.col("_c") / (F.col("_sa") * F.col("_sb")))
    return ordered_pairs(chosen).join(stats, ["fund_a", "fund_b"], "left").select("fund_a", "fund_b", corr.alias("correlation"))


def return_covariance(returns: DataFrame, chosen: DataFrame) -> DataFrame:
    """Annualised mean return of ``fund_a`` and annualised covariance per ordered pair; NULL without common dates."""
    p = _pairs(complete_date_returns(returns, chosen))
    stats = p.groupBy("fund_a", "fund_b").agg(
        (F.avg("ra") * TRADING_DAYS).alias("mean_a"), (F.covar_samp("ra", "rb") * TRADING_DAYS).alias("cov"))
    return ordered_pairs(chosen).join(stats, ["fund_a", "fund_b"], "left")


def score_portfolios(weights: DataFrame, moments: DataFrame, rf: float = RISK_FREE) -> DataFrame:
    """Return ``w.mu``, volatility ``sqrt(w' S w)`` and Sharpe of every portfolio.

    ``weights`` is ``(portfolio, amfi_code, weight)`` already normalised to sum 1;
    ``moments`` is the covariance table of the funds.  A portfolio has at most
    one row per chosen fund, so its self-join is bounded by the fund count
    squared and the moment table is broadcast.
    """
    moments = moments.where(F.col("mean_a").isNotNull())
    means = moments.where(F.col("fund_a") == F.col("fund_b")).select(
        F.col("fund_a").alias("amfi_code"), "mean_a")
    ret = weights.join(F.broadcast(means), "amfi_code").groupBy("portfolio").agg(
        F.sum(F.col("weight") * F.col("mean_a")).alias("ret"))
    wa = weights.select("portfolio", F.col("amfi_code").alias("fund_a"), F.col("weight").alias("wa"))
    wb = weights.select("portfolio", F.col("amfi_code").alias("fund_b"), F.col("weight").alias("wb"))
    var = (wa.join(wb, "portfolio").join(F.broadcast(moments.select("fund_a", "fund_b", "cov")),
                                         ["fund_a", "fund_b"])
           .groupBy("portfolio").agg(F.sum(F.col("wa") * F.col("wb") * F.col("cov")).alias("_var")))
    out = ret.join(var, "portfolio")
    vol = F.sqrt(F.greatest(F.col("_var"), F.lit(0.0)))
    return out.select("portfolio", "ret", vol.alias("vol"),
                      F.when(vol != 0, (F.col("ret") - rf) / vol).alias("sharpe"))


def best_portfolios(scores: DataFrame, weights: DataFrame, funds: DataFrame) -> DataFrame:
    """Maximum-Sharpe and minimum-volatility portfolios with their allocation to every fund.

    Ties go to the smaller portfolio id; funds without a holding get weight 0.
    """
    best = scores.where(F.col("sharpe").isNotNull()).orderBy(
        F.col("sharpe").desc(), F.col("portfolio")).limit(1).select(F.lit("max_sharpe").alias("choice"),
                                                                    "portfolio")
    low = scores.where(F.col("vol").isNotNull()).orderBy(F.col("vol"), F.col("portfolio")).limit(1).select(
        F.lit("min_vol").alias("choice"), "portfolio")
    from kosha.operators.investors import attach_scalars
    codes = funds.agg(F.sort_array(F.collect_list("amfi_code")).alias("_codes"))
    grid = attach_scalars(best.unionByName(low), codes).select(
        "choice", "portfolio", F.explode("_codes").alias("amfi_code"))
    return grid.join(weights, ["portfolio", "amfi_code"], "left").select(
        "choice", "portfolio", "amfi_code", F.coalesce("weight", F.lit(0.0)).alias("weight"))


def projection_bands(nav: DataFrame, days: int = 1260) -> DataFrame:
    """Lognormal NAV percentiles per fund for each future trading day ``t = 1..days``.

    ``nav_t = last * exp((mu - sigma^2 / 2) t + sigma sqrt(t) z_p)`` with the
    fund's daily mean ``mu``, sample deviation ``sigma`` and last clean NAV, all
    from one pass over its series.
    """
    base = with_returns(nav).groupBy("amfi_code").agg(
        F.count("r").alias("_n"), F.avg("r").alias("_mu"), F.stddev_samp("r").alias("_sg"), F.max_by("nav", "nav_date").alias("_last"))
    steps = base.where(F.col("_n") >= 2).select("amfi_code", "_mu", "_sg", "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("t"))
    drift = (F.col("_mu") - F.col("_sg") * F.col("_sg") / 2.0) * F.col("t")
    spread = F.col("_sg") * F.sqrt(F.col("t").cast("double"))
    return steps.select("amfi_code", F.col("t").cast("int"), *[
        (F.col("_last") * F.exp(drift + spread * F.lit(z))).alias(f"p{p}") for p, z in NORMAL_QUANTILES.items()])


def investor_weights(tx: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per investor and chosen fund: purchases minus redemptions, normalised to sum 1.

    Investors with a negative weight or a non-positive total are left out.
    A window per investor is safe here: after the aggregate each investor
    has at most one row per chosen fund.
    """
    from kosha.operators.investors import net_amount
    picked = tx.join(F.broadcast(chosen.select("amfi_code")), "amfi_code", "left_semi")
    per = picked.groupBy(F.col("investor_id").alias("portfolio"), "amfi_code").agg(
        F.sum(net_amount()).alias("_w"))
    inv = Window.partitionBy("portfolio")
    per = per.withColumn("_tot", F.sum("_w").over(inv)).withColumn("_min", F.min("_w").over(inv))
    kept = per.where((F.col("_min") >= 0) & (F.col("_tot") > 0))
    return kept.select("portfolio", "amfi_code", (F.col("_w") / F.col("_tot")).cast("double").alias("weight"))
