"""Stock screener: the one-period universe, the winsorised score, threshold
screens, presets and per-threshold flags.

The universe holds one row per company for the chosen period.  Its winsorising
limits are one row, attached to every company with a broadcast equi-join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.functions.numeric import half_away
from kosha.operators.fundamentals import is_financial
from kosha.operators.investors import attach_scalars
from kosha.operators.quantiles import exact_percentiles, ordered_counts

c = F.col

UNIVERSE_COLUMNS = ["company_id", "company_name", "broad_sector", "sales", "roe", "debt_to_equity",
                    "interest_coverage", "icr_label", "fcf", "pe_ratio", "pb_ratio", "dividend_yield_pct"]

# Score metrics and weights; debt to equity enters as 100 minus its scaled value.
SCORE_WEIGHTS = {"roe": 0.15, "roce": 0.10, "net_margin": 0.10, "fcf": 0.15, "cfo_quality": 0.10,
                 "sales_cagr_5y": 0.10, "net_profit_cagr_5y": 0.10, "debt_to_equity": 0.10,
                 "interest_coverage": 0.05}
FCF_POSITIVE_WEIGHT = 0.05

# Screen filters: name -> (metric column, bound kind).
FILTERS = {
    "roe_min": ("roe", "min"), "fcf_min": ("fcf", "min"), "revenue_cagr_3yr_min": ("sales_cagr_3y", "min"),
    "revenue_cagr_5yr_min": ("sales_cagr_5y", "min"), "pat_cagr_5yr_min": ("net_profit_cagr_5y", "min"),
    "dividend_yield_min": ("dividend_yield_pct", "min"), "sales_min": ("sales", "min"),
    "pe_max": ("pe_ratio", "max"), "pb_max": ("pb_ratio", "max"),
    "dividend_payout_max": ("dividend_payout", "max"), "de_max": ("debt_to_equity", "max"),
    "icr_min": ("interest_coverage", "min"),
}

# The six preset screens.
PRESETS = {
    "quality_compounder": {"roe_min": 15, "de_max": 1, "fcf_min": 0, "revenue_cagr_5yr_min": 10},
    "value_pick": {"pe_max": 25, "pb_max": 5, "de_max": 2, "dividend_yield_min": 0.5},
    "growth_accelerator": {"pat_cagr_5yr_min": 20, "revenue_cagr_5yr_min": 15, "de_max": 2},
    "dividend_champion": {"dividend_yield_min": 2, "dividend_payout_max": 80, "fcf_min": 0},
    "debt_free_blue_chip": {"de_max": 0.01, "roe_min": 12, "sales_min": 5000},
    "turnaround_watch": {"revenue_cagr_3yr_min": 10, "fcf_min": 0, "de_declining": True},
}


def screen_frame(period_metrics: DataFrame, valuations: DataFrame, companies: DataFrame, period: str) -> DataFrame:
    """One row per loaded company with a P&L row for ``period``: its metrics, valuation and name."""
    v = valuations.where(c("year") == period).select("company_id", "pe_ratio", "pb_ratio", "dividend_yield_pct")
    names = companies.select(c("id").alias("company_id"), "company_name")
    return period_metrics.join(v, "company_id", "left").join(names, "company_id", "left")


def screen_universe(frame: DataFrame) -> DataFrame:
    return frame.select(*UNIVERSE_COLUMNS)


def with_winsorized_score(frame: DataFrame) -> DataFrame:
    """Add ``score`` (0-100): each metric NULL->0, clipped to its P10-P90 and scaled, then weighted.

    A metric NULL for every company is left out and the weights renormalised;
    the FCF-positive term always counts.
    """
    long = frame.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(c(m).cast("double"), F.lit(0.0)).alias("value"))
        for m in SCORE_WEIGHTS])))
    limits = exact_percentiles(long, ["metric"], "value", [0.1, 0.9])
    bounds = limits.agg(*[F.max(F.when(c("metric") == m, F.array("p0", "p1"))).alias(f"_p_{m}") for m in SCORE_WEIGHTS])
    known = frame.agg(*[F.count(c(m)).alias(f"_n_{m}") for m in SCORE_WEIGHTS])
    f = attach_scalars(attach_scalars(frame, bounds), known)
    total = F.lit(FCF_POSITIVE_WEIGHT) * F.when(F.coalesce(c("fcf"), F.lit(-1.0)) > 0, 100.0).otherwise(0.0)
    used = F.lit(FCF_POSITIVE_WEIGHT)
    for m, w in SCORE_WEIGHTS.items():
        p10, p90 = c(f"_p_{m}")[0], c(f"_p_{m}")[1]
        v0 = F.coalesce(c(m).cast("double"), F.lit(0.0))
        scaled = F.when(p90 == p10, F.lit(50.0)).otherwise(
            (F.least(F.greatest(v0, p10), p90) - p10) / (p90 - p10) * 100.0)
        if m == "debt_to_equity":
            scaled = 100.0 - scaled
        present = c(f"_n_{m}") > 0
        total = total + F.when(present, scaled * w).otherwise(0.0)
        used = used + F.when(present, F.lit(w)).otherwise(0.0)
    return f.select(*frame.columns, half_away(total / used, 2).alias("score"))


def _check_filters(filters: Mapping[str, object]) -> None:
    unknown = [k for k in filters if k not in FILTERS and k != "de_declining"]
    if unknown:
        raise ValueError(f"unknown screen filters: {unknown}")


def filter_condition(filters: Mapping[str, object]) -> Column:
    """AND of the filters; NULL fails, except financials pass ``de_max`` and Debt Free passes ``icr_min``."""
    _check_filters(filters)
    cond = F.lit(True)
    for name, bound in filters.items():
        if name == "de_declining":
            if bound:
                cond = cond & (c("prior_debt_to_equity").isNull()
                               | F.coalesce(c("debt_to_equity") < c("prior_debt_to_equity"), F.lit(False)))
            continue
        col, kind = FILTERS[name]
        ok = (c(col) >= F.lit(bound)) if kind == "min" else (c(col) <= F.lit(bound))
        ok = F.coalesce(ok, F.lit(False))
        if name == "de_max":
            ok = ok | is_financial(c("broad_sector"))
        if name == "icr_min":
            ok = ok | F.coalesce(c("icr_label") == "Debt Free", F.lit(False))
        cond = cond & ok
    return cond


def stock_screen(scored: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Companies passing every filter, by score descending (ties: smaller ticker)."""
    return scored.where(filter_condition(filters)).select("company_id", "company_name", "score").orderBy(
        c("score").desc_nulls_last(), c("company_id"))


def screen_presets(scored: DataFrame, presets: Mapping[str, Mapping] = PRESETS, low: int = 5, high: int = 50) -> DataFrame:
    """Hits per preset with their figures and score.

    Status OK for ``low``..``high`` hits, else WARN; empty presets keep one
    row.  All presets are evaluated in one pass: each company gets the array
    of the presets it passes, which is exploded.
    """
    names = scored.sparkSession.createDataFrame([(n,) for n in presets], "preset string")
    matched = F.array_compact(F.array(*[F.when(filter_condition(f), F.lit(n)) for n, f in presets.items()]))
    figures = [*UNIVERSE_COLUMNS, *[m for m in SCORE_WEIGHTS if m not in UNIVERSE_COLUMNS], "score"]
    hits = scored.select(*figures, F.explode(matched).alias("preset"))
    counts = hits.groupBy("preset").agg(F.count(F.lit(1)).alias("hits"))
    out = names.join(hits, "preset", "left").join(counts, "preset", "left")
    n = F.coalesce(c("hits"), F.lit(0)).cast("long")
    return out.withColumns({"hits": n, "status": F.when((n >= low) & (n <= high), "OK").otherwise("WARN")})


def preset_returns(priced: DataFrame, presets: Mapping[str, Mapping] = PRESETS) -> DataFrame:
    """Hits, priced hits and their mean return for every ``period`` and preset, beside the mean of all companies.

    ``priced`` has the metrics of each company and period, and ``return`` where
    its shares have prices.  Periods without any priced company are left out.
    All presets come from one aggregate.
    """
    results = [F.struct(F.lit(n).alias("preset"), F.count_if(hit).alias("hits"), F.count(F.when(hit, c("return"))).alias("priced"),
                        F.avg(F.when(hit, c("return"))).alias("mean_return"))
               for n, hit in ((n, filter_condition(f)) for n, f in presets.items())]
    found = priced.groupBy("period").agg(F.avg("return").alias("universe_return"), F.array(*results).alias("_presets"))
    return found.where(c("universe_return").isNotNull()).select("period", F.inline("_presets"), "universe_return")


REPORT_COLUMNS = ["company_id", "company_name", "broad_sector", "roe", "roce", "net_margin", "debt_to_equity", "interest_coverage",
                  "asset_turnover", "fcf", "sales_cagr_5y", "net_profit_cagr_5y", "eps_cagr_5y", "cfo_quality",
                  "capex_intensity", "pe_ratio", "pb_ratio", "dividend_yield_pct", "dividend_payout", "score"]


def passed_presets(presets: Mapping[str, Mapping]) -> Column:
    """Names of the presets whose filters a company passes, in alphabetical order."""
    return F.array_compact(F.array(*[F.when(filter_condition(presets[n]), F.lit(n)) for n in sorted(presets)]).cast("array<string>"))


def screener_report(scored: DataFrame, presets: Mapping[str, Mapping] = PRESETS) -> DataFrame:
    """Every company that passes a preset, with its figures and its position by score (ties: smaller ticker)."""
    hits = scored.select(*REPORT_COLUMNS, F.explode(passed_presets(presets)).alias("preset"))
    places = ordered_counts(hits.withColumn("_place", F.struct((-c("score")).alias("s"), "company_id")), ["preset"], "_place")
    return hits.join(places.select("preset", c("_place.company_id").alias("company_id"), (c("_before") + 1).alias("position")),
                     ["preset", "company_id"]).select("preset", "position", *REPORT_COLUMNS)


def threshold_flags(frame: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Pass/fail of each plain threshold for each company that the filters select, without exemptions; NULL metrics give no row."""
    _check_filters(filters)
    plain = {k: v for k, v in filters.items() if k != "de_declining"}
    if not plain:
        return frame.sparkSession.createDataFrame([], "company_id string, filter string, value double, passed boolean")
    rows = frame.where(filter_condition(filters))
    items = []
    for name, bound in plain.items():
        col, kind = FILTERS[name]
        v = c(col).cast("double")
        passed = (v >= F.lit(float(bound))) if kind == "min" else (v <= F.lit(float(bound)))
        items.append(F.struct(F.lit(name).alias("filter"), v.alias("value"), passed.alias("passed")))
    long = rows.select("company_id", F.inline(F.array(*items)))
    return long.where(c("value").isNotNull())
