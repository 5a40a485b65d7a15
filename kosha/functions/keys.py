"""Company keys: standard tickers and fiscal period labels as column expressions.

Both parsers are plain Spark regular-expression expressions, so they run
inside whole-stage code generation over any number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.functions.numeric import strip_ws


def standard_ticker(col: Column | str) -> Column:
    """Raw company id -> standard ticker, NULL when nothing is left.

    Trim, upper-case, drop a leading ``BSE:``, ``NSE:`` or ``BOM:`` (spaces
    allowed around the colon), drop a trailing ``.NS`` or ``.BO``, then keep
    only ``A-Z``, ``0-9``, ``&`` and ``-``.
    """
    c = F.upper(strip_ws(col))
    c = F.regexp_replace(c, r"^(BSE|NSE|BOM)\s*:\s*", "")
    c = F.regexp_replace(c, r"\.(NS|BO)$", "")
    c = F.regexp_replace(c, r"[^A-Z0-9&-]", "")
    return F.nullif(c, F.lit(""))


# English month names, full or three letters, in calendar order.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]

_MONTH_ALT = "|".join(sorted({n for m in MONTH_NAMES for n in (m, m[:3])}, key=len, reverse=True))
MONTH_YEAR_RE = r"(?i)\b(" + _MONTH_ALT + r")[\s-]*(\d{4})\b"
RANGE_RE = r"(?i)^(FY\s*)?(\d{4})[-/](\d{4}|\d{2})$"
FY_SHORT_RANGE_RE = r"(?i)^FY\s*(\d{2})-(\d{2})$"
FY_YEAR_RE = r"(?i)^FY\s?(\d{4}|\d{2})$"
PLAIN_YEAR_RE = r"^(\d{4})(\.0)?$"
ANY_YEAR_RE = r"\b((19|20)\d{2})\b"


def _two_digit_year(yy: Column) -> Column:
    """Two-digit year: up to 50 is 20xx, otherwise 19xx."""
    v = yy.try_cast("int")
    return F.when(v <= 50, v + 2000).otherwise(v + 1900)


def _march(year: Column) -> Column:
    return F.format_string("%04d-03", year.try_cast("int"))


def _month_number(name: Column) -> Column:
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_NAMES) for x in (F.lit(m[:3]), F.lit(i + 1))])
    return F.element_at(lookup, F.substring(F.lower(name), 1, 3))


def _period_parts(s: Column) -> dict[str, Column]:
    """Regular-expression captures of a trimmed label; an empty capture means no match."""
    def grp(rx, i):
        return F.regexp_extract(s, rx, i)
    return {"_pm_name": grp(MONTH_YEAR_RE, 1), "_pm_year": grp(MONTH_YEAR_RE, 2),
            "_pr_year": grp(RANGE_RE, 2), "_pr_end": grp(RANGE_RE, 3),
            "_pf_end": grp(FY_SHORT_RANGE_RE, 2), "_pf_year": grp(FY_YEAR_RE, 1),
            "_pp_year": grp(PLAIN_YEAR_RE, 1), "_pa_year": grp(ANY_YEAR_RE, 1)}


def _period_from_parts(s: Column, p) -> Column:
    range_y = p("_pr_year").try_cast("int")
    range_s = p("_pr_end")
    s_int = range_s.try_cast("int")
    century_end = F.floor(range_y / 100).try_cast("int") * 100 + s_int
    two_digit_end = F.when(century_end <= range_y, century_end + 100).otherwise(century_end)
    is_month_suffix = ((F.length(range_s) == 2) & (s_int >= 1) & (s_int <= 12)
                       & (s_int != (range_y + 1) % 100))
    range_period = (
        F.when(is_month_suffix, F.format_string("%04d-%02d", range_y, s_int))
        .when(F.length(range_s) == 4, _march(s_int))
        .otherwise(_march(two_digit_end))
    )
    fy_year = p("_pf_year")
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
        .when(F.upper(s) == "TTM", F.lit("TTM"))
        .when(p("_pm_name") != "", F.format_string(
            "%04d-%02d", p("_pm_year").try_cast("int"), _month_number(p("_pm_name"))))
        .when(p("_pr_year") != "", range_period)
        .when(p("_pf_end") != "", _march(_two_digit_year(p("_pf_end"))))
        .when(fy_year != "", _march(F.when(F.length(fy_year) == 2, _two_digit_year(fy_year))
                                    .otherwise(fy_year.try_cast("int"))))
        .when(p("_pp_year") != "", _march(p("_pp_year")))
        .when(p("_pa_year") != "", _march(p("_pa_year")))
    )


def with_standard_period(df: DataFrame, col: str, period: str = "period",
                         rejected: str = "rejected") -> DataFrame:
    """Add the standard period of label column ``col`` and its reject flag.

    Rules, first match wins: blank/NULL -> NULL (not rejected); TTM in any
    case -> TTM; a month name followed by a four-digit year -> that month;
    ``[FY]YYYY-S`` / ``[FY]YYYY/S`` where S in 01-12 that is not the next
    year's two digits -> that month, else March of the end year; ``FYyy-yy``
    -> March of the second year; ``FY yy`` / ``FY yyyy`` -> March of that
    year; ``YYYY`` / ``YYYY.0`` or any standalone 19xx/20xx -> March.
    Anything else has a NULL period and ``rejected`` true.

    The label is trimmed once and each pattern is matched once, in separate
    projections, so the generated code stays small however many tables are
    standardised in one plan.
    """
    t = df.withColumn("_pt", strip_ws(col))
    t = t.withColumns(_period_parts(F.col("_pt")))
    out = t.withColumn(period, _period_from_parts(F.col("_pt"), F.col))
    out = out.withColumn(rejected, F.col("_pt").isNotNull() & (F.col("_pt") != "") & F.col(period).isNull())
    return out.drop("_pt", *_period_parts(F.col("_pt")).keys())


def fiscal_year(period: Column | str) -> Column:
    """Integer fiscal year of a standard period; NULL for TTM."""
    p = F.col(period) if isinstance(period, str) else period
    return F.when(p != "TTM", F.substring(p, 1, 4).try_cast("int"))


def fiscal_month(period: Column | str) -> Column:
    """Closing month (1-12) of a standard period; NULL for TTM."""
    p = F.col(period) if isinstance(period, str) else period
    return F.when(p != "TTM", F.substring(p, 6, 2).try_cast("int"))
