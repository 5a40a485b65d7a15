"""Numeric helpers: rounding, safe ratios and the market constants."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trading days in a year and the annual risk-free rate used by the risk metrics.
TRADING_DAYS = 252
RISK_FREE = 0.065
SQRT_252 = math.sqrt(TRADING_DAYS)


def half_away(col: Column | str, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` places.

    Spark's ``round`` rounds the decimal form of a double half up, so
    ``2.675`` gives ``2.68`` and ``-2.675`` gives ``-2.68``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, digits)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL (NaN sorts above every number in Spark)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is zero or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, NULL when den is zero."""
    return ratio(num, den) * F.lit(100.0)


def strip_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space, tabs and newlines included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")
