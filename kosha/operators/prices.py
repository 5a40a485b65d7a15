"""Share prices per company and day, and their growth over calendar years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.keys import standard_ticker
from kosha.functions.numeric import nan_to_null
from kosha.operators.cleaning import greatest_row_per_key


def daily_prices(prices: DataFrame) -> DataFrame:
    """One row per standard ticker and date: the one with the highest adjusted close, which has to be above 0."""
    priced = prices.withColumns({"company_id": standard_ticker("company_id"), "adjusted_close": nan_to_null("adjusted_close")})
    others = [c for c in prices.columns if c not in ("company_id", "price_date", "adjusted_close")]
    return greatest_row_per_key(priced.where((F.col("adjusted_close") > 0) & F.col("company_id").isNotNull()),
                                ["company_id", "price_date"], ["adjusted_close", *others])


def yearly_returns(daily: DataFrame) -> DataFrame:
    """Return in percent of shares that are bought at a company's last price of a month and sold twelve months later.

    ``month`` is the first day of the month of the purchase.
    """
    monthly = daily.groupBy("company_id", F.trunc("price_date", "month").alias("month")).agg(
        F.max_by("adjusted_close", "price_date").alias("price"))
    sold = monthly.select("company_id", F.add_months("month", -12).alias("month"), F.col("price").alias("sold"))
    return monthly.join(sold, ["company_id", "month"]).select(
        "company_id", "month", ((F.col("sold") / F.col("price") - 1) * 100).alias("return"))


def price_growth(daily: DataFrame, years: Sequence[int] = (3, 5)) -> DataFrame:
    """Compound yearly growth in percent up to each company's last price, as ``price_cagr_{n}y``.

    It starts from the last price on or before the same day ``n`` years earlier
    (28 February where that year has no 29th), and is NULL if there is none.
    A company's days are bounded by the calendar.
    """
    last = F.max(F.struct("price_date", "adjusted_close")).over(Window.partitionBy("company_id"))
    point = F.struct("price_date", "adjusted_close")
    found = daily.withColumn("last", last).groupBy("company_id").agg(F.first("last").alias("last"), *[
        F.max(F.when(F.col("price_date") <= F.add_months("last.price_date", -12 * n), point)).alias(f"start_{n}") for n in years])

    def growth(start: str) -> Column:
        days = F.date_diff("last.price_date", f"{start}.price_date")
        return (F.pow(F.col("last.adjusted_close") / F.col(f"{start}.adjusted_close"), 365.25 / days) - 1) * 100

    return found.select("company_id", *[growth(f"start_{n}").alias(f"price_cagr_{n}y") for n in years])
