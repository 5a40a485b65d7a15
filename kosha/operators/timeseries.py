"""Ordered per-series operators over long tables ``(key, date, value)``.

Every window here is partitioned by the series key.  A fund or index series
holds at most one row per trading day, so a partition stays bounded by the
calendar however many funds the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.numeric import SQRT_252


def _w(key: str | Sequence[str], date: str) -> Window:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(date)


def _cum(key, date) -> Window:
    return _w(key, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_returns(series: DataFrame, key: str = "amfi_code", date: str = "nav_date",
                 value: str = "nav", out: str = "r") -> DataFrame:
    """Add ``value / previous value - 1`` against the series' own previous row (NULL on the first).

    Rows are ordered by date, then value, so two different values on one date
    (possible in raw index closes) still give one fixed order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    prev = F.lag(value).over(Window.partitionBy(*keys).orderBy(date, value))
    return series.withColumn(out, F.try_divide(F.col(value), prev) - F.lit(1.0))


def daily_returns(series: DataFrame, key: str = "amfi_code", date: str = "nav_date",
                  value: str = "nav") -> DataFrame:
    """One row per series and date except the first: ``(key, date, r)``."""
    return with_returns(series, key, date, value).where(F.col("r").isNotNull()).select(key, date, "r")


def index_returns(index: DataFrame, name: str | None = None) -> DataFrame:
    """Daily returns of index closes: ``(index_name, date, b)``; of several closes on one date the highest counts."""
    src = (index if name is None else index.where(F.col("index_name") == name)).where(F.col("close_value").isNotNull())
    src = src.groupBy("index_name", "date").agg(F.max("close_value").alias("close_value"))
    return (with_returns(src, "index_name", "date", "close_value", "b")
            .where(F.col("b").isNotNull()).select("index_name", "date", "b"))


def align_benchmark(returns: DataFrame, bench: DataFrame, date: str = "nav_date", how: str = "inner") -> DataFrame:
    """Pair fund returns with benchmark returns of the same date; a left join keeps the other returns too.

    The benchmark side is one index, at most one row per calendar day, so
    its size is bounded by the date span and it is broadcast.
    """
    b = F.broadcast(bench.select(F.col("date").alias(date), "b"))
    return returns.join(b, date, how)


def drawdown(series: DataFrame, key: str = "amfi_code", date: str = "nav_date",
             value: str = "nav") -> DataFrame:
    """Running peak, drawdown ``value / peak - 1`` and the series' worst drawdown."""
    peak = F.max(value).over(_cum(key, date))
    out = series.withColumn("peak", peak).withColumn("drawdown", F.col(value) / F.col("peak") - 1.0)
    return out.withColumn("max_drawdown", F.min("drawdown").over(Window.partitionBy(key)))


def rolling_sharpe(returns: DataFrame, n: int = 90, key: str = "amfi_code",
                   date: str = "nav_date", r: str = "r") -> DataFrame:
    """``mean / sd * sqrt(252)`` over the last ``n`` return rows; full windows only."""
    w = _w(key, date).rowsBetween(-(n - 1), Window.currentRow)
    out = returns.select(key, date, F.avg(r).over(w).alias("_m"), F.stddev_samp(r).over(w).alias("_s"),
                         F.count(r).over(w).alias("_n"))
    return (out.where(F.col("_n") == n)
            .select(key, date, F.when(F.col("_s") != 0, F.col("_m") / F.col("_s") * SQRT_252)
                    .alias("sharpe")))


def rebase(series: DataFrame, start: Column, key: str, date: str, value: str,
           out: str = "rebased") -> DataFrame:
    """Rows dated on or after ``start``: value over the series' first such value, times 100."""
    kept = series.where(F.col(date) >= start)
    first = F.first(value).over(Window.partitionBy(key).orderBy(date, value)
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kept.withColumn(out, F.col(value) / first * 100.0)


def series_landmarks(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """First, last and peak value with their dates (earliest peak), and the row count."""
    return df.groupBy(key).agg(
        F.min(date).alias("first_date"), F.min_by(value, date).alias("first_value"),
        F.max(date).alias("last_date"), F.max_by(value, date).alias("last_value"),
        F.min_by(date, F.struct(-F.col(value), F.col(date))).alias("peak_date"),
        F.max(value).alias("peak_value"), F.count(F.lit(1)).alias("rows"))
