"""Land the responses of a NAV service as they arrive, and keep one current NAV per fund and date.

Which point wins depends on the points alone: neither the order of arrival nor
the split into batches matters, and a response may be late by any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kosha.functions.numeric import strip_ws
from kosha.streaming import keyed

FUND_FIELDS = ["scheme_name", "fund_house", "scheme_type", "scheme_category"]
#: What decides between points of one fund and date, in this order; the greatest wins.
RANKING = ["fetched_at", "payload_id", "nav", *FUND_FIELDS]
DECIMAL_RE = r"^[+-]?(\d+\.?\d*|\.\d+)$"
DAY_FIRST_RE = r"^\d{1,2}-\d{1,2}-\d{4}$"


def payload_points(payloads: DataFrame) -> DataFrame:
    """One row per data point with its ``reason`` to be dropped, if any; a response without points is one row.

    Responses marked ``FAIL`` and those without data hold no points.  Dates are
    written day-month-year, and prices are decimal numbers of any sign.
    """
    failed = F.coalesce(F.col("status") == "FAIL", F.lit(False))
    day = F.when(F.col("date").rlike(DAY_FIRST_RE), F.try_to_date("date", "d-M-yyyy"))
    price = strip_ws("nav")
    points = payloads.select(
        "payload_id", "amfi_code", "fetched_at", *[F.coalesce(F.col(f"meta.{f}"), F.lit("")).alias(f) for f in FUND_FIELDS],
        F.when(failed, "failed response").when(F.coalesce(F.size("data"), F.lit(0)) <= 0, "no data").alias("skipped"),
        F.inline_outer(F.when(~failed, F.col("data"))))
    read = points.withColumns({"nav_date": day, "nav_text": F.col("nav"), "nav": F.when(price.rlike(DECIMAL_RE), price.try_cast("double"))})
    reason = (F.when(F.col("skipped").isNotNull(), F.col("skipped")).when(F.col("nav_date").isNull(), "unreadable date")
              .when(F.col("nav").isNull(), "unreadable price"))
    return read.withColumn("reason", reason).drop("skipped")


def best_points(points: DataFrame) -> DataFrame:
    """One row per fund and date, with the columns of ``RANKING``."""
    best = points.groupBy("amfi_code", "nav_date").agg(F.max(F.struct(*RANKING)).alias("best"))
    return best.select("amfi_code", "nav_date", "best.*")


def land_payloads(payloads: DataFrame, folder: str, follow: bool = False) -> StreamingQuery:
    """Land a stream of responses in ``folder``: their best points, what was dropped and why, and how far each batch got."""

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        points = payload_points(batch)
        return {
            "points": best_points(points.where(F.col("reason").isNull())),
            "dropped": points.where(F.col("reason").isNotNull()).select(
                "payload_id", "amfi_code", "fetched_at", "reason", "date", F.col("nav_text").alias("nav")),
            "batches": batch.agg(F.count(F.lit(1)).alias("payloads"), F.max("fetched_at").alias("latest_fetch")),
        }

    return keyed.land(payloads, folder, split, follow)


def current_navs(spark: SparkSession, folder: str) -> DataFrame:
    """The best point per fund and date of all landed batches."""
    navs = keyed.fold(spark, folder, "points", best_points, (
        "amfi_code long, nav_date date, fetched_at timestamp, payload_id long, nav double, scheme_name string, "
        "fund_house string, scheme_type string, scheme_category string"))
    return navs.select("amfi_code", "nav_date", "nav", *FUND_FIELDS)


def landed_until(spark: SparkSession, folder: str):
    """When the latest landed response was fetched.  It tells how far the service was followed; nothing is discarded by it."""
    return spark.read.parquet(f"{folder}/batches").agg(F.max("latest_fetch")).first()[0]
