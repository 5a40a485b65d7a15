"""Follow SIP instalments as a stream: which investors have paused, and who came back.

An investor's instalments are kept as one row per day, so repeated and late rows
fall into place.  Reminders are the pauses that nobody has ended yet; one is
withdrawn when an instalment ends or moves its pause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kosha.operators.cleaning import clean_transactions
from kosha.operators.investors import attach_scalars
from kosha.sources.sinks import current_table, current_version, replace_table
from kosha.streaming import keyed


def instalment_days(instalments: DataFrame) -> DataFrame:
    """The highest instalment of each investor and day."""
    return instalments.groupBy("investor_id", "day").agg(F.max("amount_inr").alias("amount_inr"))


def land_instalments(transactions: DataFrame, folder: str, follow: bool = False) -> StreamingQuery:
    """Land the SIP instalments of a stream of raw transactions in ``folder``."""

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        sips = clean_transactions(batch).where(F.col("transaction_type") == "SIP")
        return {"days": instalment_days(sips.withColumnRenamed("transaction_date", "day"))}

    return keyed.land(transactions, folder, split, follow)


def sip_pauses(days: DataFrame, gap: int = 35) -> DataFrame:
    """Instalments followed by more than ``gap`` days without one, up to the latest day of all investors."""
    today = days.agg(F.max("day").alias("today"))
    following = F.lead("day").over(Window.partitionBy("investor_id").orderBy("day"))
    length = F.date_diff(F.coalesce("resumed", "today"), "last_sip")
    return (attach_scalars(days.withColumn("resumed", following).withColumnRenamed("day", "last_sip"), today)
            .select("investor_id", "last_sip", "amount_inr", "resumed", length.alias("days")).where(F.col("days") > gap))


def current_pauses(spark: SparkSession, folder: str, gap: int = 35) -> DataFrame:
    """All pauses of the landed instalments; renews the tables ``reminders`` and ``withdrawn`` in ``folder``.

    ``withdrawn`` holds the reminders of the last list that no longer stand.
    """
    days = keyed.fold(spark, folder, "days", instalment_days, "investor_id string, day date, amount_inr long")
    pauses = sip_pauses(days, gap)
    path = f"{folder}/reminders"
    before = current_table(spark, path) if current_version(spark, path) else None
    replace_table(pauses.where(F.col("resumed").isNull()), path)
    now = current_table(spark, path)
    gone = now.limit(0) if before is None else before.join(now, ["investor_id", "last_sip"], "left_anti")
    replace_table(gone.select(*now.columns), f"{folder}/withdrawn")
    return pauses
