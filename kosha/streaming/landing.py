"""Incremental cleaning of landed files with Structured Streaming.

New NAV payload files and transaction files are picked up as they land.
The per-row steps (payload flattening, type canonicalisation, amount and
date checks) are the same functions the batch jobs use.  Exact repeats are
dropped however late they arrive, and late rows are kept: the state holds every
row seen, so long-running streams want the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.operators.cleaning import canonical_type
from kosha.sources.nav_payload import PAYLOAD_SCHEMA, flatten_nav_payloads
from kosha.sources.tables import INVESTOR_TRANSACTIONS


def stream_nav_payloads(spark: SparkSession, path: str, max_files: int = 100) -> DataFrame:
    """Streaming rows ``(amfi_code, ..., nav_date, nav)`` from payload files landing in ``path``."""
    raw = spark.readStream.schema(PAYLOAD_SCHEMA).option("maxFilesPerTrigger", max_files).json(path)
    return flatten_nav_payloads(raw)


def stream_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Streaming clean transactions from Parquet files landing in ``path``.

    Rows of unknown type, non-positive amount or no date are dropped, and so
    are exact repeats.
    """
    raw = spark.readStream.schema(INVESTOR_TRANSACTIONS).parquet(path)
    kept = raw.where(canonical_type("transaction_type").isNotNull() & (F.col("amount_inr") > 0)
                     & F.col("transaction_date").isNotNull())
    return kept.dropDuplicates(INVESTOR_TRANSACTIONS.fieldNames()).withColumn(
        "transaction_type", canonical_type("transaction_type"))


def start_sink(df: DataFrame, path: str, checkpoint: str, trigger_once: bool = True):
    """Append a cleaned stream to Parquet under ``path`` with its checkpoint folder."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
