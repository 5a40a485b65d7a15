"""Streaming cleaners give the batch results on the same landed files."""

import os
import tempfile

from pyspark.sql import functions as F

from kosha.operators.cleaning import clean_transactions
from kosha.sources.nav_payload import flatten_nav_payloads, read_payloads
from kosha.streaming.landing import start_sink, stream_nav_payloads, stream_transactions


def test_transaction_stream_matches_batch(spark, data_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "investor_transactions.parquet"))
    raw.write.parquet(base + "/in")
    q = start_sink(stream_transactions(spark, base + "/in"), base + "/out", base + "/ck")
    q.awaitTermination()
    got = spark.read.parquet(base + "/out")
    want = clean_transactions(spark.read.parquet(base + "/in"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_payload_stream_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(base + "/in")
    # made-up API responses landed as JSON lines
    with open(base + "/in/part-0.json", "w") as f:
        f.write('{"status": "SUCCESS", "meta": {"scheme_code": "7"}, "data": [{"date": "1-2-2024", "nav": "5"}]}\n')
        f.write('{"status": "FAIL", "meta": {"scheme_code": "8"}, "data": [{"date": "1-2-2024", "nav": "5"}]}\n')
    q = start_sink(stream_nav_payloads(spark, base + "/in"), base + "/out", base + "/ck")
    q.awaitTermination()
    got = spark.read.parquet(base + "/out")
    want = flatten_nav_payloads(read_payloads(spark, base + "/in"))
    assert got.count() == 1
    assert got.exceptAll(want).count() == 0


def test_late_transactions_are_kept(spark, data_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = clean_transactions(spark.read.parquet(os.path.join(data_dir, "odd", "investor_transactions.parquet")))
    row = raw.where("transaction_date is not null").limit(1)
    # made-up dates: the last file to land is five months older than the first
    for day in ("2024-06-30", "2024-06-30", "2024-01-15"):
        row.withColumn("transaction_date", F.lit(day).cast(dict(row.dtypes)["transaction_date"])).write.mode("append").parquet(base + "/in")
        start_sink(stream_transactions(spark, base + "/in"), base + "/out", base + "/ck").awaitTermination()
    days = [str(r[0])[:10] for r in spark.read.parquet(base + "/out").select("transaction_date").collect()]
    assert sorted(days) == ["2024-01-15", "2024-06-30"]
