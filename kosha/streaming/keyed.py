"""Tables that follow a stream, with one row per key.

Every micro-batch leaves its rows, reduced to one per key, in folders that carry
its number.  A batch that runs again after a failure writes the same folders
again, so nothing counts twice.  The table takes in the batches that are new to
it.  The rule that picks or merges the rows of a key has to give the same for any
order and grouping; then neither late arrivals nor the split into batches matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kosha.session import modified_at
from kosha.sources.sinks import current_table, current_version, replace_table
from kosha.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, root: str, name: str, max_files: int = 100) -> DataFrame:
    """A raw table as a stream of its files."""
    # streams take a single file only from a pattern
    pattern = table_path(root, name).removesuffix("t") + "[t]"
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files).parquet(pattern)


def land(stream: DataFrame, folder: str, split: Callable[[DataFrame], dict[str, DataFrame]], follow: bool = False) -> StreamingQuery:
    """Start to land a stream in ``folder``, as the tables that ``split`` makes of each batch.

    A later start goes on where this one has stopped.  By default the stream ends
    when all that has arrived is landed; with ``follow`` it waits for more.
    """

    def write(batch: DataFrame, number: int) -> None:
        for name, rows in split(batch).items():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={number}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer if follow else writer.trigger(availableNow=True)).start()


def fold(spark: SparkSession, folder: str, name: str, merge: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """The rows of all landed batches, one per key by ``merge``; updates the table ``{name}-current`` with new batches."""
    path, landed = f"{folder}/{name}-current", f"{folder}/{name}"
    known = current_table(spark, path) if current_version(spark, path) else spark.createDataFrame([], f"{schema}, batch int")
    if modified_at(spark, landed):
        until = known.agg(F.max("batch")).first()[0]
        new = spark.read.parquet(landed).where(F.col("batch") > (-1 if until is None else until))
        last = new.agg(F.max("batch")).first()[0]
        if last is not None:
            replace_table(merge(known.unionByName(new)).withColumn("batch", F.lit(last)), path)
            known = current_table(spark, path)
    return known.drop("batch")
