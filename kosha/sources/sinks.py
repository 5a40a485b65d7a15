"""Writers: header CSV reports, replaced tables and one folder per group.

A replaced table keeps two versions in folders of their own.  A new version is
written over the older one, and readers take the version that was finished
last.  A table therefore stays readable while it is replaced and after a write
that failed, and it may be computed from itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kosha.session import modified_at

VERSIONS = ("version-a", "version-b")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a header CSV folder with ``df`` (rows keep the frame's order within files)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the version of a replaced table that was finished last; None if there is none.

    Spark leaves a ``_SUCCESS`` file in a folder once all of it is written, and
    removes it first when it writes over the folder.
    """
    finished = {v: modified_at(spark, f"{path}/{v}/_SUCCESS") for v in VERSIONS}
    last = max(VERSIONS, key=lambda v: finished[v] or 0)
    return f"{path}/{last}" if finished[last] else None


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that ``replace_table`` has written to ``path``."""
    version = current_version(spark, path)
    if not version:
        raise FileNotFoundError(path)
    return spark.read.parquet(version)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a derived Parquet table, optionally partitioned (e.g. by period); ``current_table`` reads it."""
    new = VERSIONS[current_version(spark := df.sparkSession, path) == f"{path}/{VERSIONS[0]}"]
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{new}")
    if current_version(spark, path) != f"{path}/{new}":
        raise RuntimeError(f"{path}/{new} isn't marked as finished; mapreduce.fileoutputcommitter.marksuccessfuljobs has to be on")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` has rows for, each as a whole; the others stay as they are.

    The new rows are complete before the first old partition goes.  ``df`` may read the table itself.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
     .parquet(current_version(df.sparkSession, path)))


def replace_tables_counted(tables: Mapping[str, tuple[DataFrame, str]], parallel: int = 8) -> dict[str, int]:
    """Replace several independent Parquet tables at once and return the rows written to each.

    ``tables`` maps a name to ``(frame, path)``.  Each write is its own Spark job,
    submitted from its own thread, so the scheduler runs the jobs side by side and
    a job whose stage has few tasks leaves the other cores to the rest.  Rows are
    counted by an observed metric of the write itself, not by a second pass.
    """
    def write(item: tuple[str, tuple[DataFrame, str]]) -> tuple[str, int]:
        name, (df, path) = item
        obs = Observation(name)
        replace_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
        return name, obs.get["rows"]

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        return dict(pool.map(write, tables.items()))


def write_by_group(df: DataFrame, path: str, key: str, fmt: str = "parquet") -> None:
    """One output folder per value of ``key`` (``key=value`` sub-folders); a large group is written by several tasks."""
    df.hint("rebalance", key).write.mode("overwrite").partitionBy(key).format(fmt).option(
        "header", True).save(path)
