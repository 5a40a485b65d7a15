"""Spark session settings and shared output locations."""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.kosha.output.dir"


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app: str = "kosha", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and the UI off.

    ``master`` and ``shuffle_partitions`` are set only when given, so on a
    cluster the values passed to ``spark-submit`` stay in force (a master set
    in code would override them).  Adaptive query execution coalesces small
    shuffle partitions, splits skewed ones in joins and turns joins into
    broadcasts once the real size of a side is known, so no operator has to
    guess sizes up front; a large ``spark.sql.shuffle.partitions`` is
    therefore safe, small partitions are merged at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.kosha.output.dir`` wins; otherwise the session's warehouse folder,
    which on a cluster is shared storage.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a local session (one machine, as in tests) uses its
    output folder.  A cluster has no safe substitute, because its executors
    share no local folder, so there the setting is required.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named.rstrip("/")
    if re.match(r"local(\[|$)", spark.sparkContext.master):
        return output_path(spark, "_checkpoints")
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def scratch_root(spark: SparkSession) -> str:
    """This application's own folder for intermediate tables, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/kosha-{spark.sparkContext.applicationId}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete the intermediate tables this application has written; frames that read them end with it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_root(spark))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When a file or folder was last changed, in milliseconds; None if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(path).getModificationTime() if files.exists(path) else None


def materialize(df, name: str = "table"):
    """Cut the lineage of ``df`` by writing it as Parquet under the shared checkpoint folder.

    Used where a small derived table feeds many branches of a later plan: the
    branches read the written files instead of recomputing the table, and a
    lost executor re-reads files instead of replaying the lineage.  Each call
    writes a fresh folder, so concurrent jobs never share one;
    ``clear_scratch`` deletes them all once the results are written.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_all(frames: dict, parallel: int = 8) -> dict:
    """``materialize`` several independent frames as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
        done = pool.map(lambda item: (item[0], materialize(item[1], item[0])), frames.items())
        return dict(done)
