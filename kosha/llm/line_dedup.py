"""Remove passages that repeat across a corpus, by overlapping windows of three lines.

Every three consecutive lines of a document are hashed together.  Where the
same window occurs again, in another document or further down in the same one,
the later occurrence is removed: all lines that such windows cover go.  Within a
document, occurrences may overlap; the lines of the first one then stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.session import materialize

WINDOW_LINES = 3


def remove_repeated_lines(documents: DataFrame, lines: int = WINDOW_LINES, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts, and ``removed_lines``.

    The first occurrence is the one with the smallest id, then the highest up.
    A text of fewer lines is one window of all its lines, so a short text that
    repeats a whole other one becomes empty; no row is dropped.  Windows
    without any visible character are never removed.  NULL texts stay NULL.
    Ids are expected to be unique; all other columns are returned as they are,
    but for an earlier ``removed_lines``, which is replaced.
    """
    split = documents.select(F.col(id_column).alias("id"), F.split(F.coalesce(text_column, F.lit("")), "\n").alias("lines"))

    def window(start):
        part = F.slice("lines", start + 1, lines)
        # two hashes make one of 128 bits: at a trillion windows 64 would no longer tell all of them apart
        return F.struct(start.alias("start"), F.xxhash64(part).alias("h"), F.xxhash64(F.lit(1), part).alias("k"),
                        F.exists(part, lambda x: F.trim(x) != "").alias("visible"))

    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - lines, F.lit(0)))
    # written once for both uses; the outer form spares a filter that would hash all windows a second time
    windows = materialize(split.select("id", F.size("lines").alias("n"), F.transform(starts, window).alias("w")).select(
        "id", F.inline_outer("w")).where("visible").select("id", "start", "h", "k"), "windows")
    first = (windows.groupBy("h", "k").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).select("h", "k", "first"))
    # merge joins for any size: their skewed keys are split, so a passage in a third of all documents is no hot spot
    own = F.col("first.id") == F.col("id")
    later = (windows.join(first.hint("merge"), ["h", "k"]).where(F.struct("id", "start") != F.col("first")).groupBy("id").agg(
        F.collect_list(F.when(~own, F.col("start"))).alias("copied"), F.collect_list(F.when(own, F.col("start"))).alias("again"),
        F.collect_set(F.when(own, F.col("first.start"))).alias("kept")))

    def lines_of(starts):
        return F.flatten(F.transform(starts, lambda s: F.sequence(s, s + lines - 1)))

    cuts = later.select(F.col("id").alias("_cut_id"), F.array_union(
        lines_of("copied"), F.array_except(lines_of("again"), lines_of("kept"))).alias("_covered"))
    joined = documents.join(cuts.hint("merge"), documents[id_column] == cuts["_cut_id"], "left")
    text, covered = documents[text_column], cuts["_covered"]
    kept = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(covered, i))
    removed = F.when(covered.isNull(), 0).otherwise(
        F.size(F.array_intersect(covered, F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1))))
    result = {c: documents[c] for c in documents.columns} | {
        text_column: F.when(covered.isNull(), text).otherwise(F.array_join(kept, "\n")), "removed_lines": removed}
    return joined.select(*[v.alias(c) for c, v in result.items()])


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the passages that stand in an earlier document, and the number of lines removed."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents)
