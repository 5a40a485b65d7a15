"""Turn raw documents into packed training sequences.

Each stage works on what the one before has kept.  All but the last return the
columns of ``documents``; the last says where every piece of every document
goes.  ``run`` writes each stage's result and reads it again for the next.

NULL and empty texts are kept by the first two stages; they count as copies of
each other, so one of them remains, as a piece with nothing but its end.  Of
repeated rows with one id all stay or all go.  Only the toxicity stage drops rows without an id.  Tables without rows give results without rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm import decontamination, line_dedup, packing, simhash, toxicity
from kosha.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.score_toxicity(docs, model)["score"] < toxicity.REJECT_SCORE)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already; every document stays, ``n_chars`` follows its text."""
    cut = line_dedup.remove_repeated_lines(docs.withColumnRenamed("removed_lines", "own_removed_lines"))
    n_chars = F.when(F.col("removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(*[
        F.col("own_removed_lines").alias(c) if c == "removed_lines" else c for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    first = F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))
    kept = simhash.group_near_duplicates(docs).where(first).select(F.col("doc_id").alias("kept_id"))
    # a merge join for any size: about as many ids as documents are kept
    return docs.join(kept.hint("merge"), docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that share no passage with the benchmark."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where(F.col("n_hit") > 0).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
