"""Benchmark decontamination: find every passage of a benchmark item inside training documents.

An item is cut into windows of ``window`` consecutive words (a shorter item is
one window).  A document is contaminated where one of these windows occurs
word for word.  The search is a prefix-filtered set join:

1. the shingles (word pairs) of the items are counted over the whole corpus;
2. a window can only occur where its rarest shingle does, so each window is
   indexed under that one shingle, and neighbouring windows that share it form
   one entry;
3. document shingles are joined with these entries, in blocks small enough to
   send to every executor; a match fixes where the windows would have to start,
   and starts outside the document are discarded;
4. the surviving windows are compared with the document word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.common import blocks, words
from kosha.session import materialize

WINDOW = 10


def _shingles(source: DataFrame, keep: list[str]) -> DataFrame:
    """One row per word position: the hashes of the word pair that starts there and of the word alone."""
    w = F.col("words")
    pairs = F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda x, y: F.xxhash64(x, y))
    # the pairs are a column of their own, so that exploding them stays in generated code, where a
    # document's words are passed on by reference and copied only for the rows that a join keeps;
    # the outer form spares a filter on the size of the pairs, which would compute them twice
    return source.select(*keep, F.size(w).alias("n_words"), pairs.alias("pairs")).select(
        *keep, "n_words", F.posexplode_outer("pairs").alias("pos", "shingle")).where(F.col("shingle").isNotNull())


def benchmark_entries(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """Search entries: a shingle, its place in the item, and the words of all windows indexed under it."""
    n = F.greatest(F.size("words") - window, F.lit(0))
    placed = _shingles(items, ["item_id", "row"]).join(counts, "shingle", "left").select(
        "row", "pos", "shingle", F.coalesce("n", F.lit(0)).alias("n"))
    starts = items.select("row", F.least(F.size("words"), F.lit(window)).alias("len"),
                          F.explode(F.sequence(F.lit(0), n)).alias("start"))
    # a window of one word has only the shingle of that word and nothing
    inside = starts.join(placed, "row").where(
        (F.col("pos") >= F.col("start"))
        & (F.col("pos") < F.col("start") + F.greatest(F.col("len") - 1, F.lit(1))))
    rarest = (inside.groupBy("row", "len", "start").agg(F.min(F.struct("n", "shingle", "pos")).alias("r"))
              .groupBy("row", "len", F.col("r.shingle").alias("shingle"), F.col("r.pos").alias("at"))
              .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    return rarest.join(items, "row").select(
        "item_id", "shingle", "len", (F.col("at") - F.col("first")).alias("ahead"),
        F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("len")).alias("passage"))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` words inside found windows, and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``.  A document with a NULL or
    wordless text has zero counts; an item with none is never found; items
    with equal texts are all listed; an item with a NULL id counts its words
    as hit but is not listed.  Document ids are expected to be unique: rows that
    share one get the hits of all of them.
    Other columns are ignored.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), words(F.col(text_column)).alias("words"))
    items = materialize(benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
                        .withColumn("row", F.monotonically_increasing_id()), "items")
    one_word = items.where(F.size("words") == 1).limit(1).count() > 0

    def document_shingles(keep: list[str]) -> DataFrame:
        found = _shingles(docs, keep)
        if one_word:  # an item of a single word is found by that word, whatever follows it
            alone = docs.select(*keep, F.size("words").alias("n_words"), F.posexplode("words").alias("pos", "word"))
            alone = alone.select(*keep, "n_words", "pos", F.xxhash64("word", F.lit(None).cast("string")).alias("shingle"))
            found = found.where(F.col("pos") < F.col("n_words") - 1).unionByName(alone)
        return found

    wanted = materialize(_shingles(items, []).select("shingle").distinct(), "shingles")
    counts = reduce(DataFrame.unionByName, [
        document_shingles([]).select("shingle").join(F.broadcast(block), "shingle").groupBy("shingle").agg(
            F.count(F.lit(1)).alias("n")) for block in blocks(wanted)])
    entries = materialize(benchmark_entries(items, counts, window), "entries")

    start = F.col("pos") - F.col("ahead")
    starts = F.sequence(F.greatest(start, F.lit(0)), F.least(start + F.size("passage"), F.col("n_words")) - F.col("len"))
    word_for_word = F.filter(starts, lambda s: F.slice("words", s + 1, F.col("len"))
                             == F.slice("passage", s - start + 1, F.col("len")))
    shingled = document_shingles(["doc_id", "words"])
    hits = [shingled.join(F.broadcast(block), "shingle")
            # at least one of the entry's windows has to lie inside the document
            .where((start + F.size("passage") - F.col("len") >= 0) & (start + F.col("len") <= F.col("n_words")))
            .select("doc_id", "item_id", "len", word_for_word.alias("starts"))
            for block in blocks(entries)]
    covered = F.array_distinct(F.flatten(F.flatten(F.transform(
        "hits", lambda h: F.transform(h["starts"], lambda s: F.sequence(s, s + h["len"] - 1))))))
    per_document = (reduce(DataFrame.unionByName, hits).groupBy("doc_id")
                    .agg(F.collect_list(F.struct("starts", "len", "item_id")).alias("hits"))
                    .select("doc_id", F.filter("hits", lambda h: F.size(h["starts"]) > 0).alias("hits"))
                    .select("doc_id", F.size(covered).alias("n_hit"),
                            F.array_distinct(F.array_compact("hits.item_id")).alias("item_ids")))
    return docs.select("doc_id", F.size("words").alias("n_words")).join(per_document, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words and which benchmark items its text shares with the benchmark."""
    found = find_benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                    spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
