"""Ranked search of a corpus for the words of given items, without an index of the documents.

One Aho-Corasick automaton holds all words that any item asks for, each between
two guards, so that one pass over a text counts whole words only.  The counts are
written once; corpus statistics and scores are computed from them.  Each task keeps
the best documents it has seen for every item, and those few are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kosha.llm.common import words
from kosha.session import materialize

TOP = 20
#: Different words of the items that are searched for in one pass over the documents.
PASS_WORDS = 200_000
#: Scores of documents for items that a task holds at once.
CELLS = 2_000_000
#: Bytes of a text as they are searched: A-Z in lower case, a space for everything between words.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def _counted(texts: Iterator[pa.Array], asked: list[str]) -> Iterator[pa.Array]:
    """Words of every text, and numbers and counts of the asked words among them."""
    found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(asked):
        found.add_word(f" {word} ".encode().decode("latin-1"), number)
    found.make_automaton()
    number_of = itemgetter(1)
    for batch in texts:
        n_words, bounds, terms, counts = [], [0], [], []
        for text in pc.cast(batch, pa.binary()):
            plain = (text.as_py() or b"").translate(_PLAIN)
            hits = Counter(map(number_of, found.iter(f" {plain.decode('latin-1')} "))) if asked else {}
            n_words.append(len(plain.split()))
            terms.extend(hits)
            counts.extend(hits.values())
            bounds.append(len(terms))
        lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
        yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), *lists], ["n_words", "terms", "counts"])


class _Best:
    """The best documents of each item so far, equal scores by document id."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        item, doc = np.append(self.item, item), np.append(self.doc, docs[row])
        score = np.append(self.score, scores[row, item[len(self.item):]])
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.top - 1
        self.least[item[last]] = score[last]
        self.item, self.doc, self.score = (x[place < self.top] for x in (item, doc, score))


def search(documents: DataFrame, items: DataFrame, top: int = TOP, pass_words: int = PASS_WORDS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for every item.

    Words are runs of ASCII letters, digits and all non-ASCII characters; only A-Z are lower-cased.  A word counts for more the
    fewer documents hold it and the more often it stands in a document, less so in long ones.  Only scores above 0 are ranked;
    equal ones by ascending ``doc_id``.

    Repeated documents are ranked each.  Documents without an id count in the statistics, but are not ranked.  Equal rows
    of ``items`` count once, and different texts of one ``item_id`` are one item.  Items without words have no rows.  Many
    items are searched for in several passes.
    """
    asked = materialize(items.select("item_id", "text").distinct().select("item_id", F.explode(words(F.col("text"))).alias("term"))
                        .groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times")), "item_terms")
    passes = -(-asked.count() // pass_words) or 1
    found = [_search(documents, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k), top) for k in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search(documents: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    table = asked.toArrow()
    coded = table["item_id"].combine_chunks().dictionary_encode("encode")  # ids keep their type beside a NULL
    rows, ids = table.drop_columns("item_id").to_pandas(), coded.dictionary.to_pylist()
    terms = sorted(rows["term"].unique())

    @F.arrow_udf("struct<n_words:long,terms:array<int>,counts:array<int>>")
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _counted(texts, terms)

    found = materialize(documents.select("doc_id", counted(F.col("text")).alias("c")).select("doc_id", "c.*"), "term_counts")
    n_docs, n_all = found.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = dict(found.select(F.explode("terms").alias("t")).groupBy("t").count().collect())

    # items of every term, one after the other
    number = {t: k for k, t in enumerate(terms)}
    rows["t"] = rows["term"].map(number).astype("int64")
    rows["item"] = coded.indices.to_numpy().astype("int64")
    rows = rows.sort_values(["t", "item"])
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in rows["t"]], np.int64)
    weight *= rows["times"].to_numpy(np.int64)
    item, begins = rows["item"].to_numpy(), np.searchsorted(rows["t"], np.arange(len(terms) + 1))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = _Best(len(ids), top), max(1, CELLS // max(1, len(ids)))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                docs, n_words = (part[c].to_numpy() for c in ("doc_id", "n_words"))
                t, tf = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(len(docs)), pc.list_value_length(part["terms"]).to_numpy())
                length = 100 - 25 + 25 * n_words * n_docs // n_all
                gain = 1_000_000_000 * tf // (1000 * tf + 12 * length[doc])
                many = begins[t + 1] - begins[t]
                at = np.arange(many.sum()) + np.repeat(begins[t] - np.cumsum(many) + many, many)
                scores = np.zeros(len(docs) * len(ids), np.int64)
                np.add.at(scores, np.repeat(doc, many) * len(ids) + item[at], np.repeat(gain, many) * weight[at])
                kept.add(docs, scores.reshape(len(docs), len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kept.item, kept.doc, kept.score)], ["item", "doc_id", "score"])

    ranked = (found.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).select(F.col("doc_id").cast("long"), "n_words", "terms", "counts")
              .mapInArrow(best, "item long, doc_id long, score long"))
    # first among some tasks' documents, then among all
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(16))], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    named = documents.sparkSession.createDataFrame(
        list(enumerate(ids)), f"item long, item_id {dict(asked.dtypes)['item_id']}")
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that are closest in words to each benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
