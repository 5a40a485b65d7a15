"""Score texts with a class-based n-gram model of their words.

Every word belongs to a class.  The model says how likely a class follows
another, and how likely a class emits a word.  An exchange clustering finds the
classes: word by word is moved to the class that makes the corpus most
probable.  Each task moves its share of the words on its own copy of the class
statistics, which are counted afresh after every round.

Frequent words are clustered one by one.  The others are clustered together with
the words of the same ending, within which their own counts decide.  Shares of the
corpus draw the line, so the number of frequent words is bounded however large
the corpus is, and counts of rare words never leave the cluster: they are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.token_arrays import parts, split_words
from kosha.session import materialize

CLASSES = 64
#: A word that is at least this part of all tokens is clustered by itself; there are at most so many.
OWN_TYPE = 20_000
#: Counts of words that are at least this part of all tokens go to every task; there are at most so many.
KNOWN_EVERYWHERE = 1_000_000
#: Rounds of the clustering, and the gain in log-likelihood below which it ends.
ROUNDS, LEAST_GAIN = 10, 1e-4
#: Token after the last word of every text; no word holds white space.
END = "\n"


@dataclass
class ClassModel:
    """Types are frequent words, then endings, then one for endings never seen; every type has a class."""

    words: pa.Array  # frequent words, those with a type of their own first
    word_counts: np.ndarray
    own_types: int
    ending_types: np.ndarray  # type of every pair of last bytes
    type_counts: np.ndarray
    type_words: np.ndarray  # different words of a type
    classes: np.ndarray
    moves: np.ndarray  # how often a class follows another
    counts: DataFrame  # of every word
    tokens: int
    distinct: int

    def types(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Type of each word, and its place among the frequent words or -1."""
        place = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        rare = (place < 0) | (place >= self.own_types)
        return np.where(rare, self.ending_types[_endings(words)], place), place

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray]:
        """Decimal logarithms: of each class after another, and of each type's share of its class.

        Ending types share theirs among their words, one more time for a word never seen.
        """
        n = len(self.moves)
        single = (self.moves.sum(0) + 1) / (self.moves.sum() + n)
        moves = (self.moves + single) / (self.moves.sum(1, keepdims=True) + 1)
        whole = np.bincount(self.classes, self.type_counts + 1, n)
        emitted = np.log10((self.type_counts + 1) / whole[self.classes])
        emitted[self.own_types:] -= np.log10(self.type_counts + self.type_words + 1)[self.own_types:]
        return np.log10(moves), emitted


def _endings(words: pa.Array) -> np.ndarray:
    """The last two bytes of each word as a number."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    text = np.frombuffer(words.buffers()[2] or b"\0", np.uint8)
    before = np.where(np.diff(offsets) > 1, text[np.maximum(offsets[1:] - 2, 0)], 0).astype(np.int64)
    return before << 8 | text[offsets[1:] - 1]


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lower-cased words (A-Z only), each text's followed by an end, and where the texts begin and end."""
    words, bounds = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    ends = bounds[1:] + np.arange(len(texts))
    numbers = np.full(len(words) + len(texts), len(coded.dictionary), np.int32)
    inner = np.ones(len(numbers), bool)
    inner[ends] = False
    numbers[inner] = coded.indices.to_numpy()
    return pa.DictionaryArray.from_arrays(numbers, pa.concat_arrays([coded.dictionary, pa.array([END])])), np.append(0, ends + 1)


def _pairs(types: np.ndarray, end: int) -> np.ndarray:
    """The token before each one; an end stands before a text."""
    return np.append(end, types[:-1])


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts of the column ``text``, with an end for each text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch["text"]):
                tokens, _ = _tokens(part)
                n = np.bincount(tokens.indices.to_numpy(), minlength=len(tokens.dictionary))
                yield pa.RecordBatch.from_arrays([tokens.dictionary, pa.array(n, pa.int64())], ["word", "n"])

    found = texts.select("text").mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def train(documents: DataFrame, classes: int = CLASSES, rounds: int = ROUNDS, own_type: int = OWN_TYPE,
          known_everywhere: int = KNOWN_EVERYWHERE) -> ClassModel:
    """Learn a model from all whole texts of ``documents``; a NULL text is an empty one."""
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = materialize(count_words(texts), "word_counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own = (F.col("n") * own_type >= tokens) | (F.col("word") == END)
    frequent = (counts.where(own | (F.col("n") * known_everywhere >= tokens)).select("word", "n", own.alias("own")).toPandas()
                .sort_values(["own", "n", "word"], ascending=[False, False, True]))
    last = F.conv(F.right(F.hex(F.encode("word", "utf-8")), F.lit(4)), 16, 10).cast("int")
    endings = (counts.where(~own).groupBy(last.alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
               .toPandas().sort_values(["n", "ending"], ascending=[False, True]))
    n_own = int(frequent["own"].sum())
    n_types = n_own + len(endings) + 1
    ending_types = np.full(1 << 16, n_types - 1)
    ending_types[endings["ending"]] = n_own + np.arange(len(endings))
    type_counts = np.concatenate([frequent["n"][:n_own], endings["n"], [0]]).astype(np.int64)
    classes_of = np.empty(n_types, np.int64)
    classes_of[np.argsort(-type_counts, kind="stable")] = np.arange(n_types) % classes
    model = ClassModel(pa.array(frequent["word"], pa.string()), frequent["n"].to_numpy(np.int64), n_own, ending_types, type_counts,
                       np.concatenate([np.ones(n_own), endings["words"], [0]]).astype(np.int64), classes_of,
                       np.zeros((classes, classes), np.int64), counts, tokens, distinct)
    _cluster(model, materialize(_count_pairs(texts, model), "type_pairs"), rounds)
    return model


def _count_pairs(texts: DataFrame, model: ClassModel) -> DataFrame:
    """How often type ``b`` follows type ``a``."""
    known = _sendable(model)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, end = len(known.classes), known.types(pa.array([END]))[0][0]
        for batch in batches:
            for part in parts(batch["text"]):
                tokens, _ = _tokens(part)
                types = known.types(tokens.dictionary)[0][tokens.indices.to_numpy()]
                pair, n = np.unique(_pairs(types, end) * size + types, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair // size, pa.int32()), pa.array(pair % size, pa.int32()), pa.array(n, pa.int64())], ["a", "b", "n"])

    return texts.mapInArrow(counted, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _sendable(model: ClassModel) -> ClassModel:
    """The model without its table, as tasks get it."""
    return ClassModel(**{**vars(model), "counts": None})


def _cluster(model: ClassModel, pairs: DataFrame, rounds: int) -> None:
    """Exchange words between classes until a round gains little; the model keeps the best classes."""
    context = F.collect_list(F.struct("after", "other", "n"))
    sides = pairs.select(F.col("a").alias("type"), F.lit(True).alias("after"), F.col("b").alias("other"), "n").unionByName(
        pairs.select(F.col("b").alias("type"), F.lit(False).alias("after"), F.col("a").alias("other"), "n"))
    # types are bounded in number, and so is the context of one
    contexts = materialize(sides.groupBy("type").agg(context.alias("context")), "type_contexts")
    model.moves = _count_moves(pairs, model.classes, len(model.moves))
    worth = _likelihood(model.moves)
    for _ in range(rounds):
        classes = model.classes.copy()
        for kind, chosen in _exchange(contexts, model.classes, model.moves).collect():
            classes[kind] = chosen
        moves = _count_moves(pairs, classes, len(model.moves))
        gain = _likelihood(moves) - worth
        if gain <= 0:
            break
        model.classes, model.moves, worth = classes, moves, worth + gain
        if gain < LEAST_GAIN * abs(worth):
            break


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _likelihood(moves: np.ndarray) -> float:
    """What the classes add to the log-likelihood of the corpus."""
    return float(_xlogx(moves).sum() - _xlogx(moves.sum(0)).sum() - _xlogx(moves.sum(1)).sum())


def _count_moves(pairs: DataFrame, classes: np.ndarray, n: int) -> np.ndarray:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = np.zeros(n * n, np.int64)
        for batch in batches:
            a, b, many = (batch[c].to_numpy() for c in ("a", "b", "n"))
            np.add.at(moves, classes[a] * n + classes[b], many)
        cell = np.flatnonzero(moves)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(moves[cell])], ["cell", "n"])

    moves = np.zeros(n * n, np.int64)
    for cell, many in pairs.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        moves[cell] = many
    return moves.reshape(n, n)


def _exchange(contexts: DataFrame, classes: np.ndarray, moves: np.ndarray) -> DataFrame:
    """``type`` and new ``class`` of every type, moved one after the other within a task."""

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, flow = classes.copy(), moves.astype(np.float64)
        for batch in batches:
            kinds = batch["type"].to_numpy()
            for kind, context in zip(kinds, batch["context"]):
                after, other, n = (context.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                _move(kind, after, other, n, own, flow)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(own[kinds])], ["type", "class"])

    return contexts.mapInArrow(moved, "type int, class long")


def _move(kind: int, after: np.ndarray, other: np.ndarray, n: np.ndarray, classes: np.ndarray, flow: np.ndarray) -> None:
    """Put one type into the class where it makes the corpus most probable; updates ``classes`` and ``flow``."""
    itself, size = other == kind, len(flow)
    doubled = n[itself & after].sum()
    onward = np.bincount(classes[other[after & ~itself]], n[after & ~itself], size)
    back = np.bincount(classes[other[~after & ~itself]], n[~after & ~itself], size)
    old = classes[kind]
    flow[old] -= onward
    flow[:, old] -= back
    flow[old, old] -= doubled
    to, of = np.flatnonzero(onward), np.flatnonzero(back)
    gain = (_xlogx(flow[:, to] + onward[to]) - _xlogx(flow[:, to])).sum(1)
    gain += (_xlogx(flow[of] + back[of, None]) - _xlogx(flow[of])).sum(0)
    inner = np.diag(flow)  # this cell gets both
    gain += _xlogx(inner + onward + back + doubled) + _xlogx(inner) - _xlogx(inner + onward) - _xlogx(inner + back)
    for side, more in ((flow.sum(1), onward.sum() + doubled), (flow.sum(0), back.sum() + doubled)):
        gain -= _xlogx(side + more) - _xlogx(side)
    new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
    flow[new] += onward
    flow[:, new] += back
    flow[new, new] += doubled
    classes[kind] = new


def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """All columns of ``documents`` that are asked for by name: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the decimal logarithm of a text's probability, its end included; ``base_score`` that of single words
    counted one more time than seen.  In both, words never seen share one more place: here that of their ending.  A NULL
    or empty text has only an end.  Repeated rows are scored each.  A model learnt from nothing gives every text 0.
    """
    known = _sendable(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves, emitted = known.log_probabilities()
        worth = np.append(np.log10(known.word_counts + 1), 0)  # the last for words that aren't frequent
        end = known.types(pa.array([END]))[0][0]
        for batch in batches:
            begin = 0
            for part in parts(batch["text"]):
                tokens, bounds = _tokens(part)
                types, place = (x[tokens.indices.to_numpy()] for x in known.types(tokens.dictionary))
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                base = worth[place]
                chosen = known.classes[types]
                score = moves[known.classes[_pairs(types, end)], chosen] + emitted[types] + np.where(types >= known.own_types, base, 0)
                rare = np.concatenate([[0], np.cumsum(place < 0)])[bounds]
                words = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), tokens.dictionary.take(pa.array(tokens.indices.to_numpy()[place < 0])))
                n = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, len(part)), pa.array(n, pa.int64()), pa.array(n - np.diff(rare), pa.int64()),
                     *(pa.array(np.bincount(text, x, len(part))) for x in (base, score)), words],
                    ["doc_id", "n_tokens", "n_frequent", "base", "own", "rare"])
                begin += len(part)

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if not model.tokens:
        ends = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")) + 1
        zero = F.lit(0.0)
        return rows.select("doc_id", ends.cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                           zero.alias("base_score"), zero.alias("score"), F.lit(1.0).alias("perplexity"))
    id_type = dict(rows.dtypes)["doc_id"]
    found = materialize(
        rows.mapInArrow(scored, f"doc_id {id_type}, n_tokens long, n_frequent long, base double, own double, rare array<string>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    # counts of the other words; those never seen add nothing
    rare = (found.select("row", F.explode("rare").alias("word")).join(model.counts, "word").groupBy("row")
            .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("seen")))
    more = F.coalesce("more", F.lit(0.0))
    score = F.col("own") + more
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        score.alias("score"), F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))


def held_out() -> Column:
    """One document in seven, by the checksum of its id, is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from those that aren't held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(documents.where(~held_out()))
    scored = score_texts(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score", "perplexity")
