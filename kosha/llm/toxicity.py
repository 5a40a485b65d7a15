"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words of labelled
documents become labelled tokens first: a word is tagged toxic where its
document is and where the word, or its beginning, stands in toxic documents far
more often than in clean ones.  Places with equal neighbours count once, so
copies of one toxic document don't make all its words suspicious.

The field has two tags.  Its emission scores come from the word and its
beginnings, its transition scores from neighbouring tags; both are fitted by
gradient ascent on the likelihood.  Forward-backward marginals then give each
word's probability of being toxic, whatever the length of the text.  The
expected number of toxic words and the highest marginal make the document's
score, and the words above one half its spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.session import materialize

WORD = re.compile(r"[^\W\d_]+")
#: Labelled documents of either class that the field is fitted on, and the most characters of one of them.
FIT_DOCUMENTS, FIT_CHARACTERS = 2000, 30_000
#: Words in a row that the field is fitted on.
SEGMENT = 64
#: Words in a row that get their tags together, and the words on either side that are read with them.
TAGGED, MARGIN = 112, 8
#: Lengths of word beginnings that are features; what makes a feature a sign of toxicity, as logarithms.
BEGINNINGS = (4, 5, 6)
SURPLUS, MIN_LOG_ODDS = 3.0, 3.0
REJECT_SCORE = 0.7


class Model(NamedTuple):
    weights: dict[str, float]  # of the features that speak for a toxic tag
    bias: float
    moves: np.ndarray  # transition scores between the tags clean (0) and toxic (1)
    document: np.ndarray  # logistic weights: constant, log of expected toxic words, highest marginal


def words_of(text: str) -> list[str]:
    """The words of a text in lower case, one for each match of ``WORD``."""
    found = WORD.findall(text)
    return " ".join(found).lower().split(" ") if found else []


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def _marginals(scores: np.ndarray, valid: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag per word, and expected transitions; columns of ``scores`` are segments.

    With two tags the forward and backward messages are one ratio each, toxic
    to clean, so they neither overflow nor need scaling.
    """
    weight, move = np.exp(np.clip(scores, -30, 30)), np.exp(np.clip(moves, -10, 10))
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    forward[0] = weight[0]
    for t in range(1, len(scores)):
        r = forward[t - 1]
        forward[t] = weight[t] * (move[0, 1] + move[1, 1] * r) / (move[0, 0] + move[1, 0] * r)
    for t in range(len(scores) - 2, -1, -1):
        r = weight[t + 1] * backward[t + 1]
        backward[t] = np.where(valid[t + 1], (move[1, 0] + move[1, 1] * r) / (move[0, 0] + move[0, 1] * r), 1)
    odds = forward * backward
    before, ahead = forward[:-1], weight[1:] * backward[1:]
    pairs = np.stack([np.full_like(before, move[0, 0]), move[0, 1] * ahead, move[1, 0] * before, move[1, 1] * before * ahead])
    pairs *= valid[1:] / pairs.sum(axis=0)
    return np.where(valid, odds / (1 + odds), 0), pairs.sum(axis=(1, 2)).reshape(2, 2)


def _segments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut a run of word values into rows of ``SEGMENT``; the second array marks real words."""
    rows = -(-len(values) // SEGMENT)
    out = np.zeros(rows * SEGMENT, values.dtype)
    out[:len(values)] = values
    return out.reshape(rows, SEGMENT), (np.arange(rows * SEGMENT) < len(values)).reshape(rows, SEGMENT)


def _overlapping(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``TAGGED`` word values with those around them; the second array marks real words."""
    starts = np.maximum(np.arange(0, len(values), TAGGED) - MARGIN, 0)
    at = starts[:, None] + np.arange(TAGGED + 2 * MARGIN)
    return values[np.minimum(at, len(values) - 1)], at < len(values)


def signs(documents: list[tuple[list[str], int]]) -> dict[str, float]:
    """Log odds of the features that mark toxic documents, from the words and labels of documents."""
    places: tuple[dict, dict] = ({}, {})
    total = [1, 1]
    for words, label in documents:
        total[label] += len(words)
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            places[label].setdefault(word, set()).add(hash((before, after)))
    counts = (Counter(), Counter())
    for label in (0, 1):
        for word, at in places[label].items():
            for f in features(word):
                counts[label][f] += len(at)
    share = total[1] / sum(total)
    # a feature must be too frequent in toxic documents for the luckiest of all features that mean nothing
    least = math.log(max(2, len(counts[1]))) + SURPLUS

    def evidence(toxic: int, clean: int) -> float:
        part = toxic / (toxic + clean)
        return (toxic * math.log(part / share) + (clean * math.log((1 - part) / (1 - share)) if clean else 0)
                if part > share else 0.0)

    odds = {f: math.log((n + 0.1) / total[1]) - math.log((counts[0][f] + 0.1) / total[0])
            for f, n in counts[1].items() if evidence(n, counts[0][f]) >= least}
    return {f: o for f, o in odds.items() if o >= MIN_LOG_ODDS}


def fit(texts: list[str], labels: list[int], shares: tuple[float, float] = (0.5, 0.5), steps: int = 60) -> Model:
    """Fit the field and the document score; ``shares`` are the true shares of clean and toxic documents."""
    documents = [(words_of(t), y) for t, y in zip(texts, labels)]
    odds = signs(documents)
    names = {f: i for i, f in enumerate(odds)}
    known: dict[str, int] = {}  # words by number
    owned: list[list[int]] = []  # features of each word
    for words, _ in documents:
        for w in words:
            if w not in known:
                known[w] = len(owned)
                owned.append([names[f] for f in features(w) if f in names])
    word_of = np.repeat(np.arange(len(owned)), [len(f) for f in owned])
    feature_of = np.array([f for fs in owned for f in fs], np.int64)
    suspicious = np.array([bool(fs) for fs in owned], bool)

    parts = [_segments(np.array([known[w] for w in words])) for words, _ in documents if words]
    owner = np.repeat([i for i, (words, _) in enumerate(documents) if words], [len(p[0]) for p in parts]).astype(int)
    weights, bias, moves = np.zeros(len(names)), -3.0, np.zeros((2, 2))
    if parts and len(names):
        ids, valid = (np.concatenate(x) for x in zip(*parts))
        toxic = np.array([y for _, y in documents])[owner].astype(bool)[:, None]
        # segments without a suspicious word say little more than one another; one in twenty of them is enough
        told = (suspicious[ids] & valid).any(axis=1) | (np.arange(len(ids)) % 20 == 0)
        ids, valid, toxic = ids[told].T.copy(), valid[told].T.copy(), toxic[told].T
        truth = suspicious[ids] & toxic & valid
        true_pairs = np.array([[(x & y & valid[1:]).sum() for y in (~truth[1:], truth[1:])]
                               for x in (~truth[:-1], truth[:-1])])
        speed = [np.full(len(names), 0.5), 0.5, np.full((2, 2), 0.5)]
        before = [np.zeros(len(names)), 0.0, np.zeros((2, 2))]
        for _ in range(steps):  # resilient steps: longer while a slope keeps its sign, shorter where it turns
            score = np.bincount(word_of, weights[feature_of], len(owned)) + bias
            p, pairs = _marginals(score[ids], valid, moves)
            gap = np.where(valid, truth - p, 0)
            by_word = np.bincount(ids.ravel(), gap.ravel(), len(owned))
            slopes = [np.bincount(feature_of, by_word[word_of], len(names)) - 0.05 * weights,
                      gap.sum() - 0.05 * bias, true_pairs - pairs - 0.5 * moves]
            for k, slope in enumerate(slopes):
                speed[k] = np.clip(np.where(slope * before[k] > 0, speed[k] * 1.2, speed[k] * 0.5), 1e-4, 1)
            weights = weights + np.sign(slopes[0]) * speed[0]
            bias += float(np.sign(slopes[1]) * speed[1])
            moves = moves + np.sign(slopes[2]) * speed[2]
            before = slopes
    model = Model({f: float(weights[i]) for f, i in names.items()}, bias, moves, np.zeros(3))
    x = np.array([_summary(m) for m in tag(texts, model, {})]).reshape(-1, 3)
    y = np.array(labels, float)
    balance = np.where(y == 1, shares[1] / max(1, y.sum()), shares[0] / max(1, (1 - y).sum())) * len(y)
    document = np.zeros(3)
    for _ in range(50):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ document, -30, 30)))
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        document = document + np.clip(np.linalg.solve(curve, x.T @ (balance * (y - p)) - 0.1 * document), -2, 2)
    return model._replace(document=document)


def _summary(marginals: np.ndarray) -> list[float]:
    return [1.0, math.log1p(marginals.sum()), float(marginals.max(initial=0))]


def tag(texts: list[str], model: Model, known: dict[str, float]) -> list[np.ndarray]:
    """Probability that each word of each text is toxic; ``known`` keeps the scores of words seen before."""
    runs = []
    for text in texts:
        scores = []
        for w in words_of(text):
            s = known.get(w)
            if s is None:
                if len(known) > 400_000:
                    known.clear()
                s = known[w] = model.bias + sum(model.weights.get(f, 0.0) for f in features(w))
            scores.append(s)
        runs.append(np.array(scores))
    parts = [_overlapping(r) for r in runs if len(r)]
    if not parts:
        return runs
    found = _marginals(*(np.concatenate(x).T.copy() for x in zip(*parts)), model.moves)[0].T
    out, row = [], 0
    for r in runs:
        own = np.arange(len(r))
        out.append(found[row + own // TAGGED, own % TAGGED + np.where(own < TAGGED, 0, MARGIN)])
        row += -(-len(r) // TAGGED)
    return out


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on at most ``FIT_DOCUMENTS`` labelled documents of either class, chosen by the hash of their text.

    ``labels`` has ``doc_id`` and ``toxic``.  The held-out third, fixed by the
    checksum of the id, is left out.  Documents are matched with labels by id,
    length and hash alone; only the chosen texts leave their tasks.  Texts of
    more than ``FIT_CHARACTERS`` aren't chosen, and of the stretches without any
    suspicious word one in twenty is enough for the field.
    """
    text, label = F.coalesce("text", F.lit("")), F.col("toxic").cast("int")
    outline = documents.where(~held_out()).select("doc_id", F.length(text).alias("size"), F.xxhash64(text).alias("pick"))
    known = labels.where(label.isin(0, 1)).select(F.col("doc_id").alias("labelled_id"), label.alias("label"))
    rows = materialize(outline.join(known, F.col("doc_id") == F.col("labelled_id")).drop("labelled_id"), "labelled")
    number = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    usable = rows.where(F.col("size") <= FIT_CHARACTERS)
    chosen = reduce(DataFrame.unionByName, [
        usable.where(F.col("label") == y).orderBy("pick", "doc_id").limit(FIT_DOCUMENTS) for y in (0, 1)])
    sample = (documents.select("doc_id", text.alias("text")).join(F.broadcast(chosen.distinct()), "doc_id").toPandas()
              .sort_values(["label", "pick", "doc_id", "text"]))
    total = max(1, sum(number.values()))
    return fit(sample["text"].tolist(), sample["label"].tolist(), (number.get(0, 0) / total, number.get(1, 0) / total))


def score_toxicity(documents: DataFrame, model: Model, text_column: str = "text") -> Column:
    """Column with ``score`` (0 to 1) and ``spans``, the ``(start, end)`` code points of toxic words.

    A NULL, empty or wordless text has no spans and the score of a text without
    any toxic word.  Neighbouring toxic words are spans of their own.
    """

    @F.pandas_udf("struct<score:double,spans:array<struct<start:long,end:long>>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        known: dict[str, float] = {}
        scores, spans = [], []
        for part in range(0, len(texts), 500):
            batch = [t or "" for t in texts[part:part + 500]]
            for text, p in zip(batch, tag(batch, model, known)):
                scores.append(1 / (1 + math.exp(-float(np.clip(np.dot(_summary(p), model.document), -30, 30)))))
                hit = set(np.flatnonzero(p >= 0.5).tolist())
                spans.append([{"start": m.start(), "end": m.end()} for i, m in enumerate(WORD.finditer(text))
                              if i in hit] if hit else [])
        return pd.DataFrame({"score": scores, "spans": spans})

    return scored(documents[text_column])


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score, decision and toxic spans of every document, learnt from the labels that aren't held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = documents.select("doc_id", score_toxicity(documents, model).alias("found"))
    return scored.select("doc_id", held_out().alias("held_out"), "found.score",
                         (F.col("found.score") >= REJECT_SCORE).cast("int").alias("predicted"), "found.spans")
