"""Repeated stretches, class n-grams and ranked search on small rows, against brute force; all texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kosha.llm import class_ngrams, lexical_search, periodic_runs

SCHEMA = "doc_id long, text string, words string, n long, score int, found int, term string, row long"
ODD = [None, "", " \n\t ", "word", "É ß 漢字 É"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, texts, first=0):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(first + i, t, "x", 1, 2, 3, "y", 7) for i, t in enumerate(texts)], SCHEMA)


def sentence(seed, n=60, letters="abcdefgh"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(1, 3))) for _ in range(n))


def plain_runs(words):
    """Start, length and period of all runs, trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


def test_extensions_match_plain_comparison():
    pick = np.random.default_rng(5)
    for size in (1, 12, 13, 14, 300):
        words = np.append(pick.integers(0, 2, size), 2)
        common = periodic_runs.CommonExtensions(words)
        i, j = (x.ravel() for x in np.meshgrid(np.arange(size + 1), np.arange(size + 1)))
        i, j = i[i != j], j[i != j]
        want = [next(k for k in range(size + 2) if max(a, b) + k > size or words[a + k] != words[b + k]) for a, b in zip(i, j)]
        assert common(i, j).tolist() == want


def test_repeated_stretches_match_brute_force(spark):
    pick = random.Random(2)
    texts = [*ODD, " a  a\na a\ta a ", "a b " * 3, "x " * 5]
    for _ in range(150):
        parts = [[pick.choice("abc") for _ in range(pick.randint(1, 7))] * pick.choice([1, 1, 4, 6]) for _ in range(6)]
        texts.append(" ".join(w for p in parts for w in p))
    found = frame(spark, texts).select("doc_id", periodic_runs.repeated_stretches(F.col("text")).alias("r")).select("doc_id", "r.*")
    for row in found.collect():
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_most_repetitive_run(spark):
    texts = [None, "q " + "a b c " * 5 + "z " + "d e " * 8, "a a a a a a b b b b b b"]
    got = {r.doc_id: r for r in periodic_runs.run_report(frame(spark, texts)).collect()}
    assert tuple(got[0])[:6] == (0, 0, None, None, None, None) and got[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[1:6] == (2, 17, 16, 2, 8000) and tuple(got[2])[1:6] == (2, 0, 6, 1, 6000)
    assert got[1].runs_sha256 == hashlib.sha256(b"1,15,3\n17,16,2\n").hexdigest()
    assert periodic_runs.run_report(frame(spark, [])).count() == 0


def test_a_long_text_of_one_word(spark):
    got = periodic_runs.run_report(frame(spark, ["ab " * 400_000])).first()
    assert (got.n_runs, got.length, got.period) == (1, 400_000, 1)


def test_class_scores(spark):
    texts = [*ODD, *(sentence(k, letters="abcd") for k in range(60)), *(sentence(k, letters="wxyz").upper() for k in range(60))]
    docs = frame(spark, texts)
    # nearly every word is joined from the table of counts here, and few have a type of their own
    for limits in ({}, {"own_type": 50, "known_everywhere": 60}):
        model = class_ngrams.train(docs, classes=4, **limits)
        seen = Counter()
        for t in texts:
            seen.update([*(t or "").translate(LOWER).split(), None])
        n, v = sum(seen.values()), len(seen)
        assert (model.tokens, model.distinct) == (n, v)
        new = [*texts, "abc unseen wx"]
        got = {r.doc_id: r for r in class_ngrams.score_texts(frame(spark, new), model).collect()}
        for i, t in enumerate(new):
            tokens = [*(t or "").translate(LOWER).split(), None]
            assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(seen[w] > 0 for w in tokens))
            assert got[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in tokens))
        # the classes tell the two alphabets apart, which single words can't
        assert np.mean([got[i].score - got[i].base_score for i in range(5, 125)]) > 5


def test_class_model_is_a_probability(spark):
    texts = [sentence(k) for k in range(20)]
    model = class_ngrams.train(frame(spark, texts), classes=3, own_type=30)
    moves, emitted = model.log_probabilities()
    assert (10 ** moves).sum(1) == pytest.approx(np.ones(3))
    whole = np.where(np.arange(len(emitted)) < model.own_types, 1, model.type_counts + model.type_words + 1)
    assert np.bincount(model.classes, 10 ** emitted * whole, 3) == pytest.approx(np.ones(3))


def test_class_model_of_nothing(spark):
    model = class_ngrams.train(frame(spark, []))
    got = class_ngrams.score_texts(frame(spark, [None, "a b"]), model).collect()
    assert [(r.n_tokens, r.n_known, r.base_score, r.score) for r in got] == [(1, 0, 0, 0), (3, 0, 0, 0)]
    assert class_ngrams.score_texts(frame(spark, []), class_ngrams.train(frame(spark, ["a"]))).count() == 0


def plain_ranks(texts, items, top):
    """The best documents by the stated formula, one by one."""
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [Counter(terms.findall((t or "").translate(LOWER))) for t in texts]
    sizes = [c.total() for c in docs]
    n, total, out = sum(s > 0 for s in sizes), sum(sizes), []
    for item, text in items:
        scored = []
        for i, doc in enumerate(docs):
            score = 0
            for t in terms.findall((text or "").translate(LOWER)):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for d in docs) + 1)))
                score += weight * (10**9 * doc[t] // (1000 * doc[t] + 12 * (75 + 25 * sizes[i] * n // total))) if doc[t] else 0
            scored += [(-score, i)] if score > 0 else []
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scored)[:top])]
    return out


def test_search_matches_brute_force(spark):
    texts = [*ODD, *(sentence(k, 30) for k in range(80)), sentence(3, 30), sentence(3, 30).upper(), "ab-ab_AB.ab", "[\\]^ab`"]
    items = [(1, sentence(3, 5)), (2, "AB ab, ß"), (3, None), (4, "?"), (5, "nowhere"), (6, "漢字")]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = plain_ranks(texts, items, 7)
    for pass_words in (1000, 3):
        got = lexical_search.search(frame(spark, texts), asked, 7, pass_words).collect()
        assert sorted(map(tuple, got)) == want
    assert lexical_search.search(frame(spark, []), asked).count() == lexical_search.search(frame(spark, texts), asked.limit(0)).count() == 0


def test_search_of_documents_without_id(spark):
    docs = frame(spark, ["ab cd", "ab", "zz"]).withColumn("doc_id", F.when(F.col("doc_id") != 1, F.col("doc_id")))
    asked = spark.createDataFrame([(None, "ab")], "item_id string, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in lexical_search.search(docs, asked).collect()] == [(None, 1, 0)]
    large = 2 ** 60 + 1  # keeps all its digits beside an item without id
    asked = spark.createDataFrame([(None, "ab"), (large, "ab cd")], "item_id long, text string")
    assert {(r.item_id, r.rank, r.doc_id) for r in lexical_search.search(docs, asked).collect()} == {(None, 1, 0), (large, 1, 0)}
