"""Secret scan with a trigram inverted index in front of the regular expressions.

A match of a rule contains certain three-letter strings.  They are derived from
the rule's regular expression as a Boolean query, for example every trigram of
``password`` or every trigram of ``token``.  Each task indexes its texts by the
trigrams that the queries name, intersects the postings, and runs a rule only
on the texts that remain.  A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    kind: str
    pattern: str
    #: Fewest characters of ``group`` in a secret; shorter matches are passed over.
    least: int = 0
    group: int = 0


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]
BASE_KINDS = ["assign", "access", "hex"]
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams (lower case) that every match contains: all of the list have to hold, each by any of its sets."""
    query: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> set[str]:
        if strings and all(len(s) >= 3 for s in strings):
            query.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)])
        return {""}

    run = {""}
    for item in _flat(parser.parse(pattern)):
        strings = _strings(item)
        if strings is None or len(run) * len(strings) > _MOST_STRINGS:
            run = close(run)
        if strings is not None:
            run = {a + b for a in run for b in strings}
    close(run)
    return query


def _flat(items):
    """The items of a sequence, with plain groups opened."""
    for item in items:
        if item[0] is op.SUBPATTERN and _strings(item) is None:
            yield from _flat(item[1][-1])
        else:
            yield item


def _strings(item) -> set[str] | None:
    """All strings that a part of an expression matches, or None where they are too many to list."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and len(value) <= 5 and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        parts = [_sequence(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[0] == 0 and value[1] == 1:
        part = _sequence(value[2])
        return None if part is None else part | {""}
    return None


def _sequence(items) -> set[str] | None:
    run = {""}
    for item in items:
        strings = _strings(item)
        if strings is None or len(run) * len(strings) > _MOST_STRINGS:
            return None
        run = {a + b for a in run for b in strings}
    return run


def candidates(texts: list[str], queries: list[list[list[frozenset[str]]]]) -> list[list[int]]:
    """For each query, the numbers of the texts that hold its trigrams, from one inverted index of the texts."""
    lowered = [t.lower() for t in texts]
    grams = {g for query in queries for any_of in query for all_of in any_of for g in all_of}
    postings = {g: {i for i, t in enumerate(lowered) if g in t} for g in grams}
    found = []
    for query in queries:
        rows = set(range(len(texts)))
        for any_of in query:
            rows &= set().union(*(set.intersection(*(postings[g] for g in all_of)) for all_of in any_of))
        found.append(sorted(rows))
    return found


def find_secrets(documents: DataFrame, rules: list[Rule] = RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``: an array of ``(kind, start, end)`` by start, then by the order of the rules.

    Places count code points from 0, the end is exclusive.  Matches of one rule
    never overlap; those of different rules may.  A NULL or empty text has an
    empty array; every row gives one row, repeated ones too; other columns are
    ignored.
    """
    queries = [trigram_query(r.pattern) for r in rules]

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        texts = [t or "" for t in texts]
        found: list[list[tuple]] = [[] for _ in texts]
        for part in range(0, len(texts), 1000):
            for n, (rule, rows) in enumerate(zip(rules, candidates(texts[part:part + 1000], queries))):
                for i in rows:
                    found[part + i] += [(m.start(), n, m.end()) for m in compiled[n].finditer(texts[part + i])
                                        if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return pd.Series([[{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in sorted(x)] for x in found])

    return documents.select(F.col(id_column).alias("doc_id"), scan(F.col(text_column)).alias("secrets"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the number of secrets of each base kind, a digest of their places, and all places."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *[number_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
