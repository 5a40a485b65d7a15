"""License scan: passages that contain most words of a license notice.

A notice is found where at least ``MIN_CONTAINMENT`` of its distinct words
stand close together, among them those that tell it from other notices.  Lines
don't matter, so a notice may be wrapped at any column.  The search is an exact
set-similarity join: the words of all notices are put in one order, the rarest
over the whole corpus first; a document can only contain enough of a notice if
it has one of the notice's first words in that order, so these prefixes are
joined; documents with too few words, and matches too far back in the order,
are discarded.  For the rest, every window of words around such a first word,
``WINDOW`` times as long as the notice, is compared in full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.llm.common import BETWEEN_WORDS, UPPER, words

MIN_CONTAINMENT = 0.8
#: Room for a notice, in lengths of its text: names, years and comment signs may stand between its words.
WINDOW = 2
#: Label, text, and the words that tell a notice from those of other licenses: without them it isn't found.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("gpl", "This work is licensed under the GNU General Public License", "general"),
    ("gpl", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU", "gnu"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
    ("cc-by", "Licensed under CC BY", "cc by"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
]
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _words(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.translate(str.maketrans(UPPER, UPPER.lower()))) if w]


def similar_passages(documents: DataFrame, notices: list[tuple[str, str, str]], containment: float = MIN_CONTAINMENT,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``label`` and the highest ``containment`` of every notice found in a document."""
    sets = [(label, w, sorted(set(_words(telling)))) for label, text, telling in notices if (w := _words(text))]
    vocabulary = sorted({w for _, ws, telling in sets for w in ws + telling})
    texts = documents.select(F.col(id_column).alias("doc_id"), words(F.col(text_column)).alias("words"))

    def having(order: list[str]) -> Column:
        """The notices' words in a document, in the given order."""
        return F.array_intersect(F.array(*map(F.lit, order)), "words")

    counts = dict(texts.select(F.explode_outer(having(vocabulary)).alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for label, text, telling in sets:
        ws = sorted(set(text), key=order.index)
        least = math.ceil(containment * len(ws) - 1e-9)
        first = ws[:len(ws) - least + 1]
        rows += [(w, n, label, ws, first, telling, least, WINDOW * len(text)) for n, w in enumerate(first)]
    prefixes = documents.sparkSession.createDataFrame(
        rows, "word string, place int, label string, notice array<string>, first array<string>, telling array<string>, "
              "least int, width int")

    # outer forms spare filters that would split all texts a second time
    starts = F.array(*map(F.lit, sorted({r[0] for r in rows})))
    probes = texts.select("doc_id", "words", having(order).alias("has")).select(
        "doc_id", "words", "has", F.explode_outer(F.array_intersect("has", starts)).alias("word"))
    met = probes.join(F.broadcast(prefixes), "word").where(
        (F.least(F.size("notice") - F.col("place"), F.size("has") - F.array_position("has", F.col("word")) + 1) >= F.col("least"))
        & ~F.arrays_overlap(F.slice("notice", F.lit(1), F.col("place")), "has")  # each notice once, at its first word
        & (F.size(F.array_intersect("has", "notice")) >= F.col("least")) & (F.size(F.array_except("telling", "has")) == 0))

    def shared(start: Column) -> Column:
        part = F.slice("words", start, F.col("width"))
        return F.when(F.size(F.array_except("telling", part)) == 0, F.size(F.array_intersect("notice", part))).otherwise(0)

    places = F.filter(F.sequence(F.lit(1), F.size("words")), lambda p: F.array_contains("first", F.get("words", p - 1)))
    windows = F.array_distinct(F.flatten(F.transform(
        places, lambda p: F.sequence(F.greatest(F.lit(1), p - F.col("width") + 1), p))))
    best = met.select("doc_id", "label", "least", F.size("notice").alias("size"),
                      F.array_max(F.transform(windows, shared)).alias("shared"))
    return best.groupBy("doc_id", "label").agg(
        F.max(F.when(F.col("shared") >= F.col("least"), F.col("shared") / F.col("size"))).alias("containment")).where(
        F.col("containment").isNotNull())


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  containment: float = MIN_CONTAINMENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every document, from notices by set similarity and from phrases word for word.

    ``doc_id, n_words``, ``n_phrases`` (all places where a phrase stands),
    ``first_word`` and ``last_word`` (where the first and last of them start,
    in words from 0), ``phrase_labels``, ``labels`` and ``score`` (the highest
    containment; a phrase is contained in full).  A NULL or wordless text has
    no labels and a score of 0.  Ids are expected to be unique.  Other columns
    are ignored.
    """
    # ". w0 w1 ... ": the spaces before a place count the words before it
    text = F.concat(F.lit(". "), F.array_join("words", " "), F.lit(" "))
    spaced = documents.select(F.col(id_column).alias("doc_id"), words(F.col(text_column)).alias("words")).select(
        "doc_id", F.size("words").alias("n_words"), text.alias("text"))
    parts = spaced.select("doc_id", "n_words", F.split("text", f"(?= (?:{'|'.join(phrases)}) )").alias("parts"),
                          F.array_compact(F.array(*[F.when(F.contains("text", F.lit(f" {p} ")), F.lit(label))
                                                    for p, label in phrases.items()])).alias("phrase_labels"))

    def spaces(part):
        return F.char_length(part) - F.char_length(F.replace(part, F.lit(" ")))

    found = F.size("parts") > 1
    exact = parts.select(
        "doc_id", "n_words", (F.size("parts") - 1).alias("n_phrases"),
        F.when(found, spaces(F.col("parts")[0])).alias("first_word"),
        F.when(found, F.col("n_words") + 1 - spaces(F.element_at("parts", -1))).alias("last_word"), "phrase_labels")
    similar = similar_passages(documents, notices, containment, id_column, text_column).groupBy("doc_id").agg(
        F.collect_set("label").alias("notice_labels"), F.max("containment").alias("containment"))
    return exact.join(similar, "doc_id", "left").select(
        *exact.columns[:-1], F.array_sort(F.array_distinct("phrase_labels")).alias("phrase_labels"),
        F.array_sort(F.array_union("phrase_labels", F.coalesce("notice_labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the license phrases it holds, where they stand, and all license labels."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.col("n_words").cast("long"), F.col("n_phrases").cast("long").alias("n_base"),
                        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
