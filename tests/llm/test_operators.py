"""Corpus operators on small rows, against brute force; texts, labels and credentials are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kosha.llm import (decontamination, embedding_dedup, html_text, license_scan, line_dedup, packing, secrets, simhash,
                       toxicity, url_filter)
from kosha.llm.common import connected_components

SCHEMA = "doc_id long, text string, words string, start int, label int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def frame(spark, texts):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n=40):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(n))


ODD = [None, "", " \n\t ", "word", "É ß 漢字"]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 130)}


def test_benchmark_passages(spark):
    item = prose(1, 25).split()
    texts = [*ODD, " ".join(["x", *item[3:15], "y"]), " ".join(item[:9]), " ".join(item).upper() + " " + " ".join(item), "z solo z"]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "solo"), (3, None), (4, ""), (5, " ".join(item))],
                                  "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids))
           for r in decontamination.find_benchmark_passages(frame(spark, texts), bench).collect()}
    assert got[5] == (14, 12, [1, 5]) and got[6] == (9, 0, []) and got[7] == (50, 50, [1, 5]) and got[8] == (3, 1, [2])
    assert got[0] == got[1] == got[2] == (0, 0, []) and got[3] == (1, 0, [])


@pytest.mark.parametrize("subtree_rows", [16_384, 7])
def test_near_fingerprints_match_brute_force(spark, subtree_rows):
    pick = random.Random(3)
    prints = [pick.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))) for p in prints for _ in range(3)]
    prints = sorted(set(prints))
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(signed, "node long, fingerprint long"), 4, subtree_rows)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = list(range(len(prints)))
    for _ in prints:
        for i, p in enumerate(prints):
            want[i] = min(want[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4)
    assert [got.get(i, i) for i in range(len(prints))] == want


def test_near_duplicate_texts(spark):
    text = prose(5, 400)
    texts = [*ODD, text, text, text + " end", prose(6, 400)]
    got = {r.doc_id: r.component_id for r in simhash.group_near_duplicates(frame(spark, texts)).collect()}
    assert [got[i] for i in range(9)] == [0, 0, 0, 3, 4, 5, 5, 5, 8]


def test_repeated_lines(spark):
    texts = [None, "", "a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", "a\nb", "q\n\n\n\nq", "r\n\n\n\nr"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: (None, 0), 1: ("", 0), 2: (texts[2], 0), 3: ("x\ny", 4), 4: ("a\nb", 0), 5: ("", 2), 6: (texts[6], 0),
                   7: (texts[7], 0)}


def plain_line_dedup(texts):
    """Windows of three lines one after the other; first occurrences within a text keep their lines."""
    first, out = {}, []
    for i, text in enumerate(texts):
        lines, gone, again, kept = text.split("\n"), set(), set(), set()
        for s in range(max(1, len(lines) - 2)):
            window = tuple(lines[s:s + 3])
            if any(x.strip(" ") for x in window):
                j, f = first.setdefault(window, (i, s))
                if (j, f) != (i, s):
                    (again if j == i else gone).update(range(s, s + 3))
                    kept |= set(range(f, f + 3)) if j == i else set()
        gone |= again - kept
        out.append("\n".join(x for k, x in enumerate(lines) if k not in gone))
    return out


def test_repeated_lines_match_plain_version_and_run_twice(spark):
    pick = random.Random(8)
    texts = ["a\na\na\na\na\nend"] + ["\n".join(pick.choices("abc ", k=pick.randint(1, 14))) for _ in range(60)]
    want = plain_line_dedup(texts)
    assert want[0] == "a\na\na\nend"
    once = line_dedup.remove_repeated_lines(frame(spark, texts).withColumn("_covered", F.lit(1)))
    assert [r.text for r in once.orderBy("doc_id").collect()] == want
    twice = line_dedup.remove_repeated_lines(once)
    assert twice.columns == once.columns and [r.text for r in twice.orderBy("doc_id").collect()] == plain_line_dedup(want)
    assert twice.where("removed_lines >= 0 AND _covered = 1").count() == len(texts)


def test_licenses(spark):
    texts = [*ODD, "Text\nReleased under the MIT License.", "CC-BY cc by, All rights\nreserved", "under the license of the city"]
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert got[5].labels == ["mit"] and got[5].n_phrases == 0 and got[5].score == 1.0
    assert (got[6].n_phrases, got[6].first_word, got[6].last_word, got[6].phrase_labels) == (3, 0, 4, ["cc-by", "reserved"])
    assert got[7].labels == [] and got[0].labels == [] and got[0].score == 0.0


def test_every_license_of_a_notice_and_no_other(spark):
    texts = ["Dual licensed under the MIT License and the Apache License, Version 2.0", "Released under the BSD License",
             "Licensed under CC BY-SA 4.0", "This work is licensed under the Mozilla Public License"]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert got == {0: ["apache-2.0", "mit"], 1: [], 2: ["cc-by", "cc-by-sa"], 3: []}


def test_licenses_wrapped_over_lines(spark):
    bsd = ("/* Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that the following conditions are met */")
    gpl = ("# This program is free software; you can redistribute it and/or\n# modify it under the terms\n"
           "# of the GNU licence")
    apart = f"released {prose(1)} under the {prose(2)} MIT {prose(3)} license"
    texts = [bsd, f"{prose(4, 300)}\n{gpl}\n{prose(5, 300)}", apart, f"{bsd}\n\nReleased under\nthe MIT\nLicense"]
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert got == {0: ["bsd"], 1: ["gpl"], 2: [], 3: ["bsd", "mit"]}


def test_secrets(spark):
    key, code = "AKIA" + "B" * 16, hashlib.md5(b"made up").hexdigest()
    texts = [*ODD, f"é PASSWORD = 'hunter22' {key} {code}", "token: abc", "Key api_key:" + "x" * 9]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert got[5] == [("assign", 2, 22), ("access", 24, 44), ("hex", 45, 77)]
    assert got[6] == [] and got[7] == [("assign", 4, 21)] and got[0] == []


def test_trigram_queries_hold_for_every_match():
    samples = {"access": "AKIAB", "github": "ghp_a", "private_key": "-----BEGIN RSA PRIVATE KEY-----", "assign": "API_KEY=x"}
    for rule in secrets.RULES:
        if rule.kind in samples:
            assert re.search(rule.pattern, samples[rule.kind])
            assert secrets.candidates([samples[rule.kind], "plain"], [secrets.trigram_query(rule.pattern)]) == [[0]]


def test_near_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 8))
    x = np.concatenate([x, x + rng.normal(scale=0.18, size=x.shape), x[:5]])
    odd = [None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows = [(i, v, 0) for i, v in enumerate([*x.tolist(), *odd])]
    for interval in (8192, 16):
        got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_embeddings(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int"), interval=interval).collect()}
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        near = unit @ unit.T >= 0.9
        root = np.arange(len(x))
        for _ in x:
            root = np.array([root[n].min() for n in near])
        assert [got[i] for i in range(len(x))] == [(int(n.sum()) - 1, int(r)) for n, r in zip(near, root)]
        assert [got[i] for i in range(len(x), len(rows))] == [(0, i) for i in range(len(x), len(rows))]


def test_only_near_intervals_meet(spark):
    """Boxes that touch along the first coordinate but lie apart along the others never meet."""
    pick, eps = np.random.default_rng(5), 0.4
    low = pick.uniform(-1, 1, (60, 4))
    high = low + pick.uniform(0, 0.3, low.shape)
    boxes = spark.createDataFrame([(k, 9, a.tolist(), b.tolist()) for k, (a, b) in enumerate(zip(low, high))],
                                  "interval long, dims int, low array<double>, high array<double>")
    gaps = np.maximum(0, np.maximum(low[:, None] - high, low - high[:, None]))
    want = {(i, j) for i, j in np.argwhere((gaps ** 2).sum(2) <= eps ** 2).tolist() if i <= j}
    got = [tuple(r) for r in embedding_dedup.near_intervals(boxes, eps).collect()]
    assert sorted(got) == sorted(want) and len(want) < 60 * 61 / 2 / 2


def test_packing_is_a_round_trip(spark):
    texts = [*ODD, prose(8, 900), "<|endoftext|> it's 12 !", *[prose(k, 5 * k) for k in range(20, 60)]]
    docs = frame(spark, texts)
    places = packing.pack_documents(docs, TOKENIZER, size=256)
    rows = places.orderBy("sequence_id", "offset").collect()
    encode, whole = packing.encoder(TOKENIZER), {}
    ids = {r.sequence_id: list(r.ids) for r in packing.packed_sequences(docs, places, TOKENIZER).collect()}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += ids[r.sequence_id][r.offset:r.offset + r.length]
    for i, t in enumerate(texts):
        plain = encode._tokenizer.encode(t or "", add_special_tokens=False).ids
        assert whole[i] == [*plain, 2]
    total = sum(map(len, whole.values()))
    assert max(map(len, ids.values())) <= 256 and len(ids) <= -(-total // 256) + 2


def test_token_ids_are_those_of_the_tokenizer_file():
    encode, pick = packing.encoder(TOKENIZER), random.Random(9)
    texts = ["", "a  b \n\n c\t\t", " '  's don't", "\x1c\x85\u200b x", "<|endoftext|> y", "a" * 5000, " " * 3000 + "x"] + [
        "".join(chr(pick.choice([pick.randint(0, 0xd7ff), pick.randint(32, 126), 32, 10, 0x1f642])) for _ in range(80)) for _ in range(2000)]
    assert encode._merge is not None
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == encode._tokenizer.encode(text, add_special_tokens=False).ids


def test_a_very_long_gap():
    assert packing.encoder(TOKENIZER)("a" + " " * 2_000_000 + "b")


def test_pages_of_few_words():
    for n in range(21):
        page = f"<p>{prose(n, n)}</p>"
        assert html_text.main_text([page]) == [prose(n, n)]


@pytest.mark.parametrize("page,text", [
    ('<div class="wrapper no-sidebar"><article>Text</article></div>', "Text"),
    ('<body class="menu"><div class="site has-header"><p>Text</p></div>', "Text"),
    ('<div class="banner"><article>Text</article></div><div class="comments"><article>no</article></div>', "Text"),
    ('<article><div class="article-header"><h1>Title</h1></div><p>Text</p></article>', "Title\n\nText"),
    ('<article><p>The <span class="share">market share</span> grew.</p></article>', "The market share grew."),
    ('<article><svg/><p>Text</p><svg width="1"><text>no</text></svg></article>', "Text"),
    ('<div class="x main-menu">no</div><div id="site-footer">no</div><article>Text<div class="social-links">no</div></article>', "Text"),
])
def test_names_of_page_parts(page, text):
    assert html_text.main_text([page]) == [text]


def test_main_text():
    menu = "<div>Home News Sport Weather Travel Money Games Video Radio</div>"
    pages = [f"{menu}<p>{prose(k)}</p><div class='comments'>no</div>" for k in range(3)]
    assert html_text.main_text(pages) == [prose(k) for k in range(3)]
    page = "<nav>menu</nav><article><h1>A &amp; B</h1><p>one<br>two\n<b>three</b><script>x</script></article><footer>f</footer>"
    assert html_text.main_text([page, page, ""]) == ["A & B\n\none two three"] * 2 + [""]


def test_repeated_text_decides_beside_an_article_and_on_short_pages():
    menu = "<div>Home News Sport Weather Travel Money Games Video Radio</div>"
    pages = [f"{menu}<article>teaser {k}</article><div>{prose(k)}</div>" for k in range(3)]
    assert html_text.main_text(pages) == [f"teaser {k}\n\n{prose(k)}" for k in range(3)]
    assert html_text.main_text([f"{menu}<p>{prose(k, 5)}</p>" for k in range(12)]) == [prose(k, 5) for k in range(12)]
    copies = [f"{menu}<p>{prose(50)}</p><p>seen {k}</p>" for k in range(2)]
    others = [f"{menu}<p>{prose(k)}</p>" for k in range(12)]
    assert html_text.main_text(copies + others)[:2] == [f"{prose(50)}\n\nseen {k}" for k in range(2)]


def test_main_text_does_not_depend_on_the_size_of_the_parts(spark):
    line = "<div>Winter sale on all garden chairs until the last day of March</div>"
    rows = [(k, f"http://a.org/{k}", f"{line if k in (3, 17, 31) else ''}<p>{prose(k)}</p>") for k in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for stream in (400, 2):
        got = {r.page_id: r.text for r in html_text.extract_text(pages, stream=stream).collect()}
        assert got == {k: prose(k) for k in range(40)}


def test_toxicity_on_held_out_rows(spark):
    pick = random.Random(4)
    bad = ["grumpel", "snarkow"]
    texts = [(" ".join(pick.choices(prose(1, 300).split(), k=60) + pick.choices(bad, k=3 * (i % 4 == 0))), int(i % 4 == 0))
             for i in range(300)]
    rows = [(i, t, y) for i, (t, y) in enumerate(texts[:200])]
    model = toxicity.train(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
                           spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    new = frame(spark, [*ODD, *[t for t, _ in texts[200:]]])
    got = {r.doc_id: r.s for r in new.select("doc_id", toxicity.score_toxicity(new, model).alias("s")).collect()}
    assert all((got[i + 5].score >= 0.7) == bool(y) for i, (_, y) in enumerate(texts[200:]))
    assert all(got[i].score < 0.7 and not got[i].spans for i in range(5))
    assert {texts[200][0][s.start:s.end] for s in got[5].spans} <= set(bad)


def test_toxic_spans_across_a_seam_and_after_letters_that_grow():
    """The invented word carries its neighbours, wherever they stand in the text."""
    model = toxicity.Model({"grumpel": 9.0, "so": 1.5}, -3.0, np.array([[1.0, -1.0], [-2.0, 3.0]]), np.zeros(3))
    for n in (*range(toxicity.TAGGED - 3, toxicity.TAGGED + 3), 2 * toxicity.TAGGED - 1):
        tags = toxicity.tag(["ok " * n + "grumpel so grumpel" + " ok" * 30, "", "İstanbul grumpel ok"], model, {})
        assert np.flatnonzero(tags[0] >= 0.5).tolist() == [n, n + 1, n + 2] and not len(tags[1])
        assert len(tags[2]) == 3 and tags[2].argmax() == 1
        whole = toxicity._marginals(np.array([[{"grumpel": 6.0, "so": -1.5}.get(w, -3.0)] for w in ("ok " * n + "grumpel so grumpel" + " ok" * 30).split()]),
                                    np.ones((n + 33, 1), bool), model.moves)[0][:, 0]
        assert np.abs(whole - tags[0]).max() < 1e-3


def test_url_rules_and_trees(spark):
    urls = [None, "no scheme", "HTTP://A.Example.ORG/es/1?x=1", "http://x.com/fr/2", "http://org", "http://a.net/p"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rule = url_filter.matching_rule(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")), url_filter.RULES)
    assert [r[0] for r in df.orderBy("page_id").select(rule["rule"]).collect()] == [
        None, None, "example.org/es/", "com/fr/", None, None]
    known = spark.createDataFrame([(f"http://{'spam' if k % 2 else 'good'}{k}.net/{'9' * (k % 2 * 9)}", k % 2) for k in range(80)],
                                  "url string, blocked int")
    got = url_filter.judge_urls(df.union(spark.createDataFrame([(9, "http://spam7.net/999999999")], df.schema)), known)
    assert {r.id: r.blocked for r in got.collect()}[9] and got.count() == 7
    assert not url_filter.judge_urls(df, known.limit(0)).where("blocked").count()


def test_trees_see_through_wrong_labels(spark):
    """One URL for each host and one wrong label in ten: only the digits tell what to block."""
    pick = random.Random(6)

    def url(k):
        return f"http://{prose(k, 1)}{k}.net/{'7' * 30 if k % 2 else 'p' * 30}"

    known = spark.createDataFrame([(url(k), (k % 2) ^ (pick.random() < 0.1)) for k in range(1500)], "url string, blocked int")
    new = spark.createDataFrame([(k, url(k)) for k in range(2000, 2200)], "page_id long, url string")
    right = [r.blocked == (r.id % 2 == 1) for r in url_filter.judge_urls(new, known).collect()]
    assert len(right) == 200 and sum(right) > 190


def test_suffixes_are_counted_over_all_labelled_urls(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FIT_URLS", 60)
    known = spark.createDataFrame([(f"http://d{k}.net/{n}", k % 2) for k in range(100, 160) for n in range(6)], "url string, blocked int")
    new = spark.createDataFrame([(k, f"http://d{k}.net/7") for k in range(100, 160)], "page_id long, url string")
    assert {r.id: r.blocked for r in url_filter.judge_urls(new, known).collect()} == {k: k % 2 == 1 for k in range(100, 160)}


def test_empty_tables(spark):
    empty = frame(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.train(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    for found in (decontamination.find_benchmark_passages(empty, bench), simhash.group_near_duplicates(empty),
                  line_dedup.remove_repeated_lines(empty), license_scan.scan_licenses(empty), secrets.find_secrets(empty),
                  packing.pack_documents(empty, TOKENIZER), empty.select(toxicity.score_toxicity(empty, model)),
                  embedding_dedup.near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                  html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert found.count() == 0
