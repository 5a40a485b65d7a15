"""Reports over a folder of tables against plain Python, column by column; texts and credentials are made up for the tests."""

import hashlib
import random
import re
import zlib

import pytest
import xxhash

from kosha.llm import class_ngrams, decontamination, license_scan, lexical_search, secrets, simhash, url_filter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(3, "aa bb cc dd ee ff gg hh ii jj kk ll"), (20, "Solo, é"), (100, None), (7, "--"), (5, "aa bb cc dd ee ff gg hh ii jj")]


def texts():
    pick = random.Random(12)
    pieces = ["CC BY", "cc by cc-by", "General Public\nLicense", "all rights reserved", "password = hunter22", "API_KEY:'abcdefgh'", "token=abc",
              "AKIA" + "B7" * 9, "AKIA123", hashlib.md5(b"x").hexdigest(), "f" * 23, "aa bb cc dd ee ff gg hh ii jj", "bb cc dd ee ff gg hh ii jj kk ll",
              "solo É", "SOLO é", "ß 漢字", "\t", "\n", "-", "x y z"]
    return [None, "", " \n", *["".join(p + pick.choice([" ", "\n", ". "]) for p in pick.choices(pieces, k=pick.randint(1, 9))) for _ in range(150)]]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def places(found, phrase):
    return [i for i in range(len(found) - len(phrase) + 1) if found[i:i + len(phrase)] == phrase]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_license_report(spark, corpus):
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for r in license_scan.license_report(spark, corpus).collect():
        found = words(texts()[r.doc_id])
        at = {label: places(found, phrase) for label, phrase in phrases.items()}
        every = sorted(i for x in at.values() for i in x)
        labels = sorted(label for label, x in at.items() if x)
        assert tuple(r)[:6] == (r.doc_id, len(found), len(every), every[0] if every else None, every[-1] if every else None, ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_contamination_report(spark, corpus):
    for r in decontamination.contamination_report(spark, corpus).collect():
        found, hit, items = words(texts()[r.doc_id]), set(), set()
        for item, text in ITEMS:
            own = words(text)
            for start in range(max(1, len(own) - 9) if own else 0):
                window = own[start:start + 10]
                for i in places(found, window):
                    hit |= set(range(i, i + len(window)))
                    items.add(str(item))
        assert tuple(r) == (r.doc_id, len(found), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_secret_report(spark, corpus):
    kinds = {"assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
             "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    least = {"assign": 6, "access": 20, "hex": 24}
    for r in secrets.secret_report(spark, corpus).collect():
        found = [(m.start(), list(kinds).index(k), f"{k}:{m.start()}:{m.end()}") for k, rx in kinds.items()
                 for m in rx.finditer(texts()[r.doc_id] or "") if len(m[2] if k == "assign" else m[0]) >= least[k]]
        counts = [sum(f[1] == k for f in found) for k in range(3)]
        assert tuple(r)[:5] == (r.doc_id, *counts, sha(",".join(f[2] for f in sorted(found))))
        assert {f[2] for f in found} <= set(r.spans.split(","))


def test_fingerprints(spark, corpus):
    prints = {}
    for i, text in enumerate(texts()):
        found = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
        shingles = [" ".join(found[k:k + 4]) for k in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = dict.fromkeys(prints)
    for i in prints:  # spread from the smallest id that isn't reached yet
        todo = [i] if root[i] is None else []
        while todo:
            root[k := todo.pop()] = i
            todo += [j for j in prints if root[j] is None and j not in todo and (prints[j] ^ prints[k]).bit_count() <= 4]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(spark, corpus).collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_language_model_report(spark, corpus):
    rows = class_ngrams.language_model_scores(spark, corpus).collect()
    own = {i for i in range(len(texts())) if zlib.crc32(str(i).encode()) % 7 == 2}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) + 1 for i, t in enumerate(texts())}
    assert {r.doc_id for r in rows if r.held_out} == own and {r.doc_id: r.n_tokens for r in rows} == size
    assert {r.train_tokens for r in rows} == {sum(n for i, n in size.items() if i not in own)}


def test_search_report(spark, corpus):
    rows = lexical_search.benchmark_search(spark, corpus).collect()
    by_item = {item: sorted((r for r in rows if r.item_id == item), key=lambda r: r["rank"]) for item, _ in ITEMS}
    assert not by_item[100] and not by_item[7] and len(by_item[3]) == 20
    for found in by_item.values():
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
        assert [(-r.score, r.doc_id) for r in found] == sorted((-r.score, r.doc_id) for r in found)


def test_url_report(spark, tmp_path):
    urls = ["https://Sub.Example.ORG/es/a?b", "http://example.org/en/12#c", "http://example.org/fr", "http://x.com/de/1", "http://x.com/fr/", None, "ftp", "a://B"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [tuple(r) for r in url_filter.url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()]
    assert got[:5] == [(0, "sub.example.org", "/es/a", "example.org/es/", "block"), (1, "example.org", "/en/12", "example.org/en/1", "block"),
                       (2, "example.org", "/fr", "org/", "allow"), (3, "x.com", "/de/1", "com/de/", "block"), (4, "x.com", "/fr/", "com/fr/", "allow")]
    assert [r[:4] for r in got[5:]] == [(5, "", "", None), (6, "", "", None), (7, "b", "", None)] and {r[4] for r in got} <= {"allow", "block"}
