"""Stages of the corpus pipeline on odd rows; texts and labels are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, h int, label int, removed_lines string"


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


ITEM = prose(100, 15)
LINES = "\n".join(prose(200 + k, 8) for k in range(5))
TEXTS = [None, "", " \n ", prose(1), prose(1), prose(1) + " end", f"{prose(2)} {ITEM} {prose(3)}", f"own first\n{LINES}", f"{LINES}\nown last",
         "É ß 漢字 word", *[prose(300 + k) + (" grumpel snarkow grumpel" * 3 if k % 3 == 0 else "") for k in range(90)]]
TOXIC = {10 + k for k in range(90) if k % 3 == 0}


@pytest.fixture
def corpus(spark, tmp_path):
    """Documents with repeated rows and with columns whose names operators use inside."""
    rows = [(i, t, None, "s", None if t is None else len(t), 1, 2, 3, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame([*rows, rows[0], rows[9], (None, prose(500), *rows[3][2:])], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in TOXIC)) for i in range(10, 100)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages(spark, corpus):
    stages, docs = dict(corpus_pipeline.STAGES), spark.read.parquet(f"{corpus}/documents.parquet")

    def run(name):
        found = stages[name](spark, docs, corpus)
        assert found.columns == docs.columns
        return found.collect()

    kept = [r.doc_id for r in run("toxicity")]
    assert not TOXIC & set(kept) and len(kept) == docs.count() - len(TOXIC)
    cut = {r.doc_id: r for r in run("line_dedup")}
    assert cut[7].text == TEXTS[7] and cut[8].text == "own last" and cut[8].n_chars == 8 and cut[0].text is None and len(cut) == len(TEXTS) + 1
    assert {r.removed_lines for r in cut.values()} == {"x"}
    near = {r.doc_id for r in run("near_dedup")}
    assert 3 in near and not {4, 1, 2} & near and {None, 0, 6, 7, 9} <= near
    clean = [r.doc_id for r in run("decontamination")]
    assert 6 not in clean and len(clean) == docs.count() - 1


def test_whole_run(spark, corpus):
    places = corpus_pipeline.run(spark, corpus).collect()
    ids = {r.doc_id for r in places}
    assert not ids & (TOXIC | {4, 6}) and {None, 0, 3, 7, 8, 9} <= ids
    taken = {(r.sequence_id, k) for r in places for k in range(r.offset, r.offset + r.length)}
    assert len(taken) == sum(r.length for r in places)


def test_stages_of_empty_tables(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
