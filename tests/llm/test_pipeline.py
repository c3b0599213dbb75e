"""The stages from raw documents to packed sequences on odd rows; all texts and contact data are made up."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = [f"{chr(97 + k // 26)}w{chr(97 + k % 26)}" for k in range(400)]
PROSE = [" ".join(np.random.default_rng(seed).choice(WORDS, 60)) for seed in range(12)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, own_1 string, result_copies string"


def documents(spark, rows):
    """Columns whose names the stages might use themselves."""
    return spark.createDataFrame([(doc, text, lang, "s", len(text or ""), "x", "y") for doc, text, lang in rows], COLUMNS)


@pytest.fixture
def root(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_one_of_each_group_stays(spark, root):
    rows = [(1, PROSE[0], "en"), (2, PROSE[0] + " more", "en"), (2, PROSE[1], "en"), (3, PROSE[2], "en"), (3, PROSE[2], "en"), (4, None, "en"), (4, None, "en"),
            (5, "", "en"), (6, "aw", None), (7, "AW", None), (None, PROSE[0], "en"), (None, PROSE[3], "en"), (None, PROSE[3], "en"), (8, PROSE[4] * 800, "en"), (9, PROSE[4] * 800, "en")]
    kept = corpus_pipeline.one_of_each_group(spark, documents(spark, rows), root)
    want = [(1, PROSE[0]), (2, PROSE[1]), (3, PROSE[2]), (4, None), (5, ""), (6, "aw"), (None, PROSE[3]), (8, PROSE[4] * 800)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_every_stage_takes_odd_rows(spark, root):
    rows = [(k, PROSE[k], "en" if k < 9 else "de") for k in range(12)] + [(3, PROSE[3] + " x", None), (None, "wa 4111 1111 1111 1111", "de"), (20, None, None), (21, "", "en")]
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows}, name
    assert "wa <card>" in {r.text for r in corpus_pipeline.masked(spark, docs, root).collect()}
    assert {r.doc_id for r in corpus_pipeline.packed(spark, docs, root).collect()} == {r[0] for r in rows}


def test_the_whole_chain(spark, root):
    copies = [(k + 20, PROSE[k], "en") for k in range(12)]
    documents(spark, [(k, PROSE[k], "en") for k in range(12)] + copies).write.parquet(f"{root}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == set(range(12))


def test_empty_tables(spark, root):
    documents(spark, []).write.parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
