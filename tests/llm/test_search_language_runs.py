"""Ranked search, language and periodic runs against plain versions; all texts are made up."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from chairside.llm import language, periodic_runs, ranked_search

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = [f"{chr(97 + k // 26)}w{chr(97 + k % 26)}" for k in range(60)]
RANDOM = np.random.default_rng(7)
ODD_TEXTS = [None, "", " \n\t", "...", "Ça ÇA ça", "one", "x y " * 3000, "日本語 😀 Ab9"]


def documents(spark, texts):
    """Rows with a repeated id, a null id and columns whose names the jobs use themselves."""
    rows = [(k, text, "x", "y") for k, text in enumerate(texts)] + [(0, "aw aw bw", "x", "y"), (None, "aw bw", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, term string, m string")


def terms(text):
    ascii_lower = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})
    return re.findall(ranked_search.TERM, (text or "").translate(ascii_lower))


def ranking(docs, items, k):
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    counted = [(doc, found) for doc, found in counted if found]
    n_docs, n_terms = len(counted), sum(found.total() for _, found in counted)
    holding = Counter(term for _, found in counted for term in found)
    for item, text in items:
        scores = []
        for doc, found in counted:
            m, score = 10 + 90 * found.total() * n_docs // n_terms, 0
            for term in set(terms(text)) & set(found):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 8 * m))
            scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(pair for pair in scores if pair[0])[:k], 1):
            yield item, rank, doc, -score


def test_search_equals_scoring_every_document(spark, monkeypatch):
    texts = ODD_TEXTS + [" ".join(RANDOM.choice(WORDS, RANDOM.integers(1, 90))) for _ in range(200)] + ["Aw bw"] * 30
    docs = documents(spark, texts)
    items = [(1, "aw AW cw"), (2, ""), (3, None), (4, "unknown"), (5, "ça 日本語 x"), (6, " ".join(WORDS)), (7, "aw bw")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = list(ranking([(r.doc_id, r.text) for r in docs.where("doc_id is not null").collect()], items, 10))
    # Small parts and blocks, as in large tables.
    monkeypatch.setattr(ranked_search, "STRATA_POSTINGS", 50)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 2)
    found = ranked_search.search(ranked_search.build_index(docs), queries).orderBy("item_id", "rank").collect()
    assert [tuple(row) for row in found] == want and {row[0] for row in want} == {1, 5, 6, 7}


def test_search_in_empty_tables(spark):
    docs, queries = documents(spark, []).limit(0), spark.createDataFrame([(1, "aw")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(docs), queries).count() == 0
    assert ranked_search.search(ranked_search.build_index(documents(spark, ["aw"])), queries.limit(0)).count() == 0


def test_a_word_sums_all_its_segmentations():
    pieces = {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4}
    chances = np.array([[0.3], [0.2], [0.1], [0.25], [0.15]])
    model = language.LanguageModel(["x"], pieces, chances)
    # ▁|a|b, ▁|ab and ▁a|b
    assert np.isclose(np.exp(model.word_scores(["ab"])[0, 0]), 0.3 * 0.2 * 0.1 + 0.3 * 0.25 + 0.15 * 0.1)
    lattice = language.Lattice.of(["ab"], language.with_beginnings(pieces))
    expected = lattice.expected(chances[lattice.piece], np.array([2.0]), len(pieces))
    whole = 0.3 * 0.2 * 0.1 + 0.3 * 0.25 + 0.15 * 0.1
    assert np.allclose(expected, 2 * np.array([0.006 + 0.075, 0.006, 0.006 + 0.015, 0.075, 0.015]) / whole)


def test_language_of_held_out_documents(spark):
    stock = {
        "en": "the cat sat on a mat while rain fell over old houses and nobody came to see them",
        "de": "über größere Straßen läuft der müde Hund nach Hause und sucht sein weiches Bett",
        "fr": "les élèves écoutent la maîtresse pendant que le vent souffle dans les grands arbres",
    }
    rows = [(k, " ".join(RANDOM.choice(stock[name].split(), 12)), name) for k, name in enumerate(list(stock) * 80)]
    odd = [(1000, None, "en"), (1001, "", "en"), (1002, "12 ... 34", None), (1003, "THE RAIN " * 20_000, None), (None, "der Hund", None), (1004, "q" * 5000, "de")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.predict(docs, language.learn(docs, PIECES)).collect()}
    held = [(found[k].lang_pred, name) for k, _, name in rows if found[k].held_out]
    assert len(held) > 30 and np.mean([a == b for a, b in held]) > 0.97
    assert [(found[k].lang_pred, found[k].score) for k in (1000, 1001, 1002)] == [("und", 0)] * 3
    assert found[1003].lang_pred == "en" and found[None].lang_pred == "de" and not found[None].held_out
    assert all(0 <= row.score <= 1 for row in found.values())
    unlabelled = docs.drop("lang").selectExpr("*", "cast(null as string) as lang")
    assert {r.lang_pred for r in language.predict(unlabelled, language.learn(unlabelled, PIECES)).collect()} == {"und"}


def plain_runs(words, least, times):
    """Runs by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                if k - start + period >= max(least, times * period):
                    found.setdefault((start, k + period), period)
                start = k + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


@pytest.mark.parametrize("tile", [128, 32_768])
def test_runs_equal_comparing_at_every_distance(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    texts = list(ODD_TEXTS[:6])
    for _ in range(60):
        parts = [list(RANDOM.choice(WORDS, RANDOM.choice([1, 2, 7, 8, 9, 17, 60, 130]))) for _ in range(3)]
        texts.append(" ".join(word for part in parts for word in (part * 30)[: int(len(part) * RANDOM.uniform(1, 8))]))
    docs = documents(spark, texts + ["aw " * 2000, texts[-1]])
    some = 0
    for row, (doc_id, text) in zip(
        sorted(periodic_runs.collapse_runs(docs).collect(), key=lambda r: (str(r.doc_id), r.collapsed)),
        sorted([(r.doc_id, r.text) for r in docs.collect()], key=lambda r: (str(r[0]), collapsed(r[1]))), strict=True,
    ):
        runs = plain_runs((text or "").split(), 24, 3)
        some += len(runs)
        assert (row.doc_id, [tuple(run) for run in row.runs], row.collapsed) == (doc_id, runs, collapsed(text))
    assert some > 30


def collapsed(text):
    words = (text or "").split()
    gone = {k for start, period, length in plain_runs(words, 24, 3) for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def test_report_names_the_run_with_most_periods(spark):
    docs = documents(spark, ["aw bw " * 12 + "cw " * 30 + "dw", "aw " * 24 + "bw " * 24, None])
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs.where("text is null or text <> 'aw aw bw'")).collect()}
    assert tuple(rows[0])[1:6] == (2, 24, 30, 1, 30_000)
    assert tuple(rows[1])[1:6] == (2, 0, 24, 1, 24_000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2].runs_sha256 == rows[2].collapsed_sha256
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
