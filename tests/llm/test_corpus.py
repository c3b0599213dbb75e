"""Corpus jobs on small rows against plain counts; all texts, secrets and contact data are made up."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chairside.llm import (
    mixing, nearest_vectors, ngram_join, packing, personal_data, quality, repeated_passages, secrets, similar_vectors, token_counts,
)
from chairside.llm.tagger import N_CODES, Tagger

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = [f"{chr(97 + k // 26)}w{chr(97 + k % 26)}" for k in range(400)]
PROSE = [" ".join(np.random.default_rng(seed).choice(WORDS, 60)) for seed in range(12)]
ODD_TEXTS = [None, "", " \n\t", "one", "Çà et là !", "<|endoftext|>x 12ab's", "a" * 3000, "ΣΑΣ 日本語 😀", PROSE[0], PROSE[0], "The end. " * 400]


def documents(spark, texts):
    """Rows with a repeated id, a null id and columns whose names the jobs use themselves."""
    rows = [(k, text, "x", "y") for k, text in enumerate(texts)] + [(0, "one", "x", "y"), (None, PROSE[0], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, n_tokens string")


@pytest.fixture(scope="module")
def docs(spark):
    near = [PROSE[k] + f" edit{k}{n}" for k in range(3) for n in range(3)]
    return documents(spark, ODD_TEXTS + PROSE + near)


def by_id(rows):
    return sorted(rows, key=lambda row: tuple(map(str, row)))


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(VOCABULARY)
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    got = token_counts.count_tokens(docs, VOCABULARY).collect()
    assert by_id((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == by_id(want)


def test_packing_holds_each_token_once_without_gaps(docs):
    library = Tokenizer.from_file(VOCABULARY)
    texts, found, windows = defaultdict(list), defaultdict(list), defaultdict(list)
    for row in docs.collect():
        texts[row.doc_id].append([*library.encode(row.text or "", add_special_tokens=False).ids, 1])
    for r in packing.pack_documents(docs, VOCABULARY).collect():
        found[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    assert set(found) == set(texts)
    for doc, pieces in found.items():
        assert sum(r.length for r in pieces) == sum(map(len, texts[doc]))
        for r in pieces:
            parts = [ids[r.start : r.start + r.length] for ids in texts[doc] if len(ids) == r.doc_tokens]
            assert r.ids_crc32 in [zlib.crc32(np.array(part, "<u4").tobytes()) for part in parts]
        if len(texts[doc]) == 1:
            ends = np.cumsum([r.length for r in sorted(pieces, key=lambda r: r.start)])
            assert sorted(r.start for r in pieces) == [0, *ends[:-1]]
    for parts in windows.values():
        total = sum(n for _, n in parts)
        assert total <= 2048 and total & (total - 1) == 0
        assert sorted(offset for offset, _ in parts) == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]


def test_windows_of_all_lengths_are_dealt_evenly():
    lengths = np.random.default_rng(3).geometric(1 / 500, 4000).tolist()
    packer = packing.Packer((256, 512, 1024, 2048), 65_536, 0)
    for doc, tokens in enumerate(lengths):
        packer.add(doc, bytes(packing.WIDTH * tokens))
    packer.finish()
    cut, windows = set(), {}
    for doc, start, *_, sequence, _, length, group in packer.dealt():
        cut |= {doc} if start else set()
        windows[sequence] = length, group
    assert sum(lengths[doc] <= 2048 for doc in cut) <= 0.01 * len(lengths)
    tokens, of_length = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for length, group in windows.values():
        tokens[group] += length
        of_length[length][group] += 1
    assert max(tokens.values()) - min(tokens.values()) <= 256
    for length in packer.tiers:
        counts = [of_length[length][group] for group in tokens]
        assert sum(counts) > len(tokens) and max(counts) - min(counts) <= 2048 // length


def test_repeated_windows_go_from_later_documents(docs):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    first = {}
    for doc, words in rows:
        for k in range(len(words) - 12 if doc is not None else 0):
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, doc), doc)
    want = []
    for doc, words in rows:
        gone = {k + j for k in range(len(words) - 12) if doc is not None and first[tuple(words[k : k + 13])] < doc for j in range(13)}
        want.append((doc, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert by_id(map(tuple, repeated_passages.remove_repeats(docs).collect())) == by_id(want)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(docs, n, percent):
    rows = [(r.doc_id, (r.text or "").encode().lower().split()) for r in docs.where("doc_id > 0").collect()]
    sets = {doc: {tuple(w[k : k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set() for doc, w in rows}
    label = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {doc: new if value == old else value for doc, value in label.items()}
    got = ngram_join.similar_groups(docs.where("doc_id > 0"), ngram_join.Alike(n, percent)).collect()
    assert by_id(map(tuple, got)) == by_id((doc, len(sets[doc]), label[doc]) for doc in sets)
    assert len(set(label.values())) < len(label)


def test_secrets_are_scanned_once_and_joined_to_all_paths(spark, tmp_path):
    texts = ["token=abc secret=token:abcdef", "é😀 API_KEY: \"abcdef/==\"", "f" * 24 + " AKIA" + "B" * 16, "", None, "é😀 API_KEY: \"abcdef/==\""]
    versions = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = secrets.scanned(versions, str(tmp_path / "ledger"))
    report = {r.doc_id: r for r in secrets.secret_report(versions, ledger).collect()}
    assert [report[k].spans for k in range(6)] == ["", "assign:3:22", "hex:0:24,access:25:45", "", "", "assign:3:22"]
    assert report[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert ledger.count() == 4 * len(secrets.RULES)
    # A second run meets no unseen text; a new one is all that a third run scans.
    assert secrets.scanned(versions, str(tmp_path / "ledger")).count() == 4 * len(secrets.RULES)
    later = versions.unionByName(spark.createDataFrame([(9, "token=abcdefg")], "doc_id long, text string"))
    assert secrets.scan_unseen(later, ledger).select("blob_id").distinct().count() == 1
    assert secrets.scanned(later, str(tmp_path / "ledger")).count() == 5 * len(secrets.RULES)
    newer = (secrets.Rule("hex", "[0-9a-f]{20,}", version=2), *secrets.RULES[:2])
    assert {(r.kind, r.rule_version) for r in secrets.scan_unseen(versions, ledger, newer).collect()} == {("hex", 2)}


def test_secrets_equal_plain_matching(spark, docs, tmp_path):
    long = "".join(f"é token={'x' * (k % 9)} {k:024x} " for k in range(3000))
    rows = documents(spark, ["AKIA" + "A" * 15, "xAKIA" + "A" * 17, "PassWd\"  = 'abc.def'", long]).unionByName(docs)
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = [("assign", assign, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    want = []
    for row in rows.collect():
        found = [(m.start(), k, name, m.end()) for k, (name, pattern, group, least) in enumerate(kinds) for m in pattern.finditer(row.text or "") if len(m[group]) >= least]
        want.append((row.doc_id, ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(found))))
    got = secrets.secret_report(rows, secrets.scanned(rows, str(tmp_path / "ledger"))).select("doc_id", "spans").collect()
    assert by_id(map(tuple, got)) == by_id(want)


def test_patterns_of_personal_data():
    text = "a.b@c-d.org 10.0.0.255 1.2.3.256 or 4111 1111 1111 1111 or +1 (555) 010-9999 x@y"
    found = [(personal_data.KINDS[kind], text[start:end]) for start, kind, end in personal_data.pattern_spans(text)]
    assert found == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


@pytest.mark.parametrize("text, masked", [
    ("wa 4111111111111111 5500000000000004 wb", "wa <card> <card> wb"),
    ("wa 4111 1111 1111 1111 5500-0000-0000-0004 wb", "wa <card> <card> wb"),
    ("wa 4111111111111112 5500000000000004 wb", "wa 4111111111111112 <card> wb"),
    ("wa +1 (843) 555-7672 170.106.47.218 wb", "wa <phone> <ip> wb"),
    ("wa +44 20 7946 0958 10.20.30.40 wb", "wa <phone> <ip> wb"),
    ("wa +1 843 555 7672 4111111111111111 wb", "wa <phone> <card> wb"),
    ("wa 10.0.0.1 4111 1111 1111 1111 wb", "wa <ip> <card> wb"),
    ("wa 4111 1111 1111 1112 wb 2017 2018 2019 2020 2021 2022 2023 2024 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", None),
])
def test_numbers_side_by_side_are_masked(spark, text, masked):
    """Made-up numbers that match as one; those that pass no check stay."""
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.mask(docs, None).first().text == (masked or text)
    report = personal_data.personal_data_report(docs, None).first()
    assert report.n_card == report.n_phone == 0


def test_tagger_adds_phone_numbers_without_a_plus(spark):
    texts = [f"{PROSE[k % 12][:80]} +1 ({200 + k}) 555-{1000 + 7 * k} {PROSE[k % 11][:60]}" for k in range(150)]
    model = personal_data.train(texts, [personal_data.pattern_spans(text) for text in texts])
    docs = documents(spark, ["wa wb (321) 555-4321 wc", None, "", "wa wb wc"])
    rows = {r.doc_id: r for r in personal_data.personal_data_report(docs.where("doc_id is not null and text is null or text <> 'one'"), model).collect()}
    assert rows[0].spans == "phone:6:20" and rows[0].n_phone == 0
    assert rows[3].spans == "" and rows[1].spans == ""
    assert personal_data.mask(docs, model).where("doc_id = 0 and text like 'wa%'").first().text == "wa wb <phone> wc"


def test_tagger_finds_most_phone_numbers_that_no_pattern_knows(spark):
    """Made-up numbers; those that are looked for aren't among the ones learnt from."""
    around = lambda k: (PROSE[k % 12][: 40 + k % 30], PROSE[(k + 5) % 12][: 50 + k % 20])
    texts = ["{0} +1 ({2}) 555-{3} {1}".format(*around(k), 200 + k, 1000 + 7 * k) for k in range(300)]
    model = personal_data.train(texts, [personal_data.pattern_spans(text) for text in texts])
    hidden = [form.format(600 + k, 555, 4000 + 3 * k) for k in range(40) for form in personal_data.PHONE_FORMS]
    asked = ["{0} {2} {1}".format(*around(3 * k + 1), number) for k, number in enumerate(hidden)]
    found = [[text[start:end] for kind, start, end, _ in spans if kind == "phone"] for text, spans in zip(asked, personal_data.find_spans(asked, model), strict=True)]
    assert np.mean([number in numbers for number, numbers in zip(hidden, found, strict=True)]) >= 0.9
    clean = [f"{PROSE[k % 12][:50]} {text} {PROSE[k % 7][:50]}" for k, text in enumerate(["in 2019", "1,250 of 3", "10:45", "12.5", "chapter 12"] * 5)]
    assert not any(personal_data.find_spans(clean, model))


def test_tagger_gradients():
    model, random = Tagger(3, size=3), np.random.default_rng(1)
    codes, tags = random.integers(0, N_CODES, (5, 4)), random.integers(0, 3, (5, 4))
    _, slopes = model.loss(codes, tags)
    for name, weights in model.weights.items():
        place = (codes[2, 1] if name.endswith("_in") else 0, 1)
        weights[place] += 1e-5
        above = model.loss(codes, tags)[0]
        weights[place] -= 2e-5
        below = model.loss(codes, tags)[0]
        weights[place] += 1e-5
        assert abs((above - below) / 2e-5 - slopes[name][place]) < 1e-6


def test_quality_of_held_out_documents(spark):
    good = [" ".join(np.random.default_rng(k).choice(WORDS, 40 + k % 50)) + "." for k in range(150)]
    bad = [f"w{k} " * (30 + k % 40) for k in range(150)]
    docs = documents(spark, good + bad)
    labels = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"))
    rows = quality.score_documents(docs, labels).join(labels, "doc_id").where("held_out and doc_id > 0").collect()
    assert rows and np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def vectors(spark):
    random = np.random.default_rng(4)
    rows = random.normal(size=(300, 16))
    rows[100:140] = rows[0] + random.normal(size=(40, 16)) * 0.1
    rows[140:160] = rows[1]
    lists = [[float(x) for x in row] for row in rows] + [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16]
    return rows, spark.createDataFrame([(k, row, "x") for k, row in enumerate(lists)], "vec_id long, embedding array<double>, part string")


def test_nearest_vectors_reach_most_true_neighbours(spark):
    rows, table = vectors(spark)
    found = defaultdict(list)
    for r in nearest_vectors.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query in range(0, 300, 20):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(300), -scores))[:20]) & set(found[query]))
    assert set(found) == set(range(0, 300, 20)) and hits >= 0.9 * 20 * 15


def test_large_buckets_are_split_without_loss(spark, monkeypatch):
    _, table = vectors(spark)
    # Repeated ids, equal vectors and a query of another length.
    table = table.unionByName(table.where("vec_id in (20, 141)")).unionByName(table.where("vec_id = 40").withColumn("embedding", F.slice("embedding", 1, 3)))
    queries = table.where("vec_id % 10 = 0")
    whole = by_id(map(tuple, nearest_vectors.nearest(table, queries).collect()))
    monkeypatch.setattr(nearest_vectors, "TILE", 7)
    monkeypatch.setattr(nearest_vectors, "ASKED", 3)
    assert by_id(map(tuple, nearest_vectors.nearest(table, queries).collect())) == whole
    ties = [vec_id for query, _, vec_id, score in sorted(whole, key=lambda row: row[:2]) if query == 150 and score == max(r[3] for r in whole if r[0] == 150)]
    assert ties == sorted(ties) and len(ties) == 20


def test_similar_vectors_equal_all_pairs(spark):
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: r for r in similar_vectors.similar_groups(table).collect()}
    assert len(got) == 304 and all(got[k].n_links == 0 and got[k].kept for k in range(300, 304))
    assert sum(got[k].n_links == links[k] for k in range(300)) >= 290
    assert got[150].component_id == 1 and not got[150].kept


def test_mixing_reaches_its_targets(spark):
    texts = [("en", "the cat sat on the mat " * 9)] * 60 + [("de", "über größere Straßen läuft " * 9)] * 20 + [(None, None), ("en", "")]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "doc_id long, lang string, text string")
    rows = mixing.mixing_rates(docs, targets={"en": 0.5, "de": 0.5}, floor=1.0).collect()
    tokens = {name: sum(r.rate * r.tokens for r in rows if r.domain == name) for name in ("en", "de")}
    assert abs(tokens["en"] / sum(tokens.values()) - 0.5) < 0.03
    assert len(rows) == 82 and all(r.copies >= 1 for r in rows)


def test_mixing_lifts_a_rare_domain(spark):
    german = F.col("id").isin(11, 20_011)
    text = F.concat(F.when(german, "über größere Straßen läuft ").otherwise("the cat sat on the mat "), F.col("id").cast("string"))
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(german, "de").otherwise("en").alias("lang"), text.alias("text"))
    rows = mixing.mixing_rates(docs, targets={"en": 0.9, "de": 0.1}).groupBy("domain").agg(F.count("*").alias("n"), F.sum(F.col("rate") * F.col("tokens")).alias("tokens")).collect()
    found = {r.domain: r for r in rows}
    assert found["de"].n == 2 and found["en"].n == 39_998
    assert abs(found["de"].tokens / (found["de"].tokens + found["en"].tokens) - 0.1) < 0.01
    with pytest.raises(ValueError, match="fr"):
        mixing.mixing_rates(docs, targets={"en": 0.9, "fr": 0.1})


def test_empty_tables(spark):
    docs = documents(spark, []).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        token_counts.count_tokens(docs, VOCABULARY), packing.pack_documents(docs, VOCABULARY), repeated_passages.remove_repeats(docs),
        ngram_join.similar_groups(docs, ngram_join.Alike(3, 90)), secrets.secret_report(docs, secrets.scan_unseen(docs)), quality.score_documents(docs, labels),
        personal_data.personal_data_report(docs, personal_data.train(*personal_data.labelled_sample(docs))),
        mixing.mixing_rates(docs.withColumn("lang", F.lit("en"))), nearest_vectors.nearest(vectors, vectors), similar_vectors.similar_groups(vectors),
    ]
    assert [result.count() for result in results] == [0] * len(results)
