"""Text operators on small made-up rows: exact round trips, brute force and held-out accuracy."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelflow.llm import best_fit, chunk_hashes, language_id, license_scan, mixing, quality, url_filter

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "É 12 !!"), (5, "word " * 30000), (6, "same"), (6, "same")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("clashing"))


def test_pages_follow_the_longest_rule(spark):
    urls = ["http://A.example.org/es/1", "https://example.org/en/12?x=/es/", "x.org/en/", None, "http://b.org", "http://notexample.org/es/", "http://shop.com/de/1#a", "http://casino-bonus.example.com/win"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), url_filter.fit(url_filter.example_urls(spark))).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in rows}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en/12", "example.org/en/1"), 2: ("", "", None), 3: ("", "", None), 4: ("b.org", "", None),
        5: ("notexample.org", "/es/", "org/"), 6: ("shop.com", "/de/1", "com/de/"), 7: ("casino-bonus.example.com", "/win", None),
    }
    assert {r["page_id"]: r["verdict"] for r in rows}[7] == "block"


def test_license_phrases_and_rules(spark, odd):
    rows = [(1, "The MIT License, mit-license; Apache\nlicense"), (2, "Licensed under the Apache License, Version 2.0."), (3, "permit license"), (4, "SPDX-License-Identifier: GPL-3.0-only")]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [7, 3, 1, 5, "apache,mit"]
    assert [(s["first_word"], s["n_words"]) for s in got[2]["spans"]] == [(0, 8)]
    assert (got[3]["labels"], got[3]["score"], got[4]["labels"], got[4]["n_base"]) == ("", 0.0, "gpl", 0)
    assert license_scan.scan_licenses(odd).count() == len(ODD)


def test_edited_fingerprints(spark, odd):
    rows = sorted(((i, t or "") for i, t in ODD), key=lambda r: (-r[0], r[1]))
    want = []
    for at, (doc, text) in enumerate(rows):
        k = len(text) // 3
        want.append((doc, len(text), hashlib.sha256((text[: len(text) - k] + rows[(at + 1) % len(rows)][1][:k]).encode()).hexdigest()))
    got = chunk_hashes.fingerprint_edits(odd).collect()
    assert sorted((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in got) == sorted(want)
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    same = {r["fingerprint"] for r in got if r["doc_id"] == 6}
    assert len(same) == 1 and chunk_hashes.fingerprint_edits(odd.limit(0)).count() == 0


def test_packing_is_a_round_trip(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = best_fit.pack_documents(odd, path, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in {d: t for d, t in ODD if d != 6}.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [i for r in pieces for i in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 4096


def test_places_hold_every_document_once():
    counts = {1: 500, 7: 40, 1000: 11, 2048: 7, 3000: 5, 4096: 3}
    ranks = {n: [] for n in counts}
    for length, low, high, _, offset in best_fit.places(counts):
        ranks[length] += range(low, high)
        assert offset + length <= 4096
    assert all(sorted(r) == list(range(counts[n])) for n, r in ranks.items())


def test_held_out_languages(spark, documents, odd):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn(documents.filter(~held_out))
    found = language_id.score_languages(documents.filter(held_out), model).join(documents.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.count_if(F.expr("lang = lang_pred")), F.count("*")).first()
    assert right >= 0.97 * total
    odd_rows = {r["doc_id"]: r["lang_pred"] for r in language_id.score_languages(odd, model).collect()}
    assert [odd_rows[i] for i in (1, 2, 3)] == ["und"] * 3 and odd_rows[4] in model.languages
    assert {r["lang_pred"] for r in language_id.score_languages(odd, None).collect()} == {"und"}


def test_every_language_is_learned(spark):
    # Sixty made-up languages, each with letters of its own; the last has least text.
    rows = [(i, f"l{i:02}", " ".join(chr(0x4E00 + 40 * i + (j * k) % 37) * 2 for j in range(1, 90 - i) for k in (1, 2))) for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language_id.score_languages(texts, language_id.learn(texts)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, lang, _ in rows}


def test_every_labelled_text_sets_the_limits(spark):
    # Made-up texts: 8,000 of one language and a single one of each of eight others.
    rows = [(f"common words {i}", "aa") for i in range(8000)] + [(chr(0x430 + 3 * i) * 20, f"r{i}") for i in range(8)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.languages) == 9 and np.isfinite(model.limits).all()


def test_joined_model_equals_the_broadcast_one(spark, documents, odd):
    some = documents.filter("doc_id % 20 = 0")
    texts = some.select("doc_id", "text").unionByName(odd.filter("doc_id <> 5").selectExpr("-doc_id as doc_id", "text"))
    small, joined = (language_id.learn(some, cells) for cells in (language_id.BROADCAST_CELLS, 0))
    assert isinstance(joined, language_id.JoinedModel)
    a, b = (sorted(map(tuple, language_id.score_languages(texts, model).collect())) for model in (small, joined))
    assert [(r[0], r[1], r[4]) for r in a] == [(r[0], r[1], r[4]) for r in b]
    assert np.allclose([r[2:4] for r in a], [r[2:4] for r in b], atol=1e-3)


def test_held_out_quality(spark, documents, odd):
    labels = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.learn(documents.filter(~held_out), labels.filter(~held_out))
    marked = quality.score_quality(documents.filter(held_out), model).join(labels, "doc_id")
    right, total = marked.agg(F.count_if((F.col("quality_score") >= quality.ACCEPTED) == (F.col("quality") == 1)), F.count("*")).first()
    assert right >= 0.93 * total
    assert quality.score_quality(odd, model).filter("quality_score between 0 and 1").count() == len(ODD)
    assert quality.learn(odd, labels.limit(0)) is None


def test_mixing_meets_targets(documents, odd):
    rows = mixing.mix(documents, documents.select("text", F.col("lang").alias("domain"))).toPandas()
    totals = {d: sum(t * r * m[d] for t, r, m in zip(rows["tokens"], rows["rate"], rows["membership"])) for d in mixing.WEIGHTS}
    assert len(rows) == documents.count() and rows["rate"].min() >= 0
    for domain, weight in mixing.WEIGHTS.items():
        assert abs(totals[domain] / sum(totals.values()) - weight) < 0.01
    labelled = documents.select("text", F.col("lang").alias("domain"))
    assert mixing.mix(odd, labelled).count() == len(ODD)
    assert mixing.mix(odd, labelled.limit(0)).filter("rate = 1").count() == len(ODD)
