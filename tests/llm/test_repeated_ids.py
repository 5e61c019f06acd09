"""Rows that share an id, or have none, are documents of their own."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from parcelflow.llm.jaccard_join import similar_groups
from parcelflow.llm.substring_dedup import find_repeats, remove_repeats
from parcelflow.llm.top_k import top_k


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_links_follow_texts_not_ids(spark):
    one, other = _text(1, 90), _text(2, 90)
    rows = [(3, one), (5, one), (5, other), (7, other + " more"), (None, one), (None, "alone"), (9, None)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found if r["doc_id"]) == [(3, 86, 3), (5, 86, 3), (5, 86, 5), (7, 87, 5), (9, 0, 9)]
    assert sorted((r["n_shingles"], r["component_id"] or 0) for r in found if not r["doc_id"]) == [(1, 0), (86, 3)]


def test_a_row_keeps_its_own_text(spark):
    shared, own = _text(3, 60), _text(4, 200)
    rows = [(1, shared), (2, f"{_text(5, 40)} {shared}"), (2, own), (2, "only three words"), (None, f"{shared} {_text(6, 30)}"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_words"], r["source_doc_id"]) for r in find_repeats(docs).collect()) == [(0, 60, 1), (2, 60, 1)]
    kept = sorted((r["doc_id"] or 0, (r["text"] or "").strip()) for r in remove_repeats(docs).collect())
    assert kept == sorted([(1, shared), (2, _text(5, 40)), (2, own), (2, "only three words"), (0, _text(6, 30)), (0, "")])


def test_a_repeated_vector_is_one_candidate(spark):
    rows = [(1, [3, 0]), (2, [5, 0]), (2, [5, 0]), (2, [5, 0]), (4, [4, 1]), (6, [1, 1])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    found = top_k(vectors, vectors.filter("id = 1"), 3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, 15), (4, 12), (6, 3)]


def test_first_stages_keep_odd_rows_and_columns(spark):
    """Repeated, missing and empty rows, and columns with the names that the stages use themselves."""
    one, other = _text(7, 120), _text(8, 120)
    rows = [(1, one), (1, one), (1, other), (2, other), (None, _text(9, 80)), (None, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({"_row": F.lit("mine"), "quality_score": F.lit(-1.0), "component_id": F.lit("x")})
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and {r["_row"] for r in kept.collect()} == {"mine"}
    assert sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in kept.collect()) == sorted([(1, len(one)), (1, len(other)), (0, 479), (0, 0), (4, 0)])
    assert corpus_pipeline.cut_repeated_passages(spark, kept, "").count() == 5
