"""Joins and searches against brute force over small made-up rows, odd ones included."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from parcelflow.llm.components import components
from parcelflow.llm.jaccard_join import similar_groups
from parcelflow.llm.substring_dedup import find_repeats, remove_repeats
from parcelflow.llm.top_k import quantised, top_k


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def _edited(rng, text, share):
    return " ".join(_words(rng, 1) if rng.random() < share else w for w in text.split())


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [_words(rng, n) for n in (4, 9, 60, 200, 900)]
    rows = [(i, t) for i, t in enumerate([*base, *base, base[2].upper(), None, "", " \n", "one", "one", "two"])]
    for share in (0.005, 0.01, 0.02, 0.04, 0.06):
        rows += [(len(rows) + i, _edited(rng, t, share)) for i, t in enumerate(base[1:] * 3)]
    common = _words(rng, 30)
    return rows + [(len(rows) + i, common + " " + _words(rng, rng.randint(1, 40))) for i in range(60)]


def test_similar_groups_equal_brute_force(spark, texts):
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    df = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n", F.lit("clashing"))
    got = {r[0]: (r[1], r[2]) for r in similar_groups(df).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert similar_groups(df.limit(0)).count() == 0


def test_a_large_group_of_near_copies_is_connected_by_few_links(spark, monkeypatch):
    # Made-up texts: each five words of the common text are also a document, which is the pivot of their region and similar to none.
    rng = random.Random(9)
    common = _words(rng, 100).split()
    rows = [(i, " ".join(common[i : i + 5])) for i in range(96)]
    rows += [(96 + i, f"{' '.join(common)} {_words(rng, 2)}") for i in range(60)]
    used = []

    def counted(links):
        used.append(links.count())
        return components(links)

    monkeypatch.setattr("parcelflow.llm.jaccard_join.components", counted)
    groups = {r["doc_id"]: r["component_id"] for r in similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups == {i: min(i, 96) for i in range(156)}
    assert max(used) <= 2 * len(rows)


def test_one_row_of_each_group_is_kept(spark):
    rng = random.Random(8)
    a, b, c, d = (_words(rng, 40) for _ in range(4))
    rows = [(None, a), (7, a), (3, a), (3, a), (5, b), (5, b), (None, c), (None, c), (5, d)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(kept) == 4 and {tuple(r) for r in kept} == {(3, a), (5, b), (None, c), (5, d)}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = components(links).collect()
    assert len(rows) == 301 and {r["component"] for r in rows} == {0}


def test_repeats_are_found_and_cut(spark):
    rng = random.Random(1)
    passage, long = _words(rng, 60), _words(rng, 120)
    changed = long.split()
    changed[40], changed[80:81] = "changed", ["two", "more"]
    rows = [
        (1, f"{_words(rng, 100)} {passage} {_words(rng, 50)}"), (2, f"{passage} {_words(rng, 70)}"), (3, f"{_words(rng, 30)} {passage.upper()}"),
        (4, f"{_words(rng, 80)} {long}"), (5, f"{_words(rng, 20)} {' '.join(changed)} {_words(rng, 9)}"), (6, _words(rng, 200)), (7, None), (8, ""),
        (9, " ".join(passage.split()[:40]) + " " + _words(rng, 50)), (10, passage), (11, "la " * 500),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["first_word"], r["n_words"], r["source_doc_id"]) for r in find_repeats(df).collect()}
    assert found == {(2, 0, 60, 1), (3, 30, 60, 1), (5, 20, 121, 4), (10, 0, 60, 1)}
    kept = {r["doc_id"]: len((r["text"] or "").split()) for r in remove_repeats(df).collect()}
    assert kept == {1: 210, 2: 70, 3: 30, 4: 200, 5: 29, 6: 200, 7: 0, 8: 0, 9: 90, 11: 500}


def _found(spark, rows):
    return {(r["doc_id"], r["first_word"], r["n_words"], r["source_doc_id"]) for r in find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_own_text_between_repeated_passages_is_kept(spark):
    rng = random.Random(5)
    header, footer, own = _words(rng, 200), _words(rng, 150), _words(rng, 80)
    rows = [(1, f"{header} {_words(rng, 80)} {footer}"), (2, f"{header} {own} {footer}")]
    assert _found(spark, rows) == {(2, 0, 200, 1), (2, 280, 150, 1)}
    kept = {r["doc_id"]: r["text"] for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[1] == rows[0][1] and kept[2].split() == own.split()


def test_passages_with_regular_changes_are_found(spark):
    rng, rows, want = random.Random(6), [], set()
    for i, (n, every) in enumerate([(60, 20), (60, 15), (60, 10), (100, 10)] * 10):
        words = _words(rng, n).split()
        changed = [_words(rng, 1) if k % every == every // 2 else w for k, w in enumerate(words)]
        rows += [(i, " ".join(words)), (100 + i, f"{_words(rng, 30)} {' '.join(changed)} {_words(rng, 30)}")]
        want.add((100 + i, 30, n, i))
    halves = _words(rng, 45), _words(rng, 45), _words(rng, 30)
    rows += [(98, " ".join([*halves[:2], _words(rng, 40), halves[2]])), (99, " ".join([halves[0], "inserted", halves[1], _words(rng, 40), halves[2]]))]
    assert _found(spark, rows) == want | {(99, 0, 91, 98)}


def test_part_of_a_passage_in_an_earlier_document_does_not_hide_it(spark):
    rng, rows, want = random.Random(7), [], set()
    for i in range(40):
        words = _words(rng, 60).split()
        rows += [(i, " ".join([*words[:30], _words(rng, 20)])), (100 + i, " ".join([_words(rng, 20), *words[30:]]))]
        rows += [(200 + i, " ".join(words)), (300 + i, " ".join(words))]
        want.add((300 + i, 0, 60, 200 + i))
    rows += [(401, "la " * 45), (402, "la " * 70), (403, "la " * 333)]
    found = _found(spark, rows)
    assert {f for f in found if f[0] < 400} == want
    assert {w for doc, at, n, _ in found if doc == 403 for w in range(at, at + n)} == set(range(333))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (300, 16)).round(3).tolist()
    vectors[10:40] = [vectors[10]] * 30
    rows = list(enumerate(vectors)) + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 16), (303, [float("inf")] * 16), (304, [0.0] * 16)]
    df = spark.createDataFrame(rows, "id long, v array<double>").select("id", quantised(F.col("v")).alias("vector"))
    usable = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:20]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in top_k(df, df.filter("id % 20 = 0")).collect()} == want
    assert top_k(df.limit(0), df.limit(0)).count() == 0
