"""Circulant MinHash against all pairs compared in plain Python."""

import random
import re

import numpy as np

from parcelflow.llm import minhash_dedup as md
from parcelflow.llm import textbytes as tb


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    """(doc_id, n_shingles, component_id) of every row, by comparing all pairs."""
    sets = [_set(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [(doc_id, len(s), least.get(root(i))) for i, ((doc_id, _), s) in enumerate(zip(rows, sets))]


def _check(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, row int")
    found = md.near_duplicates(docs).collect()
    assert sorted(map(str, (tuple(r)[:3] for r in found))) == sorted(map(str, _expected(rows)))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_links_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(40):
        base = rng.choices(words, k=rng.choice([7, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 6])):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    rng.shuffle(rows)
    _check(spark, rows)


def test_odd_rows(spark):
    a, b = " ".join(f"a{i}" for i in range(80)), " ".join(f"b{i}" for i in range(80))
    _check(spark, [
        (1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one TWO"), (6, a), (8, a), (8, b), (9, b + " more"), (9, b + " more"),
        (None, a), (None, "alone without an id"), (10, "word " * 60_000), (11, "word " * 59_000),
    ])


def test_empty_table(spark):
    assert md.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signature_estimates_similarity():
    """Equal coordinates are as frequent as the similarity says, though all come from two permutations."""
    shared, own = np.arange(600, dtype=np.uint64), np.arange(1000, 1200, dtype=np.uint64)
    one, other = tb.mix(np.concatenate([shared, own])), tb.mix(np.concatenate([shared, own + np.uint64(500)]))
    both = md.signatures(np.concatenate([one, other]), np.array([0, 800, 1600]), 4096)
    assert abs((both[0] == both[1]).mean() - 0.6) < 0.03


def test_large_group_is_split_and_still_connected(spark):
    """1,500 texts that share a bucket but mostly no link, more than one cell holds."""
    common = [f"c{i}" for i in range(60)]
    rows = [(i, " ".join(common + [f"own{i // 2}-{k}" for k in range(9)] + [f"last{i}"])) for i in range(1500)]
    _check(spark, rows)
