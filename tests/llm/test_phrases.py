"""Phrases against plain counting."""

import random
import re
from collections import Counter

import numpy as np

from parcelflow.llm import phrases

SCHEMA = "lang string, text string, phrase string, n int"


def _expected(rows, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    out = {}
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= 10}
    for (lang, *words), a in often.items():
        if len(words) == 2 and any(len(p) == 4 and p[0] == lang and words in (list(p[1:3]), list(p[2:])) and 2 * b >= a for p, b in often.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = f[(lang, *words[:k])], f[(lang, *words[k:])]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), a, left, right, n[lang], score))
    return [(lang, i, p.decode(), *rest) for lang in out for i, (_, _, p, *rest) in enumerate(sorted(out[lang])[:top], 1)]


def _check(spark, rows, top):
    found = phrases.collocations(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), top).collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows, top))


def test_equals_plain_counts(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)] + ["Über", "naïve", "x" * 90]
    fixed = ["one two three", "New york", "of the"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words + fixed) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(60))
        rows.append((rng.choice(["en", "de", None]), text))
    rows += [("en", None), ("en", ""), ("fr", " .\n"), ("und", "a b " * 20), ("en", "long text " * 30_000)]
    _check(spark, rows + rows[:5], 2000)
    _check(spark, rows, 7)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_united_parts_equal_the_whole():
    rng = np.random.default_rng(1)
    words, joined = rng.integers(0, 50, 5000).astype(np.uint64) << np.uint64(58), rng.random(5000) < 0.9
    joined[[2499, -1]] = False
    whole = phrases.build(words, joined)
    halves = [phrases.build(words[a:b], joined[a:b]) for a, b in ((0, 2500), (2500, 5000))]
    again = phrases.unite([phrases.Transducer.unpack(h.pack()) for h in halves])
    for name in ("first", "second", "weight", "source", "third", "arc_weight"):
        assert (getattr(again, name) == getattr(whole, name)).all(), name


def test_scores_beyond_64_bits(spark):
    big = spark.createDataFrame([(3 * 10**15, 4 * 10**15, 5 * 10**15)], "a long, l long, r long")
    assert big.select(phrases._score("a", "l", "r")).first()[0] == 450_000
