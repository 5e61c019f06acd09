"""Text operators on shapes that are rare but real: repetitive texts, crowded statements, huge tables, tiny targets."""

import random
import re

from pyspark.sql import functions as F

from parcelflow.llm import chunk_hashes, license_scan, mixing, quality


def test_fingerprints_cover_the_end_of_repetitive_texts(spark):
    rng = random.Random(5)
    for line in ("one line\n", "ab", "The same sentence again. ", "x"):
        text = line * (30_000 // len(line))
        other = text[:20_000] + "".join(rng.choice("abcdefgh ") for _ in range(len(text) - 20_000))
        prints = chunk_hashes.fingerprints([text, other, text])
        assert prints[0] == prints[2] and all(len(part) <= chunk_hashes.LENGTH for p in prints for part in p.split(":")[1:])
        near = spark.createDataFrame([(prints[0], prints[1])], "a string, b string").select(chunk_hashes.likeness(F.col("a"), F.col("b"))).first()[0]
        assert near < 0.9


def test_overlapping_licence_statements_match_brute_force():
    rng = random.Random(3)
    rules = license_scan.signature_rules()
    by_keyword = {}
    for rule in rules:
        by_keyword.setdefault(rule.keyword, []).append(rule)
    keywords = re.compile(rb"(?<![^ ])(?:" + b"|".join(sorted(map(re.escape, by_keyword))) + rb")(?![^ ])")
    words = "licensed under the terms of mit license gnu lesser general public version 3 see apache 2 0 spdx identifier".split()
    for _ in range(40):
        text = " ".join(rng.choice(words + ["see the gnu general public license", "licensed under the mit license"]) for _ in range(120)).encode()
        found = [(m.start(), m.end(), r) for key in set(keywords.findall(text)) for r in by_keyword[key] for m in r.pattern.finditer(text)]
        earlier = lambda x: (-x[2].priority, x[0] - x[1], x[0], x[2].label)
        want = [x for x in found if not any(y[0] <= x[0] and x[1] <= y[1] and earlier(y) < earlier(x) for y in found)]
        assert sorted((a, b, r.label) for a, b, r in want) == sorted((a, b, r.label) for a, b, r in license_scan.detections(text, by_keyword, keywords))


def test_samples_have_their_size_in_tables_of_any_size():
    for rows in (1, 1000, 10**9, 10**12):
        chosen = (quality.sample_bound(20_000, rows) + 2**63) / 2**64 * rows
        assert abs(chosen - min(rows, 20_000)) <= 1


def test_samples_tell_rows_with_one_id_apart(spark):
    rows = spark.createDataFrame([(None, f"text {i}") for i in range(2000)] + [(7, "same")] * 2000, "doc_id long, text string")
    assert 50 <= len(quality._sample(rows, 200)) <= 200
    assert len(quality._sample(rows, 10_000)) == 2001


def test_tiny_targets_and_many_domains(spark):
    # Made-up domains with words of their own; three have a wanted share, 150 have none.
    rng = random.Random(1)
    names = ["a", "b", "rare"] + [f"d{i}" for i in range(150)]
    sizes = {"a": 600, "b": 300, "rare": 40}
    rows = [(name, " ".join(f"{name}{rng.randrange(9)}" for _ in range(40))) for name in names for _ in range(sizes.get(name, 2))]
    docs = spark.createDataFrame([(i, d, t) for i, (d, t) in enumerate(rows)], "doc_id long, domain string, text string")
    weights = {"a": 0.5, "b": 0.499, "rare": 0.001}
    found = mixing.mix(docs, docs.select("text", "domain"), weights).toPandas()
    totals = {d: sum(t * r * m[d] for t, r, m in zip(found["tokens"], found["rate"], found["membership"])) for d in [*weights, mixing.OTHER]}
    assert len(found) == len(rows)
    for domain, weight in weights.items():
        assert abs(totals[domain] / sum(totals.values()) - weight) <= 0.05 * weight
