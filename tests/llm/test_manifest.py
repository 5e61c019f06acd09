"""The manifest against a plain recursive tree."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parcelflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, position int"


def _h(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _climb(level, place):
    """(root, [(left, right)]) of the node at ``place``."""
    path = []
    while len(level) > 1:
        first = place - place % 3
        path.append(("".join(level[first:place]), "".join(level[place + 1 : first + 3])))
        level = ["".join(level[i : i + 3]) for i in range(0, len(level), 3)]
        level = [_h(x) for x in level]
        place //= 3
    return level[0], path


def _expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append(((row[0] is not None, row[0] or 0, _leaf(row)), row))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(trees[s], key=lambda x: x[0]) for s in names}
    subroots = [_climb([k[2] for k, _ in leaves[s]], 0)[0] for s in names]
    out = []
    for i, s in enumerate(names):
        root, upper = _climb(subroots, i)
        for place, (key, row) in enumerate(leaves[s]):
            path = _climb([k[2] for k, _ in leaves[s]], place)[1] + upper
            out.append((row[0], key[2], subroots[i], root, _h("".join(a + b for a, b in path))))
    return out


ODD = [
    (1, "b", "en", 3, "a\nb", 0), (2, "b", "en", 2, "zwölf", 0), (2, "b", "en", 2, "zwölf", 0), (2, "b", None, 2, "other", 0),
    (None, "b", "en", None, None, 0), (7, None, "en", 0, "", 0), (9, "a", "en", 1, "x", 0), (10, "-", "en", 9, "long " * 50_000, 0),
]


@pytest.mark.parametrize("rows", [ODD, ODD[:1], [(i, f"s{i % 5}", "en", i, f"text {i}", i) for i in range(700)]])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, rows):
    found = manifest.prove(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in found))) == sorted(map(str, _expected(rows)))
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_a_changed_row_alone_fails(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"line {i}\nnext", 0) for i in range(40)], SCHEMA)
    now = manifest.leaf_digest(text=F.when(F.col("doc_id") == 17, F.lit("line 17next")).otherwise(F.col("text")))
    assert [r["doc_id"] for r in manifest.prove(docs, now).filter("not verified").collect()] == [17]


def test_trees_higher_than_one_block():
    """Blocks handed on to a second tier give the same root and paths as one tree."""
    digests = [_h(str(i)) for i in range(30)]
    blocks = [digests[i : i + 9] for i in range(0, 30, 9)]
    tops = [manifest.sweep_up(b, 2)[2, 0] for b in blocks]
    above = manifest.sweep_up(tops, 2)
    root, _ = _climb(digests, 0)
    assert above[2, 0] == root
    for i, path in manifest.sweep_down(above, 2, ""):
        for j, whole in manifest.sweep_down(manifest.sweep_up(blocks[i], 2), 2, path):
            assert manifest.fold(blocks[i][j], whole) == root
            assert [tuple(line.split(".")) for line in whole.splitlines()] == _climb(digests, 9 * i + j)[1]


def test_empty_table(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).count() == 0
