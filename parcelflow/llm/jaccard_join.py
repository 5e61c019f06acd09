"""Exact similarity join of documents on word shingles, in the Jaccard metric space.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75, that is a distance of at most 0.25.

1. Each document enters the regions of the shingles in its *window*: the first
   ``n - ceil(0.75 n) + 1`` of its n shingles in one global order, frequent ones
   last. By the triangle inequality a document that misses all of them is
   further away than 0.25, so linked documents always meet in a region.
2. The smallest document of a region is its pivot. Distances to pivots are
   computed exactly, and close documents fall into the pivot's component.
3. Regions that still hold several components are joined again: documents
   outside the pivot's component against all others, in blocks of bounded size.
   Documents that the overlap of their windows leaves a possible partner are
   compared in full, and a block gives only links enough to connect them.

Exact copies are merged first, so a large group of them costs one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm import textbytes as tb
from parcelflow.llm.components import components
from parcelflow.llm.minhash_dedup import linked_in_cells
from parcelflow.llm.tables import original_ids, read_table, saved, small, with_own_ids

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Documents, and about as many shingles of theirs, on either side of one block of a region.
BLOCK = 512
BLOCK_SHINGLES = 1 << 20
#: Longest list of frequent shingles that is sent to all executors. Which shingles are in it affects speed only.
FREQUENT = 500_000
#: Shingles that a worker counts together when it looks for frequent ones.
COUNTED = 4_000_000


def shingle_sets(texts: tb.Texts, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every document."""
    lower = texts.lower()
    words = tb.split_words(lower)
    hashes, first = tb.hash_windows(tb.hash_spans(lower.data, words.start, words.end), words.first, size)
    hashes = hashes.view(np.int64)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _window(n: np.ndarray | int) -> np.ndarray | int:
    return n - -(-SIMILAR_PERCENT * n // 100) + 1


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each shingle that three documents counted together share."""
    names = ["doc_id", "n", "key", "key2", "is_doc"]
    waiting: list[np.ndarray] = []

    def frequent() -> pa.RecordBatch:
        shared, count = np.unique(np.concatenate([*waiting, np.zeros(0, np.int64)]), return_counts=True)
        shared, count = shared[count >= 3], count[count >= 3]
        waiting.clear()
        nothing = pa.nulls(len(shared), pa.int64())
        return pa.RecordBatch.from_arrays([nothing, pa.array(count), pa.array(shared), nothing, pa.array(np.zeros(len(shared), bool))], names)

    for part, texts in tb.chunks(batches):
        sets = shingle_sets(texts)
        unsigned = [s.view(np.uint64) for s in sets]
        keys = np.array([np.add.reduce(tb.mix(s)) for s in unsigned], np.uint64).view(np.int64)
        again = np.array([np.bitwise_xor.reduce(tb.mix(s + np.uint64(1))) for s in unsigned], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys), pa.array(again), pa.array(np.ones(len(sets), bool))], names)
        waiting += sets
        if sum(map(len, waiting)) >= COUNTED:
            yield frequent()
    yield frequent()


def _entries(frequent: np.ndarray):
    """The window of every document, one row for each shingle in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in tb.chunks(batches):
            ids, out = part.column(0).to_numpy(zero_copy_only=False), []
            sets = shingle_sets(texts)
            n = np.array([len(s) for s in sets], np.int64)
            all_of = np.concatenate([*sets, np.zeros(0, np.int64)])
            late = frequent[np.minimum(np.searchsorted(frequent, all_of), len(frequent) - 1)] == all_of if len(frequent) else np.zeros(len(all_of), bool)
            at = 0
            for s in sets:
                last = late[at : at + len(s)]
                at += len(s)
                out.append((np.concatenate([s[~last], s[last]]) if last.any() else s)[: _window(len(s))])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*out, np.zeros(0, np.int64)])), pa.array(np.repeat(ids, np.where(n > 0, _window(n), 0)))
            ], ["shingle", "doc_id"])

    return run


def _is_similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity; an empty set is similar to none."""
    if not len(one) or not len(other):
        return False
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    both = int((one[at] == other).sum())
    return 100 * both >= SIMILAR_PERCENT * (len(one) + len(other) - both)


def _similar(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar, by exact intersection.

    Each a meets its partners in groups of at most about a thousand.
    """
    pairs = saved(pairs)
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / 1000).cast("int").alias("groups"))
    others = pairs.join(groups, "a").select("a", F.pmod(F.xxhash64("b"), "groups").cast("int").alias("part"), F.col("b").alias("doc_id"))
    firsts = groups.select("a", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), F.col("a").alias("doc_id"))
    wanted = saved(others.unionByName(firsts))

    def verify(key: tuple, group: pa.Table) -> pa.Table:
        a = key[0].as_py()
        is_own = pc.equal(group["doc_id"], a)
        own = [s for _, texts in tb.chunks(group.filter(is_own).to_batches()) for s in shingle_sets(texts)]
        near = set()
        for part, texts in tb.chunks(group.filter(pc.invert(is_own)).to_batches()):
            for b, other in zip(part.column("doc_id").to_pylist(), shingle_sets(texts)):
                if any(_is_similar(s, other) for s in own):
                    near.add(b)
        return pa.table({"a": pa.array([a] * len(near), pa.int64()), "b": pa.array(sorted(near), pa.int64())})

    # Texts are shuffled, not their shingle sets: sets are larger and hardly compress.
    rows = documents.join(small(wanted), "doc_id").select("a", "part", "doc_id", "text")
    return rows.groupBy("a", "part").applyInArrow(verify, "a long, b long")


def _possible(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
    """Documents of a block with a partner in another component that the overlap of their windows leaves possible.

    All common shingles up to the end of the shorter-reaching window lie in both
    windows, and at most ceil(0.75 n) - 1 shingles of that document follow. Two
    documents that meet at several pivots are partners at the smallest only.
    """
    left, right = docs[docs["left"]], docs[~docs["left"]]
    sides = []
    for side in (left, right):
        cells, pivots = (np.concatenate([np.zeros(0, np.int64), *side[name]]).astype(np.int64) for name in ("shingles", "pivots"))
        sides.append((np.repeat(np.arange(len(side)), [len(x) for x in side["shingles"]]), cells, pivots))
    both, at, _ = np.intersect1d(sides[0][1], sides[1][1], return_indices=True)
    met_before = sides[0][2][at] < key[0]

    def common(shingles: np.ndarray) -> np.ndarray:
        out = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, len(shingles), 4096):
            some, parts = shingles[start : start + 4096], []
            for (row, cells, _), side in zip(sides, (left, right)):
                column = np.minimum(np.searchsorted(some, cells), len(some) - 1)
                hit = some[column] == cells
                matrix = np.zeros((len(side), len(some)), np.float32)
                matrix[row[hit], column[hit]] = 1
                parts.append(matrix)
            out += parts[0] @ parts[1].T
        return out

    here, before = common(both[~met_before]), common(both[met_before])
    n, m = left["n"].to_numpy()[:, None], right["n"].to_numpy()[None, :]
    after = np.maximum(-(-SIMILAR_PERCENT * n // 100), -(-SIMILAR_PERCENT * m // 100)) - 1
    most = np.minimum(here + after, np.minimum(n, m))
    able = (here > 0) & (before == 0) & (100 * most >= SIMILAR_PERCENT * (n + m - most))
    able &= left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :]
    # Two documents outside the pivot's component meet twice, once on either side.
    able &= ~right["outside"].to_numpy(bool)[None, :] | (left["doc_id"].to_numpy()[:, None] < right["doc_id"].to_numpy()[None, :])
    found = pd.concat([left[able.any(axis=1)], right[able.any(axis=0)]])[["doc_id", "component"]].drop_duplicates()
    return found.assign(pivot=key[0], i=key[1], j=key[2])


def similar_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document of ``documents(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links reach. A document without
    words has no shingles and no links; one with fewer than five words has one
    shingle, its whole sequence. Rows with a repeated or null doc_id are documents
    of their own, linked by their own texts; other columns are ignored.
    """
    own, replaced = with_own_ids(documents.select("doc_id", "text"))
    groups = _groups(own)
    if replaced is None:
        return groups
    # The smallest id of a component may belong to a row whose id was replaced.
    groups = original_ids(saved(groups), "doc_id", replaced)
    least = groups.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    return groups.join(small(saved(least)), "component_id").select("doc_id", "n_shingles", F.col("least").alias("component_id"))


def _groups(documents: DataFrame) -> DataFrame:
    """The groups of documents whose ids tell them apart."""
    profile = saved(documents.mapInArrow(_profiles, "doc_id long, n long, key long, key2 long, is_doc boolean"))
    docs = profile.filter("is_doc").select("doc_id", "n", "key", "key2")
    frequent = profile.filter("not is_doc").groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(FREQUENT)
    frequent = np.sort(frequent.toPandas()["key"].to_numpy(np.int64))

    classes = docs.filter("n > 0 and doc_id is not null").groupBy("n", "key", "key2").agg(F.min("doc_id").alias("first"))
    classed = docs.join(classes, ["n", "key", "key2"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first"))
    classed = saved(classed)
    copies = saved(classed.filter("doc_id <> first").select("doc_id").distinct())

    by_shingle = Window.partitionBy("shingle")
    shared = documents.filter("doc_id is not null").mapInArrow(_entries(frequent), "shingle long, doc_id long")
    shared = shared.withColumn("size", F.count("*").over(by_shingle)).filter("size > 1").drop("size")
    sizes = classed.filter("doc_id = first").select("doc_id", "n").distinct()
    shared = saved(shared.join(small(copies), "doc_id", "left_anti").join(sizes, "doc_id"))

    met = shared.withColumn("a", F.min("doc_id").over(by_shingle)).filter("a <> doc_id")
    met = met.groupBy("a", F.col("doc_id").alias("b"), "n").agg(F.count("*").alias("common"))
    met = met.join(sizes.select(F.col("doc_id").alias("a"), F.col("n").alias("m")), "a")
    after = F.greatest(*(F.ceil(F.col(c) * SIMILAR_PERCENT / 100) for c in "nm")) - 1
    most = F.least(F.col("common") + after, "n", "m")
    near = saved(_similar(documents, met.filter(100 * most >= SIMILAR_PERCENT * (F.col("n") + F.col("m") - most)).select("a", "b")))
    first = saved(components(near))

    rest = _across_components(documents, shared, first)
    final = components(near.unionByName(rest)) if rest.limit(1).count() else first
    final = final.withColumnRenamed("node", "first")
    return classed.join(final, "first", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def _across_components(documents: DataFrame, shared: DataFrame, found: DataFrame) -> DataFrame:
    """Links (a, b) that connect the components found so far, from regions that hold several."""
    by_shingle = Window.partitionBy("shingle")
    cells = shared.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    cells = cells.select("*", F.min("component").over(by_shingle).alias("low"), F.max("component").over(by_shingle).alias("high"), F.min("doc_id").over(by_shingle).alias("pivot"))
    cells = saved(cells.filter("low <> high"))
    docs = cells.groupBy("doc_id", "n", "component").agg(F.collect_list(F.struct("shingle", "pivot")).alias("cells"))
    docs = docs.select("doc_id", "n", "component", F.col("cells.shingle").alias("shingles"), F.col("cells.pivot").alias("pivots"))
    member = saved(cells.groupBy("pivot", "doc_id", "n").agg(F.max(F.col("component") != F.col("low")).alias("outside")))
    blocks = lambda rows, n: F.greatest(F.lit(1), F.ceil(rows / BLOCK), F.ceil(n / BLOCK_SHINGLES)).cast("int")
    sizes = member.groupBy("pivot").agg(
        blocks(F.count("*"), F.sum("n")).alias("rights"), blocks(F.count_if("outside"), F.sum(F.when(F.col("outside"), F.col("n")).otherwise(0))).alias("lefts"))
    member = member.drop("n").join(sizes, "pivot")
    place = lambda blocks: F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    right = member.select("pivot", "doc_id", "outside", F.lit(False).alias("left"), every("lefts").alias("i"), place("rights").alias("j"))
    left = member.filter("outside").select("pivot", "doc_id", "outside", F.lit(True).alias("left"), place("lefts").alias("i"), every("rights").alias("j"))
    possible = right.unionByName(left).join(docs, "doc_id").groupBy("pivot", "i", "j").applyInPandas(_possible, "doc_id long, component long, pivot long, i int, j int")
    block = (F.col("i").cast("long") * (1 << 31) + F.col("j")).alias("part")
    return linked_in_cells(documents.withColumnRenamed("doc_id", "row"), possible.select("pivot", block, F.col("doc_id").alias("row"), "component"), SIMILAR_PERCENT)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents in the table ``documents``."""
    return similar_groups(read_table(spark, folder, "documents"))
