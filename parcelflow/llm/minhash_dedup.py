"""Near-duplicate documents by circulant MinHash, every link confirmed on whole shingle sets.

A signature has 192 coordinates from two permutations: the first scatters the
shingles over a circle of 2**32 places, the second ranks the places. Coordinate k
is the least rank after the circle is turned by k places, so no further
permutations are drawn. Six coordinates form a band; documents with an equal
band share a bucket. At the limit of 85% similarity a pair misses all 32 buckets
with a probability below one in three million.

Each bucket is compared around its least document, the pivot, together with the
pivot's other buckets. A cell holds up to 512 documents and about a million
shingles. Larger groups are split, and of those only buckets that still hold
documents without a connection are compared further, part against part.
Exact copies are merged first, so a large group of them costs one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import textbytes as tb
from parcelflow.llm.components import components
from parcelflow.llm.tables import read_table, saved, small

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
BANDS = 32
BAND_ROWS = 6
CELL_DOCUMENTS = 512
CELL_SHINGLES = 1 << 20

_COPIES = ["n", "key", "key2"]


def shingle_sets(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all documents, and each document's first index among them."""
    lower = texts.lower()
    words = tb.split_words(lower)
    hashes, first = tb.hash_windows(tb.hash_spans(lower.data, words.start, words.end), words.first, SHINGLE_WORDS)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def _ranks(places: np.ndarray) -> np.ndarray:
    """A permutation of the 2**32 places."""
    shifted = places >> np.uint32(16)
    ranks = places ^ shifted
    for factor, shift in ((0x7FEB352D, 15), (0x846CA68B, 16)):
        ranks *= np.uint32(factor)
        np.right_shift(ranks, np.uint32(shift), out=shifted)
        ranks ^= shifted
    return ranks


def signatures(shingles: np.ndarray, first: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``size`` coordinates for each document that has shingles."""
    some = first[:-1][np.diff(first) > 0]
    if not len(some):
        return np.zeros((0, size), np.uint32)
    places = (tb.mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((size, len(some)), np.uint32)
    for k in range(size):
        out[k] = np.minimum.reduceat(_ranks(places), some)
        places += np.uint32(1)
    return out.T


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in tb.chunks(batches):
        shingles, first = shingle_sets(texts)
        n = np.diff(first)
        found = signatures(shingles, first).astype(np.uint64)
        bands = np.zeros((len(found), BANDS), np.uint64)
        for row in range(BAND_ROWS):
            bands = tb.mix(bands + found[:, row::BAND_ROWS] + np.uint64(1))
        bands = tb.mix(bands + np.arange(BANDS, dtype=np.uint64))
        ends = np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))]).astype(np.int32)
        mixed = tb.mix(shingles)
        keys = [tb.reduce_runs(np.add, mixed, first), tb.reduce_runs(np.bitwise_xor, tb.mix(mixed + np.uint64(1)), first)]
        yield pa.RecordBatch.from_arrays([
            part.column("row"), part.column("doc_id"), part.column("text"), pa.array(n),
            *(pa.array(k.astype(np.uint64).view(np.int64)) for k in keys),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.view(np.int64).ravel())),
        ], ["row", "doc_id", "text", *_COPIES, "bands"])


def similar(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """Which pairs of different sets reach the similarity, as a square matrix."""
    size = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    # Only shingles of several documents matter; they are renumbered without gaps.
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    row, column = row[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        common += (has @ has.T).astype(np.int64)
    return 100 * common >= percent * (size[:, None] + size[None, :] - common)


def _links(nodes: list[int], groups: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the similar documents of a cell, one for each document at most."""
    groups = np.array(groups)
    near = similar(sets, percent) & (groups[:, None] != groups[None, :])
    np.fill_diagonal(near, True)
    label, last = np.arange(len(sets)), None
    while last is None or (label != last).any():
        last, label = label, np.where(near, label[None, :], len(sets)).min(axis=1)
    for i in np.flatnonzero(label != np.arange(len(sets))):
        yield nodes[i], nodes[label[i]]


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each cell; the rows of a cell follow each other, and so do those of a document given several times."""
    cell, nodes, groups, sets = None, [], [], []

    def table(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    for part, texts in tb.chunks(batches):
        shingles, first = shingle_sets(texts)
        out = []
        columns = [part.column(name).to_pylist() for name in ("pivot", "part", "row", "component")]
        for i, (pivot, place, node, group) in enumerate(zip(*columns)):
            if (pivot, place) != cell:
                out += _links(nodes, groups, sets, percent) if len(nodes) > 1 else ()
                cell, nodes, groups, sets = (pivot, place), [], [], []
            elif node == nodes[-1]:
                continue
            nodes.append(node)
            groups.append(group)
            sets.append(shingles[first[i] : first[i + 1]])
        yield table(out)
    yield table(list(_links(nodes, groups, sets, percent)) if len(nodes) > 1 else [])


def linked_in_cells(docs: DataFrame, cells: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links (a, b) that connect similar documents of the same cell (pivot, part) and different components.

    A cell gives at most one link for each of its documents, however many are similar.
    """
    rows = docs.select("row", "text").join(small(saved(cells)), "row").select("pivot", "part", "row", "component", "text")
    return saved(rows.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "row").mapInArrow(lambda batches: _compare(batches, percent), "a long, b long"))


def _parts(size: F.Column, shingles: F.Column) -> F.Column:
    return F.greatest(F.ceil(size / CELL_DOCUMENTS), F.ceil(shingles / CELL_SHINGLES)).cast("int")


def _all_links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links that connect all similar documents among ``nodes(row, n)``."""
    banded = docs.select("row", "n", "bands").join(nodes.select("row"), "row", "left_semi").select("row", "n", F.explode("bands").alias("bucket"))
    pivots = banded.groupBy("bucket").agg(F.min("row").alias("pivot"), F.count("*").alias("size")).filter("size > 1").drop("size")
    met = saved(banded.join(pivots, "bucket"))

    members = met.select("pivot", "row", "n").distinct()
    sizes = saved(members.groupBy("pivot").agg(_parts(F.count("*"), F.sum("n")).alias("parts")))
    place = F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")
    others = members.filter("row <> pivot").join(small(sizes), "pivot").select("pivot", place.alias("part"), "row")
    own = sizes.select("pivot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("pivot").alias("row"))
    links = linked_in_cells(docs, others.unionByName(own).withColumn("component", F.col("row")))

    split = sizes.filter("parts > 1")
    if not split.limit(1).count():
        return links
    found = saved(components(links)).withColumnRenamed("node", "row")
    open_ = met.join(small(split), "pivot").join(small(found), "row", "left").withColumn("component", F.coalesce("component", "row"))
    open_ = saved(open_.select("bucket", "row", "n", "component"))
    # Bands with the same documents need one comparison.
    several = open_.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("row")).alias("same"),
        F.count("*").alias("size"), _parts(F.count("*") * 2, F.sum("n") * 2).alias("parts"),
    ).filter("low <> high").groupBy("same", "size").agg(F.min(F.struct("bucket", "parts")).alias("one")).select("one.*")
    rest = open_.join(small(saved(several)), "bucket").withColumn("place", place)
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.least("place", "other") * F.col("parts").cast("long") + F.greatest("place", "other")
    return links.unionByName(linked_in_cells(docs, rest.select(F.col("bucket").alias("pivot"), pair.alias("part"), "row", "component")))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``documents(doc_id, text)``.

    Two documents link when their sets of five-word shingles are at least 85%
    alike. ``component_id`` is the smallest doc_id that links reach, and the
    document with that id is kept. A text with fewer than five words has one
    shingle, all its words; null, empty and blank texts have none and no links.

    Rows are told apart by a number of their own, so rows that share an id are
    grouped each by its own text. A row without an id belongs to the group of its
    text; it is kept only if no row of that group has an id. Other columns are ignored.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = saved(numbered.mapInArrow(_profile, "row long, doc_id long, text string, n long, key long, key2 long, bands array<long>"))
    classes = saved(docs.filter("n > 0").groupBy(*_COPIES).agg(F.min("row").alias("row"), F.min("doc_id").alias("least"), F.count("*").alias("copies")))

    found = saved(components(_all_links(docs, classes))).withColumnRenamed("node", "row")
    classes = classes.join(small(found), "row", "left")
    least = classes.filter("component is not null").groupBy("component").agg(F.min("least").alias("first"))
    groups = classes.filter("component is not null or copies > 1").join(small(saved(least)), "component", "left")
    groups = saved(groups.select(*_COPIES, F.coalesce("first", "least").alias("component_id"), F.lit(True).alias("grouped")))
    out = docs.select("doc_id", *_COPIES).join(small(groups), _COPIES, "left")
    out = out.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in the table ``documents`` and the document kept of each."""
    return near_duplicates(read_table(spark, folder, "documents"))
