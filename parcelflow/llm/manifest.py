"""A Merkle manifest of a document table: one digest for the whole, one for each source, a proof for each row.

Rows of a source are the leaves of a tree in which every three consecutive nodes
have one parent; the sources' roots are the leaves of the last tree. Trees are
processed forward in time: a node's label is its level and place, and a priority
queue ordered by label hands the digests of children to their parents. A second
sweep in reverse hands each node the rest of its proof, until leaves have theirs.

Spark's sorted shuffle deals the nodes in blocks of 3**9, each a complete subtree.
A task holds one block at a time, and two or three passes cover any table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm.tables import read_table, saved, small

FANOUT = 3
BLOCK_LEVELS = 9
BLOCK = FANOUT**BLOCK_LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, position long, size long, digest string"
#: The rest of a node's proof. ``marks`` holds digests that every leaf below it reports.
REST = "tree string, position long, path string, marks string"
PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(**changed) -> F.Column:
    """SHA-256 of a row's fields, each with its length in bytes, so that no two rows share their input."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with each row's ``position`` in its tree, in the given order, and the tree's ``size``.

    Rows are sorted by range, so a tree may span many partitions: it is counted in
    each, and the counts before a partition are added to the places within it.
    """
    ranged = nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    ranged = saved(ranged)
    counts = ranged.groupBy("tree", "part").count()
    tree = Window.partitionBy("tree")
    before = F.sum("count").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = saved(counts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("count").over(tree).alias("size")))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(small(counts), ["tree", "part"]).withColumn("position", F.col("before") + F.col("place")).drop("part", "place", "before")


def sweep_up(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of every node of a subtree by label (level, place), from those of its leaves."""
    queue = [((0, i), i, digest) for i, digest in enumerate(digests)]
    known = {}
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        level, place = label
        known[label] = digest_of("".join(children)) if level else children[0]
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FANOUT), place, known[label]))
    return known


def sweep_down(known: dict[tuple[int, int], str], levels: int, path: str) -> Iterator[tuple[int, str]]:
    """(place, path) of every leaf, given the path from the subtree's root upwards.

    A path has a line for each level: the digests of the siblings to the left, a
    dot, those to the right.
    """
    rest = {(levels, 0): path}
    for level, place in sorted(known, reverse=True):
        above = rest.pop((level, place))
        if not level:
            yield place, above
            continue
        first = FANOUT * place
        children = [known[level - 1, i] for i in range(first, first + FANOUT) if (level - 1, i) in known]
        for i in range(len(children)):
            rest[level - 1, first + i] = f"{''.join(children[:i])}.{''.join(children[i + 1 :])}\n{above}"


def fold(digest: str, path: str) -> str:
    """The root that a leaf's digest leads to along its path."""
    for line in path.splitlines():
        left, right = line.split(".")
        digest = digest_of(left + digest + right)
    return digest


def _levels(size: int) -> int:
    """Levels between the leaves of a block and its root, in a tree of ``size`` leaves."""
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT**levels < size:
        levels += 1
    return levels


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], list[tuple]]]:
    """Consecutive rows with the same tree and block, which are the first two columns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, block in groupby(rows, key=lambda row: row[:2]):
        yield key, list(block)


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def _raise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's root, a node of the next tier."""
    out = []
    for (tree, block), rows in _blocks(batches):
        size = rows[0][3]
        levels = _levels(size)
        known = sweep_up([row[4] for row in rows], levels)
        out.append((tree, block, -(-size // BLOCK), known[levels, 0]))
        if len(out) >= 10_000:
            yield _table(out, ["tree", "position", "size", "digest"], [pa.string(), pa.int64(), pa.int64(), pa.string()])
            out = []
    yield _table(out, ["tree", "position", "size", "digest"], [pa.string(), pa.int64(), pa.int64(), pa.string()])


def _hand_down(final: bool):
    """The path of every node of a block, whose first row is the path of the block's root.

    Leaves of a final pass fold their path at once instead of keeping it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree, block), (above, *nodes) in _blocks(batches):
            path, marks = above[4], above[5]
            levels = _levels(nodes[0][3])
            paths = sweep_down(sweep_up([node[4] for node in nodes], levels), levels, path)
            if not final:
                yield _table([(tree, block * BLOCK + i, p, marks) for i, p in paths], ["tree", "position", "path", "marks"], [pa.string(), pa.int64(), pa.string(), pa.string()])
                continue
            subroot, root = marks.split()
            out = []
            for i, p in paths:
                _, _, _, _, leaf, now, doc_id = nodes[i]
                folded = fold(now, p)
                out.append((doc_id, leaf, subroot, root, digest_of(p.replace(".", "").replace("\n", "")), folded, folded == root))
            yield _table(out, ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"], [pa.int64(), *[pa.string()] * 5, pa.bool_()])

    return run


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the block roots above them, up to one node for each tree."""
    tiers = [nodes]
    while len(tiers) == 1 or tiers[-1].filter("size > 1").limit(1).count():
        block = F.floor(F.col("position") / BLOCK).alias("block")
        tiers.append(saved(_in_blocks(tiers[-1].select("tree", block, "position", "size", "digest")).mapInArrow(_raise_blocks, NODE)))
    return tiers


def _paths(tiers: list[DataFrame], rest: DataFrame, leaves: bool) -> DataFrame:
    """Paths of the lowest tier's nodes, from those of the highest tier's; proofs if they are ``leaves``."""
    for tier in reversed(range(len(tiers) - 1)):
        final = leaves and tier == 0
        own = ["digest", "now", "doc_id"] if final else ["digest", F.lit(None).cast("string").alias("now"), F.lit(None).cast("long").alias("doc_id")]
        nodes = tiers[tier].select("tree", F.floor(F.col("position") / BLOCK).alias("block"), "position", "size", *own)
        heads = rest.select("tree", F.col("position").alias("block"), F.lit(-1).cast("long").alias("position"), F.lit(0).cast("long").alias("size"),
                            F.col("path").alias("digest"), F.col("marks").alias("now"), F.lit(None).cast("long").alias("doc_id"))
        rest = _in_blocks(heads.unionByName(nodes)).mapInArrow(_hand_down(final), PROOF if final else REST)
        rest = rest if final else saved(rest)
    return rest


def prove(documents: DataFrame, now: F.Column | None = None) -> DataFrame:
    """A proof for every row of ``documents(doc_id, source, lang, n_chars, text)``, and whether it still holds.

    Returns doc_id, leaf, subroot (of the row's source), root, proof_sha256 (digest
    of all sibling digests on the way to the root), folded_root and verified.
    ``now`` is the digest of the row as found today, by default the leaf itself; the
    row is verified if that digest leads to the root.

    Leaves of a source ascend by doc_id, null ids first. Rows with one id ascend
    by digest, so repeated rows are leaves of their own and the root doesn't depend
    on their order. Rows without a source form the first tree. An empty table has no
    proofs. Other columns are ignored.
    """
    leaf = leaf_digest()
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves = saved(documents.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("digest"), (leaf if now is None else now).alias("now"),
        F.monotonically_increasing_id().alias("row"),
    ))
    tiers = _tiers(saved(numbered(leaves, "doc_id", "digest", "row")))

    # The sources' roots, by name, are the leaves of the last tree.
    sources = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = saved(numbered(sources, "name"))
    top = _tiers(sources)
    rest = top[-1].select("tree", "position", F.lit("").alias("path"), F.col("digest").alias("marks"))
    rest = _paths(top, rest, leaves=False).join(sources.select("position", "name", "digest"), "position")
    rest = rest.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.concat_ws(" ", "digest", "marks").alias("marks"))
    return _paths(tiers, saved(rest), leaves=True)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of the table ``documents``, checked against a copy that lost the line breaks of every second document."""
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    now = leaf_digest(text=F.when(lost, F.translate("text", "\n", "")).otherwise(F.col("text")))
    return prove(read_table(spark, folder, "documents"), now)
