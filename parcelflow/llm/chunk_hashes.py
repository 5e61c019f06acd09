"""Context-triggered piecewise hashes: short fingerprints that stay alike when a text is edited.

A rolling hash over seven bytes cuts a text where its value ends a block; every
chunk becomes one character. An edit changes only the chunks it touches. A
fingerprint ``size:chunks:chunks`` holds the chunks at one block size and at
twice that size, so texts of up to about twice the length remain comparable.
Blocks grow until at most 64 chunks cover the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import textbytes as tb
from parcelflow.llm.tables import read_table

WINDOW, SMALLEST, LENGTH = 7, 3, 64
#: Consecutive characters that two chunk lists must share before their distance counts.
SHARED = 7
#: Documents that are sorted together to find each one's neighbour.
NEIGHBOURS = 2000
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of every text; equal texts have equal ones, an empty text has ``3::``."""
    encoded = [t.encode() for t in texts]
    ends = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint64) + np.uint64(1)
    rolled = np.zeros(len(data), np.uint64)
    for k in range(WINDOW):
        rolled[k:] += data[: len(data) - k] * np.uint64(pow(int(_FACTOR), k + 1, 1 << 64))
    rolled = (tb.mix(rolled) >> np.uint64(33)).astype(np.uint32)
    up = np.full(len(data) + 1, _FACTOR, np.uint64)
    up[0] = 1
    np.multiply.accumulate(up, out=up)
    down = np.full(len(data) + 1, pow(int(_FACTOR), -1, 1 << 64), np.uint64)
    down[0] = 1
    np.multiply.accumulate(down, out=down)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * up[:-1])])

    def chunks(a: int, b: int, size: int) -> str:
        # The first bytes see the text before theirs; their window is cut at the start.
        # Rolled hashes have 31 bits, so no larger size has a cut.
        divisor = np.uint32(min(size, 2**32 - 1))
        cuts = np.flatnonzero(rolled[a + WINDOW - 1 : b] % divisor == divisor - np.uint32(1)) + a + WINDOW
        cuts = cuts[cuts < b]
        starts, stops = np.concatenate([[a], cuts]), np.concatenate([cuts, [b]])
        values = tb.mix((total[stops] - total[starts]) * down[starts]) >> np.uint64(58)
        return _ALPHABET[values.astype(np.int64)].tobytes().decode()

    out = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        size = SMALLEST
        while size * LENGTH < b - a:
            size *= 2
        parts = chunks(a, b, size) if b > a else ""
        while len(parts) < LENGTH // 2 and size > SMALLEST:
            size //= 2
            parts = chunks(a, b, size)
        # Lines that repeat may all end a block; larger blocks then cover the whole text.
        while len(parts) > LENGTH:
            size *= 2
            parts = chunks(a, b, size)
        out.append(f"{size}:{parts}:{chunks(a, b, 2 * size) if b > a else ''}")
    return out


def likeness(one: Column, other: Column) -> Column:
    """0 to 1: edit distance of the chunks at a common block size, relative to their length.

    0 where no block size is common, or where longer lists share no SHARED chunks in a row; equal fingerprints have 1.
    """
    size = lambda x: F.split_part(x, F.lit(":"), F.lit(1)).cast("long")
    part = lambda x, i: F.split_part(x, F.lit(":"), F.lit(i))

    def near(a: Column, b: Column) -> Column:
        shared = F.exists(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(a) - (SHARED - 1))), lambda i: F.contains(b, F.substr(a, i, F.lit(SHARED))))
        short = F.least(F.length(a), F.length(b)) < SHARED
        return F.when(short | shared, 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))).otherwise(0.0)

    score = (
        F.when(one == other, 1.0)
        .when(size(one) == size(other), F.greatest(near(part(one, 2), part(other, 2)), near(part(one, 3), part(other, 3))))
        .when(size(one) == 2 * size(other), near(part(one, 2), part(other, 3)))
        .when(2 * size(one) == size(other), near(part(one, 3), part(other, 2)))
    )
    return F.coalesce(score, F.lit(0.0))


def with_next(documents: DataFrame) -> DataFrame:
    """(range, key, text, borrowed): documents in ranges of falling doc_id, each followed by the first of the next range.

    The last range is followed by the very first document. Only the ids are
    gathered to find the ranges; a text goes to one range, or two if it is a first.
    """
    keyed = documents.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    ids = keyed.select("key")
    n = ids.count()
    parts = max(1, -(-n // NEIGHBOURS))
    cuts = ids.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else []
    cuts = sorted(set(cuts), reverse=True)
    at = F.lit(0) if not cuts else sum_of_steps(F.col("key"), cuts)
    placed = keyed.withColumn("range", at)
    firsts = [r for r in placed.groupBy("range").agg(F.max("key").alias("key")).orderBy("range").collect()]
    before = {r["key"]: firsts[i - 1]["range"] for i, r in enumerate(firsts)}
    lenders = documents.sparkSession.createDataFrame(list(before.items()), "key long, range int")
    borrowed = placed.drop("range").join(F.broadcast(lenders), "key").select("doc_id", "key", "text", "range", F.lit(True).alias("borrowed"))
    rows = placed.select("doc_id", "key", "text", "range", F.lit(False).alias("borrowed")).unionByName(borrowed)
    return rows.repartition("range").sortWithinPartitions("range", "borrowed", F.desc("key"), "text")


def sum_of_steps(key: Column, cuts: list[int]) -> Column:
    """How many of the falling ``cuts`` lie above ``key``, by binary search."""
    if not cuts:
        return F.lit(0)
    middle = len(cuts) // 2
    return F.when(key < cuts[middle], middle + 1 + sum_of_steps(key, cuts[middle + 1 :])).otherwise(sum_of_steps(key, cuts[:middle])).cast("int")


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    k = len(text) // 3
    return text[: len(text) - k] + following[:k]


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how near they are to each other.

    The edited copy takes its last third from the next document by falling
    doc_id; the last document's next is the first. Null texts count as empty,
    null ids come last and repeated ids are ordered by text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for part, _ in tb.chunks(batches):
            rows = waiting + list(zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "range", "borrowed"))))
            prints = fingerprints([r[1] for r in rows])
            pairs = [(i, rows[i], rows[i + 1]) for i in range(len(rows) - 1) if not rows[i][3]]
            changed = [edited(a[1], b[1]) for _, a, b in pairs]
            waiting = rows[-1:]
            yield pa.RecordBatch.from_arrays([
                pa.array([a[0] for _, a, _ in pairs], pa.int64()), pa.array([len(a[1]) for _, a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                pa.array([prints[i] for i, *_ in pairs], pa.string()), pa.array(fingerprints(changed), pa.string()),
                pa.array([prints[i + 1] for i, *_ in pairs], pa.string()),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"])

    found = with_next(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).select("doc_id", "text", "range", "borrowed").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string")
    near = lambda other: likeness(F.col("fingerprint"), F.col(other))
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near("edited_fingerprint").alias("near_edited"), near("next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and edited fingerprints of the table ``documents``."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
