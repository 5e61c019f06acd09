"""Exact top-k search by inner product over an impact-ordered index.

The index keeps, for each block of vectors, posting segments: all (vector,
dimension, value) entries whose values share one quantised impact, a power of
two. A search adds up segments from the highest impact down. After each one the
length of what is left bounds every score from both sides; the search stops when
the bounds prove that few vectors can still be among the best, and scores those
exactly. All arithmetic is on integers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm.tables import read_table, saved

#: Vectors in a block of the index, and queries that search a block together.
BLOCK, QUERIES = 2048, 512


def quantised(vector: Column, scale: int = 64) -> Column:
    """Components as floor(scale * x); null for a vector that is null or holds a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _segments(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """A block as posting segments by falling impact; impact -1 holds the vectors' ids."""
    again = pd.DataFrame({"id": rows["id"], "vector": [np.asarray(v, np.int64).tobytes() for v in rows["vector"]]}, index=rows.index).duplicated()
    rows = rows[~again].sort_values("id", kind="stable")
    length = rows["vector"].map(len).to_numpy()
    values = np.concatenate([np.asarray(v, np.int64) for v in rows["vector"]] or [np.zeros(0, np.int64)])
    row = np.repeat(np.arange(len(rows)), length)
    column = np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)
    impact = np.frexp(np.abs(values).astype(float))[1]
    out = [(-1, rows["id"].to_numpy(np.int64).tobytes(), b"", b"")]
    for level in np.unique(impact[values != 0])[::-1]:
        at = (impact == level) & (values != 0)
        out.append((int(level), row[at].astype(np.int32).tobytes(), column[at].astype(np.int32).tobytes(), values[at].tobytes()))
    return pd.DataFrame(out, columns=["impact", "ids", "dims", "vals"]).assign(block=int(key[0]))


def build_index(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """(block, impact, ids, dims, vals) of ``vectors(id, vector)``; null vectors are left out."""
    vectors = vectors.dropna()
    blocks = max(1, -(-vectors.count() // block))
    placed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return placed.groupBy("block").applyInPandas(_segments, "impact int, ids binary, dims binary, vals binary, block int")


def _read(segments: pd.DataFrame) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    segments = segments.sort_values("impact", ascending=False)
    ids = np.frombuffer(segments["ids"].iloc[-1], np.int64)
    return ids, [(np.frombuffer(r, np.int32), np.frombuffer(c, np.int32), np.frombuffer(v, np.int64)) for r, c, v in zip(segments["ids"][:-1], segments["dims"][:-1], segments["vals"][:-1])]


def _matrix(n: int, width: int, segments: list, kind: type) -> np.ndarray:
    out = np.zeros((n, width), kind)
    for row, column, value in segments:
        out[row, column] = value
    return out


def _search(k: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
        sides = [group[group["query"]], group[~group["query"]]]
        if sides[0].empty or sides[1].empty:
            return none
        (queries, asked), (ids, postings) = map(_read, sides)
        width = 1 + max([int(c.max()) for _, c, _ in [*asked, *postings]], default=0)
        largest = [float(max([np.abs(v).max() for *_, v in s], default=0)) for s in (asked, postings)]
        if largest[0] * largest[1] * width >= 2**52:
            raise ValueError("vector components are too large for exact scores")
        q, rows = _matrix(len(queries), width, asked, np.float64), _matrix(len(ids), width, postings, np.float64)
        norm, left = np.sqrt((q**2).sum(1))[:, None], (rows**2).sum(1)
        own = queries[:, None] == ids[None, :]
        score, take = np.zeros((len(queries), len(ids))), min(k, len(ids))
        possible = ~own
        for segment in postings:
            score += q @ _matrix(len(ids), width, [segment], np.float64).T
            left = left - np.bincount(segment[0], segment[2].astype(float) ** 2, len(ids))
            rest = norm * np.sqrt(np.maximum(left, 0))[None, :]
            least = np.where(own, -np.inf, score - rest)
            proof = np.partition(least, len(ids) - take, 1)[:, len(ids) - take][:, None]
            possible = (score + rest >= proof - 1e-6) & ~own
            if possible.sum() <= 4 * k * len(queries):
                break
        i, j = np.nonzero(possible)
        exact = np.concatenate([np.einsum("ij,ij->i", q[i[a : a + 65536]], rows[j[a : a + 65536]]) for a in range(0, len(i), 65536)] or [np.zeros(0)])
        order = np.lexsort((ids[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        rank = np.arange(len(i)) - np.searchsorted(i, i)
        best = rank < k
        return pd.DataFrame({"query_id": queries[i[best]], "vec_id": ids[j[best]], "score": exact[best].astype(np.int64)})

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best inner products of each query with all other vectors.

    Both tables are ``(id, vector)`` with integer components; shorter vectors
    count as filled up with zeros. Ties go to the smaller id. Null vectors take
    no part. Rows that repeat an id and its vector count once; another vector of the
    same id is a candidate of its own. Each query block meets each index block once; only the k best of
    a block go on.
    """
    index, asked = saved(build_index(vectors)), saved(build_index(queries, QUERIES))
    blocks, groups = (x.agg(F.max("block")).first()[0] for x in (index, asked))
    every = lambda last, name: F.explode(F.sequence(F.lit(0), F.lit(last or 0))).alias(name)
    columns = ["impact", "ids", "dims", "vals"]
    pairs = index.select(F.col("block"), every(groups, "group"), F.lit(False).alias("query"), *columns).unionByName(
        asked.select(F.col("block").alias("group"), every(blocks, "block"), F.lit(True).alias("query"), *columns))
    found = pairs.groupBy("block", "group").applyInPandas(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` for each row whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.filter("id % 20 = 0"))
