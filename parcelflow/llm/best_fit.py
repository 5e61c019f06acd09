"""Pack tokenised documents into sequences of bounded length, best fit first.

Sizes are whole numbers up to the sequence length, so documents of one size, and
gaps of one size, are interchangeable. That turns the range sort of documents and
gaps into a count for each size: from the longest size down, a sweep gives
documents to the smallest gaps that hold them, ranks within a size decide which
document gets which gap, the gaps shrink, and the next size follows. The sweep
works on at most one row for each size, however many documents there are; Spark
ranks the documents within their sizes and joins them with their places.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelflow.llm import textbytes as tb
from parcelflow.llm.tables import read_table, saved

SEQUENCE, END = 4096, 1
#: Words whose ids a worker remembers; then it starts afresh.
REMEMBERED = 3_000_000
#: New words tokenised in one call, which needs some two kilobytes for each.
TOGETHER = 8_000
#: Parts in which documents of one size are ranked.
SHARDS = 256

_MARKS = ".,;:!?"
_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(_MARKS.encode())] = True
_IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


class WordIds:
    """Token ids of whole texts, with each distinct word tokenised once.

    Right for tokenizers that drop white space and never join words across it. If
    they also part letters from marks and ignore case, words are told apart without both.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.parts_marks = all(ids(f"ab{m}{m}c") == ids("ab") + ids(f"{m}{m}c") for m in _MARKS)
        self.ignores_case = ids("AbcXYZ") == ids("abcxyz")
        self.forget()

    def forget(self) -> None:
        """Known words as sorted hashes, each with the place of its ids."""
        self.hashes, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.int32), 0

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenise new words, many in one text; offsets tell which word a token belongs to."""
        all_ids, counts = [], []
        for at in range(0, len(words), TOGETHER):
            some = words[at : at + TOGETHER]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in some])])
            offsets = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            all_ids.append(np.array(found.ids, np.int32))
            counts.append(np.bincount(np.searchsorted(starts, offsets, "right") - 1, minlength=len(some)))
        ids, count = np.concatenate(all_ids), np.concatenate(counts)
        begin = np.cumsum(count) - count
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), np.int32)])
        self.ids[self.used : self.used + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.start, self.count = np.insert(self.hashes, at, hashes), np.insert(self.start, at, begin + self.used), np.insert(self.count, at, count)
        self.used += len(ids)

    def words(self, texts: tb.Texts) -> tb.Words:
        """Words of the texts; marks after a letter begin a word of their own if the tokenizer parts them too."""
        words = tb.split_words(texts)
        if not self.parts_marks or not len(words.start):
            return words
        begins, ends = np.zeros(len(texts.data) + 1, bool), np.zeros(len(texts.data) + 1, bool)
        begins[words.start], ends[words.end] = True, True
        cuts = np.flatnonzero(_IS_LETTER[texts.data[:-1]] & _IS_MARK[texts.data[1:]]) + 1
        cuts = cuts[~begins[cuts]]
        begins[cuts], ends[cuts] = True, True
        start = np.flatnonzero(begins)
        return tb.Words(start, np.flatnonzero(ends), np.searchsorted(start, texts.offsets))

    def encode(self, texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each document's begin; END follows every document."""
        # Special tokens are written as <|name|>, and their case counts.
        if self.ignores_case and b"<|" not in texts.data.tobytes():
            texts = texts.lower()
        words = self.words(texts)
        distinct, example, which = np.unique(tb.hash_spans(texts.data, words.start, words.end), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            data, first = texts.data.tobytes(), example[new]
            self.learn(distinct[new], [data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())])
        place = np.searchsorted(self.hashes, distinct)[which]
        count = self.count[place]
        begin = np.concatenate([[0], np.cumsum(count)])
        doc = np.repeat(np.arange(len(texts)), words.counts)
        out = np.full(begin[-1] + len(texts), END, np.int32)
        source = np.repeat(self.start[place] - begin[:-1], count) + np.arange(begin[-1])
        out[np.arange(begin[-1]) + np.repeat(doc, count)] = self.ids[source]
        return out, begin[words.first] + np.arange(len(texts) + 1)


_WORKER: dict[str, WordIds] = {}


def pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): documents as tokens, cut only where longer than ``length``.

    A null or empty text has one token, the end mark. The workers read the
    ``tokenizer`` file, so each machine needs it at that path.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WORKER.setdefault(tokenizer, None) or WordIds(tokenizer)
        _WORKER[tokenizer] = words
        for part, texts in tb.chunks(batches):
            ids, begin = words.encode(texts)
            doc_ids, rows = part.column(0).to_pylist(), []
            for doc, a, b in zip(doc_ids, begin[:-1].tolist(), begin[1:].tolist()):
                rows += [(doc, i, at - a, min(length, b - at), ids[at : at + min(length, b - at)]) for i, at in enumerate(range(a, b, length))]
            columns = [pa.array([r[k] for r in rows], pa.int64() if k != 1 else pa.int32()) for k in range(4)]
            columns.append(pa.array([zlib.crc32(r[4].astype("<u4").tobytes()) for r in rows], pa.int64()))
            if with_ids:
                columns.append(pa.array([r[4] for r in rows], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def places(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank + 1, first sequence, offset): best fit for ``counts[length]`` documents.

    Documents of one length take places by rank, one sequence each.
    """
    gaps: list[int] = []  # sizes of open gaps, sorted
    held: dict[int, list[tuple[int, int]]] = {}  # gap size -> (first sequence, how many)
    out, sequences = [], 0

    def leave(size: int, first: int, many: int) -> None:
        if size:
            if size not in held:
                insort(gaps, size)
            held.setdefault(size, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                size = gaps[at]
                first, many = held[size].pop()
                if not held[size]:
                    del held[size], gaps[at]
                take = min(many, left)
                if many > take:
                    leave(size, first + take, many - take)
            else:
                # New sequences, each filled with as many documents of this length as it holds.
                size, first = capacity, sequences
                take = -(-left // (capacity // length))
                sequences += take
            out.append((length, rank, rank + take, first, capacity - size))
            leave(size - length, first, take)
            rank, left = rank + take, left - take
    return out


def pack(rows: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``rows`` with ``sequence_id`` and ``offset``; each row needs doc_id, piece and length up to ``capacity``."""
    rows = saved(rows)
    placed = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARDS)))
    counts = saved(placed.groupBy("length", "shard").agg(F.count("*").alias("n")))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
    ranked = placed.withColumn("rank", F.row_number().over(within) - 1).join(F.broadcast(offsets), ["length", "shard"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    plan = rows.sparkSession.createDataFrame(places(totals, capacity), "of_length long, low long, high long, first long, offset long")
    here = (F.col("length") == F.col("of_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    joined = ranked.join(F.broadcast(plan), here)
    return joined.select(*rows.columns, (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``documents``; ``tokenizer`` defaults to the word tokenizer in the folder TOKENIZER_DIR."""
    return pack(pieces(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity, with_ids), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the table ``documents`` goes."""
    return pack_documents(read_table(spark, folder, "documents"))
