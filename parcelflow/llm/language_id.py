"""Language identification with interpolated Kneser-Ney models over the bytes of normalised text.

Each language has a model of four-byte sequences. The models are kept together in
arrays sorted by hash, with one column of log probabilities for each language. A
text gets the language with the least cross-entropy per byte. A text whose
cross-entropy is higher than that of nearly all texts of that language can be
rejected as a language that was not learned.

All languages and all their sequences count. A model too large for every
executor's memory stays a table, which the texts' sequences are joined with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import textbytes as tb
from parcelflow.llm.tables import read_table, saved

ORDER, DISCOUNT = 4, 0.75
#: Different sequences times languages of a model that is sent to every executor (some tens of MB).
BROADCAST_CELLS = 10_000_000
#: Share of each language's labelled texts that may be rejected.
REJECTED = 0.005
UNKNOWN = "und"

_PLAIN = np.full(256, 0x20, np.uint8)
_PLAIN[0x61:0x7B] = np.arange(0x61, 0x7B)
_PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)
_PLAIN[0x80:] = np.arange(0x80, 0x100)


def normalised(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte sequences ending at each byte of the letters-only text, and where each document's begin.

    Everything ASCII but letters becomes one space; A-Z and the capitals of
    Latin-1 become small.
    """
    data = _PLAIN[texts.data]
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3
    data[after & (data >= 0x80) & (data <= 0x9E)] += 0x20
    keep = data != 0x20
    keep[1:] |= data[:-1] != 0x20
    at = np.concatenate([[0], np.cumsum(keep)])[texts.offsets]
    pad = ORDER - 1
    place = np.flatnonzero(keep)
    out = np.full(at[-1] + pad * len(texts), 0x20, np.uint8)
    doc = np.repeat(np.arange(len(texts)), np.diff(at))
    target = np.arange(at[-1]) + pad * (doc + 1)
    out[target] = data[place]
    codes = np.zeros(len(target), np.uint32)
    for k in range(ORDER):
        codes |= out[target - k].astype(np.uint32) << np.uint32(8 * k)
    return codes, at


@dataclass
class Table:
    """Rows found by key: a directory over the leading hash bits, then the sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray
    bits: int
    directory: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        hashes = tb.mix(keys.astype(np.uint64) + np.uint64(1))
        order = np.argsort(hashes)
        bits = max(4, int(len(keys)).bit_length() + 1)
        hashes = hashes[order]
        heads = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        return cls(hashes, values[order], bits, np.searchsorted(hashes, heads).astype(np.int32))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of every key, -1 where it is not in the table."""
        hashes = tb.mix(keys.astype(np.uint64) + np.uint64(1))
        row = self.directory[(hashes >> np.uint64(64 - self.bits)).astype(np.int64)]
        out, open_ = np.full(len(keys), -1, np.int32), np.arange(len(keys))
        while len(open_):
            inside = row < len(self.hashes)
            open_, row, hashes = open_[inside], row[inside], hashes[inside]
            here = self.hashes[row]
            hit = here == hashes
            out[open_[hit]] = row[hit]
            on = here < hashes
            open_, row, hashes = open_[on], row[on] + 1, hashes[on]
        return out


@dataclass
class Model:
    languages: list[str]
    tables: list[Table]  # for sequences of 4, 3, 2 and 1 bytes: log probabilities
    backoffs: list[Table]  # for contexts of 3, 2 and 1 bytes: log weights of the shorter model
    limits: np.ndarray

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """(codes, languages) log probability of each last byte after the three before it."""
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        open_, codes = np.arange(len(codes)), codes
        for i, table in enumerate(self.tables):
            row = table.find(codes)
            hit = row >= 0
            out[open_[hit]] += table.values[row[hit]]
            open_, codes = open_[~hit], codes[~hit]
            if not len(open_):
                break
            row = self.backoffs[i].find(codes >> np.uint32(8))
            out[open_[row >= 0]] += self.backoffs[i].values[row[row >= 0]]
            codes = codes & np.uint32((1 << 8 * (ORDER - 1 - i)) - 1)
        return out

    def entropies(self, texts: tb.Texts) -> np.ndarray:
        """(texts, languages) cross-entropy per byte in nats; 0 for texts without bytes."""
        codes, at = normalised(texts)
        total = np.stack([tb.reduce_runs(np.add, column, at) for column in self.log_probabilities(codes).T], 1)
        return -total / np.maximum(1, np.diff(at))[:, None]


def kneser_ney(counts: pd.DataFrame) -> Model:
    """The models of ``counts(lang, code, n)``, n how often a four-byte sequence occurs in a language."""
    languages = sorted(counts["lang"].unique())
    grams = np.unique(counts["code"].to_numpy(np.uint32))
    table = np.zeros((len(grams), len(languages)))
    np.add.at(table, (np.searchsorted(grams, counts["code"].to_numpy(np.uint32)), np.searchsorted(languages, counts["lang"])), counts["n"])
    levels = [(grams, table)]
    for k in range(ORDER - 1, 0, -1):  # shorter sequences count the different bytes before them
        longer, seen = levels[-1]
        keys, which = np.unique(longer & np.uint32((1 << 8 * k) - 1), return_inverse=True)
        kinds = np.zeros((len(keys), len(languages)))
        np.add.at(kinds, which, seen > 0)
        levels.append((keys, kinds))
    tables, backoffs = [], []
    every = np.zeros((256, len(languages)))  # the shortest model knows every byte
    every[levels[-1][0]] = levels[-1][1]
    levels[-1] = keys, kinds = np.arange(256, dtype=np.uint32), every
    lower = (keys, (kinds + 0.1) / (kinds.sum(0) + 25.6))
    tables.append(Table.of(keys, np.log(lower[1]).astype(np.float32)))
    for k, (keys, seen) in enumerate(levels[-2::-1], 1):
        contexts, which = np.unique(keys >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, which, seen)
        np.add.at(kinds, which, seen > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        shorter = np.searchsorted(lower[0], keys & np.uint32((1 << 8 * k) - 1))
        share = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[which], 1) + weight[which] * lower[1][shorter]
        lower = (keys, share)
        tables.append(Table.of(keys, np.log(share).astype(np.float32)))
        backoffs.append(Table.of(contexts, np.log(weight).astype(np.float32)))
    return Model(languages, tables[::-1], backoffs[::-1], np.full(len(languages), np.inf))


@dataclass
class JoinedModel:
    """The same models as a table of ``counts(lang, code, n)``, of any size."""

    languages: list[str]
    counts: DataFrame
    limits: np.ndarray

    def log_probabilities(self, codes: DataFrame) -> DataFrame:
        """(code, lang, log_p) of every row of ``codes(code)`` in every language."""
        def last(n: int) -> Column:
            return F.col("code").bitwiseAND(F.lit((1 << 8 * n) - 1))

        levels = [self.counts]
        for k in range(ORDER - 1, 0, -1):
            levels.append(levels[-1].groupBy("lang", last(k).alias("code")).agg(F.count("*").alias("n")))
        sizes = levels[-1].groupBy("lang").agg(F.sum("n").alias("size"))
        out = codes.crossJoin(F.broadcast(sizes)).withColumn("key", last(1))
        out = out.join(levels[-1].withColumnRenamed("code", "key"), ["lang", "key"], "left")
        out = out.select("code", "lang", ((F.coalesce("n", F.lit(0)) + 0.1) / (F.col("size") + 25.6)).alias("p"))
        for k, seen in enumerate(levels[-2::-1], 2):
            contexts = seen.groupBy("lang", F.shiftright("code", 8).alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
            out = out.withColumn("key", last(k)).withColumn("context", F.shiftright("key", 8))
            out = out.join(seen.withColumnRenamed("code", "key"), ["lang", "key"], "left").join(contexts, ["lang", "context"], "left")
            own = F.coalesce((F.col("n") - DISCOUNT) / F.col("total"), F.lit(0.0))
            out = out.select("code", "lang", (own + F.coalesce(DISCOUNT * F.col("kinds") / F.col("total"), F.lit(1.0)) * F.col("p")).alias("p"))
        return out.select("code", "lang", F.log("p").alias("log_p"))

    def score(self, documents: DataFrame) -> DataFrame:
        """What ``score_languages`` gives."""
        def sequences(part: pa.RecordBatch, texts: tb.Texts) -> pa.RecordBatch:
            codes, at = normalised(texts)
            found = [np.unique(codes[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:])]
            lists = [pa.array([x[k].astype(np.int64) for x in found], pa.list_(pa.int64())) for k in (0, 1)]
            return pa.RecordBatch.from_arrays([part.column(0), pa.array(_has_letters(texts)), *lists], ["doc_id", "letters", "codes", "times"])

        texts = documents.mapInArrow(tb.table_map(sequences), "doc_id long, letters boolean, codes array<long>, times array<long>")
        texts = saved(texts.withColumn("row", F.monotonically_increasing_id()))
        each = texts.select("row", F.explode(F.arrays_zip("codes", "times")).alias("x")).select("row", F.col("x.codes").alias("code"), F.col("x.times").alias("times"))
        sums = each.join(self.log_probabilities(each.select("code").distinct()), "code").groupBy("row", "lang")
        sums = sums.agg((-F.sum(F.col("times") * F.col("log_p")) / F.sum("times")).alias("entropy"))
        best = sums.groupBy("row").agg(F.min(F.struct("entropy", "lang")).alias("best"), F.collect_list("entropy").alias("all"))
        limits = documents.sparkSession.createDataFrame(list(zip(self.languages, self.limits.tolist())), "lang string, limit double")
        out = texts.join(best, "row", "left").withColumn("lang", F.col("best.lang")).join(F.broadcast(limits), "lang", "left")
        least = F.coalesce("best.entropy", F.lit(0.0))
        weights = F.aggregate("all", F.lit(0.0), lambda total, x: total + F.exp(-30 * (x - F.col("best.entropy"))))
        return out.select(
            "doc_id", F.when(F.col("letters"), F.col("lang")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("letters"), 1 / weights).otherwise(0.0).alias("score"),
            least.alias("entropy"), (~F.col("letters") | (least > F.col("limit"))).alias("rejected"))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of each language in a partition, counted before they are sent."""
    totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(which, np.concatenate([n for _, n in parts]), len(keys))

    for part, texts in tb.chunks(batches):
        codes, at = normalised(texts)
        languages = np.array(part.column("lang").to_pylist(), object)
        for lang in set(languages):
            keys, n = np.unique(codes[np.repeat(languages == lang, np.diff(at))], return_counts=True)
            parts = totals.setdefault(lang, [])
            parts.append((keys, n))
            if len(parts) > 32:
                totals[lang] = [merged(parts)]
    for lang, parts in totals.items():
        keys, n = merged(parts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "code", "n"])


def learn(labelled: DataFrame, broadcast_cells: int = BROADCAST_CELLS) -> Model | JoinedModel | None:
    """Models and their limits from all rows of ``labelled(text, lang)`` with both values; None without any."""
    rows = labelled.dropna(subset=["text", "lang"]).select("text", "lang")
    counts = saved(rows.mapInArrow(_counts, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    if not languages:
        return None
    if counts.select("code").distinct().count() * len(languages) <= broadcast_cells:
        model = kneser_ney(counts.toPandas())
    else:
        model = JoinedModel(languages, counts, np.full(len(languages), np.inf))
    # Every labelled text has its say in what is too unlike its language.
    known = score_languages(rows.withColumn("doc_id", F.lit(0).cast("long")), model).filter("lang_pred <> 'und'")
    limits = known.groupBy("lang_pred").agg(F.percentile_approx("entropy", 1 - REJECTED).alias("limit")).collect()
    for r in limits:
        model.limits[model.languages.index(r["lang_pred"])] = r["limit"] * 1.05
    return model


def _has_letters(texts: tb.Texts) -> np.ndarray:
    letters = tb.reduce_runs(np.maximum, (_PLAIN[texts.data] != 0x20).astype(np.int8) + ((_PLAIN[texts.data] > 0x20) & (texts.data < 0x80)), texts.offsets)
    return np.array([x == 2 or (x == 1 and any(c.isalpha() for c in bytes(texts.data[a:b]).decode())) for x, a, b in zip(letters, texts.offsets[:-1], texts.offsets[1:])], bool)


def score_languages(documents: DataFrame, model: Model | JoinedModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, entropy, rejected) of every document of ``documents(doc_id, text)``.

    ``lang_pred`` is the nearest learned language, ``und`` for a null text, one
    without letters, or without a model. ``score`` weighs it against the other
    languages as 30 average bytes of the text would. ``rejected`` marks texts
    that fit no learned language.
    """
    def score(part: pa.RecordBatch, texts: tb.Texts) -> pa.RecordBatch:
        n = len(texts)
        letters = _has_letters(texts)
        if model is None:
            letters[:] = False
        entropy = model.entropies(texts) if model else np.zeros((n, 1))
        best = entropy.argmin(1)
        least = entropy[np.arange(n), best]
        sure = np.where(letters, 1 / np.exp(-30 * (entropy - least[:, None])).sum(1), 0.0)
        names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
        rejected = letters & (least > model.limits[best]) if model else ~letters
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(sure.astype(float)), pa.array(least.astype(float)), pa.array(rejected | ~letters)], ["doc_id", "lang_pred", "score", "entropy", "rejected"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if isinstance(model, JoinedModel):
        return model.score(columns)
    return columns.mapInArrow(tb.table_map(score), "doc_id long, lang_pred string, score double, entropy double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``; a quarter of the documents, by checksum of the id, is never learned from."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(documents.filter(~held_out))
    return score_languages(documents, model).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2).select("doc_id", "held_out", "lang_pred", "score", "entropy", "rejected")
