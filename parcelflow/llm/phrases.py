"""Phrases whose words stand together more often than chance, counted with weighted acyclic automata.

1. Words are counted for each language. Their text is kept once, here; phrases
   are sequences of word hashes until the last step. Phrases with a rare word are
   rare themselves, so later steps leave such words out.
2. Each task sorts the phrases of a few million words and builds a transducer from
   phrases to counts: a state for every two words, with an arc for each third word.
   States with equal arcs are one state. The transducer is cut by prefix range.
3. All transducers of a prefix range are united, one after the other, and their
   weights summed. Ranges divide the first word and the second one, so phrases
   with a very frequent first word are spread out too.
4. Phrases are composed with the counts of their parts, which gives the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm import textbytes as tb
from parcelflow.llm.tables import read_table, saved, small

LEAST_COUNT = 10
#: A phrase is dropped if a longer one around it has at least this share of its places.
COVERED_PERCENT = 50
REPORTED = 2000
#: Words that one transducer is built from.
SHARD_WORDS = 2_000_000
#: Places of phrases that a prefix range holds on average; wider ranges share more of their words.
RANGE_WORDS = 4_000_000
#: Arcs that may wait until they are united with the rest of their range.
UNITED_ARCS = 500_000

_BREAKS = np.zeros(256, bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True

#: Bits of the table that tells tasks which words are frequent, 8 MB at any size of the corpus.
_TABLE_BITS = 26

_WORDS = "lang string, word long, text string, f long"
_BLOB = ["words", "first", "second", "weight", "state", "begin", "third", "arc_weight"]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, tuple]]:
    """(lang, word hashes, whether the next word continues the piece, (data, start, end) of the words) of some texts of one language."""
    for part, texts in tb.chunks(batches):
        lower = texts.lower()
        words = tb.split_words(lower, _BETWEEN)
        hashes = tb.hash_spans(lower.data, words.start, words.end)
        piece = np.cumsum(_BREAKS[lower.data], dtype=np.int64)[words.start] if len(words.start) else words.start
        joined = np.zeros(len(hashes), bool)
        joined[:-1] = piece[1:] == piece[:-1]
        ends = words.first[1:-1]
        joined[ends[ends > 0] - 1] = False
        names = part.column("lang").to_pylist()
        for lang in set(names):
            mine = np.repeat([name == lang for name in names], words.counts)
            if mine.any():
                yield lang, hashes[mine], joined[mine], (lower.data, words.start[mine], words.end[mine])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(lang, word hashes, whether the next word continues the piece) of some million words of one language."""
    waiting: dict[str, list] = {}
    held = 0
    for lang, hashes, joined, _ in _pieces(batches):
        waiting.setdefault(lang, []).append((hashes, joined))
        held += len(hashes)
        if held >= SHARD_WORDS:
            while waiting:
                lang, parts = waiting.popitem()
                yield lang, *map(np.concatenate, zip(*parts))
            held = 0
    for lang, parts in waiting.items():
        yield lang, *map(np.concatenate, zip(*parts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of some million at a time, counted text by text first, so that only distinct words wait."""
    waiting: dict[str, list] = {}
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        while waiting:
            lang, parts = waiting.popitem()
            hashes, counts = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
            text = pa.concat_arrays([p[2] for p in parts])
            found, at, place = np.unique(hashes, return_index=True, return_inverse=True)
            total = np.bincount(place, counts, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), text.take(pa.array(at)), pa.array(total)], ["lang", "word", "text", "f"])

    for lang, hashes, _, (data, start, end) in _pieces(batches):
        found, at, count = np.unique(hashes, return_index=True, return_counts=True)
        text = pa.array([data[a:b].tobytes() for a, b in zip(start[at].tolist(), end[at].tolist())], pa.binary()).cast(pa.string())
        waiting.setdefault(lang, []).append((found, count, text))
        held += len(hashes)
        if held >= SHARD_WORDS:
            yield from counted()
            held = 0
    yield from counted()


@dataclass
class Transducer:
    """Counts of two- and three-word phrases, sorted by the hashes of their words.

    Prefix i has the words ``first[i]``, ``second[i]`` and its own count; arc j
    leads from prefix ``source[j]`` on to the word ``third[j]``.
    """

    first: np.ndarray
    second: np.ndarray
    weight: np.ndarray
    source: np.ndarray
    third: np.ndarray
    arc_weight: np.ndarray

    def sorted_by(self, part: np.ndarray) -> tuple[Transducer, np.ndarray]:
        """The same phrases with their prefixes ordered by ``part``, and ``part`` in that order."""
        order = np.argsort(part, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        source = place[self.source]
        arcs = np.argsort(source, kind="stable")
        return Transducer(self.first[order], self.second[order], self.weight[order], source[arcs], self.third[arcs], self.arc_weight[arcs]), part[order]

    def between(self, a: int, b: int) -> Transducer:
        """The part with prefixes from ``a`` up to ``b``."""
        i, j = np.searchsorted(self.source, [a, b])
        return Transducer(self.first[a:b], self.second[a:b], self.weight[a:b], self.source[i:j] - a, self.third[i:j], self.arc_weight[i:j])

    def pack(self) -> list[bytes]:
        """Arrays as bytes: words are numbered, and prefixes with equal arcs share a state."""
        words = np.unique(np.concatenate([self.first, self.second, self.third]))
        number = lambda hashes: np.searchsorted(words, hashes).astype(np.int32)
        begin = np.searchsorted(self.source, np.arange(len(self.first) + 1))
        arcs = tb.mix(tb.mix(self.third.copy()) + self.arc_weight.astype(np.uint64))
        _, example, state = np.unique(tb.reduce_runs(np.add, arcs, begin).astype(np.uint64), return_index=True, return_inverse=True)
        length = np.diff(begin)[example]
        ends = np.concatenate([[0], np.cumsum(length)])
        kept = np.repeat(begin[example] - ends[:-1], length) + np.arange(ends[-1])
        arrays = [words, number(self.first), number(self.second), self.weight, state.astype(np.int32), ends.astype(np.int32), number(self.third)[kept], self.arc_weight[kept]]
        return [a.tobytes() for a in arrays]

    @staticmethod
    def unpack(blob: list[bytes]) -> Transducer:
        types = [np.uint64, np.int32, np.int32, np.int64, np.int32, np.int32, np.int32, np.int64]
        words, first, second, weight, state, ends, third, arc_weight = (np.frombuffer(b, t) for b, t in zip(blob, types))
        length = np.diff(ends)[state].astype(np.int64)
        begin = np.concatenate([[0], np.cumsum(length)])
        arcs = np.repeat(ends[state] - begin[:-1], length) + np.arange(begin[-1])
        return Transducer(words[first], words[second], weight, np.repeat(np.arange(len(first)), length), words[third[arcs]], arc_weight[arcs])


def _sum_weights(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the place of every key among them, and the weight of each."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place, np.add.reduceat(weights[order], np.flatnonzero(new)) if len(keys) else weights


def _determine(first: np.ndarray, second: np.ndarray, weight: np.ndarray, source: np.ndarray, third: np.ndarray, arc_weight: np.ndarray) -> Transducer:
    """The transducer of phrases that may repeat, level by level."""
    words = np.unique(np.concatenate([first, second, third]))
    number = lambda hashes: np.searchsorted(words, hashes)
    pairs, place, weight = _sum_weights(number(first) * len(words) + number(second), weight)
    arcs, _, arc_weight = _sum_weights(place[source] * len(words) + number(third), arc_weight)
    size = max(1, len(words))
    return Transducer(words[pairs // size], words[pairs % size], weight, arcs // size, words[arcs % size], arc_weight)


def build(words: np.ndarray, joined: np.ndarray) -> Transducer:
    """The transducer of a text's phrases; ``joined`` tells whether the next word belongs to the same piece."""
    two = np.flatnonzero(joined[:-1])
    three = np.flatnonzero(joined[:-2] & joined[1:-1])
    return _determine(words[two], words[two + 1], np.ones(len(two), np.int64), np.searchsorted(two, three), words[three + 2], np.ones(len(three), np.int64))


def unite(parts: list[Transducer]) -> Transducer:
    """One transducer with the summed weights of all."""
    starts = np.cumsum([0] + [len(p.first) for p in parts])
    join = lambda name: np.concatenate([getattr(p, name) for p in parts])
    source = np.concatenate([p.source + start for p, start in zip(parts, starts)])
    return _determine(join("first"), join("second"), join("weight"), source, join("third"), join("arc_weight"))


def _transducers(ranges: int, frequent: np.ndarray):
    """Transducers by prefix range; first and second words fall into ``ranges`` ranges each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, hashes, joined in _shards(batches):
            bit = hashes >> np.uint64(64 - _TABLE_BITS)
            often = (frequent[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
            joined[:-1] &= often[:-1] & often[1:]
            whole = build(hashes, joined)
            place = lambda h: ((h >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            part = place(whole.first) * ranges + place(whole.second)
            whole, part = whole.sorted_by(part)
            cells, begin = np.unique(part, return_index=True)
            for cell, a, b in zip(cells.tolist(), begin, [*begin[1:], len(part)]):
                blob = whole.between(a, b).pack()
                yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), pa.array([cell], pa.int64()), *(pa.array([b], pa.binary()) for b in blob)], ["lang", "cell", *_BLOB])

    return run


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of each prefix range, whose transducers follow each other."""
    names = ["lang", "first", "second", "third", "a", "prefix"]

    def phrases(lang: str, parts: list[Transducer]) -> pa.RecordBatch:
        one = unite(parts)
        two, three = one.weight >= LEAST_COUNT, one.arc_weight >= LEAST_COUNT
        source = one.source[three]
        words = [np.concatenate([x[two], x[source]]).view(np.int64) for x in (one.first, one.second)]
        n = int(two.sum())
        third = pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(one.third[three].view(np.int64))])
        counts = [np.concatenate([one.weight[two], x]) for x in (one.arc_weight[three], one.weight[source])]
        return pa.RecordBatch.from_arrays([pa.array([lang] * (n + len(source)), pa.string()), *map(pa.array, words), third, *map(pa.array, counts)], names)

    key, parts, waiting = None, [], 0
    for batch in batches:
        for i in range(len(batch)):
            lang, cell, *blob = (column[i].as_py() for column in batch.columns)
            if (lang, cell) != key:
                if parts:
                    yield phrases(key[0], parts)
                key, parts, waiting = (lang, cell), [], 0
            parts.append(Transducer.unpack(blob))
            waiting += len(parts[-1].third)
            # Uniting needs several times the memory of what waits, so little may wait.
            if len(parts) > 1 and waiting > max(UNITED_ARCS, len(parts[0].third) // 2):
                parts, waiting = [unite(parts)], 0
    if parts:
        yield phrases(key[0], parts)


def _score(a: str, left: str, right: str) -> F.Column:
    """floor(1000000 a² / (left right)), exact: the products are decimals of 38 digits."""
    exact = [f"cast({c} as decimal(19, 0))" for c in (a, left, right)]
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({exact[0]} * {exact[0]})) div ({exact[1]} * {exact[2]})")


def count_words(documents: DataFrame) -> DataFrame:
    """(lang, word, text, f) of every distinct word of each language."""
    counted = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(_count_words, _WORDS)
    return counted.groupBy("lang", "word").agg(F.min("text").alias("text"), F.sum("f").alias("f"))


def _word_table(known: DataFrame) -> np.ndarray:
    """A bit for every leading part of a word hash that ``known`` has; at most 2**20 rows reach the driver."""
    bit = F.shiftrightunsigned("word", 64 - _TABLE_BITS)
    rows = known.groupBy(F.shiftrightunsigned(bit, 6).alias("slot")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(word, {64 - _TABLE_BITS}) & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << (_TABLE_BITS - 6), np.uint64)
    table[rows["slot"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def frequent_phrases(documents: DataFrame, known: DataFrame, words: int) -> DataFrame:
    """(lang, first, second, third, a, prefix) of all phrases with ``a`` of 10 or more places.

    ``known`` has the frequent words, ``words`` is the number of all words in
    ``documents``. ``third`` is null in phrases of two words, and ``prefix`` is the
    count of the first two.
    """
    ranges = max(1, math.ceil(math.sqrt(words / RANGE_WORDS)))
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = texts.mapInArrow(_transducers(ranges, _word_table(known)), "lang string, cell long, " + ", ".join(f"{name} binary" for name in _BLOB))
    ranges = shards.repartition("lang", "cell").sortWithinPartitions("lang", "cell")
    return ranges.mapInArrow(_frequent, "lang string, first long, second long, third long, a long, prefix long")


def collocations(documents: DataFrame, top: int = REPORTED) -> DataFrame:
    """The ``top`` phrases of each language in ``documents(lang, text)``.

    Returns lang, rank (from 1), phrase, a (its places), l and r (those of its two
    parts), n (all words of the language) and score, floor(1000000 a² / (l r)). Of
    the two ways to cut three words, the lower score counts, then the shorter first
    part. Phrases end at punctuation and line breaks and never span documents. A
    phrase is left out if a longer frequent one covers half of its places.

    Documents without a language form the language ``und``. Null and empty texts have
    no words; repeated rows count each time. Ties are broken by places, then by the
    phrase in byte order. Other columns are ignored.
    """
    words = saved(count_words(documents))
    totals = saved(words.groupBy("lang").agg(F.sum("f").alias("n")))
    known = saved(words.filter(F.col("f") >= LEAST_COUNT))
    phrases = saved(frequent_phrases(documents, known, totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]))
    count = known.count()
    part = lambda name, as_: small(known.select("lang", F.col("word").alias(name), F.col("f").alias(as_)), count)

    pairs, triples = phrases.filter("third is null"), phrases.filter("third is not null")
    around = triples.select("lang", "first", "second", "a").unionByName(triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "a"))
    around = around.groupBy("lang", "first", "second").agg(F.max("a").alias("longest"))
    pairs = pairs.join(around, ["lang", "first", "second"], "left").filter(F.coalesce(100 * F.col("longest") < COVERED_PERCENT * F.col("a"), F.lit(True)))
    pairs = pairs.join(part("first", "l"), ["lang", "first"]).join(part("second", "r"), ["lang", "second"])
    pairs = pairs.select("lang", "first", "second", "third", "a", "l", "r", _score("a", "l", "r").alias("score"))

    rest = phrases.filter("third is null").select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("last_two"))
    triples = triples.join(rest, ["lang", "second", "third"]).join(part("first", "one"), ["lang", "first"]).join(part("third", "last"), ["lang", "third"])
    cuts = [F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r")) for k, left, right in ((1, "one", "last_two"), (2, "prefix", "last"))]
    triples = triples.withColumn("cut", F.least(*cuts)).select("lang", "first", "second", "third", "a", "cut.l", "cut.r", "cut.score")

    # Only phrases that may be reported, ties included, get their text.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    out = saved(pairs.unionByName(triples).withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= top).drop("rank"))
    text = lambda name: small(known.select("lang", F.col("word").alias(name), F.col("text").alias(f"{name}_text")), count)
    for name in ("first", "second", "third"):
        out = out.join(text(name), ["lang", name], "left")
    out = out.withColumn("phrase", F.concat_ws(" ", "first_text", "second_text", "third_text"))
    out = out.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")).filter(F.col("rank") <= top)
    return out.join(small(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of each language in the table ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
