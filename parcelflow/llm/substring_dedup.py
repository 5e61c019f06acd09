"""Find passages that repeat across documents, small changes included, and cut them out.

1. Seeds: hashes of six words around a free one, thinned by winnowing. A passage
   with every fifth word changed still keeps most of its chances to share one.
2. Every seed is matched with the first document that has it, so a passage in a
   thousand documents gives a thousand matches and not a million.
3. That document may hold only a part of the passage. So all runs of 50 words
   whose seeds occur elsewhere are also matched as a whole, with the first
   document that has all 50.
4. Chains: matches of two documents that follow one another in both are joined,
   less a cost for gaps; a Fenwick tree finds the best predecessor.
5. Chains are aligned on the words themselves. Passages are the stretches with
   enough equal words; text of its own between two of them belongs to neither.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm import textbytes as tb
from parcelflow.llm.tables import original_ids, read_table, saved, small, with_own_ids

#: A seed is three words, any one, and three more.
SEED_PART, SEED_WORDS, WINNOW = 3, 7, 3
#: Shortest passage, least share of equal words in it.
PASSAGE_WORDS, IDENTITY = 50, 0.8
#: More changed words in a row than these are text of its own, which ends a passage.
CHANGED_WORDS = 5
GAP_COST, CHANGED = 0.2, -3
#: Words around a chain that its alignment may reach; ranges are rounded to it, so that chains share them.
MARGIN = 64


def _extreme(values: np.ndarray, size: int, ufunc: np.ufunc) -> np.ndarray:
    """ufunc over every ``size`` consecutive values, by doubling."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = ufunc(values[:-step], values[step:])
        reach += step
    return values


def winnow(hashes: np.ndarray, size: int = WINNOW) -> np.ndarray:
    """Positions that hold the least hash of some ``size`` consecutive ones."""
    if len(hashes) < size:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.zeros(0, np.int64)
    least = _extreme(hashes, size, np.minimum)
    around = np.concatenate([np.zeros(size - 1, hashes.dtype), least, np.zeros(size - 1, hashes.dtype)])
    return np.flatnonzero(_extreme(around, size, np.maximum) == hashes)


def _word_hashes(texts: tb.Texts) -> tuple[np.ndarray, tb.Words]:
    lower = texts.lower()
    words = tb.split_words(lower)
    return tb.hash_spans(lower.data, words.start, words.end), words


def _once(keys: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Indices of the first and last of equal keys in each passage's length of a document.

    Text that goes round in circles has a key again and again; these two span all between them.
    """
    block = at // PASSAGE_WORDS
    order = np.lexsort((at, block, keys, doc))
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = np.any([x[order][1:] != x[order][:-1] for x in (doc, keys, block)], axis=0)
    return order[new[:-1] | new[1:]]


def _selected(hashes: np.ndarray, words: tb.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(seed, document, first word in it) of the selected seeds."""
    parts, first = tb.hash_windows(hashes, words.first, SEED_PART)
    seeds = np.full(len(parts), np.iinfo(np.uint64).max, np.uint64)
    ahead = SEED_WORDS - SEED_PART
    seeds[:-ahead] = tb.mix(parts[:-ahead] * np.uint64(3) + parts[ahead:])
    at = winnow(seeds)
    doc = np.searchsorted(first, at, "right") - 1
    whole = at - first[doc] + SEED_WORDS <= words.counts[doc]
    at, doc = at[whole], doc[whole]
    return seeds[at], doc, at - first[doc]


def _table(keys: np.ndarray, doc: np.ndarray, at: np.ndarray, part: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), part.column(0).take(pa.array(doc)), pa.array(at.astype(np.int32))], ["seed", "doc_id", "at"])


def _seeds(part: pa.RecordBatch, texts: tb.Texts) -> pa.RecordBatch:
    seeds, doc, at = _selected(*_word_hashes(texts))
    kept = _once(seeds, doc, at)
    return _table(seeds[kept], doc[kept], at[kept], part)


def _whole_passages(part: pa.RecordBatch, texts: tb.Texts) -> pa.RecordBatch:
    """Hashes of all runs of 50 words that another document may have: those whose seeds are all ``shared``."""
    hashes, words = _word_hashes(texts)
    seeds, doc, at = _selected(hashes, words)
    shared = part.column("shared")
    owner = np.repeat(np.arange(len(part)), shared.value_lengths().to_numpy())
    place = words.first[doc] + at
    known = np.isin(place, words.first[owner] + shared.flatten().to_numpy())
    alone = np.zeros(len(hashes) + 1, np.int64)
    alone[place[~np.isin(seeds, seeds[known])] + 1] = 1
    alone = np.cumsum(alone)
    runs, first = tb.hash_windows(hashes, words.first, PASSAGE_WORDS)
    doc = np.repeat(np.arange(len(part)), np.diff(first))
    at = np.arange(len(runs)) - first[doc]
    long = words.counts[doc] >= PASSAGE_WORDS
    runs, doc, at = runs[long], doc[long], at[long]
    # Words beyond a run decide whether the seeds at its very ends are selected; those say nothing.
    begin = words.first[doc] + at + WINNOW - 1
    some = alone[begin] == alone[begin + PASSAGE_WORDS - SEED_WORDS + 1 - 2 * (WINNOW - 1)]
    runs, doc, at = runs[some], doc[some], at[some]
    kept = _once(runs, doc, at)
    return _table(runs[kept], doc[kept], at[kept], part)


def best_chains(starts: np.ndarray, others: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
    """Chains of segments that rise in both texts; segments are sorted by ``starts``.

    A chain scores its segments' lengths less GAP_COST for each word skipped.
    Each segment goes to the best chain through it.
    """
    n = len(starts)
    if n == 1:
        return [[0]]
    ends, other_ends = starts + lengths, others + lengths
    slots = np.searchsorted(np.unique(other_ends), other_ends) + 1
    reach = np.searchsorted(np.unique(other_ends), others, "right")
    tree, size = [(-np.inf, -1)] * (slots.max() + 1), int(slots.max())
    score, before = [0.0] * n, [-1] * n
    waiting = sorted(range(n), key=lambda i: ends[i])
    done = 0
    for j in range(n):
        while done < n and ends[waiting[done]] <= starts[j]:
            i = waiting[done]
            value, k = (score[i] + GAP_COST * float(ends[i] + other_ends[i]), i), int(slots[i])
            while k <= size:
                tree[k] = max(tree[k], value)
                k += k & -k
            done += 1
        best, k = (-np.inf, -1), int(reach[j])
        while k > 0:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * float(starts[j] + others[j])
        score[j] = float(lengths[j]) + max(0.0, gain)
        before[j] = best[1] if gain > 0 else -1
    chains, used = [], set()
    for j in sorted(range(n), key=lambda i: -score[i]):
        chain = []
        while j >= 0 and j not in used:
            used.add(j)
            chain.append(j)
            j = before[j]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of two documents as chains of segments, with the word ranges that alignment needs."""
    for batch in batches:
        doc, ref, matches = (batch.column(c) for c in ("doc_id", "ref", "matches"))
        pair = np.repeat(np.arange(len(batch)), matches.value_lengths().to_numpy())
        flat = matches.flatten()
        at, other, length = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1, 2))
        order = np.lexsort((at, at - other, pair))
        pair, at, other, end = pair[order], at[order], other[order], (at + length)[order]
        line = np.ones(len(at), bool)
        line[1:] = (pair[1:] != pair[:-1]) | (at[1:] - other[1:] != at[:-1] - other[:-1])
        base = np.cumsum(line) << 32
        reach = np.maximum.accumulate(base + end) - base
        new = line.copy()
        new[1:] |= at[1:] - reach[:-1] > MARGIN // 2
        head = np.flatnonzero(new)
        tail = np.concatenate([head[1:], [len(at)]])[: len(head)] - 1
        lengths = reach[tail] - at[head]
        order = np.lexsort((other[head], at[head], pair[head]))
        head, lengths = head[order], lengths[order]
        starts, others = at[head], other[head]
        bounds = np.searchsorted(pair[head], np.arange(len(batch) + 1))
        rows = []
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            for chain in best_chains(starts[a:b], others[a:b], lengths[a:b]):
                first, last = a + chain[0], a + chain[-1]
                low = lambda x: max(0, int(x) - MARGIN) // MARGIN * MARGIN
                high = lambda x: -(-(int(x) + MARGIN) // MARGIN) * MARGIN
                rows.append((i, low(starts[first]), high(starts[last] + lengths[last]), low(others[first]), high(others[last] + lengths[last]), [int(x) for c in chain for x in (starts[a + c], others[a + c], lengths[a + c])]))
        take = pa.array([r[0] for r in rows], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [doc.take(take), ref.take(take), *(pa.array([r[k] for r in rows], pa.int32()) for k in range(1, 5)), pa.array([r[5] for r in rows], pa.list_(pa.int32()))],
            ["doc_id", "ref", "low", "high", "ref_low", "ref_high", "segments"])


def _slices(part: pa.RecordBatch, texts: tb.Texts) -> pa.RecordBatch:
    """The words of each wanted range as two-byte hashes."""
    hashes, words = _word_hashes(texts)
    short, rows = hashes.astype(np.uint16), []
    for i, ranges in enumerate(part.column("ranges").to_pylist()):
        own = short[words.first[i] : words.first[i + 1]]
        rows += [(i, r["low"], r["high"], own[r["low"] : r["high"]].tobytes()) for r in ranges]
    take = pa.array([r[0] for r in rows], pa.int64())
    return pa.RecordBatch.from_arrays([part.column(0).take(take), *(pa.array([r[k] for r in rows], pa.int32()) for k in (1, 2)), pa.array([r[3] for r in rows], pa.binary())], ["doc_id", "low", "high", "words"])


def align(words: np.ndarray, others: np.ndarray, segments: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both texts side by side along a chain: (place, place in the other, equal) of every column.

    Between two segments the texts are read on from the one and back from the
    other, with all inserted words where that leaves most words equal.
    """
    start, other, _ = segments[0]
    back = min(start, other)
    at, there, own, ref = start - back, other - back, [], []

    def on(n: int, m: int) -> None:
        """Go on by n words here and m there; either both are equal or one is 0."""
        nonlocal at, there
        own.append(np.arange(at, at + n) if n else np.full(m, at))
        ref.append(np.arange(there, there + m) if m else np.full(n, there))
        inserted.append(np.full(max(n, m), n != m))
        at, there = at + n, there + m

    inserted: list[np.ndarray] = []
    for (start, other, length), (next_start, next_other, _) in zip(segments, segments[1:]):
        on(start + length - at, start + length - at)
        n, m = next_start - at, next_other - there
        both = min(n, m)
        before = words[at : at + both] == others[there : there + both]
        after = words[next_start - both : next_start] == others[next_other - both : next_other]
        turn = int(np.argmax(np.concatenate([[0], np.cumsum(before.astype(int) - after)])))
        on(turn, turn)
        if n != m:
            on(n - both, m - both)
        on(both - turn, both - turn)
    rest = min(len(words) - at, len(others) - there)
    on(rest, rest)
    places, theirs, gap = np.concatenate(own), np.concatenate(ref), np.concatenate(inserted)
    equal = ~gap
    equal[equal] = words[places[equal]] == others[theirs[equal]]
    return places, theirs, equal


def _best_stretch(equal: np.ndarray) -> tuple[int, int] | None:
    """The stretch with the best score, or else the longest one, that has enough equal words; it begins and ends with one."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, CHANGED))])
    end = int(np.argmax(score - np.minimum.accumulate(score)))
    start = end - int(np.argmin(score[: end + 1][::-1]))
    if end - start >= PASSAGE_WORDS and equal[start:end].mean() >= IDENTITY:
        return start, end
    # Whole numbers, so that sums are exact.
    share = round(IDENTITY * 100)
    score = np.concatenate([[0], np.cumsum(np.where(equal, 100 - share, -share))])
    ends = np.where(np.concatenate([[False], equal]), score, np.iinfo(np.int64).min)
    best = np.maximum.accumulate(ends[::-1])[::-1]
    starts = np.flatnonzero(equal)
    last = len(best) - 1 - np.searchsorted(best[::-1], score[starts], "left")
    widest = int(np.argmax(last - starts))
    start, end = int(starts[widest]), int(last[widest])
    return (start, end) if end - start >= PASSAGE_WORDS else None


def passages(equal: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of aligned words that are passages, split where more than CHANGED_WORDS in a row differ."""
    hits = np.flatnonzero(equal)
    if len(hits) < IDENTITY * PASSAGE_WORDS:
        return []
    breaks = np.flatnonzero(np.diff(hits) > CHANGED_WORDS + 1)
    open_ = list(zip(hits[np.concatenate([[0], breaks + 1])].tolist(), (hits[np.concatenate([breaks, [len(hits) - 1]])] + 1).tolist()))
    found = []
    while open_:
        a, b = open_.pop()
        stretch = _best_stretch(equal[a:b]) if b - a >= PASSAGE_WORDS else None
        if stretch:
            start, end = a + stretch[0], a + stretch[1]
            found.append((start, end))
            open_ += [(a, start), (end, b)]
    return sorted(found)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            chain = (np.array(r["segments"]).reshape(-1, 3) - [r["low"], r["ref_low"], 0]).tolist()
            own, ref, equal = align(np.frombuffer(r["words"], np.uint16), np.frombuffer(r["ref_words"], np.uint16), chain)
            for a, b in passages(equal):
                n = int(own[b - 1] - own[a]) + 1
                rows.append((r["doc_id"], int(own[a]) + r["low"], n, r["ref"], int(ref[a]) + r["ref_low"], float(equal[a:b].mean())))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["doc_id", "first_word", "n_words", "source_doc_id", "source_word", "identity"])


def find_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, first_word, n_words, source_doc_id, source_word, identity) of every repeated passage.

    A passage of at least 50 words is reported for each document but the first
    that has it, the source; passages of one document may overlap. At least 80% of
    its words are equal, and no more than five in a row differ. Words are what
    white space separates, compared without the case of A-Z. Repeats within one
    document and null texts give nothing. Rows that share an id, or have none, are
    documents of their own unless their texts are equal too; they come after all others.
    """
    own, replaced = with_own_ids(documents.select("doc_id", "text"))
    return original_ids(original_ids(_find(own), "doc_id", replaced), "source_doc_id", replaced)


def _find(documents: DataFrame) -> DataFrame:
    """The repeats among documents whose ids tell them apart."""
    seeds = documents.mapInArrow(tb.table_map(_seeds), "seed long, doc_id long, at int")
    each = Window.partitionBy("seed")
    first = F.min(F.struct("doc_id", "at")).over(each)
    shared = seeds.withColumn("first", first).withColumn("last", F.max("doc_id").over(each)).filter("last <> first.doc_id")
    shared = saved(shared.select("doc_id", "at", F.col("first.doc_id").alias("ref"), F.col("first.at").alias("other"), F.lit(SEED_WORDS).alias("n")))
    places = saved(shared.groupBy("doc_id").agg(F.collect_set("at").alias("shared")))
    runs = documents.join(small(places, shared.count() // 4), "doc_id").mapInArrow(tb.table_map(_whole_passages), "seed long, doc_id long, at int")
    runs = runs.withColumn("first", first).select("doc_id", "at", F.col("first.doc_id").alias("ref"), F.col("first.at").alias("other"), F.lit(PASSAGE_WORDS).alias("n"))
    matched = shared.unionByName(runs).filter("doc_id <> ref").groupBy("doc_id", "ref")
    matched = matched.agg(F.collect_set(F.struct("at", "other", "n")).alias("matches"))
    chains = saved(matched.mapInArrow(_chains, "doc_id long, ref long, low int, high int, ref_low int, ref_high int, segments array<int>"))
    own = chains.select("doc_id", "low", "high")
    wanted = own.unionByName(chains.select(F.col("ref").alias("doc_id"), F.col("ref_low").alias("low"), F.col("ref_high").alias("high"))).distinct()
    wanted = saved(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges")))
    slices = documents.join(small(wanted), "doc_id").mapInArrow(tb.table_map(_slices), "doc_id long, low int, high int, words binary")
    slices = saved(slices.dropDuplicates(["doc_id", "low", "high"]))
    sources = slices.toDF("ref", "ref_low", "ref_high", "ref_words")
    both = chains.join(slices, ["doc_id", "low", "high"]).join(sources, ["ref", "ref_low", "ref_high"])
    return both.mapInArrow(_passages, "doc_id long, first_word long, n_words long, source_doc_id long, source_word long, identity double").distinct()


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without their repeated passages; the first document keeps each passage.

    A document that consists of repeats alone is dropped. ``n_chars``, if there, is brought up to date.
    Rows with missing or repeated ids are told apart as in :func:`find_repeats`.
    """
    documents, replaced = with_own_ids(documents)
    spans = _find(documents.select("doc_id", "text")).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_repeats"))
    spans = saved(spans)

    def cut(part: pa.RecordBatch, texts: tb.Texts) -> pa.RecordBatch:
        out, words = part.column("text").to_pylist(), tb.split_words(texts)
        for i, ranges in enumerate(part.column("_repeats").to_pylist()):
            if ranges:
                start, end = words.start[words.first[i] : words.first[i + 1]], int(texts.offsets[i + 1])
                at, kept = int(texts.offsets[i]), []
                for r in ranges:
                    a, b = r["first_word"], r["first_word"] + r["n_words"]
                    kept.append(texts.data[at : max(at, int(start[a]))].tobytes())
                    at = max(at, int(start[b]) if b < len(start) else end)
                text = b"".join([*kept, texts.data[at:end].tobytes()]).decode()
                out[i] = text if text.strip() else None
        text = pa.array(out, pa.string())
        gone = pa.array([bool(r) and t is None for r, t in zip(part.column("_repeats").to_pylist(), out)])
        columns = [text if name == "text" else part.column(name) for name in part.schema.names if name != "_repeats"]
        return pa.RecordBatch.from_arrays([*columns, gone], [n for n in part.schema.names if n != "_repeats"] + ["_gone"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in documents.dtypes)
    rest = documents.join(small(spans), "doc_id", "left").select(*documents.columns, "_repeats").mapInArrow(tb.table_map(cut), f"{schema}, _gone boolean")
    rest = original_ids(rest.filter("not _gone").drop("_gone"), "doc_id", replaced)
    return rest.withColumn("n_chars", F.length("text").cast(dict(documents.dtypes)["n_chars"])) if "n_chars" in documents.columns else rest


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the table ``documents``."""
    return find_repeats(read_table(spark, folder, "documents"))
