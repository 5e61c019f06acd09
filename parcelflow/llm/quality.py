"""Text quality learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning: the risk of calling good text bad is measured on
the trusted texts, and taken off the risk on unlabelled text, which holds good
text too, in the share of the class prior. What is left estimates the risk on bad
text. It cannot be negative, so where it falls below zero the fit steps back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import textbytes as tb
from parcelflow.llm.tables import read_table

#: About how many trusted and unlabelled texts a fit takes, chosen by a hash of id and text.
TRUSTED_TEXTS, UNLABELLED_TEXTS = 20_000, 40_000
ACCEPTED = 0.3

_SYMBOLS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]


def features(texts: tb.Texts) -> np.ndarray:
    """One row for each text: shares of symbols and kinds of bytes, lengths, and how much is repeated."""
    n = len(texts)
    size = np.diff(texts.offsets)
    doc = np.repeat(np.arange(n), size)
    kinds = np.bincount(doc * 256 + texts.data, minlength=256 * n).reshape(n, 256) / np.maximum(1, size)[:, None]
    lower = texts.lower()
    words = tb.split_words(lower)
    hashes = tb.hash_spans(lower.data, words.start, words.end)
    fives, first = tb.hash_windows(hashes, words.first, 5)
    newline = np.zeros(256, bool)
    newline[0x0A] = True
    lines = tb.split_words(lower, newline)
    line_hashes = tb.hash_spans(lower.data, lines.start, lines.end)
    share = lambda h, at: np.array([len(np.unique(h[a:b])) / max(1, b - a) for a, b in zip(at[:-1], at[1:])]) if n else np.zeros(0)
    count = words.counts
    length = tb.reduce_runs(np.add, (words.end - words.start).astype(float), words.first) / np.maximum(1, count)
    columns = [
        np.sqrt(kinds[:, _SYMBOLS]), np.sqrt(kinds[:, _SYMBOLS].sum(1)), kinds[:, 0x41:0x5B].sum(1), np.sqrt(kinds[:, 0x30:0x3A].sum(1)), kinds[:, 0x80:].sum(1),
        np.sqrt(kinds[:, 0x0A]), np.log1p(count) / 10, np.minimum(length, 30) / 10, 1 - share(fives, first), 1 - share(line_hashes, lines.first), size == 0,
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_forward((x - self.mean) / self.scale, self.hidden, self.output)[1]))


def _ones(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x), x.dtype)])


def _forward(x: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = np.maximum(_ones(x) @ hidden, 0)
    return h, np.clip(_ones(h) @ output, -30, 30)


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 24, epochs: int = 60, batch: int = 1024, rate: float = 3e-3, decay: float = 1e-4) -> Model:
    """A small network that minimises the non-negative risk with logistic loss; ``prior`` is the share of good text."""
    both = np.concatenate([trusted, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = (trusted - mean) / scale, (unlabelled - mean) / scale
    rng = np.random.default_rng(7)
    weights = [rng.normal(0, np.sqrt(2 / p.shape[1]), (p.shape[1] + 1, units)), rng.normal(0, np.sqrt(1 / units), units + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step, sigmoid = 0, lambda z: 1 / (1 + np.exp(-z))
    for _ in range(epochs):
        for _ in range(max(1, -(-len(u) // batch))):
            a, b = p[rng.integers(0, len(p), batch)], u[rng.integers(0, len(u), batch)]
            x = np.concatenate([a, b])
            h, z = _forward(x, *weights)
            zp, zu = z[:batch], z[batch:]
            negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
            bad = np.concatenate([-prior * sigmoid(zp), sigmoid(zu)]) / batch
            good = np.concatenate([-prior * sigmoid(-zp), np.zeros(batch)]) / batch
            slope = good + bad if negative >= 0 else -bad
            back = (slope[:, None] * weights[1][:-1]) * (h > 0)
            gradients = [_ones(x).T @ back + decay * weights[0], _ones(h).T @ slope + decay * weights[1]]
            step += 1
            for w, g, m in zip(weights, gradients, moments):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, *weights)


def sample_bound(size: int, rows: int) -> int:
    """The largest 64-bit hash to choose, so that about ``size`` of ``rows`` are chosen."""
    return min(2**63 - 1, (size << 64) // max(1, rows) - 2**63)


def _sample(rows: DataFrame, size: int) -> np.ndarray:
    """Features of about ``size`` rows, chosen by a hash of id and text; equal rows count once."""
    below = sample_bound(size, rows.count())
    some = rows.select(F.xxhash64("doc_id", "text").alias("key"), "text").filter(F.col("key") <= below)

    def run(part: pa.RecordBatch, texts: tb.Texts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part.column(0), pa.array([row.tobytes() for row in features(texts)], pa.binary())], ["key", "x"])

    chosen = some.mapInArrow(tb.table_map(run), "key long, x binary").dropDuplicates(["key"]).collect()
    found = [np.frombuffer(r["x"], np.float32) for r in sorted(chosen, key=lambda r: r["key"])]
    return np.stack(found) if found else np.zeros((0, features(tb.texts_of(pa.array([""]))).shape[1]), np.float32)


def learn(documents: DataFrame, labels: DataFrame) -> Model | None:
    """A model from ``labels(doc_id, quality)`` and all ``documents``; None without trusted texts.

    The class prior is the share of good texts among the labelled ones, kept
    from 0.05 to 0.95. A document is trusted if all its labels say 1.
    """
    marks = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = documents.select("doc_id", "text").join(marks, "doc_id")
    good, total = known.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    if not good:
        return None
    ids = marks.filter("quality = 1").select("doc_id")
    trusted = _sample(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi"), TRUSTED_TEXTS)
    return fit(trusted, _sample(documents.select("doc_id", "text"), UNLABELLED_TEXTS), float(np.clip(good / total, 0.05, 0.95)))


def score_quality(documents: DataFrame, model: Model | None) -> DataFrame:
    """``documents`` with ``quality_score``, the probability that the text is good; 0.5 without a model. Null counts as empty."""
    def run(part: pa.RecordBatch, texts: tb.Texts) -> pa.RecordBatch:
        scores = model.score(features(texts)) if model else np.full(len(texts), 0.5)
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(scores.astype(float))], [*part.schema.names, "quality_score"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in documents.dtypes)
    return documents.mapInArrow(tb.table_map(run), f"{schema}, quality_score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``; a fifth of the documents, by checksum of the id, is never learned from."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(documents.filter(~held_out), labels.filter(~held_out))
    scored = score_quality(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"))
