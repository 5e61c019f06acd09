"""Allow or block web pages by url: explicit host-and-path rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small labelled url table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import textbytes as tb
from parcelflow.llm.tables import read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

#: Made-up urls that a web corpus would want (first) and would not want (second).
WANTED = """
http://library.example.edu/catalog/12 https://www.citynews.example.com/en/2024/local https://docs.example.net/guide/install
https://blog.gardening.example.org/en/roses https://wiki.example.org/article/rivers http://museum.example.com/fr/collection
https://recipes.example.net/en/2041 https://m.weather.example.com/en/3312/ http://history.example.org/de/1848.html
https://science.example.edu/papers/881 https://travel.example.com/es/3391 https://forum.woodwork.example.net/en/thread/77
https://www.thereading.example.net/en/9120.html https://blog.nationers.example.com/en/24408/ http://tionaire.example.org/fr/8841
https://school.example.edu/course/physics https://www.healthinfo.example.org/en/1200 https://poetry.example.net/fr/99?page=2
https://northern.example.com/en/41001 http://music.example.net/de/7712.html https://m.interent.example.org/en/5120#top
https://www.farming.example.com/en/soil https://standhere.example.net/es/20481 https://open.example.org/data/2020
https://www.thatch-roofs.example.com/en/31 https://thornhill.example.com/en/7702.html http://thousandlakes.example.net/en/512
https://www.thanet.example.com/en/18820/ https://stratford.example.com/en/6161?page=2 https://m.thistles.example.net/de/4471
""".split()
UNWANTED = """
http://ads.example.com/banner/12 https://track.example.net/click?id=1 https://adserver.example.com/en/track/pixel
https://casino-bonus.example.com/en/win https://m.ads-click.example.net/en/8120 http://cheap-pills.example.com/buy/now
https://www.free-porn.example.com/video/1 https://tracker.example.com/en/torrent/771 https://popup-ads.example.net/fr/33
https://spam-links.example.com/seo/77 https://click-track.example.org/en/100 https://betting-odds.example.net/en/jackpot
http://adult-cams.example.com/live https://www.ads.example.net/de/812 https://tracking-pixel.example.com/es/9
https://replica-watches.example.com/sale https://payday-loans.example.net/apply https://m.track-ads.example.com/en/4410
http://sexchat.example.net/en/12 https://warez-crack.example.com/download/keygen https://poker-casino.example.org/en/spin
https://adsense-farm.example.com/en/3312/ https://www.viagra-shop.example.com/order https://banner-track.example.net/en/77
""".split()

BUCKETS = 1 << 14
NGRAMS = (3, 4, 5)
#: Most labelled rows that training takes.
LABELLED_ROWS = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts after the first ``://``: host with A-Z lower-cased, and path without query and fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits: its host or a subdomain, and a path that starts with the rule's."""
    rule = verdict = None
    for decision, text in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    nothing = F.lit(None).cast("string")
    return (nothing, nothing) if rule is None else (rule, verdict)


def _ngrams(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every character n-gram of the urls, hosts and paths apart."""
    rows, buckets = [], []
    for salt, column in enumerate((hosts, paths)):
        texts = tb.texts_of(column)
        row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
        start, end = np.arange(len(texts.data)), texts.offsets[1:][row]
        for n in NGRAMS:
            whole = start + n <= end
            rows.append(row[whole])
            hashes = tb.hash_spans(texts.data, start[whole], start[whole] + n)
            buckets.append((tb.mix(hashes + np.uint64(salt)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


def _logit(weights: np.ndarray, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
    rows, buckets = _ngrams(hosts, paths)
    n = np.maximum(1, np.bincount(rows, minlength=len(hosts)))
    return weights[-1] + np.bincount(rows, weights[buckets], len(hosts)) / np.sqrt(n)


def fit(labelled: DataFrame, steps: int = 400, decay: float = 1e-3) -> np.ndarray:
    """Weights from ``labelled(url, wanted)``; at most LABELLED_ROWS of its rows are taken.

    Rows with a null url or label are left out. Without rows all weights are 0.
    """
    host, path = host_and_path(F.col("url"))
    table = labelled.dropna(subset=["url", "wanted"]).limit(LABELLED_ROWS).select(host.alias("h"), path.alias("p"), F.col("wanted").cast("double").alias("y")).toArrow()
    weights = np.zeros(BUCKETS + 1)
    if not table.num_rows:
        return weights
    hosts, paths, y = (table.column(i).combine_chunks() for i in range(3))
    y = y.to_numpy(zero_copy_only=False)
    rows, buckets = _ngrams(hosts, paths)
    scale = 1 / np.sqrt(np.maximum(1, np.bincount(rows, minlength=len(y))))
    for _ in range(steps):
        z = weights[-1] + np.bincount(rows, weights[buckets], len(y)) * scale
        error = 1 / (1 + np.exp(-z)) - y
        weights[:-1] -= 5.0 * (np.bincount(buckets, (error * scale)[rows], BUCKETS) / len(y) + decay * weights[:-1])
        weights[-1] -= error.mean()
    return weights


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every page.

    ``score`` is the model's probability that the page is wanted; from 0.5 on it
    is allowed where no rule fits. A url that is null or has no ``://`` has an
    empty host and path and is judged by the model's bias.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = _logit(weights, batch.column("host"), batch.column("path"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-z)))], [*batch.schema.names, "score"])

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = parts.mapInArrow(score, f"{_ddl(parts)}, score double")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("score") >= 0.5, "allow").otherwise("block")).alias("verdict"), "score")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def example_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table that ships with the library."""
    return spark.createDataFrame([(u, 1) for u in WANTED] + [(u, 0) for u in UNWANTED], "url string, wanted int")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every url of the table ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"), fit(example_urls(spark)))
