"""Weight documents so that a corpus has the wanted share of every domain.

A classifier learned from a labelled table gives each document soft memberships:
the probability of every domain. Nonnegative rates, how often to use a document,
are then fitted by projected-gradient least squares, so that each domain's
expected tokens match its target. Documents whose memberships are equal to two
decimals form a cell and share a rate. Their exact memberships are summed up
first, and the gradient steps run over those sums.

Domains are those that have a wanted share. All others count as one, ``other``,
so their number doesn't matter.

Everything here is DataFrame expressions. Tokens are words between white space.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.tables import read_table, saved, small

#: Hashed word features.
BUCKETS = 4096
#: Stands for every domain without a wanted share.
OTHER = "other"
#: A text counts as this many words of evidence at most, which keeps memberships soft.
EVIDENCE = 20
#: Wanted token shares by language.
WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}
#: Most gradient steps, and how far a domain may be off, as a share of its own target.
STEPS, TOLERANCE = 200, 0.01


def _words(text: Column) -> Column:
    return F.explode(F.split(F.lower(text), r"\s+"))


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def word_weights(labelled: DataFrame, wanted: Iterable[str]) -> tuple[list[str], DataFrame, list[float]]:
    """Domains, log P(word bucket | domain) as ``(bucket, weights)``, and log P(domain) from ``labelled(text, domain)``."""
    named = F.when(F.col("domain").isin(*wanted), F.col("domain")).otherwise(OTHER)
    rows = labelled.dropna(subset=["text", "domain"]).withColumn("domain", named)
    counts = saved(rows.select("domain", _words(F.col("text")).alias("word")).filter("word <> ''").groupBy("domain", _bucket(F.col("word")).alias("bucket")).agg(F.count("*").alias("n")))
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("n").alias("n")).collect()}
    domains = sorted(totals)
    of = lambda d: F.log((F.sum(F.when(F.col("domain") == d, F.col("n")).otherwise(0)) + 0.5) / F.lit(totals[d] + 0.5 * BUCKETS))
    every = labelled.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    weights = every.join(counts, "bucket", "left").groupBy("bucket").agg(F.array(*map(of, domains)).alias("weights")) if domains else every.select("bucket", F.array().cast("array<double>").alias("weights"))
    n = sum(totals.values())
    return domains, weights, [totals[d] / n for d in domains]


def memberships(documents: DataFrame, labelled: DataFrame, wanted: Iterable[str]) -> tuple[list[str], DataFrame]:
    """Domains, and (doc_id, tokens, membership, cell) of every document, one row for each.

    ``membership`` has a probability for each domain, ``cell`` the same to two
    decimals. A text without words has the domains' overall shares.
    """
    domains, weights, shares = word_weights(labelled, wanted)
    rows = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = rows.select("doc_id", "row", F.explode_outer(F.split(F.lower("text"), r"\s+")).alias("word"))
    rows = rows.select("doc_id", "row", F.when(F.length("word") > 0, _bucket(F.col("word"))).alias("bucket"))
    sums = [F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(domains))]
    scored = rows.join(F.broadcast(weights), "bucket", "left").groupBy("row", "doc_id").agg(F.count("bucket").alias("tokens"), *sums)
    evidence = F.least(F.col("tokens"), F.lit(EVIDENCE)) / F.greatest(F.col("tokens"), F.lit(1))
    logits = [F.log(F.lit(share)) + F.coalesce(F.col(f"s{i}") * evidence, F.lit(0.0)) for i, share in enumerate(shares)]
    scored = scored.withColumn("logits", F.array(*logits) if logits else F.array().cast("array<double>"))
    top = F.array_max("logits")
    scored = scored.withColumn("odds", F.transform("logits", lambda x: F.exp(x - top)))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    scored = scored.select("doc_id", "tokens", F.transform("odds", lambda x: x / total).alias("membership"))
    return domains, scored.withColumn("cell", F.transform("membership", lambda x: F.round(x, 2)))


def fit_rates(documents: DataFrame, domains: list[str], weights: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """(cell, rate) for ``documents(tokens, membership, cell)``.

    The targets are ``weights`` of the present tokens. With a ``least`` rate above
    zero the total grows until every target can be met without going below it.
    Domains without a weight have the target 0. Steps end when every domain is
    within a hundredth of its target (of the total, for a target of 0), or when
    they no longer help because the targets can't be met.
    """
    held = lambda i: F.sum(F.col("tokens") * F.col("membership")[i]).cast("double")
    cells = saved(documents.groupBy("cell").agg(F.array(*map(held, range(len(domains)))).cast("array<double>").alias("held")))
    sums = lambda rate: [F.sum(F.col("held")[i] * rate) for i in range(len(domains))]
    if not domains or not (first := cells.agg(*sums(F.lit(1.0))).first()) or not sum(x or 0 for x in first):
        return cells.select("cell", F.lit(1.0).alias("rate"))
    wanted = [max(0.0, weights.get(d, 0.0)) for d in domains]
    share = sum(wanted) or 1.0
    total = sum(first)
    if least > 0:
        total = max([total, *(least * x * share / w for x, w in zip(first, wanted) if w)])
    targets = [total * w / share for w in wanted]
    state, before = cells.withColumn("rate", F.lit(max(1.0, least))), None
    size = F.aggregate("held", F.lit(0.0), lambda a, x: a + x)
    for step in range(1, STEPS + 1):
        now = state.agg(*sums(F.col("rate"))).first()
        off = [(a - b) / max(x, 1e-9 * total) for a, b, x in zip(now, targets, first)]
        error = max(abs(a - b) / (b or total) for a, b in zip(now, targets))
        if error <= TOLERANCE or before is not None and abs(before - error) < 1e-4 * error:
            break
        before = error
        move = sum((F.col("held")[i] * F.lit(x) for i, x in enumerate(off)), F.lit(0.0)) / size
        state = state.withColumn("rate", F.when(size > 0, F.greatest(F.lit(float(least)), F.col("rate") - move)).otherwise(F.col("rate")))
        if step % 5 == 0:
            state = saved(state)
    return state.select("cell", "rate")


def mix(documents: DataFrame, labelled: DataFrame, weights: Mapping[str, float] = WEIGHTS, least: float = 0.0) -> DataFrame:
    """(doc_id, tokens, membership, rate, copies) of every document, memberships by domain.

    ``copies`` is the rate rounded up or down by a hash of the doc_id, so that
    copies add up to the rates. Null texts have no tokens; a null doc_id is
    treated like any other.
    """
    domains, found = memberships(documents, labelled, weights)
    found = saved(found)
    rates = saved(fit_rates(found, domains, weights, least))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    names = F.array(*map(F.lit, domains)) if domains else F.array().cast("array<string>")
    joined = found.join(small(rates, rates.count() * max(1, len(domains))), "cell")
    return joined.select("doc_id", "tokens", F.map_from_arrays(names, "membership").alias("membership"), "rate", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"))


def apply_mix(documents: DataFrame, labelled: DataFrame, weights: Mapping[str, float] = WEIGHTS) -> DataFrame:
    """``documents`` with rows repeated so that domains reach their weights; every document stays at least once."""
    copies = mix(documents, labelled, weights, least=1.0).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    joined = documents.join(copies, documents["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"])
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for the table ``documents``, with languages as domains."""
    documents = read_table(spark, folder, "documents")
    return mix(documents, documents.select("text", F.col("lang").alias("domain")))
