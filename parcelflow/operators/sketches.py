"""Mergeable approximate aggregates and a reproducible Bernoulli sampler.

All of them aggregate map-side before the shuffle (sketches merge), so a hot
group such as the central hub costs one partial sketch per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
# Small sets stay in the sketch's exact list mode, so small counts are exact.
HLL_LG_K = 14

# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (DataSketches HLL)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")


def approx_quantiles(c: str | Column, qs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Values of ``c`` at the given quantiles, each an actual value of the group."""
    return F.percentile_approx(c, qs, accuracy)


def bernoulli_keep(key: str | Column, fraction: float, seed: int = 17) -> Column:
    """True for about ``fraction`` of rows, decided independently per key.

    The draw is a hash of the key and the seed, so a recomputed task (after an
    executor is lost) keeps exactly the same rows, unlike ``rand()`` whose
    values follow row order within a partition.
    """
    h = F.xxhash64(F.lit(seed), F.coalesce(key if isinstance(key, Column) else F.col(key), F.lit("")))
    unit = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2**63))
    return unit < F.lit(fraction)
