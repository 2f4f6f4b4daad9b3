"""Deterministic random sampling based on hashed row keys.

Each draw depends only on the seed and key, so it is stable across reruns, retries and
repartitioning.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyfit.functions.literals import quoted

_UNIFORM_STEPS = 2**32
# Minimum 32-bit draw for each weight, starting at 1. A weight of 13 is unreachable.
_POISSON_CDF_THRESHOLDS = [
    math.ceil(cdf * _UNIFORM_STEPS)
    for cdf in accumulate(math.exp(-1) / math.factorial(weight) for weight in range(12))
]


def seeded_md5(seed: int, key_col: str) -> Column:
    """Return the hex MD5 of "<seed>:<key>", for use as a reproducible random sort key."""
    return expr(f"md5(concat('{seed:d}:', string({quoted(key_col)})))")


def bernoulli(seed: int, key_col: str, fraction: float) -> Column:
    """Return true for about ``fraction`` of the keys, sampling each key independently."""
    draw = f"pmod(xxhash64({seed:d}, {quoted(key_col)}), {_UNIFORM_STEPS})"
    return expr(f"{draw} < {round(fraction * _UNIFORM_STEPS)}")


def bootstrap_weights(seed: int, key_col: str, num_resamples: int) -> Column:
    """Return an array of the row's occurrence counts in resamples 1 to ``num_resamples``.

    The weights are Poisson(1), which approximates sampling n of n rows with replacement without
    requiring a global row index (Oza and Russell, 2001).
    """
    hash_sql = (
        f"md5(concat('{seed:d}:', string(resample), ':', string({quoted(key_col)})))"
    )
    draws = (
        f"transform(sequence(1, {num_resamples:d}),"
        f" resample -> bigint(conv(left({hash_sql}, 8), 16, 10)))"
    )
    return expr(f"transform({draws}, draw -> {_poisson_weight_sql('draw')})")


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def poisson_counts(means: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample a Poisson count for each integer mean, seeded only by its 64-bit key.

    Poisson variables are additive, so this sums one inverse-CDF sample per set bit of the mean.
    """
    counts = np.zeros(len(means), np.int64)
    for bit in range(int(means.max(initial=0)).bit_length()):
        mean = 2**bit
        rows = np.flatnonzero((means >> bit) & 1)
        # The tail probability beyond this margin is below the resolution of a uniform double.
        margin = 9 * math.isqrt(mean) + 20
        support = np.arange(max(mean - margin, 0), mean + margin)
        cumulative = np.cumsum(np.cumprod(np.r_[1, mean / support[1:]]))
        uniform = (splitmix64_mix(keys[rows] + bit) >> 11) / 2**53
        counts[rows] += support[np.searchsorted(cumulative, uniform * cumulative[-1])]
    return counts


def _poisson_weight_sql(draw: str) -> str:
    branches = " ".join(
        f"WHEN {draw} < {threshold} THEN {w}"
        for w, threshold in enumerate(_POISSON_CDF_THRESHOLDS)
    )
    return f"CASE {branches} ELSE {len(_POISSON_CDF_THRESHOLDS)} END"
