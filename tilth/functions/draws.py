"""Deterministic pseudo-random numbers hashed from row values, so task retries produce the same results."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def hash_uniform(*columns: Column | str, seed: int = SEED) -> Column:
    """Hash ``columns`` to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def splitmix64(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash keys and salts to well-mixed unsigned 64-bit integers using the SplitMix64 finaliser."""
    hashes = (
        keys.astype(np.uint64) + (salts.astype(np.uint64) + SEED) * 0x9E3779B97F4A7C15
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes
