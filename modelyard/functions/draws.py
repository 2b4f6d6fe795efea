"""Deterministic random numbers derived from a seed and a row's key, independent of row order.

``rand()`` depends on partitioning and can change when a task is retried. Hashing the key gives
each row the same value on every run, on any cluster.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

# XXH64 primes needed to hash a four-byte value.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)


def row_seed(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Hash ``seed``, ``namespace`` and ``keys`` into a 64-bit per-row seed."""
    return F.xxhash64(F.lit(f"{namespace}/{seed}"), *keys)


def uniform(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1). Samples in different namespaces are independent."""
    return F.shiftrightunsigned(row_seed(seed, namespace, *keys), 11) / float(2**53)


def uniform_matrix(row_seeds: np.ndarray, int_keys: np.ndarray) -> np.ndarray:
    """Compute ``uniform`` in NumPy for each row seed, with each of ``int_keys`` as the last key."""
    bits = (row_seeds.view(np.uint64)[:, None] + PRIME_5 + 4) ^ int_keys.astype(
        np.uint32
    ) * PRIME_1
    bits = (bits << 23 | bits >> 41) * PRIME_2 + PRIME_3
    bits = (bits ^ bits >> 33) * PRIME_2
    bits = (bits ^ bits >> 29) * PRIME_3
    return ((bits ^ bits >> 32) >> 11).view(np.int64) * 2.0**-53


def standard_normal(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(1 - uniform(seed, f"{namespace}/radius", *keys)))
    return radius * F.cos(2 * math.pi * uniform(seed, f"{namespace}/angle", *keys))
