"""Portable seeded key hash for splits and folds.

The hash uses only 64-bit integer arithmetic, so any SQL engine computes the same value and the
assignment of a row never depends on partitioning, row order or other columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus and multiplier of the portable hash (a Lehmer-style step followed by squaring).
HASH_MODULUS = 2147483647
HASH_MULTIPLIER = 1103515245
DEFAULT_SEED = 12345


def portable_hash(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """``u = (a * a) mod M`` with ``a = ((key mod M) * 1103515245 + seed) mod M``, as a long."""
    k = F.col(key) if isinstance(key, str) else key
    m = F.lit(HASH_MODULUS).cast("long")
    a = F.pmod(F.pmod(k.cast("long"), m) * F.lit(HASH_MULTIPLIER).cast("long") + F.lit(seed).cast("long"), m)
    return F.pmod(a * a, m)


def portable_hash_sql(key: str, seed: int = DEFAULT_SEED) -> str:
    """The same hash as a SQL expression, for engines other than Spark."""
    a = f"((({key}) % {HASH_MODULUS}) * {HASH_MULTIPLIER} + {seed}) % {HASH_MODULUS}"
    return f"((({a}) * ({a})) % {HASH_MODULUS})"
