"""Repeatable train/hold-out splits and stratified folds from a portable key hash.

``randomSplit`` changes with partitioning even when seeded; these splits depend only on the key,
the seed and the row count. Both avoid windows over the whole table:

* The hold-out set is the ``ceil(n * fraction)`` rows with the smallest ``(u, key)``. Counting passes
  narrow the range of hashes that holds the last of them.
* Folds enumerate each label's rows through hash buckets: a row's place is the count of its label
  in earlier buckets plus its rank inside its own bucket, so every window holds one bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.hashing import DEFAULT_SEED, HASH_MODULUS, portable_hash

NARROWING_BITS = 12
SORTED_ROWS = 10_000
# Rows per hash bucket when enumerating a label's rows for fold assignment.
ROWS_PER_BUCKET = 1_000_000


def kth_smallest(rows: DataFrame, k: int) -> tuple[int, object]:
    """The k-th smallest (_u, _k) of a table, with _u from 0 to below the hash modulus; k is 1 at least.

    Each pass counts the rows in at most 2**NARROWING_BITS equal ranges of _u and goes on inside the one that
    holds the k-th. The last pass sorts the keys of a single range of at most SORTED_ROWS rows, or of one value of _u.
    """
    low, bits = 0, HASH_MODULUS.bit_length()
    while True:
        bits = max(bits - NARROWING_BITS, 0)
        counts = rows.groupBy(F.shiftright(F.col("_u") - low, bits).alias("part")).count().where("part is not null")
        for part, count in sorted(map(tuple, counts.collect())):
            if k <= count:
                break
            k -= count
        low += part << bits
        rows = rows.where(F.col("_u").between(low, low + (1 << bits) - 1))
        if count <= SORTED_ROWS or bits == 0:
            break
    last = rows.groupBy("_u", "_k").count().orderBy("_u", "_k").limit(k).collect()
    for u, key, count in last:
        if k <= count:
            return u, key
        k -= count
    raise RuntimeError("the table changed while it was read")


def holdout_flags(
    df: DataFrame, key: str, fraction: float = 0.25, seed: int = DEFAULT_SEED, name: str = "held_out"
) -> DataFrame:
    """``df`` with a boolean ``name``: true for the ``ceil(n * fraction)`` smallest ``(u, key)``.

    The greatest of them is found by narrowing; the flag is a comparison with that constant, so the last pass
    needs no join. Rows without a key are never held out.
    """
    u = portable_hash(key, seed)
    rows, with_key = df.agg(F.count(F.lit(1)), F.count(key)).first()
    kth = min(math.ceil(rows * fraction), with_key)
    if kth <= 0:
        return df.withColumn(name, F.lit(False))
    last_u, last_key = kth_smallest(df.select(u.alias("_u"), F.col(key).alias("_k")).where("_k is not null"), kth)
    held = (u < last_u) | ((u == last_u) & (F.col(key) <= last_key))
    return df.withColumn(name, F.coalesce(held, F.lit(False)))


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return max(1, math.ceil(n / rows_per_bucket))


def stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    k: int = 10,
    seed: int = DEFAULT_SEED,
    name: str = "fold",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """``df`` with ``name`` in 0..k-1 so that each label's rows spread over folds within one.

    Each label's rows are enumerated in ``(bucket, u, key)`` order and dealt round-robin. Buckets
    split the enumeration so no window holds more than about ``rows_per_bucket`` rows.
    """
    n = df.count()
    buckets = _bucket_count(n, rows_per_bucket)
    u = portable_hash(key, seed)
    tagged = df.withColumn("_u", u).withColumn("_b", F.pmod(F.col("_u"), F.lit(buckets)))
    in_bucket = Window.partitionBy(label, "_b").orderBy("_u", key)
    ranked = tagged.withColumn("_r", F.row_number().over(in_bucket) - 1)
    sizes = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_s"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_s").over(before), F.lit(0))).select(label, "_b", "_off")
    joined = ranked.join(offsets, [label, "_b"], "left")
    fold = F.pmod(F.col("_off") + F.col("_r"), F.lit(k)).cast("long")
    return joined.withColumn(name, fold).drop("_u", "_b", "_r", "_off")


def hash_folds(df: DataFrame, key: str, k: int = 10, seed: int = DEFAULT_SEED, name: str = "fold") -> DataFrame:
    """``df`` with ``name = u mod k``: a fold from the key hash alone, without balancing."""
    return df.withColumn(name, F.pmod(portable_hash(key, seed), F.lit(k)).cast("long"))
