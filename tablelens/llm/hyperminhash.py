"""HyperMinHash sketches of sets of 64-bit hashes.

A hash's top bits choose one of 128 buckets. A bucket keeps only the smallest of its remaining
bits, stored in 16 bits: the count of leading zeros and the ten bits after the leading one. Two
sets agree in a bucket with a probability close to their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_REGISTERS = 4
BANDS = BUCKETS // BAND_REGISTERS
EMPTY = np.uint16(0xFFFF)

_EDGES = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
_DONORS = np.array([np.random.default_rng(k).permutation(BUCKETS) for k in range(BUCKETS)]).T


def bucket_minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of each bucket of a sorted set; the largest 64-bit number where it has none."""
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    found = np.append(values, top)[np.searchsorted(values, _EDGES)]
    return np.where(found >> np.uint64(64 - BUCKET_BITS) == np.arange(BUCKETS, dtype=np.uint64), found, top)


def registers(minima: np.ndarray) -> np.ndarray:
    """Compress bucket minima (one row per set) to 16-bit registers."""
    rest = (minima & np.uint64((1 << (64 - BUCKET_BITS)) - 1)) >> np.uint64(64 - BUCKET_BITS - 52)
    exponent = np.frexp(rest.astype(np.float64))[1].astype(np.int64)
    after = np.where(exponent > MANTISSA_BITS, rest >> np.maximum(exponent - 1 - MANTISSA_BITS, 0).astype(np.uint64), rest)
    mantissa = after & np.uint64((1 << MANTISSA_BITS) - 1)
    packed = ((52 - exponent).astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
    return np.where(minima == np.uint64(0xFFFFFFFFFFFFFFFF), EMPTY, packed)


def densified(sketch: np.ndarray) -> np.ndarray:
    """Let each empty bucket borrow from a fixed random order of the others, so that small sets band like large ones."""
    out = sketch.copy()
    open_rows = np.flatnonzero((sketch == EMPTY).any(axis=1) & (sketch != EMPTY).any(axis=1))
    for donors in _DONORS:
        if len(open_rows) == 0:
            break
        part = out[open_rows]
        out[open_rows] = np.where(part == EMPTY, sketch[open_rows][:, donors], part)
        open_rows = open_rows[(out[open_rows] == EMPTY).any(axis=1)]
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of four neighbouring registers."""
    return np.ascontiguousarray(densified(sketch)).view(np.uint64)


def jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of the sets behind two arrays of sketches, corrected for chance collisions.

    Different minima of the same number of leading zeros share a mantissa once in 2**10, and two
    geometric zero counts agree once in three, so chance matches are about a third of 2**-10 of the
    buckets that differ.
    """
    filled = (a != EMPTY) | (b != EMPTY)
    used = np.maximum(filled.sum(axis=-1), 1)
    equal = ((a == b) & filled).sum(axis=-1)
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return np.clip((equal / used - chance) / (1 - chance), 0, 1)
