"""Words and word shingles of whole texts, hashed with NumPy over Arrow buffers.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z are lower-cased. Texts are handled in blocks of a quarter megabyte, so a task's
memory follows the longest single text and not the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 5)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The multiplier's powers 0 to n, modulo 2**64; computed once per process."""
    global _powers
    if len(_powers) <= n:
        steps = np.full(max(n, BLOCK_BYTES) + 1, MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass
class Block:
    """Neighbouring rows of a batch: their bytes and the offset where each text starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def word_spans(block: Block, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (plus the total).

    ``between`` marks the byte values that separate words.
    """
    n = len(block.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~between[block.data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, block.offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    """64-bit hashes of byte spans that depend on their bytes only, not on where they stand."""
    n = len(data)
    power = powers(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * power[n - starts] * powers_inverse(n) + (ends - starts).astype(np.uint64))


def powers_inverse(n: int) -> np.uint64:
    """The inverse of the multiplier's n-th power modulo 2**64, which takes the block's length out of a hash."""
    return np.uint64(pow(pow(int(MULTIPLIER), n, 1 << 64), -1, 1 << 64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    """64-bit hashes of byte spans that don't overlap, in order.

    Each byte is mixed with its place before the sum. Unlike span_hashes, where long spans of a certain make
    always collide, no two spans are known to collide.
    """
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    first, end = starts[0], ends[-1]
    place = np.arange(first, end) - np.repeat(starts, np.diff(np.append(starts, end)))
    sums = np.zeros(end - first + 1, np.uint64)
    np.cumsum(mix(values[data[first:end]] + place.astype(np.uint64) * MULTIPLIER), out=sums[1:])
    return mix(sums[ends - first] - sums[starts - first] + (ends - starts).astype(np.uint64))


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words, the index of each text's first run, and words per text.

    A text with fewer words gives one run holding all of them; a text without words gives none.
    """
    starts, ends, first_word = word_spans(block)
    words = word_hashes(block.data, starts, ends)
    counts = np.diff(first_word)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first_run = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first_run[-1]) + np.repeat(first_word[:-1] - first_run[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = length.astype(np.uint64)
    for k in range(size):
        total = mix(total * MULTIPLIER + np.where(k < length, padded[at + k], np.uint64(0)))
    return total, first_run, counts


def shingle_sets(block: Block, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted distinct shingle hashes of each text, and its number of words."""
    hashes, first, counts = shingles(block, size)
    return [distinct(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], counts


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
