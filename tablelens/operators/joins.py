"""Attaching small per-group tables to large ones.

Per-group results (bounds, quantile brackets, whiskers, learned fill values) have one row per
group. Joining them to the data on a low-cardinality key with a sort-merge join would send every
row of a hot group (say a third of the table) to one task, so they are broadcast instead, but
only after counting them: a side with more rows than the limit is joined by shuffling, and
adaptive execution splits skewed partitions there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-group table broadcast to every task.
MAX_BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` cached and marked for broadcast when it has at most ``max_rows`` rows."""
    cached = df.cache()
    n = cached.limit(max_rows + 1).count()
    return F.broadcast(cached) if n <= max_rows else cached


def attach(big: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner",
           max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a per-group table onto ``big`` by ``keys``, broadcasting it when it is small."""
    return big.join(small_side(per_group, max_rows), list(keys), how)
