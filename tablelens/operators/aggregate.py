"""Grouped aggregates: sums, counts, means, outcome rates, pivots and value counts.

Each operator is one ``groupBy(...).agg(...)``: Spark aggregates partially inside every task
(map-side combine) before the shuffle, so a hot key costs one partial row per task, not one row
per record. Null group keys are dropped first, because a missing key is not a segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.scalar import percent_of


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def drop_null_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows whose group keys are all present."""
    cond = None
    for k in _keys(keys):
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def column_sum(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Whole-table sum of one column (0 for an empty table)."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).alias(alias or column))


def group_sum(df: DataFrame, keys, column: str, alias: str | None = None) -> DataFrame:
    """Sum per key; an all-null group sums to 0."""
    ks = _keys(keys)
    return drop_null_keys(df, ks).groupBy(*ks).agg(
        F.coalesce(F.sum(column), F.lit(0)).alias(alias or column)
    )


def group_count(df: DataFrame, keys, column: str, alias: str | None = None) -> DataFrame:
    """Non-null values of ``column`` per key."""
    ks = _keys(keys)
    return drop_null_keys(df, ks).groupBy(*ks).agg(F.count(column).alias(alias or column))


def group_size(df: DataFrame, keys, alias: str = "size") -> DataFrame:
    """Rows per key."""
    ks = _keys(keys)
    return drop_null_keys(df, ks).groupBy(*ks).agg(F.count(F.lit(1)).alias(alias))


def group_mean(df: DataFrame, keys, column: str, alias: str | None = None, count_alias: str | None = None) -> DataFrame:
    """Mean of the present values per key, optionally with their number."""
    ks = _keys(keys)
    aggs = [F.avg(column).alias(alias or column)]
    if count_alias:
        aggs.append(F.count(column).alias(count_alias))
    return drop_null_keys(df, ks).groupBy(*ks).agg(*aggs)


def group_multi_agg(df: DataFrame, keys, aggs: Sequence[Column]) -> DataFrame:
    """Several aggregates per key in one pass."""
    ks = _keys(keys)
    return drop_null_keys(df, ks).groupBy(*ks).agg(*aggs)


def outcome_rate(
    df: DataFrame,
    keys,
    outcome: str,
    count_rows: bool = True,
    survived: str = "survived",
    total: str = "total",
    pct: str | None = "survived_pct",
    died: str | None = None,
) -> DataFrame:
    """Positives, total and percent per segment in one aggregate.

    ``count_rows`` counts every row of the segment; otherwise only rows with a present outcome.
    """
    ks = _keys(keys)
    n = F.count(F.lit(1)) if count_rows else F.count(outcome)
    out = drop_null_keys(df, ks).groupBy(*ks).agg(
        F.coalesce(F.sum(outcome), F.lit(0)).cast("long").alias(survived), n.alias(total)
    )
    cols = [F.col(k) for k in ks] + [F.col(survived), F.col(total)]
    if died:
        cols.append((F.col(total) - F.col(survived)).alias(died))
    if pct:
        cols.append(percent_of(survived, total).alias(pct))
    return out.select(*cols)


def rate_by_category(df: DataFrame, keys, outcome: str, rate: str = "rate", rows: str = "passengers") -> DataFrame:
    """Mean outcome per category over rows with a present outcome, and their number."""
    ks = _keys(keys)
    return drop_null_keys(df, ks).where(F.col(outcome).isNotNull()).groupBy(*ks).agg(
        F.avg(outcome).alias(rate), F.count(F.lit(1)).alias(rows)
    )


def pivot_count(
    df: DataFrame, index, column: str, values: Sequence[object], counted: str, empty_as_zero: bool = False
) -> DataFrame:
    """Non-null count of ``counted`` per index, spread across the listed values of ``column``.

    Values are passed explicitly, which saves Spark the extra job of finding them. A combination
    with no counted row is null unless ``empty_as_zero``; index rows whose cells are all empty are
    dropped, as a pivot over the data shows only combinations that occur.
    """
    ks = _keys(index)
    base = drop_null_keys(df, ks).where(F.col(column).isin(list(values)))
    out = base.groupBy(*ks).pivot(column, list(values)).agg(F.count(counted))
    names = [str(v) for v in values]
    if empty_as_zero:
        return out.select(*ks, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
    cells = [F.when(F.col(n) > 0, F.col(n)).cast("long").alias(n) for n in names]
    out = out.select(*ks, *cells)
    any_cell = None
    for n in names:
        c = F.col(n).isNotNull()
        any_cell = c if any_cell is None else any_cell | c
    return out.where(any_cell)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of a column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def value_counts(df: DataFrame, column: str, count: str = "count", rank: str | None = "rank") -> DataFrame:
    """Frequency of each non-null value, with ``rank`` 1 for the most frequent (ties by value).

    The ranking window runs over the aggregated rows, one per distinct value.
    """
    out = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count))
    if rank:
        w = Window.orderBy(F.desc(count), F.asc(column))
        out = out.withColumn(rank, F.row_number().over(w).cast("long"))
    return out
