"""Projections, filters, joins and ordered previews.

These are thin on purpose: Spark already prunes columns into the scan and pushes filters into
Parquet. What they add is the checking and ordering the analysis relies on: dropping an unknown
column is an error, and every ordered result breaks ties by a key so it is repeatable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; naming a column the table lacks is an error (Spark alone would ignore it)."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise KeyError(f"cannot drop unknown columns {unknown}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping of old to new names."""
    return df.withColumnsRenamed(dict(mapping))


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def filter_equals(df: DataFrame, **equals: object) -> DataFrame:
    """Rows matching every ``column=value`` pair (exact comparison)."""
    cond: Column | None = None
    for column, value in equals.items():
        c = F.col(column) == F.lit(value)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def filter_expression(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where a computed condition holds (null counts as false)."""
    return df.where(condition)


def merge_on_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-to-one inner equi-join on group labels."""
    return left.join(right, list(keys), "inner")


def align_on_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Column-wise alignment on labels: a full outer join, so a label on one side only is kept."""
    return left.join(right, list(keys), "full")


def sort_rows(df: DataFrame, by: Sequence[str], descending: bool = False, tie_break: str | None = None) -> DataFrame:
    """Sort with nulls last and a tie-break column for a repeatable order."""
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in by]
    if tie_break:
        order.append(F.col(tie_break).asc())
    return df.orderBy(*order)


def top_k(df: DataFrame, measure: str, k: int, tie_break: str) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (ties by ``tie_break`` ascending).

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a merge of k rows per
    partition, so no full sort or shuffle of the table happens.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(tie_break).asc()).limit(k)


def head_and_tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest and the ``n`` with the largest key.

    Adds ``end`` ('head' or 'tail') and ``position`` (1 from that end). A row in both sets appears
    once, as head. Both ends are per-partition top-k selections; only 2n rows meet afterwards.
    """
    head = df.orderBy(F.col(key).asc()).limit(n)
    tail = df.orderBy(F.col(key).desc()).limit(n)
    head = head.select(F.lit("head").alias("end"), F.row_number().over(_w(key, True)).cast("long").alias("position"), *df.columns)
    tail = tail.select(F.lit("tail").alias("end"), F.row_number().over(_w(key, False)).cast("long").alias("position"), *df.columns)
    tail = tail.join(head.select(key), key, "left_anti")
    return head.unionByName(tail)


def _w(key: str, ascending: bool):
    """Order over the at most ``n`` rows of one end."""
    return Window.orderBy(F.col(key).asc() if ascending else F.col(key).desc())
