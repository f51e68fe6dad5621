"""Running totals and row numbers over a whole table, without a window that holds it.

Rows are partitioned by ranges of their order. Each partition adds up its own rows, and what all earlier
partitions hold is added from a table of one row per partition and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.joins import attach
from tablelens.session import work_dir


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], summed: Sequence[str]) -> DataFrame:
    """Replace each column of ``summed`` by its total over the rows of the same keys up to and including this one.

    No two rows of the same keys may be equal in ``order``; keys are not null.
    """
    work_dir(df.sparkSession)
    # Written once, so that a partition keeps its number.
    placed = df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy(*keys, "_part").agg(*[F.sum(c).alias(c) for c in summed])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(*keys, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in summed])
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.col(f"_before_{c}") + F.sum(c).over(inside) for c in summed}
    return attach(placed, before, [*keys, "_part"]).withColumns(totals).select(*df.columns)


def numbered(df: DataFrame, order: Sequence[str], name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each key from 0 in an order in which no two are equal."""
    return running_totals(df.withColumn(name, F.lit(1).cast("long")), keys, order, [name]).withColumn(name, F.col(name) - 1)
