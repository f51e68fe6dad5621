"""How far the values of two tables lie apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions import scalar as S
from tablelens.operators.running import running_totals
from tablelens.session import work_dir

SIDES = ("first", "second")


def compare_columns(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the missing percentage of both tables and the greatest distance of their distributions.

    The distance is the greatest difference, over all values, between the shares of present values up to that
    value (the two-sample Kolmogorov-Smirnov statistic). Text is ordered by code point. Null and NaN are
    missing; without a present value on both sides the distance is null. Values are counted first, so each
    different value is one row of the running totals.
    """
    stacked = None
    for side, table in zip(SIDES, (first, second), strict=True):
        kinds, cells = dict(table.dtypes), []
        for c in columns:
            text, missing = kinds[c] == "string", S.is_missing(c, kinds[c] in ("double", "float"))
            number = F.lit(0.0) if text else F.when(~missing, F.col(c).cast("double"))
            words = F.col(c) if text else F.when(~missing, "")
            cells.append(F.struct(F.lit(c).alias("column"), number.alias("number"), words.alias("words"), missing.alias("missing")))
        ones = [F.lit(int(side == s)).cast("long").alias(s) for s in SIDES]
        rows = table.select(F.explode(F.array(*cells)).alias("cell"), *ones).select("cell.*", *SIDES)
        stacked = rows if stacked is None else stacked.union(rows)
    work_dir(first.sparkSession)
    values = stacked.groupBy("column", "number", "words", "missing").agg(*[F.sum(s).alias(s) for s in SIDES]).checkpoint()
    counts = values.groupBy("column").agg(
        *[S.percent_of(F.sum(F.when(F.col("missing"), F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_missing_pct") for s in SIDES],
        *[F.sum(F.when(~F.col("missing"), F.col(s))).alias(f"{s}_present") for s in SIDES],
    )
    upto = running_totals(values.where("not missing").drop("missing"), ["column"], ["number", "words"], SIDES)
    share = [F.try_divide(F.col(s), F.col(f"{s}_present")) for s in SIDES]
    gaps = upto.join(F.broadcast(counts), "column").groupBy("column").agg(F.max(F.abs(share[0] - share[1])).alias("distance"))
    return counts.join(gaps, "column", "left").select("column", *[f"{s}_missing_pct" for s in SIDES], "distance")
