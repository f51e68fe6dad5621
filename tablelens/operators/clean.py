"""Cleaning and encoding: filling gaps, learning integer codes and applying them.

Anything learned from data has a fit step and an apply step, so a test table is encoded and
filled with what the training table taught, never with its own values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions import scalar as S
from tablelens.operators.joins import attach, small_side
from tablelens.operators.running import numbered

# Largest vocabulary brought to the driver and applied as a literal lookup.
MAX_VOCABULARY = 100_000


def patch_cells(df: DataFrame, key: str, keys: Iterable[object], column: str, value: object) -> DataFrame:
    """Overwrite ``column`` with ``value`` on the rows whose ``key`` is listed."""
    return df.withColumn(
        column, F.when(F.col(key).isin(list(keys)), F.lit(value)).otherwise(F.col(column))
    )


def fill_missing(df: DataFrame, column: str, value: object) -> DataFrame:
    """Replace nulls (and NaN for floating columns) in ``column`` with one value."""
    dtype = dict(df.dtypes)[column]
    if dtype in ("double", "float"):
        return df.withColumn(column, S.fill_constant(column, float(value)))
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Integer codes per column: the 0-based rank of each distinct non-null value in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order. Distinct values are numbered in
    ranges, so a vocabulary can be larger than one task.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    return numbered(distinct, ["value"], "code", ["column"])


def collect_vocabulary(vocab: DataFrame, max_size: int = MAX_VOCABULARY) -> dict[str, dict[str, int]]:
    """Bring a fitted vocabulary to the driver, refusing one larger than ``max_size`` entries."""
    rows = vocab.limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise ValueError(f"vocabulary has more than {max_size} entries; use encode_large")
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["column"], {})[r["value"]] = int(r["code"])
    return out


def _lookup(mapping: Mapping[str, int]) -> Column:
    pairs = []
    for value, code in sorted(mapping.items(), key=lambda kv: kv[1]):
        pairs += [F.lit(value), F.lit(code).cast("long")]
    if not pairs:
        return F.create_map().cast("map<string,bigint>")
    return F.create_map(*pairs)


def encode(df: DataFrame, codes: Mapping[str, Mapping[str, int]], fail_unseen: bool = True) -> DataFrame:
    """Replace each column in ``codes`` by its integer code.

    The vocabulary is small and applied as a literal map inside the projection, so no join or
    shuffle is needed. With ``fail_unseen`` a present value without a code fails the job.
    """
    out = df
    for column, mapping in codes.items():
        src = F.col(column).cast("string")
        code = F.try_element_at(_lookup(mapping), src) if mapping else F.lit(None).cast("long")
        if fail_unseen:
            code = F.when(
                src.isNotNull() & code.isNull(),
                F.raise_error(F.concat(F.lit(f"unseen value in {column}: "), src)),
            ).otherwise(code)
        out = out.withColumn(column, code.cast("long"))
    return out


def encode_large(df: DataFrame, vocab: DataFrame, columns: Sequence[str], fail_unseen: bool = True) -> DataFrame:
    """``encode`` for vocabularies of any size, which stay distributed and are joined column by column."""
    out = df
    for column in columns:
        codes = vocab.where(F.col("column") == column).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        value = F.col(column).cast("string")
        joined = attach(out.withColumn("_value", value), codes, ["_value"], how="left")
        code = F.col("_code")
        if fail_unseen:
            unseen = F.raise_error(F.concat(F.lit(f"unseen value in {column}: "), "_value"))
            code = F.when(F.col("_value").isNotNull() & code.isNull(), unseen).otherwise(code)
        out = joined.withColumn(column, code.cast("long")).select(*df.columns)
    return out


def group_means(df: DataFrame, group: str, column: str, alias: str = "fill") -> DataFrame:
    """Fit step of group-mean imputation: mean of present values (NaN skipped) per group."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.avg(S.nan_to_null(column)).alias(alias))
    )


def impute_with_group_means(df: DataFrame, means: DataFrame, group: str, column: str, alias: str = "fill") -> DataFrame:
    """Apply step: replace null and NaN in ``column`` by its group's learned mean.

    ``means`` has one row per group and is broadcast after a size check, so a hot group is not
    gathered into one task. ``alias`` holds the value used, null where the value was present.
    """
    joined = df.join(small_side(means.select(group, alias)), group, "left")
    missing = S.is_missing(column, floating=True)
    return joined.withColumn(alias, F.when(missing, F.col(alias))).withColumn(
        column, F.coalesce(S.nan_to_null(column), F.col(alias))
    )
