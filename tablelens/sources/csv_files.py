"""Reading delimited files with a header into a typed table.

Spark's CSV reader leaves doubled quotes undecoded unless ``escape`` is the quote character, and
it accepts one null token only. Files are therefore read as text columns with quotes decoded,
every listed missing token is turned into null, and columns are cast to the wanted types with
``try_cast`` so a stray word becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablelens.sources.csv_lines import MISSING_TOKENS


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header row into ``schema``; missing tokens become null.

    With ``multi_line``, quoted fields may hold line breaks, and each file is read by one task.
    """
    target = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    text_schema = StructType([StructField(f.name, StringType(), True) for f in target.fields])
    raw = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    tokens = list(missing_tokens)
    cols = []
    for f in target.fields:
        c = F.col(f.name)
        value = F.when(c.isNull() | c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(value.try_cast(f.dataType).alias(f.name) if f.dataType != StringType() else value.alias(f.name))
    return raw.select(*cols)
