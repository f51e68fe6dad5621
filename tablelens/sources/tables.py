"""Reading named Parquet tables from a folder.

Reads are lazy: Catalyst prunes the columns a query uses and pushes its filters into the Parquet
scan, so a report over two columns reads only those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or folder per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register tables as temporary views under their names, for SQL over the same data."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
