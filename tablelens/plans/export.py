"""Both manifests as CSV files for other tools, and loaded back from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.plans import manifest as M
from tablelens.plans.patches import PATCHED_COLUMNS
from tablelens.session import new_output_dir
from tablelens.sources.csv_files import read_csv_table
from tablelens.sources.sinks import write_csv


def run_manifest_csv_export(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Job: write each manifest as CSV files with a header line that names its columns in table order."""
    tables = {"train": M.load_train(spark, folder).select(*M.TRAIN_COLUMNS), "test": M.load_test(spark, folder).select(*M.TEST_COLUMNS)}
    return {source: write_csv(table, os.path.join(out_dir, f"manifest_{source}")) for source, table in tables.items()}


def manifest_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """What the exported files of both manifests hold, read back. Values that are missing tokens come back as null."""
    paths = run_manifest_csv_export(spark, folder, new_output_dir(spark, "csv-export"))
    schemas = {"train": M.load_train(spark, folder).select(*M.TRAIN_COLUMNS).schema, "test": M.load_test(spark, folder).select(*M.TEST_COLUMNS).schema}
    train, test = (read_csv_table(spark, paths[s], schemas[s], multi_line=True).withColumn("source", F.lit(s)) for s in ("train", "test"))
    return train.unionByName(test, allowMissingColumns=True).select(*PATCHED_COLUMNS)
