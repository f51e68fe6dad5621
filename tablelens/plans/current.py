"""One current table of all passengers, from both manifests, delivered files and cell corrections."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.plans import intake as I
from tablelens.plans import manifest as M
from tablelens.plans import patches as P
from tablelens.session import new_output_dir
from tablelens.sources import sinks
from tablelens.sources.tables import read_table


def merged_passengers(manifests: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per passenger: the delivered one if there is any, else the manifests' own."""
    columns = [c for c in P.PATCHED_COLUMNS if c != M.KEY]
    rows = manifests.select(M.KEY, F.struct(*columns).alias("_row"), F.lit(False).alias("_delivered"))
    new = delivered.withColumn("source", F.lit("delivery")).select(M.KEY, F.struct(*columns).alias("_row"), F.lit(True).alias("_delivered"))
    latest = rows.union(new).groupBy(M.KEY).agg(F.max_by("_row", "_delivered").alias("_row"))
    return latest.select(M.KEY, "_row.*")


def run_current_manifest(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Job: write the current table, the delivered passengers, and the quarantined lines and corrections.

    A delivered passenger replaces the whole row of a manifest. Corrections come last, whatever their time, and
    also reach passengers that are known from deliveries only.
    """
    paths = I.run_manifest_csv_intake(spark, folder, out_dir)
    delivered = spark.read.parquet(paths["passengers"])
    manifests = P.manifests(spark, folder)
    known = manifests.select(M.KEY).union(delivered.select(M.KEY))
    # Checked once for both outputs: every check goes through the keys of all passengers.
    checked = P.checked_patches(read_table(spark, folder, M.PATCHES), known).persist()
    try:
        paths["rejected_patches"] = P.write_rejected(checked, out_dir)
        current = P.apply_patches(merged_passengers(manifests, delivered), P.latest_patches(checked.where("reason is null")))
        paths["current_manifest"] = sinks.write_table(current.select(*P.PATCHED_COLUMNS), os.path.join(out_dir, "current_manifest"))
    finally:
        checked.unpersist()
    return paths


def current_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """All passengers with their newest values; source tells whether a row was delivered or comes from a manifest."""
    return spark.read.parquet(run_current_manifest(spark, folder, new_output_dir(spark, "current"))["current_manifest"])
