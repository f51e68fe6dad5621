"""Every version of each delivered passenger, with the period in which it was valid."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.plans import intake as I
from tablelens.plans import manifest as M
from tablelens.session import new_output_dir
from tablelens.sources import sinks

VALUES = I.OUTPUT_COLUMNS[I.OUTPUT_COLUMNS.index("layout") : I.OUTPUT_COLUMNS.index("Embarked") + 1]


def passenger_versions(valid: DataFrame) -> DataFrame:
    """One row per passenger and version from valid delivered lines (typed, with landed_at, file_name and line_no).

    Lines are ordered by landing time, file name and line number. A line that changes any value begins a version,
    also if it returns to older values; one that repeats the values before it begins none. Missing values are equal to
    each other. ``changed`` names the columns that differ from the version before; valid_to is null in the last version.
    """
    lines = valid.select(M.KEY, *VALUES, "landed_at", "file_name", "line_no").distinct()
    in_order = Window.partitionBy(M.KEY).orderBy("landed_at", "file_name", "line_no")
    before = lines.withColumn("_before", F.lag(F.struct(*VALUES)).over(in_order))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in VALUES]
    changed = F.when(F.col("_before").isNotNull(), F.concat_ws(",", *differs))
    begins = before.withColumn("changed", changed).where("changed is null or changed != ''")
    return begins.select(
        M.KEY,
        F.row_number().over(in_order).cast("long").alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
        "changed",
        *VALUES,
    )


def run_passenger_history(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Job: write the history of all delivered passengers and the quarantined lines under ``out_dir``."""
    parsed = I.parse_lines(I.load_lines(spark, folder)).persist()
    try:
        return {
            "history": sinks.write_table(passenger_versions(parsed.where("reason is null")), os.path.join(out_dir, "history")),
            "quarantine": sinks.write_table(I.quarantine(parsed), os.path.join(out_dir, "quarantine")),
        }
    finally:
        parsed.unpersist()


def delivered_passenger_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of the delivered passengers; the last ones hold the same values as the intake's table."""
    return spark.read.parquet(run_passenger_history(spark, folder, new_output_dir(spark, "history"))["history"])
