"""The writing jobs as queries: each runs its job with all side outputs in a fresh folder below the
shared working folder, and returns the main table that it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans import cleaning, intake, modeling, patches
from tablelens.session import new_output_dir


def manifest_csv_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Typed passengers from delivered lines; invalid lines are quarantined."""
    return spark.read.parquet(intake.run_manifest_csv_intake(spark, folder, new_output_dir(spark, "intake"))["passengers"])


def csv_segment_survival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Intake and quarantine, then the segment report over the written passengers."""
    paths = intake.run_csv_segment_survival_report(spark, folder, new_output_dir(spark, "csv-segments"))
    return spark.read.parquet(paths["segment_report"])


def apply_cell_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Both corrected manifests; rejected corrections are written with their reason."""
    paths = patches.run_apply_cell_patches(spark, folder, new_output_dir(spark, "patches"))
    both = [spark.read.parquet(paths[f"patched_{source}"]).selectExpr("*", f"'{source}' AS source") for source in ("train", "test")]
    return both[0].unionByName(both[1], allowMissingColumns=True).select(*patches.PATCHED_COLUMNS)


def patched_clean_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected training manifest, cleaned; its inputs and the rejected corrections are written too."""
    return spark.read.parquet(patches.run_patched_clean_manifest(spark, folder, new_output_dir(spark, "patched-clean"))["clean_manifest"])


def clean_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned training table, with a report of what was missing."""
    return spark.read.parquet(cleaning.run_clean_manifest(spark, folder, new_output_dir(spark, "clean"))["clean_manifest"])


def prepare_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Both prepared tables; nothing is written if the test manifest holds an unknown value."""
    paths = cleaning.run_prepare_train_test(spark, folder, new_output_dir(spark, "prepared"))
    return spark.read.parquet(*paths.values())


def model_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The written model table."""
    return spark.read.parquet(cleaning.run_model_feature_table(spark, folder, new_output_dir(spark, "features")))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the four classifiers; every model's confusion matrix is written beside them."""
    return spark.read.parquet(modeling.run_model_comparison(spark, folder, new_output_dir(spark, "models"))["model_comparison"])


def score_test_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The written predictions for the test manifest."""
    return spark.read.parquet(modeling.run_score_test_manifest(spark, folder, new_output_dir(spark, "scores")))
