"""The whole passenger analysis as one job: intake, patching, profiling, cleaning, segment report,
features, models and validation, each step writing its tables under one output folder.

The run returns a small table of what it wrote: one row per output with its step, name, path and
row count. Each step reads the tables, or tables an earlier step wrote, so a failed run can be
repeated as a whole and overwrites the same outputs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators.models import parallel_map
from tablelens.plans import cleaning, intake, modeling, patches, profiling, segments, validation
from tablelens.plans import manifest as M
from tablelens.session import new_output_dir
from tablelens.sources import sinks
from tablelens.sources.tables import table_path

# Steps that run at the same time.
SIDE_BY_SIDE = 4


def run_analysis(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Run every step over the tables in ``folder`` and write all outputs under ``out_dir``."""

    def write(step: str, name: str, df: DataFrame) -> dict[str, str]:
        return {name: sinks.write_table(df, os.path.join(out_dir, step, name))}

    # All later steps read the corrected manifests.
    current = os.path.join(out_dir, "patching")
    patched = patches.run_patched_clean_manifest(spark, folder, current)
    sinks.write_table(M.load_ports(spark, folder), table_path(current, M.PORTS))
    features = cleaning.run_model_feature_table(spark, current, os.path.join(out_dir, "features"))

    def report(step: str, fn: Callable[..., DataFrame], **given: str) -> tuple[str, Callable[[], dict[str, str]]]:
        return step, lambda: write(step, fn.__name__, fn(spark, current, **given))

    models = os.path.join(out_dir, "models")
    steps = [
        ("intake", lambda: intake.run_manifest_csv_intake(spark, folder, os.path.join(out_dir, "intake"))),
        ("intake", lambda: write("intake", "file_summary", intake.intake_file_summary(spark, folder))),
        ("patching", lambda: patched),
        report("profile", profiling.schema_info),
        report("profile", profiling.describe_numeric),
        report("profile", profiling.describe_categorical),
        report("profile", profiling.numeric_histograms),
        report("profile", profiling.age_box_by_class),
        report("profile", segments.port_pivot_by_sex_class),
        report("profile", segments.female_survivor_pivot_by_age_bin),
        ("cleaning", lambda: cleaning.run_clean_manifest(spark, current, os.path.join(out_dir, "cleaning"))),
        report("cleaning", profiling.corr_matrix),
        report("segments", segments.segment_survival_report),
        report("segments", segments.survival_rate_by_port_sex),
        ("features", lambda: {"model_feature_table": features}),
        ("models", lambda: modeling.run_model_comparison(spark, current, models, features)),
        ("models", lambda: {"scored_test_manifest": modeling.run_score_test_manifest(spark, current, models)}),
        report("validation", modeling.svm_cross_validation, written=features),
        report("validation", validation.classification_report_sex_rule),
        report("validation", modeling.vif_check, written=features),
    ]

    def run(step: tuple[str, Callable[[], dict[str, str]]]) -> list[tuple[str, str, str, int]]:
        name, job = step
        return [(name, output, path, spark.read.parquet(path).count()) for output, path in job().items()]

    # They do not need each other, so the short ones fill the cores that the long ones leave idle.
    rows = sum(parallel_map(run, steps, SIDE_BY_SIDE), [])
    return spark.createDataFrame(rows, "step string, output string, path string, rows bigint")


def manifest_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole analysis into a fresh folder below the shared working folder."""
    return run_analysis(spark, folder, new_output_dir(spark, "manifest-analysis"))
