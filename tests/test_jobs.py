"""Jobs write all their outputs, and nothing when they must fail."""

import os

import pytest
from pyspark.sql import functions as F
from row_comparison import assert_same_rows

from tablelens.plans import cleaning, jobs


@pytest.mark.parametrize(
    "job, report",
    [
        (jobs.clean_manifest, cleaning.clean_manifest),
        (jobs.prepare_train_test, cleaning.prepare_train_test),
        (jobs.model_feature_table, cleaning.model_feature_table),
    ],
)
def test_written_table_equals_report(spark, odd_dir, job, report):
    expected = report(spark, odd_dir)
    assert_same_rows(job(spark, odd_dir), expected.columns, [tuple(r) for r in expected.collect()])


def test_unknown_test_value_leaves_no_output(spark, small_dir, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.read.parquet(f"{small_dir}/manifest_train.parquet").write.parquet(f"{source}/manifest_train.parquet")
    test = spark.read.parquet(f"{small_dir}/manifest_test.parquet")
    test.withColumn("Embarked", F.lit("X")).write.parquet(f"{source}/manifest_test.parquet")
    with pytest.raises(Exception, match="unseen value"):
        cleaning.run_prepare_train_test(spark, source, out)
    assert not os.path.exists(out)
