import pytest
from pyspark.sql import functions as F

from tablelens.operators import split as SP
from tablelens.plans import validation as V
from row_comparison import assert_same_rows, duck_rows

CASES = [
    (V.holdout_split, V.HOLDOUT_SPLIT_SQL),
    (V.confusion_matrix_sex_rule, V.CONFUSION_MATRIX_SEX_RULE_SQL),
    (V.classification_report_sex_rule, V.CLASSIFICATION_REPORT_SEX_RULE_SQL),
    (V.rule_fold_accuracy_summary, V.RULE_FOLD_ACCURACY_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    cols, rows = duck_rows(folder, sql)
    assert_same_rows(query(spark, folder), cols, rows)


def test_holdout_narrowed_to_one_hash_matches_sql(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(SP, "SORTED_ROWS", 0)
    df = spark.read.parquet(f"{mid_dir}/manifest_train.parquet").select("PassengerId")
    got = SP.holdout_flags(df, "PassengerId", 0.25)
    cols, rows = duck_rows(mid_dir, V.HOLDOUT_SPLIT_SQL)
    assert_same_rows(got.select("PassengerId", "held_out"), cols, rows)


def test_stratified_folds_balance(spark, small_dir):
    folds = V.stratified_folds(spark, small_dir)
    counts = folds.groupBy("Survived", "fold").count().collect()
    by_label = {}
    for r in counts:
        by_label.setdefault(r.Survived, []).append(r["count"])
    for label, sizes in by_label.items():
        assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
    held = V.holdout_split(spark, small_dir).where("held_out").count()
    assert folds.count() + held == spark.read.parquet(f"{small_dir}/manifest_train.parquet").count()


def test_stratified_folds_many_buckets_repeatable(spark):
    rows = [(i, i % 3 == 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "k long, y boolean")
    a = SP.stratified_folds(df, "k", "y", 10, rows_per_bucket=97)
    b = SP.stratified_folds(df.repartition(7), "k", "y", 10, rows_per_bucket=97)
    assert sorted(a.collect()) == sorted(b.collect())
    for label in (True, False):
        sizes = [r["count"] for r in a.where(F.col("y") == label).groupBy("fold").count().collect()]
        assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
