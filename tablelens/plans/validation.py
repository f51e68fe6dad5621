"""Splits, folds and the metrics of a fixed sex-based rule on the labelled manifest.

The rule (predict survival for exactly 'female') needs no training, so these reports check the
split, fold and metric machinery on their own, exactly, at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.hashing import portable_hash_sql
from tablelens.operators import metrics as MT
from tablelens.operators import split as SP
from tablelens.plans import manifest as M

HOLDOUT_FRACTION = 0.25
FOLDS = 10


def with_holdout(df: DataFrame) -> DataFrame:
    """``df`` with ``held_out``: the quarter (rounded up) of rows with the smallest key hash."""
    return SP.holdout_flags(df, M.KEY, HOLDOUT_FRACTION)


def sex_rule(sex: str = "Sex"):
    """The fixed rule: 1 when Sex is exactly 'female', else 0."""
    return F.when(F.col(sex) == "female", F.lit(1)).otherwise(F.lit(0)).cast("long")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled passenger assigned to training or the held-out quarter by key hash."""
    return with_holdout(M.load_train(spark, folder).select(M.KEY)).select(M.KEY, "held_out")


_U_SQL = portable_hash_sql("PassengerId")
HELD_OUT_CTE_SQL = f"""
h AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {_U_SQL}, PassengerId) <= CEIL(COUNT(*) OVER () / 4.0) AS held_out
      FROM manifest_train)
"""
HOLDOUT_SPLIT_SQL = f"WITH {HELD_OUT_CTE_SQL} SELECT PassengerId, held_out FROM h"


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """The training part of the hold-out split dealt into ten folds that keep label proportions."""
    train = with_holdout(M.load_train(spark, folder).select(M.KEY, M.LABEL)).where(~F.col("held_out"))
    folds = SP.stratified_folds(train.drop("held_out"), M.KEY, M.LABEL, FOLDS)
    return folds.select(M.KEY, M.LABEL, "fold")


def _held_out_rule(spark: SparkSession, folder: str) -> DataFrame:
    train = M.load_train(spark, folder).select(M.KEY, M.LABEL, "Sex")
    return with_holdout(train).where(F.col("held_out")).withColumn("prediction", sex_rule())


def confusion_matrix_sex_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix of the sex rule on held-out passengers, zero cells included."""
    return MT.confusion_matrix(_held_out_rule(spark, folder), M.LABEL, "prediction")


CONFUSION_CTE_SQL = f"""
{HELD_OUT_CTE_SQL},
s AS (SELECT Survived AS actual, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS predicted FROM h
      WHERE held_out AND Survived IS NOT NULL),
l AS (SELECT actual AS v FROM s UNION SELECT predicted FROM s),
cm AS (SELECT a.v AS actual, p.v AS predicted,
              (SELECT COUNT(*) FROM s WHERE s.actual = a.v AND s.predicted = p.v) AS count
       FROM l a, l p)
"""
CONFUSION_MATRIX_SEX_RULE_SQL = f"""
WITH {CONFUSION_CTE_SQL}
SELECT CAST(actual AS BIGINT) AS actual, CAST(predicted AS BIGINT) AS predicted, CAST(count AS BIGINT) AS count FROM cm
"""


def classification_report_sex_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages for the sex rule."""
    # The matrix has a handful of cells; keep it so the report's branches do not rescore rows.
    cm = MT.confusion_matrix(_held_out_rule(spark, folder), M.LABEL, "prediction").cache()
    cm.count()
    return MT.classification_report(cm)


CLASSIFICATION_REPORT_SEX_RULE_SQL = f"""
WITH {CONFUSION_CTE_SQL},
per AS (SELECT l.v AS cls,
               (SELECT SUM(count) FROM cm WHERE actual = l.v AND predicted = l.v) AS tp,
               (SELECT SUM(count) FROM cm WHERE actual = l.v) AS support,
               (SELECT SUM(count) FROM cm WHERE predicted = l.v) AS pred_n FROM l),
m AS (SELECT cls, COALESCE(tp / NULLIF(pred_n, 0), 0.0) AS precision, COALESCE(tp / NULLIF(support, 0), 0.0) AS recall,
             support, tp FROM per),
f AS (SELECT *, COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0.0) AS f1 FROM m),
t AS (SELECT SUM(support) AS n, SUM(tp) AS correct FROM f)
SELECT CAST(cls AS VARCHAR) AS row, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, COALESCE(correct / NULLIF(n, 0), 0.0), CAST(n AS BIGINT) FROM t
UNION ALL SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), CAST(SUM(support) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', COALESCE(SUM(precision * support) / NULLIF(SUM(support), 0), 0.0),
                 COALESCE(SUM(recall * support) / NULLIF(SUM(support), 0), 0.0),
                 COALESCE(SUM(f1 * support) / NULLIF(SUM(support), 0), 0.0), CAST(SUM(support) AS BIGINT) FROM f
"""


def rule_fold_accuracy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, population spread and extremes of the sex rule's accuracy over ten hash folds."""
    train = M.load_train(spark, folder).select(M.KEY, M.LABEL, "Sex").withColumn("prediction", sex_rule())
    folds = SP.hash_folds(train, M.KEY, FOLDS)
    per_fold = MT.fold_accuracy(folds, "fold", M.LABEL, "prediction")
    return MT.score_summary(per_fold, "accuracy")


RULE_FOLD_ACCURACY_SUMMARY_SQL = f"""
WITH f AS (SELECT {_U_SQL} % 10 AS fold,
                  COUNT(CASE WHEN (CASE WHEN Sex = 'female' THEN 1 ELSE 0 END) = Survived THEN 1 END) / COUNT(*) AS acc
           FROM manifest_train GROUP BY 1)
SELECT CAST(COUNT(acc) AS BIGINT) AS folds, AVG(acc) AS mean_accuracy, STDDEV_POP(acc) AS std_accuracy,
       MIN(acc) AS min_accuracy, MAX(acc) AS max_accuracy FROM f
"""
