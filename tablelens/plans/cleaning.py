"""Cleaning, encoding and feature derivation of the manifests.

The cleaning rules are the project's: a missing port becomes S, sex and port become codes learned
from the labelled manifest in code-point order, a missing age becomes 25 and every age is
truncated to whole years. Codes are learned once from training data and applied to any table as
a literal lookup, so encoding never joins or shuffles the manifest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions import scalar as S
from tablelens.operators import clean as C
from tablelens.operators import relational as R
from tablelens.plans import manifest as M
from tablelens.sources import sinks

ENCODED = ["Sex", "Embarked"]

# SQL fragments (DuckDB dialect) shared by the reference queries below.
CLEAN_AGE_SQL = "CAST(TRUNC(COALESCE(CASE WHEN isnan(Age) THEN NULL ELSE Age END, 25)) AS BIGINT)"
VOCAB_SQL = """
WITH v AS (
  SELECT DISTINCT 'Sex' AS "column", Sex AS value FROM manifest_train WHERE Sex IS NOT NULL
  UNION SELECT DISTINCT 'Embarked', COALESCE(Embarked, 'S') FROM manifest_train
)
SELECT "column", value, CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY value) - 1 AS BIGINT) AS code FROM v
"""


def fill_port(df: DataFrame) -> DataFrame:
    return C.fill_missing(df, "Embarked", M.PORT_FILL)


def training_vocabulary(train: DataFrame) -> DataFrame:
    """Codes of sex and port learned from the labelled manifest after the port fill."""
    return C.vocabulary(fill_port(train), ENCODED)


def encode_manifest(df: DataFrame, codes: dict) -> DataFrame:
    """Fill the port and replace sex and port by their training codes; unseen values fail the job."""
    return C.encode(fill_port(df), codes, fail_unseen=True)


def label_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes of sex and port learned from the labelled manifest, sorted by code point."""
    return training_vocabulary(M.load_train(spark, folder))


LABEL_VOCABULARY_SQL = VOCAB_SQL


def _codes(spark: SparkSession, folder: str) -> dict:
    return C.collect_vocabulary(training_vocabulary(M.load_train(spark, folder)))


def encode_test_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The unlabelled manifest with sex and port encoded by the training vocabulary."""
    test = M.load_test(spark, folder)
    return encode_manifest(test, _codes(spark, folder)).select(*M.TEST_COLUMNS)


ENCODE_TEST_MANIFEST_SQL = f"""
WITH v AS ({VOCAB_SQL})
SELECT t.PassengerId, t.Pclass, t.Name, s.code AS Sex, t.Age, t.SibSp, t.Parch, t.Ticket, t.Fare, t.Cabin,
       e.code AS Embarked
FROM manifest_test t
LEFT JOIN v s ON s."column" = 'Sex' AND s.value = t.Sex
LEFT JOIN v e ON e."column" = 'Embarked' AND e.value = COALESCE(t.Embarked, 'S')
"""


def fill_missing_port(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing port of the labelled manifest filled with S, and where it was filled."""
    train = M.load_train(spark, folder)
    return train.select(
        M.KEY,
        F.coalesce(F.col("Embarked"), F.lit(M.PORT_FILL)).alias("Embarked"),
        F.col("Embarked").isNull().alias("filled"),
    )


FILL_MISSING_PORT_SQL = """
SELECT PassengerId, COALESCE(Embarked, 'S') AS Embarked, Embarked IS NULL AS filled FROM manifest_train
"""


def _both_manifests(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    train = M.load_train(spark, folder).select(*columns).withColumn("source", F.lit("train"))
    test = M.load_test(spark, folder).select(*columns).withColumn("source", F.lit("test"))
    return train.unionByName(test)


def impute_age_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing age of both manifests filled with 25 and all ages truncated."""
    both = _both_manifests(spark, folder, [M.KEY, "Age"])
    return both.select(M.KEY, "source", S.cleaned_age("Age", M.AGE_FILL).alias("Age"))


IMPUTE_AGE_CONSTANT_SQL = f"""
SELECT PassengerId, 'train' AS source, {CLEAN_AGE_SQL} AS Age FROM manifest_train
UNION ALL SELECT PassengerId, 'test', {CLEAN_AGE_SQL} FROM manifest_test
"""


def impute_age_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ages filled by class (38, 29, else 25) and all ages truncated, for both manifests."""
    both = _both_manifests(spark, folder, [M.KEY, "Pclass", "Age"])
    age = S.fill_by_group("Age", "Pclass", M.AGE_FILL_BY_CLASS, M.AGE_FILL).cast("long")
    return both.select(M.KEY, "source", age.alias("Age"))


_BY_CLASS_AGE_SQL = (
    "CAST(TRUNC(COALESCE(CASE WHEN isnan(Age) THEN NULL ELSE Age END, "
    "CASE WHEN Pclass = 1 THEN 38 WHEN Pclass = 2 THEN 29 ELSE 25 END)) AS BIGINT)"
)
IMPUTE_AGE_BY_CLASS_SQL = f"""
SELECT PassengerId, 'train' AS source, {_BY_CLASS_AGE_SQL} AS Age FROM manifest_train
UNION ALL SELECT PassengerId, 'test', {_BY_CLASS_AGE_SQL} FROM manifest_test
"""


def impute_age_class_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ages filled with the training mean age of the passenger's class, then truncated."""
    means = C.group_means(M.load_train(spark, folder), "Pclass", "Age", alias="fill")
    both = _both_manifests(spark, folder, [M.KEY, "Pclass", "Age"])
    filled = C.impute_with_group_means(both, means, "Pclass", "Age", alias="fill")
    return filled.select(M.KEY, "source", S.truncate_to_long("Age").alias("Age"), "fill")


IMPUTE_AGE_CLASS_MEAN_SQL = """
WITH m AS (SELECT Pclass, AVG(CASE WHEN isnan(Age) THEN NULL ELSE Age END) AS fill
           FROM manifest_train WHERE Pclass IS NOT NULL GROUP BY Pclass),
b AS (SELECT PassengerId, 'train' AS source, Pclass, Age FROM manifest_train
      UNION ALL SELECT PassengerId, 'test', Pclass, Age FROM manifest_test)
SELECT b.PassengerId, b.source,
       CAST(TRUNC(COALESCE(CASE WHEN isnan(b.Age) THEN NULL ELSE b.Age END, m.fill)) AS BIGINT) AS Age,
       CASE WHEN b.Age IS NULL OR isnan(b.Age) THEN m.fill END AS fill
FROM b LEFT JOIN m ON m.Pclass = b.Pclass
"""


def recode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sex labels Female and Male replaced by '0' and '1' (exact match), others untouched."""
    train = M.load_train(spark, folder)
    mapping = {k: str(v) for k, v in M.SEX_RECODE.items()}
    return train.select(
        M.KEY,
        S.replace_values("Sex", mapping, "string").alias("Sex"),
        S.is_replaced("Sex", mapping).alias("changed"),
    )


RECODE_VALUES_SQL = """
SELECT PassengerId, CASE WHEN Sex = 'Female' THEN '0' WHEN Sex = 'Male' THEN '1' ELSE Sex END AS Sex,
       COALESCE(Sex IN ('Female', 'Male'), false) AS changed
FROM manifest_train
"""


def clean_table(train: DataFrame, codes: dict) -> DataFrame:
    """The all-numeric cleaned training table (Name, Ticket and Cabin dropped)."""
    encoded = encode_manifest(train, codes)
    return encoded.select(
        M.KEY, M.LABEL, "Pclass", "Sex",
        S.cleaned_age("Age", M.AGE_FILL).alias("Age"),
        "SibSp", "Parch",
        S.nan_to_null("Fare").alias("Fare"),
        "Embarked",
    )


def clean_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled manifest filled, encoded and pruned into the cleaned training table."""
    train = M.load_train(spark, folder)
    return clean_table(train, _codes(spark, folder))


CLEAN_MANIFEST_SQL = f"""
WITH v AS ({VOCAB_SQL})
SELECT t.PassengerId, t.Survived, t.Pclass, s.code AS Sex, {CLEAN_AGE_SQL} AS Age, t.SibSp, t.Parch,
       CASE WHEN isnan(t.Fare) THEN NULL ELSE t.Fare END AS Fare, e.code AS Embarked
FROM manifest_train t
LEFT JOIN v s ON s."column" = 'Sex' AND s.value = t.Sex
LEFT JOIN v e ON e."column" = 'Embarked' AND e.value = COALESCE(t.Embarked, 'S')
"""


def run_clean_manifest(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Job: write the missing-value report of the raw table and the cleaned table under ``out_dir``."""
    from tablelens.operators.profile import missing_report

    train = M.load_train(spark, folder)
    report_path = os.path.join(out_dir, "missing_report")
    table_path = os.path.join(out_dir, "clean_manifest")
    sinks.write_table(missing_report(train, M.FLOAT_COLUMNS, top=None), report_path)
    sinks.write_table(clean_table(train, _codes(spark, folder)), table_path)
    return {"missing_report": report_path, "clean_manifest": table_path}


def prepared_tables(train: DataFrame, test: DataFrame, codes: dict) -> DataFrame:
    """Both manifests prepared identically with the training codes, marked by ``split``."""

    def prep(df: DataFrame, split: str) -> DataFrame:
        if M.LABEL not in df.columns:
            df = df.withColumn(M.LABEL, F.lit(None).cast("long"))
        enc = encode_manifest(df, codes)
        return enc.select(
            M.KEY, F.lit(split).alias("split"), M.LABEL, "Pclass", "Sex",
            S.cleaned_age("Age", M.AGE_FILL).alias("Age"), "SibSp", "Parch",
            S.nan_to_null("Fare").alias("Fare"), "Embarked",
            S.family_size("SibSp", "Parch").alias("FamSize"),
        )

    return prep(train, "train").unionByName(prep(test, "test"))


def prepare_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test manifests prepared identically, encodings learned from training only."""
    return prepared_tables(M.load_train(spark, folder), M.load_test(spark, folder), _codes(spark, folder))


PREPARE_TRAIN_TEST_SQL = f"""
WITH v AS ({VOCAB_SQL}),
b AS (SELECT PassengerId, 'train' AS split, Survived, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked FROM manifest_train
      UNION ALL SELECT PassengerId, 'test', CAST(NULL AS BIGINT), Pclass, Sex, Age, SibSp, Parch, Fare, Embarked
      FROM manifest_test)
SELECT b.PassengerId, b.split, b.Survived, b.Pclass, s.code AS Sex, {CLEAN_AGE_SQL} AS Age, b.SibSp, b.Parch,
       CASE WHEN isnan(b.Fare) THEN NULL ELSE b.Fare END AS Fare, e.code AS Embarked, b.SibSp + b.Parch AS FamSize
FROM b
LEFT JOIN v s ON s."column" = 'Sex' AND s.value = b.Sex
LEFT JOIN v e ON e."column" = 'Embarked' AND e.value = COALESCE(b.Embarked, 'S')
"""


def run_prepare_train_test(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Job: write the prepared training and test tables under ``out_dir``.

    The test manifest is encoded once before anything is written, so a value unknown to the training
    manifest fails the job without output.
    """
    both = prepare_train_test(spark, folder)
    both.where(F.col("split") == "test").agg(F.max("Sex"), F.max("Embarked")).collect()
    paths = {}
    for split in ("train", "test"):
        path = os.path.join(out_dir, f"prepared_{split}")
        sinks.write_table(both.where(F.col("split") == split), path)
        paths[split] = path
    return paths


def feature_table(df: DataFrame, codes: dict, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model table: codes, cleaned age, child flag, family size, fare per person and band, and columns to keep."""
    if M.LABEL not in df.columns:
        df = df.withColumn(M.LABEL, F.lit(None).cast("long"))
    enc = encode_manifest(df, codes).withColumn("Age", S.cleaned_age("Age", M.AGE_FILL))
    fpp = S.per_person("Fare", F.col("SibSp") + F.col("Parch"))
    return enc.select(
        M.KEY, M.LABEL, *keep, "Pclass", "Sex", "Age", "Embarked",
        S.flag_at_most("Age", M.CHILD_MAX_AGE).alias("Child"),
        S.family_size("SibSp", "Parch").alias("FamSize"),
        fpp.alias("Fare_Per_Person"),
        S.left_closed_band(fpp).alias("Fare_Group"),
    )


def model_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The final model table of the labelled manifest."""
    return feature_table(M.load_train(spark, folder), _codes(spark, folder))


MODEL_FEATURE_TABLE_SQL = f"""
WITH v AS ({VOCAB_SQL}),
f AS (SELECT t.PassengerId, t.Survived, t.Pclass, s.code AS Sex, {CLEAN_AGE_SQL} AS Age, e.code AS Embarked,
             t.SibSp + t.Parch AS FamSize,
             (CASE WHEN isnan(t.Fare) THEN NULL ELSE t.Fare END) / (t.SibSp + t.Parch + 1) AS Fare_Per_Person
      FROM manifest_train t
      LEFT JOIN v s ON s."column" = 'Sex' AND s.value = t.Sex
      LEFT JOIN v e ON e."column" = 'Embarked' AND e.value = COALESCE(t.Embarked, 'S'))
SELECT PassengerId, Survived, Pclass, Sex, Age, Embarked, CAST(CASE WHEN Age <= 5 THEN 1 ELSE 0 END AS BIGINT) AS Child,
       FamSize, Fare_Per_Person,
       CASE WHEN Fare_Per_Person IS NULL OR Fare_Per_Person < 0 THEN NULL
            WHEN Fare_Per_Person < 50 THEN '0-50' WHEN Fare_Per_Person < 100 THEN '50-100'
            WHEN Fare_Per_Person < 150 THEN '100-150' WHEN Fare_Per_Person < 300 THEN '150-300'
            WHEN Fare_Per_Person < 400 THEN '300-400' ELSE '400+' END AS Fare_Group
FROM f
"""


def run_model_feature_table(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Job: write the model table under ``out_dir``."""
    path = os.path.join(out_dir, "model_feature_table")
    sinks.write_table(model_feature_table(spark, folder), path)
    return path


def rows_missing_port(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled passengers whose port of embarkation is null, with all their columns."""
    return R.filter_null(M.load_train(spark, folder), "Embarked")


ROWS_MISSING_PORT_SQL = "SELECT * FROM manifest_train WHERE Embarked IS NULL"


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five smallest and five largest passengers by key, with every column."""
    return R.head_and_tail(M.load_train(spark, folder), M.KEY, 5)


PREVIEW_ROWS_SQL = """
WITH h AS (SELECT 'head' AS "end", CAST(ROW_NUMBER() OVER (ORDER BY PassengerId) AS BIGINT) AS position, *
           FROM manifest_train ORDER BY PassengerId LIMIT 5),
t AS (SELECT 'tail' AS "end", CAST(ROW_NUMBER() OVER (ORDER BY PassengerId DESC) AS BIGINT) AS position, *
      FROM manifest_train ORDER BY PassengerId DESC LIMIT 5)
SELECT * FROM h UNION ALL SELECT * FROM t WHERE PassengerId NOT IN (SELECT PassengerId FROM h)
"""
