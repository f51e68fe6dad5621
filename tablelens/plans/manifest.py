"""The passenger-manifest data model: table names, columns, constants and shared derivations.

Every report in ``tablelens.plans`` starts from these loaders, so the cleaning rules live in one
place: NaN counts as missing, a missing age becomes 25 and every age is truncated to whole years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions import scalar as S
from tablelens.sources.tables import read_table

TRAIN = "manifest_train"
TEST = "manifest_test"
CSV_LINES = "manifest_csv_lines"
PATCHES = "cell_patches"
PORTS = "ports"

KEY = "PassengerId"
LABEL = "Survived"
# Columns of the labelled manifest in table order; the unlabelled one lacks Survived.
TRAIN_COLUMNS = [
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age",
    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked",
]
TEST_COLUMNS = [c for c in TRAIN_COLUMNS if c != LABEL]
NUMERIC_COLUMNS = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
TEXT_COLUMNS = ["Name", "Sex", "Ticket", "Cabin", "Embarked"]
FLOAT_COLUMNS = ["Age", "Fare"]

# Age used for every missing age, as the project's fill really behaves.
AGE_FILL = 25.0
# Age fill per ticket class that the project meant to use; other classes get AGE_FILL.
AGE_FILL_BY_CLASS = {1: 38.0, 2: 29.0}
# Port code used for a missing port of embarkation (Southampton).
PORT_FILL = "S"
# Children are passengers whose cleaned age is at most this many years.
CHILD_MAX_AGE = 5
# Labels of the child flag in charts: 1 and 0.
CHILD_LABELS = {1: "Under 5yrs", 0: "Over 5yrs"}
# Right-closed raw-age bins (0, 10], (10, 20], ..., (80, 90].
AGE_BIN_EDGES = tuple(range(0, 100, 10))
# Port codes in pivot column order.
PORT_CODES = ["C", "Q", "S"]
# Sex labels as the recode mapping in the project lists them.
SEX_RECODE = {"Female": 0, "Male": 1}
# The seven model features, in model order.
FEATURES = ["Pclass", "Sex", "Age", "Embarked", "Child", "FamSize", "Fare_Per_Person"]


def load_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRAIN)


def load_test(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEST)


def load_ports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PORTS)


def with_clean_age(df: DataFrame, name: str = "Age") -> DataFrame:
    """Replace ``Age`` with the cleaned age: null or NaN becomes 25, then truncated to a long."""
    return df.withColumn(name, S.cleaned_age("Age", AGE_FILL))


def age_group(age: str = "Age"):
    """Decade label of an already cleaned age."""
    return S.decade_group(age, top=80)


def company(df_sibsp: str = "SibSp", df_parch: str = "Parch"):
    return S.company_label(df_sibsp, df_parch)


def fare_per_person():
    return S.per_person("Fare", F.col("SibSp") + F.col("Parch"))
