from datetime import datetime

import pytest
from row_comparison import assert_same_rows, duck_rows

from tablelens.plans import history as H
from tablelens.plans import matched


def test_versions_begin_with_changes_only(spark):
    """Made-up deliveries of one passenger: a repeat, a lost value, a return to the first values."""
    kind = ", ".join(f"{c} {'double' if c in ('Age', 'Fare') else 'long' if c in ('Survived', 'Pclass', 'SibSp', 'Parch') else 'string'}" for c in H.VALUES)
    values = ("train", 1, 2, "Doe, Ms. A", "female", 30.0, 0, 0, "T1", 9.5, None, "S")
    other = values[:5] + (None,) + values[6:11] + ("Q",)
    days = [(1, values), (2, values), (3, other), (3, other), (4, values)]
    rows = [(7, *v, datetime(2026, 3, day), "a.csv", 2) for day, v in days]
    got = H.passenger_versions(spark.createDataFrame(rows, f"PassengerId long, {kind}, landed_at timestamp, file_name string, line_no long")).collect()
    found = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.changed, r.Age) for r in sorted(got, key=lambda r: r.version)]
    assert found == [(1, 1, 3, None, 30.0), (2, 3, 4, "Age,Embarked", None), (3, 4, None, "Age,Embarked", 30.0)]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matched_survival_equals_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(matched.matched_survival_report(spark, folder), *duck_rows(folder, matched.MATCHED_SURVIVAL_REPORT_SQL))


def test_matched_survival_compares_passengers_who_are_otherwise_alike(spark):
    rows = [("1", "f", 1), ("1", "f", 0), ("2", "f", 0), ("2", "m", 1), ("3", "m", None), ("4", "x", 1), (None, "f", 1)]
    got = matched.matched_outcomes(spark.createDataFrame(rows, "class string, sex string, hit long"), ["class", "sex"], "hit")
    found = {(r.segment, r.value): tuple(r)[2:] for r in got.collect()}
    assert found["class", "1"] == (2, 2, 50.0, 0.0)
    assert found["class", "2"] == (2, 2, 50.0, 25.0)
    assert found["class", "4"] == (1, 0, None, None)
