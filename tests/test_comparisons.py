"""Drift, age fills, feature importance and the current manifest against SQL and plain Python."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from row_comparison import assert_same_rows, duck_rows
from tablelens.operators.drift import compare_columns
from tablelens.plans import segments as SG


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (SG.survival_by_ticket_group_size, SG.SURVIVAL_BY_TICKET_GROUP_SIZE_SQL),
    ],
)
def test_report_matches_sql(spark, request, where, report, sql):
    folder = request.getfixturevalue(where)
    assert_same_rows(report(spark, folder), *duck_rows(folder, sql))


def test_distance_matches_brute_force(spark):
    first = [(1.0, "a"), (1.0, "é"), (math.nan, None), (3.5, "Z"), (None, "a")]
    second = [(-0.0, "a"), (1.0, "only here"), (7.0, "Z"), (7.0, None)]
    kinds = "x double, t string"
    got = {r["column"]: r for r in compare_columns(spark.createDataFrame(first, kinds), spark.createDataFrame(second, kinds), ["x", "t"]).collect()}
    for k, column in enumerate("xt"):
        a, b = ([r[k] for r in rows if r[k] is not None and r[k] == r[k]] for rows in (first, second))
        share = lambda values, v: sum(x <= v for x in values) / len(values)
        assert got[column].distance == pytest.approx(max(abs(share(a, v) - share(b, v)) for v in a + b))
        assert got[column].first_missing_pct == pytest.approx(100 - 20 * len(a))
    assert compare_columns(spark.createDataFrame(first, kinds).where("x is null"), spark.createDataFrame(second, kinds), ["x"]).first().distance is None
