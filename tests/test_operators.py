import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelens.functions import scalar as S
from tablelens.functions.hashing import portable_hash
from tablelens.operators import aggregate as A
from tablelens.operators import clean as C
from tablelens.operators import relational as R
from tablelens.plans import manifest as M
from tablelens.sources.csv_files import read_csv_table

NAN = float("nan")

# Ages: raw age, class, right-closed bin, constant fill, fill by class, decade group, child flag.
AGE_CASES = [
    (None, 1, None, 25, 38, "20-29", 0),
    (None, 2, None, 25, 29, "20-29", 0),
    (None, 3, None, 25, 25, "20-29", 0),
    (0.0, 3, None, 0, 0, "0-9", 1),
    (0.5, 3, "(0, 10]", 0, 0, "0-9", 1),
    (5.5, 2, "(0, 10]", 5, 5, "0-9", 1),
    (6.0, 2, "(0, 10]", 6, 6, "0-9", 0),
    (10.0, 1, "(0, 10]", 10, 10, "10-19", 0),
    (29.5, 3, "(20, 30]", 29, 29, "20-29", 0),
    (80.0, 1, "(70, 80]", 80, 80, "80-89", 0),
    (95.0, 1, None, 95, 95, "80-89", 0),
    (NAN, 2, None, 25, 29, "20-29", 0),
    (-1.0, 3, None, -1, -1, None, 1),
]


def test_age_edge_rows(spark):
    df = spark.createDataFrame([(a, c) for a, c, *_ in AGE_CASES], "Age double, Pclass long")
    clean = S.cleaned_age("Age", M.AGE_FILL)
    out = df.select(
        S.right_closed_bin("Age", M.AGE_BIN_EDGES).alias("bin"),
        clean.alias("c4"),
        S.fill_by_group("Age", "Pclass", M.AGE_FILL_BY_CLASS, M.AGE_FILL).cast("long").alias("c5"),
        S.decade_group(clean).alias("grp"),
        S.flag_at_most(clean, M.CHILD_MAX_AGE).alias("child"),
    ).collect()
    for row, (_, _, b, c4, c5, grp, child) in zip(out, AGE_CASES):
        assert (row.bin, row.c4, row.c5, row.grp, row.child) == (b, c4, c5, grp, child)


# Fares: fare, siblings, parents, company label, family size, fare per person, band.
FARE_CASES = [
    (0.0, 0, 0, "Alone", 0, 0.0, "0-50"),
    (100.0, 1, 0, "Not Alone", 1, 50.0, "50-100"),
    (400.0, 1, 2, "Not Alone", 3, 100.0, "100-150"),
    (300.0, 0, 1, "Not Alone", 1, 150.0, "150-300"),
    (300.0, 0, 0, "Alone", 0, 300.0, "300-400"),
    (400.0, 0, 0, "Alone", 0, 400.0, "400+"),
    (-1.0, 0, 0, "Alone", 0, -1.0, None),
    (None, 0, 0, "Alone", 0, None, None),
    (10.0, None, 1, "Alone", None, None, None),
    (NAN, 0, 0, "Alone", 0, None, None),
]


def test_fare_edge_rows(spark):
    df = spark.createDataFrame([c[:3] for c in FARE_CASES], "Fare double, SibSp long, Parch long")
    fpp = S.per_person("Fare", F.col("SibSp") + F.col("Parch"))
    out = df.select(
        S.company_label("SibSp", "Parch").alias("company"),
        S.family_size("SibSp", "Parch").alias("fam"),
        fpp.alias("fpp"),
        S.left_closed_band(fpp).alias("band"),
    ).collect()
    for row, (*_, company, fam, per, band) in zip(out, FARE_CASES):
        assert (row.company, row.fam, row.fpp, row.band) == (company, fam, per, band)


def test_drop_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    assert R.drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(KeyError):
        R.drop_columns(df, ["zzz"])


def test_joins_and_ordering(spark):
    a = spark.createDataFrame([(1, 10), (2, 20)], "k long, x long")
    b = spark.createDataFrame([(2, 200), (3, 300)], "k long, y long")
    assert sorted(tuple(r) for r in R.merge_on_key(a, b, ["k"]).collect()) == [(2, 20, 200)]
    assert len(R.align_on_key(a, b, ["k"]).collect()) == 3
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(20)], "k long, m double")
    top = R.top_k(df, "m", 3, "k").collect()
    assert [r.k for r in top] == [3, 7, 11]
    ends = {(r.end, r.position): r.k for r in R.head_and_tail(df.limit(7), "k", 5).collect()}
    assert len(ends) == 7 and ends[("head", 1)] == 0


def test_groups_drop_null_keys_and_sum_to_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 1), ("b", 1)], "g string, y long")
    sums = {r.g: r.y for r in A.group_sum(df, "g", "y").collect()}
    assert sums == {"a": 0, "b": 1}
    counts = {r.g: r.y for r in A.group_count(df, "g", "y").collect()}
    assert counts == {"a": 0, "b": 1}
    assert {r.g: r.size for r in A.group_size(df, "g").collect()} == {"a": 2, "b": 1}


def test_vocabulary_orders_by_code_point_and_rejects_unseen(spark):
    train = spark.createDataFrame([("s",), ("S",), ("S",), ("C",), (None,)], "Embarked string")
    codes = C.collect_vocabulary(C.vocabulary(train, ["Embarked"]))
    assert codes == {"Embarked": {"C": 0, "S": 1, "s": 2}}
    test = spark.createDataFrame([("Q",)], "Embarked string")
    with pytest.raises(Exception):
        C.encode(test, codes).collect()


def test_portable_hash_values(spark):
    df = spark.createDataFrame([(1,), (2147483647,), (9_000_000_000,)], "k long")
    got = [r.u for r in df.select(portable_hash("k").alias("u")).collect()]
    m = 2147483647
    for k, u in zip([1, 2147483647, 9_000_000_000], got):
        a = ((k % m) * 1103515245 + 12345) % m
        assert u == (a * a) % m


def test_csv_missing_tokens_and_bad_numbers(spark):
    # Made-up CSV text for the test: a quoted comma, a doubled quote, an empty field and NA.
    folder = tempfile.mkdtemp(prefix="csv-tokens-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write('id,name,age\n1,"Doe, ""Jo""",NA\n2,,abc\n3,Roe,4.5\n')
    got = sorted(tuple(r) for r in read_csv_table(spark, folder, "id long, name string, age double").collect())
    assert got == [(1, 'Doe, "Jo"', None), (2, None, None), (3, "Roe", 4.5)]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from tablelens.plans import segments as SG

    train = spark.read.parquet(f"{small_dir}/manifest_train.parquet")
    a = SG.segment_report(SG.segment_columns(train)).collect()
    b = SG.segment_report(SG.segment_columns(train.repartition(13))).collect()
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
    assert not any(math.isnan(r.survived_pct) for r in a)
