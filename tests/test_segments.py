import pytest

from tablelens.plans import segments as P
from row_comparison import assert_same_rows, duck_rows

CASES = [
    (P.survival_rate_by_class, P.SURVIVAL_RATE_BY_CLASS_SQL),
    (P.survival_rate_by_sex, P.SURVIVAL_RATE_BY_SEX_SQL),
    (P.survival_by_company, P.SURVIVAL_BY_COMPANY_SQL),
    (P.survival_by_age_group, P.SURVIVAL_BY_AGE_GROUP_SQL),
    (P.survival_rate_by_sex_age_group, P.SURVIVAL_RATE_BY_SEX_AGE_GROUP_SQL),
    (P.survival_rate_by_port_sex, P.SURVIVAL_RATE_BY_PORT_SEX_SQL),
    (P.survival_rate_by_child, P.SURVIVAL_RATE_BY_CHILD_SQL),
    (P.survival_rate_by_family_size, P.SURVIVAL_RATE_BY_FAMILY_SIZE_SQL),
    (P.survival_rate_by_fare_band, P.SURVIVAL_RATE_BY_FARE_BAND_SQL),
    (P.fare_band_counts, P.FARE_BAND_COUNTS_SQL),
    (P.child_count, P.CHILD_COUNT_SQL),
    (P.age_group_labels, P.AGE_GROUP_LABELS_SQL),
    (P.age_counts_by_class_sex, P.AGE_COUNTS_BY_CLASS_SEX_SQL),
    (P.mean_age_by_class, P.MEAN_AGE_BY_CLASS_SQL),
    (P.segment_survival_report, P.SEGMENT_SURVIVAL_REPORT_SQL),
    (P.port_pivot_by_sex_class, P.PORT_PIVOT_BY_SEX_CLASS_SQL),
    (P.female_survivor_pivot_by_age_bin, P.FEMALE_SURVIVOR_PIVOT_BY_AGE_BIN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    cols, rows = duck_rows(folder, sql)
    assert_same_rows(query(spark, folder), cols, rows)


def test_flagship_values_add_up(spark, mid_dir):
    rows = P.survival_rate_by_class(spark, mid_dir).collect()
    assert sum(r.total for r in rows) == spark.read.parquet(f"{mid_dir}/manifest_train.parquet").count()
    for r in rows:
        assert 0 <= r.survived <= r.total
        assert abs(r.survived_pct - 100.0 * r.survived / r.total) < 1e-9


def test_segment_totals_add_up(spark, small_dir):
    df = P.segment_survival_report(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/manifest_train.parquet").count()
    by_segment = {r.segment: r.t for r in df.groupBy("segment").agg({"total": "sum"}).withColumnRenamed("sum(total)", "t").collect()}
    assert by_segment["company"] == n
    assert by_segment["class"] == n
