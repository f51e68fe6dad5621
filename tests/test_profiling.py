import pytest

from tablelens.plans import profiling as P
from tablelens.plans import cleaning as CL
from row_comparison import assert_same_rows, duck_rows

CASES = [
    (P.schema_info, P.SCHEMA_INFO_SQL),
    (P.missing_report, P.MISSING_REPORT_SQL),
    (P.null_matrix, P.NULL_MATRIX_SQL),
    (P.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    (P.describe_categorical, P.DESCRIBE_CATEGORICAL_SQL),
    (P.describe_by_company, P.DESCRIBE_BY_COMPANY_SQL),
    (P.age_stats_by_sex, P.AGE_STATS_BY_SEX_SQL),
    (P.fare_per_person_stats, P.FARE_PER_PERSON_STATS_SQL),
    (P.corr_matrix, P.CORR_MATRIX_SQL),
    (P.numeric_histograms, P.NUMERIC_HISTOGRAMS_SQL),
    (P.age_histogram_by_company, P.AGE_HISTOGRAM_BY_COMPANY_SQL),
    (P.age_histogram_by_sex, P.AGE_HISTOGRAM_BY_SEX_SQL),
    (P.age_box_by_class, P.AGE_BOX_BY_CLASS_SQL),
    (P.age_box_by_class_sex, P.AGE_BOX_BY_CLASS_SEX_SQL),
    (P.age_outlier_rows, P.AGE_OUTLIER_ROWS_SQL),
    (P.missing_share_by_key_range, P.MISSING_SHARE_BY_KEY_RANGE_SQL),
    (CL.label_vocabulary, CL.LABEL_VOCABULARY_SQL),
    (CL.encode_test_manifest, CL.ENCODE_TEST_MANIFEST_SQL),
    (CL.fill_missing_port, CL.FILL_MISSING_PORT_SQL),
    (CL.impute_age_constant, CL.IMPUTE_AGE_CONSTANT_SQL),
    (CL.impute_age_by_class, CL.IMPUTE_AGE_BY_CLASS_SQL),
    (CL.impute_age_class_mean, CL.IMPUTE_AGE_CLASS_MEAN_SQL),
    (CL.recode_values, CL.RECODE_VALUES_SQL),
    (CL.clean_manifest, CL.CLEAN_MANIFEST_SQL),
    (CL.prepare_train_test, CL.PREPARE_TRAIN_TEST_SQL),
    (CL.model_feature_table, CL.MODEL_FEATURE_TABLE_SQL),
    (CL.rows_missing_port, CL.ROWS_MISSING_PORT_SQL),
    (CL.preview_rows, CL.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    cols, rows = duck_rows(folder, sql)
    assert_same_rows(query(spark, folder), cols, rows)
