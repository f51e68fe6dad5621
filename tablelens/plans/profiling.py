"""Profiles and distributions of the manifests: schema, gaps, summaries, histograms, box plots.

Summary statistics use exact, distributed quartiles (or a single sketch for the approximate
variants), and chart data is computed over the whole table rather than drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import distributions as D
from tablelens.operators import profile as P
from tablelens.plans import cleaning as CL
from tablelens.plans import manifest as M
from tablelens.plans.segments import CLEAN_AGE_SQL, COMPANY_SQL, FARE_PER_PERSON_SQL

HIST_COLUMNS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
CORR_COLUMNS = ["Survived", "Age", "Sex", "SibSp", "Parch", "Pclass", "Embarked"]
CLEAN_COLUMNS = ["PassengerId", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]


def schema_info(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and, per column, position, type and present values of the labelled manifest."""
    return P.schema_info(M.load_train(spark, folder))


def _count_present_sql(c: str) -> str:
    return f"COUNT(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if c in M.FLOAT_COLUMNS else f"COUNT({c})"


SCHEMA_INFO_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS BIGINT) AS position, '{c}' AS \"column\", "
    f"'{'double' if c in M.FLOAT_COLUMNS else 'string' if c in M.TEXT_COLUMNS else 'bigint'}' AS type, "
    f"CAST({_count_present_sql(c)} AS BIGINT) AS non_missing, CAST(COUNT(*) AS BIGINT) AS rows FROM manifest_train"
    for i, c in enumerate(M.TRAIN_COLUMNS)
)


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five columns of the labelled manifest with the most missing values."""
    return P.missing_report(M.load_train(spark, folder), top=5)


def _missing_sql(c: str) -> str:
    cond = f"{c} IS NULL OR isnan({c})" if c in M.FLOAT_COLUMNS else f"{c} IS NULL"
    return f"SELECT '{c}' AS \"column\", CAST(COUNT(CASE WHEN {cond} THEN 1 END) AS BIGINT) AS missing, " \
           f"100.0 * COUNT(CASE WHEN {cond} THEN 1 END) / NULLIF(COUNT(*), 0) AS pct FROM manifest_train"


MISSING_REPORT_SQL = (
    "SELECT * FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY missing DESC, \"column\") AS BIGINT) AS rank, "
    "\"column\", missing, pct FROM (" + " UNION ALL ".join(_missing_sql(c) for c in M.TRAIN_COLUMNS) + ")) WHERE rank <= 5"
)


def null_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per passenger, a missing flag for every other column of the labelled manifest."""
    return P.null_matrix(M.load_train(spark, folder), M.KEY)


NULL_MATRIX_SQL = "SELECT PassengerId, " + ", ".join(
    (f"({c} IS NULL OR isnan({c})) AS {c}_missing" if c in M.FLOAT_COLUMNS else f"({c} IS NULL) AS {c}_missing")
    for c in M.TRAIN_COLUMNS if c != M.KEY
) + " FROM manifest_train"


def _describe_sql(source: str, columns: list[str], segment: str | None = None) -> str:
    parts = []
    seg_sel = f"{segment}, " if segment else ""
    seg_grp = f" GROUP BY {segment}" if segment else ""
    for c in columns:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT {seg_sel}'{c}' AS \"column\", CAST(COUNT({v}) AS BIGINT) AS count, AVG({v}) AS mean, "
            f"STDDEV_SAMP({v}) AS std, MIN({v}) AS min, QUANTILE_CONT({v}, 0.25) AS q25, "
            f"QUANTILE_CONT({v}, 0.5) AS q50, QUANTILE_CONT({v}, 0.75) AS q75, MAX({v}) AS max FROM {source}{seg_grp}"
        )
    return " UNION ALL ".join(parts)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics with exact interpolated quartiles for every numeric column."""
    return P.describe_numeric(M.load_train(spark, folder), M.NUMERIC_COLUMNS, exact=True)


DESCRIBE_NUMERIC_SQL = _describe_sql("manifest_train", M.NUMERIC_COLUMNS)


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric summary with approximate quartiles from one sketch, for very large tables."""
    return P.describe_numeric(M.load_train(spark, folder), M.NUMERIC_COLUMNS, exact=False)


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency for each text column."""
    return P.describe_categorical(M.load_train(spark, folder), M.TEXT_COLUMNS)


DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS count, CAST(COUNT(v) AS BIGINT) AS unique,
       ARG_MIN(v, (-n, v)) AS top, CAST(MAX(n) AS BIGINT) AS freq
FROM (SELECT {c} AS v, COUNT(*) AS n FROM manifest_train WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c in M.TEXT_COLUMNS
)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return CL.clean_manifest(spark, folder)


def describe_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every cleaned column for passengers alone and not alone."""
    clean = _clean(spark, folder).withColumn("company", M.company())
    return P.describe_numeric(clean, CLEAN_COLUMNS, segment="company", exact=True)


DESCRIBE_BY_COMPANY_SQL = _describe_sql(
    f"(SELECT *, {COMPANY_SQL} AS company FROM ({CL.CLEAN_MANIFEST_SQL}))", CLEAN_COLUMNS, "company"
)


def age_stats_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the cleaned age per sex, the oldest passenger's age as max."""
    train = M.with_clean_age(M.load_train(spark, folder)).where(F.col("Sex").isNotNull())
    out = P.describe_numeric(train, ["Age"], segment="Sex", exact=True)
    return out.drop("column")


AGE_STATS_BY_SEX_SQL = f"""
SELECT Sex, CAST(COUNT(a) AS BIGINT) AS count, AVG(a) AS mean, STDDEV_SAMP(a) AS std, MIN(a) AS min,
       QUANTILE_CONT(a, 0.25) AS q25, QUANTILE_CONT(a, 0.5) AS q50, QUANTILE_CONT(a, 0.75) AS q75, MAX(a) AS max
FROM (SELECT Sex, CAST({CLEAN_AGE_SQL} AS DOUBLE) AS a FROM manifest_train WHERE Sex IS NOT NULL) GROUP BY Sex
"""


def fare_per_person_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the ticket fare split over the travelling family."""
    train = M.load_train(spark, folder).withColumn("Fare_Per_Person", M.fare_per_person())
    return P.describe_numeric(train, ["Fare_Per_Person"], exact=True).drop("column")


FARE_PER_PERSON_STATS_SQL = f"""
SELECT CAST(COUNT(f) AS BIGINT) AS count, AVG(f) AS mean, STDDEV_SAMP(f) AS std, MIN(f) AS min,
       QUANTILE_CONT(f, 0.25) AS q25, QUANTILE_CONT(f, 0.5) AS q50, QUANTILE_CONT(f, 0.75) AS q75, MAX(f) AS max
FROM (SELECT {FARE_PER_PERSON_SQL} AS f FROM manifest_train)
"""


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise Pearson correlation of seven cleaned columns, in long form."""
    return P.corr_matrix(_clean(spark, folder), CORR_COLUMNS)


def _corr_pair_sql(x: str, y: str) -> str:
    if x == y:
        value = f"CASE WHEN REGR_SXX({y}, {x}) > 0 THEN 1.0 END"
    else:
        value = (
            f"CASE WHEN REGR_SXX({y}, {x}) > 0 AND REGR_SYY({y}, {x}) > 0 THEN GREATEST(-1.0, LEAST(1.0, "
            f"REGR_SXY({y}, {x}) / SQRT(REGR_SXX({y}, {x}) * REGR_SYY({y}, {x})))) END"
        )
    return f"SELECT '{x}' AS x, '{y}' AS y, CAST({value} AS DOUBLE) AS corr FROM c"


CORR_MATRIX_SQL = f"WITH c AS ({CL.CLEAN_MANIFEST_SQL}) " + " UNION ALL ".join(
    _corr_pair_sql(x, y) for x in CORR_COLUMNS for y in CORR_COLUMNS
)


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins per numeric column of the raw labelled manifest, empty bins kept."""
    long = P.stack_columns(M.load_train(spark, folder), HIST_COLUMNS)
    return D.histogram(long, "column", "value", 30)


def _histogram_sql(values_sql: str, key: str, bins: int) -> str:
    """Brute-force histogram: every value is compared with every bin's edges."""
    return f"""
WITH v AS ({values_sql}),
b AS (SELECT {key}, CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi
      FROM v WHERE x IS NOT NULL GROUP BY {key}),
g AS (SELECT b.{key}, CAST(i AS BIGINT) AS bin, b.lo + i * (b.hi - b.lo) / {float(bins)} AS lower,
             CASE WHEN i + 1 = {bins} THEN b.hi ELSE b.lo + (i + 1) * (b.hi - b.lo) / {float(bins)} END AS upper
      FROM b, range(0, {bins}) t(i))
SELECT g.{key}, g.bin, g.lower, g.upper, CAST(COUNT(v.x) AS BIGINT) AS count
FROM g LEFT JOIN v ON v.{key} = g.{key} AND v.x >= g.lower AND (v.x < g.upper OR (g.bin = {bins - 1} AND v.x <= g.upper))
GROUP BY g.{key}, g.bin, g.lower, g.upper
"""


NUMERIC_HISTOGRAMS_SQL = _histogram_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x "
        f"FROM manifest_train"
        for c in HIST_COLUMNS
    ),
    '"column"',
    30,
)


def age_histogram_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin cleaned-age histograms for passengers alone and not alone, each over its own range."""
    train = M.with_clean_age(M.load_train(spark, folder)).withColumn("company", M.company())
    return D.histogram(train, "company", "Age", 10)


AGE_HISTOGRAM_BY_COMPANY_SQL = _histogram_sql(
    f"SELECT {COMPANY_SQL} AS company, CAST({CLEAN_AGE_SQL} AS DOUBLE) AS x FROM manifest_train", "company", 10
)


def age_histogram_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin cleaned-age histograms per sex, each over its own range."""
    train = M.with_clean_age(M.load_train(spark, folder)).where(F.col("Sex").isNotNull())
    return D.histogram(train, "Sex", "Age", 10)


AGE_HISTOGRAM_BY_SEX_SQL = _histogram_sql(
    f"SELECT Sex, CAST({CLEAN_AGE_SQL} AS DOUBLE) AS x FROM manifest_train WHERE Sex IS NOT NULL", "Sex", 10
)


def _box_sql(values_sql: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} = q.{c}" for c in keys)
    return f"""
WITH v AS ({values_sql}),
q AS (SELECT {k}, COUNT(x) AS n, QUANTILE_CONT(x, 0.25) AS q1, QUANTILE_CONT(x, 0.5) AS median,
             QUANTILE_CONT(x, 0.75) AS q3 FROM v WHERE x IS NOT NULL GROUP BY {k}),
e AS (SELECT {", ".join("q." + c for c in keys)}, MIN(CASE WHEN v.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.x END) AS lw,
             MAX(CASE WHEN v.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END) AS hw
      FROM v JOIN q ON {on} WHERE v.x IS NOT NULL GROUP BY {", ".join("q." + c for c in keys)}),
w AS (SELECT q.*, LEAST(q.q1, e.lw) AS whisker_low, GREATEST(q.q3, e.hw) AS whisker_high
      FROM q JOIN e ON {" AND ".join(f"q.{c} = e.{c}" for c in keys)})
SELECT {", ".join("w." + c for c in keys)}, CAST(w.n AS BIGINT) AS count, w.q1, w.median, w.q3, w.q3 - w.q1 AS iqr,
       w.whisker_low, w.whisker_high,
       CAST(COUNT(CASE WHEN v.x < w.whisker_low OR v.x > w.whisker_high THEN 1 END) AS BIGINT) AS outliers
FROM w JOIN v ON {" AND ".join(f"v.{c} = w.{c}" for c in keys)} AND v.x IS NOT NULL
GROUP BY ALL
"""


_RAW_AGE_SQL = "CASE WHEN isnan(Age) THEN NULL ELSE Age END"


def age_box_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of the raw age per ticket class."""
    return D.box_stats(M.load_train(spark, folder), "Pclass", "Age")


AGE_BOX_BY_CLASS_SQL = _box_sql(
    f"SELECT Pclass, {_RAW_AGE_SQL} AS x FROM manifest_train WHERE Pclass IS NOT NULL", ["Pclass"]
)


def age_box_by_class_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of the cleaned age per ticket class and sex."""
    train = M.with_clean_age(M.load_train(spark, folder))
    return D.box_stats(train, ["Pclass", "Sex"], "Age")


AGE_BOX_BY_CLASS_SEX_SQL = _box_sql(
    f"SELECT Pclass, Sex, CAST({CLEAN_AGE_SQL} AS DOUBLE) AS x FROM manifest_train "
    "WHERE Pclass IS NOT NULL AND Sex IS NOT NULL",
    ["Pclass", "Sex"],
)


def age_outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled passengers whose raw age lies outside their class's box-plot whiskers."""
    out = D.outlier_rows(M.load_train(spark, folder), "Pclass", "Age", carry=[M.KEY, "Pclass"])
    return out.select(M.KEY, "Pclass", F.col("_x").alias("Age"), "whisker_low", "whisker_high")


AGE_OUTLIER_ROWS_SQL = f"""
WITH b AS ({AGE_BOX_BY_CLASS_SQL})
SELECT t.PassengerId, t.Pclass, t.Age, b.whisker_low, b.whisker_high
FROM manifest_train t JOIN b ON b.Pclass = t.Pclass
WHERE NOT isnan(t.Age) AND (t.Age < b.whisker_low OR t.Age > b.whisker_high)
"""


def age_quartiles_by_class_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the raw age per class from one sketch, with the exact count."""
    from tablelens.operators import quantiles as Q

    train = M.load_train(spark, folder).where(F.col("Pclass").isNotNull())
    return Q.approx_quantiles(train, "Pclass", "Age", (0.25, 0.5, 0.75), ("q25", "q50", "q75"))


def missing_share_by_key_range(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values per column in 100 equal-width passenger-key ranges."""
    return P.missing_share_by_key_range(M.load_train(spark, folder), M.KEY, 100)


MISSING_SHARE_BY_KEY_RANGE_SQL = "WITH b AS (SELECT MIN(PassengerId) AS lo, MAX(PassengerId) AS hi FROM manifest_train), " \
    "t AS (SELECT CAST(FLOOR((PassengerId - b.lo) * 100 / (b.hi - b.lo + 1)) AS BIGINT) AS range, * FROM manifest_train, b) " + \
    " UNION ALL ".join(
        f"SELECT range, '{c}' AS \"column\", MIN(PassengerId) AS first_key, MAX(PassengerId) AS last_key, "
        f"CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(CASE WHEN "
        + (f"{c} IS NULL OR isnan({c})" if c in M.FLOAT_COLUMNS else f"{c} IS NULL")
        + f" THEN 1 END) AS BIGINT) AS missing, COUNT(CASE WHEN "
        + (f"{c} IS NULL OR isnan({c})" if c in M.FLOAT_COLUMNS else f"{c} IS NULL")
        + f" THEN 1 END) / COUNT(*) AS share FROM t GROUP BY range"
        for c in M.TRAIN_COLUMNS if c != M.KEY
    )
