"""Outcome by segment: survival counts, rates and pivots of the labelled manifest.

Each report is a single grouped aggregate over the columns it needs, so the Parquet scan reads
only those columns and every task combines its rows before the shuffle. Small dimension data
(ports, the list of age bins) is joined after aggregation, when both sides are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions import scalar as S
from tablelens.operators import aggregate as A
from tablelens.plans import manifest as M

# SQL fragments shared by the reference queries below (DuckDB dialect).
CLEAN_AGE_SQL = "CAST(TRUNC(COALESCE(CASE WHEN isnan(Age) THEN NULL ELSE Age END, 25)) AS BIGINT)"
AGE_GROUP_OF_CLEAN_AGE_SQL = (
    f"CASE WHEN {CLEAN_AGE_SQL} < 0 THEN NULL WHEN {CLEAN_AGE_SQL} >= 80 THEN '80-89' "
    f"ELSE CAST(({CLEAN_AGE_SQL} // 10) * 10 AS VARCHAR) || '-' || "
    f"CAST(({CLEAN_AGE_SQL} // 10) * 10 + 9 AS VARCHAR) END"
)
FARE_PER_PERSON_SQL = "(CASE WHEN isnan(Fare) THEN NULL ELSE Fare END) / (SibSp + Parch + 1)"
FARE_GROUP_SQL = (
    f"CASE WHEN {FARE_PER_PERSON_SQL} IS NULL OR {FARE_PER_PERSON_SQL} < 0 THEN NULL "
    f"WHEN {FARE_PER_PERSON_SQL} < 50 THEN '0-50' WHEN {FARE_PER_PERSON_SQL} < 100 THEN '50-100' "
    f"WHEN {FARE_PER_PERSON_SQL} < 150 THEN '100-150' WHEN {FARE_PER_PERSON_SQL} < 300 THEN '150-300' "
    f"WHEN {FARE_PER_PERSON_SQL} < 400 THEN '300-400' ELSE '400+' END"
)
COMPANY_SQL = "CASE WHEN SibSp + Parch >= 1 THEN 'Not Alone' ELSE 'Alone' END"


def survival_rate_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors, labelled total and survival percent per ticket class (the flagship comparison)."""
    train = M.load_train(spark, folder)
    return A.outcome_rate(train, "Pclass", M.LABEL, count_rows=False)


SURVIVAL_RATE_BY_CLASS_SQL = """
SELECT Pclass, CAST(COALESCE(SUM(Survived), 0) AS BIGINT) AS survived,
       CAST(COUNT(Survived) AS BIGINT) AS total,
       100.0 * SUM(Survived) / NULLIF(COUNT(Survived), 0) AS survived_pct
FROM manifest_train WHERE Pclass IS NOT NULL GROUP BY Pclass
"""


def survival_by_ticket_group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors, total and percent by how many passengers of both manifests share a ticket."""
    labelled = M.load_train(spark, folder).select("Ticket", M.LABEL, F.lit(1).alias("labelled"))
    others = M.load_test(spark, folder).select("Ticket", F.lit(None).cast("long").alias(M.LABEL), F.lit(0).alias("labelled"))
    tickets = labelled.unionByName(others).groupBy("Ticket").agg(
        F.count(F.lit(1)).alias("group_size"), F.coalesce(F.sum(M.LABEL), F.lit(0)).alias("survived"), F.sum("labelled").alias("total")
    )
    sizes = tickets.where("total > 0").groupBy("group_size").agg(F.sum("survived").alias("survived"), F.sum("total").alias("total"))
    return sizes.withColumn("survived_pct", S.percent_of("survived", "total"))


SURVIVAL_BY_TICKET_GROUP_SIZE_SQL = """
WITH sizes AS (SELECT Ticket, COUNT(*) AS group_size
               FROM (SELECT Ticket FROM manifest_train UNION ALL SELECT Ticket FROM manifest_test) GROUP BY Ticket)
SELECT group_size, CAST(COALESCE(SUM(Survived), 0) AS BIGINT) AS survived, COUNT(*) AS total, 100.0 * COALESCE(SUM(Survived), 0) / COUNT(*) AS survived_pct
FROM manifest_train JOIN sizes ON manifest_train.Ticket IS NOT DISTINCT FROM sizes.Ticket GROUP BY group_size
"""


def survival_rate_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors, total rows and survival percent per sex as stored."""
    train = M.load_train(spark, folder)
    return A.outcome_rate(train, "Sex", M.LABEL, count_rows=True)


SURVIVAL_RATE_BY_SEX_SQL = """
SELECT Sex, CAST(COALESCE(SUM(Survived), 0) AS BIGINT) AS survived, CAST(COUNT(*) AS BIGINT) AS total,
       100.0 * COALESCE(SUM(Survived), 0) / COUNT(*) AS survived_pct
FROM manifest_train WHERE Sex IS NOT NULL GROUP BY Sex
"""


def survival_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors, total and percent for passengers alone versus with relatives aboard."""
    train = M.load_train(spark, folder).withColumn("company", M.company())
    return A.outcome_rate(train, "company", M.LABEL, count_rows=True)


SURVIVAL_BY_COMPANY_SQL = f"""
SELECT {COMPANY_SQL} AS company, CAST(COALESCE(SUM(Survived), 0) AS BIGINT) AS survived,
       CAST(COUNT(*) AS BIGINT) AS total, 100.0 * COALESCE(SUM(Survived), 0) / COUNT(*) AS survived_pct
FROM manifest_train GROUP BY 1
"""


def survival_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors and total per decade group of the cleaned age."""
    train = M.with_clean_age(M.load_train(spark, folder)).withColumn("Age_Group", M.age_group())
    return A.outcome_rate(train, "Age_Group", M.LABEL, count_rows=True, pct=None)


SURVIVAL_BY_AGE_GROUP_SQL = f"""
SELECT {AGE_GROUP_OF_CLEAN_AGE_SQL} AS Age_Group, CAST(COALESCE(SUM(Survived), 0) AS BIGINT) AS survived,
       CAST(COUNT(*) AS BIGINT) AS total
FROM manifest_train WHERE {AGE_GROUP_OF_CLEAN_AGE_SQL} IS NOT NULL GROUP BY 1
"""


def survival_rate_by_sex_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Mean survival per (sex, decade age group) pair that occurs."""
    train = M.with_clean_age(M.load_train(spark, folder)).withColumn("Age_Group", M.age_group())
    return A.rate_by_category(train, ["Sex", "Age_Group"], M.LABEL)


SURVIVAL_RATE_BY_SEX_AGE_GROUP_SQL = f"""
SELECT Sex, {AGE_GROUP_OF_CLEAN_AGE_SQL} AS Age_Group, AVG(Survived) AS rate,
       CAST(COUNT(*) AS BIGINT) AS passengers
FROM manifest_train
WHERE Sex IS NOT NULL AND {AGE_GROUP_OF_CLEAN_AGE_SQL} IS NOT NULL AND Survived IS NOT NULL
GROUP BY 1, 2
"""


def survival_rate_by_port_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Mean survival per (port, sex), missing ports filled with S, with the ports' display names."""
    train = M.load_train(spark, folder).withColumn(
        "port_code", F.coalesce(F.col("Embarked"), F.lit(M.PORT_FILL))
    )
    rates = A.rate_by_category(train, ["port_code", "Sex"], M.LABEL)
    ports = M.load_ports(spark, folder).select("port_code", "port_name")
    return rates.join(ports, "port_code", "left").select(
        "port_code", "port_name", "Sex", "rate", "passengers"
    )


SURVIVAL_RATE_BY_PORT_SEX_SQL = """
SELECT r.port_code, p.port_name, r.Sex, r.rate, r.passengers FROM (
  SELECT COALESCE(Embarked, 'S') AS port_code, Sex, AVG(Survived) AS rate,
         CAST(COUNT(*) AS BIGINT) AS passengers
  FROM manifest_train WHERE Sex IS NOT NULL AND Survived IS NOT NULL GROUP BY 1, 2
) r LEFT JOIN ports p ON p.port_code = r.port_code
"""


def survival_rate_by_child(spark: SparkSession, folder: str) -> DataFrame:
    """Mean survival of children (cleaned age of five or under) versus everyone else."""
    train = M.with_clean_age(M.load_train(spark, folder)).withColumn(
        "Child", S.flag_at_most("Age", M.CHILD_MAX_AGE)
    )
    rates = A.rate_by_category(train, "Child", M.LABEL)
    label = S.replace_values("Child", M.CHILD_LABELS, "string")
    return rates.select("Child", label.alias("label"), "rate", "passengers")


SURVIVAL_RATE_BY_CHILD_SQL = f"""
SELECT CAST(CASE WHEN {CLEAN_AGE_SQL} <= 5 THEN 1 ELSE 0 END AS BIGINT) AS Child,
       CASE WHEN {CLEAN_AGE_SQL} <= 5 THEN 'Under 5yrs' ELSE 'Over 5yrs' END AS label,
       AVG(Survived) AS rate, CAST(COUNT(*) AS BIGINT) AS passengers
FROM manifest_train WHERE Survived IS NOT NULL GROUP BY 1, 2
"""


def survival_rate_by_family_size(spark: SparkSession, folder: str) -> DataFrame:
    """Mean survival per number of relatives aboard."""
    train = M.load_train(spark, folder).withColumn("FamSize", S.family_size("SibSp", "Parch"))
    return A.rate_by_category(train, "FamSize", M.LABEL)


SURVIVAL_RATE_BY_FAMILY_SIZE_SQL = """
SELECT SibSp + Parch AS FamSize, AVG(Survived) AS rate, CAST(COUNT(*) AS BIGINT) AS passengers
FROM manifest_train WHERE SibSp + Parch IS NOT NULL AND Survived IS NOT NULL GROUP BY 1
"""


def _with_fare_group(df: DataFrame) -> DataFrame:
    return df.withColumn("Fare_Group", S.left_closed_band(M.fare_per_person()))


def survival_rate_by_fare_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean survival per fare-per-person band, with the bands ranked by how many rows they hold."""
    train = _with_fare_group(M.load_train(spark, folder)).where(F.col("Fare_Group").isNotNull())
    agg = train.groupBy("Fare_Group").agg(
        F.avg(M.LABEL).alias("rate"),
        F.count(M.LABEL).alias("passengers"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # One row per band: the ranking window sees at most six rows.
    w = Window.orderBy(F.desc("_rows"), F.asc("Fare_Group"))
    return agg.select("Fare_Group", "rate", "passengers", F.row_number().over(w).cast("long").alias("position"))


SURVIVAL_RATE_BY_FARE_BAND_SQL = f"""
SELECT Fare_Group, rate, passengers,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, Fare_Group) AS BIGINT) AS position
FROM (SELECT {FARE_GROUP_SQL} AS Fare_Group, AVG(Survived) AS rate,
             CAST(COUNT(Survived) AS BIGINT) AS passengers, COUNT(*) AS n
      FROM manifest_train WHERE {FARE_GROUP_SQL} IS NOT NULL GROUP BY 1)
"""


def fare_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per fare-per-person band, most populous first."""
    train = _with_fare_group(M.load_train(spark, folder))
    return A.value_counts(train, "Fare_Group", count="passengers", rank="rank")


FARE_BAND_COUNTS_SQL = f"""
SELECT Fare_Group, passengers,
       CAST(ROW_NUMBER() OVER (ORDER BY passengers DESC, Fare_Group) AS BIGINT) AS rank
FROM (SELECT {FARE_GROUP_SQL} AS Fare_Group, CAST(COUNT(*) AS BIGINT) AS passengers
      FROM manifest_train WHERE {FARE_GROUP_SQL} IS NOT NULL GROUP BY 1)
"""


def child_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of passengers flagged as children, and of all passengers."""
    train = M.with_clean_age(M.load_train(spark, folder)).withColumn(
        "Child", S.flag_at_most("Age", M.CHILD_MAX_AGE)
    )
    return train.agg(
        F.coalesce(F.sum("Child"), F.lit(0)).cast("long").alias("children"),
        F.count(F.lit(1)).alias("passengers"),
    )


CHILD_COUNT_SQL = f"""
SELECT CAST(COALESCE(SUM(CASE WHEN {CLEAN_AGE_SQL} <= 5 THEN 1 ELSE 0 END), 0) AS BIGINT) AS children,
       CAST(COUNT(*) AS BIGINT) AS passengers
FROM manifest_train
"""


def age_group_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The decade labels that occur, in text order, as used to order survival charts."""
    train = M.with_clean_age(M.load_train(spark, folder)).select(M.age_group().alias("Age_Group"))
    labels = A.distinct_values(train, "Age_Group")
    # At most nine labels reach this window.
    w = Window.orderBy("Age_Group")
    return labels.select(F.row_number().over(w).cast("long").alias("position"), "Age_Group")


AGE_GROUP_LABELS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Age_Group) AS BIGINT) AS position, Age_Group
FROM (SELECT DISTINCT {AGE_GROUP_OF_CLEAN_AGE_SQL} AS Age_Group FROM manifest_train)
WHERE Age_Group IS NOT NULL
"""


def age_counts_by_class_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers at each cleaned age per class and sex: the data behind a swarm plot."""
    train = M.with_clean_age(M.load_train(spark, folder))
    return A.group_size(train, ["Pclass", "Sex", "Age"], alias="passengers")


AGE_COUNTS_BY_CLASS_SEX_SQL = f"""
SELECT Pclass, Sex, {CLEAN_AGE_SQL} AS Age, CAST(COUNT(*) AS BIGINT) AS passengers
FROM manifest_train WHERE Pclass IS NOT NULL AND Sex IS NOT NULL GROUP BY 1, 2, 3
"""


def mean_age_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Mean raw age per class (null and NaN skipped) and the number of ages behind it."""
    train = M.load_train(spark, folder).withColumn("Age", S.nan_to_null("Age"))
    return A.group_mean(train, "Pclass", "Age", alias="mean_age", count_alias="ages")


MEAN_AGE_BY_CLASS_SQL = """
SELECT Pclass, AVG(CASE WHEN isnan(Age) THEN NULL ELSE Age END) AS mean_age,
       CAST(COUNT(CASE WHEN isnan(Age) THEN NULL ELSE Age END) AS BIGINT) AS ages
FROM manifest_train WHERE Pclass IS NOT NULL GROUP BY Pclass
"""


SEGMENTS = ["class", "sex", "company", "age_group"]


def segment_report(df: DataFrame, outcome: str = M.LABEL) -> DataFrame:
    """Survivors, deaths, totals and percent for every segment in one grouping-sets aggregate.

    ``df`` carries one string column per segment in ``SEGMENTS``. Spark expands each row once per
    segment inside the scan stage and aggregates partially before the single shuffle.
    """
    sets = [[s] for s in SEGMENTS]
    agg = df.groupingSets(sets, *SEGMENTS).agg(
        F.coalesce(F.sum(outcome), F.lit(0)).cast("long").alias("survived"),
        F.count(F.lit(1)).alias("total"),
        F.grouping_id().alias("_gid"),
    )
    n = len(SEGMENTS)
    segment = None
    value = None
    for i, name in enumerate(SEGMENTS):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
        value = F.when(cond, F.col(name)) if value is None else value.when(cond, F.col(name))
    return (
        agg.select(segment.alias("segment"), value.alias("value"), "survived", "total")
        .where(F.col("value").isNotNull())
        .select(
            "segment", "value", "survived", "total",
            (F.col("total") - F.col("survived")).alias("died"),
            S.percent_of("survived", "total").alias("survived_pct"),
        )
    )


def segment_columns(df: DataFrame) -> DataFrame:
    """The four segment columns of a manifest with a raw ``Age``, plus the outcome."""
    return df.select(
        F.col("Pclass").cast("string").alias("class"),
        F.col("Sex").alias("sex"),
        M.company().alias("company"),
        S.decade_group(S.cleaned_age("Age", M.AGE_FILL), top=80).alias("age_group"),
        F.col(M.LABEL),
    )


def segment_survival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Survival by class, sex, company and age group in one report."""
    return segment_report(segment_columns(M.load_train(spark, folder)))


SEGMENT_SURVIVAL_REPORT_SQL = f"""
WITH s AS (
  SELECT CAST(Pclass AS VARCHAR) AS class, Sex AS sex, {COMPANY_SQL} AS company,
         {AGE_GROUP_OF_CLEAN_AGE_SQL} AS age_group, Survived FROM manifest_train
), u AS (
  SELECT 'class' AS segment, class AS value, Survived FROM s UNION ALL
  SELECT 'sex', sex, Survived FROM s UNION ALL
  SELECT 'company', company, Survived FROM s UNION ALL
  SELECT 'age_group', age_group, Survived FROM s
)
SELECT segment, value, CAST(COALESCE(SUM(Survived), 0) AS BIGINT) AS survived, CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) - COALESCE(SUM(Survived), 0) AS BIGINT) AS died,
       100.0 * COALESCE(SUM(Survived), 0) / COUNT(*) AS survived_pct
FROM u WHERE value IS NOT NULL GROUP BY segment, value
"""


def port_pivot_by_sex_class(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled passengers by sex and class, spread across ports C, Q and S (empty cells null)."""
    train = M.load_train(spark, folder)
    return A.pivot_count(train, ["Sex", "Pclass"], "Embarked", M.PORT_CODES, M.LABEL)


PORT_PIVOT_BY_SEX_CLASS_SQL = """
SELECT Sex, Pclass,
       CAST(NULLIF(COUNT(CASE WHEN Embarked = 'C' THEN Survived END), 0) AS BIGINT) AS C,
       CAST(NULLIF(COUNT(CASE WHEN Embarked = 'Q' THEN Survived END), 0) AS BIGINT) AS Q,
       CAST(NULLIF(COUNT(CASE WHEN Embarked = 'S' THEN Survived END), 0) AS BIGINT) AS S
FROM manifest_train WHERE Sex IS NOT NULL AND Pclass IS NOT NULL AND Embarked IN ('C', 'Q', 'S')
GROUP BY Sex, Pclass
HAVING COUNT(Survived) > 0
"""


def binned_pivot(df: DataFrame, bin_col: str, bins: list[str], index: str, column: str, values: list[str]) -> DataFrame:
    """Counts per (bin, index) spread over ``values`` of ``column``, with every bin of every
    occurring index value shown and empty cells 0.

    The grid comes from exploding the bin labels next to the distinct index values, so no join
    multiplies data rows; the counts are then left-joined onto that small grid.
    """
    counts = A.pivot_count(df, [bin_col, index], column, values, bin_col, empty_as_zero=True)
    grid = (
        df.where(F.col(index).isNotNull()).select(index).distinct()
        .select(F.explode(F.array(*[F.lit(b) for b in bins])).alias(bin_col), index)
    )
    out = grid.join(counts, [bin_col, index], "left")
    return out.select(bin_col, index, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values])


def female_survivor_pivot_by_age_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Female survivors by right-closed raw-age bin and class, spread across ports, zeros shown."""
    train = M.load_train(spark, folder)
    kept = (
        train.where((F.col(M.LABEL) == 1) & (F.col("Sex") == "female"))
        .withColumn("age_bin", S.right_closed_bin("Age", M.AGE_BIN_EDGES))
        .where(F.col("age_bin").isNotNull())
    )
    labels = S.right_closed_bin_labels(M.AGE_BIN_EDGES)
    return binned_pivot(kept, "age_bin", labels, "Pclass", "Embarked", M.PORT_CODES)


FEMALE_SURVIVOR_PIVOT_BY_AGE_BIN_SQL = """
WITH kept AS (
  SELECT CASE WHEN Age > 0 AND Age <= 90 AND NOT isnan(Age) THEN
              '(' || CAST(CAST(CEIL(Age / 10) * 10 - 10 AS BIGINT) AS VARCHAR) || ', '
              || CAST(CAST(CEIL(Age / 10) * 10 AS BIGINT) AS VARCHAR) || ']' END AS age_bin,
         Pclass, Embarked
  FROM manifest_train WHERE Survived = 1 AND Sex = 'female'
), k AS (SELECT * FROM kept WHERE age_bin IS NOT NULL),
bins AS (SELECT '(' || CAST(i * 10 AS VARCHAR) || ', ' || CAST(i * 10 + 10 AS VARCHAR) || ']' AS age_bin
         FROM range(0, 9) t(i)),
grid AS (SELECT b.age_bin, c.Pclass FROM bins b, (SELECT DISTINCT Pclass FROM k WHERE Pclass IS NOT NULL) c)
SELECT g.age_bin, g.Pclass,
       CAST(COUNT(CASE WHEN k.Embarked = 'C' THEN 1 END) AS BIGINT) AS C,
       CAST(COUNT(CASE WHEN k.Embarked = 'Q' THEN 1 END) AS BIGINT) AS Q,
       CAST(COUNT(CASE WHEN k.Embarked = 'S' THEN 1 END) AS BIGINT) AS S
FROM grid g LEFT JOIN k ON k.age_bin = g.age_bin AND k.Pclass = g.Pclass
GROUP BY g.age_bin, g.Pclass
"""
