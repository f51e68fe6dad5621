"""Survival compared like for like: each segment's effect among passengers who are otherwise alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.plans import manifest as M
from tablelens.plans import segments as SG

SEGMENTS = ["class", "sex", "company", "age_group"]


def matched_outcomes(df: DataFrame, segments: list[str], label: str) -> DataFrame:
    """Per segment and value: the outcome rate, and the rate of peers who differ in that segment only.

    Rows that lack any segment are left out. total counts rows, matched those with at least one peer. survived_pct is
    the matched rows' outcome rate in percent, expected_pct the mean of their peers' rates; both are null without
    matched rows. The table is read once and reduced to one row per combination of segments; all else works on these.
    """
    cells = df.dropna(subset=segments).groupBy(*segments).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("hits"))
    views = [
        F.struct(F.lit(s).alias("segment"), F.col(s).cast("string").alias("value"), F.array(*[F.col(o).cast("string") for o in segments if o != s]).alias("alike"))
        for s in segments
    ]
    peers = Window.partitionBy("segment", "alike")
    spread = cells.select("n", "hits", F.inline(F.array(*views))).select(
        "segment", "value", "n", "hits",
        (F.sum("n").over(peers) - F.col("n")).alias("peers"),
        (F.sum("hits").over(peers) - F.col("hits")).alias("peer_hits"),
    )
    has_peers = F.col("peers") > 0
    expected = F.when(has_peers, F.col("n") * F.col("peer_hits") / F.col("peers"))
    totals = spread.groupBy("segment", "value").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(has_peers, F.col("n")).otherwise(0)).alias("matched"),
        F.sum(F.when(has_peers, F.col("hits"))).alias("hits"),
        F.sum(expected).alias("expected"),
    )
    percent = lambda c: F.when(F.col("matched") > 0, 100.0 * F.col(c) / F.col("matched"))
    return totals.select("segment", "value", "total", "matched", percent("hits").alias("survived_pct"), percent("expected").alias("expected_pct"))


def matched_survival_report(spark: SparkSession, folder: str) -> DataFrame:
    """What class, sex, company and age group each change among passengers who are alike in the three others."""
    return matched_outcomes(SG.segment_columns(M.load_train(spark, folder)), SEGMENTS, M.LABEL)


MATCHED_SURVIVAL_REPORT_SQL = f"""
WITH s AS (
  SELECT PassengerId AS id, CAST(Pclass AS VARCHAR) AS class, Sex AS sex, {SG.COMPANY_SQL} AS company,
         {SG.AGE_GROUP_OF_CLEAN_AGE_SQL} AS age_group, COALESCE(Survived, 0) AS hit FROM manifest_train
), c AS (
  SELECT class, sex, company, age_group, COUNT(*) AS n, SUM(hit) AS hits FROM s
  WHERE class IS NOT NULL AND sex IS NOT NULL AND age_group IS NOT NULL GROUP BY ALL
), p AS (
  SELECT k.segment, CASE k.segment WHEN 'class' THEN a.class WHEN 'sex' THEN a.sex WHEN 'company' THEN a.company ELSE a.age_group END AS value,
         a.n, a.hits, SUM(b.n) AS peers, SUM(b.hits) AS peer_hits
  FROM c a CROSS JOIN (VALUES ('class'), ('sex'), ('company'), ('age_group')) k(segment)
  LEFT JOIN c b ON (a.class = b.class) = (k.segment <> 'class') AND (a.sex = b.sex) = (k.segment <> 'sex')
               AND (a.company = b.company) = (k.segment <> 'company') AND (a.age_group = b.age_group) = (k.segment <> 'age_group')
  GROUP BY k.segment, a.class, a.sex, a.company, a.age_group, a.n, a.hits
)
SELECT segment, value, CAST(SUM(n) AS BIGINT) AS total, CAST(COALESCE(SUM(n) FILTER (peers > 0), 0) AS BIGINT) AS matched,
       100.0 * SUM(hits) FILTER (peers > 0) / SUM(n) FILTER (peers > 0) AS survived_pct,
       100.0 * SUM(n * peer_hits / peers) FILTER (peers > 0) / SUM(n) FILTER (peers > 0) AS expected_pct
FROM p GROUP BY segment, value
"""
