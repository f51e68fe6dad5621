"""Running totals, row numbers and large vocabularies against plain Python."""

import itertools
import random

from pyspark.sql import functions as F

from tablelens.operators import clean as C
from tablelens.operators import running as R
from tablelens.operators import split as SP


def test_running_totals_match_accumulate(spark):
    rng = random.Random(1)
    rows = [(k, v, rng.randrange(-5, 9)) for k in "ab" for v in rng.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "k string, v long, n long").repartition(5)
    got = sorted(map(tuple, R.running_totals(df, ["k"], ["v"], ["n"]).collect()))
    for key in "ab":
        own = sorted(r for r in rows if r[0] == key)
        assert [r for r in got if r[0] == key] == [(key, v, t) for (_, v, _), t in zip(own, itertools.accumulate(r[2] for r in own))]
    assert sorted(r.i for r in R.numbered(df, ["v", "k"], "i").collect()) == list(range(1400))


def test_large_vocabulary_is_numbered_and_joined(spark):
    table = spark.range(300_000).select(F.concat(F.lit("é"), F.col("id")).alias("a"), F.when(F.col("id") % 3 > 0, "x").alias("b"))
    vocabulary = C.vocabulary(table, ["a", "b"])
    encoded = C.encode_large(table.withColumn("text", F.col("a")), vocabulary, ["a", "b"])
    assert encoded.agg(F.min("a"), F.max("a"), F.count_distinct("a"), F.count("b"), F.max("b")).first() == (0, 299_999, 300_000, 200_000, 0)
    texts = [r.text for r in encoded.orderBy("a").limit(2000).collect()]
    assert texts == sorted(texts)


def test_narrowing_finds_the_kth_of_many_ties(spark, monkeypatch):
    monkeypatch.setattr(SP, "SORTED_ROWS", 3)
    rng = random.Random(2)
    rows = [(rng.choice([7, 8, rng.randrange(2**31 - 1)]), rng.randrange(50)) for _ in range(500)]
    df = spark.createDataFrame(rows, "_u long, _k long")
    assert [SP.kth_smallest(df, k) for k in (1, 90, 250, 499, 500)] == [sorted(rows)[k - 1] for k in (1, 90, 250, 499, 500)]
