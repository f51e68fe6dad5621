"""Reports on manifest CSV lines that are read as a stream.

Each function keeps every line landed so far as streaming state (checkpointed, restartable) in a fresh
folder below the shared working folder, then reports on that state. A long-running deployment starts
``keep_lines`` once with an interval and calls the functions over ``kept_lines`` whenever it needs the
current answer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions import scalar as S
from tablelens.operators import aggregate as A
from tablelens.operators import models as ML
from tablelens.plans import cleaning as CL
from tablelens.plans import intake as I
from tablelens.plans import manifest as M
from tablelens.session import new_output_dir
from tablelens.sources import sinks
from tablelens.streaming.landed_lines import keep_lines, kept_lines, line_stream


def landed_so_far(spark: SparkSession, folder: str, checkpoint_dir: str) -> DataFrame:
    """Read the lines that have landed since the last run with this checkpoint, and return all kept ones."""
    keep_lines(line_stream(spark, folder, M.CSV_LINES), checkpoint_dir).awaitTermination()
    return kept_lines(spark, checkpoint_dir)


def manifest_csv_intake_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The typed passenger table of the lines read as a stream; invalid lines are quarantined beside it."""
    out_dir = new_output_dir(spark, "intake-stream")
    lines = landed_so_far(spark, folder, os.path.join(out_dir, "checkpoint"))
    return spark.read.parquet(I.write_intake(lines, out_dir)["passengers"])


def survival_rate_by_class_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Survivors, total and percent per class over the latest training rows of the stream."""
    passengers = I.intake_table(landed_so_far(spark, folder, new_output_dir(spark, "class-stream")))
    return A.outcome_rate(passengers.where(F.col("layout") == "train"), "Pclass", M.LABEL)


def missing_by_layout(passengers: DataFrame) -> DataFrame:
    """Missing values per layout and column; the test layout has no label column."""
    flags = [F.struct(F.lit(c).alias("column"), S.is_missing(c, c in M.FLOAT_COLUMNS).alias("missing")) for c in M.TRAIN_COLUMNS if c != M.KEY]
    stacked = passengers.select("layout", F.explode(F.array(*flags)).alias("cell")).select("layout", "cell.*")
    counted = stacked.where((F.col("layout") == "train") | (F.col("column") != M.LABEL)).groupBy("layout", "column")
    counted = counted.agg(F.count_if("missing").alias("missing"), F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("pct", S.percent_of("missing", "rows"))


def missing_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per layout and column over the latest rows of the stream."""
    return missing_by_layout(I.intake_table(landed_so_far(spark, folder, new_output_dir(spark, "missing-stream"))))


def score_passengers(passengers: DataFrame, model: ML.PipelineModel, codes: dict) -> DataFrame:
    """PassengerId, layout, Survived and the model's prediction; null where the fare is missing."""
    features = CL.feature_table(passengers, codes, keep=("layout",))
    return ML.predict_complete(model, features, M.FEATURES, [M.KEY, "layout", M.LABEL])


def score_deliveries_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Survival predicted for every delivered passenger from the latest values of the stream.

    Logistic regression is fitted on the labelled manifest before the stream starts; delivered labels play no
    part. The scored table, the typed passengers and the quarantined lines are written.
    """
    train = M.load_train(spark, folder)
    codes = CL.C.collect_vocabulary(CL.training_vocabulary(train))
    model = ML.fit(CL.feature_table(train, codes), M.FEATURES, M.LABEL, "Logistic Regression")
    out_dir = new_output_dir(spark, "scored-stream")
    lines = landed_so_far(spark, folder, os.path.join(out_dir, "checkpoint"))
    passengers = spark.read.parquet(I.write_intake(lines, out_dir)["passengers"])
    return spark.read.parquet(sinks.write_table(score_passengers(passengers, model, codes), os.path.join(out_dir, "scored")))
