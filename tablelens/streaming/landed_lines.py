"""Delivered CSV lines as the state of a Structured Streaming query.

A line's file, number and text are the key of a streaming aggregate; its value is when the line landed
first and last, and how often. Spark keeps this state, its progress and its recovery in the query's
checkpoint, and readers take the state of the last finished batch from there. Since lines are kept as they
came, the batch intake runs over them at any time: lines that land before their file's header, headers that
land again with other columns and passengers that are sent again all count as they do in a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelens.sources.tables import table_path

LINE_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp"
LINE = ["file_name", "line_no", "line"]


def line_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 100) -> DataFrame:
    """The landed-lines table of ``folder``, one file or a folder of them, read as a stream."""
    source = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, because the file source accepts a single file only where a pattern finds it.
    return source.parquet(os.path.join(folder, "{" + os.path.basename(table_path(folder, table)) + "}"))


def keep_lines(lines: DataFrame, checkpoint_dir: str, interval: str | None = None) -> StreamingQuery:
    """Start to keep a stream's lines in the state below ``checkpoint_dir``, from where an earlier run stopped.

    Without an interval it ends when all lines that have landed so far are read.
    """
    landed = lines.groupBy(*LINE).agg(F.max("landed_at").alias("last"), F.min("landed_at").alias("first"), F.count("*").alias("copies"))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = landed.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**trigger).start()


def kept_lines(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The different lines kept by the last finished batch: file_name, line_no, line, landed_at, first_landed, copies."""
    state = spark.read.format("statestore").load(checkpoint_dir)
    return state.select(
        "key.*", F.col("value.max").alias("landed_at"), F.col("value.min").alias("first_landed"), F.col("value.count").alias("copies")
    )
