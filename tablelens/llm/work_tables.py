"""Intermediate tables in the shared working folder, and the components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    This cuts the lineage: a lost executor costs one task of the step at hand, and no later step
    computes an earlier one again. The tables stay until the working folder is cleared.
    """
    spark = df.sparkSession
    folder = new_output_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def short_batches(texts: DataFrame, rows: int = 1000) -> None:
    """Hand texts to Python ``rows`` at a time, unless the session already sets fewer.

    Spark's default of 10,000 suits narrow rows; with whole texts a batch is held several times over, in
    the executor and in its Python workers.
    """
    setting, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", texts.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= rows:
        conf.set(setting, str(rows))


def id_list(df: DataFrame, name: str, max_rows: int = 1_000_000) -> DataFrame:
    """Store a table of ids for a semi or anti join; up to ``max_rows`` of them are broadcast, more are shuffled."""
    ids = stored(df, name)
    return F.broadcast(ids) if ids.count() <= max_rows else ids


def with_row_ids(docs: DataFrame, name: str) -> DataFrame:
    """Add a number for each different document: its doc_id, or a negative checksum of id and text where the id is null or repeated.

    Rows that are equal in id and text share their number; null texts count as empty.
    """
    whole = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    checksum = -F.conv(F.substring(F.sha2(whole, 256), 1, 15), 16, 10).cast("long") - 1
    plain = F.when(F.col("doc_id").isNull(), checksum).otherwise(F.col("doc_id").cast("long"))
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return docs.withColumn(name, plain)
    once = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns, plain.alias(name))
    return once.union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns, checksum.alias(name)))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each node of a link table, the smallest node it can reach: columns node, component.

    Each round hangs every node's larger neighbours on its smallest one, then every node's smaller
    neighbours on the smallest of them, so that paths halve; the table of links never grows. It ends
    when every node is linked to the root of its component only.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(),
        "links",
    )
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.col("node")).alias("root"))
        large = (
            edges.withColumnRenamed("low", "node")
            .join(smallest, "node")
            .select("high", F.col("root").alias("low"))
            .where("high > low")
            .distinct()
        )
        parents = large.groupBy("high").agg(F.min("low").alias("root"))
        small = (
            large.join(parents, "high")
            .select(F.explode(F.array(F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("e"))
            .select("e.high", "e.low")
            .where("high > low")
            .distinct()
        )
        edges = stored(small, "links")
        roots = edges.groupBy("high").agg(F.count("*").alias("n"))
        unsettled = roots.where("n > 1").select("high").union(
            edges.select(F.col("low").alias("high")).join(edges.select("high"), "high", "left_semi")
        )
        if unsettled.isEmpty():
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
