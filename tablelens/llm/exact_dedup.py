"""Exact duplicates among whole texts, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.work_tables import stored
from tablelens.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group rows of (doc_id, text) whose normalised texts are byte for byte the same.

    Texts are grouped by a 128-bit content hash together with the bytes themselves, so two texts that
    collide stay apart; copies in one task are merged before the shuffle. Returns one row per input row:
    doc_id, keep_id (the smallest doc_id of the group), group_size, kept, text_sha256. A row without an
    id is kept only if no row of its group has one. Rows that repeat the smallest id are all kept.
    """
    text = docs.select("doc_id", normalised("text").alias("text"))
    rows = text.select("doc_id", "text", F.unhex(content_hash(F.col("text"))).alias("hash"))
    groups = rows.groupBy("hash", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1").select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    marks = stored(rows.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")), "content_hashes")
    return marks.join(stored(groups, "equal_texts"), ["hash", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))


# The same result in SQL, for comparison.
EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER (PARTITION BY text) AS kept,
       sha256(text) AS text_sha256
FROM t
"""
