"""From raw documents to packed training rows: filter, deduplicate, decontaminate, mix and pack.

Each stage takes (spark, docs, folder) and works on all rows that the stage before it kept. Every
stage but the last returns the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.llm import decontaminate, mixture, near_dedup, packing, toxicity
from tablelens.llm.work_tables import stored
from tablelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the toxicity model scores below one half."""
    model = toxicity.fit_on_labels(spark, folder)
    name = "toxicity"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return toxicity.score(docs, model, name=name).where(f"{name} < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixture.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and pack them into training rows."""
    return packing.packed_rows(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("packed_tokens", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each one's result is written before the next starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
