"""Benchmark items inside documents: size-partitioned MinHash containment search, then an exact check.

An item is far shorter than most documents, so the two hardly look alike as wholes. Items are
therefore partitioned by size, and for each size class a document is searched in overlapping
stretches of about that size, in which a contained item makes up a good part of all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.words import distinct, mix, shingle_sets, shingles, text_blocks
from tablelens.llm.work_tables import id_list, short_batches, with_row_ids
from tablelens.sources.tables import read_table

HASHES = 64
ITEMS_PER_SEARCH = 50_000
FILTER_BITS = 22
ROW = "_row_id"

_SALTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def minhashes(values: np.ndarray) -> np.ndarray:
    """The smallest of the values under each hash function, made unique to that function."""
    return np.array([mix(values ^ salt).min() for salt in _SALTS]) + _SALTS


class ItemIndex:
    """Signatures of benchmark items by size class, and their exact shingle sets."""

    def __init__(self, ids: list[int | None], texts: list[str | None], shingle_words: int, threshold: float):
        self.threshold = threshold
        kept = [(i, s) for block in text_blocks(pa.array(texts, pa.string())) for i, s in zip(ids[block.first : block.first + len(block)], shingle_sets(block, shingle_words)[0], strict=True) if len(s)]
        self.ids = [i for i, _ in kept]
        self.sets = [s for _, s in kept]
        self.all = distinct(np.concatenate(self.sets)) if kept else np.zeros(0, np.uint64)
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.all >> np.uint64(64 - FILTER_BITS)] = True
        self.classes: dict[int, dict[int, list[int]]] = {}
        for at, values in enumerate(self.sets):
            bound = 1 << max(len(values) - 1, 0).bit_length()
            found = self.classes.setdefault(bound, {})
            for value in minhashes(values).tolist():
                found.setdefault(value, []).append(at)

    def search(self, values: np.ndarray) -> list[tuple[int, int, int]]:
        """Items of which a text, given as its shingles in order, holds the wanted share: id, size, shared.

        Only stretches with a shingle of some item can share a MinHash with one, so others are skipped.
        """
        near = np.flatnonzero(self.filter[values >> np.uint64(64 - FILTER_BITS)])
        near = near[np.isin(values[near], self.all)]
        if len(near) == 0:
            return []
        candidates: set[int] = set()
        for bound, signatures in self.classes.items():
            stretches = np.unique(np.concatenate([near // bound, np.maximum(near // bound - 1, 0)]))
            for start in (stretches * bound).tolist():
                for value in minhashes(values[start : start + 2 * bound]).tolist():
                    candidates.update(signatures.get(value, ()))
        present = distinct(values[near])
        found = []
        for at in sorted(candidates):
            shared = int(np.isin(self.sets[at], present, assume_unique=True).sum())
            if shared >= self.threshold * len(self.sets[at]):
                found.append((self.ids[at], len(self.sets[at]), shared))
        return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item of whose shingles it holds at least ``threshold``.

    docs: doc_id, text. benchmark: item_id, text. Returns doc_id, item_id, item_shingles and shared.
    Items without words match nothing; an item shorter than a shingle is found in texts that consist of
    it alone. Null texts hold nothing; items without an id are found too. Every task holds the items of one search; beyond ITEMS_PER_SEARCH there are several.
    """
    short_batches(docs)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    searches = -(-items.count() // ITEMS_PER_SEARCH)
    schema = "doc_id long, item_id long, item_shingles long, shared long"
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(searches):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(searches)) == part).distinct().orderBy("item_id", "text").collect()
        index = ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], shingle_words, threshold)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch.column("text")):
                    ids = batch.column("doc_id").slice(block.first, len(block)).to_pylist()
                    values, first, _ = shingles(block, shingle_words)
                    hit = np.flatnonzero(shared.value.filter[values >> np.uint64(64 - FILTER_BITS)])
                    texts = np.unique(np.searchsorted(first, hit, side="right") - 1)
                    leaks = [(ids[t], *leak) for t in texts for leak in shared.value.search(values[first[t] : first[t + 1]])]
                    if leaks:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*leaks, strict=True)], names=["doc_id", "item_id", "item_shingles", "shared"])

        part_found = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part_found if searches == 1 else found.union(part_found)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents in which no benchmark item was found. Rows without an id, and different texts under one id, are judged one by one."""
    rows = with_row_ids(docs, ROW)
    leaks = benchmark_leaks(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark)
    leaking = id_list(leaks.select(F.col("doc_id").alias(ROW)).distinct(), "leaking_ids")
    return rows.join(leaking, ROW, "left_anti").select(*docs.columns)


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document of the folder contains, with the share of its shingles found."""
    leaks = benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.withColumn("containment", F.col("shared") / F.col("item_shingles"))
