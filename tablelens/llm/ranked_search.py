"""Ranked lexical search of whole texts for many queries at once.

Texts are turned into term counts once. Each task then builds the lists of its own documents by term and
answers all queries on them: short lists are summed up front into one accumulator per document; the sums
then count as one more list, with a known bound per range of documents, beside the long lists. Ranges
of documents are visited in order, and those whose bounds cannot reach the results so far are skipped in
every long list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.work_tables import short_batches, stored
from tablelens.sources.tables import read_table

# In UTF-8, a run of these bytes is a run of ASCII letters, digits and all characters beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
QUERIES_PER_BLOCK = 20_000
SHARD_POSTINGS = 4_000_000
RANGE = 128  # documents for which a long list keeps one bound
STEP = 64  # ranges visited before the results' least score is raised
SHORT = 16  # a list is short if it holds at most one in so many documents
LENGTH_PERCENT = 75
SATURATION = 8
SCALE = 1_000_000_000


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, with A-Z in lower case."""
    return TERM.findall((text or "").encode().lower())  # bytes are lower-cased in ASCII only


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per text: doc_id, length (all its terms), and the number and count of each vocabulary term in it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                which, count = np.unique(np.array([n for n in map(number, words) if n is not None], np.int32), return_counts=True)
                lengths.append(len(words))
                found.append(which.tobytes())
                counts.append(count.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(counts, pa.binary())],
                names=["doc_id", "length", "terms", "counts"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, length long, terms binary, counts binary")


def holding_documents(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each vocabulary term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_terms)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["term", "held"])

    rows = counted.select("terms").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toPandas()
    held = np.zeros(n_terms, np.int64)
    held[rows["term"]] = rows["held"]
    return held


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to before its end, and which of the stretches each belongs to."""
    size = ends - starts
    owner = np.repeat(np.arange(len(starts)), size)
    return np.arange(len(owner)) + np.repeat(starts - (np.cumsum(size) - size), size), owner


class Shard:
    """The lists of some documents by term, with each list's greatest impact per range of documents.

    An impact is a term's share of a document's score. Documents are numbered in order of their id.
    """

    def __init__(self, ids: list, lengths: np.ndarray, terms: list[bytes], counts: list[bytes], weights: np.ndarray, n_docs: int, total: int):
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
        self.ids = [ids[i] for i in order]
        length = lengths[order]
        term = np.frombuffer(b"".join(terms[i] for i in order), np.int32)
        count = np.frombuffer(b"".join(counts[i] for i in order), np.int32).astype(np.int64)
        doc = np.repeat(np.arange(len(ids)), [len(terms[i]) // 4 for i in order])
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * n_docs // max(total, 1)
        impact = weights[term] * (SCALE * count // (1000 * count + SATURATION * norm[doc]))
        by_term = np.argsort(term, kind="stable")
        self.doc, self.impact = doc[by_term], impact[by_term]
        self.first = np.searchsorted(term[by_term], np.arange(len(weights) + 1))
        place = term[by_term].astype(np.int64) * (len(ids) // RANGE + 1) + self.doc // RANGE
        self.range_first = np.flatnonzero(np.diff(place, prepend=-1))
        self.range_end = np.append(self.range_first[1:], len(place))
        self.range_bound = np.maximum.reduceat(self.impact, self.range_first) if len(place) else self.impact
        self.range_of = self.doc[self.range_first] // RANGE
        self.term_ranges = np.searchsorted(self.range_first, self.first)

    def search(self, query: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents for a query's terms, higher scores and smaller ids first."""
        n = len(self.ids)
        size = self.first[query + 1] - self.first[query]
        short = size * SHORT <= n
        sums = np.zeros((n // RANGE + 1) * RANGE, np.int64)
        at, owner = spread(self.first[query[short]], self.first[query[short] + 1])
        np.add.at(sums, self.doc[at], self.impact[at] * repeats[short][owner])

        bound = sums.reshape(-1, RANGE).max(axis=1)
        ranges, owner = spread(self.term_ranges[query[~short]], self.term_ranges[query[~short] + 1])
        factor, of = repeats[~short][owner], self.range_of[ranges]
        np.add.at(bound, of, self.range_bound[ranges] * factor)

        best = np.zeros(0, np.int64)
        least = max(1, int(np.partition(sums, -k)[-k])) if len(sums) > k else 1
        for start in range(0, len(bound), STEP):
            alive = np.flatnonzero(bound[start : start + STEP] >= least) + start
            if len(alive) == 0:
                continue
            going = np.zeros(len(bound), bool)
            going[alive] = True
            here = going[of]
            at, owner = spread(self.range_first[ranges[here]], self.range_end[ranges[here]])
            np.add.at(sums, self.doc[at], self.impact[at] * factor[here][owner])
            docs = (alive[:, None] * RANGE + np.arange(RANGE)).ravel()
            best = np.concatenate([best, docs[sums[docs] >= least]])
            best = best[np.lexsort((best, -sums[best]))][:k]
            if len(best) == k:
                least = max(least, int(sums[best[-1]]))
        return best, sums[best]


@dataclass
class Queries:
    """Queries by id: the numbers of their terms, and how often each is repeated."""

    ids: list
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    vocabulary: dict[bytes, int]


def read_queries(rows: list) -> Queries:
    """Queries from rows (id, text); different texts of one id are one query."""
    words: dict = {}
    for query, text in rows:
        words.setdefault(query, Counter()).update(terms(text))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*words.values())))}
    ids = [query for query, counts in words.items() if counts]
    numbers = [np.array([vocabulary[t] for t in words[q]], np.int64) for q in ids]
    return Queries(ids, numbers, [np.array(list(words[q].values()), np.int64) for q in ids], vocabulary)


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank, doc_id, score.

    docs: doc_id, text. queries: item_id, text. A term that df of N documents hold weighs
    floor(1000 * ln((2N + 2) / (2df + 1))), and its share of a document's score grows with its count there,
    less so the longer the document is. Only scores above zero are returned, equal ones in order of
    doc_id, a null id last. N and all other statistics cover every document.

    Null texts hold no terms. Rows that repeat an id are documents of their own; of queries, equal rows count
    once and different texts of one id make one query. Queries are answered QUERIES_PER_BLOCK at a time, so that a
    block fits in every task; each block reads the texts once.
    """
    spark = docs.sparkSession
    short_batches(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = stored(queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct(), "queries")
    schema = "item_id long, rank int, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    blocks = -(-items.count() // QUERIES_PER_BLOCK)
    for part in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == part).orderBy("item_id", "text").collect()
        block = _matches(docs, read_queries(rows), k, schema)
        found = block if blocks == 1 else found.union(stored(block, "matches"))
    return found


def _matches(docs: DataFrame, queries: Queries, k: int, schema: str) -> DataFrame:
    counted = stored(term_counts(docs, queries.vocabulary), "term_counts")
    n_docs, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = holding_documents(counted, len(queries.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries.ids, queries.terms, queries.repeats, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, repeats, weights = shared.value

        def answers(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            shard = Shard(table["doc_id"].to_pylist(), table["length"].to_numpy(), table["terms"].to_pylist(), table["counts"].to_pylist(), weights, n_docs, total)
            columns: list[list] = [[], [], []]
            for query, numbers, times in zip(ids, terms, repeats, strict=True):
                best, scores = shard.search(numbers, times, k)
                columns[0] += [query] * len(best)
                columns[1] += [shard.ids[i] for i in best]
                columns[2] += scores.tolist()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.column("terms").nbytes // 4
            if size >= SHARD_POSTINGS:
                yield answers(waiting)
                waiting, size = [], 0
        if waiting:
            yield answers(waiting)

    found = counted.where("length > 0").mapInArrow(run, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(*[c.split()[0] for c in schema.split(", ")])


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
