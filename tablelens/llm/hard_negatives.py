"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are grouped by direction. For each group, candidates are sorted once by the highest score that any
member could give them (the candidate's length times the cosine of the smallest possible angle), and every
member walks this shared list from the top until no later candidate can enter its result. So the result is
exact, and most candidates are never scored where vectors have directions of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.work_tables import short_batches, stored

ANCHORS_PER_BLOCK = 8192
CHUNK_ROWS = 1 << 15
STRIDE = 2048
EXACT = float(1 << 53)


def whole_vectors(column: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """Vectors as rows of floor(scale * component); shorter ones are filled up with zeros, longer ones cut to ``width``."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    values = np.floor(np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64) * scale)
    width = max(lengths, default=0) if width is None else width
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows = np.repeat(np.arange(len(column)), lengths)
    out = np.zeros((len(column), width))
    out[rows[place < width], place[place < width]] = values[place < width]
    if len(out) and (out * out).sum(axis=1).max(initial=0) >= EXACT:
        raise ValueError("vector components are too large for exact scores; use a smaller scale")
    return out


def directions(vectors: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Group vectors by direction (spherical k-means with about the square root of their number of groups)."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = unit[:: max(1, int(np.sqrt(len(unit))))]
    for _ in range(rounds):
        group = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return np.argmax(unit @ centres.T, axis=1)


@dataclass
class Anchors:
    """A block of anchors with their groups, and for the second search the scores of their positives."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    groups: np.ndarray
    positives: np.ndarray | None = None


class Best:
    """The first ``k`` candidates of each slot by score, ties by id."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.scores = np.full((slots, k), -np.inf)
        self.ids = np.zeros((slots, k), np.int64)

    def least(self, slots: np.ndarray) -> np.ndarray:
        """The score that a further candidate must reach."""
        return self.scores[slots, -1]

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Enter a table of scores, one row per slot and one column per candidate; -inf takes no part."""
        least = self.least(slots)
        if scores.shape[1] > self.k:
            least = np.maximum(least, -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        if len(row) == 0:
            return
        touched = np.unique(row)
        old = np.repeat(touched, self.k)
        row_all = np.concatenate([old, row])
        score = np.concatenate([self.scores[slots[touched]].ravel(), scores[row, column]])
        number = np.concatenate([self.ids[slots[touched]].ravel(), ids[column]])
        order = np.lexsort((number, -score, row_all))
        row_all = row_all[order]
        first = np.searchsorted(row_all, touched)
        kept = order[(first[:, None] + np.arange(self.k)).ravel()]
        self.scores[slots[touched]] = score[kept].reshape(-1, self.k)
        self.ids[slots[touched]] = number[kept].reshape(-1, self.k)


def walk(anchors: Anchors, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low_percent: int) -> int:
    """Let every anchor walk its group's list of candidates until none further down can enter its result.

    Returns how many pairs of an anchor and a candidate were scored.
    """
    scored = 0
    length = np.linalg.norm(vectors, axis=1)
    for group in np.unique(anchors.groups):
        members = np.flatnonzero(anchors.groups == group)
        own = anchors.vectors[members]
        own_length = np.linalg.norm(own, axis=1)
        centre = (own / np.maximum(own_length, 1e-300)[:, None]).sum(axis=0)
        centre /= max(np.linalg.norm(centre), 1e-300)
        angle = lambda rows, norm: np.arccos(np.clip(rows @ centre / np.maximum(norm, 1e-300), -1, 1))
        spread = np.pi if (own_length == 0).any() else angle(own, own_length).max()
        bound = length * np.cos(np.maximum(angle(vectors, length) - spread, 0)) + 1e-6 * length
        order = np.argsort(-bound)
        for start in range(0, len(order), STRIDE):
            top = bound[order[start]]
            reachable = np.where(top >= 0, own_length * top, 0) + 1e-6
            if anchors.positives is None:
                going = reachable >= best.least(members)
            else:
                slots = members[:, None] * anchors.positives.shape[1] + np.arange(anchors.positives.shape[1])
                positive = anchors.positives[members]
                wanted = np.where(positive >= 0, np.maximum(low_percent * positive / 100, best.least(slots)), np.inf)
                going = reachable >= wanted.min(axis=1)
            if not going.any():
                break
            rows, some = members[going], order[start : start + STRIDE]
            scores = anchors.vectors[rows] @ vectors[some].T
            scored += scores.size
            same = anchors.labels[rows][:, None] == labels[some]
            if anchors.positives is None:
                allowed = same & (anchors.ids[rows][:, None] != ids[some])
                best.offer(rows, np.where(allowed, scores, -np.inf), ids[some])
                continue
            scores[same] = -np.inf
            for place in range(anchors.positives.shape[1]):
                positive = anchors.positives[rows, place][:, None]
                allowed = (low_percent * positive <= 100 * scores) & (scores <= positive)
                best.offer(rows * anchors.positives.shape[1] + place, np.where(allowed, scores, -np.inf), ids[some])
    return scored


def _search(rows: DataFrame, anchors: Anchors, k: int, scale: int, low_percent: int) -> DataFrame:
    """Each task's first ``k`` candidates of every slot: slot, id, score."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    slots = len(anchors.ids) * (1 if anchors.positives is None else anchors.positives.shape[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting, n = Best(slots, k), [], 0

        def take() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            vectors = whole_vectors(table["vector"].combine_chunks(), scale, shared.value.vectors.shape[1])
            walk(shared.value, best, table["id"].to_numpy(), table["label"].to_numpy(), vectors, low_percent)

        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= CHUNK_ROWS:
                take()
                waiting, n = [], 0
        if n:
            take()
        slot, place = np.nonzero(best.scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slot), pa.array(best.ids[slot, place]), pa.array(best.scores[slot, place].astype(np.int64))], names=["slot", "id", "score"]
        )

    found = rows.mapInArrow(run, "slot long, id long, score long")
    place = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place.cast("int")).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the hardest rows of other labels.

    vectors and anchors: vec_id, label, embedding; anchors are searched against all vectors. Scores are inner
    products of floor(scale * component). An anchor's positives are its first ``positives`` other rows of its
    label. A positive's negatives are the first ``negatives`` rows of other labels that score between
    ``low_percent`` per cent of the positive and the positive itself; a negative positive score leaves none.
    Higher scores come first, ties by smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Shorter
    vectors count as filled up with zeros. Rows that repeat an id are candidates of their own; of such anchors
    the one with the smallest label and vector counts. Anchors are searched ANCHORS_PER_BLOCK at a time, so
    that a block fits in every task; each block reads all vectors twice.
    """
    spark = vectors.sparkSession
    short_batches(vectors, 10_000)
    usable = "vec_id is not null and label is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector")]
    rows = vectors.where(usable).select(*columns)
    chosen = anchors.where(usable).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    chosen = stored(chosen, "anchors")
    blocks = -(-chosen.count() // ANCHORS_PER_BLOCK)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    found = spark.createDataFrame([], schema)
    for part in range(blocks):
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == part).orderBy("id").toArrow()
        if table.num_rows == 0:
            continue
        own = whole_vectors(table["vector"].combine_chunks(), scale)
        block = Anchors(table["id"].to_numpy(), table["label"].to_numpy(), own, directions(own))
        near = _search(rows, block, positives, scale, low_percent).toPandas()
        block.positives = np.full((len(block.ids), positives), -1.0)
        block.positives[near["slot"], near["rank"] - 1] = near["score"]
        pairs = spark.createDataFrame(
            near.assign(anchor_id=block.ids[near["slot"]], slot=near["slot"] * positives + near["rank"] - 1).drop(columns="rank"),
            "slot long, positive_id long, positive_score long, anchor_id long",
        )
        hard = _search(rows, block, negatives, scale, low_percent).toDF("slot", "negative_id", "negative_score", "rank")
        hard = hard.join(F.broadcast(pairs), "slot").selectExpr(*[c.split()[0] for c in schema.split(", ")])
        found = hard if blocks == 1 else found.union(stored(hard, "hard_negatives"))
    return found
