"""Remove repeated passages: every byte covered by a long string that also starts earlier in the corpus.

A suffix array of the whole corpus would answer this, but only suffixes that start a repeat matter, and
of those only the first ``length`` bytes. So each text is first reduced to anchors: in every stretch of
``length`` bytes, the position with the smallest hash of the next GRAM bytes. Equal strings choose equal
anchors, so whatever repeats meets at a repeated anchor. The text around these, one row for each
different surrounding, is then sorted as a suffix array is built column by column: every round puts one
more byte in front of all rows and updates their order, in which equal strings become neighbours. Anchors
with very many surroundings are not sorted in one place: their strings are compared by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.words import BYTE_VALUES, Block, mix, span_hashes, text_blocks
from tablelens.llm.work_tables import id_list, short_batches, stored
from tablelens.sources.tables import read_table

GRAM = 32
CROWDED = 50_000
OTHER_VALUES = mix(BYTE_VALUES)


def _anchors(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of the block: its position, and the first and last start of a string that chose it."""
    data, spare = block.data, length - GRAM + 1
    count = len(data) - length + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(len(data) - GRAM + 1)
    low = span_hashes(data, at, at + GRAM, BYTE_VALUES) & np.uint64(0xFFFFFFFF00000000) | (np.uint64(0xFFFFFFFF) - at.astype(np.uint64))
    width = 1
    while 2 * width <= spare:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:count], low[spare - width : spare - width + count])
    chosen = (np.uint64(0xFFFFFFFF) - (low & np.uint64(0xFFFFFFFF))).astype(np.int64)
    start = np.arange(count)
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    inside = text[start] == text[start + length - 1]
    start, chosen = start[inside], chosen[inside]
    if len(start) == 0:
        return (np.zeros(0, np.int64),) * 3
    new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (start[1:] != start[:-1] + 1)]))
    return chosen[new], start[new], start[np.append(new[1:], len(start)) - 1]


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names.split())


def anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """All anchors of (doc_id, text): gram (hash of the bytes there), around (hash of all that the strings
    choosing it cover), doc_id and place: the first of these strings' start in the text, then in 16 bits
    each how much later the last one starts and the anchor lies.

    Where the same surrounding comes earlier in the same block of texts, the anchor is known to be
    covered. It needs no comparison and gets a random gram, so that a passage which many documents share
    sends few rows to one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                at, first, last = _anchors(block, length)
                if len(at) == 0:
                    continue
                text = np.searchsorted(block.offsets, first, side="right") - 1
                gram = span_hashes(block.data, at, at + GRAM, BYTE_VALUES)
                around = mix(span_hashes(block.data, first, last + length, BYTE_VALUES) + (at - first).astype(np.uint64))
                place = (first - block.offsets[text]) << 32 | (last - first) << 16 | (at - first)
                ids = batch.column("doc_id").to_numpy()[block.first + text]
                both = gram ^ mix(around)
                order = np.lexsort((place, ids, both))
                first = _starts(both[order])
                first = order[np.repeat(first, np.diff(np.append(first, len(order))))]
                known = np.zeros(len(order), bool)
                known[order] = (ids[order] != ids[first]) | (place[order] != place[first])
                gram = np.where(known, mix(gram + np.arange(len(gram), dtype=np.uint64) + ids.astype(np.uint64)), gram)
                yield _batch("gram around doc_id place known", gram.view(np.int64), around.view(np.int64), ids, place, known)

    return docs.mapInArrow(run, "gram long, around long, doc_id long, place long, known boolean")


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int = 0) -> Iterator[pa.Table]:
    """Join sorted batches into tables of at least ``least`` rows that end where a gram ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        gram = batch.column("gram").to_numpy()
        ends = np.flatnonzero(gram[1:] != gram[:-1]) + 1
        if held and len(gram) and gram[0] != held[-1].column("gram")[-1].as_py():
            ends = np.append(0, ends)
        cut = int(ends[-1]) if len(ends) else 0
        if len(ends) and sum(map(len, held)) + cut >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted table's groups start."""
    change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(change) + 1])


def repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Anchors that occur more than once. An earlier copy of all its surrounding makes one covered; the
    first of each surrounding stays open, unless the anchor has no other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            gram, around, doc, place = (table[c].to_numpy() for c in ("gram", "around", "doc_id", "place"))
            same = _starts(gram, around)
            first = np.repeat(same, np.diff(np.append(same, len(gram))))
            covered = (doc != doc[first]) | (place != place[first]) | table["known"].to_numpy()
            groups = np.searchsorted(same, _starts(gram))
            contexts = np.diff(np.append(groups, len(same)))
            is_open = np.zeros(len(gram), bool)
            is_open[same[np.repeat(contexts > 1, contexts)]] = True
            keep = covered | is_open
            yield _batch("gram doc_id place covered", gram[keep], doc[keep], place[keep], covered[keep])

    ordered = anchors.repartition("gram").sortWithinPartitions("gram", "around", "doc_id", "place")
    return ordered.mapInArrow(run, "gram long, doc_id long, place long, covered boolean")


def surroundings(docs: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """The bytes around each open anchor, as far as a string that covers it can reach."""
    reach = length - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, packed in zip(*(batch.column(c) for c in ("doc_id", "text", "packed")), strict=True):
                grams, places = np.frombuffer(packed.as_buffer(), ">i8").reshape(-1, 2).T
                padded = b"\0" * reach + text.as_py().encode() + b"\0" * length
                at = ((places >> 32) + (places & 0xFFFF)).tolist()
                bytes_ = pa.array([padded[a : a + reach + length] for a in at], pa.binary())
                yield _batch("gram doc_id place bytes", grams.astype(np.int64), np.full(len(at), doc.as_py()), places.astype(np.int64), bytes_)

    both = F.concat(*(F.unhex(F.lpad(F.hex(c), 16, "0")) for c in ("gram", "place")))
    packed = anchors.groupBy("doc_id").agg(F.array_join(F.collect_list(F.hex(both)), "").alias("packed"))
    packed = stored(packed.select("doc_id", F.unhex("packed").alias("packed")), "open_anchors")
    return docs.join(packed.hint("merge"), "doc_id").select("doc_id", "text", "packed").mapInArrow(
        run, "gram long, doc_id long, place long, bytes binary"
    )


def sorted_columns(rows: np.ndarray, valid: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes also stand in a row of lower rank, at the same column.

    rows: one text surrounding for each row, aligned at the anchor; valid: for each row and column,
    whether a string that starts there counts. Columns are inserted from the last to the first. A stable
    sort by the new byte keeps the order of all that follows it, so rows are always sorted by what has
    been inserted, and equal strings are neighbours.
    """
    order = np.arange(len(rows))
    covered = np.zeros_like(valid)
    for column in range(rows.shape[1] - 1, -1, -1):
        order = order[np.argsort(rows[order, column], kind="stable")]
        if column < valid.shape[1]:
            strings = rows[order, column : column + length]
            starts = np.concatenate([[0], np.flatnonzero((strings[1:] != strings[:-1]).any(axis=1)) + 1])
            counted = np.where(valid[order, column], rank[order], len(rows))
            lowest = np.repeat(np.minimum.reduceat(counted, starts), np.diff(np.append(starts, len(rows))))
            covered[order, column] = (counted > lowest) & (counted < len(rows))
    return covered


def _covered_strings(around: DataFrame, length: int) -> DataFrame:
    """Runs of covered strings near open anchors: doc_id, first and last start."""
    reach = length - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 50_000):
            rows = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(-1, reach + length)
            doc, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
            first, at = place >> 32, (place >> 32) + (place & 0xFFFF)
            start = at[:, None] - reach + np.arange(reach + 1)
            valid = (start >= first[:, None]) & (start <= (first + (place >> 16 & 0xFFFF))[:, None])
            order = np.lexsort((place, doc))
            rank = np.empty(len(doc), np.int64)
            rank[order] = np.arange(len(doc))
            edges = np.diff(np.pad(sorted_columns(rows, valid, rank, length), ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            yield _batch("doc_id first last", doc[row], at[row] - reach + begin, at[row] - reach + end - 1)

    ordered = around.repartition("gram").sortWithinPartitions("gram")
    return ordered.mapInArrow(run, "doc_id long, first long, last long")


def _covered_by_hash(around: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many surroundings for one task: every string that covers the anchor is
    hashed, and the earliest of each hash is found by a partial aggregate."""
    reach = length - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8)
            doc, place = batch.column("doc_id").to_numpy(), batch.column("place").to_numpy()
            first, at = place >> 32, (place >> 32) + (place & 0xFFFF)
            start = at[:, None] - reach + np.arange(reach + 1)
            row, column = np.nonzero((start >= first[:, None]) & (start <= (first + (place >> 16 & 0xFFFF))[:, None]))
            begin = row * (reach + length) + column
            a, b = (span_hashes(data, begin, begin + length, values).view(np.int64) for values in (BYTE_VALUES, OTHER_VALUES))
            yield _batch("a b doc_id start", a, b, doc[row], start[row, column])

    strings = stored(around.mapInArrow(run, "a long, b long, doc_id long, start long"), "crowded_strings")
    spot = F.struct("doc_id", "start")
    earliest = strings.groupBy("a", "b").agg(F.min(spot).alias("earliest"), F.max(spot).alias("latest")).where("earliest < latest")
    repeats = strings.join(id_list(earliest.drop("latest"), "earliest_strings"), ["a", "b"]).where(spot > F.col("earliest"))
    return repeats.select("doc_id", F.col("start").alias("first"), F.col("start").alias("last"))


def without_repeats(docs: DataFrame, length: int = 100, crowded: int = CROWDED) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier (smaller doc_id, or
    earlier in the same text); strings never cross texts, and overlapping ones count.

    docs: doc_id, text. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    remaining bytes. Null counts as empty. Rows that repeat an id count as one text; texts without an id
    are returned whole and not compared. Anchors with more than ``crowded`` different surroundings are spread
    over tasks.
    """
    short_batches(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.where("doc_id is not null")
    anchors = stored(repeated_anchors(anchor_table(known, length)), "repeated_anchors")
    is_open = anchors.where("not covered")
    many = id_list(is_open.groupBy("gram").count().where(F.col("count") > crowded).select("gram"), "crowded_anchors")
    if many.isEmpty():
        near = _covered_strings(surroundings(known, is_open, length), length)
    else:
        near = _covered_strings(surroundings(known, is_open.join(many, "gram", "left_anti"), length), length)
        near = near.union(_covered_by_hash(surroundings(known, is_open.join(many, "gram", "left_semi"), length), length))
    whole = anchors.where("covered").select("doc_id", F.shiftright("place", 32).alias("first"), (F.shiftright("place", 32) + F.shiftright("place", 16).bitwiseAND(0xFFFF)).alias("last"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for runs in batch.column("runs"):
                begin, end = np.array([(r["first"], r["last"] + length) for r in runs.as_py()], np.int64).T
                order = np.argsort(begin)
                begin, end = begin[order], np.maximum.accumulate(end[order])
                new = np.concatenate([[True], begin[1:] > end[:-1]])
                packed.append(np.stack([begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]], axis=1).tobytes())
            yield _batch("doc_id packed", batch.column("doc_id"), pa.array(packed, pa.binary()))

    runs = whole.union(near).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    cuts = stored(runs.mapInArrow(merged, "doc_id long, packed binary"), "repeated_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            out = []
            for text, packed in zip(batch.column("text"), batch.column("packed"), strict=True):
                data = text.as_py().encode()
                spans = np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, 2).tolist() if packed.is_valid else []
                edges = [0, *(min(e, len(data)) for span in spans for e in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(data), len(data) - len(kept), len(spans), kept))
            yield _batch("doc_id n_bytes n_removed n_spans kept", batch.column("doc_id"), *(pa.array(c) for c in zip(*out, strict=True)))

    return docs.join(cuts.hint("merge"), "doc_id", "left").select("doc_id", "text", "packed").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated strings of 100 bytes are cut, as sizes and a checksum."""
    left = without_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
