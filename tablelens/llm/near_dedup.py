"""Near-duplicate documents by HyperMinHash sketches, verified on full sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm import hyperminhash as hmh
from tablelens.llm.words import distinct, mix, shingle_sets, text_blocks
from tablelens.llm.work_tables import connected_components, id_list, short_batches, stored, with_row_ids
from tablelens.sources.tables import read_table

SMALL_BUCKET = 24
HUBS = 6
PIECE_DOCS = 500
CROWDED_KEY = 64
TILE_DOCS = 512
TILE_SHINGLES = 1 << 18
COLUMNS = 4096
ROW = "_row_id"


def _set_hash(values: np.ndarray, salt: int) -> int:
    return int(mix(values ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64))


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: n_shingles, a 128-bit hash of its shingle set (set_a, set_b) and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets, _ = shingle_sets(block, shingle_words)
                minima = np.array([hmh.bucket_minima(s) for s in sets])
                rows = hmh.registers(minima)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(block)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_hash(s, 0) for s in sets], pa.int64()),
                        pa.array([_set_hash(s, 0x5851F42D4C957F2D) for s in sets], pa.int64()),
                        pa.array([r.tobytes() if len(s) else None for r, s in zip(rows, sets, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"
    )


def _bands(sketched: DataFrame) -> DataFrame:
    """Each document's band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, hmh.BUCKETS)
                keys = mix(hmh.band_keys(rows) + np.arange(hmh.BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                ids = np.repeat(batch.column("doc_id").to_numpy(), hmh.BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.reshape(-1).view(np.int64))], names=["doc_id", "key"])

    return sketched.select("doc_id", "sketch").mapInArrow(run, "doc_id long, key long")


def band_buckets(sketched: DataFrame) -> DataFrame:
    """Documents that share a band with others: key, doc_id and the bucket's number of members."""
    bands = stored(_bands(sketched), "bands")
    sizes = bands.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return stored(bands.join(sizes, "key"), "buckets")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents that share a bucket, without all pairs of a large one.

    Members of a bucket of up to SMALL_BUCKET documents are paired with each other. In a larger one
    every member is paired with the HUBS members that share the most buckets with others. In a group
    of edited copies these are the texts closest to the original, to which the others link; copies
    that share an edit which the hubs lack also meet in the smaller buckets that the edit makes.
    Links that this leaves out are found by links_between_groups.
    """
    small = (
        shared.where(F.col("members") <= SMALL_BUCKET)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
        .select("ids", F.posexplode("ids").alias("at", "a"))
        .select("a", F.explode(F.slice("ids", F.col("at") + 2, SMALL_BUCKET)).alias("b"))
    )
    large = shared.where(F.col("members") > SMALL_BUCKET)
    pieces = (F.floor(F.col("members") / PIECE_DOCS) + 1).alias("pieces")  # a large bucket meets its hubs in many tasks
    central = shared.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    hubs = (
        large.join(central, "doc_id")
        .withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("reach"), "doc_id")))
        .where(F.col("place") <= HUBS)
        .groupBy("key", pieces)
        .agg(F.sort_array(F.collect_list("doc_id")).alias("hubs"))
        .select("key", "hubs", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    )
    dealt = large.select("key", "doc_id", F.pmod(F.xxhash64("doc_id"), pieces).alias("piece"))
    met = dealt.join(hubs, ["key", "piece"]).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("hubs"))
    spokes = met.select("doc_id", F.explode("hubs").alias("hub")).select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
    return small.union(spokes).where("a != b").distinct()


def _likely(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Pairs whose estimated similarity could belong to a true link, five standard errors allowed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, hmh.BUCKETS) for c in ("sketch_a", "sketch_b"))
                used = np.maximum(((a != hmh.EMPTY) | (b != hmh.EMPTY)).sum(axis=1), 1)
                t = percent / 100
                keep = hmh.jaccard(a, b) >= t - 5 * np.sqrt(t * (1 - t) / used)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep))

    side = lambda c: sketched.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """The whole shingle sets of the documents listed in ids, as packed 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets, _ = shingle_sets(block, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["doc_id", "members"],
                )

    return docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(run, "doc_id long, members binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity: 100 * shared >= percent * all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("members_a"), batch.column("members_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("members").alias(f"members_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set on the left has in common with each one on the right."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (left, right)]
    both = np.intersect1d(*(distinct(values) for values, _ in sides), assume_unique=True)
    counts = np.zeros((len(left), len(right)), np.float32)
    if len(both) == 0:
        return counts.astype(np.int64)
    places = []
    for values, owner in sides:
        at = np.minimum(np.searchsorted(both, values), len(both) - 1)
        found = both[at] == values
        places.append((at[found], owner[found]))
    for first in range(0, len(both), COLUMNS):
        tables = []
        for (at, owner), sets in zip(places, (left, right), strict=True):
            here = (at >= first) & (at < first + COLUMNS)
            table = np.zeros((len(sets), min(COLUMNS, len(both) - first)), np.float32)
            table[owner[here], at[here] - first] = 1
            tables.append(table)
        counts += tables[0] @ tables[1].T
    return counts.astype(np.int64)


def _joining(a: list[int], b: list[int]) -> list[int]:
    """Which of the links a-b are enough to connect all that they connect together."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    needed = []
    for k, ends in enumerate(zip(a, b, strict=True)):
        x, y = map(root, ends)
        if x != y:
            parent[x] = y
            needed.append(k)
    return needed


def rare_shingle_keys(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as a linked partner cannot all lack.

    members: doc_id, label; sets: doc_id and its packed shingle hashes. Shingles are ordered by the number of sets that
    hold them. Two sets that are alike enough share one among the first of both (a prefix filter), and fewer
    places suffice in the smaller set, which has ``leads`` true there. Shingles that only one set holds fill
    places but make no key. Returns key, doc_id, label, size, at (the shingle's place) and leads.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed in zip(batch.column("doc_id"), batch.column("members"), strict=True):
                values = np.frombuffer(packed.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), ids.as_py())), pa.array(values)], names=["doc_id", "key"])

    each = sets.select("doc_id", "members").mapInArrow(run, "doc_id long, key long")
    counts = stored(each.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1"), "shingle_holders")
    ordered = each.join(counts, "key").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("common"))
    sized = sets.select("doc_id", (F.octet_length("members") / 8).cast("long").alias("size")).join(ordered, "doc_id").join(members, "doc_id")
    alone = F.col("size") - F.size("common")
    places = F.col("size") + 1 - F.ceil(F.col("size") * percent / 100)
    leading = F.col("size") + 1 - F.ceil(F.col("size") * 2 * percent / (100 + percent))
    first = F.slice("common", F.lit(1), F.greatest(places - alone, F.lit(0)).cast("int"))
    return (
        sized.select("doc_id", "label", "size", alone.alias("alone"), leading.alias("leading"), F.posexplode(first).alias("at", "shingle"))
        .withColumn("at", F.col("at") + F.col("alone"))
        .select(F.col("shingle.key").alias("key"), "doc_id", "label", "size", "at", (F.col("at") < F.col("leading")).alias("leads"))
    )


def _pairs_by_key(keys: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with different labels that share a key, if their sizes and what follows the key allow a link."""
    x, y = keys.where("leads").alias("x"), keys.alias("y")
    rest = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    return (
        x.join(y, "key")
        .where("x.label != y.label and (x.size < y.size or x.size = y.size and x.doc_id < y.doc_id)")
        .where((F.col("y.size") * percent <= F.col("x.size") * 100) & (rest * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
        .distinct()
    )


def links_between_groups(
    docs: DataFrame, shared: DataFrame, sketched: DataFrame, labels: DataFrame, shingle_words: int, percent: int
) -> DataFrame | None:
    """Links (a, b) between documents that share a large bucket but are not connected yet; None if there are no such documents.

    labels: node and component of the documents connected so far. Documents meet at their rare shingles, so pages that
    share a template but are not alike enough never meet, and the work grows with their number. Only documents
    that share a rare shingle with CROWDED_KEY others or more are compared with all of these, in tiles.
    """
    large = shared.where(F.col("members") > SMALL_BUCKET).select("key", "doc_id")
    large = large.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("label"))
    large = stored(large, "bucket_labels")
    mixed = id_list(large.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most").select("key"), "mixed_buckets")
    if mixed.isEmpty():
        return None
    members = stored(large.join(mixed, "key", "left_semi").select("doc_id", "label").distinct(), "unconnected")
    sets = _full_sets(docs, id_list(members.select("doc_id"), "unconnected_ids"), shingle_words)
    sets = stored(sets.dropDuplicates(["doc_id"]), "unconnected_sets")

    keys = stored(rare_shingle_keys(members, sets, percent), "rare_shingles")
    met = keys.groupBy("key").agg(F.count("*").alias("holders"), F.min("label").alias("least"), F.max("label").alias("most"), F.max("leads").alias("leads"))
    met = stored(met.where("least < most and leads").select("key", "holders", "least"), "meeting_shingles")
    few = keys.join(met.where(F.col("holders") <= CROWDED_KEY), "key", "left_semi")
    likely = stored(_likely(_pairs_by_key(few, percent), sketched, percent), "likely_between")
    links = _confirmed(likely, sets, percent)
    many = keys.join(met.where(F.col("holders") > CROWDED_KEY), "key").select("doc_id", "label", "least").distinct()
    many = stored(many, "crowded_members")
    return links if many.isEmpty() else links.union(_links_in_tiles(many, sets, percent))


def _links_in_tiles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents with different labels, where labels that share a ``least`` form an area.

    Full sets are compared, all with all of an area, except for documents of its largest label: these are
    compared with the rest only. Sets are dealt into tiles by size, and each pair of tiles whose sizes allow a link
    is a piece of work of its own, so that no task holds a whole area.
    """
    areas = id_list(connected_components(members, "label", "least").toDF("label", "area"), "areas")
    members = stored(members.select("doc_id", "label").distinct().join(areas, "label"), "area_members")
    main = members.groupBy("area", "label").count().groupBy("area").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    size = F.octet_length("members") / 8
    step = 1.001 * max(np.log(100 / max(percent, 1)), 0.01)  # linked sets are at most one step apart
    kind = ["area", "is_main", "step"]
    sized = (
        members.join(id_list(main, "main_labels"), "area")
        .withColumn("is_main", F.col("label") == F.col("main"))
        .join(sets.select("doc_id", size.alias("size")), "doc_id")
        .select("doc_id", "label", "area", "is_main", "size", F.floor(F.log("size") / F.lit(float(step))).alias("step"))
    )
    sized = stored(sized, "sized")
    parts = sized.groupBy(*kind).agg(F.ceil(F.greatest(F.sum("size") / TILE_SHINGLES, F.count("*") / TILE_DOCS)).alias("parts"))
    parts = stored(parts, "tile_counts")
    known = F.broadcast(parts) if parts.count() <= 1_000_000 else parts
    tile = F.xxhash64(*kind, "part").alias("tile")
    tiles = parts.select(*kind, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")).select(*kind, tile)
    x, y = tiles.alias("x"), tiles.alias("y")
    meets = "x.area = y.area and x.tile <= y.tile and not (x.is_main and y.is_main) and abs(x.step - y.step) <= 1"
    work = x.join(y, F.expr(meets)).select(F.col("x.tile").alias("left"), F.col("y.tile").alias("right"))
    work = work.select("left", "right", F.posexplode(F.array("left", "right")).alias("side", "tile"))
    dealt = sized.join(known, kind).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).select("doc_id", "label", tile)
    rows = dealt.join(id_list(work, "tile_pairs"), "tile").join(sets, "doc_id").select("left", "right", "side", "doc_id", "label", "members")

    def run(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        sets = [np.frombuffer(m.as_buffer(), np.uint64) for m in table["members"]]
        doc, label, size = table["doc_id"].to_numpy(), table["label"].to_numpy(), np.array([len(s) for s in sets])
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if len(a) == 0 or len(b) == 0:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        both = _shared_counts([sets[k] for k in a], [sets[k] for k in b])
        alike = 100 * both >= percent * (size[a][:, None] + size[b] - both)
        row, column = np.nonzero(alike & (label[a][:, None] != label[b]))
        needed = np.array(_joining(label[a[row]].tolist(), label[b[column]].tolist()), np.int64)
        return pa.table({"a": doc[a[row[needed]]], "b": doc[b[column[needed]]]})

    return rows.groupBy("left", "right").applyInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` per cent alike.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id reachable over
    links) and kept (doc_id = component_id). Null or empty texts link with nothing. A row without an id is grouped with equal sets
    only, and is its own group, with a null component_id, if none of these has an id. Rows that repeat
    an id count as one document.
    """
    short_batches(docs)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    rows = stored(sketches(docs, shingle_words), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = stored(classes.where("copies > 1").drop("copies"), "equal_sets")
    members = rows.join(repeated, same, "left").select("doc_id", "n_shingles", "sketch", F.coalesce("first_id", "doc_id").alias("first_id"))
    members = stored(members, "members")
    single = members.where("n_shingles > 0 and doc_id = first_id").groupBy("doc_id").agg(F.min("sketch").alias("sketch"))
    single = stored(single, "single")

    shared = band_buckets(single)
    likely = stored(_likely(candidate_pairs(shared), single, percent), "likely")
    ids = id_list(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "likely_ids")
    sets = stored(_full_sets(docs, ids, shingle_words).dropDuplicates(["doc_id"]), "sets")
    labels = connected_components(_confirmed(likely, sets, percent))
    more = links_between_groups(docs, shared, single, labels, shingle_words, percent)
    if more is not None:
        labels = connected_components(labels.toDF("a", "b").union(more))
    return (
        members.drop("sketch")
        .join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, 85 per cent alike."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Texts without words are all kept, but of rows that are equal in id and text one stays. Rows without an id,
    and different texts under one id, are documents of their own and stay before others of their group.
    """
    rows = with_row_ids(docs, ROW)
    found = stored(near_duplicates(rows, shingle_words, percent, id_column=ROW), "near_copies")
    dropped = id_list(found.where("not kept").select(F.col("doc_id").alias(ROW)).distinct(), "dropped_ids")
    rest = rows.join(dropped, ROW, "left_anti")
    repeated = stored(found.groupBy(F.col("doc_id").alias(ROW)).count().where("count > 1").select(ROW), "repeated_rows")
    if not repeated.isEmpty():
        once = rest.join(repeated, ROW, "left_semi").dropDuplicates([ROW])
        rest = rest.join(repeated, ROW, "left_anti").unionByName(once)
    return rest.select(*docs.columns)
