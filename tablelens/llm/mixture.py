"""Mixing sources to target weights: capped water-filling, then seeded whole and fractional epochs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.work_tables import stored
from tablelens.operators.joins import attach
from tablelens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
CELL_BITS = 16


def word_count(text: str) -> Column:
    """Number of words of a text; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float) -> DataFrame:
    """Add to (capacity, weight) rows the column target: shares of ``total`` by weight, none above its capacity.

    What a full source can't take is shared again among the others by weight. Every round is one
    aggregate, and a source once full stays full. Where all capacities together are below the total,
    every target is its capacity. Sources without a positive weight get nothing.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double")
    level, full = 0.0, -1
    while True:
        reached = F.col("capacity") <= F.lit(level) * weight
        row = sources.agg(
            F.count(F.when(reached, 1)).alias("full"),
            F.coalesce(F.sum(F.when(reached, F.col("capacity").cast("double"))), F.lit(0.0)).alias("poured"),
            F.coalesce(F.sum(F.when(~reached, weight)), F.lit(0.0)).alias("open"),
        ).first()
        if row.full == full or row.open <= 0:
            break
        full, level = row.full, max(level, (total - row.poured) / row.open)
    filled = F.when(reached, F.col("capacity").cast("double")).otherwise(F.lit(level) * weight)
    return sources.withColumn("target", F.when(weight > 0, filled).otherwise(0.0))


def _cut(rows: DataFrame, cell: str, before: str = "before") -> DataFrame:
    """Per source, the cell of the seeded order in which the words still wanted run out.

    rows: source, wanted, before (words of earlier cells), size, and the cell number. One row for each
    source and cell is what the window sorts, at most 2**CELL_BITS a source.
    """
    cells = rows.groupBy("source", "wanted", before, cell).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy(cell)
    cells = cells.withColumn("upto", F.col(before) + F.sum("words").over(running))
    hit = cells.where("upto >= wanted").groupBy("source").agg(F.min_by(F.struct(F.col(cell), F.col("upto"), (F.col("upto") - F.col("words")).alias("under")), cell).alias("hit"))
    return hit.select("source", F.col(f"hit.{cell}").alias(f"last_{cell}"), "hit.upto", "hit.under")


def _placed(rows: DataFrame, seed: int) -> DataFrame:
    """Give every row of (doc_id, size) its place in the seeded order: a coarse cell and one within it."""
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    fine = F.shiftrightunsigned(place, 64 - 2 * CELL_BITS).bitwiseAND((1 << CELL_BITS) - 1)
    return rows.withColumns({"cell": F.shiftrightunsigned(place, 64 - CELL_BITS), "fine": fine})


def mixture_cuts(sized: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """What the mix takes of each source, for take() to apply: one row per source.

    sized: doc_id, source, size. weights: source, weight; sources missing there get nothing, and a null
    source is a source of its own. All targets together are ``share`` times all words. A source gives as
    many whole epochs as fit in its target; the rest comes from the rows that are first in a seeded
    order, cut at the row that brings the sum nearest to the target.
    """
    rows = _placed(sized, seed)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    sources = sources.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select("s.*", "w.weight")
    sources = stored(sources.withColumn("capacity", F.col("source_size") * max_epochs), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    filled = water_fill(sources, share * total)
    epochs = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs))).otherwise(0)
    filled = filled.select("source", "source_size", "target", epochs.alias("epochs"))
    filled = stored(filled.withColumn("wanted", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")

    part = with_source(rows, filled.select("source", "wanted").where("wanted > 0")).where("wanted is not null")
    coarse = stored(_cut(part.withColumn("before", F.lit(0)), "cell"), "coarse_cut")
    inside = with_source(part, coarse.select("source", "last_cell", F.col("under").alias("before"))).where("cell = last_cell")
    fine = _cut(inside, "fine").select("source", "last_fine", "upto", "under")
    return stored(with_source(with_source(filled, coarse.select("source", "last_cell")), fine), "cuts")


def take(rows: DataFrame, cuts: DataFrame, seed: int = 17) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the row) to (doc_id, source, size).

    Rows that share id and size are taken or left together.
    """
    nearer = F.col("upto") - F.col("wanted") <= F.col("wanted") - F.col("under")
    first = (F.col("cell") < F.col("last_cell")) | (
        (F.col("cell") == F.col("last_cell")) & ((F.col("fine") < F.col("last_fine")) | ((F.col("fine") == F.col("last_fine")) & nearer))
    )
    copies = (F.col("epochs") + F.coalesce(first, F.lit(False)).cast("int")).cast("int")
    return with_source(_placed(rows, seed), cuts).select(*rows.columns, "source_size", "target", copies.alias("copies"))


def with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Left join by source, null matching null."""
    key = lambda df: df.withColumn("source_key", F.struct(F.coalesce("source", F.lit("")), F.col("source").isNull()).cast("string"))
    return attach(key(rows), key(per_source).drop("source"), ["source_key"], how="left").drop("source_key")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights for each distinct source, repeating in order of the names' code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    named = sources.select("source").distinct().withColumn("place", place % len(cycle))
    return named.select("source", F.element_at(F.array(*map(F.lit, cycle)), F.col("place") + 1).alias("weight"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document of (doc_id, text, source, ...) repeated as often as the mix takes it.

    Further columns stay as they are. Null and empty texts have no words and follow their place in the seeded order.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    cuts = mixture_cuts(sized, cyclic_weights(sized))
    taken = take(docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row")), cuts).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, in a mix of one and a half times all words."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    taken = take(sized, mixture_cuts(sized, cyclic_weights(sized)))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
