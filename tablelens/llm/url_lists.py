"""Judge web captures by the block lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.joins import small_side


def host(url: str) -> Column:
    """The lower-case host of an http or https URL, without user, port and closing dot; null if there is none."""
    found = F.regexp_extract(F.lower(F.col(url)), r"^https?://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.$", ""), F.lit(""))


def intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries (domain, category, listed, changed_at) into spans: valid_from, valid_to.

    An entry holds until the same domain's next one in the category; the last has no end. Of entries at
    one instant, delisting counts. Entries without a domain, a category or a time are ignored.
    """
    known = entries.where("domain is not null and category is not null and changed_at is not null")
    known = known.groupBy(F.lower("domain").alias("domain"), "category", F.col("changed_at").alias("valid_from")).agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    following = Window.partitionBy("domain", "category").orderBy("valid_from")
    return known.withColumn("valid_to", F.lead("valid_from").over(following)).where("listed").drop("listed")


def _month(time: str | Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to captures (url, fetched_at) the categories that listed them at that time, and blocked.

    A domain's entry covers its subdomains. Hosts and times are first made distinct, so a host with many
    captures is looked up once for each instant, and both sides are joined by domain and month, so one
    with a long history is compared with a few entries only. Captures without a host or time are not blocked.
    """
    keyed = captures.withColumn("_host", host("url"))
    asked = keyed.select("_host", "fetched_at").where("_host is not null and fetched_at is not null").distinct()
    parts = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    asked = asked.select("_host", "fetched_at", F.explode(domains).alias("domain"), _month("fetched_at").alias("month"))
    span = captures.agg(_month(F.min("fetched_at")).alias("first"), _month(F.max("fetched_at")).alias("last")).first()
    spans = intervals(entries)
    begin = F.greatest(_month("valid_from"), F.lit(span["first"] or 0))
    end = F.least(F.coalesce(_month("valid_to"), F.lit(span["last"] or 0)), F.lit(span["last"] or 0))
    spans = spans.where(begin <= end).withColumn("month", F.explode(F.sequence(begin, end)))
    hits = asked.join(small_side(spans), ["domain", "month"]).where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    hits = hits.groupBy("_host", "fetched_at").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    out = keyed.drop("categories", "blocked").join(hits, ["_host", "fetched_at"], "left")
    kept = [c for c in captures.columns if c not in ("categories", "blocked")]
    return out.select(*kept, F.coalesce("categories", F.array().cast("array<string>")).alias("categories"), F.col("categories").isNotNull().alias("blocked"))
