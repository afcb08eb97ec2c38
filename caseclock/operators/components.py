"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseclock.session import fresh_folder
from caseclock.sources.tables import publish


def stored(df: DataFrame, purpose: str) -> DataFrame:
    return publish(df, fresh_folder(df.sparkSession, purpose))


def _towards_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Links each node's neighbours to the smallest id among them and the node.

    `smaller_only` moves only the smaller neighbours and the node itself, else only the larger ones.
    """
    both = links.select("a", "b") if smaller_only else links.select("a", "b").union(links.select("b", "a"))
    least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m")), "star-centres")
    moved = both.join(least, F.col("a") == F.col("u"))
    if smaller_only:
        new = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    else:
        new = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return new.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in the links (a, b); the component is its smallest id.

    The links become stars around each component's smallest id; each round is stored. Null ids,
    loops and repeated links are ignored.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b and a is not null and b is not null").distinct(), "links")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = state(stars)
    while before[0]:
        stars = stored(_towards_smallest(_towards_smallest(stars, False), True), "stars")
        now = state(stars)
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
