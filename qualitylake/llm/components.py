"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitylake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """links (a, b) to (id, component): for every id with a link, the smallest
    id that links lead to.

    Each round points every id's larger neighbours, then its smaller ones, to
    the smallest id it sees, until all point to the root of their component.
    Neighbours are never gathered; a round is two minima by id and two joins,
    and the number of rounds grows with the logarithm of the longest path.
    """
    down = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a != b").select(down.alias("x")).select("x.a", "x.b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # ids whose neighbours are all smaller keep a link of their own
        up = up.distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down_links = up.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(down_links.union(low.select("a", "low")).where("a != b").distinct(), "links")
