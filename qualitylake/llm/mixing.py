"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed pseudo-random place in its source: the hash of its
id.  A source's budget then is a threshold on that hash.  It is found from sums
of sizes by source and hash bucket, refining only the bucket in which the
budget ends, so nothing is sorted, and a larger budget always contains a
smaller one.  All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitylake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Three levels of 4,096 buckets part 7 * 10^10 documents of a source.
LEVELS, BUCKET_BITS, HASH_BITS = 3, 12, 60


def word_count(text: str) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(sizes: DataFrame, weights: int = 3) -> DataFrame:
    """sizes (source, source_size) with weight 1, 2, 3, 1, ... by the
    sources' code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", ((place - 1) % weights + 1).cast("double"))


def targets(weighted: DataFrame, max_repeats: int) -> DataFrame:
    """Share the total size by weight; no source gets more than max_repeats
    times its own size, and what it leaves is reshared among the others.

    Sources are filled in the order in which they meet their cap as the common
    level (size for each unit of weight) rises, so one pass finds the level.
    """
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    filled = weighted.withColumn("level", left / open_weight).withColumn("cap", cap.cast("double"))
    stop = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("cap") / F.col("weight"))).over(whole)
    level = F.min(F.when(F.col("cap") / F.col("weight") == stop, F.col("level"))).over(whole)
    return (filled.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weigh=rotating_weights, max_repeats: int = 3) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (words its source should give) and copies (0 to max_repeats).  A
    source whose target is r times its size and a rest takes every document r
    times and those below its hash threshold once more.  weigh adds a weight
    column to the table of source sizes.  Null is a source of its own; null
    texts have size 0; rows with equal ids are taken alike; an empty table
    gives an empty result.
    """
    place = F.xxhash64(F.col(doc_id).cast("string"), F.lit("mix")).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               word_count(text).alias("size"), place.alias("place")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    goals = stored(targets(weigh(sizes), max_repeats).withColumn("repeats", repeats.cast("long")), "targets")
    open_ = goals.select("source", F.lit(0).cast("long").alias("prefix"),
                         (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"))
    for level in range(1, LEVELS + 1):
        open_ = stored(_refined(sized, open_, HASH_BITS - level * BUCKET_BITS, level == LEVELS), "thresholds")
    limits = goals.join(open_.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    limits = limits.select(F.col("source").alias("of"), "source_size", "target", "repeats", "prefix")
    below = F.shiftright("place", HASH_BITS - LEVELS * BUCKET_BITS) < F.col("prefix")
    return (sized.join(limits, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    # documents without words lie below any threshold
                    F.least(F.col("repeats") + below.cast("long"), F.lit(max_repeats)).cast("long").alias("copies")))


def _refined(sized: DataFrame, open_: DataFrame, shift: int, last: bool) -> DataFrame:
    """One level down: from each source's open bucket to the sub-bucket in
    which its budget ends.  The last level gives the threshold itself, behind
    or before that bucket, whichever comes nearer to the budget."""
    open_ = open_.withColumnRenamed("source", "of")
    inside = ((F.col("source").eqNullSafe(F.col("of")))
              & (F.shiftright("place", shift + BUCKET_BITS) == F.col("prefix")))
    sums = (sized.join(open_, inside).groupBy("source", F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.first("budget").alias("budget")))
    through = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    ends = (sums.withColumn("through", through).where(F.col("through") > F.col("budget"))
            .groupBy("source").agg(F.min_by(F.struct("bucket", "size", "through", "budget"), "bucket").alias("at")))
    before = F.col("at.through") - F.col("at.size")
    nearer = (F.col("at.through") - F.col("at.budget") < F.col("at.budget") - before).cast("long")
    found = ends.select(F.col("source").alias("found"), "at",
                        (F.col("at.bucket") + (nearer if last else F.lit(0))).alias("ends_in"),
                        (F.col("at.budget") - before).alias("left"))
    # A budget that nothing exceeds takes the whole open bucket.
    behind = F.shiftleft(F.col("prefix") + 1, BUCKET_BITS) - (0 if last else 1)
    return (open_.join(found, F.col("of").eqNullSafe(F.col("found")), "left")
            .select(F.col("of").alias("source"), F.coalesce("ends_in", behind).alias("prefix"),
                    F.coalesce("left", F.col("budget")).alias("budget")))
