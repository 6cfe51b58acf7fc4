"""URL filters: rules by host and path, and lists of single URLs.

Listed URLs are found in two steps.  A blocked Bloom filter, a table of fixed
size, passes few URLs that are not listed; an exact hash join with the list
then removes those.  All of it is DataFrame code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 64 bits; the filter takes about 1 MB however long the list is.  A
#: list beyond some 500,000 URLs lets more through to the exact join.
BLOCKS = 1 << 16
BITS_SET = 4


@dataclass(frozen=True)
class Rule:
    """A verdict, `allow` or `block`, for a host with its subdomains and the
    paths that start with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: str) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z
    lower-cased; empty for null or where there is no `://`."""
    found = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to `?`, `#` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """Host and path, without a leading `www.` or closing slashes; scheme,
    query and fragment do not count."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def block_of(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BLOCKS)).cast("int")


def mask_of(key: str) -> Column:
    """A few bits of a 64-bit block, taken from a second hash."""
    bits = F.xxhash64(F.col(key), F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_SET):
        place = F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """(block, bits): a filter of fixed size over a column of keys."""
    return keys.groupBy(block_of(key).alias("block")).agg(F.bit_or(mask_of(key)).alias("bits"))


def may_hold() -> Column:
    """Whether a row joined with its block of a filter may be among the keys;
    expects the columns mask and bits."""
    return F.coalesce(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"), F.lit(False))


def filter_urls(urls: DataFrame, listed: DataFrame, rules: list[Rule],
                url_id: str = "page_id", url: str = "url", listed_url: str = "url") -> DataFrame:
    """Judge every URL: the longest fitting rule decides; without one, URLs on
    the list are blocked and others allowed.

    Returns url_id, host, path, rule (the rule's host and path, else null),
    listed and verdict, one row per input row.  Null URLs and texts without
    `://` have an empty host and path, fit no rule and are never listed.
    """
    known = (listed.select(canonical(host_of(listed_url), path_of(listed_url)).alias("known"))
             .where(F.col("known") != "").distinct())
    bloom = bloom_filter(known, "known")
    fits = [((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host)))
            & F.startswith(F.col("path"), F.lit(r.path))
            for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    rule = F.coalesce(*[F.when(fit, F.lit(r.name)) for fit, r in zip(fits, ordered, strict=True)],
                      F.lit(None).cast("string"))
    ruled = F.coalesce(*[F.when(fit, F.lit(r.verdict)) for fit, r in zip(fits, ordered, strict=True)],
                       F.lit(None).cast("string"))
    judged = (urls.select(F.col(url_id).alias("url_id"), host_of(url).alias("host"), path_of(url).alias("path"))
              .withColumns({"rule": rule, "ruled": ruled, "key": canonical(F.col("host"), F.col("path"))})
              .withColumns({"at": block_of("key"), "mask": mask_of("key")})
              .join(F.broadcast(bloom), F.col("at") == F.col("block"), "left"))
    possible = may_hold()
    hits = judged.where(possible).join(known, F.col("key") == F.col("known"), "left")
    both = (judged.where(~possible).withColumn("listed", F.lit(False))
            .unionByName(hits.withColumn("listed", F.col("known").isNotNull()).drop("known")))
    verdict = F.coalesce("ruled", F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow")))
    return both.select(F.col("url_id").alias(url_id), "host", "path", "rule", "listed", verdict.alias("verdict"))
