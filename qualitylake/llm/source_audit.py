"""How far the sources of each language differ in their words.

Counts travel as fixed-width digests of terms.  A first pass over the texts
counts digests by source and keeps those that enough documents of a language
have.  A second brings back the smallest and the largest term behind each kept
digest.  Where these differ, several terms share the digest, and a third pass
counts them under their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitylake.llm.storage import stored
from qualitylake.llm.words import Words, pieces, text_bytes, words_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Terms are what lies between ASCII characters other than letters: those bytes
#: become spaces, and A to Z lower case.
FOLDED = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)
#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000
#: Terms times sources that are compared at once in a task.
CELLS = 1 << 21
#: What a term counts under: its digest, and the term itself where several share that digest, else "".
KEY = ["digest", "split"]
COUNTS = "lang string, source string, digest long, split string, docs long, count long"


def lower_letters(text: str) -> Column:
    """A text with only A to Z in lower case."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _terms(texts: pa.Array, bits: int) -> Iterator[tuple[int, Words, np.ndarray]]:
    """(first text, terms, their digests) of some texts at a time."""
    data, offsets = text_bytes(texts)
    for first, end in pieces(offsets):
        part = FOLDED[data[offsets[first] : offsets[end]]]
        buffers = [None, pa.py_buffer(offsets[first : end + 1] - offsets[first]), pa.py_buffer(part)]
        for words in words_of(pa.Array.from_buffers(pa.large_string(), end - first, buffers)):
            yield first + words.first, words, (words.hashes >> np.uint64(64 - bits)).view(np.int64)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts in sorted arrays."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _bytes_at(words: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some terms, one after the other, and where each one starts."""
    length = words.ends[at] - words.starts[at]
    offsets = np.concatenate(([0], np.cumsum(length)))
    return words.data[np.repeat(words.starts[at] - offsets[:-1], length) + np.arange(offsets[-1])], offsets


def _texts_at(words: Words, at: np.ndarray) -> pa.Array:
    data, offsets = _bytes_at(words, at)
    return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def _groups(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """The group (lang, source) of each row, as a number, and for each number a row's names."""
    lang, source = (batch.column(i).dictionary_encode().indices.to_numpy() for i in (0, 1))
    _, first, group = np.unique(lang.astype(np.int64) * len(batch) + source, return_index=True, return_inverse=True)
    return group, batch.column(0).take(pa.array(first)), batch.column(1).take(pa.array(first))


def _count_digests(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (lang, source, text) to COUNTS, each digest once for each batch and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            group, langs, sources = _groups(batch)
            place = np.argsort(np.argsort(group, kind="stable"))  # texts of a group stand together
            found = []
            for first, words, digest in _terms(batch.column(2), bits):
                text = np.repeat(np.arange(first, first + words.n), np.diff(words.bounds))
                order = np.lexsort((place[text], digest))
                text, digest = text[order], digest[order]
                own = group[text]
                once = _starts(digest, text)
                runs = _starts(digest[once], own[once])
                size = np.diff(np.append(once, len(text)))
                if len(runs):
                    found.append((digest[once][runs], own[once][runs], np.diff(np.append(runs, len(once))), np.add.reduceat(size, runs)))
            if not found:
                continue
            digest, own, docs, size = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((own, digest))
            digest, own = digest[order], own[order]
            runs = _starts(digest, own)
            at = pa.array(own[runs])
            yield pa.RecordBatch.from_arrays(
                [langs.take(at), sources.take(at), pa.array(digest[runs]), pa.array([""]).take(pa.array(np.zeros(len(runs), int))),
                 pa.array(np.add.reduceat(docs[order], runs)), pa.array(np.add.reduceat(size[order], runs))],
                ["lang", "source", "digest", "split", "docs", "count"])

    return count


def _spell(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (text) to (digest, term): a term behind each digest, and every one that differs from it."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, digest in _terms(batch.column(0), bits):
                order = np.argsort(digest, kind="stable")
                runs = _starts(digest[order])
                shown = np.repeat(order[runs], np.diff(np.append(runs, len(order))))
                length = words.ends - words.starts
                differs = length[order] != length[shown]
                alike = np.flatnonzero(~differs & (order != shown))
                one, offsets = _bytes_at(words, order[alike])
                wrong = np.flatnonzero(one != _bytes_at(words, shown[alike])[0])
                differs[alike[np.searchsorted(offsets, wrong, "right") - 1]] = True
                at = np.concatenate((order[runs], order[differs]))
                yield pa.RecordBatch.from_arrays([pa.array(digest[at]), _texts_at(words, at)], ["digest", "term"])

    return spell


def _count_texts(bits: int, clashes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (lang, source, text) to COUNTS of the terms behind some digests, each under its text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, digest in _terms(batch.column(2), bits):
                at = np.flatnonzero(np.isin(digest, clashes))
                if len(at):
                    text = np.repeat(np.arange(first, first + words.n), np.diff(words.bounds))[at]
                    names = {c: batch.column(c).take(pa.array(text)).to_pandas() for c in ("lang", "source")}
                    terms = pd.DataFrame({**names, "digest": digest[at], "split": _texts_at(words, at).to_pandas(), "text": text})
                    counts = terms.groupby(["lang", "source", *KEY])["text"].agg(docs="nunique", count="size").reset_index()
                    yield pa.RecordBatch.from_pandas(counts, preserve_index=False)

    return count


def _enough(counted: DataFrame, least: int) -> DataFrame:
    """Counts by source of the terms that at least `least` documents of a language have."""
    # dealt by term once, for both the sums and the window; each task sends a term once for a batch and source
    sums = counted.repartition("lang", "digest").groupBy("lang", "source", *KEY).agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    return (sums.withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", *KEY)))
            .where(F.col("docs") >= least).drop("docs"))


def count_terms(docs: DataFrame, least: int, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """(lang, source, digest, split, count) of the terms that at least `least`
    documents of a language have, and (lang, digest, split, term) with their texts."""
    counts = stored(_enough(docs.mapInArrow(_count_digests(bits), COUNTS), least), "counts")
    kept = counts.select("digest").distinct()
    texts = stored(docs.select("text").mapInArrow(_spell(bits), "digest long, term string").join(kept, "digest", "left_semi")
                   .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "terms")
    # of a hundred billion different terms, fewer than 300 pairs share 64 bits
    clashes = texts.where("term != last").select("digest").toPandas().digest.to_numpy(np.int64)
    if len(clashes):
        exact = _enough(docs.mapInArrow(_count_texts(bits, clashes), COUNTS), least)
        texts = texts.where("term = last")
        counts = stored(counts.join(texts, "digest", "left_semi").select(exact.columns).unionByName(exact), "counts")
    terms = counts.select("lang", *KEY).distinct().join(texts.select("digest", "term"), "digest", "left")
    return counts, stored(terms.select("lang", *KEY, F.coalesce("term", "split").alias("term")), "terms")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), exact for any counts."""
    wide = "decimal(38,0)"
    part = F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)"), (total + 2 * terms).cast(wide))
    return part.cast("long") + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, unseen, sources, shares) of terms to (lang, a, b, value): the
    summed distance of the sources at places a < b, from a batch's terms."""
    for batch in batches:
        lang, unseen, sources, shares = batch.columns
        for own in lang.unique():
            rows = pa.compute.equal(lang, own)
            base = unseen.filter(rows)[0].values.to_numpy()
            places, values = sources.filter(rows), shares.filter(rows)
            n, width = len(places), len(base)
            total = np.zeros((width, width), np.int64)
            step = max(1, CELLS // width)
            for first in range(0, n, step):
                part, share = places.slice(first, step), values.slice(first, step)
                table = np.tile(base, (len(part), 1))
                table[np.repeat(np.arange(len(part)), part.value_lengths().to_numpy()), part.flatten().to_numpy()] = share.flatten().to_numpy()
                for a in range(width - 1):
                    p, q = table[:, a : a + 1], table[:, a + 1 :]
                    total[a, a + 1 :] += ((p - q) ** 2 // (p + q)).sum(axis=0)
            a, b = np.triu_indices(width, 1)
            yield pa.RecordBatch.from_arrays([pa.array([own.as_py()] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                              pa.array(total[a, b])], ["lang", "a", "b", "value"])


def _sources(docs: DataFrame, kept: DataFrame, counts: DataFrame) -> DataFrame:
    """A row for each source of a language: its place among them by name, its
    total count, the number of kept terms, and its share of a term it lacks."""
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    found = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
             .fillna(0, ["total", "terms"]).withColumn("place", place))
    return found.withColumn("unseen", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))))


def _pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value): every two sources of a language."""
    # a term has at most one entry for each source
    terms = shares.groupBy("lang", *KEY).agg(F.collect_list("place").alias("places"), F.collect_list("p").alias("shares"))
    unseen = F.transform(F.array_sort(F.collect_list(F.struct("place", "unseen"))), lambda x: x["unseen"])
    found = (terms.join(sources.groupBy("lang").agg(unseen.alias("unseen")), "lang").select("lang", "unseen", "places", "shares")
             .mapInArrow(_between, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    found = found.unionByName(found.select("lang", F.col("a").alias("b"), F.col("b").alias("a"), "value"))
    one, other = (sources.select("lang", F.col("source").alias(name), F.col("place").alias(at)) for name, at in (("source", "a"), ("item", "b")))
    both = one.join(other, "lang").where("a != b")
    return both.join(found, ["lang", "a", "b"], "left").fillna(0, ["value"]).select("lang", "source", "item", "value")


def _typical(shares: DataFrame, sources: DataFrame, kept: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value): terms that a source uses more than its language."""
    totals = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    whole = shares.groupBy("lang", *KEY).agg(F.sum("count").alias("count")).join(totals, "lang").select(
        "lang", *KEY, _share(F.col("count"), F.col("total"), F.col("terms")).alias("q"))
    rank = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    found = (shares.join(whole, ["lang", *KEY]).where("p > q").select("lang", "source", *KEY, _distance(F.col("p"), F.col("q")).alias("value"))
             .withColumn("rank", rank).where(F.col("rank") <= top))  # equal values all stay until their texts can order them
    return found.join(kept, ["lang", *KEY]).select("lang", "source", F.col("term").alias("item"), "value")


def audit_sources(docs: DataFrame, least: int = 10, top: int = 10, bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank) for documents (text, lang, source).

    Shares p of a term are taken among the terms that at least `least` documents
    of a language have, with 2 added to each count.  Part `pair` gives the sum of
    (p - q)^2 / (p + q) over these terms for each other source of the language;
    part `term` the `top` terms that a source uses more than the language does.
    Ranks start at 1 for the greatest value; equal values go by item.  Nulls
    count as empty texts and names, and a source without terms is compared like
    any other; an empty table gives no rows.  The result has a row for every two
    sources of a language, and a task holds as many sums, so it suits up to
    thousands of sources.  bits: the width of the digests; with fewer, more terms
    are counted under their texts, and the result is the same.
    """
    read = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts, kept = count_terms(read, least, bits)
    sources = stored(_sources(read, kept, counts), "sources")
    shares = counts.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("count"), F.col("total"), F.col("terms")))
    parts = [_pairs(shares, sources).withColumn("part", F.lit("pair")), _typical(shares, sources, kept, top).withColumn("part", F.lit("term"))]
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = parts[0].unionByName(parts[1]).withColumn("rank", rank)
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
