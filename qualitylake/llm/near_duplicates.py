"""Near-duplicate documents by MinHash with an LSH forest.

Each text's set of word shingles gets several signatures, one for each tree.
Sorting a tree's signatures brings similar texts together: neighbours that
share a long enough prefix are candidates, and where many texts share one the
prefix must be longer.  Candidates that hang together are then compared on
their full shingle sets, and only confirmed links count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitylake.llm.components import components
from qualitylake.llm.storage import stored
from qualitylake.llm.words import mixed, shingles_of, words_of

#: 12 trees find a pair of similarity 0.85 with a chance of 0.9998, and one of
#: 0.8 with 0.998.
TREES, HASHES, LEAST_PREFIX = 12, 8, 4
#: A run of neighbours beyond this length needs a longer common prefix.
DENSE_RUN = 1_000
#: Candidates that hang together are compared in blocks of so many texts.
BLOCK = 2_000

_SALTS = mixed(np.arange(1, TREES * HASHES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)).astype(np.uint32)
_FACTORS = mixed(np.arange(1001, TREES * HASHES + 1001, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _sketch(text: str, shingle_words: int) -> Column:
    """struct(n, same, trees): the size of the shingle set, a hash of the whole
    set, and a signature for each tree.  Without words n is 0, the rest null."""

    @F.arrow_udf("struct<n:long,same:binary,trees:array<binary>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, same, trees = [], [], []
        for words in words_of(texts, fold_case=True):
            hashes, bounds = shingles_of(words, shingle_words)
            row = np.repeat(np.arange(words.n), np.diff(bounds))
            order = np.lexsort((hashes, row))
            hashes = hashes[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            hashes, row = hashes[new], row[new]
            n = np.bincount(row, minlength=words.n)
            full = np.flatnonzero(n)
            starts = (np.cumsum(n) - n)[full]
            sizes.append(n)
            if not len(full):
                same += [None] * words.n
                trees += [None] * words.n
                continue
            sums = np.stack([np.add.reduceat(mixed(hashes ^ np.uint64(c)), starts) for c in (1, 2)], 1)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            lows = np.stack([np.minimum.reduceat((short ^ s) * f, starts) for s, f in zip(_SALTS, _FACTORS, strict=True)], 1)
            lows = lows.astype(">u4").reshape(len(full), TREES, HASHES)
            place = dict(zip(full.tolist(), range(len(full)), strict=True))
            for i in range(words.n):
                at = place.get(i)
                same.append(None if at is None else sums[at].tobytes())
                trees.append(None if at is None else [t.tobytes() for t in lows[at]])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(same, pa.binary()),
             pa.array(trees, pa.list_(pa.binary()))], ["n", "same", "trees"])

    return sketch(text)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours in sorted (tree, signature) rows."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        tree = batch.column(0).to_numpy()
        keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(-1, HASHES).astype(np.int64)
        ids = batch.column(2).to_numpy()
        if last is not None:
            tree, keys, ids = (np.concatenate((a, b)) for a, b in zip(last, (tree, keys, ids), strict=True))
        last = tree[-1:], keys[-1:], ids[-1:]
        equal = (keys[1:] == keys[:-1]) & (tree[1:] == tree[:-1])[:, None]
        common = np.cumprod(equal, axis=1).sum(axis=1)
        linked = common >= LEAST_PREFIX
        for depth in range(LEAST_PREFIX, HASHES):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], (common >= depth) & linked, [0])).astype(int)))
            for a, b in edges.reshape(-1, 2):
                if b - a >= DENSE_RUN:
                    linked[a:b] &= common[a:b] > depth
        at = np.flatnonzero(linked)
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(ids[at + 1])], ["a", "b"])


def _confirmed(texts: pd.DataFrame, shingle_words: int, percent: int) -> pd.DataFrame:
    """A link from each text to the smallest id that confirmed links within
    this block lead to."""
    texts = texts.sort_values("id")
    sets = []
    for words in words_of(pa.array(texts.text, pa.large_string()), fold_case=True):
        hashes, bounds = shingles_of(words, shingle_words)
        sets += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        has = np.zeros((len(sets), width), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    root = np.arange(len(sets))
    while True:
        lower = np.where(linked, root[None, :], len(sets)).min(axis=1)
        lower = np.minimum(lower, root)[np.minimum(lower, root)]
        if (lower == root).all():
            break
        root = lower
    ids = texts.id.to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(sets))]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of documents whose word shingle sets (A-Z as a-z) share `percent`
    % of their union or more, directly or over others.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest id of the group, which stays) and kept.  Null texts and texts
    without words are linked with nothing.  Texts with equal sets are one text
    to all further steps, however many there are.  Rows with equal ids go
    together; rows without an id are never linked.
    """
    shared = stored(docs.select(F.col(doc_id).alias("id"), _sketch(text, shingle_words).alias("s"))
                    .select("id", "s.n", "s.same", "s.trees"), "sketches")
    own = F.col("id").isNotNull() & F.col("same").isNotNull()
    classes = stored(shared.where(own).groupBy("same").agg(F.min("id").alias("first"), F.first("trees").alias("trees")),
                     "classes")
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    near = (classes.select(F.posexplode("trees").alias("tree", "key"), F.col("first").alias("id"))
            .repartitionByRange(parts, "tree", "key", "id").sortWithinPartitions("tree", "key", "id")
            .mapInArrow(_neighbours, "a long, b long"))
    candidates = stored(components(near), "candidates")

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    sizes = candidates.groupBy("component").agg(F.count("*").alias("members"))
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # every two blocks of a group meet: block i goes to all pairs (i, j)
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own_block, other).alias("i"), F.greatest(own_block, other).alias("j")))
    placed = (candidates.join(sizes, "component").withColumn("blocks", blocks)
              .select("id", "component", F.explode(pairs).alias("pair")))
    # candidates grow with the corpus, so they are never sent to every task
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    confirmed = (texts.join(placed.hint("merge"), "id").groupBy("component", "pair")
                 .applyInPandas(lambda group: _confirmed(group[["id", "text"]], shingle_words, percent), "a long, b long"))
    groups = components(confirmed).select(F.col("id").alias("first"), "component")
    classes = classes.select("same", "first").join(groups, "first", "left").select(
        "same", F.coalesce("component", "first").alias("component"))
    return (shared.select("id", "n", "same").join(classes, "same", "left")
            .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept")))
