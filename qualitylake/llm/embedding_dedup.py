"""Near-duplicate embeddings by product quantisation.

Vectors are scaled to unit length and stand in inverted lists, each under its
nearest coarse centre, with a code for every subspace of what is left.  A query
visits all lists that may hold a near vector, skips those whose table-lookup
distance shows that they are too far, and compares the rest exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitylake.llm.components import components
from qualitylake.llm.storage import stored

#: Centres and codebooks are fitted on at most so many vectors; every vector is
#: indexed.
SAMPLE = 20_000
SUBSPACES, CODES = 8, 64
VECTORS_A_LIST, MOST_LISTS = 500, 1_024
#: Rows of a list are compared in blocks of so many.
BLOCK = 2_000


@dataclass
class Quantiser:
    centres: np.ndarray
    books: np.ndarray

    def lists(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The squared distances to all centres, and the nearest."""
        far = (x**2).sum(1)[:, None] - 2 * x @ self.centres.T + (self.centres**2).sum(1)
        return far, far.argmin(axis=1)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what the centres leave, and how far the codes are off."""
        parts = _parts(rest)
        codes = np.stack([_nearest(p, b) for p, b in zip(parts, self.books, strict=True)], 1)
        off = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(parts, self.books, codes.T, strict=True))
        return codes.astype(np.uint8), np.sqrt(off)


def _parts(x: np.ndarray) -> list[np.ndarray]:
    width = -(-x.shape[1] // SUBSPACES)
    return list(np.pad(x, ((0, 0), (0, width * SUBSPACES - x.shape[1]))).reshape(len(x), SUBSPACES, width).swapaxes(0, 1))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * x @ centres.T).argmin(axis=1)


def _means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, k).astype(int)]
    for _ in range(rounds):
        at = _nearest(x, centres)
        n = np.bincount(at, minlength=k)
        sums = np.stack([np.bincount(at, column, k) for column in x.T], 1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def fit(sample: np.ndarray, lists: int) -> Quantiser:
    centres = _means(sample, min(lists, len(sample)))
    rest = sample - centres[_nearest(sample, centres)]
    return Quantiser(centres, np.stack([_means(p, min(CODES, len(sample))) for p in _parts(rest)]))


def _unit(vector: str) -> Column:
    """A vector at unit length in double precision; null unless all of its
    components are finite and one is not zero."""

    @F.arrow_udf("array<double>")
    def scaled(vectors: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        values = pc.fill_null(vectors.flatten(), np.nan).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        held = np.flatnonzero(lengths)
        starts = (ends - lengths)[held]
        top, norm = np.zeros(len(lengths)), np.ones(len(lengths))
        if len(held):
            top[held] = np.maximum.reduceat(np.abs(values), starts)
        usable = np.isfinite(top) & (top > 0)
        # Dividing by the largest component first keeps the squares in range.
        values = np.where(np.repeat(usable, lengths), values, 0) / np.repeat(np.where(usable, top, 1), lengths)
        if len(held):
            norm[held] = np.sqrt(np.add.reduceat(values**2, starts))
        values = values / np.repeat(np.where(usable, norm, 1), lengths) + 0.0
        offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(values), mask=pa.array(~usable))

    return scaled(F.col(vector).cast("array<double>"))


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = 0.98) -> DataFrame:
    """Groups of vectors of one label with a cosine of `cosine` or more.

    Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest id of the group) and kept.  Vectors without label,
    null, zero, or with a null or non-finite component are linked with nothing,
    nor are two of different length.  Equal vectors are one to all further
    steps, however many there are.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select(F.col(vec_id).alias("id"), F.col(label).cast("string").alias("label"),
                                 _unit(vector).alias("unit")), "vectors")
    usable = rows.where(F.col("label").isNotNull() & F.col("unit").isNotNull() & F.col("id").isNotNull())
    classes = stored(usable.groupBy("label", "unit").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    links = []
    for width, n in sorted((r[0], r[1]) for r in classes.groupBy(F.size("unit")).count().collect()):
        own = classes.where(F.size("unit") == width)
        chosen = own.orderBy(F.xxhash64("first", "label")).limit(SAMPLE).select("unit").toPandas()
        model = fit(np.array(chosen.unit.tolist()), min(MOST_LISTS, -(-n // VECTORS_A_LIST)))
        links.append(_linked(own, spark.sparkContext.broadcast(model), cosine))
    none = spark.createDataFrame([], "id long, others long, root long")
    found = stored(links[0] if len(links) == 1 else _union(links, none), "near")
    others = found.groupBy("id").agg(F.sum("others").alias("others"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (classes.join(others, F.col("first") == F.col("id"), "left").drop("id")
               .join(groups, F.col("first") == F.col("id"), "left")
               .select("label", "unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "id")
    return rows.join(classes, ["label", "unit"], "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _union(tables: list[DataFrame], start: DataFrame) -> DataFrame:
    for table in tables:
        start = start.unionByName(table)
    return start


def _linked(classes: DataFrame, shared, cosine: float) -> DataFrame:
    """(id, others, root): how many rows each vector is linked with in a block
    of a list, and a smaller id that these links lead to."""
    near = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    @F.pandas_udf("struct<list:int,codes:binary,off:double,visits:array<int>>")
    def indexed(units: pd.Series) -> pd.DataFrame:
        x, model = np.array(units.tolist()), shared.value
        far, own = model.lists(x)
        codes, off = model.encode(x - model.centres[own])
        square = (model.centres**2).sum(1)
        between = np.sqrt(np.maximum(square[:, None] + square - 2 * model.centres @ model.centres.T, 0))[own]
        border = (far - far[np.arange(len(x)), own][:, None]) / np.maximum(2 * between, 1e-12)
        return pd.DataFrame({"list": own, "codes": [c.tobytes() for c in codes], "off": off,
                             "visits": [np.flatnonzero(v) for v in border <= near + 1e-6]})

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        model = shared.value
        stands, asks = block[~block.asks], block[block.asks]
        if not len(stands) or not len(asks):
            return pd.DataFrame({"id": [], "others": [], "root": []})
        x, y = np.array(asks.unit.tolist()), np.array(stands.unit.tolist())
        codes = np.frombuffer(b"".join(stands.codes), np.uint8).reshape(-1, SUBSPACES)
        rest = _parts(x - model.centres[stands.list.iloc[0]])
        far = np.zeros((len(x), len(y)))
        for part, book, code in zip(rest, model.books, codes.T, strict=True):
            table = (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)
            far += table[:, code]
        possible = np.sqrt(np.maximum(far, 0)) <= near + stands.off.to_numpy()[None] + 1e-6
        ask, stand = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        a, b = asks.id.to_numpy()[ask], stands.id.to_numpy()[stand]
        linked = possible[np.ix_(ask, stand)] & (x[ask] @ y[stand].T >= cosine) & (a[:, None] != b[None])
        others = linked @ stands.copies.to_numpy()[stand].astype(float)
        # Ids that the links of this block connect get one common root.
        root, partner = a.copy(), b.copy()
        while True:
            top = np.iinfo(np.int64).max
            partner_now = np.minimum(partner, np.where(linked, root[:, None], top).min(axis=0, initial=top))
            root_now = np.minimum(root, np.where(linked, partner_now[None], top).min(axis=1, initial=top))
            if (partner_now == partner).all() and (root_now == root).all():
                break
            root, partner = root_now, partner_now
        return pd.concat([pd.DataFrame({"id": a, "others": others.astype(int), "root": root}),
                          pd.DataFrame({"id": b, "others": 0, "root": partner})[linked.any(axis=0)]])

    placed = stored(classes.select("label", "first", "copies", "unit", indexed("unit").alias("at"))
                    .select("label", F.col("first").alias("id"), "copies", "unit", "at.*"), "codes")
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    sizes = placed.groupBy("label", "list").agg(blocks.alias("blocks"))
    stands = (placed.join(sizes, ["label", "list"])
              .withColumns({"part": F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), "asks": F.lit(False)}))
    asks = (placed.select("label", "id", "copies", "unit", F.explode("visits").alias("list"))
            .join(sizes, ["label", "list"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"asks": F.lit(True), "codes": F.lit(None).cast("binary"), "off": F.lit(None).cast("double")}))
    # Queries come in blocks too; each block of the list goes to all of them.
    parts = asks.groupBy("label", "list").agg(F.ceil(F.count("*") / F.first("blocks") / BLOCK).cast("int").alias("turns"))
    asks = asks.join(parts, ["label", "list"]).withColumn("turn", F.pmod(F.xxhash64("id", F.lit(1)), F.col("turns")).cast("int"))
    stands = stands.join(parts, ["label", "list"]).withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    columns = ["label", "list", "part", "turn", "asks", "id", "copies", "unit", "codes", "off"]
    return (stands.select(columns).union(asks.select(columns)).groupBy("label", "list", "part", "turn")
            .applyInPandas(compare, "id long, others long, root long"))
