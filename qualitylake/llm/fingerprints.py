"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint keeps the k smallest distinct hashes of a text's word shingles
(A-Z count as a-z).  Fingerprints of parts merge into the fingerprint of the
whole, and two of them estimate how much the texts share.  They are stored as
base64 text of 6-byte hashes in ascending order, so that equal texts have equal
fingerprints.  A text without words, or null, has the empty fingerprint.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitylake.llm.words import shingles_of, words_of

SHINGLE_WORDS = 5
KEPT_HASHES = 256
_BITS = 48


def _written(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def _read(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, 6)
    full = np.zeros((len(raw), 8), np.uint8)
    full[:, 2:] = raw
    return full.view(">u8").ravel().astype(np.uint64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, kept: int = KEPT_HASHES) -> Column:
    """The fingerprint of each text of a column."""

    @F.arrow_udf("string")
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for words in words_of(texts, fold_case=True):
            hashes, bounds = shingles_of(words, shingle_words)
            hashes >>= np.uint64(64 - _BITS)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own = hashes[a:b]
                if b - a > 8 * kept:  # most of a long text's hashes are too large to stay
                    low = own[own <= np.uint64(4 * kept * (1 << _BITS) // int(b - a))]
                    own = low if len(np.unique(low)) >= kept else own
                out.append(_written(np.unique(own)[:kept]))
        return pa.array(out, pa.string())

    return sketch(text)


def _shared(a: np.ndarray, b: np.ndarray, kept: int) -> tuple[int, int, np.ndarray]:
    """Of the sketch of the union: hashes in both, hashes, and the sketch."""
    both, counts = np.unique(np.concatenate((a, b)), return_counts=True)
    return int((counts[:kept] == 2).sum()), min(len(both), kept), both[:kept]


def _distinct(hashes: np.ndarray, kept: int) -> float:
    if len(hashes) < kept:
        return float(len(hashes))
    return (kept - 1) * float(1 << _BITS) / (float(hashes[kept - 1]) + 1)


def resemblance(a: str, b: str, kept: int = KEPT_HASHES) -> Column:
    """Estimated share of the union's shingles that both texts have, 0 to 1;
    1 for two empty texts.  Exact while the union has fewer than k shingles."""

    @F.pandas_udf("double")
    def estimate(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for one, two in zip(x, y, strict=True):
            if one == two:
                out.append(1.0)
                continue
            common, total, _ = _shared(_read(one), _read(two), kept)
            out.append(common / total if total else 1.0)
        return pd.Series(out, dtype="float64")

    return estimate(a, b)


def containment(a: str, b: str, kept: int = KEPT_HASHES) -> Column:
    """Estimated share of a's shingles that b has too; 1 where a is empty."""

    @F.pandas_udf("double")
    def estimate(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for one, two in zip(map(_read, x), map(_read, y), strict=True):
            common, total, union = _shared(one, two, kept)
            size = _distinct(one, kept)
            out.append(min(1.0, common / total * _distinct(union, kept) / size) if size else 1.0)
        return pd.Series(out, dtype="float64")

    return estimate(a, b)


def distinct_shingles(fingerprint: str, kept: int = KEPT_HASHES) -> Column:
    """Estimated number of distinct shingles; exact below k."""

    @F.pandas_udf("double")
    def estimate(x: pd.Series) -> pd.Series:
        return pd.Series([_distinct(_read(f), kept) for f in x], dtype="float64")

    return estimate(fingerprint)


def merge_fingerprints(df: DataFrame, key: str, fingerprint: str, kept: int = KEPT_HASHES) -> DataFrame:
    """One fingerprint for each value of key (null is a value of its own): that
    of all its rows together.  Every task first merges what it has, and a
    second merge by key and a few parts bounds what the last one reads."""
    rows = df.select(F.col(key).alias("key"), F.col(fingerprint).alias("fingerprint"))

    def merged(group: pd.DataFrame) -> str:
        total = np.zeros(0, np.uint64)
        for start in range(0, len(group), 64):
            total = np.unique(np.concatenate([total, *map(_read, group.fingerprint[start : start + 64])]))[:kept]
        return _written(total)

    def by_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby("key", dropna=False, sort=False)
            yield pd.DataFrame([(batch.key.iloc[at[0]], merged(batch.iloc[at])) for at in groups.indices.values()]
                               if len(batch) else [], columns=["key", "fingerprint"])

    def whole(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": group.key.iloc[:1], "fingerprint": [merged(group)]})

    rows = rows.mapInPandas(by_batch, rows.schema).withColumn("part", F.spark_partition_id() % 64)
    parts = rows.groupBy("key", "part").applyInPandas(whole, rows.drop("part").schema)
    return (parts.groupBy("key").applyInPandas(whole, parts.schema)
            .select(F.col("key").alias(key), F.col("fingerprint").alias(fingerprint)))
