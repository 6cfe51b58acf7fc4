"""Byte-level BPE at corpus scale: every distinct word is encoded once.

Texts are first cut into words by the split pattern.  A block of documents keeps
its texts as places in a list of its distinct words.  These lists are dealt into
parts by the words' hashes, and all blocks' lists of a part meet in one task, which
encodes each word once for the whole corpus.  The ids go back to the blocks, part by
part, and these put their texts together by place.
The blocks' texts stay where they are: they are stored in buckets by block.
Decoding looks ids up in the vocabulary's table of bytes.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitylake.llm.words import pieces, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block has about so many bytes of text, or one longer text.
BLOCK_BYTES = 8 << 20
#: Words are dealt into so many parts (at most 65536).
PARTS = 2048


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: base64 bytes and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers of 32 bits, low bytes first, so that these compress apart
    from the mostly empty high ones."""
    return x.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(x: bytes) -> np.ndarray:
    return np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


def _dealt(words: list[bytes]) -> tuple[np.ndarray, list[dict]]:
    """The part of each word, and each part's words joined, with their sizes."""
    part = np.fromiter((zlib.crc32(w) % PARTS for w in words), np.uint16, len(words))
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    lists = []
    for own in np.split(order, cuts) if len(order) else []:
        mine = [words[i] for i in own]
        lists.append({"part": int(part[own[0]]), "joined": b"".join(mine), "sizes": _packed(np.array([len(w) for w in mine]))})
    return part, lists


_LISTS = pa.list_(pa.struct([("part", pa.int32()), ("joined", pa.binary()), ("sizes", pa.binary())]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, id, places, parts, words): a row for each text; the first row of a
    block has its distinct words and their parts, the most frequent word first."""
    words_in, number = regex.compile(PATTERN), TaskContext.get().partitionId() << 16
    for batch in batches:
        texts = batch.column(1)
        for first, end in pieces(text_bytes(texts)[1], BLOCK_BYTES):
            known: dict[str, int] = {}
            places = []
            for text in texts.slice(first, end - first):
                found = words_in.findall(text.as_py() or "")
                places.append(np.fromiter((known.setdefault(w, len(known)) for w in found), np.int32, len(found)))
            often = np.argsort(-np.bincount(np.concatenate(places), minlength=len(known)), kind="stable")
            rank = np.empty(len(known), np.int32)
            rank[often] = np.arange(len(known))
            words = [w.encode() for w in known]
            part, lists = _dealt([words[i] for i in often])
            rest = [None] * (end - first - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(end - first, number)), batch.column(0).slice(first, end - first),
                 pa.array([_packed(rank[p]) for p in places], pa.binary()),
                 pa.array([part.tobytes(), *rest], pa.binary()), pa.array([lists, *rest], _LISTS)],
                ["block", "id", "places", "parts", "words"])
            number += 1


def _width(ranks: dict[bytes, int]) -> type:
    """The smallest whole numbers that hold all ids."""
    return np.uint16 if max(ranks.values()) < 1 << 16 else np.int32


def _put_together(texts: pa.Table, words: pa.Table, width: type) -> pa.Table:
    """The ids of each text of a block."""
    rows = words.sort_by("part")
    ids = np.frombuffer(b"".join(rows.column("joined").to_pylist()), width)
    sizes = np.concatenate([np.zeros(0, np.int32), *map(_unpacked, rows.column("sizes").to_pylist())])
    order = np.argsort(np.frombuffer(b"".join(texts.column("parts").drop_null().to_pylist()), np.uint16), kind="stable")
    length, start = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    length[order], start[order] = sizes, np.cumsum(sizes) - sizes
    flat, ends = [], [0]
    for places in texts.column("places"):
        at = _unpacked(places.as_py())
        n = length[at]
        total = int(n.sum())
        flat.append(ids[np.repeat(start[at] - np.cumsum(n) + n, n) + np.arange(total)])
        ends.append(ends[-1] + total)
    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(flat).astype(np.int32) if flat else [], pa.int32()))
    return pa.table([texts.column("id"), tokens], ["id", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ids (array of int), one row per input row.  Null and empty
    texts have no ids; special tokens are ordinary text."""
    spark = docs.sparkSession
    shared, width = spark.sparkContext.broadcast(ranks), _width(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        last, known = None, {}
        for batch in batches:
            joined, sizes = [], []
            for part, text, lengths in zip(*(batch.column(c).to_pylist() for c in ("part", "joined", "sizes")), strict=True):
                if part != last:
                    last, known = part, {}
                ends = np.cumsum(_unpacked(lengths)).tolist()
                words = [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                for w in words:
                    if w not in known:
                        known[w] = np.array(coder.encode_ordinary(w.decode()), width).tobytes()
                joined.append(b"".join([known[w] for w in words]))
                sizes.append(_packed(np.array([len(known[w]) for w in words]) // width().itemsize))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("part"), pa.array(joined, pa.binary()), pa.array(sizes, pa.binary())],
                ["block", "part", "joined", "sizes"])

    kind = docs.schema[doc_id].dataType
    lists = T.StructType().add("part", "integer").add("joined", "binary").add("sizes", "binary")
    schema = (T.StructType().add("block", "long").add("id", kind).add("places", "binary").add("parts", "binary")
              .add("words", T.ArrayType(lists)))
    name = f"bpe_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(_blocks, schema)
     .write.option("compression", "zstd").bucketBy(buckets, "block").format("parquet").saveAsTable(name))
    blocks = spark.table(name)
    # sorted, the lists of a part follow each other, and each of its words is encoded once
    ids = (blocks.where("words is not null").select("block", F.inline("words"))
           .repartition("part").sortWithinPartitions("part")
           .mapInArrow(encoded, "block long, part int, joined binary, sizes binary"))
    joined = (blocks.select("block", "id", "places", "parts").groupBy("block").cogroup(ids.groupBy("block"))
              .applyInArrow(lambda texts, words: _put_together(texts, words, width), T.StructType().add("id", kind).add("ids", T.ArrayType(T.IntegerType()))))
    return joined.withColumnRenamed("id", doc_id)


def decoded(spark: SparkSession, ranks: dict[bytes, int], ids: str) -> Column:
    """The bytes that lists of ids stand for; null for null."""
    tokens = sorted((rank, token) for token, rank in ranks.items())
    ends = np.zeros(tokens[-1][0] + 2, np.int64)
    for rank, token in tokens:
        ends[rank + 1] = len(token)
    shared = spark.sparkContext.broadcast((np.frombuffer(b"".join(t for _, t in tokens), np.uint8), np.cumsum(ends)))

    @F.arrow_udf("binary")
    def look_up(lists: pa.Array) -> pa.Array:
        data, offsets = shared.value
        out = []
        for own in lists:
            at = own.values.to_numpy(zero_copy_only=False).astype(np.int64) if own.is_valid else np.zeros(0, np.int64)
            n = offsets[at + 1] - offsets[at]
            place = np.repeat(offsets[at] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            out.append(data[place].tobytes() if own.is_valid else None)
        return pa.array(out, pa.binary())

    return look_up(ids)
