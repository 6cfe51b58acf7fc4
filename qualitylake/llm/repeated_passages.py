"""Removing passages that occur more than once, byte for byte.

The order of all suffixes up to `length` bytes shows which windows of that
length are repeated: they are the groups of equal ones.  They are found by
digits, most significant first, so that only what is still equal goes on.  The
first digit of a window is the smallest hash of its 32-byte pieces; neighbouring
windows mostly have it in common, so a text has one row for each run of them.
Runs whose digit occurs once are done.  The others send their bytes to the task
of their digit, where whole windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitylake.llm.storage import stored
from qualitylake.llm.url_filter import block_of, bloom_filter, mask_of, may_hold
from qualitylake.llm.words import BASE, INVERSE, mixed, powers_of, text_bytes

LENGTH, DIGIT_BYTES = 400, 32
#: A digit with more runs than this is dealt out by whole windows instead.
CROWDED = 50_000
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every `width` bytes, by their first byte."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers_of(BASE, len(data)), out=sums[1:])
    n = len(data) - width + 1
    return mixed((sums[width:] - sums[:-width]) * powers_of(INVERSE, n))


def _sliding(choose: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every `width` neighbours."""
    span = 1
    while 2 * span <= width:
        x = choose(x[:-span], x[span:])
        span *= 2
    return choose(x[: len(x) - (width - span)], x[width - span :])


def _digits(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first digit of every window, and the digits that stand in several
    places of the text, where a run may repeat itself."""
    pieces, width = _hashes(data, DIGIT_BYTES), length - DIGIT_BYTES + 1
    digit = _sliding(np.minimum, pieces, width)
    around = np.zeros(width - 1, np.uint64)
    chosen = np.sort(pieces[pieces == _sliding(np.maximum, np.concatenate((around, digit, around)), width)])
    return digit, chosen[1:][chosen[1:] == chosen[:-1]]


def _runs(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edges = np.diff(np.concatenate(([0], same.astype(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _text_runs(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(a, b, first, last, digit, twice) for the runs of windows of each text."""
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            long_ = np.flatnonzero(np.diff(offsets) >= length)
            found = []
            for i in long_:
                digit, twice = _digits(data[offsets[i] : offsets[i + 1]], length)
                first = np.concatenate(([0], np.flatnonzero(digit[1:] != digit[:-1]) + 1))
                last = np.concatenate((first[1:] - 1, [len(digit) - 1]))
                found.append((np.full(len(first), i), first, last, digit[first].view(np.int64), np.isin(digit[first], twice)))
            if found:
                row, first, last, digit, twice = map(np.concatenate, zip(*found, strict=True))
                keys = [batch.column(c).take(pa.array(row)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(digit), pa.array(twice)],
                    ["a", "b", "first", "last", "digit", "twice"])

    return runs


def _repeated(length: int):
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(a, b, begin, end): the bytes of runs, sorted by digit, that windows
        cover which occur again under the same digit."""

        def compared(rows: pa.Table) -> pa.RecordBatch:
            parts = rows.column("bytes").combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
            data = np.frombuffer(parts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            windows = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(parts)), windows)
            place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            _, which, count = np.unique(_hashes(data, length)[offsets[row] + place], return_inverse=True, return_counts=True)
            again = count[which] > 1
            cut = np.concatenate(([False], row[1:] != row[:-1]))
            begins = np.flatnonzero(again & (cut | ~np.concatenate(([False], again[:-1]))))
            ends = np.flatnonzero(again & np.concatenate((cut[1:] | ~again[1:], [True])))
            at = pa.array(row[begins])
            start = rows.column("first").to_numpy()[row[begins]]
            return pa.RecordBatch.from_arrays(
                [rows.column("a").combine_chunks().take(at), rows.column("b").combine_chunks().take(at),
                 pa.array((start + place[begins]).astype(np.int32)), pa.array((start + place[ends] + length).astype(np.int32))],
                ["a", "b", "begin", "end"])

        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            digit = waiting.column("digit").to_numpy()
            open_ = int(np.searchsorted(digit, digit[-1])) if len(digit) else 0
            if open_:
                yield compared(waiting.slice(0, open_))
                waiting = waiting.slice(open_)
        if waiting is not None and len(waiting):
            yield compared(waiting)

    return repeated


def _cut_out(text: str, first: str, last: str, length: int) -> Column:
    """The bytes of each run."""

    @F.arrow_udf("array<binary>")
    def parts(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array([[data[o + a : o + b + length].tobytes() for a, b in zip(x.as_py(), y.as_py(), strict=True)]
                         for o, x, y in zip(offsets[:-1], firsts, lasts, strict=True)], pa.list_(pa.binary()))

    return parts(text, first, last)


def _kept(text: str, spans: Column) -> Column:
    """struct(n_removed, n_spans, kept): what stays of each text's bytes."""

    @F.arrow_udf("struct<n_removed:long,n_spans:long,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        out = []
        for o, end, own in zip(offsets[:-1], offsets[1:], spans, strict=True):
            removed = np.zeros(end - o + 1, np.int64)
            for span in own.as_py() or []:
                removed[span["begin"]] += 1
                removed[span["end"]] -= 1
            gone = np.cumsum(removed)[:-1] > 0
            out.append({"n_removed": int(gone.sum()), "n_spans": len(_runs(gone)[0]), "kept": data[o:end][~gone].tobytes()})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut(text, spans)


def _possible(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """docs that a filter of fixed size takes for having one of the keys, and
    the others, so that few texts need to be shuffled."""
    bloom = F.broadcast(bloom_filter(keys, "a"))
    asked = docs.withColumns({"at": block_of("a"), "mask": mask_of("a")}).join(bloom, F.col("at") == F.col("block"), "left")
    return asked.where(may_hold()).select(docs.columns), asked.where(~may_hold()).select(docs.columns)


def _windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(a, b, begin, window): every window of the given runs."""
        for batch in batches:
            for a, b, first, part in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "first", "bytes")), strict=True):
                window = _hashes(np.frombuffer(part, np.uint8), length).view(np.int64)
                begin = (first + np.arange(len(window))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(window), a)), pa.array(np.full(len(window), b)), pa.array(begin), pa.array(window)],
                    ["a", "b", "begin", "window"])

    return windows


def repeated_spans(texts: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """texts (a, b, text), keyed by content, to (a, b, spans): for each text
    the bytes that repeated windows cover, as overlapping (begin, end)."""
    runs = stored(texts.mapInArrow(_text_runs(length), "a long, b long, first int, last int, digit long, twice boolean")
                  .distinct(), "runs")
    again = stored(runs.groupBy("digit").agg(F.count("*").alias("n"), F.max("twice").alias("twice"))
                   .where("n > 1 or twice").select("digit", (F.col("n") > crowded).alias("crowded")), "digits")
    run = F.struct("first", "last", "digit", "crowded")
    open_ = stored(runs.drop("twice").join(again, "digit").groupBy("a", "b").agg(F.collect_list(run).alias("runs")), "open-runs")
    possible, _ = _possible(texts, open_)
    parts = _cut_out("text", "runs.first", "runs.last", length)
    cut = (possible.dropDuplicates(["a", "b"]).join(open_.hint("merge"), ["a", "b"])
           .select("a", "b", F.explode(F.arrays_zip("runs", parts.alias("bytes"))).alias("x"))
           .select("a", "b", "x.runs.first", "x.runs.digit", "x.runs.crowded", "x.bytes"))
    found = (cut.where("not crowded").drop("crowded").repartition("digit").sortWithinPartitions("digit")
             .mapInArrow(_repeated(length), "a long, b long, begin int, end int"))
    if again.where("crowded").take(1):
        windows = cut.where("crowded").mapInArrow(_windows(length), "a long, b long, begin int, window long")
        common = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
        found = found.unionByName(windows.join(common, "window", "left_semi")
                                  .select("a", "b", "begin", (F.col("begin") + length).alias("end")))
    return found.groupBy("a", "b").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def without_repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """docs with three more columns: n_removed and n_spans, the bytes that are
    removed and their unbroken runs, and kept, the bytes that stay.

    A byte goes if a string of `length` bytes that covers it also starts
    anywhere else, in the same text or another; all copies lose it.  Texts are
    UTF-8 bytes, null counts as empty, and texts below that length stay whole.
    Equal texts are one text to all steps, however many there are.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), whole.alias("text")).select(
        F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit("b")).alias("b"), "text", "row")
    copied = (keyed.where(F.octet_length("text") >= length).groupBy("a", "b").agg(F.count("*").alias("n"))
              .where("n > 1").select("a", "b", F.lit(True).alias("copied")))
    spans = repeated_spans(keyed.select("a", "b", "text"), length, crowded)
    judged = stored(spans.join(copied, ["a", "b"], "full"), "spans")
    possible, clean = _possible(keyed, judged)
    everything = F.array(F.struct(F.lit(0).alias("begin"), F.octet_length("text").alias("end")))
    hit = possible.join(judged.hint("merge"), ["a", "b"], "left").select(
        "row", _kept("text", F.when(F.col("copied"), everything).otherwise(F.col("spans"))).alias("left"))
    rest = clean.select("row", F.struct(F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
                                        F.col("text").cast("binary").alias("kept")).alias("left"))
    return hit.unionByName(rest).select("row.*", "left.*")
