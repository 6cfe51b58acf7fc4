"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors with every example,
over all terms of the examples.  Terms that many examples have stand in a dense
matrix, all others in an inverted index.  Near examples vote, a copy far more
than others.  A second vote is by those terms only that the labels have
unequally often, since most of a text's terms tell its subject.  A logistic
curve, fitted on the examples themselves with each one left out of its own
votes, turns both votes into a probability.

Terms are lower-cased runs of letters and their first letters, which stand for
the many endings of a stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitylake.llm.words import mixed, pieces, text_bytes, words_of

#: At most so many examples of each label, and only texts up to so many
#: characters, are taken into the index.
EXAMPLES, EXAMPLE_CHARS = 2_000, 20_000
STEM_BYTES = (4, 5, 6)
#: A term is telling if the two labels' shares of texts with it differ by so
#: many standard errors.
TELLING = 5.0
#: In the second vote, what a text has besides its telling terms counts as one
#: more term of this weight, which no two texts share: one telling word is less
#: than ten.
REST = 5.0
#: A term stands in the dense matrix if one in so many examples has it.
COMMON = 16
#: Examples are first chosen in so many parts of each label.
PARTS = 64
EVIDENCE_TYPE = pa.list_(pa.struct([("example", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())]))
NEIGHBOURS, BATCH, EVIDENCE = 15, 256, 3


def terms_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of texts, text of each term, term) for some texts at a time."""
    # only a piece of the texts at a time is lower-cased and cleaned
    parts = (texts.slice(first, end - first) for first, end in pieces(text_bytes(texts)[1]))
    for words in chain.from_iterable(words_of(pc.replace_substring_regex(pc.utf8_lower(part), r"[^\pL]+", " ")) for part in parts):
        text = np.repeat(np.arange(words.n), np.diff(words.bounds))
        length = words.ends - words.starts
        rows, terms = [text], [words.hashes]
        for n in STEM_BYTES:
            at = np.flatnonzero(length >= n)
            stem = np.full(len(at), n, np.uint64)
            for i in range(n):
                stem = (stem << np.uint64(8)) | words.data[words.starts[at] + i]
            rows.append(text[at])
            terms.append(mixed(stem))
        yield words.n, np.concatenate(rows), np.concatenate(terms)


def _counted(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(number of texts, text, place in terms, count) of each text's known
    terms, in the order of texts."""
    for n, row, term in terms_of(texts):
        at = np.searchsorted(terms, term)
        at[at == len(terms)] = 0
        known = np.flatnonzero(terms[at] == term)
        pair, count = np.unique(row[known] * len(terms) + at[known], return_counts=True)
        yield n, *np.divmod(pair, len(terms)), count


def _columns(chosen: np.ndarray) -> np.ndarray:
    """The chosen terms' places among themselves, -1 for all others."""
    return np.where(chosen, np.cumsum(chosen) - 1, -1)


def _matrix(n: int, row: np.ndarray, column: np.ndarray, weight: np.ndarray, width: int) -> np.ndarray:
    out, stands = np.zeros((n, width), np.float32), column >= 0
    out[row[stands], column[stands]] = weight[stands]
    return out


@dataclass
class Examples:
    """The index: `terms` in order and their inverse document frequencies; by
    term, its column in the dense matrices `common` and `telling`; the postings
    of each other term t at starts[t] : starts[t + 1]."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    base: float
    curve: np.ndarray
    common_at: np.ndarray | None = None
    telling_at: np.ndarray | None = None
    common: np.ndarray | None = None
    telling: np.ndarray | None = None
    starts: np.ndarray | None = None
    examples: np.ndarray | None = None
    weights: np.ndarray | None = None

    def vectors(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(number of texts, text, place of the term, weight at unit length,
        weight beside the rest of the text) for some texts at a time."""
        for n, row, place, count in _counted(texts, self.terms):
            weight = (1 + np.log(count)) * self.idf[place]
            telling = self.telling_at[place] >= 0
            length = np.sqrt(np.bincount(row, weight**2, n))
            beside = np.sqrt(np.bincount(row, weight**2 * telling, n) + REST**2)
            for first in range(0, n, BATCH):
                a, b = np.searchsorted(row, (first, first + BATCH))
                of = row[a:b]
                yield min(BATCH, n - first), of - first, place[a:b], weight[a:b] / length[of], weight[a:b] / beside[of]

    def build(self, texts: pa.Array, common: np.ndarray, telling: np.ndarray) -> None:
        self.common_at, self.telling_at = _columns(common), _columns(telling)
        parts, first = [], 0
        for n, row, place, weight, beside in self.vectors(texts):
            # half the width, since the driver holds those of all examples
            parts.append(((row + first).astype(np.int32), place.astype(np.int32), weight.astype(np.float32), beside.astype(np.float32)))
            first += n
        row, place, weight, beside = (np.concatenate(x) for x in zip(*parts, strict=True))
        del parts
        for name, at, value in (("common", self.common_at, weight), ("telling", self.telling_at, beside)):
            own = np.flatnonzero(at[place] >= 0)
            setattr(self, name, _matrix(at.max() + 1, at[place[own]], row[own], value[own], first))
        del beside
        order = np.argsort(place, kind="stable")
        order = order[~common[place[order]]]
        self.starts = np.searchsorted(place[order], np.arange(len(self.terms) + 1))
        self.examples, self.weights = row[order], weight[order]

    def cosines(self, n: int, row: np.ndarray, place: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Of n texts with every example."""
        column = self.common_at[place]
        out = _matrix(n, row, column, weight, len(self.common)) @ self.common
        rare = np.flatnonzero(column < 0)
        cuts = np.searchsorted(row[rare], np.arange(n + 1))
        start, size = self.starts[place[rare]], self.starts[place[rare] + 1] - self.starts[place[rare]]
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            ends = np.cumsum(size[a:b])
            if len(ends):
                at = np.repeat(start[a:b] - ends + size[a:b], size[a:b]) + np.arange(ends[-1])
                shares = self.weights[at] * np.repeat(weight[rare[a:b]], size[a:b])
                out[i] += np.bincount(self.examples[at], shares, len(self.ids))
        return out

    def nearest(self, cosines: np.ndarray, but: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of each text and their cosines; of equally near
        ones the first.  but: text i is itself the example but + i."""
        n, m = cosines.shape
        if but is not None:
            cosines[np.arange(n), np.arange(but, but + n)] = 0
        rank = np.rint(cosines * 1e5).astype(np.int64) * m + np.arange(m)[::-1]
        best = np.argpartition(rank, max(0, m - NEIGHBOURS), axis=1)[:, -NEIGHBOURS:]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(rank, best, 1), axis=1), 1)
        return best, np.take_along_axis(cosines, best, 1).clip(0, 1).astype(float)

    def vote(self, best: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The neighbours' labels by weight; the share of the label among all
        texts counts like one more neighbour at half distance."""
        return ((weight * self.labels[best]).sum(1) + 0.5 * self.base) / (weight.sum(1) + 0.5)

    def judged(self, texts: pa.Array, own: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(both votes, nearest examples, their cosines) for some texts at a
        time.  own: the texts are the examples, and none votes on itself."""
        if not len(self.terms):
            yield np.full((len(texts), 2), self.base), np.zeros((len(texts), 0), int), np.zeros((len(texts), 0))
            return
        first = 0
        for n, row, place, weight, beside in self.vectors(texts):
            but = first if own else None
            best, cosine = self.nearest(self.cosines(n, row, place, weight), but)
            told = _matrix(n, row, self.telling_at[place], beside, len(self.telling)) @ self.telling
            votes = self.vote(best, cosine / (1.001 - cosine)), self.vote(*self.nearest(told, but))
            yield np.stack(votes, 1), best, cosine
            first += n

    def probability(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + votes @ self.curve[1:])))


def _curve(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression on the votes by Newton's method, slightly ridged."""
    x = np.column_stack([np.ones(len(votes)), votes])
    at = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        slope = x.T @ (weights * (labels - p)) - 1e-2 * at
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(at))
        step = np.linalg.solve(bend, slope)
        at += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return at


def _telling(with_one: np.ndarray, total: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Whether the labels' texts have a term unequally often, by the numbers of
    texts of label 1, and of all texts, with it."""
    ones, all_ = labels.sum(), len(labels)
    share = (total + 1) / (all_ + 2)
    error = np.sqrt(share * (1 - share) * (1 / max(ones, 1) + 1 / max(all_ - ones, 1)))
    differs = np.abs(with_one / max(ones, 1) - (total - with_one) / max(all_ - ones, 1))
    return (differs >= TELLING * error) & (total >= 4)


def _document_counts(docs: DataFrame, text: str, terms: np.ndarray) -> np.ndarray:
    """In how many of all texts each term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, _, place, _ in _counted(batch.column(0), terms):
                total += np.bincount(place, minlength=len(terms))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["place", "n"])

    counted = docs.select(text).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    known = counted.toPandas()
    out = np.zeros(len(terms))
    out[known.place.to_numpy(int)] = known.n
    return out


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
          label: str = "toxic") -> Examples:
    """The index of labelled examples: a bounded number of documents of each
    label, chosen by a hash of the id.  Document frequencies are those of all
    docs.  Rows without id, text or label are no examples; without any of one
    label, every score is the other label's share."""
    known = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & F.col("id").isNotNull()))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    usable = rows.where(F.length("text").between(1, EXAMPLE_CHARS)).select("id").join(known, "id")
    counts = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    # first in many parts, so that no task orders all rows of a label
    chosen = usable.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    for keys in (["label", "part"], ["label"]):
        order = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id"))
        chosen = chosen.withColumn("place", order).where(F.col("place") <= EXAMPLES)
    chosen = chosen.select("id", "label")
    sample = rows.join(F.broadcast(chosen), "id").where(F.length("text") <= EXAMPLE_CHARS).toPandas()
    sample = sample.drop_duplicates("id").sort_values(["label", "id"]).reset_index(drop=True)
    marks = sample.label.to_numpy(float)
    base = counts.get(1, 0) / max(1, sum(counts.values()))
    none = np.zeros(0)
    if len(set(marks)) < 2:
        safe = min(max(base, 1e-6), 1 - 1e-6)
        return Examples(none.astype(np.uint64), none, none, none, base, np.array([np.log(safe / (1 - safe)), 0, 0]))
    texts = pa.array(sample.text, pa.large_string())
    terms = np.unique(np.concatenate([np.unique(term) for _, _, term in terms_of(texts)]))
    if not len(terms):
        return Examples(terms, none, none, none, base, np.array([np.log(base / (1 - base)), 0, 0]))
    with_one, total, first = np.zeros(len(terms)), np.zeros(len(terms)), 0
    for n, row, place, _ in _counted(texts, terms):
        with_one += np.bincount(place, marks[first + row], len(terms))
        total += np.bincount(place, minlength=len(terms))
        first += n
    idf = np.log((1 + docs.count()) / (1 + _document_counts(docs, text, terms))) + 1
    index = Examples(terms, idf, sample.id.to_numpy(), marks, base, np.zeros(3))
    index.build(texts, total * COMMON >= len(marks), _telling(with_one, total, marks))
    votes = np.concatenate([votes for votes, _, _ in index.judged(texts, own=True)])
    share = np.where(marks == 1, counts[1] / marks.sum(), counts[0] / (1 - marks).sum())
    index.curve = _curve(votes, marks, share / share.mean())
    return index


def toxicity(spark: SparkSession, index: Examples, text: str) -> Column:
    """struct(score, evidence): the probability that a text is toxic, and the
    nearest examples with their similarity and label.  A text without known
    terms, empty or null, has no evidence and the score of the bare share."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("score double, evidence array<struct<example:long,similarity:double,label:int>>")
    def scored(texts: pa.Array) -> pa.Array:
        index = shared.value
        scores, evidence = [np.zeros(0)], []
        for votes, best, cosine in index.judged(texts):
            scores.append(index.probability(votes))
            evidence += [[{"example": int(index.ids[b]), "similarity": float(c), "label": int(index.labels[b])}
                          for b, c in zip(near, cosines, strict=True) if c > 0]
                         for near, cosines in zip(best[:, :EVIDENCE], cosine[:, :EVIDENCE], strict=True)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(evidence, EVIDENCE_TYPE)], ["score", "evidence"])

    return scored(text)
