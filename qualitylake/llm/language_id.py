"""Language identification with segmentation-marginalised unigram models.

Each language gives every piece of a fixed public vocabulary a probability.  A
word's likelihood is the sum over all ways of cutting it into pieces, found
with the forward algorithm; a text's is the product over its words.  Words are
scored once for each batch, however often they occur.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitylake.llm.words import words_of

UNDETERMINED = "und"
#: Longer pieces of the vocabulary are left out, and longer words are cut.
PIECE_BYTES, WORD_BYTES = 8, 24
#: The models are fitted on at most so many documents a language; those above so
#: many characters are taken only where there are too few others.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 20_000
_CHUNK = 1 << 14


def read_pieces(path: str) -> list[bytes]:
    """The short pieces of a rank file (base64 bytes and a rank on each line),
    with every single byte, so that any text can be cut into pieces."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    return sorted({p for p in pieces if len(p) <= PIECE_BYTES} | {bytes([b]) for b in range(256)})


@dataclass
class LanguageModel:
    """keys[n]: the pieces of n + 1 bytes as sorted numbers; rows[n]: their
    rows in `chances` (pieces x languages), whose last row is zero."""

    languages: list[str]
    keys: list[np.ndarray]
    rows: list[np.ndarray]
    chances: np.ndarray

    def pieces_ending(self, words: np.ndarray, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """(length, row of the piece or the zero row) of every piece length
        that ends at byte `end` of the words, a matrix of bytes."""
        key = np.zeros(len(words), np.uint64)
        for n in range(min(end, PIECE_BYTES)):
            key |= words[:, end - 1 - n].astype(np.uint64) << np.uint64(8 * n)
            at = np.searchsorted(self.keys[n], key)
            at[at == len(self.keys[n])] = 0
            yield n + 1, np.where(self.keys[n][at] == key, self.rows[n][at], len(self.chances) - 1)

    def forward(self, words: np.ndarray) -> list[np.ndarray]:
        """alpha[i]: for each word and language the summed probability of all
        segmentations of its first i bytes."""
        alpha = [np.ones((len(words), len(self.languages)))]
        for end in range(1, words.shape[1] + 1):
            total = np.zeros_like(alpha[0])
            for n, rows in self.pieces_ending(words, end):
                total += alpha[end - n] * self.chances[rows]
            alpha.append(total)
        return alpha


def _empty_model(pieces: list[bytes], languages: list[str]) -> LanguageModel:
    keys, rows = [], []
    for n in range(1, PIECE_BYTES + 1):
        own = sorted((int.from_bytes(p, "big"), i) for i, p in enumerate(pieces) if len(p) == n) or [(0, len(pieces))]
        keys.append(np.array([k for k, _ in own], np.uint64))
        rows.append(np.array([i for _, i in own], np.int64))
    chances = np.full((len(pieces) + 1, len(languages)), 1.0 / len(pieces))
    chances[-1] = 0
    return LanguageModel(languages, keys, rows, chances)


def _by_length(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, matrix of bytes) of words of equal length, some at a time."""
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for at in range(0, len(own), _CHUNK):
            part = own[at : at + _CHUNK]
            if len(part):
                yield part, data[starts[part][:, None] + np.arange(lengths[part[0]])]


def fit(pieces: list[bytes], words: list[str], counts: np.ndarray, languages: list[str], rounds: int = 3) -> LanguageModel:
    """Expectation maximisation over all segmentations of the given words, cut
    into parts as for scoring; counts: words x languages."""
    model = _empty_model(pieces, languages)
    whole = [w.encode() for w in words]
    encoded = [w[at : at + WORD_BYTES] for w in whole for at in range(0, len(w), WORD_BYTES)]
    counts = np.repeat(counts, [-(-len(w) // WORD_BYTES) for w in whole], axis=0)
    ends = np.cumsum([len(w) for w in encoded])
    starts = ends - [len(w) for w in encoded]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    for _ in range(rounds):
        expected = np.zeros_like(model.chances)
        for part, matrix in _by_length(data, starts, ends):
            length = matrix.shape[1]
            alpha = model.forward(matrix)
            beta = [np.zeros_like(alpha[0]) for _ in range(length)] + [counts[part] / np.maximum(alpha[-1], 1e-300)]
            for end in range(length, 0, -1):
                for n, rows in model.pieces_ending(matrix, end):
                    ahead = beta[end] * model.chances[rows]
                    beta[end - n] += ahead
                    for k in range(len(languages)):
                        expected[:, k] += np.bincount(rows, (alpha[end - n] * ahead)[:, k], len(expected))
        expected[-1] = 0
        own = (expected + 1e-9) / (expected + 1e-9).sum(axis=0)
        shared = (expected.sum(axis=1, keepdims=True) + 0.1) / (expected.sum() + 0.1 * len(expected))
        model.chances = 0.98 * own + 0.02 * shared
        model.chances[-1] = 0
    return model


def sample_words(docs: DataFrame, text: str, language: str, doc_id: str) -> DataFrame:
    """Word counts (word, language, n) of a bounded sample of documents with a
    known language, chosen by a hash of the id."""
    known = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"))
    known = known.where(F.col("language").isNotNull() & F.col("text").isNotNull())
    place = F.row_number().over(Window.partitionBy("language").orderBy("long", F.xxhash64("id"), "id"))
    chosen = known.select("id", "language", (F.length("text") > SAMPLE_CHARS).alias("long")).withColumn("place", place).where(F.col("place") <= SAMPLE_DOCS).select("id")
    word = F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")
    return (known.join(F.broadcast(chosen.distinct()), "id", "left_semi").select("language", word)
            .where(F.col("word") != "").groupBy("word", "language").agg(F.count("*").alias("n")))


def learn(docs: DataFrame, pieces: list[bytes], text: str = "text", language: str = "lang",
          doc_id: str = "doc_id") -> LanguageModel:
    """Models of all languages that docs name; rows without language or text
    are left out.  Without any, the model knows no language."""
    counted = sample_words(docs, text, language, doc_id).toPandas()
    table = counted.pivot_table(index="word", columns="language", values="n", fill_value=0)
    return fit(pieces, list(table.index), table.to_numpy(float), list(table.columns)) if len(table) else _empty_model(pieces, [])


def word_scores(model: LanguageModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word in each language.  A word over the length
    limit is cut into parts, which are segmented each for itself."""
    parts = np.maximum(1, -(-(ends - starts) // WORD_BYTES))
    word = np.repeat(np.arange(len(starts)), parts)
    place = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = starts[word] + place * WORD_BYTES
    end = np.minimum(begin + WORD_BYTES, ends[word])
    scores = np.zeros((len(word), len(model.languages)))
    for part, matrix in _by_length(data, begin, end):
        scores[part] = np.log(np.maximum(model.forward(matrix)[-1], 1e-300))
    return np.add.reduceat(scores, np.cumsum(parts) - parts) if len(word) else scores


def identify(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    """struct(language, score): the likeliest language of each text and its
    probability among the known ones; `und` with score 0 for null, for texts
    without a letter, and where no language is known."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double>")
    def likeliest(texts: pa.Array) -> pa.Array:
        model = shared.value
        totals = []
        for words in words_of(pc.utf8_lower(texts)):
            _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            scores = word_scores(model, words.data, words.starts[first], words.ends[first])
            row = np.repeat(np.arange(words.n), np.diff(words.bounds))
            totals.append(np.stack([np.bincount(row, scores[which, k], words.n) for k in range(scores.shape[1])], 1))
        total = np.concatenate(totals) if totals else np.zeros((0, len(model.languages)))
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()), pa.array(score)], ["language", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), likeliest(text)).otherwise(none)
