"""Byte-level BPE from a tokenizer file, many words at a time.

A batch of texts is cut into words, and its distinct words lie behind each other
in one flat array of symbols.  A round looks up the rank of every pair of
neighbouring symbols, at first in a table of all pairs of bytes and then by
binary search over the sorted pairs of the vocabulary, and merges the pair of
lowest rank in each word.  Words without a known pair are done and leave the
array.  Nothing is shuffled, and no task needs more than its own batch.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import chain
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from qualitylake.llm.words import pieces, text_bytes

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _near_word() -> re.Pattern:
    """The same words where all characters lie below U+0530, which the quicker
    standard module finds."""
    letters, numbers = ("".join(re.escape(chr(c)) for c in range(0x530) if unicodedata.category(chr(c))[0] == kind) for kind in "LN")
    spaces = r"\t-\r\x85\xa0 "
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


NEAR_WORD = _near_word()
FAR = re.compile("[\u0530-\U0010ffff]")
#: Words of about so many bytes of text are merged together.
PIECE_BYTES = 16 << 20
NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """Pairs of ids that merge, as left << 32 | right in ascending order, with
    their ranks; the id that each rank makes; the id of each byte; the rank of each
    pair of bytes, at left << 8 | right; the bytes of each id; and the texts that
    stand for one id wherever they occur."""

    pairs: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    of_byte: np.ndarray
    of_bytes: np.ndarray
    tokens: list[bytes]
    whole: dict[str, int]


def _letters() -> dict[str, int]:
    """The letters that tokenizer files write for bytes: printable ones stand
    for themselves, the others follow from U+0100 on."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    rest = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def read_merges(path: str) -> Merges:
    """The vocabulary, merges and added tokens of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        read = json.load(file)
    ids, letters, added = read["model"]["vocab"], _letters(), read["added_tokens"]
    if any(a["lstrip"] or a["rstrip"] or a["single_word"] or a["normalized"] for a in added) or read["normalizer"]:
        raise ValueError(f"{path}: only plain added tokens and texts without normalization are supported")
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in read["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    whole = {a["content"]: a["id"] for a in added}
    tokens = [b""] * (1 + max((ids | whole).values()))
    for text, i in (ids | whole).items():
        tokens[i] = bytes(letters[c] for c in text) if all(c in letters for c in text) else text.encode()
    pairs, ranks = pairs[order], order.astype(np.int32)
    of_byte = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
    return Merges(pairs, ranks, np.array([ids[a + b] for a, b in merges], np.int64), of_byte,
                  _ranks(pairs, ranks, np.repeat(of_byte, 256), np.tile(of_byte, 256)), tokens, whole)


def _ranks(pairs: np.ndarray, ranks: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The rank of each pair, NO_RANK for those that don't merge."""
    key = left << 32 | right
    at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
    return np.where(pairs[at] == key, ranks[at], NO_RANK).astype(np.int32)


def merged(merges: Merges, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in one array, and where each word's ids start and
    end in it.  Words are not empty."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    letters = np.frombuffer(b"".join(words), np.uint8)
    symbols = merges.of_byte[letters]
    length = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words), dtype=np.int32), length)
    rank = np.full(len(symbols), NO_RANK, np.int32)  # of a symbol with the next one of its word
    rank[:-1] = merges.of_bytes[letters[:-1].astype(np.int32) << 8 | letters[1:]]
    rank[np.cumsum(length) - 1] = NO_RANK
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        size = np.diff(np.append(first, len(symbols)))
        lowest = np.minimum.reduceat(rank, first)
        if (lowest == NO_RANK).any():
            ends = np.repeat(lowest == NO_RANK, size)
            done.append((word[ends], symbols[ends]))
            stay = ~ends
            symbols, word, rank = symbols[stay], word[stay], rank[stay]
            size, lowest = size[lowest < NO_RANK], lowest[lowest < NO_RANK]
            if not len(symbols):
                break
        hit = np.flatnonzero(rank == np.repeat(lowest, size))
        # where one symbol repeats, its pairs overlap: take every second one, from the left
        starts = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
        if len(starts) < len(hit):
            hit = hit[(np.arange(len(hit)) - np.repeat(starts, np.diff(np.append(starts, len(hit))))) % 2 == 0]
        symbols[hit] = merges.made[rank[hit]]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols, word, rank = symbols[keep], word[keep], rank[keep]
        hit -= np.arange(len(hit))
        changed = np.zeros(len(symbols) + 1, bool)
        changed[hit] = changed[hit - 1] = True  # the place before the first symbol is the spare one at the end
        new = np.flatnonzero(changed[:-1])
        inner = new[new < len(symbols) - 1]
        rank[new] = NO_RANK
        inner = inner[word[inner] == word[inner + 1]]
        rank[inner] = _ranks(merges.pairs, merges.ranks, symbols[inner], symbols[inner + 1])
    word, symbols = (np.concatenate(x) for x in zip(*done))
    return symbols[np.argsort(word, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(word, minlength=len(words)))))


def gathered(values: np.ndarray, ends: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, int]:
    """The runs values[ends[p]:ends[p + 1]] of all places, behind each other."""
    size = ends[places + 1] - ends[places]
    total = int(size.sum())
    return values[np.repeat(ends[places] - np.cumsum(size) + size, size) + np.arange(total)], total


def words_in(text: str) -> list[str]:
    """A text's words by the split pattern.  Where it has characters newer than
    Python's tables, the tokenizer library itself finds the borders."""
    if not FAR.search(text):
        return NEAR_WORD.findall(text)
    if any(unicodedata.category(c) == "Cn" for c in set(text)):
        found = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in found]
    return WORD.findall(text)


def _encode(merges: Merges, texts: pa.Array) -> pa.ListArray:
    """The token ids of each text of a batch; null and empty texts have none."""
    longest_first = sorted(merges.whole, key=len, reverse=True)
    added = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
    ids, ends = [np.zeros(0, np.int32)], [0]
    for first, end in pieces(text_bytes(texts)[1], PIECE_BYTES):
        found = []
        for own_text in texts.slice(first, end - first).to_pylist():
            parts = added.split(own_text or "") if added else [own_text or ""]
            found.append([w for part in parts for w in ([part] if part in merges.whole else words_in(part))])
        known = merges.whole | dict.fromkeys(chain.from_iterable(found))
        own = np.array(list(merges.whole.values()), np.int64)
        made, borders = merged(merges, [w.encode() for w in list(known)[len(own):]])
        made, borders = np.concatenate((own, made)), np.concatenate((np.arange(len(own)), borders + len(own)))
        known = dict(zip(known, range(len(known))))
        for words in found:
            part, n = gathered(made, borders, np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            ids.append(part.astype(np.int32))
            ends.append(ends[-1] + n)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))


def _token_bytes(merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens behind each other, and where each token's end."""
    return np.frombuffer(b"".join(merges.tokens), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in merges.tokens])))


def _decode(tokens: tuple[np.ndarray, np.ndarray], lists: pa.Array) -> pa.Array:
    return pa.array([gathered(*tokens, own.values.to_numpy())[0].tobytes().decode("utf-8", "replace")
                     if own.is_valid else None for own in lists], pa.string())


def _pack(lists: pa.Array) -> pa.Array:
    return pa.array([own.values.to_numpy().astype("<u4").tobytes() if own.is_valid else None for own in lists], pa.binary())


def encoded(spark: SparkSession, merges: Merges, text: str) -> Column:
    """Token ids (array of int) of each whole text; null and empty texts have
    none.  An added token's text becomes its one id wherever it stands."""
    shared = spark.sparkContext.broadcast(merges)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(shared.value, texts)

    return encode(text)


def decoded(spark: SparkSession, merges: Merges, ids: str) -> Column:
    """The text that each list of ids stands for, added tokens included; bytes
    that are no UTF-8 become U+FFFD, and null stays null."""
    shared = spark.sparkContext.broadcast(_token_bytes(merges))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return _decode(shared.value, lists)

    return decode(ids)


def little_endian(ids: str) -> Column:
    """Lists of ids as unsigned 32-bit integers, lowest byte first."""

    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        return _pack(lists)

    return packed(ids)


def encoded_and_back(spark: SparkSession, merges: Merges, text: str) -> Column:
    """For each whole text a struct of its ids, as `little_endian` writes those of
    `encoded`, and the text that they decode to.  Spark encodes anew for each
    column that another function makes from the ids; here it does so once."""
    shared = spark.sparkContext.broadcast((merges, _token_bytes(merges)))

    @F.arrow_udf("ids binary, text string")
    def encode(texts: pa.Array) -> pa.Array:
        merges, tokens = shared.value
        lists = _encode(merges, texts)
        return pa.StructArray.from_arrays([_pack(lists), _decode(tokens, lists)], ["ids", "text"])

    return encode(text)
