"""Vectorised word and shingle hashing of Arrow text columns.

A word is a longest run of characters other than space and the ASCII controls
tab to carriage return.  Texts are read as UTF-8 bytes and never cross rows;
nulls count as empty texts.  Work goes through a text column in pieces of a
few MB, so memory does not follow the batch; a longer text is one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_CODES[SPACE] = 0
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * PIECE_BYTES:
            _powers[base] = known
    return known[:n]


@dataclass
class Words:
    """The words of texts first .. first+n-1: start and end byte in data,
    hash, and the words' range of text i at bounds[i] : bounds[i + 1]."""

    first: int
    n: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets


def pieces(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes, one row at least."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(end, rows)
        row = end


def words_of(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    data, offsets = text_bytes(texts)
    codes = _FOLDED if fold_case else _CODES
    for first, end in pieces(offsets):
        part = data[offsets[first] : offsets[end]]
        rows = offsets[first : end + 1] - offsets[first]
        inside = np.concatenate(([False], ~SPACE[part], [False]))
        begins = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        cuts = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(part))]
        begins[cuts] = inside[1:-1][cuts]
        closes[cuts - 1] = inside[1:-1][cuts - 1]
        starts = np.flatnonzero(begins)
        if len(starts):
            sums = np.add.reduceat(codes[part] * powers_of(BASE, len(part)), starts)
            hashes = mixed(sums * powers_of(INVERSE, len(part))[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(first, end - first, part, starts, np.flatnonzero(closes) + 1, hashes,
                    np.searchsorted(starts, rows))


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words and their bounds by text; a text
    with fewer words, but any, has its whole sequence as its only shingle."""
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(words.bounds)
    padded = np.concatenate((words.hashes, np.zeros(width, np.uint64)))
    n = len(words.hashes)
    sums = np.zeros(n, np.uint64)
    text = np.repeat(np.arange(words.n), counts)
    last = np.repeat(words.bounds[1:], counts)
    place = np.arange(n)
    for j in range(width):
        sums += np.where(place + j < last, padded[j : n + j] * factors[j], np.uint64(0))
    keep = (place + width <= last) | ((counts[text] < width) & (place == words.bounds[:-1][text]))
    return mixed(sums[keep]), np.concatenate(([0], np.cumsum(np.bincount(text[keep], minlength=words.n))))
