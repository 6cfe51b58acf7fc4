"""Spelling variants: words one edit apart, and the usual form of each.

Two words that differ by one inserted, deleted or replaced character share their
first or their last half.  So words are dealt out by each half, and those with
the same half start from one initial state of an acceptor over what follows it.
The acceptor is minimised, and composed with a transducer that makes one edit
and with itself again: two paths go together, part at one edit, and must then
read the same to their ends.  Pairs are found once for each state and counted
where they arise; only sums and the best partner of each word leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitylake.llm.storage import stored

#: A task works on about so many words times characters, and so many pairs, at once.
CELLS, PAIRS = 1 << 21, 1 << 21
#: What ends a word; characters count from 1.
END = 0
FOUND = "word string, n_near long, near struct<less: long, form: string>"


@dataclass
class Acceptor:
    """States with their transitions in order of (state, symbol).  A state's
    words are numbered in order; `before` counts those of smaller symbols.
    `nodes` are the (state, first word) of all prefixes of the words read."""

    state: np.ndarray
    symbol: np.ndarray
    to: np.ndarray
    before: np.ndarray
    words: np.ndarray
    nodes: tuple[np.ndarray, np.ndarray]

    def __post_init__(self) -> None:
        self.first = np.searchsorted(self.state, np.arange(len(self.words) + 1))
        self.key = self.state << 21 | self.symbol

    def from_states(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All transitions of each given state, and whose they are."""
        size = self.first[states + 1] - self.first[states]
        return runs(self.first[states], size), np.repeat(np.arange(len(states)), size)

    def look_up(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The transition of each state by each symbol, and whether there is one."""
        at = np.minimum(np.searchsorted(self.key, states << 21 | symbols), len(self.key) - 1)
        return at, self.key[at] == states << 21 | symbols


def runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first, first + 1, ... of each run, behind each other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


def minimised(group: np.ndarray, tails: pa.Array) -> Acceptor:
    """The smallest acceptor of distinct tails, which are in order within their
    groups; each group has its own initial state."""
    length = pc.utf8_length(tails).to_numpy().astype(np.int64)
    flat = np.frombuffer("".join(tails.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
    codes = np.full((len(length), int(length.max()) + 1), END)
    codes[np.repeat(np.arange(len(length)), length), runs(np.zeros(len(length), np.int64), length)] = flat
    differs = np.ones((len(length), codes.shape[1] + 1), bool)  # from the word before, in the group or in one of the first characters
    differs[1:, 0] = group[1:] != group[:-1]
    differs[1:, 1:] = codes[1:] != codes[:-1]
    differs = np.logical_or.accumulate(differs, axis=1)

    # a node for each prefix, an edge for each character that follows one
    parts, count = [], 0
    for depth in range(codes.shape[1]):
        alive = length >= depth
        row = np.flatnonzero(differs[:, depth] & alive)
        edge = np.flatnonzero(differs[:, depth + 1] & alive)
        parent = np.searchsorted(row, edge, "right") - 1
        inner = codes[edge, depth] != END
        child = np.where(inner, count + len(row) + np.cumsum(inner) - 1, -1)
        end = np.append(row[1:], len(length))
        ends = np.searchsorted(np.flatnonzero(alive), end)  # the rows of a node are those alive before its next one
        size = np.diff(np.concatenate(([0], ends)))
        rest = np.maximum.reduceat(np.where(alive, length, -1), row) - depth
        parts.append((row, size, rest, parent + count, codes[edge, depth], child, edge - row[parent]))
        count += len(row)
    row, size, rest = (np.concatenate([p[i] for p in parts]) for i in range(3))
    parent, symbol, child, before = (np.concatenate([p[i] for p in parts]) for i in range(3, 7))

    # nodes that the same words follow are one state; what follows is as long, so shorter rests come first
    order = np.lexsort((symbol, parent, rest[parent]))
    parent, symbol, child, before = parent[order], symbol[order], child[order], before[order]
    edges = np.bincount(parent, minlength=count)
    by_rest = np.argsort(rest, kind="stable")
    ends = np.concatenate(([0], np.cumsum(edges[by_rest])))
    state = np.zeros(count + 1, np.int64)  # the last one, -1, is where all words end
    kept, words, first = [], [1], 0
    for last in np.append(np.flatnonzero(np.diff(rest[by_rest])) + 1, count):
        nodes, a, b = by_rest[first:last], ends[first], ends[last]
        follows = symbol[a:b] << 32 | state[child[a:b]]
        borders = pa.array((ends[first : last + 1] - a) * 8, pa.int64())
        same = pa.Array.from_buffers(pa.large_binary(), last - first, [None, borders.buffers()[1], pa.py_buffer(follows)]).dictionary_encode().indices.to_numpy()
        own = np.unique(same, return_index=True)[1]
        state[nodes] = same + len(words)
        kept.append(runs(ends[first:last][own], edges[nodes[own]]))
        words.extend(size[nodes[own]].tolist())
        first = last
    at = np.concatenate(kept)
    return Acceptor(state[parent[at]], symbol[at], state[child[at]], before[at], np.array(words), (state[:-1], row))


def one_edit(a: Acceptor) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(state, x, y): the words x and y that follow a state and differ by one
    edit, the first difference being their first character."""
    # another character: two transitions of a state, what follows being equal
    later, one = a.from_states(a.state)
    own = (later > one) & (a.symbol[one] != END)
    later, one = later[own], one[own]
    rows = [(a.state[one], a.to[one], a.to[later], a.before[one], a.before[later])]
    # one character more: the next transition is also one of the state itself
    second, one = a.from_states(a.to)
    at, found = a.look_up(a.state[one], a.symbol[second])
    found &= a.symbol[one] != a.symbol[second]
    second, one, at = second[found], one[found], at[found]
    rows.append((a.state[one], a.to[second], a.to[at], a.before[one] + a.before[second], a.before[at]))
    state, p, q, x, y = (np.concatenate(part) for part in zip(*rows))
    done = []
    while len(state):
        same = p == q  # every word that follows is common to both
        n = a.words[p[same]]
        further = runs(np.zeros(len(n), np.int64), n)
        done.append((np.repeat(state[same], n), np.repeat(x[same], n) + further, np.repeat(y[same], n) + further))
        state, p, q, x, y = (part[~same] for part in (state, p, q, x, y))
        step, of = a.from_states(p)
        at, found = a.look_up(q[of], a.symbol[step])
        step, of, at = step[found], of[found], at[found]
        state, p, q, x, y = state[of], a.to[step], a.to[at], x[of] + a.before[step], y[of] + a.before[at]
    state, x, y = (np.concatenate(part) for part in zip(*done)) if done else [np.zeros(0, np.int64)] * 3
    order = np.argsort(state, kind="stable")
    return state[order], x[order], y[order]


def _near_in(part: pa.Table) -> pa.RecordBatch:
    """The near words of whole groups (size, back, half, rest, n), in order."""
    half, rest, n = part.column("half"), part.column("rest").combine_chunks(), part.column("n").to_numpy()
    size, back = part.column("size").to_numpy(), part.column("back").to_numpy()
    text = [a + b for a, b in zip(half.to_pylist(), rest.to_pylist())]
    text = [t[::-1] if turned else t for t, turned in zip(text, back.tolist())]
    short = pc.utf8_length(pa.array(text)).to_numpy() < size
    # pairs that share both halves count for the first one only
    head = pa.array([t[: s // 2] for t, s in zip(text, size.tolist())]).dictionary_encode().indices.to_numpy()
    order = pc.sort_indices(pa.table({"n": n, "word": text}), [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(n), np.int64)
    rank[order] = np.arange(len(n))

    acceptor = minimised(np.cumsum(_starts(part)), rest)
    state, x, y = one_edit(acceptor)
    node, row = acceptor.nodes
    first = np.searchsorted(state, node)
    many = np.searchsorted(state, node, "right") - first
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    cuts = np.searchsorted(np.cumsum(many), np.arange(PAIRS, int(many.sum()) + PAIRS, PAIRS), "right")
    for a, b in zip(np.concatenate(([0], cuts[:-1])), cuts):
        b = len(node) if b == cuts[-1] else b
        at, word = runs(first[a:b], many[a:b]), np.repeat(row[a:b], many[a:b])
        i, j = word + x[at], word + y[at]
        own = ~(short[i] & short[j]) & ~(back[i] & (head[i] == head[j]))
        i, j = np.concatenate((i[own], j[own])), np.concatenate((j[own], i[own]))
        near += np.bincount(i, minlength=len(n))
        np.minimum.at(best, i, rank[j])
    found = np.flatnonzero(near)
    form = order[best[found]]
    words = pa.array(text)
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(found)), pa.array(near[found]),
         pa.StructArray.from_arrays([pa.array(-n[form]), words.take(pa.array(form))], ["less", "form"])], ["word", "n_near", "near"])


def _starts(part: pa.Table) -> np.ndarray:
    """Where a row's half, size or direction differs from the row before."""
    new = np.ones(len(part), bool)
    if len(part) > 1:
        new[1:] = np.logical_or.reduce([pc.not_equal(part.column(c).slice(1), part.column(c).slice(0, len(part) - 1)).to_numpy()
                                        for c in ("size", "back", "half")])
    return new


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather ordered rows to whole groups, and those to what fits a step."""
    def found(part: pa.Table) -> Iterator[pa.RecordBatch]:
        starts = _starts(part)
        group = np.cumsum(starts) - 1
        part = part.filter(pa.array(np.bincount(group)[group] > 1))  # a word alone has no partner
        if len(part):
            yield _near_in(part.combine_chunks())

    kept: list[pa.RecordBatch] = []
    cells = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        cells += batch.num_rows * batch.column("size")[-1].as_py()
        if cells >= CELLS:
            part = pa.Table.from_batches(kept)
            last = int(np.flatnonzero(_starts(part))[-1])
            if last:
                yield from found(part.slice(0, last))
                kept = part.slice(last).combine_chunks().to_batches()
            cells = 0
    if kept:
        yield from found(pa.Table.from_batches(kept))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near) for distinct words (word, n) that have others one
    edit away: how many, and the most frequent of them with minus its n."""
    size = F.char_length("word")
    each = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("size")).select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    text, half = F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")), F.floor(F.col("size") / 2).cast("int")
    keys = ["size", "back", "half"]
    dealt = each.select("size", "back", F.substring(text, F.lit(1), half).alias("half"), F.substring(text, half + 1, F.col("size")).alias("rest"), "n")
    found = dealt.repartition(*keys).sortWithinPartitions(*keys, "rest").mapInArrow(_near, FOUND)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where following forms ends.  Each round
    doubles how far a word has come."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, word: str = "word", length: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a table with a row for each
    occurrence of a word.

    Distinct words of at least `length` characters that occur `least` times or
    more take part.  A word's form is the most frequent word one edit away, the
    smallest of several, if it occurs `factor` times as often or more; its root is
    where following forms ends, or the word itself.  Nulls are no words, and an
    empty table gives no rows.
    """
    if length < 2 or factor < 2:
        raise ValueError("words need two characters at least, and forms twice the occurrences")
    counted = stored(words.select(F.col(word).alias("word")).where(F.char_length("word") >= length)
                     .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "words")
    near = counted.join(near_words(counted), "word", "left").withColumn("form_n", -F.col("near.less"))
    usual = F.col("form_n") >= factor * F.col("n")
    near = stored(near.select("word", F.when(usual, F.col("near.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(usual, F.col("form_n")).alias("form_n")), "near")
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
