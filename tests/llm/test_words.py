"""Spelling variants, token encoding by merge rounds and the comparison of
sources, on small made-up rows against brute-force versions and the tokenizer
library."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from qualitylake.llm import merge_rounds
from qualitylake.llm.source_audit import audit_sources
from qualitylake.llm.spelling import spelling_variants

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: null, empty, blank, special text, control characters, accents, characters new to Unicode, one long word.
TEXTS = [None, "", " \t\n ", "The end<|endoftext|>  \n of <|endoftext|", "\x1c\x1d a\x85b c　d\x00", "'s'S don't 're",
         "Élan vital: 12½ ² 一二 ١٢ é", "꟎ x \U0003fc3d1 ՠ", "aaaaaaa " * 50, "ab" * 4000, "x" * 30_000 + "!?" * 999, "a b  c   d"]


def test_ids_and_texts_equal_the_tokenizer_library(spark):
    merges, library = merge_rounds.read_merges(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    random.seed(5)
    odd = ["".join(chr(random.choice([random.randrange(1, 128), random.randrange(0xE000, 0x20000)])) for _ in range(80)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(TEXTS + odd)), "id long, text string")
    ids = docs.select("id", "text", merge_rounds.encoded(spark, merges, "text").alias("ids"))
    got = ids.select("*", merge_rounds.decoded(spark, merges, "ids").alias("back"), merge_rounds.little_endian("ids").alias("packed")).collect()
    assert len(got) == len(TEXTS) + 50
    for row in got:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected and row.back == (row.text or "")
        assert row.packed == b"".join(i.to_bytes(4, "little") for i in expected)
    assert docs.limit(0).select(merge_rounds.encoded(spark, merges, "text")).count() == 0


def test_any_ids_decode_as_in_the_tokenizer_library(spark):
    merges, library = merge_rounds.read_merges(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    random.seed(6)
    rows = [([random.randrange(50257) for _ in range(20)],) for _ in range(100)] + [([],), (None,)]
    got = spark.createDataFrame(rows, "ids array<int>").select("ids", merge_rounds.decoded(spark, merges, "ids").alias("text")).collect()
    assert all(r.text == (library.decode(r.ids, skip_special_tokens=False) if r.ids is not None else None) for r in got)


def test_words_of_two_bytes_merge_by_the_table_of_pairs():
    merges = merge_rounds.read_merges(TOKENIZER)
    words = [bytes([a, b]) for a in range(256) for b in range(256)] + [b"a", b"aaaaa"]
    ids, ends = merge_rounds.merged(merges, words)
    assert b"".join(merges.tokens[i] for i in ids) == b"".join(words)
    known = merges.of_bytes < merge_rounds.NO_RANK
    assert known.any() and ((ends[1:] - ends[:-1])[:65536] == 2 - known).all()


def test_texts_are_encoded_once_for_ids_and_text(spark):
    merges = merge_rounds.read_merges(TOKENIZER)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    made = docs.select("id", merge_rounds.encoded_and_back(spark, merges, "text").alias("made")).select("id", "made.ids", "made.text")
    assert made._jdf.queryExecution().executedPlan().toString().count("encode(") == 1
    apart = docs.select("id", merge_rounds.encoded(spark, merges, "text").alias("ids")).select(
        "id", merge_rounds.little_endian("ids"), merge_rounds.decoded(spark, merges, "ids"))
    assert sorted(map(tuple, made.collect())) == sorted(map(tuple, apart.collect()))


def divergences(rows, least, top):
    """Brute force over (text, lang, source)."""
    small = {c: c + 32 for c in range(65, 91)}
    docs, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in [[v or "" for v in row] for row in rows]:
        terms = [t.translate(small) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    out = []
    for lang, own in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def value(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: share(counts[lang, s]) for s in own}, share(sum((counts[lang, s] for s in own), Counter()))
        for s in own:
            pairs = sorted((-sum(value(p[s][t], p[o][t]) for t in kept), o) for o in own - {s})
            terms = sorted((-value(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:top]
            out += [(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(pairs, 1)]
            out += [(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(terms, 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 2], ids=["no clash", "clashes"])
def test_sources_differ_as_counted_one_by_one(spark, bits):
    random.seed(7)
    words = ["The", "the", "été", "ÉTÉ", "a", "b1c", "日本", "x-y", "longer", "words"]
    rows = [(" ".join(random.choices(words, k=random.randrange(12))), random.choice(["en", "fr", None]), random.choice(["s1", "s2", "s3", None]))
            for _ in range(150)] + [(None, "de", "s1"), ("", "de", "s2"), ("only here", "it", "s1"), (None, None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string")
    got = audit_sources(docs, least=4, top=3, bits=bits)
    assert sorted(map(tuple, got.collect())) == divergences(rows, 4, 3)
    assert audit_sources(docs.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(words, length, least, factor):
    """Brute force over a list of words."""
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= length).items() if c >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= factor * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def by_word(df):
    return sorted(map(tuple, df.collect()))


def test_variants_equal_all_pairs_compared(spark):
    random.seed(8)
    words = ["".join(random.choices("abé𝒳", k=random.randrange(3, 8))) for _ in range(300)]
    many = [w for w in words for _ in range(random.choice([1, 2, 3, 9, 40]))] + [None, "", "z" * 5000, "z" * 5000, "z" * 4999, "z" * 4999]
    got = by_word(spelling_variants(spark.createDataFrame([(w, 1) for w in many], "word string, n int"), length=4, factor=3))
    assert got == variants(many, 4, 2, 3) and any(r[1] for r in got)
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_roots_follow_forms_to_the_end(spark):
    chain = ["abcdefg", "abcdefh", "abcdeih", "abcdjih", "abckjih"]
    words = [w for i, w in enumerate(chain) for _ in range(2 * 3**i)]
    got = {r.word: r for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "w string"), "w", factor=3).collect()}
    assert [got[w].form for w in chain] == [*chain[1:], None] and {r.root for r in got.values()} == {chain[-1]}
