"""Corpus operators on small made-up rows, odd ones included, against
brute-force versions, exact round trips or held-out rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from qualitylake.llm import byte_bpe, embedding_dedup, fingerprints, language_id, mixing, toxicity
from qualitylake.llm.components import components
from qualitylake.llm.embedding_dedup import near_vectors
from qualitylake.llm.line_dedup import repeated_lines, without_repeated_lines
from qualitylake.llm.near_duplicates import near_duplicates
from qualitylake.llm.repeated_passages import without_repeated_passages
from qualitylake.llm.url_filter import Rule, filter_urls

LONG = " ".join(f"w{i}" for i in range(3000))
# Made-up texts: null, empty, blank, short, equal, one word changed, very long.
TEXTS = [None, "", " \n\t", "one", "one", "a b c d e f g h i j k l m n o p q r s t",
         "a b c d e f g h i j k l m n o p q r s t", "A b c d e f g h i j k l m n o p q r s T", LONG, LONG + " end"]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 2}", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_fingerprints_estimate_and_merge(spark, docs):
    made = by_id(docs.select("doc_id", fingerprints.fingerprint("text").alias("f")))
    assert made[0].f == made[1].f == made[2].f == "" and made[5].f == made[6].f == made[7].f
    pair = spark.createDataFrame([(made[8].f, made[9].f), (made[5].f, made[8].f), ("", "")], "a string, b string")
    near = pair.select(fingerprints.resemblance("a", "b").alias("r"), fingerprints.containment("a", "b").alias("c"),
                       fingerprints.distinct_shingles("a").alias("n")).collect()
    assert near[0].r > 0.98 and near[1].r == 0 and near[2].r == 1
    assert near[0].c > 0.95 and abs(near[0].n - 2996) < 600 and near[1].n == 16
    parts = docs.select("source", fingerprints.fingerprint("text").alias("f"))
    merged = by_id(fingerprints.merge_fingerprints(parts, "source", "f"), "source")
    assert set(merged) == {None, "s0", "s1"} and merged["s1"].f


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 10 == 0 else "ab"[i % 3 == 0]) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                      F.first("source_size").alias("size"), F.max("copies").alias("most")).collect()
    assert abs(sum(r.target for r in got) - sum(r.size for r in got)) < 1e-6
    for r in got:
        assert abs(r.taken - r.target) <= 7 and r.target <= 3 * r.size + 1e-9 and r.most <= 3
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_near_duplicates(spark, docs):
    got = by_id(near_duplicates(docs))
    assert [got[i].component_id for i in range(10)] == [0, 1, 2, 3, 3, 5, 5, 5, 8, 8]
    assert got[0].n_shingles == 0 and got[3].n_shingles == 1 and not got[9].kept
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert set(got[i] for i in range(1, 61)) == {1} and got[101] == 100


def test_lines_within_one_word(spark):
    rows = [(1, "the red fox ran home today\nshort\nkeep this line as it is"), (2, "the red fox ran home\nshort"),
            (3, "a b c d e f\nthe blue fox ran home today"), (4, None), (5, "the red fox ran home today\n\nnew words in this line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.id, r.place) for r in repeated_lines(docs).collect()} == {(2, 0), (2, 1), (3, 1), (5, 0)}
    cleaned = by_id(without_repeated_lines(docs))
    assert cleaned[5].text == "\nnew words in this line" and cleaned[1].text == rows[0][1] and cleaned[4].text is None


def test_lines_with_other_spacing_are_one_word_apart_at_most(spark):
    rows = [(1, "the red fox ran home today"), (2, " the\tred  fox ran home\x0btoday "), (3, "the red  fox ran\thome now"),
            (4, "the red fox sat here today"), (5, "  \n\t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.id, r.place) for r in repeated_lines(docs).collect()} == {(2, 0), (3, 0)}


def test_copies_of_short_and_of_unspaced_lines(spark):
    rows = [(1, "Read more\n\n \n今天我们去公园玩"), (2, "Read more\n\n \n今天我们去公园玩\nRead less"), (3, " Read  more\n今天他们去公园玩\n你好"),
            (4, "你们\n你好\nรักแมวมาก\nรักแมวมาย\n明天你们在学校学习")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.id, r.place) for r in repeated_lines(docs).collect()} == {(2, 0), (2, 3), (3, 0), (3, 1), (4, 1), (4, 3)}


def test_reordered_lines_hide_no_edit(spark):
    def near(a, b):
        start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return any(a[start + i:] == b[start + j:] for i, j in ((0, 0), (1, 1), (1, 0), (0, 1)))

    made = random.Random(5)
    lines = ["bacdef", "abcdef", "abcdeg"] + ["".join(made.choices("xyz", k=made.randint(5, 9))) for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    expected = {i for i, line in enumerate(lines) if any(near(line, before) for before in lines[:i])}
    assert {r.id for r in repeated_lines(docs).collect()} == expected and 1 not in expected and 2 in expected


@pytest.mark.parametrize("crowded", [50_000, 0])
def test_repeated_passages(spark, crowded):
    shared = "".join(chr(97 + (i * i * i + i) % 25) for i in range(450))
    texts = ["x" * 401, "x" * 399, None, "é" + shared + "left", "right" + shared, "".join(chr(65 + i * i % 23) for i in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(without_repeated_passages(docs, crowded=crowded))
    raw = [(t or "").encode() for t in texts]
    windows = [w for t in raw for w in (t[i:i + 400] for i in range(len(t) - 399))]
    for i, t in enumerate(raw):
        gone = {j for s in range(len(t) - 399) if windows.count(t[s:s + 400]) > 1 for j in range(s, s + 400)}
        assert bytes(got[i].kept) == bytes(b for j, b in enumerate(t) if j not in gone) and got[i].n_removed == len(gone)


def test_near_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [1.0, 0.0], 2), (5, [0.0, 0.0], 1),
            (6, None, 1), (7, [nan, 1.0], 1), (8, [1.0, 0.0], None), (9, [1.0, 0.25], 1), (10, [1.0, 0.0, 0.0], 1)]
    got = by_id(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")), "vec_id")
    assert {i: got[i].n_links for i in got} == {1: 2, 2: 2, 3: 3, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 1, 10: 0}
    assert [got[i].component_id for i in (1, 2, 3, 9, 4)] == [1, 1, 1, 1, 4]


def test_every_near_vector_counts_across_lists(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_A_LIST", 100)
    made = np.random.default_rng(3).normal(size=(2000, 4)).astype(np.float32)
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1)[:, None]
    docs = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(made)], "vec_id long, embedding array<float>, label int")
    got = by_id(near_vectors(docs), "vec_id")
    assert [got[i].n_links for i in range(2000)] == ((unit @ unit.T >= 0.98).sum(1) - 1).tolist()


def test_urls(spark):
    urls = ["http://A.example.net/en/x?q", "https://b.org/fr/", "http://c.com", None, "no scheme", "http://www.bad.com/p/#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.com/p",)], "url string")
    got = by_id(filter_urls(pages, listed, [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]), "page_id")
    assert [got[i].verdict for i in range(6)] == ["allow", "allow", "allow", "allow", "allow", "block"]
    assert got[0].rule == "example.net/en/" and (got[3].host, got[3].path) == ("", "")


def test_encoding_round_trip(spark, docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.encode(docs, ranks)
    got = by_id(coded.select("doc_id", "ids", byte_bpe.decoded(spark, ranks, "ids").alias("back")))
    assert [bytes(got[i].back).decode() for i in range(10)] == [t or "" for t in TEXTS] and got[0].ids == []
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert [got[i].ids for i in range(10)] == [whole.encode_ordinary(t or "") for t in TEXTS]


def test_words_travel_in_few_lists():
    words = [f"w{i}".encode() for i in range(3 * byte_bpe.PARTS)]
    part, lists = byte_bpe._dealt(words)
    assert len(lists) <= byte_bpe.PARTS and len(part) == len(words)
    assert b"".join(own["joined"] for own in lists) == b"".join(words[i] for i in sorted(range(len(words)), key=lambda i: part[i]))


def test_learnt_scores(spark):
    # Made-up words that stand for two languages and for insults.
    rows = [(i, ("the cat and dog " if i % 2 else "der hund und katze ") * 5 + ("grobnik schmarz " * 3 if i % 5 == 0 else ""),
             "en" if i % 2 else "de", int(i % 5 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    asked = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, None), (4, "12 !"), (5, "the grobnik schmarz")],
                                  "doc_id long, text string")
    model = language_id.learn(docs, language_id.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    found = by_id(asked.select("doc_id", language_id.identify(spark, model, "text")["language"].alias("l")))
    assert [found[i].l for i in range(1, 5)] == ["en", "de", "und", "und"]
    index = toxicity.learn(docs, docs.select("doc_id", "toxic"))
    scores = by_id(asked.select("doc_id", toxicity.toxicity(spark, index, "text")["score"].alias("s")))
    assert scores[5].s > 0.5 and max(scores[i].s for i in range(1, 5)) < 0.5
    none = toxicity.learn(docs.limit(0), docs.select("doc_id", "toxic").limit(0))
    assert 0 <= asked.select(toxicity.toxicity(spark, none, "text")["score"]).first()[0] <= 1


def test_languages_are_learnt_from_whole_words_and_long_texts(spark):
    # Made-up words: two languages differ only after the first 30 letters, the third has one long text only.
    rows = [(i, "a" * 30 + ("bcbcbcbc" if i % 2 else "xyxyxyxy"), "one" if i % 2 else "two") for i in range(40)]
    docs = spark.createDataFrame([*rows, (40, "moru kemu " * 3000, "long"), (41, None, "none")], "doc_id long, text string, lang string")
    model = language_id.learn(docs, [bytes([b]) for b in range(256)])
    asked = spark.createDataFrame([(1, "a" * 30 + "bcbc"), (2, "a" * 30 + "xyxy"), (3, "kemu")], "doc_id long, text string")
    found = by_id(asked.select("doc_id", language_id.identify(spark, model, "text")["language"].alias("l")))
    assert [found[i].l for i in (1, 2, 3)] == ["one", "two", "long"]


def test_copy_of_a_toxic_example_is_found_by_its_rare_words(spark):
    # Made-up words; each pair of examples has its own, so none is frequent in one label.
    def text(i):
        return " ".join(f"{'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}{end}" for end in ("ux", "ov", "iz", "ey")) + " and the"

    docs = spark.createDataFrame([(i, text(i // 2), int(i // 2 % 10 == 0)) for i in range(200)], "doc_id long, text string, toxic int")
    index = toxicity.learn(docs, docs.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, text(30)), (2, text(31))], "doc_id long, text string")
    got = by_id(asked.select("doc_id", toxicity.toxicity(spark, index, "text").alias("t")))
    assert [got[i].t.evidence[0].example for i in (1, 2)] == [60, 62] and abs(got[1].t.evidence[0].similarity - 1) < 1e-5
    assert got[1].t.score > 0.5 > got[2].t.score
