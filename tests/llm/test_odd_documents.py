"""Documents with repeated or missing ids, clashing column names and nothing in
them, through the corpus pipeline and the operators behind it.  All rows are made
up for the tests."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from qualitylake.llm.embedding_dedup import near_vectors
from qualitylake.llm.line_dedup import without_repeated_lines
from qualitylake.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, `first` int, copies int"
KIND, RUDE = "a friendly note on gardens and rivers number {}", "you horrible worthless idiot number {}"


@pytest.fixture(scope="module")
def folder(spark):
    """Rows with columns that operators use inside, too."""
    texts = [(KIND if i % 3 else RUDE).format(i) + " " + " ".join(f"w{i * 7 + j}" for j in range(20)) for i in range(60)]
    odd = [None, "", " \n\n", texts[1], texts[1], "x " * 50_000]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 2}", len(t or ""), "same", 1, 2) for i, t in enumerate(texts + odd)]
    path = tempfile.mkdtemp(prefix="odd-documents-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_odd_and_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        left = stage(spark, docs, folder)
        assert left.count() > 0, name
        if name != "tokens":
            assert left.columns == docs.columns, name


def test_pipeline_keeps_kind_documents_once(spark, folder):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(got) > 20 and not {i for i in got if i < 60 and i % 3 == 0}
    assert 63 not in got and 64 not in got  # copies of document 1
    assert all(r.n_tokens == len(r.ids) for r in got.values())


def test_rows_with_one_id_keep_their_own_lines(spark):
    rows = [(1, "keep me\nx y z"), (2, "x y z\nkeep this"), (2, "other\nimportant line"), (None, "x y z\nnew"), (None, "more"), (2, "other\nimportant line")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    texts = sorted(r.text for r in got.collect())
    assert len(texts) == 6 and texts.count("other\nimportant line") == 2 and "more" in texts
    assert sum("x y z" in t for t in texts) == 1


def test_blank_texts_are_taken_three_times_at_most(spark):
    rows = [(i, "", "small") for i in range(200)] + [(200, "w", "small")] + [(300 + i, "w " * 50, "large") for i in range(50)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string"), weigh=lambda s: s.withColumn("weight", F.lit(1)))
    assert got.agg(F.max("copies")).first()[0] == 3
    blank = mix_sources(spark.createDataFrame([(1, "", "blank"), (2, None, "blank"), (3, "w", "full")], "doc_id int, text string, source string"))
    assert {r.doc_id: r.target for r in blank.collect()} == {1: 0.0, 2: 0.0, 3: 1.0}


def test_links_reach_the_cosine_itself(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 8))
    x = np.concatenate([base, base + rng.normal(size=base.shape) * 0.14, [[1.0] + [0.0] * 7, [0.98, (1 - 0.98**2) ** 0.5] + [0.0] * 6]])
    unit = x / np.sqrt((x * x).sum(1))[:, None]
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    clear = (np.abs(unit @ unit.T - 0.98) > 1e-12).all(axis=1)  # elsewhere the last bit decides
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    got = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert all(got[i] == near[i].sum() for i in np.flatnonzero(clear)) and near.sum() > 100


