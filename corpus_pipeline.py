"""The corpus pipeline: raw documents in, token ids of a clean mix out.

Each stage takes (spark, docs, sf_dir), works on all that the stage before kept
and returns documents; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitylake.llm import byte_bpe, toxicity
from qualitylake.llm.jobs import held_out, table, vocabulary
from qualitylake.llm.line_dedup import without_repeated_lines
from qualitylake.llm.mixing import mix_sources
from qualitylake.llm.near_duplicates import near_duplicates
from qualitylake.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely not toxic than toxic."""
    index = toxicity.learn(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(toxicity.toxicity(spark, index, "text")["score"] < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one repeats, up to one word.
    Those of which nothing is left go; those that had no text stay."""
    had_text = F.coalesce(F.length("text") > 0, F.lit(False))
    cleaned = without_repeated_lines(docs.withColumn("__had_text", had_text)).where(~F.col("__had_text") | (F.length("text") > 0))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose five-word shingles are alike by
    80 % or more."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, or up to three
    times."""
    taken = mix_sources(docs).where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("copies").alias("__copies")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source"))
    each = F.explode(F.sequence(F.lit(1), F.col("__copies")))
    return docs.join(taken, same).withColumn("__copy", each).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document of the mix."""
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
