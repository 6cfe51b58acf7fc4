"""Jobs over the corpus tables: each takes (spark, folder) and applies one
operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitylake.llm import byte_bpe, language_id, merge_rounds, mixing, toxicity
from qualitylake.llm.embedding_dedup import near_vectors
from qualitylake.llm.line_dedup import removed_places
from qualitylake.llm.near_duplicates import near_duplicates
from qualitylake.llm.repeated_passages import without_repeated_passages
from qualitylake.llm.source_audit import audit_sources


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring and never learnt from: one in
    five, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def vocabulary(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix in which sources weigh 1, 2, 3,
    repeating, and no document counts more than three times."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def identify_languages(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    docs = table(spark, folder, "documents")
    ranks = language_id.read_pieces(pieces or vocabulary("byte_bpe_multi_50k.tiktoken"))
    model = language_id.learn(docs.where(~held_out()), ranks)
    found = docs.select("doc_id", held_out().alias("held_out"), language_id.identify(spark, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learnt from the labels of
    those not held out, with the nearest labelled examples as evidence."""
    docs = table(spark, folder, "documents")
    index = toxicity.learn(docs, table(spark, folder, "labels").where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(spark, index, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        "found.evidence")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of three-word shingles are alike by 85 % or more."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many lines it has and the places of those that
    repeat an earlier line of the corpus, up to one word."""
    docs = table(spark, folder, "documents")
    lines = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    removed = removed_places(docs).withColumnRenamed("id", "doc_id")
    places = F.coalesce("removed", F.array().cast("array<int>"))
    return lines.join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.size(places).cast("long").alias("n_removed"), places.alias("removed_lines"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(table(spark, folder, "embeddings"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 400 bytes that
    start more than once in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    table_of_ranks = byte_bpe.read_ranks(ranks or vocabulary("byte_bpe_50k.tiktoken"))
    return token_digests(spark, byte_bpe.encode(table(spark, folder, "documents"), table_of_ranks), table_of_ranks)


def token_digests(spark: SparkSession, encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decoded(spark, ranks, "ids"), 256).alias("decoded_sha256"))


def encode_whole_texts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids by a tokenizer file, with its added
    tokens, and of the text that they decode to."""
    merges = merge_rounds.read_merges(tokenizer or vocabulary("byte_bpe_50k.json"))
    encoded = table(spark, folder, "documents").select("doc_id", merge_rounds.encoded_and_back(spark, merges, "text").alias("made"))
    return encoded.select("doc_id", (F.octet_length("made.ids") / 4).cast("long").alias("n_tokens"), F.sha2("made.ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("made.text").cast("binary"), 256).alias("decoded_sha256"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words
    that mark each source."""
    return audit_sources(table(spark, folder, "documents"))
