"""One function of (spark, data_folder) per operator, with the settings for whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    byte_bpe,
    manifest,
    mixing,
    near_copies,
    phrases,
    repeated_lines,
    sharding,
    suffix_tree,
    token_files,
    toxicity,
    vector_copies,
    vector_search,
)
from orderlens.session import run_folder

TOXIC_SCORE = 0.3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names, read where the job is started."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    return byte_bpe.token_digests(documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's ids lie in the token files of the corpus, with their checksum."""
    path = run_folder(spark, "tokens")
    token_files.write_tokens(documents(spark, folder), tokenizer_file("word_bpe_49k.json").decode(), 2, path)
    return token_files.id_checksums(token_files.read_tokens(spark, path))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a word model learnt from six sevenths of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = suffix_tree.suffix_tree_scores(documents(spark, folder), taught=~held_out)
    return scores.withColumn("taught", ~F.col("taught")).withColumnRenamed("taught", "held_out")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their shingles, and the one to keep of each."""
    return near_copies.near_copies(documents(spark, folder), percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of the ids."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.with_surprise(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "first_word", "last_word",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.taken_words(documents(spark, folder))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24, its place there, and its shard if a 25th were added."""
    return sharding.shard_documents(documents(spark, folder), shards=24)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest(vectors, F.col("vec_id") % 100 == 0, neighbours=10)


def vector_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more, and the one to keep of each."""
    return vector_copies.vector_copies(spark.read.parquet(f"{folder}/embeddings.parquet"), least_cosine=0.98)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most surprising frequent phrases of every language."""
    return phrases.collocations(documents(spark, folder))


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them an earlier document holds, and the digest of the rest."""
    kept = repeated_lines.without_repeated_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def verified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document, checked against a copy in which half of the texts have lost their line ends."""
    docs = documents(spark, folder)
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "source", manifest.row_digest(*others, F.col("text")).alias("leaf"), manifest.row_digest(*others, copy).alias("claimed"))
    return manifest.prove_rows(rows)
