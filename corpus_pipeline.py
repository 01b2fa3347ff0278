"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage gets what the one before it has kept, as stored Parquet, and does
its whole job on that. All but the last return the columns of `documents`.

    run(spark, "s3://bucket/corpus")   # a folder with documents.parquet and labels.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, mixing, near_copies, passages, toxicity
from orderlens.llm.queries import TOXIC_SCORE, documents, tokenizer_file
from orderlens.llm.store import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably not toxic, judged by a model learnt from all labels."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("row"), "text")  # one column, so that no name can clash
    return toxicity.with_surprise(rows, model, keep=["row"]).where(F.col("score") < TOXIC_SCORE).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return near_copies.without_copies(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds, too."""
    return passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's target weight asks for."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, with digests of the ids and of the text decoded from them."""
    return byte_bpe.token_digests(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's rows."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
