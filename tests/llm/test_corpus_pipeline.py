"""The corpus pipeline over a small and an odd data folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents, prose


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_and_the_last_gives_ids(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such data folder")
    docs = corpus_pipeline.documents(spark, path)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, path)
        assert after.columns == docs.columns
    rows = corpus_pipeline.run(spark, path).collect()
    assert rows and all(len(r["ids"]) == r["n_tokens"] for r in rows)


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    """Invented texts: every fourth is toxic, one is a near copy, two share a passage."""
    shared = prose(900, 70)
    texts = [f"{prose(i, 40)} {'grumblefoot snotwaffle ' * (i % 4 == 0)}{prose(i + 500, 40)}" for i in range(200)]
    texts[2] = texts[1] + " again"
    texts[5] += " " + shared
    texts[6] += " " + shared
    documents(spark, texts).withColumn("score", F.lit("own")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = corpus_pipeline.documents(spark, scratch)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(left) == {i for i in range(200) if i % 4 and i != 2}
    assert left[6] == texts[6].removesuffix(" " + shared) and all(left[i] == texts[i] for i in left if i != 6)
