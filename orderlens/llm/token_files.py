"""Token ids of a corpus in ORC files, in ascending document order.

ORC fits this data: integer columns are run-length encoded, and each file's
stripes and row groups carry minima, maxima and a Bloom filter of doc_id, so a
reader can split files by stripe and skip those that cannot hold a document.

Columns: doc_id, part (number of the file's range of documents), start (ids of
the range before the document), n_tokens, ids.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.pieces import PieceTable, slices

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


@functools.lru_cache(maxsize=2)
def _table(tokenizer_json: str) -> PieceTable:
    # Spark already runs a task on every core, so the tokenizer's own threads would only cost time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(itertools.chain.from_iterable(found), dtype=np.uint32, count=int(lengths.sum())), lengths

    return PieceTable(encode)


def write_tokens(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every whole text, append end_id, and write the files to path.

    The tokenizer must drop white space, so that the words between spaces can be
    encoded one by one. A special token's name in a text becomes that token, as
    the tokenizers library does by default. Documents are dealt out by ranges
    of doc_id (rows of one id may span several ranges) and sorted within them.
    A null text counts as empty and gets the end id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    text = F.coalesce("text", F.lit(""))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ranges = docs.select("doc_id", text.alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, total = _table(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                ids, bounds = table.lookup([text.encode().split() for text in texts[a:b]])
                ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array(np.full(b - a, part, dtype=np.int32)),
                        pa.array(total + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                    ],
                    ["doc_id", "part", "start", "n_tokens", "ids"],
                )
                total += int(bounds[-1])

    layout = "doc_id long, part int, start long, n_tokens long, ids array<int>"
    ranges.mapInArrow(encode, layout).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, ids."""
    files = spark.read.orc(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return files.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids"
    )


def id_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (over the ids as little-endian unsigned 32-bit integers)."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = ids.offsets.to_numpy()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
