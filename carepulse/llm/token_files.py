"""Compressed token files: whole documents as token ids, in id order.

A file is Parquet, so that Spark's own commit and storage support apply. Each row is a chunk of whole
documents: their ids and lengths, and the token ids in range-coded blocks, each decodable and checked
on its own. Rows are ordered by ``part`` and ``chunk``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.range_coder import MOST_IDS, decode_blocks, encode_blocks
from carepulse.llm.tokens import word_encoder

CHUNK_IDS = 1 << 22
BLOCKS = 512  # coded in one call: their models stay in the processor's cache
TEXT_BYTES = 1 << 22  # about what is tokenised in one call


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` to each and write them to ``path`` in ascending id order.

    A null or empty text is only the end id. Null ids come first; rows with the same id follow in the
    order of their texts. An empty table makes files without rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"part int, chunk int, start long, n_ids long, doc_ids array<{id_type}>, lengths array<long>, blocks array<binary>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.uint32(end_id).astype("<u4").tobytes()
        part, chunk, start, size = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, texts, id_arrow = [], [], None
        for batch in batches:
            id_arrow = batch.column(0).type
            rows = max(1, len(batch) * TEXT_BYTES // max(1, batch.nbytes))
            for at in range(0, len(batch), rows):
                own = batch.slice(at, rows)
                doc_ids += own.column(0).to_pylist()
                texts += [ids + end for ids in encoder.encode(own.column(1))]
                size += sum(map(len, texts[-len(own):])) // 4
                if size >= CHUNK_IDS:
                    yield _chunk(part, chunk, start, doc_ids, texts, id_arrow)
                    chunk, start, size, doc_ids, texts = chunk + 1, start + size, 0, [], []
        if texts:
            yield _chunk(part, chunk, start, doc_ids, texts, id_arrow)

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    (ordered.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(encode, schema)
     .write.parquet(path))


def _chunk(part: int, chunk: int, start: int, doc_ids: list, texts: list[bytes], id_type: pa.DataType) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [ids[i:i + MOST_IDS] for i in range(0, len(ids), MOST_IDS)]
    blocks = [payload for i in range(0, len(blocks), BLOCKS) for payload in encode_blocks(blocks[i:i + BLOCKS])]
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([start]), pa.array([len(ids)]),
        pa.array([doc_ids], pa.list_(id_type)), pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
        pa.array([blocks], pa.list_(pa.binary())),
    ], ["part", "chunk", "start", "n_ids", "doc_ids", "lengths", "blocks"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, ids.

    ``ids_crc32`` is over the ids as little-endian unsigned 32-bit integers. Damaged blocks are an error.
    """
    chunks = spark.read.parquet(path)
    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, doc_ids, lengths, blocks in zip(*batch.columns):
                ids = np.concatenate([ids for i in range(0, len(blocks), BLOCKS)
                                      for ids in decode_blocks(blocks.values[i:i + BLOCKS].to_pylist())])
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), part.as_py(), np.int32)), doc_ids.values,
                    pa.array(ends - sizes + start.as_py()), pa.array(sizes), pa.array(crc, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.view(np.int32)))],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    docs = chunks.select("part", "start", "doc_ids", "lengths", "blocks").mapInArrow(
        decode, f"part int, doc_id {id_type}, start long, n_tokens long, ids_crc32 long, ids array<int>")
    # One row for each task that wrote, so both the window and the broadcast stay small.
    before = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return docs.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")
