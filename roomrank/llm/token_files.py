"""Token files: every document's ids, bit-packed in document order, readable from any position.

A token file is a folder of two Parquet tables. ``blocks`` holds runs of whole
documents with their ids packed into the fewest bits that hold the vocabulary;
``parts`` holds, for each writing task, the number of ids before it. Both are
written by Spark, so the folder may be in any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank.llm.tokens import END_ID, encoded_rows, share_tokenizer, vocabulary_size

_BLOCKS = "part int, first_token long, n_tokens long, bits int, doc_ids array<long>, lengths array<long>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each (at most 32), lowest bit first, filled up to a multiple of eight ids."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint8)  # eight ids take `bits` bytes
    for i in range(8):
        at, shift = divmod(i * bits, 8)
        value = rows[:, i] << np.uint64(shift)
        for j in range(-(-(bits + shift) // 8)):
            out[:, at + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on, without touching the bytes of the others."""
    first = start * bits // 8
    raw = np.frombuffer(packed, np.uint8, offset=first)[: (count * bits + 14) // 8 + 1]
    raw = np.concatenate([raw, np.zeros(5, np.uint8)]).astype(np.uint64)
    at = (start * bits - 8 * first) + np.arange(count, dtype=np.int64) * bits
    value = raw[at >> 3]
    for j in range(1, (bits + 14) // 8):
        value |= raw[(at >> 3) + j] << np.uint64(8 * j)
    return ((value >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, block_tokens: int = 1 << 18) -> None:
    """Write the ids of ``docs(doc_id, text)`` to the new folder ``path``, in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a tokenizer file. Each document ends with
    ``end_id``; a null text is an empty document. Rows with the same
    ``doc_id`` are all kept, ordered by text; a null ``doc_id`` comes first.
    A block closes after ``block_tokens`` ids, at the end of a document.
    """
    spark = docs.sparkSession
    bits = max(vocabulary_size(tokenizer) - 1, end_id).bit_length()
    shared = share_tokenizer(spark, tokenizer)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("bits", pa.int32()),
            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary()),
        ])
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, kept, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(kept), "<u4")
            row = [part, first, size, bits, doc_ids, [len(x) // 4 for x in kept], pack(ids, bits)]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

        for rows, encoded in encoded_rows(batches, shared, end_id):
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoded):
                doc_ids.append(doc_id)
                kept.append(ids)
                size += len(ids) // 4
                if size >= block_tokens:
                    yield block()
                    first += size
                    doc_ids, kept, size = [], [], 0
        if kept:
            yield block()

    ordered = (
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(blocks, _BLOCKS).write.option("compression", "zstd").parquet(f"{path}/blocks")
    totals = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per writing task
    totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")).write.parquet(f"{path}/parts")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with the position of their first id in the whole file. ``parts`` has a row per writing task, so it is broadcast."""
    blocks, parts = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/parts")
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("first_token"))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: each document of the file, with its ids as little-endian uint32 bytes."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"])
                ends = np.cumsum(lengths)
                ids = unpack(row["packed"], row["bits"], 0, row["n_tokens"]).tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), row["lengths"])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return _blocks(spark, path).select("doc_ids", "start", "n_tokens", "bits", "lengths", "packed").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def tokens_at(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids of the file from position ``start`` on; only the blocks that hold them are read."""
    held = _blocks(spark, path).filter((F.col("start") < start + count) & (F.col("start") + F.col("n_tokens") > start))
    found = []
    for row in held.orderBy("start").select("start", "n_tokens", "bits", "packed").toLocalIterator():
        skip = max(0, start - row["start"])
        found.append(unpack(row["packed"], row["bits"], skip, min(row["n_tokens"], start + count - row["start"]) - skip))
    return np.concatenate(found) if found else np.zeros(0, "<u4")
