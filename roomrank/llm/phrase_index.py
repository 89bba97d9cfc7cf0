"""A positional word index of training texts, searched for the phrases of benchmark items.

The index is stored in segments of about a million words. A segment holds, for
each word that occurs in it, the sorted list of its positions. To find a
phrase, the lists of its words are moved back by each word's place in the
phrase and intersected, starting with the rarest word, so most phrases end
after one or two short lists. Words are kept as 64-bit hashes; a phrase
matches only if all of its words do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank.session import run_dir

# Digits, a-z and everything beyond ASCII make words; A-Z count as a-z; all else separates.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SEGMENT = "doc_ids array<long>, n_words array<long>, words binary, ends binary, positions binary"
_MATCH = "doc_id long, item_id string, start long, end long, exact boolean"


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, in order; a null text has none."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)


def write_index(docs: DataFrame, path: str, segment_words: int = 1 << 20) -> None:
    """Write the index of ``docs(doc_id, text)`` to the new folder ``path``."""

    def segment(doc_ids: list[int], hashes: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(hashes)
        positions = np.argsort(words, kind="stable").astype(np.int32)
        ordered = words[positions]
        ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, len(ordered)) if len(ordered) else np.zeros(0, int)
        row = [doc_ids, [len(x) for x in hashes], ordered[ends - 1].tobytes(), ends.astype(np.int32).tobytes(), positions.tobytes()]
        types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], ["doc_ids", "n_words", "words", "ends", "positions"])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, hashes, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                hashes.append(word_hashes(text.as_py()))
                size += len(hashes[-1])
                if size >= segment_words:
                    yield segment(doc_ids, hashes)
                    doc_ids, hashes, size = [], [], 0
        if doc_ids:
            yield segment(doc_ids, hashes)

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    texts.mapInArrow(build, _SEGMENT).write.option("compression", "zstd").parquet(path)


def indexed_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_words`` of each document in the index."""
    pairs = F.explode(F.arrays_zip("doc_ids", "n_words"))
    return spark.read.parquet(path).select(pairs.alias("doc")).select(F.col("doc.doc_ids").alias("doc_id"), "doc.n_words")


def _phrases(items: DataFrame, length: int) -> DataFrame:
    """``item_id, words``: each run of ``length`` words of an item; an item with fewer words is one phrase."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, phrases = [], []
            for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = word_hashes(text)
                size = min(length, len(words))
                found = {words[i : i + size].tobytes() for i in range(len(words) - size + 1)} if size else ()
                ids += [item_id] * len(found)
                phrases += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(phrases, pa.binary())], ["item_id", "words"])

    texts = items.select(items["item_id"].cast("string").alias("item_id"), items["text"].cast("string").alias("text"))
    return texts.mapInArrow(cut, "item_id string, words binary")


def _starts(phrase: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a phrase begins, and whether each match is exact.

    ``phrase`` has each word's position list. Each word must stand within
    ``slack`` words of its place, counted from the rarest one.
    """
    order = sorted(range(len(phrase)), key=lambda i: len(phrase[i]))
    starts = phrase[order[0]].astype(np.int64) - order[0]
    exact = np.ones(len(starts), bool)
    for i in order[1:]:
        held, wanted = phrase[i], starts + i
        at = np.searchsorted(held, wanted)
        after = held[np.minimum(at, len(held) - 1)]
        before = held[np.maximum(at - 1, 0)]
        away = np.minimum(np.abs(after - wanted), np.abs(before - wanted))
        near = away <= slack
        starts, exact = starts[near], (exact & (away == 0))[near]
        if not len(starts):
            break
    return starts, exact


def find_phrases(spark: SparkSession, path: str, items: DataFrame, length: int = 10, slack: int = 2, block: int = 200_000) -> DataFrame:
    """Matches of ``items(item_id, text)`` in the index at ``path``: ``doc_id, item_id, start, end, exact``.

    An item is cut into phrases of ``length`` words (a shorter one is a single
    phrase). A row is a stretch of a document's words, ``end`` exclusive, that
    matching phrases of one item cover: exactly, or (``exact`` false) with
    each word within ``slack`` words of its place. Items without words match
    nothing. Phrases go to the tasks in blocks of at most about ``block``,
    one pass over the index each, so what is broadcast stays bounded.
    """
    stored = run_dir(spark, "phrases")
    _phrases(items, length).write.parquet(stored)
    phrases = spark.read.parquet(stored)
    blocks = max(1, -(-phrases.count() // block))
    found = None
    for number in range(blocks):
        rows = phrases.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == number).toArrow()
        part = _find_block(spark, path, rows["item_id"].to_pylist(), rows["words"].to_pylist(), length, slack)
        found = part if found is None else found.unionByName(part)
    return found


def _find_block(spark: SparkSession, path: str, item_ids: list[str], phrases: list[bytes], length: int, slack: int) -> DataFrame:
    shared = spark.sparkContext.broadcast((item_ids, phrases))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, phrases = shared.value
        sizes = np.array([len(x) // 8 for x in phrases], np.int64)
        wanted = np.frombuffer(b"".join(phrases), np.uint64)
        firsts = np.cumsum(sizes) - sizes
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, n_words = batch["doc_ids"][row].as_py(), np.array(batch["n_words"][row].as_py())
                words, ends, positions = (
                    np.frombuffer(batch[name][row].as_py(), kind) for name, kind in (("words", np.uint64), ("ends", np.int32), ("positions", np.int32))
                )
                if not len(words) or not len(wanted):
                    continue
                at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
                possible = np.flatnonzero(np.logical_and.reduceat(words[at] == wanted, firsts))
                hits = []
                for p in possible.tolist():
                    lists = [positions[ends[i - 1] if i else 0 : ends[i]] for i in at[firsts[p] : firsts[p] + sizes[p]]]
                    starts, exact = _starts(lists, slack)
                    hits.append(np.stack([np.full(len(starts), p), starts, starts + sizes[p], exact], axis=1))
                if hits:
                    yield _merged(np.concatenate(hits), item_ids, doc_ids, np.cumsum(n_words))

    def _merged(hits: np.ndarray, item_ids: list[str], doc_ids: list[int], doc_ends: np.ndarray) -> pa.RecordBatch:
        """Overlapping matches of one item in one document become one stretch; those across two documents go."""
        items = np.array(item_ids, object)[hits[:, 0]]
        _, item = np.unique(items.astype(str), return_inverse=True)
        start, end, exact = hits[:, 1], hits[:, 2], hits[:, 3]
        doc = np.searchsorted(doc_ends, np.maximum(start, 0), side="right")
        doc = np.minimum(doc, len(doc_ends) - 1)
        offset = np.where(doc > 0, doc_ends[doc - 1], 0)
        inside = np.flatnonzero((start >= offset) & (end <= doc_ends[doc]))
        order = inside[np.lexsort((start[inside], exact[inside], doc[inside], item[inside]))]
        key = np.stack([item, doc, exact], axis=1)[order]
        s, e = start[order], end[order]
        new = np.ones(len(order), bool)
        new[1:] = np.any(key[1:] != key[:-1], axis=1) | (s[1:] > e[:-1])  # an item's phrases are equally long
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(order))[: len(first)] - 1
        kept = order[first]
        return pa.RecordBatch.from_arrays([
            pa.array([doc_ids[i] for i in doc[kept].tolist()], pa.int64()), pa.array(items[kept], pa.string()),
            pa.array(s[first] - offset[kept]), pa.array(e[last] - offset[kept]), pa.array(exact[kept] == 1),
        ], ["doc_id", "item_id", "start", "end", "exact"])

    return spark.read.parquet(path).mapInArrow(search, _MATCH)


def benchmark_overlap(spark: SparkSession, docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit, n_items, item_ids, n_near``.

    ``n_hit`` counts words inside exact matches, ``item_ids`` holds the sorted
    ids of the exactly matching items and ``n_near`` counts items that match
    only with words moved. Rows that share a ``doc_id`` share their matches; a
    null ``doc_id`` has none.
    """
    path = run_dir(spark, "phrase-index")
    write_index(docs, path)
    stored = run_dir(spark, "phrase-matches")
    find_phrases(spark, path, items, length).write.parquet(stored)
    matches = spark.read.parquet(stored)
    # Stretches of different items may overlap: each adds the words beyond the furthest end so far.
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    exact = (
        matches.filter("exact").withColumn("new", F.greatest(F.lit(0), F.col("end") - reached)).groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    near = matches.groupBy("doc_id", "item_id").agg(F.max("exact").alias("exact")).filter("NOT exact").groupBy("doc_id").agg(F.count("*").alias("n_near"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return indexed_documents(spark, path).join(exact, "doc_id", "left").join(near, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        ids.alias("item_ids"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )
