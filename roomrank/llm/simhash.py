"""Near-duplicate documents by SimHash: fingerprints at a small bit distance are linked into groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank.operators.graph import connected_components
from roomrank.session import run_dir

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, each hashed with XXH64 (seed 42).

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text with fewer words is one shingle; one without words gives 0.
    A bit is set when over half of the shingle hashes have it.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(digests), 1 << 16):  # a long text's bits are counted in stretches
        ones += np.unpackbits(digests[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(digests)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs(doc_id, text)`` as ``doc_id, fingerprint`` (the 64 bits as a signed long)."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


def close_pairs(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i < j) of 64-bit ``values`` that differ in at most ``distance`` bits.

    The values are stored as 64 bit planes, so one machine word holds the same
    bit of 64 values. A block compares one value with 64 others: its counters
    are words too, one per binary digit of the distance, and each lane counts
    its own differing bits. Three planes at a time are summed by a carry-save
    adder. Counters start so that they overflow just beyond ``distance``;
    blocks in which every lane has overflowed are abandoned.
    """
    n, digits = len(values), distance.bit_length()
    words = -(-n // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    vertical = np.packbits(np.pad(bits, ((0, 64 * words - n), (0, 0))).T, axis=1, bitorder="little")
    planes = np.ascontiguousarray(vertical).view("<u8")
    value, word = np.nonzero(np.arange(words) >= np.arange(n)[:, None] // 64)

    # Lanes that are no later value count as overflown from the start.
    over = np.where(value // 64 == word, _ALL >> (63 - value % 64).astype(np.uint64), np.uint64(0))
    if n % 64:
        over[word == words - 1] |= _ALL << np.uint64(n % 64)
    spare = (1 << digits) - 1 - distance
    counters = [np.full(len(value), _ALL if spare >> d & 1 else 0, np.uint64) for d in range(digits)]

    def differing(plane: int) -> np.ndarray:
        return planes[plane][word] ^ (np.uint64(0) - bits[value, plane].astype(np.uint64))

    def add(lanes: np.ndarray, digit: int) -> None:
        for counter in counters[digit:]:
            carry = counter & lanes
            counter ^= lanes
            lanes = carry
        np.bitwise_or(over, lanes, out=over)

    for plane in range(0, 63, 3):
        a, b, c = differing(plane), differing(plane + 1), differing(plane + 2)
        add(a ^ b ^ c, 0)
        add((a & b) | (c & (a ^ b)), 1)
        alive = over != _ALL
        if not alive.all():
            value, word, over = value[alive], word[alive], over[alive]
            counters = [counter[alive] for counter in counters]
    add(differing(63), 0)
    block, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return value[block], 64 * word[block] + lane


def _lowest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the lowest node that the links connect it to."""
    lowest = np.arange(n)
    while True:
        before = lowest.copy()
        low = np.minimum(lowest[left], lowest[right])
        np.minimum.at(lowest, left, low)
        np.minimum.at(lowest, right, low)
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def linked_fingerprints(found: DataFrame, distance: int = 3, chunk: int = 2048) -> DataFrame:
    """``src, dst``: links that connect rows whose fingerprints differ in at most ``distance`` bits.

    ``found`` has one row per different ``fingerprint``, with its ``node``.
    The 64 bits are cut into ``distance + 2`` blocks. Close fingerprints agree
    on at least two of them, so only those with two equal blocks are compared.
    Where more than ``chunk`` fingerprints agree, they are dealt into chunks
    and each pair of chunks is compared on its own, so no task holds the whole
    bucket. A comparison returns a link to its lowest member per fingerprint,
    never all pairs.
    """
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for i in pair for bit in range(edges[i], edges[i + 1])) for pair in combinations(range(blocks), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = found.select("node", "fingerprint", F.explode(keys).alias("key")).select("node", "fingerprint", "key.mask", "key.bits")
    shared = keyed.groupBy("mask", "bits").agg(F.count("*").alias("size")).filter("size > 1")
    chunks = F.ceil(F.col("size") / chunk).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit("chunk")), chunks).cast("int")
    dealt = (
        keyed.join(shared, ["mask", "bits"])
        .select("mask", "bits", "node", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
        .select("mask", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "fingerprint")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows (group, node, fingerprint) of the group that may go on in the next batch

        def links(rows: np.ndarray) -> pa.RecordBatch:
            src, dst = [], []
            cuts = np.flatnonzero(np.any(rows[1:, :4] != rows[:-1, :4], axis=1)) + 1
            for group in np.split(rows, cuts):
                if len(group) > 1:
                    lowest = _lowest_linked(len(group), *close_pairs(group[:, 5].view(np.uint64), distance))
                    moved = np.flatnonzero(lowest != np.arange(len(group)))
                    src.append(group[moved, 4])
                    dst.append(group[lowest[moved], 4])
            empty = np.zeros(0, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([empty, *x])) for x in (src, dst)], ["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns], axis=1))
            rows = np.concatenate(held)
            last = int(np.flatnonzero(np.any(rows[:, :4] != rows[-1, :4], axis=1)).max(initial=-1)) + 1
            if last:
                yield links(rows[:last])
            held = [rows[last:]]
        if held:
            yield links(np.concatenate(held))

    keys = ["mask", "bits", "low", "high"]
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, since few bytes here are much work
    return dealt.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInArrow(compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs(doc_id, text)``.

    Fingerprints link at ``distance`` or fewer differing bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Equal
    fingerprints are merged before any comparison, so thousands of copies cost
    as much as one text. Texts without words share fingerprint 0 and are
    linked like any others. A row with a null ``doc_id`` gets the group of the
    rows with its fingerprint, or null where they have no id either.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    marked = spark.read.parquet(path)
    different = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL")
    links = linked_fingerprints(different, distance).withColumn("part", F.lit(0))
    linked_path = run_dir(spark, "fingerprint-links")
    links.write.parquet(linked_path)
    groups = connected_components(spark, spark.read.parquet(linked_path), "part").select("node", "component_node")
    named = different.join(groups, "node", "left").select("fingerprint", F.coalesce("component_node", "node").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
