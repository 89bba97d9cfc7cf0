"""Phrases that a language uses as fixed expressions: their words stand together far more often than apart.

Counting every phrase of a corpus needs memory for all of them, though few are
frequent. So a first pass only finds out which phrases may be frequent, with
Misra-Gries summaries: lists of counters of limited size, from which
the smallest are subtracted when there are too many. Phrases are dealt by hash
to buckets, each with a summary of its own. A bucket's summary has more counters
than its phrases divided by the least count, so no frequent phrase can be lost.
The second pass counts exactly those phrases that the summaries let through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrank.session import run_dir

_BREAKS, _SPACES = b".,;:!?\n\v\f\r", b" \t"
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(_SPACES)], _KINDS[list(_BREAKS)] = 1, 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 27  # the filter of possibly frequent phrases has 2 ** 27 bits, 16 MB


class _Words:
    """The words of a stretch of text: the different ones, which one stands where, and hashes of phrases."""

    def __init__(self, lang: str, data: bytes):
        kinds = _KINDS[np.frombuffer(data, np.uint8)]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        letters = data.translate(None, _BREAKS + _SPACES)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        self.lang, self.different, self.at = lang, words.dictionary, words.indices.to_numpy()
        self._pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
        seed = xxhash.xxh32_intdigest(lang)
        self._single = np.array([xxhash.xxh64_intdigest(word, seed) for word in self.different.to_pylist()], np.uint64)[self.at]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The places from which ``size`` words of one piece go on, and the hashes of these phrases."""
        count = max(0, len(self.at) - size + 1)
        value = self._single[:count]
        for i in range(1, size):
            value = (value ^ (value >> np.uint64(29))) * _FACTOR + self._single[i : count + i]
        value = (value ^ (value >> np.uint64(32))) * _FACTOR
        places = np.flatnonzero(self._pieces[:count] == self._pieces[size - 1 :])
        return places, value[places]


def _stretches(batches: Iterable[pa.RecordBatch], size: int = 8_000_000) -> Iterator[_Words]:
    """Lower-cased texts of one language at a time, in stretches of about ``size`` bytes; longer texts are cut between pieces."""
    held: dict[str, list[bytes]] = {}
    total = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            left = (text.as_py() or "").encode().lower()
            while left:
                cut = len(left)
                if cut > size:
                    cut = min((at for mark in _BREAKS if (at := left.find(mark, size)) >= 0), default=cut)
                held.setdefault(lang, []).append(left[:cut])
                total += cut
                left = left[cut:]
                if total >= size:
                    yield from (_Words(lang, b"\n".join(texts)) for lang, texts in held.items())
                    held, total = {}, 0
    yield from (_Words(lang, b"\n".join(texts)) for lang, texts in held.items())


def _possible(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter ``bits`` lets each hash through."""
    at = hashes >> np.uint64(64 - _FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, in ascending order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1)) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


class Summary:
    """A Misra-Gries summary of at most ``capacity`` counters; others of its kind can be added to it.

    A counter is too low by at most ``error``, which stays below the sum of all
    added counts divided by ``capacity + 1``. A key without a counter counts as 0.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._new.append((keys, counts))
        if sum(len(keys) for keys, _ in self._new) > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Merge what was added and subtract the first counter beyond the capacity from all."""
        self.keys, self.counts = summed(*(np.concatenate(x) for x in zip((self.keys, self.counts), *self._new)))
        self._new = []
        if len(self.keys) > self.capacity:
            at = len(self.counts) - self.capacity - 1
            excess = np.partition(self.counts, at)[at]
            self.error += int(excess)
            kept = self.counts > excess
            self.keys, self.counts = self.keys[kept], self.counts[kept] - excess


def _possibly_frequent(texts: DataFrame, sizes: tuple[int, ...], least: int, bucket_bits: int, known: Broadcast | None) -> np.ndarray:
    """A filter that lets through every phrase of one of the ``sizes`` that occurs ``least`` times or more.

    With the filter ``known`` of word pairs, only phrases made of possibly
    frequent pairs are summarised. Each bucket returns its own slice of the
    filter, whose size is fixed, so the driver never sees the phrases.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masses = np.zeros(1 << bucket_bits, np.int64)
        for words in _stretches(batches):
            hashes = []
            if known:
                places, pairs = words.phrases(2)
                joined = np.zeros(len(words.at) + 1, bool)
                joined[places] = _possible(known.value, pairs)
            for size in sizes:
                places, found = words.phrases(size)
                if known:
                    found = found[np.logical_and.reduce([joined[places + i] for i in range(size - 1)])]
                hashes.append(found)
            hashes, counts = summed(found := np.concatenate(hashes), np.ones(len(found), np.int64))
            bucket = (hashes >> np.uint64(32) >> np.uint64(32 - bucket_bits)).astype(np.int64)
            keys = (hashes << np.uint64(bucket_bits) >> np.uint64(32)).astype(np.uint32)
            masses += np.bincount(bucket, counts, len(masses)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            packed = [pa.compress(k.tobytes() + c.astype(np.uint32).tobytes(), "zstd", asbytes=True) for k, c in zip(np.split(keys, cuts[1:]), np.split(counts, cuts[1:]))]
            if len(cuts):
                yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), pa.array(np.diff(cuts, append=len(keys))), pa.array(packed, pa.binary())], ["bucket", "size", "packed"])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(masses))), pa.array(masses), pa.nulls(len(masses), pa.binary())], ["bucket", "size", "packed"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, mass, summary = None, 0, None

        def bits() -> pa.RecordBatch:
            summary.settle()
            bits = np.zeros(1 << (_FILTER_BITS - bucket_bits), np.uint8)
            bits[summary.keys[summary.counts + summary.error >= least] >> np.uint32(32 - _FILTER_BITS + bucket_bits)] = 1
            return pa.RecordBatch.from_pydict({"bucket": pa.array([bucket]), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

        for row in ([value.as_py() for value in row] for batch in batches for row in zip(*batch.columns)):
            if row[0] != bucket:
                if summary:
                    yield bits()
                bucket, mass, summary = row[0], 0, None
            if row[2] is None:  # the number of the bucket's phrases arrives before its summaries
                mass += row[1]
                continue
            summary = summary or Summary(mass // least + 1)
            data = np.frombuffer(pa.decompress(row[2], 8 * row[1], "zstd", asbytes=True), np.uint32)
            summary.add(data[: row[1]], data[row[1] :].astype(np.int64))
        if summary:
            yield bits()

    tasks = min(1 << bucket_bits, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = texts.mapInArrow(deal, "bucket long, size long, packed binary")
    merged = dealt.repartition(tasks, "bucket").sortWithinPartitions("bucket", F.isnotnull("packed")).mapInArrow(merge, "bucket long, bits binary")
    found = np.zeros((1 << bucket_bits, 1 << (_FILTER_BITS - bucket_bits - 3)), np.uint8)
    for row in merged.collect():  # 16 MB in all, whatever the corpus
        found[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """``lang, phrase, count``: every phrase of up to ``longest`` words that a language uses ``least`` times or more.

    Phrases don't reach over ``. , ; : ! ?`` or line ends, and A-Z count as
    a-z. Occurrences may overlap. A null ``lang`` is ``und``; a null text is
    empty. The row with a null phrase counts all words of the language.

    The filter between the two passes has a fixed size. Where it fills up, more
    rare phrases are counted for nothing, but none is lost.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), docs["text"].cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(17, (size >> 25).bit_length())  # about 32 MB of text a bucket
    bits = _possibly_frequent(texts, (1, 2)[:longest], least, bucket_bits, None)
    if longest > 2:
        bits = bits | _possibly_frequent(texts, tuple(range(3, longest + 1)), least, bucket_bits, spark.sparkContext.broadcast(bits))
    shared = spark.sparkContext.broadcast(bits)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _stretches(batches):
            langs, phrases, counts = [words.lang], [pa.nulls(1, pa.binary())], [pa.array([len(words.at)], pa.int64())]
            for size in range(1, longest + 1):
                places, hashes = words.phrases(size)
                places = places[_possible(shared.value, hashes)]
                columns = {str(i): words.at[places + i] for i in range(size)}
                found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")]).combine_chunks()
                parts = [words.different.take(found[name].combine_chunks()) for name in columns]
                phrases.append(pc.binary_join_element_wise(*parts, b" "))
                counts.append(found["count_all"].combine_chunks())
            phrases, counts = pa.concat_arrays(phrases).cast(pa.string()), pa.concat_arrays(counts)
            yield pa.RecordBatch.from_arrays([pa.array(langs * len(counts), pa.string()), phrases, counts], ["lang", "phrase", "count"])

    counted = texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counted.filter(F.isnull("phrase") | (F.col("count") >= least))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, inside: int = 80) -> DataFrame:
    """``lang, phrase, count, first_count, rest_count, n_words, score``: phrases of two words or more that stick together.

    A phrase is cut in two where its parts hold together least. ``score`` is
    twice its count in relation to the counts of both parts, in millionths: 1,000,000
    where neither occurs without the other. Phrases that stand in a longer one at least
    ``inside`` percent of the time are left out. ``n_words`` counts all words of the language.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "phrases")
    frequent_phrases(docs, least, longest).write.parquet(path)
    counts = spark.read.parquet(path)
    phrases = counts.filter("phrase IS NOT NULL").withColumn("words", F.split("phrase", " "))
    candidates = phrases.filter(F.size("words") > 1)

    def part(begin: Column | int, size: Column | int) -> Column:
        return F.array_join(F.slice("words", begin, size), " ")

    # Every part of a frequent phrase is frequent itself, so its count is known.
    size, at = F.size("words"), F.col("at")
    known = phrases.select("lang", F.col("phrase").alias("part"), F.col("count").alias("part_count"))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("at"))
    cuts = cuts.select("lang", "phrase", "count", "at", part(1, at).alias("first"), part(at + 1, size - at).alias("rest"))
    for side in ("first", "rest"):
        cuts = cuts.join(known.withColumnsRenamed({"part": side, "part_count": f"{side}_count"}), ["lang", side])
    millionths = F.expr("(2000000 * cast(count AS decimal(20, 0))) div cast(first_count + rest_count AS decimal(20, 0))")
    weakest = F.min(F.struct(millionths.alias("score"), "at", "first_count", "rest_count")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "count").agg(weakest).select("lang", "phrase", "count", "cut.*")

    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: part(i, n))))
    longer = candidates.filter(size > 2).select("lang", F.explode(spans).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    n_words = counts.filter("phrase IS NULL").select("lang", F.col("count").alias("n_words"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.isnull("longer") | (100 * F.col("longer") < inside * F.col("count")))
    return kept.join(n_words, "lang").select("lang", "phrase", "count", "first_count", "rest_count", "n_words", "score")
