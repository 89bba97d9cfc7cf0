"""Removal of word sequences that already occurred earlier in the corpus.

A window is a run of ``window`` words. Every window belongs to the bucket of
its anchor: the lowest-hashed phrase of three words in it. Neighbouring windows
mostly share their anchor, so they travel as one string instead of one copy
each, and equal windows meet in the same bucket wherever they stand. There,
sorting finds the windows that occurred before.

Phrases that are frequent in the corpus become anchors only where a window has
no other, so a line that stands in every third document doesn't fill one
bucket. Equal strings are merged before they travel. A bucket that still
outgrows its task is dealt anew by anchors of twice as many words, which fewer
windows share, and in the end by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank.session import run_dir

_ANCHOR = 3  # words of an anchor phrase
_TOP = np.uint64(1 << 63)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PORTION = 4_000_000  # bytes of text that are hashed at once
_TRAVEL = "bucket int, doc_ids binary, firsts binary, lasts binary, packed binary"
_SETTLED = ["doc_id", "first", "last", "bucket", "doc_ids", "firsts", "lasts", "packed"]


class _Words:
    """The words of several strings in one buffer, with hashes of any run of words.

    Strings are separated by a line feed and words by one space.
    """

    def __init__(self, strings: list[bytes]):
        self.data = b"\n".join(strings)
        raw = np.frombuffer(self.data, np.uint8)
        gaps = np.flatnonzero((raw == 32) | (raw == 10)) if strings else np.zeros(0, np.int64)
        self.starts = np.concatenate([[0], gaps + 1]) if strings else gaps
        self.ends = np.append(gaps, len(raw)) if strings else gaps
        #: Index of each string's first word, and of the word after the last string.
        self.firsts = np.concatenate([[0], np.flatnonzero(raw[gaps] == 10) + 1, [len(self.starts)]]) if strings else np.zeros(1, np.int64)
        powers = np.full(len(raw) + 1, _BASE)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64)])
        powers = np.full(len(raw) + 1, _INVERSE)
        powers[0] = 1
        self._back = np.multiply.accumulate(powers, out=powers)

    def hashes(self, words: int) -> np.ndarray:
        """Hash of the ``words`` words from each word on, across string ends too."""
        n = max(0, len(self.starts) - words + 1)
        start, end = self.starts[:n], self.ends[words - 1 :]
        value = (self._sums[end] - self._sums[start]) * self._back[start]
        value ^= value >> np.uint64(32)
        value *= _BASE
        return value ^ (value >> np.uint64(29))

    def inside(self, words: int) -> np.ndarray:
        """The words from which ``words`` words of the same string go on."""
        left = np.repeat(self.firsts[1:], np.diff(self.firsts)) - np.arange(len(self.starts))
        return np.flatnonzero(left >= words)


def _texts(batches: Iterable[pa.RecordBatch], size: int = _PORTION) -> Iterator[tuple[list[int], list[bytes]]]:
    """Documents with a word and an id, in groups of about ``size`` bytes: ids, and texts with single spaces."""
    doc_ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = (text.as_py() or "").encode().split()
            if words and doc_id is not None:
                doc_ids.append(doc_id)
                texts.append(b" ".join(words))
                held += len(texts[-1])
            if held >= size:
                yield doc_ids, texts
                doc_ids, texts, held = [], [], 0
    if texts:
        yield doc_ids, texts


def frequent_anchors(texts: DataFrame, share: float) -> tuple[np.ndarray, int]:
    """Sorted hashes of the phrases that occur more than ``share`` times per document, and the corpus size in bytes.

    A phrase above the share is above it in some group of documents, so each
    group reports only its own frequent ones. A document of average length
    has n phrases, so at most n / ``share`` phrases can be frequent.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _texts(batches):
            words = _Words(group)
            found, times = np.unique(words.hashes(_ANCHOR)[words.inside(_ANCHOR)], return_counts=True)
            often = times > max(share * len(group), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[often].view(np.int64), 0)), pa.array(np.append(times[often], 0)),
                 pa.array(np.append(np.zeros(often.sum(), np.int64), len(group))), pa.array(np.append(np.zeros(often.sum(), np.int64), len(words.data)))],
                ["anchor", "times", "docs", "bytes"])

    path = run_dir(texts.sparkSession, "anchors")
    texts.mapInArrow(count, "anchor long, times long, docs long, bytes long").write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    total = counts.agg(F.sum("docs").alias("docs"), F.sum("bytes").alias("bytes")).first()
    often = counts.groupBy("anchor").agg(F.sum("times").alias("times")).filter(F.col("times") > share * (total["docs"] or 0))
    return np.sort(often.select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64)), total["bytes"] or 0


def _anchors(words: _Words, window: int, size: int, frequent: np.ndarray) -> np.ndarray:
    """The anchor of the window that starts at each word: the least hash of ``size`` words in it, frequent phrases last."""
    order = words.hashes(size)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, order), len(frequent) - 1)
        common = frequent[at] == order
        order = (order >> np.uint64(1)) | np.where(common, _TOP, np.uint64(0))
    reach, wanted = 1, max(1, window - size + 1)
    while reach < wanted:
        step = min(reach, wanted - reach)
        order = np.minimum(order[:-step], order[step:])
        reach += step
    return order


def _dealt(words: _Words, ids: np.ndarray, offsets: np.ndarray, window: int, size: int, frequent: np.ndarray, buckets: int) -> tuple[list[pa.RecordBatch], tuple]:
    """Runs of windows with one anchor, by bucket, and the places of runs that repeat an earlier one of these strings.

    ``ids`` and ``offsets`` tell each string's document and the place of its first word there.
    """
    starts = words.inside(window)
    if not len(starts):
        return [], (starts, starts, starts)
    anchor = _anchors(words, window, size, frequent)[starts]
    string = np.searchsorted(words.firsts, starts, side="right") - 1
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (string[1:] != string[:-1])
    runs = np.flatnonzero(new)
    final = np.append(runs[1:], len(starts)) - 1
    ids, firsts = ids[string[runs]], offsets[string[runs]] + starts[runs] - words.firsts[string[runs]]
    lasts = firsts + final - runs + window
    begin, end = words.starts[starts[runs]], words.ends[starts[final] + window - 1]
    strings = [words.data[a:b] for a, b in zip(begin.tolist(), end.tolist())]
    kept, again = _first_of_each(strings, np.lexsort((firsts, ids)), ids, firsts)
    bucket = ((anchor[runs] >> np.uint64(7)) % np.uint64(buckets)).astype(np.int64)
    kept = kept[np.argsort(bucket[kept], kind="stable")]
    parts = np.split(kept, np.flatnonzero(np.diff(bucket[kept])) + 1)
    rows = [_travelling(int(bucket[part[0]]), ids[part], firsts[part], lasts[part], b"\n".join([strings[i] for i in part.tolist()])) for part in parts]
    return rows, (ids[again], firsts[again], lasts[again])


class _Bucket:
    """The strings of one bucket with their places, as far as they have arrived."""

    def __init__(self, number: int | None, most: int):
        self.number, self.most, self.size, self.full = number, most, 0, False
        self.strings: list[bytes] = []
        self._packed: list[bytes] = []  # strings stay compressed until they are needed
        self._places: list[np.ndarray] = []

    def add(self, places: list[bytes], packed: bytes) -> None:
        self._packed.append(packed)
        self._places.append(np.stack([np.frombuffer(x, np.int64) for x in places]))
        self.size += int.from_bytes(packed[:8], "little")

    def _unpack(self) -> None:
        for packed in self._packed:
            self.strings += pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True).split(b"\n")
        self._packed = []

    def places(self) -> np.ndarray:
        """Document, first and last word of each string."""
        return np.concatenate(self._places, axis=1)

    def merge(self) -> np.ndarray:
        """Keep the earliest of equal strings, in order of place, and return the places of the others."""
        self._unpack()
        places = self.places()
        kept, again = _first_of_each(self.strings, np.lexsort((places[1], places[0])), places[0], places[1])
        self.strings, self._places = [self.strings[i] for i in kept.tolist()], [places[:, kept]]
        self.size = sum(map(len, self.strings))
        return places[:, again]

    def portions(self) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Hand over all strings and their places in portions, and keep none."""
        self._unpack()
        places = self.places()
        for part in np.array_split(np.arange(len(self.strings)), min(len(self.strings), self.size // _PORTION + 1)):
            yield self.strings[part[0] : part[-1] + 1], places[:, part]
        self.strings, self._places, self.size = [], [], 0


def repeated_stretches(docs: DataFrame, window: int = 20, share: float = 0.001, bucket_bytes: int = 16_000_000) -> DataFrame:
    """``doc_id, first, last``: runs of words (``last`` exclusive) covered by windows that occurred earlier.

    Earlier means in a document with a smaller ``doc_id`` or further up in the
    same one. Stretches of one document may overlap. Rows that share a
    ``doc_id`` are read as copies of one document, so they don't repeat each
    other at the same place. ``window`` is at least three words. A bucket with
    more than twice ``bucket_bytes`` of different strings is dealt anew.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    spark = texts.sparkSession
    frequent, size = frequent_anchors(texts, share)
    buckets = 1 + 3 * size // bucket_bytes  # strings overlap by a window: about three times the text travels
    shared = spark.sparkContext.broadcast(frequent)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (doc_ids, group) in enumerate(_texts(batches)):
            rows, again = _dealt(_Words(group), np.array(doc_ids, np.int64), np.zeros(len(group), np.int64), window, _ANCHOR, shared.value, buckets)
            yield from rows
            if len(again[0]):  # these are settled; they only pass through a bucket
                yield _travelling(number % buckets, *again, None)

    def settle(batches: Iterable[pa.RecordBatch], longer: int | None) -> Iterator[pa.RecordBatch]:
        def deal_anew() -> Iterator[pa.RecordBatch]:
            for strings, places in bucket.portions():
                rows, again = _dealt(_Words(strings), places[0], places[1], window, longer, np.zeros(0, np.uint64), buckets * longer)
                yield _found(*again)
                yield from map(_unsettled, rows)

        def close() -> Iterator[pa.RecordBatch]:
            if bucket.size:
                yield from deal_anew() if bucket.full else _repeats_in_bucket(bucket, window)

        bucket = _Bucket(None, 0)
        for row in ([column[i].as_py() for column in batch.columns] for batch in batches for i in range(batch.num_rows)):
            if row[4] is None:
                yield _found(*(np.frombuffer(x, np.int64) for x in row[1:4]))
                continue
            if row[0] != bucket.number:
                yield from close()
                bucket = _Bucket(row[0], 2 * bucket_bytes)
            bucket.add(row[1:4], row[4])
            if bucket.size > bucket.most:
                yield _found(*bucket.merge())
                if longer and bucket.size > bucket.most // 2:
                    bucket.full, bucket.most = True, min(_PORTION, bucket.most)
                    yield from deal_anew()
                bucket.most = max(bucket.most, 2 * bucket.size)
        yield from close()

    found, rows = [], texts.mapInArrow(deal, _TRAVEL)
    for longer in [*(n for n in (2 * _ANCHOR, 4 * _ANCHOR) if n < window), window, None]:
        path = run_dir(spark, "repeats")
        settled = rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(partial(settle, longer=longer), f"doc_id long, first long, last long, {_TRAVEL}")
        settled.write.parquet(path)
        written = spark.read.parquet(path)
        found.append(written.filter("bucket IS NULL").select("doc_id", "first", "last"))
        rows = written.filter("bucket IS NOT NULL").drop("doc_id", "first", "last")
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionAll, found)


def _first_of_each(strings: list[bytes], order: np.ndarray, ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the earliest of each different string, and of its later repeats. ``order`` sorts by place."""
    seen: dict[bytes, int] = {}
    kept, again = [], []
    for i in order.tolist():
        first = seen.setdefault(strings[i], i)
        if first == i:
            kept.append(i)
        elif ids[first] != ids[i] or firsts[first] != firsts[i]:
            again.append(i)
    return np.array(kept, np.int64), np.array(again, np.int64)


def _travelling(bucket: int, ids: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, strings: bytes | None) -> pa.RecordBatch:
    packed = None if strings is None else pa.compress(strings, "zstd", asbytes=True)
    head = None if packed is None else len(strings).to_bytes(8, "little") + packed
    row = [bucket, ids.tobytes(), firsts.tobytes(), lasts.tobytes(), head]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], ["bucket", "doc_ids", "firsts", "lasts", "packed"])


def _found(ids: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> pa.RecordBatch:
    """Rows of stretches that repeat earlier text."""
    travel = [pa.nulls(len(ids), pa.int32()), *(pa.nulls(len(ids), pa.binary()) for _ in range(4))]
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(firsts), pa.array(lasts), *travel], _SETTLED)


def _unsettled(row: pa.RecordBatch) -> pa.RecordBatch:
    """A travelling row among those of stretches."""
    return pa.RecordBatch.from_arrays([*(pa.nulls(len(row), pa.int64()) for _ in range(3)), *row.columns], _SETTLED)


def _neighbours(starts: np.ndarray, earliest: np.ndarray, string: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring windows that repeat neighbouring windows."""
    later = np.flatnonzero(earliest != starts)
    new = np.ones(len(later), bool)
    new[1:] = (np.diff(later) != 1) | (np.diff(earliest[later]) != 1) | (np.diff(string[later]) != 0)
    begin = np.flatnonzero(new)
    return later[begin], later[np.append(begin[1:], len(later))[: len(begin)] - 1]


def _earliest(words: _Words, starts: np.ndarray, window: int) -> np.ndarray:
    """The first word of the earliest equal window, for the windows that begin at ``starts``.

    Windows are sorted by hash. Runs of windows that repeat others are then
    compared byte by byte; should hashes ever mislead, the windows themselves
    are looked up instead.
    """
    data, string = words.data, np.searchsorted(words.firsts, starts, side="right") - 1
    hashes = words.hashes(window)[starts]
    order = np.argsort(hashes, kind="stable")
    same = np.zeros(len(order), bool)
    same[1:] = hashes[order[1:]] == hashes[order[:-1]]
    earliest = np.empty(len(order), np.int64)
    earliest[order] = starts[order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]]
    begin, end = _neighbours(starts, earliest, string)
    count = end - begin + window - 1
    spans = (words.starts[starts[begin]], words.ends[starts[begin] + count], words.starts[earliest[begin]], words.ends[earliest[begin] + count])
    if all(data[a:b] == data[c:d] for a, b, c, d in zip(*(x.tolist() for x in spans))):
        return earliest
    seen: dict[bytes, int] = {}
    places = zip(words.starts[starts].tolist(), words.ends[starts + window - 1].tolist(), starts.tolist())
    return np.array([seen.setdefault(data[a:b], at) for a, b, at in places], np.int64)


def _repeats_in_bucket(bucket: _Bucket, window: int) -> Iterator[pa.RecordBatch]:
    """Stretches of a bucket's strings whose windows occurred earlier."""
    yield _found(*bucket.merge())

    # The different strings stand in order of place, so of equal windows the first one is the earliest.
    ids, firsts, _ = bucket.places()
    words = _Words(bucket.strings)
    bucket.strings = []
    starts = words.inside(window)
    earliest = _earliest(words, starts, window)
    string = np.searchsorted(words.firsts, starts, side="right") - 1
    begin, end = _neighbours(starts, earliest, string)
    here, count, source = starts[begin], end - begin + window, string[begin]
    first = firsts[source] + here - words.firsts[source]
    yield _found(ids[source], first, first + count)


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each row's words without its repeated stretches, joined by one space.

    Null and blank texts have no words; a row with a null ``doc_id`` keeps all.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    stretches = repeated_stretches(texts, window).groupBy("doc_id").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, first, last in zip(batch["text"], batch["first"], batch["last"]):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if first.as_py():
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, np.minimum(first.as_py(), len(words)), 1)
                    np.add.at(change, np.minimum(last.as_py(), len(words)), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(stretches, "doc_id", "left").select("doc_id", "text", "first", "last").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string"
    )
