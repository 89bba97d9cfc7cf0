"""Packing documents into training sequences of a fixed number of tokens.

Which documents share a sequence depends on their lengths alone, and there are
at most ``capacity`` different lengths. The packing is therefore planned on the
corpus-wide count of each length: a plan of fixed size says which lengths go
together and how often. Spark then hands the pieces of each length out to the
places that the plan has for them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrank.llm.tokens import END_ID, encoded_rows, share_tokenizer
from roomrank.session import run_dir

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids (little-endian uint32), cut where it exceeds ``capacity``.

    A longer document gives pieces of ``capacity`` ids, of which the first
    may be shorter. A null text is an empty document: its end id alone.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, encoded in encoded_rows(batches, shared, end_id):
            out = []
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoded):
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]
                out += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(cut, _PIECES)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences as ``(times, lengths)`` that use up ``counts`` (length -> number of pieces).

    A sequence starts with the longest piece left and takes the longest that
    still fits, again and again. While it has a gap, its shortest piece gives
    way to the two left-over pieces that fill the larger gap most, if they
    fill more than that piece did. The sequence is then repeated as often as
    the counts allow, which uses up a length or nearly so: the number of
    steps depends on the lengths, not on the number of pieces.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    lengths = sorted(left)
    plan = []
    while lengths:
        chosen: list[int] = []
        gap = capacity
        while at := bisect_right(lengths, gap):
            length = next((x for x in reversed(lengths[:at]) if left[x]), None)
            if length is None:
                break
            take = min(left[length], gap // length)
            chosen += [length] * take
            left[length] -= take
            gap -= take * length
        while gap and len(chosen) > 1:
            shortest = chosen[-1]
            pair = _fullest_pair([x for x in lengths if left[x]], left, gap + shortest)
            if pair is None or sum(pair) <= shortest:
                break
            chosen.pop()
            left[shortest] += 1
            for length in pair:
                left[length] -= 1
            chosen = sorted([*chosen, *pair], reverse=True)
            gap += shortest - sum(pair)
        used = Counter(chosen)
        more = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= more * n
        plan.append((1 + more, chosen))
        lengths = [x for x in lengths if left[x]]
    return plan


def _fullest_pair(lengths: list[int], left: Counter, room: int) -> tuple[int, int] | None:
    """The two pieces with the largest sum up to ``room``, found from both ends of the sorted lengths."""
    best, low, high = None, 0, len(lengths) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room or (low == high and left[lengths[low]] < 2):
            high -= 1
            continue
        if best is None or total > sum(best):
            best = lengths[low], lengths[high]
        low += 1
    return best


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns
    are carried along, and columns named ``sequence_id`` or ``offset`` are
    replaced. Places in a sequence are gapless from 0. No pieces give no rows.

    The pieces are written once and numbered within each length: the number
    inside a partition plus those of earlier partitions. A length that most
    pieces share, such as full pieces of long documents, stays spread out.
    """
    spark, pieces = pieces.sparkSession, pieces.drop("sequence_id", "offset")
    path = run_dir(spark, "pieces")
    numbered = pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    numbered.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    groups = stored.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    totals = groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()  # at most `capacity` rows

    places, ranks, sequences = [], Counter(), 0
    for times, lengths in best_two_fit({row["length"]: row["n"] for row in totals}, capacity):
        offset = 0
        for length, n in Counter(lengths).items():
            places.append((length, ranks[length], ranks[length] + times * n, n, sequences, offset))
            ranks[length] += times * n
            offset += n * length
        sequences += times
    plan = spark.createDataFrame(places, "length long, _from long, _to long, _each long, _first long, _offset long")

    inside = Window.partitionBy("_part", "length").orderBy("_row")
    ranked = stored.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, ["_part", "length"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    # The plan has a few rows per length, whatever the corpus size.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    ).withColumn("_rank", F.col("_rank") - F.col("_from"))
    return placed.select(
        *pieces.columns,
        (F.col("_first") + F.floor(F.col("_rank") / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + F.col("_rank") % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )
