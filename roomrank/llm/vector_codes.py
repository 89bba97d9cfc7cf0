"""Embeddings compressed to a few bytes: each part of a vector becomes the number of a similar codebook entry.

The codebooks are fitted in whole numbers, so every run gives the same codes.
Vectors are stored once, in chunks. In a chunk, each part is sorted along a
Hilbert curve, which puts similar ones side by side, and cut into flat blocks
with their smallest and largest components and their sums. A round first
compares whole blocks with the entries: an entry that is further away from all of a
block's box than another is from any of it can't be the nearest there. Only the
entries left are compared with the block's vectors, and a block with one entry
left adds its stored sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank.session import run_dir

_BLOCK = 64  # vectors
_CHUNK = 1 << 14  # vectors


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order in which a Hilbert curve passes the rows of ``points``.

    The curve runs through a grid over the points with as many steps a
    dimension as fit a 64-bit number; beyond 64 dimensions only the first count. It is
    Skilling's transformation of grid places ("Programming the Hilbert curve", 2004).
    """
    points = points[:, :64]
    dims, bits = points.shape[1], min(16, 64 // points.shape[1])
    low = points.min(axis=0)
    reach = np.maximum(points.max(axis=0) - low, 1)
    grid = ((points - low) / reach * ((1 << bits) - 1)).astype(np.uint64).T.copy()
    for bit in reversed(range(1, bits)):
        half, below = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for axis in grid:
            turned = (axis & half) != 0
            swapped = np.where(turned, np.uint64(0), (grid[0] ^ axis) & below)
            grid[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    np.bitwise_xor.accumulate(grid, axis=0, out=grid)
    flips = np.zeros(len(points), np.uint64)
    for bit in range(1, bits):
        flips ^= np.where(grid[-1] >> np.uint64(bit) & np.uint64(1), np.uint64((1 << bit) - 1), np.uint64(0))
    key = np.zeros(len(points), np.uint64)
    for bit in reversed(range(bits)):
        for axis in grid ^ flips:
            key = key << np.uint64(1) | (axis >> np.uint64(bit) & np.uint64(1))
    return np.argsort(key, kind="stable")


def _squares(values: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", values, values)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, from ``low`` to ``high``, which entries may be the nearest to a point in it."""
    low, high = low[:, None], high[:, None]
    nearest = _squares(np.maximum(np.maximum(low - entries, entries - high), 0))
    furthest = _squares(np.maximum(np.abs(entries - low), np.abs(high - entries)))
    return nearest <= furthest.min(axis=1, keepdims=True)


def _closest(points: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the listed entries to each point, the lower one of equals, and its squared distance."""
    numbers = np.flatnonzero(listed)
    distances = _squares(points[:, None] - entries[numbers])
    best = distances.argmin(axis=1)
    return numbers[best], distances[np.arange(len(points)), best]


def _largest(dims: int) -> int:
    """The largest size of a component at which the squared distance of two vectors surely fits 64 bits."""
    return isqrt((1 << 63) // dims) // 2 - 1


def _stored_blocks(vectors: DataFrame, keep: list[str], parts: int, scale: int, dims: int) -> DataFrame:
    """``vectors`` in chunks: the kept columns, each part's components in Hilbert order, and its blocks' boxes and sums."""
    limit = _largest(dims)
    numbers = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(limit))), F.lit(float(-limit)))).cast("int"))
    rows = vectors.select(F.struct(*keep).alias("row"), numbers.alias("numbers"))
    names = ("order", "points", "low", "high", "sums")

    def chunk(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        kept = table["row"].combine_chunks()
        points = table["numbers"].combine_chunks().flatten().to_numpy().reshape(len(kept), dims)
        points = np.pad(points, ((0, 0), (0, -dims % parts))).reshape(len(kept), parts, -1).transpose(1, 0, 2)
        order = np.stack([hilbert_order(part.astype(np.int64)) for part in points])
        points = np.take_along_axis(points, order[:, :, None], axis=1)
        cuts = np.arange(0, len(kept), _BLOCK)
        boxes = (np.minimum.reduceat(points, cuts, axis=1), np.maximum.reduceat(points, cuts, axis=1), np.add.reduceat(points.astype(np.int64), cuts, axis=1))
        flat = [pa.array([x.tobytes()], pa.binary()) for x in (order.astype(np.int32), points, *boxes)]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept), *flat], ["rows", *names])

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                held.append(batch.slice(at, _CHUNK))
                size += held[-1].num_rows
                if size >= _CHUNK:
                    yield chunk(held)
                    held, size = [], 0
        if size:
            yield chunk(held)

    path = run_dir(vectors.sparkSession, "vector-blocks")
    kept = rows.schema["row"].dataType.simpleString()
    rows.mapInArrow(store, f"rows array<{kept}>, " + ", ".join(f"{name} binary" for name in names)).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _arrays(row: dict, parts: int, width: int) -> tuple[np.ndarray, ...]:
    """A chunk's points, box corners and sums, as whole numbers of 64 bits."""
    types = {"points": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}
    return tuple(np.frombuffer(row[name], kind).reshape(parts, -1, width).astype(np.int64) for name, kind in types.items())


def vector_codes(vectors: DataFrame, keep: list[str], parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """The columns ``keep`` of ``vectors(vec_id, embedding)`` with ``codes`` and ``error``, and the codebook of each part.

    ``codes`` has the entry of each part, ``error`` the squared distance to them; a kept column
    can't have one of these names. Components are multiplied by ``scale`` and rounded down. A
    codebook starts as the vectors with the ``entries`` smallest ids (those without one come last, of
    equal ids the smaller vector first), and each round moves every entry to the rounded-down
    mean of the parts nearest to it.

    Left out are null vectors, those with null or non-finite components, and those of another
    length than the first one's. Where the length is no multiple of ``parts``, zeros are added.
    Components so large that an error could pass 64 bits (46,000 at 64 components) count as the largest that can't.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.withColumn("embedding", F.col("embedding").cast("array<double>")).filter(F.isnotnull("embedding") & finite & (F.size("embedding") > 0))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").first()
    if first is None:
        empty = vectors.filter("false").select(*keep, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty, [np.zeros((0, 0), np.int64)] * parts
    dims = len(first["embedding"])
    width = -(-dims // parts)
    usable = usable.filter(F.size("embedding") == dims)
    codebooks = _seed_points(usable, entries, parts, scale, dims)
    stored = _stored_blocks(usable, keep, parts, scale, dims)

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, len(codebooks[0]), width + 1), np.int64)  # component sums and, last, the number of vectors
        for row in (row for batch in batches for row in batch.to_pylist()):
            for part, (points, low, high, sums) in enumerate(zip(*_arrays(row, parts, width))):
                listed = shortlists(low, high, codebooks[part])
                alone = listed.sum(axis=1) == 1
                sizes = np.diff(np.append(np.arange(0, len(points), _BLOCK), len(points)))
                np.add.at(found[part], listed[alone].argmax(axis=1), np.column_stack([sums[alone], sizes[alone]]))
                for block in np.flatnonzero(~alone).tolist():
                    inside = points[block * _BLOCK : (block + 1) * _BLOCK]
                    nearest, _ = _closest(inside, codebooks[part], listed[block])
                    np.add.at(found[part], nearest, np.column_stack([inside, np.ones(len(inside), np.int64)]))
        places = np.indices(found.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(found.reshape(-1))], ["part", "entry", "component", "total"])

    for _ in range(rounds):
        sums = np.zeros((parts, len(codebooks[0]), width + 1), np.int64)
        each = stored.select("points", "low", "high", "sums").mapInArrow(totals, "part long, entry long, component long, total long")
        for row in each.groupBy("part", "entry", "component").agg(F.sum("total")).collect():  # one row a codebook component
            sums[row[0], row[1], row[2]] = row[3]
        codebooks = [np.where(found[:, -1:] > 0, found[:, :-1] // np.maximum(found[:, -1:], 1), book) for found, book in zip(sums, codebooks)]

    final = codebooks

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.select(["order", "points", "low", "high", "sums"]).to_pylist()):
                order = np.frombuffer(row["order"], np.int32).reshape(parts, -1)
                codes, errors = np.zeros(order.shape, np.int32), np.zeros(order.shape[1], np.int64)
                for part, (points, low, high, _) in enumerate(zip(*_arrays(row, parts, width))):
                    for block, listed in enumerate(shortlists(low, high, final[part])):
                        inside = slice(block * _BLOCK, (block + 1) * _BLOCK)
                        nearest, distances = _closest(points[inside], final[part], listed)
                        codes[part, order[part, inside]] = nearest
                        errors[order[part, inside]] += distances
                flat = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts, np.int32)), pa.array(codes.T.reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch["rows"][at].values, flat, pa.array(errors)], ["row", "codes", "error"])

    kept = stored.schema["rows"].dataType.elementType.simpleString()
    return stored.mapInArrow(encode, f"row {kept}, codes array<int>, error long").select("row.*", "codes", "error"), final


def _seed_points(usable: DataFrame, entries: int, parts: int, scale: int, dims: int) -> list[np.ndarray]:
    """Each part of the vectors with the smallest ids."""
    limit = _largest(dims)
    rows = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("vec_id", "embedding").collect()
    rows.sort(key=lambda row: (row["vec_id"] is None, row["vec_id"] or 0, row["embedding"]))
    points = np.floor(np.clip(np.array([row["embedding"] for row in rows]) * scale, -limit, limit)).astype(np.int64)
    return list(np.pad(points, ((0, 0), (0, -dims % parts))).reshape(len(rows), parts, -1).transpose(1, 0, 2))
