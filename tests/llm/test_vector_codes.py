"""Codes equal those of a plain fit without blocks, and the block order is a Hilbert curve."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roomrank.llm.vector_codes import hilbert_order, shortlists, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, part string, numbers string"


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes and errors by id, and the codebooks, from lists of whole numbers."""
    points = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(points.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in points.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else entry for n, entry in enumerate(book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([n for _, n in best], sum(d for d, _ in best)) for i, best in found.items()}, books


def test_codes_equal_a_plain_fit(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = {i: (centres[i % 12] + 0.1 * rng.normal(size=16)).tolist() for i in range(3, 900)}
    vectors |= {i: vectors[3] for i in range(900, 1300)}  # one vector many times
    odd = [(0, None), (1, [0.5] * 15 + [None]), (2, [float("nan")] * 16), (1500, [float("inf")] + [0.0] * 15), (1501, []), (1502, [1.0])]
    rows = [(i, v, i % 3 or None, "x", "y") for i, v in [*vectors.items(), *odd]]
    found, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), ["vec_id", "label"])
    want, plain_books = plain_codes(vectors)
    got = {row.vec_id: (row.codes, row.error) for row in found.collect()}
    assert [book.tolist() for book in books] == plain_books
    assert got == want
    assert {row.label for row in found.collect()} == {None, 1, 2}


def test_few_uneven_and_huge_vectors(spark):
    rows = [(7, [1e30, 0.5, -1.0], 1, "", ""), (7, [1e30, 0.5, -1.0], 1, "", ""), (None, [0.0, 0.0, 0.0], 1, "", "")]
    found, books = vector_codes(spark.createDataFrame(rows, SCHEMA), ["vec_id"], parts=2)
    assert sorted((row.vec_id or 0, row.codes, row.error) for row in found.collect()) == [(0, [2, 2], 0), (7, [0, 0], 0), (7, [0, 0], 0)]
    assert books[1].tolist() == [[-4096, 0], [-4096, 0], [0, 0]]


def test_no_vectors(spark):
    found, _ = vector_codes(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA), ["vec_id", "label"])
    assert found.columns == ["vec_id", "label", "codes", "error"]
    assert found.count() == 0


@pytest.mark.parametrize("dims, side", [(2, 16), (3, 8)])
def test_the_curve_moves_one_step_at_a_time(dims, side):
    grid = np.stack(np.meshgrid(*[np.arange(side)] * dims), axis=-1).reshape(-1, dims)
    scaled = np.concatenate([grid])
    passed = scaled[hilbert_order(scaled)]
    assert (np.abs(np.diff(passed, axis=0)).sum(axis=1) == 1).mean() > 0.99


def test_shortlists_hold_the_nearest_entry():
    rng = np.random.default_rng(4)
    entries = rng.integers(-50, 50, (16, 4))
    for _ in range(200):
        points = rng.integers(-50, 50, 4) + rng.integers(0, 12, (30, 4))
        listed = shortlists(points.min(axis=0)[None], points.max(axis=0)[None], entries)[0]
        distances = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert listed[distances.argmin(axis=1)].all()
