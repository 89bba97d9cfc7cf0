"""Linked fingerprints and groups equal those of comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from roomrank.llm.simhash import close_pairs, fingerprint, linked_fingerprints, near_duplicate_groups


def stated(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(ids: list[int], prints: list[int], distance: int) -> dict[int, int]:
    group = dict(zip(ids, ids))
    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("distance", [1, 2, 3, 4, 7])
def test_close_pairs(distance):
    rng = np.random.default_rng(distance)
    for n in (1, 2, 63, 64, 65, 300):
        values = rng.integers(0, 1 << 63, n).astype(np.uint64)
        for _ in range(n // 2):
            flipped = sum(1 << int(bit) for bit in rng.choice(64, rng.integers(0, 9), replace=False))
            values[rng.integers(n)] = values[rng.integers(n)] ^ np.uint64(flipped)
        want = {(i, j) for i, j in zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= distance)) if i < j}
        assert set(zip(*(x.tolist() for x in close_pairs(values, distance)))) == want


def test_groups_equal_all_pairs(docs, rows):
    prints = {doc_id: stated(text) for doc_id, text in rows}
    assert all(fingerprint(text) == prints[doc_id] for doc_id, text in rows)
    want = groups(list(prints), list(prints.values()), 3)
    found = near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints


def test_crowded_buckets_are_compared_in_chunks(spark):
    rng = np.random.default_rng(2)
    base = int(rng.integers(1 << 62))
    prints = sorted({base ^ sum(1 << int(bit) for bit in rng.choice(26, rng.integers(0, 9), replace=False)) for _ in range(300)})
    frame = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    joined = {i: i for i in range(len(prints))}
    links = [(r["src"], r["dst"]) for r in linked_fingerprints(frame, 3, chunk=20).distinct().collect()]
    for a, b in links:
        low, high = sorted((joined[a], joined[b]))
        joined = {k: low if g == high else g for k, g in joined.items()}
    assert joined == groups(list(range(len(prints))), prints, 3)


def test_no_documents(no_docs):
    assert near_duplicate_groups(no_docs).count() == 0
