"""Removed words equal those found by looking up every window in order."""

from __future__ import annotations

import pytest

from roomrank.llm import repeats
from roomrank.llm.repeats import repeated_stretches, without_repeats


def stated(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone |= set(range(i, i + window))
            seen.add(key)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


@pytest.mark.parametrize("window", [3, 8, 20])
def test_removed_words(docs, rows, window):
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in without_repeats(docs, window).collect()}
    assert found == stated(rows, window)


@pytest.mark.parametrize("window", [3, 8, 20])
def test_full_buckets_are_dealt_anew(docs, rows, window, monkeypatch):
    sizes = []
    repeat = repeats.run_dir
    monkeypatch.setattr(repeats, "run_dir", lambda spark, name: sizes.append(name) or repeat(spark, name))
    gone = {doc_id: set() for doc_id, _ in rows}
    for r in repeated_stretches(docs, window, share=1.0, bucket_bytes=100).collect():
        gone[r["doc_id"]] |= set(range(r["first"], r["last"]))
    assert {doc_id: len(words) for doc_id, words in gone.items()} == {doc_id: found[1] for doc_id, found in stated(rows, window).items()}
    assert sizes.count("repeats") > 1


def test_misleading_hashes(docs, rows, monkeypatch):
    words = repeats._Words([b"a b c d", b"a b c e", b"b c d f"])
    starts = words.inside(3)
    right = repeats._earliest(words, starts, 3).tolist()
    monkeypatch.setattr(repeats._Words, "hashes", lambda self, n: self.starts[: len(self.starts) - n + 1].astype("uint64") * 0)
    assert repeats._earliest(words, starts, 3).tolist() == right == [0, 1, 0, 5, 1, 9]


def test_no_documents(no_docs):
    assert without_repeats(no_docs).count() == 0
