"""Phrase matches equal those of comparing every window of every item with every text."""

from __future__ import annotations

import re

from roomrank.llm.phrase_index import benchmark_overlap, find_phrases, write_index
from roomrank.session import run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def stated(rows, items, length=10):
    out = {}
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            phrase = words(item)
            size = min(length, len(phrase))
            wanted = {tuple(phrase[i : i + size]) for i in range(len(phrase) - size + 1)} if size else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in wanted] if size else []
            hit |= {j for i in at for j in range(i, i + size)}
            found |= {str(item_id)} if at else set()
        out[doc_id] = (len(own), len(hit), sorted(found))
    return out


def test_overlap_equals_comparing_all(spark, docs, rows):
    texts = [text for _, text in rows if text and len(text) > 200]
    cut = [" ".join(text.split()[5:30]).upper() for text in texts[:4]]
    items = list(enumerate([*cut, "two words", "river", "", None, "!!", "no such words in any text at all", cut[0]]))
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in benchmark_overlap(spark, docs, frame).collect()}
    assert found == stated(rows, items)


def test_moved_words_are_near_matches(spark):
    text = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([(1, text), (2, text.replace("delta", "delta extra")), (3, "alpha kappa")], "doc_id long, text string")
    path = run_dir(spark, "phrase-test")
    write_index(docs, path, segment_words=5)
    items = spark.createDataFrame([(9, text)], "item_id long, text string")
    for block in (200_000, 1):  # one pass over the index, or one for each phrase
        found = find_phrases(spark, path, items, block=block).collect()
        assert {(r["doc_id"], r["exact"]) for r in found} == {(1, True), (2, False)}
        assert max(r["end"] for r in found if r["doc_id"] == 1) == 11


def test_no_rows(spark, docs, no_docs, rows):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(spark, no_docs, none).count() == 0
    assert {r["n_hit"] for r in benchmark_overlap(spark, docs, none).collect()} == {0}
