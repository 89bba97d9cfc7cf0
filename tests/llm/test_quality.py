"""Quality measures equal a plain count, and rules keep prose but drop junk."""

from __future__ import annotations

import re
from collections import Counter

from roomrank.llm.quality import STOP_WORDS, judged, measured


def stated(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
        len(covered), sum(word.lower() in STOP_WORDS for word in words),
    )


def test_measures_equal_plain_counts(docs, rows):
    found = {row["doc_id"]: tuple(row)[1:] for row in measured(docs).collect()}
    assert found == {doc_id: stated(text) for doc_id, text in rows}


def test_rules(spark):
    prose = "this is the first line of a plain text about the river and the stone\nand here is its second line"
    texts = {
        1: prose, 2: " ".join(word + "%%%" for word in prose.split()), 3: "a b c d e f g h i j", 4: "\n".join([prose] * 9), 5: None,
        6: " ".join(f"word{i}" for i in range(200)),
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row["doc_id"]: row["failed_rules"] for row in judged(measured(frame)).collect()}
    assert found[1] == [] and found[2][0] == "symbols per word" and found[3] == ["word length"]
    assert found[4] == ["repeated lines"] and "word length" in found[5] and found[6] == ["words per stop word"]


def test_no_documents(no_docs):
    assert judged(measured(no_docs)).count() == 0
