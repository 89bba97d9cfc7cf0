"""Phrases are counted and scored as a plain count of all phrases says, and summaries lose no frequent key."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from roomrank.llm.collocations import Summary, collocations, frequent_phrases


def counted(rows, longest):
    counts = Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang, None] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, " ".join(words[i : i + n])) for i in range(len(words) - n + 1))
    return counts


def scored(counts, least, inside):
    words = {key: count for key, count in counts.items() if key[1] and count >= least and " " in key[1]}
    found = set()
    for (lang, phrase), a in words.items():
        parts = phrase.split(" ")
        cuts = []
        for k in range(1, len(parts)):
            first, rest = counts[lang, " ".join(parts[:k])], counts[lang, " ".join(parts[k:])]
            cuts.append((2_000_000 * a // (first + rest), k, first, rest))
        longer = [f for (other, text), f in words.items() if other == lang and text != phrase and f" {phrase} " in f" {text} "]
        if all(100 * f < inside * a for f in longer):
            score, _, first, rest = min(cuts)
            found.add((lang, phrase, a, first, rest, counts[lang, None], score))
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["New", "york", "city", "hall", "the", "É", "\x1c", "\xa0a", "b-c", "\x00", "日本"]
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))) for _ in range(60)]
    return [*rows, ("en", None), ("en", ""), ("fr", " ?! "), ("de", "one"), ("en", "new york city hall " * 40), ("en", "the the the the the the")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, "x", 1) for row in texts], "lang string, text string, phrase string, count int").repartition(3)


@pytest.mark.parametrize("least, longest", [(3, 4), (1, 2), (12, 3)])
def test_counts_of_frequent_phrases(docs, texts, least, longest):
    want = {(*key, count) for key, count in counted(texts, longest).items() if key[1] is None or count >= least}
    got = {tuple(row) for row in frequent_phrases(docs, least, longest).collect()}
    assert {row for row in got if row[2]} == {row for row in want if row[2]}


def test_scores(docs, texts):
    got = {tuple(row) for row in collocations(docs, least=4).collect()}
    assert got == scored(counted(texts, 4), 4, 80)
    assert got


def test_no_texts(docs):
    assert collocations(docs.filter("false")).count() == 0


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    keys = np.concatenate([np.repeat(np.arange(20), 30), rng.integers(100, 5000, 4000)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = Summary(len(keys) // 30 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
    summary.settle()
    assert len(summary.keys) <= summary.capacity < len(np.unique(keys)) / 10
    assert summary.error < 30
    found = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    true = Counter(keys.tolist())
    assert all(found[key] > 0 for key in range(20))
    assert all(count <= true[key] <= count + summary.error for key, count in found.items())
