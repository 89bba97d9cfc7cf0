"""Scores separate texts that were never learned from. All texts and their insults are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roomrank.llm.toxicity import MEASURES, measure, toxicity_scores

INSULTS = ["grubnik", "snarfle", "plodwit", "mugglump"]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(4)
    words = [a + b for a in ("ri", "sto", "clo", "ha", "me", "wa") for b in ("ver", "ne", "ud", "nd", "lt", "ter", "y")]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        if i % 5 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        rows.append((i, " ".join(text), float(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic double").repartition(2)


def test_held_out_texts(texts):
    odd = texts.sparkSession.createDataFrame([(1000, None, None), (1001, "", None), (None, "y", None)], texts.schema)
    scores = toxicity_scores(texts.unionByName(odd), texts.filter("doc_id < 400")).withColumnRenamed("doc_id", "id")
    found = {row["id"]: row["score"] for row in scores.collect()}
    assert len(found) == 603 and all(0 <= score <= 1 for score in found.values())
    assert max(found[1000], found[1001]) < 0.3
    right = sum((found[i] >= 0.3) == (i % 5 == 0) for i in range(400, 600))
    assert right >= 190


def test_one_kind_of_label(texts, no_docs):
    labels = texts.select("doc_id", F.lit(0).alias("toxic"))
    assert {row["score"] for row in toxicity_scores(texts, labels).collect()} == {0.0}
    assert {row["score"] for row in toxicity_scores(texts, labels.filter("false")).collect()} == {0.0}
    assert toxicity_scores(no_docs, labels).count() == 0


def test_measures():
    lexicon = [frozenset({"grubnik"}), frozenset(), frozenset({"snar"})]
    found = dict(zip(MEASURES, measure("YOU Grubn1k! far from the other words a sn@rfle", lexicon)))
    assert found["hits"] == 2 and found["whole_density"] == found["near_you"] == 1 / 9 and found["obfuscated"] == 2 / 9
    assert measure(None, lexicon) == measure("!!", lexicon) == [0.0] * len(MEASURES)
