"""Toxicity scores from gradient-boosted trees over a few dense measures of a text.

The trees see how densely a text uses words of a lexicon, how close those stand
to words that address the reader, and how much it shouts, exclaims or spells
words with digits and symbols. The lexicon is learned from the labelled texts:
words, and beginnings of words, that toxic texts use far more often than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank.session import run_dir

#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine euch ihr tú ti tus usted ustedes vosotros".split())
MEASURES = ("whole_density", "long_density", "short_density", "hits", "kinds", "near_you", "you", "capitals", "punctuation", "obfuscated")

_WORD = re.compile(r"[^\W_]+(?:[@$*!|][^\W_]+)*")
_LETTERS = str.maketrans("013457@$!|", "oieastasil")  # digits and symbols that stand for letters
_CAPITALS, _PUNCTUATION = bytes(range(65, 91)), b"!?*#$%&@"
_LENGTHS = (None, 6, 4)  # letters of a lexicon entry: whole words and two kinds of beginnings

Lexicon = list[frozenset[str]]  # entries of each length


def _words(text: str | None) -> tuple[list[str], int]:
    """Lower-case words with disguised letters restored, and how many were disguised."""
    words, disguised = _WORD.findall((text or "").lower()), 0
    for i, word in enumerate(words):
        if not word.isalpha() and any(map(str.isalpha, word)):
            plain = word.translate(_LETTERS).replace("*", "")
            disguised += 1
            words[i] = plain
    return words, disguised


def measure(text: str | None, lexicon: Lexicon) -> list[float]:
    """The ``MEASURES`` of a whole text; all are 0 for a null or empty one."""
    words, disguised = _words(text)
    if not words:
        return [0.0] * len(MEASURES)
    raw, n = (text or "").encode(), len(words)
    whole, long, short = lexicon
    hits = [i for i, word in enumerate(words) if word in whole or word[:6] in long or word[:4] in short]
    you = [i for i, word in enumerate(words) if word in SECOND_PERSON]
    near = 0
    if hits and you:
        at = np.searchsorted(you, hits)
        places = np.array([-10, *you, n + 10])
        near = int((np.minimum(np.abs(places[at] - hits), np.abs(places[at + 1] - hits)) <= 5).sum())
    return [
        *(sum(words[i][:size] in entries for i in hits) / n for size, entries in zip(_LENGTHS, lexicon)),
        float(len(hits)), float(len({words[i] for i in hits})),
        near / n, len(you) / n, (len(raw) - len(raw.translate(None, _CAPITALS))) / len(raw),
        (len(raw) - len(raw.translate(None, _PUNCTUATION))) / len(raw), disguised / n,
    ]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """At most ``rows`` labelled documents as ``doc_id, text, toxic``, the same ones on every run.

    Rows of ``labels(doc_id, toxic)`` without a label are left out; of several
    for one document the higher counts. The sample's ids are at most ``rows``
    longs, so they are broadcast to the scan of the texts.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("double").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    path = run_dir(docs.sparkSession, "labelled")
    texts.join(F.broadcast(sample), "doc_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def learned_lexicon(sample: DataFrame, least_ratio: float = 8.0) -> Lexicon:
    """Words and word beginnings that toxic texts of the sample use at least ``least_ratio`` times as often.

    Each counts once per text and in two toxic texts at least.
    """

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                found = {(i, word[:n]) for word in _words(text.as_py())[0] if len(word) >= 4 for i, n in enumerate(_LENGTHS)}
                kinds, parts = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds, pa.int32()), pa.array(parts, pa.string()), pa.array([toxic] * len(found), pa.float64())], ["kind", "part", "toxic"]
                )

    toxic, clean = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = sample.select("text", "toxic").mapInArrow(entries, "kind int, part string, toxic double").groupBy("kind", "part").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    found = counts.filter((F.col("toxic") >= 2) & (ratio >= least_ratio)).select("kind", "part").collect()  # words of a sample of bounded size
    return [frozenset(row["part"] for row in found if row["kind"] == kind) for kind in range(len(_LENGTHS))]


def _measured(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without ``text``, with the measures of each text in ``measures``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kept = [field for field in docs.schema if field.name != "text"]

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text.as_py(), shared.value) for text in batch["text"]]
            names = [field.name for field in kept]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(found, pa.list_(pa.float64()))], [*names, "measures"])

    schema = ", ".join([*(f"{field.name} {field.dataType.simpleString()}" for field in kept), "measures array<double>"])
    return docs.mapInArrow(compute, schema).select(*[f.name for f in kept], *[F.get("measures", F.lit(i)).alias(name) for i, name in enumerate(MEASURES)])


def toxicity_scores(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``: 0 to 1, higher where a toxic label is likelier.

    Trees and lexicon learn from three quarters of a sample of at most
    ``rows`` labelled documents. The last quarter calibrates: an isotonic fit
    turns the trees' output into the share of toxic texts. Where that share is
    flat, a hundredth of the trees' own probability keeps texts in order.
    Without labels of both kinds, every text gets the share of toxic labels,
    or 0 without any.
    """
    sample = labelled_sample(docs, labels, rows).withColumn("checks", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0)
    fits = sample.filter("NOT checks")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if fits.select("toxic").distinct().count() < 2:
        return texts.select("doc_id", F.lit(float(share)).alias("score"))
    lexicon = learned_lexicon(fits)
    vector = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    path = run_dir(docs.sparkSession, "measures")
    vector.transform(_measured(sample, lexicon)).select("toxic", "checks", "features").write.parquet(f"{path}/parts")
    # The trees pass over these few numbers many times, which is quickest in one piece.
    docs.sparkSession.read.parquet(f"{path}/parts").coalesce(1).write.parquet(f"{path}/whole")
    measured = docs.sparkSession.read.parquet(f"{path}/whole")
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(measured.filter("NOT checks"))

    def likelihood(frame: DataFrame) -> DataFrame:
        scored = trees.transform(frame)
        return scored.withColumn("likelihood", F.get(vector_to_array("probability"), F.lit(1))).drop("features", "rawPrediction", "probability", "prediction")

    held = likelihood(measured.filter("checks"))
    if not held.head(1):
        held = likelihood(measured)
    calibrated = IsotonicRegression(featuresCol="likelihood", labelCol="toxic", predictionCol="share").fit(held)
    found = calibrated.transform(likelihood(vector.transform(_measured(texts, lexicon))))
    return found.select("doc_id", (0.99 * F.col("share") + 0.01 * F.col("likelihood")).alias("score"))
