"""From raw documents to training sequences, in stages that each write what they keep.

The folder given as ``sf_dir`` holds ``documents``, ``labels`` and ``benchmark``
as Parquet. Every stage but the last returns the columns of ``documents``.

Documents are told apart by ``doc_id``. Rows that share one are one document:
they go together, and the near-duplicate stage keeps one of them. Rows without
an id can't be judged and go in the first stage that drops documents.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import roomrank
from roomrank.llm.packing import pack_sequences, token_pieces
from roomrank.llm.phrase_index import benchmark_overlap
from roomrank.llm.secret_scan import without_secrets
from roomrank.llm.simhash import near_duplicate_groups
from roomrank.llm.tokens import tokenizer_json
from roomrank.llm.toxicity import toxicity_scores
from roomrank.session import read_table, run_dir

# Python tasks get the package's functions with the job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(roomrank)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``dropped``."""
    return docs.filter("doc_id IS NOT NULL").join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3."""
    scores = toxicity_scores(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scores.filter("score >= 0.3"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return _without(docs, near_duplicate_groups(docs).filter("doc_id <> component_id")).dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark item."""
    return _without(docs, benchmark_overlap(spark, docs, read_table(spark, sf_dir, "benchmark")).filter("n_hit > 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1,024 tokens."""
    return pack_sequences(token_pieces(docs, tokenizer_json(), 1024), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
