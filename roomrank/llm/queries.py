"""Each text operator applied to a whole stored table.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``conversations``,
``pages`` and ``embeddings`` as Parquet. Results carry digests (CRC-32, SHA-256) of texts and ids instead of
the texts themselves, so two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank.llm.chats import rendered_conversations
from roomrank.llm.collocations import collocations
from roomrank.llm.packing import pack_sequences, token_pieces
from roomrank.llm.phrase_index import benchmark_overlap
from roomrank.llm.quality import judged, measured
from roomrank.llm.repeats import without_repeats
from roomrank.llm.secret_scan import find_secrets
from roomrank.llm.sharding import balanced_shards
from roomrank.llm.simhash import near_duplicate_groups
from roomrank.llm.token_files import read_token_file, write_token_file
from roomrank.llm.tokens import tokenizer_json
from roomrank.llm.toxicity import toxicity_scores
from roomrank.llm.vector_codes import vector_codes
from roomrank.llm.web_archives import archive_index, read_records, write_archives
from roomrank.session import read_table, run_dir


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids stand in the packed token file of all documents, read back from the file."""
    path = run_dir(spark, "token-file")
    write_token_file(read_table(spark, data_dir, "documents"), path, tokenizer_json())
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of each document and whether it passes the quality rules.

    Very short texts and those that mostly repeat themselves fail before the
    rules are asked.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = judged(measured(read_table(spark, data_dir, "documents"))).withColumn("base_failed", failed)
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, in runs of ten words."""
    found = benchmark_overlap(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, as one training text."""
    return rendered_conversations(read_table(spark, data_dir, "conversations"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score; a quarter of the labels is never learned from, so it can test the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 1,024 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_json(), 1024)
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 1024)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal size; a document counts its bytes and 16 more."""
    text = F.col("text").cast("binary")
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    return balanced_shards(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: those in plain sight, and with those found inside encodings."""

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    found = find_secrets(read_table(spark, data_dir, "documents")).withColumn("plain", plain)

    def number(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"), _sha256(listed(F.col("plain"))).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates, up to three differing bits apart."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document keeps without sequences of 20 words that stand earlier in the corpus."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of each page in web archives of all pages, read back from the archives; equal pages are stored once."""
    path = run_dir(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    found = read_records(archive_index(spark, path), path)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fixed_phrases(spark: SparkSession, data_dir: str, top: int = 2_000) -> DataFrame:
    """Each language's ``top`` phrases of two to four words that stick together most."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    found = collocations(read_table(spark, data_dir, "documents")).withColumn("rank", F.row_number().over(best).cast("long"))
    return found.filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", F.col("count").alias("a"), F.col("first_count").alias("l"), F.col("rest_count").alias("r"), F.col("n_words").alias("n"), "score"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding in eight codes, how far these are off, and how far those of all vectors with its label are."""
    found, codebooks = vector_codes(read_table(spark, data_dir, "embeddings"), ["vec_id", "label"])
    path = run_dir(spark, "vector-codes")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    numbers = ",".join(str(x) for book in codebooks for x in book.reshape(-1).tolist())
    labels = found.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return found.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
