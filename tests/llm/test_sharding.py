"""Shards are contiguous, gapless and nearly equal in bytes."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomrank.llm.sharding import balanced_shards


def test_shards_are_contiguous_and_even(docs, rows):
    sized = docs.select("doc_id", "shard", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"))
    found = sorted(balanced_shards(sized, 7).collect(), key=lambda r: r["doc_id"])
    assert len(found) == len(rows)
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    target, largest = sum(r["size"] for r in found) / 7, max(r["size"] for r in found)
    for shard in range(7):
        own = [r for r in found if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - target) <= largest


def test_one_key_for_all_rows(spark):
    found = balanced_shards(spark.range(1000).selectExpr("1L AS doc_id", "10L AS size"), 4).groupBy("shard").count().collect()
    assert {r["shard"]: r["count"] for r in found} == dict.fromkeys(range(4), 250)


def test_no_rows(spark):
    assert balanced_shards(spark.range(0).selectExpr("id AS doc_id", "id AS size"), 4).count() == 0
