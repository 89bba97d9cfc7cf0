"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrank.session import run_dir


def balanced_shards(rows: DataFrame, shards: int, order: str = "doc_id", size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Rows are laid out by ``order``; a row belongs to the shard that holds the
    middle of its bytes when the total is cut at equal targets. A shard thus
    misses its target by less than its two outermost rows. ``size`` must be
    positive. Rows tied on ``order`` may come in any order; nulls come first.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced.

    The rows are dealt into ranges once and written; a row's place is its
    place in its range plus the totals of the ranges before it, so no task
    sees more than a range. Carry only small columns: the rows are written
    and sorted, while texts can stay where they are.
    """
    spark, rows = rows.sparkSession, rows.drop("shard", "slot")
    # The tie-breaker lets one key that holds many rows spread over several ranges.
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    path = run_dir(spark, "shards")
    tied.repartitionByRange(order, "_tie").withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)

    totals = ranged.groupBy("_range").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    starts = totals.select(
        "_range",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_range").orderBy(order, "_tie")
    placed = (
        ranged.withColumn("_end", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_row", F.row_number().over(inside))
        .join(F.broadcast(starts), "_range")
        .withColumn("_middle", F.col("_bytes_before") + F.col("_end") - F.col(size) / 2)
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("_middle") / F.col("_total") * shards)).cast("int"))
        .withColumn("_row", F.col("_rows_before") + F.col("_row"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))  # a row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("_row") - F.col("_first")).cast("long").alias("slot")
    )
