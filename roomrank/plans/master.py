"""The master table: each speaker's current rating and their rating after every tournament of the pool.

A pool's table has one column per tournament, so pools have different columns.
In Spark the ratings are an array in tournament order; the files written for a
pool name each of its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank.operators.ranking import positions
from roomrank.operators.rating import Season
from roomrank.plans.season import held_ratings, run_season
from roomrank.session import read_table, run_dir
from roomrank.sources.files import CSV_OPTIONS


def tournament_columns(result_rows: DataFrame, speaker_rows: DataFrame) -> DataFrame:
    """``pool_id, tournaments``: each pool's tournaments in order, as an array of (seq, label).

    The label is the slug, with the seq behind it where editions share a slug or none is known.
    """
    named = result_rows.select("pool_id", "seq", "slug").unionByName(speaker_rows.select("pool_id", "seq", F.lit(None).cast("string").alias("slug")))
    editions = F.count(F.lit(1)).over(Window.partitionBy("pool_id", "slug"))
    label = F.when((editions == 1) & F.isnotnull("slug"), F.col("slug")).otherwise(F.concat_ws("_", F.coalesce("slug", F.lit("tournament")), "seq"))
    listed = named.groupBy("pool_id", "seq").agg(F.min("slug").alias("slug")).select("pool_id", F.struct("seq", label.alias("label")).alias("entry"))
    return listed.groupBy("pool_id").agg(F.array_sort(F.collect_list("entry")).alias("tournaments"))


def master_table(season: Season, tournaments: DataFrame) -> DataFrame:
    """``pool_id, speaker_name, speaker_elo, elos``: a rating after each of the pool's ``tournaments``.

    A speaker keeps their rating through tournaments they miss; before the first it is null.
    """
    held = held_ratings(season, tournaments.select("pool_id", F.col("tournaments.seq").alias("seqs")))
    in_order = F.array_sort(F.collect_list(F.struct("start", "until", "elo")))
    elos = F.flatten(F.transform("held", lambda h: F.array_repeat(h["elo"], (h["until"] - h["start"]).cast("int"))))
    each = held.groupBy("pool_id", "speaker_name").agg(in_order.alias("held"))
    return season.ratings.join(each, ["pool_id", "speaker_name"]).select("pool_id", "speaker_name", "speaker_elo", elos.alias("elos"))


def write_master_files(table: DataFrame, tournaments: DataFrame, path: str, file_rows: int = 1_000_000, file_ratings: int = 10_000_000) -> None:
    """Write each pool's master table as a wide CSV file, highest rating first: ``{path}/pool_id=N/part=0``.

    Columns are ``speaker_name, speaker_elo`` and ``{label}_elo`` for each
    tournament in order. A pool of more than ``file_rows`` speakers, or more than
    ``file_ratings`` columns times speakers, continues in further parts, each with the same header, so
    no task writes a whole large pool.
    """
    order = [F.desc_nulls_last("speaker_elo"), F.asc("speaker_name")]
    placed = positions(table.sparkSession, table, ["pool_id"], order, run_dir(table.sparkSession, "master-order"))
    fields = F.to_csv(F.struct("speaker_name", "speaker_elo"), {name: value for name, value in CSV_OPTIONS.items() if name not in ("header", "multiLine")})
    elos = F.transform("elos", lambda elo: F.coalesce(elo.cast("string"), F.lit("")))
    part_rows = F.least(F.lit(file_rows), F.ceil(F.lit(file_ratings) / F.greatest(F.size("elos"), F.lit(1))))
    part = F.floor((F.col("pos") - 1) / part_rows).cast("int")
    rows = placed.select("pool_id", part.alias("part"), "pos", F.concat_ws(",", F.array(fields), elos).alias("line"))
    names = F.transform("tournaments", lambda t: F.concat(t["label"], F.lit("_elo")))
    headers = tournaments.select("pool_id", F.concat_ws(",", F.array(F.lit("speaker_name"), F.lit("speaker_elo")), names).alias("line"))
    heads = rows.select("pool_id", "part").distinct().join(headers, "pool_id").select("pool_id", "part", F.lit(0).alias("pos"), "line")
    lines = rows.unionByName(heads).repartition("pool_id", "part").sortWithinPartitions("pool_id", "part", "pos")
    lines.select("pool_id", "part", "line").write.partitionBy("pool_id", "part").text(path)


def master_table_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The master table with one rating column per tournament, also written as a wide file per pool.

    ``elo_1`` is the rating after the pool's first tournament, and so on up to the
    longest pool's last. The files under ``path`` (default: a new folder) name the
    columns by tournament. Rows are sorted by rating, highest first.
    """
    season, _ = run_season(spark, data_dir)
    path = path or run_dir(spark, "master-table")
    columns = tournament_columns(read_table(spark, data_dir, "result_rows"), read_table(spark, data_dir, "speaker_rows"))
    columns.write.parquet(f"{path}/tournaments")
    columns = spark.read.parquet(f"{path}/tournaments")
    master_table(season, columns).write.parquet(f"{path}/table")
    table = spark.read.parquet(f"{path}/table")
    write_master_files(table, columns, f"{path}/files")
    most = columns.agg(F.max(F.size("tournaments"))).first()[0] or 0
    # Sorted before the columns are made: most pools have far fewer ratings than the longest.
    placed = table.orderBy("pool_id", F.desc_nulls_last("speaker_elo"), "speaker_name")
    return placed.select("pool_id", "speaker_name", "speaker_elo", *[F.get("elos", F.lit(i)).alias(f"elo_{i + 1}") for i in range(most)])
