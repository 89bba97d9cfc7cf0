"""Season jobs: rate every pool from staged results and rosters, and publish the ratings.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the staged tables
``result_rows``, ``speaker_rows`` and, where used, ``aliases`` as Parquet. A season run writes its team history, speaker
history, final ratings and rejects under the session's checkpoint folder;
runs are remembered per session and state of the input files, so reports built
on the same season reuse its written tables, and changed tables are rated anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank.operators.ranking import rank_desc
from roomrank.operators.rating import Season, rate_season
from roomrank.operators.rooms import room_seats
from roomrank.session import read_table, run_dir, stored, table_versions
from roomrank.sources.staged import apply_aliases, roster_keys

#: The tables that a season's ratings depend on.
SEASON_TABLES = ["result_rows", "speaker_rows", "aliases"]

_RUNS: dict[tuple, tuple[Season, DataFrame]] = {}


def season_roster(speaker_rows: DataFrame) -> DataFrame:
    """Roster for the fold: placeholders and names on two teams enter fresh and are not stored."""
    return _with_stored(roster_keys(speaker_rows))


def _with_stored(keys: DataFrame) -> DataFrame:
    return keys.withColumn(
        "stored", ~F.col("placeholder") & ~F.col("conflict")
    ).select("pool_id", "seq", "team_name", "speaker_key", "stored")


def run_season(
    spark: SparkSession,
    data_dir: str,
    *,
    aliases: bool = False,
    result_rows: DataFrame | None = None,
    speaker_rows: DataFrame | None = None,
    label: str | None = None,
) -> tuple[Season, DataFrame]:
    """Rate the whole season of ``data_dir``; returns the run and its valid seats.

    ``aliases`` merges listed spellings before rating.
    """
    files = table_versions(spark, data_dir, SEASON_TABLES)
    key = (spark.sparkContext.applicationId, data_dir, files, aliases, label)
    if key in _RUNS and result_rows is None and speaker_rows is None:
        return _RUNS[key]
    results = result_rows if result_rows is not None else read_table(spark, data_dir, "result_rows")
    speakers = speaker_rows if speaker_rows is not None else read_table(spark, data_dir, "speaker_rows")
    if aliases:
        speakers = apply_aliases(speakers, read_table(spark, data_dir, "aliases"))
    out_dir = run_dir(spark, "season")
    seats, room_rejects = room_seats(results, scratch=f"{out_dir}/checked_rooms")
    keys = stored(roster_keys(speakers), f"{out_dir}/roster_keys")
    season = rate_season(spark, _with_stored(keys), seats, out_dir=out_dir)
    two_teams = (
        keys.filter("conflict")
        .select("pool_id", "seq", F.lit("two_teams").alias("reason"), F.col("speaker_key").alias("item"))
    )
    room_rejects.unionByName(two_teams).dropDuplicates().write.parquet(f"{out_dir}/rejects")
    result = (season, seats)
    if result_rows is None and speaker_rows is None:
        _RUNS[key] = result
    return result


def season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pool's whole season rated from 1500: one row per stored speaker key with its final rating."""
    season, _ = run_season(spark, data_dir)
    return season.ratings


def season_ratings_with_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season rated after merging listed alias spellings into their canonical key."""
    season, _ = run_season(spark, data_dir, aliases=True)
    return season.ratings


def held_ratings(season: Season, tournaments: DataFrame) -> DataFrame:
    """Each rating a speaker held: ``pool_id, speaker_name, elo, start, until, played``.

    ``tournaments`` has ``pool_id`` and ``seqs``, all of the pool's tournaments in order. The
    rating holds from the tournament numbered ``start`` (from 1) up to the one before ``until``. It was won at
    the first of them, except for the NULL before a speaker's first tournament (``played`` is false).
    """
    pools = F.broadcast(tournaments.select("pool_id", "seqs"))  # a number a tournament
    count = F.size("seqs").cast("long").alias("_count")
    won = season.speaker_history.join(pools, "pool_id").select(
        "pool_id", "speaker_name", "elo", F.array_position("seqs", F.col("seq")).alias("start"), count
    )
    before = season.ratings.join(pools, "pool_id").select(
        "pool_id", "speaker_name", F.lit(None).cast("double").alias("elo"), F.lit(0).cast("long").alias("start"), count
    )
    following = F.lead("start").over(Window.partitionBy("pool_id", "speaker_name").orderBy("start"))
    return won.unionByName(before).withColumn("until", F.coalesce(following, F.col("_count") + 1)).select(
        "pool_id", "speaker_name", "elo", F.greatest("start", F.lit(1)).alias("start"), "until", (F.col("start") > 0).alias("played")
    ).filter("start < until")


def rated_speakers(ratings: DataFrame) -> DataFrame:
    """Ratings that go on a leaderboard: placeholder speakers and NULL ratings out."""
    return ratings.filter(
        F.col("speaker_elo").isNotNull() & ~F.col("speaker_name").isin("speaker 1", "speaker 2")
    )


def leaderboard_of(ratings: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Sorted leaderboard: placeholders and NULL ratings out, ties share a position.

    Positions are ranked per pool without sending a pool to one task; the
    range slices are written under ``out_dir`` (default: a new run folder).
    """
    spark = ratings.sparkSession
    ranked = rank_desc(spark, rated_speakers(ratings), ["pool_id"], "speaker_elo", out_dir or run_dir(spark, "positions"), "position")
    return ranked.orderBy("pool_id", F.col("speaker_elo").desc(), "speaker_name")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pool's final ratings, highest first, without placeholder speakers; written as a table."""
    board = leaderboard_of(season_ratings(spark, data_dir))
    path = run_dir(spark, "leaderboard")
    board.write.parquet(path)
    return spark.read.parquet(path).orderBy("pool_id", F.col("speaker_elo").desc(), "speaker_name")


def top_speakers_per_pool(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` highest-rated speakers of each pool; ties at the boundary are all kept."""
    best = F.rank().over(Window.partitionBy("pool_id").orderBy(F.col("speaker_elo").desc()))
    board = rated_speakers(season_ratings(spark, data_dir)).withColumn("position", best.cast("bigint"))
    return board.filter(F.col("position") <= top).orderBy(
        "pool_id", F.col("speaker_elo").desc(), "speaker_name"
    )
