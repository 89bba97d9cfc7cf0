"""Roster corrections: one spelling per speaker, and team names that match the results.

Each job writes the corrected rosters and rates the season with them. Running a
job on its own corrected rosters changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import PLACEHOLDER_SPEAKERS
from roomrank.functions import speaker_key, strip_ws
from roomrank.operators.graph import connected_components
from roomrank.operators.names import name_norm
from roomrank.plans.season import run_season, season_ratings
from roomrank.session import read_table, run_dir


def tidied(name: Column | str) -> Column:
    """A name in lower case, with single spaces and none around it."""
    return strip_ws(F.regexp_replace(speaker_key(name), r"(?U)\s+", " "))


def one_person_each(speaker_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """``pool_id, name, person``: the one spelling to use for each tidied name of the rosters and aliases.

    Names that differ only in accents and spaces are one person, and so are
    both names of an alias entry; this chains. The spelling comes from the
    entries' own choices where there are any. Of several the one on
    most tournaments' rosters counts, then the smallest. Names like a placeholder become
    that placeholder and link nobody.
    """
    spark = speaker_rows.sparkSession
    entered = speaker_rows.select("pool_id", "seq", tidied("speaker_name").alias("name")).filter("name <> ''").distinct()
    entries = aliases.select("pool_id", tidied("alias").alias("alias"), tidied("speaker_name").alias("name")).filter("alias <> '' AND name <> ''").distinct()
    listed = entries.withColumns({"_alias": name_norm("alias"), "_name": name_norm("name")}).filter(
        ~F.col("_alias").isin(*PLACEHOLDER_SPEAKERS) & ~F.col("_name").isin(*PLACEHOLDER_SPEAKERS)
    )
    path = run_dir(spark, "persons")
    links = listed.filter("_alias <> _name").select("pool_id", F.col("_alias").alias("src"), F.col("_name").alias("dst"))
    links.write.parquet(f"{path}/links")
    groups = connected_components(spark, spark.read.parquet(f"{path}/links"), "pool_id").withColumnRenamed("node", "norm")

    counts = entered.groupBy("pool_id", "name").agg(F.count(F.lit(1)).alias("tournaments"))
    chosen = listed.filter("alias <> name").select("pool_id", "name", F.lit(1).alias("chosen")).distinct()
    others = entries.select("pool_id", F.explode(F.array("alias", "name")).alias("name")).distinct()
    names = counts.join(others, ["pool_id", "name"], "full").join(chosen, ["pool_id", "name"], "left").na.fill(0, ["tournaments", "chosen"])
    grouped = names.withColumn("norm", name_norm("name")).join(groups, ["pool_id", "norm"], "left").withColumn("group", F.coalesce("component_node", "norm"))
    best = grouped.groupBy("pool_id", "group").agg(F.min(F.struct(-F.col("chosen"), -F.col("tournaments"), F.col("name").alias("name")))["name"].alias("person"))
    person = F.when(F.col("norm").isin(*PLACEHOLDER_SPEAKERS), F.col("norm")).otherwise(F.col("person"))
    return grouped.join(best, ["pool_id", "group"]).select("pool_id", "name", person.alias("person"))


def unify_speaker_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster spelling with the person it stands for, and that person's rating once all rosters use one spelling."""
    speakers = read_table(spark, data_dir, "speaker_rows")
    path = run_dir(spark, "unified-names")
    one_person_each(speakers, read_table(spark, data_dir, "aliases")).write.parquet(f"{path}/persons")
    persons = spark.read.parquet(f"{path}/persons")
    # Rows without a name, and blank ones, find no person and drop.
    named = speakers.withColumn("name", tidied("speaker_name")).join(persons, ["pool_id", "name"])
    named.withColumn("speaker_name", F.col("person")).select(speakers.columns).write.parquet(f"{path}/rosters")
    season, _ = run_season(spark, data_dir, speaker_rows=spark.read.parquet(f"{path}/rosters"))
    spellings = named.filter(~F.col("person").isin(*PLACEHOLDER_SPEAKERS)).select("pool_id", speaker_key("speaker_name").alias("speaker_name"), "person").distinct()
    ratings = season.ratings.withColumnRenamed("speaker_name", "person")
    return spellings.join(ratings, ["pool_id", "person"], "left").select("pool_id", "speaker_name", "person", "speaker_elo")


def matched_team_names(speaker_rows: DataFrame, result_rows: DataFrame) -> DataFrame:
    """``speaker_rows`` with ``results_name``: the team as the tournament's results name it.

    A name that the results have stays. Another one becomes the only results
    name that differs just in case and spaces; without one, or with several, it stays, too.
    """
    tournament = ["pool_id", "seq"]
    names = result_rows.select(*tournament, F.explode(F.array("team_name", "opp_1_name", "opp_2_name", "opp_3_name")).alias("found")).filter("found IS NOT NULL").distinct()
    alike = names.groupBy(*tournament, tidied("found").alias("alike")).agg(F.count(F.lit(1)).alias("several"), F.min("found").alias("only")).filter("several = 1")
    exact = names.select(*tournament, F.col("found").alias("team_name"), F.lit(True).alias("exact"))
    joined = speaker_rows.withColumn("alike", tidied("team_name")).join(exact, [*tournament, "team_name"], "left").join(alike, [*tournament, "alike"], "left")
    name = F.when(F.isnull("exact"), F.coalesce("only", "team_name")).otherwise(F.col("team_name"))
    return joined.select(*[joined[c] for c in speaker_rows.columns], name.alias("results_name"))


def repair_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each speaker's rating with rosters that name teams as the results do, beside the one without this repair."""
    speakers = read_table(spark, data_dir, "speaker_rows")
    path = run_dir(spark, "repaired-teams")
    matched_team_names(speakers, read_table(spark, data_dir, "result_rows")).write.parquet(f"{path}/matched")
    matched = spark.read.parquet(f"{path}/matched")
    matched.filter("team_name <> results_name").select("pool_id", "seq", "team_name", "results_name").distinct().write.parquet(f"{path}/replaced")
    matched.withColumn("team_name", F.col("results_name")).select(speakers.columns).write.parquet(f"{path}/rosters")
    season, _ = run_season(spark, data_dir, speaker_rows=spark.read.parquet(f"{path}/rosters"))
    before = season_ratings(spark, data_dir).withColumnRenamed("speaker_elo", "uncorrected_elo")
    return season.ratings.join(before, ["pool_id", "speaker_name"], "left").select("pool_id", "speaker_name", "speaker_elo", "uncorrected_elo")
