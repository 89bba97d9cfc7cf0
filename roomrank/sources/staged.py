"""Staged results, rosters and stored ratings: readers, cleaners and writers.

Results rows carry one team's place in one round plus its three opponents.
Rosters map speakers to teams per tournament. Both are keyed by
``(pool_id, seq)``, a tournament of an independent rating pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from roomrank import PLACEHOLDER_SPEAKERS
from roomrank.functions import speaker_key

RESULT_COLUMNS = [
    "team_name", "team_result", "round_number",
    "opp_1_name", "opp_1_result", "opp_2_name", "opp_2_result", "opp_3_name", "opp_3_result",
]

RESULTS_SCHEMA = StructType([
    StructField("pool_id", LongType()),
    StructField("seq", LongType()),
    StructField("slug", StringType()),
    StructField("team_name", StringType()),
    StructField("team_result", IntegerType()),
    StructField("round_number", IntegerType()),
    StructField("opp_1_name", StringType()),
    StructField("opp_1_result", IntegerType()),
    StructField("opp_2_name", StringType()),
    StructField("opp_2_result", IntegerType()),
    StructField("opp_3_name", StringType()),
    StructField("opp_3_result", IntegerType()),
])

REJECTS_SCHEMA = StructType([
    StructField("pool_id", LongType()),
    StructField("seq", LongType()),
    StructField("reason", StringType()),
    StructField("item", StringType()),
])


def bind_results(df: DataFrame) -> DataFrame:
    """Bind a results frame to the fixed schema by column name; extra columns drop."""
    cols = []
    for f in RESULTS_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_staged_results(result_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable results rows and the rejects set aside.

    A row is usable with a team name, a round number of at least 1 and a team
    place that is missing or 1 to 4. The index and publication columns drop;
    names such as 'NA' stay text. Repeated rows stay.
    """
    checked = result_rows.withColumn(
        "_reason",
        F.when(F.col("team_name").isNull(), F.lit("null_team"))
        .when(F.col("round_number").isNull(), F.lit("null_round"))
        .when(F.col("round_number") < 1, F.lit("bad_round"))
        .when(~F.col("team_result").between(1, 4), F.lit("bad_place")),
    )
    good = bind_results(checked.filter(F.col("_reason").isNull()))
    rejects = checked.filter(F.col("_reason").isNotNull()).select(
        F.col("pool_id").cast("bigint"),
        F.col("seq").cast("bigint"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in RESULT_COLUMNS])).alias("item"),
    )
    return good, rejects


def dedupe_results(result_rows: DataFrame) -> DataFrame:
    """Results rows counted once when they are equal except for their file position."""
    cols = [c for c in result_rows.columns if c != "idx"]
    return result_rows.select(*cols).dropDuplicates()


def roster_keys(speaker_rows: DataFrame) -> DataFrame:
    """Distinct (pool_id, seq, team_name, speaker_key) with the flags the rating rules need.

    ``conflict``: the key appears under another team of the same tournament.
    ``placeholder``: the key is one of the anonymous placeholder names.
    Team names are kept exactly, trailing spaces included.
    """
    keyed = (
        speaker_rows.filter(F.col("speaker_name").isNotNull())
        .select("pool_id", "seq", "team_name", speaker_key("speaker_name").alias("speaker_key"))
        .repartition("pool_id", "seq", "speaker_key")  # serves both steps below
        .dropDuplicates()
    )
    w = Window.partitionBy("pool_id", "seq", "speaker_key")
    return keyed.withColumn(
        "conflict", F.min("team_name").over(w) != F.max("team_name").over(w)
    ).withColumn("placeholder", F.col("speaker_key").isin(*PLACEHOLDER_SPEAKERS))


def read_staged_roster(speaker_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roster keyed by lower-cased speaker name, and rejects for keys on two teams."""
    keys = roster_keys(speaker_rows)
    roster = keys.select("pool_id", "seq", "team_name", "speaker_key", "conflict")
    rejects = (
        keys.filter("conflict")
        .select("pool_id", "seq", F.lit("two_teams").alias("reason"), F.col("speaker_key").alias("item"))
        .dropDuplicates()
    )
    return roster, rejects


def _valid_elo(c: str = "speaker_elo"):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def read_prior_ratings(prior_ratings: DataFrame, keep_placeholders: bool = False) -> DataFrame:
    """One stored rating per (pool_id, lower-cased name).

    Among a key's rows with a number (NaN and NULL ignored) the latest
    ``rated_at`` wins, then the highest rating; a key without any number keeps a
    NULL rating. ``n_rows`` counts the key's input rows.
    """
    src = prior_ratings.filter(F.col("speaker_name").isNotNull())
    if not keep_placeholders:
        src = src.filter(~speaker_key("speaker_name").isin(*PLACEHOLDER_SPEAKERS))
    valid = _valid_elo()
    best = F.max(F.when(valid, F.struct(F.col("rated_at").alias("t"), F.col("speaker_elo").alias("e"))))
    return (
        src.groupBy("pool_id", speaker_key("speaker_name").alias("speaker_name"))
        .agg(best.alias("_best"), F.max("rated_at").alias("_latest"), F.count(F.lit(1)).alias("n_rows"))
        .select(
            "pool_id",
            "speaker_name",
            F.col("_best.e").cast(DoubleType()).alias("speaker_elo"),
            F.coalesce(F.col("_best.t"), F.col("_latest")).alias("rated_at"),
            "n_rows",
        )
    )


def drop_placeholders(ratings: DataFrame, column: str = "speaker_name") -> DataFrame:
    """Remove rows whose name is exactly one of the placeholder names (case and spaces must match)."""
    return ratings.filter(~F.col(column).isin(*PLACEHOLDER_SPEAKERS) | F.col(column).isNull())


def alias_map(aliases: DataFrame) -> DataFrame:
    """(pool_id, alias_key, target): one canonical lower-cased name per listed spelling.

    Self-maps are ignored; an alias with several targets takes the latest
    ``added_at``, then the smallest target. No chains are followed.
    """
    return (
        aliases.select(
            "pool_id",
            speaker_key("alias").alias("alias_key"),
            speaker_key("speaker_name").alias("target"),
            "added_at",
        )
        .filter(F.col("alias_key") != F.col("target"))
        .groupBy("pool_id", "alias_key")
        .agg(F.min(F.struct((-F.unix_micros("added_at")).alias("t"), F.col("target").alias("n"))).alias("_pick"))
        .select("pool_id", "alias_key", F.col("_pick.n").alias("target"))
    )


def apply_aliases(speaker_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Roster rows with speaker names lower-cased and alias spellings replaced.

    The alias map is joined on (pool_id, spelling) rather than broadcast, since
    it grows with the number of pools. NULL names stay NULL; other columns stay.
    """
    amap = alias_map(aliases)
    keyed = speaker_rows.withColumn("_key", speaker_key("speaker_name"))
    joined = keyed.join(
        amap,
        (keyed["pool_id"] == amap["pool_id"]) & (keyed["_key"] == amap["alias_key"]),
        "left",
    )
    out_cols = [
        F.coalesce(amap["target"], keyed["_key"]).alias("speaker_name") if c == "speaker_name" else keyed[c]
        for c in speaker_rows.columns
    ]
    return joined.select(*out_cols)
