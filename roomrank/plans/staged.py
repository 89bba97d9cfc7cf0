"""Jobs over the staged tables: cleaning, keys, priors, seeds, aliases and the staged store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import DEFAULT_INIT_ELO, PLACEHOLDER_SPEAKERS
from roomrank.functions import speaker_key as key_of
from roomrank.operators.priors import attach_priors as attach_priors_op
from roomrank.operators.priors import seed_teams as seed_teams_op
from roomrank.session import read_table, run_dir
from roomrank.sources import staged as st
from roomrank.sources.files import CSV_OPTIONS


def read_staged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results under the fixed, name-bound schema; unusable rows go to a written rejects table."""
    good, rejects = st.read_staged_results(read_table(spark, data_dir, "result_rows"))
    rejects.write.parquet(run_dir(spark, "results-rejects"))
    return good


def read_staged_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster keyed by lower-cased speaker name, flagging keys entered on two teams (also written as rejects)."""
    roster, rejects = st.read_staged_roster(read_table(spark, data_dir, "speaker_rows"))
    rejects.write.parquet(run_dir(spark, "roster-rejects"))
    return roster


def read_prior_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored master table as one rating per speaker key (NULL when no row has a number)."""
    return st.read_prior_ratings(read_table(spark, data_dir, "prior_ratings"))


def drop_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ratings without the exact placeholder names; every other row as it is."""
    pr = read_table(spark, data_dir, "prior_ratings")
    return st.drop_placeholders(pr.select("pool_id", "speaker_name", "speaker_elo", "rated_at"))


def initial_ratings(spark: SparkSession, data_dir: str, init_elo: float = DEFAULT_INIT_ELO) -> DataFrame:
    """Every rostered speaker key of a pool at the initial rating (cold start)."""
    roster = st.roster_keys(read_table(spark, data_dir, "speaker_rows"))
    return (
        roster.filter(~F.col("placeholder"))
        .select("pool_id", F.col("speaker_key").alias("speaker_name"))
        .distinct()
        .withColumn("speaker_elo", F.lit(float(init_elo)))
    )


def priors_from_store(spark: SparkSession, data_dir: str, init_elo: float = DEFAULT_INIT_ELO) -> DataFrame:
    """Each tournament's rostered speakers with their stored rating, or the initial one."""
    roster = st.roster_keys(read_table(spark, data_dir, "speaker_rows"))
    stored = st.read_prior_ratings(read_table(spark, data_dir, "prior_ratings"))
    return attach_priors_op(roster, stored, init_elo, fresh="placeholder")


def attach_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rostered speaker of every tournament with its stored rating or 1500."""
    return priors_from_store(spark, data_dir).select(
        "pool_id", "seq", "team_name", F.col("speaker_key").alias("speaker_name"), "prior_elo", "has_stored"
    )


def seed_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team of each tournament seeded with the mean prior of its speakers."""
    return seed_teams_op(priors_from_store(spark, data_dir))


def apply_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows with listed alias spellings replaced by their canonical lower-cased name."""
    return st.apply_aliases(
        read_table(spark, data_dir, "speaker_rows"), read_table(spark, data_dir, "aliases")
    ).select("pool_id", "seq", "idx", "team_name", "speaker_name")


def select_rounds(spark: SparkSession, data_dir: str, first: int = 1, last: int = 5) -> DataFrame:
    """Results rows of the rated rounds only; repeated rows stay."""
    return read_table(spark, data_dir, "result_rows").filter(F.col("round_number").between(first, last))


def speaker_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored spelling with the key ratings are kept under."""
    names = read_table(spark, data_dir, "speaker_rows").select("speaker_name").filter(
        F.col("speaker_name").isNotNull()
    ).distinct()
    return names.select("speaker_name", key_of("speaker_name").alias("speaker_key"))


def write_staged_tables(results: DataFrame, roster: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store results and rosters partitioned by tournament, replacing only the tournaments written.

    ``fmt`` is ``parquet`` or ``csv`` (the interchange dialect of
    :mod:`roomrank.sources.files`, readable with ``read_results_files``).
    Results are written last, so a tournament with results has its roster too.
    A small tournament mostly gets one file; a very large one is split over tasks.
    """
    for df, name in ((roster, "roster"), (results, "results")):
        writer = (
            df.hint("rebalance", "pool_id", "seq")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("pool_id", "seq")
        )
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(f"{path}/{name}")
        else:
            writer.parquet(f"{path}/{name}")


def read_staged_store(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table of a staged store, with the tournament key typed as stored elsewhere."""
    df = spark.read.parquet(f"{path}/{name}")
    return df.withColumn("pool_id", F.col("pool_id").cast("bigint")).withColumn("seq", F.col("seq").cast("bigint"))


def written_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per tournament and table in a staged store."""
    parts = []
    for name in ("results", "roster"):
        parts.append(
            spark.read.parquet(f"{path}/{name}")
            .groupBy("pool_id", "seq")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.col("pool_id").cast("bigint"), F.col("seq").cast("bigint"),
                    F.lit(name).alias("table_name"), "row_count")
        )
    return parts[0].unionByName(parts[1])


def write_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged results and rosters per tournament and report rows written per tournament."""
    path = run_dir(spark, "staged")
    results = read_table(spark, data_dir, "result_rows")
    roster = read_table(spark, data_dir, "speaker_rows")
    write_staged_tables(results, roster, path)
    return written_counts(spark, path)



# DuckDB statements of the staged-table jobs over views named like the tables.
SPEAKER_KEYS_SQL = """
SELECT DISTINCT speaker_name, lower(speaker_name) AS speaker_key FROM speaker_rows WHERE speaker_name IS NOT NULL
"""

RATED_ROUND_ROWS_SQL = "SELECT * FROM result_rows WHERE round_number BETWEEN 1 AND 5"

RATINGS_WITHOUT_PLACEHOLDERS_SQL = """
SELECT pool_id, speaker_name, speaker_elo, rated_at FROM prior_ratings
WHERE speaker_name NOT IN ('speaker 1', 'speaker 2')
"""

COLD_START_RATINGS_SQL = """
SELECT DISTINCT pool_id, lower(speaker_name) AS speaker_name, 1500.0::DOUBLE AS speaker_elo
FROM speaker_rows
WHERE speaker_name IS NOT NULL AND lower(speaker_name) NOT IN ('speaker 1', 'speaker 2')
"""

# One stored rating per (pool, lower-cased name): among rows with a number, the latest
# rated_at, then the highest rating. NaN is recognised by its text form in DuckDB.
_STORED_RATINGS = """
WITH k AS (
  SELECT pool_id, lower(speaker_name) AS speaker_name, speaker_elo, rated_at,
         speaker_elo IS NOT NULL AND lower(CAST(speaker_elo AS VARCHAR)) NOT IN ('nan', '-nan') AS has_num
  FROM prior_ratings
  WHERE speaker_name IS NOT NULL AND lower(speaker_name) NOT IN ('speaker 1', 'speaker 2')
), stored AS (
  SELECT pool_id, speaker_name,
         arg_max(speaker_elo, struct_pack(t := rated_at, e := speaker_elo)) FILTER (WHERE has_num) AS speaker_elo,
         coalesce(arg_max(rated_at, struct_pack(t := rated_at, e := speaker_elo)) FILTER (WHERE has_num),
                  max(rated_at)) AS rated_at,
         count(*) AS n_rows
  FROM k GROUP BY pool_id, speaker_name
)
"""

STORED_RATINGS_SQL = _STORED_RATINGS + "SELECT pool_id, speaker_name, speaker_elo, rated_at, n_rows FROM stored"

_ROSTER_PRIORS = _STORED_RATINGS + """
, roster AS (
  SELECT DISTINCT pool_id, seq, team_name, lower(speaker_name) AS speaker_name
  FROM speaker_rows WHERE speaker_name IS NOT NULL
), priors AS (
  SELECT r.pool_id, r.seq, r.team_name, r.speaker_name,
         CASE WHEN r.speaker_name IN ('speaker 1', 'speaker 2') OR s.speaker_elo IS NULL THEN 1500.0
              ELSE s.speaker_elo END AS prior_elo,
         r.speaker_name NOT IN ('speaker 1', 'speaker 2') AND s.speaker_elo IS NOT NULL AS has_stored
  FROM roster r LEFT JOIN stored s ON s.pool_id = r.pool_id AND s.speaker_name = r.speaker_name
)
"""

ROSTER_PRIORS_SQL = _ROSTER_PRIORS + "SELECT * FROM priors"

TEAM_SEEDS_SQL = _ROSTER_PRIORS + """
SELECT pool_id, seq, team_name, avg(prior_elo) AS seed_elo, CAST(count(*) AS INTEGER) AS n_speakers
FROM priors GROUP BY pool_id, seq, team_name
"""

ALIASED_ROSTER_SQL = """
WITH ranked AS (
  SELECT pool_id, lower(alias) AS alias_key, lower(speaker_name) AS target,
         row_number() OVER (PARTITION BY pool_id, lower(alias) ORDER BY added_at DESC, lower(speaker_name)) AS rn
  FROM aliases WHERE lower(alias) <> lower(speaker_name)
)
SELECT s.pool_id, s.seq, s.idx, s.team_name, coalesce(a.target, lower(s.speaker_name)) AS speaker_name
FROM speaker_rows s
LEFT JOIN ranked a ON a.rn = 1 AND a.pool_id = s.pool_id AND a.alias_key = lower(s.speaker_name)
"""
