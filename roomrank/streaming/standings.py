"""Live team tab: points and rounds per team as round results stream in.

A streaming aggregate keeps each team's distinct rows (equal except the file
position counts once), so its state stays a few rows a team however late or
repeated its results arrive. No watermark is used: results posted days late
must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomrank.streaming.batches import latest_rows, write_batch

TEAM_KEYS = ["pool_id", "seq", "team_name"]
ROW_COLUMNS = [
    "slug", "team_result", "round_number",
    "opp_1_name", "opp_1_result", "opp_2_name", "opp_2_result", "opp_3_name", "opp_3_result", "posted_at",
]
STANDINGS_SCHEMA = (
    "pool_id bigint, seq bigint, team_name string, rounds bigint, points bigint, last_posted_at timestamp"
)


def standings_updates(results: DataFrame) -> DataFrame:
    """The standing of every team (streaming input: of the teams each batch touched)."""
    teams = results.filter(F.col("team_result").between(1, 4)).groupBy(*TEAM_KEYS).agg(
        F.collect_set(F.struct(*ROW_COLUMNS)).alias("_rows")
    )
    return teams.select(
        *TEAM_KEYS,
        F.size(F.array_distinct("_rows.round_number")).cast("bigint").alias("rounds"),
        F.aggregate("_rows", F.lit(0).cast("bigint"), lambda points, row: points + 4 - row["team_result"]).alias("points"),
        F.array_max("_rows.posted_at").alias("last_posted_at"),
    )


def start_live_team_standings(
    results: DataFrame, out_path: str, checkpoint_path: str, trigger: dict | None = None, merge_every: int = 50
) -> StreamingQuery:
    """Run the standings over a stream of results rows.

    Each micro-batch stores the changed standings under ``out_path``;
    :func:`read_standings` returns the latest of every team.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, out_path, STANDINGS_SCHEMA, TEAM_KEYS, merge_every)

    writer = (
        results.transform(standings_updates).writeStream.outputMode("update")
        .foreachBatch(write).option("checkpointLocation", checkpoint_path)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_standings(spark: SparkSession, out_path: str) -> DataFrame:
    """Current standings: the latest row of every team."""
    return latest_rows(spark, out_path, STANDINGS_SCHEMA, TEAM_KEYS).drop("batch_id")
