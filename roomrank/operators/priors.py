"""Speaker priors and team seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomrank import DEFAULT_INIT_ELO


def attach_priors(roster: DataFrame, stored: DataFrame | None, init_elo: float = DEFAULT_INIT_ELO,
                  fresh: str | None = "placeholder") -> DataFrame:
    """Every rostered speaker with its prior rating.

    ``roster`` has ``pool_id, seq, team_name, speaker_key`` and the boolean
    column named by ``fresh`` (speakers that always enter at ``init_elo``).
    ``stored`` has ``pool_id, speaker_name, speaker_elo``; a missing or NULL
    rating gives ``init_elo``. The join is a shuffle on (pool, speaker): the
    stored table grows with the data, so it is never broadcast.
    """
    if stored is None:
        priors = roster.withColumn("_stored", F.lit(None).cast("double"))
    else:
        st = stored.select("pool_id", F.col("speaker_name").alias("speaker_key"), F.col("speaker_elo").alias("_stored"))
        priors = roster.join(st, ["pool_id", "speaker_key"], "left")
    usable = F.col("_stored").isNotNull()
    if fresh:
        usable = usable & ~F.col(fresh)
    return priors.select(
        *[c for c in roster.columns],
        F.when(usable, F.col("_stored")).otherwise(F.lit(float(init_elo))).alias("prior_elo"),
        usable.alias("has_stored"),
    )


def seed_teams(priors: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean prior per team, for any team size (a partial + final hash aggregate)."""
    keys = keys or ["pool_id", "seq", "team_name"]
    return priors.groupBy(*keys).agg(
        F.avg("prior_elo").alias("seed_elo"), F.count(F.lit(1)).cast("int").alias("n_speakers")
    )
