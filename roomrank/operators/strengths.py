"""Order-free speaker strengths: a Plackett-Luce fit of every room placing.

A team's log-strength is the mean log-strength of its speakers (placeholders
and names on two teams count as 0). A room's placing is a Plackett-Luce
ranking; tied teams share one place level (Breslow's treatment of ties). The
fit maximises the likelihood with a small L2 pull toward 0, which keeps
speakers that never meet comparable and the optimum unique.

Pools are independent, so each is fitted by its own task with Newton steps. A
pool with too many seats for a task is spread over all of them: every step is
then an accelerated gradient step in DataFrame operations, whose estimates are
written out, so lineage stays one step long.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TEAM = ["pool_id", "seq", "team_name"]
ROOM = ["pool_id", "seq", "round_number", "room_id"]
_FITTED = "pool_id bigint, speaker_name string, log_strength double, rooms bigint"


def rooms_with_speakers(seats: DataFrame, roster: DataFrame) -> DataFrame:
    """Seats of the rooms in which each team has a speaker, with the team's size ``n`` and its stored ``speakers``."""
    teams = roster.groupBy(*TEAM).agg(
        F.count_distinct("speaker_key").alias("n"), F.collect_set(F.when(F.col("stored"), F.col("speaker_key"))).alias("speakers")
    )
    joined = seats.select(*ROOM, "team_name", "place").join(teams, TEAM)
    return joined.withColumn("_teams", F.count(F.lit(1)).over(Window.partitionBy(*ROOM))).filter("_teams = 4").drop("_teams")


# --- A pool in one task -------------------------------------------------------------

def _solved(product: Callable[[np.ndarray], np.ndarray], scale: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x with ``product(x) = target``, by conjugate gradients scaled with the product's diagonal."""
    x, rest = np.zeros_like(target), target.copy()
    way = rest / scale
    size = rest @ way
    for _ in range(10 * len(target)):
        if np.abs(rest).max() <= 1e-4 * np.abs(target).max():
            break
        turned = product(way)
        far = size / (way @ turned)
        x, rest = x + far * way, rest - far * turned
        scaled = rest / scale
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return x


def _fit_pool(rooms: pd.DataFrame, l2: float, tolerance: float) -> pd.DataFrame:
    """Strengths of one pool from its rows of :func:`rooms_with_speakers`."""
    rooms = rooms.sort_values(["seq", "round_number", "room_id"])  # four rows a room
    sizes = rooms["speakers"].map(len).to_numpy()
    names, speaker = np.unique(np.concatenate(rooms["speakers"].to_numpy()).astype(str), return_inverse=True)
    seat, share = np.repeat(np.arange(len(rooms)), sizes), np.repeat(1 / rooms["n"].to_numpy(), sizes)
    place = rooms["place"].to_numpy().reshape(-1, 4)
    behind = place[:, None] >= place[:, :, None]  # for each team, those it was chosen from
    of_teams = lambda values: np.bincount(seat, share * values[speaker], len(rooms)).reshape(-1, 4)
    of_speakers = lambda values: np.bincount(speaker, share * values.reshape(-1)[seat], len(names))

    def chances(theta: np.ndarray) -> tuple[float, np.ndarray]:
        """What the fit minimises, and each team's chance in each choice of its room."""
        strength = of_teams(theta)
        top = strength.max(axis=1, keepdims=True)
        weights = behind * np.exp(strength - top)[:, None]
        totals = weights.sum(axis=2, keepdims=True)
        return (np.log(totals[:, :, 0]) + top - strength).sum() + l2 / 2 * theta @ theta, weights / totals

    theta = np.zeros(len(names))
    value, chance = chances(theta)
    for _ in range(100):
        slope = of_speakers(chance.sum(axis=1) - 1) + l2 * theta
        if np.abs(slope).max(initial=0) <= tolerance:
            break

        def bend(way: np.ndarray) -> np.ndarray:
            moved = of_teams(way)[:, None]
            return of_speakers((chance * (moved - (chance * moved).sum(axis=2, keepdims=True))).sum(axis=1)) + l2 * way

        scale = np.bincount(speaker, share**2 * (chance * (1 - chance)).sum(axis=1).reshape(-1)[seat], len(names)) + l2
        step, length = _solved(bend, scale, -slope), 1.0
        while (found := chances(theta + length * step))[0] > value + 1e-12 * abs(value) and length > 1e-6:
            length /= 2
        theta, (value, chance) = theta + length * step, found
    else:
        raise RuntimeError("the strengths did not converge")
    return pd.DataFrame({"pool_id": rooms["pool_id"].iloc[0], "speaker_name": names, "log_strength": theta, "rooms": np.bincount(speaker, minlength=len(names))})


# --- A pool over all tasks ----------------------------------------------------------

def _level_total(members: Column, level: Column) -> Column:
    """Sum of exp(u) over the room members placed at ``level`` or worse."""
    return F.aggregate(
        F.filter(members, lambda k: k["place"] >= level), F.lit(0.0), lambda acc, k: acc + F.exp(k["u"])
    )


def room_terms(rooms: DataFrame) -> DataFrame:
    """Per seat: gradient and largest possible curvature of the log-likelihood with respect to the team's u.

    A team takes part in one choice for each team placed level with it or
    ahead, and a choice bends the likelihood by at most a half.
    """
    w = Window.partitionBy(*ROOM)
    members = F.collect_list(F.struct("place", "u")).over(w)
    df = rooms.withColumn("_m", members)
    ahead = F.filter("_m", lambda m: m["place"] <= F.col("place"))
    share = lambda m: F.exp(F.col("u")) / _level_total(F.col("_m"), m["place"])
    return df.select(
        *TEAM, "n",
        (F.lit(1.0) - F.aggregate(ahead, F.lit(0.0), lambda acc, m: acc + share(m))).alias("grad"),
        (F.size(ahead) / 2).alias("curv"),
    )


def _fit_spread(placed: DataFrame, out_dir: str, l2: float, tolerance: float, most_iterations: int) -> DataFrame:
    """Strengths of pools of any size from their rows of :func:`rooms_with_speakers`.

    Steps are divided by an upper bound of the curvature, so a lopsided room
    can't throw the estimates off, and momentum starts afresh when it points
    downhill. The fit ends when no speaker's gradient exceeds ``tolerance``,
    and raises an error if that takes more than ``most_iterations``.
    """
    spark = placed.sparkSession
    placed.select(*TEAM, F.explode("speakers").alias("speaker_key")).distinct().write.parquet(f"{out_dir}/members")
    members = spark.read.parquet(f"{out_dir}/members")
    theta = members.select("pool_id", "speaker_key").distinct().select(
        "pool_id", "speaker_key", F.lit(0.0).alias("theta"), F.lit(0.0).alias("prev")
    )
    theta.write.parquet(f"{out_dir}/theta/0")
    pace, momentum = 1.0, 0.0
    for i in range(1, most_iterations + 1):
        theta = spark.read.parquet(f"{out_dir}/theta/{i - 1}").withColumn(
            "y", F.col("theta") + F.lit(momentum) * (F.col("theta") - F.col("prev"))
        )
        team_u = members.join(theta, ["pool_id", "speaker_key"]).groupBy(*TEAM).agg(F.sum("y").alias("_s"))
        rooms = placed.drop("speakers").join(team_u, TEAM, "left").withColumn(
            "u", F.coalesce(F.col("_s") / F.col("n"), F.lit(0.0))
        )
        per_team = room_terms(rooms).groupBy(*TEAM).agg(
            F.sum("grad").alias("g"), F.sum("curv").alias("c"), F.count(F.lit(1)).alias("r"), F.first("n").alias("n")
        )
        per_speaker = members.join(per_team, TEAM).groupBy("pool_id", "speaker_key").agg(
            F.sum(F.col("g") / F.col("n")).alias("g"), F.sum(F.col("c") / F.col("n")).alias("c"), F.sum("r").alias("rooms")
        )
        slope = F.col("g") - F.lit(l2) * F.col("y")
        nxt = theta.select("pool_id", "speaker_key", "theta", "y").join(per_speaker, ["pool_id", "speaker_key"])
        nxt.select(
            "pool_id", "speaker_key", (F.col("y") + slope / (F.col("c") + F.lit(l2))).alias("theta"),
            F.col("theta").alias("prev"), "rooms", slope.alias("slope"),
        ).write.parquet(f"{out_dir}/theta/{i}")
        final = spark.read.parquet(f"{out_dir}/theta/{i}")
        steepest, uphill = final.agg(F.max(F.abs("slope")), F.sum(F.col("slope") * (F.col("theta") - F.col("prev")))).first()
        if steepest is None or steepest <= tolerance:
            break
        pace, before = (1.0, 1.0) if uphill < 0 else ((1 + (1 + 4 * pace * pace) ** 0.5) / 2, pace)
        momentum = (before - 1) / pace
    else:
        raise RuntimeError(f"the strengths did not converge in {most_iterations} iterations")
    return final.select("pool_id", F.col("speaker_key").alias("speaker_name"), F.col("theta").alias("log_strength"), "rooms")


def fit_plackett_luce(
    spark: SparkSession,
    seats: DataFrame,
    roster: DataFrame,
    out_dir: str,
    *,
    l2: float = 0.05,
    tolerance: float = 1e-4,
    most_iterations: int = 5000,
    task_seats: int = 2_000_000,
) -> DataFrame:
    """Fit log-strengths: ``pool_id, speaker_name, log_strength, rooms`` for each stored speaker with a room.

    ``seats``: valid rooms (``room_seats``); those with a team without
    speakers don't count. ``roster``: ``pool_id, seq, team_name, speaker_key,
    stored``. Pools of up to ``task_seats`` seats are fitted in one task each
    to a gradient of 1e-8, larger ones over all tasks to ``tolerance``.
    """
    rooms_with_speakers(seats, roster).write.parquet(f"{out_dir}/rooms")
    placed = spark.read.parquet(f"{out_dir}/rooms")
    large = [row["pool_id"] for row in placed.groupBy("pool_id").count().filter(F.col("count") > task_seats).collect()]
    whole = placed.filter(~F.col("pool_id").isin(large)).groupBy("pool_id").applyInPandas(lambda pool: _fit_pool(pool, l2, 1e-8), _FITTED)
    whole.write.parquet(f"{out_dir}/whole_pools")
    fitted = spark.read.schema(_FITTED).parquet(f"{out_dir}/whole_pools")
    if large:
        fitted = fitted.unionByName(_fit_spread(placed.filter(F.col("pool_id").isin(large)), out_dir, l2, tolerance, most_iterations))
    return fitted
