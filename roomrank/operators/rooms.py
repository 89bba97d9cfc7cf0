"""Rooms of four teams: rebuilt from results rows, widened back, and paired up."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomrank.session import stored

ROOM_KEYS = ["pool_id", "seq", "round_number"]


def _room_members(results: DataFrame, keys: list[str]) -> DataFrame:
    """Each results row as its room: the team plus non-null opponents, by name."""
    entry = lambda n, p: F.struct(F.col(n).alias("name"), F.col(p).alias("place"))
    members = F.filter(
        F.array(
            entry("team_name", "team_result"),
            entry("opp_1_name", "opp_1_result"),
            entry("opp_2_name", "opp_2_result"),
            entry("opp_3_name", "opp_3_result"),
        ),
        lambda m: m["name"].isNotNull(),
    )
    by_name = results.select(*keys, F.array_sort(members).alias("members"))
    return by_name.select(*keys, F.col("members.name").alias("names"), F.col("members.place").alias("places"))


def room_seats(results: DataFrame, keys: list[str] | None = None, scratch: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid rooms as one seat row per team, and rejects for invalid rooms.

    A results row's team plus its non-null opponents names a room. Rows equal
    except for their file position count once. A room is valid when it has four
    distinct teams, every place is 1 to 4, all of its rows agree on each team's
    place and none of its teams sits in another room of the same round. A team
    seen only as an opponent still gets a seat. ``seat`` ranks team names in
    code-point order; ``room_id`` is the sorted name list as JSON, equal for
    the room's four rows and distinct between rooms.

    With ``scratch`` (a new folder), the checked rooms are written there once, so
    seats and rejects don't each rebuild them.

    One shuffle brings the rows of a tournament's round together; rooms, and the
    teams seated in two of them, are then found without another. Rows of a room are
    merged first, so only one row per seat goes further.
    """
    keys = keys or ROOM_KEYS
    place = [F.get("places", F.lit(i)) for i in range(4)]
    # Repeated rows change neither the least and greatest place nor whether one is missing.
    agreed = reduce(and_, [(F.count(p) == F.count(F.lit(1))) & (F.min(p) == F.max(p)) & F.min(p).between(1, 4) for p in place])
    rooms = _room_members(results, keys).repartition(*keys).groupBy(*keys, "names").agg(
        F.array(*[F.min(p) for p in place]).alias("places"), agreed.alias("_agreed")
    )
    seated = rooms.select(
        *keys,
        F.to_json("names").alias("room_id"),
        "places",
        ((F.size("names") == 4) & (F.size(F.array_distinct("names")) == 4) & F.col("_agreed")).alias("_agreed"),
        F.posexplode(F.array_distinct("names")).alias("_pos", "name"),
    ).select(*keys, "room_id", "name", (F.col("_pos") + 1).alias("seat"), F.get("places", F.col("_pos")).alias("place"), "_agreed")
    one_room = F.count(F.lit(1)).over(Window.partitionBy(*keys, "name")) == 1
    room_ok = F.min(F.col("_agreed") & F.col("_one_room")).over(Window.partitionBy(*keys, "room_id"))
    flagged = seated.withColumn("_one_room", one_room).withColumn("_room_ok", F.coalesce(room_ok, F.lit(False))).drop("_agreed", "_one_room")
    if scratch:
        flagged = stored(flagged, scratch)
    seats = flagged.filter("_room_ok").select(
        *keys,
        "room_id",
        F.col("seat").cast("int").alias("seat"),
        F.col("name").alias("team_name"),
        F.col("place").cast("int").alias("place"),
    )
    rejects = (
        flagged.filter(~F.col("_room_ok"))
        .select("pool_id", "seq", "room_id")
        .dropDuplicates()
        .select(
            "pool_id",
            "seq",
            F.lit("invalid_room").alias("reason"),
            F.array_join(F.from_json("room_id", "array<string>"), " | ").alias("item"),
        )
        .dropDuplicates()
    )
    return seats, rejects


def pairwise_outcomes(seats: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every ordered pair of different teams of a room with its outcome.

    ``won`` is true only for a strictly better (smaller) place, so tied teams
    both lose. A room of four gives twelve rows; the self-join is keyed by room,
    so its fan-out is bounded by the room size.
    """
    keys = keys or ROOM_KEYS
    a = seats.select(*keys, "room_id", "team_name", "place")
    b = seats.select(*keys, "room_id", F.col("team_name").alias("opp_name"), F.col("place").alias("opp_place"))
    return (
        a.join(b, [*keys, "room_id"])
        .filter(F.col("team_name") != F.col("opp_name"))
        .select(*keys, "team_name", "opp_name", "place", "opp_place",
                (F.col("place") < F.col("opp_place")).alias("won"))
    )


def widen_rooms(observations: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Room observations to results rows: the team, its place and three opponents in page order.

    ``observations`` holds ``keys``, ``team_name``, ``place`` and ``room`` (an
    array of (team_name, place) in page order). The team's own entries are
    removed; the rest fill opponent slots 1 to 3. Entries beyond three drop and
    the row is reported in the rejects.
    """
    opps = F.filter("room", lambda e: e["team_name"] != F.col("team_name"))
    df = observations.withColumn("_opps", opps)
    cols = [*keys, "team_name", F.col("place").alias("team_result")]
    for i in range(1, 4):
        cols.append(F.get("_opps", i - 1)["team_name"].alias(f"opp_{i}_name"))
        cols.append(F.get("_opps", i - 1)["place"].alias(f"opp_{i}_result"))
    rows = df.select(*cols)
    rejects = df.filter(F.size("_opps") > 3).select(
        *keys, F.lit("room_too_large").alias("reason"), F.col("team_name").alias("item")
    )
    return rows, rejects


def resolve_opponent_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Fill each opponent's place from that opponent's own row of the same round.

    A row is kept only when all three opponents are named and each has exactly
    one own row in the round. One equi-join on (round, opponent) replaces the
    three self-joins; rows regroup by the team's own key.
    """
    own = rows.groupBy(*keys, "team_name").agg(
        F.count(F.lit(1)).alias("_n"), F.first("team_result").alias("_place")
    )
    slots = rows.select(
        *keys, "team_name",
        F.posexplode(F.array("opp_1_name", "opp_2_name", "opp_3_name")).alias("slot", "opp_name"),
    )
    matched = slots.join(
        own.withColumnRenamed("team_name", "opp_name"), [*keys, "opp_name"], "inner"
    ).filter(F.col("_n") == 1)
    filled = matched.groupBy(*keys, "team_name").agg(
        F.count(F.lit(1)).alias("_matches"),
        *[F.max(F.when(F.col("slot") == i, F.col("_place"))).alias(f"_p{i + 1}") for i in range(3)],
    ).filter(F.col("_matches") == 3)
    base = rows.join(filled, [*keys, "team_name"], "inner")
    out = [*keys, "team_name", "team_result"]
    for i in range(1, 4):
        out += [f"opp_{i}_name", F.col(f"_p{i}").cast("int").alias(f"opp_{i}_result")]
    return base.select(*out)
