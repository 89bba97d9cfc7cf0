"""Rebuilding rooms from results rows, pairwise outcomes and row widening."""

from __future__ import annotations

import datetime as dt

from brute import valid_rooms
from conftest import records
from roomrank.operators.rooms import pairwise_outcomes, resolve_opponent_places, room_seats, widen_rooms

SCHEMA = (
    "pool_id bigint, seq bigint, slug string, idx int, team_name string, team_result int, round_number int, "
    "opp_1_name string, opp_1_result int, opp_2_name string, opp_2_result int, "
    "opp_3_name string, opp_3_result int, posted_at timestamp"
)
T0 = dt.datetime(2024, 1, 1)


def row(idx, team, place, *opps, seq=1, rnd=1):
    flat = []
    for name, p in opps:
        flat += [name, p]
    flat += [None, None] * (3 - len(opps))
    return (0, seq, "s", idx, team, place, rnd, *flat, T0)


def seat_map(seats):
    out = {}
    for r in seats.collect():
        out.setdefault((r["seq"], r["round_number"], r["room_id"]), {})[r["team_name"]] = (r["seat"], r["place"])
    return out


def test_room_from_partial_rows_and_rejects(spark):
    rows = [
        # Room 1 of seq 1: three of its four rows, plus a repeat differing only in idx.
        row(0, "B", 2, ("A", 1), ("C", 3), ("D", 4)),
        row(1, "C", 3, ("A", 1), ("B", 2), ("D", 4)),
        row(2, "A", 1, ("B", 2), ("C", 3), ("D", 4)),
        row(3, "A", 1, ("B", 2), ("C", 3), ("D", 4)),
        # seq 2: a three-team room, a room whose rows disagree, a room with place 0.
        row(0, "E", 1, ("F", 2), ("G", 3), seq=2),
        row(1, "H", 1, ("I", 2), ("J", 3), ("K", 4), seq=2),
        row(2, "I", 2, ("H", 1), ("J", 4), ("K", 3), seq=2),
        row(3, "L", 0, ("M", 2), ("N", 3), ("O", 4), seq=2),
    ]
    seats, rejects = room_seats(spark.createDataFrame(rows, SCHEMA))
    got = seat_map(seats)
    assert list(got.values()) == [{"A": (1, 1), "B": (2, 2), "C": (3, 3), "D": (4, 4)}]
    assert {r["seq"] for r in rejects.collect()} == {2}
    assert rejects.count() == 3


def test_team_in_two_rooms_is_rejected(spark):
    rows = [
        row(0, "A", 1, ("B", 2), ("C", 3), ("D", 4)),
        row(1, "A", 2, ("E", 1), ("F", 3), ("G", 4)),
        row(2, "H", 1, ("I", 2), ("J", 3), ("K", 4)),
    ]
    seats, rejects = room_seats(spark.createDataFrame(rows, SCHEMA))
    assert set(seats.toPandas()["team_name"]) == {"H", "I", "J", "K"}
    assert rejects.count() == 2


def test_rows_of_a_room_are_merged_before_its_teams_are_compared(spark, odd_dir):
    seats, _ = room_seats(spark.read.parquet(f"{odd_dir}/result_rows.parquet"))
    assert seats._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_rooms_match_rules(spark, odd_dir):
    results = spark.read.parquet(f"{odd_dir}/result_rows.parquet")
    seats, _ = room_seats(results)
    expected = valid_rooms(records(f"{odd_dir}/result_rows.parquet"))
    want = {
        (rk, tuple(sorted(places.items())))
        for rk, by_room in expected.items() for places in by_room.values()
    }
    got = {
        ((p, s, r), tuple(sorted((t, v[1]) for t, v in teams.items())))
        for (s, r, _), teams in {
            (k[0], k[1], k[2]): v for k, v in seat_map_with_pool(seats).items()
        }.items()
        for p in [teams.pop("__pool__")[0]]
    }
    assert got == want


def seat_map_with_pool(seats):
    out = {}
    for r in seats.collect():
        key = (r["seq"], r["round_number"], (r["pool_id"], r["room_id"]))
        room = out.setdefault(key, {"__pool__": (r["pool_id"], None)})
        room[r["team_name"]] = (r["seat"], r["place"])
    return out


def test_pairwise_outcomes_ties_lose(spark):
    rows = [row(0, "A", 1, ("B", 1), ("C", 3), ("D", 4))]
    seats, _ = room_seats(spark.createDataFrame(rows, SCHEMA))
    pairs = pairwise_outcomes(seats).collect()
    assert len(pairs) == 12
    won = {(r["team_name"], r["opp_name"]): r["won"] for r in pairs}
    assert won[("A", "B")] is False and won[("B", "A")] is False
    assert sum(won.values()) == 5


def test_widen_and_resolve(spark):
    room = [("A", None), ("B", None), ("C", None), ("D", None)]
    obs = spark.createDataFrame(
        [(1, 1, t, p, [(n, p if n == t else None) for n, _ in room]) for t, p in zip("ABCD", (2, 1, 4, 3))],
        "line_id bigint, round_number int, team_name string, place int, "
        "room array<struct<team_name:string,place:int>>",
    )
    wide, rejects = widen_rooms(obs, ["line_id", "round_number"])
    assert rejects.count() == 0
    a = [r for r in wide.collect() if r["team_name"] == "A"][0]
    assert (a["opp_1_name"], a["opp_2_name"], a["opp_3_name"]) == ("B", "C", "D")
    resolved = {r["team_name"]: r for r in resolve_opponent_places(wide, ["line_id", "round_number"]).collect()}
    assert (resolved["A"]["opp_1_result"], resolved["A"]["opp_2_result"], resolved["A"]["opp_3_result"]) == (1, 4, 3)
    assert len(resolved) == 4


def test_rooms_take_one_shuffle(spark):
    """Rooms, and teams seated in two of them, are found after a single shuffle by round."""
    seats, _ = room_seats(spark.createDataFrame([row(0, "A", 1, ("B", 2), ("C", 3), ("D", 4))], SCHEMA))
    assert seats._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
