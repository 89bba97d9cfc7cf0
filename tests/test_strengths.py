"""The Plackett-Luce fit reaches the optimum of its penalised likelihood."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from brute import PLACEHOLDERS, valid_rooms
from conftest import records
from roomrank.operators.strengths import fit_plackett_luce
from roomrank.plans.analytics import elo_strength_agreement, plackett_luce_strengths
from roomrank.plans.season import season_ratings

SEATS = "pool_id bigint, seq bigint, round_number int, room_id string, seat int, team_name string, place int"
ROSTER = "pool_id bigint, seq bigint, team_name string, speaker_key string, stored boolean"


def made_up_season(rng):
    """Two tournaments of eight teams (two speakers each, partners change); rooms with ties."""
    people = [f"p{i}" for i in range(16)]
    roster, seats = [], []
    for seq in (1, 2):
        order = rng.permutation(16)
        teams = {f"T{j}": [people[order[2 * j]], people[order[2 * j + 1]]] for j in range(8)}
        for t, ms in teams.items():
            roster += [(0, seq, t, m, True) for m in ms]
        for rnd in (1, 2, 3):
            perm = rng.permutation(8)
            for r in range(2):
                names = [f"T{perm[4 * r + i]}" for i in range(4)]
                places = list(rng.permutation([1, 2, 3, 4]))
                if rnd == 2 and r == 0:
                    places = [1, 1, 3, 4]
                for seat, (n, p) in enumerate(zip(names, places)):
                    seats.append((0, seq, rnd, f"room{r}", seat + 1, n, int(p)))
    return seats, roster


def numpy_fit(seats, roster, l2, steps=4000, lr=0.05):
    speakers = sorted({r[3] for r in roster})
    idx = {s: i for i, s in enumerate(speakers)}
    team_members = {}
    for pool, seq, team, key, _ in roster:
        team_members.setdefault((seq, team), []).append(idx[key])
    rooms = {}
    for pool, seq, rnd, room, seat, team, place in seats:
        rooms.setdefault((seq, rnd, room), []).append(((seq, team), place))
    theta = np.zeros(len(speakers))
    for _ in range(steps):
        grad = -l2 * theta
        for members in rooms.values():
            u = np.array([theta[team_members[t]].mean() for t, _ in members])
            p = np.array([pl for _, pl in members])
            for a, (t, pa) in enumerate(members):
                g = 1.0
                for b in range(len(members)):
                    if p[b] <= pa:
                        g -= np.exp(u[a]) / np.exp(u[p >= p[b]]).sum()
                for s in team_members[t]:
                    grad[s] += g / len(team_members[t])
        theta += lr * grad
    return {s: theta[i] for s, i in idx.items()}


@pytest.mark.parametrize("options, error", [({}, 1e-3), ({"task_seats": 0, "tolerance": 2e-3}, 4e-2)])
def test_fit_matches_direct_maximisation(spark, options, error):
    """Pools fitted in one task and over all tasks; in the second pool one team wins every room, which leaves its likelihood almost flat."""
    seats, roster = made_up_season(np.random.default_rng(7))
    lopsided = [(1, *row[1:6], 1 if row[5] == "T0" else row[6] + 1) for row in seats]
    got = fit_plackett_luce(
        spark, spark.createDataFrame(seats + lopsided, SEATS),
        spark.createDataFrame(roster + [(1, *row[1:]) for row in roster], ROSTER), tempfile.mkdtemp(prefix="pl-"), **options,
    ).collect()
    for pool, rows in ((0, seats), (1, lopsided)):
        want = numpy_fit(rows, roster, l2=0.05)
        fitted = {r["speaker_name"]: r["log_strength"] for r in got if r["pool_id"] == pool}
        assert set(fitted) == set(want)
        for k, v in want.items():
            assert fitted[k] == pytest.approx(v, abs=error), k
    assert all(r["rooms"] == 6 for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strengths_are_the_maximum_over_a_whole_table(spark, data_root, folder):
    """The penalised likelihood, written out room by room, has no slope at the returned strengths, so they are its one maximum."""
    rosters = defaultdict(lambda: defaultdict(set))
    for row in records(f"{data_root}/{folder}/speaker_rows.parquet"):
        if row["speaker_name"] is not None:
            rosters[row["pool_id"], row["seq"]][row["team_name"]].add(row["speaker_name"].lower())
    got = {(r["pool_id"], r["speaker_name"]): r for r in plackett_luce_strengths(spark, f"{data_root}/{folder}").collect()}
    strength = {key: row["log_strength"] for key, row in got.items()}
    slope, rooms = Counter(), Counter()
    for (pool, seq, _), found in valid_rooms(records(f"{data_root}/{folder}/result_rows.parquet")).items():
        teams = rosters[pool, seq]
        entries = Counter(name for members in teams.values() for name in members)
        stored = lambda team: [(pool, name) for name in teams[team] if name not in PLACEHOLDERS and entries[name] == 1]
        for places in found.values():
            if not all(team in teams for team in places):
                continue
            u = {team: sum(strength[key] for key in stored(team)) / len(teams[team]) for team in places}
            change = Counter()
            for team in places:
                choices = {other: np.exp(u[other]) for other in places if places[other] >= places[team]}
                change[team] += 1
                for other, weight in choices.items():
                    change[other] -= weight / sum(choices.values())
            for team in places:
                for key in stored(team):
                    slope[key] += change[team] / len(teams[team])
                    rooms[key] += 1
    assert {key: row["rooms"] for key, row in got.items()} == dict(rooms)
    assert max(abs(slope[key] - 0.05 * value) for key, value in strength.items()) < 1e-6
    for pool in {key[0] for key in got}:
        rows = [row for key, row in got.items() if key[0] == pool]
        for rank, value in (("strength_rank", "log_strength"), ("elo_rank", "speaker_elo")):
            assert all(row[rank] == 1 + sum(other[value] > row[value] for other in rows) for row in rows)
    assert list(next(iter(got.values())).asDict()) == ["pool_id", "speaker_name", "log_strength", "rooms", "speaker_elo", "strength_rank", "elo_rank"]


def test_rank_agreement_is_spearman(spark):
    import pandas as pd

    from roomrank.plans.analytics import rank_agreement

    rows = [(0, "a", 1, 2), (0, "b", 2, 1), (0, "c", 3, 3), (0, "d", 4, 5), (0, "e", 5, 4),
            (1, "x", 1, 3), (1, "y", 2, 2), (1, "z", 3, 1), (1, "w", None, 4)]
    df = spark.createDataFrame(rows, "pool_id bigint, speaker_name string, strength_rank bigint, elo_rank bigint")
    got = {r["pool_id"]: (r["speakers"], r["spearman"]) for r in rank_agreement(df).collect()}
    pdf = pd.DataFrame(rows, columns=["pool_id", "speaker_name", "s", "e"]).dropna()
    for pool, g in pdf.groupby("pool_id"):
        assert got[pool][0] == len(g)
        assert got[pool][1] == pytest.approx(g["s"].rank().corr(g["e"].rank()), abs=1e-12)


def test_elo_strength_agreement(spark, small_dir):
    fits = {(r["pool_id"], r["speaker_name"]): r["log_strength"] for r in plackett_luce_strengths(spark, small_dir).collect()}
    elos = {(r["pool_id"], r["speaker_name"]): r["speaker_elo"] for r in season_ratings(spark, small_dir).collect()}
    pools = defaultdict(list)
    for key in fits.keys() & elos.keys():
        pools[key[0]].append((fits[key], elos[key]))
    found = {r["pool_id"]: (r["speakers"], r["spearman"]) for r in elo_strength_agreement(spark, small_dir).collect()}
    assert found.keys() == pools.keys()
    for pool, both in pools.items():
        ranks = [[1 + sum(other > value for other in values) for value in values] for values in zip(*both)]
        # Strengths that differ by rounding alone may share a rank in one fit only.
        assert found[pool] == (len(both), pytest.approx(np.corrcoef(ranks)[0, 1], abs=1e-3))
