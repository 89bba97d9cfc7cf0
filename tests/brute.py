"""Plain-Python statement of the season rules, row by row, used as a test oracle."""

from __future__ import annotations

import math
from collections import defaultdict

PLACEHOLDERS = {"speaker 1", "speaker 2"}


def valid_rooms(results):
    """{(pool, seq, round): {room_key: {team: place}}} for rooms that pass every check."""
    cols = ["pool_id", "seq", "round_number", "team_name", "team_result",
            "opp_1_name", "opp_1_result", "opp_2_name", "opp_2_result", "opp_3_name", "opp_3_result"]
    seen = set()
    rooms = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    sizes = {}
    for r in results:
        row = tuple(r.get(c) for c in cols) + (r.get("slug"), r.get("posted_at"))
        if row in seen:
            continue
        seen.add(row)
        members = [(r["team_name"], r["team_result"])]
        for i in (1, 2, 3):
            if r[f"opp_{i}_name"] is not None:
                members.append((r[f"opp_{i}_name"], r[f"opp_{i}_result"]))
        key = tuple(sorted(m[0] for m in members))
        rk = (r["pool_id"], r["seq"], r["round_number"])
        sizes[(rk, key)] = len(members)
        for name, place in members:
            rooms[rk][key][name].add(place)
    out = {}
    for rk, by_room in rooms.items():
        team_rooms = defaultdict(set)
        for key in by_room:
            for name in key:
                team_rooms[name].add(key)
        good = {}
        for key, places in by_room.items():
            ok = len(key) == 4 and len(set(key)) == 4
            for name in key:
                p = places[name]
                if len(p) != 1:
                    ok = False
                    continue
                (v,) = tuple(p)
                if v is None or not (1 <= v <= 4):
                    ok = False
                if len(team_rooms[name]) > 1:
                    ok = False
            if ok:
                good[key] = {n: next(iter(places[n])) for n in key}
        out[rk] = good
    return out


def expected(a, b, d):
    return 1.0 / (1.0 + math.pow(10.0, (b - a) / d)) if abs((b - a) / d) < 300 else (1.0 if b < a else 0.0)


def season(results, speakers, k=32.0, d=400.0, rounds=5, init=1500.0, initial=None):
    """Final ratings {(pool, key): elo} and the team history {(pool, seq, team): [r0..r5]}."""
    rooms = valid_rooms(results)
    roster = defaultdict(set)
    for r in speakers:
        if r["speaker_name"] is None:
            continue
        roster[(r["pool_id"], r["seq"])].add((r["team_name"], r["speaker_name"].lower()))
    ratings = dict(initial or {})
    history = {}
    by_pool = defaultdict(list)
    for (pool, seq) in roster:
        by_pool[pool].append(seq)
    for pool, seqs in by_pool.items():
        for seq in sorted(seqs):
            entries = roster[(pool, seq)]
            teams_of = defaultdict(set)
            for team, key in entries:
                teams_of[key].add(team)
            fresh = {key for key, ts in teams_of.items() if key in PLACEHOLDERS or len(ts) > 1}
            prior = {}
            for team, key in entries:
                v = ratings.get((pool, key)) if key not in fresh else None
                prior[key] = init if v is None else v
            team_members = defaultdict(list)
            for team, key in entries:
                team_members[team].append(key)
            elo = {t: sum(prior[k_] for k_ in ms) / len(ms) for t, ms in team_members.items()}
            hist = {t: [v] for t, v in elo.items()}
            for n in range(1, rounds + 1):
                change = {t: 0.0 for t in elo}
                for key, places in rooms.get((pool, seq, n), {}).items():
                    if not all(t in elo for t in key):
                        continue
                    for a in key:
                        c = 0.0
                        for b in key:
                            if a == b:
                                continue
                            s = 1.0 if places[a] < places[b] else 0.0
                            c += k * (s - expected(elo[a], elo[b], d))
                        change[a] = c
                elo = {t: elo[t] + change[t] for t in elo}
                for t in elo:
                    hist[t].append(elo[t])
            for t, h in hist.items():
                history[(pool, seq, t)] = h
            for team, key in entries:
                if key in fresh:
                    continue
                ratings[(pool, key)] = prior[key] + hist[team][-1] - hist[team][0]
    return ratings, history
