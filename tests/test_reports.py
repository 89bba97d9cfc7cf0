"""Reports and audits equal plain-Python statements of what they return, over whole small tables."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean, stdev

import pytest

from brute import PLACEHOLDERS, expected, valid_rooms
from brute import season as brute_season
from conftest import records
from roomrank.plans import analytics, reports, season, staged


class Stated:
    """One folder's tables and its season, replayed row by row."""

    def __init__(self, folder: str):
        self.dir = folder
        self.results = records(f"{folder}/result_rows.parquet")
        self.speakers = records(f"{folder}/speaker_rows.parquet")
        self.ratings, self.history = brute_season(self.results, self.speakers)
        self.teams_of = defaultdict(set)
        for r in self.speakers:
            if r["speaker_name"] is not None:
                self.teams_of[r["pool_id"], r["seq"], r["speaker_name"].lower()].add(r["team_name"])
        #: Per stored speaker: (seq, rating before or None, rating after, team) of each tournament in order.
        self.careers = defaultdict(list)
        for (pool, seq, key), teams in sorted(self.teams_of.items()):
            if key not in PLACEHOLDERS and len(teams) == 1:
                steps, rated = self.careers[pool, key], self.history[pool, seq, *teams]
                before = steps[-1][2] if steps else None
                steps.append((seq, before, (1500.0 if before is None else before) + rated[-1] - rated[0], *teams))
        #: Per valid room of four rated teams in a rated round: team -> (place, rating before, rating after).
        self.rooms = {}
        for (pool, seq, n), rooms in valid_rooms(self.results).items():
            for names, places in rooms.items():
                if 1 <= n <= 5 and all((pool, seq, t) in self.history for t in names):
                    self.rooms[pool, seq, n, names] = {t: (places[t], *self.history[pool, seq, t][n - 1 : n + 1]) for t in names}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stated(request, data_root) -> Stated:
    return Stated(os.path.join(data_root, request.param))


def check(frame, keys: int, wanted: dict[tuple, tuple]) -> None:
    """The first ``keys`` columns name each row once; all rows and values are as ``wanted``."""
    rows = [tuple(row) for row in frame.collect()]
    found = {row[:keys]: row[keys:] for row in rows}
    assert len(found) == len(rows)
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        for a, b in zip(found[key], values, strict=True):
            assert a == (pytest.approx(b, abs=1e-6) if isinstance(b, float) else b), key


def snapshots(stated: Stated) -> dict[tuple, tuple]:
    seqs = defaultdict(set)
    for r in stated.results + stated.speakers:
        seqs[r["pool_id"]].add(r["seq"])
    out = {}
    for (pool, key), steps in stated.careers.items():
        after = {step[0]: step[2] for step in steps}
        elo = None
        for seq in sorted(seqs[pool]):
            elo = after.get(seq, elo)
            out[pool, seq, key] = (elo, seq in after)
    return out


def test_rating_snapshots(spark, stated):
    check(reports.rating_snapshots(spark, stated.dir), 3, snapshots(stated))


def test_rating_snapshots_are_spread_out_last(spark, stated):
    """Only ratings that changed are shuffled, not a row for every speaker and tournament."""
    plan = reports.rating_snapshots(spark, stated.dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("Generate posexplode")[0] and "Generate posexplode" in plan


def test_rank_history(spark, stated):
    boards = defaultdict(list)
    wanted = snapshots(stated)
    for (pool, seq, _), (elo, _) in wanted.items():
        if elo is not None:
            boards[pool, seq].append(elo)
    rows = reports.rank_history(spark, stated.dir).collect()
    assert sorted((r.pool_id, r.seq, r.speaker_name) for r in rows) == sorted(k for k, v in wanted.items() if v[1])
    for r in rows:
        board = boards[r.pool_id, r.seq]
        assert r.elo == pytest.approx(wanted[r.pool_id, r.seq, r.speaker_name][0], abs=1e-6)
        assert r.rated == len(board)
        # Ratings that differ by rounding alone may stand in either order.
        assert sum(x > r.elo + 1e-6 for x in board) < r["rank"] <= max(1, sum(x > r.elo - 1e-6 for x in board))


def test_rating_volatility(spark, stated):
    wanted = {}
    for key, steps in stated.careers.items():
        changes = [after - (1500.0 if before is None else before) for _, before, after, _ in steps]
        if len(changes) > 1:
            wanted[key] = (len(changes), mean(changes), stdev(changes), max(map(abs, changes)))
    check(reports.rating_volatility(spark, stated.dir), 2, wanted)


def test_speaker_career_summary(spark, stated):
    members = defaultdict(set)
    for (pool, key), steps in stated.careers.items():
        for seq, _, _, team in steps:
            members[pool, seq, team].add(key)
    wanted = {}
    for (pool, key), steps in stated.careers.items():
        mates = set().union(*(members[pool, seq, team] for seq, _, _, team in steps)) - {key}
        wanted[pool, key] = (len(steps), steps[0][0], steps[-1][0], max(s[2] for s in steps), stated.ratings[pool, key], len(mates))
    check(reports.speaker_career_summary(spark, stated.dir), 2, wanted)


def test_tournament_strength(spark, stated):
    seeds, known = defaultdict(list), defaultdict(list)
    for (pool, seq, _), rated in stated.history.items():
        seeds[pool, seq].append(rated[0])
    for (pool, _), steps in stated.careers.items():
        for seq, before, _, _ in steps:
            known[pool, seq].append(before is not None)
    rows = {(r.pool_id, r.seq): r for r in reports.tournament_strength(spark, stated.dir).collect()}
    assert rows.keys() == seeds.keys()
    for key, row in rows.items():
        assert (row.teams, row.mean_seed, row.max_seed) == (len(seeds[key]), pytest.approx(mean(seeds[key])), pytest.approx(max(seeds[key])))
        if known[key]:
            assert row.rated_share == pytest.approx(mean(known[key]))


def test_team_history_export(spark, stated):
    wanted = {}
    for key, rated in stated.history.items():
        steps = [x for a, b in zip(rated, rated[1:]) for x in (b - a, b)]
        wanted[key] = (rated[0], *steps, rated[-1] - rated[0])
    check(reports.team_history_export(spark, stated.dir), 3, wanted)


def test_calibration_table(spark, stated):
    bins = defaultdict(list)
    for room in stated.rooms.values():
        for a in room.values():
            for b in room.values():
                if a is not b:
                    p = expected(a[1], b[1], 400.0)
                    bins[min(9, math.floor(10 * p + 1e-12))].append((p, float(a[0] < b[0])))
    check(reports.calibration_table(spark, stated.dir), 1, {(k,): (len(v), mean(p for p, _ in v), mean(s for _, s in v)) for k, v in bins.items()})


def test_upset_report(spark, stated):
    wanted = {}
    for (pool, seq, n, _), room in stated.rooms.items():
        first = [t for t, (place, _, _) in room.items() if place == 1]
        others = [elo for t, (_, elo, _) in room.items() if t not in first]
        if len(first) == 1 and room[first[0]][1] < min(others) - 1e-9:
            elo = room[first[0]][1]
            wanted[pool, seq, n, first[0]] = (elo, max(others), max(others) - elo)
    check(reports.upset_report(spark, stated.dir), 4, wanted)


def test_room_balance_audit(spark, stated):
    wanted = Counter()
    for (pool, seq, n, _), room in stated.rooms.items():
        ties = sum(a[0] == b[0] for a, b in combinations(room.values(), 2))
        wanted[pool, seq, n, ties, round(sum(after - before for _, before, after in room.values()), 5) + 0.0] += 1
    rows = reports.room_balance_audit(spark, stated.dir).collect()
    assert all(r.balanced for r in rows)
    assert Counter((r.pool_id, r.seq, r.round_number, r.tied_pairs, round(r.change_sum, 5) + 0.0) for r in rows) == wanted


def test_approx_rating_percentiles(spark, stated):
    pools = defaultdict(list)
    for (pool, _), elo in stated.ratings.items():
        pools[pool].append(elo)
    rows = reports.approx_rating_percentiles(spark, stated.dir).collect()
    assert sorted((r.pool_id, r.q) for r in rows) == sorted((pool, q) for pool in pools for q in (0.1, 0.5, 0.9))
    for r in rows:
        elos = pools[r.pool_id]
        low, high = sum(x < r.value - 1e-6 for x in elos) + 1, sum(x <= r.value + 1e-6 for x in elos)
        wanted, slack = math.ceil(r.q * len(elos)), 0.01 * len(elos) + 1
        assert low <= high and low - slack <= wanted <= high + slack


def keys_of(stated: Stated) -> dict[int, dict[str, set]]:
    """Per pool, each speaker key with the tournaments it stands in."""
    out = defaultdict(lambda: defaultdict(set))
    for pool, seq, key in stated.teams_of:
        out[pool][key].add(seq)
    return out


def test_alias_candidates(spark, stated):
    wanted = {}
    for pool, keys in keys_of(stated).items():
        groups = defaultdict(list)
        for key in keys:
            plain = "".join(c for c in unicodedata.normalize("NFKD", key) if not unicodedata.combining(c))
            groups[" ".join(plain.split())].append(key)
        for group in groups.values():
            for a, b in combinations(sorted(group), 2):
                wanted[pool, a, b] = (len(keys[a]), len(keys[b]))
    check(analytics.alias_candidates(spark, stated.dir), 3, wanted)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b))


def test_near_duplicate_names(spark, stated):
    wanted = {}
    for pool, keys in keys_of(stated).items():
        for a, b in combinations(sorted(k for k in keys if len(k) >= 5), 2):
            if abs(len(a) - len(b)) < 2 and one_edit_apart(a, b):
                wanted[pool, a, b] = ()
    check(analytics.near_duplicate_names(spark, stated.dir), 3, wanted)


def test_frequent_speakers_approx(spark, stated):
    counts = {(pool, key): len(seqs) for pool, keys in keys_of(stated).items() for key, seqs in keys.items()}
    total = len({(r["pool_id"], r["seq"]) for r in stated.speakers})
    found = {(r.pool_id, r.speaker_name): r.appearances for r in analytics.frequent_speakers_approx(spark, stated.dir).collect()}
    assert {k for k, n in counts.items() if n >= 0.001 * total} <= found.keys()
    assert all(counts[k] >= 0.0005 * total and counts[k] - 0.0005 * total <= n <= counts[k] for k, n in found.items())


def test_speaker_components(spark, stated):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def link(found):
        for other in found[1:]:
            a, b = sorted((root(found[0]), root(other)))
            parent[b] = a

    members = defaultdict(list)
    for (pool, seq, key), teams in stated.teams_of.items():
        if key not in PLACEHOLDERS:
            root((pool, key))
            for team in teams:
                members[pool, seq, team].append((pool, key))
    for team in members.values():
        link(team)
    for (pool, seq, _), rooms in valid_rooms(stated.results).items():
        for names in rooms:
            link([key for team in names for key in members.get((pool, seq, team), [])] or [None])
    parent.pop(None, None)
    sizes = Counter(root(x) for x in list(parent))
    check(analytics.speaker_components(spark, stated.dir), 2, {x: (root(x)[1], sizes[root(x)]) for x in list(parent)})


def test_read_staged_tables(spark, stated):
    columns = ["pool_id", "seq", "slug", "team_name", "team_result", "round_number", *(f"opp_{i}_{x}" for i in (1, 2, 3) for x in ("name", "result"))]
    usable = [r for r in stated.results if r["team_name"] is not None and (r["round_number"] or 0) >= 1 and r["team_result"] in (None, 1, 2, 3, 4)]
    found = staged.read_staged_results(spark, stated.dir)
    assert found.columns == columns
    assert Counter(map(tuple, found.collect())) == Counter(tuple(r[c] for c in columns) for r in usable)
    wanted = {(pool, seq, team, key): (len(teams) > 1,) for (pool, seq, key), teams in stated.teams_of.items() for team in teams}
    check(staged.read_staged_roster(spark, stated.dir), 4, wanted)


def test_write_staged(spark, stated):
    tables = {"results": stated.results, "roster": stated.speakers}
    wanted = Counter((r["pool_id"], r["seq"], name) for name, rows in tables.items() for r in rows)
    check(staged.write_staged(spark, stated.dir), 3, {key: (n,) for key, n in wanted.items()})


def test_rejects_report(spark, stated):
    good = valid_rooms(stated.results)
    wanted = {(pool, seq, "two_teams", key): () for (pool, seq, key), teams in stated.teams_of.items() if len(teams) > 1}
    for r in stated.results:
        teams = tuple(sorted(t for t in (r["team_name"], *(r[f"opp_{i}_name"] for i in (1, 2, 3))) if t is not None))
        if teams not in good[r["pool_id"], r["seq"], r["round_number"]]:
            wanted[r["pool_id"], r["seq"], "invalid_room", " | ".join(teams)] = ()
    for r in records(f"{stated.dir}/tournaments.parquet"):
        url = (r["url"] or "").strip()
        start = r"https://[^/]*/[A-Za-z-]" if "tabbie" in url else r"https://[A-Za-z-]"
        if not re.match(start, url):
            wanted[r["pool_id"], r["seq"], "unusable_line", str(r["line_id"])] = ()
    check(analytics.rejects_report(spark, stated.dir), 4, wanted)


def stored_files(path) -> dict[str, int]:
    return {str(file): file.stat().st_mtime_ns for file in path.rglob("part-*")}


def test_rewriting_one_tournament(spark, small_dir, tmp_path):
    results, roster = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("result_rows", "speaker_rows"))
    staged.write_staged_tables(results, roster, str(tmp_path))
    before = stored_files(tmp_path)
    pool, seq = results.select("pool_id", "seq").orderBy("pool_id", "seq").first()
    one = f"pool_id = {pool} AND seq = {seq}"
    staged.write_staged_tables(results.filter(one).limit(3), roster.filter(one), str(tmp_path))
    after = stored_files(tmp_path)
    assert {f for f in before if f"/pool_id={pool}/seq={seq}/" not in f} == before.keys() & after.keys()
    assert all(before[f] == after[f] for f in before.keys() & after.keys())
    stored = staged.read_staged_store(spark, str(tmp_path), "results")
    assert stored.filter(one).count() == 3
    rest = results.filter(f"NOT ({one})")
    assert stored.filter(f"NOT ({one})").select(rest.columns).exceptAll(rest).isEmpty()
    assert stored.count() == rest.count() + 3


def test_large_tournament_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(200_000, numPartitions=8).selectExpr("if(id % 100 = 0, 2, 1) AS pool_id", "1 AS seq", "uuid() AS team_name")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        staged.write_staged_tables(rows, rows.limit(1), str(tmp_path))
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "results/pool_id=1").rglob("part-*"))) > 1
    assert len(list((tmp_path / "results/pool_id=2").rglob("part-*"))) == 1


def test_season_ratings_with_aliases(spark, stated):
    aliased = [row.asDict() for row in staged.apply_aliases(spark, stated.dir).collect()]
    ratings, _ = brute_season(stated.results, aliased)
    check(season.season_ratings_with_aliases(spark, stated.dir), 2, {key: (elo,) for key, elo in ratings.items()})
