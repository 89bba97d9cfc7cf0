"""The season fold: hand-computed values, the plain-Python rules, and edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brute import season as brute_season
from conftest import records
from roomrank.operators.rating import block_fold, rate_season
from roomrank.operators.rooms import room_seats
from roomrank.plans import reports, season
from roomrank.plans.season import leaderboard_of, run_season, season_roster

RESULT_SCHEMA = (
    "pool_id bigint, seq bigint, slug string, idx int, team_name string, team_result int, round_number int, "
    "opp_1_name string, opp_1_result int, opp_2_name string, opp_2_result int, "
    "opp_3_name string, opp_3_result int, posted_at timestamp"
)
SPEAKER_SCHEMA = "pool_id bigint, seq bigint, idx int, team_name string, speaker_name string"
T0 = dt.datetime(2024, 1, 1)

# A made-up pool: one room per round, the same places in both tournaments.
GOLDEN_PLACES = {
    "Alpha": [1, 2, 1, 3, 1],
    "Bravo": [2, 1, 3, 1, 2],
    "Charlie": [3, 4, 2, 2, 4],
    "Delta": [4, 3, 4, 4, 3],
}
GOLDEN_ROSTER = {
    1: {"Alpha": ["ann", "ben"], "Bravo": ["cat", "dan"], "Charlie": ["eve", "fay"], "Delta": ["gus", "hal"]},
    2: {"Alpha": ["ann", "cat"], "Bravo": ["ben", "ivy"], "Charlie": ["eve", "gus"], "Delta": ["dan", "jon"]},
}
# Ratings after tournament 2, worked out by hand from the Elo rules (K = 32).
GOLDEN_AFTER_T2 = {
    400.0: {"ben": 1662.2973, "ann": 1658.8829, "cat": 1639.2724, "ivy": 1563.5178, "eve": 1450.2075,
            "dan": 1447.4263, "fay": 1442.0859, "gus": 1388.0871, "hal": 1379.9655, "jon": 1368.2572},
    32.0: {"ben": 1553.0280, "ann": 1572.1450, "cat": 1542.5344, "ivy": 1503.5746, "eve": 1448.8102,
           "dan": 1497.6129, "fay": 1452.8466, "gus": 1473.8209, "hal": 1477.8573, "jon": 1477.7702},
}


def room_rows(pool, seq, round_number, places, idx0=0):
    """Results rows of one room: every team's row lists the other three in name order."""
    teams = sorted(places)
    rows = []
    for i, team in enumerate(teams):
        opps = [t for t in teams if t != team]
        row = [pool, seq, "golden", idx0 + i, team, places[team], round_number]
        for o in opps:
            row += [o, places[o]]
        row += [None, None] * (3 - len(opps))
        rows.append(tuple(row) + (T0,))
    return rows


def golden_tables(spark):
    results, speakers = [], []
    for seq in (1, 2):
        for n in range(5):
            places = {t: p[n] for t, p in GOLDEN_PLACES.items()}
            results += room_rows(0, seq, n + 1, places, idx0=100 * n)
        i = 0
        for team, names in GOLDEN_ROSTER[seq].items():
            for name in names:
                speakers.append((0, seq, i, team, name))
                i += 1
    return spark.createDataFrame(results, RESULT_SCHEMA), spark.createDataFrame(speakers, SPEAKER_SCHEMA)


def ratings_dict(df):
    return {(r["pool_id"], r["speaker_name"]): r["speaker_elo"] for r in df.collect()}


@pytest.mark.parametrize("divisor", [400.0, 32.0])
def test_golden_season(spark, divisor):
    results, speakers = golden_tables(spark)
    seats, _ = room_seats(results)
    season = rate_season(spark, season_roster(speakers), seats, divisor=divisor)
    got = ratings_dict(season.ratings)
    assert len(got) == 10
    for name, value in GOLDEN_AFTER_T2[divisor].items():
        assert got[(0, name)] == pytest.approx(value, abs=1e-4)


def test_golden_team_history(spark):
    results, speakers = golden_tables(spark)
    seats, _ = room_seats(results)
    season = rate_season(spark, season_roster(speakers), seats)
    hist = {(r["seq"], r["team_name"]): r["history"] for r in season.team_history.collect()}
    assert hist[(1, "Alpha")][1] == pytest.approx(1548.0, abs=1e-4)
    assert hist[(1, "Delta")][5] == pytest.approx(1379.9655, abs=1e-4)
    assert hist[(2, "Delta")][0] == pytest.approx(1539.5845, abs=1e-4)
    assert hist[(2, "Alpha")][5] == pytest.approx(1649.0777, abs=1e-4)


def test_even_room_and_tie(spark):
    even = room_rows(0, 1, 1, {"A": 1, "B": 2, "C": 3, "D": 4})
    tied = room_rows(1, 1, 1, {"A": 1, "B": 1, "C": 3, "D": 4})
    results = spark.createDataFrame(even + tied, RESULT_SCHEMA)
    speakers = spark.createDataFrame(
        [(p, 1, i, t, f"{t.lower()}{p}") for p in (0, 1) for i, t in enumerate("ABCD")], SPEAKER_SCHEMA
    )
    seats, _ = room_seats(results)
    season = rate_season(spark, season_roster(speakers), seats, num_rounds=1)
    got = ratings_dict(season.ratings)
    assert [round(got[(0, f"{t}0")] - 1500, 6) for t in "abcd"] == [48.0, 16.0, -16.0, -48.0]
    assert [round(got[(1, f"{t}1")] - 1500, 6) for t in "abcd"] == [16.0, 16.0, -16.0, -48.0]


def test_placeholders_and_two_team_names(spark):
    results, speakers = golden_tables(spark)
    extra = spark.createDataFrame(
        [(0, 1, 90, "Alpha", "speaker 1"), (0, 2, 90, "Bravo", "speaker 1"),
         (0, 2, 91, "Charlie", "ANN")],
        SPEAKER_SCHEMA,
    )
    season, _ = run_season(spark, "", result_rows=results, speaker_rows=speakers.unionByName(extra))
    got = ratings_dict(season.ratings)
    assert (0, "speaker 1") not in got
    expected, _ = brute_season(records_of(results), records_of(speakers.unionByName(extra)))
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-6)
    board = leaderboard_of(season.ratings).collect()
    assert all(r["speaker_name"] not in ("speaker 1", "speaker 2") for r in board)


def records_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_season_matches_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    season, _ = run_season(spark, d)
    got = ratings_dict(season.ratings)
    expected, _ = brute_season(records(f"{d}/result_rows.parquet"), records(f"{d}/speaker_rows.parquet"))
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-6), key


def test_partition_count_does_not_matter(spark, small_dir):
    results = spark.read.parquet(f"{small_dir}/result_rows.parquet").repartition(13)
    speakers = spark.read.parquet(f"{small_dir}/speaker_rows.parquet").repartition(3)
    a, _ = run_season(spark, small_dir)
    b, _ = run_season(spark, small_dir, result_rows=results, speaker_rows=speakers)
    ra, rb = ratings_dict(a.ratings), ratings_dict(b.ratings)
    assert set(ra) == set(rb)
    assert all(ra[k] == pytest.approx(rb[k], abs=1e-9) for k in ra)


def test_empty_season(spark):
    results = spark.createDataFrame([], RESULT_SCHEMA)
    speakers = spark.createDataFrame([], SPEAKER_SCHEMA)
    season, _ = run_season(spark, "", result_rows=results, speaker_rows=speakers)
    assert season.ratings.count() == 0
    assert season.ratings.columns == ["pool_id", "speaker_name", "speaker_elo"]


def test_null_and_nan_ratings_never_top_the_board(spark):
    ratings = spark.createDataFrame(
        [(0, "a", 1600.0), (0, "b", float("nan")), (0, "c", None)], "pool_id bigint, speaker_name string, speaker_elo double"
    ).withColumn("speaker_elo", F.nanvl("speaker_elo", F.lit(None)))
    board = leaderboard_of(ratings).collect()
    assert [r["speaker_name"] for r in board] == ["a"]


def test_each_rating_is_written_once(spark, odd_dir):
    """A season writes one rating per credited appearance, whatever the number of speakers seen before."""
    seats, _ = room_seats(spark.read.parquet(f"{odd_dir}/result_rows.parquet"))
    roster = season_roster(spark.read.parquet(f"{odd_dir}/speaker_rows.parquet"))
    season = rate_season(spark, roster, seats)
    filed = spark.read.parquet(f"{season.path}/filed").filter("speaker_key is not null")
    assert filed.count() == roster.filter("stored").count() > season.ratings.count()


def test_changed_tables_are_rated_anew(spark, small_dir, tmp_path):
    """A table rewritten between two calls in one session changes the ratings; the best ones follow."""
    for name in ("result_rows", "speaker_rows", "prior_ratings", "aliases"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = season.season_ratings(spark, str(tmp_path)).count()
    roster = spark.read.parquet(f"{small_dir}/speaker_rows.parquet").filter("speaker_name < 'm'")
    roster.write.mode("overwrite").parquet(f"{tmp_path}/speaker_rows.parquet")
    ratings = season.season_ratings(spark, str(tmp_path))
    assert 0 < ratings.count() < before
    top = season.top_speakers_per_pool(spark, str(tmp_path), top=2).collect()
    kept = [r for r in ratings.collect() if r["speaker_elo"] is not None and r["speaker_name"] not in ("speaker 1", "speaker 2")]
    want = {
        (r["pool_id"], r["speaker_name"]) for r in kept
        if sum(o["pool_id"] == r["pool_id"] and o["speaker_elo"] > r["speaker_elo"] for o in kept) < 2
    }
    assert {(r["pool_id"], r["speaker_name"]) for r in top} == want


def test_biggest_movers(spark, small_dir):
    """Each tournament's largest gains and losses, ties by name, from a plain sort of all changes."""
    run, _ = season.run_season(spark, small_dir)
    changes = {}
    for r in run.speaker_history.collect():
        changes.setdefault((r["pool_id"], r["seq"]), []).append((r["elo"] - r["prior_elo"], r["speaker_name"]))
    want = set()
    for key, rows in changes.items():
        for direction, sign in (("up", -1), ("down", 1)):
            best = sorted(rows, key=lambda x: (sign * x[0], x[1]))[:3]
            want |= {(*key, direction, i + 1, name) for i, (_, name) in enumerate(best)}
    found = reports.biggest_movers(spark, small_dir, top=3)
    assert {tuple(r)[:5] for r in found.collect()} == want
    assert "WindowGroupLimit" in found._jdf.queryExecution().toString()


def test_a_step_leaves_one_folder(spark, small_dir):
    """Files grow with the number of steps: no step opens a folder for each later one."""
    season, _ = run_season(spark, small_dir)
    steps = spark.read.parquet(f"{season.path}/_roster").agg(F.max("step")).first()[0]
    assert sorted(os.listdir(f"{season.path.removeprefix('file:')}/filed")) == sorted(f"step={s}" for s in range(steps + 1))


def test_steps_do_not_grow_with_tournaments(spark, small_dir):
    """A pool of many small tournaments is rated in one step."""
    results, speakers = golden_tables(spark)
    many = F.explode(F.sequence(F.lit(0), F.lit(29))).alias("n")
    later = lambda df: df.select("*", many).withColumn("seq", F.col("seq") + 10 * F.col("n")).drop("n")
    season, _ = run_season(spark, "", result_rows=later(results), speaker_rows=later(speakers))
    assert sorted(os.listdir(f"{season.path.removeprefix('file:')}/filed")) == ["step=0", "step=1"]
    expected, _ = brute_season(records_of(later(results)), records_of(later(speakers)))
    assert ratings_dict(season.ratings) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("block_rows", [25, 150])
def test_blocks_do_not_change_ratings(spark, odd_dir, block_rows):
    """Small blocks, and tournaments larger than one, give the same ratings as one block."""
    results, speakers = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("result_rows", "speaker_rows"))
    season = rate_season(spark, season_roster(speakers), room_seats(results)[0], block_rows=block_rows)
    assert spark.read.parquet(f"{season.path}/_roster").select("large").distinct().count() == 2
    expected, _ = brute_season(records_of(results), records_of(speakers))
    assert ratings_dict(season.ratings) == pytest.approx(expected, abs=1e-6)


def test_roster_keys_take_one_shuffle(spark):
    """Repeated roster rows and names on two teams are found after a single shuffle by speaker."""
    roster = season_roster(spark.createDataFrame([(0, 1, 0, "A", "Ann")], SPEAKER_SCHEMA))
    assert roster._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_a_block_is_rated_from_roster_rows_and_seats():
    """Teams are put together in the task; a room with a team that has no roster doesn't count."""
    roster = pa.table({
        "pool_id": [0] * 5, "seq": [1] * 5, "team_name": ["A", "A", "B", "C", "D"], "turn": [1] * 5,
        "speaker_key": ["ann", "amy", "bo", "cy", "di"], "stored": [True] * 5, "elo": pa.array([None] * 5, "double"),
        "next_step": pa.array([0] * 5, "int32"), "_k": [32.0] * 5, "_divisor": [400.0] * 5,
    })
    seats = pa.table({
        "pool_id": [0] * 8, "turn": [1] * 8, "team_name": [*"DCBA", *"ABCX"], "round_number": [1] * 4 + [2] * 4,
        "room_id": ["r"] * 8, "place": [4, 3, 2, 1, 1, 2, 3, 4],
    })
    rated = {t["team_name"]: t for t in block_fold(["pool_id"], 2, 1500.0)(roster, seats).to_pylist()}
    assert {name: t["history"] for name, t in rated.items()} == {
        "A": [1500, 1548, 1548], "B": [1500, 1516, 1516], "C": [1500, 1484, 1484], "D": [1500, 1452, 1452],
    }
    assert [s["speaker_key"] for s in rated["A"]["_speakers"]] == ["ann", "amy"]
