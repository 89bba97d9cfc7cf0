"""Corrected rosters and left-out tournaments against plain-Python statements over whole tables."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from brute import PLACEHOLDERS
from brute import season as brute_season
from conftest import records
from roomrank.plans.corrections import one_person_each, repair_team_names, unify_speaker_names
from roomrank.plans.master import master_table_export
from roomrank.plans.reports import rating_distribution, rating_uncertainty


@pytest.fixture(scope="module")
def tables(odd_dir):
    return {name: records(f"{odd_dir}/{name}.parquet") for name in ("result_rows", "speaker_rows", "aliases")}


def by_speaker(df):
    return {(r["pool_id"], r["speaker_name"]): r for r in df.collect()}


def test_rating_uncertainty(spark, odd_dir, tables):
    results, speakers = tables["result_rows"], tables["speaker_rows"]
    seqs = defaultdict(set)
    for row in results + speakers:
        seqs[row["pool_id"]].add(row["seq"])
    part = {(pool, seq): n % 10 for pool, found in seqs.items() for n, seq in enumerate(sorted(found))}
    without = [brute_season(*([r for r in rows if part[r["pool_id"], r["seq"]] != g] for rows in (results, speakers)))[0] for g in range(10)]
    whole, _ = brute_season(results, speakers)
    got = by_speaker(rating_uncertainty(spark, odd_dir))
    assert set(got) == set(whole)
    for key, row in got.items():
        parts = min(10, len(seqs[key[0]]))
        elos = [without[g].get(key, 1500.0) for g in range(parts)]
        mean = sum(elos) / parts
        error = ((parts - 1) / parts * sum((elo - mean) ** 2 for elo in elos)) ** 0.5 if parts > 1 else None
        assert row["std_error"] == (None if error is None else pytest.approx(error, abs=2e-6))
        assert [row["speaker_elo"], row["low_elo"], row["high_elo"]] == pytest.approx([whole[key], min(elos), max(elos)], abs=1e-6)


def test_rating_distribution(spark, odd_dir, tables):
    whole, _ = brute_season(tables["result_rows"], tables["speaker_rows"])
    want = Counter((pool, 50.0 * (round(elo, 6) // 50)) for (pool, _), elo in whole.items())
    assert {(r["pool_id"], r["bin_low"]): r["speakers"] for r in rating_distribution(spark, odd_dir).collect()} == want


def tidy(name):
    return re.sub(r"\s+", " ", (name or "").lower()).strip()


def norm(name):
    return tidy("".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)))


def persons_of(speakers, aliases):
    """{(pool, tidied name): person}, by joining groups one entry at a time."""
    group, on_rosters, chosen = {}, defaultdict(set), set()
    for row in speakers:
        if name := tidy(row["speaker_name"]):
            group.setdefault((row["pool_id"], norm(name)), {name}).add(name)
            on_rosters[row["pool_id"], name].add(row["seq"])
    for row in aliases:
        pool, names = row["pool_id"], [tidy(row["alias"]), tidy(row["speaker_name"])]
        if all(names):
            for name in names:
                group.setdefault((pool, norm(name)), {name}).add(name)
            if not PLACEHOLDERS & {norm(name) for name in names}:
                merged = group[pool, norm(names[0])] | group[pool, norm(names[1])]
                group |= {(pool, norm(name)): merged for name in merged}
                if names[0] != names[1]:
                    chosen.add((pool, names[1]))
    found = {}
    for (pool, key), names in group.items():
        best = min([n for n in names if (pool, n) in chosen] or names, key=lambda n: (-len(on_rosters[pool, n]), n))
        found |= {(pool, name): key if key in PLACEHOLDERS else best for name in names if norm(name) == key}
    return found


def test_unify_speaker_names(spark, odd_dir, tables):
    persons = persons_of(tables["speaker_rows"], tables["aliases"])
    corrected = [row | {"speaker_name": persons[row["pool_id"], tidy(row["speaker_name"])]} for row in tables["speaker_rows"] if tidy(row["speaker_name"])]
    ratings, _ = brute_season(tables["result_rows"], corrected)
    want = {}
    for row in tables["speaker_rows"]:
        person = persons.get((row["pool_id"], tidy(row["speaker_name"])))
        if person and person not in PLACEHOLDERS:
            want[row["pool_id"], row["speaker_name"].lower()] = person
    got = by_speaker(unify_speaker_names(spark, odd_dir))
    assert {key: row["person"] for key, row in got.items()} == want
    for (pool, _), row in got.items():
        elo = ratings.get((pool, row["person"]))
        assert row["speaker_elo"] == (None if elo is None else pytest.approx(elo, abs=1e-6))


def test_names_chain_and_stay(spark):
    """Made-up spellings: accents, alias entries and spaces link four names of one person; placeholders link nobody."""
    rows = [(1, 1, "José  Diaz"), (1, 2, "jose diaz"), (1, 3, "pepe"), (1, 4, "J. Díaz"), (1, 1, "Speaker  1"), (1, 2, "other"), (2, 1, "pepe"), (1, 5, " "), (1, 5, None)]
    entries = [(1, "Pepe", "J. Díaz"), (1, "jose diaz", "pepe"), (1, "speaker 1", "other"), (1, "other", "Other")]
    speakers = spark.createDataFrame(rows, "pool_id bigint, seq bigint, speaker_name string")
    aliases = spark.createDataFrame(entries, "pool_id bigint, alias string, speaker_name string")
    got = {(r["pool_id"], r["name"]): r["person"] for r in one_person_each(speakers, aliases).collect()}
    assert got == {
        (1, "josé diaz"): "j. díaz", (1, "jose diaz"): "j. díaz", (1, "pepe"): "j. díaz", (1, "j. díaz"): "j. díaz",
        (1, "speaker 1"): "speaker 1", (1, "other"): "other", (2, "pepe"): "pepe",
    }
    again = speakers.sparkSession.createDataFrame([(pool, seq, got.get((pool, tidy(name)))) for pool, seq, name in rows], speakers.schema)
    second = {(r["pool_id"], r["name"]): r["person"] for r in one_person_each(again, aliases).collect()}
    assert all(second[pool, person] == person for (pool, _), person in got.items())


def test_repair_team_names(spark, odd_dir, tables):
    results, speakers = tables["result_rows"], tables["speaker_rows"]
    names = defaultdict(set)
    for row in results:
        names[row["pool_id"], row["seq"]] |= {row[c] for c in ("team_name", "opp_1_name", "opp_2_name", "opp_3_name") if row[c] is not None}

    def repaired(row):
        known = names[row["pool_id"], row["seq"]]
        alike = [name for name in known if tidy(name) == tidy(row["team_name"])]
        return alike[0] if row["team_name"] not in known and len(alike) == 1 else row["team_name"]

    corrected = [row | {"team_name": repaired(row)} for row in speakers]
    assert sum(a["team_name"] != b["team_name"] for a, b in zip(corrected, speakers))
    want, before = brute_season(results, corrected)[0], brute_season(results, speakers)[0]
    got = by_speaker(repair_team_names(spark, odd_dir))
    assert set(got) == set(want)
    for key, row in got.items():
        assert row["speaker_elo"] == pytest.approx(want[key], abs=1e-6)
        assert row["uncorrected_elo"] == (pytest.approx(before[key], abs=1e-6) if key in before else None)


def test_master_table_of_a_whole_season(spark, odd_dir, tables):
    """Each column holds the ratings of a season that ends with its tournament."""
    results, speakers = tables["result_rows"], tables["speaker_rows"]
    seqs = defaultdict(set)
    for row in results + speakers:
        seqs[row["pool_id"]].add(row["seq"])
    got = by_speaker(master_table_export(spark, odd_dir))
    for n in range(max(map(len, seqs.values()))):
        last = {pool: sorted(found)[n] for pool, found in seqs.items() if n < len(found)}
        ratings, _ = brute_season(*([r for r in rows if r["seq"] <= last.get(r["pool_id"], -1)] for rows in (results, speakers)))
        for key, row in got.items():
            assert row[f"elo_{n + 1}"] == (pytest.approx(ratings[key], abs=1e-6) if key in ratings else None)
