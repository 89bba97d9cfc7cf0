"""Expected against actual places, recomputed from the plain-Python rules."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from brute import expected, valid_rooms
from brute import season as brute_season
from conftest import records
from roomrank.plans import reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_place_surplus_matches_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    results, speakers = records(f"{d}/result_rows.parquet"), records(f"{d}/speaker_rows.parquet")
    _, history = brute_season(results, speakers)
    per_team = defaultdict(list)
    for (pool, seq, rnd), rooms in valid_rooms(results).items():
        if not 1 <= rnd <= 5:
            continue
        for places in rooms.values():
            teams = list(places)
            if not all((pool, seq, t) in history for t in teams):
                continue
            pre = {t: history[(pool, seq, t)][rnd - 1] for t in teams}
            for t in teams:
                want = 1 + sum(expected(pre[o], pre[t], 400.0) for o in teams if o != t)
                per_team[(pool, seq, t)].append((want, places[t]))
    got = {(r["pool_id"], r["seq"], r["team_name"]): r for r in reports.team_place_surplus(spark, d).collect()}
    assert got and set(got) == set(per_team)
    for key, rows in per_team.items():
        r = got[key]
        exp_place = sum(w for w, _ in rows) / len(rows)
        mean_place = sum(p for _, p in rows) / len(rows)
        assert r["rounds"] == len(rows)
        assert r["expected_place"] == pytest.approx(exp_place, abs=1e-9), key
        assert r["mean_place"] == pytest.approx(mean_place, abs=1e-12), key
        assert r["place_surplus"] == pytest.approx(exp_place - mean_place, abs=1e-9), key


def brute_pairs(results, speakers):
    """{(pool, seq): [(p, s), ...]} over ordered pairs of valid rooms of four rated teams."""
    _, history = brute_season(results, speakers)
    out = defaultdict(list)
    for (pool, seq, rnd), rooms in valid_rooms(results).items():
        if not 1 <= rnd <= 5:
            continue
        for places in rooms.values():
            teams = list(places)
            if not all((pool, seq, t) in history for t in teams):
                continue
            pre = {t: history[(pool, seq, t)][rnd - 1] for t in teams}
            for a in teams:
                for b in teams:
                    if a != b:
                        out[(pool, seq)].append((expected(pre[a], pre[b], 400.0), float(places[a] < places[b])))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tournament_predictability_matches_rules(spark, data_root, folder):
    import math

    d = os.path.join(data_root, folder)
    pairs = brute_pairs(records(f"{d}/result_rows.parquet"), records(f"{d}/speaker_rows.parquet"))
    got = {(r["pool_id"], r["seq"]): r for r in reports.tournament_predictability(spark, d).collect()}
    assert got and set(got) == set(pairs)
    for key, ps in pairs.items():
        q = [min(max(p, 1e-15), 1 - 1e-15) for p, _ in ps]
        ll = -sum(s * math.log(x) + (1 - s) * math.log(1 - x) for x, (_, s) in zip(q, ps)) / len(ps)
        brier = sum((s - p) ** 2 for p, s in ps) / len(ps)
        assert got[key]["pairs"] == len(ps)
        assert got[key]["log_loss"] == pytest.approx(ll, abs=1e-9), key
        assert got[key]["brier"] == pytest.approx(brier, abs=1e-9), key
    # Weighted by pairs, the tournament scores make up the pool score.
    pools = {r["pool_id"]: r for r in reports.prediction_log_loss(spark, d).collect()}
    for pool, r in pools.items():
        mine = [g for (p, _), g in got.items() if p == pool]
        total = sum(g["pairs"] for g in mine)
        assert total == r["pairs"]
        assert sum(g["log_loss"] * g["pairs"] for g in mine) / total == pytest.approx(r["log_loss"], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_seed_forecast_matches_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    results, speakers = records(f"{d}/result_rows.parquet"), records(f"{d}/speaker_rows.parquet")
    _, history = brute_season(results, speakers)
    per_team = defaultdict(list)
    for (pool, seq, rnd), rooms in valid_rooms(results).items():
        if not 1 <= rnd <= 5:
            continue
        for places in rooms.values():
            teams = list(places)
            if not all((pool, seq, t) in history for t in teams):
                continue
            seed = {t: history[(pool, seq, t)][0] for t in teams}
            for t in teams:
                want = 1 + sum(expected(seed[o], seed[t], 400.0) for o in teams if o != t)
                per_team[(pool, seq, t)].append((want, places[t]))
    got = {(r["pool_id"], r["seq"], r["team_name"]): r for r in reports.team_strength_forecast(spark, d).collect()}
    assert got and set(got) == set(per_team)
    for key, rows in per_team.items():
        r = got[key]
        forecast = sum(w for w, _ in rows) / len(rows)
        mean_place = sum(p for _, p in rows) / len(rows)
        assert r["seed_elo"] == pytest.approx(history[key][0], abs=1e-9), key
        assert r["rounds"] == len(rows)
        assert r["forecast_place"] == pytest.approx(forecast, abs=1e-9), key
        assert r["forecast_error"] == pytest.approx(mean_place - forecast, abs=1e-9), key
