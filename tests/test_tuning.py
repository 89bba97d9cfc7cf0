"""Parameter tuning: the chosen variant per pool, and the leaderboard rerated under it."""

from __future__ import annotations

import os

import pytest

from brute import season as brute_season
from conftest import records
from roomrank.plans import reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tuned_choice_and_default_score(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    _, losses = reports.tuning_run(spark, d)
    scores = {}
    for r in losses.collect():
        scores.setdefault(r["pool_id"], {})[(r["k"], r["divisor"])] = r["log_loss"]
    tuned = {r["pool_id"]: r for r in reports.tune_elo_parameters(spark, d).collect()}
    assert set(tuned) == set(scores)
    for pool, by_variant in scores.items():
        assert len(by_variant) == len(reports.TUNE_K) * len(reports.TUNE_D)
        row = tuned[pool]
        assert row["log_loss"] == pytest.approx(min(by_variant.values()), abs=1e-12)
        assert by_variant[(row["best_k"], row["best_d"])] == pytest.approx(row["log_loss"], abs=1e-12)
    # The default variant of the tuning run scores exactly as the default season does.
    default = {r["pool_id"]: r["log_loss"] for r in reports.prediction_log_loss(spark, d).collect()}
    for pool, row in tuned.items():
        assert row["default_log_loss"] == pytest.approx(default[pool], abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rerate_matches_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    results, speakers = records(f"{d}/result_rows.parquet"), records(f"{d}/speaker_rows.parquet")
    rows = reports.pool_parameter_rerate(spark, d).collect()
    assert rows
    default, _ = brute_season(results, speakers)
    by_variant = {}
    for r in rows:
        variant = (r["best_k"], r["best_d"])
        if variant not in by_variant:
            by_variant[variant], _ = brute_season(results, speakers, k=float(variant[0]), d=float(variant[1]))
        key = (r["pool_id"], r["speaker_name"])
        assert r["tuned_elo"] == pytest.approx(by_variant[variant][key], abs=1e-6), key
        assert r["default_elo"] == pytest.approx(default[key], abs=1e-6), key
    board_keys = {(r["pool_id"], r["speaker_name"]) for r in rows}
    expected_keys = {
        key for key, elo in default.items()
        if elo is not None and key[1] not in ("speaker 1", "speaker 2")
    }
    assert board_keys == expected_keys
    for pool in {r["pool_id"] for r in rows}:
        mine = [r for r in rows if r["pool_id"] == pool]
        for r in mine:
            assert r["tuned_position"] == 1 + sum(o["tuned_elo"] > r["tuned_elo"] for o in mine)
            assert r["default_position"] == 1 + sum(o["default_elo"] > r["default_elo"] for o in mine)
            assert r["position_change"] == r["default_position"] - r["tuned_position"]


def test_last_digits_do_not_decide_ties(spark):
    losses = spark.createDataFrame([(7, 32, 400, 0.68), (7, 16, 200, 0.68 + 1e-15), (7, 24, 200, 0.69)], "pool_id bigint, k int, divisor int, log_loss double")
    assert [(r["k"], r["divisor"]) for r in reports.best_variants(losses).collect()] == [(16, 200)]
