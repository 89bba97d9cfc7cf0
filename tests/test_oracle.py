"""Queries whose result SQL can state exactly, compared with DuckDB running that SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from roomrank.plans import analytics, manifest, pages, rounds, staged

TABLES = ("tournaments", "tab_pages", "result_rows", "speaker_rows", "prior_ratings", "aliases")

CASES = {
    "classify_source": (manifest.classify_source, manifest.SOURCE_PER_LINE_SQL),
    "tournament_slug": (manifest.tournament_slug, manifest.SLUG_PER_LINE_SQL),
    "page_url": (manifest.page_url, manifest.TABBIE_PAGE_URLS_SQL),
    "manifest_ingest": (manifest.manifest_ingest, manifest.INGESTED_LINES_SQL),
    "pending_tournaments": (manifest.pending_tournaments, manifest.PENDING_LINES_SQL),
    "speaker_key": (staged.speaker_key, staged.SPEAKER_KEYS_SQL),
    "select_rounds": (staged.select_rounds, staged.RATED_ROUND_ROWS_SQL),
    "drop_placeholders": (staged.drop_placeholders, staged.RATINGS_WITHOUT_PLACEHOLDERS_SQL),
    "initial_ratings": (staged.initial_ratings, staged.COLD_START_RATINGS_SQL),
    "read_prior_ratings": (staged.read_prior_ratings, staged.STORED_RATINGS_SQL),
    "attach_priors": (staged.attach_priors, staged.ROSTER_PRIORS_SQL),
    "seed_teams": (staged.seed_teams, staged.TEAM_SEEDS_SQL),
    "apply_aliases": (staged.apply_aliases, staged.ALIASED_ROSTER_SQL),
    "room_seats": (rounds.room_seats, rounds.ROOM_SEATS_SQL),
    "expected_score": (rounds.expected_score, rounds.RATING_PAIRS_SQL),
    "pairwise_outcomes": (rounds.pairwise_outcomes, rounds.PAIR_OUTCOMES_SQL),
    "rate_round": (rounds.rate_round, rounds.ROUND_ONE_SQL),
    "attach_team_rating": (rounds.attach_team_rating, rounds.TEAM_RATING_ROWS_SQL),
    "attach_opponent_ratings": (rounds.attach_opponent_ratings, rounds.OPPONENT_RATING_ROWS_SQL),
    "round_change": (rounds.round_change, rounds.ROW_CHANGES_SQL),
    "apply_round_change": (rounds.apply_round_change, rounds.APPLIED_CHANGES_SQL),
    "rate_tournament": (rounds.rate_tournament, rounds.TEAM_HISTORY_SQL),
    "tournament_change": (rounds.tournament_change, rounds.TOURNAMENT_CHANGES_SQL),
    "credit_speakers": (rounds.credit_speakers, rounds.SPEAKER_CREDITS_SQL),
    "upsert_ratings": (rounds.upsert_ratings, rounds.MERGED_RATINGS_SQL),
    "late_results_audit": (analytics.late_results_audit, analytics.LATE_RESULT_ROWS_SQL),
    "team_points_standings": (analytics.team_points_standings, analytics.TEAM_POINTS_SQL),
    "head_to_head_speakers": (analytics.head_to_head_speakers, analytics.HEAD_TO_HEAD_SQL),
    "partner_history": (analytics.partner_history, analytics.PARTNERS_SQL),
    "speaker_activity_by_year": (analytics.speaker_activity_by_year, analytics.ACTIVITY_BY_YEAR_SQL),
    "latest_page_fetches": (pages.latest_page_fetches, pages.PAGE_VERSIONS_SQL),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    d = os.path.join(data_root, folder)
    df = fn(spark, d)
    cols, want = duck(d, sql)
    assert df.columns == cols
    got = sorted(repr(tuple(norm(v) for v in r)) for r in df.collect())
    exp = sorted(repr(tuple(norm(v) for v in r)) for r in want)
    assert got == exp
