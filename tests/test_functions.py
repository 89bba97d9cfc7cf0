"""Column expressions: Elo formulas, manifest parsing and page-text parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roomrank.functions import (
    classify_source,
    expected_score,
    pair_change,
    parse_place,
    parse_round,
    speaker_key,
    strip_ws,
    team_label,
    tournament_slug,
)
from roomrank.plans.manifest import ingest, tabbie_page_urls


def test_expected_score_is_symmetric(spark):
    rows = [(a, b) for a in (0.0, 1200.0, 1500.0, 1733.25, 3000.0) for b in (900.0, 1500.0, 2100.5)]
    df = spark.createDataFrame(rows, "a double, b double")
    for d in (400.0, 32.0):
        out = df.select(
            expected_score("a", "b", d).alias("ab"), expected_score("b", "a", d).alias("ba")
        ).collect()
        assert all(r["ab"] + r["ba"] == pytest.approx(1.0, abs=1e-12) for r in out)


def test_expected_score_saturates_on_huge_gaps(spark):
    df = spark.createDataFrame([(14300.0, 1500.0)], "a double, b double")
    r = df.select(expected_score("a", "b", 32.0).alias("ab"), expected_score("b", "a", 32.0).alias("ba")).first()
    assert r["ab"] == 1.0 and r["ba"] == 0.0


def test_pair_change(spark):
    df = spark.createDataFrame([(True, 0.5), (False, 0.5), (False, 0.25)], "won boolean, e double")
    got = [r[0] for r in df.select(pair_change("won", "e", 32.0)).collect()]
    assert got == [16.0, -16.0, -8.0]


def test_manifest_lines(spark):
    # Made-up manifest lines, dirty on purpose: padding, a carriage return, http, blank.
    lines = [
        (1, 0, 1, "https://spring-open.example.org/2024/tab/team/"),
        (2, 0, 2, "  https://city2024.example.org/tab/team/\r"),
        (3, 0, 3, "https://www.tabbie.org/demo-cup-2024/#team-tab"),
        (4, 0, 4, "http://plain.example.org/"),
        (5, 0, 5, "   "),
        (6, 0, 6, None),
        (7, 0, 7, "HTTPS://upper.example.org/"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, pool_id bigint, seq bigint, url string")
    got = {r["line_id"]: (r["source"], r["slug"], r["usable"]) for r in ingest(df).collect()}
    assert got == {
        1: ("tabbycat", "spring-open", True),
        2: ("tabbycat", "city", True),
        3: ("tabbie", "demo-cup-", True),
        4: ("tabbycat", None, False),
        7: ("tabbycat", None, False),
    }
    urls = tabbie_page_urls(ingest(df)).collect()
    assert [(r["team_tab_url"], r["speaker_tab_url"]) for r in urls] == [
        ("https://www.tabbie.org/demo-cup-/stats/team-tab", "https://www.tabbie.org/demo-cup-/stats/speaker-tab/")
    ]


def test_classify_and_slug_keep_case(spark):
    df = spark.createDataFrame([("https://TABBIE.org/x",), ("https://a.tabbie.org/cup/",)], "url string")
    got = df.select(classify_source("url").alias("s"), tournament_slug("url", classify_source("url")).alias("g")).collect()
    assert [(r["s"], r["g"]) for r in got] == [("tabbycat", "TABBIE"), ("tabbie", "cup")]


def test_parse_place_and_round(spark):
    df = spark.createDataFrame([(" 1st", "Round 10"), ("-", "Round 3 "), ("12th", "Final"), ("", None)], "p string, h string")
    got = df.select(parse_place("p").alias("p"), parse_round("h").alias("h")).collect()
    assert [(r["p"], r["h"]) for r in got] == [(1, 10), (None, 3), (12, None), (None, None)]


def test_team_label_and_keys(spark):
    pieces = ["<strong>Alpha (OG)</strong>", "Salt &amp; Pepper (CO)", "Gamma  Two", "Delta (OG) x"]
    df = spark.createDataFrame([(p,) for p in pieces], "piece string")
    got = [r[0] for r in df.select(team_label("piece")).collect()]
    assert got == ["Alpha", "Salt & Pepper", "Gamma  Two", "Delta (OG) x"]
    names = spark.createDataFrame([(" ZOË ",), ("Ann",)], "n string")
    assert [r[0] for r in names.select(speaker_key("n")).collect()] == [" zoë ", "ann"]
    assert [r[0] for r in names.select(strip_ws("n")).collect()] == ["ZOË", "Ann"]
