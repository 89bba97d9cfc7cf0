"""Extraction from stored pages: embedded JSON team tabs and HTML team pages."""

from __future__ import annotations

import datetime as dt
import glob
from collections import defaultdict

import pandas as pd
import pytest

from roomrank.operators import html_pages as hp
from roomrank.plans.manifest import ingest
from roomrank.plans.pages import (
    follow_links,
    html_rounds,
    html_rounds_of,
    json_rounds,
    roster_of_html,
    roster_of_json,
    rounds_of,
    seat_advantage,
    stage_pages,
    stage_tournament_pages,
    team_links_of,
    team_rows_of,
    used_pages,
)
from roomrank.session import run_dir

PAGE_SCHEMA = (
    "page_id bigint, pool_id bigint, line_id bigint, kind string, url string, http_status int, "
    "html string, fetched_at timestamp"
)
T0 = dt.datetime(2024, 1, 1)

# Made-up pages in the shape the two results sites publish.
JSON_TAB = """<html><script>window.vueData = {       tablesData: [{"data": [[
  {"text": 1},
  {"text": "Alpha", "popover": {"content": [{"text": "Ann, Ben"}]}},
  {"text": "1st", "popover": {"content": [{"text": "Teams:<br /><strong>Alpha (OG)</strong><br />Bravo (OO)<br />Charlie (CG)<br />Delta (CO)"}]}},
  {"text": "-"},
  {"text": "3rd", "popover": {"content": [{"text": "Teams:<br />Delta (OG)<br /><strong>Alpha (OO)</strong><br />Bravo &amp; Co (CG)<br />Charlie (CO)"}]}}
]]}]};  </script></html>"""

TEAM_TAB = (
    '<a href=\\"/demo-cup/team/1\\">Alpha</a> <a href="/demo-cup/motions">Motions</a> '
    '<a href="/other/team/9">Zulu</a> <a href="/demo-cup/team/1">Alpha</a>'
)

TEAM_PAGE = """<div></div>
<div><div></div><div></div><div></div>
  <div><div></div><div></div>
    <div>
      <div>Team summary</div>
      <div><div class="panel-heading">Round 1</div><table>
        <tr><th>OG</th><th>OO</th><th>CG</th><th>CO</th></tr>
        <tr><td>Alpha</td><td>Bravo</td><td>Charlie</td><td>Delta</td></tr>
        <tr><td> 1st</td><td> 2nd</td><td> 3rd</td><td> 4th</td></tr>
      </table></div>
      <div><div class="panel-heading">Round 10</div><table>
        <tr><th>OG</th><th>OO</th><th>CG</th></tr>
        <tr><td>Echo</td><td>Alpha</td><td>Fox</td><td>Golf</td></tr>
        <tr><td> 2nd</td><td> 1st</td><td> 3rd</td></tr>
      </table></div>
    </div>
  </div>
</div>"""

SPEAKER_TAB = """<table>
  <tr><th>Rank</th><th>Speaker</th><th>Team</th></tr>
  <tr><td>1</td><td>Ann</td><td>Alpha</td></tr>
  <tr><td>2</td><td><b>ZOË</b></td><td>Salt &amp; Pepper</td></tr>
</table>"""


def frames(spark):
    lines = ingest(spark.createDataFrame(
        [(1, 0, 1, "https://spring-open.example.org/2024/tab/team/"),
         (2, 0, 2, "https://www.tabbie.org/demo-cup/")],
        "line_id bigint, pool_id bigint, seq bigint, url string",
    ))
    pages = spark.createDataFrame(
        [
            (10, 0, 1, "team_tab", "https://spring-open.example.org/2024/tab/team/", 200, JSON_TAB, T0),
            (20, 0, 2, "team_tab", "https://www.tabbie.org/demo-cup/stats/team-tab", 200, TEAM_TAB, T0),
            (21, 0, 2, "team_page", "https://www.tabbie.org/demo-cup/team/1", 200, TEAM_PAGE, T0),
            (22, 0, 2, "team_page", "https://www.tabbie.org/demo-cup/team/1", 503, "", T0 + dt.timedelta(days=1)),
            (23, 0, 2, "speaker_tab", "https://www.tabbie.org/demo-cup/stats/speaker-tab/", 200, SPEAKER_TAB, T0),
        ],
        PAGE_SCHEMA,
    )
    return used_pages(pages), lines


def test_json_team_tab(spark):
    pages, _ = frames(spark)
    rows, rejects = team_rows_of(pages)
    assert rejects.count() == 0
    obs = {r["round_number"]: r for r in rounds_of(rows).collect()}
    assert sorted(obs) == [1, 3]
    assert obs[1]["place"] == 1 and obs[3]["place"] == 3
    assert [e["team_name"] for e in obs[3]["room"]] == ["Delta", "Alpha", "Bravo & Co", "Charlie"]
    assert [e["place"] for e in obs[3]["room"]] == [None, 3, None, None]
    roster = sorted((r["team_name"], r["speaker_name"]) for r in roster_of_json(rows).collect())
    assert roster == [("Alpha", "ann"), ("Alpha", "ben")]


def test_tabbie_pages(spark):
    pages, lines = frames(spark)
    links = team_links_of(pages, lines).collect()
    assert [(r["href"], r["link_text"]) for r in links] == [("/demo-cup/team/1", "Alpha")]
    followed = follow_links(pages, lines).collect()
    assert [(r["team_name"], r["page_id"]) for r in followed] == [("Alpha", 21)]
    obs, rejects = html_rounds_of(pages, lines)
    got = {r["round_number"]: r for r in obs.collect()}
    assert sorted(got) == [1, 10] and rejects.count() == 0
    assert [(e["team_name"], e["place"]) for e in got[1]["room"]] == [
        ("Alpha", 1), ("Bravo", 2), ("Charlie", 3), ("Delta", 4)
    ]
    assert len(got[10]["room"]) == 3 and got[10]["place"] == 1
    roster = sorted((r["team_name"], r["speaker_name"]) for r in roster_of_html(pages).collect())
    assert roster == [("Alpha", "ann"), ("Salt & Pepper", "zoë")]


def test_stage_pages(spark):
    pages, lines = frames(spark)
    results, roster, rejects = stage_pages(pages, lines)
    rows = {(r["seq"], r["round_number"], r["team_name"]): r for r in results.collect()}
    # The JSON tab lists one team only, so its opponents' places stay unknown and its rows drop.
    assert (1, 1, "Alpha") not in rows
    alpha = rows[(2, 1, "Alpha")]
    assert (alpha["team_result"], alpha["opp_1_name"], alpha["opp_1_result"], alpha["opp_3_name"]) == (1, "Bravo", 2, "Delta")
    assert rows[(2, 10, "Alpha")]["opp_3_name"] is None
    assert {r["slug"] for r in results.collect()} == {"demo-cup"}
    assert roster.count() == 4


def test_stage_pages_parsing_once_changes_nothing(spark, odd_dir):
    import tempfile

    from roomrank.plans.pages import extract_lines

    plain = extract_lines(spark, odd_dir, ingest(spark.read.parquet(f"{odd_dir}/tournaments.parquet")))
    once = extract_lines(spark, odd_dir, ingest(spark.read.parquet(f"{odd_dir}/tournaments.parquet")), scratch=tempfile.mkdtemp(prefix="parsed-") + "/p")
    for a, b in zip(plain, once):
        cols = a.columns
        assert sorted(repr(tuple(r)) for r in a.select(cols).collect()) == sorted(
            repr(tuple(r)) for r in b.select(cols).collect()
        )


def test_second_staging_run_writes_nothing(spark, small_dir):
    store = run_dir(spark, "staging-test")
    first = stage_tournament_pages(spark, small_dir, store).collect()
    files = sorted(glob.glob(f"{store.removeprefix('file:')}/**", recursive=True))
    again = stage_tournament_pages(spark, small_dir, store).collect()
    assert len(files) > 1 and sorted(map(repr, again)) == sorted(map(repr, first))
    assert sorted(glob.glob(f"{store.removeprefix('file:')}/**", recursive=True)) == files


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_seats_against_plain_count(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    pool_of = {r["line_id"]: r["pool_id"] for r in spark.read.parquet(f"{data_dir}/tournaments.parquet").collect()}
    places = defaultdict(list)
    for row in json_rounds(spark, data_dir).collect() + html_rounds(spark, data_dir).collect():
        names = [team["team_name"] for team in row["room"] or []]
        if len(names) == 4 == len(set(names)) and row["team_name"] in names and row["place"] in (1, 2, 3, 4):
            if row["line_id"] in pool_of:
                places[pool_of[row["line_id"]], names.index(row["team_name"]) + 1].append(row["place"])
    want = {key: (len(p), sum(p) / len(p), p.count(1), p.count(4)) for key, p in places.items()}
    got = {(r["pool_id"], r["seat"]): (r["teams"], r["mean_place"], r["firsts"], r["lasts"]) for r in seat_advantage(spark, data_dir).collect()}
    assert want and set(got) == set(want)
    assert all(got[key] == pytest.approx(want[key]) for key in want)


def test_parsed_rows_leave_a_task_before_its_whole_batch_is_parsed():
    # Made-up pages with one link each.
    pages = pd.DataFrame({"page_id": range(1000), "line_id": 1, "kind": "team_tab", "html": '<a href="/team/1">A</a>'})
    for parse in (hp._parse_by_kind, hp._anchors):
        frames = list(parse(iter([pages])))
        assert max(map(len, frames)) <= 200
        assert pd.concat(frames)["page_id"].tolist() == list(range(1000))
