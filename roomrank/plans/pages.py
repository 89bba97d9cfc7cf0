"""Extraction jobs over stored page fetches: pick page versions, read rooms and rosters, stage them.

Tabbycat team tabs embed their table as JSON; Tabbie tournaments spread it
over a team tab (links), one page per team (round panels) and a speaker tab.
Every job works on the latest successful fetch of each (line, url).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import PLACEHOLDER_SPEAKERS
from roomrank.functions import page_base, parse_place, parse_round, strip_ws
from roomrank.functions.text import html_unescape
from roomrank.operators import html_pages as hp
from roomrank.operators.rooms import resolve_opponent_places as resolve_op
from roomrank.operators.rooms import widen_rooms as widen_op
from roomrank.plans.manifest import ingest, pending
from roomrank.plans.reports import team_history_wide
from roomrank.plans.season import leaderboard_of, run_season
from roomrank.plans.staged import read_staged_store, write_staged_tables
from roomrank.session import list_children, read_table, run_dir, stored

LINE_ROUND_KEYS = ["line_id", "round_number"]
ROOM_TYPE = "array<struct<team_name:string,place:int>>"


def used_pages(tab_pages: DataFrame) -> DataFrame:
    """Latest successful fetch per (line_id, url), ties to the smallest page_id.

    The choice is made on the small columns first; the html then joins once by
    page_id, so page bodies cross the network a single time.
    """
    ok = tab_pages.filter(F.col("http_status") == 200)
    pick = ok.groupBy("line_id", "url").agg(
        F.max(F.struct(F.col("fetched_at"), (-F.col("page_id")).alias("neg"))).alias("_p")
    ).select((-F.col("_p.neg")).alias("page_id"))
    return tab_pages.join(pick, "page_id", "left_semi")


def latest_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (line, url): the page version extraction uses, fetch and failure counts, latest kind."""
    p = read_table(spark, data_dir, "tab_pages").select("page_id", "line_id", "url", "kind", "http_status", "fetched_at")
    ok = F.col("http_status") == 200
    return p.groupBy("line_id", "url").agg(
        F.max(F.when(ok, F.struct(F.col("fetched_at"), (-F.col("page_id")).alias("neg")))).alias("_u"),
        F.count(F.lit(1)).alias("fetches"),
        F.sum((~ok).cast("long")).alias("failed"),
        F.max(F.struct(F.col("fetched_at"), (-F.col("page_id")).alias("neg"), F.col("kind"))).alias("_l"),
    ).select(
        "line_id", "url", F.col("_l.kind").alias("kind"), (-F.col("_u.neg")).alias("page_id"), "fetches", "failed"
    )


# DuckDB statement of latest_page_fetches over ``tab_pages``.
PAGE_VERSIONS_SQL = """
SELECT line_id, url,
       arg_max(kind, struct_pack(t := fetched_at, p := -page_id)) AS kind,
       arg_max(page_id, struct_pack(t := fetched_at, p := -page_id)) FILTER (WHERE http_status = 200) AS page_id,
       count(*) AS fetches,
       count(*) FILTER (WHERE http_status <> 200) AS failed
FROM tab_pages GROUP BY line_id, url
"""


def _lines(spark, data_dir) -> DataFrame:
    return ingest(read_table(spark, data_dir, "tournaments"))


def _pages(spark, data_dir) -> DataFrame:
    return used_pages(read_table(spark, data_dir, "tab_pages"))


# --- Tabbycat: embedded JSON -------------------------------------------------

def team_rows_of(pages: DataFrame, scratch: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Team rows of embedded team tabs, and rejects for objects that do not parse.

    With ``scratch`` (a new folder), the parsed tables are written there once for both.
    """
    tabs = pages.filter((F.col("kind") == "team_tab") & F.col("html").contains("vueData = ")).select(
        "page_id", "line_id", hp.vue_tables(F.col("html")).alias("_t")
    )
    if scratch:
        tabs = stored(tabs, scratch)
    rejects = tabs.filter(F.col("_t").isNull()).select(
        "page_id", "line_id", F.lit("unparsable_page").alias("reason")
    )
    rows = tabs.filter(F.col("_t").isNotNull()).select(
        "page_id", "line_id", F.posexplode(F.get("_t", 0)["data"]).alias("_pos", "cells")
    ).select(
        "page_id", "line_id", (F.col("_pos") + 1).cast("int").alias("row_no"), "cells",
        F.get("cells", 1)["text"].alias("team_name"),
        F.get(F.get("cells", 1)["popover"]["content"], 0)["text"].alias("speakers_text"),
        F.size("cells").cast("int").alias("n_cells"),
    )
    return rows, rejects


def json_team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team rows embedded as JSON in each Tabbycat team-tab page; unparsable pages written as rejects."""
    rows, rejects = team_rows_of(_pages(spark, data_dir), run_dir(spark, "team-tables"))
    rejects.write.parquet(run_dir(spark, "json-rejects"))
    return rows.drop("cells")


def _popover_pieces(cell: Column) -> Column:
    text = F.get(cell["popover"]["content"], 0)["text"]
    parts = F.split(text, "<br />")
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def _strip_label(piece: Column) -> Column:
    no_tags = F.regexp_replace(F.regexp_replace(piece, "<strong>", ""), "</strong>", "")
    return F.regexp_replace(no_tags, r" \([A-Za-z]+\)$", "")


def rounds_of(team_rows: DataFrame) -> DataFrame:
    """Round observations from team rows: cell 3 is round 1; cells without a popover are skipped."""
    cells = team_rows.select(
        "line_id", "team_name", F.posexplode("cells").alias("_pos", "cell")
    ).filter((F.col("_pos") >= 2) & F.col("cell.popover").isNotNull())
    labels = hp.unescape_all(F.transform(_popover_pieces(F.col("cell")), _strip_label))
    obs = cells.select(
        "line_id",
        (F.col("_pos") - 1).cast("int").alias("round_number"),
        "team_name",
        F.regexp_extract(F.col("cell.text"), r"^([0-9]+)", 1).alias("_d"),
        labels.alias("_labels"),
    ).withColumn("place", F.nullif(F.col("_d"), F.lit("")).try_cast("int"))
    room = F.transform(
        "_labels",
        lambda n: F.struct(n.alias("team_name"), F.when(n == F.col("team_name"), F.col("place")).alias("place")),
    )
    return obs.select("line_id", "round_number", "team_name", "place", room.alias("room")).dropDuplicates()


def json_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Tabbycat team's round cells as room observations, rounds numbered by cell position."""
    rows, _ = team_rows_of(_pages(spark, data_dir))
    return rounds_of(rows)


def roster_of_json(team_rows: DataFrame) -> DataFrame:
    names = F.split(F.lower(html_unescape(F.col("speakers_text"))), ", ")
    return team_rows.filter(F.col("speakers_text").isNotNull()).select(
        "line_id", "team_name", F.explode(names).alias("speaker_name")
    ).distinct()


def json_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Tabbycat team's speakers from its team cell popover, lower-cased, any number per team."""
    rows, _ = team_rows_of(_pages(spark, data_dir))
    return roster_of_json(rows)


def team_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct room-popover entry with the bare team name it stands for."""
    rows, _ = team_rows_of(_pages(spark, data_dir))
    cells = rows.select(F.posexplode("cells").alias("_pos", "cell")).filter(
        (F.col("_pos") >= 2) & F.col("cell.popover").isNotNull()
    )
    pieces = cells.select(F.explode(_popover_pieces(F.col("cell"))).alias("piece")).distinct()
    return pieces.select("piece", html_unescape(_strip_label(F.col("piece"))).alias("label"))


def read_place_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct place text on results pages with the place it reads as."""
    pages = _pages(spark, data_dir)
    rows, _ = team_rows_of(pages)
    json_texts = rows.select(F.posexplode("cells").alias("_pos", "cell")).filter(F.col("_pos") >= 2).select(
        F.col("cell.text").alias("text")
    )
    html_texts = _tabbie_panels(pages, _lines_for(pages)).select(F.explode("places").alias("text"))
    texts = json_texts.unionByName(html_texts).filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_place("text").alias("place"))


def read_round_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct Tabbie panel heading with the round number of its trailing digits."""
    pages = _pages(spark, data_dir).filter(F.col("kind") == "team_page")
    heads = hp.page_panels(pages).select("heading").distinct()
    return heads.select("heading", parse_round("heading").alias("round_number"))


# --- Tabbie: team links, team pages, speaker tab ------------------------------

def _lines_for(pages: DataFrame) -> DataFrame:
    return pages.select("line_id").distinct()


def team_links_of(pages: DataFrame, lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Links on Tabbie team tabs whose href holds the line's slug and ``team/``; ``parsed`` reuses parsed pages."""
    tabbie = lines.filter((F.col("source") == "tabbie") & F.col("slug").isNotNull()).select("line_id", "slug", "url")
    if parsed is not None:
        found = hp.anchors_of(parsed.join(tabbie.select("line_id"), "line_id", "left_semi"))
    else:
        tabs = pages.filter(F.col("kind") == "team_tab").join(tabbie.select("line_id"), "line_id", "left_semi")
        found = hp.page_anchors(tabs)
    anchors = found.select(
        "line_id",
        F.regexp_replace("href", r"^[\\\"']+|[\\\"']+$", "").alias("href"),
        "link_text",
    )
    return (
        anchors.join(tabbie.select("line_id", "slug"), "line_id")
        .filter(F.col("href").contains(F.col("slug")) & F.col("href").contains("team/"))
        .select("line_id", "href", "link_text")
        .distinct()
    )


def html_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links on Tabbie team tabs that point to this tournament's team pages."""
    return team_links_of(_pages(spark, data_dir), _lines(spark, data_dir))


def follow_links(pages: DataFrame, lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    links = team_links_of(pages, lines, parsed)
    bases = lines.select("line_id", page_base("url").alias("_base"))
    targets = links.join(bases, "line_id").select(
        "line_id", F.col("link_text").alias("team_name"), F.concat("_base", "href").alias("url")
    ).distinct()
    team_pages = pages.filter(F.col("kind") == "team_page").select("line_id", "url", "page_id")
    return targets.join(team_pages, ["line_id", "url"]).select("line_id", "team_name", "url", "page_id")


def follow_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Tabbie team link paired with the stored team page it points to; the link text names the team."""
    return follow_links(_pages(spark, data_dir), _lines(spark, data_dir))


def _tabbie_panels(pages: DataFrame, lines: DataFrame) -> DataFrame:
    return hp.page_panels(pages.filter(F.col("kind") == "team_page").join(lines, "line_id", "left_semi"))


def html_rounds_of(
    pages: DataFrame, lines: DataFrame, parsed: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Round observations from followed Tabbie team pages, and rejects for unreadable panels."""
    followed = follow_links(pages, lines, parsed)
    if parsed is not None:
        found = hp.panels_of(parsed.join(followed.select("page_id"), "page_id", "left_semi"))
    else:
        found = hp.page_panels(pages.join(followed.select("page_id"), "page_id", "left_semi"))
    panels = found.join(followed.select("page_id", "team_name"), "page_id")
    with_round = panels.withColumn("round_number", parse_round("heading"))
    rejects = with_round.filter(F.col("round_number").isNull()).select(
        "page_id", "line_id", F.lit("unreadable_panel").alias("reason")
    )
    n = F.least(F.size("names"), F.size("places"))
    room = F.slice(
        F.zip_with("names", "places", lambda a, b: F.struct(a.alias("team_name"), parse_place(b).alias("place"))),
        1, n,
    )
    obs = with_round.filter(F.col("round_number").isNotNull()).select(
        "line_id", "round_number", "team_name", room.alias("room")
    ).withColumn(
        "place", F.get(F.filter("room", lambda e: e["team_name"] == F.col("team_name")), 0)["place"]
    )
    return obs.select("line_id", "round_number", "team_name", "place", "room").dropDuplicates(), rejects


def html_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Tabbie team page's round panels as room observations with every team's place."""
    pages, lines = _pages(spark, data_dir), _lines(spark, data_dir)
    rounds = pages.filter(F.col("kind").isin("team_tab", "team_page")).join(lines.filter("source = 'tabbie'"), "line_id", "left_semi")
    obs, rejects = html_rounds_of(pages, lines, stored(hp.parse_pages(rounds), run_dir(spark, "parsed-pages")))
    rejects.write.parquet(run_dir(spark, "panel-rejects"))
    return obs


def roster_of_html(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Speaker (cell 2) and team (cell 3) of each speaker-tab row below the header."""
    if parsed is not None:
        found = hp.table_rows_of(parsed)
    else:
        found = hp.page_first_table(pages.filter(F.col("kind") == "speaker_tab"))
    rows = found.filter((F.col("row_no") > 0) & (F.size("cells") >= 3))
    return rows.select(
        "line_id",
        F.get("cells", 2).alias("team_name"),
        F.lower(F.get("cells", 1)).alias("speaker_name"),
    ).distinct()


def html_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speaker and team columns of each Tabbie speaker tab, speaker names lower-cased."""
    return roster_of_html(_pages(spark, data_dir))


# --- Rooms to staged results ---------------------------------------------------

def widen_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room observations from both sites as results rows: the team and three opponents in page order."""
    pages, lines = _pages(spark, data_dir), _lines(spark, data_dir)
    rows, _ = team_rows_of(pages)
    html_obs, _ = html_rounds_of(pages, lines)
    obs = stored(rounds_of(rows).unionByName(html_obs), run_dir(spark, "room-observations"))
    wide, rejects = widen_op(obs, LINE_ROUND_KEYS)
    rejects.write.parquet(run_dir(spark, "widen-rejects"))
    return wide


def resolve_opponent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabbycat rows with each opponent's place taken from that opponent's own row of the round."""
    rows, _ = team_rows_of(_pages(spark, data_dir))
    wide, _ = widen_op(rounds_of(rows), LINE_ROUND_KEYS)
    return resolve_op(wide, LINE_ROUND_KEYS)


def stage_pages(
    pages: DataFrame, lines: DataFrame, scratch: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Results rows, roster rows and rejects extracted for the given manifest lines.

    With ``scratch`` (a folder of this run), the parsed pages and embedded team
    rows are written there once, so the three outputs, each usually written
    by its own job, read them instead of parsing every page three times.
    """
    lines = lines.filter("usable")
    cat_lines = lines.filter(F.col("source") == "tabbycat").select("line_id")
    tab_lines = lines.filter(F.col("source") == "tabbie").select("line_id")
    cat_pages = pages.join(cat_lines, "line_id", "left_semi")
    tab_pages = pages.join(tab_lines, "line_id", "left_semi")
    team_rows, json_rejects = team_rows_of(cat_pages, scratch and f"{scratch}/team_tables")
    parsed = stored(hp.parse_pages(tab_pages), f"{scratch}/parsed") if scratch else None
    cat_wide, cat_rej = widen_op(rounds_of(team_rows), LINE_ROUND_KEYS)
    cat = resolve_op(cat_wide, LINE_ROUND_KEYS)
    tab_obs, panel_rejects = html_rounds_of(tab_pages, lines, parsed)
    tab, tab_rej = widen_op(tab_obs, LINE_ROUND_KEYS)
    meta = lines.select("line_id", "pool_id", "seq", "slug")
    results = cat.unionByName(tab).join(meta, "line_id").select(
        "pool_id", "seq", "slug", "team_name", "team_result", "round_number",
        "opp_1_name", "opp_1_result", "opp_2_name", "opp_2_result", "opp_3_name", "opp_3_result",
    )
    roster = roster_of_json(team_rows).unionByName(roster_of_html(tab_pages, parsed)).join(meta, "line_id").select(
        "pool_id", "seq", "team_name", "speaker_name"
    ).distinct()
    page_rejects = json_rejects.unionByName(panel_rejects).join(meta, "line_id").select(
        "pool_id", "seq", "reason", F.col("page_id").cast("string").alias("item")
    )
    room_rejects = cat_rej.unionByName(tab_rej).join(meta, "line_id").select("pool_id", "seq", "reason", "item")
    return results, roster, page_rejects.unionByName(room_rejects)


def fetch_rejects(tab_pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejects of the lines' fetches: urls never fetched successfully, and used pages cut short."""
    scoped = tab_pages.join(lines.filter("usable").select("line_id"), "line_id", "left_semi")
    per_url = scoped.groupBy("line_id", "url").agg(F.max((F.col("http_status") == 200).cast("int")).alias("_ok"))
    failed = per_url.filter(F.col("_ok") == 0).select("line_id", F.lit("fetch_failed").alias("reason"), F.col("url").alias("item"))
    cut = ~F.regexp_replace(F.col("html"), r"(?U)\s+$", "").endswith("</html>")
    short = used_pages(scoped).filter(cut).select(
        "line_id", F.lit("cut_page").alias("reason"), F.col("page_id").cast("string").alias("item")
    )
    meta = lines.select("line_id", "pool_id", "seq")
    return failed.unionByName(short).join(meta, "line_id").select("pool_id", "seq", "reason", "item")


def extract_lines(spark: SparkSession, data_dir: str, lines: DataFrame, scratch: str | None = None):
    """Results, roster and all rejects of the given lines; with ``scratch``, parsed pages are written there once."""
    results, roster, rejects = stage_pages(_pages(spark, data_dir), lines, scratch)
    return results, roster, rejects.unionByName(fetch_rejects(read_table(spark, data_dir, "tab_pages"), lines))


def stage_tournament_pages(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Extract results and rosters for manifest lines not yet staged and store them per tournament.

    The store at ``store_path`` (default: a new one) also lists the lines tried
    and how many fetches each had. A further run leaves out tournaments that
    have results there and lines without a new fetch; if none are left it
    writes nothing. The list is written last, so a stopped run is repeated.
    """
    path = store_path or run_dir(spark, "staged-pages")
    fetches = read_table(spark, data_dir, "tab_pages").groupBy("line_id").agg(F.count(F.lit(1)).alias("fetches"))
    staged = read_table(spark, data_dir, "result_rows").select("pool_id", "seq").distinct()
    lines = _lines(spark, data_dir).join(staged, ["pool_id", "seq"], "left_anti").join(fetches, "line_id")
    if "tried" in list_children(spark, path):
        lines = lines.join(spark.read.parquet(f"{path}/tried"), ["line_id", "fetches"], "left_anti").join(
            read_staged_store(spark, path, "results").select("pool_id", "seq").distinct(), ["pool_id", "seq"], "left_anti"
        )
    scratch = run_dir(spark, "page-extraction")
    lines.write.parquet(f"{scratch}/lines")  # fixed before the store changes
    lines = spark.read.parquet(f"{scratch}/lines")
    if not lines.isEmpty():
        results, roster, rejects = extract_lines(spark, data_dir, lines, scratch)
        write_staged_tables(results, roster, path)
        rejects.write.mode("append").parquet(f"{path}/rejects")
        lines.select("line_id", "fetches").write.mode("append").parquet(f"{path}/tried")
    return read_staged_store(spark, path, "results").select(
        "pool_id", "seq", "slug", "team_name", "team_result",
        "round_number", "opp_1_name", "opp_1_result", "opp_2_name", "opp_2_result", "opp_3_name", "opp_3_result",
    )


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged results and freshly extracted ones in one schema, tagged with where they came from."""
    staged = read_table(spark, data_dir, "result_rows").select(
        "pool_id", "seq", "slug", "team_name", "team_result", "round_number",
        "opp_1_name", "opp_1_result", "opp_2_name", "opp_2_result", "opp_3_name", "opp_3_result",
    ).withColumn("source", F.lit("staged"))
    lines = _lines(spark, data_dir)
    fresh = stage_tournament_pages(spark, data_dir).join(
        lines.filter("usable").select("pool_id", "seq", "source").dropDuplicates(["pool_id", "seq"]),
        ["pool_id", "seq"], "left",
    )
    return staged.unionByName(fresh)


def pages_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run from stored pages: extract every listed tournament, stage it, rate it, publish the board."""
    path = run_dir(spark, "pages-run")
    results, roster, rejects = extract_lines(spark, data_dir, _lines(spark, data_dir), f"{path}/_parsed")
    write_staged_tables(results, roster, path)
    rejects.write.parquet(f"{path}/rejects")
    staged_results = read_staged_store(spark, path, "results")
    staged_roster = read_staged_store(spark, path, "roster")
    season, _ = run_season(spark, data_dir, result_rows=staged_results, speaker_rows=staged_roster)
    board = leaderboard_of(season.ratings)
    board.write.parquet(f"{path}/leaderboard")
    return spark.read.parquet(f"{path}/leaderboard").orderBy("pool_id", F.col("speaker_elo").desc(), "speaker_name")


def season_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard of complete seasons: staged tournaments as they are, missing ones from their stored pages.

    Results and rosters are looked up separately, so a tournament may have staged
    results and a roster from its pages. Extracted tables, team histories and the
    leaderboard are written to a new folder.
    """
    path = run_dir(spark, "full-season")
    staged = {name: read_table(spark, data_dir, name) for name in ("result_rows", "speaker_rows")}
    lines = _lines(spark, data_dir)
    todo = stored(pending(lines, staged["result_rows"], staged["speaker_rows"]), f"{path}/_pending")
    results, roster, rejects = extract_lines(spark, data_dir, lines.join(todo, "line_id", "left_semi"), f"{path}/_parsed")
    needed = lambda table, need: table.join(todo.filter(need), ["pool_id", "seq"], "left_semi")
    write_staged_tables(needed(results, "needs_results"), needed(roster, "needs_roster"), path)
    rejects.write.parquet(f"{path}/rejects")
    whole = {
        name: table.unionByName(spark.read.schema(fresh.schema).parquet(f"{path}/{part}"), allowMissingColumns=True)
        for (name, table), part, fresh in zip(staged.items(), ("results", "roster"), (results, roster))
    }
    season, _ = run_season(spark, data_dir, **whole)
    histories = team_history_wide(season.team_history).hint("rebalance", "pool_id", "seq")  # else each task opens a file for each tournament
    histories.write.partitionBy("pool_id", "seq").parquet(f"{path}/team_history")
    return stored(leaderboard_of(season.ratings), f"{path}/leaderboard").orderBy("pool_id", F.col("speaker_elo").desc(), "speaker_name")


def needed_pages(lines: DataFrame, todo: DataFrame, links: DataFrame) -> DataFrame:
    """``line_id, pool_id, kind, url``: the pages that each pending line's extraction reads.

    ``todo``: :func:`pending` lines; ``links``: ``line_id, url`` of the team pages their team tabs point to.
    """
    open_lines = lines.join(todo.select("line_id", "needs_results", "needs_roster"), "line_id")
    base = F.concat(page_base("url"), F.lit("/"), F.col("slug"), F.lit("/stats/"))
    tabbie, page = F.col("source") == "tabbie", lambda kind, url: F.struct(F.lit(kind).alias("kind"), url.alias("url"))
    tabs = F.array_compact(F.array(
        F.when(~tabbie, page("team_tab", F.col("url"))),
        F.when(tabbie & F.col("needs_results"), page("team_tab", F.concat(base, F.lit("team-tab")))),
        F.when(tabbie & F.col("needs_roster"), page("speaker_tab", F.concat(base, F.lit("speaker-tab/")))),
    ))
    teams = open_lines.filter(tabbie & F.col("needs_results")).select("line_id", "pool_id").join(links, "line_id")
    return open_lines.select("line_id", "pool_id", F.inline(tabs)).unionByName(
        teams.select("line_id", "pool_id", F.lit("team_page").alias("kind"), "url")
    ).distinct()


def pages_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page still to be downloaded for tournaments not staged yet: never fetched, only failed, or cut short."""
    lines, fetches = _lines(spark, data_dir), read_table(spark, data_dir, "tab_pages")
    todo = pending(lines, read_table(spark, data_dir, "result_rows"), read_table(spark, data_dir, "speaker_rows"))
    bases = lines.select("line_id", page_base("url").alias("_base"))
    links = team_links_of(used_pages(fetches), lines).join(bases, "line_id").select("line_id", F.concat("_base", "href").alias("url"))
    # A line has one team tab and one speaker tab, wherever they were fetched from.
    place = F.when(F.col("kind") == "team_page", F.col("url")).otherwise("").alias("_place")
    whole = F.regexp_replace("html", r"(?U)\s+$", "").endswith("</html>")
    found = fetches.groupBy("line_id", "kind", place).agg(
        F.max(F.when(F.col("http_status") == 200, F.struct("fetched_at", -F.col("page_id"), whole.alias("whole"))))["whole"].alias("whole"),
        F.lit(True).alias("fetched"),
    )
    reason = F.when(F.isnull("fetched"), "missing").when(F.isnull("whole"), "failed").when(~F.col("whole"), "cut")
    return needed_pages(lines, todo, links).withColumn("_place", place).join(found, ["line_id", "kind", "_place"], "left").select(
        "line_id", "pool_id", "kind", "url", reason.alias("reason")
    ).filter("reason IS NOT NULL")


def speaker_tab_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each speaker's judge points on one scale: how many standard deviations above the mean of the tournament's speaker tab.

    A tab counts when its totals differ. Placeholders count towards mean and deviation but get no row.
    """
    tabs = _pages(spark, data_dir).filter(F.col("kind") == "speaker_tab")
    total = F.regexp_extract(strip_ws(F.get("cells", F.lit(3))), r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$", 0)
    rows = hp.page_first_table(tabs).filter((F.col("row_no") > 0) & (F.size("cells") >= 4)).select(
        "page_id", "line_id", F.lower(F.get("cells", F.lit(1))).alias("speaker_name"), F.get("cells", F.lit(2)).alias("team_name"),
        total.try_cast("double").alias("total"),
    ).filter("total IS NOT NULL").distinct()
    rows = stored(rows, run_dir(spark, "speaker-tabs"))
    scales = rows.groupBy("page_id").agg(F.avg("total").alias("mean"), F.stddev_pop("total").alias("deviation"), F.min("total").alias("low"), F.max("total").alias("high"))
    scored = rows.join(scales.filter("low < high"), "page_id").join(tabs.select("page_id", "pool_id"), "page_id")
    mean = F.avg((F.col("total") - F.col("mean")) / F.col("deviation"))
    return scored.filter(~F.col("speaker_name").isin(*PLACEHOLDER_SPEAKERS)).groupBy("pool_id", "speaker_name").agg(
        F.count_distinct("line_id").alias("tournaments"), F.when(F.abs(mean) < 1e-9, F.lit(0.0)).otherwise(mean).alias("mean_score")
    )


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: distinct urls, urls with a usable fetch, cut pages and team links without a page."""
    all_pages = read_table(spark, data_dir, "tab_pages")
    pages = used_pages(all_pages)
    urls = all_pages.groupBy("line_id").agg(F.countDistinct("url").alias("urls"))
    cut = ~F.regexp_replace(F.col("html"), r"(?U)\s+$", "").endswith("</html>")
    used = pages.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("used"), F.sum(cut.cast("long")).alias("cut")
    )
    lines = _lines(spark, data_dir)
    links = team_links_of(pages, lines)
    bases = lines.select("line_id", page_base("url").alias("_base"))
    targets = links.join(bases, "line_id").select("line_id", F.concat("_base", "href").alias("url"))
    team_pages = pages.filter(F.col("kind") == "team_page").select("line_id", "url")
    missing = targets.join(team_pages, ["line_id", "url"], "left_anti").groupBy("line_id").agg(
        F.count(F.lit(1)).alias("missing_team_pages")
    )
    return urls.join(used, "line_id", "left").join(missing, "line_id", "left").select(
        "line_id", "urls",
        F.coalesce("used", F.lit(0)).cast("bigint").alias("used"),
        F.coalesce("cut", F.lit(0)).cast("bigint").alias("cut"),
        F.coalesce("missing_team_pages", F.lit(0)).cast("bigint").alias("missing_team_pages"),
    )


def seat_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pool and seat (1 to 4, in speaking order): how teams that spoke from it were placed.

    Counts every team's own row of a room of four different teams, its own
    among them, with a place from 1 to 4.
    """
    pages = _pages(spark, data_dir)
    rows = rounds_of(team_rows_of(pages)[0]).unionByName(html_rounds_of(pages, _lines(spark, data_dir))[0])
    seat = F.array_position("names", F.col("team_name")).cast("int")
    counted = rows.withColumn("names", F.col("room.team_name")).filter(
        (F.size("names") == 4)
        & (F.size(F.array_distinct(F.array_compact("names"))) == 4)
        & (seat > 0)
        & F.col("place").between(1, 4)
    )
    pools = read_table(spark, data_dir, "tournaments").select("line_id", "pool_id")
    return counted.join(pools, "line_id").groupBy("pool_id", seat.alias("seat")).agg(
        F.count(F.lit(1)).alias("teams"),
        F.avg("place").alias("mean_place"),
        F.count_if(F.col("place") == 1).alias("firsts"),
        F.count_if(F.col("place") == 4).alias("lasts"),
    )
