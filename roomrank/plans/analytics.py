"""Analytics over the staged tables that need no rating fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.functions import speaker_key, tournament_slug, classify_source
from roomrank.operators.graph import connected_components
from roomrank.operators.names import name_norm, one_edit_pairs
from roomrank.operators.ranking import rank_desc
from roomrank.operators.rooms import room_seats
from roomrank.operators.strengths import fit_plackett_luce
from roomrank.plans.rounds import ROOM_SEATS_SQL
from roomrank.plans.season import season_ratings, season_roster
from roomrank.session import read_table, run_dir
from roomrank.sources.staged import dedupe_results, roster_keys


def _keys(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "speaker_rows").filter(F.col("speaker_name").isNotNull()).select(
        "pool_id", "seq", "team_name", speaker_key("speaker_name").alias("speaker_name")
    )


def approx_distinct_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct speaker keys per pool (HyperLogLog++, about 1% relative error)."""
    # Null names are skipped by the counter, not filtered, so every pool keeps its row.
    rows = read_table(spark, data_dir, "speaker_rows")
    return rows.groupBy("pool_id").agg(
        F.approx_count_distinct(speaker_key("speaker_name"), 0.01).alias("speakers")
    )


def frequent_speakers_approx(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Speakers attending at least ``support`` of all tournaments, counted in one aggregation pass.

    Appearances are distinct (pool, seq) per key. The per-key count is a
    partial + final hash aggregate over distinct attendance rows, so the counts
    are exact (well inside the approximate bounds the report promises) without
    any group collected in one task.
    """
    keys = _keys(spark, data_dir).select("pool_id", "seq", "speaker_name").distinct()
    total = keys.select("pool_id", "seq").distinct().count()
    counts = keys.groupBy("pool_id", "speaker_name").agg(F.count(F.lit(1)).alias("appearances"))
    return counts.filter(F.col("appearances") >= F.lit(support * total))


def _members(spark, data_dir) -> DataFrame:
    """Team members that count for pair reports: placeholders and names on two teams excluded."""
    return roster_keys(read_table(spark, data_dir, "speaker_rows")).filter(
        ~F.col("placeholder") & ~F.col("conflict")
    ).select("pool_id", "seq", "team_name", "speaker_key")


def head_to_head_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two speakers whose teams met in a valid room: meetings, wins each way, ties.

    Fan-out is bounded by the room: team members are joined to seats, and a
    room's members are paired only with the other teams' members.
    """
    seats, _ = room_seats(read_table(spark, data_dir, "result_rows"))
    m = _members(spark, data_dir)
    seated = seats.join(m, ["pool_id", "seq", "team_name"]).select(
        "pool_id", "seq", "round_number", "room_id", "team_name", "place", "speaker_key"
    )
    keys = ["pool_id", "seq", "round_number", "room_id"]
    a = seated.select(*keys, F.col("team_name").alias("_ta"), F.col("place").alias("_pa"), F.col("speaker_key").alias("key_a"))
    b = seated.select(*keys, F.col("team_name").alias("_tb"), F.col("place").alias("_pb"), F.col("speaker_key").alias("key_b"))
    pairs = a.join(b, keys).filter((F.col("_ta") != F.col("_tb")) & (F.col("key_a") < F.col("key_b")))
    return pairs.groupBy("pool_id", "key_a", "key_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.sum((F.col("_pa") < F.col("_pb")).cast("long")).alias("wins_a"),
        F.sum((F.col("_pb") < F.col("_pa")).cast("long")).alias("wins_b"),
        F.sum((F.col("_pa") == F.col("_pb")).cast("long")).alias("ties"),
    )


def partner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two speakers on one team: tournaments together, valid rooms and mean place."""
    m = _members(spark, data_dir)
    tk = ["pool_id", "seq", "team_name"]
    pairs = (
        m.withColumnRenamed("speaker_key", "key_a")
        .join(m.withColumnRenamed("speaker_key", "key_b"), tk)
        .filter(F.col("key_a") < F.col("key_b"))
    )
    seats, _ = room_seats(read_table(spark, data_dir, "result_rows"))
    team_rooms = seats.groupBy(*tk).agg(F.count(F.lit(1)).alias("_rooms"), F.sum("place").alias("_places"))
    return (
        pairs.join(team_rooms, tk, "left")
        .groupBy("pool_id", "key_a", "key_b")
        .agg(
            F.count(F.lit(1)).alias("tournaments"),
            F.coalesce(F.sum("_rooms"), F.lit(0)).cast("bigint").alias("rounds"),
            (F.sum("_places") / F.sum("_rooms")).alias("mean_place"),
        )
    )


def alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of one pool that fold to the same name once accents and extra spaces are removed."""
    keys = _keys(spark, data_dir)
    counts = keys.groupBy("pool_id", "speaker_name").agg(F.countDistinct("seq").alias("_n"))
    normed = counts.withColumn("_norm", name_norm("speaker_name"))
    a = normed.select("pool_id", "_norm", F.col("speaker_name").alias("key_a"), F.col("_n").alias("n_a"))
    b = normed.select("pool_id", "_norm", F.col("speaker_name").alias("key_b"), F.col("_n").alias("n_b"))
    return a.join(b, ["pool_id", "_norm"]).filter(F.col("key_a") < F.col("key_b")).select(
        "pool_id", "key_a", "key_b", "n_a", "n_b"
    )


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of one pool, five characters or longer, exactly one edit apart."""
    keys = _keys(spark, data_dir).select("pool_id", "speaker_name").distinct().filter(
        F.length("speaker_name") >= 5
    )
    return one_edit_pairs(keys, "pool_id", "speaker_name").select("pool_id", "key_a", "key_b")


def speaker_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of speakers linked by shared teams or shared valid rooms, per pool."""
    m = _members_all(spark, data_dir)
    seats, _ = room_seats(read_table(spark, data_dir, "result_rows"))
    # A node per speaker key and per team occurrence; edges join a speaker to
    # its team and a team to its room, so no all-pairs expansion is needed.
    speaker_node = F.concat(F.lit("s|"), F.col("speaker_key"))
    team_node = F.concat(F.lit("t|"), F.col("seq").cast("string"), F.lit("|"), F.col("team_name"))
    room_node = F.concat(F.lit("r|"), F.col("seq").cast("string"), F.lit("|"),
                         F.col("round_number").cast("string"), F.lit("|"), F.col("room_id"))
    e1 = m.select("pool_id", speaker_node.alias("src"), team_node.alias("dst"))
    # Only teams with a counted member link rooms; a team without one is no chain.
    seats = seats.join(m.select("pool_id", "seq", "team_name").distinct(), ["pool_id", "seq", "team_name"])
    e2 = seats.select("pool_id", team_node.alias("src"), room_node.alias("dst"))
    comps = connected_components(spark, e1.unionByName(e2), "pool_id")
    speakers = comps.filter(F.col("node").startswith("s|")).select(
        "pool_id", F.substring("node", 3, 1 << 30).alias("speaker_name"), "component_node"
    )
    sizes = speakers.groupBy("pool_id", "component_node").agg(
        F.min("speaker_name").alias("component"), F.count(F.lit(1)).alias("component_size")
    )
    return speakers.join(sizes, ["pool_id", "component_node"]).select(
        "pool_id", "speaker_name", "component", "component_size"
    )


def _members_all(spark, data_dir) -> DataFrame:
    return roster_keys(read_table(spark, data_dir, "speaker_rows")).filter(~F.col("placeholder")).select(
        "pool_id", "seq", "team_name", "speaker_key"
    )


# DuckDB statement of speaker_activity_by_year over ``result_rows`` and ``speaker_rows``.
ACTIVITY_BY_YEAR_SQL = """
WITH years AS (
  SELECT pool_id, seq, CAST(year(timezone('UTC', min(posted_at))) AS INTEGER) AS year
  FROM result_rows GROUP BY pool_id, seq
), active AS (
  SELECT DISTINCT s.pool_id, lower(s.speaker_name) AS speaker_name, y.year
  FROM speaker_rows s JOIN years y USING (pool_id, seq) WHERE s.speaker_name IS NOT NULL
), debut AS (
  SELECT pool_id, speaker_name, min(year) AS debut FROM active GROUP BY ALL
), people AS (
  SELECT a.pool_id, a.year, count(*) AS speakers, count(*) FILTER (WHERE a.year = d.debut) AS debuts
  FROM active a JOIN debut d USING (pool_id, speaker_name) GROUP BY a.pool_id, a.year
), held AS (
  SELECT pool_id, year, count(*) AS tournaments FROM years GROUP BY ALL
)
SELECT h.pool_id, h.year, h.tournaments, coalesce(p.speakers, 0)::BIGINT AS speakers,
       coalesce(p.debuts, 0)::BIGINT AS debuts
FROM held h LEFT JOIN people p USING (pool_id, year)
"""


def speaker_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pool and UTC year: tournaments held, active speakers and debuting speakers."""
    results = read_table(spark, data_dir, "result_rows")
    utc = F.to_utc_timestamp(F.col("_first"), F.current_timezone())
    years = results.groupBy("pool_id", "seq").agg(F.min("posted_at").alias("_first")).select(
        "pool_id", "seq", F.year(utc).alias("year")
    )
    active = _keys(spark, data_dir).select("pool_id", "seq", "speaker_name").distinct().join(years, ["pool_id", "seq"])
    per_key = active.groupBy("pool_id", "speaker_name", "year").agg(F.lit(1).alias("_x"))
    first = per_key.groupBy("pool_id", "speaker_name").agg(F.min("year").alias("_debut"))
    speakers = per_key.join(first, ["pool_id", "speaker_name"]).groupBy("pool_id", "year").agg(
        F.count(F.lit(1)).alias("speakers"),
        F.sum((F.col("year") == F.col("_debut")).cast("long")).alias("debuts"),
    )
    tourn = years.groupBy("pool_id", "year").agg(F.count(F.lit(1)).alias("tournaments"))
    return tourn.join(speakers, ["pool_id", "year"], "left").select(
        "pool_id", F.col("year").cast("int"), "tournaments",
        F.coalesce("speakers", F.lit(0)).cast("bigint").alias("speakers"),
        F.coalesce("debuts", F.lit(0)).cast("bigint").alias("debuts"),
    )


# DuckDB statement of late_results_audit over ``result_rows``.
LATE_RESULT_ROWS_SQL = """
WITH d AS (
  SELECT DISTINCT pool_id, seq, slug, team_name, team_result, round_number, opp_1_name, opp_1_result,
         opp_2_name, opp_2_result, opp_3_name, opp_3_result, posted_at
  FROM result_rows
), s AS (
  SELECT *, (epoch_us(posted_at) - epoch_us(min(posted_at) OVER (PARTITION BY pool_id, seq, round_number)))
            / 3600000000.0 AS delay_hours
  FROM d
)
SELECT pool_id, seq, round_number, team_name, posted_at, delay_hours FROM s WHERE delay_hours > 24
"""


def late_results_audit(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Results rows posted more than ``hours`` after the first row of their round."""
    rows = dedupe_results(read_table(spark, data_dir, "result_rows"))
    starts = rows.groupBy("pool_id", "seq", "round_number").agg(F.min("posted_at").alias("_start"))
    delay = (F.unix_micros("posted_at") - F.unix_micros("_start")) / F.lit(3600.0 * 1e6)
    return rows.join(starts, ["pool_id", "seq", "round_number"]).select(
        "pool_id", "seq", "round_number", "team_name", "posted_at", delay.alias("delay_hours")
    ).filter(F.col("delay_hours") > hours)


# DuckDB statement of team_points_standings: the seats of ROOM_SEATS_SQL, tallied per team.
TEAM_POINTS_SQL = f"""
WITH seats AS ({ROOM_SEATS_SQL}), tab AS (
  SELECT pool_id, seq, team_name, count(*) AS rooms, sum(4 - place)::BIGINT AS points,
         count(*) FILTER (WHERE place = 1) AS firsts
  FROM seats GROUP BY pool_id, seq, team_name
)
SELECT *, rank() OVER (PARTITION BY pool_id, seq ORDER BY points DESC)::BIGINT AS rank FROM tab
"""


def team_points_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tournament's team tab from valid rooms: rooms, points (4 - place), firsts and rank."""
    seats, _ = room_seats(read_table(spark, data_dir, "result_rows"))
    tab = seats.groupBy("pool_id", "seq", "team_name").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.sum(F.lit(4) - F.col("place")).cast("bigint").alias("points"),
        F.sum((F.col("place") == 1).cast("long")).alias("firsts"),
    )
    return rank_desc(spark, tab, ["pool_id", "seq"], "points", run_dir(spark, "team-tab"))


def rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input problem the rating run sets aside, once each, with a reason; written as a table."""
    t = read_table(spark, data_dir, "tournaments")
    lines = t.where(tournament_slug(F.col("url"), classify_source(F.col("url"))).isNull()).select(
        "pool_id", "seq", F.lit("unusable_line").alias("reason"), F.col("line_id").cast("string").alias("item")
    )
    _, rooms = room_seats(read_table(spark, data_dir, "result_rows"))
    two = roster_keys(read_table(spark, data_dir, "speaker_rows")).filter("conflict").select(
        "pool_id", "seq", F.lit("two_teams").alias("reason"), F.col("speaker_key").alias("item")
    )
    out = lines.unionByName(rooms).unionByName(two).dropDuplicates()
    path = run_dir(spark, "rejects")
    out.write.parquet(path)
    return spark.read.parquet(path)



def plackett_luce_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-free speaker strengths fitted to every valid room whose teams all have speakers, per pool.

    Returned beside each speaker's sequential season rating and both ranks in
    the pool, so the two orderings can be compared.
    """
    results = read_table(spark, data_dir, "result_rows")
    seats, _ = room_seats(results)
    roster = season_roster(read_table(spark, data_dir, "speaker_rows"))
    fitted = fit_plackett_luce(spark, seats, roster, run_dir(spark, "plackett-luce"))
    elo = season_ratings(spark, data_dir)
    both = fitted.join(elo, ["pool_id", "speaker_name"], "left")
    base = run_dir(spark, "strength-ranks")
    by_fit = rank_desc(spark, both, ["pool_id"], "log_strength", f"{base}/fit", "strength_rank")
    return rank_desc(spark, by_fit, ["pool_id"], "speaker_elo", f"{base}/elo", "elo_rank")


def rank_agreement(compared: DataFrame) -> DataFrame:
    """Per pool: speakers compared and Spearman's correlation of ``strength_rank`` and ``elo_rank``.

    Spearman's coefficient is Pearson's on the ranks (ties keep their shared
    rank); ``corr`` is a partial-then-final aggregate, so a large pool needs no
    single task.
    """
    both = compared.filter(F.col("strength_rank").isNotNull() & F.col("elo_rank").isNotNull())
    return both.groupBy("pool_id").agg(
        F.count(F.lit(1)).alias("speakers"),
        F.corr(F.col("strength_rank").cast("double"), F.col("elo_rank").cast("double")).alias("spearman"),
    )


def elo_strength_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each pool's sequential Elo order agrees with its order-free Plackett-Luce order.

    A low coefficient flags a pool whose season ratings depend strongly on the
    order tournaments were played in, or whose speakers rarely meet.
    """
    return rank_agreement(plackett_luce_strengths(spark, data_dir))


# Team members for the pair reports: distinct lower-cased names, without placeholders and
# without keys entered on two teams of one tournament.
_PAIR_MEMBERS = f"""
WITH seats AS ({ROOM_SEATS_SQL}), keyed AS (
  SELECT DISTINCT pool_id, seq, team_name, lower(speaker_name) AS k FROM speaker_rows WHERE speaker_name IS NOT NULL
), two_teams AS (
  SELECT pool_id, seq, k FROM keyed GROUP BY pool_id, seq, k HAVING count(DISTINCT team_name) > 1
), members AS (
  SELECT keyed.* FROM keyed ANTI JOIN two_teams USING (pool_id, seq, k)
  WHERE k NOT IN ('speaker 1', 'speaker 2')
)
"""

HEAD_TO_HEAD_SQL = _PAIR_MEMBERS + """
, sm AS (
  SELECT s.pool_id, s.seq, s.round_number, s.room_id, s.team_name, s.place, m.k
  FROM seats s JOIN members m USING (pool_id, seq, team_name)
), pairs AS (
  SELECT a.pool_id, a.k AS key_a, b.k AS key_b, a.place AS pa, b.place AS pb
  FROM sm a JOIN sm b ON a.pool_id = b.pool_id AND a.seq = b.seq AND a.round_number = b.round_number
   AND a.room_id = b.room_id AND a.team_name <> b.team_name AND a.k < b.k
)
SELECT pool_id, key_a, key_b, count(*) AS meetings, count(*) FILTER (WHERE pa < pb) AS wins_a,
       count(*) FILTER (WHERE pb < pa) AS wins_b, count(*) FILTER (WHERE pa = pb) AS ties
FROM pairs GROUP BY pool_id, key_a, key_b
"""

PARTNERS_SQL = _PAIR_MEMBERS + """
, pairs AS (
  SELECT a.pool_id, a.seq, a.team_name, a.k AS key_a, b.k AS key_b
  FROM members a JOIN members b ON a.pool_id = b.pool_id AND a.seq = b.seq AND a.team_name = b.team_name AND a.k < b.k
), t AS (
  SELECT pool_id, key_a, key_b, count(DISTINCT seq) AS tournaments FROM pairs GROUP BY pool_id, key_a, key_b
), r AS (
  SELECT p.pool_id, p.key_a, p.key_b, count(*) AS rounds, avg(s.place) AS mean_place
  FROM pairs p JOIN seats s ON s.pool_id = p.pool_id AND s.seq = p.seq AND s.team_name = p.team_name
  GROUP BY p.pool_id, p.key_a, p.key_b
)
SELECT t.pool_id, t.key_a, t.key_b, t.tournaments, coalesce(r.rounds, 0) AS rounds, r.mean_place
FROM t LEFT JOIN r USING (pool_id, key_a, key_b)
"""
