"""Tournament-level rating jobs seeded from the stored ratings.

These rate every tournament on its own, with team seeds from the stored
master table, and expose each step of a round: rooms, pairwise outcomes,
the team's and opponents' ratings, round changes and their application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank import DEFAULT_DIVISOR, DEFAULT_K, PLACEHOLDER_SPEAKERS
from roomrank.functions import expected_score as expected
from roomrank.functions import pair_change as change_of
from roomrank.operators.priors import seed_teams as seed_teams_op
from roomrank.operators.ranking import positions
from roomrank.operators.rating import rate_rounds, team_history_rows
from roomrank.operators.rooms import pairwise_outcomes as pairs_op
from roomrank.operators.rooms import room_seats as room_seats_op
from roomrank.plans.staged import ROSTER_PRIORS_SQL, TEAM_SEEDS_SQL, priors_from_store
from roomrank.session import read_table, run_dir
from roomrank.sources.staged import dedupe_results, read_prior_ratings, roster_keys

TEAM_KEYS = ["pool_id", "seq", "team_name"]


def room_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rooms of four as one seat row per team; invalid rooms are written as rejects."""
    seats, rejects = room_seats_op(read_table(spark, data_dir, "result_rows"), scratch=run_dir(spark, "checked-rooms"))
    rejects.write.parquet(run_dir(spark, "room-rejects"))
    return seats


def pairwise_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of teams in each valid room with a win flag (ties lose)."""
    seats, _ = room_seats_op(read_table(spark, data_dir, "result_rows"))
    return pairs_op(seats)


def _seeded(spark: SparkSession, data_dir: str):
    seeds = seed_teams_op(priors_from_store(spark, data_dir))
    seats, _ = room_seats_op(read_table(spark, data_dir, "result_rows"))
    return seeds, seats


def rate_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round 1 of every tournament from stored-rating seeds; teams outside a full room carry."""
    seeds, seats = _seeded(spark, data_dir)
    rated = rate_rounds(seeds, seats.filter(F.col("round_number") == 1), num_rounds=1)
    return rated.select(*TEAM_KEYS, "seed_elo", (F.col("elo") - F.col("seed_elo")).alias("elo_change"), "elo")


def rate_tournament_history(spark: SparkSession, data_dir: str, num_rounds: int = 5) -> DataFrame:
    seeds, seats = _seeded(spark, data_dir)
    return rate_rounds(seeds, seats, num_rounds=num_rounds)


def rate_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seeded team's rating after rounds 0..5 of its tournament (round 0 is the seed)."""
    return team_history_rows(rate_tournament_history(spark, data_dir), TEAM_KEYS)


def tournament_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's whole-tournament change: final rating minus seed."""
    rated = rate_tournament_history(spark, data_dir)
    return rated.select(*TEAM_KEYS, (F.col("elo") - F.col("seed_elo")).alias("total_elo_change"))


def _credits(spark: SparkSession, data_dir: str) -> DataFrame:
    priors = priors_from_store(spark, data_dir)
    totals = tournament_change(spark, data_dir)
    return priors.join(totals, TEAM_KEYS, "left").select(
        *TEAM_KEYS,
        F.col("speaker_key").alias("speaker_name"),
        "prior_elo",
        (F.col("prior_elo") + F.coalesce(F.col("total_elo_change"), F.lit(0.0))).alias("new_elo"),
        "conflict",
        "placeholder",
    )


def credit_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rostered speaker moved by its team's whole tournament change."""
    return _credits(spark, data_dir).select(*TEAM_KEYS, "speaker_name", "prior_elo", "new_elo")


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first tournament of each pool into the stored table: new ratings win.

    Placeholders and names on two teams are not written back.
    """
    stored = read_prior_ratings(read_table(spark, data_dir, "prior_ratings"), keep_placeholders=True).select(
        "pool_id", "speaker_name", F.col("speaker_elo").alias("_old")
    )
    credits = _credits(spark, data_dir)
    firsts = credits.groupBy("pool_id").agg(F.min("seq").alias("_first"))
    updates = credits.join(firsts, "pool_id").filter(
        (F.col("seq") == F.col("_first")) & ~F.col("placeholder") & ~F.col("conflict")
    ).select("pool_id", "speaker_name", F.col("new_elo").alias("_new"))
    return stored.join(updates, ["pool_id", "speaker_name"], "full").select(
        "pool_id", "speaker_name", F.coalesce("_new", "_old").alias("speaker_elo")
    )


def _round_one_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dedupe_results(read_table(spark, data_dir, "result_rows"))
    return rows.filter(F.col("round_number") == 1)


RESULT_OUT = ["pool_id", "seq", "team_name", "team_result", "opp_1_name", "opp_1_result",
              "opp_2_name", "opp_2_result", "opp_3_name", "opp_3_result"]


def _with_team_rating(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    seeds = seed_teams_op(priors_from_store(spark, data_dir)).select(*TEAM_KEYS, "seed_elo")
    rows = _round_one_rows(spark, data_dir).select(*RESULT_OUT)
    rated = rows.join(seeds, TEAM_KEYS, "inner").withColumnRenamed("seed_elo", "team_elo")
    return rated, seeds


def attach_team_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-1 results rows with the team's own pre-round rating; unrated teams drop."""
    rated, _ = _with_team_rating(spark, data_dir)
    return rated.select(*RESULT_OUT, "team_elo")


def _with_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    rated, seeds = _with_team_rating(spark, data_dir)
    out = rated
    for i in (1, 2, 3):
        opp = seeds.select(
            "pool_id", "seq", F.col("team_name").alias(f"opp_{i}_name"), F.col("seed_elo").alias(f"opp_{i}_elo")
        )
        out = out.join(opp, ["pool_id", "seq", f"opp_{i}_name"], "inner")
    return out


def attach_opponent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows with their three opponents' ratings; a row with any unrated opponent is lost."""
    return _with_opponents(spark, data_dir).select(
        "pool_id", "seq", "team_name", "team_elo", "opp_1_elo", "opp_2_elo", "opp_3_elo"
    )


def _row_change(k=DEFAULT_K, divisor=DEFAULT_DIVISOR):
    total = F.lit(0.0)
    for i in (1, 2, 3):
        won = F.coalesce(F.col("team_result") < F.col(f"opp_{i}_result"), F.lit(False))
        total = total + change_of(won, expected(F.col("team_elo"), F.col(f"opp_{i}_elo"), divisor), k)
    return total


def round_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated row, the sum of its three pairwise changes (not divided by three)."""
    return _with_opponents(spark, data_dir).select(
        "pool_id", "seq", "team_name", _row_change().alias("elo_change")
    )


def apply_round_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds plus summed round changes, under both policies for teams without a change.

    'drop' keeps only teams with a change; 'carry' keeps every seeded team.
    """
    seeds = seed_teams_op(priors_from_store(spark, data_dir)).select(*TEAM_KEYS, "seed_elo")
    changes = round_change(spark, data_dir).groupBy(*TEAM_KEYS).agg(F.sum("elo_change").alias("_chg"))
    joined = seeds.join(changes, TEAM_KEYS, "left")
    carry = joined.select(*TEAM_KEYS, F.lit("carry").alias("on_missing"),
                          (F.col("seed_elo") + F.coalesce("_chg", F.lit(0.0))).alias("elo"))
    drop = joined.filter(F.col("_chg").isNotNull()).select(
        *TEAM_KEYS, F.lit("drop").alias("on_missing"), (F.col("seed_elo") + F.col("_chg")).alias("elo")
    )
    return carry.unionByName(drop)


def pair_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pairwise change per results row and opponent slot, with stand-in team ratings.

    The stand-in rating 1400 + 20 * (name length mod 10) exercises the formula
    on every row without a season run.
    """
    rows = dedupe_results(read_table(spark, data_dir, "result_rows")).filter(F.col("team_result").isNotNull())
    stand_in = lambda c: F.lit(1400.0) + F.lit(20.0) * (F.length(c) % 10)
    slots = rows.select(
        "pool_id", "seq", "round_number", "team_name", "team_result",
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("opp_slot"), F.col(f"opp_{i}_name").alias("opp_name"),
                     F.col(f"opp_{i}_result").alias("opp_result"))
            for i in (1, 2, 3)
        ])),
    ).filter(F.col("opp_name").isNotNull() & F.col("opp_result").isNotNull())
    won = F.col("team_result") < F.col("opp_result")
    return slots.select(
        "pool_id", "seq", "round_number", "team_name", "opp_slot", won.alias("won"),
        change_of(won, expected(stand_in(F.col("team_name")), stand_in(F.col("opp_name")), 400.0), 32.0).alias("change"),
    )


def expected_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win probabilities for neighbouring stored ratings of a pool, at divisors 32 and 400.

    NaN or NULL ratings give NULL; huge gaps saturate at 1.0 and 0.0.
    """
    pr = read_table(spark, data_dir, "prior_ratings").select("pool_id", "speaker_name", "rated_at", "speaker_elo")
    # Positions come from range slices, and each row meets the next by an
    # equi-join on position, so no pool is ordered inside one task.
    order = [F.col("speaker_name").asc(), F.col("rated_at").asc(), F.col("speaker_elo").asc()]
    pos = positions(spark, pr, ["pool_id"], order, run_dir(spark, "rating-pairs"), "pair_no")
    a = pos.select("pool_id", "pair_no", F.col("speaker_elo").alias("rating_a"))
    b = pos.select("pool_id", (F.col("pair_no") - 1).alias("pair_no"), F.col("speaker_elo").alias("rating_b"))
    paired = a.join(b, ["pool_id", "pair_no"])
    ok = (
        F.col("rating_a").isNotNull() & F.col("rating_b").isNotNull()
        & ~F.isnan("rating_a") & ~F.isnan("rating_b")
    )
    divs = paired.withColumn("divisor", F.explode(F.array(F.lit(32), F.lit(400))))
    return divs.select(
        "pool_id", "pair_no", "divisor", "rating_a", "rating_b",
        F.when(ok, expected("rating_a", "rating_b", F.col("divisor"))).alias("e_ab"),
        F.when(ok, expected("rating_b", "rating_a", F.col("divisor"))).alias("e_ba"),
    )



# DuckDB statement of room_seats over a view named ``result_rows``: each distinct row (file
# position aside) names a room; rooms are kept when valid and seats numbered by name order.
ROOM_SEATS_SQL = """
WITH d AS (
  SELECT DISTINCT pool_id, seq, slug, team_name, team_result, round_number, opp_1_name, opp_1_result,
         opp_2_name, opp_2_result, opp_3_name, opp_3_result, posted_at
  FROM result_rows
), r AS (
  SELECT row_number() OVER () AS rid, * FROM d
), m AS (
  SELECT rid, pool_id, seq, round_number, team_name AS name, team_result AS place FROM r
  UNION ALL SELECT rid, pool_id, seq, round_number, opp_1_name, opp_1_result FROM r WHERE opp_1_name IS NOT NULL
  UNION ALL SELECT rid, pool_id, seq, round_number, opp_2_name, opp_2_result FROM r WHERE opp_2_name IS NOT NULL
  UNION ALL SELECT rid, pool_id, seq, round_number, opp_3_name, opp_3_result FROM r WHERE opp_3_name IS NOT NULL
), rooms AS (
  SELECT rid, to_json(list_sort(list(name))) AS room_id, list_sort(list(name)) AS names FROM m GROUP BY rid
), per AS (
  SELECT m.pool_id, m.seq, m.round_number, rooms.room_id, any_value(rooms.names) AS names, m.name,
         count(*) AS n, count(m.place) AS n_place, min(m.place) AS place, max(m.place) AS max_place
  FROM m JOIN rooms USING (rid)
  GROUP BY m.pool_id, m.seq, m.round_number, rooms.room_id, m.name
), flagged AS (
  SELECT *,
         n = n_place AND place = max_place AND place BETWEEN 1 AND 4
         AND min(room_id) OVER (PARTITION BY pool_id, seq, round_number, name)
           = max(room_id) OVER (PARTITION BY pool_id, seq, round_number, name) AS ok
  FROM per
), rooms_ok AS (
  SELECT *, len(names) = 4 AND len(list_distinct(names)) = 4
         AND bool_and(coalesce(ok, false)) OVER (PARTITION BY pool_id, seq, round_number, room_id) AS room_ok
  FROM flagged
)
SELECT pool_id, seq, round_number, room_id, CAST(list_position(names, name) AS INTEGER) AS seat,
       name AS team_name, CAST(place AS INTEGER) AS place
FROM rooms_ok WHERE room_ok
"""


# DuckDB statement of expected_score over ``prior_ratings``: neighbouring rows of a pool.
RATING_PAIRS_SQL = """
WITH o AS (
  SELECT pool_id, speaker_elo AS rating_a,
         row_number() OVER w AS pair_no, lead(speaker_elo) OVER w AS rating_b, lead(1) OVER w AS has_next
  FROM prior_ratings
  WINDOW w AS (PARTITION BY pool_id ORDER BY speaker_name ASC NULLS FIRST, rated_at ASC NULLS FIRST,
               speaker_elo ASC NULLS FIRST)
), d AS (
  SELECT o.*, v.divisor FROM o, (VALUES (32), (400)) v(divisor) WHERE has_next IS NOT NULL
), ok AS (
  SELECT *, rating_a IS NOT NULL AND rating_b IS NOT NULL
            AND lower(CAST(rating_a AS VARCHAR)) NOT IN ('nan', '-nan')
            AND lower(CAST(rating_b AS VARCHAR)) NOT IN ('nan', '-nan') AS good
  FROM d
)
SELECT pool_id, pair_no, CAST(divisor AS INTEGER) AS divisor, rating_a, rating_b,
       CASE WHEN good THEN 1.0 / (1.0 + pow(10.0, (rating_b - rating_a) / divisor)) END AS e_ab,
       CASE WHEN good THEN 1.0 / (1.0 + pow(10.0, (rating_a - rating_b) / divisor)) END AS e_ba
FROM ok
"""


# DuckDB statement of pairwise_outcomes: ordered pairs of each valid room.
PAIR_OUTCOMES_SQL = f"""
WITH seats AS ({ROOM_SEATS_SQL})
SELECT a.pool_id, a.seq, a.round_number, a.team_name, b.team_name AS opp_name, a.place, b.place AS opp_place,
       a.place < b.place AS won
FROM seats a JOIN seats b ON a.pool_id = b.pool_id AND a.seq = b.seq AND a.round_number = b.round_number
 AND a.room_id = b.room_id AND a.team_name <> b.team_name
"""


# DuckDB statement of rate_round: round 1 from stored-rating seeds, teams outside a full room carried.
ROUND_ONE_SQL = f"""
WITH seeds AS ({TEAM_SEEDS_SQL}), seats AS ({ROOM_SEATS_SQL}), r1 AS (
  SELECT s.*, d.seed_elo FROM seats s LEFT JOIN seeds d USING (pool_id, seq, team_name) WHERE s.round_number = 1
), full_rooms AS (
  SELECT pool_id, seq, room_id FROM r1 GROUP BY pool_id, seq, room_id HAVING count(seed_elo) = 4
), ch AS (
  SELECT a.pool_id, a.seq, a.team_name,
         sum(32.0 * ((CASE WHEN a.place < b.place THEN 1.0 ELSE 0.0 END)
                     - 1.0 / (1.0 + pow(10.0, (b.seed_elo - a.seed_elo) / 400.0)))) AS change
  FROM r1 a JOIN r1 b ON a.pool_id = b.pool_id AND a.seq = b.seq AND a.room_id = b.room_id AND a.team_name <> b.team_name
  JOIN full_rooms f ON f.pool_id = a.pool_id AND f.seq = a.seq AND f.room_id = a.room_id
  GROUP BY a.pool_id, a.seq, a.team_name
)
SELECT d.pool_id, d.seq, d.team_name, d.seed_elo, coalesce(ch.change, 0.0) AS elo_change,
       d.seed_elo + coalesce(ch.change, 0.0) AS elo
FROM seeds d LEFT JOIN ch USING (pool_id, seq, team_name)
"""


# Row-by-row statements of round 1: each results row joined to its own and its opponents' seeds.
_ROUND_ROWS = f"""
WITH seeds AS ({TEAM_SEEDS_SQL}), r1 AS (
  SELECT DISTINCT pool_id, seq, slug, team_name, team_result, round_number, opp_1_name, opp_1_result,
         opp_2_name, opp_2_result, opp_3_name, opp_3_result, posted_at
  FROM result_rows WHERE round_number = 1
), rated AS (
  SELECT r.pool_id, r.seq, r.team_name, r.team_result, r.opp_1_name, r.opp_1_result, r.opp_2_name,
         r.opp_2_result, r.opp_3_name, r.opp_3_result, s.seed_elo AS team_elo
  FROM r1 r JOIN seeds s USING (pool_id, seq, team_name)
), opp AS (
  SELECT t.*, s1.seed_elo AS opp_1_elo, s2.seed_elo AS opp_2_elo, s3.seed_elo AS opp_3_elo
  FROM rated t
  JOIN seeds s1 ON s1.pool_id = t.pool_id AND s1.seq = t.seq AND s1.team_name = t.opp_1_name
  JOIN seeds s2 ON s2.pool_id = t.pool_id AND s2.seq = t.seq AND s2.team_name = t.opp_2_name
  JOIN seeds s3 ON s3.pool_id = t.pool_id AND s3.seq = t.seq AND s3.team_name = t.opp_3_name
), changes AS (
  SELECT pool_id, seq, team_name,
         32.0 * ((CASE WHEN team_result < opp_1_result THEN 1.0 ELSE 0.0 END) - 1.0 / (1.0 + pow(10.0, (opp_1_elo - team_elo) / 400.0)))
       + 32.0 * ((CASE WHEN team_result < opp_2_result THEN 1.0 ELSE 0.0 END) - 1.0 / (1.0 + pow(10.0, (opp_2_elo - team_elo) / 400.0)))
       + 32.0 * ((CASE WHEN team_result < opp_3_result THEN 1.0 ELSE 0.0 END) - 1.0 / (1.0 + pow(10.0, (opp_3_elo - team_elo) / 400.0)))
         AS elo_change
  FROM opp
)
"""

TEAM_RATING_ROWS_SQL = _ROUND_ROWS + "SELECT * FROM rated"

OPPONENT_RATING_ROWS_SQL = _ROUND_ROWS + """
SELECT pool_id, seq, team_name, team_elo, opp_1_elo, opp_2_elo, opp_3_elo FROM opp
"""

ROW_CHANGES_SQL = _ROUND_ROWS + "SELECT * FROM changes"

APPLIED_CHANGES_SQL = _ROUND_ROWS + """
, summed AS (SELECT pool_id, seq, team_name, sum(elo_change) AS change FROM changes GROUP BY pool_id, seq, team_name)
SELECT d.pool_id, d.seq, d.team_name, 'drop' AS on_missing, d.seed_elo + c.change AS elo
FROM seeds d JOIN summed c USING (pool_id, seq, team_name)
UNION ALL
SELECT d.pool_id, d.seq, d.team_name, 'carry' AS on_missing, d.seed_elo + coalesce(c.change, 0.0) AS elo
FROM seeds d LEFT JOIN summed c USING (pool_id, seq, team_name)
"""


def _unrolled_rounds(num_rounds: int, extra: str = "") -> str:
    """CTEs ``e0`` .. ``e{n}``: every seeded team's rating after each round, one CTE per round.

    ``extra`` adds CTEs (each followed by a comma) right after the seeds.
    """
    parts = [f"WITH seeds AS ({TEAM_SEEDS_SQL}), {extra} seats AS ({ROOM_SEATS_SQL}),",
             "e0 AS (SELECT pool_id, seq, team_name, seed_elo AS elo FROM seeds)"]
    for n in range(1, num_rounds + 1):
        parts.append(f""",
r{n} AS (
  SELECT s.pool_id, s.seq, s.room_id, s.team_name, s.place, e.elo
  FROM seats s LEFT JOIN e{n - 1} e USING (pool_id, seq, team_name) WHERE s.round_number = {n}
), f{n} AS (
  SELECT pool_id, seq, room_id FROM r{n} GROUP BY pool_id, seq, room_id HAVING count(elo) = 4
), c{n} AS (
  SELECT a.pool_id, a.seq, a.team_name,
         sum(32.0 * ((CASE WHEN a.place < b.place THEN 1.0 ELSE 0.0 END)
                     - 1.0 / (1.0 + pow(10.0, (b.elo - a.elo) / 400.0)))) AS change
  FROM r{n} a JOIN r{n} b ON a.pool_id = b.pool_id AND a.seq = b.seq AND a.room_id = b.room_id
   AND a.team_name <> b.team_name
  JOIN f{n} f ON f.pool_id = a.pool_id AND f.seq = a.seq AND f.room_id = a.room_id
  GROUP BY a.pool_id, a.seq, a.team_name
), e{n} AS MATERIALIZED (
  SELECT e.pool_id, e.seq, e.team_name, e.elo + coalesce(c.change, 0.0) AS elo
  FROM e{n - 1} e LEFT JOIN c{n} c USING (pool_id, seq, team_name)
)""")
    return "".join(parts)


# DuckDB statement of rate_tournament: five rounds unrolled from stored-rating seeds.
TEAM_HISTORY_SQL = _unrolled_rounds(5) + """
, hist AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT pool_id, seq, team_name, {n} AS round_number, elo FROM e{n}" for n in range(6)
) + """
)
SELECT h.pool_id, h.seq, h.team_name, CAST(h.round_number AS INTEGER) AS round_number,
       CASE WHEN h.round_number = 0 THEN 0.0 ELSE h.elo - p.elo END AS elo_change, h.elo
FROM hist h LEFT JOIN hist p ON p.pool_id = h.pool_id AND p.seq = h.seq AND p.team_name = h.team_name
 AND p.round_number = h.round_number - 1
"""

# DuckDB statement of tournament_change: rating after round 5 minus the seed.
TOURNAMENT_CHANGES_SQL = _unrolled_rounds(5) + """
SELECT e5.pool_id, e5.seq, e5.team_name, e5.elo - e0.elo AS total_elo_change
FROM e5 JOIN e0 USING (pool_id, seq, team_name)
"""

# DuckDB statement of credit_speakers: each rostered speaker's prior plus its team's whole change.
SPEAKER_CREDITS_SQL = _unrolled_rounds(5, extra=f"priors AS ({ROSTER_PRIORS_SQL}),") + """
, totals AS (SELECT e5.pool_id, e5.seq, e5.team_name, e5.elo - e0.elo AS total FROM e5 JOIN e0 USING (pool_id, seq, team_name))
SELECT p.pool_id, p.seq, p.team_name, p.speaker_name, p.prior_elo, p.prior_elo + coalesce(t.total, 0.0) AS new_elo
FROM priors p LEFT JOIN totals t USING (pool_id, seq, team_name)
"""

# DuckDB statement of upsert_ratings: the first tournament of each pool credited and merged into
# the stored table (every stored key, placeholders included; NaN read as missing).
MERGED_RATINGS_SQL = _unrolled_rounds(5, extra=f"priors AS ({ROSTER_PRIORS_SQL}),") + """
, totals AS (SELECT e5.pool_id, e5.seq, e5.team_name, e5.elo - e0.elo AS total FROM e5 JOIN e0 USING (pool_id, seq, team_name))
, credits AS (
  SELECT p.pool_id, p.seq, p.team_name, p.speaker_name, p.prior_elo + coalesce(t.total, 0.0) AS new_elo
  FROM priors p LEFT JOIN totals t USING (pool_id, seq, team_name)
), conflicts AS (
  SELECT pool_id, seq, speaker_name FROM credits GROUP BY pool_id, seq, speaker_name HAVING count(DISTINCT team_name) > 1
), firsts AS (
  SELECT pool_id, min(seq) AS first_seq FROM credits GROUP BY pool_id
), updates AS (
  SELECT c.pool_id, c.speaker_name, c.new_elo
  FROM credits c JOIN firsts f ON f.pool_id = c.pool_id AND c.seq = f.first_seq
  ANTI JOIN conflicts x ON x.pool_id = c.pool_id AND x.seq = c.seq AND x.speaker_name = c.speaker_name
  WHERE c.speaker_name NOT IN ('speaker 1', 'speaker 2')
), k AS (
  SELECT pool_id, lower(speaker_name) AS speaker_name, speaker_elo, rated_at,
         speaker_elo IS NOT NULL AND lower(CAST(speaker_elo AS VARCHAR)) NOT IN ('nan', '-nan') AS has_num
  FROM prior_ratings WHERE speaker_name IS NOT NULL
), kept AS (
  SELECT pool_id, speaker_name,
         arg_max(speaker_elo, struct_pack(t := rated_at, e := speaker_elo)) FILTER (WHERE has_num) AS old_elo
  FROM k GROUP BY pool_id, speaker_name
)
SELECT coalesce(u.pool_id, s.pool_id) AS pool_id, coalesce(u.speaker_name, s.speaker_name) AS speaker_name,
       coalesce(u.new_elo, s.old_elo) AS speaker_elo
FROM updates u FULL JOIN kept s ON s.pool_id = u.pool_id AND s.speaker_name = u.speaker_name
"""
