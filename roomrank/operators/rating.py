"""The ordered rating operators: one round, one tournament, a whole season.

A round updates every room at once from pre-round ratings, so it is one
window over rooms. Rounds of a tournament chain into one lazy plan. A
tournament's team seeds depend on earlier tournaments of the pool through the
speakers, so a pool's tournaments must be rated in order. They are cut into
blocks of bounded size, and step ``s`` of a season rates the ``s``-th block of
every pool together, a task for some pools each. A tournament too large for a
task is a block of its own, spread over all tasks by room. A step writes each
new rating once, with the step in which its speaker plays next, and reads only
what earlier steps left for it; so the work grows with appearances, the number
of steps with the largest pool's size divided by that of a block, and lineage
stays one step long.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank import DEFAULT_DIVISOR, DEFAULT_INIT_ELO, DEFAULT_K, DEFAULT_NUM_ROUNDS
from roomrank.functions.rating import as_column, expected_score
from roomrank.session import run_dir, stored


def seat_rounds(seats: DataFrame, num_rounds: int, keys: list[str]) -> DataFrame:
    """One row per seated team with its (room_id, place) of each round 1..n as ``_r{n}``."""
    s = seats.filter(F.col("round_number").between(1, num_rounds))
    return s.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("round_number") == n, F.struct("room_id", "place"))).alias(f"_r{n}")
            for n in range(1, num_rounds + 1)
        ]
    )


def round_expressions(num_rounds: int, k, divisor, part_keys: list[str]) -> list[tuple[Column, Column]]:
    """Per round: the room-window column and the rating-change column that reads it.

    Each round is one window over (tournament, room): every member sees the
    pre-round ratings of its room, and a room counts only when all four of its
    teams are present. Unseated teams get their own window key, so they never
    pile up in one NULL partition. The expressions are independent of any
    DataFrame, so a season builds them once and every step reuses them.
    """
    kc, dc = as_column(k), as_column(divisor)
    out = []
    for n in range(1, num_rounds + 1):
        room = F.col(f"_r{n}.room_id")
        place = F.col(f"_r{n}.place")
        w = Window.partitionBy(*part_keys, room, F.when(room.isNull(), F.col("team_name")))
        members = F.collect_list(F.struct("team_name", place.alias("place"), "elo")).over(w)
        change = F.when(
            room.isNotNull() & (F.size("_members") == 4),
            F.aggregate(
                "_members",
                F.lit(0.0),
                lambda acc, m: acc
                + F.when(m["team_name"] == F.col("team_name"), F.lit(0.0)).otherwise(
                    kc * (
                        F.when(place < m["place"], F.lit(1.0)).otherwise(F.lit(0.0))
                        - expected_score(F.col("elo"), m["elo"], dc)
                    )
                ),
            ),
        ).otherwise(F.lit(0.0))
        new_elo = F.col("elo") + change
        out.append((members.alias("_members"), new_elo))
    return out


def fold_rounds(
    state: DataFrame,
    num_rounds: int,
    k,
    divisor,
    part_keys: list[str],
    exprs: list[tuple[Column, Column]] | None = None,
) -> DataFrame:
    """Apply rounds 1..n to teams carrying ``seed_elo`` and their ``_r{n}`` seats.

    Adds ``elo`` (after the last round) and ``history`` (ratings after rounds
    0..n); ``exprs`` are :func:`round_expressions` built ahead, when given.
    """
    exprs = exprs or round_expressions(num_rounds, k, divisor, part_keys)
    rest = [c for c in state.columns if c not in ("elo", "history", "_members")]
    state = state.select(*rest, F.col("seed_elo").alias("elo"), F.array(F.col("seed_elo")).alias("history"))
    for members, new_elo in exprs:
        # The room window, the new rating, then that rating appended to the history. The
        # rating expression is written once, never duplicated inside one projection.
        state = (
            state.select(*rest, "elo", "history", members)
            .select(*rest, new_elo.alias("elo"), "history")
            .select(*rest, "elo", F.concat("history", F.array("elo")).alias("history"))
        )
    return state.drop(*[f"_r{n}" for n in range(1, num_rounds + 1)])


def rate_rounds(
    teams: DataFrame,
    seats: DataFrame,
    *,
    num_rounds: int = DEFAULT_NUM_ROUNDS,
    k=DEFAULT_K,
    divisor=DEFAULT_DIVISOR,
    state_keys: list[str] | None = None,
    seat_keys: list[str] | None = None,
) -> DataFrame:
    """Fold ``num_rounds`` rounds over each tournament's teams.

    ``teams`` has ``state_keys`` (default pool_id, seq, team_name) and
    ``seed_elo``; ``seats`` has ``seat_keys`` plus ``round_number, room_id,
    place`` for valid rooms. A team in a room whose four teams are all in
    ``teams`` gains the sum of K * (S - E) over its three opponents; every
    other team keeps its rating for that round. Returns ``teams`` with
    ``elo`` (final) and ``history`` (ratings after rounds 0..num_rounds).
    ``k`` and ``divisor`` are numbers or column names, so several parameter
    variants can share one plan.
    """
    state_keys = state_keys or ["pool_id", "seq", "team_name"]
    seat_keys = seat_keys or ["pool_id", "seq", "team_name"]
    part_keys = [c for c in state_keys if c != "team_name"]
    state = teams.join(seat_rounds(seats, num_rounds, seat_keys), seat_keys, "left")
    return fold_rounds(state, num_rounds, k, divisor, part_keys)


def team_history_rows(rated: DataFrame, keys: list[str]) -> DataFrame:
    """Long team history: one row per team and round 0..n; round 0 holds the seed."""
    return rated.select(
        *keys, F.posexplode("history").alias("round_number", "elo"),
        F.col("history"),
    ).select(
        *keys,
        F.col("round_number").cast("int"),
        F.when(F.col("round_number") == 0, F.lit(0.0))
        .otherwise(F.col("elo") - F.get("history", F.col("round_number") - 1))
        .alias("elo_change"),
        "elo",
    )


def _numbers(*columns: pa.Array) -> np.ndarray:
    """A number for each row; rows equal in all ``columns`` get the same one, counted from 0."""
    found = np.zeros(len(columns[0]), "int64")
    for column in columns:
        coded = column.dictionary_encode(null_encoding="encode")
        codes = coded.indices.to_numpy(zero_copy_only=False).astype("int64")
        found = np.unique(found * (len(coded.dictionary) + 1) + codes, return_inverse=True)[1]
    return found


def block_fold(group: list[str], num_rounds: int, init_elo: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The function that rates whole tournaments of some pools in order of their ``turn``.

    It takes the pools' roster rows and seats, and returns teams: see
    :func:`rate_season`. Pools don't meet, so their tournaments of the same
    turn are rated together.
    """

    def fold(roster: pa.Table, seats: pa.Table) -> pa.Table:
        roster = roster.sort_by("turn")
        both = lambda c: pa.chunked_array([*roster[c].chunks, *seats[c].chunks], roster[c].type).combine_chunks()
        named = _numbers(*[both(c) for c in ("turn", *group, "team_name")])  # in order of turn
        found, team = np.unique(named[: len(roster)], return_inverse=True)
        by_team = np.argsort(team, kind="stable")
        roster, team = roster.take(pa.array(by_team)).combine_chunks(), team[by_team]
        firsts = np.searchsorted(team, np.arange(len(found)))
        ends = np.append(firsts, len(team))
        sizes = np.diff(ends)
        teams = roster.take(pa.array(firsts)).combine_chunks()
        turn = teams["turn"].to_numpy()
        stored = roster["stored"].to_numpy()
        pool = _numbers(*[roster[c].combine_chunks() for c in group])
        speaker = _numbers(pa.array(pool), roster["speaker_key"].combine_chunks())
        # What each speaker brings from earlier blocks, then the latest rating of this one.
        known, latest = np.zeros(len(speaker), bool), np.zeros(len(speaker))
        brought = roster["elo"].is_valid().to_numpy()
        known[speaker[brought]] = True
        latest[speaker[brought]] = roster["elo"].drop_null().to_numpy()
        k, divisor = (teams[c].to_numpy()[:, None, None] for c in ("_k", "_divisor"))

        turns, starts = np.unique(turn, return_index=True)
        starts = np.append(starts, len(turn))
        # The seats of teams with a roster.
        seated = np.searchsorted(found, named[len(named) - len(seats) :])
        rostered = np.append(found, -1)[seated] == named[len(named) - len(seats) :]
        seats, seated = seats.filter(pa.array(rostered)), seated[rostered]
        round_number, place = seats["round_number"].to_numpy(), seats["place"].to_numpy().astype("float64")
        rounds = []
        for n in range(1, num_rounds + 1):
            now = np.flatnonzero(round_number == n)
            now = now[np.argsort(seated[now], kind="stable")]
            own = seated[now]
            room = _numbers(pa.array(turn[own]), pa.array(pool[firsts[own]]), seats["room_id"].take(pa.array(now)).combine_chunks())
            full = np.bincount(room)[room] == 4
            order = np.argsort(room[full], kind="stable")
            rows, places = own[full][order].reshape(-1, 4), place[now][full][order].reshape(-1, 4)
            won = places[:, :, None] < places[:, None]
            rounds.append((rows, won, np.searchsorted(rows[:, 0], starts)))

        prior, history = np.empty(len(speaker)), np.empty((len(turn), num_rounds + 1))
        others = 1 - np.eye(4)
        for t in range(len(turns)):
            a, b = starts[t : t + 2]
            own = slice(ends[a], ends[b])
            who, credited = speaker[own], stored[own]
            prior[own] = np.where(credited & known[who], latest[who], init_elo)
            history[a:b, 0] = np.add.reduceat(prior[own], ends[a:b] - ends[a]) / sizes[a:b]
            for n, (rows, won, cuts) in enumerate(rounds):
                history[a:b, n + 1] = history[a:b, n]
                now = slice(cuts[t], cuts[t + 1])
                elo = history[rows[now], n]
                with np.errstate(over="ignore"):  # a huge gap is a chance of 0
                    expected = 1 / (1 + 10 ** ((elo[:, None] - elo[:, :, None]) / divisor[rows[now, 0]]))
                history[rows[now], n + 1] += (k[rows[now, 0]] * (won[now] - expected) * others).sum(axis=2)
            moved = prior[own] + (history[a:b, -1] - history[a:b, 0])[team[own] - a]
            latest[who[credited]], known[who[credited]] = moved[credited], True
        lists_of = lambda cuts, values: pa.ListArray.from_arrays(pa.array(cuts, "int32"), values)
        speakers = pa.StructArray.from_arrays([roster[c].combine_chunks() for c in _SPEAKER], _SPEAKER)
        per_team = np.arange(len(turn) + 1) * (num_rounds + 1)
        return teams.select([*group, "seq", "team_name"]).append_column("_speakers", lists_of(ends, speakers)).append_column(
            "_priors", lists_of(ends, pa.array(prior))
        ).append_column("history", lists_of(per_team, pa.array(history.reshape(-1))))

    return fold


#: What a rated team keeps of each of its speakers.
_SPEAKER = ["speaker_key", "stored", "elo", "next_step"]
#: The next step of ratings that no later tournament needs.
_FINAL = 0
#: Roster rows that a task should rate: pools are dealt to so many tasks, each pool to one.
_LANE_ROWS = 20_000


@dataclass
class Season:
    """Outputs of a season run, each read back from the tables it wrote."""

    ratings: DataFrame          # group..., speaker_name, speaker_elo
    speaker_history: DataFrame  # group..., seq, team_name, speaker_name, prior_elo, elo
    team_history: DataFrame     # group..., seq, team_name, seed_elo, n_speakers, history
    path: str


def rate_season(
    spark: SparkSession,
    roster: DataFrame,
    seats: DataFrame,
    *,
    initial: DataFrame | None = None,
    group: list[str] | None = None,
    seat_group: list[str] | None = None,
    k=DEFAULT_K,
    divisor=DEFAULT_DIVISOR,
    num_rounds: int = DEFAULT_NUM_ROUNDS,
    init_elo: float = DEFAULT_INIT_ELO,
    out_dir: str | None = None,
    block_rows: int = 200_000,
) -> Season:
    """Rate every pool's tournaments in ``seq`` order.

    ``roster``: ``group..., seq, team_name, speaker_key, stored`` where
    ``stored`` is false for speakers that always enter at ``init_elo`` and are
    never credited (placeholders, a name on two teams). A team is rated when
    it has a roster row; its seed is the mean prior of its speakers.
    ``seats``: valid rooms (``room_seats``) keyed by ``seat_group``.
    ``initial``: stored ratings ``group..., speaker_name, speaker_elo`` (NULL
    allowed) to resume from.

    The prior of a speaker is the rating after its latest earlier tournament
    of the pool, else its stored rating, else ``init_elo``. After the
    tournament each stored speaker moves by its team's whole change.

    Step ``s`` rates the ``s``-th block of every pool together. A block is a run
    of tournaments with about ``block_rows`` roster rows, or a single one with more: its
    rounds are shuffled by room, so it is spread over all tasks. The
    prepared roster and seats are written once, partitioned by step, so a step
    reads only its own slice. A step's ratings go to one folder, sorted by the
    step that needs them next, so that step reads little more than its own;
    those that no later step needs are the final ones.
    """
    group = group or ["pool_id"]
    seat_group = seat_group or ["pool_id"]
    out_dir = out_dir or run_dir(spark, "season")
    tkeys = [*group, "seq", "team_name"]

    tournaments = stored(_in_blocks(roster, group, seat_group, block_rows), f"{out_dir}/_tournaments")
    steps = tournaments.groupBy("step").agg(F.sum(F.when(~F.col("large"), F.col("rows"))).alias("rows"), F.max("large").alias("large")).orderBy("step").collect()
    tournaments = tournaments.drop("rows")
    roster_path, seats_path = f"{out_dir}/_roster", f"{out_dir}/_seats"
    rkeys = [*group, "speaker_key"]
    # Rows that are never credited stand alone, so a placeholder's name is no hot key.
    appearances = Window.partitionBy(
        *rkeys, F.when(~F.col("stored"), F.struct("seq", "team_name"))
    ).orderBy("turn").rangeBetween(1, Window.unboundedFollowing)
    stepped_roster = roster.join(tournaments, [*seat_group, "seq"]).withColumn(
        "next_step", F.coalesce(F.min("step").over(appearances), F.lit(_FINAL))
    )
    stepped_roster.write.partitionBy("step").parquet(roster_path)
    # Read back under the written schema, so an empty season still has its columns.
    all_roster = spark.read.schema(stepped_roster.schema).parquet(roster_path)
    seat_keys = [*seat_group, "seq", "team_name"]
    all_seats = tournaments.join(seats.filter(F.col("round_number").between(1, num_rounds)), [*seat_group, "seq"]).select(
        *seat_keys, "turn", "step", "large", "round_number", "room_id", "place"
    )
    if len(steps) > 1:  # else the only step reads them all
        all_seats.write.partitionBy("step").parquet(seats_path)
        all_seats = spark.read.schema(all_seats.schema).parquet(seats_path)

    gtypes = ", ".join(f"{c} {t}" for c, t in _types(roster, group))
    step_schema = (
        f"{gtypes}, speaker_key string, elo double, seq bigint, team_name string, prior_elo double, "
        "seed_elo double, n_speakers int, history array<double>, next_step int"
    )
    filed_path = f"{out_dir}/filed"
    if initial is not None:
        start = initial.select(
            *group, F.col("speaker_name").alias("speaker_key"), F.col("speaker_elo").cast("double").alias("elo")
        )
        first_steps = all_roster.filter("stored").groupBy(*rkeys).agg(F.min("step").alias("next_step"))
        filed_start = start.join(first_steps, rkeys, "left").withColumn("next_step", F.coalesce("next_step", F.lit(_FINAL)))
    else:
        filed_start = spark.range(0).select()
    _as_filed_rows(filed_start, step_schema).sortWithinPartitions("next_step").write.parquet(f"{filed_path}/step=0")
    filed_steps = [f"{filed_path}/step=0"]

    rating_schema = f"{gtypes}, speaker_key string, elo double"
    speakers_type = "array<struct<speaker_key:string,stored:boolean,elo:double,next_step:int>>"
    rated_schema = f"{gtypes}, seq bigint, team_name string, _speakers {speakers_type}, _priors array<double>, history array<double>"
    rated_columns = [*tkeys, "_speakers", "_priors", "history"]
    fold = block_fold(group, num_rounds, float(init_elo))
    for s, rows, large in steps:
        speakers, seated = all_roster.filter(F.col("step") == s), all_seats.filter(F.col("step") == s)
        if initial is not None or len(filed_steps) > 1:
            prev = spark.read.schema(f"{rating_schema}, next_step int").parquet(*filed_steps).filter(F.col("next_step") == s).drop("next_step")
            speakers = speakers.join(prev, rkeys, "left")
        else:
            speakers = speakers.withColumn("elo", F.lit(None).cast("double"))
        rated = []
        if rows:
            lane = F.pmod(F.hash(*group), F.lit(-(-rows // _LANE_ROWS)))
            whole = speakers.filter(~F.col("large")).select(
                *tkeys, "turn", *_SPEAKER, as_column(k).cast("double").alias("_k"), as_column(divisor).cast("double").alias("_divisor")
            )
            rooms = seated.filter(~F.col("large"))
            if group != seat_group:
                rooms = rooms.join(all_roster.select(group).distinct(), seat_group)
            # Columns of their own: the variants come from the roster that the seats are grouped with.
            rooms = rooms.select(*[F.col(c).alias(c) for c in group], "turn", "team_name", "round_number", "room_id", "place")
            rated.append(whole.groupBy(lane).cogroup(rooms.groupBy(lane)).applyInArrow(fold, rated_schema))
        if large:
            prior = lambda x: F.when(x["stored"] & x["elo"].isNotNull(), x["elo"]).otherwise(F.lit(float(init_elo)))
            teams = speakers.filter("large").groupBy(*tkeys).agg(F.collect_list(F.struct(*_SPEAKER)).alias("_speakers"))
            teams = teams.join(seat_rounds(seated.filter("large"), num_rounds, seat_keys), seat_keys, "left")
            spread = teams.withColumn("_priors", F.transform("_speakers", prior)).withColumn(
                "seed_elo", F.aggregate("_priors", F.lit(0.0), lambda total, x: total + x) / F.size("_priors")
            )
            rated.append(fold_rounds(spread, num_rounds, k, divisor, [*group, "seq"]).select(rated_columns))
        credited = F.filter(F.arrays_zip("_speakers", "_priors"), lambda x: x["_speakers"]["stored"])
        new_rows = reduce(DataFrame.unionByName, rated).select(
            *tkeys, F.get("history", F.lit(0)).alias("seed_elo"), F.size("_speakers").alias("n_speakers"), "history",
            F.posexplode_outer(credited).alias("_at", "_s"),
        ).select(
            *group,
            F.col("_s._speakers.speaker_key").alias("speaker_key"),
            (F.col("_s._priors") + F.element_at("history", -1) - F.col("seed_elo")).alias("elo"),
            "seq", "team_name",
            F.col("_s._priors").alias("prior_elo"),
            "seed_elo", "n_speakers",
            F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("history")).alias("history"),  # once a team
            F.coalesce("_s._speakers.next_step", F.lit(_FINAL)).alias("next_step"),
        )
        new_rows.sortWithinPartitions("next_step").write.parquet(f"{filed_path}/step={s}")
        filed_steps.append(f"{filed_path}/step={s}")

    filed = spark.read.schema(step_schema).parquet(*filed_steps)
    team_history = filed.filter(F.col("history").isNotNull()).select(*tkeys, "seed_elo", "n_speakers", "history")
    speaker_history = filed.filter(F.col("seq").isNotNull() & F.col("speaker_key").isNotNull()).select(
        *group, "seq", "team_name", F.col("speaker_key").alias("speaker_name"), "prior_elo", "elo"
    )
    ratings = filed.filter((F.col("next_step") == _FINAL) & F.col("speaker_key").isNotNull()).select(
        *group, F.col("speaker_key").alias("speaker_name"), F.col("elo").alias("speaker_elo")
    )
    # The published tables: team history per tournament, participants' history, final ratings.
    # Pools are sorted rather than given folders: there are far more of them than files are needed.
    team_history.sortWithinPartitions(*seat_group, "seq").write.parquet(f"{out_dir}/team_history")
    speaker_history.write.parquet(f"{out_dir}/speaker_history")
    ratings.write.parquet(f"{out_dir}/ratings")
    return Season(
        ratings=spark.read.schema(ratings.schema).parquet(f"{out_dir}/ratings"),
        speaker_history=spark.read.schema(speaker_history.schema).parquet(f"{out_dir}/speaker_history"),
        team_history=spark.read.schema(team_history.schema).parquet(f"{out_dir}/team_history"),
        path=out_dir,
    )


def _in_blocks(roster: DataFrame, group: list[str], seat_group: list[str], block_rows: int) -> DataFrame:
    """Each tournament's ``turn`` in its pool, its block as ``step``, both from 1, whether it is ``large``, and its roster ``rows``."""
    sizes = roster.groupBy(*group, "seq").count().groupBy(*seat_group, "seq").agg(F.max("count").alias("_n"), F.sum("count").alias("rows"))
    in_order = Window.partitionBy(*seat_group).orderBy("seq")
    # A block ends where the rows so far pass a multiple of its size, and on both sides of a large tournament.
    filled = sizes.select(
        *seat_group, "seq", "rows", F.row_number().over(in_order).alias("turn"), (F.col("_n") > block_rows).alias("large"),
        F.floor((F.sum("_n").over(in_order) - F.col("_n")) / block_rows).alias("_part"),
    )
    before = lambda c: F.lag(c).over(in_order)
    starts = F.col("large") | before("large") | (F.col("_part") != before("_part"))
    return filled.withColumn("_starts", F.when(before("turn").isNotNull() & starts, 1).otherwise(0)).select(
        *seat_group, "seq", "turn", "large", "rows", (F.sum("_starts").over(in_order) + 1).cast("int").alias("step")
    )


def _as_filed_rows(ratings: DataFrame, schema: str) -> DataFrame:
    """Ratings known before the season as filed rows: only the key, rating and next step are set."""
    fields = ratings.sparkSession.createDataFrame([], schema).schema
    known = {c: F.col(c) for c in ratings.columns}
    return ratings.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def _types(df: DataFrame, cols: list[str]) -> list[tuple[str, str]]:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(c, fields[c]) for c in cols]
