"""Reports built on a season run: histories, exports, movers, predictions and audits.

Each job runs (or reuses) the season of ``data_dir`` and reads the tables it
wrote: ``team_history`` (a rating array per team and tournament),
``speaker_history`` (stored participants per tournament) and the valid
``seats``. Nothing here refolds ratings except ``tune_elo_parameters``, which
folds all parameter variants in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrank import DEFAULT_INIT_ELO
from roomrank.functions import expected_score
from roomrank.operators.rating import Season, rate_season
from roomrank.plans.season import SEASON_TABLES, held_ratings, rated_speakers, run_season, season_roster
from roomrank.operators.ranking import rank_desc, rank_when_changed
from roomrank.sources.files import write_csv
from roomrank.session import read_table, run_dir, table_versions

TEAM_KEYS = ["pool_id", "seq", "team_name"]


def _season(spark, data_dir):
    return run_season(spark, data_dir)


def pool_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (pool_id, seq) present in the staged results or rosters."""
    r = read_table(spark, data_dir, "result_rows").select("pool_id", "seq")
    s = read_table(spark, data_dir, "speaker_rows").select("pool_id", "seq")
    return r.unionByName(s).distinct()


def rating_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored speaker's rating after each tournament of its pool: NULL before debut, carried through absences."""
    season, _ = _season(spark, data_dir)
    pools = pool_tournaments(spark, data_dir).groupBy("pool_id").agg(F.array_sort(F.collect_list("seq")).alias("seqs"))
    held = held_ratings(season, pools).join(F.broadcast(pools), "pool_id")
    during = F.slice("seqs", F.col("start").cast("int"), (F.col("until") - F.col("start")).cast("int"))
    return held.select("pool_id", "speaker_name", "elo", "played", F.posexplode(during).alias("_pos", "seq")).select(
        "pool_id", "seq", "speaker_name", "elo", (F.col("played") & (F.col("_pos") == 0)).alias("played")
    )


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each speaker's leaderboard position after every tournament it attended, among all speakers rated by then."""
    season, _ = _season(spark, data_dir)
    return rank_when_changed(spark, season.speaker_history, ["pool_id"], "seq", "speaker_name", "elo", run_dir(spark, "rank-history"))


def team_history_wide(team_history: DataFrame, num_rounds: int = 5, keys: list[str] | None = None) -> DataFrame:
    """One wide row per team: seed, then change and rating after each round, then the total."""
    keys = keys or TEAM_KEYS
    cols = [*keys, F.col("history")[0].alias("r0_elo")]
    for n in range(1, num_rounds + 1):
        cols.append((F.col("history")[n] - F.col("history")[n - 1]).alias(f"r{n}_elo_change"))
        cols.append(F.col("history")[n].alias(f"r{n}_elo"))
    cols.append((F.col("history")[num_rounds] - F.col("history")[0]).alias("total_elo_change"))
    return team_history.select(*cols)


def team_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-by-round team ratings per tournament, written as one partition per tournament."""
    season, _ = _season(spark, data_dir)
    wide = team_history_wide(season.team_history)
    path = run_dir(spark, "team-history")
    wide.hint("rebalance", "pool_id", "seq").write.partitionBy("pool_id", "seq").parquet(path)
    return wide


def write_team_history_csv(team_history: DataFrame, path: str, num_rounds: int = 5) -> None:
    """Per-tournament history files: one wide CSV row per team, a folder per (pool_id, seq)."""
    write_csv(team_history_wide(team_history, num_rounds), path, partition_by=["pool_id", "seq"])


def speaker_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored speaker: tournaments, first and last, peak and final rating, distinct teammates."""
    season, _ = _season(spark, data_dir)
    h = season.speaker_history
    careers = h.groupBy("pool_id", "speaker_name").agg(
        F.countDistinct("seq").alias("tournaments"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max("elo").alias("peak_elo"),
    )
    mates = (
        h.select(*TEAM_KEYS, "speaker_name")
        .join(h.select(*TEAM_KEYS, F.col("speaker_name").alias("_mate")), TEAM_KEYS)
        .filter(F.col("speaker_name") != F.col("_mate"))
        .groupBy("pool_id", "speaker_name")
        .agg(F.countDistinct("_mate").alias("teammates"))
    )
    return (
        careers.join(season.ratings.withColumnRenamed("speaker_elo", "final_elo"), ["pool_id", "speaker_name"], "left")
        .join(mates, ["pool_id", "speaker_name"], "left")
        .select("pool_id", "speaker_name", "tournaments", "first_seq", "last_seq", "peak_elo", "final_elo",
                F.coalesce("teammates", F.lit(0)).cast("bigint").alias("teammates"))
    )


def tournament_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field strength at the start of each tournament: rated teams, mean and top seed, share of returning speakers."""
    season, _ = _season(spark, data_dir)
    teams = season.team_history.groupBy("pool_id", "seq").agg(
        F.count(F.lit(1)).alias("teams"),
        F.avg(F.col("history")[0]).alias("mean_seed"),
        F.max(F.col("history")[0]).alias("max_seed"),
    )
    w = Window.partitionBy("pool_id", "speaker_name").orderBy("seq")
    returning = (
        season.speaker_history.select("pool_id", "seq", "speaker_name").distinct()
        .withColumn("_ret", F.lag("seq").over(w).isNotNull().cast("double"))
        .groupBy("pool_id", "seq").agg(F.avg("_ret").alias("rated_share"))
    )
    return teams.join(returning, ["pool_id", "seq"], "left")


def _changes(spark, data_dir) -> DataFrame:
    season, _ = _season(spark, data_dir)
    return season.speaker_history.select(
        "pool_id", "seq", "speaker_name", (F.col("elo") - F.col("prior_elo")).alias("elo_change")
    )


def biggest_movers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` largest gains and losses among speakers at each tournament."""
    ch = _changes(spark, data_dir)
    gains = Window.partitionBy("pool_id", "seq").orderBy(F.col("elo_change").desc(), "speaker_name")
    losses = Window.partitionBy("pool_id", "seq").orderBy("elo_change", "speaker_name")
    # The filter on the rank lets Spark keep only each group's best rows before it shuffles them.
    up = ch.withColumn("rank", F.row_number().over(gains)).filter(F.col("rank") <= top).withColumn("direction", F.lit("up"))
    down = ch.withColumn("rank", F.row_number().over(losses)).filter(F.col("rank") <= top).withColumn("direction", F.lit("down"))
    return up.unionByName(down).select("pool_id", "seq", "direction", "rank", "speaker_name", "elo_change")


def rating_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each speaker's rating swings between tournaments (speakers with two or more)."""
    ch = _changes(spark, data_dir)
    return (
        ch.groupBy("pool_id", "speaker_name")
        .agg(
            F.count(F.lit(1)).alias("tournaments"),
            F.avg("elo_change").alias("mean_change"),
            F.stddev_samp("elo_change").alias("stddev_change"),
            F.max(F.abs("elo_change")).alias("max_abs_change"),
        )
        .filter(F.col("tournaments") >= 2)
    )


def rating_distribution(spark: SparkSession, data_dir: str, width: float = 50.0) -> DataFrame:
    """Histogram of final ratings per pool in ``width``-point bins; a rating within rounding error of an edge lies on it."""
    season, _ = _season(spark, data_dir)
    r = season.ratings.filter(F.col("speaker_elo").isNotNull())
    return r.groupBy(
        "pool_id", (F.lit(width) * F.floor(F.round("speaker_elo", 6) / F.lit(width))).cast("double").alias("bin_low")
    ).agg(F.count(F.lit(1)).alias("speakers"))


def approx_rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of final ratings per pool (one pass, mergeable sketches)."""
    season, _ = _season(spark, data_dir)
    qs = [0.1, 0.5, 0.9]
    r = season.ratings.filter(F.col("speaker_elo").isNotNull())
    agg = r.groupBy("pool_id").agg(F.percentile_approx("speaker_elo", qs, 10000).alias("_v"))
    return agg.select(
        "pool_id",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))),
    )


def rated_rooms(team_history: DataFrame, seats: DataFrame, group: list[str], num_rounds: int = 5) -> DataFrame:
    """Members of every valid room of four rated teams, with seed, pre-round rating and round change."""
    th = team_history.select(*group, "seq", "team_name", "history")
    s = seats.filter(F.col("round_number").between(1, num_rounds))
    joined = s.join(th, ["pool_id", "seq", "team_name"]).select(
        *group, "seq", "round_number", "room_id", "team_name", "place",
        F.get("history", F.lit(0)).alias("seed_elo"),
        F.get("history", F.col("round_number") - 1).alias("pre_elo"),
        (F.get("history", F.col("round_number")) - F.get("history", F.col("round_number") - 1)).alias("change"),
    )
    w = Window.partitionBy(*group, "seq", "round_number", "room_id")
    return joined.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") == 4).drop("_n")


def room_pairs(rooms: DataFrame, group: list[str], divisor=400.0) -> DataFrame:
    """Ordered pairs of a rated room with p = E(a, b) from pre-round ratings and S = a placed better."""
    keys = [*group, "seq", "round_number", "room_id"]
    a = rooms.select(*keys, "team_name", "place", "pre_elo")
    b = rooms.select(*keys, F.col("team_name").alias("_b"), F.col("place").alias("_bp"), F.col("pre_elo").alias("_be"))
    d = F.col("divisor") if "divisor" in group else divisor
    return a.join(b, keys).filter(F.col("team_name") != F.col("_b")).select(
        *keys,
        expected_score(F.col("pre_elo"), F.col("_be"), d).alias("p"),
        (F.col("place") < F.col("_bp")).cast("double").alias("s"),
    )


def log_loss_by(pairs: DataFrame, keys: list[str]) -> DataFrame:
    q = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
    ll = -(F.col("s") * F.log(q) + (F.lit(1.0) - F.col("s")) * F.log(F.lit(1.0) - q))
    hit = F.when(F.col("p") != 0.5, ((F.col("p") > 0.5) == (F.col("s") == 1.0)).cast("double"))
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(ll).alias("log_loss"),
        F.avg((F.col("s") - F.col("p")) ** 2).alias("brier"),
        F.avg(hit).alias("accuracy"),
    )


def _season_pairs(spark, data_dir) -> DataFrame:
    season, seats = _season(spark, data_dir)
    return room_pairs(rated_rooms(season.team_history, seats, ["pool_id"]), ["pool_id"])


def prediction_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well pre-round ratings predicted the room results, per pool: log loss, Brier score, accuracy."""
    return log_loss_by(_season_pairs(spark, data_dir), ["pool_id"])


def expected_places(rooms: DataFrame, rating: str) -> DataFrame:
    """``rooms`` with ``_expected``: 1 plus each room opponent's chance of finishing ahead, from ``rating``.

    The members meet in a window over their room (four rows), the same
    partitioning the rated rooms are built with, so no pair join is needed.
    """
    room = Window.partitionBy("pool_id", "seq", "round_number", "room_id")
    ahead = F.aggregate(
        F.collect_list(rating).over(room), F.lit(0.0),
        lambda acc, other: acc + expected_score(other, F.col(rating)),
    )
    # The sum runs over all four members; a team's own term is exactly 0.5.
    return rooms.withColumn("_expected", F.lit(0.5) + ahead)


def team_strength_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and tournament, the place its seed forecast for the rooms it was drawn into, against the result.

    The forecast uses only the seed, the rating known before the tournament
    starts, so every room is forecast as a draw not yet debated; scoring it on
    the rooms actually debated makes it a held-out test of the ratings.
    ``forecast_error`` = actual minus forecast mean place (negative: the team
    did better than forecast). Only valid rooms of four rated teams count.
    """
    season, seats = _season(spark, data_dir)
    per_room = expected_places(rated_rooms(season.team_history, seats, ["pool_id"]), "seed_elo")
    return per_room.groupBy("pool_id", "seq", "team_name").agg(
        F.first("seed_elo").alias("seed_elo"),
        F.count(F.lit(1)).alias("rounds"),
        F.avg("_expected").alias("forecast_place"),
        F.avg("place").alias("mean_place"),
    ).withColumn("forecast_error", F.col("mean_place") - F.col("forecast_place"))


def team_place_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and tournament, the place its pre-round ratings predicted against the place it took.

    In a room of four, a team's expected place is 1 plus, over its three
    opponents, the chance that each finishes ahead of it (the Elo expectation
    from both pre-round ratings). Averaged over the team's rated rooms,
    ``place_surplus`` = expected minus actual mean place: positive for teams
    that placed better than their ratings said. Only valid rooms of four rated
    teams count; the room members meet in the same room window the rated rooms
    are built with, so no pair join is needed.
    """
    season, seats = _season(spark, data_dir)
    per_room = expected_places(rated_rooms(season.team_history, seats, ["pool_id"]), "pre_elo")
    return per_room.groupBy("pool_id", "seq", "team_name").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.avg("_expected").alias("expected_place"),
        F.avg("place").alias("mean_place"),
    ).withColumn("place_surplus", F.col("expected_place") - F.col("mean_place"))


def tournament_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well pre-round ratings predicted each tournament's rooms: log loss, Brier score, accuracy.

    The per-pool scores of ``prediction_log_loss`` split by tournament, so the
    events whose results ran most against the ratings stand out; each pair of
    a rated room counts once in each order, as in the pool score.
    """
    return log_loss_by(_season_pairs(spark, data_dir), ["pool_id", "seq"])


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted win probability against observed win rate in ten probability bins."""
    pairs = _season_pairs(spark, data_dir)
    b = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int")
    return pairs.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("p").alias("mean_p"), F.avg("s").alias("win_rate")
    )


def upset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms won outright by the team with the strictly lowest pre-round rating, and the gap it overcame."""
    season, seats = _season(spark, data_dir)
    rooms = rated_rooms(season.team_history, seats, ["pool_id"])
    per_room = rooms.groupBy("pool_id", "seq", "round_number", "room_id").agg(
        F.sum((F.col("place") == 1).cast("int")).alias("_firsts"),
        F.max_by("team_name", F.col("place") == 1).alias("_winner"),
        F.max(F.when(F.col("place") == 1, F.col("pre_elo"))).alias("winner_elo"),
        F.min(F.when(F.col("place") != 1, F.col("pre_elo"))).alias("_others_min"),
        F.max("pre_elo").alias("top_elo"),
    )
    return per_room.filter(
        (F.col("_firsts") == 1) & (F.col("winner_elo") < F.col("_others_min"))
    ).select(
        "pool_id", "seq", "round_number", F.col("_winner").alias("winner"), "winner_elo", "top_elo",
        (F.col("top_elo") - F.col("winner_elo")).alias("gap"),
    )


def rating_uncertainty(spark: SparkSession, data_dir: str, most_parts: int = 10) -> DataFrame:
    """How far each final rating moves when a tenth of the pool's tournaments is left out: a delete-a-group jackknife.

    A pool's tournaments are dealt in turn to up to ``most_parts`` parts. The
    seasons without each part fold together in one run, with the part left out as
    part of the pool key. A speaker who played in no other part counts as 1500 there.
    """
    season, seats = _season(spark, data_dir)
    by_seq = Window.partitionBy("pool_id").orderBy("seq")  # one row a tournament
    numbered = pool_tournaments(spark, data_dir).select(
        "pool_id", "seq", ((F.row_number().over(by_seq) - 1) % most_parts).alias("own"),
        F.least(F.lit(most_parts), F.count(F.lit(1)).over(Window.partitionBy("pool_id"))).cast("int").alias("parts"),
    )
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != F.col("own"))
    roster = season_roster(read_table(spark, data_dir, "speaker_rows")).join(numbered, ["pool_id", "seq"]).select(
        "pool_id", F.explode(others).alias("left_out"), "seq", "team_name", "speaker_key", "stored"
    )
    partial = rate_season(spark, roster, seats, group=["pool_id", "left_out"], seat_group=["pool_id"])
    found = partial.ratings.groupBy("pool_id", "speaker_name").agg(F.collect_list("speaker_elo").alias("found"))
    pools = numbered.select("pool_id", "parts").distinct()
    rated = F.coalesce("found", F.array().cast("array<double>"))
    elos = F.concat(rated, F.array_repeat(F.lit(DEFAULT_INIT_ELO), F.col("parts") - F.size(rated)))
    each = season.ratings.join(pools, "pool_id").join(found, ["pool_id", "speaker_name"], "left").withColumn("elos", elos)
    mean = F.aggregate("elos", F.lit(0.0), lambda total, elo: total + elo) / F.col("parts")
    error = F.sqrt((1 - 1 / F.col("parts")) * F.aggregate("elos", F.lit(0.0), lambda total, elo: total + (elo - F.col("mean")) ** 2))
    return each.withColumn("mean", mean).withColumn("error", error).select(
        "pool_id", "speaker_name", "speaker_elo",
        F.when(F.col("parts") > 1, F.when(F.col("error") < 1e-6, F.lit(0.0)).otherwise(F.col("error"))).alias("std_error"),
        F.array_min("elos").alias("low_elo"), F.array_max("elos").alias("high_elo"),
    )


def room_balance_audit(spark: SparkSession, data_dir: str, k: float = 32.0) -> DataFrame:
    """Every rated room's changes sum to zero without ties, and to minus K per tied pair."""
    season, seats = _season(spark, data_dir)
    rooms = rated_rooms(season.team_history, seats, ["pool_id"])
    keys = ["pool_id", "seq", "round_number", "room_id"]
    per_room = rooms.groupBy(*keys).agg(
        F.sum("change").alias("change_sum"), F.collect_list("place").alias("_places")
    )
    tied = F.aggregate(
        F.transform(F.array_distinct("_places"),
                    lambda p: F.size(F.filter("_places", lambda x: x == p))),
        F.lit(0), lambda acc, c: acc + (c * (c - 1) / 2).cast("int"),
    )
    out = per_room.withColumn("tied_pairs", tied.cast("int"))
    return out.select(
        *keys, "change_sum", "tied_pairs",
        (F.abs(F.col("change_sum") + F.lit(k) * F.col("tied_pairs")) <= 1e-6).alias("balanced"),
    )


TUNE_K = (16, 24, 32, 40, 48)
TUNE_D = (200, 400, 800)


def is_default_variant():
    """The variant the season itself is rated with: K 32, divisor 400."""
    return (F.col("k") == 32) & (F.col("divisor") == 400)

_TUNING_RUNS: dict[tuple, tuple[Season, DataFrame]] = {}


def tuning_run(spark: SparkSession, data_dir: str) -> tuple[Season, DataFrame]:
    """The season folded under every (K, D) variant, and each variant's prediction scores per pool.

    All fifteen variants fold in one season run: the variant is part of the
    pool key, so every step rates all variants of all pools together. The run
    is remembered per session and input; its scores are written beside it.
    """
    key = (spark.sparkContext.applicationId, data_dir, table_versions(spark, data_dir, SEASON_TABLES))
    if key in _TUNING_RUNS:
        return _TUNING_RUNS[key]
    _, seats = _season(spark, data_dir)
    grid = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(d).alias("divisor")) for k in TUNE_K for d in TUNE_D])
    roster = season_roster(read_table(spark, data_dir, "speaker_rows")).withColumn("_v", F.explode(grid)).select(
        "pool_id", F.col("_v.k").alias("k"), F.col("_v.divisor").alias("divisor"),
        "seq", "team_name", "speaker_key", "stored",
    )
    group = ["pool_id", "k", "divisor"]
    season = rate_season(spark, roster, seats, group=group, seat_group=["pool_id"], k="k", divisor="divisor")
    pairs = room_pairs(rated_rooms(season.team_history, seats, group), group)
    log_loss_by(pairs, group).write.parquet(f"{season.path}/variant_losses")
    result = (season, spark.read.parquet(f"{season.path}/variant_losses"))
    _TUNING_RUNS[key] = result
    return result


def best_variants(losses: DataFrame) -> DataFrame:
    """Per pool the variant with the lowest log loss; ties go to the smaller K, then the smaller divisor.

    Variants with the same K / divisor predict the same, but for the last digits of their sums: these don't decide.
    """
    w = Window.partitionBy("pool_id").orderBy(F.round("log_loss", 12), "k", "divisor")
    return losses.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def tune_elo_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pool, the K factor and divisor whose sequential ratings best predict room results."""
    _, losses = tuning_run(spark, data_dir)
    default = losses.filter(is_default_variant()).select("pool_id", F.col("log_loss").alias("default_log_loss"))
    return best_variants(losses).join(default, "pool_id", "left").select(
        "pool_id", F.col("k").cast("int").alias("best_k"), F.col("divisor").cast("int").alias("best_d"),
        "log_loss", "default_log_loss",
    )


def pool_parameter_rerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pool's leaderboard under its tuned K and divisor beside the default one (K 32, divisor 400).

    Both boards come from the tuning run, which already folded every variant,
    so nothing is refolded. Positions are ranked per pool by range slices
    (ties share a position); ``position_change`` is positive for a speaker who
    moves up under the tuned parameters. Placeholders and unrated keys are left
    out, as on the published leaderboard.
    """
    season, losses = tuning_run(spark, data_dir)
    out_dir = run_dir(spark, "rerate")
    best = best_variants(losses).select("pool_id", "k", "divisor")
    ratings = rated_speakers(season.ratings)
    tuned = ratings.join(best, ["pool_id", "k", "divisor"]).select(
        "pool_id", "speaker_name", F.col("k").cast("int").alias("best_k"),
        F.col("divisor").cast("int").alias("best_d"), F.col("speaker_elo").alias("tuned_elo"),
    )
    default = ratings.filter(is_default_variant()).select("pool_id", "speaker_name", F.col("speaker_elo").alias("default_elo"))
    tuned = rank_desc(spark, tuned, ["pool_id"], "tuned_elo", f"{out_dir}/tuned", "tuned_position")
    default = rank_desc(spark, default, ["pool_id"], "default_elo", f"{out_dir}/default", "default_position")
    return tuned.join(default, ["pool_id", "speaker_name"], "full").select(
        "pool_id", "speaker_name", "best_k", "best_d", "default_elo", "tuned_elo",
        "default_position", "tuned_position",
        (F.col("default_position") - F.col("tuned_position")).alias("position_change"),
    )

