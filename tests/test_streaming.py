"""Streams that stop, go on and merge what they wrote end with the same tables as one batch over all rows."""

from __future__ import annotations

from roomrank.plans.manifest import ingest
from roomrank.plans.pages import extract_lines
from roomrank.session import list_children
from roomrank.streaming.batches import latest_rows, write_batch
from roomrank.streaming.extract import read_extracted_rows, start_extract_rooms
from roomrank.streaming.standings import read_standings, standings_updates, start_live_team_standings


def rows_of(df) -> list[str]:
    return sorted(repr(tuple(r)) for r in df.select(sorted(df.columns)).collect())


def land(df, path, parts):
    """Write ``df`` as a few files, for a stream to read one by one."""
    for part, chunk in enumerate(df.randomSplit([1.0] * parts, seed=4)):
        chunk.coalesce(1).write.parquet(f"{path}/{part}")


def arriving(spark, schema, path):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(path)


def test_latest_rows_and_repeated_batches(spark, tmp_path):
    path, schema = str(tmp_path), "id bigint, value string"
    wanted = {}
    for batch in range(8):
        rows = [(i, f"{batch}-{n}") for i in range(batch % 3, 6, 2) for n in range(2)]
        for _ in range(2):  # each batch runs twice, as after a failure
            write_batch(spark.createDataFrame(rows, schema), batch, path, schema, ["id"], merge_every=3)
        wanted |= {i: {v for j, v in rows if j == i} for i, _ in rows}
        found = latest_rows(spark, path, schema, ["id"]).collect()
        assert {(r.id, r.value) for r in found} == {(i, v) for i, values in wanted.items() for v in values}
        assert len(found) == 2 * len(wanted)
    assert list_children(spark, f"{path}/states") == ["before=3", "before=6"]


def test_standings_go_on_after_a_stop(spark, odd_dir, tmp_path):
    results = spark.read.parquet(f"{odd_dir}/result_rows.parquet")
    early, late = results.randomSplit([0.5, 0.5], seed=1)
    for part, rows in enumerate((early, late)):
        land(rows, f"{tmp_path}/landing/{part}", parts=3)
        stream = arriving(spark, results.schema, f"{tmp_path}/landing")
        start_live_team_standings(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", merge_every=2).awaitTermination()
    assert list_children(spark, f"{tmp_path}/out/states")
    assert rows_of(read_standings(spark, f"{tmp_path}/out")) == rows_of(standings_updates(results))


def test_opponents_in_other_columns_are_other_rows(spark):
    # Made-up rows that differ only in the column that names the third team.
    row = "pool_id bigint, seq bigint, slug string, team_name string, team_result int, round_number int, opp_1_name string, " \
          "opp_1_result int, opp_2_name string, opp_2_result int, opp_3_name string, opp_3_result int, posted_at timestamp"
    rows = [(1, 1, "cup", "A", 1, 1, "B", 2, "C", 3, None, None, None), (1, 1, "cup", "A", 1, 1, "B", 2, None, None, "C", 3, None)]
    (standing,) = standings_updates(spark.createDataFrame(rows + rows, row)).collect()
    assert (standing.rounds, standing.points, standing.last_posted_at) == (1, 6, None)


def test_extraction_equals_one_batch(spark, odd_dir, tmp_path):
    pages, lines = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("tab_pages", "tournaments"))
    land(pages, f"{tmp_path}/landing", parts=4)
    stream = arriving(spark, pages.schema, f"{tmp_path}/landing")
    start_extract_rooms(stream, lines, f"{tmp_path}/state", f"{tmp_path}/checkpoint", merge_every=2).awaitTermination()
    assert list_children(spark, f"{tmp_path}/state/rows/states")
    # However many pools a batch has, its pages go to a bounded number of folders.
    batches = [name for name in list_children(spark, f"{tmp_path}/state/pages") if "=" in name]
    assert batches and all(name.startswith("batch_id=") for name in batches)
    wanted, _, _ = extract_lines(spark, odd_dir, ingest(lines))
    assert rows_of(read_extracted_rows(spark, f"{tmp_path}/state")) == rows_of(wanted)
