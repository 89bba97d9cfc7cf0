"""Results rows extracted from page fetches as they arrive.

Each micro-batch stores its successful fetches under its batch id, picks per
(line, url) the latest successful fetch among everything stored for the lines
it touched, extracts those lines again and writes their rows under the same
batch id. A line without results gets one row without a team. Readers take, for
every line, the rows of the latest batch that touched it, so a newer fetch
replaces all of a line's earlier rows, even when it yields none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomrank.plans.manifest import ingest
from roomrank.plans.pages import stage_pages, used_pages
from roomrank.streaming.batches import latest_rows, write_batch

PAGE_SCHEMA = (
    "page_id bigint, pool_id bigint, line_id bigint, kind string, url string, http_status int, "
    "html string, fetched_at timestamp"
)
ROWS_SCHEMA = (
    "line_id bigint, pool_id bigint, seq bigint, slug string, team_name string, team_result int, "
    "round_number int, opp_1_name string, opp_1_result int, opp_2_name string, opp_2_result int, "
    "opp_3_name string, opp_3_result int"
)
#: Folders that a batch's pages are dealt to by line.
_LINE_SLICES = 64


def start_extract_rooms(
    pages: DataFrame,
    tournaments: DataFrame,
    state_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    merge_every: int = 50,
) -> StreamingQuery:
    """Start extraction over a stream of page fetches; ``tournaments`` is the static manifest."""
    state_path = state_path.rstrip("/")
    lines = ingest(tournaments)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ok = batch.filter(F.col("http_status") == 200).select(*[c.split()[0] for c in PAGE_SCHEMA.split(", ")])
        # Pages are stored by batch and slice of the lines: a replayed batch rewrites only
        # its own folders, and a batch reads back only the slices it touched.
        line_slice = F.pmod("line_id", F.lit(_LINE_SLICES)).cast("int")
        (
            ok.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "line_slice": line_slice})
            .hint("rebalance", "line_slice")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "line_slice").parquet(f"{state_path}/pages")
        )
        stored = spark.read.schema(f"{PAGE_SCHEMA}, batch_id bigint, line_slice int").parquet(f"{state_path}/pages")
        touched_path = f"{state_path}/touched/batch_id={batch_id}"
        stored.filter(F.col("batch_id") == batch_id).select("line_id", "line_slice").distinct().write.mode(
            "overwrite"
        ).parquet(touched_path)
        touched_lines = spark.read.parquet(touched_path)
        slices = [row["line_slice"] for row in touched_lines.select("line_slice").distinct().collect()]
        touched = touched_lines.select("line_id")
        current = used_pages(stored.filter(F.col("line_slice").isin(slices)).join(touched, "line_id", "left_semi"))
        results, _, _ = stage_pages(current, lines.join(touched, "line_id", "left_semi"))
        with_line = results.join(lines.select("line_id", "pool_id", "seq"), ["pool_id", "seq"])
        write_batch(touched.join(with_line, "line_id", "left"), batch_id, f"{state_path}/rows", ROWS_SCHEMA, ["line_id"], merge_every)

    writer = pages.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_path)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_extracted_rows(spark: SparkSession, state_path: str) -> DataFrame:
    """Current results rows: per line, those of the latest batch that touched it."""
    rows = latest_rows(spark, f"{state_path.rstrip('/')}/rows", ROWS_SCHEMA, ["line_id"])
    return rows.filter("team_name IS NOT NULL").select(
        "pool_id", "seq", "slug", "team_name", "team_result", "round_number",
        "opp_1_name", "opp_1_result", "opp_2_name", "opp_2_result", "opp_3_name", "opp_3_result",
    )
