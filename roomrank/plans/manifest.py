"""Manifest jobs: which site a line points to, its slug, its page urls, and what is still to stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.functions import classify_source as source_of
from roomrank.functions import page_base, strip_ws
from roomrank.functions import tournament_slug as slug_of
from roomrank.session import read_table, run_dir


def ingest(tournaments: DataFrame) -> DataFrame:
    """Trimmed manifest lines with source, slug and a usable flag; blank and NULL lines drop."""
    trimmed = tournaments.withColumn("url", strip_ws("url")).filter(
        F.col("url").isNotNull() & (F.length("url") > 0)
    )
    with_source = trimmed.withColumn("source", source_of("url"))
    return with_source.withColumn("slug", slug_of("url", "source")).withColumn(
        "usable", F.col("slug").isNotNull()
    )


def manifest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manifest lines, trim them, classify them, derive slugs; unusable lines are written as rejects."""
    lines = ingest(read_table(spark, data_dir, "tournaments")).select(
        "line_id", "pool_id", "seq", "url", "source", "slug", "usable"
    )
    lines.filter(~F.col("usable")).select(
        "pool_id", "seq", F.lit("unusable_line").alias("reason"), F.col("line_id").cast("string").alias("item")
    ).write.parquet(run_dir(spark, "manifest-rejects"))
    return lines


def classify_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """'tabbie' or 'tabbycat' for every line with a url (blank lines count as Tabbycat)."""
    t = read_table(spark, data_dir, "tournaments").filter(F.col("url").isNotNull())
    return t.select("line_id", source_of("url").alias("source"))


def tournament_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slug of every line with a url; NULL when the url is not https or has no letter run."""
    t = read_table(spark, data_dir, "tournaments").filter(F.col("url").isNotNull())
    return t.select("line_id", slug_of("url", source_of("url")).alias("slug"))


def tabbie_page_urls(lines: DataFrame) -> DataFrame:
    """Team-tab and speaker-tab urls of Tabbie lines (two editions with one slug share them)."""
    base = page_base("url")
    return lines.filter((F.col("source") == "tabbie") & F.col("slug").isNotNull()).select(
        "line_id",
        F.concat(base, F.lit("/"), F.col("slug"), F.lit("/stats/team-tab")).alias("team_tab_url"),
        F.concat(base, F.lit("/"), F.col("slug"), F.lit("/stats/speaker-tab/")).alias("speaker_tab_url"),
    )


def page_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page urls a Tabbie tournament's team and speaker tabs are fetched from."""
    t = read_table(spark, data_dir, "tournaments").filter(F.col("url").isNotNull())
    lines = t.withColumn("source", source_of("url")).withColumn("slug", slug_of("url", F.col("source")))
    return tabbie_page_urls(lines)


def pending(lines: DataFrame, results: DataFrame, roster: DataFrame) -> DataFrame:
    """Usable lines whose results or roster are not staged yet (a left-anti check per table)."""
    staged_r = results.select("pool_id", "seq").distinct().withColumn("_has_r", F.lit(True))
    staged_s = roster.select("pool_id", "seq").distinct().withColumn("_has_s", F.lit(True))
    usable = lines.filter("usable").select("line_id", "pool_id", "seq")
    out = (
        usable.join(staged_r, ["pool_id", "seq"], "left")
        .join(staged_s, ["pool_id", "seq"], "left")
        .select(
            "line_id", "pool_id", "seq",
            F.col("_has_r").isNull().alias("needs_results"),
            F.col("_has_s").isNull().alias("needs_roster"),
        )
    )
    return out.filter(F.col("needs_results") | F.col("needs_roster"))


def pending_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest lines still needing results or a roster, so only they are extracted."""
    return pending(
        ingest(read_table(spark, data_dir, "tournaments")),
        read_table(spark, data_dir, "result_rows"),
        read_table(spark, data_dir, "speaker_rows"),
    )


# DuckDB statements of the manifest jobs over a view named ``tournaments``.
_TRIMMED_LINES = """
WITH lines AS (
  SELECT line_id, pool_id, seq, regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS url,
         CASE WHEN contains(url, 'tabbie') THEN 'tabbie' ELSE 'tabbycat' END AS source
  FROM tournaments WHERE url IS NOT NULL
), slugged AS (
  SELECT *, nullif(CASE WHEN source = 'tabbie' THEN regexp_extract(url, '^https://[^/]*/([A-Za-z-]+)', 1)
                        ELSE regexp_extract(url, '^https://([A-Za-z-]+)', 1) END, '') AS slug
  FROM lines
)
"""

SOURCE_PER_LINE_SQL = """
SELECT line_id, CASE WHEN contains(url, 'tabbie') THEN 'tabbie' ELSE 'tabbycat' END AS source
FROM tournaments WHERE url IS NOT NULL
"""

SLUG_PER_LINE_SQL = _TRIMMED_LINES + "SELECT line_id, slug FROM slugged"

TABBIE_PAGE_URLS_SQL = _TRIMMED_LINES + """
SELECT line_id,
       'https://' || regexp_extract(url, '^https://([^/]*)', 1) || '/' || slug || '/stats/team-tab' AS team_tab_url,
       'https://' || regexp_extract(url, '^https://([^/]*)', 1) || '/' || slug || '/stats/speaker-tab/' AS speaker_tab_url
FROM slugged WHERE source = 'tabbie' AND slug IS NOT NULL
"""

INGESTED_LINES_SQL = _TRIMMED_LINES + """
SELECT line_id, pool_id, seq, url, source, slug, slug IS NOT NULL AS usable
FROM slugged WHERE length(url) > 0
"""

PENDING_LINES_SQL = _TRIMMED_LINES + """
, usable AS (SELECT line_id, pool_id, seq FROM slugged WHERE length(url) > 0 AND slug IS NOT NULL)
SELECT line_id, pool_id, seq,
       NOT EXISTS (SELECT 1 FROM result_rows r WHERE r.pool_id = u.pool_id AND r.seq = u.seq) AS needs_results,
       NOT EXISTS (SELECT 1 FROM speaker_rows s WHERE s.pool_id = u.pool_id AND s.seq = u.seq) AS needs_roster
FROM usable u
WHERE needs_results OR needs_roster
"""
