"""Jobs over the summary cache: resolution, misses, filling and reports.

The cache run is the first action of a classification run: misses are
fetched (through the snapshot source) and summarised once, the updated
cache is written through a staging folder, and everything after that reads
the written cache back instead of recomputing the fetches.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import is_blank, sql_is_blank, ustrip
from quayside.operators import cache as C
from quayside.plans.common import RUN_TS, load, reread, working_copy
from quayside.sources.live import FetchPolicy, fetch_live
from quayside.sources.snapshots import fetch_requested
from quayside.sources.tables import (CACHE_SCHEMA, CATALOGUE_SCHEMA, PUBLICATION_PAGES_SCHEMA, read_or_empty,
                                     table_path, write_table)

LOG = logging.getLogger(__name__)


def latest_cache_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cache entry per URL: the row with the latest ``last_scraped``."""
    return C.latest_cache_entries(load(spark, base_dir, "summary_cache"))


def latest_page_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current fetch result of each non-blank catalogue URL."""
    urls = load(spark, base_dir, "catalogue").select("url").where(~is_blank("url"))
    return fetch_requested(urls, load(spark, base_dir, "publication_pages"))


def cache_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-blank catalogue URLs that no cache row holds."""
    return C.cache_misses(load(spark, base_dir, "catalogue"), load(spark, base_dir, "summary_cache"))


def attach_summaries_from(catalogue: DataFrame, cache: DataFrame, fetches: DataFrame) -> DataFrame:
    """Catalogue rows with ``summary`` from the cache, else from this run's fetch of each miss.

    A table without a ``url`` column has nothing to look up and gets '' throughout.
    """
    if "url" not in catalogue.columns:
        return catalogue.withColumn("summary", F.lit(""))
    entries = C.latest_cache_entries(cache)
    fetched = C.summarize_fetches(C.cache_misses(catalogue, entries), fetches)
    return C.attach_entries(catalogue, entries, fetched)


def attach_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue row with the page text from the cache or the current fetch."""
    return attach_summaries_from(load(spark, base_dir, "catalogue"), load(spark, base_dir, "summary_cache"),
                                 load(spark, base_dir, "publication_pages"))


def model_text(title, summary):
    """Title, a space and the summary (nulls as ''), stripped at both ends."""
    return ustrip(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(summary, F.lit(""))))


def build_model_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, model_text`` for every catalogue row."""
    rows = attach_summaries(spark, base_dir)
    return rows.select("url", model_text(F.col("title"), F.col("summary")).alias("model_text"))


def update_cache(spark: SparkSession, base_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Old entries plus this run's misses, every row stamped with ``run_ts``."""
    return C.update_cache(load(spark, base_dir, "summary_cache"), load(spark, base_dir, "catalogue"),
                          load(spark, base_dir, "publication_pages"), run_ts)


def retry_empty_summaries(spark: SparkSession, base_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Cache update that also refetches catalogued URLs cached as '' and keeps old timestamps."""
    return C.update_cache(load(spark, base_dir, "summary_cache"), load(spark, base_dir, "catalogue"),
                          load(spark, base_dir, "publication_pages"), run_ts,
                          retry_empty=True, keep_timestamps=True)


def fill_summary_cache_at(spark: SparkSession, catalogue_path: str, cache_path: str,
                          fetches: DataFrame, run_ts: datetime) -> DataFrame:
    """Fetch and summarise the misses of the catalogue at ``catalogue_path``
    and replace the cache at ``cache_path`` with the updated one.

    The cache is read with its declared schema (a missing path is an empty
    cache) and written through a staging folder. Returns the written cache.
    """
    catalogue = read_or_empty(spark, catalogue_path, CATALOGUE_SCHEMA)
    cache = read_or_empty(spark, cache_path, CACHE_SCHEMA)
    counts = Observation("cache_fill")
    updated = C.update_cache(cache, catalogue, fetches, run_ts).observe(
        counts, F.count(F.lit(1)).alias("cached_urls"),
        F.sum((F.col("summary") == "").cast("long")).alias("empty_summaries"))
    write_table(updated, cache_path)
    LOG.info("cache fill wrote %s", counts.get)
    return reread(spark, cache_path, "summary_cache")


def fill_summary_cache(spark: SparkSession, base_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The summary cache after one fill run (on a working copy of the stored cache)."""
    cache_path = working_copy(spark, base_dir, "summary_cache", "fill")
    return fill_summary_cache_at(spark, table_path(base_dir, "catalogue"), cache_path,
                                 load(spark, base_dir, "publication_pages"), run_ts)


def fill_summary_cache_live(spark: SparkSession, catalogue_path: str, cache_path: str, factory,
                            folder: str, run_ts: datetime, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """The cache fill with the misses fetched live over HTTP.

    The misses are fetched once (``fetch_live``) and written to
    ``<folder>/fetches`` before anything reads them, so a retried or repeated
    stage never repeats a request; the fill then runs over that table.
    """
    catalogue = read_or_empty(spark, catalogue_path, CATALOGUE_SCHEMA)
    entries = C.latest_cache_entries(read_or_empty(spark, cache_path, CACHE_SCHEMA))
    fetched = fetch_live(C.cache_misses(catalogue, entries), factory, policy)
    path = f"{folder}/fetches"
    (fetched.withColumn("snap_id", F.monotonically_increasing_id())
     .withColumn("received_at", F.col("fetched_at")).write.mode("errorifexists").parquet(path))
    fetches = spark.read.schema(PUBLICATION_PAGES_SCHEMA).parquet(path)
    return fill_summary_cache_at(spark, catalogue_path, cache_path, fetches, run_ts)


def orphan_cache_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cache entries whose URL no catalogue row holds."""
    return C.orphan_cache_entries(load(spark, base_dir, "summary_cache"), load(spark, base_dir, "catalogue"))


def stale_cached_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached summaries that differ from the text of the page as currently fetched."""
    return C.stale_cached_summaries(load(spark, base_dir, "summary_cache"), load(spark, base_dir, "catalogue"),
                                    load(spark, base_dir, "publication_pages"))


def cache_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each catalogue row would be served next run: blank URL, hit, empty hit or miss."""
    return C.cache_coverage(load(spark, base_dir, "catalogue"), load(spark, base_dir, "summary_cache"))


def cache_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run that last wrote cache rows (``last_scraped``): distinct URLs,
    empty summaries among them, and their average summary length.

    Only the latest entry of each URL counts, so the report shows which run
    currently serves each part of the cache."""
    entries = C.latest_cache_entries(load(spark, base_dir, "summary_cache"))
    return entries.groupBy("last_scraped").agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum((F.col("summary") == "").cast("long")).alias("empty"),
        F.avg(F.length("summary")).alias("avg_chars"))


# DuckDB statements of the same results, over the tables as views ------------

LATEST_CACHE_ENTRIES_SQL = """
SELECT url, arg_max(summary, last_scraped) AS summary, max(last_scraped) AS last_scraped
FROM summary_cache GROUP BY url
"""

CACHE_MISSES_SQL = f"""
SELECT DISTINCT c.url FROM catalogue c
WHERE NOT {sql_is_blank('c.url')}
  AND NOT EXISTS (SELECT 1 FROM summary_cache s WHERE s.url = c.url)
"""

CACHE_COVERAGE_SQL = f"""
WITH e AS ({LATEST_CACHE_ENTRIES_SQL}),
j AS (
  SELECT c.url,
         CASE WHEN {sql_is_blank('c.url')} THEN 'blank_url'
              WHEN e.summary = '' THEN 'hit_empty'
              WHEN e.summary IS NOT NULL THEN 'hit'
              ELSE 'miss' END AS class
  FROM catalogue c LEFT JOIN e ON c.url = e.url),
k AS (SELECT * FROM (VALUES ('blank_url'), ('hit'), ('hit_empty'), ('miss')) t(class))
SELECT k.class, count(j.class) AS rows, count(DISTINCT j.url) AS distinct_urls
FROM k LEFT JOIN j ON k.class = j.class GROUP BY k.class
"""

ORPHAN_CACHE_ENTRIES_SQL = f"""
WITH e AS ({LATEST_CACHE_ENTRIES_SQL})
SELECT e.url, CAST(length(e.summary) AS INTEGER) AS summary_chars, e.last_scraped FROM e
WHERE NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.url = e.url)
"""

LATEST_PAGE_FETCHES_SQL = f"""
WITH r AS (SELECT DISTINCT url FROM catalogue WHERE NOT {sql_is_blank('url')}),
l AS (SELECT DISTINCT ON (url) * FROM publication_pages ORDER BY url, fetched_at DESC, snap_id DESC),
j AS (SELECT r.url, l.url IS NOT NULL AS present,
             coalesce(l.status = 200 AND l.html IS NOT NULL, false) AS ok,
             l.html, l.status, l.error, l.fetched_at
      FROM r LEFT JOIN l ON r.url = l.url)
SELECT url, ok, CASE WHEN ok THEN html END AS html, status,
       CASE WHEN ok THEN NULL WHEN NOT present THEN 'not fetched'
            WHEN error IS NOT NULL THEN error ELSE 'HTTP ' || CAST(status AS VARCHAR) END AS error,
       fetched_at
FROM j
"""

CACHE_RUNS_SQL = f"""
WITH e AS ({LATEST_CACHE_ENTRIES_SQL})
SELECT last_scraped, count(*) AS urls, sum(CASE WHEN summary = '' THEN 1 ELSE 0 END) AS empty,
       avg(length(summary)) AS avg_chars
FROM e GROUP BY last_scraped
"""
