"""The summary cache: page text kept across runs so a URL is fetched once.

The cache is a table ``url, summary, last_scraped`` keyed by the exact URL
string. Entries are never evicted; a failed fetch is cached as ''. All steps
are joins and grouped aggregates; de-duplication uses ``max`` over a struct,
which Spark pre-aggregates per task, so a hot URL cannot skew a shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import is_blank, ntz_literal
from quayside.operators.extract import with_summary
from quayside.sources.snapshots import fetch_requested


def latest_cache_entries(cache: DataFrame) -> DataFrame:
    """One row per URL: the entry with the latest ``last_scraped``.

    Rows equal in URL and time are copies, so the choice is unique; the
    summary only breaks ties between inconsistent copies.
    """
    return (
        cache.groupBy("url")
        .agg(F.max(F.struct("last_scraped", "summary")).alias("e"))
        .select("url", F.col("e.summary").alias("summary"), F.col("e.last_scraped").alias("last_scraped"))
    )


def wanted_urls(catalogue: DataFrame) -> DataFrame:
    """Distinct catalogue URLs that are not null and not blank."""
    return catalogue.select("url").where(~is_blank("url")).distinct()


def cache_misses(catalogue: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct catalogue URLs that are not null, not blank and not cached.

    Matching is on the exact, untrimmed string; a URL cached with '' is a hit.
    ``cache`` may be the raw cache or its resolved entries.
    """
    return wanted_urls(catalogue).join(cache.select("url").distinct(), "url", "left_anti")


def summarize_fetches(urls: DataFrame, fetches: DataFrame, rules=None) -> DataFrame:
    """``url, summary`` for each URL from its latest fetch; '' when that fetch
    failed or the URL was never fetched.

    Failed fetches reach the page-text stage with a null body, so every URL
    goes through one pass and the fetch resolution is planned once.
    """
    fetched = fetch_requested(urls, fetches).select("url", "ok", "html")
    summarized = with_summary(fetched, rules=rules) if rules else with_summary(fetched)
    return summarized.select("url", F.when(F.col("ok"), F.col("summary")).otherwise(F.lit("")).alias("summary"))


def update_cache(cache: DataFrame, catalogue: DataFrame, fetches: DataFrame,
                 run_ts: datetime, retry_empty: bool = False,
                 keep_timestamps: bool = False, rules=None) -> DataFrame:
    """The cache after one run: old entries plus summaries of this run's misses.

    By default every row is stamped with ``run_ts``. ``retry_empty`` refetches
    catalogued URLs cached with '' (they get ``run_ts``); ``keep_timestamps``
    keeps the old time of every entry that was not fetched in this run.
    """
    entries = latest_cache_entries(cache)
    misses = cache_misses(catalogue, entries)
    to_fetch = misses
    if retry_empty:
        catalogued = catalogue.select("url").where(~is_blank("url")).distinct()
        empties = entries.where(F.col("summary") == "").select("url").join(catalogued, "url", "left_semi")
        to_fetch = misses.unionByName(empties)
    fetched = summarize_fetches(to_fetch, fetches, rules).withColumn("_new", F.lit(True))
    kept = entries.join(to_fetch, "url", "left_anti") if retry_empty else entries
    ts = ntz_literal(run_ts)
    old = kept.select("url", "summary", (F.col("last_scraped") if keep_timestamps else ts).alias("last_scraped"))
    new = fetched.select("url", "summary", ts.alias("last_scraped"))
    return old.unionByName(new)


def attach_summaries(catalogue: DataFrame, cache: DataFrame,
                     fetched: DataFrame | None = None) -> DataFrame:
    """Adds ``summary`` to every catalogue row.

    '' for a null or blank URL; else the latest cached summary of that exact
    URL (a cached '' stays ''); else the summary fetched in this run
    (``fetched``: ``url, summary``), '' when missing.
    """
    return attach_entries(catalogue, latest_cache_entries(cache), fetched)


def attach_entries(catalogue: DataFrame, entries: DataFrame,
                   fetched: DataFrame | None = None) -> DataFrame:
    """``attach_summaries`` with the cache already resolved to one entry per URL."""
    entries = entries.select("url", F.col("summary").alias("_cached"))
    out = catalogue.join(entries, "url", "left")
    if fetched is not None:
        out = out.join(fetched.select("url", F.col("summary").alias("_fetched")), "url", "left")
        text = F.coalesce("_cached", "_fetched", F.lit(""))
    else:
        text = F.coalesce("_cached", F.lit(""))
    cols = [c for c in catalogue.columns]
    return out.select(*cols, F.when(is_blank("url"), F.lit("")).otherwise(text).alias("summary"))


def cache_coverage(catalogue: DataFrame, cache: DataFrame) -> DataFrame:
    """How each catalogue row would be served: blank_url, hit, hit_empty or miss.

    All four classes are present; ``rows`` counts catalogue rows and
    ``distinct_urls`` distinct URL strings per class.
    """
    entries = latest_cache_entries(cache).select("url", "summary")
    joined = catalogue.select("url").join(entries, "url", "left")
    cls = (
        F.when(is_blank("url"), F.lit("blank_url"))
        .when(F.col("summary") == "", F.lit("hit_empty"))
        .when(F.col("summary").isNotNull(), F.lit("hit"))
        .otherwise(F.lit("miss"))
    )
    counted = joined.groupBy(cls.alias("class")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("url").alias("distinct_urls"))
    spark = catalogue.sparkSession
    classes = spark.createDataFrame([("blank_url",), ("hit",), ("hit_empty",), ("miss",)], "class string")
    return classes.join(counted, "class", "left").select(
        "class",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_urls", F.lit(0)).cast("bigint").alias("distinct_urls"),
    )


def orphan_cache_entries(cache: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Latest cache entries whose URL no catalogue row holds any more."""
    return (
        latest_cache_entries(cache)
        .join(catalogue.select("url").distinct(), "url", "left_anti")
        .select("url", F.length("summary").cast("int").alias("summary_chars"), "last_scraped")
    )


def stale_cached_summaries(cache: DataFrame, catalogue: DataFrame, fetches: DataFrame,
                           rules=None) -> DataFrame:
    """Cached summaries that differ from the summary of the page as currently fetched."""
    entries = latest_cache_entries(cache).join(catalogue.select("url").distinct(), "url", "left_semi")
    fetched = fetch_requested(entries.select("url"), fetches).where("ok").select("url", "html", "fetched_at")
    current = with_summary(fetched, rules=rules) if rules else with_summary(fetched)
    return (
        entries.join(current, "url")
        .where(entries["summary"] != current["summary"])
        .select("url", entries["summary"].alias("cached_summary"),
                current["summary"].alias("current_summary"), "last_scraped", "fetched_at")
    )
