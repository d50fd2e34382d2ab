"""Jobs over the stored catalogue and the fetch log: scans, cleaning, export and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import (SQL_HOST, parse_display_date, sql_rstrip, sql_strip, url_host,
                                     urstrip)
from quayside.operators import catalogue as cat
from quayside.operators.duplicates import publication_groups
from quayside.plans.cache import attach_summaries_from
from quayside.plans.common import load, reread, working_copy
from quayside.session import materialize, workspace
from quayside.sources.snapshots import fetch_ok
from quayside.sources.tables import (CACHE_SCHEMA, CATALOGUE_SCHEMA, export_csv, read_csv,
                                     read_or_empty, read_table, table_path, write_table)


def rstrip_strings(df: DataFrame) -> DataFrame:
    """Every string column loses trailing Unicode white space; other columns unchanged."""
    return df.select(*[
        urstrip(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def read_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored catalogue, values exactly as stored."""
    return load(spark, base_dir, "catalogue")


def read_cache_or_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored summary cache, or an empty one when the path does not exist."""
    return read_or_empty(spark, table_path(base_dir, "summary_cache"), CACHE_SCHEMA)


def parse_display_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, last_updated, updated_date`` for every catalogue row."""
    c = load(spark, base_dir, "catalogue")
    return c.select("url", "last_updated", parse_display_date("last_updated").alias("updated_date"))


def weekday_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of dated catalogue rows per weekday of the last update, largest first.

    The grouped counts have at most seven rows, so the total is a window over
    a single tiny partition.
    """
    dated = parse_display_dates(spark, base_dir).where(F.col("updated_date").isNotNull())
    counts = dated.groupBy(F.date_format("updated_date", "EEEE").alias("weekday")).count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy())
    return counts.select("weekday", share.alias("proportion")).orderBy(F.desc("proportion"), "weekday")


def publications_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows per month of the last update; undated rows under a null month."""
    d = parse_display_dates(spark, base_dir)
    return d.groupBy(F.trunc("updated_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("publications"))


def shared_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stripped, non-empty titles held by two or more distinct URLs."""
    return cat.shared_titles(load(spark, base_dir, "catalogue"))


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` catalogue rows with the smallest URLs (a top-k, not a full sort)."""
    return load(spark, base_dir, "catalogue").orderBy("url").limit(n)


def export_catalogue_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the catalogue as a folder of CSV parts with a header; return it read back."""
    path = workspace(spark, "export") + "/catalogue.csv"
    export_csv(load(spark, base_dir, "catalogue"), path)
    return read_csv(spark, path, CATALOGUE_SCHEMA)


def clean_and_export_at(spark: SparkSession, source_path: str, schema: T.StructType,
                        parquet_out: str, csv_out: str) -> DataFrame:
    """Right-strip every string column of the table at ``source_path`` and
    write it as Parquet and as CSV to explicit paths; returns the Parquet."""
    cleaned = rstrip_strings(read_table(spark, source_path, schema))
    write_table(cleaned, parquet_out)
    written = read_table(spark, parquet_out, schema)
    export_csv(written, csv_out)
    return written


def clean_and_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right-stripped copy of the catalogue as Parquet and CSV."""
    folder = workspace(spark, "clean")
    return clean_and_export_at(spark, table_path(base_dir, "catalogue"), CATALOGUE_SCHEMA,
                               f"{folder}/catalogue_clean.parquet", f"{folder}/catalogue_clean.csv")


def rstrip_cache_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary cache rows with trailing white space removed from URL and summary."""
    return rstrip_strings(load(spark, base_dir, "summary_cache"))


def rstrip_in_place(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Right-strip a stored table's strings and replace it at the same path.

    The cleaned rows go to a staging folder first and are swapped in, so the
    old table stays readable until the swap and a failure never leaves the
    path empty or partial.
    """
    write_table(rstrip_strings(read_table(spark, path, schema)), path)
    return read_table(spark, path, schema)


def rstrip_catalogue_in_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue after an in-place right-strip (on a working copy)."""
    path = working_copy(spark, base_dir, "catalogue", "rstrip")
    return rstrip_in_place(spark, path, CATALOGUE_SCHEMA)


def fetch_outcomes_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host and status: fetches, distinct URLs and failed fetches (exact repeats once)."""
    pp = load(spark, base_dir, "publication_pages")
    # Flags are computed before de-duplication, so the shuffle by fetch id
    # carries narrow rows, never page bodies.
    rows = pp.select("snap_id", url_host("url").alias("host"), "status", "url",
                     (~fetch_ok()).alias("failed")).dropDuplicates(["snap_id"])
    return rows.groupBy("host", "status").agg(
        F.count(F.lit(1)).alias("fetches"), F.countDistinct("url").alias("urls"),
        F.sum(F.col("failed").cast("long")).alias("failed"))


def late_arrival_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of arrival: fetches, those over an hour late, and the largest lag in seconds."""
    pp = load(spark, base_dir, "publication_pages").dropDuplicates(["snap_id"])
    # Both columns hold UTC wall-clock time without a zone: the difference is
    # taken on the wall-clock values, independent of the session time zone.
    lag_us = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("received_at"))
    rows = pp.select(F.to_date("received_at").alias("day"), lag_us.alias("lag_us"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("lag_us") > 3_600_000_000).cast("long")).alias("late"),
        F.floor(F.max("lag_us") / 1_000_000).cast("bigint").alias("max_lag_seconds"))


# Hosts whose sketch estimate falls below this are recounted exactly.
EXACT_BELOW = 200


def approx_distinct_urls_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct URLs per host (HyperLogLog++, 1% relative error).

    Small hosts, whose estimate is under ``EXACT_BELOW``, are recounted
    exactly; only their (host, url) pairs take part in that distinct count.
    The per-host estimates are checkpointed, since they are read twice.
    """
    pairs = load(spark, base_dir, "publication_pages").select(url_host("url").alias("host"), "url")
    est = materialize(pairs.groupBy("host").agg(F.approx_count_distinct("url", 0.01).alias("approx")))
    small = est.where(F.col("approx") < EXACT_BELOW).select("host")
    exact = (pairs.join(small, "host", "left_semi").distinct()
             .groupBy("host").agg(F.count(F.lit(1)).alias("exact")))
    return est.join(exact, "host", "left").select(
        "host", F.coalesce("exact", "approx").cast("bigint").alias("approx_urls"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_page_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of stored HTML length (rank error 1e-4)."""
    pp = load(spark, base_dir, "publication_pages").where(F.col("html").isNotNull())
    sizes = pp.select("snap_id", F.length("html").cast("bigint").alias("chars")).dropDuplicates(["snap_id"])
    qs = F.percentile_approx("chars", list(QUANTILES), 10_000)
    picked = sizes.agg(qs.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("chars"))
    return picked.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.chars").cast("bigint").alias("chars"))


def url_identity(url):
    """A URL without its fragment, query string and trailing slashes, lowercased:
    catalogue rows that share it are likely one publication."""
    no_fragment = F.regexp_replace(url, r"#.*$", "")
    no_query = F.regexp_replace(no_fragment, r"\?.*$", "")
    return F.lower(F.regexp_replace(no_query, r"/+$", ""))


def url_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue URLs that differ only by fragment, query string, trailing
    slash or case: ``identity, variants, first_url, last_url`` per group of
    two or more distinct URLs."""
    c = load(spark, base_dir, "catalogue").select("url").where(F.col("url").isNotNull())
    return (c.groupBy(url_identity(F.col("url")).alias("identity"))
            .agg(F.countDistinct("url").alias("variants"), F.min("url").alias("first_url"),
                 F.max("url").alias("last_url"))
            .where(F.col("variants") >= 2))


def merge_duplicate_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main URL of every catalogued publication, and under how many URLs it is catalogued."""
    rows = attach_summaries_from(load(spark, base_dir, "catalogue"), load(spark, base_dir, "summary_cache"),
                                 load(spark, base_dir, "publication_pages"))
    return publication_groups(rows)


# DuckDB statements of the same results, over the tables as views ------------

READ_CATALOGUE_SQL = "SELECT url, title, last_updated FROM catalogue"

PARSED_DISPLAY_DATES_SQL = f"""
SELECT url, last_updated,
       CASE WHEN regexp_full_match({sql_strip('last_updated')}, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}')
            THEN CAST(try_strptime({sql_strip('last_updated')}, '%d %B %Y') AS DATE) END AS updated_date
FROM catalogue
"""

WEEKDAY_SHARE_SQL = f"""
WITH d AS ({PARSED_DISPLAY_DATES_SQL}),
c AS (SELECT dayname(updated_date) AS weekday, count(*) AS n FROM d
      WHERE updated_date IS NOT NULL GROUP BY 1)
SELECT weekday, n / sum(n) OVER () AS proportion FROM c ORDER BY proportion DESC, weekday
"""

PUBLICATIONS_PER_MONTH_SQL = f"""
WITH d AS ({PARSED_DISPLAY_DATES_SQL})
SELECT CAST(date_trunc('month', updated_date) AS DATE) AS month, count(*) AS publications
FROM d GROUP BY 1
"""

SHARED_TITLES_SQL = f"""
WITH t AS (SELECT {sql_strip('title')} AS title, url FROM catalogue)
SELECT title, count(DISTINCT url) AS urls, min(url) AS first_url FROM t
WHERE title <> '' GROUP BY title HAVING count(DISTINCT url) >= 2
"""

PREVIEW_ROWS_SQL = "SELECT url, title, last_updated FROM catalogue ORDER BY url LIMIT 5"

CLEAN_CATALOGUE_SQL = f"""
SELECT {sql_rstrip('url')} AS url, {sql_rstrip('title')} AS title,
       {sql_rstrip('last_updated')} AS last_updated
FROM catalogue
"""

RSTRIP_CACHE_STRINGS_SQL = f"""
SELECT {sql_rstrip('url')} AS url, {sql_rstrip('summary')} AS summary, last_scraped FROM summary_cache
"""

FETCH_OUTCOMES_BY_HOST_SQL = f"""
WITH d AS (SELECT DISTINCT ON (snap_id) * FROM publication_pages)
SELECT {SQL_HOST} AS host, status, count(*) AS fetches, count(DISTINCT url) AS urls,
       sum(CASE WHEN status <> 200 OR html IS NULL THEN 1 ELSE 0 END) AS failed
FROM d GROUP BY 1, 2
"""

LATE_ARRIVAL_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (snap_id) snap_id, fetched_at, received_at FROM publication_pages),
l AS (SELECT CAST(received_at AS DATE) AS day, epoch_us(received_at) - epoch_us(fetched_at) AS lag_us FROM d)
SELECT day, count(*) AS rows, sum(CASE WHEN lag_us > 3600000000 THEN 1 ELSE 0 END) AS late,
       CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY day
"""

URL_VARIANT_GROUPS_SQL = """
WITH u AS (SELECT url, lower(regexp_replace(regexp_replace(regexp_replace(url, '#.*$', ''), '\\?.*$', ''),
                                            '/+$', '')) AS identity
           FROM catalogue WHERE url IS NOT NULL)
SELECT identity, count(DISTINCT url) AS variants, min(url) AS first_url, max(url) AS last_url
FROM u GROUP BY identity HAVING count(DISTINCT url) >= 2
"""
