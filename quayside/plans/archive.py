"""Keep publications that their site has withdrawn in an archive of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.cache import latest_cache_entries
from quayside.operators.extract import with_summary
from quayside.operators.withdrawn import gone_since
from quayside.plans.common import load, working_copy
from quayside.session import materialize
from quayside.sources.snapshots import fetch_ok, latest_fetches
from quayside.sources.tables import ARCHIVE_SCHEMA, CACHE_SCHEMA, CATALOGUE_SCHEMA, read_or_empty, write_table


def archive_withdrawn_at(spark: SparkSession, catalogue_path: str, cache_path: str, archive_path: str,
                         fetches: DataFrame) -> DataFrame:
    """Move withdrawn publications from the stored catalogue to the stored archive; returns the moved rows.

    ``last_text`` is the text of the last successful fetch, else the cached one, else ''. The archive
    is written first, then the catalogue, then the cache. A run that stops in between loses
    nothing, and the next one finishes its work: rows archived for the same withdrawal are
    replaced, and cached texts go once their URL is archived and no longer catalogued. A
    publication that came back and is withdrawn again gets a further row.
    """
    catalogue = read_or_empty(spark, catalogue_path, CATALOGUE_SCHEMA)
    cache = read_or_empty(spark, cache_path, CACHE_SCHEMA)
    archive = read_or_empty(spark, archive_path, ARCHIVE_SCHEMA)
    withdrawn = materialize(catalogue.join(gone_since(fetches), "url"))
    pages = latest_fetches(fetches.where(fetch_ok()), requested=withdrawn)
    fetched = with_summary(pages.select("url", "html"))
    cached = latest_cache_entries(cache.join(withdrawn.select("url"), "url", "left_semi")).select("url", F.col("summary").alias("cached"))
    moved = materialize(withdrawn.join(fetched, "url", "left").join(cached, "url", "left")
                        .withColumn("last_text", F.coalesce("summary", "cached", F.lit(""))).select(*ARCHIVE_SCHEMA.fieldNames()))
    kept = archive.join(moved, ["url", "gone_since"], "left_anti")
    write_table(kept.unionByName(moved).select(*ARCHIVE_SCHEMA.fieldNames()), archive_path)
    write_table(catalogue.join(moved, "url", "left_anti"), catalogue_path)
    left = read_or_empty(spark, archive_path, ARCHIVE_SCHEMA).join(
        read_or_empty(spark, catalogue_path, CATALOGUE_SCHEMA), "url", "left_anti")
    write_table(cache.join(left, "url", "left_anti"), cache_path)
    return moved


def archive_withdrawn_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued publications that their site has withdrawn, with their last known text (on working copies)."""
    catalogue_path = working_copy(spark, base_dir, "catalogue", "archive")
    cache_path = working_copy(spark, base_dir, "summary_cache", "archive")
    archive_path = catalogue_path.rsplit("/", 1)[0] + "/archive.parquet"
    return archive_withdrawn_at(spark, catalogue_path, cache_path, archive_path, load(spark, base_dir, "publication_pages"))
