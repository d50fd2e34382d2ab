"""Jobs over listing pages: items, next links, walks and the catalogue refresh.

Each listing page is parsed once (one Arrow pass yields its items and next
link). Walks follow next links through the latest fetch of each URL; items of
walked pages are joined back from the same parsed table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.operators import catalogue as cat
from quayside.operators import extract
from quayside.operators.crawl import DEFAULT_MAX_PAGES, ListingWalk, walk_live
from quayside.plans.common import load, reread, working_copy
from quayside.session import workspace
from quayside.sources.snapshots import fetch_ok, fetch_requested
from quayside.sources.tables import CATALOGUE_SCHEMA, export_csv, read_or_empty, write_table

LOG = logging.getLogger(__name__)

ITEM_COLUMNS = ["source_id", "page_no", "pos", "title", "url", "last_updated"]


def _fetched_listing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = load(spark, base_dir, "listing_pages").where(fetch_ok())
    return extract.parse_listing_pages(pages.select("fetch_id", "url", "html"))


def extract_listing_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per publication item of every successful listing fetch:
    ``fetch_id, pos, title, href, url, last_updated``."""
    parsed = _fetched_listing_pages(spark, base_dir)
    return extract.explode_items(parsed, ["fetch_id"]).select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "title", "href", "url", "last_updated")


def extract_next_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """``fetch_id, url, next_url`` of every successful listing fetch."""
    return _fetched_listing_pages(spark, base_dir).select("fetch_id", "url", "next_url")


def resolve_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct item link (null included) and its absolute URL against the site root."""
    items = extract.explode_items(_fetched_listing_pages(spark, base_dir), ["fetch_id"])
    return extract.resolve_links(items.select("href").distinct(), "href", "url")


def walk(spark: SparkSession, base_dir: str, max_pages: int = DEFAULT_MAX_PAGES) -> ListingWalk:
    return ListingWalk(load(spark, base_dir, "listing_sources"), load(spark, base_dir, "listing_pages"),
                       max_pages=max_pages)


def crawl_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source_id, page_no, url`` of every page each listing walk emits."""
    return walk(spark, base_dir).pages()


def listing_fetch_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per walk that stopped on a failed or unfetched page."""
    return walk(spark, base_dir).errors()


def listing_walk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each listing walk ended and on which page."""
    return walk(spark, base_dir).report()


def _items(w: ListingWalk) -> DataFrame:
    return w.items().select(*ITEM_COLUMNS)


def crawl_listing_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of every walked page, duplicates kept; also written as CSV
    with the walk's error rows beside it."""
    w = walk(spark, base_dir)
    folder = workspace(spark, "crawl")
    items_path, errors_path = f"{folder}/items.csv", f"{folder}/errors.parquet"
    export_csv(_items(w), items_path)
    write_table(w.errors(), errors_path)
    written = spark.read.parquet(errors_path)
    if written.count() != w.errors().count():
        raise IOError("error rows were not written in full")
    return _items(w)


def first_item_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first walked item of each URL by (source_id, page_no, pos)."""
    first = cat.first_item_per_url(_items(walk(spark, base_dir)))
    return first.select("url", "source_id", "page_no", "pos", "title", "last_updated")


def filter_new_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walked items whose URL is not catalogued (exact string match)."""
    return cat.filter_new(_items(walk(spark, base_dir)), load(spark, base_dir, "catalogue"))


def stale_catalogue_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued URLs whose walked listing item now shows another title or date."""
    return cat.stale_entries(load(spark, base_dir, "catalogue"), _items(walk(spark, base_dir)))


def merge_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue plus the first item of each new URL (insert-only)."""
    return cat.merge_catalogue(load(spark, base_dir, "catalogue"), _items(walk(spark, base_dir)))


def refresh_catalogue_at(spark: SparkSession, walk_now: Callable[[], ListingWalk], catalogue_path: str,
                         errors_path: str) -> DataFrame:
    """Walk every listing, add new publications to the catalogue stored at
    ``catalogue_path`` and replace it; error rows go to ``errors_path``.

    ``walk_now`` walks the listings, over stored fetches (``ListingWalk``) or live
    (``walk_live``). A missing catalogue is an empty one; any other read error fails
    the job before a page is requested. The merged table is written to a staging
    folder first and swapped in, so the stored catalogue is never left empty
    or partial.
    """
    existing = read_or_empty(spark, catalogue_path, CATALOGUE_SCHEMA)
    w = walk_now()
    write_table(w.errors(), errors_path)
    merged = cat.merge_catalogue(existing, _items(w))
    counts = Observation("catalogue_refresh")
    write_table(merged.observe(counts, F.count(F.lit(1)).alias("catalogue_rows")), catalogue_path)
    LOG.info("catalogue refresh wrote %s", counts.get)
    return reread(spark, catalogue_path, "catalogue")


def refresh_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored catalogue after one refresh run (on a working copy)."""
    path = working_copy(spark, base_dir, "catalogue", "refresh")
    errors = path.rsplit("/", 1)[0] + "/listing_errors.parquet"
    return refresh_catalogue_at(spark, lambda: walk(spark, base_dir), path, errors)


def refresh_catalogue_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored catalogue after a refresh that requests listing pages one after another.

    The stored fetches answer the requests here, without a pause between them; with
    ``fetch_live`` in their place the same run asks the site itself.
    """
    path = working_copy(spark, base_dir, "catalogue", "refresh-live")
    folder = path.rsplit("/", 1)[0]
    responses = load(spark, base_dir, "listing_pages")

    def walk_now() -> ListingWalk:
        return walk_live(load(spark, base_dir, "listing_sources"),
                         lambda urls: fetch_requested(urls, responses, "fetch_id"), f"{folder}/walk")

    return refresh_catalogue_at(spark, walk_now, path, f"{folder}/listing_errors.parquet")


def new_items_per_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing: pages walked, items seen, items and distinct URLs new to the catalogue."""
    w = walk(spark, base_dir)
    items = _items(w)
    new = cat.filter_new(items, load(spark, base_dir, "catalogue"))
    pages = w.pages().groupBy("source_id").agg(F.count(F.lit(1)).alias("pages"))
    counted = items.groupBy("source_id").agg(F.count(F.lit(1)).alias("items"))
    fresh = new.groupBy("source_id").agg(F.count(F.lit(1)).alias("new_items"),
                                         F.countDistinct("url").alias("new_urls"))
    out = w.starts.select("source_id")
    for part in (pages, counted, fresh):
        out = out.join(part, "source_id", "left")
    return out.select("source_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("pages", "items", "new_items", "new_urls")])

