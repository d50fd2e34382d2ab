"""Page and cache jobs on a few rows with expected results. All pages are made up for the test."""

import datetime as dt

import pytest

from quayside.plans import cache
from quayside.sources.tables import CACHE_SCHEMA, CATALOGUE_SCHEMA, PUBLICATION_PAGES_SCHEMA

DAY = dt.datetime(2026, 1, 1)
LONG = "A paragraph that is long enough to be kept in the text."
OTHER = "Another paragraph, also long enough to be kept here."
USEFUL = "Is this page useful? Tell us about it please."


def page(*blocks):
    return "<html><body><main>" + "".join(f"<p>{b}</p>" for b in blocks) + "</main></body></html>"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """a was fetched twice, b failed, c is cached without text, and d is cached and was never fetched."""
    base = str(tmp_path_factory.mktemp("tables"))
    fetches = [(1, "a", page("Superseded paragraph that is long enough to keep."), 200, None, DAY, DAY),
               (2, "a", page(LONG, "Short", LONG, USEFUL), 200, None, DAY + dt.timedelta(1), DAY),
               (3, "b", None, 500, "HTTP 500", DAY, DAY), (4, "c", page(OTHER), 200, None, DAY, DAY)]
    titles = [("a", "Title A ", "N/A"), ("b", "", "N/A"), ("c", "Title C", "N/A"), ("d", "Title D", "N/A")]
    cached = [("c", "", DAY), ("d", "Cached text", DAY)]
    for name, rows, schema in (("publication_pages", fetches, PUBLICATION_PAGES_SCHEMA), ("catalogue", titles, CATALOGUE_SCHEMA),
                               ("summary_cache", cached, CACHE_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_summaries_and_model_text(spark, folder):
    assert found(cache.attach_summaries(spark, folder), "url", "summary") == [("a", LONG), ("b", ""), ("c", ""), ("d", "Cached text")]
    assert found(cache.build_model_text(spark, folder), "url", "model_text") == [
        ("a", f"Title A  {LONG}"), ("b", ""), ("c", "Title C"), ("d", "Title D Cached text")]


def test_empty_and_stale_cache_entries(spark, folder):
    retried = cache.retry_empty_summaries(spark, folder)
    assert found(retried, "url", "summary") == [("a", LONG), ("b", ""), ("c", OTHER), ("d", "Cached text")]
    assert found(retried.where("url = 'd'"), "last_scraped") == [(DAY,)]
    assert found(cache.stale_cached_summaries(spark, folder), "url", "cached_summary", "current_summary") == [("c", "", OTHER)]
