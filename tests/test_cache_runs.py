"""Cache runs: staged writes, reruns without misses, resumed classification."""

import pytest
from pyspark.sql import functions as F

from quayside.operators import cache as C
from quayside.plans import cache as cache_jobs
from quayside.plans import classification as jobs
from quayside.plans.common import RUN_TS, load, taxonomy, working_copy
from quayside.sources.tables import (CACHE_SCHEMA, read_or_empty, read_table, table_path,
                                     write_table)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_path_is_empty_and_bad_schema_raises(spark, tmp_path):
    empty = read_or_empty(spark, str(tmp_path / "absent.parquet"), CACHE_SCHEMA)
    assert empty.count() == 0 and empty.schema == CACHE_SCHEMA
    bad = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, "x")], "url int, summary string").write.parquet(bad)
    with pytest.raises(ValueError):
        read_or_empty(spark, bad, CACHE_SCHEMA)


def test_write_table_replaces_the_table_it_reads(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([("a ",), ("b",)], "url string").write.parquet(path)
    df = read_table(spark, path).select(F.rtrim("url").alias("url"))
    write_table(df, path)
    assert rows(read_table(spark, path)) == [("a",), ("b",)]


def test_second_fill_has_no_misses(spark, sf001):
    path = working_copy(spark, sf001, "summary_cache", "test-fill")
    catalogue_path = table_path(sf001, "catalogue")
    fetches = load(spark, sf001, "publication_pages")
    first = rows(cache_jobs.fill_summary_cache_at(spark, catalogue_path, path, fetches, RUN_TS))
    assert C.cache_misses(load(spark, sf001, "catalogue"), read_table(spark, path)).count() == 0
    second = rows(cache_jobs.fill_summary_cache_at(spark, catalogue_path, path, fetches, RUN_TS))
    assert first == second
    urls = [r[0] for r in first]
    assert len(urls) == len(set(urls))


def test_resume_equals_uninterrupted_run(spark, sf001):
    assert rows(jobs.resume_classify_catalogue(spark, sf001)) == rows(jobs.classify_catalogue(spark, sf001))


def test_classified_rows_match_catalogue(spark, sf001):
    out = jobs.classify_catalogue(spark, sf001)
    assert out.count() == load(spark, sf001, "catalogue").count()
    assert out.where(F.length("summary") > 2000).count() == 0
    tax = taxonomy(spark, sf001)
    labels = {r[0] for r in out.select("final_label").distinct().collect()}
    assert labels <= set(tax.labels) | {"Unclassified"}


def test_run_counts_agree_with_jobs(spark, sf001):
    from quayside.plans import listings, runs

    got = {r["metric"]: r["value"] for r in runs.run_counts(spark, sf001).collect()}
    assert got == {
        "pages_crawled": listings.crawl_listings(spark, sf001).count(),
        "catalogue_rows": listings.merge_catalogue(spark, sf001).count(),
        "cached_urls": cache_jobs.update_cache(spark, sf001).count(),
        "input_documents": load(spark, sf001, "catalogue").count(),
    }


def test_run_time_ignores_session_time_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamps = {r[0] for r in cache_jobs.update_cache(spark, sf001).select("last_scraped").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert stamps == {RUN_TS}
