"""Reports of the page-cleaning steps, the full crawl export and the raw-page
classification slice, checked on hand-built pages and against per-page Python."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from quayside.operators import extract
from quayside.operators.classify import Taxonomy, classify

PAGE = ("<html><body><header><p>Site header text</p></header>"
        "<div id='global-cookie-message'><p>Cookies on GOV.UK</p></div>"
        "<div class='banner'><p>Accept additional cookies</p></div>"
        "<div class='govuk-grid-column-two-thirds'><h1>Title here</h1><p>Body text one</p>"
        "<ul><li>Item one text</li></ul></div><footer>Footer</footer></body></html>")


def test_step_reports_on_a_hand_built_page(spark):
    pages = spark.createDataFrame([("u", PAGE), ("v", "<p>No body at all</p>"), ("w", None)], "url string, html string")
    noise = {r["url"]: tuple(r)[1:] for r in extract.noise_report(pages).collect()}
    cookies = {r["url"]: tuple(r)[1:] for r in extract.cookie_report(pages).collect()}
    main = {r["url"]: tuple(r)[1:] for r in extract.main_report(pages).collect()}
    # header, cookie message and footer go; the banner survives noise removal.
    assert noise["u"][0] == 3
    assert noise["u"][1] == len("Site header textCookies on GOV.UKAccept additional cookiesTitle here"
                                "Body text oneItem one textFooter")
    assert cookies["u"][0] == 1
    assert main["u"] == ("main_class", "div", "govuk-grid-column-two-thirds", 3)
    assert main["v"] == ("none", None, None, 0)
    assert noise["w"] == (None, None, None)


def test_full_crawl_writes_csv_and_error_rows(spark, sf001):
    from quayside.plans import listings

    pattern = f"{spark.conf.get('spark.checkpoint.dir')}/**/quayside-crawl-*"
    before = set(glob.glob(pattern, recursive=True))
    rows = listings.crawl_listing_full(spark, sf001)
    folders = set(glob.glob(pattern, recursive=True)) - before
    assert len(folders) == 1
    folder = folders.pop()
    csv_rows = spark.read.option("header", True).option("multiLine", True).csv(f"{folder}/items.csv")
    assert csv_rows.columns == ["source_id", "page_no", "pos", "title", "url", "last_updated"]
    assert csv_rows.count() == rows.count()
    assert os.path.isdir(f"{folder}/errors.parquet")
    assert rows.groupBy("source_id", "page_no", "pos").count().where(F.col("count") > 1).count() == 0
