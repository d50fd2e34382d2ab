"""Extraction jobs over tables of fetched pages.

Parsing is the one step Spark cannot express: each page's HTML goes through
one Arrow-batched pandas UDF that returns plain arrays (text blocks, or the
items and next link of a listing page). Everything after that (filtering,
de-duplication, joining, cutting, link tables) is built-in array and string
expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions import html as H
from quayside.functions.html import ListingRules, PageTextRules

DEFAULT_PAGE_RULES = PageTextRules()
DEFAULT_LISTING_RULES = ListingRules()


def _blocks_udf(rules: PageTextRules, for_summary: bool):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def page_blocks(html: pd.Series) -> pd.Series:
        return pd.Series([H.page_blocks(h, rules, for_summary) if isinstance(h, str) else None for h in html])

    # Otherwise Spark copies the parse into filters on its result and runs it twice.
    return page_blocks.asNondeterministic()


def page_blocks_column(html: Column | str, rules: PageTextRules = DEFAULT_PAGE_RULES,
                       for_summary: bool = False) -> Column:
    """Raw text blocks of each page's main content (null: no body or main, or no html).

    Noise selectors are removed, then parents of cookie-phrase text, then the
    main container is chosen and every block element's text taken in
    document order, nested ones included.
    """
    html = F.col(html) if isinstance(html, str) else html
    return _blocks_udf(rules, for_summary)(html)


def filter_blocks_column(blocks: Column | str, rules: PageTextRules = DEFAULT_PAGE_RULES) -> Column:
    """Keep blocks of at least ``min_block_chars`` characters holding no skip phrase."""
    blocks = F.col(blocks) if isinstance(blocks, str) else blocks

    def keep(b):
        cond = F.length(b) >= rules.min_block_chars
        low = F.lower(b)
        for phrase in rules.skip_phrases:
            cond = cond & ~low.contains(phrase)
        return cond

    return F.filter(blocks, keep)


def summary_column(blocks: Column | str, rules: PageTextRules = DEFAULT_PAGE_RULES) -> Column:
    """Filtered blocks, exact repeats dropped (first kept), joined by spaces and
    cut at ``max_chars`` code points; '' when there is nothing."""
    kept = F.array_distinct(filter_blocks_column(blocks, rules))
    joined = F.coalesce(F.array_join(kept, " "), F.lit(""))
    return F.substring(joined, 1, rules.max_chars)


def with_page_blocks(pages: DataFrame, html_col: str = "html",
                     rules: PageTextRules = DEFAULT_PAGE_RULES, for_summary: bool = False) -> DataFrame:
    """Adds ``blocks`` and drops the HTML column. With ``for_summary`` only
    the blocks that can reach the cut summary are produced."""
    return pages.withColumn("blocks", page_blocks_column(html_col, rules, for_summary)).drop(html_col)


def with_summary(pages: DataFrame, html_col: str = "html",
                 rules: PageTextRules = DEFAULT_PAGE_RULES) -> DataFrame:
    """Adds ``summary`` (the page's main text) and drops the HTML column.

    The Python stage stops reading a page once its summary is determined;
    filtering, de-duplication, joining and the cut run as built-in
    expressions on what it returns.
    """
    return (
        with_page_blocks(pages, html_col, rules, for_summary=True)
        .withColumn("summary", summary_column("blocks", rules))
        .drop("blocks")
    )


# Listing pages -------------------------------------------------------------

LISTING_PARSE_TYPE = T.StructType([
    T.StructField("titles", T.ArrayType(T.StringType())),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("dates", T.ArrayType(T.StringType())),
    T.StructField("next_href", T.StringType()),
])


def _listing_udf(rules: ListingRules):
    @F.pandas_udf(LISTING_PARSE_TYPE)
    def parse_listing(html: pd.Series) -> pd.DataFrame:
        titles, hrefs, dates, nexts = [], [], [], []
        for h in html:
            if not isinstance(h, str):
                titles.append(None), hrefs.append(None), dates.append(None), nexts.append(None)
                continue
            root = H.parse_html(h)
            items = H.listing_items(root, rules)
            titles.append([i[0] for i in items])
            hrefs.append([i[1] for i in items])
            dates.append([i[2] for i in items])
            nexts.append(H.next_link(root, rules))
        return pd.DataFrame({"titles": titles, "hrefs": hrefs, "dates": dates, "next_href": nexts})

    return parse_listing.asNondeterministic()


def absolute_url(href: Column, base: str) -> Column:
    """RFC 3986 resolution of a link against ``base``, a site root without a path.

    ``/a`` and ``../a`` both give ``<base>/a``; ``//host/x`` takes the base's scheme; absolute
    links stay as they are written; a null or empty link gives ``base`` itself.
    """
    path = F.regexp_extract(href, r"^[^?#]*", 0)
    rest = F.substr(href, F.length(path) + 1)

    def climb(kept: Column, part: Column) -> Column:
        return (F.when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0))))
                .when(part == ".", kept).otherwise(F.concat(kept, F.array(part))))

    parts = F.aggregate(F.split(F.regexp_replace(path, "^/", ""), "/"), F.expr("cast(array() as array<string>)"), climb)
    # A path that ends in a dot segment names a folder.
    parts = F.when(path.rlike(r"(^|/)\.\.?$"), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    return (F.when(href.isNull(), F.lit(base))
            .when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(F.lit(base.partition("//")[0]), href))
            .when(path == "", F.concat(F.lit(base), rest))
            .otherwise(F.concat(F.lit(base + "/"), F.array_join(parts, "/"), rest)))


def parse_listing_pages(pages: DataFrame, html_col: str = "html",
                        rules: ListingRules = DEFAULT_LISTING_RULES) -> DataFrame:
    """Parse each listing page once: adds ``items`` (array of structs
    ``title, href, url, last_updated`` in page order) and ``next_url``, and
    drops the HTML."""
    parsed = pages.withColumn("_p", _listing_udf(rules)(F.col(html_col))).drop(html_col)
    found = F.arrays_zip(F.col("_p.titles").alias("title"), F.col("_p.hrefs").alias("href"),
                         F.col("_p.dates").alias("last_updated"))
    items = F.transform(found, lambda i: F.struct(i["title"].alias("title"), i["href"].alias("href"),
                                                  absolute_url(i["href"], rules.site_root).alias("url"),
                                                  i["last_updated"].alias("last_updated")))
    next_url = F.when(F.col("_p.next_href").isNotNull(), absolute_url(F.col("_p.next_href"), rules.site_root))
    return parsed.withColumn("items", items).withColumn("next_url", next_url).drop("_p")


def explode_items(parsed: DataFrame, keys) -> DataFrame:
    """One row per listing item: ``keys..., pos, title, href, url, last_updated``."""
    return parsed.select(*keys, F.posexplode("items").alias("pos", "item")).select(
        *keys, "pos", "item.title", "item.href", "item.url", "item.last_updated"
    )


def resolve_links(df: DataFrame, href_col: str = "href", out_col: str = "url",
                  base: str = DEFAULT_LISTING_RULES.site_root) -> DataFrame:
    """Add ``out_col``, the links of ``href_col`` made absolute by ``absolute_url``."""
    return df.withColumn(out_col, absolute_url(F.col(href_col), base))


# Per-page reports of the individual cleaning steps --------------------------

NOISE_REPORT_TYPE = T.StructType([
    T.StructField("removed_elements", T.IntegerType()),
    T.StructField("text_chars_before", T.IntegerType()),
    T.StructField("text_chars_after", T.IntegerType()),
])

COOKIE_REPORT_TYPE = T.StructType([
    T.StructField("removed_elements", T.IntegerType()),
    T.StructField("text_chars_after", T.IntegerType()),
])

MAIN_REPORT_TYPE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("classes", T.StringType()),
    T.StructField("blocks", T.IntegerType()),
])


def _stats_udf(fn, schema: T.StructType, rules: PageTextRules):
    names = schema.fieldNames()

    @F.pandas_udf(schema)
    def stats(html: pd.Series) -> pd.DataFrame:
        rows = [fn(h, rules) if isinstance(h, str) else (None,) * len(names) for h in html]
        return pd.DataFrame(rows, columns=names)

    return stats


def _report(pages: DataFrame, fn, schema, rules, html_col: str) -> DataFrame:
    udf = _stats_udf(fn, schema, rules)
    return pages.select("url", udf(F.col(html_col)).alias("_s")).select("url", "_s.*")


def noise_report(pages: DataFrame, html_col: str = "html", rules: PageTextRules = DEFAULT_PAGE_RULES) -> DataFrame:
    """``url, removed_elements, text_chars_before, text_chars_after`` of the noise-selector step."""
    return _report(pages, H.noise_stats, NOISE_REPORT_TYPE, rules, html_col)


def cookie_report(pages: DataFrame, html_col: str = "html", rules: PageTextRules = DEFAULT_PAGE_RULES) -> DataFrame:
    """``url, removed_elements, text_chars_after`` of the cookie-phrase step."""
    return _report(pages, H.cookie_stats, COOKIE_REPORT_TYPE, rules, html_col)


def main_report(pages: DataFrame, html_col: str = "html", rules: PageTextRules = DEFAULT_PAGE_RULES) -> DataFrame:
    """``url, source, tag, classes, blocks`` of the main-container choice."""
    return _report(pages, H.main_stats, MAIN_REPORT_TYPE, rules, html_col)
