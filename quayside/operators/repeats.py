"""Main text of pages without knowing their layout: what repeats across a site's pages is not part of it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.html import PageTextRules
from quayside.functions.text import url_host
from quayside.operators.extract import with_page_blocks
from quayside.session import materialize

#: All blocks of the body.
WHOLE_BODY = PageTextRules(noise_selectors=(), cookie_phrases=(), main_classes=(), skip_phrases=())


@dataclass(frozen=True)
class RepeatRules:
    """A block is repeated if at least ``pages`` pages and ``percent`` of its site's pages have it."""

    pages: int = 3
    percent: int = 5
    min_chars: int = 6
    max_chars: int = 2000


def site_blocks(pages: DataFrame) -> DataFrame:
    """``url, host, blocks``: the different blocks of each page in order, from ``url`` and ``html``; parsed once."""
    found = with_page_blocks(pages.select("url", "html"), rules=WHOLE_BODY)
    blocks = F.coalesce(F.array_distinct("blocks"), F.array().cast("array<string>"))
    return materialize(found.select("url", F.coalesce(url_host("url"), F.lit("")).alias("host"), blocks.alias("blocks")))


def repeated_blocks(sites: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """``host, block, pages`` of the blocks that repeat across a site."""
    totals = sites.groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    counts = sites.select("host", F.explode("blocks").alias("block")).groupBy("host", "block").agg(F.count(F.lit(1)).alias("pages"))
    return (counts.where(F.col("pages") >= rules.pages).join(totals, "host")
            .where(100 * F.col("pages") >= rules.percent * F.col("total")).select("host", "block", "pages"))


def summaries_without_repeats(sites: DataFrame, repeated: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """``url, summary, repeated_blocks`` of every page: its other blocks joined by spaces and cut."""
    on_page = (sites.select("url", "host", F.explode("blocks").alias("block")).join(repeated.select("host", "block"), ["host", "block"])
               .groupBy("url").agg(F.collect_set("block").alias("known")))
    joined = sites.join(on_page, "url", "left")
    known = F.coalesce("known", F.array().cast("array<string>"))
    own = F.filter(F.array_except("blocks", known), lambda b: F.length(b) >= rules.min_chars)
    return joined.select("url", F.substring(F.array_join(own, " "), 1, rules.max_chars).alias("summary"),
                         F.size(known).cast("long").alias("repeated_blocks"))
