"""Find rows of one publication that were catalogued under several URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import ustrip
from quayside.operators.components import components
from quayside.session import materialize


def url_variant_key(url: Column | str) -> Column:
    """The URL up to its first '#' or '?', without trailing slashes, in lowercase."""
    return F.lower(F.regexp_replace(F.regexp_extract(url, r"^([^#?]*)", 1), r"/+\z", ""))


def publication_groups(rows: DataFrame, url_col: str = "url", title_col: str = "title", text_col: str = "summary") -> DataFrame:
    """``url, main_url, urls``: the publication that each row belongs to.

    Rows are linked by equal URL variants, titles (apart from case and outer white space) or
    texts; empty and null ones link nothing. Links carry over, however long the chain. The
    shortest URL of a publication is its main one, the first in code-point order among
    equally short ones. ``urls`` counts its rows.
    """
    nodes = materialize(rows.select(
        F.monotonically_increasing_id().alias("node"), F.col(url_col).alias("url"), url_variant_key(url_col).alias("variant"),
        F.lower(ustrip(title_col)).alias("name"), F.col(text_col).alias("text")))
    edges = None
    for name in ("variant", "name", "text"):
        known = nodes.where(F.length(name) > 0)
        # Every row is tied to the first one with its key, so a common key needs one edge per row.
        first = known.groupBy(name).agg(F.min("node").alias("b"))
        part = known.join(first, name).select(F.col("node").alias("a"), "b")
        edges = part if edges is None else edges.union(part)
    roots = components(edges)
    members = nodes.select("node", "url").join(roots, "node", "left").select("url", F.coalesce("root", "node").alias("root"))
    members = materialize(members)
    main = members.groupBy("root").agg(F.min(F.struct(F.length("url"), "url")).alias("main"), F.count(F.lit(1)).alias("urls"))
    return members.join(main, "root").select("url", F.col("main.url").alias("main_url"), "urls")
