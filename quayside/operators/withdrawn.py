"""Find pages that their site has withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: HTTP statuses of a page that no longer exists.
GONE = (404, 410)


def gone_since(fetches: DataFrame) -> DataFrame:
    """``url, gone_since`` of the URLs whose last fetch found no page any more.

    ``gone_since`` is the time of the first fetch in the unbroken run of such fetches that ends
    with the last one; every other outcome, failures included, breaks it. Fetches are
    ordered by time, then id. The breaks are found by a ``max`` that each task computes for its
    own rows first, and only fetches of missing pages are joined with them.
    """
    rows = fetches.select("url", F.struct("fetched_at", "snap_id").alias("at"),
                          F.coalesce(F.col("status").isin(*GONE), F.lit(False)).alias("gone"))
    ends = rows.groupBy("url").agg(F.max("at").alias("last"), F.max(F.when(~F.col("gone"), F.col("at"))).alias("broken"))
    ends = ends.where("broken is null or last > broken").select("url", "broken")
    run = rows.where("gone").join(ends, "url").where("broken is null or at > broken")
    return run.groupBy("url").agg(F.min("at.fetched_at").alias("gone_since"))
