"""The snapshot source: stored fetches stand in for live HTTP requests.

A fetch table holds one row per request (``url``, ``html``, ``status``,
``error``, ``fetched_at`` and an id). The current result for a URL is its row
with the greatest ``fetched_at``, then the greatest id. The winners are found
from the narrow columns with a grouped ``max`` over a struct, which Spark
pre-aggregates on the map side, so a URL that holds a large share of all
fetches never lands whole in one task; the bodies are joined back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fetch_ok(status: Column | str = "status", html: Column | str = "html") -> Column:
    """A fetch succeeded when it has status 200 and a body."""
    status = F.col(status) if isinstance(status, str) else status
    html = F.col(html) if isinstance(html, str) else html
    return (status == 200) & html.isNotNull()


def fetch_error(error: Column, status: Column, present: Column) -> Column:
    """Error text of a failed fetch: the stored error, else 'HTTP <status>',
    or 'not fetched' when there was no request at all."""
    return (
        F.when(~present, F.lit("not fetched"))
        .when(error.isNotNull(), error)
        .otherwise(F.concat(F.lit("HTTP "), status.cast("string")))
    )


def latest_fetch_keys(fetches: DataFrame, id_col: str = "snap_id") -> DataFrame:
    """``url, fetched_at, <id_col>`` of the latest fetch of every URL.

    Only the narrow columns are read; the grouped ``max`` over a struct is
    pre-aggregated in each task, so a URL holding a large share of all
    fetches reaches the shuffle as one row per task.
    """
    best = F.max(F.struct("fetched_at", id_col)).alias("k")
    return (fetches.select("url", "fetched_at", id_col).groupBy("url").agg(best)
            .select("url", F.col("k.fetched_at").alias("fetched_at"), F.col(f"k.{id_col}").alias(id_col)))


def latest_fetches(
    fetches: DataFrame,
    id_col: str = "snap_id",
    extra: tuple = (),
    requested: DataFrame | None = None,
) -> DataFrame:
    """One row per URL: its latest fetch by (fetched_at, id).

    Returns ``url, <id_col>, status, html, error, fetched_at`` plus ``extra``
    columns, and ``ok``. With ``requested`` (a table with a ``url`` column)
    only those URLs are resolved. The winners are found from narrow columns
    and restrict the rows before copies are dropped, so the HTML of superseded
    or unrequested fetches is not shuffled while Spark can broadcast the
    winners; beyond that size the join itself moves the bodies once.
    """
    keys = latest_fetch_keys(fetches, id_col)
    if requested is not None:
        keys = keys.join(requested.select("url").distinct(), "url", "left_semi")
    payload = ["status", "html", "error", *extra]
    # Copies of one fetch share (url, id).
    rows = (fetches.select("url", id_col, *payload).join(keys, ["url", id_col])
            .dropDuplicates(["url", id_col]))
    return rows.select("url", id_col, *payload, "fetched_at").withColumn("ok", fetch_ok())


def fetch_requested(
    requested_urls: DataFrame,
    fetches: DataFrame,
    id_col: str = "snap_id",
) -> DataFrame:
    """Current fetch result for each requested URL (column ``url``).

    Columns: ``url, ok, html, status, error, fetched_at``. A URL without any
    fetch row is not ok, with error 'not fetched' and null status and time.
    The HTML is kept only for successful fetches.
    """
    requested = requested_urls.select("url").distinct()
    latest = latest_fetches(fetches, id_col, requested=requested)
    joined = requested.join(latest, "url", "left")
    present = F.col(id_col).isNotNull()
    ok = present & fetch_ok()
    return joined.select(
        "url",
        ok.alias("ok"),
        F.when(ok, F.col("html")).alias("html"),
        F.col("status"),
        F.when(ok, F.lit(None).cast("string"))
        .otherwise(fetch_error(F.col("error"), F.col("status"), present))
        .alias("error"),
        F.col("fetched_at"),
    )
