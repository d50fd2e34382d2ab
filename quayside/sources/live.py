"""The live source: fetch URLs over HTTP from the executors, politely.

URLs are spread by host: each host's URLs are hashed into ``lanes_per_host``
lanes, all URLs of one lane land in one task, and each lane waits
``min_interval * lanes_per_host`` seconds between its requests, so a host
is never asked faster than once per ``min_interval`` however many tasks
serve it, and a host holding most of the URLs is still spread over tasks.
A failed request never fails the task: it gives status 0 and the error.

The transport is injected (``factory()`` returns ``fn(url, timeout) ->
(status, body, error)``), which keeps the operator testable without a
network. Fetching has side effects, so callers persist the result (write a
table) before using it twice; task retries may repeat requests.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import url_host

LIVE_FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])


@dataclass(frozen=True)
class FetchPolicy:
    timeout: float = 12.0
    min_interval: float = 0.125
    lanes_per_host: int = 1


class UrllibTransport:
    """Standard-library HTTP GET with certificate verification."""

    def __init__(self, user_agent: str = "quayside/0.1"):
        self.user_agent = user_agent

    def __call__(self):
        import urllib.error
        import urllib.request

        agent = self.user_agent

        def get(url, timeout):
            request = urllib.request.Request(url, headers={"User-Agent": agent})
            try:
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    charset = response.headers.get_content_charset() or "utf-8"
                    return int(response.status), response.read().decode(charset, errors="replace"), None
            except urllib.error.HTTPError as exc:
                return int(exc.code), None, f"HTTP {exc.code}"
            except Exception as exc:
                return 0, None, f"{type(exc).__name__}: {exc}"

        return get


def _fetch_lanes(factory, policy: FetchPolicy):
    wait = policy.min_interval * max(1, policy.lanes_per_host)

    def run(batches):
        get = factory()
        last = {}
        for pdf in batches:
            rows = []
            for url, host, lane in zip(pdf["url"], pdf["_host"], pdf["_lane"]):
                key = (host, lane)
                if key in last:
                    delay = last[key] + wait - time.monotonic()
                    if delay > 0:
                        time.sleep(delay)
                last[key] = time.monotonic()
                stamp = datetime.now(timezone.utc).replace(tzinfo=None)
                try:
                    status, body, error = get(url, policy.timeout)
                except Exception as exc:
                    status, body, error = 0, None, f"{type(exc).__name__}: {exc}"
                rows.append((url, int(status), body, error, stamp))
            yield pd.DataFrame(rows, columns=LIVE_FETCH_SCHEMA.fieldNames())

    return run


def fetch_live(urls: DataFrame, factory, policy: FetchPolicy = FetchPolicy(),
               partitions: int | None = None) -> DataFrame:
    """``url, status, html, error, fetched_at`` for each distinct URL of ``urls``."""
    spark = urls.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lanes = max(1, policy.lanes_per_host)
    spread = (urls.select("url").where(F.col("url").isNotNull()).distinct()
              .withColumn("_host", url_host("url"))
              .withColumn("_lane", F.pmod(F.xxhash64("url"), F.lit(lanes)).cast("int"))
              .repartition(n, "_host", "_lane")
              .sortWithinPartitions("_host", "_lane", "url"))
    return spread.mapInPandas(_fetch_lanes(factory, policy), LIVE_FETCH_SCHEMA)
