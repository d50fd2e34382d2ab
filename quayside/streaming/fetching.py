"""Fetch a stream of URLs at a bounded rate per host, with growing pauses after failures.

Every host has a queue in Spark's state store. The clock is the stream's watermark: a request
is made once the watermark has passed its time, so all requests due by then are known and the
order does not depend on how they arrived in batches. Waiting requests set a timer. They
and their times are part of the checkpoint, so a restart goes on where the last run stopped.

A row of the stream is either a request or moves the clock. Requests have no time of their own
in the watermark's column, since Spark drops rows that are late by it. A live stream
unions its requests with ticks of a rate source.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quayside.functions.text import url_host

REQUESTS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("due_ms", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("clock", T.TimestampType()),
])

REPLIES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("asked_ms", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("page", T.StringType()),
])


@dataclass(frozen=True)
class RetryPolicy:
    """A host gets at most one request every ``interval_ms``. After failure number k, a URL rests for
    ``pause_ms`` * 2 ** (k - 1); ``final`` statuses and the last of ``attempts`` end it."""

    interval_ms: int = 125
    pause_ms: int = 60_000
    attempts: int = 4
    final: tuple = (404, 410)


def serve_host(waiting: list, free_ms: int, until_ms: int, ask: Callable, policy: RetryPolicy) -> tuple[list[tuple], int]:
    """Make one host's requests before ``until_ms``: their rows, and when the host is free again.

    ``waiting`` is a heap of (due, url, attempt, site), which this changes. Of the requests due at
    a host's turn the one due earliest is made, then the smallest URL.
    """
    rows = []
    while waiting:
        turn = max(free_ms, -(-waiting[0][0] // policy.interval_ms) * policy.interval_ms)
        if turn >= until_ms:
            break
        _, url, attempt, site = heapq.heappop(waiting)
        status, page = ask(url, attempt, site)
        ok = status == 200 and page is not None
        rows.append((url, attempt, turn, status, ok, page))
        free_ms = turn + policy.interval_ms
        if not ok and status not in policy.final and attempt < policy.attempts:
            heapq.heappush(waiting, [turn + policy.pause_ms * 2 ** (attempt - 1), url, attempt + 1, site])
    return rows, free_ms


def fetch_with_retries(requests: DataFrame, factory: Callable, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """A stream of replies (``REPLIES_SCHEMA``) to a stream of requests (``REQUESTS_SCHEMA``).

    ``factory()`` returns ``ask(url, attempt, site) -> (status, page)`` in each task; ``site`` is passed
    on from the request. Requests of one host are made one after another, in one task.
    """
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        free_ms, stored = state.get if state.exists else (0, "[]")
        waiting = json.loads(stored)
        if not state.hasTimedOut:
            for batch in batches:
                known = batch[batch["url"].notna()]
                sites = known["site"].where(known["site"].notna(), None)
                waiting += [[int(due), url, 1, site] for due, url, site in zip(known["due_ms"], known["url"], sites)]
            heapq.heapify(waiting)
        now = state.getCurrentWatermarkMs()
        rows, free_ms = serve_host(waiting, free_ms, now, factory(), policy)
        if waiting:
            state.update((free_ms, json.dumps(waiting)))
            state.setTimeoutTimestamp(max(now, waiting[0][0], free_ms) + 1)
        elif free_ms > now:
            # Nothing waits, but a new request must not come too early.
            state.update((free_ms, "[]"))
            state.setTimeoutTimestamp(free_ms + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(rows, columns=REPLIES_SCHEMA.fieldNames())

    return (requests.withWatermark("clock", "0 seconds").select("url", "due_ms", "site", "clock", url_host("url").alias("host"))
            .groupBy("host").applyInPandasWithState(
                run, REPLIES_SCHEMA, "free_ms long, waiting string", "append", GroupStateTimeout.EventTimeTimeout))


def run_fetches(requests: DataFrame, factory: Callable, path: str, checkpoint: str,
                policy: RetryPolicy = RetryPolicy()) -> None:
    """Take in all requests that have arrived and add the replies due by now to the table at ``path``, each once."""
    (fetch_with_retries(requests, factory, policy).writeStream.format("parquet").outputMode("append")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path).awaitTermination())
