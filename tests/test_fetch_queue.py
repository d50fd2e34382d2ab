"""The fetch queue with back-off, with a transport that the test makes up."""

import datetime as dt
import heapq
import random
import sys

from pyspark import cloudpickle

from quayside.streaming.fetching import REPLIES_SCHEMA, REQUESTS_SCHEMA, RetryPolicy, run_fetches, serve_host

# Workers can't import this test module; send its classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailsTwice:
    """Made up for the test: URLs that end in 'slow' fail twice, those in 'gone' for good."""

    def __call__(self):
        def ask(url, attempt, site):
            return (404, None) if url.endswith("gone") else (503, None) if url.endswith("slow") and attempt < 3 else (200, f"page of {url}")
        return ask


def run(spark, folder, rows):
    spark.createDataFrame(rows, REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    run_fetches(spark.readStream.schema(REQUESTS_SCHEMA).parquet(f"{folder}/in"), FailsTwice(), f"{folder}/out", f"{folder}/checkpoint")
    found = spark.read.schema(REPLIES_SCHEMA).parquet(f"{folder}/out").collect()
    return sorted((r["url"].split("//")[1], r["attempt"], r["asked_ms"], r["status"]) for r in found)


def at(seconds):
    return None, None, None, dt.datetime.fromtimestamp(seconds)


def test_failures_are_asked_again_at_the_right_times_across_restarts(spark, tmp_path):
    urls = ["https://a.example/1slow", "https://A.example/2", "https://b.example/gone"]
    folder = str(tmp_path)
    assert run(spark, folder, [(u, 0, None, None) for u in urls]) == []  # the clock stands at 0
    # One host whatever the case; capitals come first in code-point order.
    first = [("A.example/2", 1, 0, 200), ("a.example/1slow", 1, 125, 503), ("b.example/gone", 1, 0, 404)]
    assert run(spark, folder, [at(60)]) == first
    second = sorted([*first, ("a.example/1slow", 2, 60_125, 503)])
    assert run(spark, folder, [at(100)]) == second
    assert run(spark, folder, [at(180)]) == second
    assert run(spark, folder, [at(181)]) == sorted([*second, ("a.example/1slow", 3, 180_125, 200)])


def test_a_host_is_served_in_the_same_order_however_the_clock_moves():
    rng, policy = random.Random(3), RetryPolicy(pause_ms=700)
    start = [[rng.randrange(0, 3000), f"u{i}", 1, None] for i in range(60)]

    def ask(url, attempt, site):
        return (500, None) if (int(url[1:]) + attempt) % 3 else (200, url)

    results = []
    for step in (100_000, 130, 1):
        waiting, free, rows = [list(x) for x in start], 0, []
        heapq.heapify(waiting)
        for now in range(0, 30_000 + step, step):
            part, free = serve_host(waiting, free, now, ask, policy)
            rows += part
        results.append(rows)
        assert not waiting
    assert results[0] == results[1] == results[2]
    times = [row[2] for row in results[0]]
    assert all(b - a >= 125 and a % 125 == 0 for a, b in zip(times, times[1:]))
    assert max(row[1] for row in results[0]) <= policy.attempts
