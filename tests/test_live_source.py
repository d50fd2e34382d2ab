"""Live fetching and live listing walks with a made-up in-memory transport."""

import sys
import time

from pyspark import cloudpickle
from quayside.sources.live import FetchPolicy, fetch_live

# Python workers cannot import this test module; send its classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DictTransport:
    """Made up for the test: serves stored pages; anything else is a 404, and
    one URL raises as a broken connection would."""

    def __init__(self, pages):
        self.pages = pages

    def __call__(self):
        pages = self.pages

        def get(url, timeout):
            if url.endswith("/broken"):
                raise ConnectionError("reset by peer")
            if url in pages:
                status, body = pages[url]
                return status, body, None if status == 200 else f"HTTP {status}"
            return 404, None, "HTTP 404"

        return get


class ClockTransport:
    """Made up for the test: answers every URL and records when it was asked."""

    def __call__(self):
        def get(url, timeout):
            return 200, f"<p>{time.monotonic()}</p>", None

        return get


def test_requests_to_one_host_are_paced(spark):
    urls = spark.createDataFrame([(f"https://one.example/p{i}",) for i in range(12)], "url string")
    policy = FetchPolicy(min_interval=0.05, lanes_per_host=3)
    rows = fetch_live(urls, ClockTransport(), policy, partitions=4).collect()
    stamps = sorted(float(r["html"][3:-4]) for r in rows)
    # Three lanes each wait 3 x 0.05 s, so 12 requests take at least 3 waits per lane.
    assert stamps[-1] - stamps[0] >= 0.05 * 3 * 3 * 0.9


def test_live_cache_fill_equals_snapshot_fill(spark, sf001, tmp_path):
    from quayside.plans import cache as jobs
    from quayside.plans.common import RUN_TS, load, working_copy
    from quayside.sources.snapshots import latest_fetches
    from quayside.sources.tables import table_path

    pp = load(spark, sf001, "publication_pages")
    pages = {r["url"]: (r["status"], r["html"]) for r in latest_fetches(pp).collect()}
    catalogue = table_path(sf001, "catalogue")
    live_cache = working_copy(spark, sf001, "summary_cache", "test-live")
    snap_cache = working_copy(spark, sf001, "summary_cache", "test-snap")
    live = jobs.fill_summary_cache_live(spark, catalogue, live_cache, DictTransport(pages),
                                        str(tmp_path / "run"), RUN_TS, FetchPolicy(min_interval=0))
    snap = jobs.fill_summary_cache_at(spark, catalogue, snap_cache, pp, RUN_TS)
    assert sorted(tuple(r) for r in live.collect()) == sorted(tuple(r) for r in snap.collect())
