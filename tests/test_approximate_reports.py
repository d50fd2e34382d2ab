"""Approximate reports stay within their stated error of the exact values."""

import os

import pytest
from compare import duckdb_views

from quayside.functions.text import SQL_HOST
from quayside.plans import catalogue


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_urls_per_host(spark, folder):
    exact = dict(duckdb_views(folder).sql(
        f"SELECT {SQL_HOST} AS host, count(DISTINCT url) FROM publication_pages GROUP BY 1").fetchall())
    got = {r["host"]: r["approx_urls"] for r in catalogue.approx_distinct_urls_per_host(spark, folder).collect()}
    assert set(got) == set(exact)
    for host, n in exact.items():
        assert got[host] == n if n < 100 else abs(got[host] - n) <= 0.05 * n


def test_page_length_quantiles(spark, folder):
    sizes = sorted(r[0] for r in duckdb_views(folder).sql(
        "SELECT length(html) FROM (SELECT DISTINCT ON (snap_id) * FROM publication_pages) WHERE html IS NOT NULL"
    ).fetchall())
    rows = sorted((r["q"], r["chars"]) for r in catalogue.approx_page_length_quantiles(spark, folder).collect())
    assert [q for q, _ in rows] == [0.5, 0.9, 0.99]
    n = len(sizes)
    for q, chars in rows:
        assert chars in sizes
        ranks = [i for i, v in enumerate(sizes, 1) if v == chars]
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
    assert rows[0][1] <= rows[1][1] <= rows[2][1]
