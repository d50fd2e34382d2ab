"""How documents are drawn towards their site, against a plain calculation on made-up odds."""

import math
import random
from collections import defaultdict

import pytest

from quayside.llm import site_quality

SCHEMA = "doc_id long, host string, path string, own double"


def plain_scores(rows):
    def weight(groups):  # (n, good, parent)
        spread = sum(n * (good / n - parent) ** 2 for n, good, parent in groups)
        chance = sum(parent * (1 - parent) for _, _, parent in groups)
        room = sum(n * parent * (1 - parent) for n, _, parent in groups) - chance
        share = min(1, max(1e-4, (spread - chance) / room)) if room > 0 else 1e-4
        return max(1, 1 / share - 1)

    def drawn(good, n, parent, by):
        return (good + by * parent) / (n + by)

    p = {i: 1 / (1 + math.exp(-own)) for i, _, _, own in rows if own is not None}
    hosts, paths = defaultdict(list), defaultdict(list)
    for i, host, path, own in rows:
        if own is not None:
            hosts[host].append(p[i])
            paths[host, path].append(p[i])
    overall = sum(p.values()) / len(p)
    by_host = weight([(len(x), sum(x), overall) for x in hosts.values()])
    by_path = weight([(len(x), sum(x), drawn(sum(hosts[key[0]]), len(hosts[key[0]]), overall, by_host)) for key, x in paths.items()])
    doubt = sum(x * (1 - x) for x in p.values())
    share = doubt / (len(p) * overall * (1 - overall))
    scores = {}
    for i, host, path, own in rows:
        if own is None:
            scores[i] = 0
            continue
        at_host = drawn(sum(hosts[host]) - p[i], len(hosts[host]) - 1, overall, by_host)
        at_path = drawn(sum(paths[host, path]) - p[i], len(paths[host, path]) - 1, at_host, by_path)
        scores[i] = (1 - share) * p[i] + share * at_path
    return scores, overall


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    found = []
    for i in range(400):
        host = rng.choice(["good.example", "bad.example", "mixed.example", None])
        path = rng.choice(["a", "b", None])
        centre = {"good.example": 2, "bad.example": -2}.get(host, 1 if path == "a" else -1)
        found.append((i, host, path, rng.gauss(centre, 1.5) if i % 40 else None))
    return [*found, (900, "alone.example", "a", 0.8), (901, "single.example", "a", -0.8)]


def test_equals_a_plain_calculation(spark, rows):
    scores, _ = plain_scores(rows)
    found = site_quality._decided(spark.createDataFrame(rows, SCHEMA).repartition(3), 0.5).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["score"] == pytest.approx(scores[row["doc_id"]], abs=1e-9) and row["kept"] == (row["score"] >= 0.5)


def test_lone_documents_move_towards_the_corpus(spark, rows):
    found = {r["doc_id"]: r for r in site_quality._decided(spark.createDataFrame(rows, SCHEMA), 0.5).collect()}
    _, overall = plain_scores(rows)
    for i, own in ((900, 0.8), (901, -0.8)):
        alone = 1 / (1 + math.exp(-own))
        assert min(alone, overall) < found[i]["score"] < max(alone, overall)
        assert found[i]["host_share"] == pytest.approx(overall)
