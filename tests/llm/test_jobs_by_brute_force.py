"""Whole corpus jobs against plain Python on small tables. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from quayside.llm import queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = ["a@b.c", "@", ".", " ", " ", "-", "7", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 ", "(202)", "555-0143", "10.0.0.1",
             "255", "256", "é", "😀", "\n", "word", "x.y-z@", "example.com"]


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data(spark, tmp_path):
    drawn = random.Random(3)
    texts = [None, "", *("".join(drawn.choices(FRAGMENTS, k=drawn.randint(1, 40))) for _ in range(1500))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        spans = [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
                 for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
        written = [":".join(map(str, span)) for span in spans]
        row = found[i]
        assert row["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest(), text
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(s[0] == kind for s in spans) for kind in PATTERNS]
        assert set(written) <= set(row["spans"].split(","))
        seen |= {s[0] for s in spans}
    assert seen == set(PATTERNS)


def filled(sizes, weights, budget):
    """Deal out the budget by weight; what is above twice a source's size is dealt out again."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_:
        left = budget - sum(target[s] for s in sizes if s not in open_)
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * sizes[s]}
        if not full:
            target |= {s: weights[s] * level for s in open_}
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        open_ -= full
    return target


@pytest.mark.parametrize("counts", [{"b": 900, "a": 40, "é": 300, None: 200}, {"a": 50, "b": 50, "c": 50}, {"only": 30}])
def test_source_mix(spark, tmp_path, counts):
    drawn = random.Random(4)
    rows = [(source, "word\t" * drawn.randint(0, 60)) for source, n in counts.items() for _ in range(n)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    sizes = {s: sum(len(text.split()) for source, text in rows if source == s) for s in counts}
    ranked = sorted(counts, key=lambda s: (s is None, s or ""))
    want = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(ranked)}, 1.5 * sum(sizes.values()))
    taken = dict.fromkeys(sizes, 0)
    found = queries.source_mix(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        source, text = rows[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (len(text.split()), sizes[source])
        assert row["target"] == pytest.approx(want[source])
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
    assert taken == pytest.approx(want, abs=3)
    assert sorted(found) == sorted(queries.source_mix(spark, str(tmp_path)).collect())


def test_archived_pages(spark, tmp_path):
    drawn = random.Random(5)
    bodies = [None, "", "short", "é" * 499, "é" * 500, "x" * 999, "x" * 1000, "\r\n\r\nWARC/1.0\r\n" * 90, "<p>long</p>" * 5000]
    pages = {i * 7 % 401: drawn.choice(bodies) for i in range(120)}
    table = spark.createDataFrame([(i, f"http://site.example/{i}", html) for i, html in pages.items()], "page_id long, url string, html string")
    table.write.parquet(f"{tmp_path}/pages.parquet")
    want = []
    for i, html in sorted(pages.items()):
        payload = (html or "").encode()
        first = max(k for k, other in pages.items() if other == html) if len(payload) >= 1000 else i
        want.append((i, len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if first == i else ("revisit", first))))
    found = queries.archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(tuple(r) for r in found.collect()) == want
