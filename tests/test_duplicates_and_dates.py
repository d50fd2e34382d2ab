"""Duplicate publications against union-find, and date formats, on rows that the test makes up."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.operators.dates import inferred_date_formats
from quayside.operators.duplicates import publication_groups


def plain_groups(rows):
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    seen = {}
    for i, (url, title, text) in enumerate(rows):
        for key in ((0, re.split("[#?]", url)[0].rstrip("/").lower()), (1, (title or "").strip().lower()), (2, text)):
            if key[1]:
                parent[root(i)] = root(seen.setdefault(key, i))
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(root(i), []).append(row[0])
    return sorted((url, min(urls, key=lambda u: (len(u), u)), len(urls)) for urls in groups.values() for url in urls)


def test_groups_equal_union_find(spark):
    rng = random.Random(2)
    rows = [(f"https://a.example/{i}", f"title {rng.randrange(150)}", f"text {rng.randrange(150)}" if i % 3 else "") for i in range(160)]
    # A long chain whose links alternate between titles and texts.
    rows += [(f"https://b.example/{i}", f"chain {i // 2}", f"link {(i + 1) // 2}") for i in range(60)]
    rows += [("https://c.example/A/#top", "", None), ("https://c.example/a?x=1", "  ", ""), ("https://c.example/a//", None, None),
             ("https://d.example/ß", "Same ", "é"), ("https://d.example/z", "\tSAME", ""), ("#", "", ""), ("?", "", "")]
    rng.shuffle(rows)
    found = publication_groups(spark.createDataFrame(rows, "url string, title string, summary string").repartition(5))
    assert sorted(tuple(r) for r in found.collect()) == plain_groups(rows)


def test_nothing_to_link(spark):
    schema = "url string, title string, summary string"
    assert publication_groups(spark.createDataFrame([], schema)).count() == 0
    assert publication_groups(spark.createDataFrame([("a", None, None)], schema).limit(1)).collect() == [("a", "a", 1)]


def formats(spark, **columns):
    size = max(map(len, columns.values()))
    rows = list(zip(*[[*values, *[None] * (size - len(values))] for values in columns.values()], strict=True))
    df = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in columns))
    return {r["column_name"]: tuple(r)[1:] for r in inferred_date_formats(df).collect()}


def test_formats_win_by_votes(spark):
    found = formats(
        spark, **{"the day": ["13/01/2024", "1/2/2024", " 3/4/2024 ", "x"], "month": ["01/13/2024", "1/2/2024"], "unclear": ["01/02/2024", "3/3/2024"],
                  "iso": ["2024-02-29", "2023-02-29", "2024-2-9", "20240209"], "words": ["1 mAy 2024", "01 June 2024", "31 June 2024"],
                  "none": ["", "soon"], "nulls": []})
    assert found == {
        "the day": ("d/M/yyyy", 3, 1, False), "month": ("M/d/yyyy", 2, 0, False), "unclear": ("d/M/yyyy", 2, 0, True),
        "iso": ("yyyy-M-d", 2, 2, False), "words": ("d MMMM yyyy", 2, 1, False), "none": (None, 0, 2, False), "nulls": (None, 0, 0, False)}


@settings(max_examples=8, deadline=None)
@given(days=st.lists(st.dates(), min_size=1, max_size=20))
def test_real_dates_always_fit(spark, days):
    for pattern, text in (("d/M/yyyy", "{0.day}/{0.month:02}/{0.year:04}"), ("yyyy-M-d", "{0.year:04}-{0.month}-{0.day:02}")):
        _, parsed, unparsed, _ = formats(spark, a=[text.format(d) for d in days])["a"]
        assert (parsed, unparsed) == (len(days), 0), pattern
