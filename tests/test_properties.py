"""Property tests: clipping, sentence splitting against a plain-Python
statement of the rule, and independence from the number of partitions."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.functions.text import clip_text
from quayside.operators.sentences import split_sentences

WORDS = st.sampled_from(["alpha", "Beta", "gamma.", "Delta!", "é", "x", "  ", " ", "Zed?", "\n", "ok", ""])
TEXTS = st.lists(WORDS, max_size=40).map(" ".join)
SETTINGS = settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_split(text, min_chars=25):
    collapsed = re.sub(r"\s+", " ", text).strip()
    out = []
    for piece in re.split(r"[.!?] (?=[A-Z])", collapsed):
        piece = piece.strip()
        if len(piece) >= min_chars and piece not in out:
            out.append(piece)
    return out


@SETTINGS
@given(texts=st.lists(TEXTS, min_size=1, max_size=8), limit=st.integers(1, 60))
def test_clip_is_a_bounded_prefix(spark, texts, limit):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, clipped in df.select("t", clip_text("t", limit).alias("c")).collect():
        assert len(clipped) <= limit and text.startswith(clipped)
        if len(text) <= limit:
            assert clipped == text


@SETTINGS
@given(texts=st.lists(TEXTS, min_size=1, max_size=8), min_chars=st.integers(1, 30))
def test_split_matches_plain_rule(spark, texts, min_chars):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, got in df.select("t", split_sentences("t", min_chars).alias("s")).collect():
        assert got == py_split(text, min_chars)


def test_display_dates(spark):
    from quayside.functions.text import parse_display_date

    values = ["3 March 2024", "03 march 2024", " 3 MARCH 2024\t", "31 February 2024", "N/A", "", "3 Sept 2024",
              "2024-03-03", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_display_date("s").cast("string")).collect()]
    assert got == ["2024-03-03", "2024-03-03", "2024-03-03", None, None, None, None, None, None]
    custom = [r[0] for r in df.select(parse_display_date("s", ("yyyy-MM-dd", "d MMMM yyyy")).cast("string")).collect()]
    assert custom[0] == "2024-03-03" and custom[7] == "2024-03-03" and custom[4] is None


URLS = st.sampled_from(["https://s.example/a", "https://s.example/a#top", "https://s.example/A", "https://s.example/a/",
                        "https://s.example/b", "https://s.example/b ", "https://s.example/c?x=1"])
ITEMS = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(0, 5), URLS,
                           st.sampled_from([" Title ", "Other", "", "Tïtle\n"]),
                           st.sampled_from(["3 March 2024", "N/A", " 4 May 2024 "])), max_size=25)
