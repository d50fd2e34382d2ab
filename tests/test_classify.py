"""Decision rules of the classifier and the keyword stand-in scorer."""

import pytest
from pyspark.sql import functions as F

from quayside.operators import classify as K

TAX = K.Taxonomy((0, 1, 2), ("Harbour", "Fishing", "Planning"),
                 (("harbour", "port"), ("fish", "catch"), ("plan", "zone")))


@pytest.mark.parametrize("score,margin,final,flag", [
    (0.30, 0.05, "L", "OK"),
    (0.30, 0.02, "Unclassified", "OK"),
    (0.30, 0.0199, "Unclassified", "REVIEW_LOW_MARGIN"),
    (0.35, 0.35 - 0.30, "L", "OK"),
    (0.2999, 0.5, "Unclassified", "REVIEW_SCORE_BELOW_THRESHOLD"),
    (0.20, 0.5, "Unclassified", "REVIEW_SCORE_BELOW_THRESHOLD"),
    (0.1999, 0.5, "Unclassified", "REVIEW_LOW_SCORE"),
])
def test_threshold_grid(spark, score, margin, final, flag):
    df = spark.createDataFrame([("L", score, margin)], "label string, score double, margin double")
    row = df.select(K.accepted_label(F.col("label"), F.col("score"), F.col("margin")).alias("f"),
                    K.review_flag(F.col("score"), F.col("margin")).alias("r")).first()
    assert (row["f"], row["r"]) == (final, flag)


def test_classify_keeps_rows_and_gates(spark):
    texts = [("a", "The harbour port and the catch"), ("b", "abcd   "), ("c", None),
             ("d", "nothing relevant here"), ("e", "abcde")]
    df = spark.createDataFrame(texts, "id string, text string")
    out = {r["id"]: r for r in K.classify(df, "text", TAX).collect()}
    assert set(out) == {"a", "b", "c", "d", "e"}
    for gated in ("b", "c"):
        r = out[gated]
        assert (r["label"], r["score"], r["margin"], r["final_label"], r["review_flag"]) == \
            ("Unclassified", 0.0, 0.0, "Unclassified", "REVIEW_EMPTY")
    d = out["d"]
    # Three equal scores of 1/3 pass the score threshold but have no margin.
    assert d["label"] == "Harbour" and d["margin"] == 0.0 and d["review_flag"] == "REVIEW_LOW_MARGIN"
    assert abs(d["score"] - 1 / 3) < 1e-6
    assert out["a"]["label"] == "Harbour" and out["e"]["review_flag"] != "REVIEW_EMPTY"


def test_scores_sum_to_one(spark):
    df = spark.createDataFrame([("x", "fish fish plan harbour zone catch")], "id string, text string")
    scores = [r["score"] for r in K.label_scores(df, "id", "text", TAX).collect()]
    assert len(scores) == 3 and abs(sum(scores) - 1) < 1e-12


def test_hypotheses_use_label_names_only(spark):
    df = spark.createDataFrame([("x", "some text here")], "id string, text string")
    rows = K.label_hypotheses(df, "id", "text", TAX).orderBy("label_idx").collect()
    assert [r["hypothesis"] for r in rows] == [
        "This GOV.UK document relates to Harbour.", "This GOV.UK document relates to Fishing.",
        "This GOV.UK document relates to Planning."]


def test_single_label_margin_is_score(spark):
    one = K.Taxonomy((0,), ("Only",), (("word",),))
    df = spark.createDataFrame([("x", "word word")], "id string, text string")
    r = K.top_labels(df, "id", "text", one).first()
    assert r["score"] == 1.0 and r["margin"] == 1.0
