"""Sentence reduction: worked examples, the in-batch MMR against the relational
weights, and properties of the reduced text."""

import math

import pytest
from pyspark.sql import functions as F

from quayside.functions.text import clip_text
from quayside.operators import sentences as S

STOP = ("the", "a", "of", "and", "to", "for")


@pytest.fixture(scope="module")
def three(spark):
    text = "Vessel licence rules apply. Vessel permit rules apply. Coastal plan for the bay area."
    return spark.createDataFrame([("d", text)], "id string, text string")


def relational(spark, docs):
    sents = S.sentence_rows(docs, "id", "text")
    w = S.sentence_tfidf(S.sentence_terms(sents, "id", STOP), "id")
    return sents, w


def test_split_example(spark):
    df = spark.createDataFrame([("One. Two! three? A. Él va. B.",)], "t string")
    got = df.select(S.split_sentences("t", min_chars=1).alias("s")).first()["s"]
    assert got == ["One", "Two! three", "A. Él va", "B."]


def test_centroid_and_similarity_example(spark):
    docs = spark.createDataFrame([("d", "vessel licence. Vessel permit. Coastal plan.")], "id string, text string")
    sents = docs.select("id", F.array(F.lit("vessel licence"), F.lit("vessel permit"),
                                      F.lit("coastal plan")).alias("s"))
    rows = sents.select("id", F.lit(3).alias("n"), F.posexplode("s").alias("pos", "sentence"))
    rows = rows.select("id", F.col("pos").cast("int").alias("pos"), "sentence", "n")
    w = S.sentence_tfidf(S.sentence_terms(rows, "id", ()), "id")
    rel = {r["pos"]: r["relevance"] for r in S.centroid_relevance(rows, w, "id").collect()}
    assert [round(rel[i], 6) for i in range(3)] == [0.659283, 0.659283, 0.538487]
    sim = {(r["pos_a"], r["pos_b"]): r["similarity"] for r in S.sentence_similarity(w, "id").collect()}
    assert round(sim[(0, 1)], 6) == 0.224325 and (0, 2) not in sim
    picks = S.mmr_picks(["vessel licence", "vessel permit", "coastal plan"], (), k=2, relevance_weight=0.7)
    assert picks == [0, 1]
    assert S.mmr_picks(["vessel licence", "vessel permit", "coastal plan"], (), k=2, relevance_weight=0.5) == [0, 2]


def brute_mmr(rel, sim, k, lam):
    n = len(rel)
    picked = []
    while len(picked) < min(k, n):
        best, best_i = None, None
        for i in range(n):
            if i in picked:
                continue
            red = max((sim.get((min(i, j), max(i, j)), 0.0) for j in picked), default=0.0)
            score = round(rel[i] if not picked else lam * rel[i] - (1 - lam) * red, 9)
            if best is None or score > best:
                best, best_i = score, i
        picked.append(best_i)
    return picked


def test_in_batch_mmr_matches_relational_form(spark, sf001):
    cache = spark.read.parquet(f"{sf001}/summary_cache.parquet").dropDuplicates(["url"]).limit(40)
    docs = cache.select(F.col("url").alias("id"), F.col("summary").alias("text"))
    sents, w = relational(spark, docs)
    rel = {(r["id"], r["pos"]): r["relevance"] for r in S.centroid_relevance(sents, w, "id").collect()}
    sim = {(r["id"], r["pos_a"], r["pos_b"]): r["similarity"] for r in S.sentence_similarity(w, "id").collect()}
    picks = {}
    for r in S.mmr_select(docs, "id", "text", STOP).collect():
        picks.setdefault(r["id"], []).append((r["pick"], r["pos"]))
    by_doc = {}
    for (d, p), v in rel.items():
        by_doc.setdefault(d, {})[p] = v
    checked = 0
    for d, rels in by_doc.items():
        n = len(rels)
        r = [rels[i] for i in range(n)]
        s = {(a, b): v for (dd, a, b), v in sim.items() if dd == d}
        got = [p for _, p in sorted(picks[d])]
        assert len(got) == min(8, n) and len(set(got)) == len(got)
        assert got == brute_mmr(r, s, 8, 0.7)
        checked += 1
    assert checked > 5


def test_reduced_text_properties(spark, sf001):
    cache = spark.read.parquet(f"{sf001}/summary_cache.parquet")
    staged = S.with_reduced_text(cache.withColumn("s", S.split_sentences("summary")), "summary", "r", STOP)
    out = S.with_lead_summary(staged, "summary", "lead").collect()
    for row in out:
        assert len(row["r"]) <= 1500 and len(row["lead"]) <= 1500
        if not row["s"]:
            assert row["r"] == row["lead"]
        elif len(row["s"]) <= 8:
            assert row["r"] == row["lead"]
        else:
            kept = [x for x in row["s"] if x in row["r"]]
            assert row["r"].startswith(kept[0])


def test_clip_rules(spark):
    df = spark.createDataFrame([("alpha beta gamma",), ("abcdefghijklmno",), ("short",), (None,)], "t string")
    got = [r[0] for r in df.select(clip_text("t", 10)).collect()]
    assert got == ["alpha", "abcdefghij", "short", None]


def test_only_stop_words_keeps_first_sentences():
    sents = [f"Sentence number {i} of the set." for i in range(10)]
    stop = ("sentence", "number", "of", "the", "set")
    # Single digits are not tokens, so every sentence has an empty vector.
    assert S.mmr_picks(sents, stop, k=8) == list(range(8))


def test_mmr_ties_go_to_lowest_position():
    # Three sentences without shared terms have equal relevance.
    assert S.mmr_picks(["aa bb", "cc dd", "ee ff"], (), k=2) == [0, 1]


def test_more_text_gets_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(S, "CHARS_A_PART", 100)
    docs = spark.createDataFrame([(i, "Vessel licence rules apply to all. " * 10) for i in range(100)], "id long, text string")
    assert S.sentence_rows(docs, "id", "text").rdd.getNumPartitions() == 350


def test_weights_of_more_text_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(S, "CHARS_A_PART", 100)
    docs = spark.createDataFrame([(i, "Vessel licence rules apply to all. " * 10) for i in range(10)], "id long, text string")
    assert relational(spark, docs)[1].rdd.getNumPartitions() == 35


def test_texts_grouped_by_id_before_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(S, "CHARS_A_PART", 100)
    docs = spark.createDataFrame([(i, "Vessel licence rules apply to all. " * 10) for i in range(10)], "id long, text string")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("35", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            grouped = docs.groupBy("id").agg(F.max("text").alias("text"))
            assert relational(spark, grouped)[1].rdd.getNumPartitions() >= 35
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
