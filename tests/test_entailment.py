"""The entailment scorer's Spark plumbing, with a made-up model function."""

import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from quayside.operators import classify as K
from quayside.operators.entailment import EntailmentScorer

# Python workers cannot import this test module; send its classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAX = K.Taxonomy((0, 1), ("Harbour", "Fishing"), (("harbour",), ("fish",)))


class WordOverlapModel:
    """Made up for the test: logit = 1 if the hypothesis' last word, lowercased
    and without the full stop, occurs in the premise, else 0."""

    def __init__(self, max_pairs=64):
        self.max_pairs = max_pairs

    def __call__(self):
        max_pairs = self.max_pairs

        def score(premises, hypotheses):
            assert len(premises) == len(hypotheses) <= max_pairs
            return [1.0 if h.rstrip(".").split()[-1].lower() in p.lower() else 0.0
                    for p, h in zip(premises, hypotheses)]

        return score


def test_scorer_batches_and_skips_gated_rows(spark):
    rows = [("a", "The harbour master"), ("b", None), ("c", "abc"), ("d", "fishing boats and fish")]
    df = spark.createDataFrame(rows, "id string, text string").repartition(2)
    scorer = EntailmentScorer(TAX, WordOverlapModel(max_pairs=3), pairs_per_call=3)
    out = {r["id"]: r for r in K.classify(df, "text", TAX, scorer=scorer).collect()}
    assert out["a"]["label"] == "Harbour" and out["d"]["label"] == "Fishing"
    assert out["b"]["review_flag"] == "REVIEW_EMPTY" and out["c"]["review_flag"] == "REVIEW_EMPTY"
    assert abs(out["a"]["score"] - 1 / (1 + 2.718281828459045 ** -1)) < 1e-6


def test_hypotheses_follow_the_template():
    scorer = EntailmentScorer(TAX, WordOverlapModel())
    assert scorer.hypotheses == ("This GOV.UK document relates to Harbour.",
                                 "This GOV.UK document relates to Fishing.")


def test_logits_in_label_order(spark):
    df = spark.createDataFrame([("x", "fishing only")], "id string, text string")
    scorer = EntailmentScorer(TAX, WordOverlapModel())
    got = K.with_logits(df, F.col("text"), scorer).first()["_logits"]
    assert got == [0.0, 1.0]


def test_zero_shot_jobs_run_with_a_supplied_model(spark, sf001):
    from quayside.plans import classification, zero_shot

    texts = zero_shot.classify_texts_zero_shot(spark, sf001, WordOverlapModel())
    assert texts.count() == classification.classify_texts(spark, sf001).count()
    logits = zero_shot.zero_shot_label_logits(spark, sf001, WordOverlapModel())
    assert logits.count() == classification.keyword_label_logits(spark, sf001).count()
    catalogue = zero_shot.classify_catalogue_reduced_zero_shot(spark, sf001, WordOverlapModel())
    assert catalogue.columns == classification.CLASSIFIED_COLUMNS


class CountedModel:
    """Made up for the test: notes every load in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        import os
        import uuid
        open(f"{self.folder}/{os.getpid()}-{uuid.uuid4().hex}", "w").close()
        return lambda premises, hypotheses: [0.0] * len(premises)


def test_a_worker_loads_the_model_once(spark, tmp_path):
    rows = [(f"text number {i}",) for i in range(40)]
    scorer = EntailmentScorer(TAX, CountedModel(str(tmp_path)))
    for _ in range(3):
        K.with_logits(spark.createDataFrame(rows, "text string").repartition(10), F.col("text"), scorer).collect()
    workers = [path.name.split("-")[0] for path in tmp_path.iterdir()]
    assert workers and len(workers) == len(set(workers))


def test_stored_model_scores_the_label_that_a_text_names(spark, sf001):
    from quayside.plans import zero_shot
    from quayside.plans.common import taxonomy

    tax = taxonomy(spark, sf001)
    texts = spark.createDataFrame([(label, f"{label} " * 700 + " ".join(tax.keywords[i])) for i, label in enumerate(tax.labels)],
                                  "expected string, text string")
    found = K.classify(texts, "text", tax, scorer=EntailmentScorer(tax, zero_shot.stored_model(spark, sf001))).collect()
    assert len(found) == len(tax) and all(0 < r["score"] <= 1 for r in found)
    assert sum(r["label"] == r["expected"] for r in found) > len(tax) // 2
