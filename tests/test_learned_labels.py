"""Labels learned from seeds, against a plain calculation. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from quayside.operators.classify import Taxonomy
from quayside.operators.learn import learn_labels

TAX = Taxonomy((0, 1, 2), ("Harbour", "Fishing", "Grants"), (("harbour",), ("fish",), ("grant",)))
STOP = ("the", "of")


def plain_labels(rows, rounds):
    texts = {i: Counter(w for w in re.findall(r"\w{2,}", (text or "").lower()) if w not in STOP) for i, text, _ in rows}
    vocabulary = len({w for words in texts.values() for w in words})
    weights = {i: [float(label == name) for name in TAX.labels] for i, _, label in rows if label in TAX.labels}
    others = [i for i, _, label in rows if label not in TAX.labels and texts[i]]

    def probabilities():
        total = [sum(w[k] for w in weights.values()) for k in range(3)]
        words = [Counter() for _ in range(3)]
        for i, weight in weights.items():
            for k in range(3):
                for word, n in texts[i].items():
                    words[k][word] += n * weight[k]
        sizes = [sum(c.values()) for c in words]
        found = {}
        for i in others:
            logs = [math.log((1 + total[k]) / (3 + sum(total))) + sum(
                n * math.log((1 + words[k][w]) / (vocabulary + sizes[k])) for w, n in texts[i].items()) for k in range(3)]
            parts = [math.exp(x - max(logs)) for x in logs]
            found[i] = [x / sum(parts) for x in parts]
        return found

    for _ in range(rounds):
        weights |= probabilities()
    result = dict.fromkeys((i for i, _, label in rows if label not in TAX.labels), (None, None))
    for i, scores in probabilities().items():
        best = min(range(3), key=lambda k: (-round(scores[k], 9), k))
        result[i] = TAX.labels[best], scores[best]
    return result


@pytest.mark.parametrize("rounds", [0, 3])
def test_equals_a_plain_calculation(spark, rounds):
    rng = random.Random(4)
    topics = {"Harbour": ["quay", "berth", "crane", "mooring"], "Fishing": ["net", "trawler", "cod", "quota"], "Grants": ["fund", "apply", "award", "quota"]}
    rows = []
    for i in range(90):
        topic = rng.choice(list(topics))
        text = " ".join(rng.choices([*topics[topic], "the", "of", "notice", "Été"], k=rng.randrange(1, 9)))
        rows.append((f"u{i}", text, topic if i % 3 == 0 else rng.choice(["Unclassified", None])))
    rows += [("none", None, None), ("stop", "the of a", "Unclassified"), ("new", "unseen words", None)]
    found = learn_labels(spark.createDataFrame(rows, "url string, word string, n string"), "url", "word", "n", TAX, STOP, rounds)
    expected = plain_labels(rows, rounds)
    got = {r["url"]: r for r in found.collect()}
    assert got.keys() == expected.keys()
    for url, (label, probability) in expected.items():
        assert got[url]["learned_label"] == label and got[url]["probability"] == (probability and pytest.approx(probability, abs=1e-9))


def test_texts_without_any_keyword_find_their_label(spark):
    rows = [("a", "harbour quay crane", "Harbour"), ("b", "fish trawler cod", "Fishing"), ("c", "quay crane berth", None), ("d", "berth mooring", None)]
    found = learn_labels(spark.createDataFrame(rows, "url string, text string, label string"), "url", "text", "label", TAX)
    # The last text shares words only with one that has no keyword itself.
    assert {r["url"]: r["learned_label"] for r in found.collect()} == {"c": "Harbour", "d": "Harbour"}


def test_tables_without_seeds_or_rows(spark):
    schema = "url string, text string, label string"
    assert learn_labels(spark.createDataFrame([], schema), "url", "text", "label", TAX, rounds=1).count() == 0
    row = learn_labels(spark.createDataFrame([("a", "made up", None)], schema), "url", "text", "label", TAX, rounds=1).first()
    assert row["learned_label"] == "Harbour" and row["probability"] == pytest.approx(1 / 3)
