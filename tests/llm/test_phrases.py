"""Phrase mining against a plain count on small tables. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm import phrases

SCHEMA = "doc_id long, text string, lang string, name string, group long, n long"


def plain_phrases(rows, least, most, within=80, longest=4):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, known in counts.items():
        often = {p: n for p, n in known.items() if len(p) > 1 and n >= least}
        inside = defaultdict(int)
        for phrase, n in often.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inside[phrase[i:i + size]] = max(inside[phrase[i:i + size]], n)
        scored = []
        for phrase, n in often.items():
            if phrase not in inside or 100 * inside[phrase] < within * n:
                score, cut = min((2_000_000 * n // (known[phrase[:k]] + known[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -n, " ".join(phrase).encode(), known[phrase[:cut]], known[phrase[cut:]]))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.add((lang, rank, phrase.decode(), -n, left, right, total[lang], -score))
    return found


def made_up_rows():
    rng = random.Random(5)
    words = ["New", "york", "CITY", "é", "ça", "a", "b", "c", "d-e", "f"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randrange(60)))
             for _ in range(150)]
    texts += [None, "", " \t ", "new york city hall " * 400, *["seen only together"] * 9]
    return [(i if i % 7 else None, t, (None, "en", "fr")[i % 3], "own", 1, 2) for i, t in enumerate(texts)]


@pytest.mark.parametrize("shards,bits", [(1, 15), (2, 15), (3, 18), (5, 18)])
def test_equals_a_plain_count(spark, shards, bits):
    rows = made_up_rows()
    rules = phrases.PhraseRules(least=6, shards=shards, bitmap_bits=bits)
    found = phrases.top_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), group=F.col("lang"), most=40, rules=rules)
    assert {tuple(r) for r in found.collect()} == plain_phrases([(r[1], r[2]) for r in rows], 6, 40)


def test_full_bitmaps_only_cost_time(spark):
    rows = [(i, f"a b{i} c{i} a b{i}", "en", None, None, None) for i in range(300)] * 2
    rules = phrases.PhraseRules(least=4, bitmap_bits=15)
    rules_of_one = phrases.Bitmaps(rules)
    rules_of_one.rows[:] = 255
    texts = phrases.grouped_texts(spark.createDataFrame(rows, SCHEMA), F.col("lang"), "text")
    counts = phrases.phrase_counts(texts, rules_of_one, rules).where("length = 2").collect()
    assert {(r["phrase"], r["n"]) for r in counts} == {(f"a b{i}", 4) for i in range(300)}


def test_empty_table(spark):
    assert phrases.top_phrases(spark.createDataFrame([], SCHEMA), group=F.col("lang")).count() == 0


def test_scores_beyond_64_bits(spark):
    huge = 9 * 10 ** 17
    counts = spark.createDataFrame([("x", 0, "", huge), ("x", 1, "a", huge), ("x", 1, "b", huge), ("x", 2, "a b", huge)],
                                   "name string, length int, phrase string, n long")
    assert phrases.score_phrases(counts, phrases.PhraseRules()).first()["score"] == 1_000_000


def test_counts_of_rare_phrases_share_rows(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(100)), "en", None, None, None) for i in range(40)]
    rules, none = phrases.PhraseRules(), phrases.Bitmaps(phrases.PhraseRules())
    texts = phrases.grouped_texts(spark.createDataFrame(rows, SCHEMA).coalesce(1), F.col("lang"), "text")
    found = phrases.coded_texts(texts).mapInArrow(phrases._counted([none] * 3, 0, 5, rules), phrases.COUNTS)
    assert found.agg(F.count("part"), F.sum(F.length("keys"))).first() == (32, 4 * 4000)


def test_tasks_add_up_counts_of_their_slices(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE", 100)
    rows = [(i, "harbour quay pier repair", "en", None, None, None) for i in range(200)]
    rules, none = phrases.PhraseRules(), phrases.Bitmaps(phrases.PhraseRules())
    texts = phrases.grouped_texts(spark.createDataFrame(rows, SCHEMA).coalesce(1), F.col("lang"), "text")
    found = phrases.coded_texts(texts).mapInArrow(phrases._counted([none] * 3, 0, 5, rules), phrases.COUNTS)
    assert found.agg(F.sum(F.length("keys"))).first()[0] == 4 * 4


def test_counts_passed_on_early_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE", 300)
    monkeypatch.setattr(phrases, "HELD", 50)
    rows = made_up_rows()
    rules = phrases.PhraseRules(least=6, bitmap_bits=15)
    found = phrases.top_phrases(spark.createDataFrame(rows, SCHEMA).repartition(2), group=F.col("lang"), most=40, rules=rules)
    assert {tuple(r) for r in found.collect()} == plain_phrases([(r[1], r[2]) for r in rows], 6, 40)
