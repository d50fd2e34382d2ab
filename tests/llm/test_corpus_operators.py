"""Corpus operators on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from quayside.operators import components
from quayside.llm import (
    decontamination, language, mixing, near_duplicates, page_archive, personal_data, queries, site_quality,
    target_likelihood, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, score double, spans string"
WORDS = [f"word{i}" for i in range(400)]


def docs(spark, *texts):
    """Documents with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", 0.5, "own") for i, t in enumerate(texts)], SCHEMA)


def odd(spark):
    rows = [(None, None, None, None, None, None), (1, "", "en", "a", 1.0, "x"), (2, "plain words here", None, None, 1.0, "x"),
            (2, "plain words here", None, None, 1.0, "x"), (3, " \n\t ", "en", "a", None, None), (4, "é" * 70_000, "fr", "b", 0.0, "y")]
    return spark.createDataFrame(rows, SCHEMA)


def test_personal_data_by_the_base_rules(spark):
    texts = ["mail ab.c@d-e.example.com now", "at 10.0.0.255 and 1.2.3.999 and 1.2.3.4.5.6.7.8", "é card 4111 1111 1111 1111 ok",
             "card 4111111111111112", "call +1 (202) 555-0143.", "v1.2.3", None, "", "a@b a@b.c@d.e", "+1 2", "key password=deadbeef0123456789"]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs(spark, *texts)).collect()}
    base = {i: [(s["kind"], texts[i][s["start"]:s["end"]]) for s in r["base"]] for i, r in found.items() if r["base"]}
    assert base == {
        0: [("email", "ab.c@d-e.example.com")], 1: [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        2: [("card", "4111 1111 1111 1111")], 4: [("phone", "+1 (202) 555-0143")], 8: [("email", "a@b.c")]}
    assert all({(s["start"], s["kind"]) for s in r["base"]} <= {(s["start"], s["kind"]) for s in r["spans"]} for r in found.values())
    masked = personal_data.mask_personal_data(docs(spark, *texts)).orderBy("doc_id").collect()
    assert masked[0]["text"] == "mail [EMAIL] now" and masked[2]["text"] == "é card [CARD] ok" and masked[5]["text"] == "v1.2.3"
    assert masked[6]["text"] is None and masked[0]["spans"] == "own"


def test_json_web_tokens_are_masked_whole(spark):
    # Made up for the test: no key has signed or encrypted these.
    head, part = "eyJhbGciOiJIUzI1NiJ9", "c2FtcGxl-X3RleHQ0Nw"
    signed, encrypted = f"{head}.eyJzdWIiOiI0MiJ9.{part}", f"{head}..{part}.{part}.{part}"
    texts = [f"Bearer {signed}.", f"see /reset/{signed} now", f"token={encrypted} ok", f"{head}.{part} is no token",
             # With these the classifier learns that personal data has a cue word in front of it.
             *[f"mail a{i}@b.example.com" for i in range(300)], *[f"of part-number-{i}x" for i in range(300)]]
    masked = personal_data.mask_personal_data(docs(spark, *texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in masked[:3]] == ["Bearer [SECRET].", "see /reset/[SECRET] now", "token=[SECRET] ok"]
    assert masked[3]["text"] == texts[3]


def test_long_texts_do_not_overflow_the_patterns(spark):
    texts = ["1 " * 40_000, "a@" + "b." * 40_000, "x" * 200_000, "+" + "1 " * 40_000, "1 " + "eyJ" * 70_000 + ".a" * 40_000]
    assert personal_data.find_personal_data(docs(spark, *texts)).count() == 5


def test_labelers_that_agree_are_found_reliable():
    found = personal_data.estimate({(True, True, True): 50, (False, False, False): 50, (True, False, False): 5})
    assert found[True, True, True] > 0.9 > 0.1 > found[False, False, False]


def test_toxicity_learns_stems(spark):
    rows = [(f"{WORDS[i]} {WORDS[i + 1]} zorbl{WORDS[i][4:]} {WORDS[i + 2]}" if i % 2 else " ".join(WORDS[i:i + 4]), i % 2) for i in range(300)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs(spark, "word7 zorblxyz word9", "word7 word8", None, ""), model).collect()}
    assert scored[0] > 0.7 > 0.3 > scored[1] and 0 <= scored[2] == scored[3] < 0.3


def test_toxicity_learns_without_collecting_texts(spark, monkeypatch):
    sample = spark.createDataFrame([(f"{WORDS[i]} zorbl {WORDS[i + 1]}" if i % 2 else WORDS[i], i % 2) for i in range(300)], "text string, label int")
    collected = []
    for name in ("collect", "toArrow", "toPandas"):
        def noted(df, read=getattr(type(sample), name)):
            collected.extend(df.columns)
            return read(df)
        monkeypatch.setattr(type(sample), name, noted)
    toxicity.train(sample)
    assert collected and "text" not in collected


def test_languages_and_their_spans(spark):
    english, french = "the house and the garden of this town", "la maison et le jardin de cette ville"
    known = spark.createDataFrame([(i, t, lang) for i in range(10) for t, lang in ((english, "en"), (french, "fr"))], "doc_id long, text string, lang string")
    known = known.withColumn("doc_id", F.monotonically_increasing_id())
    model = language.train(known)
    texts = [english, french, f"{english} {french}", "123 --", None, "漢"]
    found = {r["doc_id"]: r for r in language.predict(docs(spark, *texts), model).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["en", "fr", "en", "und", "und"]
    assert [(s["lang"], s["start"], s["end"]) for s in found[2]["spans"]] == [("en", 0, 8), ("fr", 8, 16)]
    assert found[5]["lang_pred"] in ("en", "fr")


def test_quality_shrinks_small_sites(spark):
    good, bad = "A plain sentence with some words in it.", "BUY!!! NOW### $$$ BUY!!! NOW###"
    model = site_quality.train(spark.createDataFrame([(f"{t} {w}", y) for w in WORDS[:60] for t, y in ((good, 1), (bad, 0))], "text string, label int"))
    found = site_quality.judge_quality(docs(spark, good, bad, good, "", None), model, host=F.col("source"), path=F.col("lang"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i]["kept"] for i in range(5)] == [True, False, True, False, False]
    assert 0 < rows[1]["host_share"] < rows[0]["host_share"] < 1
    kept = site_quality.keep_good(docs(spark, good, bad), model, host=F.col("source"), path=F.col("lang"))
    assert kept.collect() == docs(spark, good).collect()


def test_target_likelihood_prefers_the_target(spark):
    good, bad = [" ".join(WORDS[i:i + 60]) for i in range(0, 200, 10)], [" ".join(WORDS[i:i + 60]) for i in range(300, 340, 2)]
    corpus = docs(spark, *good, *bad, None, "a b")
    found = target_likelihood.score_documents(corpus, docs(spark, *good)).orderBy("doc_id").collect()
    assert all(r["kept"] for r in found[:20]) and not any(r["kept"] for r in found[20:])
    assert found[-1]["base_failed"] and found[-2]["n_words"] == 0 and found[0]["word_chars"] == len(good[0].replace(" ", ""))


def test_every_good_label_counts_for_the_target(spark, tmp_path):
    corpus = spark.range(5000).selectExpr("id as doc_id", "concat_ws(' ', 'text', 'number', id) as text")
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    corpus.selectExpr("doc_id", "1 as quality").write.parquet(str(tmp_path / "labels.parquet"))
    # The target is the whole corpus, so no word is more likely in one than in the other.
    assert queries.target_likeness(spark, str(tmp_path)).where("abs(log_ratio) > 1e-9").count() == 0


def test_benchmark_passages_are_found_and_cut(spark, monkeypatch):
    item = " ".join(WORDS[:14])
    corpus = docs(spark, f"Before, {item.upper()}! After.", " ".join(WORDS[:9]), f"x {' '.join(WORDS[20:23])} y", None)
    items = spark.createDataFrame([(7, item), (7, item), (10, " ".join(WORDS[20:23])), (11, None), (None, "")], "item_id long, text string")
    for chars in (2_000_000, 40):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "CHARS_PER_PASS", chars)
        found = {r["row"]["doc_id"]: (r["spans"], r["items"]) for r in decontamination.find_passages(corpus, items).collect()}
        assert found == {0: ([1, 15], ["7"]), 1: ([], []), 2: ([1, 4], ["10"]), 3: ([], [])}
    left = decontamination.remove_passages(corpus, items).orderBy("doc_id").collect()
    assert [r["text"] for r in left] == ["Before, ! After.", " ".join(WORDS[:9]), "x  y", None] and left[0]["spans"] == "own"


def test_near_duplicates_in_groups_of_any_size(spark):
    base = WORDS[:100]
    near = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(0, 100, 2)]
    texts = [*near, " ".join(base), " ".join(base), " ".join(WORDS[200:300]), "short", "Short!", None, ""]
    grams = [frozenset(zip(*[w[i:] for i in range(5)], strict=False)) for w in (t.split() for t in near + [" ".join(base)])]
    expected = [sum(len(a & b) / len(a | b) >= 0.8 for b in grams if b is not a) for a in grams]
    for size in (3000, 7):  # whole, and cut into slices
        found = near_duplicates.near_duplicates(docs(spark, *texts), near_duplicates.SimilarityRules(slice_texts=size)).orderBy("doc_id").collect()
        assert [r["n_links"] for r in found[:51]] == expected and found[51]["n_links"] == expected[50]
        assert [r["class_id"] for r in found] == [0] * 52 + [52, 53, 53, 55, 56]
        assert [r["doc_id"] for r in found if r["kept"]] == [0, 52, 53, 55, 56]
    assert near_duplicates.keep_one(docs(spark, *texts)).count() == 5


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 200)] + [(5, 5), (None, 3)]
    found = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(11, 41)}, **{i: 100 for i in range(101, 200)}}


def test_capped_water_filling(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 1000, 1), ("c", 100, 2), ("d", 0, 2), (None, 100, 1)], "source string, source_size long, weight int")
    found = {r["source"]: r["target"] for r in mixing.water_fill(sources, mixing.MixRules(share=1.0)).collect()}
    assert sum(found.values()) == pytest.approx(1210)
    assert found["a"] == 20 and found["c"] == 200 and found["d"] == 0 and found["b"] == pytest.approx(790) and found[None] == 200


def test_mix_meets_its_targets(spark):
    corpus = docs(spark, *[" ".join(WORDS[:1 + i % 50]) for i in range(300)])
    plan = mixing.plan_mix(corpus, queries.ranked_weights).collect()
    assert sorted(plan) == sorted(mixing.plan_mix(corpus.repartition(5), queries.ranked_weights).collect())
    for source in ("s0", "s1"):
        own = [r for r in plan if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=len(own) / 20)
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    mix = mixing.repeat_documents(corpus, queries.ranked_weights)
    assert mix.columns == corpus.columns and mix.count() > 300


def test_pages_come_back_from_archives(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a.example/", long), (2, "http://b.example/\nX: y", long), (3, None, None), (4, "u", "short"), (5, "u", "short"), (6, "u", "x" * 200_000)]
    page_archive.write_archives(page_archive.page_records(spark.createDataFrame(rows, "page_id long, url string, html string")), str(tmp_path / "w"))
    found = {r["page_id"]: r for r in page_archive.read_pages(spark, str(tmp_path / "w")).collect()}
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (found[key]["payload_bytes"], found[key]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        **{k: ("response", None) for k in (2, 3, 4, 5, 6)}, 1: ("revisit", 2)}
    # Small read tasks split archives between records, and filters skip payloads.
    read = spark.read.format("warc").option("splitBytes", 300).load(str(tmp_path / "w"))
    assert read.count() == 6 and read.where("record_type = 'revisit'").select("target_uri").collect()[0][0] == "http://a.example/"


def test_odd_and_empty_tables(spark):
    for corpus in (odd(spark), odd(spark).limit(0)):
        n = corpus.count()
        labels = spark.createDataFrame([], "text string, label int")
        items = spark.createDataFrame([], "item_id long, text string")
        rules = {"host": F.col("source"), "path": F.col("lang")}
        results = [
            personal_data.find_personal_data(corpus), personal_data.mask_personal_data(corpus),
            toxicity.score_toxicity(corpus, toxicity.train(labels)), language.predict(corpus, language.train(corpus)),
            site_quality.judge_quality(corpus, site_quality.train(labels), **rules), target_likelihood.score_documents(corpus, corpus.limit(0)),
            decontamination.find_passages(corpus, items), decontamination.remove_passages(corpus, items),
            near_duplicates.near_duplicates(corpus), mixing.plan_mix(corpus, queries.ranked_weights)]
        assert [r.count() for r in results] == [n] * len(results)
        assert near_duplicates.keep_one(corpus).count() == max(0, n - 1)
        assert mixing.repeat_documents(corpus, queries.ranked_weights).columns == corpus.columns


def test_token_counts_of_odd_rows(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = token_counts.count_tokens(docs(spark, "the same\nthe same", None, ""), token_counts.repeated_lines, ranks, queries.PIECES)
    assert [tuple(r)[1:4] for r in found.orderBy("doc_id").collect()] == [(5, 1, 2), (0, 0, 0), (0, 0, 0)]
