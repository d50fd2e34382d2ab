"""Reports that help people judge the classification: its history, its effect and second opinions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import cache as C
from quayside.operators.centrality import most_central, sentence_centrality
from quayside.operators.changes import episodes
from quayside.operators.classify import UNCLASSIFIED, classify
from quayside.operators.extract import with_summary
from quayside.operators.learn import learn_labels
from quayside.operators.profiles import nearest_profile, term_weights
from quayside.operators.sentences import split_sentences, with_reduced_text
from quayside.plans.cache import fill_summary_cache_at, model_text
from quayside.plans.classification import classify_catalogue
from quayside.plans.common import RUN_TS, load, stop_words, taxonomy, working_copy
from quayside.session import materialize
from quayside.sources.snapshots import fetch_ok
from quayside.sources.tables import table_path


def label_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which team each publication belonged to over time, from every successful fetch of it."""
    titles = load(spark, base_dir, "catalogue").groupBy("url").agg(F.min("title").alias("title"))
    fetches = load(spark, base_dir, "publication_pages").where(fetch_ok()).select("url", "fetched_at", "snap_id", "html")
    docs = with_summary(fetches).join(titles, "url", "left").select(
        "url", "fetched_at", "snap_id", model_text(F.col("title"), F.col("summary")).alias("model_text"))
    labels = classify(docs, "model_text", taxonomy(spark, base_dir))
    # Copies of a fetch are dropped on narrow rows, after their text is gone.
    labels = materialize(labels.select("url", "fetched_at", "snap_id", "final_label").dropDuplicates(["snap_id"]))
    return episodes(labels, "url", ["fetched_at", "snap_id"], "final_label").select(
        "url", "episode", "final_label", F.col("rows").alias("fetches"), F.col("first.fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"))


def reduction_effect(spark: SparkSession, base_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """How the labels of the whole catalogue differ between plain and reduced model texts.

    Both classifications read the same summary cache, which is filled once.
    """
    cache_path = working_copy(spark, base_dir, "summary_cache", "reduction-effect")
    cache = fill_summary_cache_at(spark, table_path(base_dir, "catalogue"), cache_path,
                                  load(spark, base_dir, "publication_pages"), run_ts)
    docs = C.attach_summaries(load(spark, base_dir, "catalogue"), cache).select(
        model_text(F.col("title"), F.col("summary")).alias("plain"))
    docs = with_reduced_text(docs, "plain", "reduced", stop_words(spark, base_dir))
    for side in ("plain", "reduced"):
        docs = (classify(docs, side, taxonomy(spark, base_dir))
                .withColumnsRenamed({"final_label": f"{side}_label", "score": f"{side}_score"})
                .drop("label", "margin", "review_flag", side))
    return docs.groupBy("plain_label", "reduced_label").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("plain_score").alias("plain_score"),
        F.avg("reduced_score").alias("reduced_score"))


def suggest_review_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each unclassified publication, the team whose accepted publications use the most similar words."""
    classified = classify_catalogue(spark, base_dir)
    # Numbers stand for the URLs, which would make up most of what is shuffled. Stored, so that they stay the same.
    numbers = materialize(classified.select("url").distinct().withColumn("doc", F.monotonically_increasing_id()))
    classified = classified.join(numbers, "url", "left")
    weights = term_weights(classified, "doc", "model_text", stop_words(spark, base_dir))
    accepted = classified.where(F.col("final_label") != UNCLASSIFIED).select("doc", F.col("final_label").alias("profile"))
    review = classified.where(F.col("final_label") == UNCLASSIFIED)
    nearest = nearest_profile(weights, accepted, review.select("doc"), "doc", taxonomy(spark, base_dir).labels_column())
    similarity = F.coalesce("similarity", F.lit(0.0))
    return review.join(nearest, "doc", "left").select(
        "url", "title", "label", "review_flag", F.when(similarity > 0, F.col("profile")).alias("suggested_label"),
        similarity.alias("similarity"))


def learn_labels_from_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams of the publications that the keywords leave open, learned from the words of those they decide."""
    classified = classify_catalogue(spark, base_dir)
    learned = learn_labels(classified, "url", "model_text", "final_label", taxonomy(spark, base_dir), stop_words(spark, base_dir))
    return classified.select("url", "title").join(learned, "url")


def team_briefings(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each team, the ``k`` sentences most central to all publications accepted for it."""
    accepted = classify_catalogue(spark, base_dir).where(F.col("final_label") != UNCLASSIFIED)
    sentences = accepted.select("final_label", F.explode(split_sentences("summary")).alias("sentence")).distinct()
    # Stored before use, so that the numbers stay the same.
    sentences = materialize(sentences.withColumn("id", F.monotonically_increasing_id()))
    return most_central(sentence_centrality(sentences, "final_label", stop_words(spark, base_dir)), "final_label", k)
