"""Jobs that apply the operators to the corpus tables of a folder.

Each takes a session and the folder that holds ``documents.parquet`` and its companions,
and returns a DataFrame with one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm import (
    decontamination, language, mixing, near_duplicates, page_archive, personal_data, phrases, site_quality,
    target_likelihood, token_counts, token_files, toxicity, whitening)
from quayside.llm.storage import labelled_sample
from quayside.session import workspace

#: Weights of the sources in order of their names, from the start again after the last.
SOURCE_WEIGHTS = (3, 1, 2)
#: Labelled documents of each class that train a model.
PER_CLASS = 4000
#: Least score of a toxic document.
TOXIC_FROM = 0.7
#: How byte_bpe_50k splits texts: contractions, words, numbers and signs with the space before them, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(parts: int, part: int, id_col: str = "doc_id") -> Column:
    """Marks documents whose labels no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, with the language spans of its words."""
    docs = table(spark, base_dir, "documents")
    # Documents without an id are in neither part.
    model = language.train(docs, eligible=~held_out(4, 2))
    found = language.predict(docs, model)
    return found.select("doc_id", F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def target_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it reads like documents labelled as good."""
    docs = table(spark, base_dir, "documents")
    good = table(spark, base_dir, "labels").where("quality = 1").select("doc_id")
    # All of them count, so that rare languages and topics are in the target too. The ids grow
    # with the corpus, so they are never broadcast.
    trusted = docs.join(good.hint("merge"), "doc_id", "left_semi")
    return target_likelihood.score_documents(docs, trusted)


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and the items that these are from."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, base_dir, "benchmark"))
    hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                      F.lit(0).cast("long"), lambda total, x: total + x)
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return near_duplicates.near_duplicates(table(spark, base_dir, "documents"))


def ranked_weights(sources: DataFrame) -> DataFrame:
    """Weigh sources by their place in the order of names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS) + 1))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.plan_mix(table(spark, base_dir, "documents"), ranked_weights).select(
        "doc_id", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the archives back."""
    path = workspace(spark, "archives")
    page_archive.write_archives(page_archive.page_records(table(spark, base_dir, "pages")), path)
    return page_archive.read_pages(spark, path)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the base spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, base_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"),
                        personal_data.written(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = table(spark, base_dir, "documents")
    sample = labelled_sample(docs, table(spark, base_dir, "labels"), "toxic", PER_CLASS // 2, eligible=~held_out(3, 1))
    scored = toxicity.score_toxicity(docs, toxicity.train(sample))
    return scored.select("doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "n_clauses")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document from its text, its source, and the source's section in its language."""
    docs = table(spark, base_dir, "documents")
    model = site_quality.train(labelled_sample(docs, table(spark, base_dir, "labels"), "quality", PER_CLASS))
    return site_quality.judge_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def token_counts_after_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document before and after its repeated lines are removed."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(table(spark, base_dir, "documents"), token_counts.repeated_lines, ranks, PIECES)


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files, and check what the files give back."""
    path = workspace(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(table(spark, base_dir, "documents"), path, tokenizer)
    return token_files.digests(token_files.read_index(spark, path), path)


def telling_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    found = phrases.top_phrases(table(spark, base_dir, "documents"), group=F.coalesce("lang", F.lit("und")))
    return found.withColumnRenamed("name", "lang")


def whitened_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading whitened components of all embeddings."""
    return whitening.whitened_embeddings(table(spark, base_dir, "embeddings"))
