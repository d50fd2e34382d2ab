"""Turn the raw documents of a folder into a training mix, stage by stage.

Run it with ``run(spark, folder)``. Every stage is written as Parquet to the session's
shared folder and read again by the next one, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import decontamination, mixing, near_duplicates, personal_data, queries, site_quality
from quayside.llm.storage import labelled_sample, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, given their text and where they are from."""
    labels = queries.table(spark, sf_dir, "labels")
    model = site_quality.train(labelled_sample(docs, labels, "quality", queries.PER_CLASS))
    return site_quality.keep_good(docs, model, host=F.col("source"), path=F.col("lang"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return near_duplicates.keep_one(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _measured(decontamination.remove_passages(docs, queries.table(spark, sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    return _measured(personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources meet their target weights."""
    return mixing.repeat_documents(docs, queries.ranked_weights)


def _measured(docs: DataFrame) -> DataFrame:
    """State the length of changed texts anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
