"""Compare texts with groups of texts by their weighted terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.sentences import SCORE_DECIMALS, text_partitions, with_sentence_terms
from quayside.session import materialize


def term_weights(docs: DataFrame, id_col: str, text_col: str, stop_words: tuple) -> DataFrame:
    """``id, term, weight``: smoothed TF-IDF over all documents, with a number for each term.

    Terms are the words and word pairs of ``sentence_terms``, taken from the whole text. There is a
    row for each term of each document, so ``id_col`` should be short.
    """
    # Texts are shuffled instead of their terms, which take several times as much.
    texts = docs.select(id_col, text_col).repartition(text_partitions(docs, text_col), id_col)
    counted = materialize(with_sentence_terms(texts, text_col, stop_words).select(id_col, F.explode("_terms").alias("term"))
                          .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))
    spread = materialize(counted.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
                         .withColumn("number", F.monotonically_increasing_id()))
    weight = F.col("tf") * (F.log(F.lit(1 + docs.count()) / (1 + F.col("df"))) + 1)
    return materialize(counted.join(spread, "term").select(id_col, F.col("number").alias("term"), weight.alias("weight")))


def nearest_profile(weights: DataFrame, members: DataFrame, wanted: DataFrame, id_col: str, order: Column) -> DataFrame:
    """The profile with the highest cosine to each wanted document: ``id, profile, similarity``.

    ``members`` (``id, profile``) says whose vectors make up a profile; each vector is scaled to
    length 1 first. Ties, after rounding, go to the profile that comes first in the array
    ``order``. Documents that share no term with any profile have no row.
    """
    lengths = weights.groupBy(id_col).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    # Members and wanted documents (without a profile) are joined at once, so that all terms are shuffled only once.
    roles = members.select(id_col, "profile").union(wanted.select(id_col, F.lit(None).cast("string")).distinct()).join(lengths, id_col)
    vectors = materialize(weights.join(roles, id_col).select(id_col, "term", (F.col("weight") / F.col("length")).alias("weight"), "profile"))
    profiles = materialize(vectors.where("profile is not null").groupBy("profile", "term").agg(F.sum("weight").alias("part")))
    lengths = profiles.groupBy("profile").agg(F.sqrt(F.sum(F.col("part") * F.col("part"))).alias("length"))
    common = (vectors.where("profile is null").drop("profile").join(profiles, "term")
              .groupBy(id_col, "profile").agg(F.sum(F.col("weight") * F.col("part")).alias("common")))
    cosine = F.col("common") / F.col("length")
    best = F.max(F.struct(F.round(cosine, SCORE_DECIMALS), -F.array_position(order, F.col("profile")),
                          "profile", cosine.alias("similarity"))).alias("best")
    return common.join(lengths, "profile").groupBy(id_col).agg(best).select(id_col, "best.profile", "best.similarity")
