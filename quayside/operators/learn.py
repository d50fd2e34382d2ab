"""Learn labels for texts that the keyword rules leave open.

Semi-supervised naive Bayes (Nigam, McCallum, Thrun and Mitchell, 2000): texts with a known
label seed a multinomial model per label, and expectation-maximisation lets the other
texts add their words in proportion to their current label probabilities. Every step
is a grouped sum over word counts, so no text and no vocabulary passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import tokens
from quayside.operators.classify import Taxonomy, softmax, top_two
from quayside.session import materialize


def word_counts(docs: DataFrame, id_col: str, text_col: str, seed: Column, stop_words: tuple) -> DataFrame:
    """``id, seed, word, n`` of every word that is no stop word.

    Each text also has a row with a null word and n = 1, by which the texts themselves are counted.
    """
    words = F.filter(tokens(F.coalesce(F.col(text_col), F.lit(""))), lambda t: ~t.isin(*stop_words) if stop_words else F.lit(True))
    rows = docs.select(F.col(id_col).alias("id"), seed.alias("seed"),
                       F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("word"))
    return rows.groupBy("id", "seed", "word").agg(F.count(F.lit(1)).alias("n"))


def learn_labels(docs: DataFrame, id_col: str, text_col: str, seed_col: str, taxonomy: Taxonomy,
                 stop_words: tuple = (), rounds: int = 10) -> DataFrame:
    """``id, learned_label, probability`` of every text whose ``seed_col`` is no label of the taxonomy.

    The model is fitted to the seeds and then ``rounds`` times to all texts. Counts are smoothed
    by 1. Ties between probabilities, after rounding, go to the first label. Texts without
    words get null for both. ``id_col`` must be unique.
    """
    size = len(taxonomy)
    sums = [f"w{i}" for i in range(size)]
    seed = F.array_position(taxonomy.labels_column(), F.col(seed_col)) - 1
    counts = materialize(word_counts(docs, id_col, text_col, F.when(seed >= 0, seed), stop_words))
    vocabulary = counts.agg(F.countDistinct("word")).first()[0]
    seeds = materialize(counts.where("seed is not null").groupBy("word").agg(
        *[F.sum(F.when(F.col("seed") == i, F.col("n")).otherwise(0)).cast("double").alias(w) for i, w in enumerate(sums)]))
    others = counts.where("seed is null").select("id", "word", "n")

    fitted = seeds
    for _ in range(rounds):
        known = label_probabilities(others, fitted, vocabulary, sums)
        parts = others.join(known, "id").select("word", *[(F.col("n") * F.col("scores")[i]).alias(w) for i, w in enumerate(sums)])
        fitted = materialize(parts.union(seeds).groupBy("word").agg(*[F.sum(w).alias(w) for w in sums]))
    best = label_probabilities(others, fitted, vocabulary, sums).select("id", top_two(F.col("scores"), taxonomy).alias("top"))
    return (docs.where(F.coalesce(seed, F.lit(-1)) < 0).select(F.col(id_col).alias("id")).join(best, "id", "left")
            .select(F.col("id").alias(id_col), F.col("top.label").alias("learned_label"), F.col("top.score").alias("probability")))


def label_probabilities(counts: DataFrame, fitted: DataFrame, vocabulary: int, sums: list[str]) -> DataFrame:
    """``id, scores``: label probabilities of texts with words, given weighted counts per word and label.

    With N of a word and label, N of a label and V words, a text has the log-likelihood
    sum(n * ln(1 + N(word, label))) - n(text) * ln(V + N(label)), so words that the model lacks need no row.
    """
    is_word = F.col("word").isNotNull()
    # One row: how many texts and words each label has.
    row = fitted.agg(*[F.sum(F.when(~is_word, F.col(w)).otherwise(0.0)) for w in sums],
                     *[F.sum(F.when(is_word, F.col(w)).otherwise(0.0)) for w in sums]).first()
    texts, words = ([x or 0.0 for x in part] for part in (row[:len(sums)], row[len(sums):]))
    joined = counts.where(is_word).join(fitted.where(is_word), "word", "left")
    found = joined.groupBy("id").agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.log1p(F.coalesce(w, F.lit(0.0)))).alias(w) for w in sums])
    total = sum(texts) + len(sums)
    logs = [F.lit((1 + t) / total) for t in texts]
    odds = F.array(*[F.log(prior) + F.col(w) - F.col("n") * F.log(F.lit(vocabulary + n))
                     for w, prior, n in zip(sums, logs, words, strict=True)])
    return found.select("id", odds.alias("odds")).select("id", softmax(F.col("odds")).alias("scores"))
