"""Find the sentences that stand for a whole group of documents.

A random walk moves between the sentences of a group, mostly to similar ones (LexRank, Erkan
and Radev, JAIR 2004). The more of its steps are spent in a sentence, the more central it is.

The graph of similar sentences is never built, as it grows with the square of their number. What
a sentence passes on is added up per term, and every sentence collects from its terms, so
a step costs as much as there are terms in all sentences. Terms of one sentence only, as most word
pairs are, lead back to it: they are added up once and take no part in the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.sentences import with_sentence_terms
from quayside.session import materialize

#: Probability that the walk moves on to a similar sentence instead of any.
FOLLOW = 0.85
TOLERANCE = 1e-9
#: Sentences with the same term that are joined in one part.
SENTENCES_A_PART = 100_000


def term_weights(sentences: DataFrame, group: str, stop_words: tuple) -> DataFrame:
    """``id, term, part, alone, weight``: TF-IDF within the group, each sentence a vector of length 1.

    ``sentences`` has ``group, id, sentence``. A term is a number that differs between groups. A term of
    very many sentences is cut into parts, so that no task has to join all of them. ``alone`` tells
    that no other sentence has the term.
    """
    found = with_sentence_terms(sentences, "sentence", stop_words).select(group, "id", F.explode("_terms").alias("word"))
    counted = materialize(found.groupBy(group, "id", "word").agg(F.count(F.lit(1)).alias("tf")))
    sizes = sentences.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    spread = counted.groupBy(group, "word").agg(F.count(F.lit(1)).alias("df")).join(sizes, group)
    idf = F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1
    terms = materialize(spread.select(group, "word", F.monotonically_increasing_id().alias("term"), idf.alias("idf"), (F.col("df") == 1).alias("alone"),
                                      F.ceil(F.col("df") / SENTENCES_A_PART).alias("parts")))
    raw = materialize(counted.join(terms, [group, "word"]).select(
        "id", "term", F.pmod(F.xxhash64("id"), "parts").alias("part"), "alone", (F.col("tf") * F.col("idf")).alias("raw")))
    lengths = raw.groupBy("id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    return raw.join(lengths, "id").select("id", "term", "part", "alone", (F.col("raw") / F.col("length")).alias("weight"))


def _collected(weights: DataFrame, given: DataFrame) -> DataFrame:
    """``id, got``: what all sentences give (``id, given``), each times its similarity to the sentence."""
    sums = weights.join(given, "id").groupBy("term", "part").agg(F.sum(F.col("weight") * F.col("given")).alias("sum"))
    # A term has few parts; each of them needs the sum over all.
    sums = sums.groupBy("term").agg(F.sum("sum").alias("sum"), F.collect_list("part").alias("parts"))
    sums = sums.select("term", F.explode("parts").alias("part"), "sum")
    return weights.join(sums, ["term", "part"]).groupBy("id").agg(F.sum(F.col("weight") * F.col("sum")).alias("got"))


def sentence_centrality(sentences: DataFrame, group: str, stop_words: tuple) -> DataFrame:
    """``group, id, sentence, centrality``: the long-run share of a random walk's steps, 1 on average.

    ``sentences`` has ``group``, ``sentence`` and ``id``, a number that differs between all rows. From a
    sentence the walk moves to one of its group: with probability ``FOLLOW`` in proportion to
    their similarity (itself included), else to any. Sentences without terms and rows without a group are left out.

    The shares solve a linear system with eigenvalues between 1 - ``FOLLOW`` and 1. Chebyshev's
    iteration, which knows these bounds, takes about 25 steps at any size where plain repetition takes 100.
    """
    weights = materialize(term_weights(sentences, group, stop_words))
    own = F.sum(F.when(F.col("alone"), F.col("weight") * F.col("weight")).otherwise(0.0)).alias("own")
    alone = materialize(weights.groupBy("id").agg(own))
    shared = materialize(weights.where(~F.col("alone")).drop("alone"))
    got = F.coalesce("got", F.lit(0.0))
    degrees = (alone.join(_collected(shared, alone.select("id", F.lit(1.0).alias("given"))), "id", "left")
               .select("id", "own", (F.col("own") + got).alias("degree")))
    nodes = materialize(sentences.select(group, "id").join(degrees, "id"))
    means = nodes.groupBy(group).agg(F.avg("degree").alias("mean"))
    # Without jumps the shares would be in proportion to the degrees: a good start, whose error is known.
    start = F.col("degree") / F.col("mean")
    middle, half = 1 - FOLLOW / 2, FOLLOW / 2
    state = materialize(nodes.join(means, group).select(
        "id", "own", "degree", start.alias("share"), ((1 - FOLLOW) * (1 - start)).alias("error"),
        ((1 - FOLLOW) * (1 - start) / middle).alias("step")))
    rho = half / middle
    while (state.agg(F.max(F.abs("error"))).first()[0] or 0) > TOLERANCE * (1 - FOLLOW):
        given = F.col("step") / F.col("degree")
        sums = _collected(shared, state.select("id", given.alias("given")))
        following = 1 / (2 * middle / half - rho)
        error = F.col("error") - F.col("step") + FOLLOW * (F.col("own") * given + got)
        state = materialize(state.join(sums, "id", "left").select(
            "id", "own", "degree", (F.col("share") + F.col("step")).alias("share"), error.alias("error"),
            (following * rho * F.col("step") + 2 * following / half * error).alias("step")))
        rho = following
    return sentences.join(state.select("id", F.col("share").alias("centrality")), "id").select(group, "id", "sentence", "centrality")


def most_central(ranked: DataFrame, group: str, k: int) -> DataFrame:
    """``group, rank, sentence, centrality`` of the ``k`` most central sentences; ties at 6 decimals go to the first by code points."""
    order = Window.partitionBy(group).orderBy(F.desc(F.round("centrality", 6)), "sentence")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(group, "rank", "sentence", "centrality")
