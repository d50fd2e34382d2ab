"""Extractive reduction of documents: sentences, TF-IDF, centroid relevance
and Maximal Marginal Relevance (Carbonell and Goldstein, SIGIR 1998).

All statistics are per document: the vocabulary, document frequencies and
the centroid are fitted on one document's own sentences. Sentence splitting
and the relational forms (terms, weights, relevance, pairwise similarity)
are built-in Spark expressions and window functions; the documents are
hash-partitioned by id once, and every window that follows is keyed by that
id first, so it reuses the same partitioning instead of shuffling again.

The greedy MMR choice is sequential within a document, so it runs in an
Arrow-batched pandas UDF over each document's sentence array, with no
shuffle. Documents are bounded in size (summaries are cut at a fixed number
of characters), so the per-document matrices stay small.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import clip_text, collapse_whitespace, tokens, ustrip

MIN_SENTENCE_CHARS = 25
# A sentence ends at '.', '!' or '?' followed by white space and an ASCII capital.
SENTENCE_BOUNDARY = r"[.!?] (?=[A-Z])"
DEFAULT_K = 8
DEFAULT_MAX_CHARS = 1500
DEFAULT_RELEVANCE_WEIGHT = 0.7
SCORE_DECIMALS = 9
# Characters of text in one partition; its terms take some hundred times as much memory.
CHARS_A_PART = 1_000_000


def stop_words_from_table(stop_words: DataFrame) -> tuple:
    """The stop words of a one-column table, a fixed list of one language."""
    rows = stop_words.select("word").distinct().collect()
    return tuple(sorted({r["word"].lower() for r in rows if r["word"] is not None}))


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def split_sentences(text: Column | str, min_chars: int = MIN_SENTENCE_CHARS) -> Column:
    """Ordered, distinct sentences of at least ``min_chars`` characters.

    White space runs become one space; the text splits where '.', '!' or '?'
    is followed by white space and an ASCII capital (the mark and the space
    are consumed, the capital stays); pieces are stripped, short ones dropped
    and later repeats removed. Null text gives an empty array.
    """
    collapsed = collapse_whitespace(_col(text))
    pieces = F.split(collapsed, SENTENCE_BOUNDARY)
    cleaned = F.transform(pieces, lambda p: ustrip(p))
    kept = F.array_distinct(F.filter(cleaned, lambda p: F.length(p) >= min_chars))
    return F.coalesce(kept, F.array().cast("array<string>"))


def text_partitions(docs: DataFrame, text_col: str) -> int:
    """How many partitions the texts need if each is to be expanded into terms within one task."""
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-chars // CHARS_A_PART))
    # With as many partitions as a shuffle by the same id before it, Spark drops a repartitioning and may merge partitions.
    return parts + (parts == int(spark.conf.get("spark.sql.shuffle.partitions")))


def sentence_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, pos, sentence, n`` with ``n`` the document's sentence count,
    partitioned by document id.
    """
    sents = docs.select(F.col(id_col), split_sentences(text_col).alias("s")).repartition(text_partitions(docs, text_col), id_col)
    return sents.select(id_col, F.size("s").alias("n"), F.posexplode("s").alias("pos", "sentence")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "sentence", "n")


def _not_stop_word(stop_words: tuple):
    if not stop_words:
        return lambda t: F.lit(True)
    # More than a handful of literals become a hash-set lookup (InSet).
    return lambda t: ~t.isin(*stop_words)


def with_sentence_terms(df: DataFrame, sentence_col: str, stop_words: tuple, out: str = "_terms") -> DataFrame:
    """Adds the sentence's term list (with repeats) as ``out``.

    Lowercase word tokens minus stop words, then each pair of consecutive
    remaining tokens joined by a space (a bigram can span a removed word).
    The kept tokens are staged in their own column so they are computed
    once per sentence.
    """
    kept = df.withColumn("_kept", F.filter(tokens(F.col(sentence_col)), _not_stop_word(stop_words)))
    k = F.col("_kept")
    n = F.size(k)
    bigrams = F.when(
        n > 1,
        F.zip_with(F.slice(k, 1, n - 1), F.slice(k, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))
    return kept.withColumn(out, F.concat(k, bigrams)).drop("_kept")


def sentence_terms(sentences: DataFrame, id_col: str, stop_words: tuple) -> DataFrame:
    """``id, pos, term, tf`` (plus ``n``); sentences without terms give no row.

    The count groups by (id, pos, term); the rows are already hash-partitioned
    by document id, which satisfies that grouping without another shuffle.
    """
    staged = with_sentence_terms(sentences, "sentence", stop_words)
    exploded = staged.select(id_col, "pos", "n", F.explode("_terms").alias("term"))
    return exploded.groupBy(id_col, "pos", "term").agg(
        F.count(F.lit(1)).cast("int").alias("tf"), F.max("n").alias("n")
    ).select(id_col, "pos", "term", "tf", "n")


def sentence_tfidf(terms: DataFrame, id_col: str) -> DataFrame:
    """``id, pos, term, weight`` (plus ``n``): smoothed TF-IDF, L2-normalised per sentence.

    raw = tf * (ln((1 + n) / (1 + df)) + 1) with n all sentences of the
    document (termless ones included) and df the sentences holding the term.
    """
    by_term = Window.partitionBy(id_col, "term")
    by_sentence = Window.partitionBy(id_col, "pos")
    df_ = F.count(F.lit(1)).over(by_term)
    raw = F.col("tf") * (F.log((1 + F.col("n")) / (1 + df_)) + 1)
    with_raw = terms.withColumn("_raw", raw)
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(by_sentence))
    return with_raw.select(id_col, "pos", "term", (F.col("_raw") / norm).alias("weight"), "n")


def centroid_relevance(sentences: DataFrame, weights: DataFrame, id_col: str) -> DataFrame:
    """``id, pos, relevance``: cosine of each sentence to the mean of its
    document's sentence vectors; 0 for a zero vector on either side."""
    by_term = Window.partitionBy(id_col, "term")
    by_doc = Window.partitionBy(id_col)
    by_sentence = Window.partitionBy(id_col, "pos")
    c = F.sum("weight").over(by_term) / F.col("n")
    df_ = F.count(F.lit(1)).over(by_term)
    w = weights.withColumn("_c", c).withColumn("_df", df_)
    # Each (doc, term) appears df times, so c^2 / df sums to |centroid|^2 over the document.
    w = w.withColumn("_cnorm", F.sqrt(F.sum(F.col("_c") * F.col("_c") / F.col("_df")).over(by_doc)))
    w = w.withColumn("_dot", F.sum(F.col("weight") * F.col("_c")).over(by_sentence))
    w = w.withColumn("_snorm", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(by_sentence)))
    per_sentence = w.select(id_col, "pos", "_dot", "_cnorm", "_snorm").dropDuplicates([id_col, "pos"])
    rel = F.when((F.col("_cnorm") > 0) & (F.col("_snorm") > 0),
                 F.col("_dot") / (F.col("_cnorm") * F.col("_snorm"))).otherwise(F.lit(0.0))
    return (
        sentences.select(id_col, "pos")
        .join(per_sentence, [id_col, "pos"], "left")
        .select(id_col, "pos", F.coalesce(rel, F.lit(0.0)).alias("relevance"))
    )


def sentence_similarity(weights: DataFrame, id_col: str) -> DataFrame:
    """``id, pos_a, pos_b, similarity`` for pairs pos_a < pos_b of one
    document that share at least one term (other pairs are 0 and omitted)."""
    a = weights.select(id_col, "term", F.col("pos").alias("pos_a"), F.col("weight").alias("w_a"))
    b = weights.select(id_col, "term", F.col("pos").alias("pos_b"), F.col("weight").alias("w_b"))
    return (
        a.join(b, [id_col, "term"])
        .where(F.col("pos_a") < F.col("pos_b"))
        .groupBy(id_col, "pos_a", "pos_b")
        .agg(F.sum(F.col("w_a") * F.col("w_b")).alias("similarity"))
    )


# In-batch MMR ----------------------------------------------------------------


def _tokenizer():
    import regex

    return regex.compile(r"[\p{L}\p{N}_]{2,}")


def tfidf_matrix(sentences, stop_words, token_re=None):
    """Dense per-document TF-IDF matrix (rows L2-normalised), as the
    relational form computes it."""
    token_re = token_re or _tokenizer()
    stop = set(stop_words)
    rows = []
    for s in sentences:
        kept = [t for t in token_re.findall(s.lower()) if t not in stop]
        terms = kept + [f"{a} {b}" for a, b in zip(kept, kept[1:])]
        counts = {}
        for t in terms:
            counts[t] = counts.get(t, 0) + 1
        rows.append(counts)
    vocab = {}
    for counts in rows:
        for t in counts:
            vocab.setdefault(t, len(vocab))
    n = len(sentences)
    x = np.zeros((n, len(vocab)))
    for i, counts in enumerate(rows):
        for t, c in counts.items():
            x[i, vocab[t]] = c
    if vocab:
        dfreq = (x > 0).sum(axis=0)
        x = x * (np.log((1 + n) / (1 + dfreq)) + 1)
        norms = np.sqrt((x * x).sum(axis=1, keepdims=True))
        x = np.divide(x, norms, out=np.zeros_like(x), where=norms > 0)
    return x


def mmr_picks(sentences, stop_words, k=DEFAULT_K, relevance_weight=DEFAULT_RELEVANCE_WEIGHT,
              token_re=None):
    """Positions chosen by greedy MMR, in pick order; exactly min(k, n) of them.

    Pick 1 has the highest relevance; each later pick maximises
    relevance_weight * relevance - (1 - relevance_weight) * (highest
    similarity to a picked sentence). Scores are rounded to 9 decimals and
    ties go to the lowest position.
    """
    n = len(sentences)
    if n == 0:
        return []
    x = tfidf_matrix(sentences, stop_words, token_re)
    if x.shape[1] == 0:
        return list(range(min(k, n)))
    centroid = x.mean(axis=0)
    cnorm = math.sqrt(float(centroid @ centroid))
    snorm = np.sqrt((x * x).sum(axis=1))
    dots = x @ centroid
    rel = np.where((snorm > 0) & (cnorm > 0), dots / np.where(snorm > 0, snorm, 1) / (cnorm or 1), 0.0)
    sim = x @ x.T
    picked = [int(np.argmax(np.round(rel, SCORE_DECIMALS)))]
    best_sim = sim[picked[0]].copy()
    chosen = np.zeros(n, dtype=bool)
    chosen[picked[0]] = True
    while len(picked) < min(k, n):
        score = np.round(relevance_weight * rel - (1 - relevance_weight) * best_sim, SCORE_DECIMALS)
        score[chosen] = -np.inf
        i = int(np.argmax(score))
        picked.append(i)
        chosen[i] = True
        best_sim = np.maximum(best_sim, sim[i])
    return picked


def mmr_udf(stop_words: tuple, k: int = DEFAULT_K, relevance_weight: float = DEFAULT_RELEVANCE_WEIGHT):
    """pandas UDF: array<string> of sentences -> array<int> of picks (null in, null out)."""
    stop = tuple(stop_words)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def mmr(sentences: pd.Series) -> pd.Series:
        token_re = _tokenizer()
        out = []
        for s in sentences:
            if s is None:
                out.append(None)
            else:
                out.append(mmr_picks(list(s), stop, k, relevance_weight, token_re))
        return pd.Series(out)

    return mmr


def mmr_select(docs: DataFrame, id_col: str, text_col: str, stop_words: tuple,
               k: int = DEFAULT_K, relevance_weight: float = DEFAULT_RELEVANCE_WEIGHT) -> DataFrame:
    """``id, pick, pos``: one row per MMR pick, ``pick`` 1-based."""
    sents = docs.select(F.col(id_col), split_sentences(text_col).alias("s"))
    picks = sents.select(id_col, mmr_udf(stop_words, k, relevance_weight)("s").alias("p"))
    return picks.select(id_col, F.posexplode("p").alias("pick", "pos")).select(
        id_col, (F.col("pick") + 1).cast("int").alias("pick"), F.col("pos").cast("int").alias("pos"))


def with_reduced_text(df: DataFrame, text_col: str, out: str, stop_words: tuple, k: int = DEFAULT_K,
                      max_chars: int = DEFAULT_MAX_CHARS,
                      relevance_weight: float = DEFAULT_RELEVANCE_WEIGHT) -> DataFrame:
    """Adds ``out``: the MMR-chosen sentences of ``text_col`` in original
    order, joined by a space and clipped to ``max_chars``.

    With at most ``k`` sentences all are kept and MMR does not run (its
    Python stage sees null). With no sentences, the text stripped at both
    ends (inner white space kept) and clipped; null gives ''. The sentence
    array and the picks are staged as columns, so the split runs once.
    """
    staged = df.withColumn("_sents", split_sentences(text_col))
    n = F.size("_sents")
    staged = staged.withColumn("_picks", mmr_udf(stop_words, k, relevance_weight)(F.when(n > k, F.col("_sents"))))
    chosen = F.when(n > k, F.transform(F.array_sort("_picks"), lambda i: F.get(F.col("_sents"), i))).otherwise(
        F.col("_sents"))
    fallback = clip_text(ustrip(F.coalesce(F.col(text_col), F.lit(""))), max_chars)
    reduced = F.when(n == 0, fallback).otherwise(clip_text(F.array_join(chosen, " "), max_chars))
    return staged.withColumn(out, reduced).drop("_sents", "_picks")


def with_lead_summary(df: DataFrame, text_col: str, out: str, k: int = DEFAULT_K,
                      max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """Adds ``out``: the first ``k`` sentences joined and clipped; the
    stripped, clipped text when there are no sentences; '' for null."""
    staged = df.withColumn("_sents", split_sentences(text_col))
    fallback = clip_text(ustrip(F.coalesce(F.col(text_col), F.lit(""))), max_chars)
    lead = F.when(F.size("_sents") == 0, fallback).otherwise(
        clip_text(F.array_join(F.slice("_sents", 1, k), " "), max_chars))
    return staged.withColumn(out, lead).drop("_sents")
