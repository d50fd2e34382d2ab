"""Zero-shot style classification of texts into a fixed set of labels.

A scorer turns a text column into an ``array<double>`` of logits, one per
label in ``label_idx`` order. The decision steps (softmax, top two labels,
acceptance, review flag) are built-in array expressions, so they stay inside
generated code. Texts that are null or shorter than ``min_chars`` after
stripping skip the scorer and get the empty-text sentinel.

The taxonomy is a small, fixed dimension table; it is turned into a literal
array once per query, after checking its size, instead of being joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import tokens, ustrip

UNCLASSIFIED = "Unclassified"
FLAG_OK = "OK"
FLAG_EMPTY = "REVIEW_EMPTY"
FLAG_LOW_SCORE = "REVIEW_LOW_SCORE"
FLAG_BELOW_THRESHOLD = "REVIEW_SCORE_BELOW_THRESHOLD"
FLAG_LOW_MARGIN = "REVIEW_LOW_MARGIN"
ALL_FLAGS = (FLAG_OK, FLAG_EMPTY, FLAG_LOW_SCORE, FLAG_BELOW_THRESHOLD, FLAG_LOW_MARGIN)

# Entailment hypothesis per label; "{}" is replaced by the label name.
HYPOTHESIS_TEMPLATE = "This GOV.UK document relates to {}."

# Scores and margins are compared after rounding to this many decimals, so
# that values a float rounding step away from a threshold decide the same way
# everywhere.
DECISION_DECIMALS = 9


@dataclass(frozen=True)
class Thresholds:
    min_score: float = 0.30
    min_margin: float = 0.05
    low_score: float = 0.20
    low_margin: float = 0.02
    min_chars: int = 5


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Taxonomy:
    """Labels in ``label_idx`` order with their keywords."""

    label_idx: tuple
    labels: tuple
    keywords: tuple

    @staticmethod
    def from_table(taxonomy: DataFrame) -> "Taxonomy":
        rows = taxonomy.select("label_idx", "label", "keywords").collect()
        rows = sorted(rows, key=lambda r: r["label_idx"])
        return Taxonomy(
            tuple(int(r["label_idx"]) for r in rows),
            tuple(r["label"] for r in rows),
            tuple(tuple(r["keywords"] or ()) for r in rows),
        )

    def __len__(self):
        return len(self.labels)

    def labels_column(self) -> Column:
        return F.array(*[F.lit(x) for x in self.labels])

    def idx_column(self) -> Column:
        return F.array(*[F.lit(x) for x in self.label_idx])


# Scorers ---------------------------------------------------------------------


def _member_of(words: Column):
    return lambda t: F.array_contains(words, t)


class KeywordScorer:
    """Stand-in scorer: logit = ln(1 + number of tokens equal to one of the
    label's keywords). Tokens are lowercase runs of two or more letters,
    digits or underscores; every occurrence counts.

    Scorers work in two projections: ``prepare`` turns the text into the
    scorer's input (here the token array, computed once per row) and
    ``logits`` maps that input to ``array<double>`` in ``label_idx`` order.
    """

    def __init__(self, taxonomy: Taxonomy):
        self.taxonomy = taxonomy

    def prepare(self, text: Column) -> Column:
        return tokens(text)

    def hits(self, toks: Column) -> Column:
        per_label = []
        for kws in self.taxonomy.keywords:
            kw_arr = F.array(*[F.lit(k.lower()) for k in kws]) if kws else F.array().cast("array<string>")
            per_label.append(F.size(F.filter(toks, _member_of(kw_arr))))
        return F.array(*per_label)

    def logits(self, toks: Column) -> Column:
        return F.transform(self.hits(toks), lambda h: F.log1p(h.cast("double")))


def with_logits(df: DataFrame, text: Column, scorer, out: str = "_logits") -> DataFrame:
    """Adds the scorer's logits for ``text`` (null text gives null logits).

    The scorer input is staged in its own column first so that Catalyst
    keeps it as one computed value instead of inlining it per label.
    """
    return (
        df.withColumn("_scorer_in", scorer.prepare(text))
        .withColumn(out, scorer.logits(F.col("_scorer_in")))
        .drop("_scorer_in")
    )


# Decision steps ----------------------------------------------------------------


def softmax(logits: Column) -> Column:
    """Single-label normalisation: exp(logit) / sum of exp over the labels."""
    m = F.array_max(logits)
    e = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def top_two(scores: Column, taxonomy: Taxonomy) -> Column:
    """Struct ``label, score, margin`` of the best label.

    Labels are ordered by score rounded to 9 decimals, descending, then by
    ``label_idx``; margin is the best score minus the second best (the score
    itself when there is a single label).
    """
    n = len(taxonomy)
    idx = taxonomy.idx_column()
    names = taxonomy.labels_column()
    ranked = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.struct(
            (-F.round(F.get(scores, i), DECISION_DECIMALS)).alias("key"),
            F.get(idx, i).alias("label_idx"),
            F.get(names, i).alias("label"),
            F.get(scores, i).alias("score"),
        ),
    ))
    first = F.get(ranked, 0)
    second = F.get(ranked, 1)
    margin = F.when(second.isNull(), first["score"]).otherwise(first["score"] - second["score"])
    return F.struct(first["label"].alias("label"), first["score"].alias("score"), margin.alias("margin"))


def accepted_label(label: Column, score: Column, margin: Column,
                   th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """The label when score >= min_score and margin >= min_margin, else 'Unclassified'."""
    s = F.round(score, DECISION_DECIMALS)
    m = F.round(margin, DECISION_DECIMALS)
    return F.when((s >= th.min_score) & (m >= th.min_margin), label).otherwise(F.lit(UNCLASSIFIED))


def review_flag(score: Column, margin: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """First matching rule: low score, score below threshold, low margin, else OK.

    A rejected label whose margin lies in [low_margin, min_margin) is OK: it
    is not accepted, yet not sent for review either.
    """
    s = F.round(score, DECISION_DECIMALS)
    m = F.round(margin, DECISION_DECIMALS)
    return (
        F.when(s < th.low_score, F.lit(FLAG_LOW_SCORE))
        .when(s < th.min_score, F.lit(FLAG_BELOW_THRESHOLD))
        .when(m < th.low_margin, F.lit(FLAG_LOW_MARGIN))
        .otherwise(F.lit(FLAG_OK))
    )


def is_gated(text: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Too short to classify: null, or under ``min_chars`` characters once stripped."""
    return text.isNull() | (F.length(ustrip(text)) < th.min_chars)


PREDICTION_FIELDS = ("label", "score", "margin", "final_label", "review_flag")


def with_decision(df: DataFrame, logits_col: str, taxonomy: Taxonomy) -> DataFrame:
    """Adds ``_scores`` (softmax of the logits) and ``_top`` (best label,
    score, margin) as separate projections, each array computed once."""
    return (
        df.withColumn("_scores", softmax(F.col(logits_col)))
        .withColumn("_top", top_two(F.col("_scores"), taxonomy))
    )


def classify(df: DataFrame, text_col: str, taxonomy: Taxonomy, scorer=None,
             th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Append ``label, score, margin, final_label, review_flag`` to every row.

    The raw top label is kept even when rejected; ``final_label`` carries the
    decision. Score and margin are decided as doubles and stored as float.
    Gated texts get ('Unclassified', 0, 0, 'Unclassified', 'REVIEW_EMPTY'), and
    the scorer sees null for them, so a Python scorer can skip them cheaply.
    """
    scorer = scorer or KeywordScorer(taxonomy)
    text = F.col(text_col)
    gated = is_gated(text, th)
    staged = df.withColumn("_gated", gated)
    staged = with_logits(staged, F.when(~F.col("_gated"), text), scorer)
    staged = with_decision(staged, "_logits", taxonomy)
    label, score, margin = F.col("_top.label"), F.col("_top.score"), F.col("_top.margin")
    g = F.col("_gated")
    return staged.select(
        *[F.col(c) for c in df.columns],
        F.when(g, F.lit(UNCLASSIFIED)).otherwise(label).alias("label"),
        F.when(g, F.lit(0.0)).otherwise(score).cast(T.FloatType()).alias("score"),
        F.when(g, F.lit(0.0)).otherwise(margin).cast(T.FloatType()).alias("margin"),
        F.when(g, F.lit(UNCLASSIFIED)).otherwise(accepted_label(label, score, margin, th)).alias("final_label"),
        F.when(g, F.lit(FLAG_EMPTY)).otherwise(review_flag(score, margin, th)).alias("review_flag"),
    )


# Relational views of the steps ---------------------------------------------------


def gate_short_text(docs: DataFrame, id_col: str, text_col: str,
                    th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``id, gated`` plus the sentinel columns for gated rows (null otherwise)."""
    gated = is_gated(F.col(text_col), th)
    return docs.select(
        F.col(id_col),
        gated.alias("gated"),
        F.when(gated, F.lit(UNCLASSIFIED)).alias("label"),
        F.when(gated, F.lit(0.0)).cast(T.FloatType()).alias("score"),
        F.when(gated, F.lit(0.0)).cast(T.FloatType()).alias("margin"),
        F.when(gated, F.lit(UNCLASSIFIED)).alias("final_label"),
        F.when(gated, F.lit(FLAG_EMPTY)).alias("review_flag"),
    )


def label_hypotheses(docs: DataFrame, id_col: str, text_col: str, taxonomy: Taxonomy,
                     template: str = HYPOTHESIS_TEMPLATE,
                     th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One (premise, hypothesis) pair per ungated document and label.

    Only the label names enter the hypothesis; keywords are not used. The
    pairs are generated from the literal label array, not by a join.
    """
    pairs = F.arrays_zip(
        taxonomy.idx_column().alias("label_idx"),
        taxonomy.labels_column().alias("label"),
    )
    return (
        docs.where(~is_gated(F.col(text_col), th))
        .select(F.col(id_col), F.col(text_col).alias("premise"), F.explode(pairs).alias("p"))
        .select(
            id_col,
            F.col("p.label_idx").alias("label_idx"),
            F.col("p.label").alias("label"),
            "premise",
            F.replace(F.lit(template), F.lit("{}"), F.col("p.label")).alias("hypothesis"),
        )
    )


def _explode_per_label(df: DataFrame, id_col: str, taxonomy: Taxonomy, **arrays) -> DataFrame:
    zipped = F.arrays_zip(taxonomy.idx_column().alias("label_idx"),
                          *[F.col(c).alias(name) for name, c in arrays.items()])
    return df.select(F.col(id_col), F.explode(zipped).alias("z")).select(
        id_col, F.col("z.label_idx").alias("label_idx"), *[F.col(f"z.{name}").alias(name) for name in arrays])


def label_logits(docs: DataFrame, id_col: str, text_col: str, taxonomy: Taxonomy,
                 th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``id, label_idx, hits, logit`` for every ungated document and label (keyword scorer)."""
    scorer = KeywordScorer(taxonomy)
    staged = (
        docs.where(~is_gated(F.col(text_col), th))
        .withColumn("_tokens", scorer.prepare(F.col(text_col)))
        .withColumn("_hits", scorer.hits(F.col("_tokens")))
    )
    return _explode_per_label(staged, id_col, taxonomy, hits="_hits").select(
        id_col, "label_idx", F.col("hits").cast("int").alias("hits"),
        F.log1p(F.col("hits").cast("double")).alias("logit"))


def label_scores(docs: DataFrame, id_col: str, text_col: str, taxonomy: Taxonomy,
                 scorer=None, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``id, label_idx, score``: the softmax of the logits per document."""
    scorer = scorer or KeywordScorer(taxonomy)
    staged = with_logits(docs.where(~is_gated(F.col(text_col), th)), F.col(text_col), scorer)
    staged = staged.withColumn("_scores", softmax(F.col("_logits")))
    return _explode_per_label(staged, id_col, taxonomy, score="_scores")


def top_labels(docs: DataFrame, id_col: str, text_col: str, taxonomy: Taxonomy,
               scorer=None, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """``id, label, score, margin`` (doubles) of every ungated document."""
    scorer = scorer or KeywordScorer(taxonomy)
    staged = with_logits(docs.where(~is_gated(F.col(text_col), th)), F.col(text_col), scorer)
    staged = with_decision(staged, "_logits", taxonomy)
    return staged.select(F.col(id_col), F.col("_top.label").alias("label"),
                         F.col("_top.score").alias("score"), F.col("_top.margin").alias("margin"))
