"""Classification jobs: the decision steps on cached texts, the catalogue
runs that fill the cache and classify, and the reports on their output.

A catalogue run has two actions. The first fills the summary cache and
writes it; the second reads the written cache back, builds the model text,
optionally reduces it, scores and decides, and replaces the classified
table through a staging folder. A scorer failure in the second action never
repeats the fetches of the first, and a rerun finds nothing to fetch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import cache as C
from quayside.operators import classify as K
from quayside.operators.sentences import with_reduced_text
from quayside.functions.text import sql_strip
from quayside.plans.cache import LATEST_CACHE_ENTRIES_SQL, attach_summaries_from, fill_summary_cache_at, model_text
from quayside.plans.catalogue import clean_and_export_at
from quayside.plans.common import RUN_TS, load, reread, stop_words, taxonomy, working_copy
from quayside.session import workspace
from quayside.sources.tables import (CATALOGUE_SCHEMA, CLASSIFIED_SCHEMA, read_or_empty, table_path,
                                     write_table)

CLASSIFIED_COLUMNS = CLASSIFIED_SCHEMA.fieldNames()


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latest_cache_entries(load(spark, base_dir, "summary_cache")).select("url", "summary")


def label_hypotheses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premise and hypothesis pairs of every classifiable cached text and every label."""
    return K.label_hypotheses(_documents(spark, base_dir), "url", "summary", taxonomy(spark, base_dir))


def gate_short_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which cached texts are too short to classify, with their sentinel result."""
    return K.gate_short_text(_documents(spark, base_dir), "url", "summary")


def keyword_label_logits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword hits and logits of every classifiable cached text per label."""
    return K.label_logits(_documents(spark, base_dir), "url", "summary", taxonomy(spark, base_dir))


def normalize_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Softmax of the keyword logits per text and label."""
    return K.label_scores(_documents(spark, base_dir), "url", "summary", taxonomy(spark, base_dir))


def top_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best label, its score and its lead over the second, per classifiable text."""
    return K.top_labels(_documents(spark, base_dir), "url", "summary", taxonomy(spark, base_dir))


def accept_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, label, final_label``: the top label kept only above both thresholds."""
    top = top_label(spark, base_dir)
    return top.select("url", "label", K.accepted_label(F.col("label"), F.col("score"), F.col("margin"))
                      .alias("final_label"))


def review_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, review_flag`` of every classifiable text by the first matching rule."""
    top = top_label(spark, base_dir)
    return top.select("url", K.review_flag(F.col("score"), F.col("margin")).alias("review_flag"))


def classify_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, score, margin, accepted label and flag of every cached text."""
    out = K.classify(_documents(spark, base_dir), "summary", taxonomy(spark, base_dir))
    return out.select("url", "label", "score", "margin", "final_label", "review_flag")


def classify_catalogue_at(spark: SparkSession, catalogue_path: str, cache_path: str, fetches: DataFrame,
                          tax: K.Taxonomy, output_path: str, run_ts: datetime,
                          stop: tuple | None = None, scorer=None) -> DataFrame:
    """One catalogue classification run; returns the classified table as written.

    With ``stop`` (a stop-word tuple) the model sees the TF-IDF and MMR
    reduction of title plus summary instead of the whole text.
    """
    fill_summary_cache_at(spark, catalogue_path, cache_path, fetches, run_ts)
    cache = reread(spark, cache_path, "summary_cache")
    catalogue = read_or_empty(spark, catalogue_path, CATALOGUE_SCHEMA)
    docs = C.attach_summaries(catalogue, cache)
    text = model_text(F.col("title"), F.col("summary"))
    if stop is not None:
        docs = with_reduced_text(docs.withColumn("_raw_text", text), "_raw_text", "model_text", stop)
        docs = docs.drop("_raw_text")
    else:
        docs = docs.withColumn("model_text", text)
    classified = K.classify(docs, "model_text", tax, scorer=scorer).select(*CLASSIFIED_COLUMNS)
    write_table(classified, output_path)
    return reread(spark, output_path, "classified")


def _run(spark: SparkSession, base_dir: str, reduced: bool, run_ts: datetime = RUN_TS,
         name: str = "classify") -> tuple:
    cache_path = working_copy(spark, base_dir, "summary_cache", name)
    output = cache_path.rsplit("/", 1)[0] + "/classified.parquet"
    stop = stop_words(spark, base_dir) if reduced else None
    out = classify_catalogue_at(spark, table_path(base_dir, "catalogue"), cache_path,
                                load(spark, base_dir, "publication_pages"), taxonomy(spark, base_dir),
                                output, run_ts, stop=stop)
    return out, output


def classify_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classified catalogue of one run, as written."""
    return _run(spark, base_dir, reduced=False)[0]


def classify_catalogue_reduced(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classified catalogue of one run whose model text is MMR-reduced."""
    return _run(spark, base_dir, reduced=True)[0]


def resume_classify_catalogue(spark: SparkSession, base_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """A run restarted after its cache was written: nothing is fetched again
    and the result equals that of an uninterrupted run."""
    cache_path = working_copy(spark, base_dir, "summary_cache", "resume")
    catalogue_path = table_path(base_dir, "catalogue")
    fetches = load(spark, base_dir, "publication_pages")
    fill_summary_cache_at(spark, catalogue_path, cache_path, fetches, run_ts)
    output = cache_path.rsplit("/", 1)[0] + "/classified.parquet"
    return classify_catalogue_at(spark, catalogue_path, cache_path, fetches, taxonomy(spark, base_dir),
                                 output, run_ts)


def classify_rows(rows: DataFrame, cache: DataFrame, fetches: DataFrame, tax: K.Taxonomy, scorer=None) -> DataFrame:
    """Classify any table of publications that has URLs, titles or both; nothing is stored.

    Without a ``title`` column every title counts as '', and without a ``url`` column
    no page text is attached.
    """
    title = F.col("title") if "title" in rows.columns else F.lit("")
    docs = attach_summaries_from(rows, cache, fetches).withColumn("model_text", model_text(title, F.col("summary")))
    return K.classify(docs, "model_text", tax, scorer=scorer)


def classify_uncatalogued_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publications that were fetched but never catalogued, classified by their page text alone."""
    fetches = load(spark, base_dir, "publication_pages")
    urls = fetches.select("url").distinct().join(load(spark, base_dir, "catalogue").select("url"), "url", "left_anti")
    return classify_rows(urls, load(spark, base_dir, "summary_cache"), fetches, taxonomy(spark, base_dir))


def classify_title_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue's titles classified as a list without URLs, so without page text."""
    return classify_rows(load(spark, base_dir, "catalogue").drop("url"), load(spark, base_dir, "summary_cache"),
                         load(spark, base_dir, "publication_pages"), taxonomy(spark, base_dir))


def final_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share per accepted label, every taxonomy label and 'Unclassified' present."""
    classified = classify_catalogue(spark, base_dir)
    tax = taxonomy(spark, base_dir)
    labels = spark.createDataFrame([(x,) for x in (*tax.labels, K.UNCLASSIFIED)], "final_label string")
    counts = classified.groupBy("final_label").agg(F.count(F.lit(1)).alias("rows"))
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    # One row per label: the total is a window over that small result.
    out = labels.join(counts, "final_label", "left").select("final_label", rows.alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return out.select("final_label", "rows",
                      F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0)).alias("share"))


def review_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and accepted rows per review flag, all five flags present."""
    classified = classify_catalogue(spark, base_dir)
    flags = spark.createDataFrame([(x,) for x in K.ALL_FLAGS], "review_flag string")
    counts = classified.groupBy("review_flag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("final_label") != K.UNCLASSIFIED).cast("long")).alias("accepted"))
    return flags.join(counts, "review_flag", "left").select(
        "review_flag", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"))


def review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified rows a person must review, with the reason and the raw guess."""
    classified = classify_catalogue(spark, base_dir)
    return classified.where(F.col("review_flag") != K.FLAG_OK).select(
        "url", "title", "label", "score", "margin", "review_flag")


def model_text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length profile of the model text per review flag."""
    classified = classify_catalogue(spark, base_dir)
    n = F.length("model_text")
    return classified.groupBy("review_flag").agg(
        F.count(F.lit(1)).alias("rows"), F.min(n).cast("int").alias("min_chars"),
        F.max(n).cast("int").alias("max_chars"), F.avg(n).alias("avg_chars"),
        F.sum((n > 2000).cast("long")).alias("over_2000"))


def clean_and_export_classified(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classified table right-stripped and exported as Parquet and CSV;
    the classified table itself is left as written."""
    _, classified_path = _run(spark, base_dir, reduced=False, name="export")
    folder = workspace(spark, "export-classified")
    return clean_and_export_at(spark, classified_path, CLASSIFIED_SCHEMA,
                               f"{folder}/classified_clean.parquet", f"{folder}/classified_clean.csv")


# DuckDB statements of the same results, over the tables as views ------------

GATED_DOCUMENTS_SQL = f"""
SELECT url, summary, (summary IS NULL OR length({sql_strip('summary')}) < 5) AS gated
FROM ({LATEST_CACHE_ENTRIES_SQL})
"""

GATE_SHORT_TEXT_SQL = f"""
SELECT url, gated,
       CASE WHEN gated THEN 'Unclassified' END AS label,
       CASE WHEN gated THEN CAST(0 AS FLOAT) END AS score,
       CASE WHEN gated THEN CAST(0 AS FLOAT) END AS margin,
       CASE WHEN gated THEN 'Unclassified' END AS final_label,
       CASE WHEN gated THEN 'REVIEW_EMPTY' END AS review_flag
FROM ({GATED_DOCUMENTS_SQL})
"""

LABEL_HYPOTHESES_SQL = f"""
SELECT d.url, t.label_idx, t.label, d.summary AS premise,
       replace('{K.HYPOTHESIS_TEMPLATE}', '{{}}', t.label) AS hypothesis
FROM ({GATED_DOCUMENTS_SQL}) d CROSS JOIN taxonomy t WHERE NOT d.gated
"""

KEYWORD_LABEL_LOGITS_SQL = f"""
WITH d AS (SELECT url, summary FROM ({GATED_DOCUMENTS_SQL}) WHERE NOT gated),
tok AS (SELECT url, unnest(regexp_extract_all(lower(summary), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS t FROM d),
kw AS (SELECT DISTINCT label_idx, lower(k) AS k FROM (SELECT label_idx, unnest(keywords) AS k FROM taxonomy)),
h AS (SELECT tok.url, kw.label_idx, count(*) AS hits FROM tok JOIN kw ON tok.t = kw.k GROUP BY 1, 2)
SELECT d.url, t.label_idx, CAST(coalesce(h.hits, 0) AS INTEGER) AS hits, ln(1 + coalesce(h.hits, 0)) AS logit
FROM d CROSS JOIN taxonomy t LEFT JOIN h ON h.url = d.url AND h.label_idx = t.label_idx
"""

NORMALIZE_SCORES_SQL = f"""
WITH l AS ({KEYWORD_LABEL_LOGITS_SQL}),
e AS (SELECT url, label_idx, exp(logit - max(logit) OVER (PARTITION BY url)) AS e FROM l)
SELECT url, label_idx, e / sum(e) OVER (PARTITION BY url) AS score FROM e
"""

TOP_LABEL_SQL = f"""
WITH s AS ({NORMALIZE_SCORES_SQL}),
r AS (SELECT s.url, t.label, s.score,
             row_number() OVER (PARTITION BY s.url ORDER BY round(s.score, 9) DESC, s.label_idx) AS rk
      FROM s JOIN taxonomy t ON s.label_idx = t.label_idx)
SELECT a.url, a.label, a.score, CASE WHEN b.score IS NULL THEN a.score ELSE a.score - b.score END AS margin
FROM r a LEFT JOIN r b ON a.url = b.url AND b.rk = 2 WHERE a.rk = 1
"""

ACCEPT_LABEL_SQL = f"""
SELECT url, label,
       CASE WHEN round(score, 9) >= 0.30 AND round(margin, 9) >= 0.05 THEN label ELSE 'Unclassified' END
         AS final_label
FROM ({TOP_LABEL_SQL})
"""

REVIEW_FLAGS_SQL = f"""
SELECT url,
       CASE WHEN round(score, 9) < 0.20 THEN 'REVIEW_LOW_SCORE'
            WHEN round(score, 9) < 0.30 THEN 'REVIEW_SCORE_BELOW_THRESHOLD'
            WHEN round(margin, 9) < 0.02 THEN 'REVIEW_LOW_MARGIN'
            ELSE 'OK' END AS review_flag
FROM ({TOP_LABEL_SQL})
"""

CLASSIFY_TEXTS_SQL = f"""
WITH g AS ({GATED_DOCUMENTS_SQL}), t AS ({TOP_LABEL_SQL})
SELECT g.url,
       CASE WHEN g.gated THEN 'Unclassified' ELSE t.label END AS label,
       CAST(CASE WHEN g.gated THEN 0 ELSE t.score END AS FLOAT) AS score,
       CAST(CASE WHEN g.gated THEN 0 ELSE t.margin END AS FLOAT) AS margin,
       CASE WHEN g.gated THEN 'Unclassified'
            WHEN round(t.score, 9) >= 0.30 AND round(t.margin, 9) >= 0.05 THEN t.label
            ELSE 'Unclassified' END AS final_label,
       CASE WHEN g.gated THEN 'REVIEW_EMPTY'
            WHEN round(t.score, 9) < 0.20 THEN 'REVIEW_LOW_SCORE'
            WHEN round(t.score, 9) < 0.30 THEN 'REVIEW_SCORE_BELOW_THRESHOLD'
            WHEN round(t.margin, 9) < 0.02 THEN 'REVIEW_LOW_MARGIN'
            ELSE 'OK' END AS review_flag
FROM g LEFT JOIN t ON g.url = t.url
"""
