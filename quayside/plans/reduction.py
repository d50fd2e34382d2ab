"""Extractive reduction jobs over cached page texts: sentences, TF-IDF,
relevance, similarity, MMR choice and the reduced texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import RE2_WHITESPACE_CLASS, sql_strip
from quayside.functions.text import clip_text as clip
from quayside.operators import cache as C
from quayside.operators import sentences as S
from quayside.plans.cache import LATEST_CACHE_ENTRIES_SQL
from quayside.plans.common import load, stop_words


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latest_cache_entries(load(spark, base_dir, "summary_cache")).select("url", "summary")


def _sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sentence_rows(_documents(spark, base_dir), "url", "summary")


def _weights(spark: SparkSession, base_dir: str) -> DataFrame:
    terms = S.sentence_terms(_sentences(spark, base_dir), "url", stop_words(spark, base_dir))
    return S.sentence_tfidf(terms, "url")


def split_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, pos, sentence``: ordered, distinct sentences of each cached text."""
    return _sentences(spark, base_dir).select("url", "pos", "sentence")


def sentence_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, pos, term, tf``: unigram and bigram counts after stop-word removal."""
    terms = S.sentence_terms(_sentences(spark, base_dir), "url", stop_words(spark, base_dir))
    return terms.select("url", "pos", "term", "tf")


def sentence_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, pos, term, weight``: per-document smoothed, L2-normalised TF-IDF."""
    return _weights(spark, base_dir).select("url", "pos", "term", "weight")


def centroid_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, pos, relevance``: cosine of each sentence to its document's centroid."""
    sents = _sentences(spark, base_dir)
    terms = S.sentence_terms(sents, "url", stop_words(spark, base_dir))
    return S.centroid_relevance(sents, S.sentence_tfidf(terms, "url"), "url")


def sentence_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, pos_a, pos_b, similarity`` for sentence pairs sharing a term."""
    return S.sentence_similarity(_weights(spark, base_dir), "url")


def mmr_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, pick, pos``: greedy MMR picks of each cached text."""
    return S.mmr_select(_documents(spark, base_dir), "url", "summary", stop_words(spark, base_dir))


def lead_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, reduced``: the first eight sentences, clipped to 1,500 characters."""
    return S.with_lead_summary(_documents(spark, base_dir), "summary", "reduced").select("url", "reduced")


def reduce_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """``url, reduced``: the MMR-chosen sentences in order, clipped to 1,500 characters."""
    stop = stop_words(spark, base_dir)
    return S.with_reduced_text(_documents(spark, base_dir), "summary", "reduced", stop).select("url", "reduced")


def clip_text(spark: SparkSession, base_dir: str, max_chars: int = 1500) -> DataFrame:
    """``url, clipped``: each cached text cut to ``max_chars`` without a partial last word."""
    return _documents(spark, base_dir).select("url", clip("summary", max_chars).alias("clipped"))


# DuckDB statements of the same results, over the tables as views ------------

SPLIT_SENTENCES_SQL = f"""
WITH e AS ({LATEST_CACHE_ENTRIES_SQL}),
c AS (SELECT url, {sql_strip(f"regexp_replace(summary, '{RE2_WHITESPACE_CLASS}+', ' ', 'g')")} AS t FROM e),
m AS (SELECT url, string_split(regexp_replace(t, '[.!?] ([A-Z])', chr(31) || '\\1', 'g'), chr(31)) AS parts
      FROM c),
p AS (SELECT url, trim(unnest(parts)) AS piece, unnest(range(len(parts))) AS i FROM m),
f AS (SELECT url, piece, min(i) AS i FROM p WHERE length(piece) >= 25 GROUP BY url, piece)
SELECT url, CAST(row_number() OVER (PARTITION BY url ORDER BY i) - 1 AS INTEGER) AS pos, piece AS sentence
FROM f
"""

SENTENCE_TERMS_SQL = f"""
WITH s AS ({SPLIT_SENTENCES_SQL}),
tk AS (SELECT url, pos, regexp_extract_all(lower(sentence), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS toks FROM s),
tok AS (SELECT url, pos, unnest(toks) AS t, unnest(range(len(toks))) AS k FROM tk),
kept AS (SELECT url, pos, t, row_number() OVER (PARTITION BY url, pos ORDER BY k) AS r FROM tok
         WHERE t NOT IN (SELECT lower(word) FROM stop_words)),
terms AS (SELECT url, pos, t AS term FROM kept
          UNION ALL
          SELECT a.url, a.pos, a.t || ' ' || b.t FROM kept a
          JOIN kept b ON a.url = b.url AND a.pos = b.pos AND b.r = a.r + 1)
SELECT url, pos, term, CAST(count(*) AS INTEGER) AS tf FROM terms GROUP BY url, pos, term
"""

SENTENCE_TFIDF_SQL = f"""
WITH s AS ({SPLIT_SENTENCES_SQL}), t AS ({SENTENCE_TERMS_SQL}),
n AS (SELECT url, count(*) AS n FROM s GROUP BY url),
df AS (SELECT url, term, count(*) AS df FROM t GROUP BY url, term),
raw AS (SELECT t.url, t.pos, t.term, t.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw
        FROM t JOIN n ON t.url = n.url JOIN df ON t.url = df.url AND t.term = df.term)
SELECT url, pos, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY url, pos)) AS weight FROM raw
"""

CENTROID_RELEVANCE_SQL = f"""
WITH s AS ({SPLIT_SENTENCES_SQL}), w AS ({SENTENCE_TFIDF_SQL}),
n AS (SELECT url, count(*) AS n FROM s GROUP BY url),
c AS (SELECT w.url, w.term, sum(w.weight) / any_value(n.n) AS c FROM w JOIN n ON w.url = n.url
      GROUP BY w.url, w.term),
cn AS (SELECT url, sqrt(sum(c * c)) AS cn FROM c GROUP BY url),
d AS (SELECT w.url, w.pos, sum(w.weight * c.c) AS dot, sqrt(sum(w.weight * w.weight)) AS sn
      FROM w JOIN c ON w.url = c.url AND w.term = c.term GROUP BY w.url, w.pos)
SELECT s.url, s.pos,
       coalesce(CASE WHEN cn.cn > 0 AND d.sn > 0 THEN d.dot / (cn.cn * d.sn) ELSE 0 END, 0.0) AS relevance
FROM s LEFT JOIN d ON s.url = d.url AND s.pos = d.pos LEFT JOIN cn ON s.url = cn.url
"""

SENTENCE_SIMILARITY_SQL = f"""
WITH w AS ({SENTENCE_TFIDF_SQL})
SELECT a.url, a.pos AS pos_a, b.pos AS pos_b, sum(a.weight * b.weight) AS similarity
FROM w a JOIN w b ON a.url = b.url AND a.term = b.term AND a.pos < b.pos
GROUP BY a.url, a.pos, b.pos
"""


def _sql_clip(expr: str, max_chars: int) -> str:
    return (f"CASE WHEN length({expr}) <= {max_chars} THEN {expr} "
            f"ELSE regexp_replace(substr({expr}, 1, {max_chars}), ' [^ ]*$', '') END")


CLIP_TEXT_SQL = f"""
SELECT url, {_sql_clip('summary', 1500)} AS clipped FROM ({LATEST_CACHE_ENTRIES_SQL})
"""

LEAD_SUMMARY_SQL = f"""
WITH e AS ({LATEST_CACHE_ENTRIES_SQL}), s AS ({SPLIT_SENTENCES_SQL}),
j AS (SELECT url, string_agg(sentence, ' ' ORDER BY pos) AS lead FROM s WHERE pos < 8 GROUP BY url),
x AS (SELECT e.url, coalesce(j.lead, {sql_strip("coalesce(e.summary, '')")}) AS t
      FROM e LEFT JOIN j ON e.url = j.url)
SELECT url, {_sql_clip('t', 1500)} AS reduced FROM x
"""


def _mmr_sql(k: int, relevance_weight: float) -> str:
    """Greedy MMR unrolled into ``k`` steps: each step scores the unpicked
    sentences against those picked so far and keeps the best (ties: lowest pos)."""
    lam = relevance_weight
    parts = [
        f"rel AS ({CENTROID_RELEVANCE_SQL})",
        f"pairs AS ({SENTENCE_SIMILARITY_SQL})",
        "sim AS (SELECT url, pos_a AS a, pos_b AS b, similarity AS s FROM pairs "
        "UNION ALL SELECT url, pos_b, pos_a, similarity FROM pairs)",
        "p1 AS (SELECT url, pos, 1 AS pick FROM (SELECT url, pos, row_number() OVER "
        "(PARTITION BY url ORDER BY round(relevance, 9) DESC, pos) AS rn FROM rel) WHERE rn = 1)",
        "picked1 AS (SELECT * FROM p1)",
    ]
    for step in range(2, k + 1):
        prev = f"picked{step - 1}"
        parts.append(
            f"c{step} AS (SELECT r.url, r.pos, round({lam} * r.relevance - {1 - lam} * coalesce(m.red, 0), 9) AS score "
            f"FROM rel r LEFT JOIN (SELECT s.url, s.a AS pos, max(s.s) AS red FROM sim s JOIN {prev} p "
            f"ON s.url = p.url AND s.b = p.pos GROUP BY s.url, s.a) m ON m.url = r.url AND m.pos = r.pos "
            f"WHERE NOT EXISTS (SELECT 1 FROM {prev} p WHERE p.url = r.url AND p.pos = r.pos))")
        parts.append(
            f"p{step} AS (SELECT url, pos, {step} AS pick FROM (SELECT url, pos, row_number() OVER "
            f"(PARTITION BY url ORDER BY score DESC, pos) AS rn FROM c{step}) WHERE rn = 1)")
        parts.append(f"picked{step} AS (SELECT * FROM {prev} UNION ALL SELECT * FROM p{step})")
    return "WITH " + ",\n".join(parts) + f"\nSELECT url, CAST(pick AS INTEGER) AS pick, pos FROM picked{k}"


MMR_SELECT_SQL = _mmr_sql(8, 0.7)

REDUCE_TEXT_SQL = f"""
WITH e AS ({LATEST_CACHE_ENTRIES_SQL}), s AS ({SPLIT_SENTENCES_SQL}), m AS ({MMR_SELECT_SQL}),
j AS (SELECT s.url, string_agg(s.sentence, ' ' ORDER BY s.pos) AS chosen
      FROM s JOIN m ON s.url = m.url AND s.pos = m.pos GROUP BY s.url),
x AS (SELECT e.url, coalesce(j.chosen, {sql_strip("coalesce(e.summary, '')")}) AS t
      FROM e LEFT JOIN j ON e.url = j.url)
SELECT url, {_sql_clip('t', 1500)} AS reduced FROM x
"""
