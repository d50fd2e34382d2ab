"""Judge document quality from the text and from the site that it comes from.

A classifier on text statistics gives each document its own evidence. Hierarchical
empirical Bayes then draws each level towards the one above it: hosts towards the whole
corpus, paths towards their host, and documents towards the other documents of their path.
How strongly follows from the spread at that level beyond what chance explains, so sites with
few documents say little, and a document alone on its site is drawn towards the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.batches import find_words, mixed, slices, word_runs
from quayside.llm.logistic import Logistic, fit
from quayside.llm.storage import stored

N_FEATURES = 8
UPPER = np.array([65 <= c <= 90 for c in range(256)])
DIGIT = np.array([48 <= c <= 57 for c in range(256)])
SIGN = np.array([33 <= c < 127 and not chr(c).isalnum() and c not in b".,'-\"" for c in range(256)])


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """Statistics per text; the first is the logarithm of its number of words."""
    words = find_words(texts)
    hashes, owners = words.hashes(), words.owners()
    sizes = np.diff(words.starts)
    per_word, per_byte = np.maximum(1, sizes), np.maximum(1, words.sums(words.data > 32))

    def distinct(runs: np.ndarray, inside: np.ndarray) -> np.ndarray:
        keys = np.unique(mixed(runs[inside]) & ~np.uint64(0xFFFFFF) | owners[:len(runs)][inside].astype(np.uint64))
        return np.bincount((keys & np.uint64(0xFFFFFF)).astype(np.int64), minlength=len(sizes))

    pairs = word_runs(hashes, 2)
    return np.column_stack((
        np.log1p(sizes), words.sums(SIGN[words.data]) / per_word, words.sums(UPPER[words.data]) / per_byte,
        words.sums(DIGIT[words.data]) / per_byte, np.log(per_byte / per_word),
        distinct(hashes, np.ones(len(hashes), bool)) / np.maximum(1, per_word ** 0.9),
        distinct(pairs, owners[1:] == owners[:-1]) / per_word, words.sums(words.data == 10) / per_word))


def train(sample: DataFrame) -> Logistic:
    """Fit the text classifier on a bounded sample with ``text`` and ``label`` (1: good)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    rows = (sample.select(F.col("text").cast("binary").alias("text"), F.col("label").cast("int").alias("label"))
            .mapInArrow(read, "x array<double>, label int").toArrow())
    return fit(np.array(rows.column("x").to_pylist()).reshape(rows.num_rows, N_FEATURES), rows.column("label").to_numpy())


def with_evidence(docs: DataFrame, model: Logistic, text_col: str = "text") -> DataFrame:
    """(row, text, own): the other columns, the text, and the log-odds that it is good, null without words."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = text_features(batch.column("text").to_pylist())
            odds = np.clip(model.odds(found), -12, 12)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"),
                                              pa.array(odds, mask=found[:, 0] == 0)], ["row", "text", "own"])

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(rest.alias("row"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(judge, T.StructType([*rows.schema, T.StructField("own", T.DoubleType())]))


class Shrinkage(NamedTuple):
    """The corpus' share of good documents, and how strongly each level is drawn towards the one above.

    ``host`` and ``path`` are in documents, ``document`` is a share of the score.
    """

    overall: float
    host: float
    path: float
    document: float


def shrunk(good: Column, n: Column, parent: Column, weight: float) -> Column:
    """Share of good documents in a group, with ``weight`` further documents that are like the parent."""
    return (good + F.lit(weight) * parent) / (n + F.lit(weight))


def parent_weight(groups: DataFrame, parent: Column) -> float:
    """How many documents the parent is worth, from how far the groups lie apart (the method of moments)."""
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - parent, 2)).alias("spread"),
        F.sum(parent * (1 - parent)).alias("chance"), F.sum(parent * (1 - parent) * F.col("n")).alias("most")).first()
    beyond = (row["spread"] or 0.0) - (row["chance"] or 0.0)
    room = (row["most"] or 0.0) - (row["chance"] or 0.0)
    share = min(1.0, max(1e-4, beyond / room)) if room > 0 else 1e-4
    return max(1.0, 1 / share - 1)


def site_counts(judged: DataFrame) -> tuple[DataFrame, Shrinkage]:
    """Documents and good ones of every (host, path) and its host, from rows with a probability ``p``."""
    paths = stored(judged.groupBy("host", "path").agg(F.count("p").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p"))
                                                      .alias("squares")).where("n > 0"), "paths")
    hosts = stored(paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good")), "hosts")
    n, good, squares = (x or 0.0 for x in paths.agg(F.sum("n"), F.sum("good"), F.sum("squares")).first())
    overall = good / n if n else 0.5
    host = parent_weight(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good")), F.lit(overall))
    known = hosts.withColumnRenamed("host", "h")
    joined = stored(paths.join(known, F.col("host").eqNullSafe(F.col("h"))).drop("h", "squares"), "path-counts")
    path = parent_weight(joined, shrunk(F.col("host_good"), F.col("host_n"), F.lit(overall), host))
    # A probability p leaves the variance p * (1 - p) open; the text tells the rest of it.
    variance = n * overall * (1 - overall)
    return joined, Shrinkage(overall, host, path, (good - squares) / variance if variance > 0 else 0.0)


def _decided(judged: DataFrame, threshold: float) -> DataFrame:
    """Add ``host_share``, ``path_share``, ``score`` and ``kept`` to rows with host, path and own."""
    chance = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("own")))
    counts, by = site_counts(judged.select("host", "path", chance.alias("p")))
    counts = counts.withColumnsRenamed({"host": "h", "path": "q"})
    joined = judged.join(counts, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q")), "left")
    # A document is no evidence for itself.
    p, one = F.coalesce(chance, F.lit(0.0)), F.col("own").isNotNull().cast("int")
    joined = joined.withColumn("host_share", shrunk(F.col("host_good") - p, F.col("host_n") - one, F.lit(by.overall), by.host))
    joined = joined.withColumn("path_share", shrunk(F.col("good") - p, F.col("n") - one, F.col("host_share"), by.path))
    score = F.coalesce((1 - by.document) * chance + by.document * F.col("path_share"), F.lit(0.0))
    return joined.withColumn("score", score).withColumn("kept", F.col("score") >= threshold)


def judge_quality(docs: DataFrame, model: Logistic, *, host: Column, path: Column, threshold: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every document: (doc_id, text_score, host_share, path_share, score, kept).

    ``host`` and ``path`` say where a document is from; null is a site of its own. The shares are
    those of good documents among the others of its host and path. A text without words has
    score 0 and is not kept, nor does it count for its site.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), host.alias("host"), path.alias("path"), F.col(text_col).alias("text"))
    judged = stored(with_evidence(rows, model).select("row.*", "own"), "evidence")
    own = F.coalesce(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("own"))), F.lit(0.0))
    return _decided(judged, threshold).select("doc_id", own.alias("text_score"), "host_share", "path_share", "score", "kept")


def keep_good(docs: DataFrame, model: Logistic, *, host: Column, path: Column, threshold: float = 0.5,
              text_col: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, all columns unchanged."""
    rows = docs.select(F.struct("*").alias("all"), host.alias("host"), path.alias("path"), F.col(text_col).alias("text"))
    rows = rows.withColumn("all", F.col("all").dropFields(text_col)) if len(docs.columns) > 1 else rows.drop("all")
    judged = stored(with_evidence(rows, model), "evidence")
    judged = judged.select("row", "text", "own", "row.host", "row.path")
    return _decided(judged, threshold).where("kept").select(
        *[F.col("text").cast("string").alias(c) if c == text_col else F.col(f"row.all.`{c}`") for c in docs.columns])
