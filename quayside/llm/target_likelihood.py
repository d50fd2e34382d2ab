"""Keep text that reads more like a trusted target than like the raw corpus.

Words and word pairs are hashed into a fixed number of buckets. One multinomial over
the buckets describes trusted documents and one the whole corpus; a document's score is
the mean log-likelihood ratio of its n-grams, so it does not depend on its length.
Simple counts that catch broken text come with the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import NOT_SPACE, Words, find_words, mixed, per_text, slices, word_runs

SYMBOLS = np.array([c in b"#*$%&|<>" for c in range(256)])


@dataclass(frozen=True)
class LikelihoodRules:
    """``threshold`` is the least mean log-likelihood ratio, in nats per n-gram, of kept text."""

    bucket_bits: int = 16
    threshold: float = -0.05
    #: Added to every bucket, in shares of the mean bucket, so that no ratio is infinite.
    smoothing: float = 0.5
    min_words: int = 50
    #: Largest share of words within repeated three-word windows, in percent.
    max_repeated: int = 50


def ngram_buckets(words: Words, hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text that each of them is from."""
    owners = words.owners()
    same = owners[1:] == owners[:-1]
    found = np.concatenate((hashes, word_runs(hashes, 2)[same])) >> np.uint64(64 - bits)
    return found.astype(np.int64), np.concatenate((owners, owners[1:][same]))


def bucket_counts(docs: DataFrame, bits: int, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all documents fall into each bucket.

    Every task adds up its own counts, so what is shuffled and collected depends on
    the number of buckets and not on the number of documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, dtype=np.int64)
        for batch in slices(batches):
            words = find_words(batch.column("text").to_pylist())
            total += np.bincount(ngram_buckets(words, words.hashes(), bits)[0], minlength=1 << bits)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = (docs.select(F.col(text_col).cast("binary").alias("text"))
               .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    total = np.zeros(1 << bits, dtype=np.int64)
    for row in counted.collect():
        total[row["bucket"]] = row["n"]
    return total


def log_ratio(target: np.ndarray, corpus: np.ndarray, smoothing: float) -> np.ndarray:
    """Log of target over corpus probability per bucket; all 0 where there is no target text."""
    if not target.sum():
        return np.zeros(len(target))

    def share(counts: np.ndarray) -> np.ndarray:
        # The prior of both is the corpus, so a bucket that the target lacks is not ruled out.
        return (counts + smoothing * base * counts.sum()) / ((1 + smoothing) * counts.sum())

    base = (corpus + 1) / (corpus + 1).sum()
    return np.log(share(target) / share(corpus)) if corpus.sum() else np.zeros(len(target))


def repeated_windows(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Marks words within three-word windows that occur at least twice in their text."""
    marked, owners = np.zeros(len(hashes), bool), words.owners()
    inside = np.flatnonzero(owners[2:] == owners[:-2])
    # With the text in the key, equal keys are repeats within one text.
    keys = mixed(word_runs(hashes, 3)[inside] + owners[inside].astype(np.uint64))
    order = np.argsort(keys)
    twice = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    starts = inside[order[np.concatenate((twice, twice + 1))]]
    for shift in range(3):
        marked[starts + shift] = True
    return marked


def score_documents(docs: DataFrame, trusted: DataFrame, rules: LikelihoodRules = LikelihoodRules(), *,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, log-likelihood ratio and verdict of every document.

    ``trusted`` has documents of the kind to keep, in the same text column. Returns
    (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, log_ratio,
    base_failed, kept). Null and empty texts have no words, a ratio of 0, and fail the
    base rules. Without trusted or corpus text all ratios are 0.
    """
    ratio = log_ratio(bucket_counts(trusted, rules.bucket_bits, text_col),
                      bucket_counts(docs, rules.bucket_bits, text_col), rules.smoothing)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            words = find_words(texts)
            hashes = words.hashes()
            buckets, owners = ngram_buckets(words, hashes, rules.bucket_bits)
            sums = np.bincount(owners, ratio[buckets], len(texts))
            lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
            # A character is a byte that doesn't continue another; white space is ASCII.
            chars = NOT_SPACE[words.data] & (words.data & 0xC0 != 0x80)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_words": np.diff(words.starts),
                "word_chars": words.sums(chars),
                "n_symbols": words.sums(SYMBOLS[words.data]),
                "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64),
                "n_repeat_words": per_text(repeated_windows(words, hashes), words.starts).astype(np.int64),
                "log_ratio": sums / np.maximum(1, np.bincount(owners, minlength=len(texts))),
            })

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, "
                                    "n_dup_lines long, n_repeat_words long, log_ratio double")
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.threshold))
