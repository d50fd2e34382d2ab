"""Find texts whose sets of word n-grams are alike (Jaccard similarity).

MinHash signatures are cut into bands; texts that agree in a band share a bucket and
are compared there on their full n-gram sets. Texts with equal sets are one node from the
start, so copies cost nothing further. A bucket is compared by matrix products within
one task, or within one task per pair of its slices if it is large, and gives back sums
per text and a spanning forest, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.llm.batches import find_words, mixed, slices, word_runs
from quayside.operators.components import components
from quayside.llm.decontamination import FOLD, WORD
from quayside.llm.storage import stored


@dataclass(frozen=True)
class SimilarityRules:
    """Texts are linked if they share ``threshold`` of all their runs of ``size`` words.

    A linked pair is found with a probability of at least ``recall``.
    """

    size: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    #: What one side of a comparison task may hold, in texts and in n-grams.
    slice_texts: int = 3000
    slice_ngrams: int = 1_000_000

    def bands(self) -> tuple[int, int]:
        """Number of bands and rows per band.

        The longest bands that reach the recall with at most 20 of them, since longer bands
        let fewer unlike texts meet and more bands cost more rows.
        """
        for rows in range(12, 0, -1):
            bands = int(np.ceil(np.log(1 - self.recall) / np.log1p(-self.threshold ** rows)))
            if bands <= 20:
                return bands, rows
        return bands, 1


def ngram_sets(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's n-grams, in lower case and without punctuation.

    A text with fewer words is one n-gram; a text without words has none.
    """
    words = find_words([t.translate(FOLD) if t else b"" for t in texts], WORD)
    hashes = words.hashes()
    runs = word_runs(hashes, size)
    return [np.unique(runs[a:b - size + 1] if b - a >= size else word_runs(hashes[a:b], b - a) if b > a else runs[:0])
            for a, b in zip(words.starts[:-1], words.starts[1:], strict=True)]


def signatures(docs: DataFrame, rules: SimilarityRules, text_col: str) -> DataFrame:
    """Documents with a number for each different n-gram set and the buckets of its bands.

    Two different sets share a number once in some 10**19 pairs. Columns: (row, text, node,
    n_ngrams, buckets); ``node`` is null for a text without words.
    """
    bands, rows = rules.bands()
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ngram_sets(batch.column("text").to_pylist(), rules.size)
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            full = np.flatnonzero(sizes)
            nodes, buckets = [None] * len(sets), [None] * len(sets)
            if len(full):
                flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                least = np.stack([np.minimum.reduceat(flat * f, starts) for f in factors], axis=1)
                keys = np.zeros((len(full), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
                for row in range(rows):
                    keys = mixed(keys + least[:, row::rows])
                numbers = mixed(np.add.reduceat(mixed(flat), starts)).view(np.int64).tolist()
                for at, number, own in zip(full.tolist(), numbers, keys.view(np.int64).tolist(), strict=True):
                    nodes[at], buckets[at] = number, own
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(nodes, pa.int64()), pa.array(sizes),
                 pa.array(buckets, pa.list_(pa.int64()))], ["row", "text", "node", "n_ngrams", "buckets"])

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    found = docs.select(rest.alias("row"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([*found.schema, T.StructField("node", T.LongType()), T.StructField("n_ngrams", T.LongType()),
                           T.StructField("buckets", T.ArrayType(T.LongType()))])
    return found.mapInArrow(sign, schema)


def links(signed: DataFrame, rules: SimilarityRules) -> DataFrame:
    """For each node that is like another: (node, n_links, peer), some nodes more than once.

    ``n_links`` adds up to the number of other nodes it is like; the pairs (node, peer)
    connect all nodes that links connect.
    """
    nodes = signed.where("node is not null")
    members = nodes.select("node", "n_ngrams", F.posexplode("buckets").alias("band", "bucket")).distinct()
    # Buckets of several bands with the same members are compared once, in the first of them.
    shared = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("n_ngrams").alias("size"),
                                            F.first("band").alias("band"), F.bit_xor(F.xxhash64("node")).alias("who"))
              .where("n > 1").groupBy("who", "n", "size").agg(F.min(F.struct("band", "bucket")).alias("first")))
    cuts = F.ceil(F.greatest(F.col("n") / rules.slice_texts, F.col("size") / rules.slice_ngrams)).cast("int")
    shared = shared.select(F.col("first.bucket").alias("bucket"), F.col("first.band").alias("band"), cuts.alias("cuts"))
    own = F.pmod(F.xxhash64(F.lit(1), "node"), "cuts").cast("int")
    met = (members.select("node", "bucket").join(shared, "bucket")
           .select("node", "bucket", "band", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other"))
           .select("node", "bucket", "band", "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")))
    met = stored(met, "bucket-members")
    # Any one text stands for a node.
    chosen = nodes.join(met.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("uid").alias("uid"))
    texts = nodes.join(chosen.select("uid"), "uid", "left_semi").select("node", "text", "buckets")
    found = (met.join(texts, "node").groupBy("bucket", "left", "right")
             .applyInArrow(_comparison(rules), "node long, n_links long, peer long"))
    return stored(found, "links")


def _comparison(rules: SimilarityRules):
    def compare(group: pa.Table) -> pa.Table:
        sets = ngram_sets(group.column("text").to_pylist(), rules.size)
        nodes = group.column("node").to_numpy()
        buckets = np.array(group.column("buckets").to_pylist())[:, :group.column("band")[0].as_py()]
        alike = similar(sets, rules.threshold)
        own = group.column("own").to_numpy()
        if group.column("left")[0] != group.column("right")[0]:
            alike &= own[:, None] != own  # pairs within a slice have a task of their own
        roots = spread(alike)
        for bucket in buckets.T:
            alike &= bucket[:, None] != bucket  # counted where they met first
        times = alike.sum(axis=1)
        used = np.flatnonzero((times > 0) | (roots != np.arange(len(roots))))
        return pa.table({"node": nodes[used], "n_links": times[used].astype(np.int64), "peer": nodes[roots[used]]})
    return compare


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``threshold``; none with itself."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), np.float32)
    # Rare n-grams add their few pairs one by one, and frequent ones meet in matrix products.
    rare = (times > 1) & (times <= 8)
    order = np.argsort(column, kind="stable")
    order = order[rare[column[order]]]
    place = np.cumsum(times * rare) - times * rare
    for shift in range(1, 8):
        at = np.arange(len(order) - shift) if len(order) > shift else np.zeros(0, np.int64)
        at = at[column[order[at]] == column[order[at + shift]]]
        np.add.at(common, (row[order[at]], row[order[at + shift]]), 1)
    common += common.T
    frequent = np.flatnonzero(times > 8)
    number = np.full(len(times), -1)
    number[frequent] = np.arange(len(frequent))
    for start in range(0, len(frequent), 2000):
        part = np.flatnonzero((number[column] >= start) & (number[column] < start + 2000))
        has = np.zeros((len(sets), min(2000, len(frequent) - start)), np.float32)
        has[row[part], number[column[part]] - start] = 1
        common += has @ has.T
    np.fill_diagonal(common, 0)
    # J >= t means that common >= t * (size + size - common); whole numbers below 2**24 are exact.
    return common * (1 + threshold) >= np.maximum(threshold * (sizes[:, None] + sizes) - 1e-3, 1e-3)


def spread(alike: np.ndarray) -> np.ndarray:
    """The first member of each one's connected group."""
    roots = np.arange(len(alike))
    while True:
        least = np.array([min(roots[i], roots[row].min(initial=len(alike))) for i, row in enumerate(alike)])
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def classes(signed: DataFrame, rules: SimilarityRules, id_col: str) -> DataFrame:
    """Class, links and verdict per document: (uid, doc_id, class_id, n_links, kept)."""
    linked = links(signed, rules)
    roots = components(linked.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    times = linked.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    known = times.join(roots, "node", "left").select("node", "n_links", F.coalesce("root", "node").alias("root"))
    rows = (signed.select("uid", F.col(f"row.`{id_col}`").alias("doc_id"), "node").join(known, "node", "left")
            .select("uid", "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root")))
    rows = stored(rows, "classes")
    # Rows without an id come last in their class.
    first = rows.where("root is not null").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "uid")).alias("first"))
    return rows.join(first, "root", "left").select(
        "uid", "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        "n_links", (F.col("root").isNull() | (F.col("uid") == F.col("first.uid"))).alias("kept"))


def near_duplicates(docs: DataFrame, rules: SimilarityRules = SimilarityRules(), *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Classes of near duplicates: (doc_id, class_id, n_links, kept), one row per document.

    Documents connected by links, or equal in their n-grams, share a class, named after its
    smallest id. ``n_links`` is the number of other n-gram sets that a document's own is
    like; copies count once. One document per class is ``kept``, that with the smallest
    id. Texts without words are never like anything. Repeated rows are copies.
    """
    signed = _signed(docs.select(id_col, text_col), rules, text_col)
    return classes(signed, rules, id_col).drop("uid")


def keep_one(docs: DataFrame, rules: SimilarityRules = SimilarityRules(), *, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The documents without those that ``near_duplicates`` doesn't keep, all columns unchanged."""
    signed = _signed(docs, rules, text_col)
    dropped = classes(signed, rules, id_col).where("not kept").select("uid")
    return signed.join(dropped, "uid", "left_anti").select(
        *[F.col("text").cast("string").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def _signed(docs: DataFrame, rules: SimilarityRules, text_col: str) -> DataFrame:
    """Signatures in a table whose rows have a lasting number."""
    return stored(signatures(docs, rules, text_col).withColumn("uid", F.monotonically_increasing_id()), "signatures")
