"""Find and cut benchmark passages in training text with FM-indexes.

Each slice of the corpus (a training shard) gets an index of its own: the words of its
texts, their suffix order, and a wavelet tree over the words that precede the suffixes.
Benchmark phrases are searched backwards through the tree's ranks, all of them at once,
and their places are found by walking back to sampled suffixes. Only words that occur in
a phrase need a symbol; any other word can't be part of a match and ends one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import find_words, slices
from quayside.llm.storage import stored

#: A-Z in lower case; other ASCII characters that are neither digits nor letters become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
#: Words of a phrase. Shorter items are one phrase.
WINDOW = 10
#: Every so many words the place of a suffix is stored.
SAMPLED = 8
#: Characters of benchmark text that are searched for in one pass over the corpus.
CHARS_PER_PASS = 2_000_000


class Phrases(NamedTuple):
    """Distinct phrases as rows of symbols, padded with 0 in front, and the items that each is from.

    ``symbols`` has the hashes of all their words in order; a word's symbol is its place there plus 1.
    """

    symbols: np.ndarray
    rows: np.ndarray
    items: list[np.ndarray]


def phrases(texts: list[bytes], window: int = WINDOW) -> Phrases:
    """All runs of ``window`` words of the items; an item with fewer words is one phrase."""
    words = find_words([t.translate(FOLD) for t in texts], WORD)
    symbols, ids = np.unique(words.hashes(), return_inverse=True)
    found: dict[tuple, set[int]] = {}
    for item, (start, end) in enumerate(zip(words.starts[:-1], words.starts[1:], strict=True)):
        own = (ids[start:end] + 1).tolist()
        for at in range(max(1, len(own) - window + 1) if own else 0):
            found.setdefault(tuple(own[at:at + window]), set()).add(item)
    rows = np.zeros((len(found), window), np.int64)
    for row, phrase in zip(rows, found, strict=True):
        row[window - len(phrase):] = phrase
    return Phrases(symbols, rows, [np.array(sorted(x)) for x in found.values()])


class FMIndex:
    """Index of a sequence of symbols from 1 on, in which every 0 ends the text before it."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order, self.size = suffix_order(text), len(text)
        before = text[order - 1]  # the first suffix is preceded by the last symbol, a 0
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))))
        # Sampled suffixes are those at every few words and at the start of each text.
        kept = (order % SAMPLED == 0) | (before == 0)
        self.kept = kept
        self.kept_before = np.concatenate(([0], np.cumsum(kept, dtype=np.int32)))
        self.places = order[kept]
        self.bits = max(1, int(n_symbols).bit_length())
        self.levels, self.zeros = [], []
        for level in range(self.bits - 1, -1, -1):
            bit = (before >> level & 1).astype(bool)
            self.levels.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))))
            self.zeros.append(len(bit) - int(bit.sum()))
            before = np.concatenate((before[~bit], before[bit]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the suffixes before the given places in the order."""
        starts = np.zeros_like(ends)
        for depth, (ones, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            bit = (symbols >> (self.bits - 1 - depth) & 1).astype(bool)
            starts = np.where(bit, zeros + ones[starts], starts - ones[starts])
            ends = np.where(bit, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def symbol(self, places: np.ndarray) -> np.ndarray:
        """The symbols that precede the suffixes at the given places in the order."""
        found = np.zeros_like(places)
        for ones, zeros in zip(self.levels, self.zeros, strict=True):
            bit = (ones[places + 1] - ones[places]).astype(bool)
            places = np.where(bit, zeros + ones[places], places - ones[places])
            found = found * 2 + bit
        return found

    def search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the suffixes that begin with each phrase start and end in the order."""
        starts, ends = np.zeros(len(rows), np.int64), np.full(len(rows), self.size, np.int64)
        for symbols in rows.T[::-1]:
            live = np.flatnonzero((symbols > 0) & (starts < ends))
            if not len(live):
                break
            use = symbols[live]
            starts[live] = self.first[use] + self.rank(use, starts[live])
            ends[live] = self.first[use] + self.rank(use, ends[live])
        return starts, ends

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions in the text of the suffixes at the given places in the order."""
        places, steps, found = places.copy(), 0, np.full(len(places), -1, np.int64)
        open_ = np.arange(len(places))
        while len(open_):
            at = places[open_]
            done = self.kept[at]
            found[open_[done]] = self.places[self.kept_before[at[done]]] + steps
            open_, at = open_[~done], at[~done]
            symbols = self.symbol(at)
            places[open_] = self.first[symbols] + self.rank(symbols, at)
            steps += 1
        return found


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling.

    Zeros are ordered by position, so no comparison goes past one.
    """
    ends = np.flatnonzero(text == 0)
    rank = text + len(ends)
    rank[ends] = np.arange(len(ends))
    order = np.arange(len(text))
    ties, keys, step = order.copy(), rank, 0
    while len(ties):
        by = np.argsort(keys)
        keys, order[ties] = keys[by], order[ties[by]]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        # The rank of a group is the place of its first suffix, so settled ones keep theirs.
        rank[order[ties]] = ties[np.maximum.accumulate(np.where(new, np.arange(len(ties)), 0))]
        ties = ties[~(new & np.concatenate((new[1:], [True])))]
        step = max(1, 2 * step)
        # Tied suffixes have not met a 0 yet, so what follows is still within the text.
        keys = rank[order[ties]] * len(text) + rank[order[ties] + step]
    return order


def find_phrases(texts: list[bytes | None], sought: Phrases) -> tuple[list[np.ndarray], list[set[int]], np.ndarray]:
    """For each text: which of its words lie in an occurrence, the items found in it, and its word count."""
    words = find_words([t.translate(FOLD) if t else b"" for t in texts], WORD)
    hashes = words.hashes()
    near = np.minimum(np.searchsorted(sought.symbols, hashes), max(0, len(sought.symbols) - 1))
    known = np.where(sought.symbols[near] == hashes, near + 1, 0) if len(sought.symbols) else np.zeros(len(hashes), np.int64)
    # A 0 after each text keeps phrases from running on into the next one.
    starts = words.starts + np.arange(len(words.starts))
    text = np.zeros(starts[-1], np.int64)
    text[np.arange(len(known)) + words.owners()] = known
    # Runs of known words that are shorter than every phrase hold none, and runs of zeros say no more than one.
    shortest = int((sought.rows > 0).sum(axis=1).min(initial=sought.rows.shape[1]))
    zeros = np.flatnonzero(text == 0)
    lengths = np.diff(zeros, prepend=-1)  # with the 0 at the end
    where = np.flatnonzero(np.repeat(lengths > shortest, lengths))
    marks, items = np.zeros(len(text) + 1, np.int64), [set() for _ in texts]
    if len(where) and len(sought.rows):
        index = FMIndex(text[where], len(sought.symbols))
        begin, end = index.search(sought.rows)
        times = end - begin
        hits = np.flatnonzero(times > 0)
        phrase = np.repeat(hits, times[hits])
        offset = np.arange(len(phrase)) - np.repeat(np.cumsum(times[hits]) - times[hits], times[hits])
        at = where[index.locate(begin[phrase] + offset)]
        np.add.at(marks, at, 1)
        np.add.at(marks, at + (sought.rows[phrase] > 0).sum(axis=1), -1)
        pairs = np.unique(np.stack((np.searchsorted(starts, at, side="right") - 1, phrase)), axis=1)
        for owner, found in pairs.T:
            items[owner].update(sought.items[found].tolist())
    hit = np.cumsum(marks[:-1]) > 0
    return [hit[a:b - 1] for a, b in zip(starts[:-1], starts[1:], strict=True)], items, np.diff(starts) - 1


def word_spans(hit: np.ndarray) -> list[int]:
    """Start and end of every run of marked words, one after another."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return edges.tolist()


def cut_words(text: bytes, spans: list[int]) -> bytes:
    """The text without the given spans of words; what stands around a span stays."""
    words = [m.span() for m in re.finditer(rb"[0-9a-z\x80-\xff]+", text.translate(FOLD))]
    kept, at = [], 0
    for start, end in zip(spans[::2], spans[1::2], strict=True):
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]])


def find_passages(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Benchmark passages in every document: (row, text, n_words, spans, items).

    ``row`` holds the document's other columns and ``text`` its text as binary. ``spans``
    merges all occurrences into runs of words, as start, end, start, end and so on.
    ``items`` lists the ids, as strings in order, of the items with an occurring phrase;
    items without an id count for the spans only. Null and empty texts have no words. A
    large benchmark is searched for in several passes over the corpus, so what a task or
    the driver holds of it is bounded.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    items = items.where("length(text) > 0")
    passes = -(-int(items.agg(F.sum(F.length("text"))).first()[0] or 1) // CHARS_PER_PASS)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    found = docs.select(rest.alias("row"), F.col(text_col).cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<long>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        found = found.mapInArrow(_search(phrases([r["text"] for r in part], window), [r["id"] for r in part]), found.schema)
        if number < passes - 1:
            found = stored(found, "benchmark-pass")
    return found


def _search(sought: Phrases, ids: list[str | None]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hits, items, sizes = find_phrases(batch.column("text").to_pylist(), sought)
            spans = []
            for hit, known in zip(hits, batch.column("spans").to_pylist(), strict=True):
                for start, end in zip(known[::2], known[1::2], strict=True):
                    hit[start:end] = True
                spans.append(word_spans(hit))
            names = [sorted({ids[i] for i in new} - {None} | set(known))
                     for new, known in zip(items, batch.column("items").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(sizes), pa.array(spans, pa.list_(pa.int64())),
                 pa.array(names, pa.list_(pa.string()))], ["row", "text", "n_words", "spans", "items"])
    return search


def remove_passages(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **columns) -> DataFrame:
    """The documents without the benchmark passages in their texts; columns stay as they are.

    A document that consists of such passages keeps what stands between them, which may be nothing.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_words(t, s) if s else t for t, s in zip(
                batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.binary())], ["row", "text"])

    found = find_passages(docs, benchmark, text_col=text_col, **columns).select("row", "text", "spans")
    left = found.mapInArrow(cut, found.select("row", "text").schema)
    return left.select(*[F.col("text").cast("string").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
