"""Mine phrases whose words occur together more often than their parts suggest.

Frequent phrases are found by dynamic itemset counting. The corpus is cut into shards that are
scanned in turn, again and again. Single words are counted from the start; a longer phrase is
counted once both phrases within it that are one word shorter have reached the threshold, from
the next shard on, until it has seen every shard once. So lengths are counted
side by side, and rare phrases never are.

Texts are split into words only once for all scans, which then read a number for each word. Counts
are kept per hash, many in one row: most phrases are rare, and a row for each would cost more than
its count. Which hashes have reached the threshold is passed to the tasks as bitmaps of a fixed
size. Two phrases that share a hash or a bit can only cause another phrase to be counted for
nothing: a last scan counts the phrases that are left by their words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import find_words, mixed, slices
from quayside.llm.storage import stored

#: A-Z in lower case.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Characters that end a piece of text, beyond which no phrase reaches.
ENDS = np.array([c in b".,;:!?\n\x0b\x0c\r" for c in range(256)])
INSIDE = ~ENDS & np.array([c not in b" \t" for c in range(256)])
#: Bits of one row of a bitmap, as Spark's bitmap functions have them.
BITMAP_BITS = 32768
#: Text that a task works on at once, in bytes.
SLICE = 4 << 20
#: Counts that a task adds up over its slices before it passes them on.
HELD = 1 << 20
#: Words of the corpus for each part that hashes are dealt into; a task counts one part at a time.
WORDS_A_PART = 1 << 20
LEAST_PARTS = 32


@dataclass(frozen=True)
class PhraseRules:
    """``least`` is the threshold, ``longest`` the number of words of the longest phrases."""

    least: int = 30
    longest: int = 4
    #: Phrases within a longer one that makes up this percentage of their occurrences are dropped.
    within: int = 80
    shards: int = 2
    #: Each length has a bitmap of 2 to this power bits. Fuller bitmaps let more rare phrases be counted.
    bitmap_bits: int = 25


class Bitmaps:
    """For each length, which hashes of phrases have reached the threshold."""

    def __init__(self, rules: PhraseRules, rows: np.ndarray | None = None):
        self.shift = np.uint64(64 - rules.bitmap_bits)
        self.rows = np.zeros((rules.longest, 1 << rules.bitmap_bits - 3), np.uint8) if rows is None else rows

    def __getstate__(self) -> tuple:
        """What tasks are sent: mostly empty bitmaps are small once compressed."""
        return self.shift, self.rows.shape, zlib.compress(self.rows.tobytes(), 1)

    def __setstate__(self, state: tuple) -> None:
        self.shift, shape, rows = state
        self.rows = np.frombuffer(zlib.decompress(rows), np.uint8).reshape(shape)

    def has(self, length: int, keys: np.ndarray) -> np.ndarray:
        bits = keys >> self.shift
        return (self.rows[length - 1][bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Texts:
    """The words of several texts, and a key for every phrase."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = find_words([(t or b"").translate(LOWER) for t in batch.column("text").to_pylist()], INSIDE)
        group = batch.column("group").to_numpy().view(np.uint64)
        self.hashes = mixed(self.words.hashes() + group[self.words.owners()])
        self.piece = np.cumsum(ENDS[self.words.data], dtype=np.int32)[self.words.begins]

    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """A number for each word, with a 0 after every piece, and the place in them of every word."""
        last = np.diff(self.piece, append=-1) != 0
        at = np.arange(len(last)) + np.cumsum(last) - last
        codes = np.zeros(len(last) + np.count_nonzero(last), np.uint32)
        codes[at] = np.maximum(self.hashes >> np.uint64(32), 1)
        return codes, at

    def keys(self, longest: int) -> Iterator[np.ndarray]:
        """For each length, keys of the phrases at every word, also of those that reach into the next piece."""
        return phrase_keys(self.hashes, longest)

    def strings(self, at: np.ndarray, length: int) -> list[bytes]:
        """Phrases of ``length`` words from the words ``at`` on, with one space between words."""
        raw, begins, ends = self.words.data.tobytes(), self.words.begins[at], self.words.ends[at + length - 1]
        found = [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
        sizes = np.append(0, np.cumsum(self.words.ends - self.words.begins))
        wide = ends - begins > sizes[at + length] - sizes[at] + length - 1
        tabs = np.cumsum(self.words.data == 9, dtype=np.int32)
        for i in np.flatnonzero(wide | (tabs[ends - 1] > tabs[begins])).tolist():
            found[i] = b" ".join(word for word in found[i].replace(b"\t", b" ").split(b" ") if word)
        return found


def phrase_keys(hashes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For each length, a key of the run of words that begins at every place."""
    keys = mixed(hashes)  # mixed once more than what is added, so that the order of words counts
    yield keys
    for length in range(2, min(longest, len(hashes)) + 1):
        keys = mixed(keys[:-1] + hashes[length - 1:])
        yield keys


def grouped_texts(docs: DataFrame, group: Column, text_col: str) -> DataFrame:
    return docs.select(group.alias("name"), F.xxhash64(group).alias("group"), F.col(text_col).cast("binary").alias("text"),
                       F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("place"))


def coded_texts(texts: DataFrame) -> DataFrame:
    """``codes`` of every text: 32 bits for each word, and zeros where a piece ends."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE):
            texts = Texts(batch)
            codes, at = texts.codes()
            ends = np.append(at, len(codes))[texts.words.starts]
            yield pa.RecordBatch.from_arrays([_blobs(codes, ends)], ["codes"])
    return texts.select("group", "text").mapInArrow(code, "codes binary")


def _blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The values between each two cuts as bytes."""
    cuts = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """What ``_blobs`` made, as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def part_bits(words: int) -> int:
    """Parts for the counts of so many words, as a power of 2."""
    return (max(LEAST_PARTS, words // WORDS_A_PART) - 1).bit_length()


def frequent_hashes(texts: DataFrame, rules: PhraseRules) -> tuple[Bitmaps, int]:
    """Bitmaps that hold all phrases with at least ``least`` occurrences within their group, and ``part_bits`` of the texts."""
    shards = [stored(coded_texts(texts.where(F.pmod("place", F.lit(rules.shards)) == i)), "phrase-words") for i in range(rules.shards)]
    bits = part_bits(sum(shard.agg(F.sum(F.length("codes"))).first()[0] or 0 for shard in shards) // 4)
    # Bitmaps after every scan so far; older ones than a full cycle are not needed.
    past = [Bitmaps(rules)] * (rules.shards + 1)
    counts, scan = None, 0
    while scan < rules.shards or (past[-1].rows != past[0].rows).any():
        rows = shards[scan % rules.shards].mapInArrow(_counted(past, scan, bits, rules), COUNTS)
        rows = rows if counts is None else rows.unionByName(counts)
        sums = stored(rows.groupBy("since", "length", "part").applyInArrow(_summed(scan, bits, rules), f"{COUNTS}, reached array<long>"),
                      "phrase-counts")
        past = [*past[1:], _with_reached(past[-1], sums.select("length", F.explode("reached").alias("key")), rules)]
        counts = sums.drop("reached").where(F.length("keys") > 0)
        scan += 1
    return past[-1], bits


#: Counts of phrases of one length that are counted since the same scan, for one part of all keys.
COUNTS = "since int, length int, part int, keys binary, n binary"


def _counted(past: list[Bitmaps], scan: int, bits: int, rules: PhraseRules):
    """Counts active phrases: both their parts are in the last bitmaps, but not yet in the first, a cycle ago."""
    def passed_on(held: dict) -> Iterator[pa.RecordBatch]:
        for (start, length), (keys, times) in held.items():
            yield _packed(keys, times, start, length, bits, rules)
        held.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in slices(batches, "codes", SLICE):
            codes = _joined(batch.column("codes"), np.uint32)
            whole = np.ones(len(codes) + 1, bool)
            for length, keys in enumerate(phrase_keys(codes.astype(np.uint64), rules.longest), 1):
                whole = whole[:-1] & (codes[length - 1:] != 0)
                if length == 1:
                    since = np.where(whole, 0, -1) if scan < rules.shards else np.full(len(keys), -1)
                else:
                    since = _since(shorter, whole, past, scan, length)
                found = np.flatnonzero(since >= 0)
                found = found[~past[-1].has(length, keys[found])]  # what is frequent already needs no count
                for start in np.unique(since[found]).tolist():
                    counted = np.unique(keys[found[since[found] == start]] >> np.uint64(32 - bits), return_counts=True)
                    known = held.get((start, length))
                    held[start, length] = _totals(*map(np.append, known, counted)) if known else counted
                shorter = keys
            if sum(len(keys) for keys, _ in held.values()) > HELD:
                yield from passed_on(held)
        yield from passed_on(held)
    return count


def _since(shorter: np.ndarray, whole: np.ndarray, past: list[Bitmaps], scan: int, length: int) -> np.ndarray:
    """The scan since which each phrase is counted, or -1 if it is not."""
    since = np.full(len(whole), -1)
    places = np.flatnonzero(whole)
    for age, bitmaps in enumerate(reversed(past)):
        has = bitmaps.has(length - 1, shorter)
        places = places[has[places] & has[places + 1]]
        since[places] = scan - age if age < len(past) - 1 else -1
    return since


def _packed(keys: np.ndarray, times: np.ndarray, since: int, length: int, bits: int, rules: PhraseRules) -> pa.RecordBatch:
    """One row for each part: the first ``bits`` of a sorted key tell its part, the other 32 are kept."""
    parts, first = np.unique(keys >> np.uint64(32), return_index=True)
    cuts = np.append(first, len(keys))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(parts), since, np.int32)), pa.array(np.full(len(parts), length, np.int32)), pa.array(parts.astype(np.int32)),
         _blobs(keys.astype(np.uint32), cuts), _blobs(np.minimum(times, rules.least).astype(np.uint32), cuts)],
        ["since", "length", "part", "keys", "n"])


def _summed(scan: int, bits: int, rules: PhraseRules):
    """Adds up the counts of a part. What is below the threshold after a full cycle stays below and is dropped."""
    def add(rows: pa.Table) -> pa.Table:
        keys, sums = _totals(_joined(rows["keys"], np.uint32), _joined(rows["n"], np.uint32))
        part, often = rows["part"][0].as_py(), sums >= rules.least
        # Whole keys again, but for their last bits.
        reached = (keys[often].astype(np.uint64) | np.uint64(part << 32)) << np.uint64(32 - bits)
        left = ~often & (rows["since"][0].as_py() > scan + 1 - rules.shards)
        return rows.slice(0, 1).select(["since", "length", "part"]).append_column(
            "keys", pa.array([keys[left].tobytes()], pa.binary())).append_column(
            "n", pa.array([sums[left].astype(np.uint32).tobytes()], pa.binary())).append_column(
            "reached", pa.array([reached.view(np.int64)], pa.list_(pa.int64())))
    return add


def _totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sum of ``n`` of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    sums = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    return keys[first], sums


def _with_reached(bitmaps: Bitmaps, reached: DataFrame, rules: PhraseRules) -> Bitmaps:
    """``bitmaps`` with the bits of further keys; what the driver gets is no more than the bitmaps."""
    # Spark numbers bits from 1.
    bit = F.shiftrightunsigned("key", 64 - rules.bitmap_bits) + 1
    rows = (reached.select((F.col("length") - 1).alias("row"), F.bitmap_bucket_number(bit).alias("part"),
                           F.bitmap_bit_position(bit).alias("bit"))
            .groupBy("row", "part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    new = bitmaps.rows.copy()
    for row in rows:
        start = (row["part"] - 1) * BITMAP_BITS // 8
        part = new[row["row"], start:start + BITMAP_BITS // 8]
        part |= np.frombuffer(row["bits"], np.uint8)[:len(part)]
    return Bitmaps(rules, new)


def phrase_counts(texts: DataFrame, frequent: Bitmaps, rules: PhraseRules, bits: int = part_bits(0)) -> DataFrame:
    """(name, length, phrase, n) of phrases that occur often enough; length 0 counts all words of a group.

    Phrases are dealt into 2 to the power ``bits`` parts of each group and length.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in slices(batches, max_bytes=SLICE):
            texts, names = Texts(batch), batch.column("name").dictionary_encode(null_encoding="encode")
            name = names.indices.to_numpy()
            owners = texts.words.owners()
            sizes = np.bincount(name, np.diff(texts.words.starts), len(names.dictionary)).astype(np.int64)
            held.append(_named(names.dictionary, np.arange(len(sizes)), 0, np.zeros(len(sizes), np.uint64), [b""] * len(sizes), sizes))
            codes, place = texts.codes()
            coded = phrase_keys(codes.astype(np.uint64), rules.longest)
            for length, (keys, known) in enumerate(zip(texts.keys(rules.longest), coded), 1):
                at = np.flatnonzero(texts.piece[length - 1:] == texts.piece[:len(keys)])
                at = at[frequent.has(length, known[place[at]])]
                found, first, times = np.unique(keys[at], return_index=True, return_counts=True)
                at = at[first]
                held.append(_named(names.dictionary, name[owners[at]], length, found, texts.strings(at, length), times))
            held = [_added(pa.concat_tables(held), [*places, "phrase"])]
            if len(held[0]) > HELD:
                yield from _in_parts(held.pop())
        if held:
            yield from _in_parts(held.pop())

    def _named(names: pa.Array, name: np.ndarray, length: int, keys: np.ndarray, found: list[bytes], times: np.ndarray) -> pa.Table:
        return pa.table({"name": names.take(pa.array(name)), "length": np.full(len(name), length, np.int32),
                         "part": (keys >> np.uint64(64 - bits)).astype(np.int32), "phrase": pa.array(found, pa.binary()),
                         "n": times.astype(np.int64)})

    def _in_parts(found: pa.Table) -> Iterator[pa.RecordBatch]:
        """One row for each name, length and part; no phrase has a line break, so one stands between each two."""
        rows = found.group_by(places, use_threads=False).aggregate([("phrase", "list"), ("n", "list")])
        phrases = pc.binary_join(rows["phrase_list"], b"\n")
        yield from pa.table([*(rows[c] for c in places), phrases, rows["n_list"]], [*places, "phrases", "n"]).to_batches()

    def add(rows: pa.Table) -> pa.Table:
        phrases = pa.array(b"\n".join(rows["phrases"].to_pylist()).split(b"\n"), pa.binary())
        sums = _added(pa.table({"phrase": phrases, "n": rows["n"].combine_chunks().flatten()}), ["phrase"])
        if rows["length"][0].as_py():
            sums = sums.filter(pc.greater_equal(sums["n"], rules.least))
        same = pa.array(np.zeros(len(sums), np.int64))
        return pa.table([rows["name"].take(same), rows["length"].take(same), sums["phrase"].cast(pa.string()), sums["n"]],
                        ["name", "length", "phrase", "n"])

    places = ["name", "length", "part"]
    rows = texts.select("name", "group", "text").mapInArrow(count, "name string, length int, part int, phrases binary, n array<long>")
    return rows.groupBy(*places).applyInArrow(add, "name string, length int, phrase string, n long")


def _added(counts: pa.Table, by: list[str]) -> pa.Table:
    """The sum of ``n`` for all rows that are equal in the columns ``by``."""
    return counts.group_by(by, use_threads=False).aggregate([("n", "sum")]).rename_columns([*by, "n"])


def score_phrases(counts: DataFrame, rules: PhraseRules) -> DataFrame:
    """(name, phrase, a, l, r, n, score) of the phrases that no longer one replaces."""
    counts = counts.withColumn("name", F.struct("name"))  # so that joins find a group without a name
    known = counts.where("length > 0").select("name", F.col("phrase").alias("part"), F.col("n").alias("times"))
    phrases = counts.where("length > 1").select("name", "length", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    def run(start: Column | int, size: Column | int) -> Column:
        return F.concat_ws(" ", F.slice("words", start, size))

    cuts = phrases.select("name", "phrase", "a", "length", "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("name", "phrase", "a", "k", run(1, F.col("k")).alias("left"), run(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    for side, out in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("name", F.col("part").alias(side), F.col("times").alias(out)), ["name", side])
    # Decimals hold the products, which may pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (l + r)")
    best = cuts.withColumn("score", score).groupBy("name", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda start: run(start, size))))
    held = (phrases.where("length > 2").select("name", F.explode(inner).alias("phrase"), "a")
            .groupBy("name", "phrase").agg(F.max("a").alias("longer")))
    total = counts.where("length = 0").select("name", "n")
    replaced = F.lit(100).cast("decimal(20,0)") * F.col("longer") >= F.lit(rules.within) * F.col("a").cast("decimal(20,0)")
    return (best.join(held, ["name", "phrase"], "left").where(~F.coalesce(replaced, F.lit(False)))
            .join(total, "name").select("name.name", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def top_phrases(docs: DataFrame, *, group: Column, most: int = 2000, rules: PhraseRules = PhraseRules(),
                text_col: str = "text") -> DataFrame:
    """The best ``most`` phrases of each group: (name, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line breaks, and pieces into
    words at spaces and tabs. ``a`` counts a phrase, ``l`` and ``r`` the parts before and after its
    weakest cut, and ``n`` all words of the group. The score is 2,000,000 * a / (l + r), rounded
    down. Ties in it go to the more frequent phrase, then to the first in byte order. A phrase is
    left out if a longer one with all its words makes up most of its occurrences. Null
    and empty texts have no words. A null group is a group of its own.
    """
    texts = grouped_texts(docs, group, text_col)
    frequent, bits = frequent_hashes(texts, rules)
    counts = stored(phrase_counts(texts, frequent, rules, bits), "phrases")
    scored = score_phrases(counts, rules)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First among a part of each group, so that no task sorts all phrases of a large one.
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("name", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("name").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("name", "rank", "phrase", "a", "l", "r", "n", "score")
