"""Store the token ids of documents in files, each id in the fewest bits that hold the vocabulary.

A file is a run of blocks, each packed on its own, then a table with the first id and the
byte offset of every block. A reader that wants ids from any place looks up their
blocks there and unpacks only these, each as one numpy array. Beside the files lies a
Parquet index with one row per document.

Layout: MAGIC and the width in bits (u32), the blocks, the table (two i64 arrays with one
entry per block and one for the end), the number of blocks (i64), MAGIC. All
numbers are little-endian, and so is the order of bits within a block.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.batches import Words, slices
from quayside.llm.warc import open_store
from quayside.workers import once_per_worker

MAGIC = b"QTOKENS1"
#: Most ids in a block.
BLOCK = 1 << 16
#: Text that is encoded at once, in bytes; repeated words in it are encoded once.
ENCODED_BYTES = 2 << 20
#: Ids of pieces that a worker remembers.
REMEMBERED = 8_000_000
#: Kinds of ASCII characters; other bytes have none.
LETTER, DIGIT, SIGN, WHITE = 1, 2, 3, 4
KINDS = np.array([LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else WHITE if c in b" \t\n\r" else SIGN if 32 < c < 127
                  else 0 for c in range(128)] + [0] * 128, np.uint8)


def width(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of every id, without gaps."""
    rows = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(rows[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` ids that ``pack`` made ``data`` from."""
    rows = np.zeros((count, 32), np.uint8)
    rows[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(rows, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Appends ids to a new file."""

    def __init__(self, store, path: str, bits: int):
        self.out = store.open_output_stream(path, compression=None)
        self.bits, self.firsts, self.offsets = bits, [0], [len(MAGIC) + 4]
        self.out.write(MAGIC + bits.to_bytes(4, "little"))

    def append(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), BLOCK):
            part = ids[start:start + BLOCK]
            packed = pack(part, self.bits)
            self.out.write(packed)
            self.firsts.append(self.firsts[-1] + len(part))
            self.offsets.append(self.offsets[-1] + len(packed))

    def close(self) -> None:
        self.out.write(np.array([*self.firsts, *self.offsets, len(self.firsts) - 1], "<i8").tobytes() + MAGIC)
        self.out.close()


class TokenReader:
    """Reads ids from any place of a file."""

    def __init__(self, store, path: str):
        self.file = store.open_input_file(path)
        size, tail = self.file.size(), 8 + len(MAGIC)
        end = self.file.read_at(tail, size - tail)
        if end[8:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        n = int.from_bytes(end[:8], "little") + 1
        self.firsts, self.offsets = np.frombuffer(self.file.read_at(16 * n, size - tail - 16 * n), "<i8").reshape(2, n)
        self.bits = int.from_bytes(self.file.read_at(4, len(MAGIC)), "little")
        self.last: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint32))

    def block(self, number: int) -> np.ndarray:
        if self.last[0] != number:
            start, end = self.offsets[number:number + 2].tolist()
            count = int(self.firsts[number + 1] - self.firsts[number])
            self.last = number, unpack(self.file.read_at(end - start, start), count, self.bits)
        return self.last[1]

    def parts(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ``count`` ids from ``start`` on, at most a block at a time."""
        end = start + count
        while start < end:
            number = int(np.searchsorted(self.firsts, start, side="right")) - 1
            begin = int(self.firsts[number])
            part = self.block(number)[start - begin:end - begin]
            yield part
            start += len(part)

    def ids(self, start: int, count: int) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *self.parts(start, count)])

    def close(self) -> None:
        self.file.close()


def splits_by_kind(settings: str) -> bool:
    """Whether a tokenizer splits texts where letters, digits, signs and white space meet, and changes nothing first."""
    found = json.loads(settings)
    split = found.get("pre_tokenizer") or {}
    return (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
            and not any(found.get(key) for key in ("normalizer", "truncation", "padding"))
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in found["added_tokens"]))


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Marks bytes before which a byte-level tokenizer always splits.

    These are changes of kind between ASCII characters or Latin letters with accents, unless
    white space is on the left, as it may belong to what follows; a single line break
    doesn't. What follows an apostrophe may be a contraction.
    """
    kinds = KINDS[data]
    accent = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kinds[accent] = kinds[accent + 1] = LETTER
    cuts = np.zeros(len(data), bool)
    known = kinds > 0
    cuts[1:] = (kinds[1:] != kinds[:-1]) & known[1:] & known[:-1] & (kinds[:-1] != WHITE) & (data[:-1] != 39)
    cuts[2:] |= cuts[1:-1] & (data[1:-1] == 10) & known[2:] & (kinds[2:] != WHITE)
    return cuts


class PieceEncoder:
    """Encodes texts in pieces and remembers the ids of pieces by their hashes, up to a fixed number of ids."""

    def __init__(self, settings: str):
        self.tokenizer, self.cut = Tokenizer.from_str(settings), splits_by_kind(settings)
        self.added = [t["content"].encode() for t in json.loads(settings)["added_tokens"]]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
        self.flat, self.used = np.zeros(REMEMBERED, np.uint32), 0

    def find(self, hashes: np.ndarray, pieces: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """Place and number in ``flat`` of the ids of pieces with these sorted hashes."""
        if self.used > REMEMBERED // 2:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known[at == len(self.hashes)] = False
        new = np.flatnonzero(~known)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces(new), add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        if self.used + total > len(self.flat):
            self.flat = np.append(self.flat, np.zeros(total, np.uint32))
        self.flat[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        places = np.column_stack((self.used + np.cumsum(sizes) - sizes, sizes))
        self.used += total
        self.places = np.insert(self.places, at[new], places, axis=0)
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        return self.places[np.searchsorted(self.hashes, hashes)]


def encode(texts: list[bytes | None], encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and how many each has."""
    texts = [t or b"" for t in texts]
    raw = b"\n".join([*texts, b""])
    data = np.frombuffer(raw, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    places = np.cumsum(sizes + 1) - sizes - 1
    begin = np.zeros(len(data), bool)
    if encoder.cut:
        begin = safe_cuts(data)
        if any(token in raw for token in encoder.added):
            begin &= data == 32  # such a token is one piece whatever signs it has
    begin[places] = True
    begin[places[1:] - 1] = True  # the line breaks between texts
    begin[-1] = True
    begins = np.flatnonzero(begin)
    ends = np.append(begins[1:], len(data))
    own = np.ones(len(begins), bool)
    own[np.searchsorted(begins, places + sizes)] = False
    begins, ends = begins[own], ends[own]
    starts = np.append(np.searchsorted(begins, places), len(begins))
    hashes, first, which = np.unique(Words(data, places, begins, ends, starts).hashes(), return_index=True, return_inverse=True)

    def pieces(wanted: np.ndarray) -> list[str]:
        chosen = first[wanted]
        return [raw[a:b].decode() for a, b in zip(begins[chosen].tolist(), ends[chosen].tolist(), strict=True)]

    place, count = encoder.find(hashes, pieces)[which].T
    total = np.append(0, np.cumsum(count))
    # Where each id of the output lies in the encoder's memory.
    source = np.repeat(place - total[:-1], count) + np.arange(total[-1])
    return encoder.flat[source], np.diff(total[starts])


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode all texts and write their ids in ascending order of ``id_col`` to the new folder ``path``.

    ``tokenizer_file`` is read by the driver. ``end_id`` follows every document; null and
    empty texts have no other id. Documents without an id come first. Every task writes one
    file under ``ids``, which counts once the index names it, so what a failed task
    left behind is never read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = file.read()
    bits = width(max(Tokenizer.from_str(settings).get_vocab_size(), end_id + 1))
    key = hashlib.sha256(settings.encode()).hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(key, lambda: PieceEncoder(settings))
        name, out, first = f"{uuid.uuid4().hex}.tok", None, 0
        for batch in slices(batches, max_bytes=ENCODED_BYTES):
            if out is None:
                store, folder = open_store(f"{path}/ids")
                store.create_dir(folder, recursive=True)
                out = TokenWriter(store, f"{folder}/{name}", bits)
            ids, sizes = encode(batch.column("text").to_pylist(), encoder)
            out.append(np.insert(ids, np.cumsum(sizes), end_id))
            firsts = first + np.cumsum(sizes + 1) - sizes - 1
            first += int(sizes.sum()) + len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([name] * len(sizes)), pa.array(firsts), pa.array(sizes + 1)],
                ["doc_id", "file", "first", "n_tokens"])
        if out:
            out.close()

    # Equal ids are told apart by their text, so rows without an id don't gather in one task.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(write, f"doc_id {kind}, file string, first long, n_tokens long").write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, file, first, start, n_tokens) of all documents in ``path``.

    ``first`` is a document's place in its file, and ``start`` its place among all ids.
    """
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min(F.struct("doc_id")).alias("least"),
                                      F.max(F.struct("doc_id")).alias("most"))
    # One row per file: files hold ranges of ids, so their least ids put them in order.
    before = F.coalesce(F.sum("n").over(Window.orderBy("least", "most", "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return index.join(files.select("file", before.alias("before")), "file").select(
        "doc_id", "file", "first", (F.col("before") + F.col("first")).alias("start"), "n_tokens")


def digests(index: DataFrame, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of the documents in ``index``, from their ids as read from the files.

    ``index`` has all or some of the rows of ``read_index``. The checksum is that of the ids as
    little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(f"{path}/ids")
        name, reader = None, None
        for batch in batches:
            sizes, sums = [], []
            for file, first, count in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens")), strict=True):
                if file != name:
                    if reader:
                        reader.close()
                    name, reader = file, TokenReader(store, f"{folder}/{file}")
                total = size = 0
                for part in reader.parts(first, count):
                    total, size = zlib.crc32(part.tobytes(), total), size + len(part)
                sizes.append(size)
                sums.append(total)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(sizes, pa.int64()),
                                              pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
        if reader:
            reader.close()

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
