"""Words of Arrow batches as arrays, for operators that work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.workers import once_per_worker

#: An odd multiplier and its inverse modulo 2**64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)
#: Powers of both that a worker keeps, enough for the usual slice.
KEPT = 1 << 21
#: Bytes that are not ASCII white space.
NOT_SPACE = np.array([c not in b" \t\n\x0b\x0c\r" for c in range(256)])


class Words(NamedTuple):
    """Words of several texts, which lie in ``data`` one after another with a line break after each.

    ``starts`` has the first word of every text, and their number at the end; text i
    begins at ``places[i]``.
    """

    data: np.ndarray
    places: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    starts: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.places)), np.diff(self.starts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every process."""
        powers, inverse = _powers(len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * powers[:len(self.data)], out=total[1:])
        return mixed((total[self.ends] - total[self.begins]) * inverse[self.begins])

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Total over the bytes of each text."""
        return np.add.reduceat(per_byte, self.places, dtype=np.int64) if len(self.places) else np.zeros(0, np.int64)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of text.

    Texts stay whole: one that is longer forms a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, base + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def find_words(texts: list[bytes | None], letters: np.ndarray = NOT_SPACE) -> Words:
    """Runs of the bytes that ``letters`` marks, which must not include the line break."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    places = np.cumsum(sizes) - sizes
    return split_words(data, places, letters[data])


def split_words(data: np.ndarray, places: np.ndarray, inside: np.ndarray) -> Words:
    """Runs of marked bytes as words."""
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begins, ends = edges[::2], edges[1::2]
    return Words(data, places, begins, ends, np.append(np.searchsorted(begins, places), len(begins)))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; a one-to-one mapping."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; the order of the words counts."""
    count = max(0, len(hashes) - size + 1)
    runs = np.zeros(count, np.uint64)
    for shift in range(size):
        runs = mixed(runs + hashes[shift:shift + count])
    return runs


def per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over the words of each text."""
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[starts[1:]] - total[starts[:-1]]


def _powers(size: int) -> list[np.ndarray]:
    """At least the first ``size`` powers of STEP and of BACK."""
    # Longer ones, for single long texts, are not worth keeping.
    return once_per_worker("powers", lambda: _count_powers(KEPT)) if size <= KEPT else _count_powers(size)


def _count_powers(size: int) -> list[np.ndarray]:
    found = []
    for base in (STEP, BACK):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        found.append(np.cumprod(powers))
    return found
