"""Keep token counts of documents up to date while their texts are edited.

A tokenizer first splits a text into pieces (pre-tokens) and encodes each on its own. A
segment tree holds runs of pieces with their lengths and token counts. An edit splits
again only from a little before its place to the first old boundary that the new pieces
meet, and updates the sums above the leaves that it touched.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import slices
from quayside.workers import once_per_worker

#: Pieces per leaf of a new tree.
LEAF = 32
#: How far beyond its end a piece's match can look, in characters.
CONTEXT = 4
#: Different pieces whose counts a worker remembers.
REMEMBERED = 400_000


class Edit(NamedTuple):
    """Replace the characters from ``start`` to ``end``, counted in the text before any edit."""

    start: int
    end: int
    text: str


class Tokenizer:
    """Splits by a pattern and counts the tokens of each piece with byte-pair ranks."""

    def __init__(self, ranks: bytes, pattern: str):
        self.pattern = regex.compile(pattern)
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        # The pattern takes each piece whole.
        self.encoding = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, pieces: list[str]) -> int:
        known, total = self.known, 0
        for piece in pieces:
            n = known.get(piece)
            if n is None:
                n = len(self.encoding.encode_ordinary(piece))
                if len(known) < REMEMBERED and len(piece) < 64:
                    known[piece] = n
            total += n
        return total


def tokenizer(ranks: bytes, pattern: str) -> Tokenizer:
    """The worker's tokenizer for these ranks, built once."""
    key = hashlib.sha256(ranks + pattern.encode()).hexdigest()
    return once_per_worker(key, lambda: Tokenizer(ranks, pattern))


class TokenTree:
    """Texts of the leaves, and sums of characters and tokens over every subtree."""

    def __init__(self, text: str, splitter: Tokenizer):
        self.splitter = splitter
        pieces = splitter.pattern.findall(text)
        runs = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]]
        self._build(["".join(run) for run in runs], [splitter.count(run) for run in runs])
        self.encoded = 0

    def _build(self, leaves: list[str], tokens: list[int]) -> None:
        """Add up known counts of the leaves; encodes nothing."""
        self.leaves, self.width = leaves, 1 << (len(leaves) - 1).bit_length()
        rest = self.width - len(leaves)
        self.chars = [0] * self.width + list(map(len, leaves)) + [0] * rest
        self.tokens = [0] * self.width + tokens + [0] * rest
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def __len__(self) -> int:
        """Tokens of the whole text."""
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.leaves)

    def leaf(self, place: int) -> tuple[int, int]:
        """The leaf with the character at ``place``, and where that leaf begins; the last one beyond the end."""
        node, start = 1, 0
        place = min(place, self.chars[1] - 1)
        while node < self.width:
            node *= 2
            if place - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return (node - self.width, start) if self.chars[1] else (0, 0)

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` of the current text."""
        first, begin = self.leaf(max(0, start - CONTEXT))
        last, begin_last = self.leaf(max(start, end))
        old = "".join(self.leaves[first:last + 1])
        region = old[:start - begin] + new + old[end - begin:]
        after = last + 1
        while True:
            # Enough of what follows to decide how the last pieces end.
            ahead, look = "", after
            while look < len(self.leaves) and (len(ahead) < 2 * CONTEXT or ahead.isspace()):
                ahead += self.leaves[look]
                look += 1
            pieces, at = [], 0
            for match in self.splitter.pattern.finditer(region + ahead):
                if at >= len(region):
                    break
                pieces.append(match.group())
                at = match.end()
            if at == len(region) or after >= len(self.leaves):
                break
            # The pieces run past an old boundary, so the next leaf changes as well.
            region += self.leaves[after]
            after += 1
        self.encoded += len(region)
        if len(pieces) > 2 * LEAF:
            # Leaves keep their size, so that the next edit here is as cheap as this one.
            runs = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)]
            known = self.tokens[self.width:self.width + len(self.leaves)]
            self._build([*self.leaves[:first], *map("".join, runs), *self.leaves[after:]],
                        [*known[:first], *map(self.splitter.count, runs), *known[after:]])
            return
        self._set(first, region, self.splitter.count(pieces))
        for at in range(first + 1, after):
            self._set(at, "", 0)

    def _set(self, at: int, text: str, tokens: int) -> None:
        self.leaves[at] = text
        node = self.width + at
        self.chars[node], self.tokens[node] = len(text), tokens
        while node > 1:
            node //= 2
            self._sum(node)


def repeated_lines(text: str) -> list[Edit]:
    """Edits that remove lines equal to an earlier line of the text; blank lines stay."""
    seen: set[str] = set()
    edits: list[Edit] = []
    at = 0
    for line in text.split("\n"):
        end = at + len(line)
        if line.strip() and line in seen:
            # With the line break before it; the first line repeats nothing.
            if edits and edits[-1].end == at - 1:
                edits[-1] = edits[-1]._replace(end=end)
            else:
                edits.append(Edit(at - 1, end, ""))
        seen.add(line)
        at = end + 1
    return edits


def count_tokens(docs: DataFrame, edits_of: Callable[[str], list[Edit]], ranks_file: str, pattern: str, *,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document before and after its edits.

    ``edits_of`` lists a text's edits, in order and without overlap. ``ranks_file`` has the
    byte-pair ranks, which the driver reads, and ``pattern`` splits texts into pieces.
    Returns (doc_id, n_tokens, n_edits, n_tokens_after, n_chars_encoded), the last being the
    characters that edits caused to be encoded again. Null and empty texts have no tokens.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = tokenizer(ranks, pattern)
        for batch in slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                tree = TokenTree(text or "", splitter)
                before, edits = len(tree), edits_of(text) if text else []
                for edit in reversed(edits):  # from the end, so earlier places stay valid
                    tree.replace(*edit)
                found.append((before, len(edits), len(tree), tree.encoded))
            columns = [pa.array(values, pa.int64()) for values in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_chars_encoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_tokens long, n_edits long, n_tokens_after long, n_chars_encoded long")
