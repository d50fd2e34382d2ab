"""Packed token files: exact round trips and comparison with plain encoding. All texts are made up for the test."""

import os
import random
import zlib

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from quayside.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("bits", [1, 5, 8, 16, 17, 32])
def test_packing_gives_back_every_id(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 999, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-999 * bits // 8) and (token_files.unpack(packed, 999, bits) == ids).all()
    assert len(token_files.unpack(b"", 0, bits)) == 0


def test_width_is_the_least_that_fits():
    assert [token_files.width(n) for n in (1, 2, 3, 256, 257, 50_257, 65_536, 65_537)] == [1, 1, 2, 8, 9, 16, 16, 17]


def test_files_are_read_from_any_place(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 100)
    ids = np.arange(1, 1235, dtype=np.uint32)
    out = token_files.TokenWriter(fs.LocalFileSystem(), str(tmp_path / "a"), 11)
    for part in (ids[:7], ids[7:7], ids[7:900], ids[900:]):
        out.append(part)
    out.close()
    reader = token_files.TokenReader(fs.LocalFileSystem(), str(tmp_path / "a"))
    for start, count in ((0, 1234), (0, 0), (6, 2), (899, 1), (1233, 1), (450, 700), (3, 5)):
        assert reader.ids(start, count).tolist() == ids[start:start + count].tolist()
    (tmp_path / "b").write_bytes((tmp_path / "a").read_bytes()[:-3])
    with pytest.raises(ValueError, match="not a complete token file"):
        token_files.TokenReader(fs.LocalFileSystem(), str(tmp_path / "b"))


def test_pieces_have_the_ids_of_whole_texts():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    assert encoder.cut
    rng, plain = random.Random(3), Tokenizer.from_file(TOKENIZER)
    signs = [*"  \t\n\r'.,-<|>19abS\x0b\x1d", "é", "×", "÷", " ", "　", "—", "'s", "'re", "\n\n", "🙂", "<|endoftext|>"]
    texts = [None, "", *["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000)]]
    for start in range(0, len(texts), 100):
        part = texts[start:start + 100]
        ids, sizes = token_files.encode([t.encode() if t else t for t in part], encoder)
        expected = [plain.encode(t or "", add_special_tokens=False).ids for t in part]
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_a_full_memory_is_emptied(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 40)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    plain = Tokenizer.from_file(TOKENIZER)
    for i in range(30):
        text = " ".join(f"strange{i}word{j}" for j in range(i))
        assert token_files.encode([text.encode()], encoder)[0].tolist() == plain.encode(text).ids


def test_stored_ids_are_those_of_the_texts(spark, tmp_path):
    texts = {5: "one two", 1: None, 9: "", -3: "long " * 100_000, 7: "é\n\nà", None: "no id"}
    rows = [(i, t, "file", 1) for i, t in texts.items()] + [(5, "one two", "first", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string, first int")
    token_files.write_tokens(docs, str(tmp_path), TOKENIZER)
    index = token_files.read_index(spark, str(tmp_path))
    found = [tuple(r) for r in token_files.digests(index, str(tmp_path)).orderBy("start").collect()]
    plain, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for i in (None, -3, 1, 5, 5, 7, 9):
        ids = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    # Part of the index reads part of the files.
    assert tuple(token_files.digests(index.where("doc_id = 7"), str(tmp_path)).first()) == expected[5]


def test_empty_table(spark, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), TOKENIZER)
    assert token_files.digests(token_files.read_index(spark, str(tmp_path)), str(tmp_path)).count() == 0
