"""The array kernels against plain Python on made-up words."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from quayside.llm import decontamination, language, near_duplicates, queries, target_likelihood, token_counts, toxicity
from quayside.llm.batches import find_words


def folded(text):
    return text.translate(decontamination.FOLD).split() if text else []


def test_equal_words_have_equal_hashes_wherever_they_stand():
    words = find_words([b"one two one", None, b"", b"\n two\tone "])
    assert words.starts.tolist() == [0, 3, 3, 3, 5]
    a, b, c, d, e = words.hashes().tolist()
    assert a == c == e and b == d and a != b


def test_phrase_search_finds_what_a_scan_finds():
    rng = random.Random(1)
    for _ in range(150):
        letters, window = "abcdefgh"[:rng.choice([2, 3, 8])] + "xyz", rng.choice([1, 2, 3, 10])

        def made(size, letters=letters):
            return " ".join(rng.choice(letters) for _ in range(size)).encode()

        texts = [rng.choice([None, b"", made(rng.randint(0, 60))]) for _ in range(rng.randint(1, 8))]
        items = [rng.choice([b"", made(rng.randint(0, 14)).replace(b"z", b"a")]) for _ in range(rng.randint(0, 4))]
        hits, found, sizes = decontamination.find_phrases(texts, decontamination.phrases(items, window))
        for text, hit, own, size in zip(texts, hits, found, sizes, strict=True):
            words = folded(text)
            expected, names = np.zeros(len(words), bool), set()
            for number, item in enumerate(map(folded, items)):
                for start in range(max(1, len(item) - window + 1) if item else 0):
                    phrase = item[start:start + window]
                    for at in range(len(words) - len(phrase) + 1):
                        if words[at:at + len(phrase)] == phrase:
                            expected[at:at + len(phrase)] = True
                            names.add(number)
            assert size == len(words) and own == names and hit.tolist() == expected.tolist()


def test_repeated_windows_match_counted_windows():
    rng = random.Random(2)
    texts = [" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 30))).encode() for _ in range(60)]
    words = find_words(texts)
    marked = target_likelihood.repeated_windows(words, words.hashes())
    for text, start, end in zip(texts, words.starts[:-1], words.starts[1:], strict=True):
        own = text.split()
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        inside = {i + s for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for s in range(3)}
        assert np.flatnonzero(marked[start:end]).tolist() == sorted(inside)


def test_similarity_and_groups_match_set_arithmetic():
    rng = np.random.default_rng(3)
    for _ in range(40):
        base = rng.integers(0, 200, 60).astype(np.uint64)
        sets = [np.unique(np.concatenate((base[rng.random(60) < 0.9], rng.integers(0, 200, 5).astype(np.uint64))))
                for _ in range(rng.integers(1, 40))]
        alike = near_duplicates.similar(sets, 0.8)
        plain = [set(s.tolist()) for s in sets]
        expected = [[i != j and len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(plain)] for i, a in enumerate(plain)]
        assert alike.tolist() == expected
        roots = list(range(len(sets)))
        for _ in sets:
            for i, row in enumerate(expected):
                for j, linked in enumerate(row):
                    if linked:
                        roots[i] = roots[j] = min(roots[i], roots[j])
        assert near_duplicates.spread(alike).tolist() == roots


def test_language_decoding_is_the_best_path():
    rng = np.random.default_rng(4)
    sizes = rng.integers(0, 7, 60)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    scores = -rng.random((starts[-1], 3)) * 4

    def worth(own, path):
        return sum(own[i][x] for i, x in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:], strict=False))

    labels = language.decode(scores, starts, 2.5)
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        own = scores[start:end]
        paths = [()]
        for _ in own:
            paths = [(*path, x) for path in paths for x in range(3)]
        assert worth(own, labels[start:end].tolist()) == pytest.approx(max(worth(own, path) for path in paths))


def test_edited_token_tree_counts_like_a_full_encoding(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        splitter = token_counts.Tokenizer(file.read(), queries.PIECES)
    monkeypatch.setattr(token_counts, "LEAF", 3)
    rng = random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "'", "'s", "'l", "l", "1", "23", "é", ".", "!!", "the", " of", "\t", "漢"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 5, 40, 200])))
        tree = token_counts.TokenTree(text, splitter)
        for _ in range(5):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 2, 10, 50]))
            new = "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 4])))
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text() == text
            assert len(tree) == splitter.count(splitter.pattern.findall(text))


def test_edits_of_repeated_lines():
    text = "a\nb\na\nb\n\n\nc\na"
    for edit in reversed(token_counts.repeated_lines(text)):
        text = text[:edit.start] + edit.text + text[edit.end:]
    assert text == "a\nb\n\n\nc"


def test_toxicity_grammar_weighs_clauses():
    insult, target, no, said = toxicity.INSULT, toxicity.TARGET, toxicity.NEGATION, toxicity.REPORT
    plain = toxicity.clause_weight([0, insult])
    assert toxicity.clause_weight([target, 0, insult]) > plain
    assert toxicity.clause_weight([no, 0, insult]) < plain
    assert toxicity.clause_weight([said, target, insult]) < plain
    # A negation reaches three words and not the fourth.
    assert toxicity.clause_weight([no, 0, 0, 0, insult]) == plain
    assert toxicity.clause_weight([0, 0]) == 0


def test_many_edits_at_one_place_stay_cheap():
    """Encoded characters grow with the number of edits, and the counts stay those of the text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        splitter = token_counts.Tokenizer(file.read(), queries.PIECES)
    encoded = []
    for edits in (500, 1000, 2000):
        tree = token_counts.TokenTree("made up words " * 50, splitter)
        for i in range(edits):
            tree.replace(20, 20, f"new{i} word ")
        assert len(tree) == splitter.count(splitter.pattern.findall(tree.text()))
        encoded.append(tree.encoded)
    assert encoded[2] < 2.2 * encoded[1] < 5 * encoded[0]
