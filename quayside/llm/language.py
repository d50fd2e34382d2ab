"""Label the languages of texts, also where one text mixes several.

The script of a word narrows the languages it can be in. Within those, the word and its
byte trigrams give it a score per language, and Viterbi decoding finds the best sequence
of languages over all words of a text, in which each switch costs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import Words, slices, split_words

ASCII_LETTERS = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
#: First code point of each script's range, in order; a range ends where the next begins.
SCRIPTS = {
    "latin": 0x41, "greek": 0x370, "cyrillic": 0x400, "armenian": 0x530, "hebrew": 0x590, "arabic": 0x600,
    "indic": 0x900, "thai": 0xE00, "tibetan": 0xF00, "georgian": 0x10A0, "jamo": 0x1100, "other": 0x1200,
    "latin_more": 0x1E00, "greek_more": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3100,
    "hangul": 0xAC00, "rest": 0xD7B0,
}
STARTS = np.array(list(SCRIPTS.values()))
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageRules:
    """``per_language`` documents of each language, chosen by a hash of their id, train the model."""

    per_language: int = 1500
    bucket_bits: int = 16
    #: What a change of language costs, in nats; about two clear words' worth.
    switch: float = 8.0
    #: A script is a language's own if at least this share of its words is written in it.
    script_share: float = 0.01


@dataclass
class LanguageModel:
    """``weights[language, bucket]`` of words and trigrams; ``scripts[script, language]`` allows or rules out."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def letter_words(texts: list[str | None]) -> Words:
    """Runs of letters in lower case, in UTF-8; everything between them becomes a space."""
    encoded = [t.lower().encode() if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8).copy()
    sizes = np.fromiter(map(len, encoded), np.int64, len(texts)) + 1
    inside = ASCII_LETTERS[data] | (data >= 128)
    # Characters from U+0080 to U+00BF, U+2000 to U+2FFF and U+3000 to U+303F are signs, not letters.
    signs = np.flatnonzero((data == 0xC2) | (data == 0xE2) | ((data == 0xE3) & (np.append(data[1:], 0) == 0x80)))
    for shift in range(3):
        at = signs if shift < 2 else signs[data[signs] != 0xC2]
        inside[at + shift] = False
    data[~inside] = 32
    return split_words(data, np.cumsum(sizes) - sizes + 1, inside)


def word_scripts(words: Words) -> np.ndarray:
    """The script of every word's first letter."""
    a, b, c = (words.data[np.minimum(words.begins + i, len(words.data) - 1)].astype(np.int64) for i in range(3))
    point = np.select([a < 0x80, a < 0xE0, a < 0xF0], [
        a, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63], 0x20000)
    return np.maximum(0, np.searchsorted(STARTS, point, side="right") - 1)


def features(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around every byte, and that of every word."""
    data = words.data.astype(np.uint64)
    key = (np.roll(data, 1) << np.uint64(16)) | (data << np.uint64(8)) | np.roll(data, -1)
    shift = np.uint64(64 - bits)
    return (key * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64), (words.hashes() >> shift).astype(np.int64)


def train(docs: DataFrame, rules: LanguageRules = LanguageRules(), *, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang", eligible: Column | None = None) -> LanguageModel:
    """Fit n-gram weights on at most ``per_language`` documents of each known language.

    Rows that ``eligible`` rules out and rows without id, text or language are not read.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    if eligible is not None:
        known = known.where(eligible)
    ids = known.select(F.col(id_col).alias("key"), F.col(lang_col).alias("lang")).distinct()
    languages = sorted(row["lang"] for row in ids.select("lang").distinct().collect())
    chosen = None
    for lang in languages:
        part = ids.where(F.col("lang") == lang).orderBy(F.xxhash64("key"), "key").limit(rules.per_language)
        chosen = part if chosen is None else chosen.union(part)
    size = 1 << rules.bucket_bits
    if chosen is None:
        return LanguageModel([], np.zeros((0, size), np.float32), np.zeros((len(STARTS), 0), bool))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((len(languages), size), np.int64)
        scripts = np.zeros((len(languages), len(STARTS)), np.int64)
        for batch in slices(batches):
            texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
            for at, lang in enumerate(languages):
                words = letter_words([t for t, known in zip(texts, langs, strict=True) if known == lang])
                trigrams, whole = features(words, rules.bucket_bits)
                grams[at] += np.bincount(trigrams[words.data != 32], minlength=size) + np.bincount(whole, minlength=size)
                scripts[at] += np.bincount(word_scripts(words), minlength=len(STARTS))
        for kind, table in (("gram", grams), ("script", scripts)):
            for at in range(len(languages)):
                used = np.flatnonzero(table[at])
                yield pa.RecordBatch.from_pydict({
                    "kind": pa.array([kind] * len(used), pa.string()), "lang": np.full(len(used), at), "bucket": used, "n": table[at][used]})

    texts = known.select(F.col(id_col).alias("key"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counted = (texts.where("text is not null").join(F.broadcast(chosen), ["key", "lang"]).select("text", "lang")
               .mapInArrow(count, "kind string, lang long, bucket long, n long")
               .groupBy("kind", "lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    grams, scripts = np.zeros((size, len(languages))), np.zeros((len(STARTS), len(languages)))
    for kind, table in (("gram", grams), ("script", scripts)):
        part = counted[counted["kind"] == kind]
        table[part["bucket"].to_numpy(), part["lang"].to_numpy()] = part["n"]
    shares = (grams + 0.5) / (grams + 0.5).sum(axis=0)
    weights = np.log(shares) - np.log(shares.mean(axis=1, keepdims=True))
    return LanguageModel(languages, np.ascontiguousarray(weights.T, np.float32),
                         scripts >= np.maximum(1, rules.script_share * scripts.sum(axis=0)))


def word_scores(words: Words, model: LanguageModel, bits: int) -> np.ndarray:
    """Log-likelihood per word and language, less the word's best, so 0 is best.

    Languages that don't use the word's script get the floor; a word in a script that
    no language uses says nothing.
    """
    trigrams, whole = features(words, bits)
    scores = np.zeros((len(whole), len(model.languages)))
    for at, weights in enumerate(model.weights):
        total = np.cumsum(weights[trigrams], dtype=np.float64)
        # Overlapping trigrams repeat each other's evidence, hence the third.
        scores[:, at] = (total[words.ends - 1] - total[words.begins - 1]) / 3 + weights[whole]
    allowed = model.scripts[word_scripts(words)]
    scores = np.where(allowed, scores, -np.inf)
    scores[~allowed.any(axis=1)] = 0
    return np.maximum(scores - scores.max(axis=1, keepdims=True), -12)


def decode(scores: np.ndarray, starts: np.ndarray, switch: float) -> np.ndarray:
    """The best language of every word of several texts.

    A text needs no decoding if no other language leads its best one by more than half
    of what a switch costs over any run of words: a path through k others gains at most k
    halves and takes at least k - 1 switches.
    """
    total = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)))
    labels = np.repeat((total[starts[1:]] - total[starts[:-1]]).argmax(axis=1), np.diff(starts))
    owners = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    own = scores[np.arange(len(scores)), labels]
    mixed = np.zeros(len(starts) - 1, bool)
    for column in scores.T:
        lead = column - own
        run = np.cumsum(lead)
        # Each text lies below all sums of the texts before it, so the least sum starts anew.
        run -= owners * (run.max(initial=0) - run.min(initial=0) + 1)
        mixed[owners[run - np.minimum.accumulate(run - lead) > switch / 2]] = True
    chosen = np.flatnonzero(mixed)
    if len(chosen):
        for text, path in zip(chosen, viterbi([scores[starts[i]:starts[i + 1]] for i in chosen], switch), strict=True):
            labels[starts[text]:starts[text + 1]] = path
    return labels


def viterbi(texts: list[np.ndarray], switch: float) -> list[np.ndarray]:
    """The path with the highest sum of scores less ``switch`` per change, for each text.

    All texts advance together, the longest first, so each step is one operation on arrays.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order])
    starts = np.cumsum(sizes) - sizes
    scores = np.concatenate([texts[i] for i in order])
    n_langs = scores.shape[1]
    came = np.zeros(scores.shape, np.int16)
    best = np.zeros((len(order), n_langs))
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    for step, n in enumerate(active):
        at, last = starts[:n] + step, best[:n]
        top = last.argmax(axis=1)
        jump = last.max(axis=1)[:, None] - switch
        came[at] = np.where(jump > last, top[:, None], np.arange(n_langs))
        best[:n] = np.maximum(last, jump) + scores[at]
    state, labels = best.argmax(axis=1), np.zeros(len(scores), np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    paths: list = [None] * len(texts)
    for place, i in enumerate(order):
        paths[i] = labels[starts[place]:starts[place] + sizes[place]]
    return paths


def predict(docs: DataFrame, model: LanguageModel, rules: LanguageRules = LanguageRules(), *,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Languages of every document: (doc_id, lang_pred, score, spans).

    ``lang_pred`` has most words, the first in alphabetical order on a tie, and ``score``
    is their share. ``spans`` lists (lang, start, end) in words, end exclusive. A text
    that is null or has no letter gets ``und``, 0 and no spans, as do all texts if
    the model knows no language.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            words = letter_words(texts)
            langs, scores, spans = [], [], []
            labels = decode(word_scores(words, model, rules.bucket_bits), words.starts,
                            rules.switch) if model.languages else None
            for text, start, end in zip(texts, words.starts[:-1], words.starts[1:], strict=True):
                if labels is None or not text or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN), scores.append(0.0), spans.append([])
                    continue
                own = labels[start:end]
                counts = np.bincount(own, minlength=len(model.languages))
                langs.append(model.languages[counts.argmax()])
                scores.append(float(counts.max() / max(1, len(own))))
                cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(own)] if len(own) else []
                spans.append([{"lang": model.languages[own[a]], "start": a, "end": b}
                              for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(label, f"doc_id {kind}, lang_pred string, score double, "
                                  "spans array<struct<lang: string, start: long, end: long>>")
