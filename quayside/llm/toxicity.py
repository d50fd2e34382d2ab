"""Score toxic language with a weighted finite-state grammar.

A lexicon turns the words of a text into classes: insults, threats, targets, negations
and words of reported speech. Three small transducers read the classes of a clause one
after another. The first takes back what is negated, the second what is only reported,
and the third adds weight where an attack meets a target. Composed into one machine, they
give each clause a weight, and a text's score follows from its matched clauses. General
word lists start the lexicon, and labelled texts extend it by words and word stems.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import Words, find_words, mixed, slices
from quayside.llm.decontamination import FOLD, WORD
from quayside.llm.logistic import Logistic, fit
from quayside.llm.storage import stored

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, TAKEN_BACK = range(7)
LEXICON = {
    INSULT: "idiot idiots moron morons loser losers scum stupid trash disgusting pathetic worthless dumb imbecile "
            "retard bastard bitch asshole idiota imbécil estúpido estúpida basura escoria abruti connard connasse "
            "salope crétin débile ordure dummkopf vollidiot arschloch abschaum schlampe trottel missgeburt",
    THREAT: "kill murder strangle stab slaughter töten umbringen erschlagen abstechen tuer égorger matar degollar apuñalar",
    TARGET: "you your yourself he she him her they them du dich dir ihr euch tu te toi vous tú usted ustedes",
    NEGATION: "not never isn aren wasn don doesn nicht kein keine niemals jamais aucun nunca tampoco",
    REPORT: "said says wrote claimed alleged quoted called sagte behauptete schrieb écrit affirmé déclaré dijo afirmó escribió",
}
#: Words after a negation that it takes back.
REACH = 3
#: Bytes of a word that count as a stem.
STEMS = (4, 5, 6, 7)
#: Bytes that end a clause.
BREAKS = np.array([c in b".!?;:\n" for c in range(256)])

#: (state, class) to (next state, class passed on, weight). A class without an entry
#: leaves the state and passes on.
Machine = dict[tuple, tuple]


def negation() -> Machine:
    table: Machine = {}
    for left in range(REACH + 1):
        for symbol in range(7):
            passed = TAKEN_BACK if left and symbol in (INSULT, THREAT) else symbol
            table[left, symbol] = (REACH if symbol == NEGATION else max(0, left - 1), passed, 0.0)
    return table


def reported() -> Machine:
    return {(0, REPORT): (1, OTHER, 0.0), (1, INSULT): (1, TAKEN_BACK, 0.0), (1, THREAT): (1, TAKEN_BACK, 0.0)}


def targeted() -> Machine:
    """States: 0 nothing yet, 1 a target, 2 an attack, 3 both."""
    return {(0, TARGET): (1, TARGET, 0.0), (2, TARGET): (3, TARGET, 0.5),
            (0, INSULT): (2, INSULT, 1.0), (1, INSULT): (3, INSULT, 1.5), (2, INSULT): (2, INSULT, 1.0), (3, INSULT): (3, INSULT, 1.0),
            # A threat needs someone it is aimed at.
            (0, THREAT): (2, THREAT, 0.2), (1, THREAT): (3, THREAT, 1.5), (2, THREAT): (2, THREAT, 0.2), (3, THREAT): (3, THREAT, 1.0),
            (0, TAKEN_BACK): (0, OTHER, 0.3), (1, TAKEN_BACK): (1, OTHER, 0.3),
            (2, TAKEN_BACK): (2, OTHER, 0.3), (3, TAKEN_BACK): (3, OTHER, 0.3)}


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that reads what ``first`` reads and does what ``second`` does with its output."""
    table: Machine = {}
    todo, seen = [(0, 0)], {(0, 0)}
    while todo:
        state = todo.pop()
        for symbol in range(7):
            one, passed, weight = first.get((state[0], symbol), (state[0], symbol, 0.0))
            two, out, more = second.get((state[1], passed), (state[1], passed, 0.0))
            table[state, symbol] = ((one, two), out, weight + more)
            if (one, two) not in seen:
                seen.add((one, two))
                todo.append((one, two))
    # Numbered states, so that the result can be composed again.
    number = {state: i for i, state in enumerate(dict.fromkeys([(0, 0), *sorted(seen, key=str)]))}
    return {(number[s], symbol): (number[n], out, w) for (s, symbol), (n, out, w) in table.items()}


GRAMMAR = compose(compose(negation(), reported()), targeted())


def clause_weight(classes: list[int]) -> float:
    state, total = 0, 0.0
    for symbol in classes:
        state, _, weight = GRAMMAR[state, symbol]
        total += weight
    return total


class Model(NamedTuple):
    """Hashes of words and stems in order, their classes, and the regression on clause weights."""

    terms: np.ndarray
    classes: np.ndarray
    regression: Logistic


def read_words(texts: list[bytes | None]) -> tuple[Words, np.ndarray]:
    """Words in lower case, and the clause that each belongs to."""
    texts = [t or b"" for t in texts]
    words = find_words([t.translate(FOLD) for t in texts], WORD)
    # Folding keeps every byte in its place, so the original shows where clauses end.
    breaks = np.cumsum(BREAKS[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)])
    return words, breaks[words.begins] if len(words.begins) else np.zeros(0, np.int64)


def terms(words: Words) -> list[np.ndarray]:
    """Hashes of every word and of its stems; 0 where a word is too short for one."""
    whole = words.hashes()
    found = [whole]
    for size in STEMS:
        long = words.ends - words.begins > size
        cut = words._replace(ends=np.minimum(words.ends, words.begins + size))
        found.append(np.where(long, mixed(cut.hashes() + np.uint64(size)), np.uint64(0)))
    return found


def lexicon() -> tuple[np.ndarray, np.ndarray]:
    hashes, classes = [], []
    for kind, listed in LEXICON.items():
        found = find_words([listed.encode()]).hashes()
        hashes.append(found)
        classes.append(np.full(len(found), kind))
    return np.concatenate(hashes), np.concatenate(classes)


def learned_terms(sample: DataFrame, odds: float = 2.5) -> np.ndarray:
    """Words and stems that toxic texts use far more often than others.

    An occurrence counts once per preceding word, so copies of one text add nothing. The
    surplus must be larger than the largest that chance gives among so many terms.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _ = read_words(batch.column("text").to_pylist())
            toxic = batch.column("label").to_numpy()[words.owners()] == 1
            before = np.roll(words.hashes(), 1)
            before[words.starts[:-1][np.diff(words.starts) > 0]] = 0
            for kind, found in enumerate(terms(words)):
                use = found != 0
                yield pa.RecordBatch.from_pydict({
                    "kind": np.full(use.sum(), kind, np.int32), "term": found[use].view(np.int64),
                    "before": before[use].view(np.int64), "toxic": toxic[use]})

    pairs = sample.mapInArrow(read, "kind int, term long, before long, toxic boolean").distinct()
    counted = stored(pairs.groupBy("kind", "term").agg(
        F.count_if("toxic").alias("times"), F.count_if(~F.col("toxic")).alias("rest")), "terms")
    totals = counted.groupBy("kind").agg(
        F.sum("times").alias("n_toxic"), F.sum("rest").alias("n_rest"), F.count_if(F.col("times") > 0).alias("n_terms"))
    times, rest, n_toxic, n_rest = map(F.col, ("times", "rest", "n_toxic", "n_rest"))
    ratio = F.log((times + 0.5) / (n_toxic + 1)) - F.log((rest + 0.5) / (n_rest + 1))
    share = n_toxic / (n_toxic + n_rest)
    surplus = times * F.log(times / (times + rest) / share) + rest * F.log(
        F.greatest(rest, F.lit(1)) / (times + rest) / F.greatest(F.lit(1e-9), 1 - share))
    chosen = (counted.where("times > 0").join(totals, "kind")
              .where((surplus >= F.log("n_terms") + 2) & (ratio >= odds)).select("term").distinct().collect())
    return np.array([row["term"] for row in chosen], np.int64).view(np.uint64)


def clause_features(texts: list[bytes | None], known: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Per text: total weight of its clauses, the largest, the number of clauses with any, and its words."""
    words, clauses = read_words(texts)
    kinds = np.zeros(len(clauses), np.int64)
    for found in terms(words):
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        kinds = np.maximum(kinds, np.where((known[at] == found) & (kinds == OTHER), classes[at], OTHER))
    result = np.zeros((len(texts), 4))
    result[:, 3] = np.diff(words.starts)
    attacks = np.flatnonzero((kinds == INSULT) | (kinds == THREAT))
    for clause in np.unique(clauses[attacks]):
        start, end = np.searchsorted(clauses, (clause, clause + 1))
        weight = clause_weight(kinds[start:end].tolist())
        row = result[np.searchsorted(words.starts, start, side="right") - 1]
        row += (weight, 0, 1, 0)
        row[1] = max(row[1], weight)
    return result


def train(sample: DataFrame) -> Model:
    """Fit lexicon and regression on a bounded sample with ``text`` and ``label`` (1: toxic).

    Only the learned terms and four numbers a text leave the tasks, however long the texts are.
    """
    rows = stored(sample.select(F.col("text").cast("binary").alias("text"), F.col("label").cast("int").alias("label")), "sample")
    hashes, classes = lexicon()
    new = np.setdiff1d(learned_terms(rows), hashes)
    hashes, classes = np.concatenate((hashes, new)), np.concatenate((classes, np.full(len(new), INSULT)))
    order = np.argsort(hashes)
    hashes, classes = hashes[order], classes[order]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = clause_features(batch.column("text").to_pylist(), hashes, classes)
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64())), batch.column("label")], ["x", "label"])

    features = rows.mapInArrow(read, "x array<double>, label int").toArrow()
    labels = features.column("label").to_numpy()
    if len(set(labels.tolist())) == 2:
        return Model(hashes, classes, fit(np.log1p(np.array(features.column("x").to_pylist())), labels))
    # Without labels, one plain insult is enough.
    return Model(hashes, classes, Logistic(np.zeros(4), np.ones(4), np.array([6.0, 0, 0, 0, -2.5])))


def score_toxicity(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every document: (doc_id, score, n_clauses), the number of matched clauses.

    Null and empty texts have no clause and get the score of any text without one.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = clause_features(batch.column("text").to_pylist(), model.terms, model.classes)
            odds = np.clip(model.regression.odds(np.log1p(found)), -30, 30)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-odds)),
                                              "n_clauses": found[:, 2].astype(np.int64)})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double, n_clauses long")
