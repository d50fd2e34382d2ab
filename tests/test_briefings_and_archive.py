"""Team briefings against a plain eigenvector calculation, and the archive of withdrawn publications. All texts are made up for the test."""

import datetime as dt

import numpy as np
import pytest

from quayside.operators import centrality
from quayside.operators.sentences import tfidf_matrix
from quayside.plans import archive
from quayside.sources.tables import CACHE_SCHEMA, CATALOGUE_SCHEMA, PUBLICATION_PAGES_SCHEMA, write_table
from test_small_tables import LONG, OTHER, page

WORDS = "harbour quay pier ship cod herring net grant office form the tide".split()
DAYS = [dt.datetime(2026, 1, n) for n in range(1, 9)]


def walked(sentences, stop):
    """Shares of the walk's steps from the full matrix of its moves."""
    x = tfidf_matrix(sentences, stop)
    used = np.flatnonzero(x.any(axis=1))
    similar = x[used] @ x[used].T
    moves = 0.85 * similar / similar.sum(axis=1, keepdims=True) + 0.15 / len(used)
    values, vectors = np.linalg.eig(moves.T)
    share = np.real(vectors[:, np.argmax(np.real(values))])
    return {sentences[i]: s * len(used) for i, s in zip(used, share / share.sum(), strict=True)}


@pytest.mark.parametrize("part", [100_000, 3])
def test_centrality_equals_the_eigenvector(spark, monkeypatch, part):
    monkeypatch.setattr(centrality, "SENTENCES_A_PART", part)
    random = np.random.default_rng(5)
    groups = {name: sorted({" ".join(random.choice(WORDS, size)) for size in random.integers(1, 9, count)})
              for name, count in (("large", 60), ("small", 4))}
    groups["small"].append("the the")  # only stop words
    groups["single"] = ["quay"]
    rows = [(g, s) for g, own in groups.items() for s in own]
    df = spark.createDataFrame([(g, s, i) for i, (g, s) in enumerate(rows)], "team string, sentence string, id long")
    got = {(r["team"], r["sentence"]): r["centrality"] for r in centrality.sentence_centrality(df, "team", ("the",)).collect()}
    want = {(g, s): c for g, own in groups.items() for s, c in walked(own, ("the",)).items()}
    assert got == pytest.approx(want, abs=1e-7)


def test_most_central_breaks_ties_by_text(spark):
    rows = [("a", "y", 1.00000001), ("a", "x", 1.0), ("a", "z", 2.0), ("b", "x", 1.0)]
    got = centrality.most_central(spark.createDataFrame(rows, "team string, sentence string, centrality double"), "team", 2)
    assert sorted(tuple(r)[:3] for r in got.collect()) == [("a", 1, "z"), ("a", 2, "x"), ("b", 1, "x")]


def test_no_sentences(spark):
    assert centrality.sentence_centrality(spark.createDataFrame([], "team string, sentence string, id long"), "team", ()).count() == 0


FETCHES = {  # status and text by day
    "withdrawn": [(200, page(LONG)), (404, None), (500, None), (404, "gone"), (410, "gone")],
    "back": [(404, None), (200, page(LONG))], "failing": [(404, None), (0, None)],
    "never-seen": [(410, None)], "uncached": [(404, None), (404, None)], "uncatalogued": [(404, None)],
}
CATALOGUE = [("withdrawn", "One", "N/A"), ("withdrawn", "Two", "N/A"), ("back", "B", "N/A"), ("failing", "F", "N/A"),
             ("never-seen", "N", "1 May 2024"), ("uncached", "U", "N/A"), ("unfetched", "X", "N/A"), (None, "No URL", "N/A")]
CACHE = [("withdrawn", "old", DAYS[0]), ("never-seen", OTHER, DAYS[1]), ("never-seen", "older", DAYS[0]), ("back", "b", DAYS[0])]
ARCHIVED = [("never-seen", "N", "1 May 2024", DAYS[0], OTHER), ("uncached", "U", "N/A", DAYS[0], ""),
            ("withdrawn", "One", "N/A", DAYS[3], LONG), ("withdrawn", "Two", "N/A", DAYS[3], LONG)]


@pytest.mark.parametrize("stop", [None, "archive", "catalogue"])
def test_withdrawn_publications_move_once(spark, tmp_path, monkeypatch, stop):
    """Also when a run stops after it has written the table named ``stop``."""
    fetches = [(url, html, status, None, day, day) for url, own in FETCHES.items() for day, (status, html) in zip(DAYS, own)]
    fetches = spark.createDataFrame([(i, *row) for i, row in enumerate(fetches)] * 2, PUBLICATION_PAGES_SCHEMA)
    paths = [str(tmp_path / name) for name in ("catalogue", "cache", "archive")]
    write_table(spark.createDataFrame(CATALOGUE, CATALOGUE_SCHEMA), paths[0])
    write_table(spark.createDataFrame(CACHE, CACHE_SCHEMA), paths[1])

    def rows(path):
        return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=repr)

    if stop:
        def write(df, path):
            write_table(df, path)
            if path.endswith(stop):
                raise KeyboardInterrupt

        monkeypatch.setattr(archive, "write_table", write)
        with pytest.raises(KeyboardInterrupt):
            archive.archive_withdrawn_at(spark, *paths, fetches)
        monkeypatch.undo()
    moved = archive.archive_withdrawn_at(spark, *paths, fetches)
    if stop != "catalogue":
        assert sorted(tuple(r) for r in moved.collect()) == ARCHIVED
    for _ in range(2):
        assert rows(paths[2]) == ARCHIVED
        assert rows(paths[0]) == sorted((r for r in CATALOGUE if r[0] in ("back", "failing", "unfetched", None)), key=repr)
        assert rows(paths[1]) == [("back", "b", DAYS[0])]
        assert archive.archive_withdrawn_at(spark, *paths, fetches).count() == 0


def test_terms_of_one_sentence_are_told_apart(spark):
    rows = spark.createDataFrame([("a", 1, "harbour plan"), ("a", 2, "harbour fees"), ("b", 3, "plan")], "team string, id long, sentence string")
    shared = centrality.term_weights(rows, "team", ()).where("not alone").select("id").collect()
    assert sorted(r["id"] for r in shared) == [1, 2]
