"""Stored tables stay whole wherever a run stops."""

import os

import pytest

from quayside.session import materialize, workspace
from quayside.sources import tables
from quayside.sources.tables import CATALOGUE_SCHEMA, read_or_empty, write_table


def rows(spark, *urls):
    return spark.createDataFrame([(u, "title", "N/A") for u in urls], CATALOGUE_SCHEMA)


def urls(df):
    return sorted(r["url"] for r in df.collect())


def test_stop_between_the_renames_keeps_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "catalogue.parquet")
    write_table(rows(spark, "a", "b"), path)
    move = tables.move_table

    def stop(session, source, target):
        if ".staging-" in source:
            raise KeyboardInterrupt
        move(session, source, target)

    monkeypatch.setattr(tables, "move_table", stop)
    with pytest.raises(KeyboardInterrupt):
        write_table(rows(spark, "c"), path)
    monkeypatch.undo()
    assert not os.path.exists(path)
    assert urls(read_or_empty(spark, path, CATALOGUE_SCHEMA)) == ["a", "b"]
    write_table(rows(spark, "a", "b", "c"), path)
    assert urls(read_or_empty(spark, path, CATALOGUE_SCHEMA)) == ["a", "b", "c"]


def test_many_jobs_share_one_checkpoint_folder(spark):
    materialize(spark.range(1))
    before = spark.sparkContext.getCheckpointDir(), os.path.dirname(workspace(spark))
    for _ in range(200):
        workspace(spark)
    materialize(spark.range(1))
    assert (spark.sparkContext.getCheckpointDir(), os.path.dirname(workspace(spark))) == before
