"""Shared helpers of the end-to-end jobs.

Every job takes a Spark session and the folder that holds the stored tables
(``<base_dir>/<name>.parquet``). Jobs that update a stored table work on a
copy of it in a fresh folder under the session's checkpoint folder, so the
input folder is only ever read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.classify import Taxonomy
from quayside.operators.sentences import stop_words_from_table
from quayside.sources.tables import TABLE_SCHEMAS, read_named, read_table, table_path, write_table
from quayside.session import workspace

# The run time stamped on cache rows by the jobs below, so reruns are reproducible.
RUN_TS = datetime(2027, 1, 1, 0, 0, 0)

# Settings for Python stages over HTML: pages can be hundreds of kilobytes, so
# Arrow batches stay small.
PYTHON_STAGE_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def prepare(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on."""
    for key, value in PYTHON_STAGE_CONF.items():
        spark.conf.set(key, value)


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_named(spark, base_dir, name)


def taxonomy(spark: SparkSession, base_dir: str) -> Taxonomy:
    return Taxonomy.from_table(load(spark, base_dir, "taxonomy"))


def stop_words(spark: SparkSession, base_dir: str) -> tuple:
    return stop_words_from_table(load(spark, base_dir, "stop_words"))


def working_copy(spark: SparkSession, base_dir: str, name: str, run: str) -> str:
    """Copy a stored table into a new run folder and return the copy's path.

    Jobs that replace a table in place run against the copy, never against
    the source folder.
    """
    folder = workspace(spark, run)
    path = table_path(folder, name)
    write_table(read_named(spark, base_dir, name), path)
    return path


def reread(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_table(spark, path, TABLE_SCHEMAS.get(name))
