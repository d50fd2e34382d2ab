"""Declared schemas, scans and sinks of the stored tables.

Every stored table is read with its declared schema, so an empty or missing
input still has the right columns. Replacing a table never writes into the
path being read: the new version goes to a staging folder first and is then
swapped in with two renames, so a failure leaves either the old or the new
table in full.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("last_updated", T.StringType()),
])

CACHE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("last_scraped", T.TimestampNTZType()),
])

PUBLICATION_PAGES_SCHEMA = T.StructType([
    T.StructField("snap_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

LISTING_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

LISTING_SOURCES_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("start_url", T.StringType()),
    T.StructField("organisation", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

TAXONOMY_SCHEMA = T.StructType([
    T.StructField("label_idx", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

NLI_MODEL_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

RAW_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

CLASSIFIED_SCHEMA = T.StructType(CATALOGUE_SCHEMA.fields + [
    T.StructField("summary", T.StringType()),
    T.StructField("model_text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.FloatType()),
    T.StructField("margin", T.FloatType()),
    T.StructField("final_label", T.StringType()),
    T.StructField("review_flag", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType(CATALOGUE_SCHEMA.fields + [
    T.StructField("gone_since", T.TimestampNTZType()),
    T.StructField("last_text", T.StringType()),
])

TABLE_SCHEMAS = {
    "catalogue": CATALOGUE_SCHEMA,
    "summary_cache": CACHE_SCHEMA,
    "publication_pages": PUBLICATION_PAGES_SCHEMA,
    "listing_pages": LISTING_PAGES_SCHEMA,
    "listing_sources": LISTING_SOURCES_SCHEMA,
    "taxonomy": TAXONOMY_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "nli_model": NLI_MODEL_SCHEMA,
    "pages": RAW_PAGES_SCHEMA,
    "classified": CLASSIFIED_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of a named table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan of a file or folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one of the known tables under ``base_dir`` with its declared schema."""
    return read_table(spark, table_path(base_dir, name), TABLE_SCHEMAS.get(name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table, or an empty one with ``schema`` when the path is absent.

    Only a missing path means "empty": any other read error (a corrupt file,
    a schema that does not fit) propagates instead of silently producing an
    empty table that a later write would store over the real one.
    """
    restore_table(spark, path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    stored = spark.read.parquet(path).schema
    for f in schema.fields:
        if f.name not in stored.fieldNames():
            raise ValueError(f"{path}: column {f.name} missing")
        if stored[f.name].dataType != f.dataType:
            raise ValueError(
                f"{path}: column {f.name} is {stored[f.name].dataType.simpleString()},"
                f" expected {f.dataType.simpleString()}"
            )
    return df


def move_table(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished table folder; the target must not exist."""
    fs, to = _fs(spark, target)
    parent = to.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    # Renaming onto an existing folder would put the source inside it.
    if fs.exists(to) or not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source), to):
        raise IOError(f"could not move {source} to {target}")


def restore_table(spark: SparkSession, path: str) -> None:
    """Put back the old table if a run stopped between moving it aside and moving the new one in."""
    fs, target = _fs(spark, path)
    if fs.exists(target) or target.getParent() is None or not fs.exists(target.getParent()):
        return
    aside = [s for s in fs.listStatus(target.getParent()) if s.getPath().getName().startswith(f"{target.getName()}.previous-")]
    if aside:
        move_table(spark, max(aside, key=lambda s: s.getModificationTime()).getPath().toString(), path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    ``df`` may be a plan that reads ``path`` itself: it is written in full to
    a staging folder beside the target before the old table is touched. Then
    the old table is moved aside, the new one moved in, and the old one
    removed. A run that stops in between leaves the old table aside, from
    where the next read or write by this module puts it back. One run at a
    time may replace a table.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{token}"
    df.write.mode("errorifexists").parquet(staging)
    restore_table(spark, path)
    aside = f"{path.rstrip('/')}.previous-{token}"
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        move_table(spark, staging, path)
        return
    move_table(spark, path, aside)
    try:
        move_table(spark, staging, path)
    except Exception:
        restore_table(spark, path)
        raise
    fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(aside), True)


# CSV options that round-trip every string: header line, RFC 4180 quoting
# (quotes doubled, not backslash-escaped), values never trimmed, empty strings
# written as empty fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": None,
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV parts with a header line and no index."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with a declared schema.

    The export writes null and '' alike as an empty field, and the reader
    returns null for an empty field; string columns therefore read back as
    '' there. Other columns keep null.
    """
    opts = {k: v for k, v in CSV_READ_OPTIONS.items() if v is not None}
    df = spark.read.schema(schema).options(**opts).csv(path)
    return df.select(*[
        F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ])
