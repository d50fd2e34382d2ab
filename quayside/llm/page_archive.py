"""Store web pages in WARC archives, each repeated payload once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.warc import register

#: Shorter payloads are stored again instead of being referred to.
SHARED_BYTES = 1000


def page_records(pages: DataFrame, shared_bytes: int = SHARED_BYTES, *, id_col: str = "page_id",
                 url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One WARC record per page, with the HTML in UTF-8 as payload (null: empty).

    Of the records with equal payloads of at least ``shared_bytes`` bytes, that with the
    largest id is a ``response`` and the others are ``revisit`` records that refer to it.
    Rows that repeat the largest id are all responses; a page without an id can only revisit
    or stand alone. The largest ids are found from digests alone, so one payload shared by a
    large part of all pages never gathers in one task.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("target_uri"),
                        payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha1("payload"),
                             "payload_bytes": F.octet_length("payload").cast("long")})
    repeated = (rows.where(F.col("payload_bytes") >= shared_bytes).groupBy(F.col("payload_digest").alias("digest"))
                .agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies"))
                .where("copies > 1 and first_id is not null").drop("copies"))
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return (rows.join(repeated, F.col("payload_digest") == F.col("digest"), "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id")).alias("record_id"), "target_uri",
        F.when(revisit, _record_id(F.col("first_id"))).alias("refers_to"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload")))


def write_archives(records: DataFrame, path: str) -> None:
    """Add ``records`` to the archives in the folder ``path``."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives in ``path``: (page_id, payload_bytes, payload_digest, record_type, refers_to).

    Length and digest of a response come from its payload as read, those of a revisit
    from its headers.
    """
    register(spark)
    records = spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit"))
    response = F.col("record_type") == "response"
    return records.select(
        _page_id(F.col("record_id")).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", _page_id(F.col("refers_to")).alias("refers_to"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def _page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
