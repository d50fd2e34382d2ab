"""Counts a catalogue-and-cache run reports, as a table instead of log lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import cache as C
from quayside.operators import catalogue as cat
from quayside.plans.common import RUN_TS, load
from quayside.plans.listings import ITEM_COLUMNS, walk


def _count(df: DataFrame, metric: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(F.lit(metric).alias("metric"), "value")


def run_counts(spark: SparkSession, base_dir: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """``metric, value``: listing pages walked, catalogue rows after the merge,
    cached URLs after the cache update, and catalogue rows before the merge.

    Each count is a distributed aggregate of the same plans the runs write.
    """
    catalogue = load(spark, base_dir, "catalogue")
    w = walk(spark, base_dir)
    merged = cat.merge_catalogue(catalogue, w.items().select(*ITEM_COLUMNS))
    updated = C.update_cache(load(spark, base_dir, "summary_cache"), catalogue,
                             load(spark, base_dir, "publication_pages"), run_ts)
    return (_count(w.pages(), "pages_crawled")
            .unionByName(_count(merged, "catalogue_rows"))
            .unionByName(_count(updated, "cached_urls"))
            .unionByName(_count(catalogue, "input_documents")))
