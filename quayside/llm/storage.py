"""Intermediate tables and bounded training samples shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation,
    and lets later steps read single columns.
    """
    path = workspace(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, *,
                    id_col: str = "doc_id", text_col: str = "text",
                    eligible: Column | None = None) -> DataFrame:
    """At most ``per_class`` documents of each value of ``labels.<label>``: (key, text, label).

    Documents are chosen by a hash of their id, so reruns agree. The chosen ids
    number at most ``per_class`` times two, which bounds the broadcast. Rows
    without an id, a label or a text are left out.
    """
    known = labels.where(F.col(id_col).isNotNull())
    if eligible is not None:
        known = known.where(eligible)
    chosen = None
    for value in (0, 1):
        part = (known.where(F.col(label) == value)
                .select(F.col(id_col).alias("key"), F.lit(value).alias("label")).distinct()
                .orderBy(F.xxhash64("key"), "key").limit(per_class))
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "key").select("key", "text", "label")
