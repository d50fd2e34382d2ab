"""Mix sources to target weights by capped water-filling.

Every source gets words in proportion to its weight until it reaches its cap, a
largest number of epochs over its own documents; what capped sources cannot take
is shared again among the others, until no target is above its cap. Documents are
then repeated whole, and a seeded part of each source once more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored

#: Seeded groups per source, from which the last, partial epoch takes a leading part.
GROUPS = 4096
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRules:
    """``share`` of all words is dealt out; no source is read more than ``max_epochs`` times."""

    share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The water level rises with every round that finds further sources at their
    cap, each round being one aggregation over the source table. A source without
    words or weight gets 0. If all sources reach their caps, the rest is not dealt out.
    """
    cap = F.col("source_size") * F.lit(rules.max_epochs)
    sums = sources.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    budget = rules.share * float(sums["size"] or 0)
    level = budget / sums["weight"] if sums["weight"] else 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        found = sources.agg(F.sum(F.when(full, cap)).alias("capped"),
                            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not found["open"]:
            break
        higher = (budget - (found["capped"] or 0.0)) / found["open"]
        if higher <= level:
            break
        level = higher
    # Where no source is open, the level is above every cap.
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)).cast("double"))


def _group(rules: MixRules, id_col: str, text_col: str) -> Column:
    """The seeded group of a document; equal rows share one."""
    key = F.xxhash64(F.lit(rules.seed), F.col(id_col), F.length(text_col))
    return F.pmod(key, F.lit(GROUPS)).cast("int")


def _source_plan(sized: DataFrame, weigh: Callable[[DataFrame], DataFrame], rules: MixRules) -> DataFrame:
    """Per source: size, target, full epochs, and where its last, partial epoch ends.

    Groups below ``cut`` are taken once more, and ``cut_share`` of the group ``cut``.
    """
    groups = stored(sized.groupBy("source", "group").agg(F.sum("size").alias("words")), "mix-groups")
    sources = stored(weigh(groups.groupBy("source").agg(F.sum("words").alias("source_size"))), "mix-sources")
    targets = water_fill(sources, rules).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    last = ((F.col("epochs") - F.floor("epochs")) * F.col("source_size")).alias("last")
    running = groups.join(targets.select(F.col("source").alias("s"), last), F.col("source").eqNullSafe(F.col("s")))
    # At most GROUPS rows of a source meet in a window.
    before = F.sum("words").over(Window.partitionBy("source").orderBy("group")) - F.col("words")
    cuts = (running.withColumn("before", before)
            .where((F.col("before") < F.col("last")) & (F.col("last") <= F.col("before") + F.col("words")))
            .select(F.col("source").alias("cut_source"), F.col("group").alias("cut"),
                    ((F.col("last") - F.col("before")) / F.col("words")).alias("cut_share")))
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("planned_source"), "source_size", "target",
        F.floor("epochs").cast("int").alias("epochs"), F.coalesce("cut", F.lit(-1)).alias("cut"),
        F.coalesce("cut_share", F.lit(0.0)).alias("cut_share")), "mix-plan")


def plan_mix(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], rules: MixRules = MixRules(), *,
             id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """What the mix takes of every document.

    ``weigh`` maps the table of sources (source, source_size) to the same rows with a
    ``weight``. Returns one row per document: (doc_id, source, size, source_size,
    target, whole, part, taken), where ``whole`` counts full repetitions, ``part`` is the
    number of words of a partial one, and ``taken`` sums the words. Only documents in the
    one seeded group at the end of a source's last epoch have a part, so a source meets its
    target but for rounding. Null sources form a source of their own; null and empty texts
    have size 0 and take nothing; repeated rows are separate documents, with equal choices.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), _group(rules, id_col, text_col).alias("group")), "mix-sizes")
    plan = _source_plan(sized, weigh, rules)
    whole = (F.col("epochs") + (F.col("group") < F.col("cut")).cast("int")).alias("whole")
    part = F.when(F.col("group") == F.col("cut"), F.round(F.col("size") * F.col("cut_share"))).otherwise(0)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
            .select("doc_id", "source", "size", "source_size", "target", whole, part.cast("long").alias("part"))
            .withColumn("taken", F.col("whole") * F.col("size") + F.col("part")))


def repeat_documents(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], rules: MixRules = MixRules(), *,
                     id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged.

    Texts stay whole, so a partial repetition is rounded: it counts if it is at least half.
    """
    sized = stored(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                               _group(rules, id_col, text_col).alias("group")), "mix-sizes")
    plan = _source_plan(sized, weigh, rules)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("mix_source"),
                       _group(rules, id_col, text_col).alias("group"))
    again = (F.col("group") < F.col("cut")) | ((F.col("group") == F.col("cut")) & (F.col("cut_share") >= 0.5))
    copies = F.col("epochs") + again.cast("int")
    return (rows.join(plan, F.col("mix_source").eqNullSafe(F.col("planned_source")))
            .select("row", F.explode(F.array_repeat(F.lit(0), copies)))
            .select("row.*"))
