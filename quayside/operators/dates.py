"""Infer the format of date columns that are stored as text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import DISPLAY_DATE_SHAPE, ustrip


@dataclass(frozen=True)
class DateFormat:
    """A Spark datetime pattern and the shape of the texts that it may read."""

    pattern: str
    shape: str

    def reads(self, text: Column) -> Column:
        """Whether a stripped text is a real date in this format; month names may have any case."""
        return text.rlike(self.shape) & F.try_to_date(F.initcap(text), self.pattern).isNotNull()


DATE_FORMATS = (
    DateFormat("d MMMM yyyy", DISPLAY_DATE_SHAPE),
    DateFormat("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
    DateFormat("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
    DateFormat("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
)


def inferred_date_formats(df: DataFrame, formats: tuple = DATE_FORMATS) -> DataFrame:
    """``column_name, format, parsed, unparsed, ambiguous`` for every column of text in ``df``.

    Each value votes for all formats that read it; the format with most votes wins, the first one
    on ties, and ``ambiguous`` says that there was a tie. A column that no format
    reads gets null. Nulls are no values. All columns are counted in one pass.
    """
    counts = []
    for i, name in enumerate(df.columns):
        text = ustrip(F.col(f"`{name}`"))
        counts += [F.count_if(f.reads(text)).alias(f"c{i}_{k}") for k, f in enumerate(formats)] + [F.count(text).alias(f"c{i}_all")]
    columns = [F.struct(F.lit(name).alias("column_name"), F.array(*[f"c{i}_{k}" for k in range(len(formats))]).alias("votes"),
                        F.col(f"c{i}_all").alias("values")) for i, name in enumerate(df.columns)]
    rows = df.agg(*counts).select(F.inline(F.array(*columns)))
    most = F.array_max("votes")
    patterns = F.array(*[F.lit(f.pattern) for f in formats])
    return rows.select(
        "column_name", F.when(most > 0, F.get(patterns, (F.array_position("votes", most) - 1).cast("int"))).alias("format"),
        most.alias("parsed"), (F.col("values") - most).alias("unparsed"),
        ((most > 0) & (F.size(F.filter("votes", lambda n: n == most)) > 1)).alias("ambiguous"))
