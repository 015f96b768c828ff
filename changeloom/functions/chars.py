"""Characters of a text column, as Unicode code points.

Splitting on the empty pattern yields code points (an emoji with a skin tone is
two, a decomposed accent is its own character); no case folding or
normalisation is applied. NULL and empty texts contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_chars(text: Column) -> Column:
    return text.isNotNull() & (F.length(text) > 0)


def explode_chars(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per character: ``keep`` columns, 1-based ``pos`` and ``char_``."""
    return (df.filter(has_chars(F.col(text)))
            .select(*keep, F.posexplode(F.split(F.col(text), "")).alias("pos0", "char_"))
            .select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "char_"))


def signed_char_totals(signed_texts: DataFrame, text: str = "text", sign: str = "sign",
                       group: list[str] | None = None) -> DataFrame:
    """Net signed count per character (and ``group``), dropping totals of zero.

    The explode feeds a partial aggregate in the same stage, so only one row
    per (task, character) is shuffled, however common the character.
    """
    group = group or []
    exploded = (signed_texts.filter(has_chars(F.col(text)))
                .select(*group, F.col(sign).cast("bigint").alias("_sign"),
                        F.explode(F.split(F.col(text), "")).alias("char_")))
    return (exploded.groupBy(*group, "char_").agg(F.sum("_sign").alias("count"))
            .filter(F.col("count") != 0))
