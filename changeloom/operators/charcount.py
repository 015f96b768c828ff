"""Character histograms of a text column, recomputed or maintained by signed deltas.

A maintained histogram must equal a recount of the source table. Deltas are
built from the change log, never from compacted versions (compaction destroys
the retractions): a create or update adds the after-text's characters, an
update or delete removes the before-text's characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.chars import explode_chars, signed_char_totals


def char_explode(table: DataFrame, text: str, keys: list[str]) -> DataFrame:
    return explode_chars(table, text, keys)


def char_counts(table: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each character over all texts."""
    return signed_char_totals(table.select(F.col(text).alias("text"), F.lit(1).alias("sign")))


def signed_texts(log: DataFrame, column: str = "text") -> DataFrame:
    """(text, sign) rows from change-log rows: +1 after-text, -1 before-text.

    An update that leaves the text unchanged contributes +chars and -chars that
    cancel exactly, so it is skipped before the characters are exploded.
    """
    before, after = F.col(f"before_{column}"), F.col(f"after_{column}")
    changed = ~before.eqNullSafe(after)
    plus = F.when(F.col("op").isin("c") | ((F.col("op") == "u") & changed),
                  F.struct(after.alias("text"), F.lit(1).alias("sign")))
    minus = F.when(F.col("op").isin("d") | ((F.col("op") == "u") & changed),
                   F.struct(before.alias("text"), F.lit(-1).alias("sign")))
    return log.select(F.inline(F.filter(F.array(plus, minus), lambda x: x.isNotNull())))


def distinct_changes(log_with_value: DataFrame) -> DataFrame:
    """One change per distinct message value, so producer re-sends count once.

    Deduplicates on a SHA-256 of the value: a compact shuffle key with no
    practical collision risk even over billions of records.
    """
    return (log_with_value.withColumn("_h", F.sha2(F.col("msg_value"), 256))
            .dropDuplicates(["_h"]).drop("_h"))


def char_counts_incremental(base: DataFrame | None, log_with_value: DataFrame, column: str = "text") -> DataFrame:
    """Counts from an optional base table (+1 per character) plus signed deltas.

    A total that reaches zero disappears; a negative total, which only an
    incomplete feed can produce, is kept.
    """
    deltas = signed_texts(distinct_changes(log_with_value), column)
    if base is not None:
        deltas = base.select(F.col(column).alias("text"), F.lit(1).alias("sign")).unionByName(deltas)
    return signed_char_totals(deltas)


def char_counts_diff(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Characters whose counts differ, a missing side counting 0."""
    e = expected.select("char_", F.col("count").alias("expected"))
    a = actual.select("char_", F.col("count").alias("actual"))
    j = e.join(a, "char_", "full_outer").select(
        "char_", F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
    return j.filter(F.col("expected") != F.col("actual"))
