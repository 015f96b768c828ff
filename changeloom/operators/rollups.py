"""Counts, distinct keys and delay percentiles over any period, from one stored state per day.

A state is a row of sketches that can be merged: a HyperLogLog sketch of the keys and
a KLL sketch of the delays. Longer periods, and changes that arrive late, merge states
and never go back to the changes. The bounds on the error hold for merged states too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sizes of the sketches: distinct keys within about 0.8 %, ranks of percentiles within about 0.3 % (standard error).
KEY_BITS, LAG_SIZE = 14, 1600


def daily_states(changes: DataFrame) -> DataFrame:
    """One state per day from ``changes`` (day, key, lag_ms, which may be NULL)."""
    lags = F.when(F.count("lag_ms") > 0, F.kll_sketch_agg_bigint("lag_ms", LAG_SIZE))
    return changes.groupBy("day").agg(F.count("*").alias("changes"), F.hll_sketch_agg("key", KEY_BITS).alias("keys"),
                                      lags.alias("lags"))


def _merged(sketches: Column) -> Column:
    """One KLL sketch of those in an array, NULL if it has none."""
    return F.when(F.size(sketches) > 0, F.aggregate(F.slice(sketches, 2, F.size(sketches)), F.get(sketches, F.lit(0)),
                                                    F.kll_sketch_merge_bigint))


def merge_states(states: DataFrame, by: list[str]) -> DataFrame:
    """One state for each group of few states."""
    return states.groupBy(*by).agg(F.sum("changes").alias("changes"), F.hll_union_agg("keys").alias("keys"),
                                   F.collect_list("lags").alias("lags")).withColumn("lags", _merged(F.col("lags")))


def update_states(states: DataFrame, late: DataFrame) -> DataFrame:
    """The daily ``states`` after further changes (see ``daily_states``) of any days."""
    return merge_states(states.unionByName(daily_states(late)), ["day"])


def period_rollup(states: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """For each day with a state and each length, the period of so many calendar days that ends there.

    Returns last_day, days, changes, keys_estimate, and p50_ms and p99_ms, which are NULL without a delay.
    """
    def ends(n: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                           lambda k: F.struct(F.date_add("day", k).alias("last_day"), F.lit(n).alias("days")))

    periods = F.flatten(F.array(*map(ends, lengths)))
    dealt = states.select("changes", "keys", "lags", F.inline(periods))
    ended = dealt.join(states.select(F.col("day").alias("last_day")), "last_day", "left_semi")
    found = merge_states(ended, ["last_day", "days"])
    return found.select("last_day", "days", "changes", F.hll_sketch_estimate("keys").cast("double").alias("keys_estimate"),
                        *[F.kll_sketch_get_quantile_bigint("lags", F.lit(p)).alias(name)
                          for p, name in ((0.5, "p50_ms"), (0.99, "p99_ms"))])
