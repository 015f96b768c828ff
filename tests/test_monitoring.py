import datetime as dt
import math
import random

from pyspark.sql import functions as F

from changeloom.functions.keyed import carry_before


def test_carry_before_last_and_max_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(4)
    rows = []
    for seq in range(400):
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 6)
        val = rnd.choice([None, rnd.randint(0, 1000)])
        rows.append((key, seq, seq // 25, val))
    df = spark.createDataFrame(rows, "k long, seq long, chunk long, v long")
    for hot_rows in (20, 10_000, None):
        opts = dict(width=25, hot_rows=hot_rows)
        last = carry_before(df, ["k"], F.col("seq"), ["seq"], F.col("v"), how="last", out="c", **opts)
        mx = carry_before(df, ["k"], F.col("seq"), ["seq"], F.col("v"), how="max", out="c", **opts)
        got_last = {r.seq: r.c for r in last.collect()}
        got_max = {r.seq: r.c for r in mx.collect()}
        prev_last, prev_max = {}, {}
        for k, seq, _, v in rows:
            assert got_last[seq] == prev_last.get(k)
            assert got_max[seq] == prev_max.get(k)
            if v is not None:
                prev_last[k] = v
                prev_max[k] = max(v, prev_max.get(k, v))
