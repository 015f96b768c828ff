import datetime as dt

from pyspark.sql import functions as F

from changeloom.functions.times import utc_date, utc_hour


def test_dates_and_hours_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    ms = [0, 86_399_999, 86_400_000, 1775995200000 - 1]
    df = spark.createDataFrame([(m,) for m in ms], "ms long")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(utc_date(F.col("ms")).alias("d"), F.unix_millis(utc_hour(F.col("ms"))).alias("h")).collect()
            assert [r.d for r in rows] == [dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2),
                                           dt.date(2026, 4, 12)]
            assert [r.h for r in rows] == [0, 82_800_000, 86_400_000, 1775995200000 - 3_600_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
