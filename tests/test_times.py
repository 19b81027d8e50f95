"""UTC dates and cutoffs do not depend on the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from labsieve.functions.times import utc_date, utc_instant


def test_utc_date_and_instant_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.range(1).select(utc_instant("2026-07-01 23:30:00").alias("t"))
        row = df.select(utc_date("t").alias("d"), F.unix_micros("t").alias("us"),
                        (F.col("t") < utc_instant("2026-07-02 00:00:00+00:00")).alias("before")).first()
        assert row.d == dt.date(2026, 7, 1)
        assert row.us == int(dt.datetime(2026, 7, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6)
        assert row.before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
