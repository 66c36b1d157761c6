import datetime as dt
import random

from pyspark.sql import functions as F

from washrank.functions.temporal import period_start


def test_months_start_at_midnight_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ '2023-10-20 13:00:00' AS t")
        assert times.select(period_start("month", F.col("t"))).first()[0] == dt.datetime(2023, 10, 1)
        assert times.select(period_start("day", F.col("t"))).first()[0] == dt.datetime(2023, 10, 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
