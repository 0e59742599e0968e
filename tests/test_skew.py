"""A client holding a third of all requests must not land in one task."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows
from weblogkit.operators.sessionize import _partitioned_requests, sessionize, tag_requests

T0 = dt.datetime(2024, 3, 1)


def traffic(spark):
    # made-up traffic: one crawler-like client every 3 s for 48 hours with pauses, and 300
    # ordinary clients with a few requests each; the hot client holds about a third of rows
    hot = spark.range(0, 57600).select(
        F.lit("203.0.113.7").alias("ip"),
        (F.lit(T0) + F.make_dt_interval(secs=F.col("id") * 3 + F.floor(F.col("id") / 5000) * 2400)).alias("timestamp"),
    )
    others = spark.range(0, 115200).select(
        F.concat(F.lit("10.0.0."), (F.col("id") % 300).cast("string")).alias("ip"),
        (F.lit(T0) + F.make_dt_interval(secs=(F.col("id") * 37) % 172800)).alias("timestamp"),
    )
    base = hot.unionByName(others)
    return base.select("ip", "timestamp", F.lit("GET").alias("method"),
                       F.concat(F.lit("/p"), (F.hash("timestamp") % 20).cast("string")).alias("endpoint"),
                       F.lit(200).alias("status"))


def textbook_sessions(df, timeout_minutes=30):
    w = Window.partitionBy("ip").orderBy("timestamp")
    gap = F.unix_seconds("timestamp") - F.unix_seconds(F.lag("timestamp").over(w))
    flag = F.when(gap <= timeout_minutes * 60, 0).otherwise(1)
    tagged = df.withColumn("_f", flag).withColumn("session_id", F.sum("_f").over(w))
    return tagged.groupBy("ip", "session_id").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events_count"),
    )


def test_hot_client_is_spread_over_tasks(spark):
    df = traffic(spark)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep the 8 shuffle partitions visible at this small size
    try:
        part, _ = _partitioned_requests(df, 30, "ip", "timestamp", None)
        per_task = part.where(F.col("ip") == "203.0.113.7").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(per_task) >= 6
    assert max(r["count"] for r in per_task) <= 0.35 * sum(r["count"] for r in per_task)


def test_hot_client_sessions_equal_the_textbook_plan(spark):
    df = traffic(spark)
    got = sessionize(df, 30, with_events=False)
    assert rows(got) == rows(textbook_sessions(df))
    full = sessionize(df, 30).where(F.col("ip") == "203.0.113.7").select("session_id", F.size("events").alias("n"), "events_count")
    assert all(r.n == r.events_count for r in full.collect())
    tags = tag_requests(df, 30, bucket_seconds=60).groupBy("ip", "session_id").count()
    assert rows(tags) == rows(textbook_sessions(df).select("ip", "session_id", F.col("events_count").alias("count")))


def test_requests_without_a_time_are_spread(spark):
    # Made-up client: 20,000 different requests whose time could not be read, and two with a time.
    df = spark.range(20_002).select(
        F.lit("203.0.113.7").alias("ip"), F.when(F.col("id") < 2, F.lit(T0)).alias("timestamp"),
        F.lit("GET").alias("method"), F.concat(F.lit("/p"), "id").alias("endpoint"), F.lit(200).alias("status"),
    )
    part, _ = _partitioned_requests(df, 30, "ip", "timestamp", None)
    assert part.select("_part").distinct().count() == 64
    tags = tag_requests(df, 30)
    assert tags.where("timestamp IS NULL AND prev_time IS NULL AND new_session = 1 AND session_id = 20000").count() == 20_000
    assert tags.where("timestamp IS NOT NULL AND session_id = 20001").count() == 2
