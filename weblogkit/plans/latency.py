"""Response times of the edge feed, per endpoint and per client.

Percentiles are exact: requests are counted per distinct number of milliseconds, and a running sum over
these counts finds the value. Answers take at most some ten thousand different times, so a busy
endpoint or client is a bounded number of rows, whatever its traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .records import dedup_request_records, normalise_client


def timed_records(records: DataFrame, timings: DataFrame) -> DataFrame:
    """First deliveries with their ``total_ms`` and ``upstream_ms``, NULL where the edge kept no times."""
    return dedup_request_records(records).join(timings.select("seq", "total_ms", "upstream_ms"), "seq", "left")


def with_ranks(counts: DataFrame, *keys: str, value: str = "ms", n: str = "n") -> DataFrame:
    """Adds ``upto`` (requests of the group with at most this value) and ``timed`` (all with a value)."""
    group = Window.partitionBy(*keys)
    known = F.when(F.col(value).isNotNull(), F.col(n)).otherwise(0)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumns({"upto": F.sum(known).over(upto), "timed": F.sum(known).over(group)})


def at_percent(percent: int, value: str = "ms") -> Column:
    """The smallest value that at least ``percent`` of a group's requests do not exceed, after ``with_ranks``."""
    return F.min(F.when(F.col(value).isNotNull() & (F.col("upto") * 100 >= F.col("timed") * percent), F.col(value)))


def endpoint_latency(records: DataFrame, timings: DataFrame) -> DataFrame:
    """Per path (the endpoint without its query string): ``requests``, ``timed`` ones, their median, 95th and
    99th percentile, and ``server_s``, the seconds that web servers spent on the path."""
    path = F.substring_index("endpoint", "?", 1).alias("path")
    counts = timed_records(records, timings).groupBy(path, F.col("total_ms").alias("ms")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("upstream_ms"), F.lit(0)).alias("server_ms")
    )
    return with_ranks(counts, "path").groupBy("path").agg(
        F.sum("n").alias("requests"), F.max("timed").alias("timed"),
        at_percent(50).alias("p50_ms"), at_percent(95).alias("p95_ms"), at_percent(99).alias("p99_ms"),
        (F.sum("server_ms") / 1000).alias("server_s"),
    )


def client_latency(records: DataFrame, timings: DataFrame) -> DataFrame:
    """Per client: ``timed`` requests and the 95th percentile of their total time, of the web server's
    part and of the rest, the delivery. Tells clients on slow links from those that ask for slow pages."""
    server = F.coalesce("upstream_ms", F.lit(0)).cast("bigint")
    parts = {"total": F.col("total_ms"), "server": server, "delivery": F.col("total_ms") - server}
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("part"), v.alias("ms")) for k, v in parts.items())))
    counts = (
        timed_records(records, timings).where("total_ms IS NOT NULL")
        .select(normalise_client("ip").alias("ip"), each.alias("one"))
        .groupBy("ip", "one.part", "one.ms").agg(F.count(F.lit(1)).alias("n"))
    )
    per_part = with_ranks(counts, "ip", "part").groupBy("ip", "part").agg(F.max("timed").alias("timed"), at_percent(95).alias("p95"))

    def of(part: str) -> Column:
        return F.max(F.when(F.col("part") == part, F.col("p95")))

    return per_part.groupBy("ip").agg(
        F.max("timed").alias("timed"), of("total").alias("p95_ms"),
        of("server").alias("server_p95_ms"), of("delivery").alias("delivery_p95_ms"),
    )
