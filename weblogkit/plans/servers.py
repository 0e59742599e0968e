"""How busy the web servers are, and when one of them fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import with_one_row
from ..workspace import materialized

HOUR = 3_600_000_000  # microseconds, like all times below


def server_concurrency_hourly(timed_records: DataFrame) -> DataFrame:
    """Per UTC hour with work in progress: ``peak`` requests at one instant, ``peak_at`` (the first such) and ``busy_s``.

    A record with an ``upstream_ms`` above 0 is in progress from its time until that much later, the end excluded.
    It is cut at full hours first, so that every hour is counted on its own and no sweep runs over the whole history.
    """
    start = F.unix_micros("timestamp")
    spans = timed_records.where("timestamp IS NOT NULL AND upstream_ms > 0").select(start.alias("a"), (start + F.col("upstream_ms") * 1000).alias("b"))
    hours = F.explode(F.sequence(F.floor(F.col("a") / HOUR), F.floor((F.col("b") - 1) / HOUR)))
    pieces = spans.select("a", "b", hours.alias("h")).select(
        "h", F.greatest("a", F.col("h") * HOUR).alias("a"), F.least("b", (F.col("h") + 1) * HOUR).alias("b")
    )
    edges = F.explode(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("change")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("change"))))
    # The time in progress is the sum of all ends less the sum of all starts, both counted from the hour's begin.
    instants = pieces.select("h", edges.alias("e")).groupBy("h", "e.at").agg(
        F.sum("e.change").alias("change"), F.sum(-F.col("e.change") * (F.col("e.at") - F.col("h") * HOUR)).alias("busy")
    )
    so_far = Window.partitionBy("h").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.withColumn("running", F.sum("change").over(so_far))
    top = F.max(F.struct("running", (-F.col("at")).alias("before")))
    return running.groupBy("h").agg(top.alias("top"), (F.sum("busy") / 1e6).alias("busy_s")).select(
        F.timestamp_micros(F.col("h") * HOUR).alias("hour"), F.col("top.running").alias("peak"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_at"), "busy_s",
    )


def server_silences(requests: DataFrame, log_files: DataFrame, least_s: int = 600, least_others: int = 50) -> DataFrame:
    """Stretches of ``least_s`` seconds or more without a request on one server while the ``others`` had ``least_others``.

    ``requests`` have ``file_path`` and ``timestamp``. A silence lies between two request times of a server, ``silent_from`` and
    ``silent_until``; after its last request it has no end (NULL) and lasts until the latest request of any server.

    Requests are summed per server and instant. Those of the others inside a silence are the difference of two
    running totals, so silences are never compared with requests.
    """
    known = log_files.where("server IS NOT NULL").select("file_path", "server")
    instants = materialized(
        requests.where("timestamp IS NOT NULL").groupBy("file_path", F.unix_micros("timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
        .join(known, "file_path").groupBy("server", "at").agg(F.sum("n").alias("n"))
    )
    # Running totals over all servers: hours first, then the instants within each hour.
    totals = instants.groupBy("at").agg(F.sum("n").alias("n")).withColumn("h", F.floor(F.col("at") / HOUR))
    earlier = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    hours = totals.groupBy("h").agg(F.sum("n").alias("n")).select("h", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("h").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = totals.withColumn("upto", F.sum("n").over(within)).join(hours, "h").select("at", (F.col("base") + F.col("upto")).alias("upto"), F.col("n").alias("here"))
    last = totals.agg(F.max("at").alias("end"), F.max("upto").alias("all"))
    gaps = instants.select("server", F.col("at").alias("a"), F.lead("at").over(Window.partitionBy("server").orderBy("at")).alias("b"))
    long = with_one_row(gaps, last).where(F.coalesce("b", "end") - F.col("a") >= least_s * 1_000_000)
    before = totals.select(F.col("at").alias("a"), F.col("upto").alias("first"))
    after = totals.select(F.col("at").alias("b"), (F.col("upto") - F.col("here")).alias("second"))
    others = F.coalesce("second", "all") - F.col("first")
    return (
        long.join(before, "a").join(after, "b", "left").withColumn("others", others).where(F.col("others") >= least_others)
        .select("server", F.timestamp_micros("a").alias("silent_from"), F.timestamp_micros("b").alias("silent_until"), "others")
    )
