"""Which campaign links lead to checkouts (last-touch attribution).

A touch is a request with a non-empty ``utm_source`` parameter, its campaign. A checkout is credited to
the client's latest touch at or before it, if that is recent enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import SECONDS_PER_DAY, epoch_seconds

CREDIT_DAYS = 7
PARAMETER = "utm_source="


def campaign_of(endpoint: Column) -> Column:
    """The first non-empty ``utm_source`` value of a query string, as written; NULL without one."""
    query = F.when(endpoint.contains("?"), F.substr(endpoint, F.instr(endpoint, "?") + 1))
    named = F.filter(F.split(query, "&"), lambda p: p.startswith(PARAMETER) & (F.length(p) > len(PARAMETER)))
    return F.substr(F.get(named, F.lit(0)), F.lit(len(PARAMETER) + 1))


def campaign_attribution(requests: DataFrame, credit_days: int = CREDIT_DAYS) -> DataFrame:
    """Per campaign: ``touches`` and the ``checkouts`` credited to it; a NULL campaign for checkouts without one.

    Of touches at the same instant the campaign that sorts first wins. Requests without a time are left out.

    This is an as-of join done without joining: a checkout looks for a touch among its client's events
    of the same UTC day, and otherwise takes the last touch of an earlier day from a summary with one row for each
    client and day, so that no window holds all events of a client.
    """
    found = requests.where("timestamp IS NOT NULL").select(
        "ip", "timestamp", campaign_of(F.col("endpoint")).alias("campaign"),
        ((F.col("status") < 400) & (F.substring_index("endpoint", "?", 1) == "/checkout")).cast("int").alias("checkout"),
    )
    # One row per client, instant and campaign: repeated clicks and checkouts of an instant are counted.
    events = (
        found.where("campaign IS NOT NULL OR checkout = 1")
        .groupBy("ip", "timestamp", "campaign")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("checkout").alias("checkouts"))
        .withColumn("day", F.floor(epoch_seconds("timestamp") / SECONDS_PER_DAY))
    )
    # Smallest first: the latest instant, then the campaign in binary order.
    touch = F.when(F.col("campaign").isNotNull(), F.struct((-F.unix_micros("timestamp")).alias("ago"), "campaign"))
    days = events.groupBy("ip", "day").agg(F.min(touch).alias("last"))
    earlier = Window.partitionBy("ip").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ip", "day", F.min("last").over(earlier).alias("earlier"))
    so_far = Window.partitionBy("ip", "day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce("today", "earlier")
    recent = F.unix_micros("timestamp") + last["ago"] <= credit_days * SECONDS_PER_DAY * 1_000_000
    credited = (
        events.withColumn("today", F.min(touch).over(so_far))
        .where("checkouts > 0")
        .join(days, ["ip", "day"])
        .select(F.when(recent, last["campaign"]).alias("campaign"), F.lit(0).cast("bigint").alias("touches"), "checkouts")
    )
    touches = events.where("campaign IS NOT NULL").select("campaign", F.col("n").alias("touches"), F.lit(0).cast("bigint").alias("checkouts"))
    return touches.unionByName(credited).groupBy("campaign").agg(F.sum("touches").alias("touches"), F.sum("checkouts").alias("checkouts"))
