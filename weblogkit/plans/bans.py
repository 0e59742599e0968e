"""Replaying a ban rule over past requests, to see what it would have blocked before it goes live.

The rule: a client with ``failures`` failed requests within ``window_s`` seconds is blocked for
``ban_s`` seconds. Each ban changes what counts next -- failures under a ban or spent on an earlier one
count no more -- so a client's failures are gone through in time order, with the few that may
still count as the only state. Everything before and after that step is a plain aggregate or join.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import materialized

MICROS = 1_000_000


@dataclass(frozen=True)
class BanRule:
    failures: int = 5
    window_s: int = 600
    ban_s: int = 600
    #: Answers that count as a failure: refused, forbidden, not found.
    statuses: tuple[int, ...] = (401, 403, 404)


def _replay(rule: BanRule):
    """Reads (ip, time, failed requests) ordered by client and time; yields the bans."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, recent, counted, until = None, deque(), 0, None
        for batch in batches:
            bans = []
            for ip, at, n in zip(*(batch.column(c).to_pylist() for c in ("ip", "at", "failed"))):
                if ip != client:
                    client, counted, until = ip, 0, None
                    recent.clear()
                if until is not None and at <= until:
                    continue
                while recent and recent[0][0] <= at - rule.window_s * MICROS:
                    counted -= recent.popleft()[1]
                recent.append((at, n))
                counted += n
                if counted >= rule.failures:
                    bans.append((ip, at, counted))
                    until, counted = at + rule.ban_s * MICROS, 0
                    recent.clear()
            columns = zip(*bans) if bans else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["ip", "at", "failures"]
            )

    return run


def client_bans(requests: DataFrame, rule: BanRule = BanRule()) -> DataFrame:
    """One row per ban: ``ip, banned_at, failures`` that led to it, and ``blocked`` requests it would have stopped.

    A ban starts with the failure that reaches the limit and covers what comes later, up to and
    including ``ban_s`` seconds after it. Requests of one instant count together; those without a time are left out.

    Requests are first summed per client and instant, so one client's rows are bounded by its time
    span, not its traffic, and only instants with failures are replayed, as a sorted stream.
    Bans are matched with the requests they cover by client and slot of ``ban_s`` seconds.
    """
    failed = F.count_if(F.col("status").isin(*rule.statuses))
    instants = materialized(
        requests.where("timestamp IS NOT NULL")
        .groupBy("ip", F.unix_micros("timestamp").alias("at"))
        .agg(F.count(F.lit(1)).alias("requests"), failed.alias("failed"))
    )
    ordered = instants.where("failed > 0").select("ip", "at", "failed").repartition("ip").sortWithinPartitions("ip", "at")
    bans = materialized(ordered.mapInArrow(_replay(rule), "ip string, at bigint, failures bigint"))
    width = max(1, rule.ban_s) * MICROS
    slot = F.floor(F.col("at") / width)
    covering = bans.select("ip", F.col("at").alias("banned"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    blocked = (
        instants.withColumn("slot", slot)
        .join(covering, ["ip", "slot"])
        .where((F.col("at") > F.col("banned")) & (F.col("at") <= F.col("banned") + rule.ban_s * MICROS))
        .groupBy("ip", F.col("banned").alias("at"))
        .agg(F.sum("requests").alias("blocked"))
    )
    return bans.join(blocked, ["ip", "at"], "left").select(
        "ip", F.timestamp_micros("at").alias("banned_at"), "failures", F.coalesce("blocked", F.lit(0)).alias("blocked")
    )
