"""Inactivity-gap sessions per client, planned so that no client has to fit in one task.

Rule. Order a client's requests by time, NULL times first. A request opens a session if
it is the client's first, if its own or its predecessor's time is NULL, or if its whole
epoch seconds exceed the predecessor's by more than ``timeout_minutes * 60``. A request's
``session_id`` counts the openings at or before its time, all NULL times being equal: tied
requests share a session, and a client's k NULL-time requests form session k.

Plan. A textbook plan partitions the window by client, which puts a hot client (a crawler
or proxy holding a large share of all traffic) into a single task. Here requests are cut
into time buckets of width ``W <= max(1, timeout * 60)`` seconds (by default the timeout,
capped at 15 minutes; ``bucket_seconds`` narrows it further for extreme skew). Two requests
in one bucket are at most ``W - 1 <= timeout * 60`` seconds apart, so **a bucket never
contains a session boundary**: a whole bucket belongs to one session, and only the
bucket's first request can open one. That reduces numbering to a tiny per-``(client, bucket)`` summary:

1. ``summary``: ``min``/``max`` time per (client, bucket), partially aggregated map-side,
   so its size is bounded by clients x buckets, not by requests. A window over the
   summary (partitioned by client, ordered by bucket) decides whether each bucket opens a
   session and numbers it with a running sum. A hot client has at most one summary row per
   bucket of its time span, whatever its traffic.
2. Requests are shuffled by (client, bucket) -- spreading a hot client over many tasks --
   joined to the summary on that same partitioning, and aggregated per session with a
   map-side partial aggregate, so the second shuffle moves one partial row per bucket.

NULL-time requests use a sentinel bucket that sorts first; it opens ``k`` sessions at once. They have
no neighbours in time, so a client's are spread over ``NULL_PARTS`` parts where single requests are tagged or gathered.

When a line may be loaded more than once, ``dedupe_keys`` names its identity columns; the
copies are dropped inside the (client, bucket) partitions, which costs no extra shuffle
because copies always share client and time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_seconds, gap_seconds
from ..schemas import EVENT_FIELDS

# Bucket of requests without a time; it sorts before every real bucket.
NULL_BUCKET = -(2**63)

_B = "_bucket"

# Requests without a time need no neighbours: each client's are spread over this many parts.
NULL_PARTS = 64

_P = "_part"


def _check_timeout(timeout_minutes: int) -> int:
    if timeout_minutes is None or int(timeout_minutes) != timeout_minutes or timeout_minutes < 0:
        raise ValueError(f"timeout_minutes must be a non-negative integer, got {timeout_minutes!r}")
    return int(timeout_minutes)


# Default upper bound on the bucket width, in seconds. Narrower buckets spread a hot client
# over more tasks; any width up to the timeout keeps the plan exact.
MAX_BUCKET_SECONDS = 900


def bucket_width_seconds(timeout_minutes: int, bucket_seconds: int | None = None) -> int:
    """Bucket width: ``bucket_seconds`` if given, else the timeout capped at ``MAX_BUCKET_SECONDS``.

    A bucket can never hold a session boundary as long as it is at most ``max(1, timeout * 60)``
    seconds wide; wider values are refused.
    """
    widest = max(1, _check_timeout(timeout_minutes) * 60)
    if bucket_seconds is None:
        return min(widest, MAX_BUCKET_SECONDS)
    if int(bucket_seconds) != bucket_seconds or not 1 <= bucket_seconds <= widest:
        raise ValueError(f"bucket_seconds must be an integer between 1 and {widest}, got {bucket_seconds!r}")
    return int(bucket_seconds)


def _with_bucket(df: DataFrame, time: str, width: int) -> DataFrame:
    b = F.floor(epoch_seconds(time) / F.lit(width))
    return df.withColumn(_B, F.coalesce(b, F.lit(NULL_BUCKET)))


def opens_session(gap_s: Column, timeout_minutes: int) -> Column:
    """1 where a request opens a session: no predecessor gap, or a gap above the timeout."""
    return F.when(gap_s.isNull() | (gap_s > F.lit(timeout_minutes * 60)), 1).otherwise(0)


def bucket_summary(
    bucketed: DataFrame,
    timeout_minutes: int,
    key: str = "ip",
    time: str = "timestamp",
    dedupe_keys: Sequence[str] | None = None,
    count_requests: bool = False,
    with_first_last: bool = False,
) -> DataFrame:
    """One row per (client, bucket) with its session number.

    Columns: ``_bmin``, ``_bmax`` (time bounds), ``_n`` (requests; only filled for the NULL
    bucket unless ``count_requests``), ``_prev_max`` (latest time of the client's earlier
    buckets), ``_opens`` (sessions the bucket opens) and ``_sid`` (the bucket's session).
    """
    if count_requests:
        counted = F.struct(*dedupe_keys) if dedupe_keys else None
    else:
        counted = F.when(F.col(time).isNull(), F.struct(*dedupe_keys) if dedupe_keys else F.lit(1))
    extra = []
    if with_first_last:
        ev = event_struct(time)
        extra = [F.min(ev).alias("_bfirst"), F.max(ev).alias("_blast")]
    if counted is None:
        n = F.count(F.lit(1))
    elif dedupe_keys:
        n = F.count_distinct(counted)
    else:
        n = F.count(counted)
    agg = bucketed.groupBy(key, _B).agg(
        F.min(time).alias("_bmin"), F.max(time).alias("_bmax"), n.alias("_n"), *extra
    )
    w = Window.partitionBy(key).orderBy(_B)
    opens = (
        F.when(F.col(_B) == F.lit(NULL_BUCKET), F.col("_n"))
        .otherwise(opens_session(gap_seconds("_bmin", "_prev_max"), timeout_minutes))
    )
    return (
        agg.withColumn("_prev_max", F.lag("_bmax").over(w))
        .withColumn("_opens", opens.cast("long"))
        .withColumn("_sid", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )


def session_summaries(
    requests: DataFrame,
    timeout_minutes: int = 30,
    key: str = "ip",
    time: str = "timestamp",
    dedupe_keys: Sequence[str] | None = None,
    with_entry_exit: bool = False,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Sessions without event lists: ``ip, session_id, session_start, session_end, events_count``.

    ``with_entry_exit`` adds ``entry_event`` and ``exit_event``, the first and last event in
    (timestamp, method, endpoint, status) order, as partial min/max aggregates.

    Computed from the per-(client, bucket) summary alone, so request rows are never
    shuffled: only one partial row per bucket (or per distinct line, when deduplicating)
    crosses the network.
    """
    timeout_minutes = _check_timeout(timeout_minutes)
    bucketed = _with_bucket(requests, time, bucket_width_seconds(timeout_minutes, bucket_seconds))
    summary = bucket_summary(
        bucketed, timeout_minutes, key, time, dedupe_keys, count_requests=True, with_first_last=with_entry_exit
    )
    extra = [F.min("_bfirst").alias("entry_event"), F.max("_blast").alias("exit_event")] if with_entry_exit else []
    return summary.groupBy(F.col(key).alias("ip"), F.col("_sid").alias("session_id")).agg(
        F.min("_bmin").alias("session_start"),
        F.max("_bmax").alias("session_end"),
        F.sum("_n").alias("events_count"),
        *extra,
    )


def session_count(
    requests: DataFrame,
    timeout_minutes: int = 30,
    key: str = "ip",
    time: str = "timestamp",
    bucket_seconds: int | None = None,
) -> DataFrame:
    """One row, ``sessions``: how many sessions ``sessionize`` would return.

    Copies of a request never change the count, so no deduplication is needed.
    """
    timeout_minutes = _check_timeout(timeout_minutes)
    bucketed = _with_bucket(requests, time, bucket_width_seconds(timeout_minutes, bucket_seconds))
    summary = bucket_summary(bucketed, timeout_minutes, key, time)
    one_per_bucket = F.when(F.col(_B) == F.lit(NULL_BUCKET), F.lit(1)).otherwise(F.col("_opens"))
    return summary.agg(F.coalesce(F.sum(one_per_bucket), F.lit(0)).cast("long").alias("sessions"))


def _partitioned_requests(
    requests: DataFrame, timeout_minutes: int, key: str, time: str, dedupe_keys: Sequence[str] | None,
    bucket_seconds: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    width = bucket_width_seconds(timeout_minutes, bucket_seconds)
    bucketed = _with_bucket(requests, time, width)
    summary = bucket_summary(bucketed, timeout_minutes, key, time, dedupe_keys)
    timeless = F.col(_B) == F.lit(NULL_BUCKET)
    spread = F.pmod(F.xxhash64(*(dedupe_keys or requests.columns)), F.lit(NULL_PARTS)).cast("int")
    # Never NULL, and declared so: else the join below filters on it, which parses every time twice.
    part = F.when(timeless, F.coalesce(spread, F.lit(0))).otherwise(0)
    parts = F.when(timeless, F.sequence(F.lit(0), F.lit(NULL_PARTS - 1))).otherwise(F.array(F.lit(0)))
    rows = bucketed.withColumn(_P, part).repartition(key, _B, _P)
    if dedupe_keys:
        rows = rows.dropDuplicates([key, _B, _P, *dedupe_keys])
    return rows, summary.withColumn(_P, F.explode(parts))


def tag_requests(
    requests: DataFrame,
    timeout_minutes: int = 30,
    key: str = "ip",
    time: str = "timestamp",
    dedupe_keys: Sequence[str] | None = None,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Every request with ``prev_time``, ``gap_minutes``, ``new_session`` and ``session_id``.

    ``prev_time`` is the client's previous time in (time, NULLs first) order; the gap is in
    whole epoch seconds divided by 60; ``new_session`` is 1 where the request opens a session.
    Which of several tied requests is "first" is arbitrary; the multiset of rows is not.
    """
    timeout_minutes = _check_timeout(timeout_minutes)
    rows, summary = _partitioned_requests(requests, timeout_minutes, key, time, dedupe_keys, bucket_seconds)
    w = Window.partitionBy(key, _B, _P).orderBy(time)
    rows = rows.withColumn("_lag", F.lag(time).over(w))
    tagged = rows.join(summary.select(key, _B, _P, "_prev_max", "_sid"), [key, _B, _P])
    prev = F.coalesce(F.col("_lag"), F.col("_prev_max"))
    gap_s = gap_seconds(time, "prev_time")
    drop = [_B, _P, "_lag", "_prev_max", "_sid"]
    return (
        tagged.withColumn("prev_time", prev)
        .withColumn("gap_minutes", gap_s.cast("double") / 60.0)
        .withColumn("new_session", opens_session(gap_s, timeout_minutes))
        .withColumn("session_id", F.col("_sid"))
        .drop(*drop)
    )


def event_struct(time: str = "timestamp", fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """One nested event: time, method, endpoint and status (NULL fields stay NULL)."""
    cols = [F.col(time).alias("timestamp") if f == "timestamp" else F.col(f) for f in fields]
    return F.struct(*cols)


def sort_events_ascending(events: Column | str) -> Column:
    """An event list in session order: by timestamp, method, endpoint, status, NULLs first."""
    return F.sort_array(F.col(events) if isinstance(events, str) else events)


def sessionize(
    requests: DataFrame,
    timeout_minutes: int = 30,
    key: str = "ip",
    time: str = "timestamp",
    dedupe_keys: Sequence[str] | None = None,
    with_events: bool = True,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Sessions ``ip, session_id, session_start, session_end, events_count[, events]``.

    ``session_end`` is the last request's time (no timeout added). ``events`` lists every
    request as (timestamp, method, endpoint, status), sorted ascending on all four with
    NULLs first; ``with_events=False`` skips building the lists, for reports that only need
    bounds and counts. Input order and file layout do not matter.
    """
    timeout_minutes = _check_timeout(timeout_minutes)
    if not with_events:
        return session_summaries(requests, timeout_minutes, key, time, dedupe_keys, bucket_seconds=bucket_seconds)
    rows, summary = _partitioned_requests(requests, timeout_minutes, key, time, dedupe_keys, bucket_seconds)
    tagged = rows.join(summary.select(key, _B, _P, "_sid"), [key, _B, _P])
    aggs = [
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        F.count(F.lit(1)).alias("events_count"),
    ]
    if with_events:
        aggs.append(sort_events_ascending(F.collect_list(event_struct(time))).alias("events"))
    return tagged.groupBy(F.col(key).alias("ip"), F.col("_sid").alias("session_id")).agg(*aggs)


def event_transitions(
    requests: DataFrame,
    timeout_minutes: int = 30,
    key: str = "ip",
    time: str = "timestamp",
    dedupe_keys: Sequence[str] | None = None,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Adjacent event pairs within sessions: ``ip, session_id, from_endpoint, to_endpoint,
    from_time, to_time``.

    Events are ordered by (timestamp, method, endpoint, status), NULLs first. Pairs inside a
    bucket come from a window over (client, bucket); a bucket's first event pairs with the
    previous bucket's last event when the bucket continues that session. No event lists are
    built, so a long session never has to fit in one value.
    """
    timeout_minutes = _check_timeout(timeout_minutes)
    width = bucket_width_seconds(timeout_minutes, bucket_seconds)
    bucketed = _with_bucket(requests, time, width)
    summary = bucket_summary(bucketed, timeout_minutes, key, time, dedupe_keys, with_first_last=True)
    w_sum = Window.partitionBy(key).orderBy(_B)
    summary = summary.withColumn("_prev_last", F.lag("_blast").over(w_sum)).select(
        key, _B, "_sid", "_opens", "_prev_last"
    )
    rows = bucketed.repartition(key, _B)
    if dedupe_keys:
        rows = rows.dropDuplicates([key, _B, *dedupe_keys])
    w = Window.partitionBy(key, _B).orderBy("_ev")
    rows = rows.select(key, _B, event_struct(time).alias("_ev")).withColumn("_lag", F.lag("_ev").over(w))
    joined = rows.join(summary, [key, _B])
    continues = (F.col(_B) != F.lit(NULL_BUCKET)) & (F.col("_opens") == 0)
    prev = F.when(F.col("_lag").isNotNull(), F.col("_lag")).when(continues, F.col("_prev_last"))
    return joined.select(
        F.col(key).alias("ip"),
        F.col("_sid").alias("session_id"),
        prev.getField("endpoint").alias("from_endpoint"),
        F.col("_ev").getField("endpoint").alias("to_endpoint"),
        prev.getField("timestamp").alias("from_time"),
        F.col("_ev").getField("timestamp").alias("to_time"),
        prev.isNotNull().alias("_has_prev"),
    ).where("_has_prev").drop("_has_prev")


def event_positions(
    requests: DataFrame,
    timeout_minutes: int = 30,
    key: str = "ip",
    time: str = "timestamp",
    dedupe_keys: Sequence[str] | None = None,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Every request as ``ip, session_id, position, event``: its session and its place in the client's events.

    Positions count from 1 through all of a client's events in (timestamp, method,
    endpoint, status) order, NULLs first, so consecutive events of a session have
    consecutive positions. A position is the event's rank inside its (client, bucket)
    window plus the requests of the client's earlier buckets, a running sum over the
    per-bucket summary; no window ever spans a whole client, so a hot client is spread
    over its buckets. Identical copies of one event take adjacent positions in any order.
    """
    timeout_minutes = _check_timeout(timeout_minutes)
    width = bucket_width_seconds(timeout_minutes, bucket_seconds)
    bucketed = _with_bucket(requests, time, width)
    summary = bucket_summary(bucketed, timeout_minutes, key, time, dedupe_keys, count_requests=True)
    earlier = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(key, _B, "_sid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    rows = bucketed.repartition(key, _B)
    if dedupe_keys:
        rows = rows.dropDuplicates([key, _B, *dedupe_keys])
    w = Window.partitionBy(key, _B).orderBy("_ev")
    ranked = rows.select(key, _B, event_struct(time).alias("_ev")).withColumn("_r", F.row_number().over(w))
    return ranked.join(offsets, [key, _B]).select(
        F.col(key).alias("ip"),
        F.col("_sid").alias("session_id"),
        (F.col("_off") + F.col("_r")).alias("position"),
        F.col("_ev").alias("event"),
    )


def session_preview(sessions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sessions with the smallest (ip, session_id): a top-n, not a full sort."""
    return sessions.orderBy("ip", "session_id").limit(n)


# DuckDB template for the sessions of a relation ``requests(ip, timestamp, method, endpoint,
# status)`` at ``{timeout_s}`` seconds, written the textbook way (one window per client, RANGE
# running sum); the tests compare ``sessionize`` with it.
SESSIONS_SQL_TEMPLATE = r"""
WITH gaps AS (
  SELECT *, floor(epoch("timestamp"))
            - floor(epoch(lag("timestamp") OVER (PARTITION BY ip ORDER BY "timestamp" ASC NULLS FIRST))) AS gap_s
  FROM requests
), tagged AS (
  SELECT *, CAST(sum(CASE WHEN gap_s <= {timeout_s} THEN 0 ELSE 1 END)
                 OVER (PARTITION BY ip ORDER BY "timestamp" ASC NULLS FIRST
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
  FROM gaps
)
SELECT ip, session_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS events_count,
       list({{'timestamp': "timestamp", 'method': method, 'endpoint': endpoint, 'status': status}}
            ORDER BY "timestamp" ASC NULLS FIRST, method ASC NULLS FIRST, endpoint ASC NULLS FIRST,
                     status ASC NULLS FIRST) AS events
FROM tagged
GROUP BY ip, session_id
"""


def sessions_sql(requests_sql: str, timeout_minutes: int = 30) -> str:
    """DuckDB statement for the sessions of the requests that ``requests_sql`` selects."""
    body = SESSIONS_SQL_TEMPLATE.format(timeout_s=_check_timeout(timeout_minutes) * 60).strip()
    return body.replace("WITH gaps AS (", f"WITH requests AS ({requests_sql}), gaps AS (", 1)
