"""The typed request feed of the edge tier (``request_records``).

Records can be redelivered with a new ``seq``; two records are copies when every other
column is equal (NULL equal to NULL). Client addresses arrive with stray white space and
mixed case and are normalised before they key a session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sessionize import sessionize
from ..schemas import RECORD_CONTENT, REQUEST_COLUMNS
from ..sources.landing import LINE_KEY

# Seconds after the request beyond which a delivery counts as late.
LATE_AFTER_S = 600


def normalise_client(c: Column | str) -> Column:
    """Client address without surrounding white space, letters lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def dedup_request_records(records: DataFrame) -> DataFrame:
    """One row per group of copies: the copy with the smallest ``seq``, plus ``copies``.

    A single grouped aggregate with map-side partial aggregation: a burst of copies of
    one record collapses before the shuffle.
    """
    first = F.min(F.struct("seq", "received_at")).alias("_first")
    return records.groupBy(*RECORD_CONTENT).agg(first, F.count(F.lit(1)).alias("copies")).select(
        F.col("_first.seq").alias("seq"),
        F.col("_first.received_at").alias("received_at"),
        *RECORD_CONTENT,
        "copies",
    )


def late_request_records(records: DataFrame, threshold_s: float = LATE_AFTER_S) -> DataFrame:
    """Deliveries more than ``threshold_s`` after the request, with ``lateness_s`` (µs precision)."""
    lateness = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / 1e6
    return (
        records.where(F.col("timestamp").isNotNull())
        .select("seq", "ip", "timestamp", "received_at", lateness.alias("lateness_s"))
        .where(F.col("lateness_s") > F.lit(threshold_s))
    )


def keyed_records(records: DataFrame) -> DataFrame:
    """Records as requests keyed for deduplication: normalised ``ip`` plus the raw content.

    Copies share their raw content, hence their normalised client and time, so a
    sessionizer can drop them inside its own (client, time bucket) partitions.
    """
    raw = [F.col(c).alias(f"_r_{c}") for c in RECORD_CONTENT]
    return records.select(
        normalise_client("ip").alias("ip"), "timestamp", "method", "endpoint", "protocol", "status", "bytes", *raw
    )


RECORD_KEY = [f"_r_{c}" for c in RECORD_CONTENT]


def sessionize_records(records: DataFrame, timeout_minutes: int = 30, with_events: bool = True) -> DataFrame:
    """Sessions of the edge feed: copies counted once, clients normalised."""
    return sessionize(keyed_records(records), timeout_minutes, dedupe_keys=RECORD_KEY, with_events=with_events)


def combined_requests(keyed_log_requests: DataFrame, records: DataFrame) -> DataFrame:
    """Log requests and feed records as one table, each with one dedupe identity ``_dk``.

    A log request is identified by its line, a record by its content; a request seen by
    both sources is two requests.
    """
    log_key = F.struct(
        F.lit("log").alias("src"), *[F.col(c).alias(c) for c in LINE_KEY],
        *[F.lit(None).cast(f.dataType).alias(f"_r_{f.name}") for f in records.schema.fields if f.name in RECORD_CONTENT],
    )
    logs = keyed_log_requests.select(
        normalise_client("ip").alias("ip"), *[c for c in REQUEST_COLUMNS if c != "ip"], log_key.alias("_dk")
    )
    rec = keyed_records(records)
    rec_key = F.struct(
        F.lit("feed").alias("src"), F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("long").alias("line_no"), *[F.col(c) for c in RECORD_KEY],
    )
    feed = rec.select("ip", *[c for c in REQUEST_COLUMNS if c != "ip"], rec_key.alias("_dk"))
    return logs.unionByName(feed)


def sessionize_combined_sources(keyed_log_requests: DataFrame, records: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Sessions over log requests and feed records together, per normalised client."""
    return sessionize(combined_requests(keyed_log_requests, records), timeout_minutes, dedupe_keys=["_dk"])
