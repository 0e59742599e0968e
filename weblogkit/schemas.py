"""Schemas of the relations the library reads and produces."""

from __future__ import annotations

from pyspark.sql import types as T

LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

REQUEST_COLUMNS = ["ip", "timestamp", "method", "endpoint", "protocol", "status", "bytes"]

REQUESTS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
])

EVENT = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
])

EVENT_FIELDS = [f.name for f in EVENT.fields]

SESSION_COLUMNS = ["ip", "session_id", "session_start", "session_end", "events_count", "events"]

SESSIONS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("events_count", T.LongType()),
    T.StructField("events", T.ArrayType(EVENT)),
])

SESSION_SUMMARY = T.StructType([f for f in SESSIONS.fields if f.name != "events"])

TIMED_SESSIONS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("events_count", T.LongType()),
])

RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("user_agent", T.StringType()),
])

RECORD_CONTENT = [f.name for f in RECORDS.fields if f.name not in ("seq", "received_at")]

LATE_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("behind_watermark_s", T.DoubleType()),
])
