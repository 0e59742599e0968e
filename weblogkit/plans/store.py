"""The session store: sessions kept across runs, extended as new logs land.

* ``session_store_upsert`` merges new requests into stored sessions. Only clients with new
  requests are recomputed (their stored events plus the new requests, sessionized
  together), so a stored session that a new request continues keeps its id; every other
  client's rows pass through untouched.
* ``session_store_validate`` lists every stored session with each consistency rule it breaks.
* ``ingest_landed_files`` folds landed files into a versioned session table run by run, in
  landing order, recording in each version which files it has absorbed, so a stopped run
  is simply repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clf import is_eligible_path
from ..operators.parse import parse_lines
from ..operators.sessionize import sessionize, sort_events_ascending
from ..schemas import SESSIONS
from ..sinks import versioned
from ..sources.landing import LINE_KEY, distinct_lines, landed_lines

_DK = "_dk"


def _key(src: str, path, a, b):
    return F.struct(
        F.lit(src).alias("src"), path.cast("string").alias("path"), a.cast("long").alias("a"), b.cast("long").alias("b")
    ).alias(_DK)


def stored_events(store: DataFrame) -> DataFrame:
    """Stored sessions back to requests ``ip, timestamp, method, endpoint, status`` (one per event)."""
    exploded = store.select("ip", "session_id", F.posexplode("events").alias("pos", "e"))
    return exploded.select(
        "ip", F.col("e.timestamp").alias("timestamp"), F.col("e.method").alias("method"),
        F.col("e.endpoint").alias("endpoint"), F.col("e.status").alias("status"),
        _key("store", F.lit(None), F.col("session_id"), F.col("pos")),
    )


def session_store_upsert(
    store: DataFrame,
    new_requests: DataFrame,
    timeout_minutes: int = 30,
    dedupe_keys: Sequence[str] | None = LINE_KEY,
) -> DataFrame:
    """Stored sessions with new requests merged in, as ``sessionize`` over everything would give.

    ``new_requests`` carries ``ip, timestamp, method, endpoint, status`` plus, when a line
    may have been loaded twice, its identity columns ``dedupe_keys``.
    """
    store = store.select(*[f.name for f in SESSIONS.fields]).dropDuplicates(["ip", "session_id"])
    touched = new_requests.select("ip").distinct()
    kept = store.join(touched, "ip", "left_anti")
    old = stored_events(store.join(touched, "ip", "left_semi"))
    if dedupe_keys:
        a, b = dedupe_keys
        new = new_requests.select("ip", "timestamp", "method", "endpoint", "status", _key("new", F.col(a), F.col(b), F.lit(None)))
        merged = sessionize(old.unionByName(new), timeout_minutes, dedupe_keys=[_DK])
    else:
        new = new_requests.select("ip", "timestamp", "method", "endpoint", "status")
        merged = sessionize(old.drop(_DK).unionByName(new), timeout_minutes)
    return kept.unionByName(merged)


def session_store_validate(store: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """One row ``ip, session_id, rule`` per rule a stored session breaks.

    Rules: ``count`` (events_count differs from the event list), ``bounds`` (start/end differ
    from the least/greatest event time), ``order`` (events not sorted), ``gap`` (adjacent
    timed events more than the timeout apart) and ``merge`` (starts within the timeout of the
    end of the client's next lower session). Only the ``merge`` rule looks across rows; it
    uses a window over narrow (ip, id, start, end) rows, never the event lists.
    """
    limit = timeout_minutes * 60
    s = store.select(*[f.name for f in SESSIONS.fields]).dropDuplicates(["ip", "session_id"])
    times = F.transform("events", lambda e: e["timestamp"])
    secs = F.transform(times, lambda t: F.unix_seconds(t))
    n = F.size("events")
    gap = F.when(
        n >= 2,
        F.exists(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.abs(F.get(secs, i) - F.get(secs, i - 1)) > limit,
        ),
    ).otherwise(F.lit(False))
    prev_end = F.lag("session_end").over(Window.partitionBy("ip").orderBy("session_id"))
    checks = s.select(
        "ip", "session_id",
        (F.col("events_count") != n).alias("count"),
        (~F.col("session_start").eqNullSafe(F.array_min(times)) | ~F.col("session_end").eqNullSafe(F.array_max(times))).alias("bounds"),
        (~F.col("events").eqNullSafe(sort_events_ascending("events"))).alias("order"),
        F.coalesce(gap, F.lit(False)).alias("gap"),
        F.coalesce(F.unix_seconds("session_start") - F.unix_seconds(prev_end) <= limit, F.lit(False)).alias("merge"),
    )
    rules = ["count", "bounds", "order", "gap", "merge"]
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull())
    return checks.select("ip", "session_id", F.explode(broken).alias("rule"))


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed session table under ``root`` (empty if none)."""
    version = versioned.latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], SESSIONS)
    return spark.read.schema(SESSIONS).parquet(f"{version}/sessions")


def write_store(sessions: DataFrame, root: str, extra: dict[str, DataFrame] | None = None) -> str:
    """Write a new version (sessions and any ``extra`` tables), then commit it; returns its folder."""
    spark = sessions.sparkSession
    version = versioned.new_version(spark, root)
    sessions.write.parquet(f"{version}/sessions")
    for name, df in (extra or {}).items():
        df.write.parquet(f"{version}/{name}")
    versioned.commit(spark, version)
    return version


def upsert_store(store: DataFrame, new_requests: DataFrame, root: str, timeout_minutes: int = 30) -> str:
    """Merge new requests into ``store`` and commit the result as a new version under ``root``.

    If the job fails before the commit, readers keep seeing the previous version.
    """
    return write_store(session_store_upsert(store, new_requests, timeout_minutes), root)


def processed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files the newest committed version has absorbed (``file_path``)."""
    version = versioned.latest_version(spark, root)
    if version is None:
        return spark.createDataFrame([], "file_path string")
    return spark.read.parquet(f"{version}/files")


def ingest_landed_files(
    access_lines: DataFrame,
    log_files: DataFrame,
    root: str,
    cutoff,
    timeout_minutes: int = 30,
) -> str | None:
    """One run: fold every eligible listed file landed at or before ``cutoff`` not yet absorbed.

    Returns the committed version, or None when there was nothing new. The version holds
    the session table and the cumulative list of absorbed files, committed together; a
    run stopped before its commit leaves no trace that a rerun could double count.
    """
    spark = access_lines.sparkSession
    done = processed_files(spark, root)
    due = (
        log_files.where((F.col("landed_at") <= F.lit(cutoff)) & is_eligible_path("file_path"))
        .select("file_path")
        .distinct()
        .join(done, "file_path", "left_anti")
    )
    if due.isEmpty():
        return None
    lines = landed_lines(access_lines, dedupe=False).join(due, "file_path", "left_semi")
    # The merge reads the new requests several times. Kept without repeated lines, they are parsed once and stored events need no line keys.
    requests = distinct_lines(parse_lines(lines)).select("ip", "timestamp", "method", "endpoint", "status").persist()
    try:
        merged = session_store_upsert(read_store(spark, root), requests, timeout_minutes, dedupe_keys=None)
        files = done.unionByName(due).distinct()
        return write_store(merged, root, {"files": files})
    finally:
        requests.unpersist()
