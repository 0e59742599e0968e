import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import duck_rows, rows
from weblogkit import tables
from weblogkit.plans.reference_sql import SQL
from weblogkit.plans.store import ingest_landed_files, read_store, session_store_upsert, session_store_validate
from weblogkit.schemas import SESSIONS
from weblogkit.sinks import versioned

T0 = dt.datetime(2024, 2, 28, 12)


def ev(sec, endpoint="/"):
    return (None if sec is None else T0 + dt.timedelta(seconds=sec), "GET", endpoint, 200)


def store_row(ip, sid, secs, count=None, start=..., end=...):
    times = [T0 + dt.timedelta(seconds=s) for s in secs if s is not None]
    events = [ev(s) for s in secs]
    return (ip, sid, min(times) if start is ... and times else (None if start is ... else start),
            max(times) if end is ... and times else (None if end is ... else end),
            len(events) if count is None else count, events)


def test_validate_flags_each_rule(spark):
    data = [
        store_row("ok", 1, [0, 60]),
        store_row("ok", 2, [4000]),
        store_row("cnt", 1, [0, 60], count=5),
        store_row("bnd", 1, [0, 60], start=T0 + dt.timedelta(seconds=5)),
        ("ord", 1, T0, T0 + dt.timedelta(seconds=60), 2, [ev(60), ev(0)]),
        store_row("gap", 1, [0, 4000]),
        store_row("mrg", 1, [0]),
        store_row("mrg", 2, [1800]),
        store_row("nul", 3, [None, None]),
    ]
    store = spark.createDataFrame(data, SESSIONS)
    got = {(r.ip, r.session_id, r.rule) for r in session_store_validate(store).collect()}
    assert got == {("cnt", 1, "count"), ("bnd", 1, "bounds"), ("ord", 1, "order"), ("gap", 1, "gap"), ("mrg", 2, "merge")}


def test_upsert_continues_stored_session_and_keeps_others(spark):
    store = spark.createDataFrame([store_row("a", 1, [0]), store_row("a", 2, [10000]), store_row("b", 1, [0])], SESSIONS)
    new = spark.createDataFrame(
        [("f", 1, "a", T0 + dt.timedelta(seconds=10000 + 1700), "GET", "/n", 200),
         ("f", 1, "a", T0 + dt.timedelta(seconds=10000 + 1700), "GET", "/n", 200)],
        "file_path string, line_no bigint, ip string, timestamp timestamp, method string, endpoint string, status int")
    out = {(r.ip, r.session_id): r.events_count for r in session_store_upsert(store, new).collect()}
    assert out == {("a", 1): 1, ("a", 2): 2, ("b", 1): 1}


def test_upsert_matches_reference_sql(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = session_store_upsert(tables.session_store(spark, d), tables.keyed_requests(spark, d))
    assert rows(got) == duck_rows(d, SQL["session_store_upsert"])


def test_ingest_resumes_after_a_stopped_run(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    lines, files = tables.access_lines(spark, d), tables.log_files(spark, d)
    root = os.path.join(scratch_dir, "table")
    first_cutoff = files.agg(F.min("landed_at")).collect()[0][0]
    assert ingest_landed_files(lines, files, root, first_cutoff) is not None
    # a run that stopped before its commit: an uncommitted version folder with partial output
    stopped = versioned.new_version(spark, root)
    spark.createDataFrame([], SESSIONS).write.parquet(f"{stopped}/sessions")
    last = files.agg(F.max("landed_at")).collect()[0][0]
    assert ingest_landed_files(lines, files, root, last) is not None
    assert ingest_landed_files(lines, files, root, last) is None
    assert rows(read_store(spark, root)) == duck_rows(d, SQL["incremental_landing_ingest"])


def test_ingest_reads_landed_lines_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    line = '10.0.0.%d - - [05/Mar/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 5'  # made up for the test
    data = [("a.log", i, line % (i % 3)) for i in range(12)] + [("a.log", 0, line % 0)]
    lines = spark.createDataFrame(data, "file_path string, line_no bigint, value string")
    lines = lines.withColumn("value", counted.asNondeterministic()("value"))
    files = spark.createDataFrame([("a.log", T0)], "file_path string, landed_at timestamp")
    root = os.path.join(scratch_dir, "once")
    assert ingest_landed_files(lines, files, root, T0) is not None
    assert read.value == len(data)
    assert sorted(r.events_count for r in read_store(spark, root).collect()) == [4, 4, 4]


def test_store_reads_empty_before_first_commit(spark, scratch_dir):
    assert read_store(spark, os.path.join(scratch_dir, "nothing")).count() == 0
